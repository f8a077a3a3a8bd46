"""Near-duplicate documents by SuperMinHash signatures.

1. Every text becomes its set of word shingles. Texts with equal sets are represented by
   the least of their ids from here on.
2. A SuperMinHash signature has one register per value; each shingle visits the registers
   in its own random order with ranks 0, 1, 2, ..., and a register keeps its least rank
   (plus a random fraction). Once all registers of a text hold less than the next rank,
   its remaining steps can't change anything and are left out.
3. Bands of the signature that agree make two texts candidates. Candidates are joined into
   clusters, so a bucket of any size costs one link per member.
4. Inside each cluster, links are confirmed on the full sets with an inverted index and
   union-find. Whoever belongs to the smallest open group is compared with all others
   first, and the work ends when one group is left open: no link is lost, and no pairs are
   listed. A cluster too heavy for one task is cut into blocks; then only the texts outside
   its largest group meet the other blocks.

Two sets are linked if ``100 * shared >= percent * united``. At 85 percent the bands miss a
link with a chance below one in a million; at 80 percent, one in ten thousand.

Defined results: a null, empty or wordless text has an empty set and is linked with
nothing; a text with fewer words than a shingle has all its words as its only shingle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.batches import pieces, prepare
from barforge.llm.components import connected_components
from barforge.llm.joins import sized, without
from barforge.llm.shingles import mixed, shingle_sets
from barforge.session import work_dir
from barforge.sources.tables import read_table, stage

BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
PIECE_CHARS = 1_000_000
BLOCK_SHINGLES = 4_000_000


def signatures(sets: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """SuperMinHash signatures, one row per set: rank in the upper 8 bits, fraction below."""
    table = np.full((len(sets), registers), 0xFFFFFFFF, np.uint32)
    flat = table.reshape(-1)
    shingles = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = None
    for rank in range(registers):
        drawn = mixed(shingles ^ np.uint64((rank + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        other = rank + ((drawn >> np.uint64(40)) % np.uint64(registers - rank)).astype(np.int64)
        if order is None:
            visited = other
        else:
            rows = np.arange(len(owner))
            visited = order[rows, other].astype(np.int64)
            order[rows, other] = order[:, rank]
        values = (np.uint32(rank) << np.uint32(24)) | (drawn & np.uint64(0xFFFFFF)).astype(np.uint32)
        np.minimum.at(flat, owner * registers + visited, values)
        going = (table.max(axis=1) >= (rank + 1) << 24)[owner]
        if not going.any():
            break
        shingles, owner = shingles[going], owner[going]
        if order is None:
            order = np.tile(np.arange(registers, dtype=np.uint8), (len(owner), 1))
            order[np.arange(len(owner)), visited[going]] = 0
        else:
            order = order[going]
    return table


def band_hashes(table: np.ndarray) -> np.ndarray:
    """One 64-bit hash per band and signature, different for each band."""
    bands = table.reshape(len(table), BANDS, ROWS).astype(np.uint64)
    value = np.tile(mixed(np.arange(BANDS, dtype=np.uint64)), (len(table), 1))
    for row in range(ROWS):
        value = mixed(value * np.uint64(3) + bands[:, :, row])
    return value.astype(np.int64)


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b`` (a 128-bit digest of the set) and its ``bands``."""
    prepare(docs.sparkSession)

    def sign(batches):
        for batch in batches:
            ids, at = batch.column("doc_id"), 0
            for piece in pieces(batch.column("text").to_pylist(), PIECE_CHARS):
                sets = shingle_sets(piece, words)
                bands = band_hashes(signatures(sets)).reshape(-1)
                sums = [[int((mixed(s ^ np.uint64(k))).sum()) - (1 << 63) for s in sets] for k in (1, 2)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.slice(at, len(piece)), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_a": pa.array(sums[0], pa.int64()), "set_b": pa.array(sums[1], pa.int64()),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.arange(0, len(bands) + 1, BANDS), pa.int32()), pa.array(bands)
                    ),
                })
                at += len(piece)

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    )


def group_links(sets: list[np.ndarray], percent: int, group: np.ndarray | None = None, firsts: int | None = None) -> np.ndarray:
    """Groups of linked sets: the label of each, equal within a group.

    ``group`` holds groups known before. With ``firsts``, only the first so many sets are
    compared with the others; links among those others are known already.
    """
    count = len(sets)
    label = np.arange(count) if group is None else np.unique(group, return_inverse=True)[1].reshape(-1)
    sizes = np.array([len(s) for s in sets])
    shingles, names = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(count), sizes)[np.argsort(names, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(np.bincount(names, minlength=len(shingles)))])
    own = np.split(names, np.cumsum(sizes)[:-1])
    waiting = np.ones(count, bool)
    if firsts is not None:
        waiting[firsts:] = False
    while waiting.any():
        left = np.bincount(label[waiting], minlength=count)
        open_groups = np.flatnonzero(left)
        if firsts is None and len(open_groups) == 1 or (label == label[0]).all():
            break
        smallest = open_groups[left[open_groups].argmin()]
        one = np.flatnonzero(waiting & (label == smallest))[0]
        waiting[one] = False
        lengths = begin[own[one] + 1] - begin[own[one]]
        at = np.arange(lengths.sum()) + np.repeat(begin[own[one]] - np.cumsum(lengths) + lengths, lengths)
        shared = np.bincount(holders[at], minlength=count)
        linked = 100 * shared >= percent * (sizes + sizes[one] - shared)
        label[np.isin(label, label[linked])] = label[one]
    return label


def _confirmed(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` from each text to the least of its group, per ``part`` of the members.

    ``members`` has ``part, doc_id, known, visits, shingles``. Where ``visits`` is set in a
    part, only those texts are compared with the others.
    """
    def link(batches):
        part, rows = None, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "known", "visits", "shingles"))):
                if row[0] != part and rows:
                    yield from groups(rows)
                    rows = []
                part = row[0]
                rows.append(row)
        if rows:
            yield from groups(rows)

    def groups(rows):
        rows.sort(key=lambda r: not r[3])
        visits = sum(r[3] for r in rows)
        sets = [np.frombuffer(r[4], np.uint64) for r in rows]
        label = group_links(sets, percent, np.array([r[2] for r in rows]), visits or None)
        ids = np.array([r[1] for r in rows])
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids)
        found = least[label] != ids
        if found.any():
            yield pa.RecordBatch.from_pydict({"a": ids[found], "b": least[label][found]})

    ordered = members.repartition("part").sortWithinPartitions("part")
    return ordered.select("part", "doc_id", "known", "visits", "shingles").mapInArrow(link, "a long, b long")


def _sets_of(docs: DataFrame, clusters: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the documents in ``clusters``, beside its columns."""
    prepare(docs.sparkSession)
    texts = docs.select("doc_id", "text").join(sized(clusters), "doc_id")

    def collect(batches):
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text").to_pylist(), PIECE_CHARS):
                sets = pa.array([s.tobytes() for s in shingle_sets(piece, words)], pa.binary())
                own = batch.slice(at, len(piece)).drop_columns(["text"])
                yield own.append_column("shingles", sets)
                at += len(piece)

    kept = texts.select("doc_id", "cluster", "text")
    return kept.mapInArrow(collect, "doc_id long, cluster long, shingles binary")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block: int = BLOCK_SHINGLES) -> DataFrame:
    """Classes of near-duplicate ``doc_id, text`` rows.

    Columns: ``doc_id``, ``n_shingles`` and ``component_id``, the least id in the class.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    signed = stage(spark, _signed(docs, words), f"{folder}/signed")
    key = ["set_a", "set_b", "n_shingles"]
    first = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first"), F.count("*").alias("_n"))
    first = stage(spark, first.where("_n > 1").drop("_n"), f"{folder}/copies")
    labelled = signed.join(first, key, "left").withColumn("first", F.coalesce("first", "doc_id"))

    bands = labelled.where("first = doc_id AND n_shingles > 0").select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    candidates = bands.select("band", F.col("doc_id").alias("a")).join(shared, "band").select("a", "b").where("a != b").distinct()
    clusters = connected_components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = stage(spark, clusters, f"{folder}/clusters")
    sets = stage(spark, _sets_of(docs, clusters, words), f"{folder}/sets")

    weight = sets.groupBy("cluster").agg(F.sum(F.octet_length("shingles") / 8).alias("weight"))
    heavy = stage(spark, weight.where(F.col("weight") > block), f"{folder}/heavy")
    blocks = F.ceil(F.coalesce("weight", F.lit(1)) / block).cast("int")
    members = sets.join(heavy, "cluster", "left").withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    members = members.withColumn("known", F.col("doc_id")).withColumn("visits", F.lit(False))
    part = F.struct("cluster", "block")
    links = stage(spark, _confirmed(members.withColumn("part", F.to_json(part)), percent), f"{folder}/links")
    groups = connected_components(links)
    if heavy.limit(1).count():
        across = _across_blocks(members.where("weight IS NOT NULL"), groups, percent, block)
        groups = connected_components(stage(spark, links.unionByName(across), f"{folder}/all-links"))

    found = groups.select(F.col("node").alias("first"), "component")
    return labelled.select("doc_id", "n_shingles", "first").join(found, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def _across_blocks(members: DataFrame, groups: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between blocks of a cluster: the texts outside its largest group visit every block."""
    known = groups.select(F.col("node").alias("doc_id"), "component")
    members = members.join(known, "doc_id", "left").withColumn("known", F.coalesce("component", "doc_id"))
    sizes = members.groupBy("cluster", "known").agg(F.count("*").alias("_n"))
    largest = sizes.groupBy("cluster").agg(F.max_by("known", F.struct("_n", "known")).alias("largest"))
    members = members.join(largest, "cluster")
    outside = members.where("known != largest")
    crowds = outside.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("shingles") / 8) / block).cast("int").alias("crowds"))
    members = members.join(crowds, "cluster")
    residents = members.withColumn("crowd", F.explode(F.sequence(F.lit(0), F.col("crowds") - 1)))
    visitors = (
        members.where("known != largest").withColumn("crowd", F.pmod(F.xxhash64("doc_id", F.lit(1)), "crowds").cast("int"))
        .withColumn("home", F.col("block"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.ceil(F.col("weight") / block).cast("int") - 1)))
        .where("block != home").drop("home").withColumn("visits", F.lit(True))
    )
    met = residents.unionByName(visitors).withColumn("part", F.to_json(F.struct("cluster", "block", "crowd")))
    return _confirmed(met, percent)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose id is the least in its class; of repeated ids, one row."""
    spark = docs.sparkSession
    folder = work_dir(spark, "one-of-each")
    classes = stage(spark, near_duplicates(docs, words, percent), f"{folder}/classes")
    others = stage(spark, classes.where("doc_id != component_id").select("doc_id").distinct(), f"{folder}/others")
    repeated = stage(spark, classes.groupBy("doc_id").count().where("count > 1").select("doc_id"), f"{folder}/repeated")
    kept = without(docs, others)
    again = kept.join(sized(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without(kept, repeated).unionByName(again)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles, 85 percent.

    Columns: ``doc_id, n_shingles, component_id, kept``.
    """
    classes = near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))
