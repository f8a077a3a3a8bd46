"""Sharding by histogram sort: shards of near equal bytes, found by counting.

Rows are ordered by a hash of their text and then by id, so copies of a text lie side by
side. A splitter between two shards starts as the whole key range. Each round lays a grid
of candidate boundaries over every open range, counts the bytes in each cell exactly, and
narrows the range to the cell that holds the wanted byte count, until the cell is within
tolerance. Only these counts reach the driver. Rows then move once, with their text and all
other columns, and are written as one folder of files per shard.

A text whose copies weigh little stays in one shard; the copies of a heavy one are split
by id. Boundaries fall between rows, so shards differ by at most the largest row (or group
of copies kept whole) plus the tolerance.

Defined results: a null text has no bytes beyond the row's own and counts as a copy of
other null texts; rows with equal text and id stay together; an empty table has no shards.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.session import work_dir
from barforge.sources.tables import read_table, stage

ROW_BYTES = 16
CELLS = 1024
TOLERANCE = 0.001
KEPT_WHOLE = 0.02
ROWS_A_PIECE = 200_000


@dataclass(frozen=True)
class _Range:
    """Candidate keys of one splitter: values of ``_hash``, or of ``doc_id`` within one hash."""

    low: int
    high: int
    before: int
    hash: int | None = None

    @property
    def step(self) -> int:
        return (self.high - self.low) // CELLS + 1

    def rows(self) -> Column:
        if self.hash is None:
            return F.col("_hash").between(self.low, self.high)
        return (F.col("_hash") == self.hash) & F.col("doc_id").between(self.low, self.high)

    def cell(self) -> Column:
        return F.expr(f"({'_hash' if self.hash is None else 'doc_id'} - ({self.low}L)) div {self.step}L")


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with their text hash and their size in bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "*", F.shiftrightunsigned(F.xxhash64(text), 1).alias("_hash"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
    )


def find_splitters(rows: DataFrame, shards: int) -> list[tuple[int, int]]:
    """The first ``(_hash, doc_id)`` of every shard but the first, from ``keyed`` rows."""
    whole = rows.agg(
        F.sum("size").alias("total"), F.max("size").alias("largest"),
        F.min("_hash").alias("low"), F.max("_hash").alias("high"),
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
    ).first()
    if not whole["total"]:
        return []
    share = whole["total"] / shards
    targets = {j: j * share for j in range(1, shards)}
    open_ranges = dict.fromkeys(targets, _Range(whole["low"], whole["high"], 0))
    found: dict[int, tuple[int, int]] = {}
    ids = whole["first_id"], whole["last_id"]
    while open_ranges:
        ranges = sorted(set(open_ranges.values()), key=lambda r: (r.before, r.low))
        own = F.lit(None).cast("int")
        cell = F.lit(None).cast("long")
        for k, r in enumerate(ranges):
            own, cell = F.when(r.rows(), k).otherwise(own), F.when(r.rows(), r.cell()).otherwise(cell)
        by_hash = F.col("own").isin([k for k, r in enumerate(ranges) if r.hash is None])
        cells = (
            rows.select("size", "_hash", "doc_id", own.alias("own"), cell.alias("cell")).where("own IS NOT NULL")
            .withColumn("value", F.when(by_hash, F.col("_hash")).otherwise(F.col("doc_id")))
            .groupBy("own", "cell").agg(F.sum("size").alias("size"), F.min("value").alias("low"), F.max("value").alias("high"))
            .collect()
        )
        by_range: dict[int, list] = {}
        for c in sorted(cells, key=lambda c: (c["own"], c["cell"])):
            by_range.setdefault(c["own"], []).append(c)
        for j, r in list(open_ranges.items()):
            before, inside = r.before, by_range[ranges.index(r)]
            for c in inside:
                if before + c["size"] >= targets[j]:
                    break
                before += c["size"]
            single = c["low"] == c["high"]
            limit = max(KEPT_WHOLE * share, whole["largest"]) if single and r.hash is None else TOLERANCE * share
            if c["size"] > limit and not (single and r.hash is not None):
                low, high, inside_hash = (c["low"], c["high"], r.hash) if not single else (*ids, c["low"])
                open_ranges[j] = _Range(low, high, before, inside_hash)
                continue
            upper = targets[j] - before > before + c["size"] - targets[j]
            first = c["high"] + 1 if upper else c["low"]
            found[j] = (first, ids[0]) if r.hash is None else (r.hash, first)
            del open_ranges[j]
    return [found[j] for j in sorted(found)]


def shard_column(splitters: list[tuple[int, int]]) -> Column:
    """The shard of a ``keyed`` row: how many splitters are not above its key."""
    shard = F.lit(0)
    for first_hash, first_id in splitters:
        above = (F.col("_hash") > first_hash) | (F.col("_hash") == first_hash) & (F.col("doc_id") >= first_id)
        shard = shard + above.cast("int")
    return shard


def with_slots(rows: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Number the rows of each shard from 0, without gaps.

    Each shard is cut into pieces of bounded size that are numbered on their own; the
    counts of the pieces before give each its first number. ``keys`` may hold the ``doc_id``
    and ``shard`` of the same rows, so that wide rows aren't read for the counts.
    """
    keys = rows if keys is None else keys
    pieces = max(1, keys.count() // ROWS_A_PIECE)
    piece = F.pmod(F.xxhash64("doc_id"), F.lit(pieces)).cast("int")
    earlier = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = keys.groupBy("shard", piece.alias("_piece")).agg(F.count("*").alias("_n"))
    firsts = counts.select("shard", "_piece", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    own = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy("_hash", "doc_id")) - 1
    rows = rows.withColumn("_piece", piece).withColumn("_own", own).join(F.broadcast(firsts), ["shard", "_piece"])
    return rows.withColumn("slot", F.col("_first") + F.col("_own")).drop("_piece", "_first", "_own")


def write_shards(docs: DataFrame, folder: str, shards: int) -> DataFrame:
    """Write whole documents into ``shards`` shards of near equal bytes; returns the table written.

    Each shard is a folder ``shard=<number>`` below ``folder``. Its rows keep all columns of
    ``docs`` and have a ``slot``, their number within the shard.
    """
    spark = docs.sparkSession
    rows = keyed(docs)
    keys = stage(spark, rows.select("doc_id", "_hash", "size"), work_dir(spark, "shard-keys"))
    shard = shard_column(find_splitters(keys, shards))
    placed = with_slots(rows.withColumn("shard", shard), keys.withColumn("shard", shard))
    placed = placed.select(*docs.columns, "slot", "shard")
    placed.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(placed.schema).parquet(folder)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Write every document into its shard and read the shards back.

    Columns: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.
    """
    written = write_shards(read_table(spark, data_dir, "documents"), work_dir(spark, "shards"), shards)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
