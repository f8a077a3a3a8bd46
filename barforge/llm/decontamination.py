"""Benchmark passages in documents, also edited or quoted in part, by q-gram filtering.

If a passage of length m occurs with k edits spread over it, the two texts share at least
``m - q + 1 - k * q`` character q-grams. Edits that stand together, such as replaced words or
a missing end, leave many more of them. Shared q-grams are counted per passage in bands of
diagonals (position in the document minus position in the passage) that overlap by half,
bands that reach the bound for ``SPREAD_SHARE`` are kept, and each is verified by an alignment
that stays inside its band and may cost up to ``EDIT_SHARE`` of the passage's length.

Long passages are searched for in parts, so a long quotation from one is a match too. Parts
that follow each other in the document are one match.

Case and white space don't matter: every run of white space counts as one blank, and a ruled
line as a short one, which keeps a character repeated thousands of times from matching itself
at every place. Short passages may have fewer edits; those shorter than a q-gram are not
searched for. The passages travel to the tasks in blocks of bounded size, one pass over the
documents each; what a block finds is written before the next one is indexed.

Defined results: null or empty texts and passages match nothing; a passage found at several
places of a document gives a row for each; equal passages are found each on their own.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.batches import pieces, prepare
from barforge.llm.joins import without
from barforge.session import work_dir
from barforge.sources.tables import read_table, stage

GRAM = 12
SPREAD_SHARE = 0.07
EDIT_SHARE = 0.18
PART_CHARS = 320
LONGEST_RUN = 8
BLOCK_CHARS = 8_000_000
PIECE_CHARS = 1_000_000
FILTER_BITS = 24
MATCHES = "doc_id long, item_id long, start long, end long, edits int"


def codes_of(text: str) -> np.ndarray:
    """One code per character: lower case if that is one character, white space as a blank."""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((codes >= 9) & (codes <= 13) | (codes == 0xA0), np.uint32(32), codes)


def squeezed(text: str) -> tuple[np.ndarray, np.ndarray | None]:
    """Codes with one blank for each run of white space and at most ``LONGEST_RUN`` of any other
    character in a row, and their places in the text (None: nothing was left out)."""
    codes = codes_of(text)
    at = np.arange(len(codes))
    begins = np.append(True, codes[1:] != codes[:-1])[:len(codes)]
    run = at - np.maximum.accumulate(np.where(begins, at, 0))
    repeated = (run >= LONGEST_RUN) | (run > 0) & (codes == 32)
    if not repeated.any():
        return codes, None
    places = np.flatnonzero(~repeated)
    return codes[places], places


def grams(codes: np.ndarray) -> np.ndarray:
    """Hashes of all q-grams."""
    size = max(0, len(codes) - GRAM + 1)
    value = np.zeros(size, np.uint64)
    for k in range(GRAM):
        value = value * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + size]
    return value ^ (value >> np.uint64(32))


@dataclass(frozen=True)
class Passages:
    """Parts of passages with an index from q-gram to the places that hold it.

    ``number`` counts the parts of a passage from 0.
    """

    ids: np.ndarray
    number: list[int]
    codes: list[np.ndarray]
    budget: np.ndarray
    bound: np.ndarray
    keys: np.ndarray
    begin: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def index(cls, rows: list[tuple[int, str]]) -> "Passages":
        whole = [(i, squeezed(text)[0]) for i, text in rows if text]
        known = [
            (i, n, part) for i, codes in whole if len(codes) >= GRAM
            for n, part in enumerate(np.array_split(codes, -(-len(codes) // PART_CHARS)))
        ]
        sizes = np.array([len(c) for *_, c in known], np.int64)
        room = np.maximum(0, sizes - GRAM)
        spread = np.minimum((sizes * SPREAD_SHARE).astype(np.int64), room // GRAM)
        budget = np.minimum((sizes * EDIT_SHARE).astype(np.int64), 2 * room // GRAM)
        bound = np.minimum(sizes - GRAM + 1 - spread * GRAM, room // 2 + 1)
        found = [grams(c) for *_, c in known]
        flat = np.concatenate([*found, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        keys, begin = np.unique(flat[order], return_index=True)
        return cls(
            np.array([i for i, *_ in known], np.int64), [n for _, n, _ in known], [c for *_, c in known], budget, bound, keys, np.append(begin, len(flat)),
            np.repeat(np.arange(len(known)), [len(g) for g in found])[order],
            np.concatenate([*(np.arange(len(g)) for g in found), np.zeros(0, np.int64)])[order],
        )

    def filter(self) -> np.ndarray:
        table = np.zeros(1 << FILTER_BITS, bool)
        table[self.keys & np.uint64((1 << FILTER_BITS) - 1)] = True
        return table


def align(passage: np.ndarray, region: np.ndarray, shift: int, width: int) -> tuple[int, int, int]:
    """Fewest edits of the passage against any part of the region, and that part's bounds.

    Row i of the table covers the ``width`` region positions from ``i + shift`` on.
    """
    far = len(passage) + len(region)
    column = np.arange(width)
    cost = np.where((column + shift >= 0) & (column + shift <= len(region)), 0, far)
    origin = column + shift
    for i, char in enumerate(passage):
        at = column + shift + i
        inside = (at >= 0) & (at < len(region))
        differs = np.ones(width, np.int64)
        differs[inside] = region[at[inside]] != char
        steps = np.where(inside, cost + differs, far)
        skipped = np.append(cost[1:] + 1, far)
        # Diagonal steps end one column to the right, which is the same column of the next row.
        best = np.where(skipped < steps, skipped, steps)
        start = np.where(skipped < steps, np.append(origin[1:], 0), origin)
        key = (best - column) * (width + 1) + column
        cheapest = np.minimum.accumulate(key)
        source = cheapest % (width + 1)
        cost, origin = best[source] + column - source, start[source]
    end = int(cost.argmin())
    return int(cost[end]), int(origin[end]), end + shift + len(passage)


def find_passages(passages: Passages, known: np.ndarray, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
    """Matches as ``text, item, start, end, edits``; positions count characters."""
    codes, places = zip(*map(squeezed, texts))
    sizes = np.array([len(c) for c in codes])
    begin = np.cumsum(sizes) - sizes
    flat = np.concatenate(codes)
    if len(flat) < GRAM or not len(passages.keys):
        return []
    values = grams(flat)
    at = np.flatnonzero(known[values & np.uint64((1 << FILTER_BITS) - 1)])
    slot = np.minimum(np.searchsorted(passages.keys, values[at]), len(passages.keys) - 1)
    same = passages.keys[slot] == values[at]
    at, slot = at[same], slot[same]
    owner = np.searchsorted(begin, at, side="right") - 1
    whole = at + GRAM <= begin[owner] + sizes[owner]
    at, slot, owner = at[whole], slot[whole], owner[whole]
    counts = passages.begin[slot + 1] - passages.begin[slot]
    listed = np.arange(counts.sum()) + np.repeat(passages.begin[slot] - np.cumsum(counts) + counts, counts)
    at, owner, item = np.repeat(at, counts), np.repeat(owner, counts), passages.item[listed]
    pair = owner * len(passages.ids) + item
    if len(texts) * len(passages.ids) <= 1 << 24:
        enough = np.bincount(pair, minlength=1)[pair] >= passages.bound[item]
        at, owner, item, pair, listed = at[enough], owner[enough], item[enough], pair[enough], listed[enough]
    if not len(at):
        return []
    half = passages.budget[item] + 1
    diagonal = at - begin[owner] - passages.place[listed]
    band = diagonal // half
    keys = np.stack([np.tile(pair, 2), np.concatenate([band, band - 1])], axis=1)
    bands, hits = np.unique(keys, axis=0, return_counts=True)
    out, exact = {}, set()
    for pair_id, low in bands[hits >= passages.bound[bands[:, 0] % len(passages.ids)]].tolist():
        text, k = divmod(pair_id, len(passages.ids))
        budget = int(passages.budget[k])
        if (pair_id, low - 1) in exact:
            continue
        first = low * (budget + 1) - budget
        edits, start, end = align(passages.codes[k], codes[text], first, 2 * (budget + 1) + 2 * budget)
        if edits <= budget:
            out[text, k, start, end] = edits
            if not edits and start // (budget + 1) == low + 1:
                exact.add((pair_id, low))  # the next band holds the same match
    found = _joined(passages, _apart([(*key, edits) for key, edits in out.items()]))
    return [
        (t, int(passages.ids[k]), *((s, e) if places[t] is None else (int(places[t][s]), int(places[t][e - 1]) + 1)), n)
        for t, k, s, e, n in found
    ]


def _apart(matches: list[tuple]) -> list[tuple]:
    """Of overlapping matches of a part, the one with the fewest edits; by text, part and start."""
    out: list[tuple] = []
    for _, own in groupby(sorted(matches, key=lambda m: (m[0], m[1], m[4], m[2])), key=lambda m: m[:2]):
        kept: list[tuple] = []
        for match in own:
            at = bisect_left(kept, match[2], key=lambda m: m[2])
            if (not at or kept[at - 1][3] <= match[2]) and (at == len(kept) or match[3] <= kept[at][2]):
                kept.insert(at, match)
        out += kept
    return out


def _joined(passages: Passages, matches: list[tuple]) -> list[list]:
    """Parts that follow each other in the passage and in the text, as one match with all their edits."""
    out: list[list] = []
    earlier: list[list] = []
    last = None
    for (text, k), own in groupby(matches, key=lambda m: m[:2]):
        follows = passages.number[k] and last == (text, k - 1)
        now, slack = [], int(passages.budget[k]) + 1
        for match in map(list, own):
            at = bisect_left(earlier, match[2] - slack, key=lambda m: m[3]) if follows else len(earlier)
            if at < len(earlier) and earlier[at][3] <= match[2] + slack:
                before = earlier.pop(at)
                before[3:] = match[3], before[4] + match[4]
                now.append(before)
            else:
                out.append(match)
                now.append(match)
        earlier, last = now, (text, k)
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (``item_id, text``) in ``docs`` (``doc_id, text``).

    Columns: ``doc_id, item_id, start, end, edits``.
    """
    spark = docs.sparkSession
    prepare(spark)
    chars = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    folder = work_dir(spark, "benchmark-matches")
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text")
        passages = Passages.index([tuple(r) for r in own.sort("item_id").collect()])
        _search(docs, passages).write.mode("append").parquet(folder)
    return spark.read.schema(MATCHES).parquet(folder)


def _search(docs: DataFrame, passages: Passages) -> DataFrame:
    def search(batches):
        known = passages.filter()
        for batch in batches:
            ids, at = batch.column("doc_id").to_pylist(), 0
            for piece in pieces(batch.column("text").to_pylist(), PIECE_CHARS):
                if rows := find_passages(passages, known, piece):
                    text, *others = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[at + t] for t in text], pa.int64()), *(pa.array(o, pa.int64()) for o in others[:3]),
                         pa.array(others[3], pa.int32())],
                        ["doc_id", "item_id", "start", "end", "edits"],
                    )
                at += len(piece)

    return docs.select("doc_id", "text").mapInArrow(search, MATCHES)


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, nor a long part of one."""
    spark = docs.sparkSession
    found = benchmark_matches(docs, benchmark).select("doc_id").distinct()
    return without(docs, stage(spark, found, work_dir(spark, "contaminated")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
