"""Toxicity scores that see through disguised spelling.

Disguises are undone first: words with digits or signs for letters (``1d10t``), letters
set apart (``i d i o t``) and stretched letters (``idiooot``) become lattices of possible
spellings, and Viterbi decoding picks the likeliest path under a character language model.
Whether a sign is a letter or punctuation is part of the decoding. Every other stretch of
text has one path only and stays as it is. The model counts
four-character sequences over all documents, so what it gathers grows with them; its table
has a fixed size.

The restored text is then scored by words and word beginnings that labelled documents mark
as toxic. Their weights are smoothed log odds. What makes a mark is evidence, not how common
it is: a rare insult needs a few documents, and one mark that no harmless document has is
enough for a score of one half. Documents of like wording count once, so a much copied text
can't make its own words look toxic.

Defined results: a null text scores as an empty one; all texts without toxic marks get the
same low score; without toxic labels all scores are 0.
"""

import math
import re
from dataclasses import dataclass
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.batches import pieces, prepare, text_function
from barforge.llm.joins import first_of_each, sized
from barforge.session import work_dir
from barforge.sources.tables import read_table, stage

#: Letters that a digit or sign may stand for.
STAND_INS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
ORDER = 4
LETTERS = 27
BEGINNINGS = (4, 5)
LEAST_DOCUMENTS = 5
LEAST_RATIO = 10.0
#: How unlikely (as a negative logarithm) a mark's documents must be if it had nothing to do with toxicity.
LEAST_EVIDENCE = 10.0
REMEMBERED = 200_000

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(
    r"(?<![\w@$!|+])(?:"
    r"(?:[^\W_]|[@$!|+])(?:[ .\-_*](?:[^\W_]|[@$!|+])){2,}(?!\w)"  # set apart
    r"|(?=[^\W\d]*[\d@$!|+])(?=[\w@$!|+]*[^\W\d_])[\w@$!|+]+"  # stand-ins
    r"|\w*?([^\W\d_])\1\1\w*)"  # stretched letters
)
_SET_APART = re.compile(r"(?:[^\W_]|[@$!|+])[ .\-_*]")
_LETTER = re.compile(r"[^\W\d_]")
#: Characters decoded together; a longer stretch is decoded in pieces, which bounds memory.
DECODED_AT_ONCE = 2_000


def _codes(text: str) -> np.ndarray:
    """a to z as 1 to 26, everything else as 0."""
    codes = np.frombuffer(text.lower().encode("latin-1", "replace"), np.uint8).astype(np.int32) - 96
    return np.where((codes >= 1) & (codes < LETTERS), codes, 0)


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each character after three others, from the ``text`` column of all rows."""
    prepare(docs.sparkSession)

    def count(batches):
        total = np.zeros(LETTERS**ORDER, np.int64)
        for batch in batches:
            for piece in pieces(batch.column("text").to_pylist()):
                codes = _codes("\n\n\n".join(["", *piece, ""]))
                keys = codes[:-3] * LETTERS**3 + codes[1:-2] * LETTERS**2 + codes[2:-1] * LETTERS + codes[3:]
                total += np.bincount(keys, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"key": seen, "n": total[seen]})

    counted = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LETTERS**ORDER)
    counts[counted["key"].to_numpy(int)] = counted["n"]
    counts = counts.reshape([LETTERS] * ORDER)
    chance = np.full(LETTERS, 1 / LETTERS)
    for order in range(1, ORDER + 1):
        own = counts.sum(axis=tuple(range(ORDER - order)))
        chance = (own + 5 * chance) / (own.sum(axis=-1, keepdims=True) + 5)
    return np.log(chance).astype(np.float32).reshape(-1)


def _arcs(text: str, at: int, spaced: bool) -> list[tuple[int, str]]:
    """Ways to read the lattice from ``at``: the next position and what was meant."""
    char = text[at]
    if char in STAND_INS:
        return [(at + 1, option) for option in STAND_INS[char] + " "]
    if not char.isalpha():
        return [(at + 1, ""), (at + 1, " ")] if spaced else [(at + 1, " ")]
    end = at + 1
    while end < len(text) and text[end] == char:
        end += 1
    return [(end, char), (end, char * 2)] if end - at > 2 else [(at + 1, char)]


def decode(model: np.ndarray, disguised: str) -> str:
    """The likeliest reading of a disguised stretch of lower-case text."""
    spaced = bool(_SET_APART.match(disguised))
    best: list[dict] = [{} for _ in range(len(disguised) + 1)]
    best[0][0] = (0.0, None, "")
    for at in range(len(disguised)):
        for context, (score, _, _) in best[at].items():
            for end, meant in _arcs(disguised, at, spaced):
                now, total = context, score
                for char in meant:
                    code = ord(char) - 96
                    key = now * LETTERS + (code if 1 <= code < LETTERS else 0)
                    total += float(model[key])
                    now = key % LETTERS**3
                if now not in best[end] or total > best[end][now][0]:
                    best[end][now] = (total, (at, context), meant)
    ends = {c: s[0] + float(model[c * LETTERS]) for c, s in best[-1].items()}
    place, parts = (len(disguised), max(ends, key=ends.get)), []
    while place[0]:
        _, earlier, meant = best[place[0]][place[1]]
        parts.append(meant)
        place = earlier
    return "".join(reversed(parts))


class Restorer:
    """Undoes disguises in texts, remembering what it has decoded."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.known: dict[str, str] = {}

    def _meant(self, match: re.Match) -> str:
        found = match[0]
        if not _LETTER.search(found):  # figures set apart are just figures
            return found
        if len(found) > DECODED_AT_ONCE:
            parts = (found[at:at + DECODED_AT_ONCE] for at in range(0, len(found), DECODED_AT_ONCE))
            return "".join(decode(self.model, part) for part in parts)
        if found not in self.known:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known[found] = decode(self.model, found)
        return self.known[found]

    def restore(self, text: str) -> str:
        """The text in lower case, as it was meant."""
        return _DISGUISED.sub(self._meant, text.lower())


def marks_of(word: str) -> list[str]:
    """A word and its beginnings, the latter ending in a dash."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    characters: np.ndarray
    weights: dict[str, float]
    unmarked: float


def fit(docs: DataFrame, labels: DataFrame, documents_per_class: int = 10_000) -> ToxicityModel:
    """Learn the character model from all ``docs`` and toxic marks from labelled ones.

    ``labels`` has ``doc_id, toxic``. At most ``documents_per_class`` documents of each
    class, chosen by a hash of the id, give the marks; their whole texts are read.
    """
    characters = character_model(docs)
    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = first_of_each(chosen, "toxic", documents_per_class)
    chosen = stage(docs.sparkSession, chosen, work_dir(docs.sparkSession, "toxicity-sample"))
    sample = docs.select("doc_id", "text").join(sized(chosen), "doc_id").select("text", "toxic")

    def marks(batches):
        restorer = Restorer(characters)
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(_WORD.findall(restorer.restore(text or "")))
                own = sorted({m for w in words for m in marks_of(w)} | {""})
                first, second = (nsmallest(2, words, key=hash_of) + ["", ""])[:2]
                itself = marks_of(first)  # a mark says nothing about the wording around it
                yield pa.RecordBatch.from_pydict({
                    "mark": pa.array(own), "toxic": pa.array([toxic] * len(own), pa.int32()),
                    "wording": pa.array([second if m in itself else first for m in own]),
                })

    counts = (
        sample.mapInArrow(marks, "mark string, toxic int, wording string").distinct()
        .groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
    )
    whole = counts.where("mark = ''").first()
    if not whole or not whole["toxic"]:
        return ToxicityModel(characters, {}, -math.inf)
    toxic, other = whole["toxic"], whole["other"]
    if not other:
        return ToxicityModel(characters, {}, 0.0)
    odds = lambda with_toxic, with_other: ((with_toxic + 0.5) / (toxic + 1)) / ((with_other + 0.5) / (other + 1))
    ratio, both = odds(F.col("toxic"), F.col("other")), F.col("toxic") + F.col("other")
    # The Chernoff bound for so many toxic documents among all that have the mark.
    surprise = lambda n, share: F.when(n > 0, n * F.log(n / (both * share))).otherwise(0.0)
    evidence = surprise(F.col("toxic"), toxic / (toxic + other)) + surprise(F.col("other"), other / (toxic + other))
    found = counts.where(
        (F.col("mark") != "") & (F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO) & (evidence >= LEAST_EVIDENCE)
    )
    weights = {r["mark"]: math.log(r["ratio"]) for r in found.select("mark", ratio.alias("ratio")).collect()}
    fewest = max(LEAST_DOCUMENTS, math.ceil(LEAST_EVIDENCE / math.log((toxic + other) / toxic)))
    return ToxicityModel(characters, weights, -math.log(max(LEAST_RATIO, odds(fewest, 0))) + 1e-9)


def hash_of(word: str) -> int:
    """A fixed mixing of a word's letters, the same in every process."""
    value = 7
    for char in word[:12]:
        value = (value * 1_000_003 ^ ord(char)) & 0xFFFFFFFF
    return value * 2654435761 & 0xFFFFFFFF


class _Weights(dict):
    """Weight of the strongest mark of each word, looked up when first seen."""

    def __init__(self, marks: dict[str, float]):
        self.marks = marks

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = max((self.marks.get(m, 0.0) for m in marks_of(word)), default=0.0)
        return found


_SCORERS: dict[int, tuple] = {}


def score_column(spark: SparkSession, model: ToxicityModel):
    """Column function: text to ``struct<score double>``, the chance that it is toxic."""
    key = hash((model.characters.tobytes(), tuple(sorted(model.weights.items())), model.unmarked))

    def score(texts: list[str]) -> dict[str, list]:
        if key not in _SCORERS:
            _SCORERS[key] = Restorer(model.characters), _Weights(model.weights)
        restorer, weights = _SCORERS[key]
        odds = [model.unmarked + sum(map(weights.__getitem__, _WORD.findall(restorer.restore(t)))) for t in texts]
        return {"score": [1 / (1 + math.exp(-max(x, -700.0))) if x > -math.inf else 0.0 for x in odds]}

    return text_function(spark, score, "score double", {"score": pa.float64()})


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside the held-out fifth.

    Columns: ``doc_id, held_out, score, predicted``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_column(spark, model)("text")["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
