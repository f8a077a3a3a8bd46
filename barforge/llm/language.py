"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, every run of characters that are not letters becomes one
space, and each n-gram of 1 to 3 characters is hashed into a bucket. The model is a
matrix of log probabilities (buckets by languages), small enough to travel with the
scoring function: its size is fixed by the number of buckets and languages.

Defined results: a null text, or one without a letter, is ``und`` with score 0; ties
go to the language that sorts first; with nothing to learn from, every text is ``und``.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.batches import pieces, prepare, text_function
from barforge.llm.joins import first_of_each, sized
from barforge.session import work_dir
from barforge.sources.tables import read_table, stage

UNKNOWN = "und"
BITS = 16
LONGEST = 3
SPACE = 32


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[bucket, k]`` and ``prior[k]`` belong to ``languages[k]``."""

    languages: list[str]
    log_prob: np.ndarray
    prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For every code point: itself for letters and combining marks, else a space."""
    table = np.full(0x110000, SPACE, np.uint32)
    known = [c for c in range(0x110000) if unicodedata.category(chr(c))[0] in "LM"]
    table[known] = known
    return table


@cache
def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter by itself; combining marks are not."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])


def hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, the text each belongs to, and letters per text.

    Texts are padded with a space on both sides; n-grams never span two texts.
    """
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
    letters = np.bincount(owner[_is_letter()[codes]], minlength=len(texts))
    codes = _letters()[codes]
    first = np.ones(len(codes), bool)
    first[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE) | (owner[1:] != owner[:-1])
    codes, owner = codes[first], owner[first]
    buckets, owners = [], []
    value = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST + 1):
        size = len(codes) - n + 1
        if size <= 0:
            break
        value = (value[:size] * np.uint32(0x01000193)) ^ codes[n - 1:]
        mixed = (value + np.uint32(n)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA77)
        whole = owner[:size] == owner[n - 1:]
        if n == 1:
            whole &= codes != SPACE
        buckets.append((mixed >> np.uint32(32 - BITS))[whole])
        owners.append(owner[:size][whole])
    if not buckets:
        return np.zeros(0, np.uint32), np.zeros(0, np.int32), letters
    return np.concatenate(buckets), np.concatenate(owners), letters


def fit(labelled: DataFrame, texts_per_language: int = 2000) -> LanguageModel:
    """Learn from the ``doc_id``, ``text`` and ``lang`` columns of the labelled rows.

    At most ``texts_per_language`` whole texts of each language are counted, chosen by
    a hash of the id: more texts barely move the probabilities of so few buckets. Rows
    with a null text or language teach nothing.
    """
    spark = labelled.sparkSession
    prepare(spark)
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = first_of_each(rows.select("doc_id", "lang"), "lang", texts_per_language).select("doc_id").distinct()
    chosen = stage(spark, chosen, work_dir(spark, "language-sample"))
    sample = rows.join(sized(chosen), "doc_id", "left_semi").select("lang", "text")

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            at = 0
            for piece in pieces(batch.column("text").to_pylist()):
                buckets, owner, _ = hashed_ngrams(piece)
                own = langs[at:at + len(piece)]
                at += len(piece)
                for lang in sorted(set(own)):
                    n = np.bincount(buckets[(own == lang)[owner]], minlength=1 << BITS)
                    seen = np.flatnonzero(n)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": pa.array([lang] * len(seen), pa.string()), "bucket": seen, "n": n[seen]}
                    )

    counts = (
        sample.mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    texts = {r["lang"]: r["n"] for r in sample.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(texts)
    table = np.full((1 << BITS, len(languages)), 0.1)
    for k, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[own["bucket"].to_numpy(int), k] += own["n"].to_numpy()
    prior = np.array([texts[x] for x in languages], float)
    return LanguageModel(
        languages, np.log(table / table.sum(axis=0)).astype(np.float32), np.log(prior / max(prior.sum(), 1))
    )


def score_texts(model: LanguageModel, texts: list[str]) -> dict[str, list]:
    """Best language of each text and its posterior probability."""
    buckets, owner, letters = hashed_ngrams(texts)
    if not model.languages:
        return {"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)}
    total = np.stack(
        [np.bincount(owner, model.log_prob[buckets, k], len(texts)) + p for k, p in enumerate(model.prior)], axis=1
    )
    best = total.argmax(axis=1)
    score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    known = letters > 0
    return {
        "lang_pred": [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)],
        "score": np.where(known, score, 0.0).tolist(),
    }


def language_column(spark: SparkSession, model: LanguageModel):
    """Column function: text to ``struct<lang_pred string, score double>``."""
    return text_function(
        spark, lambda texts: score_texts(model, texts), "lang_pred string, score double",
        {"lang_pred": pa.string(), "score": pa.float64()},
    )


def held_out(doc_id="doc_id"):
    """Whether a document is kept out of training: one in four, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out.

    Columns: ``doc_id, held_out, lang_pred, score``.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out()).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out().alias("held_out"), language_column(spark, model)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
