"""From raw documents to token ids for training a language model.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; all but the last
return the columns of ``docs``. Between stages the rows are written as Parquet and read
again, so a lost executor never repeats an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import bpe, credentials, decontamination, language, minhash
from barforge.session import work_dir
from barforge.sources.tables import read_table, stage

#: Chance from which a found language counts more than the given one.
SURE = 0.9999


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null or have no letter; fill in missing languages and correct wrong ones.

    A given language is replaced only if the text is all but certain to be in another one.
    """
    find = language.language_column(spark, language.fit(docs.select("doc_id", "text", "lang")))
    found = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("_found", find("text"))
    sure = F.col("_found.score") >= SURE
    lang = F.when(sure, F.col("_found.lang_pred")).otherwise(F.coalesce("lang", "_found.lang_pred"))
    return found.withColumn("lang", lang).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash.keep_one_of_each(docs).select(docs.columns)


def outside_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.decontaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    docs = docs.withColumn("text", credentials.redacted_column(spark)("text"))
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, lang, source, ids, n_tokens`` and the digest of the decoded ids."""
    vocabulary = bpe.Vocabulary.load(bpe.default_tokenizer())
    both = bpe.round_trip_column(spark, vocabulary)("text")
    encoded = docs.select("doc_id", "lang", "source", both.alias("both")).select("doc_id", "lang", "source", "both.*")
    return encoded.select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", outside_benchmark),
    ("secret removal", without_secrets),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, function) in enumerate(STAGES):
        docs = stage(spark, function(spark, docs, data_dir), f"{folder}/{number}")
    return docs
