"""What each filter of a text corpus removes, for every order the filters could run in.

A document's failures form a mask with one bit per filter. Documents are counted per part
of the corpus and mask, so a part has at most two to the number of filters *cells*, however
many documents it holds. Each cell is then folded over a constant array of all orders: a
walk along an order knows which filters came before and yields one struct of counts per
step. The arrays of all cells of a part are added up element by element.

All of it is built-in column functions. Texts are read once; what moves between tasks is a
digest and a few bits per document.

Defined results: a null text is empty and a null part is the empty string; of equal texts
the one with the smallest ``doc_id`` is the original, also if an earlier filter removes it;
rows that repeat a ``doc_id`` with its text are no copies of each other, nor is a row without
``doc_id`` of anything; documents without labels count as neither good nor toxic; an empty
table has no parts, so it gives no rows.
"""

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.once import evaluate_once
from barforge.session import work_dir
from barforge.sources.tables import read_table, stage

MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
"""Documents after a step, removed by it, failing its filter but removed before, failing no
other filter, and removed by it though labelled good or because labelled toxic."""


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Failure conditions on one text: too short, too repetitive, shouting, holding signs of markup."""
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest`` of each text and ``mask``, the bits of the text filters it fails."""
    texts = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    texts = texts.withColumn("words", words)
    fails = text_filters(F.col("text"), F.col("words")).values()
    mask = reduce(lambda a, b: a + b, [F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(fails)])
    return texts.select("doc_id", "part", F.sha2("text", 256).alias("digest"), mask.alias("mask"))


def with_copies(facts: DataFrame, bit: int) -> DataFrame:
    """Set ``bit`` in the mask of every row whose text a smaller ``doc_id`` has too.

    Only the originals are joined back, by their unique id, so a text with very many copies
    never gathers in one task.
    """
    originals = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    copied = F.col("original").isNull() & F.col("doc_id").isNotNull()
    joined = facts.join(originals, ["doc_id", "digest"], "left")
    return joined.select("doc_id", "part", (F.col("mask") + F.when(copied, 1 << bit).otherwise(0)).alias("mask"))


def cells(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and mask: ``n``, of which labelled ``good`` and ``toxic``."""
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic")
    )
    return facts.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_good").alias("good"), F.count_if("is_toxic").alias("toxic")
    )


def _walk(cell: Column, order: Column) -> Column:
    """One struct of counts per step for the documents of a cell that meet the filters in ``order``."""

    def step(so_far: Column, bit: Column) -> Column:
        own = F.call_function("shiftleft", F.lit(1), bit)
        fails = cell["mask"].bitwiseAND(own) != 0
        alive = cell["mask"].bitwiseAND(so_far["before"]) == 0
        here = alive & fails
        counts = {
            "kept": F.when(alive & ~fails, cell["n"]), "removed": F.when(here, cell["n"]),
            "redundant": F.when(~alive & fails, cell["n"]), "unique_fails": F.when(cell["mask"] == own, cell["n"]),
            "good_lost": F.when(here, cell["good"]), "toxic_lost": F.when(here, cell["toxic"]),
        }
        row = F.struct(*[counts[m].otherwise(F.lit(0).cast("long")).alias(m) for m in MEASURES])
        return F.struct((so_far["before"] + own).alias("before"), F.concat(so_far["steps"], F.array(row)).alias("steps"))

    schema = ", ".join(f"{m}: bigint" for m in MEASURES)
    none = F.array().cast(f"array<struct<{schema}>>")
    return F.aggregate(order, F.struct(F.lit(0).alias("before"), none.alias("steps")), step, lambda x: x["steps"])


def audit_orders(counted: DataFrame, names: str) -> DataFrame:
    """Fold the :func:`cells` over all orders of the filters ``names`` (bit 0 first).

    One row per ``part, filter_order, step``, with the step's ``filter``, the ``MEASURES`` and
    ``shapley``: what the filter removes, summed over all orders.
    """
    orders = list(permutations(range(len(names))))
    order_array = F.array(*[F.array(*map(F.lit, o)) for o in orders])
    add = lambda a, b: F.struct(*[(a[m] + b[m]).alias(m) for m in MEASURES])
    walked = lambda cell: F.flatten(F.transform(order_array, lambda order: _walk(cell, order)))
    zero = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(m) for m in MEASURES]), len(orders) * len(names))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    steps = parts.select("part", F.aggregate("cells", zero, lambda sums, cell: F.zip_with(sums, walked(cell), add)).alias("steps"))
    bits = F.flatten(order_array)
    share = lambda bit: F.aggregate(
        F.zip_with("steps", bits, lambda s, own: F.when(own == bit, s["removed"]).otherwise(0)),
        F.lit(0).cast("long"), lambda a, b: a + b,
    )
    shares = F.array(*[share(F.lit(bit)) for bit in range(len(names))])
    summed = steps.select(evaluate_once(F.struct("part", "steps", shares.alias("shares"))))
    rows = summed.select("part", "shares", F.posexplode("steps").alias("at", "counts"))
    spelled = F.array(*[F.lit("".join(names[bit] for bit in o)) for o in orders])
    rows = rows.withColumn("filter_order", spelled[F.expr(f"at div {len(names)}").cast("int")])
    rows = rows.withColumn("step", F.col("at") % len(names) + 1)
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    return rows.select(
        "part", "filter_order", "step", *[F.col(f"counts.{m}").alias(m) for m in MEASURES],
        F.col("shares")[F.instr(F.lit(names), own) - 1].alias("shapley"), own.alias("filter"),
    )


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of five filters over the documents: the four text filters, then ``E``, copies of other texts."""
    facts = stage(spark, text_failures(read_table(spark, data_dir, "documents")), work_dir(spark, "filter-failures"))
    return audit_orders(cells(with_copies(facts, 4), read_table(spark, data_dir, "labels")), "ABCDE")


ORDER_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t FROM documents
), facts AS (
    SELECT x.*, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words,
           doc_id > min(doc_id) OVER (PARTITION BY t) AS copied FROM texts x
), failed AS (
    SELECT facts.part, l.quality IS NOT DISTINCT FROM 1 AS good, l.toxic IS NOT DISTINCT FROM 1 AS toxic,
           CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]+', '', 'g')) > 5 * length(t) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN copied THEN 'E' ELSE '' END AS fails
    FROM facts LEFT JOIN labels l USING (doc_id)
), cells AS (
    SELECT part, fails, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM failed GROUP BY ALL
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f), orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS filter, left(filter_order, step - 1) AS before
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5])::INTEGER AS step)
), met AS (
    SELECT *, contains(fails, filter) AS own, before != '' AND regexp_matches(fails, '[' || before || '_]') AS gone
    FROM cells, steps
), counted AS (
    SELECT part, filter_order, step, filter,
           coalesce(sum(n) FILTER (NOT own AND NOT gone), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (own AND NOT gone), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (own AND gone), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (fails = filter), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (own AND NOT gone), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (own AND NOT gone), 0)::BIGINT AS toxic_lost
    FROM met GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley, filter
FROM counted
"""
"""The result of :func:`audit_filters`, stated without folds."""
