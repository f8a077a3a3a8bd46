"""The filter audit against its SQL statement, on the tables and on rows made up for the test."""

from barforge.llm.filter_audit import ORDER_COUNTS_SQL, audit_filters
from tests.llm.tables import duck_folder, write_tables
from tests.sql_compare import compare, duck

DOCS = "doc_id long, text string, source string, part string, mask int, digest string, n long"
LABELS = "doc_id long, quality int, toxic int, part string"
WORDS = " ".join(f"word{i}" for i in range(60))


def test_audit_matches_sql_on_the_tables(spark, data_root):
    data = f"{data_root}/sf0.001"
    problems = compare(audit_filters(spark, data).toPandas(), duck(data, ORDER_COUNTS_SQL))
    assert not problems, "\n".join(problems)


def test_audit_matches_sql_on_odd_rows(spark, scratch):
    texts = [None, "", " \t\r\n", WORDS, WORDS, WORDS + " #", "SHOUT " * 60, "a b " * 70, "é" * 100_000, WORDS.upper()]
    docs = [(i, t, [None, "", "s", "s|x"][i % 4], "clash", 7, "clash", 7) for i, t in enumerate(texts * 3)]
    labels = [(0, 1, None, "x"), (3, 1, 0, "x"), (5, 0, 1, "x"), (13, None, 1, "x"), (99, 1, 1, "x")]
    write_tables(spark, scratch, documents=(docs, DOCS), labels=(labels, LABELS))
    want = duck_folder(scratch, ["documents", "labels"], ORDER_COUNTS_SQL)
    problems = compare(audit_filters(spark, scratch).toPandas(), want)
    assert not problems, "\n".join(problems)


def test_no_documents_give_no_rows(spark, scratch):
    write_tables(spark, scratch, documents=([], DOCS), labels=([], LABELS))
    assert audit_filters(spark, scratch).count() == 0


def test_shares_add_up_to_what_all_filters_remove(spark, data_root):
    rows = audit_filters(spark, f"{data_root}/sf0.001").toPandas()
    removed = rows[rows.filter_order == "ABCDE"].groupby("part").removed.sum()
    shares = rows.drop_duplicates(["part", "filter"]).groupby("part").shapley.sum()
    assert (shares == 120 * removed).all()
