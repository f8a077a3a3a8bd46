"""Very long and odd texts, made up for the tests: time in proportion, and nothing lost or mixed up."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.llm import decontamination, language, records, toxicity, webpages
from barforge.llm.joins import first_of_each

PARAGRAPH = "<p>The river rose again last night, and the old bridge was closed until the morning.</p>"
REMARK = "<p>I don't agree with any of this, and my neighbour doesn't either, as I said before.</p>"


@pytest.mark.parametrize("unit", ["<a ", '<a x="', "<a x='", "<!", "<script>", "<p>x", "</", "<div class=menu>"])
def test_unclosed_markup_takes_linear_time(unit):
    began = time.perf_counter()
    text = webpages.main_text(PARAGRAPH + unit * (1_000_000 // len(unit)))
    assert time.perf_counter() - began < 20 and "river" in text


@pytest.mark.parametrize("text", ["1 0 " * 250_000, "10" * 500_000, "1!" * 500_000, "a" * 1_000_000, "- " * 500_000])
def test_figures_and_signs_take_linear_time(text):
    restorer = toxicity.Restorer(np.zeros(toxicity.LETTERS**toxicity.ORDER, np.float32))
    began = time.perf_counter()
    restorer.restore(text)
    assert time.perf_counter() - began < 20


@pytest.mark.parametrize("comment", [REMARK, f"<div class=comment>{REMARK}</div>", f"<article>{REMARK}</article>"])
@pytest.mark.parametrize("page", [
    "<h1>Flood</h1><article>{0}</article><div id='comments'>{1}</div>",
    "<article><h1>Flood</h1>{0}<div id='comments'>{1}</div></article>",
    "<div class='page has-sidebar'><h1>Flood</h1><div>{0}</div><div class='comments'>{1}</div></div>",
    "<div>{0}</div><section class='comments'>{1}</section>",
])
def test_comments_longer_than_the_article_are_left_out(page, comment):
    text = webpages.main_text(f"<html><body>{page.format(PARAGRAPH * 6, comment * 40)}</body></html>")
    assert text.count("river") == 6 and "neighbour" not in text


def test_token_files_count_on_beyond_five_digits(spark, scratch):
    names = ["part-99999-a.txt", "part-100000-a.txt", "part-00007-a.txt"]
    rows = [(f"file:/x/{name}", i, 0, 9, 10**i, 0, 0) for i, name in enumerate(names)]
    columns = "file string, doc_id long, offset long, length long, n_tokens long, tokens_before long, ids_crc32 long"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/index")
    found = records.read_token_files(spark, records.TokenFiles(f"{scratch}/records", f"{scratch}/index", "<u2"))
    assert {r.doc_id: r.start for r in found.collect()} == {2: 0, 0: 100, 1: 101}


def test_texts_without_letters_have_no_language():
    model = language.LanguageModel(["en"], np.zeros((1 << language.BITS, 1), np.float32), np.zeros(1))
    found = language.score_texts(model, ["❤️ 123", "́", "", "a", "é", "日"])
    assert found["lang_pred"] == ["und"] * 3 + ["en"] * 3


def test_samples_equal_one_ranking(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("k"))
    got = {tuple(r) for r in first_of_each(rows, "k", 50, parts=7).collect()}
    ranked = rows.withColumn("h", F.xxhash64("doc_id")).orderBy("h", "doc_id").collect()
    assert got == {(r.doc_id, r.k) for k in "ab" for r in [r for r in ranked if r.k == k][:50]}


def test_long_rules_in_passages_and_texts_take_linear_time():
    line = "which of these rivers is the longest one in the country"
    passages = decontamination.Passages.index([(1, "-" * 280), (2, f"{line}{'-' * 50} the answer is below")])
    text = "-" * 500_000 + f"\n{line}{'-' * 70} the answer is below\n" + "=" * 500_000
    began = time.perf_counter()
    found = decontamination.find_passages(passages, passages.filter(), [text])
    assert time.perf_counter() - began < 20 and [m[1] for m in found] == [2]
    assert text[found[0][2]:found[0][3]].strip("-= \n").startswith(line)


@pytest.mark.parametrize("text, kept", [("a" * 20, 8), ("a  b", 3), ("", 0), ("abc", 3), ("--------x", 9), ("---------x", 9), *[("ab" * n, 2 * n) for n in range(1, 9)]])
def test_runs_are_shortened(text, kept):
    assert len(decontamination.squeezed(text)[0]) == kept
