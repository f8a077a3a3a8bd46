"""The licence scan against a plain search word by word, on texts made up for the test."""

import re

import pytest

from barforge.llm.licences import NAMES, TEXTS, phrases, scan_documents
from tests.llm.tables import write_tables

DOCS = "doc_id long, text string, words array<string>, places int, n_words string"


def plain_search(text):
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = {
        label: [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        for labels in phrases().values() for label, phrase in labels.items()
    }
    named = [start for label in NAMES for start in found[label]]
    labels = sorted(label for label, starts in found.items() if starts)
    return (len(words), len(named), min(named, default=None), max(named, default=None),
            ",".join(x for x in labels if x in NAMES), ",".join(labels))


def scanned(spark, folder, texts):
    write_tables(spark, folder, documents=([(i, t, ["clash"], 1, "clash") for i, t in enumerate(texts)], DOCS))
    return {r["doc_id"]: r for r in scan_documents(spark, folder).collect()}


def test_scan_equals_plain_search(spark, scratch):
    texts = [
        None, "", "...", "MIT License", "mit\nlicense. The (MIT) LICENSE", "mit-license, mit licenses, mıt license",
        "GNU General Public License, version 3; general public public license", "apache apache license version 2.0",
        "license mit", "Mit License " * 50_000, "x " * 200_000 + "apache license", "émit license mit licenseé",
        *[phrase.upper() for labels in TEXTS.values() for phrase in labels.values()],
        *[" ".join(phrase.split()[:-1]) + " other" for labels in TEXTS.values() for phrase in labels.values()],
    ] * 2
    got = scanned(spark, scratch, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert plain_search(text) == (
            r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels), (text or "")[:80]


def test_score_grows_with_the_share_of_a_licence(spark, scratch):
    whole = " ".join(word for phrase in phrases()["mit"].values() for word in phrase)
    got = scanned(spark, scratch, ["nothing here", "the MIT license", whole])
    assert got[0].score == 0 < got[1].score < got[2].score == pytest.approx(1)


def test_no_documents_give_no_rows(spark, scratch):
    assert scanned(spark, scratch, []) == {}
