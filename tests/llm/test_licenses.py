import os
import re

import pytest

from tidewater.llm.licenses import PHRASES, license_matches, license_report


@pytest.fixture(scope="module")
def scan(spark):
    def run(*texts, **options):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        rows = docs.select("doc_id", license_matches(spark, "text", **options).alias("m")).orderBy("doc_id").collect()
        return [r.m for r in rows]
    return run


def test_misspelt_notices_are_found_with_their_edits_and_place(scan):
    clean, typo, far = scan("x y Released under the MIT License.", "x Relesed undr the MIT-License!",
                            "released by the people who run mit", notices={"released under the mit license": "mit"})
    assert [(m.label, m.word, m.edits) for m in clean.matches] == [("mit", 2, 0)]
    assert [(m.label, m.word, m.edits, m.text) for m in typo.matches] == [("mit", 1, 2, "relesed undr the mit license")]
    assert far.matches == []


def test_repeats_very_long_and_empty_texts(scan):
    many, none, empty, long = scan("all rights reserved " * 300, None, " ?! ", "é " * 50_000 + "CC-BY", notices={})
    assert [m.word for m in many.matches] == list(range(0, 900, 3))
    assert (none.n_words, none.matches, empty.n_words, empty.matches) == (0, [], 0, [])
    assert [(m.label, m.word, m.exact) for m in long.matches] == [("cc-by", 50_000, True)]
    assert scan("cc bye, acc by, ccby, mccby by")[0].matches == []


def test_report_equals_looking_at_every_word(spark, sf_mid):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).collect()}
    rows = license_report(spark, sf_mid).collect()
    assert len(rows) == len(texts) and sum(r.n_base for r in rows) > 10
    for row in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                        if words[at:at + len(phrase.split())] == phrase.split())
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
