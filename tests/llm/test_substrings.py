import random

import pytest

from tidewater.llm import substrings
from tidewater.llm.substrings import remove_repeats


def by_hand(docs, window):
    """Words left, from a table of every window's first document."""
    first, left = {}, {}
    texts = {doc: (text or "").split() for doc, text in docs}
    for doc in sorted(texts):
        for at in range(len(texts[doc]) - window + 1):
            first.setdefault(tuple(texts[doc][at:at + window]), doc)
    for doc, words in texts.items():
        gone = {k for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] < doc
                for k in range(at, at + window)}
        left[doc] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return left


def passages(seed):
    chance = random.Random(seed)
    common = [[chance.choice("abcdefgh") + chance.choice("xyzü") for _ in range(30)] for _ in range(4)]
    for doc in range(120):
        words = []
        for _ in range(chance.randrange(4)):
            part = chance.choice(common)
            words += part[chance.randrange(8):] if chance.random() < 0.8 else [chance.choice("pq")] * chance.randrange(40)
            words += [f"w{chance.randrange(99)}"] * chance.randrange(3)
        yield doc * 3 - 50, " ".join(words)


@pytest.mark.parametrize("seed, turns", [(1, 400_000), (2, 50)])
def test_equals_a_table_of_all_windows(spark, monkeypatch, seed, turns):
    monkeypatch.setattr(substrings, "SORTED_WINDOWS", turns)
    docs = [*passages(seed), (1000, None), (1001, ""), (1002, "a " * 3000), (1003, "a " * 2000)]
    rows = remove_repeats(spark, spark.createDataFrame(docs, "doc_id long, text string"), window=12, run=3).collect()
    assert {r.doc_id: tuple(r.repeats) for r in rows} == by_hand(docs, 12)
    assert sum(r.repeats.n_removed for r in rows) > 1000


def test_turns_of_sorting_do_not_change_the_result(monkeypatch):
    strings = [b"a b c d e", b"x b c d y", b"b c d"]
    whole = [list(map(int, found)) for found in substrings._first_docs(strings, [5, 3, 9], 3)]
    monkeypatch.setattr(substrings, "SORTED_WINDOWS", 2)
    assert whole == [[5, 3, 5], [3, 3, 3], [3]]
    assert [list(map(int, found)) for found in substrings._first_docs(strings, [5, 3, 9], 3)] == whole


def test_repeated_ids_missing_ids_and_other_columns(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (2, text, 6), (2, "short", 7), (None, text, 8)],
                                 "doc_id long, text string, repeats long")
    rows = remove_repeats(spark, docs.withColumnRenamed("repeats", "start")).collect()
    assert sorted((r.start, r.repeats.n_removed) for r in rows) == [(5, 0), (5, 0), (6, 60), (7, 0), (8, 0)]
    assert remove_repeats(spark, docs.limit(0)).count() == 0
