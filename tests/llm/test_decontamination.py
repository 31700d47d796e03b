import random
import re

from tidewater.llm.decontamination import benchmark_matches, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(text, items, window):
    """Hit word positions and items found, by comparing every window with every place."""
    found, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for at in range(len(item) - size + 1 if item else 0):
            for place in range(len(found) - size + 1):
                if found[place:place + size] == item[at:at + size]:
                    hit |= set(range(place, place + size))
                    ids.add(item_id)
    return hit, ids


def found(spark, texts, items, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = docs.select("doc_id", benchmark_matches(spark, "text", benchmark, **options).alias("m")).collect()
    return {r.doc_id: r.m for r in rows}


def check(spark, texts, items, window, **options):
    for doc, match in found(spark, texts, items, window=window, **options).items():
        hit, ids = by_hand(texts[doc], items, window)
        spans = {w for s in match.spans for w in range(s.start, s.start + s.n_words)}
        assert (match.n_words, spans, {i.item_id for i in match["items"]}) == (len(words(texts[doc])), hit, ids)
        for i in match["items"]:
            there = words(texts[doc])[i.start:i.start + i.n_words]
            assert any(k == i.item_id and " ".join(there) in " ".join(words(t)) for k, t in items)


def test_equals_comparing_every_window_with_every_place(spark):
    chance = random.Random(5)
    draw = lambda n: " ".join(chance.choice(["a", "B", "é!", "d", "e-f"]) for _ in range(n))
    texts = [draw(chance.randrange(60)) for _ in range(40)] + [None, "", "a " * 500, "a, a", "ß" * 5000]
    items = [(k, draw(chance.randrange(12))) for k in range(12)] + [(12, None), (13, ""), (3, "a d"), (14, "a " * 9)]
    check(spark, texts, items, 4)
    check(spark, texts, items, 4, block_bytes=90)


def test_longest_match_and_its_place(spark):
    match = found(spark, ["x a b c d y a b c"], [(7, "q a b c d e")], window=3)[0]
    assert [tuple(i) for i in match["items"]] == [(7, 1, 4)]
    assert [tuple(s) for s in match.spans] == [(1, 4), (6, 3)]


def test_no_items_and_items_without_an_id(spark):
    assert found(spark, ["a b"], [])[0].spans == []
    match = found(spark, ["a b"], [(None, "a")])[0]
    assert [tuple(i) for i in match["items"]] == [(None, 0, 1)]


def test_removal_keeps_columns_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", 9), (2, "x", 8), (2, "x", 8), (None, None, 7)],
                                 "doc_id long, text string, found long")
    benchmark = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    kept = remove_contaminated(spark, docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.found for r in kept.collect()) == [7, 8, 8]
    assert remove_contaminated(spark, docs.limit(0), benchmark).count() == 0
