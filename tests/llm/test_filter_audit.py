from itertools import permutations

from pyspark.sql import functions as F

from tidewater.llm.filter_audit import failure_counts, order_effects, text_filters


def test_equals_running_every_order(spark):
    rows = [(1, "a", "plain text"), (2, "a", "plain text"), (3, None, "plain text"), (4, "", None), (5, "b", ""),
            (6, "b", "Too LOUD & #1"), (7, "b", "Too LOUD & #1"), (8, "a", "w " * 250), (9, "a", " ".join(map(str, range(300)))),
            (10, "b", " ".join(map(str, range(300)))), (10, "b", " ".join(map(str, range(300)))), (11, "b", "ß" * 50 + "A")]
    labels = [(1, 1, 0), (2, 1, 0), (2, 0, 1), (7, None, 1), (10, 1, None), (99, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("version", F.lit("other"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = order_effects(failure_counts(docs, text_filters(), marks), "ABCDE").collect()

    def fails(letter, row):
        doc_id, _, text = row
        text = text or ""
        words = text.split()
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
                "E": any(d < doc_id and (t or "") == text for d, _, t in rows)}[letter]

    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    expected, shapley = {}, {}
    for part in {s or "" for _, s, _ in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if (r[1] or "") == part]
            everything = left
            for step, letter in enumerate(order, 1):
                removed = [r for r in left if fails(letter, r)]
                gone = [r for r in everything if r not in left and fails(letter, r)]
                only = [r for r in everything if [x for x in "ABCDE" if fails(x, r)] == [letter]]
                left = [r for r in left if r not in removed]
                expected[part, "".join(order), step] = (
                    len(left), len(removed), len(gone), len(only), sum(r[0] in good for r in removed),
                    sum(r[0] in toxic for r in removed))
                shapley[part, letter] = shapley.get((part, letter), 0) + len(removed)
    assert len(found) == len(expected) == 3 * 600
    for r in found:
        assert tuple(r)[3:-1] == expected[r.part, r.filter_order, r.step], r
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_rows_without_an_id_repeat_nothing(spark):
    docs = spark.createDataFrame([(None, "s", "x"), (None, "s", "x"), (3, "s", "x")], "doc_id long, source string, text string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = failure_counts(docs, {}, marks)
    assert {(r.fails, r.docs) for r in counts.collect()} == {(0, 3)}
    assert order_effects(failure_counts(docs.limit(0), {}, marks), "E").count() == 0
