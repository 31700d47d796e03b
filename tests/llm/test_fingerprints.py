import random
import re

from pyspark.sql import functions as F

from tidewater.llm.fingerprints import NEAR, digest, likeness, near_copies, signatures, spots


def by_hand(text, anchors, chain):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    found = set()
    for at, word in enumerate(words[:-1]):
        content = [w for w in words[at + 1:] if w not in anchors]
        if word in anchors and words[at + 1] not in anchors and len(content) >= chain:
            found.add("".join(content[:chain]))
    return found


def test_chains_follow_common_words(spark):
    anchors = ["the", "of", "a", "thé"]
    texts = ["The quick brown fox, of the lazy dog of a man", "the", "other of", "of x", "A B the_C thé Dé of e",
             "theory often the ofx a the end of time " * 50]
    for chain in (1, 2, 3):
        frame = spark.createDataFrame([(t,) for t in texts], "text string")
        rows = frame.select("text", F.size(spots(F.col("text"), anchors, chain)).alias("n"))
        for text, n in rows.collect():
            assert n == max(1, len(by_hand(text, anchors, chain))), (text[:40], chain)


def test_likeness(spark):
    sets = spark.createDataFrame([([1, 2, 3], [2, 3, 4, 5]), ([1], [1]), ([1], [2])], "a array<long>, b array<long>")
    assert [r[0] for r in sets.select(likeness(F.col("a"), F.col("b"))).collect()] == [0.4, 1.0, 0.0]
    assert [r[0] for r in sets.select(likeness(F.col("a"), F.col("b"), 0.8)).collect()] == [0.0, 1.0, 0.0]


def test_odd_texts_have_fingerprints(spark):
    texts = [None, "", "?", "the cat sat", "The CAT, sat!", "the cat " * 40_000]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in frame.select(digest(spots(F.col("text")))).collect()]
    assert found[0] == found[1] != found[2] and found[3] == found[4] != found[5]
    assert frame.limit(0).select(spots(F.col("text"))).count() == 0


def test_edited_texts_with_few_common_words_stay_alike(spark):
    table = "\n".join(f"row{k} | item{k} | {k * 37}" for k in range(40))
    prose = "The lamp was on the table and a man sat by the door, for it had begun to rain in the town. " * 3
    polish = "Wczoraj wieczorem padał deszcz, dlatego zostaliśmy w domu i czytaliśmy stare książki."
    pairs = [(table, table.replace("item7 ", "thing ")), (table, table[:len(table) * 2 // 3] + prose),
             (polish, polish.replace("stare", "nowe")), ("Red lamp", "Red lamps"), ("to be or not", "to be or else")]
    frame = spark.createDataFrame(pairs, "a string, b string")
    found = frame.select(likeness(signatures(F.col("a")), signatures(F.col("b")))).collect()
    assert all(0 < row[0] < 1 for row in found), found


def test_signatures_of_texts_with_enough_common_words_are_their_spots(spark):
    prose = "The lamp was on the table and a man sat by the door, for it had begun to rain in the town. " * 3
    row = spark.createDataFrame([(prose + "home | news | sport",)], "text string").select(
        signatures(F.col("text")), spots(F.col("text"))).first()
    assert row[0] == row[1]
    odd = spark.createDataFrame([(None,), ("",), ("?",), ("!",)], "text string").select(signatures(F.col("text"))).collect()
    assert odd[0] == odd[1] and len({tuple(r[0]) for r in odd}) == 3 and all(len(r[0]) == 1 for r in odd)


def test_near_copies_are_the_classes_of_all_pairs(spark):
    chance = random.Random(5)
    vocabulary = [f"word{k}" for k in range(300)]
    docs = []
    for _ in range(12):  # chains of edits, whose ends are no near copies of each other
        words = [w for _ in range(40) for w in ("the", *chance.choices(vocabulary, k=2))]
        for _ in range(chance.randrange(1, 9)):
            docs.append(" ".join(words))
            for _ in range(chance.randrange(4)):
                words[3 * chance.randrange(len(words) // 3) + 1] = chance.choice(vocabulary)
            words = words[:len(words) - 3 * chance.randrange(4)]
    docs += [None, "", "?", "one two", docs[0], docs[0] + " home"]
    order = chance.sample(range(len(docs)), len(docs))
    rows = [(order[k], text) for k, text in enumerate(docs)] + [(None, docs[0]), (order[3], docs[3])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("root", F.lit("extra"))
    sets = [set(r[0]) for r in frame.select(signatures(F.col("text"))).collect()]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= NEAR:
                label = [label[b] if own == label[a] else own for own in label]
    least = {own: min(doc for (doc, _), other in zip(rows, label) if other == own and doc is not None) for own in label}
    found = sorted((r.doc_id is None, r.doc_id, r.class_id) for r in near_copies(spark, frame).collect())
    assert found == sorted((doc is None, doc, least[own]) for (doc, _), own in zip(rows, label))
    assert 12 < len(set(label)) < len(rows) - 20
    assert near_copies(spark, frame.limit(0)).count() == 0
