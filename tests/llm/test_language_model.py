import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tidewater.llm import language_model
from tidewater.llm.language_model import PRIORS, language_model_report, language_model_scores


def by_hand(docs, held_out):
    """Each text's known tokens and both scores, from plain counts."""
    texts = {doc: [*"".join(c.lower() if c.isascii() else c for c in text or "").encode().split(), None]
             for doc, text in docs}
    one, two, three = Counter(), Counter(), Counter()
    for doc, words in texts.items():
        if not held_out(doc):
            one.update(words)
            two.update(zip([None, *words], words))
            three.update(zip([None, *words], words, words[1:]))
    n, kinds, found = sum(one.values()), len(one), {}
    for doc, words in texts.items():
        root = [(one[w] + 1) / (n + kinds + 1) for w in words]
        pairs = list(zip([None, *words], words))
        arcs = [(two[pair] + PRIORS[0] * p) / (one[pair[0]] + PRIORS[0]) for pair, p in zip(pairs, root)]
        arcs[1:] = [(three[*pair, word] + PRIORS[1] * p) / (two[pair] + PRIORS[1])
                    for pair, word, p in zip(pairs, words[1:], arcs[1:])]
        found[doc] = (len(words), sum(one[w] > 0 for w in words), n, sum(map(math.log10, root)), sum(map(math.log10, arcs)))
    return found


def test_equals_plain_counts_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 900)
    chance = random.Random(2)
    words = [f"w{k}" for k in range(30)] + ["É", "The", "the", "a\x1cb"]
    docs = [(k, " ".join(chance.choices(words, k=chance.randrange(60)))) for k in range(80)]
    docs += [(80, None), (81, ""), (82, "unseen only here"), (83, "x " * 5000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("shard", F.lit("extra")).repartition(7)
    rows = language_model_scores(spark, frame, F.col("doc_id") % 4 == 2).collect()
    expected = by_hand(docs, lambda doc: doc % 4 == 2)
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 4 == 2, *expected[r.doc_id][:3])
        assert math.isclose(r.base_score, expected[r.doc_id][3], rel_tol=1e-9)
        assert math.isclose(r.score, expected[r.doc_id][4], rel_tol=1e-9)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    rows = language_model_scores(spark, docs, F.lit(False)).collect()
    assert len(rows) == 3 and len({r.score for r in rows}) == 1 and rows[0].train_tokens == 9
    assert language_model_scores(spark, docs.limit(0), F.lit(False)).count() == 0


def test_a_text_seen_in_training_is_likelier_than_its_words_in_another_order(spark):
    chance = random.Random(4)
    words = [f"w{k}" for k in range(40)]
    docs = [(k, " ".join(chance.choices(words, k=50))) for k in range(60)]
    seen = docs[0][1].split()
    docs += [(100, " ".join(seen)), (101, " ".join(chance.sample(seen, len(seen))))]
    unknown = F.when(F.col("doc_id") >= 100, F.lit(True))  # null for the others, which are learnt
    found = {r.doc_id: r for r in language_model_scores(
        spark, spark.createDataFrame(docs, "doc_id long, text string"), unknown).collect()}
    assert found[100].held_out and not found[0].held_out
    assert found[100].score > found[101].score + 10 and found[100].score == found[0].score


def test_longer_runs_predict_held_out_texts_better_than_single_words(spark, sf_mid):
    held = language_model_report(spark, sf_mid).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]
