import os

import numpy as np

from tidewater.llm.quality import FactorisationMachine, features, fit_quality, quality_report, quality_score


def test_score_equals_the_sum_over_all_pairs():
    machine = FactorisationMachine(buckets=1 << 16, factors=3, seed=1)
    machine.table[:, 0] = np.random.default_rng(2).normal(size=1 << 16)
    found = features(b"one two, three\nfour four")
    values = np.ones(len(found))
    values[10:] = 1 / np.sqrt(len(found) - 10)
    rows = machine.table[found].astype(float)
    total = (rows[:, 0] * values).sum()
    for i in range(len(found)):
        for j in range(i):
            total += values[i] * values[j] * (rows[i, 1:] @ rows[j, 1:])
    assert abs(machine.score(found) - 1 / (1 + np.exp(-total))) < 1e-5


def test_held_out_documents_are_told_apart(spark, sf_mid):
    scored = quality_report(spark, sf_mid.replace("sf0.01", "sf0.1"))
    labels = spark.read.parquet(os.path.join(sf_mid.replace("sf0.01", "sf0.1"), "labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    assert len(good) > 100 and len(bad) > 50
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.2


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (3, "x" * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality long")
    machine = fit_quality(spark, docs, labels)
    assert [r[0] for r in docs.select(quality_score(spark, "text", machine)).collect()] == [0.5] * 4
    assert docs.limit(0).select(quality_score(spark, "text", machine)).count() == 0


def test_metadata_tells_apart_texts_that_are_alike(spark):
    docs = spark.createDataFrame([(k, "the same words", ("blog", None)[k % 2]) for k in range(300)],
                                 "doc_id long, text string, site string")
    labels = docs.selectExpr("doc_id", "cast(site is null as int) as quality")
    machine = fit_quality(spark, docs, labels, metadata=["site"])
    scores = {r.site: r.score for r in docs.select("site", quality_score(spark, "text", machine).alias("score")).collect()}
    assert scores[None] > 0.8 and scores["blog"] < 0.2
    plain = fit_quality(spark, docs, labels)
    assert len({r[0] for r in docs.select(quality_score(spark, "text", plain)).collect()}) == 1
