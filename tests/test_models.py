import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from tidewater.operators import forecast, risk
from tidewater.plans import models
from tidewater.sources.tables import Tables


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize("name,module", [
    ("demand_features", forecast), ("time_holdout", forecast), ("anomaly_features", risk),
    ("churn_features", risk), ("stockout_features", risk), ("classifier_metrics", risk)])
def test_feature_tables_match_sql(spark, sf_mid, odd_root, which, name, module):
    root = sf_mid if which == "mid" else odd_root
    assert_same(getattr(module, f"{name}_job")(spark, root), duck(root, getattr(module, f"{name.upper()}_SQL")))


def _brute_auc(y, p):
    pos = [pi for yi, pi in zip(y, p) if yi == 1]
    neg = [pi for yi, pi in zip(y, p) if yi != 1]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_classifier_metrics_brute_force(spark):
    # Made-up labels and scores with ties across classes and at the 0.5 cut.
    y = [1, 0, 1, 1, 0, 0, 1, 0, 0, 1]
    p = [0.9, 0.9, 0.5, 0.2, 0.5, 0.1, 0.7, 0.3, 0.3, 0.3]
    df = spark.createDataFrame(list(zip(y, p)), "label int, probability double")
    got = risk.classifier_metrics(df).first()
    tp = sum(1 for a, b in zip(y, p) if a == 1 and b >= 0.5)
    fp = sum(1 for a, b in zip(y, p) if a != 1 and b >= 0.5)
    prec, rec = tp / (tp + fp), tp / sum(y)
    assert got["n"] == 10
    assert got["auc"] == pytest.approx(round(_brute_auc(y, p), 4))
    assert got["precision"] == pytest.approx(round(prec, 4))
    assert got["recall"] == pytest.approx(round(rec, 4))
    assert got["f1"] == pytest.approx(round(2 * prec * rec / (prec + rec), 4))
    one = risk.classifier_metrics(spark.createDataFrame([(1, 0.2), (1, 0.7)], "label int, probability double")).first()
    assert one["auc"] is None and one["precision"] == 1.0 and one["recall"] == 0.5


def test_forecast_metrics_lag1_row(spark):
    # Made-up test weeks: one with zero units to exercise the floor of 1.
    rows = [("lag1", 10, 8.0), ("lag1", 0, 2.0), ("lag1", 5, 5.0), ("gbt", 10, 9.0), ("gbt", 0, 1.0), ("gbt", 5, 6.0)]
    df = spark.createDataFrame(rows, "model string, units long, prediction double")
    got = {r["model"]: r for r in forecast.forecast_metrics(df).collect()}
    e = np.array([-2.0, 2.0, 0.0])
    assert got["lag1"]["mae"] == pytest.approx(np.abs(e).mean())
    assert got["lag1"]["rmse"] == pytest.approx(math.sqrt((e ** 2).mean()))
    assert got["lag1"]["mape"] == pytest.approx(100 * np.mean(np.abs(e) / np.maximum([10, 0, 5], 1)))
    assert got["lag1"]["wape"] == pytest.approx(100 * 4 / 15)
    assert got["lag1"]["lift"] == 0.0
    assert got["gbt"]["lift"] == pytest.approx(100 * (1 - 1.0 / (4 / 3)))


def test_no_lift_over_a_perfect_baseline(spark):
    rows = [("lag1", 4, 4.0), ("gbt", 4, 5.0)]  # made up for the test
    df = spark.createDataFrame(rows, "model string, units long, prediction double")
    assert {r["model"]: r["lift"] for r in forecast.forecast_metrics(df).collect()} == {"lag1": None, "gbt": None}


def _brute_psi(ref, cur):
    ref, cur = np.asarray(ref, float), np.asarray(cur, float)
    cuts = np.unique(np.quantile(ref, np.linspace(0, 1, 11)))
    if len(cuts) < 3:
        return 0.0
    def shares(v):
        v = v[(v >= cuts[0]) & (v <= cuts[-1])]
        idx = np.searchsorted(cuts[1:-1], v, side="right")
        c = np.bincount(idx, minlength=len(cuts) - 1) / max(len(v), 1)
        return np.maximum(c, 1e-6)
    e, a = shares(ref), shares(cur)
    return round(float(np.sum((a - e) * np.log(a / e))), 4)


def test_psi_matches_brute_force(spark, sf_mid):
    feats = forecast.demand_features_job(spark, sf_mid)
    got = {r["feature"]: r["psi"] for r in forecast.psi_drift(feats).collect()}
    pdf = feats.toPandas()
    weeks = sorted(pdf.week_start_date.unique())
    mid = weeks[len(weeks) // 2]
    for name in forecast.PSI_FEATURES:
        v = pdf[name].astype(float)
        ref, cur = v[pdf.week_start_date <= mid].dropna(), v[pdf.week_start_date > mid].dropna()
        assert got[name] == pytest.approx(_brute_psi(ref, cur), abs=1e-4)


def test_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(3)
    # Made-up standardised features: a tight cloud plus five far points.
    base = rng.normal(0, 1, size=(600, 5))
    base[:5] = 8.0
    pdf = pd.DataFrame(base, columns=list(risk.ANOMALY_Z))
    pdf.insert(0, "warehouse_key", np.arange(600))
    pdf.insert(1, "week_start_date", pd.Timestamp("2024-01-01").date())
    rows = spark.createDataFrame(pdf)
    forest = risk.fit_forest(rows, ["warehouse_key", "week_start_date"], list(risk.ANOMALY_Z))
    sizes = forest.groupBy("tree").agg(F.max("sample_size").alias("s")).toPandas()
    assert len(sizes) == risk.FOREST_TREES and (sizes.s == risk.FOREST_SAMPLE).all()
    table = risk.anomaly_score_table(risk.score_forest(rows, forest, list(risk.ANOMALY_Z)))
    top = risk.top_anomalies(table, 5).toPandas()
    assert set(top.warehouse_key) == {0, 1, 2, 3, 4}
    assert top["rank"].tolist() == [1, 2, 3, 4, 5] and top.anomalous.all()
    share = table.agg(F.avg(F.col("anomalous").cast("double"))).first()[0]
    assert 0.03 <= share <= 0.07


def test_refresh_then_score_every_row_once(spark, sf_small, tmp_path):
    run = str(tmp_path / "runs" / "run-a")
    report = models.refresh_models(spark, sf_small, run).toPandas()
    assert {"demand_gbt", "demand_lag1", "churn_kept", "churn_leaky", "anomaly"} <= set(report.component)
    scored = models.score_rows(spark, sf_small, run).toPandas()
    assert not scored.duplicated(["model", "row_id"]).any()
    counts = scored.groupby("model").size().to_dict()
    assert counts["demand"] == forecast.demand_features_job(spark, sf_small).count()
    assert counts["churn"] == risk.churn_features_job(spark, sf_small).count()
    churn = scored[scored.model.isin(["churn", "stockout"])]
    assert churn.score.between(0, 1).all()
    imp = models.feature_importance(spark, run).toPandas()
    for _, g in imp.groupby("model"):
        assert g.importance.min() >= 0 and g.importance.sum() == pytest.approx(1.0)
    leaky = report[(report.component == "churn_leaky") & (report.metric == "auc")].value
    assert leaky.isna().all() or (leaky >= 0.99).all()


def test_split_takes_the_same_share_of_every_class(spark):
    from tidewater.operators.risk import stratified_split
    rows = [(k, int(k % 10 == 0)) for k in range(1000)] + [(2000, None)]
    split = stratified_split(spark.createDataFrame(rows, "k long, label int"), "k", "label", 0.25)
    test = {r.label: r["count"] for r in split.where("split = 'test'").groupBy("label").count().collect()}
    assert abs(test[0] - 225) <= 1 and abs(test[1] - 25) <= 1 and split.count() == len(rows)


def test_shuffling_deals_every_value_anew_and_leaves_the_rest(spark):
    from tidewater.plans.models import with_shuffled
    rows = spark.range(500).selectExpr("id", "id as a", "id * 2 as b", "7 as c").repartition(5)
    found = with_shuffled(rows, ("a", "b", "c")).toPandas()
    assert found.groupby("shuffled", dropna=False).size().tolist() == [500] * 4
    for name in ("a", "b", "c"):
        own = found[found.shuffled == name]
        assert sorted(own[name]) == sorted(found[found.shuffled.isna()][name])
        others = {"a": own.id, "b": own.id * 2, "c": 7}
        assert all((own[other] == value).all() for other, value in others.items() if other != name)
    moved = found[found.shuffled == "a"]
    assert (moved.a != moved.id).all() and moved.sort_values("id").a.diff().nunique() > 50


def test_importance_and_stale_runs(spark, sf_small, tmp_path, monkeypatch):
    import shutil

    from tidewater.plans import models
    root = str(tmp_path / "tables")
    shutil.copytree(sf_small, root, copy_function=shutil.copyfile)  # the tables may be read-only
    run = models.latest_run(spark, root)
    assert models.latest_run(spark, root) == run
    found = models.permutation_importance(spark, root, run).toPandas()
    assert found.groupby("model").size().to_dict() == {"churn": 5, "demand": 7, "stockout": 7}
    assert (found.groupby("model").baseline.nunique() <= 1).all()
    assert found[found.model == "demand"].importance.max() > 0
    none = models.permutation_importance(spark, root, str(tmp_path / "no run"))
    assert none.count() == 19 and none.where("baseline is not null or importance is not null").count() == 0
    products = spark.read.parquet(f"{root}/dim_product.parquet").limit(5).toPandas()
    products.to_parquet(f"{root}/dim_product.parquet")
    monkeypatch.setattr(models, "refresh_models", lambda *_: None)  # fitting again is not what this is about
    assert models.latest_run(spark, root) != run


def test_the_demand_model_does_not_count_orders(spark, sf_small, monkeypatch):
    """Its rows are those of the holdout, and no shuffle on the way to them goes by order."""
    t, plans = Tables(spark, sf_small), []
    checkpoint = type(t.orders).checkpoint

    def seen(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args)

    monkeypatch.setattr(type(t.orders), "checkpoint", seen)
    rows = forecast.model_rows(t)
    assert len(plans) == 1 and "order_id" not in plans[0]
    whole = forecast.time_holdout(forecast.demand_features(t.orders, t.products)).select(*rows.columns)
    assert rows.count() == whole.count() and not rows.exceptAll(whole).count()


def test_anomaly_training_aggregates_the_lines_once(spark, sf_mid, tmp_path):
    features = risk.anomaly_features(Tables(spark, sf_mid).orders)
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    n = features.count()
    risk.train_anomaly(features.repartition(1).mapInArrow(counted, features.schema), str(tmp_path))
    assert n and reads.value <= 2 * n  # a checkpoint reads its rows twice
