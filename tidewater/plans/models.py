"""Model lifecycle: retrain every model, score new rows with the saved
models, report feature importance and record each training run.

``refresh_models`` is the training entry point: it fits the weekly demand
forecaster, the anomaly forest, the churn classifier and the stockout
classifier, saves them under one run folder, scores feature drift and writes
a long run report (component, metric, value).  ``score_rows`` loads the saved
models back from that folder, so scoring never depends on objects kept in
memory by the training run.
"""

from __future__ import annotations

import os
import random
import uuid

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import forecast, risk
from tidewater.session import job_dir
from tidewater.sources import store
from tidewater.sources.ingest import fingerprint
from tidewater.sources.tables import Tables


def refresh_models(spark: SparkSession, root: str, run_dir: str) -> DataFrame:
    """Retrain all four models under ``run_dir`` and return the run report."""
    t = Tables(spark, root)
    run_id = os.path.basename(run_dir.rstrip("/"))
    _, preds = forecast.train_demand(spark, root, f"{run_dir}/demand")
    demand = forecast.forecast_metrics(preds).select(
        F.concat(F.lit("demand_"), "model").alias("component"),
        F.explode(F.map_from_arrays(F.array(*[F.lit(c) for c in ("mae", "rmse", "mape", "wape", "lift")]),
                                    F.array("mae", "rmse", "mape", "wape", "lift"))).alias("metric", "value"))
    scores = risk.train_anomaly(risk.anomaly_features(t.orders), f"{run_dir}/models")
    anomaly = scores.agg(F.count("*").cast("double").alias("rows"),
                         F.avg(F.col("anomalous").cast("double")).alias("anomalous_share")).select(
        F.lit("anomaly").alias("component"), F.explode(F.map_from_arrays(
            F.array(F.lit("rows"), F.lit("anomalous_share")), F.array("rows", "anomalous_share"))).alias(
            "metric", "value"))
    churn = risk.train_churn(risk.churn_features(t.orders, t.customers), f"{run_dir}/models")
    churn_long = _long(churn, "model", "churn_", ("auc", "precision", "recall", "f1", "positive_rate"))
    stock = risk.train_stockout(risk.stockout_features(t.inventory, t.products), f"{run_dir}/models")
    stock_long = _long(stock.withColumn("model", F.lit("")), "model", "stockout", ("auc", "precision", "recall", "f1"))
    drift = forecast.psi_drift(forecast.demand_features(t.orders, t.products)).select(
        F.concat(F.lit("drift_"), "feature").alias("component"), F.lit("psi").alias("metric"), "psi")
    report = (demand.unionByName(anomaly).unionByName(churn_long).unionByName(stock_long)
              .unionByName(drift.withColumnRenamed("psi", "value"))
              .select(F.lit(run_id).alias("run_id"), "component", "metric", F.col("value").cast("double")))
    entry = store.publish(report, os.path.dirname(run_dir.rstrip("/")), "run_report", run=run_id)
    return spark.read.parquet(entry["path"])


def _long(df: DataFrame, name_col: str, prefix: str, metrics) -> DataFrame:
    return df.select(F.concat(F.lit(prefix), F.col(name_col)).alias("component"), F.explode(F.map_from_arrays(
        F.array(*[F.lit(m) for m in metrics]), F.array(*[F.col(m).cast("double") for m in metrics]))).alias(
        "metric", "value"))


def _exists(spark: SparkSession, path: str) -> bool:
    return store.path_exists(spark, path)


def score_rows(spark: SparkSession, root: str, run_dir: str) -> DataFrame:
    """Score the current feature rows with the models saved under ``run_dir``:
    one row per input row and model (model, row_id, score).  A model that the
    run did not save, for want of two classes, has one row without a score."""
    t = Tables(spark, root)
    out = []
    demand_path = f"{run_dir}/demand/model"
    if _exists(spark, demand_path):
        model = GBTRegressionModel.load(demand_path)
        feats = forecast.demand_features(t.orders, t.products)
        # Codes as fitted; a category unseen in training gets code 0.
        trained = spark.read.parquet(f"{run_dir}/demand/codes") if _exists(spark, f"{run_dir}/demand/codes") else None
        if trained is not None:
            feats = feats.join(F.broadcast(trained), "category_name", "left").withColumn(
                "category_code", F.coalesce("category_code", F.lit(0)))
        else:
            feats = forecast.time_holdout(feats)
        scored = forecast.predict_demand(model, feats)
        out.append(scored.select(F.lit("demand").alias("model"),
                                 F.concat_ws("|", "category_name", F.col("week_start_date").cast("string")).alias(
                                     "row_id"), F.col("prediction").alias("score")))
    forest_path = f"{run_dir}/models/anomaly_forest"
    if _exists(spark, forest_path):
        feats = risk.anomaly_features(t.orders)
        scored = risk.score_forest(feats, spark.read.parquet(forest_path), list(risk.ANOMALY_Z))
        out.append(scored.select(F.lit("anomaly").alias("model"), F.concat_ws(
            "|", F.col("warehouse_key").cast("string"), F.col("week_start_date").cast("string")).alias("row_id"),
            F.col("anomaly_score").alias("score")))
    churn_path = f"{run_dir}/models/churn_model"
    if _exists(spark, churn_path):
        model = GBTClassificationModel.load(churn_path)
        scored = risk.predict_probability(model, risk.churn_features(t.orders, t.customers), risk.CHURN_KEPT)
        out.append(scored.select(F.lit("churn").alias("model"), F.col("customer_key").cast("string").alias("row_id"),
                                 F.col("probability").alias("score")))
    stock_path = f"{run_dir}/models/stockout_model"
    if _exists(spark, stock_path):
        model = GBTClassificationModel.load(stock_path)
        scored = risk.predict_probability(model, risk.stockout_features(t.inventory, t.products),
                                          risk.STOCKOUT_FEATURES)
        out.append(scored.select(F.lit("stockout").alias("model"), F.col("product_key").cast("string").alias("row_id"),
                                 F.col("probability").alias("score")))
    saved = {"demand": demand_path, "anomaly": forest_path, "churn": churn_path, "stockout": stock_path}
    missing = [(name, None, None) for name, path in saved.items() if not _exists(spark, path)]
    result = spark.createDataFrame(missing, "model string, row_id string, score double")
    for df in out:
        result = result.unionByName(df)
    return result


def feature_importance(spark: SparkSession, run_dir: str) -> DataFrame:
    """Split-gain importance of each saved tree model, normalised to sum 1."""
    rows = []
    for name, path, cls, feats in (
            ("demand", f"{run_dir}/demand/model", GBTRegressionModel, forecast.FEATURES),
            ("churn", f"{run_dir}/models/churn_model", GBTClassificationModel, risk.CHURN_KEPT),
            ("stockout", f"{run_dir}/models/stockout_model", GBTClassificationModel, risk.STOCKOUT_FEATURES)):
        if not _exists(spark, path):
            continue
        imp = cls.load(path).featureImportances.toArray()
        total = float(imp.sum())
        for f, v in zip(feats, imp):
            rows.append((name, f, float(v) / total if total > 0 else 1.0 / len(feats)))
    return spark.createDataFrame(rows, "model string, feature string, importance double")


# ---------------------------------------------------------------- permutation importance


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` in a random order with ``position`` from 0: each partition counts on from those before it."""
    mixed = rows.withColumn("_by", F.rand(seed=11)).repartitionByRange("_by").sortWithinPartitions("_by").drop("_by").select(
        "*", F.monotonically_increasing_id().alias("_id")).checkpoint()
    part, within = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = mixed.groupBy(part.alias("_part")).count().select(  # one row for each partition
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return mixed.withColumn("_part", part).join(F.broadcast(sizes), "_part").withColumn(
        "position", F.col("_before") + within).drop("_id", "_part", "_before")


def with_shuffled(rows: DataFrame, features) -> DataFrame:
    """``rows`` once as they are (``shuffled`` is null), and once for each feature with its values dealt anew.

    Rows lie in a random order, and a feature takes its values from a number of rows further on, so every
    value is used once and no task has to hold or rank them all.
    """
    rows = _numbered(rows).checkpoint()
    n = rows.count()
    chance = random.Random(5)
    steps = F.array(*(F.struct(F.lit(name).alias("shuffled"), F.lit(chance.randrange(1, max(n, 2))).alias("step")) for name in features))
    givers = rows.select(F.col("position").alias("_giver"), F.struct(*features).alias("_given"))
    moved = rows.select("*", F.inline(steps)).withColumn("_giver", (F.col("position") + F.col("step")) % n).join(givers, "_giver")
    moved = moved.withColumns({name: F.when(F.col("shuffled") == name, F.col(f"_given.{name}")).otherwise(F.col(name))
                               for name in features})
    return rows.withColumn("shuffled", F.lit(None).cast("string")).unionByName(moved.drop("step", "_giver", "_given")).drop("position")


def _importance(model: str, features, metric: str, found: dict) -> list[tuple]:
    """Report rows of a model from its metric by shuffled feature; None is the baseline."""
    rows, sign = [], 1 if metric == "mae" else -1
    for name in features:
        a, b = found.get(None), found.get(name)
        rows.append((model, name, metric, a, b, None if a is None or b is None else sign * (b - a)))
    return rows


def permutation_importance(spark: SparkSession, root: str, run_dir: str) -> DataFrame:
    """How much the holdout metric of each model saved under ``run_dir`` worsens when one feature is shuffled.

    Every model and feature has a row; the numbers are null for a model that the run could not fit
    and for an AUC over test rows of one class.
    """
    t, out = Tables(spark, root), []
    path, found = f"{run_dir}/demand/model", {}
    if _exists(spark, path):
        test = forecast.model_rows(t).where("split = 'test'")
        scored = forecast.predict_demand(GBTRegressionModel.load(path), with_shuffled(test, forecast.FEATURES))
        error = F.round(F.avg(F.abs(F.col("prediction") - F.col("units"))), 9)  # the order of a sum shows beyond
        found = {r["shuffled"]: r["mae"] for r in scored.groupBy("shuffled").agg(error.alias("mae")).collect()}
    out += _importance("demand", forecast.FEATURES, "mae", found)
    for name, features, label, split in (
            ("churn", risk.CHURN_KEPT, "churned", lambda: risk.churn_split(risk.churn_features(t.orders, t.customers))),
            ("stockout", risk.STOCKOUT_FEATURES, "high_risk", lambda: risk.stockout_split(risk.stockout_features(t.inventory, t.products)))):
        path, found = f"{run_dir}/models/{name}_model", {}
        if _exists(spark, path):
            test = split().where("split = 'test'").select(label, *features)
            scored = risk.predict_probability(GBTClassificationModel.load(path), with_shuffled(test, features), features)
            scored = scored.select("shuffled", label, "probability").checkpoint()
            if scored.agg(F.count_distinct(label)).first()[0] == 2:
                found = {which: round(risk.exact_auc(scored.where(F.col("shuffled").eqNullSafe(F.lit(which))), label), 9)
                         for which in (None, *features)}
        out += _importance(name, features, "auc", found)
    return spark.createDataFrame(out, "model string, feature string, metric string, baseline double, shuffled double, importance double")


# ---------------------------------------------------------------- jobs


def _runs(spark: SparkSession, root: str) -> str:
    """The folder of the runs trained on the tables under ``root``, and on no others."""
    return job_dir(spark, f"model_runs/{uuid.uuid5(uuid.NAMESPACE_URL, root.rstrip('/')).hex}")


def _new_run(spark: SparkSession, root: str) -> str:
    return os.path.join(_runs(spark, root), f"run-{uuid.uuid4().hex[:12]}")


def _tables(spark: SparkSession, root: str) -> str:
    """The content of the tables that the models are fitted on."""
    t = Tables(spark, root)
    return ",".join(fingerprint(t.raw(name)) for name in ("fact_orders", "fact_inventory", "dim_customer", "dim_product"))


def latest_run(spark: SparkSession, root: str) -> str:
    """The folder of the newest training run on the tables as they are now, training one first when there is none."""
    tables = _tables(spark, root)
    entry = store.latest_entry(spark, _runs(spark, root), "trained")
    if entry is None or entry["tables"] != tables:
        run = _new_run(spark, root)
        refresh_models(spark, root, run)
        entry = store.record(spark, _runs(spark, root), "trained", run, tables=tables)
    return entry["path"]


def model_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    run, tables = _new_run(spark, root), _tables(spark, root)
    report = refresh_models(spark, root, run)
    store.record(spark, _runs(spark, root), "trained", run, tables=tables)
    return report


def batch_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    return score_rows(spark, root, latest_run(spark, root))


def feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_importance(spark, latest_run(spark, root))


def permutation_importance_job(spark: SparkSession, root: str) -> DataFrame:
    return permutation_importance(spark, root, latest_run(spark, root))
