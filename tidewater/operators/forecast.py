"""Weekly demand forecasting: features, a time holdout, boosted trees, error
metrics and feature drift.

The model grain is one row per product category and ISO week, so the
training set grows with calendar time and the category list, not with order
lines: the heavy step is the distributed weekly aggregation of order lines,
after which MLlib fits gradient-boosted trees on the small weekly table.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.sql_twin import CLEAN, key_date
from tidewater.operators.kpis import demand_weekly
from tidewater.session import job_dir, work_dir
from tidewater.sources import store
from tidewater.sources.ingest import fingerprint
from tidewater.sources.tables import Tables

FEATURES = ("lag_1", "lag_2", "lag_4", "roll_mean_4", "week_of_year", "month", "category_code")
# Boosted-tree settings of the weekly demand model.
GBT_DEPTH, GBT_STEP, GBT_ROUNDS, GBT_SEED = 4, 0.08, 120, 42


def demand_features(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and week: units, revenue, orders, lags 1/2/4 and the mean
    of the four previous rows (rows, not calendar weeks), ISO week and month;
    the first four rows of each category (incomplete lags) are dropped."""
    weekly = demand_weekly(orders, products).groupBy("category_name", "week_start_date").agg(
        F.sum("units").cast("long").alias("units"), F.sum("revenue").alias("revenue"),
        F.sum("orders").cast("long").alias("orders"))
    by_cat = Window.partitionBy("category_name").orderBy("week_start_date")
    feats = weekly.select(
        "category_name", "week_start_date", "units", "revenue", "orders",
        F.lag("units", 1).over(by_cat).alias("lag_1"), F.lag("units", 2).over(by_cat).alias("lag_2"),
        F.lag("units", 4).over(by_cat).alias("lag_4"),
        F.when(F.count("units").over(by_cat.rowsBetween(-4, -1)) == 4,
               F.avg("units").over(by_cat.rowsBetween(-4, -1))).alias("roll_mean_4"),
        F.weekofyear("week_start_date").alias("week_of_year"), F.month("week_start_date").alias("month"))
    return feats.dropna(subset=["lag_1", "lag_2", "lag_4", "roll_mean_4"])


def time_holdout(features: DataFrame) -> DataFrame:
    """Add ``split`` ('train' / 'test' by week) and ``category_code`` (0-based
    position of the category among the sorted distinct names)."""
    weeks = features.select("week_start_date").distinct()
    # One row per calendar week: a bounded list, ranked newest first.
    ranked = weeks.select("week_start_date", F.row_number().over(
        Window.orderBy(F.col("week_start_date").desc())).alias("_pos"),
        F.count("*").over(Window.partitionBy()).alias("_n"))
    test_weeks = ranked.filter(F.col("_pos") <= F.when(F.col("_n") > 20, 16).otherwise(
        F.greatest(F.lit(4), F.floor(F.col("_n") / 5)))).select("week_start_date", F.lit("test").alias("_s"))
    # One row per category: as bounded as the product dimension.
    codes = features.select("category_name").distinct().select(
        "category_name", (F.row_number().over(Window.orderBy("category_name")) - 1).cast("int").alias("category_code"))
    return (features.join(F.broadcast(test_weeks), "week_start_date", "left").join(F.broadcast(codes), "category_name")
            .withColumn("split", F.coalesce(F.col("_s"), F.lit("train"))).drop("_s"))


def model_rows(t: Tables) -> DataFrame:
    """What the demand model reads of the holdout: ``units`` and the features by category and week.

    Order lines are aggregated once, as the split looks at the small weekly table several times, and
    their orders are not counted, which would shuffle every line.
    """
    work_dir(t.spark)
    weekly = demand_features(t.orders, t.products).select(
        "category_name", "week_start_date", "units", *(name for name in FEATURES if name != "category_code"))
    return time_holdout(weekly.checkpoint())


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")


def model_input(rows: DataFrame) -> DataFrame:
    """Feature columns as doubles with missing values as 0, plus the vector."""
    filled = rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES})
    return _assembler().transform(filled)


def fit_demand_model(holdout: DataFrame) -> GBTRegressionModel:
    train = model_input(holdout.filter(F.col("split") == "train")).withColumn("label", F.col("units").cast("double"))
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxDepth=GBT_DEPTH, stepSize=GBT_STEP,
                       maxIter=GBT_ROUNDS, seed=GBT_SEED, cacheNodeIds=True, checkpointInterval=10)
    return gbt.fit(train)


def predict_demand(model: GBTRegressionModel, rows: DataFrame) -> DataFrame:
    return model.transform(model_input(rows)).drop("features")


def lag1_predictions(holdout: DataFrame) -> DataFrame:
    """The naive baseline: next week's units equal this week's."""
    return holdout.filter(F.col("split") == "test").select(
        F.lit("lag1").alias("model"), "category_name", "week_start_date", "units",
        F.col("lag_1").cast("double").alias("prediction"))


def forecast_metrics(predictions: DataFrame) -> DataFrame:
    """Per model: n, MAE, RMSE, MAPE (units floored at 1), WAPE, the lag-1
    baseline's MAE and the lift over it in percent, null over a baseline without errors."""
    e = F.col("prediction") - F.col("units")
    g = predictions.groupBy("model").agg(
        F.count("*").alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.abs(e) / F.greatest(F.col("units"), F.lit(1))) * 100.0).alias("mape"),
        F.sum(F.abs(e)).alias("_abs"), F.sum("units").alias("_units"))
    # One row per model: a handful of rows.
    everyone = Window.partitionBy()
    lag1 = F.max(F.when(F.col("model") == "lag1", F.col("mae"))).over(everyone)
    return g.select("model", "n", "mae", "rmse", "mape",
                    F.when(F.col("_units") != 0, F.col("_abs") * 100.0 / F.col("_units")).alias("wape"),
                    lag1.alias("lag1_mae"),
                    (100.0 * (1.0 - F.try_divide("mae", lag1))).alias("lift"))


_FEATURE_CTES = CLEAN + f"""
, l AS (SELECT o.*, p.category_name, {key_date('order_date_key')} AS d
        FROM o JOIN dim_product p USING (product_key) WHERE order_date_key IS NOT NULL),
  dw AS (SELECT CAST(date_trunc('week', d) AS DATE) AS week_start_date, category_name, warehouse_key,
                sum(quantity) AS units, coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS revenue,
                count(DISTINCT order_id) AS orders
         FROM l WHERE d IS NOT NULL GROUP BY 1, 2, 3),
  w AS (SELECT category_name, week_start_date, CAST(sum(units) AS BIGINT) AS units, sum(revenue) AS revenue,
               CAST(sum(orders) AS BIGINT) AS orders FROM dw GROUP BY 1, 2),
  f AS (SELECT *, lag(units, 1) OVER (PARTITION BY category_name ORDER BY week_start_date) AS lag_1,
               lag(units, 2) OVER (PARTITION BY category_name ORDER BY week_start_date) AS lag_2,
               lag(units, 4) OVER (PARTITION BY category_name ORDER BY week_start_date) AS lag_4,
               avg(units) OVER (PARTITION BY category_name ORDER BY week_start_date
                                ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_mean_4,
               CAST(week(week_start_date) AS INTEGER) AS week_of_year,
               CAST(month(week_start_date) AS INTEGER) AS month FROM w),
  ff AS (SELECT * FROM f WHERE lag_4 IS NOT NULL)
"""

DEMAND_FEATURES_SQL = _FEATURE_CTES + "SELECT * FROM ff"

TIME_HOLDOUT_SQL = _FEATURE_CTES + """
, wk AS (SELECT week_start_date, row_number() OVER (ORDER BY week_start_date DESC) AS pos, count(*) OVER () AS n
         FROM (SELECT DISTINCT week_start_date FROM ff)),
  cc AS (SELECT category_name, CAST(row_number() OVER (ORDER BY category_name) - 1 AS INTEGER) AS category_code
         FROM (SELECT DISTINCT category_name FROM ff))
SELECT category_name, week_start_date,
       CASE WHEN pos <= CASE WHEN n > 20 THEN 16 ELSE greatest(4, n // 5) END THEN 'test' ELSE 'train' END AS split,
       category_code
FROM ff JOIN wk USING (week_start_date) JOIN cc USING (category_name)
"""


# ---------------------------------------------------------------- drift

PSI_FEATURES = ("units", "revenue", "lag_1")
PSI_QUANTILES = [i / 10 for i in range(11)]
PSI_MIN_VALUES = 20
PSI_ALERT = 0.2
PSI_FLOOR = 1e-6


def psi_drift(features: DataFrame, names=PSI_FEATURES) -> DataFrame:
    """Population stability of each feature, later weeks against earlier.

    The split week is the one at position n // 2 of the sorted distinct weeks.
    Bin edges are the reference deciles (linear interpolation); counts for
    every bin on both sides come from one aggregation pass per feature."""
    spark = features.sparkSession
    work_dir(spark)
    # The weekly table is small; checkpointing it once keeps the several small
    # actions below from re-aggregating the order lines each time.
    features = features.select("week_start_date", *names).checkpoint()
    weeks = features.select("week_start_date").distinct()
    pos = weeks.select("week_start_date", (F.row_number().over(Window.orderBy("week_start_date")) - 1).alias("p"),
                       F.count("*").over(Window.partitionBy()).alias("n"))
    mid_row = pos.filter(F.col("p") == F.floor(F.col("n") / 2)).select("week_start_date").first()
    out = []
    for name in names:
        v = F.col(name).cast("double")
        finite = features.select("week_start_date", v.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
        if mid_row is None:
            out.append((name, None, False))
            continue
        side = F.when(F.col("week_start_date") <= F.lit(mid_row[0]), "ref").otherwise("cur")
        tagged = finite.withColumn("side", side)
        head = tagged.agg(F.count_if(F.col("side") == "ref").alias("n_ref"),
                          F.count_if(F.col("side") == "cur").alias("n_cur"),
                          F.percentile(F.when(F.col("side") == "ref", F.col("v")), PSI_QUANTILES).alias("q")).first()
        if head["n_ref"] < PSI_MIN_VALUES or head["n_cur"] < PSI_MIN_VALUES:
            out.append((name, None, False))
            continue
        cuts = sorted(set(head["q"]))
        if len(cuts) < 3:
            out.append((name, 0.0, False))
            continue
        inner = cuts[1:-1]
        bin_of = sum((F.col("v") >= F.lit(c)).cast("int") for c in inner)
        ranged = tagged.filter((F.col("v") >= cuts[0]) & (F.col("v") <= cuts[-1])).withColumn("bin", bin_of)
        k = len(cuts) - 1
        counts = ranged.agg(*[F.count_if((F.col("side") == s) & (F.col("bin") == i)).alias(f"{s}{i}")
                              for s in ("ref", "cur") for i in range(k)]).first()
        e_tot = sum(counts[f"ref{i}"] for i in range(k))
        a_tot = sum(counts[f"cur{i}"] for i in range(k))
        psi = 0.0
        for i in range(k):
            e = max(counts[f"ref{i}"] / e_tot if e_tot else 0.0, PSI_FLOOR)
            a = max(counts[f"cur{i}"] / a_tot if a_tot else 0.0, PSI_FLOOR)
            psi += (a - e) * math.log(a / e)
        psi = _round_half_away(psi, 4)
        out.append((name, psi, psi > PSI_ALERT))
    return spark.createDataFrame(out, "feature string, psi double, flag boolean")


def _round_half_away(x: float, digits: int) -> float:
    scale = 10 ** digits
    return math.copysign(math.floor(abs(x) * scale + 0.5) / scale, x)


# ---------------------------------------------------------------- jobs


def _features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return demand_features(t.orders, t.products)


def demand_features_job(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)


def time_holdout_job(spark: SparkSession, root: str) -> DataFrame:
    return time_holdout(_features(spark, root)).select("category_name", "week_start_date", "split", "category_code")


def train_demand(spark: SparkSession, root: str, out: str) -> tuple[GBTRegressionModel, DataFrame]:
    """Fit on the training weeks, save the model under ``out``/model and the
    parameters and holdout metrics under ``out``/report; return the model and
    the test-week predictions of every model (the fitted one and lag-1)."""
    holdout = model_rows(Tables(spark, root)).checkpoint()
    model = fit_demand_model(holdout)
    model.save(f"{out}/model")
    holdout.select("category_name", "category_code").distinct().write.parquet(f"{out}/codes")
    test = holdout.filter(F.col("split") == "test")
    fitted = predict_demand(model, test).select(F.lit("gbt").alias("model"), "category_name", "week_start_date",
                                                "units", "prediction")
    preds = fitted.unionByName(lag1_predictions(holdout))
    preds.write.parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    params = {"max_depth": GBT_DEPTH, "learning_rate": GBT_STEP, "rounds": GBT_ROUNDS, "seed": GBT_SEED}
    report = forecast_metrics(preds).select(
        "model", F.lit(str(params)).alias("params"), "n", "mae", "rmse", "mape", "wape", "lift")
    report.write.parquet(f"{out}/report")
    return GBTRegressionModel.load(f"{out}/model"), preds


def saved_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The test-week predictions of the newest fit on the tables as they are now, fitting first when there is none."""
    t, base = Tables(spark, root), job_dir(spark, "demand_forecast")
    tables = ",".join(fingerprint(t.raw(name)) for name in ("fact_orders", "dim_product"))
    entry = store.latest_entry(spark, base, "forecast")
    if not entry or entry["tables"] != tables:
        out = job_dir(spark, "demand_forecast", fresh=True)
        train_demand(spark, root, out)
        entry = store.record(spark, base, "forecast", f"{out}/predictions", tables=tables)
    return spark.read.parquet(entry["path"])


def demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return saved_forecast(spark, root).filter(F.col("model") == "gbt").select(
        "category_name", "week_start_date", "units", "prediction")


def forecast_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_metrics(saved_forecast(spark, root))


def psi_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return psi_drift(_features(spark, root))

