"""Risk scoring: warehouse-week service anomalies, customer churn and product
stockout risk, plus binary classifier metrics.

Feature tables are built with grouped aggregations over the full fact
tables.  The classifiers are MLlib gradient-boosted trees.  Anomalies are
scored by an isolation forest (not part of MLlib), built here from Spark
pieces: each tree sees a bounded random sample of at most 256 rows drawn in
one pass by hashing, trees are grown per sample in ``applyInPandas``, and
every row is scored in ``mapInPandas`` against the small broadcast forest.
"""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.functions.columns import iso_week_start, key_to_date, sum0
from tidewater.functions.joins import product_attrs
from tidewater.functions.sql_twin import CLEAN, key_date
from tidewater.operators.kpis import customer_ltv, is_rev
from tidewater.session import job_dir, ship_package, work_dir
from tidewater.sources.tables import Tables

# ---------------------------------------------------------------- anomaly features

ANOMALY_MIN_LINES = 20
ANOMALY_RAW = ("otif", "late", "perfect", "revenue", "lines")
ANOMALY_Z = tuple(f"z_{c}" for c in ANOMALY_RAW)


def anomaly_features(orders: DataFrame) -> DataFrame:
    """Per warehouse and ISO week with at least 20 lines: OTIF, late and
    perfect-order rates, revenue and lines, each also as a z-score over all
    kept warehouse-weeks (population std; 0 when the std is 0)."""
    lines = orders.withColumn("week_start_date", iso_week_start(key_to_date("order_date_key"))).filter(
        F.col("week_start_date").isNotNull())
    g = lines.groupBy("warehouse_key", "week_start_date").agg(
        F.coalesce(F.avg("is_otif"), F.lit(0.0)).alias("otif"), F.coalesce(F.avg("is_late"), F.lit(0.0)).alias("late"),
        F.coalesce(F.avg("is_perfect_order"), F.lit(0.0)).alias("perfect"),
        sum0(F.sum(F.when(is_rev(), F.col("net_sales")))).alias("revenue"), F.count("*").alias("lines"))
    kept = g.filter(F.col("lines") >= ANOMALY_MIN_LINES)
    # One row of ten numbers: the location and scale of each feature.
    stats = kept.agg(*[F.avg(c).alias(f"m_{c}") for c in ANOMALY_RAW],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in ANOMALY_RAW]).first()
    z = {}
    for c in ANOMALY_RAW:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z[f"z_{c}"] = ((F.col(c) - F.lit(m)) / F.lit(s)) if s else F.lit(0.0)
    return kept.select("warehouse_key", "week_start_date", *ANOMALY_RAW,
                       *[z[k].cast("double").alias(k) for k in ANOMALY_Z])


ANOMALY_FEATURES_SQL = CLEAN + f"""
, g AS (SELECT warehouse_key, CAST(date_trunc('week', {key_date('order_date_key')}) AS DATE) AS week_start_date,
               coalesce(avg(is_otif), 0) AS otif, coalesce(avg(is_late), 0) AS late,
               coalesce(avg(is_perfect_order), 0) AS perfect,
               coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS revenue, count(*) AS lines
        FROM o WHERE {key_date('order_date_key')} IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20),
  st AS (SELECT avg(otif) AS mo, stddev_pop(otif) AS so, avg(late) AS ml, stddev_pop(late) AS sl,
               avg(perfect) AS mp, stddev_pop(perfect) AS sp, avg(revenue) AS mr, stddev_pop(revenue) AS sr,
               avg(lines) AS mn, stddev_pop(lines) AS sn FROM g)
SELECT g.*, CASE WHEN so > 0 THEN (otif - mo) / so ELSE 0 END AS z_otif,
       CASE WHEN sl > 0 THEN (late - ml) / sl ELSE 0 END AS z_late,
       CASE WHEN sp > 0 THEN (perfect - mp) / sp ELSE 0 END AS z_perfect,
       CASE WHEN sr > 0 THEN (revenue - mr) / sr ELSE 0 END AS z_revenue,
       CASE WHEN sn > 0 THEN (lines - mn) / sn ELSE 0 END AS z_lines
FROM g, st
"""

# ---------------------------------------------------------------- isolation forest

FOREST_TREES = 200
FOREST_SAMPLE = 256
FOREST_CONTAMINATION = 0.05
FOREST_SEED = 42
_EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """Mean unsuccessful-search path length in a random binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + _EULER) - 2.0 * (n - 1.0) / n


def _uniform(seed_cols: list, tree: F.Column) -> F.Column:
    """A deterministic uniform [0, 1) draw per row and tree."""
    h = F.xxhash64(*seed_cols, tree, F.lit(FOREST_SEED))
    return (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30))


def forest_samples(rows: DataFrame, key_cols: list[str], features: list[str], n_rows: int,
                   trees: int = FOREST_TREES, sample: int = FOREST_SAMPLE) -> DataFrame:
    """Per tree, the ``sample`` rows with the smallest draw, in one pass.

    Each row joins only the trees whose draw falls under p = 3 * sample / n,
    so each tree gets about 3 * sample candidates whatever the table size;
    the exact ``sample`` smallest are kept per tree."""
    p = min(1.0, 3.0 * sample / max(n_rows, 1))
    keys = [F.col(c) for c in key_cols]
    chosen = rows.select(*key_cols, *features, F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: _uniform(keys, t) < F.lit(p))).alias("tree"))
    chosen = chosen.withColumn("_u", _uniform(keys, F.col("tree")))
    ranked = chosen.withColumn("_r", F.row_number().over(
        Window.partitionBy("tree").orderBy("_u", *key_cols)))
    return ranked.filter(F.col("_r") <= sample).drop("_r", "_u")


def _grow(pdf: pd.DataFrame, features: list[str], height: int) -> pd.DataFrame:
    tree = int(pdf["tree"].iloc[0])
    rng = np.random.default_rng(FOREST_SEED * 100003 + tree)
    x = pdf[features].to_numpy(dtype=float)
    nodes = []  # (node, feature, threshold, left, right, value)

    def grow(idx: np.ndarray, depth: int) -> int:
        node = len(nodes)
        nodes.append(None)
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if depth >= height or len(idx) <= 1 or splittable.size == 0:
            nodes[node] = (node, -1, 0.0, -1, -1, depth + average_path(len(idx)))
            return node
        f = int(rng.choice(splittable))
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        left = grow(idx[go_left], depth + 1)
        right = grow(idx[~go_left], depth + 1)
        nodes[node] = (node, f, thr, left, right, 0.0)
        return node

    grow(np.arange(len(x)), 0)
    out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "value"])
    out.insert(0, "tree", tree)
    out.insert(len(out.columns), "sample_size", len(x))
    return out


FOREST_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, value double, "
                 "sample_size int")


def fit_forest(rows: DataFrame, key_cols: list[str], features: list[str]) -> DataFrame:
    """Grow the forest; one row per tree node (at most trees x 511 rows)."""
    ship_package(rows.sparkSession)
    n = rows.count()
    samples = forest_samples(rows, key_cols, features, n)
    height = int(math.ceil(math.log2(max(min(FOREST_SAMPLE, n), 2))))
    return samples.groupBy("tree").applyInPandas(lambda pdf: _grow(pdf, features, height), FOREST_SCHEMA)


def score_forest(rows: DataFrame, forest: DataFrame, features: list[str]) -> DataFrame:
    """Add ``anomaly_score`` = 2^(-mean path length / c(sample size)).

    The forest table is bounded by its parameters (trees x nodes), so it is
    collected once and broadcast to the scoring tasks."""
    spark = rows.sparkSession
    ship_package(spark)
    nodes = forest.orderBy("tree", "node").toPandas()
    trees = []
    for _, t in nodes.groupby("tree"):
        trees.append((t.feature.to_numpy(), t.threshold.to_numpy(), t.left.to_numpy(), t.right.to_numpy(),
                      t.value.to_numpy()))
    norm = average_path(float(nodes.sample_size.max())) if len(nodes) else 1.0
    shared = spark.sparkContext.broadcast((trees, norm))
    schema = StructType(rows.schema.fields + [StructField("anomaly_score", DoubleType())])

    def score(batches):
        forest_arrays, c = shared.value
        for pdf in batches:
            x = pdf[features].fillna(0.0).to_numpy(dtype=float)
            total = np.zeros(len(x))
            rows_idx = np.arange(len(x))
            for feat, thr, left, right, value in forest_arrays:
                at = np.zeros(len(x), dtype=int)
                while True:
                    inner = feat[at] >= 0
                    if not inner.any():
                        break
                    f = np.where(inner, feat[at], 0)
                    go_left = x[rows_idx, f] < thr[at]
                    at = np.where(inner, np.where(go_left, left[at], right[at]), at)
                total += value[at]
            mean_path = total / max(len(forest_arrays), 1)
            yield pdf.assign(anomaly_score=np.power(2.0, -mean_path / c) if c > 0 else 0.5)

    return rows.mapInPandas(score, schema)


def anomaly_score_table(scored: DataFrame) -> DataFrame:
    """Centre scores on their 95th percentile: about 5% of rows score above 0."""
    cut = scored.agg(F.percentile_approx("anomaly_score", 1.0 - FOREST_CONTAMINATION, 100000)).first()[0]
    score = F.col("anomaly_score") - F.lit(cut)
    return scored.select("warehouse_key", "week_start_date", score.alias("score"), (score > 0).alias("anomalous"))


def top_anomalies(table: DataFrame, k: int = 15) -> DataFrame:
    """The k highest-scoring warehouse-weeks, rank 1 highest."""
    top = table.orderBy(F.col("score").desc(), "warehouse_key", "week_start_date").limit(k)
    return top.select(F.row_number().over(Window.orderBy(
        F.col("score").desc(), "warehouse_key", "week_start_date")).cast("int").alias("rank"),
        "warehouse_key", "week_start_date", "score", "anomalous")


# ---------------------------------------------------------------- churn


CHURN_AFTER_DAYS = 180
CHURN_KEPT = ("frequency", "monetary", "tenure_days", "otif_mean", "late_mean")
CHURN_LEAKY = CHURN_KEPT + ("recency_days",)


def churn_features(orders: DataFrame, customers: DataFrame, as_of: datetime.date | None = None) -> DataFrame:
    """Per customer: orders, revenue, days since the last and the first order
    (as of the latest order date, unless given), mean OTIF and late rates, and
    the churn label (no order for more than 180 days)."""
    ltv = customer_ltv(orders, customers)
    dated = orders.filter(key_to_date("order_date_key").isNotNull())
    service = dated.groupBy("customer_key").agg(F.avg("is_otif").alias("otif_mean"),
                                                F.avg("is_late").alias("late_mean"))
    as_of = as_of or orders.agg(F.max(key_to_date("order_date_key"))).first()[0]
    recency = F.datediff(F.lit(as_of), "last_order")
    return ltv.join(service, "customer_key", "left").select(
        "customer_key", "frequency", "monetary", recency.alias("recency_days"),
        F.datediff(F.lit(as_of), "first_order").alias("tenure_days"), "otif_mean", "late_mean",
        (recency > CHURN_AFTER_DAYS).cast("int").alias("churned"))


_CHURN_CTES = CLEAN + f"""
, d AS (SELECT *, {key_date('order_date_key')} AS od FROM o),
  b AS (SELECT max(od) AS as_of FROM d),
  c AS (SELECT customer_key, count(DISTINCT order_id) AS frequency,
               coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS monetary,
               min(od) AS first_order, max(od) AS last_order, avg(is_otif) AS otif_mean, avg(is_late) AS late_mean
        FROM d WHERE order_date_key IS NOT NULL AND od IS NOT NULL GROUP BY 1),
  cf AS (SELECT c.customer_key, frequency, monetary,
                CAST(date_diff('day', last_order, as_of) AS INTEGER) AS recency_days,
                CAST(date_diff('day', first_order, as_of) AS INTEGER) AS tenure_days, otif_mean, late_mean,
                CASE WHEN date_diff('day', last_order, as_of) > 180 THEN 1 ELSE 0 END AS churned
         FROM c JOIN dim_customer USING (customer_key), b)
"""

CHURN_FEATURES_SQL = _CHURN_CTES + "SELECT * FROM cf"

CLASSIFIER_METRICS_SQL = _CHURN_CTES + """
, sc AS (SELECT churned AS y, least(1.0, tenure_days / 1000.0) AS p FROM cf),
  rk AS (SELECT y, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS r FROM sc),
  a AS (SELECT count(*) AS n, sum(y) AS np, sum(CASE WHEN y = 1 THEN r END) AS rs FROM rk),
  t AS (SELECT count(CASE WHEN y = 1 AND p >= 0.5 THEN 1 END) AS tp,
               count(CASE WHEN y <> 1 AND p >= 0.5 THEN 1 END) AS fp FROM sc),
  m AS (SELECT n, CASE WHEN np > 0 AND np < n THEN (rs - np * (np + 1) / 2.0) / (np * (n - np)) END AS auc,
               CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS pr,
               CASE WHEN np > 0 THEN tp / np ELSE 0 END AS rc FROM a, t)
SELECT n, round(auc, 4) AS auc, round(pr, 4) AS precision, round(rc, 4) AS recall,
       round(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END, 4) AS f1 FROM m
"""

# ---------------------------------------------------------------- stockout


STOCKOUT_FEATURES = ("avg_on_hand", "avg_demand", "avg_unfilled", "avg_backorder", "avg_safety", "coverage", "abc_code")


def stockout_features(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: stockout rate, mean on-hand, demand, unfilled, backorder
    and safety stock, coverage, ABC code, and ``high_risk`` (stockout rate at
    or above the median over products)."""
    g = (inventory.join(product_attrs(products, "abc_class"), "product_key")
         .groupBy("product_key", "abc_class")
         .agg(F.avg("stockout_flag").alias("stockout_rate"), F.avg("on_hand_units").alias("avg_on_hand"),
              F.avg("demand_units").alias("avg_demand"), F.avg("unfilled_units").alias("avg_unfilled"),
              F.avg("backorder_units").alias("avg_backorder"), F.avg("safety_stock_units").alias("avg_safety")))
    median = g.agg(F.median("stockout_rate")).first()[0]
    abc = (F.when(F.col("abc_class") == "A", 0).when(F.col("abc_class") == "B", 1)
           .when(F.col("abc_class") == "C", 2).otherwise(-1))
    return g.select("product_key", "abc_class", "stockout_rate", "avg_on_hand", "avg_demand", "avg_unfilled",
                    "avg_backorder", "avg_safety",
                    (F.col("avg_on_hand") / F.greatest(F.col("avg_demand"), F.lit(1e-6))).alias("coverage"),
                    abc.cast("int").alias("abc_code"),
                    (F.col("stockout_rate") >= F.lit(median)).cast("int").alias("high_risk"))


STOCKOUT_FEATURES_SQL = CLEAN + """
, g AS (SELECT product_key, p.abc_class, avg(stockout_flag) AS stockout_rate, avg(on_hand_units) AS avg_on_hand,
               avg(demand_units) AS avg_demand FROM inv JOIN dim_product p USING (product_key) GROUP BY 1, 2),
  m AS (SELECT median(stockout_rate) AS med FROM g)
SELECT product_key, abc_class, stockout_rate, avg_on_hand, avg_demand,
       avg_on_hand / greatest(avg_demand, 1e-6) AS coverage,
       CASE abc_class WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 ELSE -1 END AS abc_code,
       CASE WHEN stockout_rate >= med THEN 1 ELSE 0 END AS high_risk
FROM g, m
"""

# ---------------------------------------------------------------- classifiers


def exact_auc(scored: DataFrame, label: str = "label", probability: str = "probability") -> float:
    """The area under the ROC curve over all distinct scores, ties counting half."""
    return BinaryClassificationEvaluator(rawPredictionCol="_p", labelCol="_y", metricName="areaUnderROC", numBins=0).evaluate(
        scored.select(F.col(probability).cast("double").alias("_p"), F.col(label).cast("double").alias("_y")))


def classifier_metrics(scored: DataFrame, label: str = "label", probability: str = "probability") -> DataFrame:
    """One row: n, AUC (ties count half; null with one class), and precision,
    recall and F1 at probability >= 0.5 (0 on a zero division), 4 decimals."""
    spark = scored.sparkSession
    y, p = F.col(label), F.col(probability).cast("double")
    c = scored.agg(F.count("*").alias("n"), F.count_if(y == 1).alias("pos"),
                   F.count_if((y == 1) & (p >= 0.5)).alias("tp"), F.count_if((y != 1) & (p >= 0.5)).alias("fp")).first()
    n, pos, tp, fp = c["n"], c["pos"], c["tp"], c["fp"]
    auc = None
    if 0 < pos < n:
        auc = exact_auc(scored, label, probability)
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / pos if pos else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    rnd = (lambda v: None if v is None else math.copysign(math.floor(abs(v) * 1e4 + 0.5) / 1e4, v))
    return spark.createDataFrame([(n, rnd(auc), rnd(precision), rnd(recall), rnd(f1))],
                                 "n bigint, auc double, precision double, recall double, f1 double")


def stand_in_scores(churn: DataFrame) -> DataFrame:
    """Churn labels with tenure / 1000 (capped at 1) as a stand-in score."""
    return churn.select(F.col("churned").alias("label"),
                        F.least(F.lit(1.0), F.col("tenure_days") / 1000.0).alias("probability"))


def stratified_split(df: DataFrame, key: str, label: str, test_share: float, salt: int = 7) -> DataFrame:
    """Add ``split``: of every label class, the ``test_share`` with the lowest
    hash of the key is 'test'.  The cut is a quantile of the class's hashes, so
    no task ranks a whole class."""
    hashed = df.withColumn("_hash", F.xxhash64(F.col(key), F.lit(salt)))
    cuts = hashed.groupBy(F.col(label).alias("_label")).agg(
        F.percentile_approx("_hash", F.lit(test_share), F.lit(100_000)).alias("_cut"))
    return (hashed.join(cuts, F.col(label).eqNullSafe(F.col("_label")), "left")
            .withColumn("split", F.when(F.col("_hash") <= F.col("_cut"), "test").otherwise("train"))
            .drop("_hash", "_label", "_cut"))


def churn_split(churn: DataFrame) -> DataFrame:
    """A quarter of the customers are for testing."""
    return stratified_split(churn, "customer_key", "churned", 0.25)


def stockout_split(stock: DataFrame) -> DataFrame:
    """Three in ten products are for testing."""
    return stratified_split(stock, "product_key", "high_risk", 0.30)


def _vectors(df: DataFrame, features) -> DataFrame:
    filled = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features})
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(filled)


def fit_classifier(train: DataFrame, features, label: str, depth: int = 3) -> GBTClassificationModel:
    data = _vectors(train, features).withColumn("_label", F.col(label).cast("double"))
    return GBTClassifier(featuresCol="features", labelCol="_label", maxDepth=depth, seed=42).fit(data)


def predict_probability(model: GBTClassificationModel, rows: DataFrame, features) -> DataFrame:
    out = model.transform(_vectors(rows, features))
    return out.withColumn("probability", vector_to_array("probability")[1]).drop("features", "rawPrediction",
                                                                                 "prediction")


def _one_class(df: DataFrame, label: str) -> bool:
    return df.agg(F.count_distinct(label)).first()[0] < 2


def train_churn(churn: DataFrame, out: str) -> DataFrame:
    """Fit the kept and the leaky churn models on 75% of customers, save the
    kept model, write and return both models' test metrics."""
    spark = churn.sparkSession
    split = churn_split(churn).checkpoint()
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    rows = []
    for name, feats in (("kept", CHURN_KEPT), ("leaky", CHURN_LEAKY)):
        if _one_class(train, "churned"):
            m = None
        else:
            m = fit_classifier(train, feats, "churned")
            if name == "kept":
                m.save(f"{out}/churn_model")
        scored = (predict_probability(m, test, feats) if m is not None
                  else test.withColumn("probability", F.lit(None).cast("double")))
        metrics = classifier_metrics(scored.select(F.col("churned").alias("label"), "probability")).first()
        pos = test.agg(F.avg("churned")).first()[0]
        rows.append((name, metrics["n"], pos, metrics["auc"], metrics["precision"], metrics["recall"],
                     metrics["f1"]))
    report = spark.createDataFrame(rows, "model string, n_test bigint, positive_rate double, auc double, "
                                         "precision double, recall double, f1 double")
    report.write.parquet(f"{out}/churn_report")
    return spark.read.parquet(f"{out}/churn_report")


def train_stockout(stock: DataFrame, out: str) -> DataFrame:
    """Fit the stockout classifier on 70% of products (none with one label
    class), save it, write and return its test metrics."""
    spark = stock.sparkSession
    split = stockout_split(stock).checkpoint()
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    n_test = test.count()
    if _one_class(split, "high_risk") or _one_class(train, "high_risk"):
        row = (n_test, None, None, None, None)
    else:
        m = fit_classifier(train, STOCKOUT_FEATURES, "high_risk")
        m.save(f"{out}/stockout_model")
        scored = predict_probability(m, test, STOCKOUT_FEATURES)
        r = classifier_metrics(scored.select(F.col("high_risk").alias("label"), "probability")).first()
        row = (n_test, r["auc"], r["precision"], r["recall"], r["f1"])
    report = spark.createDataFrame([row], "n_test bigint, auc double, precision double, recall double, f1 double")
    report.write.parquet(f"{out}/stockout_report")
    return spark.read.parquet(f"{out}/stockout_report")


def train_anomaly(features: DataFrame, out: str) -> DataFrame:
    """Grow and save the forest, write the full score table; return it."""
    spark = features.sparkSession
    work_dir(spark)
    features = features.checkpoint()  # a small table, read several times
    keys = ["warehouse_key", "week_start_date"]
    fit_forest(features, keys, list(ANOMALY_Z)).write.parquet(f"{out}/anomaly_forest")
    forest = spark.read.parquet(f"{out}/anomaly_forest")
    anomaly_score_table(score_forest(features, forest, list(ANOMALY_Z))).write.parquet(f"{out}/anomaly_scores")
    return spark.read.parquet(f"{out}/anomaly_scores")


# ---------------------------------------------------------------- jobs


def anomaly_features_job(spark: SparkSession, root: str) -> DataFrame:
    return anomaly_features(Tables(spark, root).orders)


def anomaly_scores_job(spark: SparkSession, root: str) -> DataFrame:
    table = train_anomaly(anomaly_features_job(spark, root), job_dir(spark, "anomaly", fresh=True))
    return top_anomalies(table)


def churn_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return churn_features(t.orders, t.customers)


def churn_model_job(spark: SparkSession, root: str) -> DataFrame:
    return train_churn(churn_features_job(spark, root), job_dir(spark, "churn", fresh=True))


def classifier_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return classifier_metrics(stand_in_scores(churn_features_job(spark, root)))


def _stockout_all(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stockout_features(t.inventory, t.products)


def stockout_features_job(spark: SparkSession, root: str) -> DataFrame:
    return _stockout_all(spark, root).select("product_key", "abc_class", "stockout_rate", "avg_on_hand",
                                             "avg_demand", "coverage", "abc_code", "high_risk")


def stockout_model_job(spark: SparkSession, root: str) -> DataFrame:
    return train_stockout(_stockout_all(spark, root), job_dir(spark, "stockout", fresh=True))
