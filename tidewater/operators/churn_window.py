"""Which customers will not order in the next half year, learnt from a final window that the features never see."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import key_to_date
from tidewater.functions.sql_twin import CLEAN, key_date
from tidewater.operators.risk import CHURN_AFTER_DAYS, CHURN_LEAKY, churn_features, churn_split, classifier_metrics
from tidewater.session import job_dir
from tidewater.sources.tables import Tables


def churn_window(orders: DataFrame, customers: DataFrame, days: int = CHURN_AFTER_DAYS) -> DataFrame:
    """Churn features of every customer as of ``days`` before the last order, and whether they ordered since."""
    dated = orders.withColumn("_day", key_to_date("order_date_key"))
    last = dated.agg(F.max("_day")).first()[0]
    cut = (last or datetime.date.min + datetime.timedelta(days)) - datetime.timedelta(days)
    since = dated.where(F.col("_day") > cut).select("customer_key", F.lit(0).alias("_churned")).distinct()
    features = churn_features(dated.where(F.col("_day") <= cut), customers, cut).drop("churned")
    return (features.join(since, "customer_key", "left").withColumn("churned", F.coalesce("_churned", F.lit(1)))
            .drop("_churned"))


def churn_next_window(window: DataFrame, out: str) -> DataFrame:
    """Fit a logistic regression on three quarters of the customers and score all.

    The model, its measures on the other quarter and the scored customers are written under ``out``.  If all
    customers left, or none did, nothing is fitted and ``probability`` is null.
    """
    spark = window.sparkSession
    churn_split(window).write.parquet(f"{out}/features")
    rows = spark.read.parquet(f"{out}/features").withColumn("holdout", F.col("split") == "test")
    filled = rows.withColumns({f"_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in CHURN_LEAKY})
    # Orders and revenue grow by factors, so the model sees their logarithms.
    filled = filled.withColumns({"_frequency": F.log1p("_frequency"), "_monetary": F.log1p(F.greatest("_monetary", F.lit(0.0)))})
    train = filled.where("not holdout")
    scored = rows.withColumn("probability", F.lit(None).cast("double"))
    if train.agg(F.count_distinct("churned")).first()[0] == 2:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=[f"_{c}" for c in CHURN_LEAKY], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True),
            LogisticRegression(featuresCol="_features", labelCol="churned", probabilityCol="_p", regParam=0.001)]).fit(train)
        model.save(f"{out}/model")
        # The fitted model holds its summary and so the session, which can't be sent to tasks once a count was observed.
        scored = PipelineModel.load(f"{out}/model").transform(filled).withColumn("probability", vector_to_array("_p")[1])
    scored.select("customer_key", "frequency", "monetary", "recency_days", "tenure_days", "otif_mean", "late_mean", "churned",
                  "holdout", "probability").write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    classifier_metrics(scores.where("holdout and probability is not null").withColumnRenamed("churned", "label")).write.parquet(
        f"{out}/measures")
    return scores


#: The features and labels; probabilities have no SQL.
CHURN_WINDOW_SQL = CLEAN + f"""
, d AS (SELECT *, {key_date('order_date_key')} AS od FROM o),
  b AS (SELECT max(od) - 180 AS cut FROM d)
SELECT customer_key, count(DISTINCT CASE WHEN od <= cut THEN order_id END) AS frequency,
       coalesce(sum(CASE WHEN od <= cut AND is_revenue = 1 THEN net_sales END), 0) AS monetary,
       CAST(date_diff('day', max(CASE WHEN od <= cut THEN od END), any_value(cut)) AS INTEGER) AS recency_days,
       CAST(date_diff('day', min(od), any_value(cut)) AS INTEGER) AS tenure_days,
       avg(CASE WHEN od <= cut THEN is_otif END) AS otif_mean, avg(CASE WHEN od <= cut THEN is_late END) AS late_mean,
       CASE WHEN max(od) > any_value(cut) THEN 0 ELSE 1 END AS churned
FROM d JOIN dim_customer USING (customer_key), b GROUP BY 1 HAVING min(od) <= any_value(cut)
"""


def churn_next_window_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return churn_next_window(churn_window(t.orders, t.customers), job_dir(spark, "churn_window", fresh=True))
