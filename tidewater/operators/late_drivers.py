"""What goes with late shipments once everything else is held equal: adjusted rates from a logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.flags import clean_flag
from tidewater.operators.economics import order_rollup
from tidewater.session import work_dir
from tidewater.sources.tables import Tables

FACTORS = ("warehouse", "carrier", "mode", "month", "category", "segment")
MISSING = "UNKNOWN"
#: Weight of half the sum of squared coefficients beside the mean loss.
PENALTY = 1e-4


def shipment_factors(shipments: DataFrame, rollup: DataFrame, customers: DataFrame) -> DataFrame:
    """Shipments counted by their six factors: ``n`` of them, ``late`` of these.

    ``shipments`` are raw, as those whose lateness is unknown are left out.  Copies of a shipment count once.
    """
    def level(value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit(MISSING))
    once = (shipments.where("is_late is not null").select("shipment_key", "order_id", "customer_key", "warehouse_key", "carrier_key",
                                                          "transport_mode_key", "order_date_key", clean_flag("is_late").alias("is_late"))
            .dropDuplicates(["shipment_key"]))
    segment = customers.select("customer_key", F.lower(F.trim("segment")).alias("segment"))
    return (once.join(rollup.select("order_id", "category_name"), "order_id", "left").join(segment, "customer_key", "left")
            .groupBy(level(F.col("warehouse_key")).alias("warehouse"), level(F.col("carrier_key")).alias("carrier"),
                     level(F.col("transport_mode_key")).alias("mode"),
                     level(F.date_format(F.try_to_date(F.col("order_date_key").cast("string"), "yyyyMMdd"), "MM")).alias("month"),
                     level(F.col("category_name")).alias("category"), level(F.col("segment")).alias("segment"))
            .agg(F.count("*").alias("n"), F.sum("is_late").alias("late")))


def coefficients(groups: DataFrame) -> tuple[float, dict[tuple[str, str], float]]:
    """The intercept, and the coefficient of each factor's level, fitted on counted shipments."""
    indexer = StringIndexer(inputCols=list(FACTORS), outputCols=[f"{f}_at" for f in FACTORS]).fit(groups)
    rows = indexer.transform(groups.select(*FACTORS, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("late").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("late")).cast("double").alias("weight")))).alias("side"))
        .select(*FACTORS, "side.*").where("weight > 0"))
    encoder = OneHotEncoder(inputCols=[f"{f}_at" for f in FACTORS], outputCols=[f"{f}_is" for f in FACTORS], dropLast=False)
    rows = VectorAssembler(inputCols=[f"{f}_is" for f in FACTORS], outputCol="features").transform(encoder.fit(rows).transform(rows))
    model = LogisticRegression(weightCol="weight", regParam=PENALTY, standardization=False, maxIter=1000, tol=1e-13).fit(rows)
    names = [(factor, level) for factor, levels in zip(FACTORS, indexer.labelsArray) for level in levels]
    return model.intercept, dict(zip(names, map(float, model.coefficients)))


def late_order_drivers(groups: DataFrame) -> DataFrame:
    """Per level of each factor: its shipments, the share that was late, and that share had all shipments this level.

    The latter keeps the other five factors of every shipment.  Both are associations, not effects.
    """
    spark = groups.sparkSession
    work_dir(spark)
    groups = groups.checkpoint()
    each = groups.select("n", "late", F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in FACTORS]))
                         .alias("own")).groupBy("own.factor", "own.level")
    plain = each.agg(F.sum("n").alias("shipments"), (F.sum("late") / F.sum("n")).alias("late_rate"))
    n, late = groups.agg(F.sum("n"), F.sum("late")).first()
    if not n or late in (0, n):
        return plain.withColumn("adjusted_rate", F.col("late_rate"))
    intercept, fitted = coefficients(groups)
    # One row for each level: as many as the dimensions have members.
    levels = spark.createDataFrame([(*name, value) for name, value in fitted.items()], "factor string, level string, coefficient double")
    known = F.map_from_entries(F.collect_list(F.struct(F.concat_ws("=", "factor", "level"), "coefficient")))
    weights = levels.agg(known).scalar()
    parts = groups.select("n", *[F.element_at(weights, F.concat(F.lit(f"{f}="), F.col(f))).alias(f) for f in FACTORS])
    total = sum((F.col(f) for f in FACTORS), F.lit(intercept))
    others = parts.select("n", F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.round(total - F.col(f), 12).alias("rest"))
                                                   for f in FACTORS])).alias("o")).groupBy("o.factor", "o.rest").agg(F.sum("n").alias("n"))
    chance = 1 / (1 + F.exp(-(F.col("rest") + F.col("coefficient"))))
    adjusted = others.join(levels, "factor").groupBy("factor", "level").agg((F.sum(F.col("n") * chance) / n).alias("adjusted_rate"))
    return plain.join(adjusted, ["factor", "level"])


def late_order_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_order_drivers(shipment_factors(t.raw("fact_shipments"), order_rollup(t.orders, t.warehouses, t.products), t.customers))
