"""Publish the rows that keep their table's contract, and set the others aside with their reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.quality import FOREIGN_KEYS, contract_report
from tidewater.session import job_dir
from tidewater.sources import store
from tidewater.sources.tables import Tables

#: Parents come before the tables whose keys point to them.
TABLES = ("dim_vendor", "dim_warehouse", "dim_customer", "dim_product", "fact_orders", "fact_shipments", "fact_inventory",
          "fact_procurement", "fact_returns")
REPEATED = "repeated"
NO_KEY = "no_key"


def with_reasons(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``reasons``: why each row can't be published; empty for those that can.

    Of rows with one key (the first column) the latest arrival stays, or any where arrivals aren't dated.  A row
    without a key can't stay.  Each remaining row must find its foreign keys among the published ``parents``.
    """
    key = df.columns[0]
    latest = F.col("ingested_at").desc() if "ingested_at" in df.columns else F.lit(0)
    # Rows without a key are spread by their content, as they needn't be compared.
    spread = F.when(F.col(key).isNull(), F.xxhash64(*df.columns))
    rows = df.withColumn("_place", F.row_number().over(Window.partitionBy(key, spread).orderBy(latest)))
    reasons = []
    for column, parent in FOREIGN_KEYS.items():
        if column in df.columns and parent != table:
            keys = parents[parent].select(F.col(column), F.lit(True).alias(f"_has_{column}"))
            rows = rows.join(keys, column, "left")
            reasons.append(F.when(F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(), F.lit(f"fk:{column}")))
    broken = F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>")
    return rows.select(*df.columns, F.when(F.col(key).isNull(), F.array(F.lit(NO_KEY))).when(
        F.col("_place") > 1, F.array(F.lit(REPEATED))).otherwise(broken).alias("reasons"))


def row_quarantine(t: Tables, out: str) -> DataFrame:
    """Split every table into published and set-aside rows; return the key, reason and number of the latter.

    Under ``out`` are written the ``checked`` rows of each table, its ``published`` table, the rows ``set_aside``
    whole with their reasons, and the contract report over the published tables.
    """
    spark, published, report = t.spark, {}, []
    for table in TABLES:
        df = t.clean(table)
        with_reasons(df, table, published).write.parquet(f"{out}/checked/{table}")
        checked = spark.read.parquet(f"{out}/checked/{table}")
        good = store.publish(checked.where(F.size("reasons") == 0).select(df.columns), f"{out}/published", table)
        bad = store.publish(checked.where(F.size("reasons") > 0), f"{out}/set_aside", table)
        published[table] = spark.read.parquet(good["path"])
        report.append(spark.read.parquet(bad["path"]).select(F.lit(table).alias("table"), F.col(df.columns[0]).cast("bigint").alias("row_key"),
                                                             F.explode("reasons").alias("reason")))
    contract_report(Tables(spark, t.root, published), TABLES).write.parquet(f"{out}/contract_report")
    return reduce(DataFrame.unionByName, report).groupBy("table", "row_key", "reason").agg(F.count("*").alias("rows"))


def row_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return row_quarantine(Tables(spark, root), job_dir(spark, "quarantine", fresh=True))
