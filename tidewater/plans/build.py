"""Composed jobs: build the warehouse, publish the KPI dictionary.

``warehouse_build`` lands the raw files, cleans every table, checks the
raw tables against their contracts and the validation gate, writes the
describing reports, and publishes the tables only when the gate passes.  A
rerun over unchanged input copies no file and writes no cleaned or published
table again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.flags import clean_flags
from tidewater.operators import kpis, quality
from tidewater.session import job_dir
from tidewater.sources import ingest, store
from tidewater.sources.tables import WAREHOUSE_TABLES, Tables


def warehouse_build(spark: SparkSession, root: str, work: str, cleaned_store: str, warehouse: str, landing: str,
                    tables=WAREHOUSE_TABLES) -> DataFrame:
    ingest.landing_manifest(spark, root, landing)
    raw = Tables(spark, root)
    stats, cleaned = [], {}
    for name in tables:
        df = raw.raw(name)
        content = ingest.fingerprint(df)
        entry = store.latest_entry(spark, cleaned_store, name)
        if not entry or entry["fingerprint"] != content:
            entry = store.publish(clean_flags(df).dropna(how="all"), cleaned_store, name, fingerprint=content)
        cleaned[name] = spark.read.parquet(entry["path"])
        stats.append((name, int(content.split(":")[0]), cleaned[name].count(), len(df.columns)))
    clean = Tables(spark, cleaned_store, cleaned)
    contracts = quality.contract_report(raw)
    contracts.write.mode("errorifexists").parquet(f"{work}/reports/contracts")
    contracts = spark.read.parquet(f"{work}/reports/contracts")
    gate = quality.validation_gate(raw, contracts)
    gate.write.mode("errorifexists").parquet(f"{work}/reports/validation")
    gate_passed = bool(spark.read.parquet(f"{work}/reports/validation").agg(F.bool_and("gate_passed")).first()[0])
    quality.table_catalog(clean, tables).write.mode("errorifexists").parquet(f"{work}/reports/catalog")
    quality.profile_tables(clean, tables).write.mode("errorifexists").parquet(f"{work}/reports/profile")
    quality.freshness(clean).write.mode("errorifexists").parquet(f"{work}/reports/freshness")
    if gate_passed:
        ingest.incremental_load(spark, {name: clean.raw(name) for name in tables}, warehouse)
    rows = [(n, a, b, c, gate_passed) for n, a, b, c in stats]
    return spark.createDataFrame(rows, "table string, rows_in long, rows_out long, columns int, published boolean")


# Published KPIs: (metric, source query, source column, domain, unit).
KPI_DICTIONARY = (
    ("revenue_m", "exec_kpis", "revenue_m", "finance", "USD m"),
    ("profit_m", "exec_kpis", "profit_m", "finance", "USD m"),
    ("margin_pct", "exec_kpis", "margin_pct", "finance", "pct"),
    ("orders", "exec_kpis", "orders", "finance", "count"),
    ("line_otif_pct", "exec_kpis", "otif_line_pct", "service", "pct"),
    ("order_otif_pct", "otif_order", "otif_pct", "service", "pct"),
    ("perfect_order_pct", "otif_order", "perfect_order_pct", "service", "pct"),
    ("in_full_rate", "fill_rate", "fill_rate_pct", "service", "rate"),
    ("shipment_otif_rate", "fill_rate", "shipment_otif_pct", "service", "rate"),
    ("freight_m", "logistics", "freight_m", "logistics", "USD m"),
    ("late_pct", "logistics", "delay_rate_pct", "service", "pct"),
    ("co2_tonnes", "logistics", "co2_tonnes", "logistics", "tonnes"),
    ("stockout_pct", "inventory_kpis", "stockout_pct", "inventory", "pct"),
    ("inventory_turns", "inventory_kpis", "turns_proxy", "inventory", "turns"),
    ("customers", "customer_kpis", "customers", "customer", "count"),
    ("avg_ltv", "customer_kpis", "avg_ltv", "customer", "USD"),
)


def kpi_publish(t: Tables) -> DataFrame:
    """Every dictionary metric with its value, domain and unit, one row each."""
    sources = {
        "exec_kpis": kpis.exec_kpis(t.orders), "otif_order": kpis.otif_order(t.orders),
        "fill_rate": kpis.fill_rate(t.shipments), "logistics": kpis.logistics(t.shipments),
        "inventory_kpis": kpis.inventory_kpis(t.inventory), "customer_kpis": kpis.customer_kpis(t.orders, t.customers),
    }
    parts = []
    for query, frame in sources.items():
        cells = [F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"), F.lit(d).alias("domain"),
                          F.lit(u).alias("unit")) for m, q, c, d, u in KPI_DICTIONARY if q == query]
        parts.append(frame.select(F.explode(F.array(*cells)).alias("k")).select("k.*"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def warehouse_build_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_build(spark, root, job_dir(spark, "build", fresh=True), job_dir(spark, "cleaned_tables"),
                           job_dir(spark, "warehouse"), job_dir(spark, "landing"))


def kpi_publish_job(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "kpi_snapshot", fresh=True)
    kpi_publish(Tables(spark, root)).coalesce(1).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
