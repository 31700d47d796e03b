"""The monthly vendor fact, from purchases, order lines, returns and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import key_to_date, ratio
from tidewater.functions.sql_twin import key_date, with_clean
from tidewater.sources.store import written
from tidewater.sources.tables import Tables

KEYS = ["vendor_key", "month_end"]


def _dated(df: DataFrame, date_key: str) -> DataFrame:
    """Rows that have a vendor and a date, with the last day of the date's month."""
    return df.withColumn("month_end", F.last_day(key_to_date(date_key))).dropna(subset=KEYS)


def vendor_monthly_performance(orders: DataFrame, shipments: DataFrame, procurement: DataFrame, returns: DataFrame,
                               products: DataFrame) -> DataFrame:
    """Per vendor and month end: purchase receipts, order service, returns, lead time and shipment lateness.

    A month counts if the vendor has purchases, order lines or returns in it.  Rates are null without a divisor.
    Order lines are grouped by order first, so an order counts once and meets its shipments as one row."""
    bought = _dated(procurement, "po_date_key").groupBy(KEYS).agg(
        F.count("*").alias("po_lines"), F.avg("is_on_time_receipt").alias("on_time_rate"),
        ratio(F.sum(F.coalesce("received_units", F.lit(0))), F.sum("ordered_units")).alias("fill_rate"))

    days = F.col("days_ship_real").cast("double")
    per_order = _dated(orders, "order_date_key").groupBy(*KEYS, "order_id").agg(
        F.max("is_otif").alias("otif"), F.max(F.greatest("is_canceled", "is_fraud")).alias("defect"),
        F.count(days).alias("n"), F.sum(days).alias("total"), F.sum(days * days).alias("squares"))
    late = shipments.groupBy("order_id").agg(F.max("is_late").alias("late"))
    n, total = F.sum("n"), F.sum("total")
    # Days are small whole numbers, so their squares add up exactly.
    spread = F.when(n > 1, F.sqrt(F.greatest(F.sum("squares") - ratio(total * total, n), F.lit(0.0)) / (n - 1)))
    sold = per_order.join(late, "order_id", "left").groupBy(KEYS).agg(
        F.count("*").alias("orders"), F.avg("otif").alias("otif_rate"), F.avg("defect").alias("defect_rate"),
        ratio(total, n).alias("lead_time"), spread.alias("lead_time_std"), F.avg("late").alias("late_rate"))

    of_vendor = returns.drop("vendor_key").join(products.select("product_key", "vendor_key"), "product_key")
    returned = (_dated(of_vendor, "return_date_key").select(*KEYS, "order_id").distinct()
                .groupBy(KEYS).agg(F.count("order_id").alias("returned")))

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("long")

    return bought.join(sold, KEYS, "full").join(returned, KEYS, "full").select(
        *KEYS, count("po_lines").alias("po_lines"), "on_time_rate", "fill_rate", count("orders").alias("orders"),
        "otif_rate", "defect_rate", ratio(count("returned"), count("orders")).alias("return_rate"), "lead_time",
        "lead_time_std", "late_rate")


VENDOR_MONTHLY_PERFORMANCE_SQL = with_clean(
    f"""p AS (SELECT vendor_key, last_day({key_date('po_date_key')}) AS month_end, count(*) AS po_lines,
                     avg(is_on_time_receipt) AS on_time_rate,
                     sum(coalesce(received_units, 0)) / nullif(sum(ordered_units), 0) AS fill_rate FROM po GROUP BY 1, 2)""",
    "late AS (SELECT order_id, max(is_late) AS late FROM s GROUP BY 1)",
    f"""l AS (SELECT vendor_key, last_day({key_date('order_date_key')}) AS month_end, count(DISTINCT order_id) AS orders,
                     count(DISTINCT CASE WHEN is_otif = 1 THEN order_id END) / count(DISTINCT order_id) AS otif_rate,
                     count(DISTINCT CASE WHEN is_canceled = 1 OR is_fraud = 1 THEN order_id END)
                       / count(DISTINCT order_id) AS defect_rate,
                     avg(days_ship_real) AS lead_time, stddev_samp(days_ship_real) AS lead_time_std,
                     count(DISTINCT CASE WHEN late = 1 THEN order_id END)
                       / nullif(count(DISTINCT CASE WHEN late IS NOT NULL THEN order_id END), 0) AS late_rate
              FROM o LEFT JOIN late USING (order_id) GROUP BY 1, 2)""",
    f"""r AS (SELECT p.vendor_key, last_day({key_date('return_date_key')}) AS month_end, count(DISTINCT order_id) AS returned
              FROM fact_returns JOIN dim_product p USING (product_key) GROUP BY 1, 2)""") + """
SELECT vendor_key, month_end, coalesce(po_lines, 0) AS po_lines, on_time_rate, fill_rate, coalesce(orders, 0) AS orders,
       otif_rate, defect_rate, coalesce(returned, 0) / nullif(coalesce(orders, 0), 0) AS return_rate, lead_time,
       lead_time_std, late_rate
FROM p FULL JOIN l USING (vendor_key, month_end) FULL JOIN r USING (vendor_key, month_end)
WHERE vendor_key IS NOT NULL AND month_end IS NOT NULL
"""


def vendor_monthly_performance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return written(vendor_monthly_performance(t.orders, t.shipments, t.procurement, t.returns, t.products),
                   "vendor_monthly_performance")
