"""How the published figures of a month changed later, as late lines and corrections arrived.

Each arrival of an order line is a change: its values count from the month end after it arrived until
the month end after the line's next arrival, where they are taken back.  Summing the changes up to each
month end gives what was known then, so no month end looks at all lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import key_to_date
from tidewater.operators.kpis import is_rev
from tidewater.sources.tables import Tables


def _changes(orders: DataFrame) -> DataFrame:
    """Signed changes: ``order_month``, ``known_at``, ``order_id``, ``revenue``, ``profit`` and ``lines`` (1 or -1)."""
    arrivals = orders.groupBy("order_line_key", "ingested_at").agg(F.first(F.struct(
        "order_id", "order_date_key", "is_revenue", "net_sales", "line_profit")).alias("o"))
    following = Window.partitionBy("order_line_key").orderBy("ingested_at")
    known = arrivals.withColumn("next", F.lead("ingested_at").over(following)).select(
        F.last_day(key_to_date("o.order_date_key")).alias("order_month"), "o.*",
        F.last_day("ingested_at").alias("from"), F.last_day("next").alias("to"))
    known = known.where("order_month is not null and (to is null or from < to)")
    value = {c: F.coalesce(F.when(is_rev(), F.col(f)), F.lit(0.0)) for c, f in (("revenue", "net_sales"), ("profit", "line_profit"))}
    signs = F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("lines")),
                    F.struct(F.col("to").alias("at"), F.lit(-1).alias("lines")))
    return (known.select("order_month", "order_id", value["revenue"].alias("r"), value["profit"].alias("p"), F.inline(signs))
            .where("at is not null")
            .select("order_month", F.greatest("at", "order_month").alias("known_at"), "order_id",
                    (F.col("r") * F.col("lines")).alias("revenue"), (F.col("p") * F.col("lines")).alias("profit"), "lines"))


def revenue_restatements(orders: DataFrame) -> DataFrame:
    """Revenue, profit and orders of each month as known at its own and every later month end.

    ``orders`` has clean flags.  Of a line's arrivals the latest counts; copies count once.  An order
    counts in a month while any of its lines is known to belong there.
    """
    by_order = _changes(orders).groupBy("order_month", "order_id", "known_at").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.sum("lines").alias("lines"))
    so_far = Window.partitionBy("order_month", "order_id").orderBy("known_at")
    here = F.sum("lines").over(so_far)
    orders_in = (here > 0).cast("int") - (here - F.col("lines") > 0).cast("int")
    changes = by_order.withColumn("orders", orders_in).groupBy("order_month", "known_at").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.sum("orders").alias("orders"))
    last = orders.agg(F.last_day(F.max("ingested_at")).alias("last"))
    months = orders.select(F.last_day(key_to_date("order_date_key")).alias("order_month")).distinct()
    ends = (months.join(F.broadcast(last), F.col("order_month") <= F.col("last"))  # one row on the right
            .select("order_month", F.explode(F.sequence(F.trunc("order_month", "month"), F.trunc("last", "month"),
                                                        F.expr("interval 1 month"))).alias("known_at"))
            .withColumn("known_at", F.last_day("known_at")))
    by_end = Window.partitionBy("order_month").orderBy("known_at")
    sums = [F.coalesce(F.sum(c).over(by_end), F.lit(0)).alias(c) for c in ("revenue", "profit", "orders")]
    known = ends.join(changes, ["order_month", "known_at"], "left").select("order_month", "known_at", *sums)
    return known.select(F.date_format("order_month", "yyyy-MM").alias("order_month"), "known_at",
                        F.col("revenue").cast("double"), F.col("profit").cast("double"), F.col("orders").cast("long"),
                        (F.col("revenue") - F.lag("revenue").over(by_end)).cast("double").alias("revenue_change"))


def revenue_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_restatements(Tables(spark, root).orders)


REVENUE_RESTATEMENTS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_line_key, ingested_at) order_line_key, ingested_at, order_id, net_sales, line_profit,
             strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS day,
             trunc(least(greatest(coalesce(CASE WHEN isnan(is_revenue) THEN 0 ELSE is_revenue END, 0), 0), 1)) = 1 AS r
           FROM fact_orders),
  ends AS (SELECT last_day(CAST(m AS DATE)) AS known_at
           FROM (SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS m FROM o)),
  known AS (SELECT known_at, o.*, row_number() OVER (PARTITION BY known_at, order_line_key ORDER BY ingested_at DESC) AS n
            FROM ends JOIN o ON o.ingested_at < known_at + INTERVAL 1 DAY),
  f AS (SELECT last_day(day) AS m, known_at, sum(CASE WHEN r THEN net_sales END) AS revenue, sum(CASE WHEN r THEN line_profit END) AS profit,
               count(DISTINCT order_id) AS orders FROM known WHERE n = 1 AND day IS NOT NULL GROUP BY 1, 2),
  g AS (SELECT m, known_at, coalesce(revenue, 0) AS revenue, coalesce(profit, 0) AS profit, coalesce(orders, 0) AS orders
        FROM (SELECT DISTINCT last_day(day) AS m FROM o WHERE day IS NOT NULL) JOIN ends ON known_at >= m LEFT JOIN f USING (m, known_at))
SELECT strftime(m, '%Y-%m') AS order_month, known_at, revenue, profit, orders,
       revenue - lag(revenue) OVER (PARTITION BY m ORDER BY known_at) AS revenue_change FROM g
"""
