"""Orders whose lines and shipments disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import sum_if
from tidewater.functions.sql_twin import with_clean
from tidewater.operators.kpis import is_rev
from tidewater.sources.tables import Tables
from tidewater.streaming.alerts import latest_per_line

#: Sales further apart than this differ; less is rounding.
SALES_TOLERANCE = 0.005


def order_reconciliation(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per order and failed check, with the two values compared.

    The latest arrival of each order line counts, and copies of a shipment count once.  An order on one side
    only fails 'not_shipped' or 'unknown_order', with its number of lines as value; an order on both sides can
    fail 'lines', 'units' and 'sales'.  Both sides are summed per order before they meet."""
    current = latest_per_line(orders.select("order_line_key", "order_id", "quantity", "net_sales", "is_revenue",
                                            "ingested_at"))
    ordered = current.groupBy("order_id").agg(F.struct(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), sum_if(is_rev(), "net_sales").alias("sales"))
        .alias("ordered"))
    sent = (shipments.select("shipment_key", "order_id", "line_count", "unit_count", "net_sales_amount")
            .dropDuplicates(["shipment_key"]).groupBy("order_id").agg(F.struct(
                F.sum("line_count").alias("lines"), F.sum("unit_count").alias("units"),
                F.sum("net_sales_amount").alias("sales")).alias("sent")))

    def row(check: str, failed_if, measure: str):
        a, b = (F.coalesce(F.col(f"{side}.{measure}").cast("double"), F.lit(0.0)) for side in ("ordered", "sent"))
        return F.when(failed_if(a, b), F.struct(F.lit(check).alias("check"), a.alias("order_value"),
                                                b.alias("shipment_value")))

    both = F.col("ordered").isNotNull() & F.col("sent").isNotNull()
    checks = F.array(
        row("not_shipped", lambda a, b: F.col("sent").isNull(), "lines"),
        row("unknown_order", lambda a, b: F.col("ordered").isNull(), "lines"),
        row("lines", lambda a, b: both & (a != b), "lines"),
        row("units", lambda a, b: both & (a != b), "units"),
        row("sales", lambda a, b: both & (F.abs(a - b) > SALES_TOLERANCE), "sales"))
    return (ordered.join(sent, "order_id", "full").select("order_id", F.explode(F.array_compact(checks)).alias("c"))
            .select("order_id", "c.*"))


ORDER_RECONCILIATION_SQL = with_clean(
    """l AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY ingested_at DESC) = 1)""",
    """a AS (SELECT order_id, count(*) AS n, coalesce(sum(quantity), 0) AS u,
                    coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS v FROM l GROUP BY 1)""",
    """b AS (SELECT order_id, sum(line_count) AS n, sum(unit_count) AS u, coalesce(sum(net_sales_amount), 0) AS v
             FROM (SELECT DISTINCT ON (shipment_key) * FROM s) GROUP BY 1)""") + """
SELECT order_id, 'not_shipped' AS "check", CAST(n AS DOUBLE) AS order_value, 0.0 AS shipment_value FROM a ANTI JOIN b USING (order_id)
UNION ALL SELECT order_id, 'unknown_order', 0.0, n FROM b ANTI JOIN a USING (order_id)
UNION ALL SELECT order_id, 'lines', a.n, b.n FROM a JOIN b USING (order_id) WHERE a.n != b.n
UNION ALL SELECT order_id, 'units', a.u, b.u FROM a JOIN b USING (order_id) WHERE a.u != b.u
UNION ALL SELECT order_id, 'sales', a.v, b.v FROM a JOIN b USING (order_id) WHERE abs(a.v - b.v) > 0.005
"""


def order_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_reconciliation(t.orders, t.shipments)
