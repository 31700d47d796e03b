"""What to buy now: stock at or below its reorder point, the units to order, from whom and at what cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import key_to_date, ratio
from tidewater.functions.sql_twin import key_date, with_clean
from tidewater.sources.tables import Tables

#: Daily demand is a mean over so many days.
DEMAND_DAYS = 365


def _units(name: str) -> Column:
    return F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))


def vendor_offers(procurement: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per product the vendor to buy from (preferred ones first, then the most used) and its price a unit so far."""
    offers = (procurement.groupBy("product_key", "vendor_key").agg(
        F.count("*").alias("lines"), ratio(F.sum("po_value"), F.sum("ordered_units")).alias("price"))
        .join(vendors.select("vendor_key", "preferred_flag"), "vendor_key"))
    best = F.min(F.struct((-F.col("preferred_flag")).alias("rank"), (-F.col("lines")).alias("used"), "vendor_key", "price"))
    return offers.groupBy("product_key").agg(best.alias("best")).select("product_key", "best.vendor_key", "best.price")


def replenishment_plan(inventory: DataFrame, procurement: DataFrame, vendors: DataFrame) -> DataFrame:
    """One row per product and warehouse whose position on the last snapshot day is at or below its reorder point.

    The position is the stock on hand less backorders plus what open purchase lines will bring.  The order fills it
    up to the reorder point and the days of supply aimed at.  A snapshot posted twice counts once, the later post.
    """
    as_of = inventory.agg(F.max("date_key")).scalar()
    start = F.date_format(F.date_sub(key_to_date(as_of), DEMAND_DAYS - 1), "yyyyMMdd").cast("int")
    pair = ["product_key", "warehouse_key"]
    rows = (inventory.where(F.col("date_key") >= start).groupBy(*pair, "date_key")
            .agg(F.max_by(F.struct("on_hand_units", "backorder_units", "reorder_point_units", "target_dos", "demand_units"),
                          "inventory_key").alias("s")).select(*pair, "date_key", "s.*"))
    now = F.struct(F.greatest(_units("on_hand_units"), F.lit(0.0)).alias("on_hand"), _units("backorder_units").alias("owed"),
                   "reorder_point_units", "target_dos")
    stock = rows.groupBy(*pair).agg(F.max(F.when(F.col("date_key") == as_of, now)).alias("now"),
                                    (F.sum(_units("demand_units")) / DEMAND_DAYS).alias("daily")).where("now is not null")
    coming = (procurement.where((F.col("po_date_key") <= as_of) & (F.col("received_date_key").isNull()
                                                                   | (F.col("received_date_key") > as_of)))
              .groupBy(*pair).agg(F.sum(_units("ordered_units")).alias("coming")))
    position = F.col("now.on_hand") - F.col("now.owed") + F.coalesce("coming", F.lit(0.0))
    due = (stock.join(coming, pair, "left").select(*pair, "now.*", "daily", position.alias("position"))
           .where("position <= reorder_point_units")
           .withColumn("order_units", F.col("reorder_point_units") + F.col("target_dos") * F.col("daily") - F.col("position")))
    return due.join(vendor_offers(procurement, vendors), "product_key", "left").select(
        *pair, "position", "reorder_point_units", "order_units", "vendor_key", (F.col("order_units") * F.col("price")).alias("order_value"))


def _units_sql(name: str) -> str:
    return f"CASE WHEN {name} IS NULL OR isnan(CAST({name} AS DOUBLE)) THEN 0 ELSE CAST({name} AS DOUBLE) END"


REPLENISHMENT_PLAN_SQL = with_clean(
    "a AS (SELECT max(date_key) AS k FROM inv)",
    """i AS (SELECT inv.* FROM inv QUALIFY row_number() OVER (PARTITION BY product_key, warehouse_key, date_key
                                                              ORDER BY inventory_key DESC) = 1)""",
    f"""d AS (SELECT product_key, warehouse_key, sum({_units_sql('demand_units')}) / 365 AS daily FROM i, a
              WHERE {key_date('date_key')} > {key_date('k')} - 365 GROUP BY 1, 2)""",
    f"""c AS (SELECT product_key, warehouse_key, sum({_units_sql('ordered_units')}) AS coming FROM po, a
              WHERE po_date_key <= k AND (received_date_key IS NULL OR received_date_key > k) GROUP BY 1, 2)""",
    f"""p AS (SELECT product_key, warehouse_key, reorder_point_units, target_dos, daily,
                     greatest({_units_sql('on_hand_units')}, 0) - {_units_sql('backorder_units')} + coalesce(coming, 0) AS position
              FROM i JOIN a ON date_key = k JOIN d USING (product_key, warehouse_key) LEFT JOIN c USING (product_key, warehouse_key))""",
    """v AS (SELECT product_key, vendor_key, sum(po_value) / nullif(sum(ordered_units), 0) AS price
             FROM po JOIN vend USING (vendor_key) GROUP BY 1, 2, preferred_flag
             QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY preferred_flag DESC, count(*) DESC, vendor_key) = 1)""") + """
SELECT product_key, warehouse_key, position, reorder_point_units, vendor_key,
       reorder_point_units + target_dos * daily - position AS order_units,
       (reorder_point_units + target_dos * daily - position) * price AS order_value
FROM p LEFT JOIN v USING (product_key) WHERE position <= reorder_point_units
"""


def replenishment_plan_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return replenishment_plan(t.inventory, t.procurement, t.vendors)
