"""Headline KPI views and curated service, finance and inventory queries.

Every operator takes cleaned frames (flags already 0/1) and returns a lazy
DataFrame.  A "revenue line" is an order line with ``is_revenue = 1``.  Late
revenue is the sales value on late revenue lines: exposure, not lost sales.
Values are unrounded; callers round for display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import (iso_week_start, key_to_date, key_year, mean_pct, pct,
                                         ratio, sum0, sum_if)
from tidewater.functions.joins import code_set, product_attrs, warehouse_names
from tidewater.functions.sql_twin import CLEAN, key_date, key_year as sql_year, with_clean
from tidewater.sources.tables import Tables


def is_rev():
    return F.col("is_revenue") == 1


def is_late_rev():
    return (F.col("is_revenue") == 1) & (F.col("is_late") == 1)


def revenue_sum(value: str = "net_sales"):
    return sum_if(is_rev(), value)


# ---------------------------------------------------------------- finance


def exec_kpis(orders: DataFrame) -> DataFrame:
    """Revenue and profit in millions, margin %, revenue orders, line OTIF %."""
    return orders.agg(
        (sum0(revenue_sum()) / 1e6).alias("revenue_m"),
        (sum0(revenue_sum("line_profit")) / 1e6).alias("profit_m"),
        pct(revenue_sum("line_profit"), revenue_sum()).alias("margin_pct"),
        F.count_distinct(F.when(is_rev(), F.col("order_id"))).alias("orders"),
        (F.avg(F.when(is_rev(), F.col("is_otif").cast("double"))) * 100.0).alias("otif_line_pct"),
    )


EXEC_KPIS_SQL = CLEAN + """
SELECT coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) / 1e6 AS revenue_m,
       coalesce(sum(CASE WHEN is_revenue = 1 THEN line_profit END), 0) / 1e6 AS profit_m,
       100.0 * sum(CASE WHEN is_revenue = 1 THEN line_profit END)
             / nullif(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS margin_pct,
       count(DISTINCT CASE WHEN is_revenue = 1 THEN order_id END) AS orders,
       100.0 * avg(CASE WHEN is_revenue = 1 THEN is_otif END) AS otif_line_pct
FROM o
"""


def finance_growth(orders: DataFrame) -> DataFrame:
    """Revenue, profit (millions) and revenue orders per calendar year."""
    return (orders.filter(F.col("order_date_key").isNotNull())
            .groupBy(key_year("order_date_key").alias("year"))
            .agg((sum0(revenue_sum()) / 1e6).alias("revenue_m"),
                 (sum0(revenue_sum("line_profit")) / 1e6).alias("profit_m"),
                 F.count_distinct(F.when(is_rev(), F.col("order_id"))).alias("orders")))


FINANCE_GROWTH_SQL = CLEAN + f"""
SELECT {sql_year('order_date_key')} AS year,
       coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) / 1e6 AS revenue_m,
       coalesce(sum(CASE WHEN is_revenue = 1 THEN line_profit END), 0) / 1e6 AS profit_m,
       count(DISTINCT CASE WHEN is_revenue = 1 THEN order_id END) AS orders
FROM o WHERE order_date_key IS NOT NULL GROUP BY 1
"""


def finance_snapshot(orders: DataFrame) -> DataFrame:
    """Revenue, profit, orders and average order value over revenue lines."""
    rev = orders.filter(is_rev())
    return rev.agg(
        (sum0(F.sum("net_sales")) / 1e6).alias("revenue_m"),
        (sum0(F.sum("line_profit")) / 1e6).alias("profit_m"),
        F.count_distinct("order_id").alias("orders"),
        ratio(F.sum("net_sales"), F.count_distinct("order_id")).alias("aov"),
    )


FINANCE_SNAPSHOT_SQL = CLEAN + """
SELECT coalesce(sum(net_sales), 0) / 1e6 AS revenue_m, coalesce(sum(line_profit), 0) / 1e6 AS profit_m,
       count(DISTINCT order_id) AS orders, sum(net_sales) / nullif(count(DISTINCT order_id), 0) AS aov
FROM o WHERE is_revenue = 1
"""


def late_revenue_share(orders: DataFrame) -> DataFrame:
    """Revenue on late lines (millions) and its share of all revenue."""
    return orders.agg(
        (sum0(sum_if(is_late_rev(), "net_sales")) / 1e6).alias("late_revenue_m"),
        pct(sum0(sum_if(is_late_rev(), "net_sales")), revenue_sum()).alias("late_share_pct"),
    )


LATE_REVENUE_SHARE_SQL = CLEAN + """
SELECT coalesce(sum(CASE WHEN is_revenue = 1 AND is_late = 1 THEN net_sales END), 0) / 1e6 AS late_revenue_m,
       100.0 * coalesce(sum(CASE WHEN is_revenue = 1 AND is_late = 1 THEN net_sales END), 0)
             / nullif(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS late_share_pct
FROM o
"""

# ---------------------------------------------------------------- service


def order_grain(orders: DataFrame, *keys: str) -> DataFrame:
    """One row per order (within ``keys``): an order is OTIF or perfect only
    if every one of its lines is."""
    return (orders.groupBy(*keys, "order_id")
            .agg(F.min("is_otif").alias("otif"), F.min("is_perfect_order").alias("perfect")))


def otif_order(orders: DataFrame) -> DataFrame:
    """Order-level OTIF and perfect-order percentages."""
    return order_grain(orders).agg(
        mean_pct("otif").alias("otif_pct"),
        mean_pct("perfect").alias("perfect_order_pct"),
        F.count("*").alias("orders"))


OTIF_ORDER_SQL = CLEAN + """
, g AS (SELECT order_id, min(is_otif) AS otif, min(is_perfect_order) AS perfect FROM o GROUP BY order_id)
SELECT 100.0 * avg(otif) AS otif_pct, 100.0 * avg(perfect) AS perfect_order_pct, count(*) AS orders FROM g
"""


def fill_rate(shipments: DataFrame) -> DataFrame:
    return shipments.agg(mean_pct("is_in_full").alias("fill_rate_pct"),
                         mean_pct("is_otif").alias("shipment_otif_pct"),
                         F.count("*").alias("shipments"))


FILL_RATE_SQL = CLEAN + """
SELECT 100.0 * avg(is_in_full) AS fill_rate_pct, 100.0 * avg(is_otif) AS shipment_otif_pct,
       count(*) AS shipments FROM s
"""


def logistics(shipments: DataFrame) -> DataFrame:
    return shipments.agg(
        (sum0(F.sum("freight_cost")) / 1e6).alias("freight_m"),
        F.avg("freight_cost").alias("cost_per_ship"),
        mean_pct("is_late").alias("delay_rate_pct"),
        mean_pct("is_advance").alias("advance_pct"),
        (sum0(F.sum("co2_kg")) / 1000.0).alias("co2_tonnes"),
        F.count("*").alias("shipments"))


LOGISTICS_SQL = CLEAN + """
SELECT coalesce(sum(freight_cost), 0) / 1e6 AS freight_m, avg(freight_cost) AS cost_per_ship,
       100.0 * avg(is_late) AS delay_rate_pct, 100.0 * avg(is_advance) AS advance_pct,
       coalesce(sum(co2_kg), 0) / 1000.0 AS co2_tonnes, count(*) AS shipments FROM s
"""


def warehouse_scorecard(orders: DataFrame) -> DataFrame:
    """Per warehouse key as stored: orders, line OTIF %, sales of all lines (millions)."""
    return orders.groupBy("warehouse_key").agg(
        F.count_distinct("order_id").alias("orders"),
        mean_pct("is_otif").alias("otif_pct"),
        (sum0(F.sum("net_sales")) / 1e6).alias("net_sales_m"))


WAREHOUSE_SCORECARD_SQL = CLEAN + """
SELECT warehouse_key, count(DISTINCT order_id) AS orders, 100.0 * avg(is_otif) AS otif_pct,
       coalesce(sum(net_sales), 0) / 1e6 AS net_sales_m FROM o GROUP BY warehouse_key
"""


def transport_mode_mix(shipments: DataFrame, codes: DataFrame) -> DataFrame:
    """Per transport mode: shipments, share of all shipments, late % and freight."""
    per_mode = shipments.groupBy("transport_mode_key").agg(
        F.count("*").alias("shipments"), mean_pct("is_late").alias("late_pct"),
        F.sum("freight_cost").alias("freight"))
    modes = code_set(codes, "transport_mode", "transport_mode_key", "code").withColumnRenamed(
        "code", "mode_code")
    everything = Window.partitionBy()
    return (per_mode.join(modes, "transport_mode_key", "left")
            .select("transport_mode_key", "mode_code", "shipments",
                    (F.col("shipments") * 100.0 / F.sum("shipments").over(everything)).alias("share_pct"),
                    "late_pct", "freight"))


TRANSPORT_MODE_MIX_SQL = CLEAN + """
, m AS (SELECT transport_mode_key, count(*) AS shipments, 100.0 * avg(is_late) AS late_pct,
               sum(freight_cost) AS freight FROM s GROUP BY 1)
SELECT m.transport_mode_key, c.code AS mode_code, shipments,
       shipments * 100.0 / sum(shipments) OVER () AS share_pct, late_pct, freight
FROM m LEFT JOIN dim_code c ON c.code_set = 'transport_mode' AND c.code_key = m.transport_mode_key
"""


def late_by_warehouse(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per warehouse name: line late %, OTIF %, lines and revenue, worst first."""
    per = (orders.join(warehouse_names(warehouses), "warehouse_key")
           .groupBy("warehouse_name")
           .agg(mean_pct("is_late").alias("late_pct"), mean_pct("is_otif").alias("otif_pct"),
                F.count("*").alias("lines"), (sum0(revenue_sum()) / 1e6).alias("revenue_m")))
    order = Window.orderBy(F.col("late_pct").desc(), F.col("warehouse_name").asc())
    return per.select(F.row_number().over(order).alias("rank"), "warehouse_name", "late_pct",
                      "otif_pct", "lines", "revenue_m")


LATE_BY_WAREHOUSE_SQL = CLEAN + """
, g AS (SELECT w.warehouse_name, 100.0 * avg(is_late) AS late_pct, 100.0 * avg(is_otif) AS otif_pct,
               count(*) AS lines, coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) / 1e6 AS revenue_m
        FROM o JOIN dim_warehouse w USING (warehouse_key) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY late_pct DESC, warehouse_name ASC) AS INTEGER) AS rank, * FROM g
"""


def late_by_carrier(shipments: DataFrame, codes: DataFrame) -> DataFrame:
    """Per carrier: shipment late %, shipments and freight, latest first."""
    carriers = code_set(codes, "carrier", "carrier_key", "label").withColumnRenamed("label", "carrier_name")
    per = (shipments.groupBy("carrier_key")
           .agg(F.count("*").alias("n"), F.sum("is_late").alias("late"),
                F.sum("freight_cost").alias("freight"))
           .join(carriers, "carrier_key")
           .groupBy("carrier_name")
           .agg((F.sum("late") * 100.0 / F.sum("n")).alias("late_pct"),
                F.sum("n").alias("shipments"), F.sum("freight").alias("freight")))
    order = Window.orderBy(F.col("late_pct").desc(), F.col("carrier_name").asc())
    return per.select(F.row_number().over(order).alias("rank"), "carrier_name", "late_pct",
                      "shipments", "freight")


LATE_BY_CARRIER_SQL = CLEAN + """
, g AS (SELECT c.label AS carrier_name, 100.0 * avg(is_late) AS late_pct, count(*) AS shipments,
               sum(freight_cost) AS freight
        FROM s JOIN dim_code c ON c.code_set = 'carrier' AND c.code_key = s.carrier_key GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY late_pct DESC, carrier_name ASC) AS INTEGER) AS rank, * FROM g
"""


def _per_product_line_stats(orders: DataFrame) -> DataFrame:
    """Order lines pre-aggregated per product key (map-side combined)."""
    return orders.groupBy("product_key").agg(
        F.count("*").alias("lines"), F.sum("is_otif").alias("otif_n"),
        F.sum("is_late").alias("late_n"),
        F.sum(F.when(is_rev(), F.col("net_sales"))).alias("rev"),
        F.sum(F.when(is_rev(), 1).otherwise(0)).alias("rev_lines"),
        F.sum(F.when(is_rev(), F.col("is_otif"))).alias("rev_otif_n"))


def category_revenue(orders: DataFrame, products: DataFrame, limit: int = 15) -> DataFrame:
    """Top categories by revenue, with the revenue-line OTIF %."""
    per = (_per_product_line_stats(orders)
           .join(product_attrs(products, "category_name"), "product_key")
           .groupBy("category_name")
           .agg(F.sum("rev_lines").alias("rl"), F.sum("rev").alias("rev"),
                F.sum("rev_otif_n").alias("ro"))
           .filter(F.col("rl") > 0)
           .select("category_name", (sum0(F.col("rev")) / 1e6).alias("revenue_m"),
                   (F.col("ro") * 100.0 / F.col("rl")).alias("otif_pct")))
    order = Window.orderBy(F.col("revenue_m").desc(), F.col("category_name").asc())
    return (per.select(F.row_number().over(order).alias("rank"), "category_name", "revenue_m", "otif_pct")
            .filter(F.col("rank") <= limit))


CATEGORY_REVENUE_SQL = CLEAN + """
, g AS (SELECT p.category_name, coalesce(sum(net_sales), 0) / 1e6 AS revenue_m, 100.0 * avg(is_otif) AS otif_pct
        FROM o JOIN dim_product p USING (product_key) WHERE is_revenue = 1 GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue_m DESC, category_name ASC) AS INTEGER) AS rank,
                      * FROM g) WHERE rank <= 15
"""


def otif_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: OTIF % over all lines, revenue (millions), lines."""
    return (_per_product_line_stats(orders)
            .join(product_attrs(products, "category_name"), "product_key")
            .groupBy("category_name")
            .agg((F.sum("otif_n") * 100.0 / F.sum("lines")).alias("otif_pct"),
                 (sum0(F.sum("rev")) / 1e6).alias("revenue_m"),
                 F.sum("lines").alias("lines")))


OTIF_BY_CATEGORY_SQL = CLEAN + """
SELECT p.category_name, 100.0 * avg(is_otif) AS otif_pct,
       coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) / 1e6 AS revenue_m, count(*) AS lines
FROM o JOIN dim_product p USING (product_key) GROUP BY 1
"""


def abc_service(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per ABC class (null is a group): OTIF %, late % and lines."""
    return (_per_product_line_stats(orders)
            .join(product_attrs(products, "abc_class"), "product_key")
            .groupBy("abc_class")
            .agg((F.sum("otif_n") * 100.0 / F.sum("lines")).alias("otif_pct"),
                 (F.sum("late_n") * 100.0 / F.sum("lines")).alias("late_pct"),
                 F.sum("lines").alias("lines")))


ABC_SERVICE_SQL = CLEAN + """
SELECT p.abc_class, 100.0 * avg(is_otif) AS otif_pct, 100.0 * avg(is_late) AS late_pct, count(*) AS lines
FROM o JOIN dim_product p USING (product_key) GROUP BY 1
"""

# ---------------------------------------------------------------- customers


def customer_ltv(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: distinct orders, revenue, first and last order date.

    Lines are aggregated to the customer before the join, so only one row per
    customer reaches the join with the (growing) customer dimension.
    """
    per = (orders.filter(F.col("order_date_key").isNotNull())
           .withColumn("order_date", key_to_date("order_date_key"))
           .groupBy("customer_key")
           .agg(F.count_distinct("order_id").alias("frequency"),
                sum0(revenue_sum()).alias("monetary"),
                F.min("order_date").alias("first_order"),
                F.max("order_date").alias("last_order")))
    return (per.join(customers.select("customer_key", "segment"), "customer_key")
            .select("customer_key", "segment", "frequency", "monetary", "first_order", "last_order"))


CUSTOMER_LTV_SQL = CLEAN + f"""
SELECT c.customer_key, c.segment, count(DISTINCT o.order_id) AS frequency,
       coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS monetary,
       min({key_date('order_date_key')}) AS first_order, max({key_date('order_date_key')}) AS last_order
FROM o JOIN dim_customer c USING (customer_key) WHERE order_date_key IS NOT NULL GROUP BY 1, 2
"""


def latest_order_date(orders: DataFrame) -> DataFrame:
    """One row: ``as_of`` = the greatest order date over all dated lines."""
    return orders.agg(F.max(key_to_date("order_date_key")).alias("as_of"))


def customer_kpis(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer count, mean rounded LTV, and 90/180-day activity shares."""
    ltv = customer_ltv(orders, customers)
    as_of = latest_order_date(orders).scalar()
    rec = ltv.withColumn("recency_days", F.datediff(as_of, "last_order"))
    return rec.agg(
        F.count("*").alias("customers"),
        F.avg(F.round("monetary", 2)).alias("avg_ltv"),
        mean_pct((F.col("recency_days") <= 90).cast("int")).alias("retained_90d_pct"),
        mean_pct((F.col("recency_days") > 180).cast("int")).alias("churn_proxy_180d_pct"))


CUSTOMER_KPIS_SQL = CLEAN + f"""
, ltv AS ({CUSTOMER_LTV_SQL.split(CLEAN, 1)[1]}),
  b AS (SELECT max({key_date('order_date_key')}) AS as_of FROM o)
SELECT count(*) AS customers, avg(round(monetary, 2)) AS avg_ltv,
       100.0 * avg(CASE WHEN date_diff('day', last_order, as_of) <= 90 THEN 1 ELSE 0 END) AS retained_90d_pct,
       100.0 * avg(CASE WHEN date_diff('day', last_order, as_of) > 180 THEN 1 ELSE 0 END) AS churn_proxy_180d_pct
FROM ltv, b
"""


def customer_segments(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per segment: customers with lines, revenue (millions), OTIF % and late %."""
    per = orders.groupBy("customer_key").agg(
        F.count("*").alias("lines"), F.sum("is_otif").alias("otif_n"),
        F.sum("is_late").alias("late_n"), F.sum(F.when(is_rev(), F.col("net_sales"))).alias("rev"))
    return (per.join(customers.select("customer_key", "segment"), "customer_key")
            .groupBy("segment")
            .agg(F.count("*").alias("customers"),
                 (sum0(F.sum("rev")) / 1e6).alias("revenue_m"),
                 (F.sum("otif_n") * 100.0 / F.sum("lines")).alias("otif_pct"),
                 (F.sum("late_n") * 100.0 / F.sum("lines")).alias("late_pct")))


CUSTOMER_SEGMENTS_SQL = CLEAN + """
SELECT c.segment, count(DISTINCT o.customer_key) AS customers,
       coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) / 1e6 AS revenue_m,
       100.0 * avg(is_otif) AS otif_pct, 100.0 * avg(is_late) AS late_pct
FROM o JOIN dim_customer c USING (customer_key) GROUP BY 1
"""

# ---------------------------------------------------------------- demand


def demand_weekly(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and orders per ISO week, category and warehouse key."""
    lines = (orders.filter(F.col("order_date_key").isNotNull())
             .withColumn("week_start_date", iso_week_start(key_to_date("order_date_key")))
             .filter(F.col("week_start_date").isNotNull())
             .join(product_attrs(products, "category_name"), "product_key"))
    g = lines.groupBy("week_start_date", "category_name", "warehouse_key").agg(
        F.sum("quantity").alias("units"), sum0(revenue_sum()).alias("revenue"),
        F.count_distinct("order_id").alias("orders"))
    thursday = F.date_add("week_start_date", 3)
    return g.select(F.year(thursday).alias("iso_year"), F.weekofyear("week_start_date").alias("week_of_year"),
                    "week_start_date", "category_name", "warehouse_key", "units", "revenue", "orders")


DEMAND_WEEKLY_SQL = CLEAN + f"""
, l AS (SELECT o.*, p.category_name, {key_date('order_date_key')} AS d
        FROM o JOIN dim_product p USING (product_key) WHERE order_date_key IS NOT NULL)
SELECT CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS week_of_year,
       CAST(date_trunc('week', d) AS DATE) AS week_start_date, category_name, warehouse_key,
       CAST(sum(quantity) AS BIGINT) AS units,
       coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS revenue,
       count(DISTINCT order_id) AS orders
FROM l WHERE d IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""

# ---------------------------------------------------------------- inventory and procurement


def inventory_kpis(inventory: DataFrame) -> DataFrame:
    cover = F.when((F.col("demand_units") > 0) & F.col("on_hand_units").isNotNull(),
                   F.col("on_hand_units") / F.col("demand_units"))
    return inventory.agg(
        mean_pct("stockout_flag").alias("stockout_pct"),
        F.avg(cover).alias("coverage_ratio"),
        ratio(F.sum("issues_units"), F.avg("on_hand_units")).alias("turns_proxy"),
        (sum0(F.sum("on_hand_value")) / 1e6).alias("on_hand_value_m"),
        F.count("*").alias("snapshot_rows"))


INVENTORY_KPIS_SQL = CLEAN + """
SELECT 100.0 * avg(stockout_flag) AS stockout_pct,
       avg(CASE WHEN demand_units > 0 AND on_hand_units IS NOT NULL THEN on_hand_units / demand_units END) AS coverage_ratio,
       sum(issues_units) / nullif(avg(on_hand_units), 0) AS turns_proxy,
       coalesce(sum(on_hand_value), 0) / 1e6 AS on_hand_value_m, count(*) AS snapshot_rows
FROM inv
"""


def inventory_latest(inventory: DataFrame) -> DataFrame:
    """Stock value, units and stockout % on the latest snapshot date.

    The latest date is a one-row aggregate joined back by broadcast; with the
    table partitioned by date this prunes every other partition at run time.
    """
    latest = F.broadcast(inventory.agg(F.max("date_key").alias("date_key")))
    return (inventory.join(latest, "date_key")
            .groupBy("date_key")
            .agg((sum0(F.sum("on_hand_value")) / 1e6).alias("on_hand_m"),
                 F.sum("on_hand_units").alias("on_hand_units"),
                 mean_pct("stockout_flag").alias("stockout_pct")))


INVENTORY_LATEST_SQL = CLEAN + """
SELECT date_key, coalesce(sum(on_hand_value), 0) / 1e6 AS on_hand_m, sum(on_hand_units) AS on_hand_units,
       100.0 * avg(stockout_flag) AS stockout_pct
FROM inv WHERE date_key = (SELECT max(date_key) FROM inv) GROUP BY date_key
"""


def stockout_risk(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: stockout %, coverage and unfilled units, riskiest first."""
    cover = F.when(F.col("demand_units") > 0, F.col("on_hand_units") / F.col("demand_units"))
    per = (inventory.groupBy("product_key")
           .agg(F.count("*").alias("n"), F.sum("stockout_flag").alias("so"),
                F.sum(cover).alias("cov_sum"), F.count(cover).alias("cov_n"),
                F.sum("unfilled_units").alias("unfilled_units"))
           .join(product_attrs(products, "product_name", "category_name", "abc_class"), "product_key")
           .select("product_key", "product_name", "category_name", "abc_class",
                   (F.col("so") * 100.0 / F.col("n")).alias("stockout_pct"),
                   ratio("cov_sum", "cov_n").alias("coverage_ratio"), "unfilled_units"))
    order = Window.orderBy(F.col("stockout_pct").desc_nulls_last(), F.col("unfilled_units").desc_nulls_last(),
                           F.col("product_key").asc())
    return per.select(F.row_number().over(order).alias("rank"), *per.columns)


STOCKOUT_RISK_SQL = CLEAN + """
, g AS (SELECT p.product_key, p.product_name, p.category_name, p.abc_class,
               100.0 * avg(stockout_flag) AS stockout_pct,
               avg(CASE WHEN demand_units > 0 THEN on_hand_units / demand_units END) AS coverage_ratio,
               sum(unfilled_units) AS unfilled_units
        FROM inv JOIN dim_product p USING (product_key) GROUP BY 1, 2, 3, 4)
SELECT CAST(row_number() OVER (ORDER BY stockout_pct DESC NULLS LAST, unfilled_units DESC NULLS LAST,
                                     product_key ASC) AS INTEGER) AS rank, * FROM g
"""


def procurement_kpis(procurement: DataFrame) -> DataFrame:
    return procurement.agg(
        F.count("*").alias("po_lines"), (sum0(F.sum("po_value")) / 1e6).alias("po_spend_m"),
        F.avg("sla_days").alias("avg_sla_days"), mean_pct("is_on_time_receipt").alias("on_time_receipt_pct"))


PROCUREMENT_KPIS_SQL = CLEAN + """
SELECT count(*) AS po_lines, coalesce(sum(po_value), 0) / 1e6 AS po_spend_m, avg(sla_days) AS avg_sla_days,
       100.0 * avg(is_on_time_receipt) AS on_time_receipt_pct FROM po
"""

# ---------------------------------------------------------------- jobs


def exec_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return exec_kpis(Tables(spark, root).orders)


def finance_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return finance_growth(Tables(spark, root).orders)


def finance_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return finance_snapshot(Tables(spark, root).orders)


def late_revenue_share_job(spark: SparkSession, root: str) -> DataFrame:
    return late_revenue_share(Tables(spark, root).orders)


def otif_order_job(spark: SparkSession, root: str) -> DataFrame:
    return otif_order(Tables(spark, root).orders)


def fill_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_rate(Tables(spark, root).shipments)


def logistics_job(spark: SparkSession, root: str) -> DataFrame:
    return logistics(Tables(spark, root).shipments)


def warehouse_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_scorecard(Tables(spark, root).orders)


def transport_mode_mix_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return transport_mode_mix(t.shipments, t.codes)


def late_by_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_by_warehouse(t.orders, t.warehouses)


def late_by_carrier_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_by_carrier(t.shipments, t.codes)


def category_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_revenue(t.orders, t.products)


def otif_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return otif_by_category(t.orders, t.products)


def abc_service_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return abc_service(t.orders, t.products)


def customer_ltv_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_ltv(t.orders, t.customers)


def customer_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_kpis(t.orders, t.customers)


def customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_segments(t.orders, t.customers)


def demand_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return demand_weekly(t.orders, t.products)


def inventory_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory_kpis(Tables(spark, root).inventory)


def inventory_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory_latest(Tables(spark, root).inventory)


def stockout_risk_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stockout_risk(t.inventory, t.products)


def procurement_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement_kpis(Tables(spark, root).procurement)
