"""Decision economics: where service failures put dollars at risk.

Late revenue is the sales value of late revenue lines.  It measures exposure
to a service failure, never sales that were lost, and nothing here makes a
causal claim.  Rankings always carry a name tie-break so results are stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import key_year, mean_pct, round_half_away, sum0, sum_if, wilson_columns
from tidewater.functions.joins import code_set, product_attrs, warehouse_names
from tidewater.functions.sql_twin import CLEAN, key_year as sql_year
from tidewater.operators.kpis import customer_kpis, is_late_rev, is_rev
from tidewater.sources.tables import Tables

# Wilson intervals in these reports use the rounded two-sided 95% quantile.
Z_REPORT = 1.96
# The network OTIF target, in percent.
OTIF_TARGET_PCT = 92.0


def wilson_pct(successes: Column | str, n: Column | str, z: float = Z_REPORT) -> tuple[Column, Column]:
    """Wilson bounds in percent, clipped to [0, 100]."""
    w = wilson_columns(successes, n, z)
    return w["low"] * 100.0, w["high"] * 100.0


def _clamp01(x: float) -> float:
    return min(1.0, max(0.0, float(x)))


# ---------------------------------------------------------------- exposure totals


def value_at_stake(orders: DataFrame, shipments: DataFrame, inventory: DataFrame,
                   customers: DataFrame) -> DataFrame:
    """One row of dollar exposure: late revenue and profit, order OTIF with its
    Wilson interval and gap to target, freight, delay, expedite, unfilled, LTV at risk."""
    money = orders.agg(
        sum0(sum_if(is_rev(), "net_sales")).alias("revenue"),
        sum0(sum_if(is_late_rev(), "net_sales")).alias("late_revenue"),
        sum0(sum_if(is_rev(), "line_profit")).alias("profit"),
        sum0(sum_if(is_late_rev(), "line_profit")).alias("late_profit"))
    per_order = orders.groupBy("order_id").agg(F.min("is_otif").alias("otif"))
    otif = per_order.agg(F.count("*").alias("n"), F.sum("otif").alias("s"))
    low, high = wilson_pct("s", "n")
    otif = otif.select((F.col("s") * 100.0 / F.col("n")).alias("otif_pct"),
                       low.alias("otif_low"), high.alias("otif_high"))
    ship = shipments.agg(
        sum0(F.sum("freight_cost")).alias("freight"), sum0(F.sum("delay_cost")).alias("delay_cost"),
        sum0(sum_if(F.col("is_advance") == 1, "freight_cost")).alias("expedite_freight"))
    unfilled = inventory.agg(sum0(F.sum("unfilled_value")).alias("unfilled_value"))
    ck = customer_kpis(orders, customers).select(
        (F.col("customers") * F.round("avg_ltv", 2) * F.col("churn_proxy_180d_pct") / 100.0).alias("ltv_at_risk"))
    # Each part is a one-row aggregate; struct-valued scalar subqueries combine
    # them without joining or crossing any rows.
    o = _one_row(otif)
    sh = _one_row(ship)
    return money.select(
        "revenue", "late_revenue", "profit", "late_profit",
        o["otif_pct"].alias("otif_pct"), o["otif_low"].alias("otif_low"), o["otif_high"].alias("otif_high"),
        (F.lit(OTIF_TARGET_PCT) - o["otif_pct"]).alias("otif_gap_pp"),
        sh["freight"].alias("freight"), sh["delay_cost"].alias("delay_cost"),
        sh["expedite_freight"].alias("expedite_freight"),
        _one_row(unfilled)["unfilled_value"].alias("unfilled_value"),
        _one_row(ck)["ltv_at_risk"].alias("ltv_at_risk"))


def _one_row(frame: DataFrame) -> Column:
    """A one-row frame as a struct-valued scalar subquery."""
    return frame.select(F.struct(*frame.columns)).scalar()


VALUE_AT_STAKE_SQL = CLEAN + """
, m AS (SELECT coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS revenue,
               coalesce(sum(CASE WHEN is_revenue = 1 AND is_late = 1 THEN net_sales END), 0) AS late_revenue,
               coalesce(sum(CASE WHEN is_revenue = 1 THEN line_profit END), 0) AS profit,
               coalesce(sum(CASE WHEN is_revenue = 1 AND is_late = 1 THEN line_profit END), 0) AS late_profit FROM o),
  g AS (SELECT order_id, min(is_otif) AS otif FROM o GROUP BY 1),
  w AS (SELECT count(*) AS n, sum(otif) AS s, sum(otif) / count(*) AS p FROM g),
  wb AS (SELECT p, (p + 1.96*1.96/(2*n)) / (1 + 1.96*1.96/n) AS c,
                1.96 * sqrt((p*(1-p) + 1.96*1.96/(4*n)) / n) / (1 + 1.96*1.96/n) AS h FROM w),
  sh AS (SELECT coalesce(sum(freight_cost), 0) AS freight, coalesce(sum(delay_cost), 0) AS delay_cost,
                coalesce(sum(CASE WHEN is_advance = 1 THEN freight_cost END), 0) AS expedite_freight FROM s),
  u AS (SELECT coalesce(sum(unfilled_value), 0) AS unfilled_value FROM inv),
  cl AS (SELECT c.customer_key, coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS monetary,
                max(CAST(try_strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS last_order
         FROM o JOIN dim_customer c USING (customer_key) WHERE order_date_key IS NOT NULL GROUP BY 1),
  b AS (SELECT max(CAST(try_strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS as_of FROM o),
  ck AS (SELECT count(*) AS customers, avg(round(monetary, 2)) AS avg_ltv,
                100.0 * avg(CASE WHEN date_diff('day', last_order, as_of) > 180 THEN 1 ELSE 0 END) AS churn FROM cl, b)
SELECT revenue, late_revenue, profit, late_profit, 100.0 * p AS otif_pct,
       100.0 * greatest(0, c - h) AS otif_low, 100.0 * least(1, c + h) AS otif_high,
       92.0 - 100.0 * p AS otif_gap_pp, freight, delay_cost, expedite_freight, unfilled_value,
       customers * round(avg_ltv, 2) * churn / 100.0 AS ltv_at_risk
FROM m, wb, sh, u, ck
"""


def revenue_yoy_pair(orders: DataFrame, from_year: int = 2023, to_year: int = 2024) -> DataFrame:
    """Revenue in millions for two calendar years and the change, each rounded
    to 2 decimals; all null when either year has no line."""
    y = key_year("order_date_key")
    agg = orders.filter(y.isin(from_year, to_year)).agg(
        F.count(F.when(y == from_year, 1)).alias("n_from"),
        F.count(F.when(y == to_year, 1)).alias("n_to"),
        sum0(sum_if(is_rev() & (y == from_year), "net_sales")).alias("r_from"),
        sum0(sum_if(is_rev() & (y == to_year), "net_sales")).alias("r_to"))
    both = (F.col("n_from") > 0) & (F.col("n_to") > 0)
    rf = round_half_away(F.col("r_from") / 1e6, 2)
    rt = round_half_away(F.col("r_to") / 1e6, 2)
    return agg.select(F.lit(from_year).alias("from_year"), F.lit(to_year).alias("to_year"),
                      F.when(both, rf).alias("revenue_from_m"), F.when(both, rt).alias("revenue_to_m"),
                      F.when(both, round_half_away(rt - rf, 2)).alias("delta_m"))


REVENUE_YOY_PAIR_SQL = CLEAN + f"""
, y AS (SELECT {sql_year('order_date_key')} AS yr, * FROM o),
  a AS (SELECT count(CASE WHEN yr = 2023 THEN 1 END) AS nf, count(CASE WHEN yr = 2024 THEN 1 END) AS nt,
               round(coalesce(sum(CASE WHEN yr = 2023 AND is_revenue = 1 THEN net_sales END), 0) / 1e6, 2) AS rf,
               round(coalesce(sum(CASE WHEN yr = 2024 AND is_revenue = 1 THEN net_sales END), 0) / 1e6, 2) AS rt FROM y)
SELECT 2023 AS from_year, 2024 AS to_year, CASE WHEN nf > 0 AND nt > 0 THEN rf END AS revenue_from_m,
       CASE WHEN nf > 0 AND nt > 0 THEN rt END AS revenue_to_m,
       CASE WHEN nf > 0 AND nt > 0 THEN round(rt - rf, 2) END AS delta_m FROM a
"""

# ---------------------------------------------------------------- exceptions


def warehouse_exceptions(orders: DataFrame, warehouses: DataFrame, limit: int = 12) -> DataFrame:
    """Top warehouses by late revenue with line late and OTIF %, orders and a
    Wilson interval (percent) on OTIF at the (warehouse, order) grain.

    The fixed-size warehouse dimension is joined by broadcast on the map side;
    lines are then combined per (warehouse, order) and per warehouse, two
    shuffles of partially aggregated rows.
    """
    lines = orders.join(warehouse_names(warehouses), "warehouse_key")
    per_order = lines.groupBy("warehouse_name", "order_id").agg(
        F.count("*").alias("lines"), F.sum("is_late").alias("late_n"), F.sum("is_otif").alias("otif_n"),
        F.min("is_otif").alias("otif"), F.sum(F.when(is_late_rev(), F.col("net_sales"))).alias("late_rev"))
    per_wh = per_order.groupBy("warehouse_name").agg(
        sum0(F.sum("late_rev")).alias("late_revenue"),
        (F.sum("late_n") * 100.0 / F.sum("lines")).alias("late_pct"),
        (F.sum("otif_n") * 100.0 / F.sum("lines")).alias("otif_pct"),
        F.count("*").alias("orders"), F.sum("otif").alias("s"))
    low, high = wilson_pct("s", "orders")
    order = Window.orderBy(F.col("late_revenue").desc(), F.col("warehouse_name").asc())
    ranked = per_wh.select(F.row_number().over(order).alias("rank"), "warehouse_name", "late_revenue",
                           "late_pct", "otif_pct", "orders", low.alias("otif_low"), high.alias("otif_high"))
    return ranked.filter(F.col("rank") <= limit)


WAREHOUSE_EXCEPTIONS_SQL = CLEAN + """
, l AS (SELECT o.*, w.warehouse_name FROM o JOIN dim_warehouse w USING (warehouse_key)),
  wo AS (SELECT warehouse_name, order_id, min(is_otif) AS otif FROM l GROUP BY 1, 2),
  pw AS (SELECT warehouse_name, count(*) AS n, sum(otif) AS s FROM wo GROUP BY 1),
  g AS (SELECT warehouse_name,
               coalesce(sum(CASE WHEN is_revenue = 1 AND is_late = 1 THEN net_sales END), 0) AS late_revenue,
               100.0 * avg(is_late) AS late_pct, 100.0 * avg(is_otif) AS otif_pct,
               count(DISTINCT order_id) AS orders FROM l GROUP BY 1),
  wb AS (SELECT warehouse_name, s / n AS p, n FROM pw),
  wc AS (SELECT warehouse_name, (p + 1.96*1.96/(2*n)) / (1 + 1.96*1.96/n) AS c,
                1.96 * sqrt((p*(1-p) + 1.96*1.96/(4*n)) / n) / (1 + 1.96*1.96/n) AS h FROM wb),
  r AS (SELECT CAST(row_number() OVER (ORDER BY late_revenue DESC, g.warehouse_name ASC) AS INTEGER) AS rank,
               g.warehouse_name, late_revenue, late_pct, otif_pct, orders,
               100.0 * greatest(0, c - h) AS otif_low, 100.0 * least(1, c + h) AS otif_high
        FROM g JOIN wc USING (warehouse_name))
SELECT * FROM r WHERE rank <= 12
"""


def carrier_exceptions(shipments: DataFrame, codes: DataFrame, limit: int = 8) -> DataFrame:
    """Top carriers by delay cost, with freight, late % and shipments."""
    carriers = code_set(codes, "carrier", "carrier_key", "label").withColumnRenamed("label", "carrier_name")
    per = (shipments.join(carriers, "carrier_key")
           .groupBy("carrier_name")
           .agg(F.sum("delay_cost").alias("delay_cost"), F.sum("freight_cost").alias("freight"),
                mean_pct("is_late").alias("late_pct"), F.count("*").alias("shipments")))
    order = Window.orderBy(F.col("delay_cost").desc_nulls_last(), F.col("carrier_name").asc())
    return (per.select(F.row_number().over(order).alias("rank"), *per.columns)
            .filter(F.col("rank") <= limit))


CARRIER_EXCEPTIONS_SQL = CLEAN + """
, g AS (SELECT c.label AS carrier_name, sum(delay_cost) AS delay_cost, sum(freight_cost) AS freight,
               100.0 * avg(is_late) AS late_pct, count(*) AS shipments
        FROM s JOIN dim_code c ON c.code_set = 'carrier' AND c.code_key = s.carrier_key GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY delay_cost DESC NULLS LAST, carrier_name) AS INTEGER) AS rank, *
               FROM g) WHERE rank <= 8
"""


def action_queue(orders: DataFrame, shipments: DataFrame, warehouses: DataFrame, codes: DataFrame,
                 top: int = 5) -> DataFrame:
    """The top warehouse and carrier exceptions as owned actions with dollars at stake."""
    wh = warehouse_exceptions(orders, warehouses, limit=top).select(
        F.lit("warehouse").alias("kind"), F.col("warehouse_name").alias("name"),
        F.col("rank").cast("int").alias("position"), F.col("late_revenue").alias("dollars"),
        F.lit("Warehouse ops").alias("owner"), F.lit("late_revenue").alias("metric"))
    ca = carrier_exceptions(shipments, codes, limit=top).select(
        F.lit("carrier").alias("kind"), F.col("carrier_name").alias("name"),
        F.col("rank").cast("int").alias("position"), F.col("delay_cost").alias("dollars"),
        F.lit("Transportation").alias("owner"), F.lit("delay_cost").alias("metric"))
    return wh.unionByName(ca)


ACTION_QUEUE_SQL = (
    "WITH we AS (" + WAREHOUSE_EXCEPTIONS_SQL.replace("rank <= 12", "rank <= 5") + "),\n"
    " ce AS (" + CARRIER_EXCEPTIONS_SQL.replace("rank <= 8", "rank <= 5") + ")\n"
    "SELECT 'warehouse' AS kind, warehouse_name AS name, rank AS position, late_revenue AS dollars,"
    " 'Warehouse ops' AS owner, 'late_revenue' AS metric FROM we\n"
    "UNION ALL SELECT 'carrier', carrier_name, rank, delay_cost, 'Transportation', 'delay_cost' FROM ce\n"
)

# ---------------------------------------------------------------- order grain and exposure split


def order_rollup(orders: DataFrame, warehouses: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order: warehouse and category of its largest revenue line,
    whether any line is late, and its late sales.

    The largest line is the minimum of (-sales, warehouse, category-null,
    category) as a struct, a plain partial aggregate keyed by order.
    """
    lines = (orders.join(warehouse_names(warehouses), "warehouse_key")
             .join(product_attrs(products, "category_name"), "product_key", "left")
             .withColumn("sales", F.when(F.col("is_revenue") == 1, F.coalesce(F.col("net_sales"), F.lit(0.0)))
                         .otherwise(F.lit(0.0))))
    pick = F.struct((-F.col("sales")).alias("neg_sales"), F.col("warehouse_name"),
                    F.col("category_name").isNull().alias("no_cat"), F.col("category_name"))
    per = lines.groupBy("order_id").agg(
        F.min(pick).alias("top"), F.max("is_late").alias("is_late"),
        sum0(F.sum(F.when(F.col("is_late") == 1, F.col("sales")))).alias("late_sales"))
    return per.select("order_id", F.col("top.warehouse_name").alias("warehouse_name"),
                      F.coalesce(F.col("top.category_name"), F.lit("UNKNOWN")).alias("category_name"),
                      F.col("is_late").cast("int").alias("is_late"), "late_sales")


ORDER_ROLLUP_SQL = CLEAN + """
, l AS (SELECT o.order_id, o.is_late, w.warehouse_name, p.category_name,
               CASE WHEN o.is_revenue = 1 THEN coalesce(o.net_sales, 0) ELSE 0 END AS sales
        FROM o JOIN dim_warehouse w USING (warehouse_key) LEFT JOIN dim_product p USING (product_key)),
  r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY sales DESC, warehouse_name ASC,
                                     category_name ASC NULLS LAST) AS rn FROM l)
SELECT order_id, max(CASE WHEN rn = 1 THEN warehouse_name END) AS warehouse_name,
       coalesce(max(CASE WHEN rn = 1 THEN category_name END), 'UNKNOWN') AS category_name,
       max(is_late) AS is_late, coalesce(sum(CASE WHEN is_late = 1 THEN sales END), 0) AS late_sales
FROM r GROUP BY order_id
"""


def exposure_split(rollup: DataFrame) -> DataFrame:
    """Split each warehouse's late-order sales into the part its order volume
    explains at the rest-of-network late rate and the excess from its own lateness.

    Network totals come from a window over the per-warehouse rows (one row per
    warehouse), so every warehouse is split in one pass.  Law: volume + excess = pool.
    """
    per = rollup.groupBy("warehouse_name").agg(
        F.count("*").alias("orders"), F.sum("is_late").cast("long").alias("late_orders"),
        sum0(F.sum("late_sales")).alias("pool_raw"))
    net = Window.partitionBy()
    rest_orders = F.sum("orders").over(net) - F.col("orders")
    rest_late = F.sum("late_orders").over(net) - F.col("late_orders")
    with_rest = per.withColumn("rest_orders", rest_orders).withColumn("rest_late", rest_late) \
        .filter(F.col("rest_orders") > 0)
    rest_rate = F.col("rest_late") / F.col("rest_orders")
    volume = F.when(F.col("late_orders") == 0, F.lit(0.0)).otherwise(
        F.col("orders") * rest_rate * F.col("pool_raw") / F.col("late_orders"))
    s = with_rest.select("warehouse_name", "orders", "late_orders",
                         round_half_away("pool_raw", 2).alias("pool"), rest_rate.alias("rest_rate"),
                         round_half_away(volume, 2).alias("volume"))
    s = s.withColumn("excess", F.col("pool") - F.col("volume")).withColumn(
        "share", F.when(F.col("pool") == 0, F.lit(0.0)).otherwise(F.col("excess") / F.col("pool")))
    biggest = (F.col("pool") > 0) & (F.col("pool") >= F.max("pool").over(net))
    verdict = (F.when(biggest & (F.abs("share") < 0.10), F.lit("large, not later"))
               .when(F.col("share") >= 0.5, F.lit("later")).otherwise(F.lit("mixed")))
    focus_order = Window.orderBy(F.col("pool").desc(), F.col("warehouse_name").desc())
    return s.select("warehouse_name", "orders", "late_orders", "pool", "rest_rate", "volume", "excess",
                    "share", verdict.alias("verdict"),
                    (F.row_number().over(focus_order) == 1).alias("focus"))


EXPOSURE_SPLIT_SQL = (
    "WITH r AS (" + ORDER_ROLLUP_SQL + "),\n"
    """ pw AS (SELECT warehouse_name, count(*) AS orders, CAST(sum(is_late) AS BIGINT) AS late_orders,
                   coalesce(sum(late_sales), 0) AS pool_raw FROM r GROUP BY 1),
  t AS (SELECT *, sum(orders) OVER () - orders AS ro, sum(late_orders) OVER () - late_orders AS rl FROM pw),
  v AS (SELECT warehouse_name, orders, late_orders, round(pool_raw, 2) AS pool, rl / ro AS rest_rate,
               round(CASE WHEN late_orders = 0 THEN 0 ELSE orders * (rl / ro) * pool_raw / late_orders END, 2) AS volume
        FROM t WHERE ro > 0),
  e AS (SELECT *, pool - volume AS excess, CASE WHEN pool = 0 THEN 0 ELSE (pool - volume) / pool END AS share,
               max(pool) OVER () AS mp FROM v)
SELECT warehouse_name, orders, late_orders, pool, rest_rate, volume, excess, share,
       CASE WHEN pool > 0 AND pool >= mp AND abs(share) < 0.10 THEN 'large, not later'
            WHEN share >= 0.5 THEN 'later' ELSE 'mixed' END AS verdict,
       row_number() OVER (ORDER BY pool DESC, warehouse_name DESC) = 1 AS focus
FROM e
""")

# ---------------------------------------------------------------- scenarios


def close_late_gap(orders: DataFrame, warehouses: DataFrame, close_pct: float = 0.25) -> DataFrame:
    """Late revenue protected by closing a share of the late gap, per warehouse
    and for the whole network (a rollup row named NETWORK)."""
    frac = _clamp01(close_pct)
    g = (orders.join(warehouse_names(warehouses), "warehouse_key")
         .rollup("warehouse_name")
         .agg(sum0(sum_if(is_late_rev(), "net_sales")).alias("late_revenue"),
              F.grouping("warehouse_name").alias("total")))
    scope = F.when(F.col("total") == 1, F.lit("NETWORK")).otherwise(F.col("warehouse_name"))
    return g.select(scope.alias("scope"), "late_revenue", F.lit(frac).alias("close_pct"),
                    (F.col("late_revenue") * frac).alias("protected"))


CLOSE_LATE_GAP_SQL = CLEAN + """
, l AS (SELECT o.*, w.warehouse_name FROM o JOIN dim_warehouse w USING (warehouse_key)),
  g AS (SELECT warehouse_name AS scope, coalesce(sum(CASE WHEN is_revenue = 1 AND is_late = 1 THEN net_sales END), 0) AS lr
        FROM l GROUP BY 1
        UNION ALL SELECT 'NETWORK', coalesce(sum(CASE WHEN is_revenue = 1 AND is_late = 1 THEN net_sales END), 0) FROM l)
SELECT scope, lr AS late_revenue, 0.25 AS close_pct, lr * 0.25 AS protected FROM g
"""


def cut_expedite(shipments: DataFrame, cut_pct: float = 0.30) -> DataFrame:
    """Freight saved by cutting a share of advance (expedited) shipments."""
    frac = _clamp01(cut_pct)
    return shipments.agg(sum0(sum_if(F.col("is_advance") == 1, "freight_cost")).alias("expedite_freight")).select(
        "expedite_freight", F.lit(frac).alias("cut_pct"), (F.col("expedite_freight") * frac).alias("savings"))


CUT_EXPEDITE_SQL = CLEAN + """
SELECT coalesce(sum(CASE WHEN is_advance = 1 THEN freight_cost END), 0) AS expedite_freight, 0.3 AS cut_pct,
       coalesce(sum(CASE WHEN is_advance = 1 THEN freight_cost END), 0) * 0.3 AS savings FROM s
"""

# What-if shocks: (kind, magnitude).  Percent for inventory, demand and price,
# days for supplier_delay; promotion takes no magnitude.
DEFAULT_SHOCKS = (("inventory", 20.0), ("supplier_delay", 5.0), ("demand", 10.0), ("price", 5.0),
                  ("promotion", 0.0))
SHOCK_KINDS = ("inventory", "supplier_delay", "demand", "price", "promotion")
SCENARIO_KPIS = ("revenue", "profit", "late_revenue", "margin_pct", "otif_pct", "stockout_pct", "coverage")


def scenario_baselines(orders: DataFrame, inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per warehouse: revenue, profit, late revenue, margin %, order OTIF %,
    stockout %, coverage and total on-hand value."""
    names = warehouse_names(warehouses)
    lines = orders.join(names, "warehouse_key")
    per_order = lines.groupBy("warehouse_name", "order_id").agg(
        F.min("is_otif").alias("otif"), F.sum(F.when(is_rev(), F.col("net_sales"))).alias("rev"),
        F.sum(F.when(is_rev(), F.col("line_profit"))).alias("prof"),
        F.sum(F.when(is_late_rev(), F.col("net_sales"))).alias("lrev"))
    sales = per_order.groupBy("warehouse_name").agg(
        sum0(F.sum("rev")).alias("revenue"), sum0(F.sum("prof")).alias("profit"),
        sum0(F.sum("lrev")).alias("late_revenue"), mean_pct("otif").alias("otif_pct"))
    cover = F.when(F.col("demand_units") > 0, F.col("on_hand_units") / F.col("demand_units"))
    stock = (inventory.join(names, "warehouse_key").groupBy("warehouse_name")
             .agg(mean_pct("stockout_flag").alias("stockout_pct"), F.avg(cover).alias("coverage"),
                  sum0(F.sum("on_hand_value")).alias("on_hand_value")))
    return (sales.join(stock, "warehouse_name", "left")
            .withColumn("margin_pct", F.try_divide(F.col("profit") * 100.0, F.col("revenue"))))


def _project(kind: str, m: float) -> dict[str, Column]:
    """Projected KPI columns under one shock; KPIs not named keep their baseline."""
    b = {k: F.col(k) for k in SCENARIO_KPIS}
    p = dict(b)

    def clamp_otif(c: Column) -> Column:
        return F.least(F.lit(OTIF_TARGET_PCT), F.greatest(F.lit(0.0), c))

    if kind == "inventory":
        p["coverage"] = b["coverage"] * (1 + m / 100)
        p["otif_pct"] = clamp_otif(b["otif_pct"] + 0.08 * m)
        p["stockout_pct"] = F.greatest(F.lit(0.0), b["stockout_pct"] * (1 - 0.012 * m))
        p["profit"] = b["profit"] - F.col("on_hand_value") * (m / 100) * 0.02
    elif kind == "supplier_delay":
        p["otif_pct"] = clamp_otif(b["otif_pct"] - 1.8 * m)
        p["late_revenue"] = b["late_revenue"] * (1 + 0.035 * m)
        p["profit"] = b["profit"] * (1 - 0.004 * m)
    elif kind == "demand":
        p["revenue"] = b["revenue"] * (1 + m / 100)
        p["stockout_pct"] = F.greatest(F.lit(0.0), b["stockout_pct"] + 0.22 * m)
        p["otif_pct"] = clamp_otif(b["otif_pct"] - 0.12 * m)
        p["profit"] = b["profit"] * (1 + 0.7 * m / 100)
    elif kind == "price":
        factor = (1 + m / 100) * (1 - 0.55 * m / 100)
        p["revenue"] = b["revenue"] * factor
        p["profit"] = b["profit"] * factor
    elif kind == "promotion":
        p["revenue"] = b["revenue"] * 1.12
        p["margin_pct"] = b["margin_pct"] - 1.5
        p["profit"] = p["revenue"] * p["margin_pct"] / 100
        p["stockout_pct"] = b["stockout_pct"] + 2.4
        p["otif_pct"] = clamp_otif(b["otif_pct"] - 1.4)
    else:
        raise ValueError(f"unknown shock kind {kind!r}; expected one of {SHOCK_KINDS}")
    return p


def scenario_grid(baselines: DataFrame, shocks=DEFAULT_SHOCKS) -> DataFrame:
    """Baseline, projected value and delta of seven KPIs per warehouse under
    each linear what-if shock.  Shocks are a parameter list, expanded per
    warehouse row with ``explode``: no join is needed."""
    cells = []
    for kind, magnitude in shocks:
        proj = _project(kind, float(magnitude))
        for kpi in SCENARIO_KPIS:
            cells.append(F.struct(F.lit(kind).alias("shock"), F.lit(kpi).alias("kpi"),
                                  F.col(kpi).cast("double").alias("baseline"),
                                  proj[kpi].cast("double").alias("projected")))
    exploded = baselines.select("warehouse_name", F.explode(F.array(*cells)).alias("c"))
    return exploded.select("warehouse_name", "c.shock", "c.kpi", "c.baseline", "c.projected",
                           (F.col("c.projected") - F.col("c.baseline")).alias("delta"))


# ---------------------------------------------------------------- decision ledger

# Statuses requested by events, assigned to the sorted distinct event types in turn.
LEDGER_CYCLE = ("proposed", "accepted", "rejected", "done", "archived")
LEDGER_VALID = ("proposed", "accepted", "rejected", "done")


def ledger_events(events: DataFrame) -> DataFrame:
    """Status requests from an event log: item = user_id, at = ts, requested
    status from the event type's position among the sorted distinct types."""
    valid = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                          & F.col("event_type").isNotNull())
    types = valid.select("event_type").distinct()
    pos = F.row_number().over(Window.orderBy("event_type")) - 1
    cycle = F.array(*[F.lit(s) for s in LEDGER_CYCLE])
    mapping = types.select("event_type", F.element_at(cycle, (pos % len(LEDGER_CYCLE) + 1).cast("int"))
                           .alias("requested"))
    return valid.join(mapping, "event_type")


def ledger_state(requests: DataFrame) -> DataFrame:
    """Current status, ordered history and error count per decision item.

    Exact repeats are removed first, and only what orders and states an event is
    brought together per item; events then apply in
    (at, event_id, event_type) order.  The first event creates the item as
    proposed; later events move it when they request a valid status and count
    as errors otherwise.  The history array is the output itself, so it is
    the one per-item collection.
    """
    ev = F.struct("ts", "event_id", "event_type", "requested")
    per = requests.distinct().groupBy(F.col("user_id").alias("item")).agg(F.sort_array(F.collect_list(ev)).alias("ev"))
    valid = F.array(*[F.lit(s) for s in LEDGER_VALID])
    later = F.slice("ev", 2, F.greatest(F.size("ev") - 1, F.lit(0)))
    applied = F.filter(later, lambda e: F.array_contains(valid, e["requested"]))
    first = F.struct(F.lit("proposed").alias("status"), F.col("ev")[0]["ts"].alias("at"))
    history = F.concat(F.array(first), F.transform(applied, lambda e: F.struct(
        e["requested"].alias("status"), e["ts"].alias("at"))))
    return per.select("item", F.element_at(history, -1)["status"].alias("status"), history.alias("history"),
                      F.size(F.filter(later, lambda e: ~F.array_contains(valid, e["requested"]))).cast("long")
                      .alias("errors"))


# ---------------------------------------------------------------- jobs


def value_at_stake_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return value_at_stake(t.orders, t.shipments, t.inventory, t.customers)


def revenue_yoy_pair_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_yoy_pair(Tables(spark, root).orders)


def warehouse_exceptions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return warehouse_exceptions(t.orders, t.warehouses)


def carrier_exceptions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return carrier_exceptions(t.shipments, t.codes)


def action_queue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return action_queue(t.orders, t.shipments, t.warehouses, t.codes)


def order_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_rollup(t.orders, t.warehouses, t.products)


def exposure_split_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exposure_split(order_rollup(t.orders, t.warehouses, t.products))


def close_late_gap_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return close_late_gap(t.orders, t.warehouses)


def cut_expedite_job(spark: SparkSession, root: str) -> DataFrame:
    return cut_expedite(Tables(spark, root).shipments)


def scenario_grid_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return scenario_grid(scenario_baselines(t.orders, t.inventory, t.warehouses))


def ledger_state_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger_state(ledger_events(Tables(spark, root).raw("events")))
