"""Dashboard measure families as grouped aggregations.

Each family is evaluated per group (a month, a warehouse, a vendor, ...).
Rules that keep them exact and scalable:

* each fact is aggregated to the group before facts are combined; fact rows
  are never joined to fact rows, only aggregated rows are (full outer join on
  the group key, absent parts 0 in sums and null in ratios);
* shares of distinct orders ``D(condition) / D(all)`` roll the lines up to
  one row per (group, order) with the ``max`` of each condition first, so
  several distinct counts cost one shuffle instead of an ``Expand``;
* closing balances are taken on the last date with data, never summed over dates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import key_month, key_to_date, key_year, ratio, sum0, sum_if
from tidewater.functions.joins import by_size, code_set, product_attrs
from tidewater.functions.sql_twin import CLEAN, key_date, key_month as sql_month, key_year as sql_year
from tidewater.operators.kpis import is_rev
from tidewater.sources.tables import Tables


def _capped(value: Column, most: float) -> Column:
    """``value``, at most ``most``; null stays null, which ``least`` alone would turn into ``most``."""
    return F.when(value.isNotNull(), F.least(value, F.lit(most)))


def full_outer(frames: list[DataFrame], key: str | list[str]) -> DataFrame:
    """Combine per-group aggregates that may each miss some groups."""
    keys = [key] if isinstance(key, str) else key
    return reduce(lambda a, b: a.join(b, keys, "full"), frames)


def distinct_shares(lines: DataFrame, group: str, conditions: dict[str, Column]) -> DataFrame:
    """Per group: ``n_orders`` = D(all) and, per condition, D(condition)."""
    per_order = lines.groupBy(group, "order_id").agg(
        *[F.max(cond.cast("int")).alias(name) for name, cond in conditions.items()])
    return per_order.groupBy(group).agg(
        F.count("*").alias("n_orders"),
        *[F.sum(name).cast("long").alias(name) for name in conditions])


def _dated(orders: DataFrame, key: str = "order_date_key") -> DataFrame:
    return orders.filter(F.col(key).isNotNull()).withColumn("month", key_month(key))


def _z(c: Column) -> Column:
    """A missing term counts as 0 in a weighted score."""
    return F.coalesce(c, F.lit(0.0))


def _growth(current: str, prior: str) -> Column:
    return ratio(F.col(current) - F.col(prior), prior)


# ---------------------------------------------------------------- sales and orders


def sales_measures(orders: DataFrame) -> DataFrame:
    """Sales family per month: revenue, gross, discount, profit, COGS, units and ratios."""
    r = is_rev()
    g = _dated(orders).groupBy("month").agg(
        sum0(sum_if(r, "net_sales")).alias("revenue"),
        sum0(sum_if(r, "gross_sales")).alias("gross_sales"),
        sum0(sum_if(r, "discount_amount")).alias("discount_amount"),
        sum0(sum_if(r, "line_profit")).alias("profit"),
        sum0(sum_if(r, "cogs_amount")).alias("cogs"),
        F.coalesce(F.sum(F.when(r, F.col("quantity"))), F.lit(0)).cast("long").alias("units_sold"),
        sum0(sum_if(r & (F.col("is_perfect_order") == 1), "net_sales")).alias("perfect_order_revenue"),
        F.count("*").alias("order_lines"),
        F.sum(r.cast("int")).alias("rev_lines"),
        F.avg(F.col("is_late").cast("double")).alias("late_risk"),
        sum0(sum_if(F.col("is_fraud") == 1, "net_sales")).alias("fraud_value"))
    return g.select(
        "month", "revenue", "gross_sales", "discount_amount", "profit", "cogs", "units_sold",
        "perfect_order_revenue", ratio("discount_amount", "gross_sales").alias("discount_rate"),
        ratio("profit", "revenue").alias("profit_margin"), ratio("revenue", "units_sold").alias("asp"),
        "order_lines", ratio("rev_lines", "order_lines").alias("line_fill_rate"), "late_risk", "fraud_value")


SALES_MEASURES_SQL = CLEAN + f"""
, g AS (SELECT {sql_month('order_date_key')} AS month,
  coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS revenue,
  coalesce(sum(CASE WHEN is_revenue = 1 THEN gross_sales END), 0) AS gross_sales,
  coalesce(sum(CASE WHEN is_revenue = 1 THEN discount_amount END), 0) AS discount_amount,
  coalesce(sum(CASE WHEN is_revenue = 1 THEN line_profit END), 0) AS profit,
  coalesce(sum(CASE WHEN is_revenue = 1 THEN cogs_amount END), 0) AS cogs,
  CAST(coalesce(sum(CASE WHEN is_revenue = 1 THEN quantity END), 0) AS BIGINT) AS units_sold,
  coalesce(sum(CASE WHEN is_revenue = 1 AND is_perfect_order = 1 THEN net_sales END), 0) AS perfect_order_revenue,
  count(*) AS order_lines, sum(is_revenue) AS rl, avg(is_late) AS late_risk,
  coalesce(sum(CASE WHEN is_fraud = 1 THEN net_sales END), 0) AS fraud_value
  FROM o WHERE order_date_key IS NOT NULL GROUP BY 1)
SELECT month, revenue, gross_sales, discount_amount, profit, cogs, units_sold, perfect_order_revenue,
  discount_amount / nullif(gross_sales, 0) AS discount_rate, profit / nullif(revenue, 0) AS profit_margin,
  revenue / nullif(units_sold, 0) AS asp, order_lines, rl / order_lines AS line_fill_rate, late_risk, fraud_value
FROM g
"""


def order_value_measures(orders: DataFrame) -> DataFrame:
    """Order volume, order value and active customers per month."""
    lines = _dated(orders)
    per_order = lines.groupBy("month", "order_id").agg(
        F.max(is_rev().cast("int")).alias("has_rev"),
        F.sum(F.when(is_rev(), F.col("net_sales"))).alias("rev"),
        F.sum(F.when(is_rev(), F.col("line_profit"))).alias("prof"))
    by_month = per_order.groupBy("month").agg(
        F.count("*").alias("order_volume"), F.sum("has_rev").cast("long").alias("revenue_orders"),
        F.sum("rev").alias("rev"), F.sum("prof").alias("prof"))
    active = (lines.filter(is_rev() & F.col("customer_key").isNotNull())
              .groupBy("month").agg(F.count_distinct("customer_key").alias("active_customers")))
    m = by_month.join(active, "month", "left").withColumn(
        "active_customers", F.coalesce("active_customers", F.lit(0)).cast("long"))
    return m.select("month", "order_volume", "revenue_orders", ratio("rev", "revenue_orders").alias("aov"),
                    ratio("prof", "revenue_orders").alias("profit_per_order"), "active_customers",
                    ratio("rev", "active_customers").alias("revenue_per_customer"))


ORDER_VALUE_MEASURES_SQL = CLEAN + f"""
, l AS (SELECT *, {sql_month('order_date_key')} AS month FROM o WHERE order_date_key IS NOT NULL),
  g AS (SELECT month, count(DISTINCT order_id) AS order_volume,
               count(DISTINCT CASE WHEN is_revenue = 1 THEN order_id END) AS revenue_orders,
               sum(CASE WHEN is_revenue = 1 THEN net_sales END) AS rev, sum(CASE WHEN is_revenue = 1 THEN line_profit END) AS prof,
               count(DISTINCT CASE WHEN is_revenue = 1 THEN customer_key END) AS active_customers FROM l GROUP BY 1)
SELECT month, order_volume, revenue_orders, rev / nullif(revenue_orders, 0) AS aov,
       prof / nullif(revenue_orders, 0) AS profit_per_order, active_customers,
       rev / nullif(active_customers, 0) AS revenue_per_customer FROM g
"""


def returns_measures(returns: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return value, units, orders, return rate and cost of returns per month."""
    ret = (returns.filter(F.col("return_date_key").isNotNull()).withColumn("month", key_month("return_date_key"))
           .groupBy("month").agg(
               sum0(F.sum("return_value")).alias("return_value"),
               F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("return_units"),
               F.count_distinct("order_id").alias("return_orders"),
               F.count_distinct(F.when(F.col("source_system_key") == 1, F.col("order_id"))).alias("src1_orders")))
    ords = _dated(orders).groupBy("month").agg(F.count_distinct("order_id").alias("order_volume"))
    ship = (_dated(shipments).groupBy("month").agg(F.avg("freight_cost").alias("cost_per_shipment")))
    m = full_outer([ret, ords, ship], "month")
    return m.select(
        "month", sum0(F.col("return_value")).alias("return_value"),
        F.coalesce("return_units", F.lit(0)).cast("long").alias("return_units"),
        F.coalesce("return_orders", F.lit(0)).cast("long").alias("return_orders"),
        ratio("src1_orders", "order_volume").alias("return_rate"),
        (sum0(F.col("return_value")) + 0.5 * F.coalesce("return_orders", F.lit(0))
         * F.coalesce("cost_per_shipment", F.lit(0.0))).alias("cost_of_returns"))


RETURNS_MEASURES_SQL = CLEAN + f"""
, r AS (SELECT {sql_month('return_date_key')} AS month, coalesce(sum(return_value), 0) AS rv,
               CAST(coalesce(sum(quantity), 0) AS BIGINT) AS ru, count(DISTINCT order_id) AS ro,
               count(DISTINCT CASE WHEN source_system_key = 1 THEN order_id END) AS r1
        FROM fact_returns WHERE return_date_key IS NOT NULL GROUP BY 1),
  ov AS (SELECT {sql_month('order_date_key')} AS month, count(DISTINCT order_id) AS v FROM o
         WHERE order_date_key IS NOT NULL GROUP BY 1),
  sh AS (SELECT {sql_month('order_date_key')} AS month, avg(freight_cost) AS cps FROM s
         WHERE order_date_key IS NOT NULL GROUP BY 1),
  m AS (SELECT month FROM r UNION SELECT month FROM ov UNION SELECT month FROM sh)
SELECT m.month, coalesce(rv, 0) AS return_value, coalesce(ru, 0) AS return_units, coalesce(ro, 0) AS return_orders,
       r1 / nullif(v, 0) AS return_rate, coalesce(rv, 0) + 0.5 * coalesce(ro, 0) * coalesce(cps, 0) AS cost_of_returns
FROM m LEFT JOIN r USING (month) LEFT JOIN ov USING (month) LEFT JOIN sh USING (month)
"""


def cost_to_serve(orders: DataFrame, shipments: DataFrame, returns: DataFrame, inventory: DataFrame) -> DataFrame:
    """Cost-to-serve family per month from four facts, each summed per month first."""
    r = is_rev()
    o = _dated(orders).groupBy("month").agg(
        F.sum(F.when(r, F.col("net_sales"))).alias("revenue"), F.sum(F.when(r, F.col("cogs_amount"))).alias("cogs"),
        F.sum(F.when(r, F.col("discount_amount"))).alias("discount"),
        F.sum(F.when(F.col("is_fraud") == 1, F.col("net_sales"))).alias("fraud"),
        F.sum(F.when(F.col("is_canceled") == 1, F.col("net_sales"))).alias("canceled_sales"))
    s = _dated(shipments).groupBy("month").agg(F.sum("freight_cost").alias("freight"),
                                               F.sum("delay_cost").alias("delay_cost"))
    rt = _dated(returns, "return_date_key").groupBy("month").agg(F.sum("return_value").alias("returns"))
    inv = _dated(inventory, "date_key").groupBy("month").agg(F.sum("unfilled_value").alias("unfilled"))
    m = full_outer([o, s, rt, inv], "month")
    z = {c: sum0(F.col(c)) for c in ("revenue", "cogs", "discount", "fraud", "canceled_sales", "freight",
                                      "delay_cost", "returns", "unfilled")}
    cts = z["discount"] + z["freight"] + z["delay_cost"] + z["returns"] + z["fraud"]
    total = z["cogs"] + z["freight"] + z["delay_cost"] + z["returns"] + z["unfilled"]
    return m.select("month", z["freight"].alias("freight"), z["delay_cost"].alias("delay_cost"),
                    cts.alias("cost_to_serve"),
                    (z["revenue"] - z["cogs"] - z["freight"]).alias("contribution_margin"),
                    total.alias("total_sc_cost"), ratio(cts, z["revenue"]).alias("cost_to_serve_pct"),
                    ratio(total, z["revenue"]).alias("sc_cost_pct"),
                    ratio(z["freight"], z["revenue"]).alias("freight_pct"),
                    (z["canceled_sales"] + z["fraud"] + z["unfilled"]).alias("lost_sales"))


COST_TO_SERVE_SQL = CLEAN + f"""
, a AS (SELECT {sql_month('order_date_key')} AS month, coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS revenue,
               coalesce(sum(CASE WHEN is_revenue = 1 THEN cogs_amount END), 0) AS cogs,
               coalesce(sum(CASE WHEN is_revenue = 1 THEN discount_amount END), 0) AS discount,
               coalesce(sum(CASE WHEN is_fraud = 1 THEN net_sales END), 0) AS fraud,
               coalesce(sum(CASE WHEN is_canceled = 1 THEN net_sales END), 0) AS canceled
        FROM o WHERE order_date_key IS NOT NULL GROUP BY 1),
  b AS (SELECT {sql_month('order_date_key')} AS month, coalesce(sum(freight_cost), 0) AS freight,
               coalesce(sum(delay_cost), 0) AS delay_cost FROM s WHERE order_date_key IS NOT NULL GROUP BY 1),
  c AS (SELECT {sql_month('return_date_key')} AS month, coalesce(sum(return_value), 0) AS returns FROM fact_returns
        WHERE return_date_key IS NOT NULL GROUP BY 1),
  d AS (SELECT {sql_month('date_key')} AS month, coalesce(sum(unfilled_value), 0) AS unfilled FROM inv
        WHERE date_key IS NOT NULL GROUP BY 1),
  m AS (SELECT month FROM a UNION SELECT month FROM b UNION SELECT month FROM c UNION SELECT month FROM d),
  j AS (SELECT m.month, coalesce(revenue, 0) AS revenue, coalesce(cogs, 0) AS cogs, coalesce(discount, 0) AS discount,
               coalesce(fraud, 0) AS fraud, coalesce(canceled, 0) AS canceled, coalesce(freight, 0) AS freight,
               coalesce(delay_cost, 0) AS delay_cost, coalesce(returns, 0) AS returns, coalesce(unfilled, 0) AS unfilled
        FROM m LEFT JOIN a USING (month) LEFT JOIN b USING (month) LEFT JOIN c USING (month) LEFT JOIN d USING (month))
SELECT month, freight, delay_cost, discount + freight + delay_cost + returns + fraud AS cost_to_serve,
       revenue - cogs - freight AS contribution_margin, cogs + freight + delay_cost + returns + unfilled AS total_sc_cost,
       (discount + freight + delay_cost + returns + fraud) / nullif(revenue, 0) AS cost_to_serve_pct,
       (cogs + freight + delay_cost + returns + unfilled) / nullif(revenue, 0) AS sc_cost_pct,
       freight / nullif(revenue, 0) AS freight_pct, canceled + fraud + unfilled AS lost_sales
FROM j
"""

# ---------------------------------------------------------------- inventory


CLOSING_COLUMNS = ("on_hand_value", "on_hand_units", "backorder_units", "backorder_value",
                   "safety_stock_units", "reorder_point_units")


def closing_balance(inventory: DataFrame, group: list[str], value_cols=CLOSING_COLUMNS,
                    date_col: str = "date_key") -> DataFrame:
    """Per group: the last date whose on-hand value total is not null, and the
    totals of ``value_cols`` on that date.  Daily totals first, then ``max_by``
    with the date nulled where the day has no on-hand value."""
    daily = inventory.groupBy(*group, date_col).agg(
        F.count("on_hand_value").alias("_n"), *[F.sum(c).alias(c) for c in value_cols])
    key = F.when(F.col("_n") > 0, F.col(date_col))
    pick = F.max_by(F.struct(date_col, *value_cols), key)
    return (daily.groupBy(*group).agg(pick.alias("_c"))
            .select(*group, F.col(f"_c.{date_col}").alias("closing_date"),
                    *[F.col(f"_c.{c}").alias(c) for c in value_cols]))


def closing_inventory(inventory: DataFrame) -> DataFrame:
    """Closing stock balances per warehouse on its last snapshot date with data."""
    c = closing_balance(inventory, ["warehouse_key"])
    return c.select("warehouse_key", "closing_date", *CLOSING_COLUMNS,
                    ratio("backorder_units", F.col("on_hand_units") + F.col("backorder_units")).alias("backorder_rate"),
                    ratio("on_hand_units", F.col("on_hand_units") + 2 * F.col("safety_stock_units")).alias("utilization"))


CLOSING_INVENTORY_SQL = CLEAN + """
, d AS (SELECT warehouse_key, date_key, count(on_hand_value) AS n, sum(on_hand_value) AS on_hand_value,
               sum(on_hand_units) AS on_hand_units, sum(backorder_units) AS backorder_units,
               sum(backorder_value) AS backorder_value, sum(safety_stock_units) AS safety_stock_units,
               sum(reorder_point_units) AS reorder_point_units FROM inv GROUP BY 1, 2),
  l AS (SELECT warehouse_key, max(CASE WHEN n > 0 THEN date_key END) AS closing_date FROM d GROUP BY 1)
SELECT l.warehouse_key, l.closing_date, on_hand_value, on_hand_units, backorder_units, backorder_value,
       safety_stock_units, reorder_point_units,
       backorder_units / nullif(on_hand_units + backorder_units, 0) AS backorder_rate,
       on_hand_units / nullif(on_hand_units + 2 * safety_stock_units, 0) AS utilization
FROM l LEFT JOIN d ON d.warehouse_key = l.warehouse_key AND d.date_key = l.closing_date
"""


def _null_safe_outer(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Full outer join on a key that may be null (null matches null)."""
    b2 = b.withColumnRenamed(key, "_k")
    j = a.join(b2, a[key].eqNullSafe(b2["_k"]), "full")
    return j.withColumn(key, F.coalesce(F.col(key), F.col("_k"))).drop("_k")


def inventory_flow(inventory: DataFrame, orders: DataFrame) -> DataFrame:
    """Unfilled demand, receipts, issues, stockout rate, service level and unit fill rate per warehouse."""
    inv = inventory.groupBy("warehouse_key").agg(
        F.sum("unfilled_value").alias("unfilled_value"), F.sum("unfilled_units").alias("unfilled_units"),
        F.sum("receipts_units").alias("receipts_units"), F.sum("issues_units").alias("issues_units"),
        F.sum("stockout_flag").cast("long").alias("stockout_events"), F.count("*").alias("inv_rows"))
    o = orders.groupBy("warehouse_key").agg(
        F.sum(F.when(is_rev(), F.col("quantity"))).alias("sold"),
        F.sum(F.when(F.col("is_canceled") == 1, F.col("quantity"))).alias("canceled_units"))
    j = _null_safe_outer(inv, o, "warehouse_key")
    z = {c: sum0(F.col(c)) for c in ("unfilled_value", "unfilled_units", "receipts_units", "issues_units",
                                      "sold", "canceled_units")}
    events = F.coalesce("stockout_events", F.lit(0)).cast("long")
    rate = ratio(events, F.coalesce("inv_rows", F.lit(0)))
    return j.select("warehouse_key", z["unfilled_value"].alias("unfilled_value"),
                    z["unfilled_units"].alias("unfilled_units"), z["receipts_units"].alias("receipts_units"),
                    z["issues_units"].alias("issues_units"), events.alias("stockout_events"),
                    rate.alias("stockout_rate"), (F.lit(1.0) - rate).alias("service_level"),
                    ratio(z["sold"], z["sold"] + z["unfilled_units"] + z["canceled_units"]).alias("fill_rate"))


INVENTORY_FLOW_SQL = CLEAN + """
, a AS (SELECT warehouse_key, coalesce(sum(unfilled_value), 0) AS uv, coalesce(sum(unfilled_units), 0) AS uu,
               coalesce(sum(receipts_units), 0) AS ru, coalesce(sum(issues_units), 0) AS iu,
               CAST(sum(stockout_flag) AS BIGINT) AS ev, count(*) AS n FROM inv GROUP BY 1),
  b AS (SELECT warehouse_key, coalesce(sum(CASE WHEN is_revenue = 1 THEN quantity END), 0) AS sold,
               coalesce(sum(CASE WHEN is_canceled = 1 THEN quantity END), 0) AS cu FROM o GROUP BY 1),
  j AS (SELECT coalesce(a.warehouse_key, b.warehouse_key) AS warehouse_key, coalesce(uv, 0) AS uv, coalesce(uu, 0) AS uu,
               coalesce(ru, 0) AS ru, coalesce(iu, 0) AS iu, coalesce(ev, 0) AS ev, n, coalesce(sold, 0) AS sold,
               coalesce(cu, 0) AS cu
        FROM a FULL OUTER JOIN b ON a.warehouse_key IS NOT DISTINCT FROM b.warehouse_key)
SELECT warehouse_key, uv AS unfilled_value, uu AS unfilled_units, ru AS receipts_units, iu AS issues_units,
       ev AS stockout_events, ev / nullif(n, 0) AS stockout_rate, 1 - ev / nullif(n, 0) AS service_level,
       sold / nullif(sold + uu + cu, 0) AS fill_rate FROM j
"""


def _daily_totals(inventory: DataFrame, group: list[str]) -> DataFrame:
    return inventory.groupBy(*group, "date_key").agg(F.sum("on_hand_value").alias("total"))


def inventory_turns(inventory: DataFrame, orders: DataFrame) -> DataFrame:
    """Average inventory, turnover, days and weeks of supply and GMROI per calendar year."""
    inv = (_daily_totals(inventory.filter(F.col("date_key").isNotNull()), [])
           .groupBy(key_year("date_key").alias("year")).agg(F.avg("total").alias("avg_inventory")))
    o = (orders.filter(F.col("order_date_key").isNotNull() & is_rev())
         .groupBy(key_year("order_date_key").alias("year"))
         .agg(F.sum("cogs_amount").alias("cogs"), F.sum("line_profit").alias("profit")))
    j = full_outer([inv, o], "year")
    start = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    days = F.datediff(F.add_months(start, 12), start)
    turnover = ratio("cogs", "avg_inventory")
    annual = turnover * 365.0 / days
    inv_days = ratio("avg_inventory", ratio("cogs", days))
    return j.select(F.col("year").cast("int").alias("year"), "avg_inventory", "cogs", turnover.alias("turnover"),
                    annual.alias("turnover_annualized"), (annual / 8.0).alias("turns_vs_target"),
                    inv_days.alias("inventory_days"), (inv_days / 7.0).alias("weeks_of_supply"),
                    ratio("profit", "avg_inventory").alias("gmroi"))


INVENTORY_TURNS_SQL = CLEAN + f"""
, d AS (SELECT date_key, sum(on_hand_value) AS total FROM inv WHERE date_key IS NOT NULL GROUP BY 1),
  a AS (SELECT {sql_year('date_key')} AS year, avg(total) AS avg_inventory FROM d GROUP BY 1),
  b AS (SELECT {sql_year('order_date_key')} AS year, sum(cogs_amount) AS cogs, sum(line_profit) AS profit FROM o
        WHERE order_date_key IS NOT NULL AND is_revenue = 1 GROUP BY 1),
  j AS (SELECT coalesce(a.year, b.year) AS year, avg_inventory, cogs, profit FROM a FULL OUTER JOIN b ON a.year = b.year),
  k AS (SELECT *, date_diff('day', make_date(year, 1, 1), make_date(year + 1, 1, 1)) AS days,
               cogs / nullif(avg_inventory, 0) AS turnover FROM j)
SELECT year, avg_inventory, cogs, turnover, turnover * 365.0 / days AS turnover_annualized,
       turnover * 365.0 / days / 8.0 AS turns_vs_target,
       avg_inventory / nullif(cogs / days, 0) AS inventory_days, avg_inventory / nullif(cogs / days, 0) / 7.0 AS weeks_of_supply,
       profit / nullif(avg_inventory, 0) AS gmroi FROM k
"""


def working_capital(orders: DataFrame, procurement: DataFrame, inventory: DataFrame, codes: DataFrame) -> DataFrame:
    """Receivables, payables and stock proxies per month, and the cash conversion cycle."""
    status = code_set(codes, "order_status", "order_status_key", "code")
    lines = _dated(orders).join(status, "order_status_key", "left")
    o = lines.groupBy("month").agg(
        sum0(sum_if(F.col("code") == "PENDING_PAYMENT", "net_sales")).alias("ar"),
        sum0(sum_if(is_rev(), "net_sales")).alias("revenue"), sum0(sum_if(is_rev(), "cogs_amount")).alias("cogs"))
    po_date = key_to_date("po_date_key")
    ap = (procurement.withColumn("d", po_date).filter(F.col("d").isNotNull())
          .withColumn("month", F.date_format("d", "yyyy-MM"))
          .groupBy("month")
          .agg(sum0(sum_if(F.datediff(F.last_day("d"), F.col("d")) < 7, "po_value")).alias("ap")))
    stock = (closing_balance(_dated(inventory, "date_key"), ["month"], ("on_hand_value",))
             .select("month", F.col("on_hand_value").alias("on_hand")))
    j = full_outer([o, ap, stock], "month")
    start = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    days = F.dayofmonth(F.last_day(start)).cast("double")
    z = {c: sum0(F.col(c)) for c in ("ar", "ap", "on_hand", "revenue", "cogs")}
    wc = z["on_hand"] + z["ar"] - z["ap"]
    daily_rev = ratio(z["revenue"], days)
    daily_cogs = ratio(z["cogs"], days)
    dso = ratio(z["ar"], daily_rev)
    dpo = ratio(z["ap"], daily_cogs)
    inv_days = ratio(z["on_hand"], daily_cogs)
    return j.select("month", z["ar"].alias("ar"), z["ap"].alias("ap"), z["on_hand"].alias("on_hand"),
                    wc.alias("working_capital"), ratio(wc, daily_rev).alias("wc_days"), dso.alias("dso"),
                    dpo.alias("dpo"), (inv_days + dso - dpo).alias("ccc"))


WORKING_CAPITAL_SQL = CLEAN + f"""
, a AS (SELECT {sql_month('order_date_key')} AS month,
               coalesce(sum(CASE WHEN c.code = 'PENDING_PAYMENT' THEN net_sales END), 0) AS ar,
               coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS revenue,
               coalesce(sum(CASE WHEN is_revenue = 1 THEN cogs_amount END), 0) AS cogs
        FROM o LEFT JOIN dim_code c ON c.code_set = 'order_status' AND c.code_key = o.order_status_key
        WHERE order_date_key IS NOT NULL GROUP BY 1),
  p AS (SELECT {key_date('po_date_key')} AS d, po_value FROM po),
  b AS (SELECT strftime(d, '%Y-%m') AS month, coalesce(sum(CASE WHEN date_diff('day', d, last_day(d)) < 7 THEN po_value END), 0) AS ap
        FROM p WHERE d IS NOT NULL GROUP BY 1),
  dd AS (SELECT {sql_month('date_key')} AS month, date_key, count(on_hand_value) AS n, sum(on_hand_value) AS t
         FROM inv WHERE date_key IS NOT NULL GROUP BY 1, 2),
  c AS (SELECT month, arg_max(t, CASE WHEN n > 0 THEN date_key END) AS on_hand FROM dd GROUP BY 1),
  m AS (SELECT month FROM a UNION SELECT month FROM b UNION SELECT month FROM c),
  j AS (SELECT m.month, coalesce(ar, 0) AS ar, coalesce(ap, 0) AS ap, coalesce(on_hand, 0) AS on_hand,
               coalesce(revenue, 0) AS revenue, coalesce(cogs, 0) AS cogs,
               CAST(dayofmonth(last_day(CAST(m.month || '-01' AS DATE))) AS DOUBLE) AS days
        FROM m LEFT JOIN a USING (month) LEFT JOIN b USING (month) LEFT JOIN c USING (month))
SELECT month, ar, ap, on_hand, on_hand + ar - ap AS working_capital,
       (on_hand + ar - ap) / nullif(revenue / days, 0) AS wc_days, ar / nullif(revenue / days, 0) AS dso,
       ap / nullif(cogs / days, 0) AS dpo,
       on_hand / nullif(cogs / days, 0) + ar / nullif(revenue / days, 0) - ap / nullif(cogs / days, 0) AS ccc
FROM j
"""


def stock_health(inventory: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Slow and fast mover shares, class-A revenue share and dead stock per warehouse."""
    classes = product_attrs(products, "abc_class")
    inv = inventory.join(classes, "product_key", "left")
    closing_dates = closing_balance(inventory, ["warehouse_key"], ("on_hand_value",)).select(
        "warehouse_key", "closing_date", F.col("on_hand_value").alias("closing_value"))
    issues = inventory.groupBy("warehouse_key", "product_key").agg(F.sum("issues_units").alias("iss"))
    dead_products = issues.filter(F.col("iss") == 0).select("warehouse_key", "product_key")
    on_close = inv.join(closing_dates.select("warehouse_key", F.col("closing_date").alias("date_key")),
                        ["warehouse_key", "date_key"])
    dead = on_close.join(dead_products, ["warehouse_key", "product_key"], "left_semi").groupBy(
        "warehouse_key").agg(F.sum("on_hand_value").alias("dead_value"))
    mix = on_close.groupBy("warehouse_key").agg(
        F.sum(F.when(F.col("abc_class") == "C", F.col("on_hand_value"))).alias("c_value"),
        F.sum(F.when(F.col("abc_class") == "A", F.col("on_hand_value"))).alias("a_value"))
    rev = (orders.filter(is_rev()).join(classes, "product_key", "left").groupBy("warehouse_key")
           .agg(F.sum("net_sales").alias("rev"),
                F.sum(F.when(F.col("abc_class") == "A", F.col("net_sales"))).alias("a_rev")))
    j = (closing_dates.join(mix, "warehouse_key", "left").join(dead, "warehouse_key", "left")
         .join(rev, "warehouse_key", "left"))
    dead_pct = ratio(sum0(F.col("dead_value")), "closing_value")
    return j.select("warehouse_key", ratio(sum0(F.col("c_value")), "closing_value").alias("slow_mover_pct"),
                    ratio(sum0(F.col("a_value")), "closing_value").alias("fast_mover_pct"),
                    ratio(sum0(F.col("a_rev")), "rev").alias("abc_a_revenue_pct"),
                    dead_pct.alias("dead_stock_pct"), (F.lit(1.0) - dead_pct).alias("inventory_quality"))


STOCK_HEALTH_SQL = CLEAN + """
, d AS (SELECT warehouse_key, date_key, count(on_hand_value) AS n, sum(on_hand_value) AS t FROM inv GROUP BY 1, 2),
  cd AS (SELECT warehouse_key, max(CASE WHEN n > 0 THEN date_key END) AS cdate FROM d GROUP BY 1),
  cv AS (SELECT cd.warehouse_key, cdate, t AS cval FROM cd LEFT JOIN d ON d.warehouse_key = cd.warehouse_key AND d.date_key = cd.cdate),
  dp AS (SELECT warehouse_key, product_key FROM inv GROUP BY 1, 2 HAVING sum(issues_units) = 0),
  oc AS (SELECT i.*, p.abc_class FROM inv i JOIN cv ON i.warehouse_key = cv.warehouse_key AND i.date_key = cv.cdate
         LEFT JOIN dim_product p ON p.product_key = i.product_key),
  mx AS (SELECT warehouse_key, coalesce(sum(CASE WHEN abc_class = 'C' THEN on_hand_value END), 0) AS cval_c,
                coalesce(sum(CASE WHEN abc_class = 'A' THEN on_hand_value END), 0) AS cval_a,
                coalesce(sum(CASE WHEN (warehouse_key, product_key) IN (SELECT (warehouse_key, product_key) FROM dp)
                                  THEN on_hand_value END), 0) AS dval FROM oc GROUP BY 1),
  rv AS (SELECT o.warehouse_key, sum(net_sales) AS rev, coalesce(sum(CASE WHEN p.abc_class = 'A' THEN net_sales END), 0) AS arev
         FROM o LEFT JOIN dim_product p USING (product_key) WHERE is_revenue = 1 GROUP BY 1)
SELECT cv.warehouse_key, coalesce(cval_c, 0) / nullif(cval, 0) AS slow_mover_pct,
       coalesce(cval_a, 0) / nullif(cval, 0) AS fast_mover_pct, coalesce(arev, 0) / nullif(rev, 0) AS abc_a_revenue_pct,
       coalesce(dval, 0) / nullif(cval, 0) AS dead_stock_pct, 1 - coalesce(dval, 0) / nullif(cval, 0) AS inventory_quality
FROM cv LEFT JOIN mx USING (warehouse_key) LEFT JOIN rv USING (warehouse_key)
"""

# ---------------------------------------------------------------- service


def service_rates(shipments: DataFrame) -> DataFrame:
    """Shipment service rates per month as shares of distinct orders."""
    s = _dated(shipments)
    conds = {
        "otif": F.col("is_otif") == 1, "on_time": F.col("is_on_time") == 1, "in_full": F.col("is_in_full") == 1,
        "perfect": F.col("is_perfect_order") == 1, "late": F.col("is_late") == 1, "advance": F.col("is_advance") == 1,
        "delay": F.col("days_delay") > 0, "failed": F.col("is_canceled_ship") == 1, "breach": F.col("is_on_time") == 0,
    }
    d = distinct_shares(s, "month", conds)
    pred = s.groupBy("month").agg(F.avg(F.col("late_delivery_risk").cast("double")).alias("predicted_late_rate"))
    j = d.join(pred, "month")
    rate = {n: ratio(n, "n_orders") for n in conds}
    return j.select("month", F.col("n_orders").alias("shipments_volume"), rate["otif"].alias("otif_rate"),
                    rate["on_time"].alias("on_time_rate"), rate["in_full"].alias("in_full_rate"),
                    rate["perfect"].alias("perfect_rate"), rate["late"].alias("late_rate"),
                    rate["advance"].alias("advance_rate"), rate["delay"].alias("delay_rate"),
                    rate["failed"].alias("failed_rate"), F.col("breach").alias("sla_breach_count"),
                    "predicted_late_rate")


def _dshare(cond: str, den: str = "count(DISTINCT order_id)") -> str:
    return f"count(DISTINCT CASE WHEN {cond} THEN order_id END) / {den}"


SERVICE_RATES_SQL = CLEAN + f"""
SELECT {sql_month('order_date_key')} AS month, count(DISTINCT order_id) AS shipments_volume,
  {_dshare('is_otif = 1')} AS otif_rate, {_dshare('is_on_time = 1')} AS on_time_rate,
  {_dshare('is_in_full = 1')} AS in_full_rate, {_dshare('is_perfect_order = 1')} AS perfect_rate,
  {_dshare('is_late = 1')} AS late_rate, {_dshare('is_advance = 1')} AS advance_rate,
  {_dshare('days_delay > 0')} AS delay_rate, {_dshare('is_canceled_ship = 1')} AS failed_rate,
  count(DISTINCT CASE WHEN is_on_time = 0 THEN order_id END) AS sla_breach_count,
  avg(CAST(late_delivery_risk AS INTEGER)) AS predicted_late_rate
FROM s WHERE order_date_key IS NOT NULL GROUP BY 1
"""


def lead_time_stats(shipments: DataFrame) -> DataFrame:
    """Lead-time mean, median, variance, std, scheduled days and average delay per transport mode.

    The exact median counts distinct day values per group, which stay few."""
    real = F.col("days_ship_real").cast("double")
    return shipments.groupBy("transport_mode_key").agg(
        F.avg(real).alias("lead_time"), F.percentile(real, 0.5).alias("lead_time_median"),
        F.var_samp(real).alias("lead_time_variance"), F.stddev_samp(real).alias("lead_time_std"),
        F.avg(F.col("days_ship_scheduled").cast("double")).alias("scheduled_lead_time"),
        F.avg(F.greatest(F.col("days_delay").cast("double"), F.lit(0.0))).alias("avg_delay_days"))


LEAD_TIME_STATS_SQL = CLEAN + """
SELECT transport_mode_key, avg(days_ship_real) AS lead_time, quantile_cont(days_ship_real, 0.5) AS lead_time_median,
       var_samp(days_ship_real) AS lead_time_variance, stddev_samp(days_ship_real) AS lead_time_std,
       avg(days_ship_scheduled) AS scheduled_lead_time, avg(greatest(days_delay, 0)) AS avg_delay_days
FROM s GROUP BY 1
"""


def order_status_rates(orders: DataFrame, codes: DataFrame) -> DataFrame:
    """Order status and payment mix per month, counted on distinct orders."""
    status = code_set(codes, "order_status", "order_status_key", "code", "code_group").withColumnRenamed(
        "code", "status_code").withColumnRenamed("code_group", "status_group")
    pay = code_set(codes, "payment_type", "payment_type_key", "code").withColumnRenamed("code", "payment_code")
    lines = _dated(orders).join(status, "order_status_key", "left").join(pay, "payment_type_key", "left")
    sc, grp, pc = F.col("status_code"), F.col("status_group"), F.col("payment_code")
    exc = grp == "Exception"
    conds = {
        "canceled": F.col("is_canceled") == 1, "fraud": F.col("is_fraud") == 1, "on_hold": sc == "ON_HOLD",
        "processing": sc == "PROCESSING", "pending": sc == "PENDING_PAYMENT", "complete": sc.isin("COMPLETE", "CLOSED"),
        "cash": pc == "CASH", "transfer": pc == "TRANSFER", "exception": exc,
        "exc_or_late": exc | (F.col("is_late") == 1),
        "backlog": grp.isin("Open", "Exception") & (F.col("is_canceled") == 0) & (F.col("is_fraud") == 0),
    }
    conds = {k: F.coalesce(v, F.lit(False)) for k, v in conds.items()}
    d = distinct_shares(lines, "month", conds)
    risk = is_rev() & F.coalesce((F.col("is_late") == 1) | exc | (sc == "PENDING_PAYMENT"), F.lit(False))
    at_risk = lines.groupBy("month").agg(sum0(sum_if(risk, "net_sales")).alias("at_risk_revenue"))
    j = d.join(at_risk, "month")
    r = {n: ratio(n, "n_orders") for n in conds}
    return j.select("month", r["canceled"].alias("cancel_rate"), r["fraud"].alias("fraud_rate"),
                    r["on_hold"].alias("on_hold_rate"), r["processing"].alias("processing_rate"),
                    r["pending"].alias("payment_pending_rate"), r["complete"].alias("complete_rate"),
                    r["cash"].alias("cash_mix"), r["transfer"].alias("transfer_mix"),
                    r["exception"].alias("exception_rate"), F.col("exc_or_late").alias("exception_count"),
                    F.col("backlog").alias("open_backlog"), "at_risk_revenue")


ORDER_STATUS_RATES_SQL = CLEAN + f"""
, l AS (SELECT o.*, {sql_month('order_date_key')} AS month, st.code AS sc, st.code_group AS grp, pt.code AS pc
        FROM o LEFT JOIN dim_code st ON st.code_set = 'order_status' AND st.code_key = o.order_status_key
               LEFT JOIN dim_code pt ON pt.code_set = 'payment_type' AND pt.code_key = o.payment_type_key
        WHERE order_date_key IS NOT NULL)
SELECT month, {_dshare('is_canceled = 1')} AS cancel_rate, {_dshare('is_fraud = 1')} AS fraud_rate,
  {_dshare("sc = 'ON_HOLD'")} AS on_hold_rate, {_dshare("sc = 'PROCESSING'")} AS processing_rate,
  {_dshare("sc = 'PENDING_PAYMENT'")} AS payment_pending_rate, {_dshare("sc IN ('COMPLETE', 'CLOSED')")} AS complete_rate,
  {_dshare("pc = 'CASH'")} AS cash_mix, {_dshare("pc = 'TRANSFER'")} AS transfer_mix,
  {_dshare("grp = 'Exception'")} AS exception_rate,
  count(DISTINCT CASE WHEN grp = 'Exception' OR is_late = 1 THEN order_id END) AS exception_count,
  count(DISTINCT CASE WHEN grp IN ('Open', 'Exception') AND is_canceled = 0 AND is_fraud = 0 THEN order_id END) AS open_backlog,
  coalesce(sum(CASE WHEN is_revenue = 1 AND (is_late = 1 OR grp = 'Exception' OR sc = 'PENDING_PAYMENT') THEN net_sales END), 0)
    AS at_risk_revenue
FROM l GROUP BY 1
"""


def demand_volatility(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Demand coefficient of variation and capacity strain per warehouse."""
    daily_units = (orders.filter(F.col("order_date_key").isNotNull())
                   .groupBy("warehouse_key", "order_date_key").agg(F.sum("quantity").alias("u")))
    cv = daily_units.groupBy("warehouse_key").agg(
        F.count("*").alias("n_days"), F.stddev_samp(F.col("u").cast("double")).alias("sd"),
        F.avg(F.col("u").cast("double")).alias("mu"))
    cv = cv.select("warehouse_key", F.when(F.col("n_days") >= 2, ratio("sd", "mu")).alias("demand_cv"))
    daily_ship = (shipments.filter(F.col("order_date_key").isNotNull())
                  .groupBy("warehouse_key", "order_date_key").agg(F.count("*").alias("n")))
    all_ship = shipments.groupBy("warehouse_key").agg(F.count("*").alias("shipments"))
    med = daily_ship.groupBy("warehouse_key").agg(F.percentile(F.col("n").cast("double"), 0.5).alias("median_daily"))
    span = orders.agg(F.min(key_to_date("order_date_key")).alias("lo"), F.max(key_to_date("order_date_key")).alias("hi"))
    days = span.select((F.datediff("hi", "lo") + 1).alias("days")).scalar()
    strain = all_ship.join(med, "warehouse_key", "left").select(
        "warehouse_key", ratio(ratio("shipments", days), "median_daily").alias("capacity_strain"))
    return _null_safe_outer(cv, strain, "warehouse_key").select("warehouse_key", "demand_cv", "capacity_strain")


DEMAND_VOLATILITY_SQL = CLEAN + f"""
, du AS (SELECT warehouse_key, order_date_key, sum(quantity) AS u FROM o WHERE order_date_key IS NOT NULL GROUP BY 1, 2),
  cv AS (SELECT warehouse_key, CASE WHEN count(*) >= 2 THEN stddev_samp(u) / nullif(avg(u), 0) END AS demand_cv FROM du GROUP BY 1),
  ds AS (SELECT warehouse_key, order_date_key, count(*) AS n FROM s WHERE order_date_key IS NOT NULL GROUP BY 1, 2),
  md AS (SELECT warehouse_key, quantile_cont(n, 0.5) AS med FROM ds GROUP BY 1),
  al AS (SELECT warehouse_key, count(*) AS shipments FROM s GROUP BY 1),
  sp AS (SELECT date_diff('day', min({key_date('order_date_key')}), max({key_date('order_date_key')})) + 1 AS days FROM o),
  st AS (SELECT al.warehouse_key, (shipments / days) / nullif(med, 0) AS capacity_strain FROM al LEFT JOIN md USING (warehouse_key), sp)
SELECT coalesce(cv.warehouse_key, st.warehouse_key) AS warehouse_key, demand_cv, capacity_strain
FROM cv FULL OUTER JOIN st ON cv.warehouse_key IS NOT DISTINCT FROM st.warehouse_key
"""

# ---------------------------------------------------------------- vendors and procurement


def vendor_scorecard(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """SLA, reliability, quality, risk and composite score per vendor, with a dense rank.

    Shipments carry no vendor, so lateness and lead-time spread are network
    wide and the same for every vendor (one-row scalar subquery)."""
    conds = {"on_time": F.col("is_on_time") == 1, "otif": F.col("is_otif") == 1,
             "perfect": F.col("is_perfect_order") == 1,
             "defect": (F.col("is_canceled") == 1) | (F.col("is_fraud") == 1), "cancel": F.col("is_canceled") == 1}
    d = distinct_shares(orders, "vendor_key", conds)
    money = orders.groupBy("vendor_key").agg(F.sum(F.when(is_rev(), F.col("line_profit"))).alias("prof"),
                                             F.sum(F.when(is_rev(), F.col("net_sales"))).alias("rev"))
    net_orders = shipments.groupBy("order_id").agg(F.max("is_late").alias("late"))
    late = net_orders.agg(F.avg(F.col("late").cast("double"))).scalar()
    lt_std = shipments.agg(F.stddev_samp(F.col("days_ship_real").cast("double"))).scalar()
    j = _null_safe_outer(d, money, "vendor_key")
    sla, rel, perf = ratio("on_time", "n_orders"), ratio("otif", "n_orders"), ratio("perfect", "n_orders")
    quality = F.lit(1.0) - ratio("defect", "n_orders")
    cancel = ratio("cancel", "n_orders")
    risk = _capped(0.5 * late + 0.25 * (F.lit(1.0) - quality) + 0.15 * lt_std / 6.0 + 0.1 * cancel, 1.0)
    margin = ratio("prof", "rev")
    composite = 100.0 * (0.4 * _z(rel) + 0.25 * _z(quality) + 0.2 * _z(F.lit(1.0) - risk)
                         + 0.15 * _z(_capped(margin / 0.12, 1.0)))
    scored = j.select("vendor_key", sla.alias("sla"), rel.alias("reliability"), perf.alias("perfect"),
                      quality.alias("quality"), risk.alias("risk"), composite.alias("composite"))
    return scored.withColumn("score_rank", F.dense_rank().over(Window.orderBy(F.col("composite").desc())))


VENDOR_SCORECARD_SQL = CLEAN + """
, g AS (SELECT vendor_key, count(DISTINCT order_id) AS v,
               count(DISTINCT CASE WHEN is_on_time = 1 THEN order_id END) AS ot,
               count(DISTINCT CASE WHEN is_otif = 1 THEN order_id END) AS rl,
               count(DISTINCT CASE WHEN is_perfect_order = 1 THEN order_id END) AS pf,
               count(DISTINCT CASE WHEN is_canceled = 1 OR is_fraud = 1 THEN order_id END) AS df,
               count(DISTINCT CASE WHEN is_canceled = 1 THEN order_id END) AS cn,
               sum(CASE WHEN is_revenue = 1 THEN line_profit END) / nullif(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS margin
        FROM o GROUP BY 1),
  n AS (SELECT count(DISTINCT CASE WHEN is_late = 1 THEN order_id END) / count(DISTINCT order_id) AS late,
               stddev_samp(days_ship_real) AS lt FROM s),
  k AS (SELECT vendor_key, ot / v AS sla, rl / v AS reliability, pf / v AS perfect, 1 - df / v AS quality,
               CASE WHEN late IS NOT NULL AND lt IS NOT NULL
                    THEN least(1, 0.5 * late + 0.25 * (df / v) + 0.15 * lt / 6 + 0.1 * cn / v) END AS risk, margin FROM g, n),
  c AS (SELECT *, 100 * (0.4 * coalesce(reliability, 0) + 0.25 * coalesce(quality, 0) + 0.2 * coalesce(1 - risk, 0)
                       + 0.15 * CASE WHEN margin IS NULL THEN 0 ELSE least(1, margin / 0.12) END) AS composite FROM k)
SELECT vendor_key, sla, reliability, perfect, quality, risk, composite,
       CAST(dense_rank() OVER (ORDER BY composite DESC) AS INTEGER) AS score_rank FROM c
"""


def vendor_concentration(orders: DataFrame, vendors: DataFrame, products: DataFrame) -> DataFrame:
    """Top vendor share of revenue, preferred-vendor mix, single-source share and vendor count."""
    rev = orders.filter(is_rev()).groupBy("vendor_key").agg(F.sum("net_sales").alias("rev"))
    pref = by_size(vendors.filter(F.col("preferred_flag") == 1).select("vendor_key").distinct())
    preferred = rev.join(pref, "vendor_key", "left_semi").agg(F.sum("rev").alias("p")).scalar()
    tot = rev.agg(F.sum("rev").alias("t"), F.max("rev").alias("m"))
    single = products.agg(F.avg(F.col("vendor_key").isNotNull().cast("double"))).scalar()
    count = orders.agg(F.count_distinct("vendor_key")).scalar()
    return tot.select(ratio("m", "t").alias("top_vendor_share"), ratio(sum0(preferred), "t").alias("preferred_mix"),
                      single.alias("single_source_pct"), count.alias("vendor_count"))


VENDOR_CONCENTRATION_SQL = CLEAN + """
, r AS (SELECT vendor_key, sum(net_sales) AS rev FROM o WHERE is_revenue = 1 GROUP BY 1)
SELECT max(rev) / nullif(sum(rev), 0) AS top_vendor_share,
       coalesce((SELECT sum(rev) FROM r WHERE vendor_key IN (SELECT vendor_key FROM vend WHERE preferred_flag = 1)), 0)
         / nullif(sum(rev), 0) AS preferred_mix,
       (SELECT avg(CASE WHEN vendor_key IS NOT NULL THEN 1.0 ELSE 0.0 END) FROM dim_product) AS single_source_pct,
       (SELECT count(DISTINCT vendor_key) FROM o) AS vendor_count
FROM r
"""


def procurement_measures(procurement: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Spend, PO count, cycle time, on-time receipt, units, price variance and receipts vs demand per vendor."""
    lines = procurement.join(product_attrs(products, "list_price"), "product_key", "left")
    ok = F.col("received_units").isNotNull() & (F.col("ordered_units") > 0)
    ppv = F.when(ok, (F.col("po_value") / F.col("ordered_units") - F.col("list_price")) * F.col("received_units"))
    g = lines.groupBy("vendor_key").agg(
        F.sum("po_value").alias("spend"), F.count_distinct("po_number").alias("po_count"),
        F.avg("sla_days").alias("cycle_time"), F.avg(F.col("is_on_time_receipt").cast("double")).alias("on_time_pct"),
        F.sum("ordered_units").alias("ordered_units"), F.sum("received_units").alias("received_units"),
        F.sum(ppv).alias("ppv"))
    demand = inventory.groupBy("vendor_key").agg(F.sum("demand_units").alias("demand"))
    j = g.join(demand, "vendor_key", "left")
    return j.select("vendor_key", "spend", "po_count", ratio("spend", "po_count").alias("spend_per_po"),
                    "cycle_time", "on_time_pct", "ordered_units", "received_units", "ppv",
                    ratio("received_units", "demand").alias("receipts_vs_demand"))


PROCUREMENT_MEASURES_SQL = CLEAN + """
, g AS (SELECT po.vendor_key, sum(po_value) AS spend, count(DISTINCT po_number) AS po_count, avg(sla_days) AS cycle_time,
               avg(is_on_time_receipt) AS on_time_pct, sum(ordered_units) AS ordered_units, sum(received_units) AS received_units,
               sum(CASE WHEN received_units IS NOT NULL AND ordered_units > 0
                        THEN (po_value / ordered_units - p.list_price) * received_units END) AS ppv
        FROM po LEFT JOIN dim_product p USING (product_key) GROUP BY 1),
  d AS (SELECT vendor_key, sum(demand_units) AS demand FROM inv GROUP BY 1)
SELECT g.vendor_key, spend, po_count, spend / nullif(po_count, 0) AS spend_per_po, cycle_time, on_time_pct,
       ordered_units, received_units, ppv, received_units / nullif(demand, 0) AS receipts_vs_demand
FROM g LEFT JOIN d USING (vendor_key)
"""

# ---------------------------------------------------------------- transport


def freight_efficiency(shipments: DataFrame) -> DataFrame:
    """Cost per shipment, unit and km, throughput, distance and route score per carrier."""
    d = distinct_shares(shipments, "carrier_key", {"otif": F.col("is_otif") == 1, "delay": F.col("days_delay") > 0})
    g = shipments.groupBy("carrier_key").agg(
        F.sum("freight_cost").alias("freight"), F.sum("unit_count").cast("long").alias("throughput_units"),
        F.sum("distance_km_proxy").alias("distance_km"))
    j = g.join(d, "carrier_key")
    cps = ratio("freight", "n_orders")
    otif, delay = ratio("otif", "n_orders"), ratio("delay", "n_orders")
    score = 100.0 * (0.6 * otif + 0.25 * (F.lit(1.0) - delay) + 0.15 * _capped(ratio(F.lit(8.0), cps), 1.0))
    return j.select("carrier_key", cps.alias("cost_per_shipment"), ratio("freight", "throughput_units").alias("cost_per_unit"),
                    ratio("freight", "distance_km").alias("freight_per_km"), "throughput_units", "distance_km",
                    score.alias("route_score"))


FREIGHT_EFFICIENCY_SQL = CLEAN + f"""
, g AS (SELECT carrier_key, sum(freight_cost) AS freight, CAST(sum(unit_count) AS BIGINT) AS tu,
               sum(distance_km_proxy) AS dk, count(DISTINCT order_id) AS n,
               count(DISTINCT CASE WHEN is_otif = 1 THEN order_id END) AS ot,
               count(DISTINCT CASE WHEN days_delay > 0 THEN order_id END) AS dl FROM s GROUP BY 1)
SELECT carrier_key, freight / nullif(n, 0) AS cost_per_shipment, freight / nullif(tu, 0) AS cost_per_unit,
       freight / nullif(dk, 0) AS freight_per_km, tu AS throughput_units, dk AS distance_km,
       100.0 * (0.6 * ot / n + 0.25 * (1 - dl / n) + 0.15 * CASE WHEN freight / n <> 0 THEN least(1, 8 / (freight / n)) END) AS route_score
FROM g
"""


def _mode_lines(shipments: DataFrame, codes: DataFrame) -> DataFrame:
    modes = code_set(codes, "transport_mode", "transport_mode_key", "code").withColumnRenamed("code", "mode")
    return _dated(shipments).join(modes, "transport_mode_key", "left")


MODE_CODES = {"same_day_on_time": "SAM", "first_class_on_time": "FIR", "second_class_on_time": "SEC",
              "standard_on_time": "STD"}


def mode_performance(shipments: DataFrame, codes: DataFrame) -> DataFrame:
    """Mode mix and on-time performance by mode code per month."""
    lines = _mode_lines(shipments, codes)
    mode = F.coalesce(F.col("mode"), F.lit(""))
    conds = {}
    for name, code in MODE_CODES.items():
        conds[f"{name}_n"] = mode == code
        conds[f"{name}_ok"] = (mode == code) & (F.col("is_on_time") == 1)
    conds["expedite"] = mode.isin("FIR", "SAM")
    conds["air"] = mode == "FIR"
    conds["ground"] = mode.isin("STD", "SEC")
    d = distinct_shares(lines, "month", conds)
    return d.select("month", *[ratio(f"{n}_ok", f"{n}_n").alias(n) for n in MODE_CODES],
                    ratio("expedite", "n_orders").alias("expedite_rate"), ratio("air", "n_orders").alias("air_share"),
                    ratio("ground", "n_orders").alias("ground_share"))


def _mode_sql_lines() -> str:
    return f"""l AS (SELECT s.*, {sql_month('order_date_key')} AS month, c.code AS mode FROM s
        LEFT JOIN dim_code c ON c.code_set = 'transport_mode' AND c.code_key = s.transport_mode_key
        WHERE order_date_key IS NOT NULL)"""


MODE_PERFORMANCE_SQL = CLEAN + ", " + _mode_sql_lines() + "\nSELECT month, " + ", ".join(
    f"count(DISTINCT CASE WHEN mode = '{c}' AND is_on_time = 1 THEN order_id END)"
    f" / nullif(count(DISTINCT CASE WHEN mode = '{c}' THEN order_id END), 0) AS {n}" for n, c in MODE_CODES.items()) + """,
  count(DISTINCT CASE WHEN mode IN ('FIR', 'SAM') THEN order_id END) / count(DISTINCT order_id) AS expedite_rate,
  count(DISTINCT CASE WHEN mode = 'FIR' THEN order_id END) / count(DISTINCT order_id) AS air_share,
  count(DISTINCT CASE WHEN mode IN ('STD', 'SEC') THEN order_id END) / count(DISTINCT order_id) AS ground_share
FROM l GROUP BY 1
"""


def sustainability(shipments: DataFrame, orders: DataFrame, codes: DataFrame) -> DataFrame:
    """CO2 totals, intensity, sustainability score and CO2 after a first-class shift, per month."""
    lines = _mode_lines(shipments, codes)
    mode = F.coalesce(F.col("mode"), F.lit(""))
    d = distinct_shares(lines, "month", {"ground": mode.isin("STD", "SEC"), "expedite": mode.isin("FIR", "SAM"),
                                         "air": mode == "FIR"})
    co2 = lines.groupBy("month").agg(F.sum("co2_kg").alias("co2_kg"))
    rev = _dated(orders).filter(is_rev()).groupBy("month").agg(F.sum("net_sales").alias("revenue"))
    j = d.join(co2, "month").join(rev, "month", "left")
    intensity = ratio("co2_kg", "revenue")
    ground, expedite, air = ratio("ground", "n_orders"), ratio("expedite", "n_orders"), ratio("air", "n_orders")
    score = 100.0 * (0.5 * _z(ground) + 0.3 * _z(_capped(ratio(F.lit(0.05), intensity), 1.0))
                     + 0.2 * _z(F.lit(1.0) - expedite))
    return j.select("month", "co2_kg", (F.col("co2_kg") / 1000.0).alias("co2_tonnes"),
                    ratio("co2_kg", "n_orders").alias("co2_per_shipment"), intensity.alias("co2_intensity"),
                    score.alias("score"), (F.col("co2_kg") * (F.lit(1.0) - 0.45 * air)).alias("co2_if_shift"))


SUSTAINABILITY_SQL = CLEAN + ", " + _mode_sql_lines() + f""",
  g AS (SELECT month, sum(co2_kg) AS co2, count(DISTINCT order_id) AS n,
               count(DISTINCT CASE WHEN mode IN ('STD', 'SEC') THEN order_id END) / count(DISTINCT order_id) AS ground,
               count(DISTINCT CASE WHEN mode IN ('FIR', 'SAM') THEN order_id END) / count(DISTINCT order_id) AS exped,
               count(DISTINCT CASE WHEN mode = 'FIR' THEN order_id END) / count(DISTINCT order_id) AS air FROM l GROUP BY 1),
  r AS (SELECT {sql_month('order_date_key')} AS month, sum(net_sales) AS revenue FROM o
        WHERE order_date_key IS NOT NULL AND is_revenue = 1 GROUP BY 1)
SELECT month, co2 AS co2_kg, co2 / 1000.0 AS co2_tonnes, co2 / n AS co2_per_shipment, co2 / nullif(revenue, 0) AS co2_intensity,
       100.0 * (0.5 * coalesce(ground, 0) + 0.3 * CASE WHEN co2 / nullif(revenue, 0) <> 0 THEN least(1, 0.05 / (co2 / revenue)) ELSE 0 END
                + 0.2 * coalesce(1 - exped, 0)) AS score,
       co2 * (1 - 0.45 * air) AS co2_if_shift
FROM g LEFT JOIN r USING (month)
"""


def health_score(orders: DataFrame, shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Overall supply-chain health per month from six weighted terms; a missing term counts as 0."""
    sh = distinct_shares(_dated(shipments), "month", {"otif": F.col("is_otif") == 1,
                                                      "perfect": F.col("is_perfect_order") == 1})
    sh = sh.select("month", ratio("otif", "n_orders").alias("otif"), ratio("perfect", "n_orders").alias("perfect"))
    lines = _dated(orders)
    vend = distinct_shares(lines, "month", {"on_time": F.col("is_on_time") == 1}).select(
        "month", ratio("on_time", "n_orders").alias("vendor_sla"))
    money = lines.groupBy("month").agg(
        F.sum(F.when(is_rev(), F.col("line_profit"))).alias("prof"), F.sum(F.when(is_rev(), F.col("net_sales"))).alias("rev"),
        F.sum(F.when(is_rev(), F.col("quantity"))).alias("sold"),
        F.sum(F.when(F.col("is_canceled") == 1, F.col("quantity"))).alias("canceled_units"))
    inv = _dated(inventory, "date_key").groupBy("month").agg(
        F.avg(F.col("stockout_flag").cast("double")).alias("stockout"), F.sum("unfilled_units").alias("unfilled"))
    j = full_outer([sh, vend, money, inv], "month")
    sold = sum0(F.col("sold"))
    fill = ratio(sold, sold + sum0(F.col("unfilled")) + sum0(F.col("canceled_units")))
    margin = ratio("prof", "rev")
    score = (30.0 * _z(F.col("otif")) + 20.0 * _z(F.col("perfect")) + 15.0 * _z(fill)
             + 0.15 * _z(_capped(100.0 * margin / 0.12, 100.0)) + 10.0 * _z(F.lit(1.0) - F.col("stockout"))
             + 10.0 * _z(F.col("vendor_sla")))
    return j.select("month", "otif", "perfect", fill.alias("fill"), margin.alias("margin"), "stockout", "vendor_sla",
                    score.alias("score"))


HEALTH_SCORE_SQL = CLEAN + f"""
, a AS (SELECT {sql_month('order_date_key')} AS month,
               count(DISTINCT CASE WHEN is_otif = 1 THEN order_id END) / count(DISTINCT order_id) AS otif,
               count(DISTINCT CASE WHEN is_perfect_order = 1 THEN order_id END) / count(DISTINCT order_id) AS perfect
        FROM s WHERE order_date_key IS NOT NULL GROUP BY 1),
  b AS (SELECT {sql_month('order_date_key')} AS month,
               count(DISTINCT CASE WHEN is_on_time = 1 THEN order_id END) / count(DISTINCT order_id) AS vendor_sla,
               sum(CASE WHEN is_revenue = 1 THEN line_profit END) AS prof, sum(CASE WHEN is_revenue = 1 THEN net_sales END) AS rev,
               coalesce(sum(CASE WHEN is_revenue = 1 THEN quantity END), 0) AS sold,
               coalesce(sum(CASE WHEN is_canceled = 1 THEN quantity END), 0) AS cu
        FROM o WHERE order_date_key IS NOT NULL GROUP BY 1),
  c AS (SELECT {sql_month('date_key')} AS month, avg(stockout_flag) AS stockout, coalesce(sum(unfilled_units), 0) AS uu
        FROM inv WHERE date_key IS NOT NULL GROUP BY 1),
  m AS (SELECT month FROM a UNION SELECT month FROM b UNION SELECT month FROM c),
  j AS (SELECT m.month, otif, perfect, vendor_sla, prof / nullif(rev, 0) AS margin, stockout,
               coalesce(sold, 0) / nullif(coalesce(sold, 0) + coalesce(uu, 0) + coalesce(cu, 0), 0) AS fill
        FROM m LEFT JOIN a USING (month) LEFT JOIN b USING (month) LEFT JOIN c USING (month))
SELECT month, otif, perfect, fill, margin, stockout, vendor_sla,
       30 * coalesce(otif, 0) + 20 * coalesce(perfect, 0) + 15 * coalesce(fill, 0)
       + 0.15 * CASE WHEN margin IS NULL THEN 0 ELSE least(100, 100 * margin / 0.12) END + 10 * coalesce(1 - stockout, 0) + 10 * coalesce(vendor_sla, 0) AS score
FROM j
"""


def yoy_and_target(orders: DataFrame) -> DataFrame:
    """Revenue, profit and order volume year over year, with a 105% revenue target."""
    lines = orders.filter(F.col("order_date_key").isNotNull()).withColumn("year", key_year("order_date_key"))
    per_order = lines.groupBy("year", "order_id").agg(
        F.sum(F.when(is_rev(), F.col("net_sales"))).alias("rev"), F.sum(F.when(is_rev(), F.col("line_profit"))).alias("prof"))
    y = per_order.groupBy("year").agg(sum0(F.sum("rev")).alias("revenue"), sum0(F.sum("prof")).alias("profit"),
                                      F.count("*").alias("order_volume"))
    prior = y.select((F.col("year") + 1).alias("year"), F.col("revenue").alias("p_rev"),
                     F.col("profit").alias("p_prof"), F.col("order_volume").alias("p_orders"))
    j = y.join(prior, "year", "left")
    target = 1.05 * F.col("p_rev")
    return j.select(F.col("year").cast("int").alias("year"), "revenue", "profit", "order_volume",
                    _growth("revenue", "p_rev").alias("revenue_yoy"), _growth("profit", "p_prof").alias("profit_yoy"),
                    _growth("order_volume", "p_orders").alias("orders_yoy"),
                    F.when(F.col("p_rev") != 0, target).alias("revenue_target"),
                    ratio("revenue", target).alias("revenue_vs_target"))


YOY_AND_TARGET_SQL = CLEAN + f"""
, y AS (SELECT {sql_year('order_date_key')} AS year, coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS revenue,
               coalesce(sum(CASE WHEN is_revenue = 1 THEN line_profit END), 0) AS profit, count(DISTINCT order_id) AS order_volume
        FROM o WHERE order_date_key IS NOT NULL GROUP BY 1)
SELECT c.year, c.revenue, c.profit, c.order_volume, (c.revenue - p.revenue) / nullif(p.revenue, 0) AS revenue_yoy,
       (c.profit - p.profit) / nullif(p.profit, 0) AS profit_yoy,
       (c.order_volume - p.order_volume) / nullif(p.order_volume, 0) AS orders_yoy,
       CASE WHEN p.revenue <> 0 THEN 1.05 * p.revenue END AS revenue_target,
       c.revenue / nullif(1.05 * p.revenue, 0) AS revenue_vs_target
FROM y c LEFT JOIN y p ON p.year = c.year - 1
"""

# ---------------------------------------------------------------- jobs


def sales_measures_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_measures(Tables(spark, root).orders)


def order_value_measures_job(spark: SparkSession, root: str) -> DataFrame:
    return order_value_measures(Tables(spark, root).orders)


def returns_measures_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return returns_measures(t.returns, t.orders, t.shipments)


def cost_to_serve_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cost_to_serve(t.orders, t.shipments, t.returns, t.inventory)


def closing_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return closing_inventory(Tables(spark, root).inventory)


def inventory_flow_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory_flow(t.inventory, t.orders)


def inventory_turns_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory_turns(t.inventory, t.orders)


def working_capital_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return working_capital(t.orders, t.procurement, t.inventory, t.codes)


def stock_health_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock_health(t.inventory, t.orders, t.products)


def service_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return service_rates(Tables(spark, root).shipments)


def lead_time_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_time_stats(Tables(spark, root).shipments)


def order_status_rates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_status_rates(t.orders, t.codes)


def demand_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return demand_volatility(t.orders, t.shipments)


def vendor_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vendor_scorecard(t.orders, t.shipments)


def vendor_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vendor_concentration(t.orders, t.vendors, t.products)


def procurement_measures_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return procurement_measures(t.procurement, t.products, t.inventory)


def freight_efficiency_job(spark: SparkSession, root: str) -> DataFrame:
    return freight_efficiency(Tables(spark, root).shipments)


def mode_performance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mode_performance(t.shipments, t.codes)


def sustainability_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sustainability(t.shipments, t.orders, t.codes)


def health_score_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return health_score(t.orders, t.shipments, t.inventory)


def yoy_and_target_job(spark: SparkSession, root: str) -> DataFrame:
    return yoy_and_target(Tables(spark, root).orders)
