"""Time intelligence, metric basis, slicing by dimension and row scope.

Period comparisons run on a dense calendar (every month or day from the
first to the last with data), so an offset of one row is one calendar step.
Calendars are built from a one-row aggregate with ``sequence``/``explode``;
the windows over them are unpartitioned but hold one row per month or day,
never fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import key_to_date, key_year, ratio, sum0, sum_if
from tidewater.functions.joins import by_size, product_attrs, warehouse_names
from tidewater.functions.sql_twin import CLEAN, key_date, key_month as sql_month, key_year as sql_year
from tidewater.operators.kpis import is_rev
from tidewater.sources.tables import Tables


def _month_start(key: str = "order_date_key") -> Column:
    return F.trunc(key_to_date(key), "month")


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per month start over dated lines; months with lines but no revenue give 0."""
    return (orders.filter(F.col("order_date_key").isNotNull())
            .groupBy(_month_start().alias("m"))
            .agg(sum0(sum_if(is_rev(), "net_sales")).alias("current"))
            .filter(F.col("m").isNotNull()))


def dense_months(monthly: DataFrame) -> DataFrame:
    """Every month from the first to the last of ``monthly``, with its values (0 where absent)."""
    span = monthly.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    cal = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return cal.join(monthly, "m", "left").fillna(0.0, subset=[c for c in monthly.columns if c != "m"])


def _label(m: str = "m") -> Column:
    return F.date_format(m, "yyyy-MM").alias("month")


def period_over_period(orders: DataFrame) -> DataFrame:
    """Revenue of each month against the month before and the same month a year before."""
    cal = dense_months(monthly_revenue(orders))
    w = Window.orderBy("m")
    pm, py = F.lag("current", 1).over(w), F.lag("current", 12).over(w)
    g = cal.select("m", "current", pm.alias("prior_month"), py.alias("prior_year"))
    return g.select(_label(), "current", "prior_month", (F.col("current") - F.col("prior_month")).alias("mom"),
                    ratio(F.col("current") - F.col("prior_month"), "prior_month").alias("mom_pct"), "prior_year",
                    (F.col("current") - F.col("prior_year")).alias("yoy"),
                    ratio(F.col("current") - F.col("prior_year"), "prior_year").alias("yoy_pct"))


_DENSE_SQL = CLEAN + f"""
, mr AS (SELECT date_trunc('month', {key_date('order_date_key')}) AS m,
                coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS cur
         FROM o WHERE order_date_key IS NOT NULL GROUP BY 1),
  cal AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM mr), (SELECT max(m) FROM mr), INTERVAL 1 MONTH)) AS DATE) AS m),
  d AS (SELECT cal.m, coalesce(cur, 0) AS cur FROM cal LEFT JOIN mr ON CAST(mr.m AS DATE) = cal.m)
"""

PERIOD_OVER_PERIOD_SQL = _DENSE_SQL + """
, l AS (SELECT m, cur, lag(cur, 1) OVER (ORDER BY m) AS pm, lag(cur, 12) OVER (ORDER BY m) AS py FROM d)
SELECT strftime(m, '%Y-%m') AS month, cur AS current, pm AS prior_month, cur - pm AS mom, (cur - pm) / nullif(pm, 0) AS mom_pct,
       py AS prior_year, cur - py AS yoy, (cur - py) / nullif(py, 0) AS yoy_pct FROM l
"""


def year_to_date(orders: DataFrame) -> DataFrame:
    """Year-to-date revenue per month, the prior year's year-to-date, and the change."""
    cal = dense_months(monthly_revenue(orders))
    ytd = F.sum("current").over(Window.partitionBy(F.year("m")).orderBy("m")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    g = cal.select("m", ytd.alias("ytd"))
    prior = F.lag("ytd", 12).over(Window.orderBy("m"))
    g = g.select("m", "ytd", prior.alias("prior_ytd"))
    return g.select(_label(), "ytd", "prior_ytd",
                    ratio(F.col("ytd") - F.col("prior_ytd"), "prior_ytd").alias("ytd_delta_pct"))


YEAR_TO_DATE_SQL = _DENSE_SQL + """
, y AS (SELECT m, sum(cur) OVER (PARTITION BY year(m) ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd FROM d),
  p AS (SELECT m, ytd, lag(ytd, 12) OVER (ORDER BY m) AS prior_ytd FROM y)
SELECT strftime(m, '%Y-%m') AS month, ytd, prior_ytd, (ytd - prior_ytd) / nullif(prior_ytd, 0) AS ytd_delta_pct FROM p
"""

# Trailing windows: twelve calendar months; 91 days (thirteen weeks).
ROLLING_MONTHS = 12
ROLLING_DAYS = 91


def rolling_periods(orders: DataFrame) -> DataFrame:
    """Per day: trailing twelve-month revenue and distinct orders of the trailing 91 days.

    Distinct orders are exact: each order's dates become intervals
    [date, date + 90] merged per order, and a +1/-1 sweep over the day
    calendar counts the orders whose interval covers each day.
    """
    dated = orders.filter(F.col("order_date_key").isNotNull()).withColumn("d", key_to_date("order_date_key")) \
        .filter(F.col("d").isNotNull())
    span = dated.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    months = dense_months(monthly_revenue(orders))
    r12 = months.select("m", F.sum("current").over(Window.orderBy("m").rowsBetween(-(ROLLING_MONTHS - 1), 0))
                        .alias("rolling_12m_revenue"))
    od = dated.select("order_id", "d").distinct()
    w = Window.partitionBy("order_id").orderBy("d")
    gap = F.datediff("d", F.lag("d").over(w))
    starts = od.withColumn("new", F.when(gap.isNull() | (gap > ROLLING_DAYS), 1).otherwise(0))
    starts = starts.withColumn("run", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("order_id", "run").agg(F.min("d").alias("a"), F.max("d").alias("b"))
    deltas = (runs.select(F.col("a").alias("day"), F.lit(1).alias("x"))
              .unionByName(runs.select(F.date_add("b", ROLLING_DAYS).alias("day"), F.lit(-1).alias("x")))
              .groupBy("day").agg(F.sum("x").alias("x")))
    sweep = days.join(deltas, "day", "left").fillna(0, subset=["x"])
    covered = sweep.select("day", F.sum("x").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
                           .cast("long").alias("rolling_13w_orders"))
    return (covered.join(r12, F.trunc(covered["day"], "month") == r12["m"], "left")
            .select("day", F.coalesce("rolling_12m_revenue", F.lit(0.0)).alias("rolling_12m_revenue"),
                    "rolling_13w_orders"))


ROLLING_PERIODS_SQL = _DENSE_SQL + f"""
, r12 AS (SELECT m, sum(cur) OVER (ORDER BY m ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS r FROM d),
  od AS (SELECT DISTINCT order_id, {key_date('order_date_key')} AS dd FROM o WHERE order_date_key IS NOT NULL),
  days AS (SELECT CAST(unnest(generate_series((SELECT min(dd) FROM od), (SELECT max(dd) FROM od), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, coalesce(r, 0) AS rolling_12m_revenue,
       (SELECT count(DISTINCT order_id) FROM od WHERE od.dd BETWEEN days.day - 90 AND days.day) AS rolling_13w_orders
FROM days LEFT JOIN r12 ON r12.m = date_trunc('month', days.day)
"""


def variance_view(orders: DataFrame) -> DataFrame:
    """Actual revenue per month against prior year and a 105% target, with a plan status."""
    mr = monthly_revenue(orders)
    prior = mr.select(F.add_months("m", 12).alias("m"), F.col("current").alias("py"))
    j = mr.join(prior, "m", "left")
    target = 1.05 * F.col("py")
    att = ratio("current", target)
    status = (F.when(target.isNull() | (target == 0), F.lit(None).cast("string"))
              .when(att >= 1, "On plan").when(att >= 0.9, "Watch").otherwise("Off plan"))
    return j.select(_label(), F.col("current").alias("actual"), target.alias("target"),
                    (F.col("current") - F.col("py")).alias("delta"),
                    ratio(F.col("current") - F.col("py"), "py").alias("delta_pct"), status.alias("status"))


VARIANCE_VIEW_SQL = _DENSE_SQL + """
, j AS (SELECT a.m, a.cur, p.cur AS py FROM mr a LEFT JOIN mr p ON p.m = a.m - INTERVAL 12 MONTH)
SELECT strftime(m, '%Y-%m') AS month, cur AS actual, 1.05 * py AS target, cur - py AS delta, (cur - py) / nullif(py, 0) AS delta_pct,
       CASE WHEN py IS NULL OR py = 0 THEN NULL WHEN cur / (1.05 * py) >= 1 THEN 'On plan'
            WHEN cur / (1.05 * py) >= 0.9 THEN 'Watch' ELSE 'Off plan' END AS status FROM j
"""

BASES = ("net", "gross", "returns")


def metric_basis(orders: DataFrame, returns: DataFrame, bases=BASES) -> DataFrame:
    """Monthly revenue on a chosen basis: net sales, gross sales, or return value."""
    rev = orders.filter(F.col("order_date_key").isNotNull() & is_rev()).groupBy(
        F.date_format(_month_start(), "yyyy-MM").alias("month")).agg(
        F.sum("net_sales").alias("net"), F.sum("gross_sales").alias("gross"))
    parts = []
    if "net" in bases:
        parts.append(rev.select("month", F.lit("net").alias("basis"), F.col("net").alias("value")))
    if "gross" in bases:
        parts.append(rev.select("month", F.lit("gross").alias("basis"), F.col("gross").alias("value")))
    if "returns" in bases:
        parts.append(returns.filter(F.col("return_date_key").isNotNull())
                     .groupBy(F.date_format(_month_start("return_date_key"), "yyyy-MM").alias("month"))
                     .agg(F.sum("return_value").alias("value")).select("month", F.lit("returns").alias("basis"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("month").isNotNull())


METRIC_BASIS_SQL = CLEAN + f"""
, r AS (SELECT {sql_month('order_date_key')} AS month, sum(net_sales) AS net, sum(gross_sales) AS gross FROM o
        WHERE order_date_key IS NOT NULL AND is_revenue = 1 GROUP BY 1)
SELECT month, 'net' AS basis, net AS value FROM r UNION ALL SELECT month, 'gross', gross FROM r
UNION ALL SELECT {sql_month('return_date_key')}, 'returns', sum(return_value) FROM fact_returns
WHERE return_date_key IS NOT NULL GROUP BY 1
"""

DIMENSIONS = ("warehouse_name", "category_name", "segment", "year", "mode_key")
METRICS = ("revenue", "profit", "orders", "otif_rate", "late_rate")


def _metric_rows(per_member_order: DataFrame) -> DataFrame:
    """From (dimension, member, order) partial sums to the long metric table."""
    g = per_member_order.groupBy("dimension", "member").agg(
        sum0(F.sum("rev")).alias("revenue"), sum0(F.sum("prof")).alias("profit"), F.count("*").alias("orders"),
        (F.sum("otif_n") / F.sum("n")).alias("otif_rate"), (F.sum("late_n") / F.sum("n")).alias("late_rate"))
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])
    return g.select("dimension", "member", F.explode(cells).alias("c")).select("dimension", "member", "c.metric", "c.value")


def _order_sums(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(F.when(is_rev(), F.col("net_sales"))).alias("rev"), F.sum(F.when(is_rev(), F.col("line_profit"))).alias("prof"),
        F.count("*").alias("n"), F.sum("is_otif").alias("otif_n"), F.sum("is_late").alias("late_n"))


def metric_by_dimension(orders: DataFrame, products: DataFrame, customers: DataFrame,
                        warehouses: DataFrame) -> DataFrame:
    """Five metrics by five dimensions in one long table.

    Warehouse, category, year and mode come from one scan: bounded dimensions
    are broadcast, each line emits one (dimension, member) pair per dimension
    it belongs to, and lines are combined per (dimension, member, order).
    Segments come from lines summed per (customer, order) before the join
    with the growing customer dimension.  Distinct orders are counted per
    group, never summed.
    """
    wh = warehouse_names(warehouses).withColumn("_w", F.lit(True))
    pr = product_attrs(products, "category_name").withColumn("_p", F.lit(True))
    lines = orders.join(wh, "warehouse_key", "left").join(pr, "product_key", "left")
    pairs = F.array(
        F.when(F.col("_w"), F.struct(F.lit("warehouse_name").alias("dimension"), F.col("warehouse_name").alias("member"))),
        F.when(F.col("_p"), F.struct(F.lit("category_name").alias("dimension"), F.col("category_name").alias("member"))),
        F.struct(F.lit("year").alias("dimension"), key_year("order_date_key").cast("string").alias("member")),
        F.struct(F.lit("mode_key").alias("dimension"), F.col("transport_mode_key").cast("string").alias("member")))
    exploded = lines.select("*", F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("_d")).select(
        "*", F.col("_d.dimension").alias("dimension"), F.col("_d.member").alias("member"))
    main = _order_sums(exploded, "dimension", "member", "order_id")
    per_cust = _order_sums(orders, "customer_key", "order_id")
    seg = per_cust.join(customers.select("customer_key", "segment"), "customer_key").groupBy(
        F.lit("segment").alias("dimension"), F.col("segment").alias("member"), "order_id").agg(
        F.sum("rev").alias("rev"), F.sum("prof").alias("prof"), F.sum("n").alias("n"),
        F.sum("otif_n").alias("otif_n"), F.sum("late_n").alias("late_n"))
    return _metric_rows(main.unionByName(seg))


def _mbd_part(dim: str, member: str, source: str) -> str:
    return f"""SELECT '{dim}' AS dimension, CAST({member} AS VARCHAR) AS member,
       coalesce(sum(CASE WHEN is_revenue = 1 THEN net_sales END), 0) AS revenue,
       coalesce(sum(CASE WHEN is_revenue = 1 THEN line_profit END), 0) AS profit,
       CAST(count(DISTINCT order_id) AS DOUBLE) AS orders, avg(is_otif) AS otif_rate, avg(is_late) AS late_rate
FROM {source} GROUP BY 2"""


METRIC_BY_DIMENSION_SQL = CLEAN + ", g AS (" + "\nUNION ALL ".join([
    _mbd_part("warehouse_name", "w.warehouse_name", "o JOIN dim_warehouse w USING (warehouse_key)"),
    _mbd_part("category_name", "p.category_name", "o JOIN dim_product p USING (product_key)"),
    _mbd_part("segment", "c.segment", "o JOIN dim_customer c USING (customer_key)"),
    _mbd_part("year", sql_year("order_date_key"), "o"),
    _mbd_part("mode_key", "transport_mode_key", "o"),
]) + """)
SELECT dimension, member, 'revenue' AS metric, revenue AS value FROM g
UNION ALL SELECT dimension, member, 'profit', profit FROM g UNION ALL SELECT dimension, member, 'orders', orders FROM g
UNION ALL SELECT dimension, member, 'otif_rate', otif_rate FROM g UNION ALL SELECT dimension, member, 'late_rate', late_rate FROM g
"""


def user_map(warehouses: DataFrame) -> DataFrame:
    """Users and roles: a warehouse manager and a regional user per warehouse, and one executive."""
    wm = warehouses.select(F.concat(F.lit("wm"), F.col("warehouse_key").cast("string")).alias("user"),
                           F.lit("Warehouse_Mgr").alias("role"), F.lit(None).cast("string").alias("market_code"),
                           "warehouse_key")
    ops = warehouses.select(F.concat(F.lit("ops"), F.col("warehouse_key").cast("string")).alias("user"),
                            F.lit("Region_Ops").alias("role"), "market_code",
                            F.lit(None).cast("long").alias("warehouse_key"))
    exe = warehouses.limit(1).select(F.lit("exec").alias("user"), F.lit("Executive").alias("role"),
                                     F.lit(None).cast("string").alias("market_code"),
                                     F.lit(None).cast("long").alias("warehouse_key"))
    return wm.unionByName(ops).unionByName(exe)


def row_scope(orders: DataFrame, warehouses: DataFrame, users: DataFrame) -> DataFrame:
    """The order lines each user may see: warehouse managers their warehouse,
    regional users their market, every other role all lines.  A data filter
    by equi-joins to the (bounded) user map, not access control."""
    lines = orders.select("order_line_key", "warehouse_key")
    mgr = by_size(users.filter(F.col("role") == "Warehouse_Mgr").select("user", "warehouse_key"))
    ops = by_size(users.filter(F.col("role") == "Region_Ops").select("user", "market_code"))
    free = by_size(users.filter(~F.col("role").isin("Warehouse_Mgr", "Region_Ops")).select("user"))
    markets = warehouse_names(warehouses, "market_code").select("warehouse_key", "market_code")
    by_wh = lines.join(mgr, "warehouse_key")
    by_market = lines.join(markets, "warehouse_key").join(ops, "market_code").select("user", "order_line_key", "warehouse_key")
    everything = _all_lines(lines, free)
    return (by_wh.select("user", "order_line_key", "warehouse_key")
            .unionByName(by_market).unionByName(everything))


def _all_lines(lines: DataFrame, free_users: DataFrame) -> DataFrame:
    """Every line for each unrestricted user, as an explode of the (bounded)
    list of such users collected by a scalar subquery."""
    names = free_users.agg(F.sort_array(F.collect_list("user"))).scalar()
    return lines.select(F.explode(names).alias("user"), "order_line_key", "warehouse_key")


ROW_SCOPE_SQL = CLEAN + """
, u AS (SELECT 'wm' || warehouse_key AS usr, 'Warehouse_Mgr' AS role, NULL AS market_code, warehouse_key FROM dim_warehouse
        UNION ALL SELECT 'ops' || warehouse_key, 'Region_Ops', market_code, NULL FROM dim_warehouse
        UNION ALL SELECT 'exec', 'Executive', NULL, NULL)
SELECT u.usr AS "user", o.order_line_key, o.warehouse_key FROM o JOIN u ON u.role = 'Warehouse_Mgr' AND u.warehouse_key = o.warehouse_key
UNION ALL SELECT u.usr, o.order_line_key, o.warehouse_key FROM o JOIN dim_warehouse w USING (warehouse_key)
  JOIN u ON u.role = 'Region_Ops' AND u.market_code = w.market_code
UNION ALL SELECT u.usr, o.order_line_key, o.warehouse_key FROM o, u WHERE u.role NOT IN ('Warehouse_Mgr', 'Region_Ops')
"""

# ---------------------------------------------------------------- jobs


def period_over_period_job(spark: SparkSession, root: str) -> DataFrame:
    return period_over_period(Tables(spark, root).orders)


def year_to_date_job(spark: SparkSession, root: str) -> DataFrame:
    return year_to_date(Tables(spark, root).orders)


def rolling_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_periods(Tables(spark, root).orders)


def variance_view_job(spark: SparkSession, root: str) -> DataFrame:
    return variance_view(Tables(spark, root).orders)


def metric_basis_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metric_basis(t.orders, t.returns)


def metric_by_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metric_by_dimension(t.orders, t.products, t.customers, t.warehouses)


def row_scope_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return row_scope(t.orders, t.warehouses, user_map(t.warehouses))
