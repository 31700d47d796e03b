"""Cases that people must look at: refunds to hold back, causes of missed deliveries, breached limits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import iso_week_start, key_to_date, ratio, sum0, sum_if
from tidewater.functions.joins import code_set, product_attrs
from tidewater.functions.sql_twin import key_date, with_clean
from tidewater.operators.kpis import is_rev
from tidewater.sources.tables import Tables
from tidewater.streaming.alerts import latest_per_line

# ---------------------------------------------------------------- refunds

#: A refund may exceed what was paid by this much; less is rounding.
REFUND_TOLERANCE = 0.005


def refund_review(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per returned line and reason to hold its refund back.

    Reasons are 'unknown_order', 'fraud', 'not_bought', 'too_many' (units) and 'too_much' (money).  The last
    two compare what was returned of an order's product so far with the latest arrival of its lines.
    """
    lines = latest_per_line(orders.select("order_line_key", "order_id", "product_key", "quantity", "net_sales",
                                          "is_fraud", "ingested_at"))
    items = lines.groupBy("order_id", "product_key").agg(
        F.max("is_fraud").alias("is_fraud"), F.sum("quantity").alias("units"), F.sum("net_sales").alias("paid"),
        F.count_if(F.col("net_sales").isNull()).alias("unpriced"))
    frauds = items.groupBy(F.col("order_id").alias("number")).agg(F.max("is_fraud").alias("is_fraud"))
    bought = items.select(F.col("order_id").alias("number"), "product_key", F.struct("units", "paid", "unpriced")
                          .alias("bought"))
    digits = F.regexp_extract(F.trim(F.regexp_replace("order_id", r"\s+", " ")), r"^(?i:ORD-)?([0-9]+)$", 1)
    # Returns without an order number have nothing to add up, so each stays apart instead of sharing one group.
    item = Window.partitionBy("number", "product_key", F.when(F.col("number").isNull(), F.col("return_line_key")))
    so_far = item.orderBy("return_date_key", "return_line_key").rowsBetween(Window.unboundedPreceding, 0)
    found = (returns.withColumn("number", digits.try_cast("bigint"))
             .withColumn("sent_back", F.sum("quantity").over(so_far))
             .withColumn("refunded", sum0(F.sum("return_value").over(so_far)))
             .join(frauds, "number", "left").join(bought, ["number", "product_key"], "left"))
    known, has = F.col("is_fraud").isNotNull(), F.col("bought").isNotNull()
    reasons = F.array(
        F.when(~known, F.lit("unknown_order")),
        F.when(F.col("is_fraud") == 1, F.lit("fraud")),
        F.when(known & ~has, F.lit("not_bought")),
        F.when(has & (F.col("sent_back") > F.col("bought.units")), F.lit("too_many")),
        F.when(has & (F.col("bought.unpriced") == 0) & (F.col("refunded") - F.col("bought.paid") > REFUND_TOLERANCE),
               F.lit("too_much")))
    return found.select("return_line_key", F.explode(F.array_compact(reasons)).alias("reason"), "order_id", "product_key",
                        F.col("return_value").alias("refund"))


_CURRENT_LINES = """l AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY ingested_at DESC) = 1)"""

REFUND_REVIEW_SQL = with_clean(
    _CURRENT_LINES,
    r"""r AS (SELECT *, TRY_CAST(nullif(regexp_extract(regexp_replace(order_id, '^\s+|\s+$', '', 'g'),
                                     '^(?:[Oo][Rr][Dd]-)?([0-9]+)$', 1), '') AS BIGINT) AS number FROM fact_returns)""",
    """c AS (SELECT *, sum(quantity) OVER w AS q, coalesce(sum(return_value) OVER w, 0) AS v FROM r
             WINDOW w AS (PARTITION BY number, product_key ORDER BY return_date_key NULLS FIRST, return_line_key
                          ROWS UNBOUNDED PRECEDING))""",
    """f AS (SELECT order_id AS number, max(is_fraud) AS fraud FROM l GROUP BY 1)""",
    """b AS (SELECT order_id AS number, product_key, sum(quantity) AS bq, sum(net_sales) AS bv,
                    count(*) - count(net_sales) AS gaps FROM l GROUP BY 1, 2)""",
    """j AS (SELECT c.*, fraud, bq, bv, gaps FROM c LEFT JOIN f USING (number) LEFT JOIN b USING (number, product_key))""") + """
SELECT return_line_key, reason, order_id, product_key, return_value AS refund FROM (
  SELECT *, 'unknown_order' AS reason FROM j WHERE fraud IS NULL
  UNION ALL SELECT *, 'fraud' FROM j WHERE fraud = 1
  UNION ALL SELECT *, 'not_bought' FROM j WHERE fraud IS NOT NULL AND gaps IS NULL
  UNION ALL SELECT *, 'too_many' FROM j WHERE q > bq
  UNION ALL SELECT *, 'too_much' FROM j WHERE gaps = 0 AND v - bv > 0.005)
"""

# ---------------------------------------------------------------- missed deliveries

#: A stock snapshot tells about orders of so many days before it.
SNAPSHOT_DAYS = 31


def stock_snapshots(inventory: DataFrame) -> DataFrame:
    """Per product and warehouse, its snapshot days in order, each with whether any row was out of stock.

    An array holds one entry a snapshot day, so its length is set by the calendar, not by the orders.
    """
    days = (inventory.groupBy("product_key", "warehouse_key", "date_key").agg(F.max("stockout_flag").alias("out"))
            .withColumn("day", key_to_date("date_key")).where("day is not null"))
    return days.groupBy("product_key", "warehouse_key").agg(F.sort_array(F.collect_list(F.struct("day", "out"))).alias("days"))


def otif_miss_causes(shipments: DataFrame, orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per order that missed on-time in-full: late or short, by whom, and which products were out of stock.

    An order line was out of stock if the next snapshot of its product and warehouse says so.
    """
    first = F.min(F.when(F.col("is_otif") == 0, F.struct("shipment_key", "warehouse_key", "carrier_key", "transport_mode_key")))
    missed = (shipments.select("shipment_key", "order_id", "warehouse_key", "carrier_key", "transport_mode_key", "is_otif",
                               "is_late", "is_in_full").dropDuplicates(["shipment_key"])
              .groupBy("order_id").agg(first.alias("miss"), (F.max("is_late") == 1).alias("late"),
                                       (F.min("is_in_full") == 0).alias("short")).where("miss is not null"))
    lines = latest_per_line(orders.select("order_line_key", "order_id", "product_key", "warehouse_key", "order_date_key",
                                          "net_sales", "is_revenue", "ingested_at"))
    day = key_to_date("order_date_key")
    following = F.get(F.filter("days", lambda d: d["day"] >= F.col("day")), F.lit(0))
    out = F.coalesce((following["out"] == 1) & (F.datediff(following["day"], "day") <= SNAPSHOT_DAYS), F.lit(False))
    checked = (lines.join(missed.select("order_id"), "order_id", "left_semi").withColumn("day", day)
               .join(stock_snapshots(inventory), ["product_key", "warehouse_key"], "left").withColumn("out", out))
    per_order = checked.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.count_if("out").alias("stockout_lines"),
        sum0(sum_if(is_rev(), "net_sales")).alias("sales"), sum0(sum_if(is_rev() & F.col("out"), "net_sales")).alias("stockout_sales"),
        F.array_sort(F.collect_set(F.when(F.col("out"), F.col("product_key")))).alias("stockout_products"))
    zero = {"lines": F.lit(0).cast("long"), "stockout_lines": F.lit(0).cast("long"), "sales": F.lit(0.0),
            "stockout_sales": F.lit(0.0), "stockout_products": F.array().cast("array<bigint>")}
    return missed.join(per_order, "order_id", "left").select(
        "order_id", "miss.warehouse_key", "miss.carrier_key", "miss.transport_mode_key", "late", "short",
        *[F.coalesce(F.col(name), value).alias(name) for name, value in zero.items()])


OTIF_MISS_CAUSES_SQL = with_clean(
    _CURRENT_LINES,
    """u AS (SELECT DISTINCT ON (shipment_key) * FROM s)""",
    """m AS (SELECT order_id, max(is_late) = 1 AS late, min(is_in_full) = 0 AS short,
                    min(CASE WHEN is_otif = 0 THEN shipment_key END) AS shipment_key
             FROM u GROUP BY 1 HAVING min(is_otif) = 0)""",
    f"""i AS (SELECT product_key, warehouse_key, {key_date('date_key')} AS day, max(stockout_flag) AS out FROM inv GROUP BY 1, 2, 3)""",
    f"""d AS (SELECT *, {key_date('order_date_key')} AS day, CASE WHEN is_revenue = 1 THEN coalesce(net_sales, 0) ELSE 0 END AS v FROM l)""",
    """k AS (SELECT d.order_id, d.product_key, d.v, coalesce(i.out = 1 AND i.day - d.day <= 31, false) AS out
             FROM d ASOF LEFT JOIN i ON d.product_key = i.product_key AND d.warehouse_key = i.warehouse_key AND d.day <= i.day)""",
    """g AS (SELECT order_id, count(*) AS lines, count(*) FILTER (out) AS stockout_lines, sum(v) AS sales,
                    coalesce(sum(v) FILTER (out), 0) AS stockout_sales,
                    coalesce(list_sort(list(DISTINCT product_key) FILTER (out)), []) AS stockout_products FROM k GROUP BY 1)""") + """
SELECT m.order_id, u.warehouse_key, u.carrier_key, u.transport_mode_key, late, short, coalesce(lines, 0) AS lines,
       coalesce(stockout_lines, 0) AS stockout_lines, coalesce(sales, 0) AS sales, coalesce(stockout_sales, 0) AS stockout_sales,
       coalesce(stockout_products, []) AS stockout_products
FROM m JOIN u USING (shipment_key) LEFT JOIN g ON g.order_id = m.order_id
"""

# ---------------------------------------------------------------- policy limits

#: The limits of the operating policies.
RECEIPTS_ON_TIME = 0.8  # least share of a vendor's receipts on time, two months in a row
EXPEDITED = 0.2  # most shipments sent first class or same day over four weeks
EXPEDITED_CODES = ("FIR", "SAM")
RETURNED = 0.08  # most return value per revenue of a category
CANCELLED_TIMES = 2.0  # most cancelled or fraudulent lines, in times of the category's share over all months
PREFERRED = 0.75  # least share of spend with preferred vendors
NETWORK = "NETWORK"


def _month(key: str) -> Column:
    return F.trunc(key_to_date(key), "month")


def _breach(rows: DataFrame, rule: str, subject: Column, broken: Column) -> DataFrame:
    return rows.where(broken & subject.isNotNull() & F.col("period_start").isNotNull()).select(
        F.lit(rule).alias("rule"), subject.cast("string").alias("subject"), "period_start", F.col("value").cast("double"))


def late_receipts(procurement: DataFrame) -> DataFrame:
    """Vendors below the limit of receipts on time in this month and the one before."""
    months = procurement.groupBy("vendor_key", _month("po_date_key").alias("period_start")).agg(
        F.avg("is_on_time_receipt").alias("value")).where("period_start is not null")
    before = Window.partitionBy("vendor_key").orderBy("period_start")
    months = months.withColumn("last", F.lag(F.struct("period_start", "value")).over(before))
    return _breach(months, "vendor_receipts", F.col("vendor_key"), (F.col("value") < RECEIPTS_ON_TIME) & (
        F.col("last.value") < RECEIPTS_ON_TIME) & (F.col("last.period_start") == F.add_months("period_start", -1)))


def too_much_expedited(shipments: DataFrame, codes: DataFrame) -> DataFrame:
    """Every four weeks in a row with too many expedited shipments; weeks without shipments count too."""
    weeks = (shipments.join(code_set(codes, "transport_mode", "transport_mode_key", "code"), "transport_mode_key", "left")
             .groupBy(iso_week_start("order_ts").alias("period_start"))
             .agg(F.count("*").alias("n"), F.count_if(F.col("code").isin(*EXPEDITED_CODES)).alias("fast"))
             .where("period_start is not null"))
    # Each week counts in the four periods that hold it, so no window runs over all weeks.
    periods = weeks.select("n", "fast", F.explode(F.expr("sequence(period_start - interval 21 days, period_start, interval 7 days)"))
                           .alias("period_start")).groupBy("period_start").agg(
        ratio(F.sum("fast"), F.sum("n")).alias("value"))
    span = weeks.agg(F.struct(F.min("period_start").alias("first"), F.date_sub(F.max("period_start"), 21).alias("last"))).scalar()
    return _breach(periods, "expedite", F.lit(NETWORK),
                   (F.col("value") > EXPEDITED) & F.col("period_start").between(span["first"], span["last"]))


def too_many_returns(returns: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Categories that get back too much of a month's revenue."""
    def monthly(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
        per_product = rows.groupBy("product_key", _month(key).alias("period_start")).agg(F.sum(value).alias(name))
        return (per_product.join(product_attrs(products, "category_name"), "product_key")
                .groupBy("category_name", "period_start").agg(F.sum(name).alias(name)))
    both = monthly(returns, "return_date_key", F.col("return_value"), "returned").join(
        monthly(orders, "order_date_key", F.when(is_rev(), F.col("net_sales")), "revenue"), ["category_name", "period_start"])
    return _breach(both.withColumn("value", ratio("returned", "revenue")), "returns", F.col("category_name"),
                   F.col("value") > RETURNED)


def too_many_cancellations(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Categories whose share of cancelled or fraudulent lines is far above their share over all months."""
    lost = F.greatest("is_canceled", "is_fraud")
    months = (orders.groupBy("product_key", _month("order_date_key").alias("period_start"))
              .agg(F.sum(lost).alias("lost"), F.count("*").alias("n")).where("period_start is not null")
              .join(product_attrs(products, "category_name"), "product_key")
              .groupBy("category_name", "period_start").agg(F.sum("lost").alias("lost"), F.sum("n").alias("n")))
    category = Window.partitionBy("category_name")  # one row for each month
    usual = F.sum("lost").over(category) / F.sum("n").over(category)
    months = months.withColumn("usual", usual).withColumn("value", ratio("lost", "n"))
    return _breach(months, "cancellations", F.col("category_name"), F.col("value") > CANCELLED_TIMES * F.col("usual"))


def too_little_preferred(procurement: DataFrame, vendors: DataFrame) -> DataFrame:
    """Months in which too little was bought from preferred vendors."""
    preferred = vendors.where("preferred_flag = 1").select("vendor_key", F.lit(True).alias("preferred")).distinct()
    months = (procurement.groupBy("vendor_key", _month("po_date_key").alias("period_start")).agg(F.sum("po_value").alias("spend"))
              .join(preferred, "vendor_key", "left").groupBy("period_start")
              .agg(ratio(sum0(sum_if(F.col("preferred"), "spend")), F.sum("spend")).alias("value")))
    return _breach(months, "preferred_vendors", F.lit(NETWORK), F.col("value") < PREFERRED)


def policy_breaches(t: Tables) -> DataFrame:
    """Every breach of the operating policies: the rule, whom it concerns, the period and the share that broke it."""
    return reduce(DataFrame.unionByName, [
        late_receipts(t.procurement), too_much_expedited(t.shipments, t.codes),
        too_many_returns(t.returns, t.orders, t.products), too_many_cancellations(t.orders, t.products),
        too_little_preferred(t.procurement, t.vendors)])


def _month_sql(key: str) -> str:
    return f"CAST(date_trunc('month', {key_date(key)}) AS DATE)"


POLICY_BREACHES_SQL = with_clean(
    f"""vr AS (SELECT vendor_key, {_month_sql('po_date_key')} AS m, avg(is_on_time_receipt) AS v FROM po GROUP BY 1, 2)""",
    """wk AS (SELECT CAST(date_trunc('week', order_ts) AS DATE) AS w, count(*) AS n, count(*) FILTER (code IN ('FIR', 'SAM')) AS f
              FROM s LEFT JOIN dim_code c ON c.code_key = s.transport_mode_key AND c.code_set = 'transport_mode'
              WHERE order_ts IS NOT NULL GROUP BY 1)""",
    """al AS (SELECT CAST(unnest(generate_series(min(w), max(w) - INTERVAL 21 DAY, INTERVAL 7 DAY)) AS DATE) AS w FROM wk)""",
    """ex AS (SELECT al.w, sum(f) / sum(n) AS v FROM al JOIN wk ON wk.w BETWEEN al.w AND al.w + 21 GROUP BY 1)""",
    f"""rt AS (SELECT category_name, {_month_sql('return_date_key')} AS m, sum(return_value) AS r
               FROM fact_returns JOIN dim_product USING (product_key) GROUP BY 1, 2)""",
    f"""ol AS (SELECT category_name, {_month_sql('order_date_key')} AS m, count(*) AS n,
                      sum(greatest(is_canceled, is_fraud)) AS lost, sum(CASE WHEN is_revenue = 1 THEN net_sales END) AS rev
               FROM o JOIN dim_product USING (product_key) GROUP BY 1, 2 HAVING m IS NOT NULL)""",
    """al2 AS (SELECT category_name, sum(lost) / sum(n) AS usual FROM ol GROUP BY 1)""",
    f"""pv AS (SELECT {_month_sql('po_date_key')} AS m,
                      sum(CASE WHEN vendor_key IN (SELECT vendor_key FROM vend WHERE preferred_flag = 1) THEN po_value ELSE 0 END)
                      / nullif(sum(po_value), 0) AS v FROM po GROUP BY 1)""") + """
SELECT 'vendor_receipts' AS rule, CAST(a.vendor_key AS VARCHAR) AS subject, a.m AS period_start, a.v AS value
FROM vr a JOIN vr b ON a.vendor_key = b.vendor_key AND b.m = a.m - INTERVAL 1 MONTH WHERE a.v < 0.8 AND b.v < 0.8
UNION ALL SELECT 'expedite', 'NETWORK', w, v FROM ex WHERE v > 0.2
UNION ALL SELECT 'returns', category_name, m, r / rev FROM rt JOIN ol USING (category_name, m) WHERE rev != 0 AND r / rev > 0.08
UNION ALL SELECT 'cancellations', category_name, m, lost / n FROM ol JOIN al2 USING (category_name) WHERE lost / n > 2 * usual
UNION ALL SELECT 'preferred_vendors', 'NETWORK', m, v FROM pv WHERE m IS NOT NULL AND v < 0.75
"""

# ---------------------------------------------------------------- jobs


def refund_review_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return refund_review(t.returns, t.orders)


def otif_miss_causes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return otif_miss_causes(t.shipments, t.orders, t.inventory)


def policy_breaches_job(spark: SparkSession, root: str) -> DataFrame:
    return policy_breaches(Tables(spark, root))
