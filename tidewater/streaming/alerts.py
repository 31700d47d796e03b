"""Weekly service alerts, as a batch query and as a restartable stream, and
request-log statistics.

The stream reads order lines as they arrive (Parquet files landing in a
folder, in ingestion order).  A line is late when its order time is more than
seven days before the greatest order time ingested strictly before it; late
lines go to a side table and count nowhere else.  Each micro-batch writes its
outputs under fresh names and then a commit record; a batch whose commit
exists is skipped, so replays after a restart add nothing.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.flags import clean_flags
from tidewater.operators.kpis import is_late_rev, is_rev
from tidewater.session import job_dir
from tidewater.sources import store
from tidewater.sources.tables import Tables, table_path

# Alert thresholds: order OTIF below 32% or late revenue above 70% of revenue.
OTIF_ALERT_PCT = 32.0
LATE_SHARE_ALERT = 0.7
LATE_AFTER = _dt.timedelta(days=7)


def weekly_service_alerts(orders: DataFrame) -> DataFrame:
    """Per Monday-start week of the order time: revenue, late revenue, order
    OTIF % and orders, each week marked 'anomaly' or 'order_week'."""
    lines = orders.filter(F.col("order_ts").isNotNull()).withColumn(
        "week_start", F.date_trunc("week", "order_ts").cast("date"))
    per_order = lines.groupBy("week_start", "order_id").agg(
        F.min("is_otif").alias("otif"), F.sum(F.when(is_rev(), F.col("net_sales"))).alias("rev"),
        F.sum(F.when(is_late_rev(), F.col("net_sales"))).alias("late"))
    w = per_order.groupBy("week_start").agg(
        F.coalesce(F.sum("rev"), F.lit(0.0)).alias("revenue"), F.coalesce(F.sum("late"), F.lit(0.0)).alias("late_revenue"),
        (F.avg(F.col("otif").cast("double")) * 100.0).alias("otif_pct"), F.count("*").alias("orders"))
    anomaly = (F.col("otif_pct") < OTIF_ALERT_PCT) | (
        F.col("late_revenue") / F.greatest(F.col("revenue"), F.lit(1.0)) > LATE_SHARE_ALERT)
    return w.select("week_start", "revenue", "late_revenue", "otif_pct", "orders",
                    F.when(anomaly, "anomaly").otherwise("order_week").alias("kind"))


WEEKLY_SERVICE_ALERTS_SQL = """
WITH o AS (SELECT order_id, order_ts, net_sales,
             CAST(trunc(least(greatest(coalesce(CASE WHEN isnan(is_revenue) THEN 0 ELSE is_revenue END, 0), 0), 1)) AS INTEGER) AS r,
             CAST(trunc(least(greatest(coalesce(CASE WHEN isnan(is_late) THEN 0 ELSE is_late END, 0), 0), 1)) AS INTEGER) AS l,
             CAST(trunc(least(greatest(coalesce(CASE WHEN isnan(is_otif) THEN 0 ELSE is_otif END, 0), 0), 1)) AS INTEGER) AS t
           FROM fact_orders WHERE order_ts IS NOT NULL),
  g AS (SELECT CAST(date_trunc('week', order_ts) AS DATE) AS week_start, order_id, min(t) AS otif,
               sum(CASE WHEN r = 1 THEN net_sales END) AS rev, sum(CASE WHEN r = 1 AND l = 1 THEN net_sales END) AS late
        FROM o GROUP BY 1, 2),
  w AS (SELECT week_start, coalesce(sum(rev), 0) AS revenue, coalesce(sum(late), 0) AS late_revenue,
               100.0 * avg(otif) AS otif_pct, count(*) AS orders FROM g GROUP BY 1)
SELECT *, CASE WHEN otif_pct < 32 OR late_revenue / greatest(revenue, 1) > 0.7 THEN 'anomaly' ELSE 'order_week' END AS kind FROM w
"""


def stream_stats(alerts: DataFrame) -> DataFrame:
    """Ticks, anomalies and anomaly rate in percent (0 with no ticks)."""
    g = alerts.agg(F.count("*").alias("ticks"), F.count_if(F.col("kind") == "anomaly").alias("anomalies"))
    return g.select("ticks", "anomalies", F.when(F.col("ticks") > 0, F.col("anomalies") * 100.0 / F.col("ticks"))
                    .otherwise(F.lit(0.0)).alias("anomaly_rate_pct"))


def request_log(events: DataFrame) -> DataFrame:
    """A request log from an event table: route, latency and cache hit."""
    return events.select(F.col("event_type").alias("route"), F.col("value").alias("latency_ms"),
                         F.coalesce(F.instr("props", '"k": 0') > 0, F.lit(False)).alias("cache_hit"))


def request_log_stats(log: DataFrame) -> DataFrame:
    """Per route (null routes form one group) and overall ('ALL'): calls, mean
    latency, cache hits and hit rate (4 dp)."""
    g = log.rollup("route").agg(F.count("*").alias("calls"), F.avg("latency_ms").alias("mean_latency_ms"),
                                F.count_if("cache_hit").alias("cache_hits"), F.grouping("route").alias("_all"))
    return g.select(F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("route")).alias("route"), "calls",
                    "mean_latency_ms", "cache_hits", F.round(F.col("cache_hits") / F.col("calls"), 4).alias("hit_rate"))


REQUEST_LOG_STATS_SQL = """
WITH l AS (SELECT event_type AS route, value AS latency_ms, coalesce(contains(props, '"k": 0'), false) AS hit FROM events)
SELECT route, count(*) AS calls, avg(latency_ms) AS mean_latency_ms, count(CASE WHEN hit THEN 1 END) AS cache_hits,
       round(count(CASE WHEN hit THEN 1 END) / count(*), 4) AS hit_rate FROM l GROUP BY route
UNION ALL SELECT 'ALL', count(*), avg(latency_ms), count(CASE WHEN hit THEN 1 END), round(count(CASE WHEN hit THEN 1 END) / count(*), 4) FROM l
"""

# ---------------------------------------------------------------- late arrivals


def flag_late(batch: DataFrame, prior_max: _dt.datetime | None, late_after: _dt.timedelta = LATE_AFTER) -> DataFrame:
    """Add ``newest_order_ts``, the greatest order time ingested strictly earlier
    (earlier batches included), and ``is_late_arrival``: ordered more than
    ``late_after`` before that.

    The greatest order time of each ingestion hour is carried forward over the
    hours, one row each; within an hour a window ends just before the row's own
    ingestion time.  So no task sorts more than an hour of arrivals."""
    rows = batch.withColumn("_hour", F.date_trunc("hour", "ingested_at"))
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy("_hour").agg(F.max("order_ts").alias("_max"))
             .select("_hour", F.greatest(F.max("_max").over(before), F.lit(prior_max).cast(
                 batch.schema["order_ts"].dataType)).alias("_earlier")))
    same_hour = F.expr("""max(order_ts) OVER (PARTITION BY _hour ORDER BY ingested_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)""")
    newest = F.greatest("_earlier", "_newest")
    return (rows.withColumn("_newest", same_hour).join(hours, "_hour", "left").withColumn("newest_order_ts", newest)
            .withColumn("is_late_arrival", F.coalesce(F.col("order_ts") < F.col("newest_order_ts") - F.lit(late_after),
                                                      F.lit(False)))
            .select(*batch.columns, "newest_order_ts", "is_late_arrival"))


COMMITS = "_commits"


def _committed(spark: SparkSession, out: str) -> DataFrame | None:
    """Commit records of finished micro-batches (epoch, batch_max, tag)."""
    if not store.path_exists(spark, f"{out}/{COMMITS}"):
        return None
    return spark.read.parquet(f"{out}/{COMMITS}/*")


def _read_parts(spark: SparkSession, out: str, kind: str, tags: list[str]) -> DataFrame | None:
    """Union of one output kind over the given batch tags; outputs of batches
    that never committed are ignored, so a failed attempt counts nowhere."""
    paths = [f"{out}/{kind}/{t}" for t in tags if store.path_exists(spark, f"{out}/{kind}/{t}")]
    return spark.read.parquet(*paths) if paths else None


def _process_batch(batch: DataFrame, epoch: int, out: str) -> None:
    spark = batch.sparkSession
    done = _committed(spark, out)
    if done is not None and done.filter(F.col("epoch") == epoch).limit(1).count() > 0:
        return
    earlier = done.filter(F.col("epoch") < epoch) if done is not None else None
    prior = earlier.agg(F.max("batch_max")).first()[0] if earlier is not None else None
    # One row per committed batch: small next to the data it describes.
    tags = [r["tag"] for r in earlier.select("tag").collect()] if earlier is not None else []
    flagged = flag_late(batch, prior)
    tag = f"epoch{epoch:012d}-{uuid.uuid4().hex[:8]}"
    flagged.write.mode("errorifexists").parquet(f"{out}/rows/{tag}")
    written = spark.read.parquet(f"{out}/rows/{tag}")
    written.filter("is_late_arrival").drop("is_late_arrival").withColumn("batch_id", F.lit(epoch).cast("long")).write.mode("errorifexists").parquet(f"{out}/late/{tag}")
    written.filter(~F.col("is_late_arrival")).drop("is_late_arrival", "newest_order_ts").withColumn(
        "week_start", F.date_trunc("week", "order_ts").cast("date")).write.mode("errorifexists").parquet(
        f"{out}/accepted/{tag}")
    batch_max = written.agg(F.max("order_ts")).first()[0]
    overall = max([m for m in (prior, batch_max) if m is not None], default=None)
    if overall is not None:
        # Weeks that end before the watermark can no longer gain lines: emit them once.
        watermark = (overall - LATE_AFTER).date()
        closing = _read_parts(spark, out, "accepted", tags + [tag]).filter(
            F.date_add("week_start", 7) <= F.lit(watermark))
        emitted = _read_parts(spark, out, "closed", tags)
        if emitted is not None:
            closing = closing.join(emitted.select("week_start").distinct(), "week_start", "left_anti")
        weekly_service_alerts(clean_flags(closing.drop("week_start"))).write.mode("errorifexists").parquet(
            f"{out}/closed/{tag}")
    spark.createDataFrame([(epoch, batch_max, tag)], "epoch long, batch_max timestamp_ntz, tag string") \
        .write.mode("errorifexists").parquet(f"{out}/{COMMITS}/{tag}")


def _arrivals(spark: SparkSession, source: str, pattern: str, files_per_batch: int, recursive: bool) -> DataFrame:
    """Parquet files matching ``pattern`` under ``source`` as a stream, oldest
    file first, ``files_per_batch`` files per micro-batch."""
    schema = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", str(recursive).lower())
              .parquet(source).schema)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("pathGlobFilter", pattern).option("recursiveFileLookup", str(recursive).lower()).parquet(source))


def stored_orders(spark: SparkSession, root: str) -> dict:
    """How to stream the order lines stored under ``root``: one file, or a folder whose part files arrived together."""
    path = table_path(root, "fact_orders")
    if store.is_folder(spark, path):
        return {"source": path, "pattern": "*.parquet", "recursive": True, "files_per_batch": 2 ** 31 - 1}
    return {"source": root}


def run_service_alert_stream(spark: SparkSession, source: str, out: str, pattern: str = "fact_orders.parquet",
                             files_per_batch: int = 1, recursive: bool = False) -> DataFrame:
    """Process every file that has arrived (then stop), and return the weekly
    alerts over all accepted lines.  Rerunning resumes from the checkpoint."""
    stream = _arrivals(spark, source, pattern, files_per_batch, recursive)
    query = (stream.writeStream.foreachBatch(lambda df, epoch: _process_batch(df, epoch, out))
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return final_service_alerts(spark, out)


def final_service_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Weekly alerts over every accepted line of the committed batches."""
    tags = [r["tag"] for r in _committed(spark, out).select("tag").collect()]
    return weekly_service_alerts(clean_flags(_read_parts(spark, out, "accepted", tags).drop("week_start")))


def late_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """The side table of lines set aside as late, over committed batches."""
    tags = [r["tag"] for r in _committed(spark, out).select("tag").collect()]
    return _read_parts(spark, out, "late", tags)


# ---------------------------------------------------------------- current order lines


def latest_per_line(df: DataFrame) -> DataFrame:
    """One row per order line: the greatest ``ingested_at`` wins; ``versions``
    adds up the rows seen.  Partial results combine the same way, so the
    answer does not depend on how the input was batched."""
    cols = [c for c in df.columns if c not in ("order_line_key", "versions")]
    versions = F.col("versions") if "versions" in df.columns else F.lit(1)
    g = df.groupBy("order_line_key").agg(
        F.max_by(F.struct(*cols), F.col("ingested_at")).alias("_r"), F.sum(versions).cast("long").alias("versions"))
    return g.select("order_line_key", *[F.col(f"_r.{c}").alias(c) for c in cols], "versions")


#: Order lines are kept in ranges of this many keys.  New lines have new keys, so an extract touches few ranges.
KEYS_PER_RANGE = 10_000_000


def _upsert_batch(batch: DataFrame, epoch: int, target: str, keys_per_range: int = KEYS_PER_RANGE) -> None:
    """Merge a batch into the ranges of keys that it touches; the log names the newest folder of every range."""
    spark = batch.sparkSession
    entry = store.latest_entry(spark, target, "order_lines")
    if entry and int(entry["epoch"]) >= epoch:
        return
    ranges = json.loads(entry["ranges"]) if entry else {}
    number = F.coalesce(F.floor(F.col("order_line_key") / keys_per_range), F.lit(-1)).cast("string")
    touched = [r[0] for r in batch.select(number).distinct().collect()]
    incoming, old = latest_per_line(batch), [ranges[k] for k in touched if k in ranges]
    if old:
        incoming = latest_per_line(spark.read.parquet(*old).unionByName(incoming))
    version = f"{target}/order_lines/v-{epoch:012d}-{uuid.uuid4().hex[:8]}"
    incoming.withColumn("_range", number).write.partitionBy("_range").mode("errorifexists").parquet(version)
    ranges |= {k: f"{version}/_range={k}" for k in touched}
    store.record(spark, target, "order_lines", version, epoch=epoch, ranges=json.dumps(ranges))


def current_order_lines(spark: SparkSession, target: str) -> DataFrame:
    """The order lines merged so far."""
    return spark.read.parquet(*json.loads(store.latest_entry(spark, target, "order_lines")["ranges"]).values())


def order_line_dedup_stream(spark: SparkSession, source: str, target: str, pattern: str = "fact_orders.parquet",
                            files_per_batch: int = 1, recursive: bool = False,
                            keys_per_range: int = KEYS_PER_RANGE) -> DataFrame:
    """Merge arriving order-line extracts into the current order-line table."""
    stream = _arrivals(spark, source, pattern, files_per_batch, recursive)
    query = (stream.writeStream.foreachBatch(lambda df, epoch: _upsert_batch(df, epoch, target, keys_per_range))
             .option("checkpointLocation", f"{target}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_order_lines(spark, target)


STREAM_SERVICE_ALERTS_SQL = """
WITH arrived AS (SELECT *, order_ts < max(order_ts) OVER (ORDER BY ingested_at
                   GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 DAY AS late FROM fact_orders),
  o AS (SELECT order_id, order_ts, net_sales,
             CAST(trunc(least(greatest(coalesce(CASE WHEN isnan(is_revenue) THEN 0 ELSE is_revenue END, 0), 0), 1)) AS INTEGER) AS r,
             CAST(trunc(least(greatest(coalesce(CASE WHEN isnan(is_late) THEN 0 ELSE is_late END, 0), 0), 1)) AS INTEGER) AS l,
             CAST(trunc(least(greatest(coalesce(CASE WHEN isnan(is_otif) THEN 0 ELSE is_otif END, 0), 0), 1)) AS INTEGER) AS t
        FROM arrived WHERE order_ts IS NOT NULL AND NOT coalesce(late, false)),
  g AS (SELECT CAST(date_trunc('week', order_ts) AS DATE) AS week_start, order_id, min(t) AS otif,
               sum(CASE WHEN r = 1 THEN net_sales END) AS rev, sum(CASE WHEN r = 1 AND l = 1 THEN net_sales END) AS late
        FROM o GROUP BY 1, 2),
  w AS (SELECT week_start, coalesce(sum(rev), 0) AS revenue, coalesce(sum(late), 0) AS late_revenue,
               100.0 * avg(otif) AS otif_pct, count(*) AS orders FROM g GROUP BY 1)
SELECT *, CASE WHEN otif_pct < 32 OR late_revenue / greatest(revenue, 1) > 0.7 THEN 'anomaly' ELSE 'order_week' END AS kind FROM w
"""

STREAM_STATS_SQL = """
WITH w AS (""" + WEEKLY_SERVICE_ALERTS_SQL + """)
SELECT count(*) AS ticks, count(CASE WHEN kind = 'anomaly' THEN 1 END) AS anomalies,
       CASE WHEN count(*) > 0 THEN 100.0 * count(CASE WHEN kind = 'anomaly' THEN 1 END) / count(*) ELSE 0 END AS anomaly_rate_pct
FROM w
"""

ORDER_LINE_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY order_line_key) AS versions,
         row_number() OVER (PARTITION BY order_line_key ORDER BY ingested_at DESC) AS rn
  FROM fact_orders) WHERE rn = 1
"""

# ---------------------------------------------------------------- jobs


def weekly_service_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_service_alerts(Tables(spark, root).orders)


def stream_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_stats(weekly_service_alerts(Tables(spark, root).orders))


def request_log_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return request_log_stats(request_log(Tables(spark, root).raw("events")))


def stream_service_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return run_service_alert_stream(spark, out=job_dir(spark, "service_alert_stream", fresh=True), **stored_orders(spark, root))


def order_line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return order_line_dedup_stream(spark, target=job_dir(spark, "order_line_dedup", fresh=True), **stored_orders(spark, root))


def late_arrival_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The lines that the alert stream set aside, with the batch and the newest order known before each."""
    out = job_dir(spark, "service_alert_stream", fresh=True)
    run_service_alert_stream(spark, out=out, **stored_orders(spark, root))
    return clean_flags(late_arrivals(spark, out)).select(
        "batch_id", "order_line_key", "order_id", "order_ts", "ingested_at", "newest_order_ts",
        F.date_trunc("week", "order_ts").cast("date").alias("week_start"),
        F.when(is_rev(), F.coalesce("net_sales", F.lit(0.0))).otherwise(F.lit(0.0)).alias("revenue"))
