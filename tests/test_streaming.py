import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_same, duck
from tidewater.functions.flags import clean_flags
from tidewater.sources import store
from tidewater.streaming import alerts


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_weekly_alerts_match_sql(spark, sf_mid, odd_root, which):
    root = sf_mid if which == "mid" else odd_root
    assert_same(alerts.weekly_service_alerts_job(spark, root), duck(root, alerts.WEEKLY_SERVICE_ALERTS_SQL))


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_request_log_stats_match_sql(spark, sf_mid, odd_root, which):
    root = sf_mid if which == "mid" else odd_root
    assert_same(alerts.request_log_stats_job(spark, root), duck(root, alerts.REQUEST_LOG_STATS_SQL))


def _brute_late(pdf: pd.DataFrame) -> pd.Series:
    before = pdf.groupby("ingested_at").order_ts.max().sort_index().cummax().shift(1)
    prior = pdf.ingested_at.map(before)
    return (pdf.order_ts < prior - pd.Timedelta(days=7)).fillna(False)


def test_flag_late_matches_brute_force(spark):
    t0 = dt.datetime(2024, 1, 1)
    # Made-up arrivals: ties in ingestion time, a null order time, a line
    # exactly seven days behind (not late) and one just past it (late).
    rows = [
        (1, t0, t0 + dt.timedelta(days=30)),
        (2, t0, t0 + dt.timedelta(days=1)),
        (3, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(days=23)),
        (4, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(days=22, hours=23)),
        (5, t0 + dt.timedelta(hours=2), None),
        (6, t0 + dt.timedelta(hours=3), t0 + dt.timedelta(days=40)),
        (7, t0 + dt.timedelta(hours=4), t0 + dt.timedelta(days=10)),
        (8, t0 + dt.timedelta(hours=4), t0 + dt.timedelta(days=50)),
        (9, t0 + dt.timedelta(hours=5), t0 + dt.timedelta(days=43)),
    ]
    df = spark.createDataFrame(rows, "order_line_key long, ingested_at timestamp_ntz, order_ts timestamp_ntz")
    got = alerts.flag_late(df.repartition(3), None).toPandas().set_index("order_line_key").sort_index()
    pdf = pd.DataFrame(rows, columns=["order_line_key", "ingested_at", "order_ts"]).set_index("order_line_key")
    pdf["order_ts"] = pd.to_datetime(pdf.order_ts)
    expected = _brute_late(pdf)
    assert got.is_late_arrival.tolist() == expected.tolist()
    assert got.is_late_arrival.tolist() == [False, False, False, True, False, False, True, False, False]


def test_flag_late_on_table_matches_brute_force(spark, odd_root):
    raw = spark.read.parquet(os.path.join(odd_root, "fact_orders.parquet")).select(
        "order_line_key", "ingested_at", "order_ts")
    got = alerts.flag_late(raw, None).toPandas()
    got["brute"] = _brute_late(got).values
    assert (got.is_late_arrival == got.brute).all()


def test_stream_restart_matches_one_pass(spark, odd_root):
    scratch = tempfile.mkdtemp(prefix="tidewater-stream-")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    raw = spark.read.parquet(os.path.join(odd_root, "fact_orders.parquet"))
    # Whole input, flagged once in ingestion order: the answer the stream must reach.
    expected = alerts.weekly_service_alerts(clean_flags(alerts.flag_late(raw, None).filter(
        ~F.col("is_late_arrival")).drop("is_late_arrival")))
    os.makedirs(landing)
    # Three arrival batches that never split rows of one ingestion time.
    buckets = raw.select("ingested_at").distinct().withColumn("_b", F.ntile(3).over(Window.orderBy("ingested_at")))
    ordered = raw.join(buckets, "ingested_at")
    for b in (1, 2):
        ordered.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(
            os.path.join(landing, f"batch{b}"))
    first = alerts.run_service_alert_stream(spark, landing, out, pattern="part-*", files_per_batch=1,
                                            recursive=True)
    assert first.count() > 0
    ordered.filter(F.col("_b") == 3).drop("_b").coalesce(1).write.parquet(os.path.join(landing, "batch3"))
    final = alerts.run_service_alert_stream(spark, landing, out, pattern="part-*", files_per_batch=1,
                                            recursive=True)
    assert_same(final, expected.toPandas())
    # A rerun with nothing new changes nothing.
    again = alerts.run_service_alert_stream(spark, landing, out, pattern="part-*", files_per_batch=1,
                                            recursive=True)
    assert_same(again, expected.toPandas())
    late = alerts.late_arrivals(spark, out)
    flagged = alerts.flag_late(raw, None)
    assert late.count() == flagged.filter("is_late_arrival").count()
    assert late.count() > 0


def test_order_line_dedup_is_batch_independent(spark, odd_root):
    scratch = tempfile.mkdtemp(prefix="tidewater-dedup-")
    raw = spark.read.parquet(os.path.join(odd_root, "fact_orders.parquet"))
    one = alerts.order_line_dedup_job(spark, odd_root).toPandas()
    landing = os.path.join(scratch, "landing")
    # Arrival order reversed and split in four, to show batching does not matter.
    ordered = raw.withColumn("_b", F.ntile(4).over(Window.orderBy(F.col("ingested_at").desc())))
    for b in range(1, 5):
        ordered.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(landing, f"batch{b}"))
    many = alerts.order_line_dedup_stream(spark, landing, os.path.join(scratch, "target"), pattern="part-*",
                                          recursive=True).toPandas()
    key = "order_line_key"
    assert one[key].is_unique and len(one) == raw.select(key).distinct().count()
    a = one.sort_values(key).reset_index(drop=True)
    b = many[a.columns].sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)
    brute = raw.toPandas().groupby(key).size()
    assert a.set_index(key).versions.sort_index().tolist() == brute.sort_index().tolist()


@pytest.mark.parametrize("name", ["stream_service_alerts", "stream_stats", "order_line_dedup"])
def test_stream_jobs_match_sql(spark, odd_root, name):
    job = getattr(alerts, f"{name}_job")
    sql = getattr(alerts, f"{name.upper()}_SQL")
    assert_same(job(spark, odd_root), duck(odd_root, sql))


def test_only_touched_ranges_of_lines_are_written_again(spark, tmp_path):
    target = str(tmp_path / "lines")
    kind = "order_line_key long, ingested_at timestamp_ntz, quantity int"
    day = dt.datetime(2024, 1, 1)

    def arrive(epoch, rows):
        alerts._upsert_batch(spark.createDataFrame(rows, kind), epoch, target, keys_per_range=10)
        return json.loads(store.latest_entry(spark, target, "order_lines")["ranges"])

    first = arrive(0, [(k, day, 1) for k in range(30)])
    second = arrive(1, [(25, day + dt.timedelta(days=1), 5), (31, day, 1), (26, day - dt.timedelta(days=1), 9)])
    assert {k for k in second if second[k] != first.get(k)} == {"2", "3"}
    assert arrive(1, [(1, day + dt.timedelta(days=9), 7)]) == second  # a batch that is replayed adds nothing
    lines = {r.order_line_key: (r.quantity, r.versions) for r in alerts.current_order_lines(spark, target).collect()}
    assert len(lines) == 31 and (lines[25], lines[26], lines[1]) == ((5, 2), (1, 2), (1, 1))


def test_streams_read_tables_in_several_part_files(spark, odd_root, tmp_path):
    root = str(tmp_path)
    spark.read.parquet(os.path.join(odd_root, "fact_orders.parquet")).repartition(3).write.parquet(f"{root}/fact_orders.parquet")
    for name in ("stream_service_alerts", "late_arrival_table", "order_line_dedup"):
        job = getattr(alerts, f"{name}_job")
        columns = [c for c in job(spark, odd_root).columns if c != "ingested_at"]
        assert_same(job(spark, root).select(columns), job(spark, odd_root).select(columns).toPandas())
