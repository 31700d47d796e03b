import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tidewater.plans import build
from tidewater.sources import ingest, store
from tidewater.sources.tables import Tables


def test_landing_and_incremental_load_skip_on_rerun(spark, sf_small, tmp_path):
    landing = str(tmp_path / "landing")
    first = {r.name: r.status for r in ingest.landing_manifest(spark, sf_small, landing).collect()}
    again = {r.name: r.status for r in ingest.landing_manifest(spark, sf_small, landing).collect()}
    assert set(first.values()) == {"copied"} and set(again.values()) == {"skipped"}
    t = Tables(spark, sf_small)
    tables = {"fact_orders": t.raw("fact_orders"), "dim_product": t.raw("dim_product")}
    target = str(tmp_path / "wh")
    assert {r.action for r in ingest.incremental_load(spark, tables, target).collect()} == {"loaded"}
    shuffled = {"fact_orders": t.raw("fact_orders").repartition(7), "dim_product": t.raw("dim_product")}
    assert {r.action for r in ingest.incremental_load(spark, shuffled, target).collect()} == {"skipped"}
    changed = {"fact_orders": t.raw("fact_orders").limit(10)}
    assert [r.action for r in ingest.incremental_load(spark, changed, target).collect()] == ["loaded"]
    assert store.read_current(spark, target, "fact_orders").count() == 10


def test_landing_copies_files_that_are_too_large_for_one_row(spark, tmp_path):
    import hashlib
    import random
    # Made-up bytes, not real tables; the limits stand for files above 2 GiB that are read in several splits.
    made = {"a.parquet": random.Random(1).randbytes(300_000) + b"PAR1", "b.parquet": b"\n\r\n11PAR1" * 9_000,
            "c.parquet": b"", "d.parquet": random.Random(2).randbytes(70_000) + b"\xff\xff"}
    (tmp_path / "raw").mkdir()
    for name, data in made.items():
        (tmp_path / "raw" / name).write_bytes(data)
    limits = {"spark.sql.sources.binaryFile.maxLength": "1000", "spark.sql.files.maxPartitionBytes": "20000"}
    before = {key: spark.conf.get(key) for key in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        rows = {r.name: r for r in ingest.landing_manifest(spark, str(tmp_path / "raw"), str(tmp_path / "to")).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert rows.keys() == made.keys()
    for name, data in made.items():
        assert (rows[name].bytes, rows[name].sha256) == (len(data), hashlib.sha256(data).hexdigest())
        assert (tmp_path / "to" / "files" / rows[name].sha256 / name).read_bytes() == data


def test_a_task_reads_the_pieces_of_one_file_only(spark, tmp_path):
    """However many files there are, the largest one sets what a task reads."""
    for k in range(24):  # made-up bytes, not real tables
        (tmp_path / f"{k}.parquet").write_bytes(b"%d 1 PAR1" % k * 50)
    files = ingest.raw_files(spark, str(tmp_path))
    tasks = ingest._pieces(spark, files, files[0]["last"]).select("file", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({t.file for t in tasks}) == len({t.task for t in tasks}) == 24


def test_a_large_file_is_digested_and_copied_in_many_tasks(spark, tmp_path):
    """No task gets more than a few splits, whatever the size of the file."""
    import hashlib
    import random
    data = random.Random(3).randbytes(130_000) + b"PAR1"  # made-up bytes, not a real table
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.parquet").write_bytes(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        files = ingest.raw_files(spark, str(tmp_path / "raw"))
        assert set(ingest.file_digests(spark, files).values()) == {hashlib.sha256(data).hexdigest()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    read = [r.n for r in files[0]["text"].groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("value") + 1).alias("n")).collect()]
    assert sum(read) == len(data) and max(read) < 25_000
    files[0]["target"] = str(tmp_path / "to" / "a.parquet")
    ingest.copy_files(spark, files, str(tmp_path / "staging"))
    assert (tmp_path / "to" / "a.parquet").read_bytes() == data


def test_a_table_of_part_files_lands_and_only_changed_parts_are_copied_again(spark, tmp_path):
    import hashlib
    # Made-up part files; two have the same name in different folders.
    parts = {"part-0.parquet": b"one PAR1", "y=1 a/part-1.parquet": b"two PAR1", "y=2/part-1.parquet": b"three PAR1"}
    for name, data in parts.items() | {("_SUCCESS", b"")}:
        path = tmp_path / "raw" / "t.parquet" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    (tmp_path / "raw" / "u.parquet").write_bytes(b"alone PAR1")

    def land():
        rows = {r.name: r for r in ingest.landing_manifest(spark, str(tmp_path / "raw"), str(tmp_path / "to")).collect()}
        landed = {r.name: r for r in ingest.landed_parts(spark, str(tmp_path / "to")).where("table = 't.parquet'").collect()}
        assert {name: open(r.path, "rb").read() for name, r in landed.items()} == parts
        lines = "".join(f"{hashlib.sha256(parts[n]).hexdigest()}  {n}\n" for n in sorted(parts))
        assert (rows["t.parquet"].bytes, rows["t.parquet"].sha256) == (
            sum(map(len, parts.values())), hashlib.sha256(lines.encode()).hexdigest())
        return {name: r.status for name, r in rows.items()}, {r.path: os.stat(r.path).st_mtime_ns for r in landed.values()}

    first, second = land(), land()
    assert set(first[0].values()) == {"copied"} and set(second[0].values()) == {"skipped"} and first[1] == second[1]
    parts["y=2/part-1.parquet"] = b"changed PAR1"
    (tmp_path / "raw" / "t.parquet" / "y=2" / "part-1.parquet").write_bytes(b"changed PAR1")
    statuses, written = land()
    assert statuses == {"t.parquet": "copied", "u.parquet": "skipped"} and len(written.items() & first[1].items()) == 2


def test_fingerprint_counts_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "k int, v string")
    assert ingest.fingerprint(a) != ingest.fingerprint(b)
    assert ingest.fingerprint(b) == ingest.fingerprint(b.orderBy(F.col("k").desc()))


def test_range_load_law(spark, sf_mid):
    orders = Tables(spark, sf_mid).raw("fact_orders")
    a, b, c = dt.datetime(2022, 6, 1), dt.datetime(2023, 6, 1), dt.datetime(2024, 6, 1)
    nulls = orders.filter(F.col("order_ts").isNull()).count()
    assert ingest.range_load(orders, a, b).count() + ingest.range_load(orders, b, c).count() == \
        ingest.range_load(orders, a, c).count() + nulls


def test_typed_staging_keeps_bad_values_as_null(spark):
    # Made-up order line whose money overflows decimal(18,2).
    df = spark.createDataFrame([(1, 1, 20240230, 1, 1, 1, 1, 1e30, 1.0, 1.0, 0.0, 1.0)],
                               "order_line_key long, order_id long, order_date_key int, customer_key long, "
                               "product_key long, warehouse_key long, quantity int, net_sales double, "
                               "line_profit double, is_revenue double, is_late double, is_otif double")
    r = ingest.typed_staging(df).first()
    assert r.net_sales is None and r.order_date is None and str(r.line_profit) == "1.00"


def test_kpi_publish_has_every_metric(spark, sf_small):
    rows = build.kpi_publish(Tables(spark, sf_small)).collect()
    assert {r.metric for r in rows} == {m[0] for m in build.KPI_DICTIONARY}


def test_adhoc_sql_reads_and_refuses_writes(spark, sf_small):
    import pytest

    from tidewater.plans.adhoc import run_sql
    got = run_sql(spark, sf_small, "SELECT warehouse_key, count(*) AS n FROM fact_orders GROUP BY 1")
    orders = Tables(spark, sf_small).raw("fact_orders")
    assert got.count() == orders.select("warehouse_key").distinct().count() and got.columns == ["warehouse_key", "n"]
    for bad in ("DROP TABLE fact_orders", "SELECT 1; DELETE FROM fact_orders", "WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x"):
        with pytest.raises(ValueError):
            run_sql(spark, sf_small, bad)


def test_a_value_that_moves_past_a_null_changes_the_fingerprint(spark):
    one = spark.createDataFrame([(5, None), (None, 7)], "a long, b long")
    other = spark.createDataFrame([(None, 5), (None, 7)], "a long, b long")
    assert ingest.fingerprint(one) == ingest.fingerprint(one.orderBy("b")) != ingest.fingerprint(other)


def test_late_lanes_cover_every_matched_shipment(spark, sf_small):
    from tidewater.plans.adhoc import late_lanes_job
    rows = late_lanes_job(spark, sf_small).collect()
    t = Tables(spark, sf_small)
    warehouses = {r.warehouse_key for r in t.raw("dim_warehouse").collect()}
    carriers = {r.code_key for r in t.raw("dim_code").collect()}
    shipments = [r for r in t.raw("fact_shipments").collect() if r.warehouse_key in warehouses and r.carrier_key in carriers]
    assert sum(r.shipments for r in rows) == len(shipments)
    assert abs(sum(r.delay_share for r in rows) - 1) < 1e-9
    assert abs(sum(r.freight for r in rows) - sum(r.freight_cost for r in shipments)) < 1e-3


def test_clean_tables_reports_rows_and_cleans_flags(spark, tmp_path):
    # Made-up lines with dirty flags and one row without any value.
    rows = spark.createDataFrame([(1, 2.0), (2, None), (None, None), (3, float("nan"))], "k long, is_late double")
    plain = spark.createDataFrame([(1,), (None,)], "k long")
    t = Tables(spark, str(tmp_path), {"flags": rows, "plain": plain})
    report = {r.table: tuple(r)[1:] for r in ingest.clean_tables(t, str(tmp_path / "out"), ("flags", "plain")).collect()}
    assert report == {"flags": (4, 4, 1), "plain": (2, 1, 0)}  # a cleaned flag is a value, so its row stays
    kept = spark.read.parquet(str(tmp_path / "out" / "flags")).collect()
    assert sorted((r.k or 0, r.is_late) for r in kept) == [(0, 0), (1, 1), (2, 0), (3, 0)]
