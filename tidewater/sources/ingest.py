"""Landing, cleaning, typed staging, range loads and incremental loads.

Raw extracts arrive as one Parquet file, or one folder of part files, per table.
Landing records a digest per table and copies only changed files; cleaning coerces flags and drops
all-null rows; the incremental load replaces a table whole only when its
content fingerprint changed.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from itertools import accumulate, groupby, pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import key_to_date
from tidewater.functions.digests import Sha256
from tidewater.functions.flags import clean_flags, flag_columns
from tidewater.session import job_dir, ship_package
from tidewater.sources import store
from tidewater.sources.tables import WAREHOUSE_TABLES, Tables, table_path

MANIFEST, PARTS = "_manifests", "_parts"


# ---------------------------------------------------------------- landing


def raw_files(spark: SparkSession, root: str, pattern: str = "*.parquet") -> list[dict]:
    """Every file of the tables under ``root``: table, name, path, address, size and last byte, by table and name.

    A table is a file or a folder of part files whose name matches ``pattern``; the name of a part is
    its path within the folder.  Hidden files and folders are left out.
    """
    folder, files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root), []
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def add(status, table: str, name: str) -> None:
        if status.getPath().getName()[0] in "._":
            return
        if not status.isFile():
            for part in fs.listStatus(status.getPath()):
                add(part, table, f"{name}/{part.getPath().getName()}" if name else part.getPath().getName())
            return
        size, last = status.getLen(), None
        if size:
            stream = fs.open(status.getPath())
            stream.seek(size - 1)
            last = stream.read()
            stream.close()
        files.append({"table": table, "name": name or table, "path": status.getPath().toString(),
                      "address": status.getPath().toUri().toString(), "bytes": size, "last": last})

    for status in fs.listStatus(folder):
        if fnmatchcase(status.getPath().getName(), pattern):
            add(status, status.getPath().getName(), "")
    return sorted(files, key=lambda f: (f["table"], f["name"]))


def _text(spark: SparkSession, files: list[dict], last: int) -> DataFrame:
    """The bytes of files that end with the byte ``last``, cut after each such byte, in order within each split of a file.

    Spark's text reader and writer leave bytes as they are, so files of any size and in any
    store can be read and written in pieces.  ``value`` lacks the byte that ends the piece.
    """
    numbers = spark.createDataFrame([(f["address"], k) for k, f in enumerate(files)], "address string, file int")
    return (spark.read.option("lineSep", chr(last)).option("encoding", "ISO-8859-1").text([f["path"] for f in files])
            .select(F.input_file_name().alias("address"), F.col("_metadata.file_block_start").alias("start"),
                    F.monotonically_increasing_id().alias("piece"), "value")
            .join(F.broadcast(numbers), "address").drop("address"))  # one row for each file


def _pieces(spark: SparkSession, files: list[dict], last: int) -> DataFrame:
    """The pieces of ``_text`` in order and each file in a task of its own."""
    return _text(spark, files, last).repartitionById(len(files), "file").sortWithinPartitions("file", "start", "piece")


def _splits(spark: SparkSession, files: list[dict], last: int) -> tuple[DataFrame, list[list[tuple]]]:
    """The ``_text`` of files and, for each file in order, its splits: file, start, task and size.

    No task gets more of a file than Spark's reader gives it (``spark.sql.files.maxPartitionBytes``).  The
    session of its own keeps the splits as they are when executors come or go.
    """
    session, most = spark.newSession(), "spark.sql.files.maxPartitionBytes"
    session.conf.set(most, spark.conf.get(most))
    session.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    text, splits = _text(session, files, last), [[] for _ in files]
    sizes = (text.select("file", "start", F.spark_partition_id().alias("task"), (F.octet_length("value") + 1).alias("bytes"))
             .groupBy("file", "start", "task").agg(F.sum("bytes").alias("bytes")))
    for r in sorted(sizes.collect()):
        splits[r.file].append(tuple(r))
    return text, splits


def _each_split(text: DataFrame, last: int, splits: list[tuple], work: Callable[[tuple, Iterator[bytes]], bytes]) -> dict[int, bytes]:
    """What ``work`` makes of the bytes of each of ``splits``, by file; only the tasks that hold them run."""
    import pyarrow as pa

    wanted = {split[:2] for split in splits}

    def chunks(batches):
        for batch in batches:
            numbers, starts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new = (numbers[1:] != numbers[:-1]) | (starts[1:] != starts[:-1])
            for a, b in pairwise([0, *(new.nonzero()[0] + 1).tolist(), len(numbers)]):
                if a < b and (split := (int(numbers[a]), int(starts[a]))) in wanted:
                    yield split, b"".join(batch.column(2).slice(a, b - a).to_pylist())

    def run(batches):
        for split, own in groupby(chunks(batches), key=lambda c: c[0]):
            made = work(split, (data for _, data in own))
            yield pa.RecordBatch.from_arrays([pa.array([split[0]], pa.int32()), pa.array([made], pa.binary())], ["file", "made"])

    whole = F.concat(F.col("value").cast("binary"), F.lit(bytearray([last])))
    made = text.select("file", "start", whole.alias("data")).mapInArrow(run, "file int, made binary").rdd
    return {r.file: bytes(r.made) for r in text.sparkSession.sparkContext.runJob(made, list, sorted({split[2] for split in splits}))}


def tables_state(spark: SparkSession, root: str, names) -> str:
    """A digest of the files behind tables (path, size, time of change), which tells without reading them whether they changed."""
    conf, lines = spark.sparkContext._jsc.hadoopConfiguration(), []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = path.getFileSystem(conf)
        found = fs.listFiles(path, True)
        while found.hasNext():
            status = found.next()
            lines.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(lines)).encode()).hexdigest()


def _by_last_byte(files: list[dict]) -> dict[int, list[dict]]:
    return {last: [f for f in files if f["last"] == last] for last in {f["last"] for f in files if f["bytes"]}}


def file_digests(spark: SparkSession, files: list[dict]) -> dict[str, str]:
    """The SHA-256 of every file by path; ``files`` keep where their splits are found, for copies.

    A digest runs through a file in order.  So the first splits of all files are digested at once, then their
    second splits from where the first ones ended, and so on: no task reads a large file whole.
    """
    ship_package(spark)
    digests = {f["path"]: hashlib.sha256().hexdigest() for f in files if not f["bytes"]}
    for last, group in _by_last_byte(files).items():
        text, splits = _splits(spark, group, last)
        for f, own in zip(group, splits):
            f["text"], f["splits"] = text, own
            if sum(size for _, _, _, size in own) != f["bytes"]:
                raise OSError(f"{f['path']} changed while it was read")
        states = {}

        def go_on(split, parts):
            digest = Sha256(states.get(split[0]))
            for data in parts:
                digest.update(data)
            return digest.state

        for k in range(max(map(len, splits))):
            states |= _each_split(text, last, [own[k] for own in splits if k < len(own)], go_on)
        digests |= {f["path"]: Sha256(states[file]).hexdigest() for file, f in enumerate(group)}
    return digests


def _write_in_place(files: list[dict], last: int, folder: str) -> None:
    """Copy digested files to ``<folder>/<number>`` in a file system that all tasks share.

    Each task writes its splits at their places in the copies.
    """
    places = {}
    for k, f in enumerate(files):
        sizes = [size for _, _, _, size in f["splits"]]
        places |= {split[:2]: (k, offset) for split, offset in zip(f["splits"], accumulate(sizes, initial=0))}

    def write(split, parts):
        k, offset = places[split]
        with open(os.open(f"{folder}/{k}", os.O_WRONLY | os.O_CREAT, 0o644), "wb") as out:
            out.seek(offset)
            out.writelines(parts)
        return b""

    _each_split(files[0]["text"], last, [split for f in files for split in f["splits"]], write)


def copy_files(spark: SparkSession, files: list[dict], staging: str) -> None:
    """Copy each file, digested before, to its ``target``; tasks write the copies under ``staging``, from where they are moved.

    In a shared local file system many tasks write a large file together; in other stores one task writes each file.
    """
    conf, path = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for f in files:
        target = path(f["target"])
        target.getFileSystem(conf).mkdirs(target.getParent())
        if not f["bytes"]:
            target.getFileSystem(conf).create(target, False).close()
    for last, group in _by_last_byte(files).items():
        out = path(f"{staging}/{last}")
        fs = out.getFileSystem(conf)
        if fs.getUri().getScheme() == "file":
            fs.mkdirs(out)
            _write_in_place(group, last, fs.makeQualified(out).toUri().getPath())
            copies = "{}"
        else:
            (_pieces(spark, group, last).select("file", "value").write.partitionBy("file").option("lineSep", chr(last))
             .option("encoding", "ISO-8859-1").option("compression", "none").option("maxRecordsPerFile", 0).text(out.toString()))
            copies = "file={}/part-*"
        for k, f in enumerate(group):
            parts = fs.globStatus(path(out, copies.format(k)))
            if len(parts) != 1 or parts[0].getLen() != f["bytes"] or not fs.rename(parts[0].getPath(), path(f["target"])):
                raise OSError(f"{f['path']} was not copied whole")


def table_digest(parts: list[dict]) -> str:
    """The digest of a table: that of its file, or of the names and digests of its part files."""
    if len(parts) == 1 and parts[0]["name"] == parts[0]["table"]:
        return parts[0]["sha256"]
    return hashlib.sha256("".join(f"{p['sha256']}  {p['name']}\n" for p in parts).encode()).hexdigest()


def landing_manifest(spark: SparkSession, root: str, landing: str) -> DataFrame:
    """Copy new or changed files into ``landing`` and record the manifest, one row per table.

    Copies are named by their content and never overwritten, so of a table of many part files only the
    changed ones are copied.  A table is 'skipped' if it is as the last manifest has it and all its files
    are there.  The files behind each table are recorded too (see ``landed_parts``).
    """
    files = raw_files(spark, root)
    digests = file_digests(spark, files)
    prev = store.latest_entry(spark, landing, MANIFEST)
    known = {r["name"]: r["sha256"] for r in spark.read.parquet(prev["path"]).collect()} if prev else {}
    tables, missing = {}, {}
    for f in files:
        f["sha256"] = digests[f["path"]]
        f["target"] = f"{landing}/files/{f['sha256']}/{f['path'].rsplit('/', 1)[1]}"
        f["landed"] = store.path_exists(spark, f["target"])
        if not f["landed"]:
            missing[f["target"]] = f
        tables.setdefault(f["table"], []).append(f)
    rows = []
    for name, parts in tables.items():
        sha256 = table_digest(parts)
        same = known.get(name) == sha256 and all(p["landed"] for p in parts)
        rows.append((name, sum(p["bytes"] for p in parts), sha256, "skipped" if same else "copied"))
    copy_files(spark, list(missing.values()), f"{landing}/_staging/{uuid.uuid4().hex}")
    parts = [(f["table"], f["name"], int(f["bytes"]), f["sha256"], f["target"]) for f in files]
    store.publish(spark.createDataFrame(parts, "table string, name string, bytes long, sha256 string, path string").coalesce(1),
                  landing, PARTS)
    manifest = spark.createDataFrame(rows, "name string, bytes long, sha256 string, status string")
    entry = store.publish(manifest.coalesce(1), landing, MANIFEST)
    return spark.read.parquet(entry["path"])


def landed_parts(spark: SparkSession, landing: str) -> DataFrame:
    """Where each file of each table landed last: ``table``, ``name``, ``bytes``, ``sha256`` and ``path``."""
    return store.read_current(spark, landing, PARTS)


# ---------------------------------------------------------------- cleaning


def clean_table(df: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """Flags coerced before all-null rows are dropped; both counts are
    observed during the write, so the table is read once."""
    seen_in, seen_out = Observation(), Observation()
    cleaned = clean_flags(df.observe(seen_in, F.count(F.lit(1)).alias("n"))).dropna(how="all")
    return cleaned.observe(seen_out, F.count(F.lit(1)).alias("n")), seen_in, seen_out


def clean_tables(t: Tables, out: str, tables=WAREHOUSE_TABLES) -> DataFrame:
    """Write each cleaned table under ``out`` and a report of rows in and out."""
    rows = []
    for name in tables:
        raw = t.raw(name)
        cleaned, seen_in, seen_out = clean_table(raw)
        cleaned.write.mode("errorifexists").parquet(f"{out}/{name}")
        rows.append((name, int(seen_in.get["n"]), int(seen_out.get["n"]), len(flag_columns(raw))))
    report = t.spark.createDataFrame(rows, "table string, rows_in long, rows_out long, n_flags int")
    report.coalesce(1).write.mode("errorifexists").parquet(f"{out}/_clean_report")
    return t.spark.read.parquet(f"{out}/_clean_report")


def typed_staging(orders: DataFrame) -> DataFrame:
    """Revenue lines cast to the staging schema; a bad value becomes null, no row is dropped."""
    c = clean_flags(orders)
    return c.filter(F.col("is_revenue") == 1).select(
        F.col("order_line_key").try_cast("bigint").alias("order_line_key"),
        F.col("order_id").try_cast("bigint").alias("order_id"), key_to_date("order_date_key").alias("order_date"),
        F.col("customer_key").try_cast("bigint").alias("customer_key"),
        F.col("product_key").try_cast("bigint").alias("product_key"),
        F.col("warehouse_key").try_cast("bigint").alias("warehouse_key"),
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("net_sales").try_cast("decimal(18,2)").alias("net_sales"),
        F.col("line_profit").try_cast("decimal(18,2)").alias("line_profit"),
        F.col("is_late").cast("int").alias("is_late"), F.col("is_otif").cast("int").alias("is_otif"))


def range_load(orders: DataFrame, start: _dt.datetime = _dt.datetime(2024, 1, 1),
               end: _dt.datetime = _dt.datetime(2025, 1, 1), ts: str = "order_ts") -> DataFrame:
    """Rows with ``start <= ts < end`` or a missing ``ts``; the range filter is
    pushed into the Parquet scan."""
    c = F.col(ts)
    return orders.filter(c.isNull() | ((c >= F.lit(start)) & (c < F.lit(end))))


# ---------------------------------------------------------------- incremental load


def fingerprint(df: DataFrame) -> str:
    """Order- and layout-independent content fingerprint that counts repeated
    rows: the row count and two sums of 64-bit row hashes (as decimals)."""
    # Hashing skips nulls, so each column also tells whether it is null: a value that moves past a null counts.
    cols = [part for c in df.columns for part in (F.col(f"`{c}`"), F.isnull(F.col(f"`{c}`")))]
    g = df.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("a"),
               F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("b")).first()
    return f"{g['n']}:{g['a'] or 0}:{g['b'] or 0}"


def incremental_load(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Replace each table whole only when its fingerprint differs from the
    last load's; the fingerprint is logged with each new version."""
    rows = []
    for name, df in tables.items():
        fp = fingerprint(df)
        prev = store.latest_entry(spark, target, name)
        n = int(fp.split(":", 1)[0])
        if prev and prev.get("fingerprint") == fp and store.path_exists(spark, prev["path"]):
            rows.append((name, "skipped", n))
            continue
        store.publish(df, target, name, fingerprint=fp, rows=n)
        rows.append((name, "loaded", n))
    return spark.createDataFrame(rows, "table string, action string, rows long")


# ---------------------------------------------------------------- jobs


def landing_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return landing_manifest(spark, root, job_dir(spark, "landing"))


def clean_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_tables(Tables(spark, root), job_dir(spark, "cleaned", fresh=True))


def typed_staging_job(spark: SparkSession, root: str) -> DataFrame:
    return typed_staging(Tables(spark, root).raw("fact_orders"))


def range_load_job(spark: SparkSession, root: str) -> DataFrame:
    return range_load(Tables(spark, root).raw("fact_orders"))


def incremental_load_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cleaned = {name: clean_flags(t.raw(name)).dropna(how="all") for name in WAREHOUSE_TABLES}
    return incremental_load(spark, cleaned, job_dir(spark, "incremental"))
