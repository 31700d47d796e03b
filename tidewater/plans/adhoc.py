"""Ad-hoc read-only SQL over the warehouse tables.

``run_sql`` registers every table under ``root`` as a temporary view and
runs one ``SELECT`` or ``WITH`` statement in Spark's own SQL dialect.  Flags
are cleaned, and the result comes whole.  Statements that write or change
anything are refused before they reach Spark.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.flags import clean_flags
from tidewater.sources.store import path_exists
from tidewater.sources.tables import WAREHOUSE_TABLES, table_path

_READ_ONLY = re.compile(r"^\s*(select|with)\b", re.IGNORECASE)
_WRITES = re.compile(r"\b(insert|update|delete|merge|drop|create|alter|truncate|grant|revoke)\b", re.IGNORECASE)


def register_views(spark: SparkSession, root: str, names: tuple[str, ...] = WAREHOUSE_TABLES) -> list[str]:
    """Register ``<root>/<name>.parquet``, flags cleaned, as view ``name`` where it exists; return the names."""
    there = [name for name in names if path_exists(spark, table_path(root, name))]
    for name in there:
        clean_flags(spark.read.parquet(table_path(root, name))).createOrReplaceTempView(name)
    return there


def run_sql(spark: SparkSession, root: str, query: str) -> DataFrame:
    """The whole result of one read-only statement over the registered tables."""
    text = query.strip().rstrip(";")
    if ";" in text or not _READ_ONLY.match(text) or _WRITES.search(text):
        raise ValueError("only a single SELECT or WITH statement may run")
    register_views(spark, root)
    return spark.sql(text)


LATE_LANES_SQL = """
WITH lanes AS (
  SELECT w.warehouse_name, c.label AS carrier, count(*) AS shipments, 100 * avg(s.is_late) AS late_pct,
         sum(s.freight_cost) AS freight, sum(s.delay_cost) AS delay_cost
  FROM fact_shipments s JOIN dim_warehouse w ON s.warehouse_key = w.warehouse_key
                        JOIN dim_code c ON s.carrier_key = c.code_key
  GROUP BY w.warehouse_name, c.label)
SELECT *, delay_cost / nullif(sum(delay_cost) OVER (), 0) AS delay_share FROM lanes
"""


def late_lanes_job(spark: SparkSession, root: str) -> DataFrame:
    """Which warehouse and carrier pairs deliver late, and at what cost: a question asked as SQL text."""
    return run_sql(spark, root, LATE_LANES_SQL)
