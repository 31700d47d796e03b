"""Joins of facts to dimensions.

Only dimensions whose size is fixed by the business are hinted for a
broadcast: ``dim_warehouse`` (one row per site) and one code set of
``dim_code`` (a fixed list of statuses, modes and carriers).  Every other
side (products, vendors, customers, user maps, question sets) is left to
Spark's size check: it is broadcast only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (rechecked by adaptive execution
with the real size), and joined by sort-merge otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(dim: DataFrame) -> DataFrame:
    """Mark a dimension of fixed size for a broadcast join."""
    return F.broadcast(dim)


def by_size(dim: DataFrame) -> DataFrame:
    """A dimension that may grow: Spark broadcasts it only below its size threshold."""
    return dim


def code_set(codes: DataFrame, name: str, key: str, *cols: str) -> DataFrame:
    """One code set of ``dim_code`` keyed for a join on ``key``."""
    picked = codes.filter(F.col("code_set") == name).select(
        F.col("code_key").alias(key), *[F.col(c) for c in cols])
    return bounded(picked)


def warehouse_names(warehouses: DataFrame, *extra: str) -> DataFrame:
    return bounded(warehouses.select("warehouse_key", "warehouse_name", *extra))


def product_attrs(products: DataFrame, *cols: str) -> DataFrame:
    return by_size(products.select("product_key", *cols))
