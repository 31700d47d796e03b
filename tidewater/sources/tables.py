"""The star schema as lazily read DataFrames.

``Tables(spark, root)`` reads ``<root>/<name>.parquet`` on first use.  Every
read is a plain Parquet scan, so Catalyst prunes columns and pushes filters
into it.  ``clean(name)`` adds the flag cleaning as a projection on the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.flags import clean_flags
from tidewater.session import ship_package

FACTS = ("fact_orders", "fact_shipments", "fact_inventory", "fact_procurement", "fact_returns")
DIMENSIONS = ("dim_customer", "dim_product", "dim_vendor", "dim_warehouse", "dim_code")
REFERENCE = ("policy_docs", "retrieval_cases")
WAREHOUSE_TABLES = FACTS + DIMENSIONS + REFERENCE


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Tables:
    """Named tables under one folder, read on demand and shared within a job; ``frames`` are taken as they are."""

    def __init__(self, spark: SparkSession, root: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        ship_package(spark)
        self._raw = dict(frames or {})

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = self.spark.read.parquet(self.path(name))
        return self._raw[name]

    def clean(self, name: str) -> DataFrame:
        return clean_flags(self.raw(name))

    def exists(self, name: str) -> bool:
        try:
            self.raw(name)
            return True
        except Exception:
            return False

    # Cleaned facts and the dimensions, by their short names.
    @property
    def orders(self) -> DataFrame:
        return self.clean("fact_orders")

    @property
    def shipments(self) -> DataFrame:
        return self.clean("fact_shipments")

    @property
    def inventory(self) -> DataFrame:
        return self.clean("fact_inventory")

    @property
    def procurement(self) -> DataFrame:
        return self.clean("fact_procurement")

    @property
    def returns(self) -> DataFrame:
        return self.raw("fact_returns")

    @property
    def customers(self) -> DataFrame:
        return self.raw("dim_customer")

    @property
    def products(self) -> DataFrame:
        return self.raw("dim_product")

    @property
    def vendors(self) -> DataFrame:
        return self.clean("dim_vendor")

    @property
    def warehouses(self) -> DataFrame:
        return self.raw("dim_warehouse")

    @property
    def codes(self) -> DataFrame:
        return self.raw("dim_code")
