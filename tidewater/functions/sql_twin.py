"""SQL text shared by the DuckDB statements that restate queries.

Each query module keeps, beside its DataFrame code, a DuckDB statement that
computes the same result from the raw tables registered as views under their
own names.  They all start from ``CLEAN``: a ``WITH`` list that cleans the flags
of every fact exactly as :mod:`tidewater.functions.flags` does.  Views that a
statement does not use are never computed.
"""

from __future__ import annotations


def clean_expr(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return (f"CAST(trunc(least(greatest(coalesce(CASE WHEN isnan({x}) THEN 0 ELSE {x} END, 0), 0), 1))"
            f" AS INTEGER) AS {c}")


def _replace(table: str, flags: list[str]) -> str:
    return f"SELECT * REPLACE ({', '.join(clean_expr(f) for f in flags)}) FROM {table}"


ORDER_FLAGS = ["is_canceled", "is_fraud", "is_revenue", "is_late", "is_on_time", "is_otif",
               "is_perfect_order"]
SHIPMENT_FLAGS = ["is_late", "is_on_time", "is_advance", "is_canceled_ship", "is_in_full",
                  "is_otif", "is_perfect_order"]

CLEAN = (
    "WITH o AS (" + _replace("fact_orders", ORDER_FLAGS) + "),\n"
    "s AS (" + _replace("fact_shipments", SHIPMENT_FLAGS) + "),\n"
    "inv AS (" + _replace("fact_inventory", ["stockout_flag"]) + "),\n"
    "po AS (" + _replace("fact_procurement", ["is_on_time_receipt"]) + "),\n"
    "vend AS (" + _replace("dim_vendor", ["preferred_flag"]) + ")\n"
)


def with_clean(*ctes: str) -> str:
    """``CLEAN`` followed by more named views, ready for a final SELECT."""
    extra = "".join(f",\n{c}" for c in ctes)
    return CLEAN.rstrip("\n") + extra + "\n"


def key_date(k: str) -> str:
    return f"CAST(try_strptime(CAST({k} AS VARCHAR), '%Y%m%d') AS DATE)"


def key_month(k: str) -> str:
    return f"printf('%04d-%02d', CAST({k} // 10000 AS INTEGER), CAST(({k} // 100) % 100 AS INTEGER))"


def key_year(k: str) -> str:
    return f"CAST({k} // 10000 AS INTEGER)"
