"""Cleaning of 0/1 indicator columns.

Source systems deliver flags as doubles or integers that also hold nulls,
NaN, 2, -1 and 0.7.  A cleaned flag is an int: null or NaN becomes 0, then
the value is truncated toward zero and clipped to [0, 1].  The cleaning is a
plain projection, so it fuses into the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_flag_name(name: str) -> bool:
    """A column is a flag when it is named ``is_*`` or ``*_flag``."""
    return name.startswith("is_") or name.endswith("_flag")


def clean_flag(col: Column | str) -> Column:
    """Null or NaN to 0, truncate toward zero, clip to [0, 1], as int."""
    c = F.col(col) if isinstance(col, str) else col
    x = F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))
    # Clipping before the cast equals truncating first, for every input.
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)).cast("int")


def flag_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_flag_name(f.name)]


def clean_flags(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Replace every flag column present (or those named) by its cleaned value."""
    names = flag_columns(df) if names is None else [n for n in names if n in df.columns]
    if not names:
        return df
    return df.withColumns({n: clean_flag(n) for n in names})
