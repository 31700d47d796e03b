"""Date-key, ratio and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile and the 80% power quantile.
Z95 = 1.959963984540054
Z80 = 0.8416212335729143


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_to_date(key: Column | str) -> Column:
    """A ``yyyymmdd`` integer key as a date; null when null or not a date."""
    k = col(key)
    return F.try_to_date(k.cast("string"), "yyyyMMdd")


def key_year(key: Column | str) -> Column:
    return (col(key) / 10000).cast("int")


def key_month(key: Column | str) -> Column:
    """``yyyy-MM`` of a ``yyyymmdd`` key, by integer arithmetic."""
    k = col(key)
    return F.format_string("%04d-%02d", (k / 10000).cast("int"), ((k / 100).cast("int") % 100))


def month_start(month: Column | str) -> Column:
    return F.to_date(F.concat(col(month), F.lit("-01")))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when the divisor is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    return ratio(num, den) * F.lit(100.0)


def mean_pct(c: Column | str) -> Column:
    """100 x mean of a 0/1 column."""
    return F.avg(col(c).cast("double")) * F.lit(100.0)


def sum_if(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; nulls skipped."""
    return F.sum(F.when(cond, col(value)))


def sum0(c: Column) -> Column:
    """A sum that is 0 instead of null when no row contributes."""
    return F.coalesce(c, F.lit(0.0))


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    return F.round(col(c), digits)


def iso_week_start(d: Column | str) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_trunc("week", col(d)).cast("date")


def wilson_columns(successes: Column | str, n: Column | str, z: float) -> dict[str, Column]:
    """Centre and bounds of the Wilson score interval, clipped to [0, 1]."""
    s = col(successes).cast("double")
    nn = col(n).cast("double")
    p = F.try_divide(s, nn)
    zz = F.lit(z * z)
    denom = F.lit(1.0) + zz / nn
    centre = (p + zz / (F.lit(2.0) * nn)) / denom
    margin = F.lit(z) * F.sqrt((p * (F.lit(1.0) - p) + zz / (F.lit(4.0) * nn)) / nn) / denom
    ok = nn > 0
    return {
        "p": F.when(ok, p),
        "centre": F.when(ok, centre),
        "low": F.when(ok, F.greatest(F.lit(0.0), centre - margin)),
        "high": F.when(ok, F.least(F.lit(1.0), centre + margin)),
    }
