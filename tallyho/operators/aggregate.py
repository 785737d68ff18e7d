"""Keyed summaries: counts, totals, means and extremes per key.

All are single ``groupBy().agg()`` plans, so Spark aggregates partially in
each task before the shuffle and only one row per key per task crosses the
network.  A hot key therefore costs no more shuffle than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.numeric import exact_sum_rounded, mean_rounded, sum_of_rounded


def value_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Rows per distinct value of ``col``; null values form one group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def count_by(df: DataFrame, key: str, value: str, count_col: str = "n") -> DataFrame:
    """Non-null ``value`` entries per ``key``; a key with only nulls gets 0."""
    return df.groupBy(key).agg(F.count(value).alias(count_col))


def total_by(
    df: DataFrame, key: str, value: str, scale: int | None = 2, round_each: bool = False, total_col: str = "total"
) -> DataFrame:
    """Exact total of ``value`` per ``key`` as a double.

    With ``round_each`` every value is rounded half up to ``scale`` places
    before summing; otherwise the exact sum is rounded once.  ``scale=None``
    sums the doubles as they are.  All-null groups give null.
    """
    if scale is None:
        agg = F.sum(F.col(value).cast("double"))
    elif round_each:
        agg = sum_of_rounded(value, scale)
    else:
        agg = exact_sum_rounded(value, scale)
    return df.groupBy(key).agg(agg.alias(total_col))


def mean_by(df: DataFrame, key: str, value: str, scale: int | None = None, mean_col: str = "mean") -> DataFrame:
    """Mean of non-null ``value`` per ``key``; rounded half up when ``scale`` is set.

    Rounding uses the exact integer sum and count, for integral values.
    """
    if scale is None:
        return df.groupBy(key).agg(F.avg(value).alias(mean_col))
    agg = mean_rounded(F.sum(F.col(value).cast("long")), F.count(value), scale)
    return df.groupBy(key).agg(agg.alias(mean_col))


def extreme_by(
    df: DataFrame, key: str, value: str, how: str = "min", divisor: float = 10.0, out_col: str | None = None
) -> DataFrame:
    """Minimum or maximum of ``value`` per key, divided by ``divisor`` (tenths to units by default).

    Dividing (rather than multiplying by 0.1) gives the double nearest the
    exact decimal, e.g. 23 tenths is 2.3, not 2.3000000000000003.  Keys
    whose values are all null are left out.
    """
    fn = {"min": F.min, "max": F.max}[how]
    out = out_col or f"{how}_value"
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg((fn(value) / F.lit(float(divisor))).alias(out))
    )
