"""Exact money and mean arithmetic as Spark column expressions.

Doubles are rounded through decimals: ``2.675`` must round half up to
``2.68`` whatever its binary representation, and sums of many amounts must
not drift.  Casting a double to a decimal goes through its shortest decimal
text, so ``0.004`` stays exactly ``0.004``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal layout for money: up to 10^20 with eight places, enough for any
#: amount stored as a double with a handful of decimals.
MONEY = "decimal(28,8)"


def as_money(col: Column | str) -> Column:
    """A double amount as an exact decimal."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(col, scale).cast("double")


def exact_sum_rounded(col: Column | str, scale: int = 2) -> Column:
    """Aggregate: exact decimal sum of a double column, then rounded half up."""
    return round_half_up(F.sum(as_money(col)), scale)


def sum_of_rounded(col: Column | str, scale: int = 2) -> Column:
    """Aggregate: each value rounded half up first, then summed exactly."""
    return F.sum(F.round(as_money(col), scale)).cast("double")


def mean_rounded(total: Column, count: Column, scale: int = 2) -> Column:
    """Round ``total / count`` half up using integer arithmetic only.

    ``total`` and ``count`` are integral aggregates.  Dividing in decimals
    first would round twice (to the division's scale, then to ``scale``),
    which can move a value across a half; here the quotient is formed once.
    Null when ``count`` is zero.
    """
    factor = 10 ** scale
    num = F.abs(total).cast("decimal(38,0)") * F.lit(2 * factor) + count
    den = count.cast("decimal(38,0)") * F.lit(2)
    scaled = F.floor(num / den)
    signed = F.when(total < 0, -scaled).otherwise(scaled)
    return F.when(count > 0, (signed.cast("decimal(38,0)") / F.lit(factor)).cast("double"))
