"""Attaching names from a dimension table.

A fact table is never shuffled just to pick up a name when the dimension is
small: the dimension is broadcast, but only if its measured size is within
a bound.  Spark knows the size of files before it reads them, so measuring takes no
job.  Beyond the bound, or where the size is unknown, Spark chooses the
join itself (a shuffled one, or a broadcast that adaptive execution picks from
what a stage really wrote).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Dimensions up to this size, as stored, are broadcast to every task.
BROADCAST_BYTES = 64 << 20


def measured_bytes(df: DataFrame) -> int:
    """What Spark expects ``df`` to hold, from the sizes of its files and the columns read."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(dim: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``dim`` with a broadcast hint when its size is proven small."""
    return F.broadcast(dim) if measured_bytes(dim) <= max_bytes else dim


def attach_names(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    name_col: str,
    alias: str | None = None,
    how: str = "left",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``dim.name_col`` to each fact row; unknown keys get null (left join).

    ``dim_key`` must be unique in ``dim``, so the join never multiplies rows.
    """
    out_name = alias or name_col
    side = dim.select(F.col(dim_key).alias("_dim_key"), F.col(name_col).alias(out_name))
    side = small_side(side, max_bytes)
    joined = facts.join(side, facts[fact_key] == side["_dim_key"], how)
    return joined.drop("_dim_key")


def attach_pair_names(
    pairs: DataFrame, dim: DataFrame, key_a: str, key_b: str, dim_key: str, name_col: str,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Name both members of a pair: adds ``<name_col>_a`` and ``<name_col>_b``.

    Two lookups against one dimension; each is broadcast only when the
    dimension's size is proven small.
    """
    named = attach_names(pairs, dim, key_a, dim_key, name_col, f"{name_col}_a", max_bytes=max_bytes)
    return attach_names(named, dim, key_b, dim_key, name_col, f"{name_col}_b", max_bytes=max_bytes)
