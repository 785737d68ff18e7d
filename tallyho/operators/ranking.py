"""Orderings, top-k and per-group top-k.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge, so no full sort or shuffle of the input
happens.  Every ordering ends in a unique tie-breaker so that the cut at k
is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in one range, on average, where a whole table is put in order.
ROWS_PER_RANGE = 25_000
#: Quantiles asked for together with the row count; larger tables take a second look.
FIRST_QUANTILES = 1_000
RANGES_PER_BLOCK = 1_000


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, with an optional 1-based rank.

    ``order`` must end in a unique key.  The rank is numbered after the
    bounded ``limit``, so the numbering window sees at most ``k`` rows.
    """
    cols = _order(order)
    best = df.orderBy(*cols).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(*_order(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def running_sum_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, descending: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows strictly earlier in ``order_col``.

    ``order_col`` must be unique (aggregate first).  A plain window over the
    whole table would run in one task, so the rows are cut into ranges of
    about ``rows_per_range`` rows.  Each range's total is summed in parallel,
    the totals become offsets, and the running sum inside a range is a window
    partitioned by range.
    """
    key = F.col(order_col)
    ranged = with_ranges(df, -key if descending else key, rows_per_range)
    offsets = _offsets(ranged.groupBy("_range").agg(F.sum(value_col).alias("_total")))
    within = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(key.desc() if descending else key).rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row for each range of many rows: far smaller than the table itself.
    out = ranged.join(F.broadcast(offsets), "_range").withColumn(out_col, F.col("_offset") + F.coalesce(within, F.lit(0)))
    return out.drop("_range", "_offset")


def _offsets(totals: DataFrame) -> DataFrame:
    """``_range, _offset``: the sum of ``_total`` over earlier ranges.

    Ranges are added up in blocks, and the blocks' totals after that, so that
    no task sees more than a block of ranges or one row for each block.
    """
    before = (Window.unboundedPreceding, -1)
    blocks = totals.withColumn("_block", F.floor(F.col("_range") / RANGES_PER_BLOCK))
    starts = blocks.groupBy("_block").agg(F.sum("_total").alias("_all")).select(
        "_block", F.coalesce(F.sum("_all").over(Window.orderBy("_block").rowsBetween(*before)), F.lit(0)).alias("_start")
    )
    inside = F.sum("_total").over(Window.partitionBy("_block").orderBy("_range").rowsBetween(*before))
    return blocks.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(starts, "_block").select(
        "_range", (F.col("_start") + F.col("_inside")).alias("_offset")
    )


def with_ranges(df: DataFrame, key: Column, rows_per_range: int) -> DataFrame:
    """Add ``_range``: the number of the contiguous range of ``key`` that a row is in.

    There are as many ranges as the rows need, cut at approximate quantiles so
    that each holds a similar share; rows without a key form the last one.
    """
    keyed = df.withColumn("_key", key.cast("double"))
    seen = keyed.agg(F.count(F.lit(1)).alias("n"), _quantiles("_key", FIRST_QUANTILES).alias("cuts")).first()
    ranges, cuts = -(-seen["n"] // rows_per_range), seen["cuts"] or []
    if ranges > FIRST_QUANTILES:
        cuts = keyed.agg(_quantiles("_key", ranges).alias("cuts")).first()["cuts"]
    elif cuts:
        cuts = [cuts[i * FIRST_QUANTILES // ranges - 1] for i in range(1, ranges)]
    splits = [float("-inf"), *(sorted({c for c in cuts if c is not None and abs(c) != float("inf")}) or [1e308]), float("inf")]  # one cut at least
    cut = Bucketizer(splits=splits, inputCol="_key", outputCol="_range", handleInvalid="keep")
    return cut.transform(keyed).drop("_key")


def _quantiles(col: str, parts: int) -> Column:
    return F.percentile_approx(col, [i / parts for i in range(1, parts)], max(10_000, 10 * parts))


def positions_in_group(
    df: DataFrame, group: Sequence[str], order_col: str, out_col: str = "pos", rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within its group by ``order_col``.

    ``order_col`` must be unique within a group.  A window per group would
    sort a whole group in one task, however large; instead rows are cut into
    global ranges of ``order_col``, counted per (group, range), and each
    range's rows are numbered locally and shifted by the counts of the
    group's earlier ranges.
    """
    ranged = with_ranges(df, F.col(order_col), rows_per_range)
    counts = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(
        Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(*group, "_range", F.coalesce(earlier, F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(order_col))
    out = ranged.join(offsets, [*group, "_range"]).withColumn(out_col, F.col("_offset") + local)
    return out.drop("_range", "_offset")


def competition_rank(df: DataFrame, by: str, tie: str, rank_col: str = "position") -> DataFrame:
    """Rank rows by ``by`` descending; equal values share a position.

    ``position`` = 1 + the number of rows with a strictly greater value,
    computed from a per-value histogram with a distributed running sum.
    """
    hist = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_sum_before(hist, by, "_n", "_before", descending=True)
    positions = ranked.select(by, (F.col("_before") + 1).cast("bigint").alias(rank_col))
    return df.join(positions, by).orderBy(rank_col, tie)
