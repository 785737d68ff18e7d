"""Co-rating pairs and item-to-item cosine similarity.

A co-rating is an ordered pair of rating rows of one user with
``item_a < item_b``.  Rows are not de-duplicated: a repeated row pairs
again, so multiplicities multiply.  The plan never materialises raw
co-rating rows:

1. Rating rows are collapsed to one *cell* per (user, item): ``c`` rows,
   ``s`` = sum of ratings, ``q`` = sum of squares.
   For two cells of one user the co-rating sums follow in closed form:
   ``n = c_a c_b``, ``Σxy = s_a s_b``, ``Σx² = q_a c_b``, ``Σy² = c_a q_b``.
2. A user with many items would put all of its quadratic pair work in one
   task.  Each user's cells are therefore split into ``ceil(deg / chunk)``
   slices by a hash of the item; the other side of the self-join is copied
   once per slice, and the join key is (user, slice).  Work per task is at
   most ``chunk × deg`` cell pairs, whatever a single user holds.
3. Pair moments are aggregated right after the join, so each task combines
   its pairs before the shuffle on (item_a, item_b).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.join import measured_bytes

#: Items per slice of one user's cells in the self-join.
DEFAULT_CHUNK = 256
#: Stored ratings whose pairs one task works out.
BYTES_PER_TASK = 2 << 20


def tasks_for(stored: DataFrame) -> int:
    """Tasks among which work on the rows of a stored table is dealt, so that each needs as much memory at any size.

    Spark joins small partitions by what they hold, but pairs take far more room
    than the rows they come from.
    """
    return 1 + measured_bytes(stored) // BYTES_PER_TASK


def rating_cells(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating", with_degree: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """One row per (user, item) with ``c``, ``s``, ``q`` and the user's degree ``deg``
    (the degree only with ``with_degree``; the pair self-join needs it to slice).

    Null ratings are ignored.  Cells are aggregated on (user, item) with
    partial aggregation, so even a user holding a large share of all rows is
    spread over tasks by item; the degree window then sees one row per cell,
    at most catalogue-many per user.  With ``tasks`` the rows are dealt to that many
    before they are aggregated, which bounds what each task holds.
    """
    rows = ratings.where(F.col(rating).isNotNull()).select(
        F.col(user).alias("user"), F.col(item).alias("item"), F.col(rating).cast("long").alias("r")
    )
    if tasks:
        rows = rows.repartition(tasks, "user", "item")
    cells = rows.groupBy("user", "item").agg(
        F.count(F.lit(1)).alias("c"), F.sum("r").alias("s"), F.sum(F.col("r") * F.col("r")).alias("q")
    )
    return with_user_degree(cells) if with_degree else cells


def with_user_degree(cells: DataFrame) -> DataFrame:
    """Add ``deg``: the number of cells of the cell's user (slicing needs it)."""
    return cells.withColumn("deg", F.count(F.lit(1)).over(Window.partitionBy("user")))


def _slices(deg: Column, chunk: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(deg / F.lit(chunk))).cast("int")


def pair_moments(cells: DataFrame, chunk: int = DEFAULT_CHUNK, tasks: int | None = None) -> DataFrame:
    """``item_a, item_b, sum_xx, sum_yy, sum_xy, n_pairs`` from :func:`rating_cells`, paired in ``tasks`` tasks."""
    n_slices = _slices(F.col("deg"), chunk)
    left = cells.select(
        "user", F.col("item").alias("item_a"), F.col("c").alias("c_a"), F.col("s").alias("s_a"),
        F.col("q").alias("q_a"), F.pmod(F.xxhash64("item"), n_slices).cast("int").alias("slice"),
    )
    right = cells.select(
        "user", F.col("item").alias("item_b"), F.col("c").alias("c_b"), F.col("s").alias("s_b"),
        F.col("q").alias("q_b"), F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("slice"),
    )
    if tasks:
        left = left.repartition(tasks, "user", "slice")
    joined = left.join(right, ["user", "slice"]).where(F.col("item_a") < F.col("item_b"))
    return joined.groupBy("item_a", "item_b").agg(
        F.sum(F.col("q_a") * F.col("c_b")).alias("sum_xx"),
        F.sum(F.col("c_a") * F.col("q_b")).alias("sum_yy"),
        F.sum(F.col("s_a") * F.col("s_b")).alias("sum_xy"),
        F.sum(F.col("c_a") * F.col("c_b")).alias("n_pairs"),
    )


def cosine(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """``Σxy / (√Σx² · √Σy²)``, and 0 when the denominator is 0.

    The denominator is taken as one square root of the product, so identical
    rating vectors score exactly 1; the result is clamped to [-1, 1] against
    rounding in the last bit.
    """
    den = F.sqrt(sum_xx.cast("double") * sum_yy.cast("double"))
    ratio = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sum_xy.cast("double") / den))
    return F.when(den == 0, F.lit(0.0)).otherwise(ratio)


def item_similarity(cells: DataFrame, chunk: int = DEFAULT_CHUNK, tasks: int | None = None) -> DataFrame:
    """``item_a, item_b, score, num_pairs`` for every pair with a co-rating."""
    m = pair_moments(cells, chunk, tasks)
    return m.select(
        "item_a", "item_b",
        cosine(F.col("sum_xy"), F.col("sum_xx"), F.col("sum_yy")).alias("score"),
        F.col("n_pairs").alias("num_pairs"),
    )


#: Bits that stand for the users of :func:`rows_of_users`, in words of 64.
USER_BITS = 1 << 25


def rows_of_users(rows: DataFrame, users: DataFrame, user: str = "user_id") -> DataFrame:
    """``rows`` without most of those whose ``user`` is not in ``users``, before anything is shuffled.

    The users set bits of a map whose size does not grow with their number:
    half a million words at most, which every task gets.  A few others share a bit
    with one of them and stay, so an exact join must follow.
    """
    bit = F.pmod(F.xxhash64(user), F.lit(USER_BITS))
    words = users.groupBy(F.floor(bit / 64).alias("_word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64({user}), 64) AS int))")).alias("_bits")
    )
    marked = rows.withColumn("_word", F.floor(bit / 64)).join(F.broadcast(words), "_word")
    return marked.where(F.getbit("_bits", F.pmod(F.xxhash64(user), F.lit(64)).cast("int")) == 1).drop("_word", "_bits")


def similarity_to(cells: DataFrame, anchor: DataFrame) -> DataFrame:
    """Similarity of one item to every item sharing a rater with it.

    ``anchor`` is a one-row DataFrame with column ``item``.  Only the
    anchor's raters are paired with their other items, so the work is
    linear in those raters' rows: no pair table is needed to look up one
    item.  Returns ``other, score, num_pairs``.
    """
    mine = cells.join(anchor.select("item"), "item").select(
        "user", F.col("item").alias("anchor"), F.col("c").alias("c_m"), F.col("s").alias("s_m"),
        F.col("q").alias("q_m"),
    )
    joined = cells.join(mine, "user").where(F.col("item") != F.col("anchor"))
    m = joined.groupBy(F.col("item").alias("other")).agg(
        F.sum(F.col("q_m") * F.col("c")).alias("sxx"),
        F.sum(F.col("c_m") * F.col("q")).alias("syy"),
        F.sum(F.col("s_m") * F.col("s")).alias("sxy"),
        F.sum(F.col("c_m") * F.col("c")).alias("num_pairs"),
    )
    return m.select("other", cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"), "num_pairs")


def cells_with_possible_support(cells: DataFrame, min_pairs: int) -> DataFrame:
    """Keep only cells of items that can reach ``min_pairs`` co-ratings with some item.

    For items a and b, ``n_pairs = Σ_users c_a · c_b <= rows(a) · max_c``
    where ``max_c`` is the largest per-(user, item) row count anywhere.  An
    item with ``rows · max_c < min_pairs`` can therefore be in no qualifying
    pair, and dropping it before the self-join changes no qualifying pair.
    The item list is small (one row per item) and joined back by key.
    """
    max_c = cells.agg(F.max("c")).first()[0] or 0
    if max_c == 0:
        return cells
    rows = cells.groupBy("item").agg(F.sum("c").alias("_rows"))
    keep = rows.where(F.col("_rows") * F.lit(max_c) >= F.lit(min_pairs)).select("item")
    return cells.join(keep, "item", "left_semi")
