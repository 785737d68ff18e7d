"""Movie-to-movie similarity: pair moments, cosine pair table, neighbour
lookup table, similar movies for one movie, and delimited export."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.operators.join import attach_names, attach_pair_names
from tallyho.operators.pairs import (
    DEFAULT_CHUNK,
    cells_with_possible_support,
    item_similarity,
    pair_moments,
    rating_cells,
    rows_of_users,
    similarity_to,
    tasks_for,
    with_user_degree,
)
from tallyho.operators.ranking import top_k, top_k_per_group
from tallyho.plans.movies import movie_counts
from tallyho.session import at_least_partitions, work_path
from tallyho.sources.tables import read_table
from tallyho.sources.text import write_delimited

#: Layout of the exported pair table.
PAIR_SCHEMA = T.StructType([
    T.StructField("movie_a", T.LongType()),
    T.StructField("movie_b", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("num_pairs", T.LongType()),
])


def _cells(spark: SparkSession, tables: str, with_degree: bool = True) -> DataFrame:
    ratings = read_table(spark, tables, "ratings").select("user_id", "movie_id", "rating")
    return rating_cells(ratings, with_degree=with_degree, tasks=tasks_for(ratings))


def _tasks(spark: SparkSession, tables: str) -> int:
    return tasks_for(read_table(spark, tables, "ratings").select("user_id", "movie_id", "rating"))


def similarity_pairs(ratings: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``movie_a, movie_b, score, num_pairs`` from a ratings DataFrame."""
    rows = ratings.select("user_id", "movie_id", "rating")
    tasks = tasks_for(rows)
    sims = item_similarity(rating_cells(rows, tasks=tasks), chunk, tasks)
    return sims.select(F.col("item_a").alias("movie_a"), F.col("item_b").alias("movie_b"), "score", "num_pairs")


# --- movie_pair_moments ------------------------------------------------------------

MOVIE_PAIR_MOMENTS_SQL = """
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
       CAST(sum(a.rating * a.rating) AS BIGINT) AS sum_xx, CAST(sum(b.rating * b.rating) AS BIGINT) AS sum_yy,
       CAST(sum(a.rating * b.rating) AS BIGINT) AS sum_xy, count(*) AS n_pairs
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
WHERE a.rating IS NOT NULL AND b.rating IS NOT NULL
GROUP BY a.movie_id, b.movie_id
"""


def movie_pair_moments(spark: SparkSession, tables: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Sums of rating products and co-rating counts per movie pair."""
    m = pair_moments(_cells(spark, tables), chunk, _tasks(spark, tables))
    return m.select(
        F.col("item_a").alias("movie_a"), F.col("item_b").alias("movie_b"), "sum_xx", "sum_yy", "sum_xy", "n_pairs"
    )


# --- movie_similarity_pairs ----------------------------------------------------------

MOVIE_SIMILARITY_PAIRS_SQL = """
WITH m AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.rating * a.rating) AS xx,
         sum(b.rating * b.rating) AS yy, sum(a.rating * b.rating) AS xy, count(*) AS n
  FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  WHERE a.rating IS NOT NULL AND b.rating IS NOT NULL
  GROUP BY a.movie_id, b.movie_id)
SELECT movie_a, movie_b,
       CASE WHEN xx * yy = 0 THEN 0.0
            ELSE least(1.0, xy::DOUBLE / sqrt(xx::DOUBLE * yy::DOUBLE)) END AS score,
       n AS num_pairs
FROM m
"""


def build_pair_table(spark: SparkSession, tables: str, path: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Write the cosine pair table to ``path`` (Parquet) and return it as read back."""
    sims = similarity_pairs(read_table(spark, tables, "ratings"), chunk)
    sims.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def movie_similarity_pairs(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Cosine similarity and support of every co-rated movie pair, kept as a table.

    The table is written under ``path`` (default: a new folder in the
    session's shared folder) so later lookups read it instead of recomputing.
    """
    return build_pair_table(spark, tables, path or work_path(spark, "movie-pairs"))


# --- movie_neighbours -------------------------------------------------------------------

MOVIE_NEIGHBOURS_SQL = f"""
WITH p AS ({MOVIE_SIMILARITY_PAIRS_SQL}),
s AS (SELECT * FROM p WHERE num_pairs >= 50),
b AS (SELECT movie_a AS movie_id, movie_b AS neighbour_id, score, num_pairs FROM s
      UNION ALL SELECT movie_b, movie_a, score, num_pairs FROM s),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id
                     ORDER BY score DESC, num_pairs DESC, neighbour_id) AS INT) AS rank FROM b)
SELECT movie_id, rank, neighbour_id, score, num_pairs FROM r WHERE rank <= 10
"""


def neighbour_table(pairs: DataFrame, min_pairs: int = 50, k: int = 10) -> DataFrame:
    """Top ``k`` neighbours of every movie among pairs with ``num_pairs >= min_pairs``.

    Each pair serves both of its movies.  The support filter runs before the
    pairs are doubled, and the ranking window sees at most one row per
    (movie, neighbour).
    """
    strong = pairs.where(F.col("num_pairs") >= F.lit(min_pairs))
    # Both directions from one pass: a union would work out all pairs twice.
    both = strong.select("score", "num_pairs", F.inline(F.array(
        F.struct(F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("neighbour_id")),
        F.struct(F.col("movie_b").alias("movie_id"), F.col("movie_a").alias("neighbour_id")),
    )))
    ranked = top_k_per_group(
        both, ["movie_id"], [F.desc("score"), F.desc("num_pairs"), F.asc("neighbour_id")], k
    )
    return ranked.select("movie_id", "rank", "neighbour_id", "score", "num_pairs")


def movie_neighbours(
    spark: SparkSession, tables: str, min_pairs: int = 50, k: int = 10, path: str | None = None
) -> DataFrame:
    """The neighbour lookup table, written to ``path`` and returned as read back.

    Movies too thinly rated to reach ``min_pairs`` co-ratings with any movie
    are dropped before pairing, which removes the long tail's pair work
    without changing any qualifying pair.
    """
    # The cells feed both the pruning bound and the pairs: keep them for the
    # job (spilling to disk) instead of aggregating the ratings twice.
    all_cells = _cells(spark, tables, with_degree=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cells = cells_with_possible_support(all_cells, min_pairs)
        sims = item_similarity(with_user_degree(cells), tasks=_tasks(spark, tables))
        pairs = sims.select(
            F.col("item_a").alias("movie_a"), F.col("item_b").alias("movie_b"), "score", "num_pairs"
        )
        out = path or work_path(spark, "movie-neighbours")
        neighbour_table(pairs, min_pairs, k).write.mode("error").parquet(out)
    finally:
        all_cells.unpersist()
    return spark.read.parquet(out)


# --- similar_movies / similar_movies_strict ------------------------------------------------


def _anchor(spark: SparkSession, tables: str, movie_id: int | None) -> DataFrame:
    """One-row DataFrame ``item``: the chosen movie, or the most rated one."""
    if movie_id is not None:
        return spark.range(1).select(F.lit(movie_id).cast("bigint").alias("item"))
    counts = movie_counts(read_table(spark, tables, "ratings"))
    best = counts.orderBy(F.desc("n_ratings"), F.asc("movie_id")).limit(1)
    return best.select(F.col("movie_id").alias("item"))


def similar_movies(
    spark: SparkSession,
    tables: str,
    movie_id: int | None = None,
    min_score: float = 0.90,
    min_pairs: int = 50,
    k: int = 5,
    strict: bool = False,
    pairs_path: str | None = None,
) -> DataFrame:
    """The ``k`` movies most similar to one movie, with titles.

    Inclusive thresholds rank by score; ``strict`` makes both thresholds
    exclusive and ranks by score, then support.  With ``pairs_path`` the
    saved pair table is looked up; otherwise only the chosen movie's raters
    are paired, which avoids building every pair.
    """
    anchor = _anchor(spark, tables, movie_id)
    if pairs_path is not None:
        pairs = spark.read.parquet(pairs_path)
        a = anchor.select(F.col("item").alias("movie_a"))
        b = anchor.select(F.col("item").alias("movie_b"))
        cand = pairs.join(a, "movie_a").select(F.col("movie_b").alias("similar_movie_id"), "score", "num_pairs")
        cand = cand.unionByName(
            pairs.join(b, "movie_b").select(F.col("movie_a").alias("similar_movie_id"), "score", "num_pairs")
        )
    else:
        row = anchor.first()
        chosen = row["item"] if row else None
        ratings = read_table(spark, tables, "ratings")
        raters = ratings.where((F.col("movie_id") == F.lit(chosen)) & F.col("rating").isNotNull())
        cells = rating_cells(rows_of_users(ratings, raters), with_degree=False)
        anchor = spark.range(1).select(F.lit(chosen).cast("bigint").alias("item"))
        sims = similarity_to(cells, anchor)
        cand = sims.select(F.col("other").alias("similar_movie_id"), "score", "num_pairs")
    if strict:
        keep = (F.col("score") > F.lit(min_score)) & (F.col("num_pairs") > F.lit(min_pairs))
        order = [F.desc("score"), F.desc("num_pairs"), F.asc("similar_movie_id")]
    else:
        keep = (F.col("score") >= F.lit(min_score)) & (F.col("num_pairs") >= F.lit(min_pairs))
        order = [F.desc("score"), F.asc("similar_movie_id")]
    best = top_k(cand.where(keep), order, k)
    named = attach_names(best, read_table(spark, tables, "movies"), "similar_movie_id", "movie_id", "title")
    return named.select("rank", "similar_movie_id", "title", "score", "num_pairs").orderBy("rank")


def similar_movies_strict(
    spark: SparkSession, tables: str, movie_id: int | None = None, min_score: float = 0.97, min_pairs: int = 50,
    k: int = 10, pairs_path: str | None = None,
) -> DataFrame:
    """Strict thresholds (score > 0.97, support > 50), ranked by score then support."""
    return similar_movies(spark, tables, movie_id, min_score, min_pairs, k, strict=True, pairs_path=pairs_path)


def similar_movies_sql(min_score: float, min_pairs: int, k: int, strict: bool, movie_id: int | None = None) -> str:
    """The similar-movie question in plain SQL, for checking the job."""
    op = ">" if strict else ">="
    order = "score DESC, num_pairs DESC, similar_movie_id" if strict else "score DESC, similar_movie_id"
    anchor = (
        str(movie_id) if movie_id is not None else
        "(SELECT movie_id FROM ratings GROUP BY movie_id ORDER BY count(rating) DESC, movie_id LIMIT 1)"
    )
    return f"""
WITH p AS ({MOVIE_SIMILARITY_PAIRS_SQL}),
c AS (SELECT movie_b AS similar_movie_id, score, num_pairs FROM p WHERE movie_a = {anchor}
      UNION ALL SELECT movie_a, score, num_pairs FROM p WHERE movie_b = {anchor}),
t AS (SELECT * FROM c WHERE score {op} {min_score} AND num_pairs {op} {min_pairs} ORDER BY {order} LIMIT {k})
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INT) AS rank, similar_movie_id, m.title, score, num_pairs
FROM t LEFT JOIN movies m ON m.movie_id = t.similar_movie_id ORDER BY rank
"""


SIMILAR_MOVIES_SQL = similar_movies_sql(0.90, 50, 5, strict=False)
SIMILAR_MOVIES_STRICT_SQL = similar_movies_sql(0.97, 50, 10, strict=True)


# --- movie_similarity_export -----------------------------------------------------------------


def export_pairs(pairs: DataFrame, folder: str, sep: str = ",") -> None:
    """Write pairs as delimited text part files into a folder that must not exist."""
    write_delimited(pairs.select("movie_a", "movie_b", "score", "num_pairs"), folder, sep=sep, mode="error")


def read_exported_pairs(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    return (
        spark.read.schema(PAIR_SCHEMA).option("sep", sep).option("header", "true").csv(folder)
    )


def movie_similarity_export(
    spark: SparkSession, tables: str, folder: str | None = None, sep: str = ","
) -> DataFrame:
    """Save every pair similarity as delimited text and return the rows read back."""
    out = folder or work_path(spark, "movie-pairs-text")
    with at_least_partitions(spark, _tasks(spark, tables)):  # pairs outgrow any fixed number of tasks
        export_pairs(similarity_pairs(read_table(spark, tables, "ratings")), out, sep)
    return read_exported_pairs(spark, out, sep)


# --- movie_pairs_named ---------------------------------------------------------------------

MOVIE_PAIRS_NAMED_SQL = f"""
SELECT movie_a, a.title AS title_a, movie_b, b.title AS title_b, score, num_pairs
FROM ({MOVIE_SIMILARITY_PAIRS_SQL}) p
LEFT JOIN movies a ON a.movie_id = p.movie_a LEFT JOIN movies b ON b.movie_id = p.movie_b
WHERE score >= 0.90 AND num_pairs >= 50
"""


def movie_pairs_named(spark: SparkSession, tables: str, min_score: float = 0.90, min_pairs: int = 50) -> DataFrame:
    """All pairs of similar movies with enough common ratings, with both titles.

    Movies that cannot reach ``min_pairs`` with any other are dropped before pairing.
    """
    cells = with_user_degree(cells_with_possible_support(_cells(spark, tables, with_degree=False), min_pairs))
    pairs = item_similarity(cells, tasks=_tasks(spark, tables)).where((F.col("score") >= min_score) & (F.col("num_pairs") >= min_pairs))
    named = attach_pair_names(
        pairs.withColumnsRenamed({"item_a": "movie_a", "item_b": "movie_b"}),
        read_table(spark, tables, "movies"), "movie_a", "movie_b", "movie_id", "title",
    )
    return named.select("movie_a", "title_a", "movie_b", "title_b", "score", "num_pairs")
