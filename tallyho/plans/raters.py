"""What raters do next: how long they stay, and movies for them that resemble those they liked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.join import BROADCAST_BYTES, attach_names, measured_bytes
from tallyho.operators.pairs import tasks_for
from tallyho.operators.ranking import top_k_per_group
from tallyho.plans.logs import utc_day
from tallyho.plans.similarity import MOVIE_NEIGHBOURS_SQL, movie_neighbours
from tallyho.sources.tables import read_table

# --- rater_retention ----------------------------------------------------------------------------

RATER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM ratings
           WHERE user_id IS NOT NULL AND rated_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
g AS (SELECT cohort, cohort_size, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM a)) + 1)) AS months_since FROM s),
n AS (SELECT cohort, date_diff('month', cohort, month) AS months_since, count(*) AS active FROM a JOIN c USING (user_id) GROUP BY ALL)
SELECT cohort, CAST(months_since AS INT) AS months_since, cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0) / cohort_size AS share
FROM g LEFT JOIN n USING (cohort, months_since)
"""


def rater_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many of the users who began to rate in a month rate again in each later month.

    Months are those of UTC.  Rows become one set of months per user in a single shuffle.
    """
    day = utc_day("rated_at")
    rows = read_table(spark, tables, "ratings").select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).dropna()
    users = rows.groupBy("user_id").agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    active = users.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(F.count(F.lit(1)).alias("active"))
    # One row for each pair of months at most from here on.
    latest = active.agg(F.max(F.col("month"))).scalar()
    cohorts = active.where(F.col("first") == F.col("month")).select("first", F.col("active").alias("cohort_size"))
    grid = cohorts.withColumn("month", F.explode(F.sequence(F.col("first"), latest)))
    active = active.select(F.col("first").alias("of"), F.col("month").alias("in"), "active")
    joined = grid.join(active, (F.col("first") == F.col("of")) & (F.col("month") == F.col("in")), "left")
    present = F.coalesce("active", F.lit(0))
    return joined.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_since"), "cohort_size", present.alias("active"),
        (present / F.col("cohort_size")).alias("share"),
    )


# --- unseen_movie_suggestions -------------------------------------------------------------------

UNSEEN_MOVIE_SUGGESTIONS_SQL = f"""
WITH l AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1),
c AS (SELECT user_id, neighbour_id AS movie_id, round(sum(score * (rating - 3)), 6) AS score
      FROM l JOIN ({MOVIE_NEIGHBOURS_SQL}) USING (movie_id) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INT) AS rank
      FROM c ANTI JOIN ratings USING (user_id, movie_id) WHERE score > 0)
SELECT user_id, rank, movie_id, title, score FROM r LEFT JOIN movies USING (movie_id) WHERE rank <= 10
"""


def suggestions(ratings: DataFrame, neighbours: DataFrame, neutral: float = 3.0, k: int = 10, tasks: int | None = None) -> DataFrame:
    """``user_id, rank, movie_id, score``: movies a user has no row for, scored by the ratings of their neighbours.

    A user's latest rating of a movie counts, above ``neutral`` for its
    neighbours and below it against them.  Users are dealt to ``tasks`` tasks, or as
    many as Spark usually takes.
    """
    # One shuffle by user serves all steps: each later grouping lies within a user's rows.
    rows = ratings.select("user_id", "movie_id", "rating", "rated_at")
    rows = rows.repartition(tasks, "user_id") if tasks else rows.repartition("user_id")
    latest = rows.groupBy("user_id", "movie_id").agg(
        F.max(F.when(F.col("rating").isNotNull(), F.struct("rated_at", "rating")))["rating"].alias("rating")
    )
    # A list's first entry stands for the movie itself, so that no join has to look up what was seen.
    itself = F.array(F.struct(F.lit(None).cast("long").alias("neighbour_id"), F.lit(None).cast("double").alias("score")))
    lists = neighbours.groupBy(F.col("movie_id").alias("of")).agg(
        F.concat(itself, F.collect_list(F.struct("neighbour_id", "score"))).alias("near")
    )
    lists = F.broadcast(lists) if measured_bytes(neighbours) <= BROADCAST_BYTES else lists
    near = latest.join(lists, F.col("movie_id") == F.col("of"), "left").select(
        "user_id", "movie_id", (F.col("rating") - neutral).alias("opinion"), F.inline(F.coalesce("near", itself))
    )
    seen = F.col("neighbour_id").isNull() & F.col("user_id").isNotNull()
    scores = near.groupBy("user_id", F.coalesce("neighbour_id", "movie_id").alias("movie_id")).agg(
        F.round(F.sum(F.col("score") * F.col("opinion")), 6).alias("score"), F.max(seen).alias("seen")
    )
    unseen = scores.where((F.col("score") > 0) & ~F.col("seen"))
    return top_k_per_group(unseen, ["user_id"], [F.desc("score"), F.asc("movie_id")], k).select("user_id", "rank", "movie_id", "score")


def unseen_movie_suggestions(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Up to ``k`` movies for every user that they have not rated, because they resemble what the user liked."""
    ratings = read_table(spark, tables, "ratings")
    found = suggestions(ratings, movie_neighbours(spark, tables), k=k, tasks=tasks_for(ratings))
    named = attach_names(found, read_table(spark, tables, "movies"), "movie_id", "movie_id", "title")
    return named.select("user_id", "rank", "movie_id", "title", "score")
