"""Streaming jobs over landed files.

Each job is split in two: a transform that works on a batch or a streaming
DataFrame alike (so stream results can be checked against batch ones), and
a runner that wires the transform to a file source, a checkpoint and a
durable sink.  Runners take an ``available_now`` switch: on, they process
every landed file, stop and return the result table; off, they return the
running query.  Either way a restart from the same checkpoint resumes where
the last committed batch ended, without recounting or skipping files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.logs import amount_log_fields, parse_access_log, valid_access, with_event_time
from tallyho.operators.changes import latest_per_key, read_changes, sum_per_key
from tallyho.sources.tables import SCHEMAS
from tallyho.streaming.sinks import read_latest_snapshot, run_to_end, start_changes, start_complete
from tallyho.streaming.sources import stream_lines, stream_table_files

# --- running count per HTTP status ---------------------------------------------------------


def status_counts(lines: DataFrame) -> DataFrame:
    """``status, n`` over access log ``line`` rows; unparseable status is one null group."""
    parsed = parse_access_log(lines, keep=())
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def run_status_counts(
    spark: SparkSession, folder: str, out: str, checkpoint: str, name: str = "access_status_counts",
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    query = start_complete(
        status_counts(stream_lines(spark, folder, max_files_per_trigger)), name, out, checkpoint, available_now
    )
    if not available_now:
        return query
    run_to_end(query)
    return read_latest_snapshot(spark, out)


# --- running total per day label -------------------------------------------------------------


def day_totals(lines: DataFrame) -> DataFrame:
    """``day, total`` over amount log ``line`` rows; total is null when all amounts are."""
    f = amount_log_fields("line")
    parsed = lines.select(f["day"].alias("day"), f["amount"].alias("amount"))
    return parsed.groupBy("day").agg(F.sum(F.col("amount").cast("decimal(38,0)")).cast("double").alias("total"))


def run_day_totals(
    spark: SparkSession, folder: str, out: str, checkpoint: str, name: str = "amount_by_day",
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    query = start_complete(
        day_totals(stream_lines(spark, folder, max_files_per_trigger)), name, out, checkpoint, available_now
    )
    if not available_now:
        return query
    run_to_end(query)
    return read_latest_snapshot(spark, out)


# --- requests per event-time hour and status ----------------------------------------------------


def valid_events(lines: DataFrame) -> DataFrame:
    """``event_time, status`` per access line; both are null for invalid lines.

    Invalid lines are not filtered here but by their missing window once they
    are counted, so the optimizer never copies the parse into a pushed-down
    filter and each line is parsed once.
    """
    parsed = with_event_time(parse_access_log(lines, keep=()))
    ok = valid_access(parsed)
    return parsed.select(
        F.when(ok, F.col("event_time")).alias("event_time"), F.when(ok, F.col("status")).alias("status")
    )


def hourly_status(events: DataFrame) -> DataFrame:
    """``window_start, status, n`` in one-hour tumbling windows aligned to UTC hours."""
    counts = events.groupBy(F.window("event_time", "1 hour"), "status").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("window").isNotNull()).select(F.col("window.start").alias("window_start"), "status", "n")


HOURLY_STATUS = "window_start timestamp, status int, n bigint"
add_up = sum_per_key(("window_start", "status"), "n")


def run_hourly_status(
    spark: SparkSession, folder: str, out: str, checkpoint: str, name: str = "access_status_by_hour",
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Count valid lines per hour and status; late lines correct the counts of their hour.

    Each batch adds its own counts to the changes at ``out``
    (:func:`read_hourly_status` adds them up), so a line counts however late it is
    and the stream keeps no state in memory.
    """
    lines = stream_lines(spark, folder, max_files_per_trigger)
    query = start_changes(lines, lambda batch: hourly_status(valid_events(batch)), add_up, name, out, checkpoint, available_now)
    if not available_now:
        return query
    run_to_end(query)
    return read_hourly_status(spark, out)


def read_hourly_status(spark: SparkSession, out: str) -> DataFrame:
    """The counts of all lines read so far."""
    return read_changes(spark, out, add_up, HOURLY_STATUS)


# --- running ratings per movie -------------------------------------------------------------------


def movie_rating_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(F.count("rating").alias("n_ratings"))


def run_movie_counts(
    spark: SparkSession, folder: str, out: str, checkpoint: str, name: str = "popular_movies",
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    ratings = stream_table_files(spark, folder, SCHEMAS["ratings"], max_files_per_trigger)
    query = start_complete(movie_rating_counts(ratings), name, out, checkpoint, available_now)
    if not available_now:
        return query
    run_to_end(query)
    return read_latest_snapshot(spark, out).orderBy(F.desc("n_ratings"), "movie_id")


# --- current rating per user and movie --------------------------------------------------------------

RATING_KEYS = ("user_id", "movie_id")
#: Latest rated_at wins; on equal times the larger rating.
latest_rating = latest_per_key(RATING_KEYS, ("rated_at", "rating"), ("rating", "rated_at"))


LATEST_RATING = "user_id bigint, movie_id bigint, rating int, rated_at timestamp"


def run_latest_ratings(
    spark: SparkSession, folder: str, table: str, checkpoint: str, name: str = "ratings_latest",
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Keep each user's latest rating of each movie, as changes at ``table``."""
    ratings = stream_table_files(spark, folder, SCHEMAS["ratings"], max_files_per_trigger)
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating", "rated_at")
    query = start_changes(rated, lambda batch: batch, latest_rating, name, table, checkpoint, available_now)
    if not available_now:
        return query
    run_to_end(query)
    return read_latest_ratings(spark, table)


def read_latest_ratings(spark: SparkSession, table: str) -> DataFrame:
    return read_changes(spark, table, latest_rating, LATEST_RATING)
