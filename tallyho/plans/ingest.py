"""Loading raw inputs into clean tables, with quarantines for bad rows.

Loads are idempotent: rows already in a target table (by key) are not
appended again, so re-running a load over the same input adds nothing.
Targets are Parquet folders; the valid access log table is partitioned by
UTC event date so later reports prune by day.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.logs import parse_access_log, valid_access, with_event_time
from tallyho.operators.join import small_side
from tallyho.plans.logs import ACCESS_VALID_SQL, utc_day
from tallyho.session import work_path
from tallyho.sources.tables import TABLES, is_complete, read_declared, read_table


def append_new(rows: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows whose key is not yet in the table at ``path``.

    When the table is partitioned and the partition columns are part of the
    key, the anti-join only touches partitions the new rows fall in.
    """
    spark = rows.sparkSession
    if is_complete(spark, path):
        existing = spark.read.schema(rows.schema).parquet(path)
        if partition_by:
            # Only partitions the new rows fall in can hold their keys; the
            # list of touched values is small (e.g. days), so the scan of the
            # existing table is pruned to them.
            touched = [tuple(r) for r in rows.select(*partition_by).distinct().collect()]
            if not touched:
                return
            cond = None
            for values in touched:
                match = None
                for col, value in zip(partition_by, values):
                    term = F.col(col).eqNullSafe(F.lit(value))
                    match = term if match is None else match & term
                cond = match if cond is None else cond | match
            existing = existing.where(cond)
        # Null-safe, so a row with a null in its key is found again as well.
        old = existing.select(*[F.col(k).alias(f"_old_{k}") for k in keys])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys])
        rows = rows.join(old, same, "left_anti")
    if partition_by:
        # Rebalance lets adaptive execution split a busy partition value and
        # merge quiet ones, so each value gets a few well-sized files.
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# --- access_log_ingest --------------------------------------------------------------------

ACCESS_COLUMNS = [
    "line_id", "file_name", "host", "event_time", "method", "endpoint", "protocol", "status", "content_size",
]


ACCESS_LOG_INGEST_SQL = f"""
SELECT line_id, file_name, host, event_time, method, endpoint, protocol, status, content_size
FROM ({ACCESS_VALID_SQL})
"""


def ingest_access_log(access_log: DataFrame, table: str, quarantine: str) -> None:
    """Split landed lines into the valid table (by event date) and the quarantine."""
    parsed = with_event_time(parse_access_log(access_log, keep=("line_id", "file_name", "line")))
    ok = valid_access(parsed)
    # Both outputs come from one parse: the parsed lines are persisted (memory,
    # spilling to disk) for the two writes, so each line's regular
    # expressions run once; a lost block is recomputed from the input.
    parsed = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = parsed.where("_ok").select(*ACCESS_COLUMNS).withColumn("event_date", utc_day("event_time"))
        bad = parsed.where(~F.col("_ok")).select("line_id", "file_name", "line")
        append_new(valid, table, ["event_date", "line_id"], ["event_date"])
        append_new(bad, quarantine, ["line_id"])
    finally:
        parsed.unpersist()


def access_log_ingest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Load the access log into a typed table and a quarantine; return the valid rows."""
    root = out or work_path(spark, "access-ingest")
    table, quarantine = f"{root}/access_log", f"{root}/quarantine"
    ingest_access_log(read_table(spark, tables, "access_log"), table, quarantine)
    return spark.read.parquet(table).select(*ACCESS_COLUMNS)


# --- ratings_ingest -------------------------------------------------------------------------

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]

RATINGS_INGEST_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
WHERE rating BETWEEN 1 AND 5 AND movie_id IN (SELECT movie_id FROM movies)
"""


def ingest_ratings(ratings: DataFrame, movies: DataFrame, table: str, quarantine: str) -> None:
    """Valid ratings (1-5 stars, known movie) without verbatim repeats; the rest quarantined.

    ``reason`` is ``bad_rating`` (null or outside 1-5), checked before
    ``unknown_movie``.  The quarantine keeps one row per distinct bad row
    with its number of ``copies``.
    """
    known = small_side(movies.select("movie_id").distinct().withColumn("_known", F.lit(True)))
    tagged = ratings.select(*RATING_COLUMNS).join(known, "movie_id", "left")
    reason = (
        F.when(F.col("rating").isNull() | ~F.col("rating").between(1, 5), F.lit("bad_rating"))
        .when(F.col("_known").isNull(), F.lit("unknown_movie"))
    )
    tagged = tagged.withColumn("reason", reason).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = tagged.where(F.col("reason").isNull()).select(*RATING_COLUMNS).dropDuplicates()
        bad = tagged.where(F.col("reason").isNotNull()).groupBy(*RATING_COLUMNS, "reason").agg(
            F.count(F.lit(1)).alias("copies")
        )
        append_new(valid, table, RATING_COLUMNS)
        append_new(bad, quarantine, RATING_COLUMNS)
    finally:
        tagged.unpersist()


def ratings_ingest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Load ratings with their declared schema into a clean table; return its rows."""
    root = out or work_path(spark, "ratings-ingest")
    table, quarantine = f"{root}/ratings", f"{root}/quarantine"
    ingest_ratings(read_declared(spark, tables, "ratings"), read_table(spark, tables, "movies"), table, quarantine)
    return spark.read.parquet(table).select(*RATING_COLUMNS)


# --- table_row_counts -------------------------------------------------------------------------

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n FROM {name}" for name in TABLES
)


def table_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of every raw input table; Parquet answers these from file footers."""
    counts = [
        read_table(spark, tables, name).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), "n"
        )
        for name in TABLES
    ]
    return reduce(DataFrame.unionByName, counts)
