"""Weather station readings: extremes per station, monthly means and a data
quality report.  Temperatures are stored in tenths of a degree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.operators.aggregate import extreme_by
from tallyho.sources.tables import SCHEMAS, read_table

WEATHER_COLUMNS = tuple(SCHEMAS["weather"].fieldNames())


def station_extreme(weather: DataFrame, metric: str, how: str, out_col: str, contains: bool = False) -> DataFrame:
    """Per station, min or max of one metric's non-null values, in whole units.

    The metric is matched by exact equality (pushed into the Parquet scan),
    or, with ``contains``, by substring; repeated rows cannot change a min
    or max.
    """
    match = F.col("metric").contains(metric) if contains else F.col("metric") == F.lit(metric)
    rows = weather.where(match).select("station", "value")
    return extreme_by(rows, "station", "value", how, divisor=10.0, out_col=out_col)


STATION_MIN_TEMPERATURE_SQL = """
SELECT station, min(value) / 10.0 AS min_c FROM weather
WHERE metric = 'TMIN' AND value IS NOT NULL GROUP BY station
"""


def station_min_temperature(
    spark: SparkSession, tables: str, metric: str = "TMIN", contains: bool = False
) -> DataFrame:
    """Lowest reading of ``metric`` per station, in degrees (``contains``: substring match)."""
    return station_extreme(read_table(spark, tables, "weather"), metric, "min", "min_c", contains)


STATION_WARMEST_LOW_SQL = """
SELECT station, max(value) / 10.0 AS max_c FROM weather
WHERE metric = 'TMIN' AND value IS NOT NULL GROUP BY station
"""


def station_warmest_low(spark: SparkSession, tables: str) -> DataFrame:
    """Highest daily minimum per station (the warmest low, not the hottest reading)."""
    return station_extreme(read_table(spark, tables, "weather"), "TMIN", "max", "max_c")


STATION_MAX_TEMPERATURE_SQL = """
SELECT station, max(value) / 10.0 AS max_c FROM weather
WHERE metric = 'TMAX' AND value IS NOT NULL GROUP BY station
"""


def station_max_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Highest daily maximum per station."""
    return station_extreme(read_table(spark, tables, "weather"), "TMAX", "max", "max_c")


WEATHER_QUALITY_REPORT_SQL = """
SELECT station, metric, count(*) AS rows,
       count(*) FILTER (WHERE q_flag IS NOT NULL) AS flagged,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather w2
                   WHERE w2.station = w.station AND w2.metric = w.metric)) AS repeated
FROM weather w GROUP BY station, metric
"""


def weather_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, failed checks, missing values and verbatim repeats per station and metric.

    Rows are first counted per distinct whole row (nulls compare equal
    there), which gives both the row total and the number of distinct rows
    from one shuffle.
    """
    weather = read_table(spark, tables, "weather")
    copies = weather.groupBy(*WEATHER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("station", "metric").agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.when(F.col("q_flag").isNotNull(), F.col("_copies")).otherwise(0)).alias("flagged"),
        F.sum(F.when(F.col("value").isNull(), F.col("_copies")).otherwise(0)).alias("null_values"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated"),
    )


WEATHER_MONTHLY_MEANS_SQL = """
SELECT station, metric, substr(obs_date, 1, 6) AS month, avg(value) / 10.0 AS mean_value, count(*) AS n
FROM (SELECT DISTINCT * FROM weather WHERE q_flag IS NULL AND value IS NOT NULL)
GROUP BY station, metric, month
"""


def weather_monthly_means(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of each metric per station and month over readings that passed checks.

    Verbatim repeats are collapsed before averaging.
    """
    weather = read_table(spark, tables, "weather")
    good = weather.where(F.col("q_flag").isNull() & F.col("value").isNotNull()).dropDuplicates()
    monthly = good.withColumn("month", F.substring("obs_date", 1, 6))
    return monthly.groupBy("station", "metric", "month").agg(
        (F.avg("value") / F.lit(10.0)).alias("mean_value"), F.count(F.lit(1)).alias("n")
    )


#: Output column, metric and the number its stored values are divided by.
DAILY_COLUMNS = [
    ("tmax_c", "TMAX", 10), ("tmin_c", "TMIN", 10), ("tavg_c", "TAVG", 10),
    ("prcp_mm", "PRCP", 10), ("snow_mm", "SNOW", 1), ("snwd_mm", "SNWD", 1),
]

WEATHER_DAILY_WIDE_SQL = f"""
SELECT station, obs_date, {", ".join(f"max(value) FILTER (metric = '{m}') / {d}.0 AS {c}" for c, m, d in DAILY_COLUMNS)}
FROM weather
WHERE q_flag IS NULL AND value IS NOT NULL AND metric IN ({", ".join(f"'{m}'" for _, m, _ in DAILY_COLUMNS)})
GROUP BY station, obs_date
"""


def weather_daily_wide(spark: SparkSession, tables: str) -> DataFrame:
    """One row per station and day with a column per metric, in degrees and millimetres.

    Only readings that passed their quality check count.  Readings of one
    station, day and metric are copies, so any of them serves.
    """
    weather = read_table(spark, tables, "weather").where(
        F.col("q_flag").isNull() & F.col("value").isNotNull() & F.col("metric").isin([m for _, m, _ in DAILY_COLUMNS])
    )
    return weather.groupBy("station", "obs_date").agg(*[
        (F.max(F.when(F.col("metric") == metric, F.col("value"))) / F.lit(float(divisor))).alias(column)
        for column, metric, divisor in DAILY_COLUMNS
    ])


WEATHER_GAPLESS_DAILY_SQL = """
WITH r AS (SELECT station, metric, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS day, max(value) AS value FROM weather
           WHERE q_flag IS NULL AND value IS NOT NULL AND metric IN ('TMAX', 'TMIN', 'TAVG')
             AND regexp_full_match(obs_date, '[0-9]{8}') GROUP BY ALL),
g AS (SELECT station, metric, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM r WHERE day IS NOT NULL GROUP BY station, metric),
b AS (SELECT station, metric, day, value, max(CASE WHEN value IS NOT NULL THEN day END) OVER p AS day0,
             min(CASE WHEN value IS NOT NULL THEN day END) OVER n AS day1
      FROM g LEFT JOIN r USING (station, metric, day)
      WINDOW p AS (PARTITION BY station, metric ORDER BY day),
             n AS (PARTITION BY station, metric ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT b.station, b.metric, b.day,
       0.1 * (x.value + coalesce((y.value - x.value) * (b.day - x.day) / nullif(y.day - x.day, 0), 0)) AS value_c, b.value IS NULL AS filled
FROM b JOIN r x ON (x.station, x.metric, x.day) = (b.station, b.metric, day0)
JOIN r y ON (y.station, y.metric, y.day) = (b.station, b.metric, day1)
"""


def weather_gapless_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Temperatures of every station for every day between its first and last reading of a metric.

    Missing days lie on the straight line between the readings around them.
    Each reading fills the days up to the next one.
    """
    weather = read_table(spark, tables, "weather").where(
        F.col("q_flag").isNull() & F.col("value").isNotNull() & F.col("metric").isin("TMAX", "TMIN", "TAVG")
    )
    day = F.when(F.col("obs_date").rlike("^[0-9]{8}$"), F.try_to_timestamp("obs_date", F.lit("yyyyMMdd"))).cast("date")
    readings = weather.groupBy("station", "metric", day.alias("from")).agg(F.max("value").alias("value")).where(F.col("from").isNotNull())
    in_order = Window.partitionBy("station", "metric").orderBy("from")  # one row a day at most
    spans = readings.select("*", F.lead("from").over(in_order).alias("to"), F.lead("value").over(in_order).alias("next"))
    days = F.sequence("from", F.coalesce(F.date_sub("to", 1), F.col("from")))
    gone = F.date_diff("day", "from")
    rise = F.when(gone > 0, (F.col("next") - F.col("value")) * gone / F.date_diff("to", "from")).otherwise(0.0)
    return spans.withColumn("day", F.explode(days)).select(
        "station", "metric", "day", ((F.col("value") + rise) / F.lit(10.0)).alias("value_c"), (gone > 0).alias("filled")
    )
