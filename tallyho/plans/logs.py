"""Web access and amount logs as batch jobs: parsing, traffic reports, top
hosts and endpoints, duplicate landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.logs import parse_access_log, parse_amount_log, valid_access, with_event_time
from tallyho.operators.ranking import positions_in_group, top_k
from tallyho.sources.tables import read_table

#: Access log parsing in SQL (position based), shared by the checks below.
ACCESS_PARSE_SQL = r"""
WITH s AS (SELECT line_id, file_name, line,
                  strpos(line, ' ') AS sp, strpos(line, '[') AS lb FROM access_log),
b AS (SELECT *, CASE WHEN lb > 0 THEN strpos(substr(line, lb + 1), ']') END AS rb_rel FROM s),
c AS (SELECT *, lb > 0 AND coalesce(rb_rel, 0) > 0 AS has_ts,
             CASE WHEN lb > 0 AND coalesce(rb_rel, 0) > 0 THEN substr(line, lb + 1, rb_rel - 1) END AS ts_raw,
             CASE WHEN lb > 0 AND coalesce(rb_rel, 0) > 0 THEN substr(line, lb + rb_rel + 1) ELSE line END AS after
      FROM b),
d AS (SELECT *, strpos(after, '"') AS q1 FROM c),
e AS (SELECT *, CASE WHEN q1 > 0 THEN strpos(substr(after, q1 + 1), '"') ELSE 0 END AS q2_rel FROM d),
f AS (SELECT *, CASE WHEN q1 > 0 AND q2_rel > 0 THEN substr(after, q1 + 1, q2_rel - 1) END AS request,
             CASE WHEN q1 > 0 AND q2_rel > 0 THEN substr(after, q1 + q2_rel + 1) END AS tail
      FROM e),
g AS (SELECT *, list_filter(string_split(request, ' '), lambda w: w <> '') AS rw,
             list_filter(string_split(tail, ' '), lambda w: w <> '') AS tw FROM f)
SELECT line_id, file_name, line,
       CASE WHEN sp > 1 AND substr(line, 1, sp - 1) <> '-' THEN substr(line, 1, sp - 1)
            WHEN sp = 0 AND line NOT IN ('', '-') THEN line END AS host,
       CASE WHEN ts_raw <> '' AND ts_raw <> '-' THEN ts_raw END AS timestamp,
       CASE WHEN rw[1] <> '-' THEN rw[1] END AS method,
       CASE WHEN rw[2] <> '-' THEN rw[2] END AS endpoint,
       CASE WHEN rw[3] <> '-' THEN rw[3] END AS protocol,
       CASE WHEN regexp_full_match(tw[1], '[0-9]{3}') THEN CAST(tw[1] AS INT) END AS status,
       CASE WHEN regexp_full_match(tw[2], '[0-9]+') THEN TRY_CAST(tw[2] AS BIGINT) END AS content_size
FROM g
"""

#: Valid lines with their instant, in SQL.
ACCESS_VALID_SQL = rf"""
WITH p AS ({ACCESS_PARSE_SQL}),
t AS (SELECT *, CASE WHEN regexp_full_match(timestamp,
                     '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}')
                THEN try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S %z') END AS event_time FROM p)
SELECT * FROM t WHERE host IS NOT NULL AND method IS NOT NULL AND endpoint IS NOT NULL
                  AND status IS NOT NULL AND event_time IS NOT NULL
"""


def _access(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "access_log")


def parsed_access(access_log: DataFrame) -> DataFrame:
    """``line_id, file_name`` and the parsed fields of every line."""
    return parse_access_log(access_log, keep=("line_id", "file_name"))


def valid_access_lines(access_log: DataFrame) -> DataFrame:
    """Parsed lines that are valid, with ``event_time`` (UTC instant)."""
    parsed = with_event_time(parsed_access(access_log))
    return parsed.where(valid_access(parsed))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


# --- access_log_parse ---------------------------------------------------------------------

ACCESS_LOG_PARSE_SQL = f"""
SELECT line_id, host, timestamp, method, endpoint, protocol, status, content_size FROM ({ACCESS_PARSE_SQL})
"""


def access_log_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Host, timestamp text, method, endpoint, protocol, status and size of every line."""
    return parse_access_log(_access(spark, tables), keep=("line_id",))


# --- daily_traffic / distinct_hosts_per_day_approx -------------------------------------------

DAILY_TRAFFIC_SQL = f"""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS requests,
       CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes, count(DISTINCT host) AS hosts
FROM ({ACCESS_VALID_SQL}) GROUP BY 1
"""


def _days_of_valid_lines(access_log: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Parsed lines, the validity condition and the UTC day of valid lines.

    Reports group by ``day`` (null for invalid lines) and count only valid
    lines inside the aggregate, then drop the group without valid lines.
    A ``where`` on validity would be pushed below the parse by the optimizer
    and evaluate the parse's regular expressions a second time per line.
    """
    parsed = with_event_time(parse_access_log(access_log, keep=()))
    ok = valid_access(parsed)
    return parsed, ok, F.when(ok, utc_day("event_time"))


def daily_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Valid requests, bytes served and exact distinct hosts per UTC day."""
    parsed, ok, day = _days_of_valid_lines(_access(spark, tables))
    per_day = parsed.groupBy(day.alias("day")).agg(
        F.count(F.when(ok, 1)).alias("requests"),
        F.coalesce(F.sum(F.when(ok, F.col("content_size"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.countDistinct(F.when(ok, F.col("host"))).alias("hosts"),
    )
    return per_day.where(F.col("requests") > 0)


def distinct_hosts_per_day_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per UTC day (mergeable sketches)."""
    parsed, ok, day = _days_of_valid_lines(_access(spark, tables))
    per_day = parsed.groupBy(day.alias("day")).agg(
        F.count(F.when(ok, 1)).alias("_requests"),
        F.approx_count_distinct(F.when(ok, F.col("host")), rsd).cast("bigint").alias("approx_hosts"),
    )
    return per_day.where(F.col("_requests") > 0).select("day", "approx_hosts")


# --- top_hosts / not_found_endpoints ------------------------------------------------------------

TOP_HOSTS_SQL = f"""
WITH c AS (SELECT host, count(*) AS requests FROM ({ACCESS_PARSE_SQL}) WHERE host IS NOT NULL GROUP BY host
           ORDER BY requests DESC, host LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS INT) AS rank, host, requests FROM c ORDER BY rank
"""


def top_hosts(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most lines (copies count again), ties by code point order."""
    parsed = parse_access_log(_access(spark, tables), keep=())
    counts = parsed.where(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.desc("requests"), F.asc("host")], k).select("rank", "host", "requests").orderBy("rank")


NOT_FOUND_ENDPOINTS_SQL = f"""
WITH c AS (SELECT endpoint, count(*) AS n FROM ({ACCESS_PARSE_SQL})
           WHERE status = 404 AND endpoint IS NOT NULL GROUP BY endpoint ORDER BY n DESC, endpoint LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY n DESC, endpoint) AS INT) AS rank, endpoint, n FROM c ORDER BY rank
"""


def not_found_endpoints(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` endpoints (query string included) most often answered with 404."""
    parsed = parse_access_log(_access(spark, tables), keep=())
    # Counted inside the aggregate (other lines fall in a group of count 0)
    # rather than filtered first, so the parse is not re-run in a pushed-down
    # filter.
    hit = (F.col("status") == 404) & F.col("endpoint").isNotNull()
    counts = parsed.groupBy(F.when(hit, F.col("endpoint")).alias("endpoint")).agg(
        F.count(F.when(hit, 1)).alias("n")
    ).where(F.col("n") > 0)
    return top_k(counts, [F.desc("n"), F.asc("endpoint")], k).select("rank", "endpoint", "n").orderBy("rank")


# --- amount_log_parse ------------------------------------------------------------------------------

AMOUNT_LOG_PARSE_SQL = r"""
WITH t AS (SELECT line_id, string_split_regex(trim(line, ' '), ' +') AS tok FROM amount_log)
SELECT line_id,
       CASE WHEN regexp_full_match(tok[1], '[0-9]+') THEN TRY_CAST(tok[1] AS BIGINT) END AS idx,
       CASE WHEN tok[2] <> '' THEN tok[2] END AS day,
       CASE WHEN regexp_full_match(tok[3], '[0-9]+') THEN TRY_CAST(tok[3] AS BIGINT) END AS amount
FROM t
"""


def amount_log_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Index, day label (as written) and amount of every amount line."""
    return parse_amount_log(read_table(spark, tables, "amount_log"))


# --- duplicate_log_files ------------------------------------------------------------------------------

DUPLICATE_LOG_FILES_SQL = """
WITH lines AS (SELECT 'access_log' AS source, file_name, line_id, line FROM access_log
               UNION ALL SELECT 'amount_log', file_name, line_id, line FROM amount_log),
files AS (SELECT source, file_name, min(line_id) AS landed,
                 string_agg(line, chr(10) ORDER BY line_id) AS body, count(*) AS n
          FROM lines GROUP BY source, file_name),
m AS (SELECT f.source, f.file_name, min_by(g.file_name, g.landed) AS original_file
      FROM files f JOIN files g ON f.source = g.source AND f.n = g.n AND f.body = g.body AND g.landed < f.landed
      GROUP BY f.source, f.file_name)
SELECT source, file_name, original_file FROM m
"""


def duplicate_files(lines: DataFrame) -> DataFrame:
    """``file_name, original_file`` for files repeating an earlier file line for line.

    Each file gets a signature: its line count and two independent sums of
    hashes of (position, line).  Positions are numbered without sorting any
    whole file in one task, so a very large file costs no more than others.  Files sharing a signature are candidates;
    each candidate is then checked line by line against the earliest-landed
    file with its signature, so a hash collision can never report a false
    duplicate.
    """
    pos = positions_in_group(lines.select("file_name", "line_id", "line"), ["file_name"], "line_id")
    sig = pos.groupBy("file_name").agg(
        F.min("line_id").alias("landed"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("pos", "line").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("line", "pos").cast("decimal(38,0)")).alias("h2"),
    )
    first = sig.groupBy("n", "h1", "h2").agg(F.min_by("file_name", "landed").alias("original_file"),
                                           F.min("landed").alias("first_landed"))
    cand = sig.join(first, ["n", "h1", "h2"]).where(F.col("landed") > F.col("first_landed"))
    cand = cand.select("file_name", "original_file", "n")
    mine = pos.join(cand.select("file_name", "original_file"), "file_name")
    # Only files that some candidate claims to repeat are read back as originals.
    originals = cand.select(F.col("original_file").alias("file_name")).distinct()
    theirs = pos.join(originals, "file_name", "left_semi").select(
        F.col("file_name").alias("original_file"), "pos", F.col("line").alias("orig_line")
    )
    matched = mine.join(theirs, ["original_file", "pos"]).where(F.col("line") == F.col("orig_line"))
    same = matched.groupBy("file_name", "original_file").agg(F.count(F.lit(1)).alias("same"))
    return cand.join(same, ["file_name", "original_file"]).where(F.col("same") == F.col("n")).select(
        "file_name", "original_file"
    )


def duplicate_log_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files of either log that repeat an earlier file of the same log."""
    out = None
    for source in ("access_log", "amount_log"):
        dups = duplicate_files(read_table(spark, tables, source)).select(
            F.lit(source).alias("source"), "file_name", "original_file"
        )
        out = dups if out is None else out.unionByName(dups)
    return out




# --- hourly_error_rate ------------------------------------------------------------------------------

HOURLY_ERROR_RATE_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status >= 500) AS server_errors,
       count(*) FILTER (WHERE status >= 500) / count(*) AS error_rate
FROM ({ACCESS_VALID_SQL}) GROUP BY 1
"""


def hourly_error_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Valid requests, 5xx answers and their share per UTC hour of event time."""
    parsed, ok, _ = _days_of_valid_lines(_access(spark, tables))
    hour = F.window(F.when(ok, F.col("event_time")), "1 hour").start
    hourly = parsed.groupBy(hour.alias("hour")).agg(
        F.count(F.when(ok, 1)).alias("requests"),
        F.count(F.when(ok & (F.col("status") >= 500), 1)).alias("server_errors"),
    )
    hourly = hourly.where(F.col("requests") > 0)
    return hourly.withColumn("error_rate", F.col("server_errors") / F.col("requests"))


# --- visitor_sessions ---------------------------------------------------------------------------

VISITOR_SESSIONS_SQL = f"""
WITH v AS (SELECT host, event_time, content_size,
                  event_time - lag(event_time) OVER (PARTITION BY host ORDER BY event_time) AS idle FROM ({ACCESS_VALID_SQL})),
s AS (SELECT *, count(*) FILTER (idle IS NULL OR idle >= INTERVAL 30 MINUTE)
                OVER (PARTITION BY host ORDER BY event_time) AS session FROM v)
SELECT host, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS requests,
       CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes
FROM s GROUP BY host, session
"""


def _joined_visits(visits: DataFrame, group: list[str], gap_seconds: int) -> DataFrame:
    """Join the visits of each group that follow each other in less than the gap."""
    in_order = Window.partitionBy(*group).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    idle = F.unix_seconds("started_at") - F.unix_seconds(before)
    marked = visits.withColumn("opens", F.when(idle < gap_seconds, 0).otherwise(1))
    numbered = marked.withColumn("visit", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*group, "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
    ).drop("visit")


def visitor_sessions(spark: SparkSession, tables: str, gap_seconds: int = 1800) -> DataFrame:
    """Each host's requests grouped into visits, split by ``gap_seconds`` without a request.

    Requests of one host and second are added up first, then joined to visits
    within each hour, and these to whole visits: a crawler that sends a large
    share of all lines is spread over many tasks.
    """
    parsed = with_event_time(parse_access_log(_access(spark, tables), keep=()))
    ok = valid_access(parsed)
    seconds = parsed.groupBy(F.when(ok, F.col("host")).alias("host"), F.when(ok, F.col("event_time")).alias("started_at")).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("content_size"), F.lit(0)).alias("bytes")
    ).where(F.col("host").isNotNull())
    hours = seconds.select(
        "*", F.col("started_at").alias("ended_at"), F.floor(F.unix_seconds("started_at") / 3600).alias("hour")
    )
    parts = _joined_visits(hours, ["host", "hour"], gap_seconds).drop("hour")
    return _joined_visits(parts, ["host"], gap_seconds).select("host", "started_at", "ended_at", "requests", "bytes")
