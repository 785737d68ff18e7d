"""How visitors use the web site: traffic by section, sudden peaks and ways from page to page."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.logs import parse_access_log, valid_access, with_event_time
from tallyho.functions.prefixes import with_longest_prefix
from tallyho.plans.logs import ACCESS_VALID_SQL
from tallyho.sources.tables import read_table

#: Sections of the site by the start of their addresses.
SECTIONS = {"/": "pages", "/shop/": "shop", "/static/": "static"}
#: Hours whose running sums are computed in one task.
HOURS_PER_BLOCK = 20_000


def _valid_lines(spark: SparkSession, tables: str, *keep: str) -> DataFrame:
    parsed = with_event_time(parse_access_log(read_table(spark, tables, "access_log"), keep=keep))
    return parsed.where(valid_access(parsed))


def _hour(time: Column | str) -> Column:
    """Hours since 1970."""
    return F.floor(F.unix_seconds(time) / 3600)


# --- site_section_traffic -----------------------------------------------------------------------

SITE_SECTION_TRAFFIC_SQL = f"""
WITH s(prefix, section) AS (VALUES {", ".join(f"('{prefix}', '{name}')" for prefix, name in SECTIONS.items())}),
e AS (SELECT endpoint, max_by(section, length(prefix)) AS section
      FROM (SELECT DISTINCT endpoint FROM ({ACCESS_VALID_SQL})) JOIN s ON starts_with(endpoint, prefix) GROUP BY endpoint)
SELECT section, count(*) AS requests, count(DISTINCT host) AS hosts, CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors
FROM ({ACCESS_VALID_SQL}) LEFT JOIN e USING (endpoint) GROUP BY section
"""


def site_section_traffic(spark: SparkSession, tables: str, sections: Mapping[str, str] = SECTIONS) -> DataFrame:
    """Requests, hosts, bytes and server errors per section of the site.

    A request belongs to the section with the longest prefix of its endpoint;
    those without any form a row with a null section.
    """
    lines = _valid_lines(spark, tables).select("endpoint", "host", "content_size", "status")
    named = with_longest_prefix(lines, "endpoint", sections, "section")
    # Per host first, so that no task sees all requests of a section.
    hosts = named.groupBy("section", "host").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors"),
    )
    return hosts.groupBy("section").agg(
        F.sum("requests").alias("requests"), F.count("host").alias("hosts"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.sum("server_errors").alias("server_errors"),
    )


# --- traffic_spikes -----------------------------------------------------------------------------

TRAFFIC_SPIKES_SQL = f"""
WITH v AS ({ACCESS_VALID_SQL}),
c AS (SELECT date_trunc('hour', event_time) AS hour, count(*) AS n, count(DISTINCT line) AS texts FROM v GROUP BY 1),
g AS (SELECT unnest(generate_series((SELECT min(hour) FROM c), (SELECT max(hour) FROM c), INTERVAL 1 HOUR)) AS hour),
w AS (SELECT hour, coalesce(n, 0) AS n, texts, avg(coalesce(n, 0)) OVER p AS expected,
             stddev_pop(coalesce(n, 0)) OVER p AS spread, count(*) OVER p AS seen
      FROM g LEFT JOIN c USING (hour) WINDOW p AS (ORDER BY hour ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)),
h AS (SELECT date_trunc('hour', event_time) AS hour, host, count(*) AS sent FROM v GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY hour ORDER BY sent DESC, host) = 1)
SELECT hour, n AS requests, expected, (n - expected) / nullif(spread, 0) AS deviation, n - texts AS repeated,
       host AS top_host, sent AS top_host_requests
FROM w JOIN h USING (hour) WHERE seen = 168 AND n > expected + 3 * spread
"""


def busy_hours(hours: DataFrame, history: int, limit: float) -> DataFrame:
    """``at, requests, expected, deviation`` of the hours that exceed the ``history`` hours before them.

    ``hours`` has a row ``at, requests`` for each hour with requests; the others
    add nothing to the sums, so they need no rows.  Hours are summed in blocks
    that also hold the end of the block before.
    """
    block, own = F.floor(F.col("at") / HOURS_PER_BLOCK), F.col("block") == F.floor(F.col("at") / HOURS_PER_BLOCK)
    after = F.floor((F.col("at") + history) / HOURS_PER_BLOCK)
    before = Window.partitionBy("block").orderBy("at").rangeBetween(-history, -1)
    exact = F.col("requests").cast("decimal(18,0)")
    total, squares = (F.coalesce(F.sum(v).over(before), F.lit(0)).cast("double") for v in (exact, exact * exact))
    summed = hours.withColumn("block", F.explode(F.sequence(block, after))).select("*", total.alias("total"), squares.alias("squares"))
    spread = F.sqrt(F.greatest(history * F.col("squares") - F.col("total") ** 2, F.lit(0.0))) / history
    first = hours.agg(F.min(F.col("at"))).scalar()
    found = summed.where(own).withColumn("expected", F.col("total") / history).withColumn("spread", spread)
    return found.where((F.col("at") - first >= history) & (F.col("requests") > F.col("expected") + limit * F.col("spread"))).select(
        "at", "requests", "expected", F.when(F.col("spread") > 0, (F.col("requests") - F.col("expected")) / F.col("spread")).alias("deviation")
    )


def traffic_spikes(spark: SparkSession, tables: str, history: int = 168, limit: float = 3.0) -> DataFrame:
    """Hours with far more requests than the week before, how many lines are copies, and the busiest host.

    An hour stands out when it exceeds the mean of the ``history`` hours before
    it by ``limit`` standard deviations.  Only lines of such hours are looked at again.
    """
    lines = _valid_lines(spark, tables, "line")
    spikes = busy_hours(lines.groupBy(_hour("event_time").alias("at")).agg(F.count(F.lit(1)).alias("requests")), history, limit)
    inside = lines.select(_hour("event_time").alias("at"), "host", "line").join(spikes.select("at"), "at", "left_semi")
    texts = inside.groupBy("at", "host", "line").agg(F.count(F.lit(1)).alias("n"))
    hosts = texts.groupBy("at", "host").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeated"))
    top = F.min(F.struct((-F.col("n")).alias("fewest"), "host"))  # most lines, then the smaller name
    details = hosts.groupBy("at").agg(F.sum("repeated").alias("repeated"), top.alias("top"))
    return spikes.join(details, "at").select(
        F.timestamp_seconds(F.col("at") * 3600).alias("hour"), "requests", "expected", "deviation", "repeated",
        F.col("top.host").alias("top_host"), (-F.col("top.fewest")).alias("top_host_requests"),
    )


# --- visitor_page_flow --------------------------------------------------------------------------

VISITOR_PAGE_FLOW_SQL = f"""
WITH v AS (SELECT min(line_id) AS line_id, host, event_time, string_split(endpoint, '?')[1] AS page
           FROM ({ACCESS_VALID_SQL}) WHERE NOT starts_with(endpoint, '/static/') GROUP BY line, host, event_time, endpoint),
n AS (SELECT page, lag(page) OVER o AS before, lead(page) OVER o AS after,
             coalesce(event_time - lag(event_time) OVER o >= INTERVAL 30 MINUTE, true) AS opens,
             coalesce(lead(event_time) OVER o - event_time >= INTERVAL 30 MINUTE, true) AS closes
      FROM v WINDOW o AS (PARTITION BY host ORDER BY event_time, line_id)),
s AS (SELECT CASE WHEN NOT opens THEN before END AS from_page, page AS to_page FROM n
      UNION ALL SELECT page, NULL FROM n WHERE closes)
SELECT from_page, to_page, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM s GROUP BY from_page, to_page
"""


def visitor_page_flow(spark: SparkSession, tables: str, gap_seconds: int = 1800) -> DataFrame:
    """How often visitors go from one page to another, and the share of each way out of a page.

    Null stands for the world outside: visits come from there and end there.
    Copies of a line count once, and files that pages load are left out.
    Requests are put in order within each hour of a host, and the hours' first
    and last requests after that, so that a busy host is spread over many tasks.
    """
    lines = _valid_lines(spark, tables, "line", "line_id").where(~F.col("endpoint").startswith("/static/"))
    page = F.substring_index("endpoint", "?", 1).alias("page")
    seen = lines.groupBy("line", "host", F.col("event_time").alias("at"), page).agg(F.min("line_id").alias("line_id"))
    seen = seen.select("host", _hour("at").alias("hour"), F.struct("at", "line_id", "page").alias("now"))
    in_hour = Window.partitionBy("host", "hour").orderBy("now.at", "now.line_id")
    within = seen.select(F.lag("now").over(in_hour).alias("before"), "now").where(F.col("before").isNotNull())
    hours = seen.groupBy("host", "hour").agg(F.min("now").alias("first"), F.max("now").alias("last"))
    by_hour = Window.partitionBy("host").orderBy("hour")
    around = hours.select("first", "last", F.lag("last").over(by_hour).alias("before"), F.lead("hour").over(by_hour).alias("next"))
    ends = around.where(F.col("next").isNull()).select(F.col("last").alias("before"), F.lit(None).alias("now"))
    moves = within.unionByName(around.select("before", F.col("first").alias("now"))).unionByName(ends)
    waited = F.unix_seconds("now.at") - F.unix_seconds("before.at")

    def step(start: Column, end: Column) -> Column:
        return F.struct(start.alias("from_page"), end.alias("to_page"))

    nowhere = F.lit(None).cast("string")
    apart = F.array(F.when(F.col("before").isNotNull(), step(F.col("before.page"), nowhere)),
                    F.when(F.col("now").isNotNull(), step(nowhere, F.col("now.page"))))
    steps = F.when(waited < gap_seconds, F.array(step(F.col("before.page"), F.col("now.page")))).otherwise(F.array_compact(apart))
    ways = moves.select(F.inline(steps)).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("n"))
    totals = ways.groupBy(F.col("from_page").alias("start")).agg(F.sum("n").alias("total"))
    return ways.join(totals, F.col("from_page").eqNullSafe(F.col("start"))).select(
        "from_page", "to_page", "n", (F.col("n") / F.col("total")).alias("share")
    )
