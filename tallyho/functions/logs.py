"""Parsers for raw log lines, written as Spark column expressions.

Access log lines follow the common log format,
``host ident user [dd/Mon/yyyy:HH:MM:SS ±zzzz] "METHOD path PROTOCOL" status size``,
optionally followed by a quoted referrer and agent, which are ignored.
Parsing is positional and never fails: a part that is absent, ``-`` or
malformed becomes null, so junk lines still flow through a stream.

Amount log lines are ``index day amount`` separated by spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A timestamp text that can be turned into an instant: day/month/year,
#: clock time, then a signed four-digit UTC offset.
TIMESTAMP_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
#: The matching datetime pattern for Spark's parser.
TIMESTAMP_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"

#: Text before the first space (the whole line when it has no space).
HOST = r"^([^ ]+)"
#: Layout of a line: (1) the text inside the first [ ] if it closes, then
#: (2) the next quoted text (searched after the timestamp, or from the start
#: when there is none) and (3) everything after it.  The timestamp part is an
#: atomic group, so a line with a timestamp never takes its request from
#: before it.
LINE_LAYOUT = r'^(?>(?:[^\[]*\[([^\]]*)\])?)(?:[^"]*"([^"]*)"(.*))?'
#: First three space-separated words of a request.
REQUEST_WORDS = r"^ *([^ ]+)(?: +([^ ]+))?(?: +([^ ]+))?"
#: First two space-separated tokens after the request.
TAIL_TOKENS = r"^ *([^ ]+)(?: +([^ ]+))?"

ACCESS_FIELDS = ("host", "timestamp", "method", "endpoint", "protocol", "status", "content_size")


def _part(c: Column) -> Column:
    """Null for an absent, empty or '-' part."""
    return F.when((c != "") & (c != "-"), c)


def parse_access_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line with ``keep`` columns followed by the parsed fields.

    Every field is one or two anchored regular-expression extractions over
    the line, with no field built from another field's column.  Filters on
    the parsed fields are pushed below this projection by Catalyst, which
    inlines the field expressions; keeping them flat keeps that inlining
    linear in size.
    """
    s = F.col(line_col)
    request = F.regexp_extract(s, LINE_LAYOUT, 2)
    tail = F.regexp_extract(s, LINE_LAYOUT, 3)
    status_tok = F.regexp_extract(tail, TAIL_TOKENS, 1)
    size_tok = F.regexp_extract(tail, TAIL_TOKENS, 2)
    return lines.select(
        *keep,
        _part(F.regexp_extract(s, HOST, 1)).alias("host"),
        _part(F.regexp_extract(s, LINE_LAYOUT, 1)).alias("timestamp"),
        _part(F.regexp_extract(request, REQUEST_WORDS, 1)).alias("method"),
        _part(F.regexp_extract(request, REQUEST_WORDS, 2)).alias("endpoint"),
        _part(F.regexp_extract(request, REQUEST_WORDS, 3)).alias("protocol"),
        F.when(status_tok.rlike("^[0-9]{3}$"), status_tok.cast("int")).alias("status"),
        F.when(size_tok.rlike("^[0-9]+$"), size_tok.try_cast("bigint")).alias("content_size"),
    )


def event_time(timestamp: Column | str) -> Column:
    """The instant of a well-formed log timestamp, else null."""
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.when(ts.rlike(TIMESTAMP_SHAPE), F.try_to_timestamp(ts, F.lit(TIMESTAMP_PATTERN)))


def valid_access(parsed: DataFrame) -> Column:
    """Predicate for a line with host, method, endpoint, status and a good time."""
    return (
        F.col("host").isNotNull()
        & F.col("method").isNotNull()
        & F.col("endpoint").isNotNull()
        & F.col("status").isNotNull()
        & F.col("event_time").isNotNull()
    )


def with_event_time(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("event_time", event_time("timestamp"))


def _unsigned_long(tok: Column) -> Column:
    return F.when(tok.rlike("^[0-9]+$"), tok.try_cast("bigint"))


def amount_log_fields(line: Column | str) -> dict[str, Column]:
    """``idx``, ``day`` and ``amount`` of an ``index day amount`` line.

    The line is trimmed and split on runs of spaces.  Index and amount are
    unsigned 64-bit integers or null; the day is kept exactly as written.
    """
    s = F.col(line) if isinstance(line, str) else line
    tokens = F.split(F.trim(s), " +")
    day = F.get(tokens, 1)
    return {
        "idx": _unsigned_long(F.get(tokens, 0)),
        "day": F.when(day != "", day),
        "amount": _unsigned_long(F.get(tokens, 2)),
    }


def parse_amount_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    fields = amount_log_fields(line_col)
    return lines.select(*keep, *[fields[n].alias(n) for n in ("idx", "day", "amount")])
