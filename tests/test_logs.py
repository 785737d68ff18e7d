from compare import assert_same_rows, duck_rows, spark_rows

import pytest

from tallyho.plans import logs as L

CASES = [
    (L.access_log_parse, L.ACCESS_LOG_PARSE_SQL, False),
    (L.daily_traffic, L.DAILY_TRAFFIC_SQL, False),
    (L.top_hosts, L.TOP_HOSTS_SQL, True),
    (L.not_found_endpoints, L.NOT_FOUND_ENDPOINTS_SQL, True),
    (L.amount_log_parse, L.AMOUNT_LOG_PARSE_SQL, False),
    (L.duplicate_log_files, L.DUPLICATE_LOG_FILES_SQL, False),
    (L.hourly_error_rate, L.HOURLY_ERROR_RATE_SQL, False),
    (L.visitor_sessions, L.VISITOR_SESSIONS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql, ordered):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck, sql), ordered=ordered)


def test_approx_hosts_within_five_percent(spark, duck, sf001):
    approx = dict(spark_rows(L.distinct_hosts_per_day_approx(spark, sf001)))
    exact = {d: h for d, _, _, h in duck_rows(duck, L.DAILY_TRAFFIC_SQL)}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - h) <= 0.05 * h for d, h in exact.items())


def _lines(spark, folder, name, rows):
    spark.createDataFrame(rows, "line_id bigint, file_name string, line string").write.parquet(f"{folder}/{name}.parquet")


def test_parse_odd_lines(spark, tmp_dir):
    # Made-up log lines: a localhost line with a + offset and '-' size, junk, a truncated request.
    _lines(spark, tmp_dir, "access_log", [
        (1, "a.log", 'localhost - - [01/Jan/2024:00:00:01 +0100] "GET /x HTTP/1.1" 304 -'),
        (2, "a.log", "garbage"),
        (3, "a.log", ""),
        (4, "a.log", '10.0.0.1 - - [01/Jan/2024:00:00:02 -0500] "GET /y'),
        (5, "a.log", '10.0.0.1 - - [01/Jan/2024:00:00:02 -0500] "POST /z" 200 12 "ref" "agent"'),
    ])
    got = {r[0]: r[1:] for r in spark_rows(L.access_log_parse(spark, tmp_dir))}
    assert got[1] == ("localhost", "01/Jan/2024:00:00:01 +0100", "GET", "/x", "HTTP/1.1", 304, None)
    assert got[2] == ("garbage",) + (None,) * 6
    assert got[3] == (None,) * 7
    assert got[4] == ("10.0.0.1", "01/Jan/2024:00:00:02 -0500", None, None, None, None, None)
    assert got[5] == ("10.0.0.1", "01/Jan/2024:00:00:02 -0500", "POST", "/z", None, 200, 12)
    days = spark_rows(L.daily_traffic(spark, tmp_dir))
    # Line 1 is 23:00:01 UTC on 31 Dec; line 5 is 05:00:02 UTC on 1 Jan.
    assert sorted((str(d), r, b, h) for d, r, b, h in days) == [("2023-12-31", 1, 0, 1), ("2024-01-01", 1, 12, 1)]


def test_amount_parse_odd_lines(spark, tmp_dir):
    # Made-up amount lines.
    _lines(spark, tmp_dir, "amount_log", [
        (1, "f", "12 Friday 7"), (2, "f", "  3  fri   n/a "), (3, "f", "4 Sunday 99999999999999999999"),
        (4, "f", "# a comment"), (5, "f", ""), (6, "f", "5"),
    ])
    got = {r[0]: r[1:] for r in spark_rows(L.amount_log_parse(spark, tmp_dir))}
    assert got == {1: (12, "Friday", 7), 2: (3, "fri", None), 3: (4, "Sunday", None), 4: (None, "a", None),
                   5: (None, None, None), 6: (5, None, None)}


def test_duplicate_files_need_same_order(spark, tmp_dir):
    # Made-up landed files: b repeats a, c has a's lines reordered, d repeats a again.
    rows = [(1, "a", "x"), (2, "a", "y"), (3, "b", "x"), (4, "b", "y"), (5, "c", "y"), (6, "c", "x"),
            (7, "d", "x"), (8, "d", "y"), (9, "e", "x")]
    _lines(spark, tmp_dir, "access_log", rows)
    _lines(spark, tmp_dir, "amount_log", [(1, "z", "1 Monday 2")])
    got = sorted(spark_rows(L.duplicate_log_files(spark, tmp_dir)))
    assert got == [("access_log", "b", "a"), ("access_log", "d", "a")]
