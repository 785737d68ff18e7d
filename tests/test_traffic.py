import pytest
from compare import assert_same_rows, duck_rows, spark_rows

from tallyho.functions.prefixes import with_longest_prefix
from tallyho.plans import traffic as T

CASES = [
    (T.site_section_traffic, T.SITE_SECTION_TRAFFIC_SQL),
    (T.traffic_spikes, T.TRAFFIC_SPIKES_SQL),
    (T.visitor_page_flow, T.VISITOR_PAGE_FLOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql):
    rows = spark_rows(job(spark, sf001))
    assert rows
    assert_same_rows(rows, duck_rows(duck, sql))


def test_longest_prefix_equals_trying_all(spark):
    # Made-up prefixes, nested and side by side.
    prefixes = {p: f"<{p}>" for p in ("", "/a", "/a/b", "/a/b/c", "/a/bc", "/b/", "/b/é", "/c/d/e")}
    texts = ["", "/", "/a", "/a/", "/a/b", "/a/b/x", "/a/b/c/d", "/a/bcd", "/a/bd", "/b", "/b/z", "/b/éa", "/c/d", "/c/d/e", "x", "/A"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    for names in (prefixes, {p: n for p, n in prefixes.items() if p}):
        want = {t: max((p for p in names if t.startswith(p)), key=len, default=None) for t in texts}
        got = dict(spark_rows(with_longest_prefix(df, "t", names, "name")))
        assert got == {None: None, **{t: None if p is None else names[p] for t, p in want.items()}}


def test_large_prefix_lists_are_refused(spark):
    with pytest.raises(ValueError, match="too many to send"):
        with_longest_prefix(spark.range(1).selectExpr("'x' AS t"), "t", {f"/{i}": "n" for i in range(1000)}, "name", max_bytes=5000)


def test_hours_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(T, "HOURS_PER_BLOCK", 10)
    # Made-up counts: hours 0 to 59, some without requests, and a peak.
    counts = {h: 5 + h % 3 for h in range(60) if h % 7} | {45: 40}
    found = spark_rows(T.busy_hours(spark.createDataFrame(list(counts.items()), "at long, requests long"), 12, 3.0))
    want = []
    for hour, n in counts.items():
        before = [counts.get(h, 0) for h in range(hour - 12, hour)]
        mean = sum(before) / 12
        spread = (sum((x - mean) ** 2 for x in before) / 12) ** 0.5
        if hour - min(counts) >= 12 and n > mean + 3 * spread:
            want.append((hour, n, mean, (n - mean) / spread))
    assert want
    assert_same_rows(found, want)
