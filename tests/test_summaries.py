import math

import pytest
from compare import duck_rows, spark_rows

from tallyho.plans import books as B
from tallyho.plans import spend as S
from tallyho.plans import weather as W


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_rounding_order_matters(spark, tmp_dir):
    _write(spark, tmp_dir, "purchases", [(1, 1, 0.004), (1, 2, 0.004), (2, 1, None), (3, 1, 2.675)],
           "customer_id bigint, item_id bigint, amount double")
    total = dict(spark_rows(S.customer_spend_total(spark, tmp_dir)))
    each = dict(spark_rows(S.customer_spend_round_each(spark, tmp_dir)))
    assert total == {1: 0.01, 2: None, 3: 2.68}
    assert each == {1: 0.0, 2: None, 3: 2.68}


def test_station_extremes_use_only_the_metric(spark, tmp_dir):
    _write(spark, tmp_dir, "weather",
           [("S1", "20200101", "TMIN", -50, None, None, "a", None),
            ("S1", "20200102", "TMIN", 20, None, "X", "a", None),
            ("S1", "20200103", "TMAX", 90, None, None, "a", None),
            ("S2", "20200103", "TMIN", None, None, None, "a", None)],
           "station string, obs_date string, metric string, value int, m_flag string, q_flag string, "
           "s_flag string, obs_time string")
    assert spark_rows(W.station_min_temperature(spark, tmp_dir)) == [("S1", -5.0)]
    assert spark_rows(W.station_warmest_low(spark, tmp_dir)) == [("S1", 2.0)]
    assert spark_rows(W.station_max_temperature(spark, tmp_dir)) == [("S1", 9.0)]


def test_tokenizers_disagree_on_accents(spark, tmp_dir):
    _write(spark, tmp_dir, "book_lines", [(1, 1, 1, "Café, café!")],
           "line_id bigint, book_id bigint, line_no int, text string")
    assert dict(spark_rows(B.word_count_unicode(spark, tmp_dir))) == {"café": 2, "": 1}
    assert dict(spark_rows(B.word_count_ascii(spark, tmp_dir))) == {"caf": 2, "": 1}


def test_quantiles_are_input_amounts_near_exact_rank(spark, duck, sf001):
    (p50, p90, p99), = spark_rows(S.purchase_amount_quantiles_approx(spark, sf001))
    amounts = sorted(a for (a,) in duck_rows(duck, "SELECT amount FROM purchases WHERE amount IS NOT NULL"))
    n = len(amounts)
    for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
        exact = math.ceil(q * n)
        ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
        assert ranks, f"{v} is not an input amount"
        assert min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_ascii_split_happens_before_lower_casing(spark, tmp_dir):
    # Made-up line with a Kelvin sign (U+212A), which lower-cases to an ASCII 'k'.
    _write(spark, tmp_dir, "book_lines", [(1, 1, 1, "oKy OK")],
           "line_id bigint, book_id bigint, line_no int, text string")
    assert dict(spark_rows(B.word_count_ascii(spark, tmp_dir))) == {"o": 1, "y": 1, "ok": 1}


def test_station_metric_by_substring(spark, tmp_dir):
    _write(spark, tmp_dir, "weather",
           [("S1", "20200101", "TMIN", -50, None, None, "a", None),
            ("S1", "20200102", "TMIN_ADJ", -70, None, None, "a", None),
            ("S1", "20200103", "TMAX", 90, None, None, "a", None)],
           "station string, obs_date string, metric string, value int, m_flag string, q_flag string, "
           "s_flag string, obs_time string")
    assert spark_rows(W.station_min_temperature(spark, tmp_dir)) == [("S1", -5.0)]
    assert spark_rows(W.station_min_temperature(spark, tmp_dir, contains=True)) == [("S1", -7.0)]


def test_missing_days_lie_between_their_readings(spark, tmp_dir):
    # Made-up readings: a gap of three days over the end of February, a repeated row and a day that does not exist.
    rows = [("S", day, metric, value, None, flag, "a", None) for day, metric, value, flag in [
        ("20230227", "TMAX", 10, None), ("20230227", "TMAX", 10, None), ("20230303", "TMAX", 50, None),
        ("20230230", "TMAX", 900, None), ("20230301", "TMAX", 900, "X"), ("20230301", "TMIN", -5, None),
    ]]
    _write(spark, tmp_dir, "weather", rows,
           "station string, obs_date string, metric string, value int, m_flag string, q_flag string, s_flag string, obs_time string")
    got = sorted((m, str(d), round(v, 6), f) for _, m, d, v, f in spark_rows(W.weather_gapless_daily(spark, tmp_dir)))
    assert got == [("TMAX", "2023-02-27", 1.0, False), ("TMAX", "2023-02-28", 2.0, True), ("TMAX", "2023-03-01", 3.0, True),
                   ("TMAX", "2023-03-02", 4.0, True), ("TMAX", "2023-03-03", 5.0, False), ("TMIN", "2023-03-01", -0.5, False)]
