import contextlib
import io
import itertools
import random

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from tallyho.operators.pairs import pair_moments, rating_cells
from tallyho.plans import books, heroes, logs, similarity, weather


def _plan(df) -> str:
    """The extended plan text, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=True)
    return out.getvalue()


def test_pair_self_join_is_an_equi_join(spark, sf001):
    plan = _plan(similarity.movie_pair_moments(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [
    books.top_words, logs.top_hosts, heroes.most_connected_heroes,
])
def test_top_k_never_sorts_everything(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [
    books.word_count_unicode, logs.access_log_parse, logs.daily_traffic, similarity.similar_movies,
    heroes.hero_degree, weather.weather_monthly_means,
])
def test_hot_paths_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(weather.station_min_temperature(spark, sf001))
    assert "PushedFilters: [IsNotNull(metric), EqualTo(metric,TMIN)" in plan
    assert "ReadSchema: struct<station:string,metric:string,value:int>" in plan


def _brute_moments(rows):
    out = {}
    by_user = {}
    for u, m, r in rows:
        if r is not None:
            by_user.setdefault(u, []).append((m, r))
    for items in by_user.values():
        for (ma, x), (mb, y) in itertools.product(items, items):
            if ma < mb:
                xx, yy, xy, n = out.get((ma, mb), (0, 0, 0, 0))
                out[(ma, mb)] = (xx + x * x, yy + y * y, xy + x * y, n + 1)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pair_moments_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Made-up ratings with repeats, re-ratings, nulls and one heavy user.
    rows = [(rnd.randint(1, 12), rnd.randint(1, 15), rnd.choice([None, 0, 1, 2, 3, 4, 5])) for _ in range(300)]
    rows += [(99, m, rnd.randint(1, 5)) for m in range(1, 16) for _ in range(rnd.randint(1, 3))]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int")
    want = _brute_moments(rows)
    for chunk in (2, 5, 256):
        got = {(a, b): (xx, yy, xy, n) for a, b, xx, yy, xy, n in spark_rows(pair_moments(rating_cells(df), chunk))}
        assert got == want


def test_suggestions_deal_ratings_to_users_once(spark):
    """No join looks up what was seen; a movie rated twice or without a rating is never suggested."""
    from tallyho.plans.raters import suggestions

    rated = [(1, 10, 5), (1, 10, 1), (1, 20, None), (2, 10, 5), (2, 40, 3)]
    ratings = spark.createDataFrame(rated, "user_id long, movie_id long, rating int").withColumn("rated_at", F.timestamp_seconds(F.col("rating")))
    near = spark.createDataFrame([(10, 20, 0.5), (10, 30, 0.5), (40, 50, 1.0)], "movie_id long, neighbour_id long, score double")
    found = suggestions(ratings, near)
    assert "LeftAnti" not in _plan(found)
    assert [tuple(r) for r in found.orderBy("user_id", "rank").collect()] == [
        (1, 1, 30, 1.0), (2, 1, 20, 1.0), (2, 2, 30, 1.0)
    ]
