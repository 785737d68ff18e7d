import os

import pytest
from compare import assert_same_rows, duck_rows, spark_rows
from pyspark.sql import functions as F

from tallyho.operators.pairs import item_similarity, pair_moments, rating_cells, rows_of_users
from tallyho.plans import similarity as S


def test_pair_moments_match_sql(spark, duck, sf001):
    assert_same_rows(spark_rows(S.movie_pair_moments(spark, sf001)), duck_rows(duck, S.MOVIE_PAIR_MOMENTS_SQL))


def test_pair_moments_with_tiny_slices_match_sql(spark, duck, sf001):
    # Slicing every user into many pieces must not change any sum.
    assert_same_rows(spark_rows(S.movie_pair_moments(spark, sf001, chunk=3)), duck_rows(duck, S.MOVIE_PAIR_MOMENTS_SQL))


def test_similarity_pairs_match_sql(spark, duck, sf001, tmp_dir):
    got = S.movie_similarity_pairs(spark, sf001, path=f"{tmp_dir}/pairs")
    assert_same_rows(spark_rows(got), duck_rows(duck, S.MOVIE_SIMILARITY_PAIRS_SQL))


def test_neighbours_match_sql(spark, duck, sf001, tmp_dir):
    got = S.movie_neighbours(spark, sf001, path=f"{tmp_dir}/nb")
    assert_same_rows(spark_rows(got), duck_rows(duck, S.MOVIE_NEIGHBOURS_SQL))


@pytest.mark.parametrize("strict", [False, True])
def test_similar_movies_match_sql(spark, duck, sf001, strict):
    params = dict(min_score=0.5, min_pairs=5, k=10)
    got = S.similar_movies(spark, sf001, strict=strict, **params)
    want = duck_rows(duck, S.similar_movies_sql(strict=strict, **params))
    assert len(want) > 0
    assert_same_rows(spark_rows(got), want, ordered=True)


def test_similar_movies_from_saved_pairs(spark, sf001, tmp_dir):
    path = f"{tmp_dir}/pairs"
    S.movie_similarity_pairs(spark, sf001, path=path)
    direct = spark_rows(S.similar_movies(spark, sf001, min_score=0.5, min_pairs=5, k=10))
    looked_up = spark_rows(S.similar_movies(spark, sf001, min_score=0.5, min_pairs=5, k=10, pairs_path=path))
    assert_same_rows(looked_up, direct, ordered=True)


def test_default_presets_match_sql(spark, duck, sf001):
    assert_same_rows(spark_rows(S.similar_movies(spark, sf001)), duck_rows(duck, S.SIMILAR_MOVIES_SQL), ordered=True)
    assert_same_rows(spark_rows(S.similar_movies_strict(spark, sf001)),
                     duck_rows(duck, S.SIMILAR_MOVIES_STRICT_SQL), ordered=True)


def test_cosine_small_cases(spark):
    # Made-up ratings: two users rate A=1 and B=2 as (3, 4) and (4, 3); a third rates only A.
    # User 9 rates C and D with 0 twice (a repeated row), which scores 0.
    ratings = spark.createDataFrame(
        [(1, 1, 3), (1, 2, 4), (2, 1, 4), (2, 2, 3), (3, 1, 5), (9, 3, 0), (9, 3, 0), (9, 4, 0), (5, 1, None)],
        "user_id bigint, movie_id bigint, rating int",
    )
    got = {(a, b): (round(s, 6), n) for a, b, s, n in spark_rows(item_similarity(rating_cells(ratings)))}
    assert got == {(1, 2): (0.96, 2), (3, 4): (0.0, 2)}


def test_threshold_edges(spark, tmp_dir):
    # Made-up ratings: movie 1 and 2 share exactly 3 raters with identical ratings (score 1).
    rows = [(u, m, 4, ) for u in (1, 2, 3) for m in (1, 2)]
    spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int") \
        .withColumn("rated_at", F.current_timestamp()).write.parquet(f"{tmp_dir}/ratings.parquet")
    spark.createDataFrame([(1, "A", 2000, "x"), (2, "B", 2001, "y")],
                          "movie_id bigint, title string, release_year int, genres string") \
        .write.parquet(f"{tmp_dir}/movies.parquet")
    inclusive = spark_rows(S.similar_movies(spark, tmp_dir, movie_id=1, min_score=0.9, min_pairs=3))
    strict = spark_rows(S.similar_movies_strict(spark, tmp_dir, movie_id=1, min_score=0.9, min_pairs=3))
    assert inclusive == [(1, 2, "B", 1.0, 3)]
    assert strict == []


def test_export_round_trip_and_refuses_existing(spark, sf0001, tmp_dir):
    folder = f"{tmp_dir}/export"
    back = S.movie_similarity_export(spark, sf0001, folder=folder, sep=".")
    original = S.similarity_pairs(spark.read.parquet(f"{sf0001}/ratings.parquet"))
    assert_same_rows(spark_rows(back), spark_rows(original))
    before = sorted(os.listdir(folder))
    with pytest.raises(Exception):
        S.movie_similarity_export(spark, sf0001, folder=folder)
    assert sorted(os.listdir(folder)) == before


def test_support_pruning_keeps_every_qualifying_pair(spark):
    from tallyho.operators.pairs import cells_with_possible_support, with_user_degree

    # Made-up ratings: movie 3 is rated once, movie 1 and 2 share three raters, one of them twice.
    ratings = spark.createDataFrame(
        [(1, 1, 4), (1, 1, 4), (1, 2, 5), (2, 1, 3), (2, 2, 3), (3, 1, 2), (3, 2, 1), (3, 3, 5)],
        "user_id bigint, movie_id bigint, rating int",
    )
    cells = rating_cells(ratings, with_degree=False)
    full = {(a, b): n for a, b, _, n in spark_rows(item_similarity(with_user_degree(cells)))}
    for min_pairs in (1, 2, 3, 4, 5):
        pruned = {(a, b): n for a, b, _, n in
                  spark_rows(item_similarity(with_user_degree(cells_with_possible_support(cells, min_pairs))))}
        assert {k: v for k, v in full.items() if v >= min_pairs} == {k: v for k, v in pruned.items() if v >= min_pairs}


def test_only_raters_of_the_movie_are_shuffled(spark):
    ratings = spark.range(50_000).selectExpr("id % 5000 AS user_id", "id % 77 AS movie_id", "3 AS rating")
    raters = ratings.where("movie_id = 5 AND user_id < 40")
    kept = rows_of_users(ratings, raters)
    wanted = {r.user_id for r in raters.select("user_id").distinct().collect()}
    found = {r.user_id: r["count"] for r in kept.groupBy("user_id").count().collect()}
    assert wanted <= set(found) and len(found) < len(wanted) + 5 and set(found.values()) == {10}
    plan = rating_cells(kept, with_degree=False)._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[plan.index("Exchange hashpartitioning(user") :]
    assert "BroadcastHashJoin" in shuffled and "getbit" in shuffled.lower()


def test_largest_baskets_are_looked_up_and_not_paired(spark, tmp_dir, monkeypatch):
    import collections
    import itertools
    import random

    from tallyho.plans import spend

    rnd = random.Random(5)
    # Made-up purchases: two customers buy everything, others a few things.
    baskets = {1: set(range(40)), 2: set(range(40))} | {c: set(rnd.sample(range(40), 6)) for c in range(3, 60)}
    spark.createDataFrame(
        [(c, i, 1.0) for c, items in baskets.items() for i in items], "customer_id bigint, item_id bigint, amount double"
    ).write.parquet(f"{tmp_dir}/purchases.parquet")
    paired = []
    monkeypatch.setattr(spend, "pair_moments", lambda cells, **how: paired.append(cells) or pair_moments(cells, **how))
    for least in (1, 3, 4):
        found = {(r[0], r[1]): r[2] for r in spend.items_bought_together(spark, tmp_dir, least).collect()}
        wanted = collections.Counter(p for items in baskets.values() for p in itertools.permutations(items, 2))
        assert found == {pair: n for pair, n in wanted.items() if n >= least}
    assert paired[-1].where("user IN (1, 2)").isEmpty()


def test_pairs_are_dealt_to_as_many_tasks_as_the_ratings_need(spark, sf001, monkeypatch):
    from tallyho.operators import pairs

    monkeypatch.setattr(pairs, "BYTES_PER_TASK", 20_000)
    stored = spark.read.parquet(f"{sf001}/ratings.parquet").select("user_id", "movie_id", "rating")
    tasks = pairs.tasks_for(stored)
    assert tasks > 8
    plan = pairs.pair_moments(pairs.rating_cells(stored, tasks=tasks), tasks=tasks)._jdf.queryExecution().executedPlan().toString()
    assert f", {tasks})" in plan and "REPARTITION_BY_NUM" in plan


def test_neighbours_work_out_each_pair_once(spark):
    pairs = spark.createDataFrame([(1, 2, 0.9, 60), (1, 3, 0.8, 50), (2, 3, 1.0, 49)], "movie_a bigint, movie_b bigint, score double, num_pairs bigint")
    table = S.neighbour_table(pairs)
    assert sorted(map(tuple, table.select("movie_id", "rank", "neighbour_id").collect())) == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (3, 1, 1)]
    assert "Union" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_exported_pairs_are_dealt_like_all_pairs(spark, sf001, monkeypatch):
    from tallyho.operators import pairs

    monkeypatch.setattr(pairs, "BYTES_PER_TASK", 20_000)
    plan = S.similarity_pairs(spark.read.parquet(f"{sf001}/ratings.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_shuffles_get_more_tasks_only_while_they_are_asked_for(spark):
    from tallyho.session import at_least_partitions

    name = "spark.sql.shuffle.partitions"
    usual = int(spark.conf.get(name))
    with pytest.raises(ValueError), at_least_partitions(spark, usual + 5):
        assert int(spark.conf.get(name)) == usual + 5
        with at_least_partitions(spark, 1):
            assert int(spark.conf.get(name)) == usual + 5
        raise ValueError
    assert int(spark.conf.get(name)) == usual


def test_export_deals_pairs_by_the_size_of_the_ratings(spark, sf001, monkeypatch):
    asked = []
    monkeypatch.setattr(S, "_tasks", lambda *_: 13)
    monkeypatch.setattr(S, "export_pairs", lambda pairs, folder, sep: asked.append(spark.conf.get("spark.sql.shuffle.partitions")))
    monkeypatch.setattr(S, "read_exported_pairs", lambda *_: None)
    S.movie_similarity_export(spark, sf001)
    assert asked == ["13"]
