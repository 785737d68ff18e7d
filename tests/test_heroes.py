import numpy as np
import pytest
from compare import assert_same_rows, duck_rows, spark_rows

from tallyho.operators import graph as G
from tallyho.operators.graph import SearchGraph, bfs_levels, connected_components, distances_from_levels, shortest_route
from tallyho.plans import heroes as H

CASES = [
    (H.hero_degree, H.HERO_DEGREE_SQL, False),
    (H.most_connected_heroes, H.MOST_CONNECTED_HEROES_SQL, True),
    (H.hero_bfs_distances, H.HERO_BFS_DISTANCES_SQL, False),
    (H.hero_bfs_levels, H.HERO_BFS_LEVELS_SQL, False),
    (H.hero_components, H.HERO_COMPONENTS_SQL, False),
    (H.hero_name_gaps, H.HERO_NAME_GAPS_SQL, False),
    (H.hero_degree_distribution, H.HERO_DEGREE_DISTRIBUTION_SQL, False),
    (H.hero_triangles, H.HERO_TRIANGLES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql, ordered):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck, sql), ordered=ordered)


def test_separation_matches_sql(spark, duck, sf001):
    src = duck_rows(duck, "SELECT min(hero_id) FROM (" + H.HERO_BFS_DISTANCES_SQL + ")")[0][0]
    far = duck_rows(duck, "SELECT hero_id FROM (" + H.HERO_BFS_DISTANCES_SQL + ") ORDER BY distance DESC, hero_id LIMIT 1")[0][0]
    for target in (far, src):
        got = spark_rows(H.hero_separation(spark, sf001, source=src, target=target))
        assert_same_rows(got, duck_rows(duck, H.separation_sql(src, target)))


def _graph(spark, folder, lines):
    spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string") \
        .write.parquet(f"{folder}/hero_graph.parquet")


def test_small_graph_distances_and_ways(spark, tmp_dir):
    # Made-up adjacency lines: 1->2, 1->3 (on two lines), 2->4, 3->4, 4->5, 6->7, plus a lone id 8.
    _graph(spark, tmp_dir, ["1 2 ", "1  3", "2 4", "3 4", "4 5", "6 7", "8"])
    dist = dict(spark_rows(H.hero_bfs_distances(spark, tmp_dir, source=1)))
    assert dist == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
    assert spark_rows(H.hero_separation(spark, tmp_dir, source=1, target=4)) == [(2, 2)]
    assert spark_rows(H.hero_separation(spark, tmp_dir, source=1, target=5)) == [(3, 1)]
    assert spark_rows(H.hero_separation(spark, tmp_dir, source=1, target=7)) == []
    assert spark_rows(H.hero_separation(spark, tmp_dir, source=1, target=1)) == [(0, 0)]
    assert dict(spark_rows(H.hero_bfs_distances(spark, tmp_dir, source=1, max_depth=2))) == {1: 0, 2: 1, 3: 1, 4: 2}
    deg = dict(spark_rows(H.hero_degree(spark, tmp_dir)))
    assert deg == {1: 2, 2: 1, 3: 1, 4: 1, 6: 1, 8: 0}
    comps = dict(spark_rows(H.hero_components(spark, tmp_dir)))
    assert comps == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 6, 8: 8}


def test_components_on_a_long_chain(spark, tmp_dir):
    # Made-up chain 40 -> 39 -> ... -> 1 needs label jumps to converge quickly.
    _graph(spark, tmp_dir, [f"{i} {i - 1}" for i in range(40, 1, -1)] + ["100 101"])
    comps = dict(spark_rows(H.hero_components(spark, tmp_dir)))
    assert comps == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def _power_iteration(vertices, edges, d=0.85):
    idx = {v: i for i, v in enumerate(sorted(vertices))}
    n = len(idx)
    out = {}
    for s, t in edges:
        out.setdefault(s, []).append(t)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in vertices if v not in out)
        new += d * dangling / n
        for s, ts in out.items():
            for t in ts:
                new[idx[t]] += d * r[idx[s]] / len(ts)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return {v: r[i] for v, i in idx.items()}


def test_pagerank_matches_power_iteration(spark, duck, sf001):
    got = dict(spark_rows(H.hero_pagerank(spark, sf001)))
    edges = duck_rows(duck, rf"""
        WITH {H._TOKENS_SQL}, {H._ENTRIES_SQL}, {H._EDGES_SQL} SELECT src, dst FROM edges""")
    verts = [v for (v,) in duck_rows(duck, rf"""
        WITH {H._TOKENS_SQL} SELECT DISTINCT CAST(u AS BIGINT) FROM (SELECT unnest(t) AS u FROM toks)""")]
    want = _power_iteration(verts, edges)
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v, r in want.items():
        assert abs(got[v] - r) <= 1e-4 * r


def test_components_of_a_long_falling_chain_take_few_rounds(spark):
    edges = spark.range(1, 600).selectExpr("id AS src", "id - 1 AS dst")
    got = connected_components(spark.range(601).withColumnRenamed("id", "vertex"), edges, max_rounds=14)
    assert {r.vertex: r.component for r in got.collect()} == {**dict.fromkeys(range(600), 0), 600: 600}
    with pytest.raises(RuntimeError):
        connected_components(spark.range(600).withColumnRenamed("id", "vertex"), edges, max_rounds=2)


def test_path_takes_the_smaller_hero(spark, tmp_dir):
    # Made-up graph: 1-5-9 and 1-4-9 are shortest, 4 leads; 8 is never reached.
    lines = [(1, "1 5 4 2"), (2, "5 9 "), (3, "4 9"), (4, "2 3"), (5, "3 9"), (6, "8 1")]
    spark.createDataFrame(lines, "line_no bigint, line string").write.parquet(f"{tmp_dir}/hero_graph.parquet")
    spark.createDataFrame([(1, "ONE"), (9, "NINE")], "hero_id bigint, name string").write.parquet(f"{tmp_dir}/hero_names.parquet")
    path = sorted(spark_rows(H.hero_path(spark, tmp_dir, 1, 9)))
    assert path == [(0, 1, "ONE"), (1, 4, None), (2, 9, "NINE")]
    assert spark_rows(H.hero_path(spark, tmp_dir)) == []
    assert spark_rows(H.hero_path(spark, tmp_dir, 9, 9)) == [(0, 9, "NINE")]
    assert spark_rows(H.hero_path(spark, tmp_dir, 1, 9, max_depth=1)) == []


def test_edges_of_a_hub_are_dealt_to_several_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tallyho.operators import graph

    edges = [(0, v) for v in range(1, 500)] + [(v, v + 500) for v in range(1, 500)] + [(600, 2000)]
    frame, start = spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(0,)], "vertex long")
    plain = set(spark_rows(distances_from_levels(bfs_levels(frame, start))))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # so few rows would otherwise share a task
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    laid_out = SearchGraph(frame, hub_edges=50).edges.where("src = 0")
    spark.conf.set(setting, before)
    assert laid_out.count() == 499 and laid_out.select(F.spark_partition_id()).distinct().count() > 1
    monkeypatch.setattr(graph, "HUB_EDGES", 50)
    assert set(spark_rows(distances_from_levels(bfs_levels(frame, start)))) == plain
    assert max(d for _, d in plain) == 3


def test_a_search_from_both_ends_visits_fewer_vertices(spark):
    """A tree of 1,023 vertices: the way to a leaf is found from the leaf."""
    edges = spark.createDataFrame([(v // 2, v) for v in range(2, 1024)], "src long, dst long")
    ends = [spark.createDataFrame([(v,)], "vertex long") for v in (1, 700, 5000)]
    route = shortest_route(edges, ends[0], ends[1])
    assert route.distance == 9 and spark_rows(route.before_target) == [(350,)] and route.visited < 30
    assert sum(level.count() for level in bfs_levels(edges, ends[0], stop_at=700)) > 1000
    assert shortest_route(edges, ends[0], ends[1], max_depth=8) is None
    assert shortest_route(edges, ends[1], ends[0]) is None and shortest_route(edges, ends[0], ends[2]) is None


def _watch_plans(monkeypatch):
    """Plans of all frames that graph jobs materialise from now on, as they ran."""
    plans, cut = [], G._cut

    def watched(df):
        out = cut(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])
        return out

    monkeypatch.setattr(G, "_cut", watched)
    monkeypatch.setattr(G, "BROADCAST_VERTICES", 0, raising=False)
    return plans


def test_search_sends_no_large_table_to_every_task(spark, tmp_dir, monkeypatch):
    # Made-up adjacency lines; every table counts as large.
    _graph(spark, tmp_dir, ["1 2 3", "2 4", "3 4 1", "4 5"])
    plans = _watch_plans(monkeypatch)
    assert dict(spark_rows(H.hero_bfs_distances(spark, tmp_dir, source=1))) == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
    assert any("SortMergeJoin" in plan for plan in plans) and not any("BroadcastHashJoin" in plan for plan in plans)


def test_level_sizes_of_a_large_search(spark, tmp_dir, monkeypatch):
    # Made-up adjacency lines; every table counts as large.
    _graph(spark, tmp_dir, ["1 2 3", "2 4 1", "3 4", "4 5 6"])
    plans = _watch_plans(monkeypatch)
    assert dict(spark_rows(H.hero_bfs_levels(spark, tmp_dir, source=1))) == {0: 1, 1: 2, 2: 1, 3: 2}
    assert not any("BroadcastHashJoin" in plan for plan in plans)


def test_pagerank_keeps_edges_in_place(spark, monkeypatch):
    from tallyho.operators import graph

    cut, plans = graph._cut, []
    monkeypatch.setattr(graph, "_cut", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2)], "src bigint, dst bigint")
    ranks = {r[0]: r[1] for r in graph.pagerank(spark.range(1, 4).toDF("vertex"), edges).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-6 and ranks[2] > ranks[1]
    assert "InMemoryTableScan" in plans[-1]
