"""Hero co-appearance graph: degrees, most connected heroes, degrees of
separation, BFS levels, components, PageRank and naming gaps.

The graph is read from adjacency lines (``hero_graph.line``): the first id
of a line is a hero and each later id an edge from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.graph import (
    adjacency_degrees,
    adjacency_entries,
    adjacency_tokens,
    adjacency_vertices,
    bfs_levels,
    connected_components,
    distances_from_levels,
    pagerank,
    shortest_path,
    shortest_route,
    simple_edges,
    triangle_counts,
)
from tallyho.operators.ranking import top_k
from tallyho.sources.tables import read_table

#: Token list of each line, in SQL (shared by the checks below).
_TOKENS_SQL = r"""toks AS (SELECT list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '') AS t FROM hero_graph)"""
_ENTRIES_SQL = r"""entries AS (SELECT CAST(t[1] AS BIGINT) AS src, CAST(u AS BIGINT) AS dst
                   FROM (SELECT t, unnest(t[2:]) AS u FROM toks))"""
_EDGES_SQL = r"""edges AS (SELECT DISTINCT src, dst FROM entries WHERE src <> dst)"""


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "hero_graph").select("line")


def _smallest_first_token(lines: DataFrame) -> DataFrame:
    firsts = lines.select(F.get(adjacency_tokens("line"), 0).try_cast("bigint").alias("vertex"))
    return firsts.agg(F.min("vertex").alias("vertex")).where(F.col("vertex").isNotNull())


def _source(spark: SparkSession, lines: DataFrame, vertices: DataFrame, source: int | None) -> DataFrame:
    """One-row ``vertex`` DataFrame for the source, empty if it is not a token."""
    if source is None:
        return _smallest_first_token(lines)
    return vertices.where(F.col("vertex") == F.lit(source))


# --- hero_degree / most_connected_heroes ------------------------------------------------

HERO_DEGREE_SQL = rf"""
WITH {_TOKENS_SQL}
SELECT CAST(t[1] AS BIGINT) AS hero_id, CAST(sum(len(t) - 1) AS BIGINT) AS degree
FROM toks WHERE len(t) > 0 GROUP BY 1
"""


def hero_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Neighbour entries per hero over all of its lines; trailing spaces add nothing."""
    deg = adjacency_degrees(_lines(spark, tables))
    return deg.select(F.col("vertex").alias("hero_id"), "degree")


MOST_CONNECTED_HEROES_SQL = rf"""
WITH d AS ({HERO_DEGREE_SQL}),
t AS (SELECT d.hero_id, n.name, d.degree FROM d JOIN hero_names n USING (hero_id)
      ORDER BY degree DESC, hero_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, hero_id) AS INT) AS rank, hero_id, name, degree
FROM t ORDER BY rank
"""


def most_connected_heroes(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` named heroes with the highest degree, ties to the smaller id."""
    deg = hero_degree(spark, tables)
    names = read_table(spark, tables, "hero_names").select("hero_id", "name")
    named = deg.join(names, "hero_id")
    best = top_k(named, [F.desc("degree"), F.asc("hero_id")], k)
    return best.select("rank", "hero_id", "name", "degree").orderBy("rank")


# --- hero_bfs_distances / hero_bfs_levels -------------------------------------------------


def bfs_sql(source_sql: str = "(SELECT min(CAST(t[1] AS BIGINT)) FROM toks WHERE len(t) > 0)", max_depth: int = 10) -> str:
    """Hop distances from a source, as a depth-bounded recursive query."""
    return rf"""
WITH RECURSIVE {_TOKENS_SQL}, {_ENTRIES_SQL}, {_EDGES_SQL},
verts AS (SELECT DISTINCT CAST(u AS BIGINT) AS v FROM (SELECT unnest(t) AS u FROM toks)),
bfs(v, d) AS (SELECT v, 0 FROM verts WHERE v = {source_sql}
              UNION SELECT edges.dst, bfs.d + 1 FROM bfs JOIN edges ON edges.src = bfs.v WHERE bfs.d < {max_depth})
SELECT v AS hero_id, CAST(min(d) AS INT) AS distance FROM bfs GROUP BY v
"""


HERO_BFS_DISTANCES_SQL = bfs_sql()


def hero_distances(spark: SparkSession, tables: str, source: int | None = None, max_depth: int = 10) -> list[DataFrame]:
    lines = _lines(spark, tables)
    vertices = adjacency_vertices(lines)
    edges = simple_edges(adjacency_entries(lines))
    return bfs_levels(edges, _source(spark, lines, vertices, source), max_depth)


def _empty_distances(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "hero_id bigint, distance int")


def hero_bfs_distances(spark: SparkSession, tables: str, source: int | None = None, max_depth: int = 10) -> DataFrame:
    """Fewest hops from ``source`` (default: smallest first id) to each hero within ``max_depth``."""
    levels = hero_distances(spark, tables, source, max_depth)
    out = distances_from_levels(levels, "hero_id")
    return out if out is not None else _empty_distances(spark)


HERO_BFS_LEVELS_SQL = f"""
SELECT distance, count(*) AS n_heroes FROM ({HERO_BFS_DISTANCES_SQL}) GROUP BY distance
"""


def hero_bfs_levels(spark: SparkSession, tables: str, source: int | None = None, max_depth: int = 10) -> DataFrame:
    """Heroes first reached at each hop distance."""
    dist = hero_bfs_distances(spark, tables, source, max_depth)
    return dist.groupBy("distance").agg(F.count(F.lit(1)).alias("n_heroes"))


# --- hero_separation ----------------------------------------------------------------------


def separation_sql(source: int, target: int, max_depth: int = 10) -> str:
    return rf"""
WITH b AS ({bfs_sql(str(source), max_depth)}),
{_TOKENS_SQL}, {_ENTRIES_SQL},
t AS (SELECT distance FROM b WHERE hero_id = {target})
SELECT t.distance,
       CASE WHEN t.distance = 0 THEN 0 ELSE
         (SELECT count(*) FROM entries e JOIN b ON b.hero_id = e.src
          WHERE e.dst = {target} AND b.distance = t.distance - 1) END AS ways
FROM t
"""


def _largest_first_token(lines: DataFrame) -> DataFrame:
    firsts = lines.select(F.get(adjacency_tokens("line"), 0).try_cast("bigint").alias("vertex"))
    return firsts.agg(F.max("vertex").alias("vertex"))


def hero_separation(
    spark: SparkSession, tables: str, source: int | None = None, target: int | None = None, max_depth: int = 10
) -> DataFrame:
    """Hops from ``source`` to ``target`` and the edge entries that first reach it.

    ``ways`` counts adjacency entries (repeats included) from heroes at
    distance d-1 to the target; it does not count shortest paths.  Both ends
    are searched from, until the searches meet.  No row
    when the target is not reached within ``max_depth``; ``(0, 0)`` when the
    source is the target.  Defaults: smallest and largest first ids.
    """
    lines = _lines(spark, tables)
    if source is None:
        source = _smallest_first_token(lines).first()[0]
    if target is None:
        target = _largest_first_token(lines).first()[0]
    empty = spark.createDataFrame([], "distance int, ways bigint")
    if source is None or target is None:
        return empty
    vertices = adjacency_vertices(lines)
    entries = adjacency_entries(lines)
    ends = [_source(spark, lines, vertices, end) for end in (source, target)]
    route = shortest_route(simple_edges(entries), *ends, max_depth)
    if route is None:
        return empty
    d = route.distance
    if d == 0:
        return spark.createDataFrame([(0, 0)], "distance int, ways bigint")
    hits = entries.where(F.col("dst") == F.lit(target)).join(route.before_target.withColumnRenamed("vertex", "src"), "src")
    return hits.agg(F.count(F.lit(1)).alias("ways")).select(F.lit(d).cast("int").alias("distance"), "ways")


# --- hero_components ------------------------------------------------------------------------

HERO_COMPONENTS_SQL = rf"""
WITH RECURSIVE {_TOKENS_SQL}, {_ENTRIES_SQL},
verts AS (SELECT DISTINCT CAST(u AS BIGINT) AS v FROM (SELECT unnest(t) AS u FROM toks)),
und AS (SELECT src AS a, dst AS b FROM entries WHERE src <> dst UNION SELECT dst, src FROM entries WHERE src <> dst),
reach(v, r) AS (SELECT v, v FROM verts UNION SELECT reach.v, und.b FROM reach JOIN und ON und.a = reach.r)
SELECT v AS hero_id, min(r) AS component FROM reach GROUP BY v
"""


def hero_components(spark: SparkSession, tables: str) -> DataFrame:
    """Each hero id with the smallest id of its undirected connected component."""
    lines = _lines(spark, tables)
    comps = connected_components(adjacency_vertices(lines), simple_edges(adjacency_entries(lines)))
    return comps.select(F.col("vertex").alias("hero_id"), "component")


# --- hero_pagerank ------------------------------------------------------------------------------


def hero_pagerank(spark: SparkSession, tables: str, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """PageRank (damping 0.85) over distinct directed hero edges."""
    lines = _lines(spark, tables)
    ranks = pagerank(adjacency_vertices(lines), simple_edges(adjacency_entries(lines)), damping, tol)
    return ranks.select(F.col("vertex").alias("hero_id"), "rank")


# --- hero_name_gaps ------------------------------------------------------------------------------

HERO_NAME_GAPS_SQL = rf"""
WITH {_TOKENS_SQL},
verts AS (SELECT DISTINCT CAST(u AS BIGINT) AS v FROM (SELECT unnest(t) AS u FROM toks))
SELECT v AS hero_id, 'unnamed' AS issue FROM verts WHERE v NOT IN (SELECT hero_id FROM hero_names)
UNION ALL
SELECT hero_id, 'not_in_graph' FROM hero_names WHERE hero_id NOT IN (SELECT v FROM verts)
"""


def hero_name_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Graph ids without a name row, and named ids that never appear in the graph."""
    graph_ids = adjacency_vertices(_lines(spark, tables)).select(F.col("vertex").alias("hero_id"))
    named = read_table(spark, tables, "hero_names").select("hero_id")
    unnamed = graph_ids.join(named, "hero_id", "left_anti").withColumn("issue", F.lit("unnamed"))
    absent = named.join(graph_ids, "hero_id", "left_anti").withColumn("issue", F.lit("not_in_graph"))
    return unnamed.unionByName(absent)


# --- hero_degree_distribution -----------------------------------------------------------------

HERO_DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*) AS heroes FROM ({HERO_DEGREE_SQL}) GROUP BY degree
"""


def hero_degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """How many heroes have each degree (neighbour entries over all their lines)."""
    deg = hero_degree(spark, tables)
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("heroes"))


# --- hero_path ------------------------------------------------------------------------------------


def hero_path(
    spark: SparkSession, tables: str, source: int | None = None, target: int | None = None, max_depth: int = 10
) -> DataFrame:
    """``step, hero_id, name`` along a shortest chain from ``source`` to ``target``.

    Of equally short chains, the one with the smaller id where they first
    differ.  No rows when none has at most ``max_depth`` edges.  Defaults:
    smallest and largest first ids.
    """
    lines = _lines(spark, tables)
    source = _smallest_first_token(lines).first()[0] if source is None and not lines.isEmpty() else source
    target = _largest_first_token(lines).first()[0] if target is None else target
    steps = []
    if source is not None and target is not None:
        edges = simple_edges(adjacency_entries(lines))
        start = _source(spark, lines, adjacency_vertices(lines), source)
        steps = shortest_path(edges, bfs_levels(edges, start, max_depth, stop_at=target), target)
    path = spark.createDataFrame(list(enumerate(steps)), "step int, hero_id bigint")
    names = read_table(spark, tables, "hero_names").where(F.col("hero_id").isin(steps)).select("hero_id", "name")
    return path.join(names, "hero_id", "left").select("step", "hero_id", "name")


# --- hero_triangles ---------------------------------------------------------------------------------

HERO_TRIANGLES_SQL = rf"""
WITH {_TOKENS_SQL}, {_ENTRIES_SQL},
verts AS (SELECT DISTINCT CAST(u AS BIGINT) AS v FROM (SELECT unnest(t) AS u FROM toks)),
und AS (SELECT src AS a, dst AS b FROM entries WHERE src <> dst UNION SELECT dst, src FROM entries WHERE src <> dst),
deg AS (SELECT a, count(*) AS neighbours FROM und GROUP BY a),
tri AS (SELECT x.a, count(*) AS triangles
        FROM und x JOIN und y ON y.a = x.a AND x.b < y.b JOIN und z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT v AS hero_id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM verts LEFT JOIN deg ON deg.a = v LEFT JOIN tri ON tri.a = v
"""


def hero_triangles(spark: SparkSession, tables: str) -> DataFrame:
    """Per hero, its distinct neighbours and how many pairs of them are linked."""
    lines = _lines(spark, tables)
    counts = triangle_counts(adjacency_vertices(lines), simple_edges(adjacency_entries(lines)))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return counts.select(
        F.col("vertex").alias("hero_id"), "neighbours", "triangles",
        F.when(F.col("neighbours") > 1, F.col("triangles") / pairs).alias("clustering"),
    )
