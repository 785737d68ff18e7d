"""Graph operators on edge tables: degree, breadth-first search, connected
components and PageRank.

Graphs arrive as adjacency text: each line is a vertex id followed by
neighbour ids, a vertex may span several lines, and edges run from the
first id to each later one.  :func:`adjacency_entries` turns lines into one
row per neighbour entry, keeping repeats; the iterative algorithms work on
de-duplicated edges.

Iterative jobs keep their loop on the driver but move only DataFrames
through it: every round is a join plus an aggregate, its result is
checkpointed into the session's shared folder (cutting the lineage and
surviving executor loss), and the only values that reach the driver are
counts and a convergence measure.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.session import shared_dir

#: White-space runs separate the ids of an adjacency line.
TOKEN_SEPARATORS = r"\s+"
#: White space at either end of a line.
EDGE_SPACE = r"^\s+|\s+$"


def adjacency_tokens(line: Column | str) -> Column:
    """The id texts of one adjacency line as ``array<string>``; no empty tokens.

    Surrounding white space is stripped before splitting on white-space
    runs, so no element is empty; a blank line gives an empty array.  Ids
    are cast after exploding, which keeps the work in generated code.
    """
    c = F.col(line) if isinstance(line, str) else line
    stripped = F.regexp_replace(c, EDGE_SPACE, "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, TOKEN_SEPARATORS))


def _id(token: Column) -> Column:
    return token.try_cast("bigint")


def adjacency_entries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``src, dst``: one row per neighbour entry (repeats and self-entries kept)."""
    toks = lines.select(adjacency_tokens(line_col).alias("t")).where(F.size("t") > 1)
    pairs = toks.select(F.get("t", 0).alias("src"), F.explode(F.slice("t", 2, 1 << 30)).alias("dst"))
    return pairs.select(_id(F.col("src")).alias("src"), _id(F.col("dst")).alias("dst"))


def adjacency_vertices(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``vertex``: every distinct id on any line, including lone ids."""
    toks = lines.select(F.explode(adjacency_tokens(line_col)).alias("token"))
    return toks.select(_id(F.col("token")).alias("vertex")).where(F.col("vertex").isNotNull()).distinct()


def adjacency_degrees(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``vertex, degree``: neighbour entries summed over every line a vertex starts."""
    toks = lines.select(adjacency_tokens(line_col).alias("t")).where(F.size("t") > 0)
    first = _id(F.get("t", 0))
    return toks.groupBy(first.alias("vertex")).agg(F.sum(F.size("t") - 1).cast("bigint").alias("degree"))


def simple_edges(entries: DataFrame) -> DataFrame:
    """Distinct directed edges without self-loops."""
    return entries.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Vertices that are sent whole to every task at most; more are shuffled.
BROADCAST_VERTICES = 100_000


def _by_size(vertices: DataFrame, size: int) -> DataFrame:
    """``vertices`` with the join that suits their number.

    Spark judges edges by the size of the text they were read from, far too
    low, and would send a large graph through the driver to every task.
    """
    return vertices.hint("broadcast" if size <= BROADCAST_VERTICES else "merge")


#: A vertex with more edges is a hub, whose edges are dealt to several tasks.
HUB_EDGES = 100_000


class SearchGraph:
    """Distinct ``src, dst`` edges laid out for many small lookups by source.

    The edges are written once, partitioned by source and *slice*.  A hub has
    a slice for every ``hub_edges`` edges, any other vertex one, so no task holds
    all edges of a hub.  A frontier is copied to the slices of its hubs; hubs
    are at most one in ``hub_edges`` edges, a small table.
    """

    def __init__(self, edges: DataFrame, hub_edges: int | None = None):
        hub_edges = hub_edges or HUB_EDGES
        edges = _cut(edges.select("src", "dst"))
        degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hub_edges)
        hubs = _cut(degrees.select("src", F.ceil(F.col("n") / hub_edges).cast("int").alias("slices")))
        self.hubs = None if hubs.isEmpty() else hubs
        if self.hubs is None:
            self.edges = _cut(edges.repartition("src"))
        else:
            own_slice = F.pmod(F.xxhash64("dst"), F.coalesce("slices", F.lit(1))).cast("int")
            sliced = edges.join(F.broadcast(hubs), "src", "left").select("src", own_slice.alias("slice"), "dst")
            self.edges = _cut(sliced.repartition("src", "slice"))

    def neighbours(self, frontier: DataFrame, size: int) -> DataFrame:
        """``vertex``, with repeats: where the edges of a frontier's ``size`` vertices lead."""
        starts, keys = frontier.select(F.col("vertex").alias("src")), ["src"]
        if self.hubs is not None:
            slices = F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)
            starts = starts.join(F.broadcast(self.hubs), "src", "left").select("src", F.explode(slices).alias("slice"))
            keys = ["src", "slice"]
        return _by_size(starts, size).join(self.edges, keys).select(F.col("dst").alias("vertex"))

    def unseen(self, frontier: DataFrame, size: int, seen: DataFrame, visited: int) -> DataFrame:
        """The distinct neighbours of a frontier that are not among the ``visited`` vertices of ``seen``."""
        return self.neighbours(frontier, size).distinct().join(_by_size(seen, visited), "vertex", "left_anti")


def bfs_levels(
    edges: DataFrame, source: DataFrame, max_depth: int = 10, stop_at: int | None = None
) -> list[DataFrame]:
    """Frontiers of a breadth-first search: element d holds ``vertex`` at distance d.

    ``edges`` are distinct ``src, dst`` rows; ``source`` is a DataFrame of
    at most one ``vertex`` row (empty when the source does not exist).  Each
    level joins only the current frontier to the edges, removes every vertex
    already reached, and is checkpointed.  The search stops at an empty
    frontier, at ``max_depth``, or once ``stop_at`` is reached.
    """
    frontier = _cut(source.select("vertex"))
    size, found = _level_stats(frontier, stop_at)
    if size == 0:
        return []
    graph = SearchGraph(edges)
    levels = [frontier]
    seen, visited = frontier, size
    for _ in range(max_depth):
        if found:
            break
        new = _cut(graph.unseen(frontier, size, seen, visited))
        size, found = _level_stats(new, stop_at)
        if size == 0:
            break
        visited += size
        levels.append(new)
        seen = seen.unionByName(new)
        frontier = new
    return levels


class Route(NamedTuple):
    """How a search from both ends met."""

    distance: int
    #: ``vertex``: those one step before the target on a shortest path; None if the distance is 0.
    before_target: DataFrame | None
    #: Vertices reached from either end.
    visited: int


def shortest_route(edges: DataFrame, source: DataFrame, target: DataFrame, max_depth: int = 10) -> Route | None:
    """Search from ``source`` and ``target`` (one ``vertex`` row each, or none) until the frontiers meet.

    The smaller frontier is expanded each time, against the edges if it is
    the target's, so hubs far from both ends are mostly never reached.  None if
    there is no route of at most ``max_depth`` edges.
    """
    levels = [[_cut(source.select("vertex"))], [_cut(target.select("vertex"))]]
    sizes = [side[0].count() for side in levels]
    seen, visited = [side[0] for side in levels], [*sizes]
    if 0 in sizes:
        return None
    if not levels[0][0].join(levels[1][0], "vertex").isEmpty():
        return Route(0, None, sum(visited))
    edges = _cut(edges.select("src", "dst"))
    graphs: list[SearchGraph | None] = [None, None]
    for distance in range(1, max_depth + 1):
        side = int(sizes[1] < sizes[0])
        if graphs[side] is None:
            graphs[side] = SearchGraph(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")) if side else edges)
        new = _cut(graphs[side].unseen(levels[side][-1], sizes[side], seen[side], visited[side]))
        sizes[side] = new.count()
        if sizes[side] == 0:
            return None
        visited[side] += sizes[side]
        levels[side].append(new)
        seen[side] = seen[side].unionByName(new)
        met = _cut(_by_size(new, sizes[side]).join(levels[1 - side][-1], "vertex"))
        if not met.isEmpty():
            return Route(distance, _before_target(edges, levels, met), sum(visited))
    return None


def _before_target(edges: DataFrame, levels: list[list[DataFrame]], met: DataFrame) -> DataFrame:
    """Follow shortest paths from where the frontiers met to one step before the target."""
    forward, backward = levels
    if len(backward) == 1:
        return forward[-2]
    for closer in reversed(backward[1:-1]):
        onward = edges.join(met.select(F.col("vertex").alias("src")), "src").select(F.col("dst").alias("vertex"))
        met = closer.join(onward, "vertex", "left_semi")
    return met


def _level_stats(level: DataFrame, stop_at: int | None) -> tuple[int, bool]:
    """Size of a BFS level and whether it holds ``stop_at``, in one aggregate."""
    target = F.lit(stop_at if stop_at is not None else None).cast("bigint")
    row = level.agg(
        F.count(F.lit(1)).alias("n"), F.max((F.col("vertex") == target).cast("int")).alias("hit")
    ).first()
    return row["n"], bool(row["hit"])


def distances_from_levels(levels: list[DataFrame], vertex_col: str = "vertex") -> DataFrame | None:
    """Stack BFS frontiers into ``vertex, distance``."""
    out = None
    for d, level in enumerate(levels):
        part = level.select(F.col("vertex").alias(vertex_col), F.lit(d).cast("int").alias("distance"))
        out = part if out is None else out.unionByName(part)
    return out


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``vertex, component``: the smallest vertex id of each undirected component.

    Star contraction: each round first links every vertex's larger neighbours
    to its smallest neighbour, then links its smaller neighbours to the
    smallest of them.  Components shrink to stars around their smallest
    vertex in a number of rounds that grows with the logarithm of their size,
    whatever their shape.  The edges never outnumber those of the input, and
    a round aggregates minima before it joins them, so a vertex with very
    many neighbours is no burden to one task.  Raises ``RuntimeError`` if the
    edges still change after ``max_rounds``.
    """
    links = _cut(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct()
    )
    state = _edge_state(links)
    for _ in range(max_rounds):
        if state[0] == 0:
            break
        links = _cut(_small_star(_large_star(links)))
        state, before = _edge_state(links), state
        if state == before:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    return vertices.select("vertex").join(
        links.select(F.col("high").alias("vertex"), "low"), "vertex", "left"
    ).select("vertex", F.coalesce("low", "vertex").alias("component"))


def _edge_state(links: DataFrame) -> tuple[int, int]:
    """Number of edges and an order-free checksum; equal for equal edge sets."""
    row = links.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("sum")
    ).first()
    return row["n"], int(row["sum"] or 0)


def _large_star(links: DataFrame) -> DataFrame:
    """Each vertex hands its larger neighbours on to the smallest vertex near it."""
    both = links.select(F.col("high").alias("v"), F.col("low").alias("near")).unionByName(
        links.select(F.col("low").alias("v"), F.col("high").alias("near"))
    )
    least = both.groupBy("v").agg(F.min("near").alias("near")).select("v", F.least("v", "near").alias("least"))
    least = least.hint("rebalance")  # dealt anew, so that the join may split the edges of one vertex
    return links.select(F.col("low").alias("v"), "high").join(least, "v").select(
        "high", F.col("least").alias("low")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each vertex links its smaller neighbours, and itself, to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least.hint("rebalance"), "high").where(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low")
    )
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def pagerank(
    vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_iter: int = 300
) -> DataFrame:
    """``vertex, rank``: the PageRank vector, summing to 1.

    Each vertex keeps ``(1 - damping) / N`` and receives ``damping`` times
    the rank flowing in along its in-edges; a vertex without out-edges
    spreads its rank evenly over all N vertices.  Power iteration stops when
    no rank changes by more than ``tol`` relative to its value; as each round
    shrinks the error by the damping factor, the remaining error is then
    about ``tol * damping / (1 - damping)`` relative.  The only
    values that reach the driver per round are the dangling mass and the
    largest relative change.
    """
    edges = edges.select("src", "dst")
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weighted = _cut(
        edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w"))
    )
    # Kept where the joins below need them, so that a round moves ranks and no edges.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = weighted.repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    flagged = vertices.select("vertex").join(
        out_deg.select(F.col("src").alias("vertex"), F.lit(False).alias("has_out")), "vertex", "left"
    ).select("vertex", F.col("has_out").isNull().alias("dangling"))
    flagged = _cut(flagged)
    n = flagged.count()
    if n == 0:
        return flagged.select("vertex", F.lit(0.0).alias("rank"))
    ranks = _cut(flagged.select("vertex", "dangling", F.lit(1.0 / n).alias("rank")))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        inflow = weighted.join(ranks.select(F.col("vertex").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("vertex")
        ).agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        spread = damping * dangling_mass / n
        new = ranks.select("vertex", "dangling", F.col("rank").alias("old")).join(inflow, "vertex", "left").select(
            "vertex", "dangling", "old",
            (F.lit(base + spread) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
        )
        new = _cut(new)
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        ranks = new.drop("old")
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["change"] is None or stats["change"] < tol:
            break
    weighted.unpersist()
    return ranks.select("vertex", "rank")


def shortest_path(edges: DataFrame, levels: list[DataFrame], target: int) -> list[int]:
    """Vertices of one shortest path to ``target``, given the :func:`bfs_levels` that reach it.

    Of several, the one with the smaller vertex where they first differ; an
    empty list if the last level does not hold ``target``.  Only the vertices
    of the path itself, one for each level, come to the driver.
    """
    if not levels or levels[-1].where(F.col("vertex") == target).isEmpty():
        return []
    # Backwards: the vertices of each level from which the target is in reach.
    on_path = [levels[-1].where(F.col("vertex") == target)]
    for level in reversed(levels[:-1]):
        into = edges.join(on_path[0].select(F.col("vertex").alias("dst")), "dst", "left_semi")
        on_path.insert(0, _cut(level.join(into.select(F.col("src").alias("vertex")), "vertex", "left_semi")))
    path = [on_path[0].first()[0]]
    for level in on_path[1:]:
        following = edges.where(F.col("src") == path[-1]).select(F.col("dst").alias("vertex"))
        path.append(level.join(following, "vertex", "left_semi").agg(F.min("vertex")).first()[0])
    return path


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertex, neighbours, triangles`` of the undirected graph behind ``edges``.

    Each link points from the end with fewer neighbours to the other, so even
    a hub has few links that start from it, and every triangle is found once,
    from its end with the fewest neighbours.
    """
    links = _cut(edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct())
    ends = links.select("a").unionByName(links.select(F.col("b").alias("a")))
    degrees = _cut(ends.groupBy(F.col("a").alias("vertex")).agg(F.count(F.lit(1)).alias("neighbours")))
    place = F.struct("neighbours", "vertex")
    ranked = links.join(degrees.select(F.col("vertex").alias("a"), place.alias("at_a")), "a").join(
        degrees.select(F.col("vertex").alias("b"), place.alias("at_b")), "b"
    )
    directed = _cut(ranked.select(F.least("at_a", "at_b").alias("low"), F.greatest("at_a", "at_b").alias("high")).select(
        F.col("low.vertex").alias("low"), F.col("high.vertex").alias("high"), F.col("high").alias("place")
    ))
    one = directed.select("low", F.col("high").alias("x"), F.col("place").alias("place_x"))
    two = directed.select("low", F.col("high").alias("y"), F.col("place").alias("place_y"))
    open_pairs = one.join(two, "low").where(F.col("place_x") < F.col("place_y")).select("low", "x", "y")
    closed = open_pairs.join(directed.select(F.col("low").alias("x"), F.col("high").alias("y")), ["x", "y"])
    triangles = closed.select(F.explode(F.array("low", "x", "y")).alias("vertex")).groupBy("vertex").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return vertices.join(degrees, "vertex", "left").join(triangles, "vertex", "left").select(
        "vertex", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("triangles", F.lit(0)).alias("triangles")
    )
