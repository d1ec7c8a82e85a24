"""Iterative graph algorithms on edge DataFrames.

Every round is a handful of joins and aggregations; each round's result is
checkpointed (reliably, into the session's checkpoint folder) so that lineage
stays one round deep and a lost executor recomputes at most one round.  No
neighbour list is ever collected into one row, one task or the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, stored in the session's checkpoint folder, with no lineage before them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def multi_source_bfs(edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Shortest directed distance (1..max_hops) from any source to every other node.

    ``edges``: (src, dst); ``sources``: (node).  Returns (node, hops, source)
    where ``source`` is the smallest source at that distance.  Source nodes are
    never reported.
    """
    # Not pre-partitioned by source: each hop either broadcasts a small frontier
    # or shuffles both sides, and a shuffle lets AQE split a hub's edges.
    edges = checkpointed(edges.select("src", "dst").distinct())
    frontier = sources.select(F.col("node"), F.col("node").alias("source")).distinct()
    visited = frontier.select("node")
    reached = []
    for hop in range(1, max_hops + 1):
        step = frontier.join(edges, frontier["node"] == edges["src"]).select(F.col("dst").alias("node"), "source")
        best = step.groupBy("node").agg(F.min("source").alias("source"))
        new = checkpointed(best.join(visited, "node", "left_anti").withColumn("hops", F.lit(hop)))
        reached.append(new)
        visited = checkpointed(visited.unionByName(new.select("node")))
        frontier = new.select("node", "source")
    if not reached:
        return sources.sparkSession.createDataFrame([], "node string, hops int, source string")
    out = reached[0]
    for r in reached[1:]:
        out = out.unionByName(r)
    return out.select("node", "hops", "source")


def _min_neighbour(edges: DataFrame) -> DataFrame:
    """m(u) = min(u, smallest neighbour of u) for every node with an edge."""
    return edges.groupBy("src").agg(F.min("dst").alias("_m")).select(F.col("src").alias("u"), F.least("src", "_m").alias("m"))


def _symmetric(pairs: DataFrame) -> DataFrame:
    both = pairs.select("src", "dst").unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Alternates the large-star and small-star operations of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which turn
    every component into a star around its minimum in O(log^2 n) rounds.
    ``edges``: undirected (src, dst); ``nodes``: (node), including isolated ones.
    Returns (node, component).
    """
    e = checkpointed(_symmetric(edges))
    for _ in range(max_rounds):
        # Large star: connect every larger neighbour of u to m(u).
        m = _min_neighbour(e)
        large = e.where(F.col("dst") > F.col("src")).join(m, F.col("src") == F.col("u")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        e = _symmetric(large)
        # Small star: connect u and its smaller neighbours to the smallest of them.
        smaller = e.where(F.col("dst") < F.col("src"))
        ms = smaller.groupBy("src").agg(F.min("dst").alias("m")).withColumnRenamed("src", "u")
        spokes = smaller.join(ms, F.col("src") == F.col("u")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        centre = ms.select(F.col("u").alias("src"), F.col("m").alias("dst"))
        e = checkpointed(_symmetric(spokes.unionByName(centre)))
        # Converged when both ends of every edge carry the same label m: the
        # labels are then constant on each component and equal to its minimum.
        mm = _min_neighbour(e)
        ends = e.join(mm.select(F.col("u").alias("src"), F.col("m").alias("m_src")), "src").join(
            mm.select(F.col("u").alias("dst"), F.col("m").alias("m_dst")), "dst"
        )
        if ends.where(F.col("m_src") != F.col("m_dst")).limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = _min_neighbour(e).select(F.col("u").alias("node"), F.col("m").alias("component"))
    all_nodes = nodes.select("node").distinct()
    return all_nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def highest_descendant(nodes: DataFrame, max_rounds: int = 40) -> DataFrame:
    """For every node of a forest, the largest ``value`` among itself and all its descendants.

    ``nodes``: (node, parent, value), one row per node; a parent without a row
    of its own ends the path.  Each round hands the best value to the ancestor
    that ``parent`` points at and then doubles that pointer's distance, so a
    path of n nodes takes about log2(n) rounds.  Returns (node, best).
    """
    state = checkpointed(nodes.select("node", F.col("parent").alias("up"), F.col("value").alias("best")))
    for _ in range(max_rounds):
        handed = state.where(F.col("up").isNotNull()).groupBy("up").agg(F.max("best").alias("_handed")).withColumnRenamed("up", "node")
        further = state.select(F.col("node").alias("up"), F.col("up").alias("_further"))
        state = checkpointed(
            state.join(handed, "node", "left")
            .join(further, "up", "left")
            .select("node", F.col("_further").alias("up"), F.greatest("best", "_handed").alias("best"))
        )
        if state.where(F.col("up").isNotNull()).isEmpty():
            return state.select("node", "best")
    raise RuntimeError(f"paths are longer than 2^{max_rounds} nodes or form a cycle")


def topmost_ancestor(nodes: DataFrame, max_rounds: int = 40) -> DataFrame:
    """For every node of a forest, the ``value`` of its topmost ancestor and the steps to it.

    ``nodes``: (node, parent, value), one row per node; a root has no parent and is its
    own topmost ancestor, 0 steps away.  Pointers double like in ``highest_descendant``.
    Returns (node, value, steps).
    """
    state = checkpointed(nodes.select("node", F.col("parent").alias("up"), "value", F.when(F.col("parent").isNull(), 0).otherwise(1).alias("steps")))
    for _ in range(max_rounds):
        climbing = state.where("up is not null")
        if climbing.isEmpty():
            return state.select("node", "value", "steps")
        reached = state.select(F.col("node").alias("up"), F.col("up").alias("_further"), F.col("value").alias("_value"), F.col("steps").alias("_steps"))
        higher = climbing.join(reached, "up").select(
            "node", F.col("_further").alias("up"), F.col("_value").alias("value"), (F.col("steps") + F.col("_steps")).alias("steps")
        )
        state = checkpointed(state.where("up is null").unionByName(higher))
    raise RuntimeError(f"paths are longer than 2^{max_rounds} nodes or form a cycle")


def core_numbers(edges: DataFrame) -> DataFrame:
    """The highest k for which each node belongs to the k-core of an undirected graph.

    Starts from the number of neighbours and lowers every estimate to the largest h
    such that h neighbours have an estimate of at least h, until nothing changes
    (Montresor et al., "Distributed k-Core Decomposition", 2013).  Neighbours are
    counted per estimate, so a hub is spread over many tasks.  The rounds grow with
    the longest chain of nodes that fall one after another.  ``edges``: (src, dst)
    in any direction, repeats and loops allowed.  Returns (node, core).
    """
    edges = checkpointed(_symmetric(edges))
    state = checkpointed(edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("core")))
    downwards = Window.partitionBy("src").orderBy(F.desc("core"))
    while True:
        met = edges.join(state, F.col("dst") == F.col("node")).groupBy("src", "core").agg(F.count(F.lit(1)).alias("n"))
        at_least = met.select("src", F.least("core", F.sum("n").over(downwards)).alias("h"))
        lowered = at_least.groupBy(F.col("src").alias("node")).agg(F.max("h").alias("lowered"))
        moved = checkpointed(state.join(lowered, "node").select("node", F.least("core", "lowered").alias("core"), (F.col("lowered") < F.col("core")).alias("fell")))
        state = moved.select("node", "core")
        if moved.where("fell").isEmpty():
            return state


def core_groups(edges: DataFrame) -> DataFrame:
    """Core numbers, and the connected group of each node among nodes of at least its own core.

    Works from the densest core down: an edge joins two groups at the lower core of
    its ends, so each edge is used once, between the groups found so far.  Returns
    (node, core, group, group_size), where ``group`` is the smallest node in it.
    """
    cores = core_numbers(edges)
    lower = edges.select("src", "dst").join(cores.select(F.col("node").alias("src"), F.col("core").alias("_a")), "src")
    lower = lower.join(cores.select(F.col("node").alias("dst"), F.col("core").alias("_b")), "dst")
    links = checkpointed(lower.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), F.least("_a", "_b").alias("level")).where("src != dst").distinct())
    groups = cores.withColumn("group", F.col("node"))
    found = []
    for (level,) in links.select("level").distinct().orderBy(F.desc("level")).toLocalIterator():
        at = groups.select("node", "group")
        ends = links.where(F.col("level") == level).join(at.toDF("src", "a"), "src").join(at.toDF("dst", "b"), "dst")
        between = checkpointed(ends.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
        joined = connected_components(between, between.select(F.col("src").alias("node")).union(between.select("dst"))).toDF("group", "_joined")
        groups = checkpointed(groups.join(joined, "group", "left").select("node", "core", F.coalesce("_joined", "group").alias("group")))
        sizes = groups.where(F.col("core") >= level).groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
        # Stored level by level, or reading the result would hold the joins of all levels at once.
        found.append(checkpointed(groups.where(F.col("core") == level).join(sizes, "group").select("node", "core", "group", "group_size")))
    return reduce(DataFrame.unionByName, found) if found else groups.withColumn("group_size", F.lit(1).cast("long"))


def weighted_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0005, max_rounds: int = 200) -> DataFrame:
    """PageRank over weighted edges, each rank within ``tolerance`` (relative) of the exact solution.

    ``edges``: (src, dst, share), where the shares of a source add up to 1; the rank
    of nodes without outgoing edges is spread evenly over all.  Returns (node, rank).

    Ranks are the sum of ever smaller steps, each the flow of the one before.  If a
    step is between p and q times the previous one at every node, so are all later
    ones, which bounds what is still missing from both sides.  The middle of the
    bounds is added, so that far fewer rounds are needed than until steps vanish.
    Flows that only go round in rings keep these bounds apart; then the rounds end
    when all that is missing, 1 less the sum of ranks, is small for every node.
    """
    edges = checkpointed(edges.select("src", "dst", "share"))
    sources = edges.select(F.col("src").alias("node")).distinct().withColumn("pays", F.lit(True))
    nodes = checkpointed(sources.select("node").union(edges.select("dst")).distinct().join(sources, "node", "left").fillna(False, "pays"))
    n = nodes.count()
    state = nodes.select("node", "pays", F.lit((1 - damping) / max(n, 1)).alias("rank"), F.lit((1 - damping) / max(n, 1)).alias("step"))
    for _ in range(max_rounds if n else 0):
        spread = state.agg(F.sum(F.when(~F.col("pays"), F.col("step")))).first()[0] or 0.0
        flows = edges.join(state.select(F.col("node").alias("src"), "step"), "src").groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("step")).alias("flow"))
        step = damping * (F.coalesce("flow", F.lit(0.0)) + spread / n)
        moved = state.join(flows, "node", "left").select("node", "pays", "rank", F.col("step").alias("before"), step.alias("step"))
        state = checkpointed(moved.withColumn("rank", F.col("rank") + F.col("step")))
        ratio = F.when(F.col("before") > 0, F.col("step") / F.col("before"))
        low, high, share, found, smallest = state.agg(
            F.min(ratio), F.max(ratio), F.max(F.col("step") / F.col("rank")), F.sum("rank"), F.min("rank")
        ).first()
        state = state.drop("before")
        if 1 - found <= tolerance * smallest:
            return state.select("node", "rank")
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if share * (most - least) / 2 <= tolerance:
                return state.select("node", (F.col("rank") + F.col("step") * ((least + most) / 2)).alias("rank"))
    if n:
        raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
    return state.select("node", "rank")
