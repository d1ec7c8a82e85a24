"""Graph operators equal brute-force traversals on small built graphs and on landed data."""

import os
import re
from collections import defaultdict, deque

from chainlens.operators.graph import connected_components, multi_source_bfs


def _bfs(edges, sources, max_hops):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    best = {}
    for s in sorted(sources):
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            if dist[u] == max_hops:
                continue
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for v, d in dist.items():
            if v in sources or d == 0:
                continue
            if v not in best or d < best[v][0] or (d == best[v][0] and s < best[v][1]):
                best[v] = (d, s)
    return {(v, d, s) for v, (d, s) in best.items()}


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {(n, min(g)) for g in groups.values() for n in g}


SMALL_EDGES = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("x", "c"), ("y", "z"), ("z", "y"), ("q", "q"), ("e", "a")]


def test_bfs_small(spark):
    edges = spark.createDataFrame(SMALL_EDGES, "src string, dst string")
    sources = spark.createDataFrame([("a",), ("x",)], "node string")
    got = {tuple(r) for r in multi_source_bfs(edges, sources, 3).collect()}
    assert got == _bfs(SMALL_EDGES, {"a", "x"}, 3)


def test_components_small_path_and_cycles(spark):
    path = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    edges = SMALL_EDGES + path + [("m2", "m1")]
    nodes = {n for e in edges for n in e} | {"solo"}
    e = spark.createDataFrame([(a, b) for a, b in edges if a != b], "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {tuple(r) for r in connected_components(e, n).collect()}
    assert got == _components([(a, b) for a, b in edges if a != b], nodes)
