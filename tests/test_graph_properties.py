"""Connected components and bounded BFS equal brute force on random graphs."""

from collections import defaultdict, deque

from hypothesis import given, settings
from hypothesis import strategies as st

from chainlens.operators.graph import connected_components, multi_source_bfs

NODES = [f"a{i:02d}" for i in range(24)]
edge_lists = st.lists(st.tuples(st.sampled_from(NODES), st.sampled_from(NODES)), min_size=0, max_size=40)


def _labels(edges, nodes):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    seen, out = set(), {}
    for n in sorted(nodes):
        if n in seen:
            continue
        comp, q = [], deque([n])
        seen.add(n)
        while q:
            u = q.popleft()
            comp.append(u)
            for v in adj[u] - seen:
                seen.add(v)
                q.append(v)
        for u in comp:
            out[u] = min(comp)
    return out


@settings(max_examples=6, deadline=None)
@given(edge_lists, st.sets(st.sampled_from(NODES), max_size=3))
def test_components_random(spark, edges, extra_nodes):
    nodes = {n for e in edges for n in e} | extra_nodes
    e = spark.createDataFrame([(a, b) for a, b in edges if a != b], "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.component for r in connected_components(e, n).collect()}
    assert got == _labels([(a, b) for a, b in edges if a != b], nodes)


@settings(max_examples=6, deadline=None)
@given(edge_lists, st.sets(st.sampled_from(NODES), min_size=1, max_size=3), st.integers(min_value=1, max_value=4))
def test_bfs_random(spark, edges, sources, max_hops):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    want = {}
    for s in sorted(sources):
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            if dist[u] < max_hops:
                for v in adj[u]:
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        q.append(v)
        for v, d in dist.items():
            if v not in sources and (v not in want or (d, s) < want[v]):
                want[v] = (d, s)
    e = spark.createDataFrame(edges or [], "src string, dst string")
    src = spark.createDataFrame([(s,) for s in sources], "node string")
    got = {r.node: (r.hops, r.source) for r in multi_source_bfs(e, src, max_hops).collect()}
    assert got == want
