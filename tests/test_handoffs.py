import itertools
import os

import pytest

from opsight.operators.graph import betweenness, local_moving_communities, modularity
from opsight.plans import handoffs as H

from helpers import assert_same, duck

CASES = [
    (H.handoff_edges, H.HANDOFF_EDGES_SQL,
     "from_group string, to_group string, transitions bigint, detractors bigint, sla_failures bigint, "
     "detractor_rate double, risk_score bigint"),
    (H.top_edges, H.TOP_EDGES_SQL,
     "ranking string, rank int, from_group string, to_group string, transitions bigint, detractor_rate double"),
    (H.node_stats, H.NODE_STATS_SQL,
     "group_name string, visits bigint, cases bigint, detractor_rate double, in_degree int, out_degree int, degree int"),
    (H.critical_paths, H.CRITICAL_PATHS_SQL,
     "rank int, path string, cases bigint, detractors bigint, detractor_rate double"),
    (H.group_cooccurrence, H.GROUP_COOCCURRENCE_SQL, "group_a string, group_b string, weight bigint"),
]


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ddl", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, base_name, fn, sql, ddl):
    base = os.path.join(data_root, base_name)
    assert_same(fn(spark, base), duck(base), sql, expected_ddl=ddl)


def test_self_loops_only_when_asked(spark):
    from pyspark.sql import functions as F
    from opsight.operators.graph import transitions
    df = spark.createDataFrame([(["A", "B", "A"],), (["C"],)], "p array<string>")
    plain = sorted(tuple(r) for r in df.select(F.explode(transitions(F.col("p"))).alias("e")).select("e.*").collect())
    loops = sorted(tuple(r) for r in df.select(F.explode(transitions(F.col("p"), True)).alias("e")).select("e.*").collect())
    assert plain == [("A", "B"), ("B", "A")]
    assert loops == [("A", "B"), ("B", "A"), ("C", "C")]


def brute_betweenness(edges):
    """All shortest paths by enumeration of simple paths (small graphs only)."""
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    adj = {}
    for a, b, w in edges:
        adj.setdefault(a, {})[b] = min(w, adj.get(a, {}).get(b, w))
    def paths(s, t):
        out = []
        def go(v, seen, length, path):
            if v == t:
                out.append((length, path))
                return
            for u, w in adj.get(v, {}).items():
                if u not in seen:
                    go(u, seen | {u}, length + w, path + [u])
        go(s, {s}, 0, [s])
        return out
    n = len(nodes)
    score = {v: 0.0 for v in nodes}
    for s, t in itertools.permutations(nodes, 2):
        ps = paths(s, t)
        if not ps:
            continue
        best = min(l for l, _ in ps)
        sp = [p for l, p in ps if l == best]
        for v in nodes:
            if v in (s, t):
                continue
            score[v] += sum(1 for p in sp if v in p) / len(sp)
    return {v: (x / ((n - 1) * (n - 2)) if n >= 3 else 0.0) for v, x in score.items()}


def test_betweenness_matches_brute_force(spark):
    edges = [("A", "B", 1), ("B", "C", 1), ("A", "C", 2), ("C", "D", 3), ("B", "D", 4), ("D", "A", 1), ("E", "C", 2)]
    df = spark.createDataFrame(edges, "src string, dst string, length long")
    got = {r.node: r.betweenness for r in betweenness(df).collect()}
    want = brute_betweenness(edges)
    assert set(got) == set(want)
    for v in want:
        assert abs(got[v] - want[v]) < 1e-12, (v, got[v], want[v])


def test_group_betweenness_matches_brute_force(spark, sf001):
    from pyspark.sql import functions as F
    edges = H.handoff_edges(spark, sf001).filter(F.col("from_group") != F.col("to_group")).collect()
    want = brute_betweenness([(r.from_group, r.to_group, r.transitions) for r in edges]) if len(edges) < 40 else None
    got = {r.group_name: r.betweenness for r in H.group_betweenness(spark, sf001).collect()}
    assert all(0.0 <= v <= 1.0 for v in got.values())
    if want is not None:
        for v in want:
            assert abs(got[v] - want[v]) < 1e-9


def _community_laws(spark, weights_rows, member_rows):
    import collections
    w = collections.defaultdict(float)
    for i, j, x in weights_rows:
        w[(i, j)] += x
    nodes = sorted({i for i, _ in w})
    k = {v: sum(x for (i, _), x in w.items() if i == v) for v in nodes}
    two_m = sum(k.values())
    def q(part):
        inside = sum(x for (i, j), x in w.items() if part[i] == part[j])
        tot = collections.defaultdict(float)
        for v in nodes:
            tot[part[v]] += k[v]
        return inside / two_m - sum(t * t for t in tot.values()) / two_m ** 2
    part = dict(member_rows)
    base = q(part)
    assert base >= q({v: v for v in nodes}) - 1e-12
    for v in nodes:
        for u in nodes:
            if (v, u) in w and part[u] != part[v]:
                moved = dict(part)
                moved[v] = part[u]
                assert q(moved) <= base + 1e-9


def test_communities_on_two_cliques(spark):
    rows = []
    for grp in (["a", "b", "c", "d"], ["w", "x", "y", "z"]):
        for i, j in itertools.permutations(grp, 2):
            rows.append((i, j, 5.0))
    rows += [("d", "w", 1.0), ("w", "d", 1.0)]
    df = spark.createDataFrame(rows, "i string, j string, w double")
    member = {r.node: r.c for r in local_moving_communities(df).collect()}
    assert len({member[v] for v in "abcd"}) == 1 and len({member[v] for v in "wxyz"}) == 1
    assert member["a"] != member["w"]
    _community_laws(spark, rows, member.items())


def test_group_communities_laws(spark, sf001):
    from pyspark.sql import functions as F
    edges = H.handoff_edges(spark, sf001).filter(F.col("from_group") != F.col("to_group")).collect()
    rows = [(r.from_group, r.to_group, float(r.transitions)) for r in edges] + \
           [(r.to_group, r.from_group, float(r.transitions)) for r in edges]
    member = [(r.group_name, r.community) for r in H.group_communities(spark, sf001).collect()]
    assert len(member) == len({r[0] for r in rows})
    _community_laws(spark, rows, member)
