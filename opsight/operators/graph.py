"""Graph operators on edge DataFrames: path transitions, co-occurrence, betweenness, communities.

Paths are arrays in a column; transitions and co-occurring pairs are
generated inside each row (bounded by the path length), so building the
graph needs only the final grouped count.  Betweenness and community
detection iterate joins over the aggregated edge table, checkpointing each
round to the session's checkpoint folder to keep lineage short.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def transitions(parts: Column, self_loops: bool = False) -> Column:
    """Array of (src, dst) structs for consecutive parts; a one-part path gives g->g when asked."""
    n = F.size(parts)
    length = F.greatest(n - 1, F.lit(0))
    pairs = F.zip_with(F.slice(parts, 1, length), F.slice(parts, 2, length),
                       lambda a, b: F.struct(a.alias("src"), b.alias("dst")))
    if self_loops:
        single = F.array(F.struct(F.element_at(parts, 1).alias("src"), F.element_at(parts, 1).alias("dst")))
        return F.when(n == 1, single).otherwise(pairs)
    return pairs


def item_pairs(parts: Column) -> Column:
    """Array of (a, b, weight) for items a < b of one row: weight = count(a) x count(b)."""
    distinct = F.array_sort(F.array_distinct(parts))
    counted = F.transform(distinct, lambda g: F.struct(
        g.alias("g"), F.size(F.filter(parts, lambda p: p == g)).cast("long").alias("c")))
    return F.flatten(F.transform(counted, lambda x: F.transform(
        F.filter(counted, lambda y: y["g"] > x["g"]),
        lambda y: F.struct(x["g"].alias("a"), y["g"].alias("b"), (x["c"] * y["c"]).alias("w")))))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """All-pairs shortest distances and shortest-path counts on a directed graph.

    ``edges`` has (src, dst, length) with positive integer lengths.  Returns
    (s, t, d, sigma) for every reachable pair, including (v, v, 0, 1).
    Distances relax by joining the frontier with the edges until nothing
    changes; path counts then propagate along the shortest-path DAG.  Both
    end by themselves: a shortest path has fewer edges than there are nodes.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.groupBy("src", "dst").agg(F.min("length").cast("long").alias("w"))
    nodes = e.select(F.col("src").alias("v")).union(e.select(F.col("dst").alias("v"))).distinct()
    dist = nodes.select(F.col("v").alias("s"), F.col("v").alias("t"), F.lit(0).cast("long").alias("d")).checkpoint()
    state = dist.agg(F.count(F.lit(1)), F.sum("d")).collect()[0]
    n_nodes = state[0]
    for _ in range(n_nodes):
        cand = dist.join(e, dist["t"] == e["src"]).select(dist["s"], e["dst"].alias("t"), (dist["d"] + e["w"]).alias("d"))
        dist = dist.unionByName(cand).groupBy("s", "t").agg(F.min("d").alias("d")).checkpoint()
        new_state = dist.agg(F.count(F.lit(1)), F.sum("d")).collect()[0]
        if new_state == state:
            break
        state = new_state
    # predecessor triples (s, u, t): u -> t lies on a shortest s -> t path
    du = dist.select(F.col("s"), F.col("t").alias("u"), F.col("d").alias("du"))
    dt = dist.select(F.col("s"), F.col("t"), F.col("d").alias("dt"))
    pred = du.join(e, du["u"] == e["src"]).select("s", "u", F.col("dst").alias("t"), (F.col("du") + F.col("w")).alias("dd"))
    pred = pred.join(dt, on=["s", "t"]).filter(F.col("dd") == F.col("dt")).select("s", "u", "t").checkpoint()
    sigma = dist.select("s", "t", F.when(F.col("s") == F.col("t"), 1.0).otherwise(0.0).alias("sigma")).checkpoint()
    state = sigma.agg(F.sum("sigma")).collect()[0][0]
    for _ in range(n_nodes):
        up = pred.join(sigma.withColumnRenamed("t", "u"), on=["s", "u"]).groupBy("s", "t").agg(
            F.sum("sigma").alias("__in"))
        sigma = dist.select("s", "t").join(up, on=["s", "t"], how="left").select(
            "s", "t", (F.when(F.col("s") == F.col("t"), 1.0).otherwise(0.0) + F.coalesce(F.col("__in"), F.lit(0.0))).alias("sigma")
        ).checkpoint()
        new_state = sigma.agg(F.sum("sigma")).collect()[0][0]
        if new_state == state:
            break
        state = new_state
    return dist.join(sigma, on=["s", "t"])


def betweenness(edges: DataFrame, normalized: bool = True) -> DataFrame:
    """Directed betweenness of every node, edge lengths acting as distances.

    betweenness(v) = sum over ordered pairs s != v != t of sigma_st(v) /
    sigma_st, where v is on a shortest s-t path when d(s,v) + d(v,t) =
    d(s,t) and then sigma_st(v) = sigma_sv x sigma_vt.  Normalised by
    (n - 1)(n - 2), and 0 when n < 3.  Exact: the work grows with the cube
    of the node count, which suits graphs of teams, groups or stages.
    """
    sp = shortest_paths(edges)
    nodes = sp.select(F.col("s").alias("node")).distinct()
    n = nodes.count()
    a = sp.filter(F.col("s") != F.col("t")).select(F.col("s"), F.col("t").alias("v"), F.col("d").alias("dsv"),
                                                   F.col("sigma").alias("ssv"))
    b = sp.filter(F.col("s") != F.col("t")).select(F.col("s").alias("v"), F.col("t"), F.col("d").alias("dvt"),
                                                   F.col("sigma").alias("svt"))
    c = sp.filter(F.col("s") != F.col("t")).select("s", "t", F.col("d").alias("dst"), F.col("sigma").alias("sst"))
    through = a.join(b, on="v").filter(F.col("s") != F.col("t")).join(c, on=["s", "t"]).filter(
        F.col("dsv") + F.col("dvt") == F.col("dst"))
    score = through.groupBy("v").agg(F.sum(F.col("ssv") * F.col("svt") / F.col("sst")).alias("__b"))
    out = nodes.join(score, nodes["node"] == score["v"], "left").select(
        "node", F.coalesce(F.col("__b"), F.lit(0.0)).alias("betweenness"))
    if normalized:
        scale = float((n - 1) * (n - 2)) if n >= 3 else None
        out = out.select("node", (F.col("betweenness") / scale if scale else F.lit(0.0)).alias("betweenness"))
    return out


def modularity(weights: DataFrame, membership: DataFrame) -> float:
    """Modularity of a partition; ``weights`` holds both (i, j, w) and (j, i, w), ``membership`` (node, c)."""
    k = weights.groupBy("i").agg(F.sum("w").alias("k"))
    two_m = k.agg(F.sum("k")).collect()[0][0]
    if not two_m:
        return 0.0
    mi = membership.select(F.col("node").alias("i"), F.col("c").alias("ci"))
    mj = membership.select(F.col("node").alias("j"), F.col("c").alias("cj"))
    inside = weights.join(mi, "i").join(mj, "j").filter(F.col("ci") == F.col("cj")).agg(F.sum("w")).collect()[0][0] or 0.0
    tot = k.join(mi, "i").groupBy("ci").agg(F.sum("k").alias("t"))
    sq = tot.agg(F.sum(F.col("t") * F.col("t"))).collect()[0][0] or 0.0
    return inside / two_m - sq / (two_m * two_m)


def local_moving_communities(weights: DataFrame, tol: float = 1e-12, start: DataFrame | None = None) -> DataFrame:
    """Communities by modularity local moving (the first phase of Blondel et al. 2008).

    Starts from singletons or the membership ``start`` (node, c).  A loop (i, i)
    adds to its node's weight.  Each round computes, for every node, the gain
    of joining each neighbouring community; a hashed half of the improving
    nodes move together, and the round is kept only if modularity rises,
    otherwise the single best move is made.  Stops when no move gains more
    than ``tol``, so the result is a local optimum for single-node moves.
    """
    spark = weights.sparkSession
    ensure_checkpoint_dir(spark)
    w = weights.select("i", "j", F.col("w").cast("double").alias("w")).checkpoint()
    k = w.groupBy("i").agg(F.sum("w").alias("k")).checkpoint()
    two_m = k.agg(F.sum("k")).collect()[0][0] or 0.0
    member = (k.select(F.col("i").alias("node"), F.col("i").alias("c")) if start is None else start.select("node", "c")).checkpoint()
    if two_m == 0:
        return member
    m = two_m / 2.0
    q = modularity(w, member)
    for rnd in count():
        tot = k.join(member.withColumnRenamed("node", "i"), "i").groupBy("c").agg(F.sum("k").alias("tot"))
        links = w.filter(F.col("i") != F.col("j")).join(member.select(F.col("node").alias("j"), F.col("c").alias("cj")), "j").groupBy("i", "cj").agg(
            F.sum("w").alias("kic"))
        own = member.select(F.col("node").alias("i"), F.col("c").alias("ca"))
        base = own.join(k, "i").join(tot.select(F.col("c").alias("ca"), F.col("tot").alias("tot_a")), "ca")
        k_ia = links.select("i", F.col("cj").alias("ca"), F.col("kic").alias("k_ia"))
        base = base.join(k_ia, ["i", "ca"], "left").fillna(0.0, ["k_ia"])
        cand = links.join(base, "i").filter(F.col("cj") != F.col("ca")).join(
            tot.select(F.col("c").alias("cj"), F.col("tot").alias("tot_b")), "cj")
        gain = ((F.col("kic") - F.col("k_ia")) / m
                - F.col("k") * (F.col("tot_b") - (F.col("tot_a") - F.col("k"))) / (2.0 * m * m))
        cand = cand.select("i", "ca", "cj", gain.alias("gain")).filter(F.col("gain") > tol)
        best = cand.groupBy("i").agg(F.max(F.struct(F.col("gain"), (-F.hash("cj")).alias("h"), F.col("cj"))).alias("b"))
        best = best.select("i", F.col("b.gain").alias("gain"), F.col("b.cj").alias("to")).checkpoint()
        n_movers = best.count()
        if n_movers == 0:
            break
        half = best.filter(F.pmod(F.hash(F.col("i"), F.lit(rnd)), F.lit(2)) == 0)
        moved = None
        if n_movers > 1 and half.count() > 0:
            trial = member.join(half.select(F.col("i").alias("node"), "to"), "node", "left").select(
                "node", F.coalesce(F.col("to"), F.col("c")).alias("c")).checkpoint()
            q_trial = modularity(w, trial)
            if q_trial > q + tol:
                moved, q = trial, q_trial
        if moved is None:
            top = best.orderBy(F.col("gain").desc(), F.col("i")).limit(1)
            moved = member.join(top.select(F.col("i").alias("node"), "to"), "node", "left").select(
                "node", F.coalesce(F.col("to"), F.col("c")).alias("c")).checkpoint()
            q = modularity(w, moved)
        member = moved
    return member


def louvain_communities(weights: DataFrame, tol: float = 1e-12) -> DataFrame:
    """Communities by the Louvain method (Blondel et al. 2008): (node, c).

    Local moving joins single nodes.  Each community then becomes one node of a
    smaller graph, where whole communities can join, and single nodes may move
    again from there.  Ends when no communities join, so modularity is never
    below that of local moving alone.
    """
    member = local_moving_communities(weights, tol)
    while True:
        ends = [member.select(F.col("node").alias(end), F.col("c").alias(f"c{end}")) for end in "ij"]
        smaller = weights.join(ends[0], "i").join(ends[1], "j").groupBy(F.col("ci").alias("i"), F.col("cj").alias("j")).agg(F.sum("w").alias("w"))
        joined = local_moving_communities(smaller, tol)
        if joined.filter(F.col("node") != F.col("c")).isEmpty():
            return member
        merged = member.join(joined.select(F.col("node").alias("c"), F.col("c").alias("to")), "c").select("node", F.col("to").alias("c"))
        member = local_moving_communities(weights, tol, merged)


def canonical_labels(member: DataFrame, node: str = "node", label: str = "c") -> DataFrame:
    """Relabel communities 0, 1, ... in order of their smallest member."""
    first = member.groupBy(label).agg(F.min(node).alias("__first"))
    first = first.withColumn("__id", (F.dense_rank().over(Window.orderBy("__first")) - 1).cast("int"))
    return member.join(first, label).select(node, F.col("__id").alias("community"))
