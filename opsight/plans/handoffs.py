"""Hand-off graph of support groups built from each case's visit path.

A case visiting groups A, B, A hands off A->B and B->A.  Edges carry how
often the hand-off happened and how often it happened in cases that ended
with a detractor rating or missed the SLA.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import betweenness, canonical_labels, item_pairs, louvain_communities, transitions
from ..session import read_table
from .contact_centre import CASE_PARTS_SQL, clean_cases


def _flags(spark, base):
    return clean_cases(read_table(spark, base, "cases"))


def handoff_edges_frame(flags: DataFrame, self_loops: bool = False) -> DataFrame:
    """Directed edges (from_group, to_group) with transitions, detractors, SLA failures and risk."""
    moves = flags.select("classification", "in_sla", F.explode(transitions(F.col("parts"), self_loops)).alias("e"))
    agg = moves.groupBy(F.col("e.src").alias("from_group"), F.col("e.dst").alias("to_group")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_if(F.col("classification") == "detractor").alias("detractors"),
        F.count_if(F.col("in_sla") == F.lit(False)).alias("sla_failures"),
    )
    return agg.select("from_group", "to_group", "transitions", "detractors", "sla_failures",
                      (F.col("detractors") / F.col("transitions")).alias("detractor_rate"),
                      (F.col("detractors") + F.col("sla_failures")).alias("risk_score"))


def handoff_edges(spark: SparkSession, base: str, self_loops: bool = False) -> DataFrame:
    """Directed hand-off edges between support groups with their risk figures."""
    return handoff_edges_frame(_flags(spark, base), self_loops)


EDGES_SQL = CASE_PARTS_SQL + """,
moves AS (
  SELECT classification, in_sla, parts[i] AS from_group, parts[i + 1] AS to_group
  FROM (SELECT classification, in_sla, parts, unnest(range(1, len(parts))) AS i FROM flags)
),
edges AS (
  SELECT from_group, to_group, count(*) AS transitions,
         count(*) FILTER (WHERE classification = 'detractor') AS detractors,
         count(*) FILTER (WHERE in_sla = false) AS sla_failures
  FROM moves GROUP BY 1, 2
)"""

HANDOFF_EDGES_SQL = "WITH " + EDGES_SQL + """
SELECT from_group, to_group, transitions, detractors, sla_failures, detractors / transitions AS detractor_rate,
       detractors + sla_failures AS risk_score
FROM edges
"""


def top_edges(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k busiest edges, and the k with the highest detractor rate among edges seen more than once."""
    edges = handoff_edges_frame(_flags(spark, base))

    def ranked(df, order, name):
        top = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.select(F.lit(name).alias("ranking"), F.row_number().over(w).cast("int").alias("rank"),
                          "from_group", "to_group", "transitions", "detractor_rate")

    vol = ranked(edges, [F.col("transitions").desc(), "from_group", "to_group"], "volume")
    rate = ranked(edges.filter(F.col("transitions") > 1),
                  [F.col("detractor_rate").desc(), F.col("transitions").desc(), "from_group", "to_group"],
                  "detractor_rate")
    return vol.unionByName(rate)


TOP_EDGES_SQL = "WITH " + EDGES_SQL + """,
e AS (SELECT *, detractors / transitions AS detractor_rate FROM edges),
v AS (SELECT 'volume' AS ranking, CAST(row_number() OVER (ORDER BY transitions DESC, from_group, to_group) AS INTEGER) AS rank,
             from_group, to_group, transitions, detractor_rate FROM e),
r AS (SELECT 'detractor_rate' AS ranking,
             CAST(row_number() OVER (ORDER BY detractor_rate DESC, transitions DESC, from_group, to_group) AS INTEGER) AS rank,
             from_group, to_group, transitions, detractor_rate FROM e WHERE transitions > 1)
SELECT * FROM v WHERE rank <= 10 UNION ALL SELECT * FROM r WHERE rank <= 10
"""


def node_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per support group: visits, cases, detractor rate, and in/out hand-off degree to other groups."""
    flags = _flags(spark, base)
    visits = flags.select("case_id", "classification", F.explode("parts").alias("group_name"))
    per_case = visits.groupBy("group_name", "case_id").agg(F.count(F.lit(1)).alias("n"),
                                                           F.first("classification").alias("classification"))
    stats = per_case.groupBy("group_name").agg(
        F.sum("n").alias("visits"), F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("classification") == "detractor").alias("__det"))
    edges = handoff_edges_frame(flags).filter(F.col("from_group") != F.col("to_group"))
    out_deg = edges.groupBy(F.col("from_group").alias("group_name")).agg(F.countDistinct("to_group").alias("out_degree"))
    in_deg = edges.groupBy(F.col("to_group").alias("group_name")).agg(F.countDistinct("from_group").alias("in_degree"))
    out = stats.join(in_deg, "group_name", "left").join(out_deg, "group_name", "left").fillna(0, ["in_degree", "out_degree"])
    return out.select("group_name", "visits", "cases", (F.col("__det") / F.col("cases")).alias("detractor_rate"),
                      F.col("in_degree").cast("int").alias("in_degree"), F.col("out_degree").cast("int").alias("out_degree"),
                      (F.col("in_degree") + F.col("out_degree")).cast("int").alias("degree"))


NODE_STATS_SQL = "WITH " + EDGES_SQL + """,
v AS (SELECT case_id, classification, unnest(parts) AS group_name FROM flags),
s AS (SELECT group_name, count(*) AS visits, count(DISTINCT case_id) AS cases,
             count(DISTINCT case_id) FILTER (WHERE classification = 'detractor') AS det FROM v GROUP BY 1),
e AS (SELECT * FROM edges WHERE from_group <> to_group),
i AS (SELECT to_group AS group_name, count(DISTINCT from_group) AS d FROM e GROUP BY 1),
o AS (SELECT from_group AS group_name, count(DISTINCT to_group) AS d FROM e GROUP BY 1)
SELECT s.group_name, s.visits, s.cases, s.det / s.cases AS detractor_rate,
       CAST(coalesce(i.d, 0) AS INTEGER) AS in_degree, CAST(coalesce(o.d, 0) AS INTEGER) AS out_degree,
       CAST(coalesce(i.d, 0) + coalesce(o.d, 0) AS INTEGER) AS degree
FROM s LEFT JOIN i USING (group_name) LEFT JOIN o USING (group_name)
"""


def critical_paths(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k whole paths seen more than once with the highest detractor rate (then volume, then path)."""
    flags = _flags(spark, base).withColumn("path", F.array_join("parts", ","))
    agg = flags.groupBy("path").agg(F.count(F.lit(1)).alias("cases"),
                                    F.count_if(F.col("classification") == "detractor").alias("detractors"))
    agg = agg.filter(F.col("cases") > 1).withColumn("detractor_rate", F.col("detractors") / F.col("cases"))
    order = [F.col("detractor_rate").desc(), F.col("cases").desc(), F.col("path")]
    top = agg.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "path", "cases", "detractors", "detractor_rate")


CRITICAL_PATHS_SQL = "WITH " + CASE_PARTS_SQL + """,
p AS (SELECT array_to_string(parts, ',') AS path, count(*) AS cases,
             count(*) FILTER (WHERE classification = 'detractor') AS detractors FROM flags GROUP BY 1 HAVING count(*) > 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY detractors / cases DESC, cases DESC, path) AS INTEGER) AS rank,
             path, cases, detractors, detractors / cases AS detractor_rate FROM p)
SELECT * FROM r WHERE rank <= 5
"""


def group_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Undirected co-occurrence weights of groups in the same case: sum of count(a) x count(b)."""
    flags = _flags(spark, base)
    pairs = flags.select(F.explode(item_pairs(F.col("parts"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("group_a"), F.col("p.b").alias("group_b")).agg(
        F.sum("p.w").alias("weight")).filter(F.col("weight") > 0)


GROUP_COOCCURRENCE_SQL = "WITH " + CASE_PARTS_SQL + """,
g AS (SELECT case_id, unnest(parts) AS grp FROM flags),
c AS (SELECT case_id, grp, count(*) AS n FROM g GROUP BY 1, 2)
SELECT a.grp AS group_a, b.grp AS group_b, CAST(sum(a.n * b.n) AS BIGINT) AS weight
FROM c a JOIN c b ON a.case_id = b.case_id AND a.grp < b.grp
GROUP BY 1, 2 HAVING sum(a.n * b.n) > 0
"""


def group_betweenness(spark: SparkSession, base: str) -> DataFrame:
    """Normalised directed betweenness of each group, transition counts acting as distances."""
    edges = handoff_edges_frame(_flags(spark, base)).filter(F.col("from_group") != F.col("to_group"))
    e = edges.select(F.col("from_group").alias("src"), F.col("to_group").alias("dst"),
                     F.col("transitions").alias("length"))
    return betweenness(e).select(F.col("node").alias("group_name"), "betweenness")


def group_communities(spark: SparkSession, base: str) -> DataFrame:
    """Communities of groups on the undirected hand-off graph by modularity (Louvain method)."""
    edges = handoff_edges_frame(_flags(spark, base)).filter(F.col("from_group") != F.col("to_group"))
    both = edges.select(F.col("from_group").alias("i"), F.col("to_group").alias("j"), "transitions").unionByName(
        edges.select(F.col("to_group").alias("i"), F.col("from_group").alias("j"), "transitions"))
    weights = both.groupBy("i", "j").agg(F.sum("transitions").cast("double").alias("w"))
    member = louvain_communities(weights)
    return canonical_labels(member).select(F.col("node").alias("group_name"), "community")
