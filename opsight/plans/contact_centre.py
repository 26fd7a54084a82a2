"""Contact-centre jobs over closed cases: flags, scorecards, trends, capability and distributions.

Cases arrive with repeated rows, channel labels in mixed case and paths
with stray separators; :func:`case_flags_frame` cleans them once and every
other job starts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import clean_label, month_start, path_parts, pct, week_start
from ..operators.aggregates import equal_width_bins, exact_quantiles, kernel_density
from ..operators.tables import one_per_key
from ..session import read_table

# Minutes within which a case must be resolved to count as in SLA, per channel.
SLA_LIMITS = {"chatbot": 10, "phone": 30, "email": 1440}

CASE_FLAG_COLUMNS = ["case_id", "opened_at", "month_start", "week_start", "channel", "agent_id", "in_sla", "rating",
                     "classification", "resolution_days", "handle_time", "steps", "distinct_groups", "first_group",
                     "last_group"]


def sla_limit(channel_col) -> F.Column:
    expr = F.lit(None).cast("double")
    for name, minutes in SLA_LIMITS.items():
        expr = F.when(channel_col == name, F.lit(float(minutes))).otherwise(expr)
    return expr


def classify_rating(rating_col) -> F.Column:
    """'promoter' for ratings of 4 or more, 'detractor' for 3 or less, NULL when unrated."""
    return F.when(rating_col >= 4, F.lit("promoter")).when(rating_col <= 3, F.lit("detractor"))


def distinct_cases(cases: DataFrame) -> DataFrame:
    """One row per case (repeats are identical); with their texts the rows are wide, so a task gets fewer."""
    return one_per_key(cases, "case_id", rows=50_000)


def clean_cases(cases: DataFrame) -> DataFrame:
    """Distinct cases (repeats are identical) with every derived field, keeping the raw measures."""
    df = distinct_cases(cases)
    channel = clean_label("channel")
    parts = path_parts("group_path")
    df = df.withColumn("channel", channel).withColumn("parts", parts)
    df = df.withColumn("in_sla", F.when(F.col("resolution_minutes").isNotNull(),
                                        F.col("resolution_minutes") <= sla_limit(F.col("channel"))))
    df = df.withColumn("classification", classify_rating(F.col("rating")))
    df = df.withColumn("resolution_days", F.coalesce(
        F.col("resolution_minutes") / 1440.0,
        F.when(F.col("classification") == "promoter", F.lit(0.5)).otherwise(F.lit(1.0))))
    df = df.withColumn("month_start", month_start("opened_at")).withColumn("week_start", week_start("opened_at"))
    df = df.withColumn("steps", F.size("parts").cast("int")).withColumn(
        "distinct_groups", F.size(F.array_distinct("parts")).cast("int"))
    df = df.withColumn("first_group", F.try_element_at("parts", F.lit(1))).withColumn(
        "last_group", F.try_element_at("parts", F.lit(-1)))
    return df


def case_flags_frame(cases: DataFrame) -> DataFrame:
    return clean_cases(cases).select(*CASE_FLAG_COLUMNS)


def case_flags(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned cases with SLA, promoter class, duration in days, calendar keys and path features."""
    return case_flags_frame(read_table(spark, base, "cases"))


CASE_PARTS_SQL = """
c0 AS (SELECT DISTINCT * FROM cases),
c1 AS (SELECT *, lower(trim(channel)) AS ch,
              list_filter(list_transform(string_split(group_path, ','), lambda x: trim(x)), lambda x: x <> '') AS parts
       FROM c0),
flags AS (
  SELECT case_id, opened_at, CAST(date_trunc('month', opened_at) AS DATE) AS month_start,
         CAST(CAST(opened_at AS DATE) - CAST(dayofweek(opened_at) AS INTEGER) AS DATE) AS week_start,
         ch AS channel, agent_id,
         CASE WHEN resolution_minutes IS NULL THEN NULL
              ELSE resolution_minutes <= CASE ch WHEN 'chatbot' THEN 10 WHEN 'phone' THEN 30 WHEN 'email' THEN 1440 END
         END AS in_sla,
         rating,
         CASE WHEN rating >= 4 THEN 'promoter' WHEN rating <= 3 THEN 'detractor' END AS classification,
         coalesce(resolution_minutes / 1440.0, CASE WHEN rating >= 4 THEN 0.5 ELSE 1.0 END) AS resolution_days,
         handle_time, CAST(len(parts) AS INTEGER) AS steps, CAST(len(list_distinct(parts)) AS INTEGER) AS distinct_groups,
         parts[1] AS first_group, parts[-1] AS last_group,
         parts, talk_time, hold_time, wrap_time, comment, sentiment, resolution_minutes
  FROM c1
)"""

CASE_FLAGS_SQL = "WITH " + CASE_PARTS_SQL + """
SELECT case_id, opened_at, month_start, week_start, channel, agent_id, in_sla, rating, classification,
       resolution_days, handle_time, steps, distinct_groups, first_group, last_group FROM flags
"""


# --------------------------------------------------------------------------- scorecards

def _kpis(df: DataFrame) -> list:
    return [
        F.count(F.lit(1)).alias("cases"),
        F.count("rating").alias("surveys"),
        F.count_if(F.col("classification") == "promoter").alias("promoters"),
        F.count_if(F.col("classification") == "detractor").alias("detractors"),
    ]


def monthly_scorecard_frame(flags: DataFrame) -> DataFrame:
    """Per month, channel and last handling group: CSAT and SLA over all cases, means and survey counts."""
    agg = flags.groupBy("month_start", "channel", "last_group").agg(
        *_kpis(flags),
        F.count("in_sla").alias("__measured"),
        F.count_if(F.col("in_sla")).alias("__in_sla"),
        F.avg("resolution_days").alias("mean_resolution_days"),
        F.avg("distinct_groups").alias("mean_distinct_groups"),
        F.avg("rating").alias("mean_rating"),
    )
    return agg.select(
        "month_start", "channel", "last_group", "cases", "surveys", "promoters", "detractors",
        F.when(F.col("surveys") > 0, pct("promoters", "cases")).alias("csat"),
        F.when(F.col("__measured") > 0, pct("__in_sla", "cases")).alias("sla"),
        "mean_resolution_days", "mean_distinct_groups", "mean_rating",
    )


def monthly_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Monthly CSAT, SLA, duration, group count and survey figures per channel and last group."""
    return monthly_scorecard_frame(clean_cases(read_table(spark, base, "cases")))


def export_scorecard(scorecard: DataFrame, path: str) -> None:
    """Write the scorecard as CSV with a header and every field quoted."""
    from ..sources.sinks import export_csv
    export_csv(scorecard.orderBy("month_start", "channel", "last_group"), path)


MONTHLY_SCORECARD_SQL = "WITH " + CASE_PARTS_SQL + """
SELECT month_start, channel, last_group, count(*) AS cases, count(rating) AS surveys,
       count(*) FILTER (WHERE classification = 'promoter') AS promoters,
       count(*) FILTER (WHERE classification = 'detractor') AS detractors,
       CASE WHEN count(rating) > 0 THEN 100.0 * count(*) FILTER (WHERE classification = 'promoter') / count(*) END AS csat,
       CASE WHEN count(in_sla) > 0 THEN 100.0 * count(*) FILTER (WHERE in_sla) / count(*) END AS sla,
       avg(resolution_days) AS mean_resolution_days, avg(distinct_groups) AS mean_distinct_groups,
       avg(rating) AS mean_rating
FROM flags GROUP BY 1, 2, 3
"""


def monthly_trends_frame(flags: DataFrame) -> DataFrame:
    """Per month over all channels: CSAT, SLA, exact median resolution days and mean groups."""
    agg = flags.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count("rating").alias("__rated"),
        F.count_if(F.col("classification") == "promoter").alias("__prom"),
        F.count("in_sla").alias("__measured"),
        F.count_if(F.col("in_sla")).alias("__in_sla"),
        F.avg("distinct_groups").alias("mean_distinct_groups"),
    )
    med = exact_quantiles(flags, "resolution_days", {"median_resolution_days": 0.5}, by=["month_start"]).drop("__n")
    out = agg.join(med, on="month_start", how="left")
    return out.select(
        "month_start", "cases",
        F.when(F.col("__rated") > 0, pct("__prom", "cases")).alias("csat"),
        F.when(F.col("__measured") > 0, pct("__in_sla", "cases")).alias("sla"),
        "median_resolution_days", "mean_distinct_groups",
    )


def monthly_trends(spark: SparkSession, base: str) -> DataFrame:
    """Monthly contact-centre trend: CSAT, SLA, median resolution days and mean groups per case."""
    return monthly_trends_frame(clean_cases(read_table(spark, base, "cases")))


MONTHLY_TRENDS_SQL = "WITH " + CASE_PARTS_SQL + """
SELECT month_start, count(*) AS cases,
       CASE WHEN count(rating) > 0 THEN 100.0 * count(*) FILTER (WHERE classification = 'promoter') / count(*) END AS csat,
       CASE WHEN count(in_sla) > 0 THEN 100.0 * count(*) FILTER (WHERE in_sla) / count(*) END AS sla,
       quantile_cont(resolution_days, 0.5) AS median_resolution_days, avg(distinct_groups) AS mean_distinct_groups
FROM flags GROUP BY 1
"""

# Lower specification limits of the monthly KPIs; the upper limit is 100 for both.
KPI_LOWER_LIMITS = {"csat": 75.0, "sla": 90.0}


def process_capability(values: DataFrame, kpi_col: str, value_col: str, lsl: dict, usl: float = 100.0) -> DataFrame:
    """Cp, Cpk and sigma level per KPI from a long table of (kpi, value)."""
    limits = values.sparkSession.createDataFrame([(k, float(v)) for k, v in lsl.items()], f"{kpi_col} string, lsl double")
    v = values.filter(F.col(value_col).isNotNull())
    agg = v.groupBy(kpi_col).agg(F.count(F.lit(1)).alias("months"), F.avg(value_col).alias("mean"),
                                 F.stddev_samp(value_col).alias("sd"))
    out = limits.join(agg, on=kpi_col, how="left")
    ok = (F.col("sd") > 0) & (F.col("months") >= 2)
    cp = F.when(ok, (F.lit(usl) - F.col("lsl")) / (6 * F.col("sd")))
    cpk = F.when(ok, F.least(F.lit(usl) - F.col("mean"), F.col("mean") - F.col("lsl")) / (3 * F.col("sd")))
    return out.select(
        kpi_col, "lsl", F.coalesce(F.col("months"), F.lit(0)).cast("bigint").alias("months"), "mean", "sd",
        cp.alias("cp"), cpk.alias("cpk"),
        F.when(ok, F.least(F.greatest(3 * cpk, F.lit(0.0)), F.lit(6.0))).alias("sigma_level"),
    )


def kpi_capability(spark: SparkSession, base: str) -> DataFrame:
    """Capability of monthly CSAT (lower limit 75) and SLA (lower limit 90) against 100."""
    trends = monthly_trends_frame(clean_cases(read_table(spark, base, "cases")))
    long = trends.select(F.explode(F.array(
        F.struct(F.lit("csat").alias("kpi"), F.col("csat").alias("value")),
        F.struct(F.lit("sla").alias("kpi"), F.col("sla").alias("value")))).alias("k")).select("k.*")
    return process_capability(long, "kpi", "value", KPI_LOWER_LIMITS)


KPI_CAPABILITY_SQL = "WITH " + CASE_PARTS_SQL + """,
m AS (SELECT month_start,
       CASE WHEN count(rating) > 0 THEN 100.0 * count(*) FILTER (WHERE classification = 'promoter') / count(*) END AS csat,
       CASE WHEN count(in_sla) > 0 THEN 100.0 * count(*) FILTER (WHERE in_sla) / count(*) END AS sla
      FROM flags GROUP BY 1),
l AS (SELECT 'csat' AS kpi, 75.0 AS lsl, csat AS v FROM m UNION ALL SELECT 'sla', 90.0, sla FROM m),
a AS (SELECT kpi, CAST(any_value(lsl) AS DOUBLE) AS lsl, count(v) AS months, avg(v) AS mean, stddev_samp(v) AS sd FROM l GROUP BY kpi)
SELECT kpi, lsl, months, mean, sd,
       CASE WHEN sd > 0 AND months >= 2 THEN (100 - lsl) / (6 * sd) END AS cp,
       CASE WHEN sd > 0 AND months >= 2 THEN least(100 - mean, mean - lsl) / (3 * sd) END AS cpk,
       CASE WHEN sd > 0 AND months >= 2 THEN least(greatest(3 * least(100 - mean, mean - lsl) / (3 * sd), 0.0), 6.0) END AS sigma_level
FROM a
"""


def agent_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Agents whose CSAT lies strictly outside the 1.5 IQR fences of all rated agents."""
    flags = clean_cases(read_table(spark, base, "cases"))
    agents = flags.filter(F.col("rating").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("rated"),
        F.count_if(F.col("classification") == "promoter").alias("__p"))
    agents = agents.withColumn("csat", pct("__p", "rated")).drop("__p")
    q = exact_quantiles(agents, "csat", {"q1": 0.25, "q3": 0.75})
    out = agents.withColumn("q1", q.select("q1").scalar()).withColumn("q3", q.select("q3").scalar())
    iqr = F.col("q3") - F.col("q1")
    flag = F.when(F.col("csat") > F.col("q3") + 1.5 * iqr, F.lit("upper")).when(
        F.col("csat") < F.col("q1") - 1.5 * iqr, F.lit("lower"))
    return out.select("agent_id", "rated", "csat", "q1", "q3", flag.alias("flag"))


AGENT_OUTLIERS_SQL = "WITH " + CASE_PARTS_SQL + """,
a AS (SELECT agent_id, count(*) AS rated, 100.0 * count(*) FILTER (WHERE classification = 'promoter') / count(*) AS csat
      FROM flags WHERE rating IS NOT NULL GROUP BY 1),
q AS (SELECT quantile_cont(csat, 0.25) AS q1, quantile_cont(csat, 0.75) AS q3 FROM a)
SELECT agent_id, rated, csat, q1, q3,
       CASE WHEN csat > q3 + 1.5 * (q3 - q1) THEN 'upper' WHEN csat < q1 - 1.5 * (q3 - q1) THEN 'lower' END AS flag
FROM a, q
"""


def handle_time_histogram(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    """Handle time of distinct cases in equal-width bins (top bin holds the maximum)."""
    cases = distinct_cases(read_table(spark, base, "cases"))
    h = equal_width_bins(cases, "handle_time", bins)
    return h.select("bin", "lower", "upper", F.col("count").alias("cases"))


HANDLE_TIME_HISTOGRAM_SQL = """
WITH c AS (SELECT DISTINCT case_id, handle_time FROM cases),
b AS (SELECT min(handle_time) lo, max(handle_time) hi, (max(handle_time) - min(handle_time)) / 30.0 AS w FROM c),
g AS (SELECT CAST(unnest(range(0, 30)) AS INTEGER) AS bin),
e AS (SELECT g.bin, b.lo + g.bin * b.w AS lower, b.lo + (g.bin + 1) * b.w AS upper, b.w, b.hi FROM g, b)
SELECT e.bin, e.lower, e.upper,
       (SELECT count(*) FROM c WHERE CASE WHEN e.w = 0 THEN e.bin = 0
            ELSE c.handle_time >= e.lower AND (c.handle_time < e.upper OR (e.bin = 29 AND c.handle_time <= e.hi)) END) AS cases
FROM e
"""


def approx_resolution_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of resolution minutes per channel.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy of n), so this stays cheap for any case volume; the
    returned values are values of the data.
    """
    cases = distinct_cases(read_table(spark, base, "cases"))
    df = cases.select(clean_label("channel").alias("channel"), "resolution_minutes").filter(
        F.col("resolution_minutes").isNotNull())
    agg = df.groupBy("channel").agg(
        F.count(F.lit(1)).alias("cases"),
        F.percentile_approx("resolution_minutes", [0.5, 0.9], accuracy).alias("__q"))
    return agg.select("channel", "cases", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def case_sample(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Reproducible sample of distinct cases: each kept by a seeded hash of its case_id alone."""
    cases = read_table(spark, base, "cases").select("case_id", clean_label("channel").alias("channel"))
    cases = distinct_cases(cases)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("case_id")), F.lit(1_000_000))
    return cases.filter(bucket < F.lit(int(round(fraction * 1_000_000))))


def promoter_profile(spark: SparkSession, base: str) -> DataFrame:
    """Quartile ranges of handle time, resolution days and groups for promoters and detractors."""
    flags = clean_cases(read_table(spark, base, "cases")).filter(F.col("classification").isNotNull())
    cls = flags.groupBy("classification").agg(
        F.count(F.lit(1)).alias("cases"),
        pct(F.count_if(F.col("in_sla")), F.count("in_sla")).alias("sla_share"))
    rel = cls.agg(
        ((F.max(F.when(F.col("classification") == "promoter", F.col("sla_share"))) > 50)
         & (F.max(F.when(F.col("classification") == "detractor", F.col("sla_share"))) < 50)).alias("sla_relevant"))
    long = flags.select("classification", F.explode(F.array(
        F.struct(F.lit("handle_time").alias("measure"), F.col("handle_time").cast("double").alias("v")),
        F.struct(F.lit("resolution_days").alias("measure"), F.col("resolution_days").cast("double").alias("v")),
        F.struct(F.lit("distinct_groups").alias("measure"), F.col("distinct_groups").cast("double").alias("v")),
    )).alias("m")).select("classification", "m.measure", "m.v")
    q = exact_quantiles(long, "v", {"q1": 0.25, "q3": 0.75}, by=["classification", "measure"]).drop("__n")
    out = q.join(cls, on="classification").withColumn("sla_relevant", rel.scalar())
    return out.select("classification", "measure", "cases", "q1", "q3", ((F.col("q1") + F.col("q3")) / 2).alias("midpoint"),
                      "sla_share", "sla_relevant")


PROMOTER_PROFILE_SQL = "WITH " + CASE_PARTS_SQL + """,
r AS (SELECT * FROM flags WHERE classification IS NOT NULL),
c AS (SELECT classification, count(*) AS cases,
             100.0 * count(*) FILTER (WHERE in_sla) / nullif(count(in_sla), 0) AS sla_share FROM r GROUP BY 1),
rel AS (SELECT (max(sla_share) FILTER (WHERE classification = 'promoter') > 50)
               AND (max(sla_share) FILTER (WHERE classification = 'detractor') < 50) AS sla_relevant FROM c),
l AS (SELECT classification, 'handle_time' AS measure, CAST(handle_time AS DOUBLE) AS v FROM r
      UNION ALL SELECT classification, 'resolution_days', resolution_days FROM r
      UNION ALL SELECT classification, 'distinct_groups', CAST(distinct_groups AS DOUBLE) FROM r),
q AS (SELECT classification, measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY 1, 2)
SELECT q.classification, q.measure, c.cases, q.q1, q.q3, (q.q1 + q.q3) / 2 AS midpoint, c.sla_share, rel.sla_relevant
FROM q JOIN c USING (classification), rel
"""


def handle_time_density(spark: SparkSession, base: str, points: int = 101) -> DataFrame:
    """Gaussian kernel density of handle time per channel on a 101-point grid."""
    cases = distinct_cases(read_table(spark, base, "cases"))
    df = cases.select(clean_label("channel").alias("channel"), "handle_time")
    return kernel_density(df, "handle_time", ["channel"], points=points)


HANDLE_TIME_DENSITY_SQL = """
WITH c AS (SELECT DISTINCT case_id, lower(trim(channel)) AS channel, handle_time FROM cases),
s AS (SELECT channel, count(*) AS n, stddev_samp(handle_time) AS sd, min(handle_time) lo, max(handle_time) hi
      FROM c GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(handle_time) > 0),
g AS (SELECT s.*, 1.06 * sd * pow(CAST(n AS DOUBLE), -0.2) AS h, p.point,
             lo + (hi - lo) * p.point / 100.0 AS x
      FROM s, (SELECT CAST(unnest(range(0, 101)) AS INTEGER) AS point) p)
SELECT g.channel, g.point, g.x,
       sum(exp(-0.5 * ((g.x - c.handle_time) / g.h) * ((g.x - c.handle_time) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN c USING (channel) GROUP BY g.channel, g.point, g.x, g.n, g.h
"""


def positive_share(spark: SparkSession, base: str) -> DataFrame:
    """Percent of labelled comments that are positive, per month."""
    cases = distinct_cases(read_table(spark, base, "cases"))
    agg = cases.groupBy(month_start("opened_at").alias("month_start")).agg(
        F.count("sentiment").alias("labelled"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"))
    return agg.withColumn("positive_pct", F.coalesce(pct("positive", "labelled"), F.lit(0.0)))


POSITIVE_SHARE_SQL = """
WITH c AS (SELECT DISTINCT * FROM cases)
SELECT CAST(date_trunc('month', opened_at) AS DATE) AS month_start, count(sentiment) AS labelled,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       coalesce(100.0 * count(*) FILTER (WHERE sentiment = 'positive') / nullif(count(sentiment), 0), 0.0) AS positive_pct
FROM c GROUP BY 1
"""


SERVICE_MEASURES = ["csat", "sla", "median_resolution_days", "mean_distinct_groups"]


def service_kpi_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation matrix of the monthly service measures over the months that have them all."""
    from ..operators.statistics import correlation_matrix

    return correlation_matrix(monthly_trends(spark, base), SERVICE_MEASURES).select(
        "measure", "other_measure", F.col("rows").alias("months"), "r")


SERVICE_KPI_CORRELATION_SQL = "WITH t AS (" + MONTHLY_TRENDS_SQL.strip() + """),
m AS (SELECT * FROM t WHERE csat IS NOT NULL AND sla IS NOT NULL AND median_resolution_days IS NOT NULL
                        AND mean_distinct_groups IS NOT NULL),
l AS (UNPIVOT (SELECT month_start, csat, sla, median_resolution_days, mean_distinct_groups FROM m)
      ON csat, sla, median_resolution_days, mean_distinct_groups INTO NAME measure VALUE v),
v AS (SELECT * FROM l WHERE measure IN (SELECT measure FROM l GROUP BY 1 HAVING max(v) > min(v)))
SELECT a.measure, b.measure AS other_measure, count(*) AS months,
       CASE WHEN a.measure = b.measure THEN 1.0 ELSE corr(a.v, b.v) END AS r
FROM v a JOIN v b USING (month_start) WHERE (SELECT count(DISTINCT measure) FROM v) > 1 GROUP BY 1, 2
"""
