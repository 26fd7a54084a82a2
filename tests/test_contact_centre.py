import os

import pytest

from opsight.plans import contact_centre as C

from helpers import assert_same, duck

CASES = [
    (C.case_flags, C.CASE_FLAGS_SQL,
     "case_id string, opened_at timestamp_ntz, month_start date, week_start date, channel string, agent_id bigint, "
     "in_sla boolean, rating int, classification string, resolution_days double, handle_time double, steps int, "
     "distinct_groups int, first_group string, last_group string"),
    (C.monthly_scorecard, C.MONTHLY_SCORECARD_SQL,
     "month_start date, channel string, last_group string, cases bigint, surveys bigint, promoters bigint, "
     "detractors bigint, csat double, sla double, mean_resolution_days double, mean_distinct_groups double, mean_rating double"),
    (C.monthly_trends, C.MONTHLY_TRENDS_SQL,
     "month_start date, cases bigint, csat double, sla double, median_resolution_days double, mean_distinct_groups double"),
    (C.kpi_capability, C.KPI_CAPABILITY_SQL,
     "kpi string, lsl double, months bigint, mean double, sd double, cp double, cpk double, sigma_level double"),
    (C.agent_outliers, C.AGENT_OUTLIERS_SQL,
     "agent_id bigint, rated bigint, csat double, q1 double, q3 double, flag string"),
    (C.handle_time_histogram, C.HANDLE_TIME_HISTOGRAM_SQL, "bin int, lower double, upper double, cases bigint"),
    (C.promoter_profile, C.PROMOTER_PROFILE_SQL,
     "classification string, measure string, cases bigint, q1 double, q3 double, midpoint double, sla_share double, "
     "sla_relevant boolean"),
    (C.handle_time_density, C.HANDLE_TIME_DENSITY_SQL, "channel string, point int, x double, density double"),
    (C.positive_share, C.POSITIVE_SHARE_SQL, "month_start date, labelled bigint, positive bigint, positive_pct double"),
]


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ddl", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, base_name, fn, sql, ddl):
    base = os.path.join(data_root, base_name)
    assert_same(fn(spark, base), duck(base), sql, expected_ddl=ddl)


def test_capability_example(spark):
    vals = spark.createDataFrame([("csat", 80.0), ("csat", 85.0), ("csat", 90.0)], "kpi string, value double")
    row = C.process_capability(vals, "kpi", "value", {"csat": 75.0}).collect()[0]
    assert round(row.cp, 2) == 0.83 and round(row.cpk, 2) == 0.67 and round(row.sigma_level, 1) == 2.0


def test_week_starts_on_sunday(spark):
    from pyspark.sql import functions as F
    from opsight.functions.scalar import week_start
    row = spark.range(1).select(week_start(F.lit("2024-01-07").cast("date")).alias("s"),
                                week_start(F.lit("2024-01-07").cast("date"), "monday").alias("m")).collect()[0]
    assert str(row.s) == "2024-01-07" and str(row.m) == "2024-01-01"


def test_approx_quantiles_within_rank_error(spark, sf001):
    import duckdb
    got = {r.channel: r for r in C.approx_resolution_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    vals = con.sql("SELECT lower(trim(channel)) ch, resolution_minutes v FROM (SELECT DISTINCT * FROM cases) "
                   "WHERE resolution_minutes IS NOT NULL").fetchall()
    by = {}
    for ch, v in vals:
        by.setdefault(ch, []).append(v)
    for ch, vs in by.items():
        vs.sort()
        n = len(vs)
        r = got[ch]
        assert r.cases == n
        for p, q in ((0.5, r.p50), (0.9, r.p90)):
            assert q in vs
            lo = vs.index(q)
            hi = n - 1 - vs[::-1].index(q)
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_case_sample_is_stable(spark, sf001):
    a = C.case_sample(spark, sf001)
    b = C.case_sample(spark, sf001).repartition(3)
    assert sorted(r.case_id for r in a.collect()) == sorted(r.case_id for r in b.collect())
    counts = {r.channel: r["count"] for r in a.groupBy("channel").count().collect()}
    from opsight.session import read_table
    from opsight.functions.scalar import clean_label
    tot = {r.channel: r["count"] for r in read_table(spark, sf001, "cases").dropDuplicates(["case_id"])
           .groupBy(clean_label("channel").alias("channel")).count().collect()}
    for ch, n in tot.items():
        assert abs(counts.get(ch, 0) - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1


def test_capability_needs_two_months(spark):
    vals = spark.createDataFrame([("csat", 80.0)], "kpi string, value double")
    row = C.process_capability(vals, "kpi", "value", {"csat": 75.0}).collect()[0]
    assert row.months == 1 and row.cp is None and row.cpk is None and row.sigma_level is None
