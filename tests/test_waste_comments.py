import os

import pytest

from opsight.plans import comments as T
from opsight.plans import waste as W

from helpers import assert_same, duck

CASES = [
    (W.waste_register_current, W.WASTE_REGISTER_CURRENT_SQL,
     "record_id bigint, code string, record_date date, city string, site string, process string, waste string, "
     "hazard string, packaging string, handler string, delivery string, description string, kg double, "
     "certificate string, created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz, state string"),
    (W.waste_code_assignment, W.WASTE_CODE_ASSIGNMENT_SQL, "record_id bigint, code string, assigned boolean"),
    (W.waste_dimension_keys, W.WASTE_DIMENSION_KEYS_SQL,
     "record_id bigint, city_id bigint, site_id bigint, process_id bigint, waste_id bigint, packaging_id bigint, "
     "handler_id bigint, delivery_id bigint"),
    (W.waste_kpis, W.WASTE_KPIS_SQL,
     "entries bigint, received bigint, pending bigint, tonnes double, hazardous_pct double, non_hazardous_pct double, "
     "special_pct double"),
    (W.waste_breakdowns, W.WASTE_BREAKDOWNS_SQL,
     "breakdown string, key1 string, key2 string, entries bigint, tonnes double"),
    (W.waste_pareto, W.WASTE_PARETO_SQL, "rank int, waste string, tonnes double, cumulative_pct double"),
    (T.comment_terms, T.COMMENT_TERMS_SQL, "term string, count bigint, rank int"),
    (T.comment_tfidf, T.COMMENT_TFIDF_SQL, "case_id string, term string, n bigint, tf double, tfidf double"),
    (T.issue_tagging, T.ISSUE_TAGGING_SQL, "case_id string, issue string, matches int"),
    (T.issue_breakdown, T.ISSUE_BREAKDOWN_SQL, "sentiment string, issue string, cases bigint, share_pct double"),
]


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ddl", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, base_name, fn, sql, ddl):
    base = os.path.join(data_root, base_name)
    assert_same(fn(spark, base), duck(base), sql, expected_ddl=ddl)


def test_tokens_keep_accents_and_ignore_case(spark):
    from pyspark.sql import functions as F
    from opsight.functions.scalar import tokens
    df = spark.createDataFrame([("El ENVÍO llegó tarde!! 3 veces",)], "t string")
    assert df.select(tokens("t").alias("x")).collect()[0].x == ["el", "envío", "llegó", "tarde", "veces"]


def test_issue_ties_and_other(spark):
    # invented comments for the test
    df = spark.createDataFrame([("1", "refund for my late order"), ("2", ""), ("3", "nothing relevant"),
                                ("4", "Invoice INVOICE login")], "case_id string, comment string")
    got = {r.case_id: (r.issue, r.matches) for r in T.tag_issues(df, "comment").collect()}
    assert got == {"1": ("delivery", 2), "2": ("other", 0), "3": ("other", 0), "4": ("billing", 1)}


def test_codes_unique_and_rerun_assigns_nothing(spark, sf001):
    from pyspark.sql import functions as F
    from opsight.session import read_table
    rec = read_table(spark, sf001, "waste_records")
    out = W.assign_codes_frame(rec)
    assert out.count() == out.select("code").distinct().count()
    cur = W.current_versions(rec).drop("code").join(out.select("record_id", "code"), "record_id")
    again = W.assign_codes_frame(cur)
    assert again.filter(F.col("assigned")).count() == 0


def test_comment_weights_read_cases_in_bounded_tasks(spark, tmp_path):
    from pyspark.sql import functions as F

    # comments made up for the test; every thousandth case comes twice
    cases = spark.range(500_000, numPartitions=2).select(
        F.concat(F.lit("c"), "id").alias("case_id"), F.when(F.col("id") % 2 == 0, "late parcel").otherwise("late").alias("comment"))
    cases.union(cases.limit(500)).write.parquet(f"{tmp_path}/cases.parquet")
    found = T.commented_cases(spark, str(tmp_path))
    sizes = [r[0] for r in found.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert found.rdd.getNumPartitions() == 11 and sum(sizes) == 500_000 and max(sizes) < 55_000
    weights = T.comment_tfidf(spark, str(tmp_path)).groupBy("term", "n", "tf", "tfidf").count()
    assert sorted(tuple(r) for r in weights.collect()) == [
        ("late", 1, 0.5, 0.0, 250_000), ("late", 1, 1.0, 0.0, 250_000), ("parcel", 1, 0.5, 0.5, 250_000)]
