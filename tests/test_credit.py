import os

import pytest

from opsight.plans import credit as K

from helpers import assert_same, duck

CASES = [
    (K.application_prep, K.APPLICATION_PREP_SQL,
     "application_id string, applied_on date, national_id string, age int, income double, debt double, score int, "
     "years_employed int, dependants int, status string, payment_code int, employment_code int, marital_code int, "
     "rule_approved boolean"),
    (K.application_bands, K.APPLICATION_BANDS_SQL,
     "application_id string, age_band string, score_band string, income_band string"),
    (K.monthly_approvals, K.MONTHLY_APPROVALS_SQL,
     "month date, total bigint, reviewed bigint, approved bigint, rejected bigint, pending bigint, approval_rate double"),
    (K.approval_matrix, K.APPROVAL_MATRIX_SQL,
     "age_band string, employment string, reviewed bigint, approved bigint, approval_rate double"),
    (K.applicant_shares, K.APPLICANT_SHARES_SQL,
     "employment string, applications bigint, application_pct double, applicants bigint, applicant_pct double"),
    (K.income_equal_width_bands, K.INCOME_EQUAL_WIDTH_BANDS_SQL,
     "band int, lower double, upper double, applications bigint"),
    (K.credit_distribution_summary, K.CREDIT_DISTRIBUTION_SUMMARY_SQL,
     "measure string, n bigint, mean double, sd double, min double, q1 double, median double, q3 double, max double, "
     "low_outliers bigint, high_outliers bigint, skew string"),
    (K.application_pages, K.APPLICATION_PAGES_SQL,
     "position bigint, application_id string, applied_on date, national_id string, age int, income double, score int, "
     "approved int"),
    (K.application_reference_ids, K.APPLICATION_REFERENCE_IDS_SQL, "application_id string, reference string"),
    (K.recent_applications, K.RECENT_APPLICATIONS_SQL, "application_id string, applied_on date, status string"),
]


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ddl", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, base_name, fn, sql, ddl):
    base = os.path.join(data_root, base_name)
    assert_same(fn(spark, base), duck(base), sql, expected_ddl=ddl)


def test_approvals_example(spark):
    import datetime as dt
    rows = [("a", dt.date(2024, 1, 3), 1), ("b", dt.date(2024, 1, 9), 0), ("c", dt.date(2024, 1, 9), None),
            ("d", dt.date(2024, 2, 1), None)]
    df = spark.createDataFrame(rows, "application_id string, applied_on date, approved int")
    got = {r.month.month: r for r in K.monthly_approvals_frame(df).collect()}
    assert (got[1].total, got[1].reviewed, got[1].approval_rate) == (3, 2, 50.0)
    assert got[2].approval_rate is None


def test_reference_counter_never_truncates(spark):
    import datetime as dt
    from opsight.plans.credit import number_rows
    rows = [(f"SOL{i:05d}", dt.date(2024, 5, 1)) for i in range(120)]
    df = spark.createDataFrame(rows, "application_id string, applied_on date")
    from pyspark.sql import functions as F
    out = number_rows(df, ["application_id"], "n", by=["applied_on"]).orderBy("application_id").collect()
    assert [r.n for r in out] == list(range(1, 121))
