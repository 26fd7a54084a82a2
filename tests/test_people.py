import datetime as dt
import os

import pytest

from opsight.plans import people as P

from helpers import assert_same, duck

CASES = [
    (P.staff_current_upsert, P.STAFF_CURRENT_UPSERT_SQL,
     "employee_id bigint, extracted_at timestamp_ntz, first_name string, last_name string, gender string, age int, "
     "department string, role string, shift string, hire_date date, termination_date date, leave_date date, "
     "salary decimal(10,2), location string, status string, performance int"),
    (P.timesheet_ingest, P.TIMESHEET_INGEST_SQL,
     "entry_id bigint, employee_id bigint, work_date date, received_at timestamp_ntz, hours decimal(5,2), shift string, "
     "overtime decimal(5,2)"),
    (P.survey_ingest, P.SURVEY_INGEST_SQL,
     "survey_id bigint, employee_id bigint, answered_on date, satisfaction int, response string, sentiment string"),
    (P.employee_features, P.EMPLOYEE_FEATURES_SQL,
     "employee_id bigint, department string, status string, terminated boolean, entries bigint, mean_hours double, "
     "mean_overtime double, surveys bigint, mean_satisfaction double"),
    (P.weekly_overtime, P.WEEKLY_OVERTIME_SQL,
     "department string, week_start date, entries bigint, overtime decimal(15,2)"),
    (P.absenteeism, P.ABSENTEEISM_SQL,
     "department string, month date, entries bigint, absences bigint, absence_pct double"),
    (P.expected_workdays, P.EXPECTED_WORKDAYS_SQL,
     "employee_id bigint, range_start date, range_end date, expected int, recorded int, coverage double"),
    (P.overtime_series_health, P.OVERTIME_SERIES_HEALTH_SQL,
     "department string, first_week date, last_week date, expected int, present int, missing_share double, longest_gap int"),
    (P.overtime_decompose, P.OVERTIME_DECOMPOSE_SQL,
     "department string, week_start date, y double, trend double, seasonal double, residual double"),
    (P.overtime_autocorrelation, P.OVERTIME_AUTOCORRELATION_SQL,
     "department string, lag int, acf double, band double, significant boolean, period int"),
    (P.overtime_outlier_replace, P.OVERTIME_OUTLIER_REPLACE_SQL,
     "department string, week_start date, overtime double, adjusted double, replaced boolean"),
    (P.department_overtime_correlation, P.DEPARTMENT_OVERTIME_CORRELATION_SQL,
     "department_a string, department_b string, n bigint, r double"),
]


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ddl", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, base_name, fn, sql, ddl):
    base = os.path.join(data_root, base_name)
    assert_same(fn(spark, base), duck(base), sql, expected_ddl=ddl)


def test_weekdays_formula_matches_enumeration(spark):
    from pyspark.sql import functions as F
    rows = []
    start = dt.date(2024, 1, 1)
    for a in range(0, 15):
        for b in range(-2, 30):
            rows.append((start + dt.timedelta(days=a), start + dt.timedelta(days=a + b)))
    df = spark.createDataFrame(rows, "s date, e date")
    got = df.select("s", "e", P.weekdays_between(F.col("s"), F.col("e")).alias("n")).collect()
    for r in got:
        want = sum(1 for i in range((r.e - r.s).days + 1) if (r.s + dt.timedelta(days=i)).weekday() < 5)
        assert r.n == max(want, 0), (r.s, r.e, r.n, want)


def test_employee_without_entries_gets_null_means(spark):
    # invented staff, entries and surveys for the test
    staff = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "Ops", " Active "), (2, dt.datetime(2024, 1, 1), "HR", "terminated")],
        "employee_id long, extracted_at timestamp_ntz, department string, status string")
    for c, t in [("first_name", "string"), ("last_name", "string"), ("gender", "string"), ("age", "int"),
                 ("role", "string"), ("shift", "string"), ("hire_date", "date"), ("termination_date", "date"),
                 ("leave_date", "date"), ("salary", "decimal(10,2)"), ("location", "string"), ("performance", "int")]:
        from pyspark.sql import functions as F
        staff = staff.withColumn(c, F.lit(None).cast(t))
    entries = spark.createDataFrame([(10, 1, 8.0, 1.0), (11, 1, 6.0, None)],
                                    "entry_id long, employee_id long, hours double, overtime double")
    surveys = spark.createDataFrame([(1, 1, 4), (2, 1, 5), (3, 1, None)], "survey_id long, employee_id long, satisfaction int")
    got = {r.employee_id: r for r in P.employee_features_frame(staff, entries, surveys).collect()}
    assert got[1].entries == 2 and got[1].mean_hours == 7.0 and got[1].mean_overtime == 1.0
    assert got[1].surveys == 3 and got[1].mean_satisfaction == 4.5 and got[1].status == "active"
    assert got[2].entries == 0 and got[2].mean_hours is None and got[2].mean_satisfaction is None and got[2].terminated


def test_timesheet_load_is_idempotent(spark, sf001):
    import tempfile
    from opsight.session import read_table
    out = tempfile.mkdtemp(prefix="ts-load-", dir="/tmp")
    target, quarantine = os.path.join(out, "entries"), os.path.join(out, "quarantine")
    ts, staff = read_table(spark, sf001, "timesheets"), read_table(spark, sf001, "staff")
    first = P.run_timesheet_load(spark, ts, staff, target, quarantine)
    again = P.run_timesheet_load(spark, ts, staff, target, quarantine)
    assert first["inserted"] > 0 and again["inserted"] == 0
    assert spark.read.parquet(target).count() == P.timesheet_ingest(spark, sf001).count()
