"""People-analytics jobs: HR extracts, time entries, surveys, features and weekly overtime series.

Staff rows come from half-yearly extracts; an employee's current row is the
one from the newest extract.  Time entries are sent weekly, sometimes twice
(corrected copies arrive later); the first arrival of an entry wins.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import clean_label, is_weekday, month_start, week_start
from ..operators.aggregates import exact_quantiles
from ..operators.tables import pick_per_key, require_columns, split_orphans, upsert
from ..session import read_table

STAFF_COLUMNS = ["employee_id", "extracted_at", "first_name", "last_name", "gender", "age", "department", "role",
                 "shift", "hire_date", "termination_date", "leave_date", "salary", "location", "status", "performance"]
TIMESHEET_COLUMNS = ["entry_id", "employee_id", "work_date", "received_at", "hours", "shift", "overtime"]
SURVEY_COLUMNS = ["survey_id", "employee_id", "answered_on", "satisfaction", "response", "sentiment"]
PERIOD_START = "2023-01-02"
PERIOD_END = "2024-12-31"


# --------------------------------------------------------------------------- loading

def current_staff_frame(staff: DataFrame) -> DataFrame:
    """Each employee's row from the newest extract, status trimmed and lower-cased."""
    latest = pick_per_key(staff, "employee_id", ["extracted_at"], latest=True)
    return latest.withColumn("status", clean_label("status")).select(*STAFF_COLUMNS)


def staff_current_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current employee table after upserting every HR extract by employee_id."""
    return current_staff_frame(read_table(spark, base, "staff"))


def apply_staff_extract(current: DataFrame | None, extract: DataFrame) -> DataFrame:
    """Next version of the current-employee table after one extract (incoming rows replace stored ones).

    Raises ``ValueError`` naming the missing columns when the extract lacks any.
    """
    missing = require_columns(extract, STAFF_COLUMNS)
    if missing:
        raise ValueError(f"extract lacks required columns: {missing}")
    batch = extract.select(*STAFF_COLUMNS).withColumn("status", clean_label("status"))
    if current is None:
        return pick_per_key(batch, "employee_id", ["extracted_at"])
    both = current.unionByName(batch)
    return pick_per_key(both, "employee_id", ["extracted_at"])


def _existing_employees(staff: DataFrame) -> DataFrame:
    return staff.select("employee_id").distinct()


def timesheet_split(timesheets: DataFrame, staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded entries: first arrival per entry of a known employee, quarantined entries with a reason)."""
    known, orphans = split_orphans(timesheets, _existing_employees(staff), "employee_id")
    loaded = pick_per_key(known, "entry_id", ["received_at"], latest=False).select(*TIMESHEET_COLUMNS)
    quarantine = orphans.select(*TIMESHEET_COLUMNS).withColumn("reason", F.lit("unknown employee"))
    return loaded, quarantine


def loaded_entries(spark: SparkSession, base: str) -> DataFrame:
    return timesheet_split(read_table(spark, base, "timesheets"), read_table(spark, base, "staff"))[0]


def timesheet_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Time entries as loaded: unseen entry ids of existing employees, first arrival wins."""
    return loaded_entries(spark, base)


def survey_split(surveys: DataFrame, staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct answers of existing employees, orphan answers with the reason)."""
    distinct = surveys.dropDuplicates(["survey_id"]).select(*SURVEY_COLUMNS)
    known, orphans = split_orphans(distinct, _existing_employees(staff), "employee_id")
    return known, orphans.withColumn("reason", F.lit("unknown employee"))


def survey_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Survey answers without duplicate ids, skipping answers of unknown employees."""
    return survey_split(read_table(spark, base, "staff_surveys"), read_table(spark, base, "staff"))[0]


CURRENT_STAFF_SQL = """
cur AS (SELECT * REPLACE (lower(trim(status)) AS status) FROM staff
        QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) = 1),
ent AS (SELECT DISTINCT * FROM timesheets WHERE employee_id IN (SELECT employee_id FROM staff)
        QUALIFY rank() OVER (PARTITION BY entry_id ORDER BY received_at) = 1)"""

STAFF_CURRENT_UPSERT_SQL = "WITH " + CURRENT_STAFF_SQL + "\nSELECT " + ", ".join(STAFF_COLUMNS) + " FROM cur\n"
TIMESHEET_INGEST_SQL = "WITH " + CURRENT_STAFF_SQL + "\nSELECT " + ", ".join(TIMESHEET_COLUMNS) + " FROM ent\n"
SURVEY_INGEST_SQL = """
SELECT DISTINCT survey_id, employee_id, answered_on, satisfaction, response, sentiment FROM staff_surveys
WHERE employee_id IN (SELECT employee_id FROM staff)
"""


def run_timesheet_load(spark: SparkSession, batch: DataFrame, staff: DataFrame, target: str, quarantine: str) -> dict:
    """Insert-only load of one batch of time entries into ``target`` (Parquet), orphans to ``quarantine``.

    Entries already stored are skipped, so loading the same rows again adds
    nothing, to the quarantine neither.  Returns inserted, skipped and
    quarantined counts.
    """
    return _insert_only(spark, batch, TIMESHEET_COLUMNS, "entry_id", lambda rows: timesheet_split(rows, staff), target, quarantine)


def run_survey_load(spark: SparkSession, batch: DataFrame, staff: DataFrame, target: str, quarantine: str) -> dict:
    """Insert-only load of one batch of survey answers, as for time entries; orphans keep the reason."""
    return _insert_only(spark, batch, SURVEY_COLUMNS, "survey_id", lambda rows: survey_split(rows, staff), target, quarantine)


def _insert_only(spark: SparkSession, batch: DataFrame, columns: Sequence[str], key: str, split, target: str, quarantine: str) -> dict:
    from ..sources.sinks import path_exists
    missing = require_columns(batch, columns)
    if missing:
        raise ValueError(f"batch lacks required columns: {missing}")
    loaded, orphans = split(batch)

    def append_unseen(rows: DataFrame, path: str) -> int:
        given = rows.columns
        if path_exists(spark, path):
            rows = rows.join(spark.read.parquet(path).select(key), key, "left_anti")
        rows = rows.select(*given).cache()
        n = rows.count()
        rows.write.mode("append").parquet(path)
        rows.unpersist()
        return n

    inserted, quarantined = append_unseen(loaded, target), append_unseen(orphans, quarantine)
    return {"inserted": inserted, "skipped": batch.count() - inserted - quarantined, "quarantined": quarantined}


# --------------------------------------------------------------------------- features

def employee_features_frame(staff: DataFrame, entries: DataFrame, surveys: DataFrame) -> DataFrame:
    """One row per current employee with mean hours, overtime and satisfaction and a terminated flag.

    Entries and surveys are aggregated per employee before the join, so the
    two child tables never multiply each other's rows.
    """
    cur = current_staff_frame(staff)
    t = entries.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("entries"), F.avg(F.col("hours").cast("double")).alias("mean_hours"),
        F.avg(F.col("overtime").cast("double")).alias("mean_overtime"))
    s = surveys.dropDuplicates(["survey_id"]).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("surveys"), F.avg(F.col("satisfaction").cast("double")).alias("mean_satisfaction"))
    out = cur.join(t, "employee_id", "left").join(s, "employee_id", "left")
    return out.select("employee_id", "department", "status", (F.col("status") == "terminated").alias("terminated"),
                      F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"), "mean_hours", "mean_overtime",
                      F.coalesce("surveys", F.lit(0)).cast("bigint").alias("surveys"), "mean_satisfaction")


def employee_features(spark: SparkSession, base: str) -> DataFrame:
    """Turnover-model features per current employee."""
    return employee_features_frame(read_table(spark, base, "staff"), loaded_entries(spark, base),
                                   read_table(spark, base, "staff_surveys"))


EMPLOYEE_FEATURES_SQL = "WITH " + CURRENT_STAFF_SQL + """,
t AS (SELECT employee_id, count(*) AS entries, avg(CAST(hours AS DOUBLE)) AS mean_hours,
             avg(CAST(overtime AS DOUBLE)) AS mean_overtime FROM ent GROUP BY 1),
s AS (SELECT employee_id, count(*) AS surveys, avg(CAST(satisfaction AS DOUBLE)) AS mean_satisfaction
      FROM (SELECT DISTINCT * FROM staff_surveys) GROUP BY 1)
SELECT c.employee_id, c.department, c.status, c.status = 'terminated' AS terminated,
       coalesce(t.entries, 0) AS entries, t.mean_hours, t.mean_overtime, coalesce(s.surveys, 0) AS surveys,
       s.mean_satisfaction
FROM cur c LEFT JOIN t USING (employee_id) LEFT JOIN s USING (employee_id)
"""


def entries_with_department(staff: DataFrame, entries: DataFrame) -> DataFrame:
    dept = current_staff_frame(staff).select("employee_id", "department")
    return entries.join(dept, "employee_id", "inner")


def weekly_overtime_frame(staff: DataFrame, entries: DataFrame) -> DataFrame:
    """Overtime hours per department and Sunday-starting week (weeks with entries only)."""
    e = entries_with_department(staff, entries)
    agg = e.groupBy("department", week_start("work_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("overtime").alias("overtime"))
    return agg.select("department", "week_start", "entries",
                      F.coalesce(F.col("overtime"), F.lit(0).cast("decimal(15,2)")).cast("decimal(15,2)").alias("overtime"))


def weekly_overtime(spark: SparkSession, base: str) -> DataFrame:
    """Overtime per department and Sunday-starting week."""
    return weekly_overtime_frame(read_table(spark, base, "staff"), loaded_entries(spark, base))


WEEKLY_SQL = CURRENT_STAFF_SQL + """,
wk AS (SELECT c.department, CAST(e.work_date - CAST(dayofweek(e.work_date) AS INTEGER) AS DATE) AS week_start,
              count(*) AS entries, CAST(coalesce(sum(e.overtime), 0) AS DECIMAL(15,2)) AS overtime
       FROM ent e JOIN cur c USING (employee_id) GROUP BY 1, 2)"""

WEEKLY_OVERTIME_SQL = "WITH " + WEEKLY_SQL + "\nSELECT * FROM wk\n"


def absenteeism(spark: SparkSession, base: str) -> DataFrame:
    """Absence rate per department and month over weekday entries."""
    e = entries_with_department(read_table(spark, base, "staff"), loaded_entries(spark, base)).filter(
        is_weekday("work_date"))
    absent = (F.col("hours") == 0) & (F.col("overtime") == 0)
    agg = e.groupBy("department", month_start("work_date").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.coalesce(absent, F.lit(False))).alias("absences"))
    return agg.withColumn("absence_pct", F.col("absences") * 100.0 / F.col("entries"))


ABSENTEEISM_SQL = "WITH " + CURRENT_STAFF_SQL + """
SELECT c.department, CAST(date_trunc('month', e.work_date) AS DATE) AS month, count(*) AS entries,
       count(*) FILTER (WHERE e.hours = 0 AND e.overtime = 0) AS absences,
       100.0 * count(*) FILTER (WHERE e.hours = 0 AND e.overtime = 0) / count(*) AS absence_pct
FROM ent e JOIN cur c USING (employee_id) WHERE isodow(e.work_date) <= 5 GROUP BY 1, 2
"""


def weekdays_between(start, end) -> F.Column:
    """Monday-to-Friday days from ``start`` to ``end`` inclusive (0 when end precedes start), no row expansion."""
    days = F.datediff(end, start) + 1
    weeks = F.floor(days / 7)
    rem = days - weeks * 7
    a = F.weekday(start)
    last = a + rem - 1

    def overlap(p, q):
        return F.greatest(F.lit(0), F.least(last, F.lit(q)) - F.greatest(a, F.lit(p)) + 1)

    return F.when(days <= 0, F.lit(0)).otherwise(weeks * 5 + overlap(0, 4) + overlap(7, 11)).cast("int")


def expected_workdays_frame(staff: DataFrame, entries: DataFrame, holidays: Sequence[_dt.date] = (),
                            start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Expected weekdays of employment in the period against distinct days with loaded entries."""
    cur = current_staff_frame(staff)
    rs = F.greatest(F.col("hire_date"), F.lit(start).cast("date"))
    re_ = F.least(F.col("termination_date"), F.col("leave_date"), F.lit(end).cast("date"))
    emp = cur.select("employee_id", rs.alias("range_start"), re_.alias("range_end"))
    emp = emp.withColumn("__wd", weekdays_between(F.col("range_start"), F.col("range_end")))
    if holidays:
        spark = staff.sparkSession
        hol = spark.createDataFrame([(h,) for h in holidays], "h date").filter(is_weekday("h"))
        hit = emp.join(F.broadcast(hol), (F.col("h") >= F.col("range_start")) & (F.col("h") <= F.col("range_end")))
        per = hit.groupBy("employee_id").agg(F.count(F.lit(1)).alias("__hol"))
        emp = emp.join(per, "employee_id", "left").withColumn("__wd", F.col("__wd") - F.coalesce("__hol", F.lit(0))).drop("__hol")
    rec = entries.select("employee_id", "work_date").join(emp.select("employee_id", "range_start", "range_end"), "employee_id")
    rec = rec.filter((F.col("work_date") >= F.col("range_start")) & (F.col("work_date") <= F.col("range_end")))
    rec = rec.groupBy("employee_id").agg(F.countDistinct("work_date").alias("recorded"))
    out = emp.join(rec, "employee_id", "left")
    return out.select("employee_id", "range_start", "range_end", F.col("__wd").cast("int").alias("expected"),
                      F.coalesce("recorded", F.lit(0)).cast("int").alias("recorded"),
                      F.when(F.col("__wd") > 0, F.coalesce("recorded", F.lit(0)) / F.col("__wd")).alias("coverage"))


def expected_workdays(spark: SparkSession, base: str, holidays: Sequence[_dt.date] = ()) -> DataFrame:
    """Expected weekdays of each employee's employment in the timesheet period against days recorded."""
    return expected_workdays_frame(read_table(spark, base, "staff"), loaded_entries(spark, base), holidays)


EXPECTED_WORKDAYS_SQL = "WITH " + CURRENT_STAFF_SQL + """,
r AS (SELECT employee_id, greatest(hire_date, DATE '2023-01-02') AS range_start,
             least(termination_date, leave_date, DATE '2024-12-31') AS range_end FROM cur),
x AS (SELECT r.employee_id, r.range_start, r.range_end,
             CAST((SELECT count(*) FROM generate_series(r.range_start, r.range_end, INTERVAL 1 DAY) g(d)
                   WHERE isodow(g.d) <= 5) AS INTEGER) AS expected FROM r),
rec AS (SELECT x.employee_id, count(DISTINCT e.work_date) AS recorded FROM x JOIN ent e
        ON e.employee_id = x.employee_id AND e.work_date BETWEEN x.range_start AND x.range_end GROUP BY 1)
SELECT x.employee_id, x.range_start, x.range_end, x.expected, CAST(coalesce(rec.recorded, 0) AS INTEGER) AS recorded,
       CASE WHEN x.expected > 0 THEN coalesce(rec.recorded, 0) / x.expected END AS coverage
FROM x LEFT JOIN rec USING (employee_id)
"""


# --------------------------------------------------------------------------- weekly overtime series

def _weekly(spark, base) -> DataFrame:
    return weekly_overtime(spark, base)


def regular_weeks(weekly: DataFrame) -> DataFrame:
    """Each department's series on every week from its first to last week, missing weeks as 0."""
    span = weekly.groupBy("department").agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    grid = span.select("department", F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week_start"),
                       "first")
    grid = grid.withColumn("t", (F.datediff("week_start", "first") / 7).cast("int")).drop("first")
    out = grid.join(weekly.select("department", "week_start", F.col("overtime").cast("double").alias("v")),
                    ["department", "week_start"], "left")
    return out.select("department", "week_start", "t", F.coalesce("v", F.lit(0.0)).alias("y"))


def overtime_series_health(spark: SparkSession, base: str) -> DataFrame:
    """Span, missing weeks and longest run of missing weeks per department series."""
    w = _weekly(spark, base)
    gaps = w.withColumn("__prev", F.lag("week_start").over(Window.partitionBy("department").orderBy("week_start")))
    gaps = gaps.withColumn("__gap", (F.datediff("week_start", "__prev") / 7 - 1).cast("int"))
    agg = gaps.groupBy("department").agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"),
        F.count(F.lit(1)).alias("present"), F.max("__gap").alias("__maxgap"))
    expected = (F.datediff("last_week", "first_week") / 7 + 1).cast("int")
    return agg.select("department", "first_week", "last_week", expected.alias("expected"),
                      F.col("present").cast("int").alias("present"),
                      (1 - F.col("present") / expected).alias("missing_share"),
                      F.coalesce("__maxgap", F.lit(0)).cast("int").alias("longest_gap"))


OVERTIME_SERIES_HEALTH_SQL = "WITH " + WEEKLY_SQL + """,
g AS (SELECT *, CAST((week_start - lag(week_start) OVER (PARTITION BY department ORDER BY week_start)) / 7 - 1 AS INTEGER) AS gap FROM wk)
SELECT department, min(week_start) AS first_week, max(week_start) AS last_week,
       CAST((max(week_start) - min(week_start)) / 7 + 1 AS INTEGER) AS expected, CAST(count(*) AS INTEGER) AS present,
       1 - count(*) / ((max(week_start) - min(week_start)) / 7 + 1) AS missing_share,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM g GROUP BY 1
"""


def decompose_frame(series: DataFrame, period: int = 13, min_weeks: int = 26) -> DataFrame:
    """Additive decomposition: centred moving-average trend, phase-mean season and residual."""
    half = period // 2
    n = series.groupBy("department").agg(F.count(F.lit(1)).alias("__n"))
    s = series.join(n, "department").filter(F.col("__n") >= min_weeks)
    w = Window.partitionBy("department").orderBy("t").rowsBetween(-half, half)
    s = s.withColumn("__cnt", F.count(F.lit(1)).over(w)).withColumn("__avg", F.avg("y").over(w))
    s = s.withColumn("trend", F.when(F.col("__cnt") == period, F.col("__avg")))
    s = s.withColumn("phase", F.pmod(F.col("t"), F.lit(period)))
    phase = s.groupBy("department", "phase").agg(F.avg(F.col("y") - F.col("trend")).alias("__pm"))
    phase = phase.withColumn("seasonal", F.col("__pm") - F.avg("__pm").over(Window.partitionBy("department")))
    out = s.join(phase.select("department", "phase", "seasonal"), ["department", "phase"])
    return out.select("department", "week_start", "y", "trend", "seasonal",
                      (F.col("y") - F.col("trend") - F.col("seasonal")).alias("residual"))


def overtime_decompose(spark: SparkSession, base: str) -> DataFrame:
    """Weekly department overtime as trend + 13-week season + residual."""
    return decompose_frame(regular_weeks(_weekly(spark, base)))


REGULAR_SQL = WEEKLY_SQL + """,
sp AS (SELECT department, min(week_start) AS f, max(week_start) AS l FROM wk GROUP BY 1),
grid AS (SELECT department, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) AS week_start, f FROM sp),
reg AS (SELECT g.department, g.week_start, CAST((g.week_start - g.f) / 7 AS INTEGER) AS t,
               coalesce(CAST(w.overtime AS DOUBLE), 0.0) AS y
        FROM grid g LEFT JOIN wk w USING (department, week_start))"""

OVERTIME_DECOMPOSE_SQL = "WITH " + REGULAR_SQL + """,
s AS (SELECT r.*, CASE WHEN count(*) OVER w = 13 THEN avg(y) OVER w END AS trend, t % 13 AS phase
      FROM reg r WHERE department IN (SELECT department FROM reg GROUP BY 1 HAVING count(*) >= 26)
      WINDOW w AS (PARTITION BY department ORDER BY t ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)),
p AS (SELECT department, phase, avg(y - trend) AS pm FROM s GROUP BY 1, 2),
q AS (SELECT department, phase, pm - avg(pm) OVER (PARTITION BY department) AS seasonal FROM p)
SELECT s.department, s.week_start, s.y, s.trend, q.seasonal, s.y - s.trend - q.seasonal AS residual
FROM s JOIN q USING (department, phase)
"""


def autocorrelation_frame(series: DataFrame, max_lag: int = 52, preferred: Sequence[int] = (13, 26, 52),
                          min_points: int = 10) -> DataFrame:
    """ACF per department for lags 1..min(n/2, 52) with 95% bands and the detected seasonal period.

    Lagged products come from an equi-join of the series with itself on
    (department, t + lag); nothing is gathered per department.
    """
    stats = series.groupBy("department").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("m"))
    s = series.join(stats, "department").withColumn("d", F.col("y") - F.col("m"))
    denom = s.groupBy("department").agg(F.sum(F.col("d") * F.col("d")).alias("den"))
    lags = stats.select("department", "n", F.explode(F.sequence(F.lit(1), F.greatest(F.least(F.floor(F.col("n") / 2), F.lit(max_lag)), F.lit(1)))).alias("lag"))
    lags = lags.filter(F.col("lag") <= F.floor(F.col("n") / 2))
    left = s.select("department", "t", "d").join(lags.select("department", "lag"), "department")
    right = s.select("department", F.col("t").alias("t2"), F.col("d").alias("d2"))
    prod = left.join(right, (left["department"] == right["department"]) & (right["t2"] == left["t"] + left["lag"])).select(
        left["department"], "lag", (F.col("d") * F.col("d2")).alias("p"))
    num = prod.groupBy("department", "lag").agg(F.sum("p").alias("num"))
    acf = lags.join(num, ["department", "lag"], "left").join(denom, "department")
    acf = acf.withColumn("acf", F.when(F.col("den") > 0, F.coalesce("num", F.lit(0.0)) / F.col("den")))
    acf = acf.withColumn("band", 1.96 / F.sqrt(F.col("n").cast("double")))
    acf = acf.withColumn("significant", F.coalesce(F.abs("acf") > F.col("band"), F.lit(False)))
    pref = F.array(*[F.lit(p) for p in preferred])
    sig = acf.filter(F.col("significant"))
    first_pref = sig.filter(F.array_contains(pref, F.col("lag"))).withColumn(
        "__o", F.array_position(pref, F.col("lag"))).groupBy("department").agg(F.min(F.struct("__o", "lag")).alias("__p"))
    strongest = sig.groupBy("department").agg(F.max(F.struct(F.abs("acf").alias("a"), (-F.col("lag")).alias("nl"))).alias("__s"))
    per = stats.join(first_pref, "department", "left").join(strongest, "department", "left")
    per = per.select("department", F.when(F.col("n") < min_points, F.lit(1)).otherwise(
        F.coalesce(F.col("__p.lag"), -F.col("__s.nl"), F.lit(1))).cast("int").alias("period"))
    out = acf.join(per, "department")
    return out.select("department", F.col("lag").cast("int").alias("lag"), "acf", "band", "significant", "period")


def partial_autocorrelation_frame(acf: DataFrame, max_lag: int = 20) -> DataFrame:
    """Partial autocorrelation from autocorrelations (department, lag, acf, band), by the Durbin-Levinson recursion.

    Each lag extends the coefficients of the model of the order before; the last
    coefficient is the partial autocorrelation.
    """
    lags = acf.where(F.col("lag") <= max_lag).groupBy("department").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("lag", "acf"))), lambda x: x["acf"]).alias("r"), F.first("band").alias("band"))
    kind = "struct<a:array<double>,left:double,out:array<double>>"

    def extend(state, k):
        r = F.slice("r", 1, k - 1)
        known = F.aggregate(F.zip_with(state["a"], F.reverse(r), lambda a, b: a * b), F.lit(0.0), lambda x, y: x + y)
        last = F.try_divide(F.element_at("r", k) - known, state["left"])
        return F.transform(F.array(last), lambda p: F.struct(
            F.concat(F.zip_with(state["a"], F.reverse(state["a"]), lambda a, b: a - p * b), F.array(p)).alias("a"),
            (state["left"] * (1 - p * p)).alias("left"), F.concat(state["out"], F.array(p)).alias("out")).cast(kind))[0]

    start = F.struct(F.array().cast("array<double>").alias("a"), F.lit(1.0).alias("left"), F.array().cast("array<double>").alias("out")).cast(kind)
    out = lags.select("department", "band", F.posexplode(F.aggregate(F.sequence(F.lit(1), F.size("r")), start, extend)["out"]).alias("i", "pacf"))
    return out.select("department", (F.col("i") + 1).alias("lag"), "pacf", "band", F.coalesce(
        F.abs("pacf") > F.col("band"), F.lit(False)).alias("significant"))


def overtime_partial_autocorrelation(spark: SparkSession, base: str) -> DataFrame:
    """Partial autocorrelation of weekly department overtime with bands, to choose the order of forecast models."""
    return partial_autocorrelation_frame(overtime_autocorrelation(spark, base))


def overtime_autocorrelation(spark: SparkSession, base: str) -> DataFrame:
    """Autocorrelation of weekly department overtime with bands and the detected season length."""
    return autocorrelation_frame(regular_weeks(_weekly(spark, base)))


OVERTIME_AUTOCORRELATION_SQL = "WITH " + REGULAR_SQL + """,
st AS (SELECT department, count(*) AS n, avg(y) AS m FROM reg GROUP BY 1),
d AS (SELECT r.department, r.t, r.y - st.m AS d FROM reg r JOIN st USING (department)),
den AS (SELECT department, sum(d * d) AS den FROM d GROUP BY 1),
lg AS (SELECT department, n, unnest(range(1, CAST(least(floor(n / 2), 52) AS BIGINT) + 1)) AS lag FROM st),
num AS (SELECT lg.department, lg.lag, sum(a.d * b.d) AS num FROM lg JOIN d a ON a.department = lg.department
        JOIN d b ON b.department = lg.department AND b.t = a.t + lg.lag GROUP BY 1, 2),
ac AS (SELECT lg.department, lg.lag, lg.n, CASE WHEN den.den > 0 THEN coalesce(num.num, 0.0) / den.den END AS acf,
              1.96 / sqrt(lg.n) AS band FROM lg LEFT JOIN num USING (department, lag) JOIN den USING (department)),
s AS (SELECT *, coalesce(abs(acf) > band, false) AS significant FROM ac),
per AS (SELECT st.department,
          CAST(CASE WHEN st.n < 10 THEN 1 ELSE coalesce(
            (SELECT lag FROM s WHERE s.department = st.department AND significant AND lag IN (13, 26, 52)
             ORDER BY CASE lag WHEN 13 THEN 1 WHEN 26 THEN 2 ELSE 3 END LIMIT 1),
            (SELECT lag FROM s WHERE s.department = st.department AND significant ORDER BY abs(acf) DESC, lag LIMIT 1), 1) END AS INTEGER) AS period
        FROM st)
SELECT s.department, CAST(s.lag AS INTEGER) AS lag, s.acf, s.band, s.significant, per.period FROM s JOIN per USING (department)
"""


def overtime_outlier_replace(spark: SparkSession, base: str) -> DataFrame:
    """Weekly overtime values beyond a department's 1.5 IQR fences replaced by its median."""
    w = _weekly(spark, base).select("department", "week_start", F.col("overtime").cast("double").alias("overtime"))
    q = exact_quantiles(w, "overtime", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["department"]).drop("__n")
    out = w.join(q, "department")
    iqr = F.col("q3") - F.col("q1")
    out_of = (F.col("overtime") < F.col("q1") - 1.5 * iqr) | (F.col("overtime") > F.col("q3") + 1.5 * iqr)
    return out.select("department", "week_start", "overtime",
                      F.when(out_of, F.col("median")).otherwise(F.col("overtime")).alias("adjusted"), out_of.alias("replaced"))


OVERTIME_OUTLIER_REPLACE_SQL = "WITH " + WEEKLY_SQL + """,
q AS (SELECT department, quantile_cont(CAST(overtime AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(overtime AS DOUBLE), 0.5) AS med,
             quantile_cont(CAST(overtime AS DOUBLE), 0.75) AS q3 FROM wk GROUP BY 1),
x AS (SELECT w.department, w.week_start, CAST(w.overtime AS DOUBLE) AS overtime,
             CAST(w.overtime AS DOUBLE) < q.q1 - 1.5 * (q.q3 - q.q1) OR CAST(w.overtime AS DOUBLE) > q.q3 + 1.5 * (q.q3 - q.q1) AS replaced, q.med
      FROM wk w JOIN q USING (department))
SELECT department, week_start, overtime, CASE WHEN replaced THEN med ELSE overtime END AS adjusted, replaced FROM x
"""


def department_overtime_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of department pairs' weekly overtime after aligning weeks and carrying values forward."""
    w = _weekly(spark, base).select("department", "week_start", F.col("overtime").cast("double").alias("v"))
    lo, hi = w.agg(F.min("week_start")).scalar(), w.agg(F.max("week_start")).scalar()
    depts = w.select("department").distinct()
    grid = depts.withColumn("week_start", F.explode(F.sequence(lo, hi, F.expr("interval 7 days"))))
    filled = grid.join(w, ["department", "week_start"], "left").withColumn(
        "v", F.last("v", ignorenulls=True).over(Window.partitionBy("department").orderBy("week_start")
                                                 .rowsBetween(Window.unboundedPreceding, 0)))
    a = filled.select(F.col("department").alias("department_a"), "week_start", F.col("v").alias("x"))
    b = filled.select(F.col("department").alias("department_b"), "week_start", F.col("v").alias("y"))
    pairs = a.join(b, "week_start").filter((F.col("department_a") < F.col("department_b"))
                                           & F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = pairs.groupBy("department_a", "department_b").agg(
        F.count(F.lit(1)).alias("n"), F.corr("x", "y").alias("__r"), F.stddev_pop("x").alias("__sx"),
        F.stddev_pop("y").alias("__sy"))
    all_pairs = depts.select(F.col("department").alias("department_a")).crossJoin(
        depts.select(F.col("department").alias("department_b"))).filter(F.col("department_a") < F.col("department_b"))
    out = all_pairs.join(agg, ["department_a", "department_b"], "left")
    ok = (F.col("n") >= 3) & (F.col("__sx") > 0) & (F.col("__sy") > 0)
    return out.select("department_a", "department_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.when(ok, F.col("__r")).alias("r"))


DEPARTMENT_OVERTIME_CORRELATION_SQL = "WITH " + WEEKLY_SQL + """,
b AS (SELECT min(week_start) lo, max(week_start) hi FROM wk),
wks AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start FROM b),
dp AS (SELECT DISTINCT department FROM wk),
f AS (SELECT dp.department, wks.week_start,
             last_value(CAST(w.overtime AS DOUBLE) IGNORE NULLS) OVER (PARTITION BY dp.department ORDER BY wks.week_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
      FROM dp CROSS JOIN wks LEFT JOIN wk w ON w.department = dp.department AND w.week_start = wks.week_start),
p AS (SELECT a.department AS department_a, b.department AS department_b, count(*) AS n, corr(a.v, b.v) AS r,
             stddev_pop(a.v) AS sx, stddev_pop(b.v) AS sy
      FROM f a JOIN f b ON a.week_start = b.week_start AND a.department < b.department
      WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY 1, 2),
ap AS (SELECT a.department AS department_a, b.department AS department_b FROM dp a JOIN dp b ON a.department < b.department)
SELECT ap.department_a, ap.department_b, coalesce(p.n, 0) AS n,
       CASE WHEN p.n >= 3 AND p.sx > 0 AND p.sy > 0 THEN p.r END AS r
FROM ap LEFT JOIN p USING (department_a, department_b)
"""
