"""Credit-application jobs: preparation, bands, approval rates, shares, distributions and pages.

``approved`` is 1 (approved), 0 (rejected) or NULL (pending, the label is
not known yet).  Repeated rows of an application are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import clean_label, decision_status, month_start, pct
from ..operators.aggregates import equal_width_bins, exact_quantiles
from ..operators.tables import number_rows
from ..session import read_table

# Ordinal codes of the categorical applicant fields.
PAYMENT_CODES = {"good": 2, "regular": 1, "bad": 0}
EMPLOYMENT_CODES = {"employed": 3, "self-employed": 2, "retired": 1, "unemployed": 0}
MARITAL_CODES = {"single": 0, "married": 1, "divorced": 2, "widowed": 3}

# Fixed bands, half-open [low, high): (label, low, high).
AGE_BANDS = [("18-29", 18, 30), ("30-39", 30, 40), ("40-49", 40, 50), ("50-59", 50, 60), ("60+", 60, None)]
SCORE_BANDS = [("300-499", 300, 500), ("500-599", 500, 600), ("600-649", 600, 650), ("650-699", 650, 700),
               ("700-749", 700, 750), ("750-850", 750, 851)]
INCOME_STEP = 20_000
INCOME_TOP = 100_000


def applications(spark: SparkSession, base: str) -> DataFrame:
    """Distinct applications (repeated rows are identical copies)."""
    return read_table(spark, base, "applications").dropDuplicates(["application_id"])


def code_of(col, mapping: dict) -> F.Column:
    expr = F.lit(None).cast("int")
    for k, v in mapping.items():
        expr = F.when(col == k, F.lit(v)).otherwise(expr)
    return expr


def band_of(col, bands) -> F.Column:
    expr = F.lit(None).cast("string")
    for label, lo, hi in reversed(bands):
        cond = col >= lo if hi is None else (col >= lo) & (col < hi)
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def income_band(col) -> F.Column:
    step = F.floor(col / INCOME_STEP)
    label = F.format_string("%d-%d", (step * INCOME_STEP).cast("long"), (step * INCOME_STEP + INCOME_STEP - 1).cast("long"))
    return F.when(col.isNull() | (col < 0), F.lit(None)).when(col >= INCOME_TOP, F.lit(f"{INCOME_TOP}+")).otherwise(label)


def prepare_applications(apps: DataFrame) -> DataFrame:
    """Status, zero-filled amounts, ordinal codes and the approval rule flag per application."""
    pay = code_of(clean_label("payment_history"), PAYMENT_CODES)
    income = F.coalesce(F.col("income"), F.lit(0.0))
    debt = F.coalesce(F.col("debt"), F.lit(0.0))
    score = F.coalesce(F.col("score"), F.lit(0))
    rule = (score > 650) & (income > 30000) & F.coalesce(pay >= 1, F.lit(False)) & (debt < 0.4 * income)
    return apps.select(
        "application_id", "applied_on", "national_id", "age", income.alias("income"), debt.alias("debt"),
        score.alias("score"), "years_employed", "dependants", decision_status("approved").alias("status"),
        pay.alias("payment_code"), code_of(clean_label("employment"), EMPLOYMENT_CODES).alias("employment_code"),
        code_of(clean_label("marital_status"), MARITAL_CODES).alias("marital_code"), rule.alias("rule_approved"),
    )


def application_prep(spark: SparkSession, base: str) -> DataFrame:
    """Applications prepared for models and reports."""
    return prepare_applications(applications(spark, base))


def _case(col, mapping):
    return "CASE " + " ".join(f"WHEN {col} = '{k}' THEN {v}" for k, v in mapping.items()) + " END"


APPLICATION_PREP_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM applications),
p AS (SELECT *, {_case("lower(trim(payment_history))", PAYMENT_CODES)} AS payment_code FROM a)
SELECT application_id, applied_on, national_id, age, coalesce(income, 0.0) AS income, coalesce(debt, 0.0) AS debt,
       coalesce(score, 0) AS score, years_employed, dependants,
       CASE WHEN approved = 1 THEN 'approved' WHEN approved = 0 THEN 'rejected' WHEN approved IS NULL THEN 'pending' END AS status,
       CAST(payment_code AS INTEGER) AS payment_code,
       CAST({_case("lower(trim(employment))", EMPLOYMENT_CODES)} AS INTEGER) AS employment_code,
       CAST({_case("lower(trim(marital_status))", MARITAL_CODES)} AS INTEGER) AS marital_code,
       coalesce(score, 0) > 650 AND coalesce(income, 0.0) > 30000 AND coalesce(payment_code >= 1, false)
         AND coalesce(debt, 0.0) < 0.4 * coalesce(income, 0.0) AS rule_approved
FROM p
"""


def with_bands(apps: DataFrame) -> DataFrame:
    return apps.withColumn("age_band", band_of(F.col("age"), AGE_BANDS)).withColumn(
        "score_band", band_of(F.col("score"), SCORE_BANDS)).withColumn("income_band", income_band(F.col("income")))


def application_bands(spark: SparkSession, base: str) -> DataFrame:
    """Fixed age, score and income bands of each application."""
    return with_bands(applications(spark, base)).select("application_id", "age_band", "score_band", "income_band")


def _band_sql(col, bands):
    parts = []
    for label, lo, hi in bands:
        cond = f"{col} >= {lo}" if hi is None else f"{col} >= {lo} AND {col} < {hi}"
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + " END"


INCOME_BAND_SQL = ("CASE WHEN income IS NULL OR income < 0 THEN NULL WHEN income >= 100000 THEN '100000+' "
                   "ELSE CAST(CAST(floor(income / 20000) * 20000 AS BIGINT) AS VARCHAR) || '-' || "
                   "CAST(CAST(floor(income / 20000) * 20000 + 19999 AS BIGINT) AS VARCHAR) END")

APPLICATION_BANDS_SQL = f"""
SELECT application_id, {_band_sql("age", AGE_BANDS)} AS age_band, {_band_sql("score", SCORE_BANDS)} AS score_band,
       {INCOME_BAND_SQL} AS income_band
FROM (SELECT DISTINCT * FROM applications)
"""


def monthly_approvals_frame(apps: DataFrame) -> DataFrame:
    """Per month: total, reviewed, approved, rejected, pending and approval rate among reviewed (percent)."""
    agg = apps.groupBy(month_start("applied_on").alias("month")).agg(
        F.count(F.lit(1)).alias("total"), F.count("approved").alias("reviewed"),
        F.count_if(F.col("approved") == 1).alias("approved"), F.count_if(F.col("approved") == 0).alias("rejected"),
        F.count_if(F.col("approved").isNull()).alias("pending"))
    return agg.withColumn("approval_rate", F.round(pct("approved", "reviewed"), 2))


def monthly_approvals(spark: SparkSession, base: str) -> DataFrame:
    """Monthly application counts by decision and approval rate among reviewed applications."""
    return monthly_approvals_frame(applications(spark, base))


MONTHLY_APPROVALS_SQL = """
SELECT CAST(date_trunc('month', applied_on) AS DATE) AS month, count(*) AS total, count(approved) AS reviewed,
       count(*) FILTER (WHERE approved = 1) AS approved, count(*) FILTER (WHERE approved = 0) AS rejected,
       count(*) FILTER (WHERE approved IS NULL) AS pending,
       round(100.0 * count(*) FILTER (WHERE approved = 1) / nullif(count(approved), 0), 2) AS approval_rate
FROM (SELECT DISTINCT * FROM applications) GROUP BY 1
"""


def approval_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Approval rate of reviewed applications by age band and employment type."""
    apps = with_bands(applications(spark, base)).filter(F.col("approved").isNotNull() & F.col("age_band").isNotNull())
    agg = apps.groupBy("age_band", clean_label("employment").alias("employment")).agg(
        F.count(F.lit(1)).alias("reviewed"), F.count_if(F.col("approved") == 1).alias("approved"))
    return agg.withColumn("approval_rate", pct("approved", "reviewed"))


APPROVAL_MATRIX_SQL = f"""
WITH a AS (SELECT *, {_band_sql("age", AGE_BANDS)} AS age_band FROM (SELECT DISTINCT * FROM applications))
SELECT age_band, lower(trim(employment)) AS employment, count(*) AS reviewed,
       count(*) FILTER (WHERE approved = 1) AS approved, 100.0 * count(*) FILTER (WHERE approved = 1) / count(*) AS approval_rate
FROM a WHERE approved IS NOT NULL AND age_band IS NOT NULL GROUP BY 1, 2
"""


def applicant_shares(spark: SparkSession, base: str) -> DataFrame:
    """Applications and distinct applicants per employment type, each as a share of its total."""
    apps = applications(spark, base).withColumn("employment", clean_label("employment"))
    per = apps.groupBy("employment").agg(F.count(F.lit(1)).alias("applications"),
                                         F.countDistinct("national_id").alias("applicants"))
    out = per.withColumn("__a", apps.agg(F.count(F.lit(1))).scalar()).withColumn(
        "__p", apps.agg(F.countDistinct("national_id")).scalar())
    return out.select("employment", "applications", pct("applications", "__a").alias("application_pct"),
                      "applicants", pct("applicants", "__p").alias("applicant_pct"))


APPLICANT_SHARES_SQL = """
WITH a AS (SELECT *, lower(trim(employment)) AS emp FROM (SELECT DISTINCT * FROM applications)),
t AS (SELECT count(*) AS ta, count(DISTINCT national_id) AS tp FROM a)
SELECT emp AS employment, count(*) AS applications, 100.0 * count(*) / any_value(ta) AS application_pct,
       count(DISTINCT national_id) AS applicants, 100.0 * count(DISTINCT national_id) / any_value(tp) AS applicant_pct
FROM a, t GROUP BY emp
"""


def income_equal_width_bands(spark: SparkSession, base: str, bands: int = 6) -> DataFrame:
    """Six equal-width, right-closed income bands between the lowest and highest income."""
    h = equal_width_bins(applications(spark, base), "income", bands, right_closed=True, first=1)
    return h.select(F.col("bin").alias("band"), "lower", "upper", F.col("count").alias("applications"))


INCOME_EQUAL_WIDTH_BANDS_SQL = """
WITH a AS (SELECT DISTINCT application_id, income FROM applications WHERE income IS NOT NULL),
b AS (SELECT min(income) lo, max(income) hi, (max(income) - min(income)) / 6.0 AS w FROM a),
g AS (SELECT CAST(unnest(range(1, 7)) AS INTEGER) AS band),
e AS (SELECT g.band, b.lo + (g.band - 1) * b.w AS lower, b.lo + g.band * b.w AS upper, b.w, b.lo FROM g, b)
SELECT e.band, e.lower, e.upper,
       (SELECT count(*) FROM a WHERE CASE WHEN e.w = 0 THEN e.band = 1
            ELSE (a.income > e.lower OR (e.band = 1 AND a.income >= e.lo)) AND (a.income <= e.upper OR e.band = 6) END) AS applications
FROM e
"""


def distribution_summary(df: DataFrame, measures: list[str]) -> DataFrame:
    """Five-number summary, mean, sample deviation, fence outliers and skew label per measure."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
                                         for m in measures])).alias("r")).select("r.*").filter(F.col("v").isNotNull())
    q = exact_quantiles(long, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["measure"]).drop("__n")
    moments = long.groupBy("measure").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
                                          F.stddev_samp("v").alias("sd"), F.min("v").alias("min"), F.max("v").alias("max"))
    stats = moments.join(q, "measure")
    iqr = F.col("q3") - F.col("q1")
    fences = long.join(F.broadcast(stats.select("measure", "q1", "q3")), "measure").groupBy("measure").agg(
        F.count_if(F.col("v") < F.col("q1") - 1.5 * iqr).alias("low_outliers"),
        F.count_if(F.col("v") > F.col("q3") + 1.5 * iqr).alias("high_outliers"))
    out = stats.join(fences, "measure")
    skew = F.when(F.abs(F.col("mean") - F.col("median")) < 0.1, F.lit("centred")).when(
        F.col("mean") > F.col("median"), F.lit("right")).otherwise(F.lit("left"))
    return out.select("measure", "n", "mean", "sd", "min", "q1", "median", "q3", "max", "low_outliers",
                      "high_outliers", skew.alias("skew"))


def credit_distribution_summary(spark: SparkSession, base: str) -> DataFrame:
    """Distribution summary of income, score and debt over distinct applications."""
    return distribution_summary(applications(spark, base), ["income", "score", "debt"])


CREDIT_DISTRIBUTION_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
l AS (SELECT 'income' AS measure, CAST(income AS DOUBLE) AS v FROM a UNION ALL SELECT 'score', CAST(score AS DOUBLE) FROM a
      UNION ALL SELECT 'debt', CAST(debt AS DOUBLE) FROM a),
s AS (SELECT measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max FROM l WHERE v IS NOT NULL GROUP BY 1)
SELECT s.*, (SELECT count(*) FROM l WHERE l.measure = s.measure AND l.v < s.q1 - 1.5 * (s.q3 - s.q1)) AS low_outliers,
       (SELECT count(*) FROM l WHERE l.measure = s.measure AND l.v > s.q3 + 1.5 * (s.q3 - s.q1)) AS high_outliers,
       CASE WHEN abs(s.mean - s.median) < 0.1 THEN 'centred' WHEN s.mean > s.median THEN 'right' ELSE 'left' END AS skew
FROM s
"""


def application_pages(spark: SparkSession, base: str, page: int = 1, size: int = 500) -> DataFrame:
    """One page of applications, newest first (ties by application_id), with their positions.

    Only the first ``page x size`` rows of the order are kept (a distributed
    top-k), so a page never sorts the whole table in one task.
    """
    apps = applications(spark, base)
    order = [F.col("applied_on").desc(), F.col("application_id").asc()]
    top = apps.orderBy(*order).limit(page * size)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.filter(F.col("position") > (page - 1) * size).select(
        "position", "application_id", "applied_on", "national_id", "age", "income", "score", "approved")


APPLICATION_PAGES_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY applied_on DESC, application_id) AS position, *
           FROM (SELECT DISTINCT * FROM applications))
SELECT position, application_id, applied_on, national_id, age, income, score, approved FROM r WHERE position <= 500
"""


def application_reference_ids(spark: SparkSession, base: str, prefix: str = "APP") -> DataFrame:
    """Readable references: prefix + yyyyMMdd + per-day counter of at least two digits."""
    apps = applications(spark, base).select("application_id", "applied_on")
    numbered = number_rows(apps, ["application_id"], "__n", by=["applied_on"])
    ref = F.concat(F.lit(prefix), F.date_format("applied_on", "yyyyMMdd"), F.format_string("%02d", F.col("__n")))
    return numbered.select("application_id", ref.alias("reference"))


APPLICATION_REFERENCE_IDS_SQL = """
SELECT application_id, 'APP' || strftime(applied_on, '%Y%m%d') ||
       CASE WHEN n < 10 THEN '0' ELSE '' END || CAST(n AS VARCHAR) AS reference
FROM (SELECT application_id, applied_on, row_number() OVER (PARTITION BY applied_on ORDER BY application_id) AS n
      FROM (SELECT DISTINCT application_id, applied_on FROM applications))
"""


def recent_applications(spark: SparkSession, base: str, months: int | None = 17, days: int | None = None) -> DataFrame:
    """Applications within the trailing window (17 calendar months, or a number of days) of the latest date."""
    apps = applications(spark, base)
    latest = apps.agg(F.max("applied_on")).scalar()
    lo = F.date_sub(latest, days) if days is not None else F.add_months(latest, -months)
    out = apps.filter((F.col("applied_on") >= lo) & (F.col("applied_on") <= latest))
    return out.select("application_id", "applied_on", decision_status("approved").alias("status"))


RECENT_APPLICATIONS_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications), l AS (SELECT max(applied_on) AS m FROM a)
SELECT application_id, applied_on,
       CASE WHEN approved = 1 THEN 'approved' WHEN approved = 0 THEN 'rejected' ELSE 'pending' END AS status
FROM a, l WHERE applied_on >= CAST(l.m - INTERVAL 17 MONTH AS DATE) AND applied_on <= l.m
"""
