"""Reports on the whole workforce: headcount with turnover risk and segment, principal components, cut-offs of the
turnover model and synthetic leavers for its training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import month_start
from ..operators.models import hash_split
from ..operators.neighbours import synthetic_rows
from ..operators.statistics import cutoff_counts, principal_components
from ..session import read_table, scratch_path
from ..sources.sinks import publish
from .people import CURRENT_STAFF_SQL, STAFF_COLUMNS, current_staff_frame, employee_features_frame, loaded_entries
from .people_models import (AS_OF, fit_turnover, impute_satisfaction, leaving_probability, score_turnover, staff_clusters,
                            turnover_frame)

MEASURES = ["age", "salary", "performance", "tenure", "mean_hours", "mean_overtime", "mean_satisfaction"]
ATTRIBUTES = ["department", "gender", "role", "location", "shift"]


def workforce_frame(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Current employees with their attributes and measures; tenure in days ends with the employment or at ``as_of``."""
    staff = read_table(spark, base, "staff")
    means = employee_features_frame(staff, loaded_entries(spark, base), read_table(spark, base, "staff_surveys")).select(
        "employee_id", "mean_hours", "mean_overtime", "mean_satisfaction")
    end = F.coalesce("termination_date", F.lit(as_of).cast("date"))
    return current_staff_frame(staff).join(means, "employee_id", "left").withColumn("tenure", F.datediff(end, "hire_date")).select(
        "employee_id", (F.col("status") == "terminated").cast("int").alias("left"), *ATTRIBUTES,
        *[F.col(c).cast("double").alias(c) for c in MEASURES])


def staff_components(spark: SparkSession, base: str) -> DataFrame:
    """Variance, loadings and leading variables of the principal components of the workforce.

    Attributes enter as one 0/1 feature for each value but the first.
    """
    people = workforce_frame(spark, base).cache()
    means = people.agg(*[F.avg(c).alias(c) for c in MEASURES]).first()
    numeric = [F.coalesce(F.col(c), F.lit(means[c]), F.lit(0.0)).alias(c) for c in MEASURES]
    values = people.select(F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.col(a).alias("v")) for a in ATTRIBUTES])).alias("x")).select(
        "x.*").distinct().dropna().orderBy("a", "v").collect()
    first = {r.a: r.v for r in reversed(values)}
    flags = {f"{r.a}={r.v}": (r.a, r.v) for r in values if first[r.a] != r.v}
    shown = people.select(*numeric, *[F.coalesce(F.col(a) == v, F.lit(False)).cast("double").alias(name) for name, (a, v) in flags.items()])
    out = principal_components(shown, shown.columns)
    people.unpersist()
    return out


def synthetic_leavers(spark: SparkSession, base: str) -> DataFrame:
    """Leavers placed between near neighbours, as many as the turnover model needs for two classes of equal size."""
    return synthetic_rows(workforce_frame(spark, base), "employee_id", MEASURES, "left")


def turnover_cutoffs(spark: SparkSession, base: str, recall: float = 0.85, seed: int = 42) -> DataFrame:
    """Precision and recall of the turnover model at every cut-off, on a fifth of the employees that it has not seen.

    The chosen cut-off has the best F1 among those that find at least ``recall`` of the leavers.
    """
    people = hash_split(impute_satisfaction(turnover_frame(spark, base), seed=seed), "employee_id", 0.2, seed).cache()
    model, _ = fit_turnover(people.where(~F.col("is_test")).drop("is_test"), seed)
    held = model.transform(people.where("is_test")).select("label", leaving_probability().alias("p"))
    points = cutoff_counts(held, "label", "p").cache()
    best = points.where(F.col("recall") >= recall).orderBy(F.desc("f1"), "threshold").select("threshold").first()
    return points.withColumn("chosen", F.col("threshold") == F.lit(best[0]) if best else F.lit(False))


def headcount_master(spark: SparkSession, base: str, name: str = "headcount", folder: str | None = None) -> DataFrame:
    """One row for each current employee with means, turnover prediction, risk level and segment.

    The table is replaced as a whole and reports can query it as ``name``.
    """
    scored, _, _ = score_turnover(spark, base)
    scored = scored.select("employee_id", F.col("predicted").cast("int").alias("predicted_turnover"),
                           F.round("probability", 2).alias("turnover_probability"), "risk_level")
    staff = read_table(spark, base, "staff")
    means = employee_features_frame(staff, loaded_entries(spark, base), read_table(spark, base, "staff_surveys")).select(
        "employee_id", "mean_hours", "mean_overtime", "mean_satisfaction")
    segments = staff_clusters(spark, base).select("employee_id", F.col("cluster").cast("int").alias("cluster"))
    people = current_staff_frame(staff).join(means, "employee_id", "left").join(scored, "employee_id", "left").join(
        segments, "employee_id", "left")
    columns = ["employee_id", "first_name", "last_name", "gender", "age", "department", "role", "shift", "location", "salary",
               "hire_date", "termination_date", "leave_date", "performance", "status"]
    assert set(columns) <= set(STAFF_COLUMNS)
    return publish(people.select(*columns, "mean_hours", "mean_overtime", "mean_satisfaction", (F.col("status") == "terminated").cast(
        "int").alias("turnover"), "predicted_turnover", "turnover_probability", "risk_level", "cluster"), name, folder or scratch_path(spark, name))


def headcount_movements_frame(staff: DataFrame, start: str = "2023-01-01", end: str = "2024-12-01") -> DataFrame:
    """Hires, leavers and headcount of every department in each month from ``start`` to ``end``.

    Every hire and every departure is one event; each month's headcount is the sum of the
    events so far.  Employees who would leave before they were hired are left out.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    people = current_staff_frame(staff).where("termination_date IS NULL OR termination_date >= hire_date")
    event = lambda date, hires, leavers: F.struct(F.greatest(month_start(date), F.add_months(first, -1)).alias("month"),
                                                  F.lit(hires).alias("hires"), F.lit(leavers).alias("leavers"))
    events = people.select("department", F.explode(F.array(event("hire_date", 1, 0), F.when(
        F.col("termination_date").isNotNull(), event("termination_date", 0, 1)))).alias("e")).select("department", "e.*").where(
            F.col("month") <= last)
    months = people.select("department").distinct().select("department", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias(
        "month"), F.lit(0).alias("hires"), F.lit(0).alias("leavers"))
    by_month = Window.partitionBy("department").orderBy("month")
    year = by_month.rowsBetween(-11, 0)
    out = events.unionByName(months).groupBy("month", "department").agg(F.sum("hires").alias("hires"), F.sum("leavers").alias("leavers"))
    out = out.withColumn("closing", F.sum(F.col("hires") - F.col("leavers")).over(by_month)).where(F.col("month") >= first)
    mean = F.avg("closing").over(year)
    return out.select("month", "department", (F.col("closing") - F.col("hires") + F.col("leavers")).alias("opening"), "hires", "leavers", "closing",
                      F.when((F.count("month").over(year) == 12) & (mean != 0), 100 * F.sum("leavers").over(year) / mean).alias("yearly_turnover_pct"))


def headcount_movements(spark: SparkSession, base: str) -> DataFrame:
    """Monthly hires, leavers, headcount and yearly turnover rate of each department."""
    return headcount_movements_frame(read_table(spark, base, "staff"))


HEADCOUNT_MOVEMENTS_SQL = "WITH " + CURRENT_STAFF_SQL + """,
e AS (SELECT department, hire_date AS h, termination_date AS t FROM cur WHERE termination_date IS NULL OR termination_date >= hire_date),
m AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
c AS (SELECT m.month, department, count(*) FILTER (WHERE h < month AND (t IS NULL OR t >= month)) AS opening,
             count(*) FILTER (WHERE date_trunc('month', h) = month) AS hires, count(*) FILTER (WHERE date_trunc('month', t) = month) AS leavers
      FROM m, e GROUP BY 1, 2)
SELECT month, department, opening, hires, leavers, opening + hires - leavers AS closing,
       CASE WHEN month >= DATE '2023-12-01' THEN 100 * sum(leavers) OVER y / nullif(avg(opening + hires - leavers) OVER y, 0) END AS yearly_turnover_pct
FROM c WINDOW y AS (PARTITION BY department ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""
