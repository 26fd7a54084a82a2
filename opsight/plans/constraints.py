"""Check of the raw tables before the daily loads: how many rows break each constraint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import fits_broadcast
from ..session import read_table


def rule(tested: str | Column, holds: Column | None = None) -> tuple[Column, Column]:
    """(rows checked, violations) as aggregates; without ``holds``, every repeat of a value of ``tested`` is a violation."""
    tested = F.col(tested) if isinstance(tested, str) else tested
    if holds is None:
        return F.count(tested), F.count(tested) - F.count_distinct(tested)
    return F.count(tested), F.count_if(tested.isNotNull() & ~F.coalesce(holds, F.lit(False)))


def broken_rules(rows: DataFrame, table_name: str, rules: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row for each rule of a table; all rules are counted in one pass over its rows."""
    counts = [F.struct(F.lit(table_name).alias("table_name"), F.lit(name).alias("rule"), checked.alias("checked"), bad.alias("violations"))
              for name, (checked, bad) in rules.items()]
    return rows.agg(F.array(*counts).alias("r")).select(F.inline("r")).withColumn(
        "violation_pct", F.when(F.col("checked") > 0, 100 * F.col("violations") / F.col("checked")))


def _looked_up(rows: DataFrame, parent: DataFrame, key: str, *columns: str) -> DataFrame:
    """``rows`` with ``has_<key>`` (whether the parent has their key) and columns of the parent."""
    found = parent.select(F.col(key).alias("__key"), F.lit(True).alias(f"has_{key}"), *columns).dropDuplicates(["__key"])
    found = F.broadcast(found) if fits_broadcast(found) else found
    return rows.join(found, F.col(key) == F.col("__key"), "left").drop("__key")


def constraint_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows checked and rows that break each constraint of the raw tables, also for constraints that all rows meet."""
    table = lambda name: read_table(spark, base, name)
    has = F.col
    sales = _looked_up(_looked_up(table("purchases"), table("products"), "product_id"), table("promotions"), "promotion_id", "start_date", "end_date")
    reports = [
        broken_rules(sales, "purchases", {
            "quantity": rule("quantity", F.col("quantity") > 0), "product": rule("product_id", has("has_product_id")),
            "promotion": rule("promotion_id", has("has_promotion_id")), "promotion_dates": rule(
                F.when(has("has_promotion_id"), F.col("sale_date")), F.col("sale_date").between(F.col("start_date"), F.col("end_date"))),
            "unique": rule("sale_id")}),
        broken_rules(table("promotions"), "promotions", {"dates": rule("end_date", F.col("end_date") >= F.col("start_date"))}),
        broken_rules(table("applications"), "applications", {
            "score": rule("score", F.col("score").between(300, 850)), "unique": rule("application_id")}),
        broken_rules(table("cases"), "cases", {"rating": rule("rating", F.col("rating").between(1, 5)), "unique": rule("case_id")}),
        broken_rules(_looked_up(table("timesheets"), table("staff"), "employee_id"), "timesheets", {
            "employee": rule("employee_id", has("has_employee_id")), "unique": rule("entry_id")}),
        broken_rules(_looked_up(table("staff_surveys"), table("staff"), "employee_id"), "staff_surveys", {
            "employee": rule("employee_id", has("has_employee_id")), "satisfaction": rule("satisfaction", F.col("satisfaction").between(1, 5)),
            "unique": rule("survey_id")}),
        broken_rules(table("waste_records"), "waste_records", {"kg": rule("kg", F.col("kg") > 0)}),
    ]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


CONSTRAINT_REPORT_SQL = """
WITH p AS (SELECT p.*, m.start_date, m.end_date FROM purchases p LEFT JOIN promotions m ON m.promotion_id = p.promotion_id),
r(table_name, rule, tested, ok) AS (
  SELECT 'purchases', 'quantity', quantity IS NOT NULL, quantity > 0 FROM purchases
  UNION ALL SELECT 'purchases', 'product', product_id IS NOT NULL, product_id IN (SELECT product_id FROM products) FROM purchases
  UNION ALL SELECT 'purchases', 'promotion', promotion_id IS NOT NULL, start_date IS NOT NULL FROM p
  UNION ALL SELECT 'purchases', 'promotion_dates', start_date IS NOT NULL, sale_date BETWEEN start_date AND end_date FROM p
  UNION ALL SELECT 'purchases', 'unique', sale_id IS NOT NULL, row_number() OVER (PARTITION BY sale_id) = 1 FROM purchases
  UNION ALL SELECT 'promotions', 'dates', end_date IS NOT NULL, end_date >= start_date FROM promotions
  UNION ALL SELECT 'applications', 'score', score IS NOT NULL, score BETWEEN 300 AND 850 FROM applications
  UNION ALL SELECT 'applications', 'unique', application_id IS NOT NULL, row_number() OVER (PARTITION BY application_id) = 1 FROM applications
  UNION ALL SELECT 'cases', 'rating', rating IS NOT NULL, rating BETWEEN 1 AND 5 FROM cases
  UNION ALL SELECT 'cases', 'unique', case_id IS NOT NULL, row_number() OVER (PARTITION BY case_id) = 1 FROM cases
  UNION ALL SELECT 'timesheets', 'employee', employee_id IS NOT NULL, employee_id IN (SELECT employee_id FROM staff) FROM timesheets
  UNION ALL SELECT 'timesheets', 'unique', entry_id IS NOT NULL, row_number() OVER (PARTITION BY entry_id) = 1 FROM timesheets
  UNION ALL SELECT 'staff_surveys', 'employee', employee_id IS NOT NULL, employee_id IN (SELECT employee_id FROM staff) FROM staff_surveys
  UNION ALL SELECT 'staff_surveys', 'satisfaction', satisfaction IS NOT NULL, satisfaction BETWEEN 1 AND 5 FROM staff_surveys
  UNION ALL SELECT 'staff_surveys', 'unique', survey_id IS NOT NULL, row_number() OVER (PARTITION BY survey_id) = 1 FROM staff_surveys
  UNION ALL SELECT 'waste_records', 'kg', kg IS NOT NULL, kg > 0 FROM waste_records)
SELECT table_name, rule, count(*) FILTER (WHERE tested) AS checked, count(*) FILTER (WHERE tested AND NOT ok) AS violations,
       100.0 * count(*) FILTER (WHERE tested AND NOT ok) / nullif(count(*) FILTER (WHERE tested), 0) AS violation_pct
FROM r GROUP BY 1, 2
"""
