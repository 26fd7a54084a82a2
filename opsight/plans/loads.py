"""Loads that account for every row they receive.

A load groups its rows by key once and writes one row for each key with the
number of rows that it stands for, under the outcome of that key.  The account
adds up these numbers, so it needs no second scan of the source and tells what
this load did, whatever the target held before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import fits_broadcast
from ..session import read_table, scratch_path
from ..sources.sinks import path_exists

ACCOUNT = "target string, received bigint, loaded bigint, repeated bigint, rejected bigint"


def counted_load(rows: DataFrame, rejected: Column, key: str, order: Sequence[str], folder: str) -> dict[str, int]:
    """Add the first row of every new key to a table; return what became of all rows.

    The table lies in ``folder``, partitioned by ``batch`` and ``outcome``: loaded,
    repeated (the key is stored already) or rejected.  ``copies`` says how many
    rows a written one stands for.  ``received`` is the sum of ``loaded``,
    ``repeated`` and ``rejected``.
    """
    spark, batch = rows.sparkSession, uuid.uuid4().hex
    first = rows.withColumn("__rejected", F.coalesce(rejected, F.lit(False))).groupBy(key, "__rejected").agg(
        F.min_by(F.struct(*rows.columns), F.struct(*order)).alias("row"), F.count(F.lit(1)).alias("copies"))
    outcome = F.when(F.col("__rejected"), "rejected")
    if path_exists(spark, folder):
        stored = spark.read.parquet(folder).where("outcome = 'loaded'").select(key, F.lit(True).alias("__stored"))
        first = first.join(stored, key, "left")
        outcome = outcome.when(F.col("__stored"), "repeated")
    first.select("row.*", "copies", outcome.otherwise("loaded").alias("outcome")).write.partitionBy("outcome").parquet(f"{folder}/batch={batch}")
    written = spark.read.schema("copies long, outcome string").parquet(f"{folder}/batch={batch}")
    received, bad, loaded = written.agg(F.sum("copies"), F.sum(F.when(F.col("outcome") == "rejected", F.col("copies"))),
                                        F.count_if(F.col("outcome") == "loaded")).first()
    received, bad = received or 0, bad or 0
    return {"received": received, "loaded": loaded, "repeated": received - bad - loaded, "rejected": bad}


def _known(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``__known``: whether their key is in ``parent``."""
    ids = parent.select(F.col(key).alias("__id"), F.lit(True).alias("__known")).distinct()
    ids = F.broadcast(ids) if fits_broadcast(ids) else ids
    return rows.join(ids, F.col(key) == F.col("__id"), "left").drop("__id").withColumn("__known", F.coalesce("__known", F.lit(False)))


def load_reconciliation(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Load sales, time entries, survey answers and customers into new tables and account for every incoming row."""
    folder = folder or scratch_path(spark, "loads")
    table = lambda name: read_table(spark, base, name)
    unknown = ~F.col("__known")
    loads = [
        ("sales", _known(table("purchases"), table("products"), "product_id"), unknown | ~F.coalesce(
            F.col("quantity") > 0, F.lit(False)), "sale_id", ["loaded_at"]),
        ("timesheets", _known(table("timesheets"), table("staff"), "employee_id"), unknown, "entry_id", ["received_at"]),
        ("surveys", _known(table("staff_surveys"), table("staff"), "employee_id"), unknown, "survey_id", ["answered_on"]),
        ("customers", table("shopper_files"), F.lit(False), "customer_id", ["file_name", "row_no"]),
    ]
    accounts = [(name, counted_load(rows, rejected, key, order, f"{folder}/{name}")) for name, rows, rejected, key, order in loads]
    return spark.createDataFrame([(name, a["received"], a["loaded"], a["repeated"], a["rejected"]) for name, a in accounts], ACCOUNT)


LOAD_RECONCILIATION_SQL = """
WITH r AS (
  SELECT 'sales' AS target, sale_id AS k, NOT coalesce(quantity > 0, false) OR product_id NOT IN (SELECT product_id FROM products) AS bad FROM purchases
  UNION ALL SELECT 'timesheets', entry_id, employee_id NOT IN (SELECT employee_id FROM staff) FROM timesheets
  UNION ALL SELECT 'surveys', survey_id, employee_id NOT IN (SELECT employee_id FROM staff) FROM staff_surveys
  UNION ALL SELECT 'customers', customer_id, false FROM shopper_files)
SELECT target, count(*) AS received, count(DISTINCT k) FILTER (WHERE NOT bad) AS loaded,
       count(*) FILTER (WHERE NOT bad) - count(DISTINCT k) FILTER (WHERE NOT bad) AS repeated, count(*) FILTER (WHERE bad) AS rejected
FROM r GROUP BY 1
"""
