"""Monthly units and line counts per region, kept current while sale lines stream in.

Sale lines arrive as Parquet files in any order.  Each sale counts once,
however late it or a copy of it arrives: the ids of counted sales are kept in
a table partitioned by load month, and every micro-batch adds only sales that
are not in it.  Copies of a sale have the same load time, so only the batch's
own load months are read.  Each micro-batch writes a new version of the
results, marked with the batch's number; a batch that is repeated after a
failure starts again from the version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import list_versions, path_exists, read_current, write_version

PURCHASE_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()), T.StructField("sale_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("quantity", T.LongType()),
    T.StructField("channel_id", T.LongType()), T.StructField("region_id", T.LongType()),
    T.StructField("promotion_id", T.LongType()),
])

RESULT_COLUMNS = ["sale_month", "region_id", "lines", "units"]


def monthly_region_totals(lines: DataFrame) -> DataFrame:
    """The aggregate the stream maintains: lines and units per sale month and region (quantity > 0)."""
    return lines.filter(F.col("quantity") > 0).groupBy(
        F.trunc("sale_date", "month").alias("sale_month"), "region_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))


def _totals_before(spark: SparkSession, results: str, epoch: int) -> DataFrame | None:
    """The latest results written by an earlier micro-batch."""
    for version in reversed(list_versions(spark, results)):
        held = spark.read.parquet(f"{results.rstrip('/')}/v={version}")
        if held.agg(F.max("epoch")).first()[0] < epoch:
            return held
    return None


def run_live_totals(spark: SparkSession, source: str, results: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> int:
    """Process all new sale files in ``source`` and return the number of micro-batches that changed the results.

    The ids of counted sales are stored beside the results, in ``<results>-counted``.
    """
    reader = spark.readStream.format("parquet").schema(PURCHASE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counted, counter = f"{results.rstrip('/')}-counted", {"batches": 0}

    def add(batch: DataFrame, epoch: int) -> None:
        month = F.coalesce(F.date_format("loaded_at", "yyyy-MM"), F.lit("none"))
        lines = batch.dropDuplicates(["sale_id"]).withColumn("counted_month", month).persist()
        months = [r[0] for r in lines.select("counted_month").distinct().collect()]
        if months and path_exists(spark, counted):
            seen = spark.read.schema("sale_id long, epoch long, counted_month string").parquet(counted).where(
                F.col("counted_month").isin(months) & (F.col("epoch") < epoch)).select("sale_id")
            new = lines.join(seen, "sale_id", "left_anti")
        else:
            new = lines
        changed = monthly_region_totals(new)
        before = _totals_before(spark, results, epoch)
        if before is not None:
            changed = before.select(*RESULT_COLUMNS).unionByName(changed).groupBy("sale_month", "region_id").agg(
                F.sum("lines").alias("lines"), F.sum("units").alias("units"))
        if months:
            # The ids go first: a repeated batch ignores those of its own number.
            new.select("sale_id", F.lit(epoch).cast("long").alias("epoch"), "counted_month").write.mode(
                "append").partitionBy("counted_month").parquet(counted)
            changed = changed.withColumn("epoch", F.lit(epoch).cast("long"))
            if not changed.isEmpty():
                write_version(changed, results)
                counter["batches"] += 1
        lines.unpersist()

    query = (reader.load(source).writeStream.foreachBatch(add)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return counter["batches"]


def current_totals(spark: SparkSession, results: str) -> DataFrame:
    """The latest version of the results table."""
    out = read_current(spark, results)
    if out is None:
        return spark.createDataFrame([], "sale_month date, region_id bigint, lines bigint, units bigint")
    return out.select(*RESULT_COLUMNS)
