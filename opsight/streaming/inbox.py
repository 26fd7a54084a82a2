"""Customer drop files streamed into the customer table, inserting only serials not yet stored.

The inbox is a folder of Parquet drop files, each holding the rows of one
customer file (``file_name``).  A Structured Streaming file source picks up
new files; ``foreachBatch`` checks each file's columns, orders its rows,
keeps the first row of every serial not yet stored (an anti join against
the target), and appends them.  Progress lives in the checkpoint, and the
anti join makes a replayed batch harmless, so the job can stop and restart
at any point without duplicates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.tables import pick_per_key
from ..session import ensure_checkpoint_dir
from ..sources.sinks import path_exists

REQUIRED = ["customer_id", "first_name", "last_name", "email"]
STORED = ["customer_id", "first_name", "last_name", "email", "file_name"]
ORDER = ["file_name", "row_no", "email", "first_name"]

DROP_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("row_no", T.IntegerType()),
    T.StructField("customer_id", T.LongType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("region_id", T.LongType()),
    T.StructField("preferred_channel", T.StringType()),
])


def _file_columns(spark: SparkSession, path: str) -> list[str]:
    """Columns a drop file really has, read from its Parquet footer on the driver (no job)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(hpath, conf))
    try:
        schema = reader.getFooter().getFileMetaData().getSchema()
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]
    finally:
        reader.close()


def first_new_rows(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """First row per customer_id (file name, row number, email, first name order) not yet stored."""
    first = pick_per_key(batch.select(*ORDER, *[c for c in STORED if c not in ORDER]), "customer_id",
                         [F.col(c) for c in ORDER], latest=False)
    first = first.select(*STORED)
    if stored is None:
        return first
    return first.join(stored.select("customer_id"), "customer_id", "left_anti").select(*STORED)


def ingest_inbox(spark: SparkSession, inbox: str, target: str, checkpoint: str, report: str,
                 archive_dir: str | None = None) -> dict:
    """Process every drop file now in ``inbox`` (``availableNow``) and return run counts.

    All waiting files form one batch, so they are applied in the order of
    their names, whatever the order in which they arrived.
    ``target`` is the append-only customer table (Parquet), ``report`` an
    append-only table of per-file counts (read, inserted, skipped) and
    rejections.  When ``archive_dir`` is given, processed files are moved
    there by the file source.
    """
    reader = spark.readStream.format("parquet").schema(DROP_SCHEMA)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    stream = reader.load(inbox).withColumn("_source", F.col("_metadata.file_path"))
    ensure_checkpoint_dir(spark)
    totals = {"batches": 0, "inserted": 0, "rejected_files": 0}

    def apply(batch: DataFrame, epoch_id: int) -> None:
        files = [r._source for r in batch.select("_source").distinct().collect()]
        if not files:
            return
        good = [f for f in files if all(c in _file_columns(spark, f) for c in REQUIRED)]
        bad = sorted(set(files) - set(good))
        run_ts = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = batch.filter(F.col("_source").isin(good)) if good else None
        stored = spark.read.parquet(target) if path_exists(spark, target) else None
        inserted_n = 0
        if rows is not None:
            new = first_new_rows(rows, stored).cache()
            per_file = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("read")).join(
                new.groupBy("file_name").agg(F.count(F.lit(1)).alias("inserted")), "file_name", "left").fillna(0, ["inserted"])
            per_file = per_file.withColumn("skipped", F.col("read") - F.col("inserted")).withColumn(
                "status", F.lit("loaded")).checkpoint()  # counted before the target holds the new rows
            inserted_n = per_file.agg(F.sum("inserted")).first()[0] or 0
            new.write.mode("append").parquet(target)
            new.unpersist()
        else:
            per_file = spark.createDataFrame([], "file_name string, read long, inserted long, skipped long, status string")
        if bad:
            rej = batch.filter(F.col("_source").isin(bad)).groupBy("file_name").agg(F.count(F.lit(1)).alias("read"))
            rej = rej.select("file_name", "read", F.lit(0).cast("long").alias("inserted"),
                             F.col("read").alias("skipped"), F.lit("rejected: missing required column").alias("status"))
            per_file = per_file.unionByName(rej)
        per_file.withColumn("epoch", F.lit(epoch_id)).withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz")) \
            .write.mode("append").parquet(report)
        totals["batches"] += 1
        totals["inserted"] += inserted_n
        totals["rejected_files"] += len(bad)

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return totals


def stored_customers(spark: SparkSession, target: str) -> DataFrame:
    """The customer table as stored."""
    return spark.read.parquet(target).select(*STORED)
