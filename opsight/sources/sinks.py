"""Writers: versioned tables, partitioned facts, run-stamped history and CSV exports.

Parquet offers no transactions, so a table that a job both reads and
replaces is written as a new version folder ``<table>/v=<n>`` and readers
pick the highest complete version (one marked by ``_SUCCESS``).  The folder
being read is never overwritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a store that cannot be reached raises."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def list_versions(spark: SparkSession, table_path: str, complete: bool = True) -> list[int]:
    """Versions of a versioned table, ascending; with ``complete=False`` also those of interrupted writes."""
    fs, hpath, jvm = _fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest complete version of a versioned table, or None when it has none."""
    versions = list_versions(spark, table_path)
    if not versions:
        return None
    return spark.read.parquet(f"{table_path.rstrip('/')}/v={versions[-1]}")


def write_version(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of a table and return the version's path.

    An interrupted write keeps its number; the next one takes a new number.
    """
    spark = df.sparkSession
    versions = list_versions(spark, table_path, complete=False)
    nxt = (versions[-1] + 1) if versions else 1
    out = f"{table_path.rstrip('/')}/v={nxt}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)
    return out


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite") -> None:
    """Write a fact table partitioned by the given columns (e.g. month) for pruning."""
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def append_run(df: DataFrame, path: str, run_ts: _dt.datetime, partition_by_date: bool = True) -> None:
    """Append rows stamped with the run time (metrics, predictions, step status)."""
    stamped = df.withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz"))
    if partition_by_date:
        stamped = stamped.withColumn("run_date", F.to_date("run_ts"))
        stamped.write.mode("append").partitionBy("run_date").parquet(path)
    else:
        stamped.write.mode("append").parquet(path)


def export_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Export with a header row; every field is quoted."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).option("quoteAll", True).csv(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
               batch_size: int = 10_000) -> None:
    """Write results to a database table in batches."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode(mode).jdbc(url, table, properties=props)


def scratch_table(spark: SparkSession, label: str) -> str:
    """A fresh folder below the session's checkpoint folder for one run's tables."""
    return scratch_path(spark, label)


def publish(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write a result to a new ``folder`` and let the catalogue view ``name`` show it from now on.

    Readers see the old result or the new one, never a part; results that were
    published before stay on disk.  Returns the published table.
    """
    spark = df.sparkSession
    df.write.parquet(folder)
    quoted = "`" + name.replace("`", "``") + "`"
    spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT * FROM parquet.`{folder.replace('`', '``')}`")
    return spark.table(quoted)
