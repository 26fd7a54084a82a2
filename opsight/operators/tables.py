"""Table maintenance as pure functions from (current table, batch) to the next table.

Parquet has no MERGE, so each operator returns the next version of a table
as a DataFrame; :mod:`opsight.sources.sinks` writes it as a new version
instead of overwriting the files being read.  Every "pick one row per key"
step is a grouped ``max``/``min`` over a struct, which Spark aggregates
partially on each map task before shuffling, so a key with many rows never
has to be sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _as_list(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def require_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Names of required columns missing from ``df`` (checked on the schema, no job)."""
    present = set(df.columns)
    return [n for n in names if n not in present]


def one_per_key(df: DataFrame, keys, rows: int = 100_000) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies.

    A table of more than ``rows`` is dealt out by key before copies are dropped,
    about ``rows`` to a task and at least one task for each core.  What a task
    holds, here and in later steps by the same key, thus stays the same however
    large the table or its files.  Counting a whole Parquet table reads its footers only.
    """
    keys, n = _as_list(keys), df.count()
    if n > rows:
        df = df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-n // rows)), *keys)
    return df.dropDuplicates(keys)


def pick_per_key(df: DataFrame, keys, order: Sequence, latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple.

    ``order`` lists columns or expressions compared left to right; remaining
    columns break any remaining tie so the pick is deterministic.
    """
    keys = _as_list(keys)
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c) for c in others],
    )
    agg = F.max(packed) if latest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("__pick"))
    return out.select(*keys, *[F.col(f"__pick.{c}").alias(c) for c in others]).select(*df.columns)


def insert_new(target: DataFrame | None, batch: DataFrame, keys, order: Sequence) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target``; first row per key wins.

    Returns only the rows to append; the caller appends them to the table.
    """
    keys = _as_list(keys)
    first = pick_per_key(batch, keys, order, latest=False)
    if target is None:
        return first
    return first.join(target.select(*keys).distinct(), on=keys, how="left_anti").select(*batch.columns)


def split_orphans(child: DataFrame, parent: DataFrame, keys) -> tuple[DataFrame, DataFrame]:
    """(rows whose key exists in ``parent``, rows whose key does not)."""
    keys = _as_list(keys)
    parent_keys = parent.select(*keys).distinct()
    return (child.join(parent_keys, on=keys, how="left_semi").select(*child.columns),
            child.join(parent_keys, on=keys, how="left_anti").select(*child.columns))


def upsert(target: DataFrame | None, batch: DataFrame, keys, order: Sequence) -> DataFrame:
    """Next table: incoming keys replace stored rows, new keys are added, nothing is deleted."""
    keys = _as_list(keys)
    incoming = pick_per_key(batch, keys, order, latest=True)
    if target is None:
        return incoming
    kept = target.join(incoming.select(*keys), on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(incoming)


def delete_rows(target: DataFrame, doomed: DataFrame, keys) -> DataFrame:
    """Table without the rows whose key appears in ``doomed``."""
    keys = _as_list(keys)
    return target.join(doomed.select(*keys).distinct(), on=keys, how="left_anti").select(*target.columns)


def archive_delete(target: DataFrame, doomed: DataFrame, keys, deleted_at) -> tuple[DataFrame, DataFrame]:
    """(live table without the doomed rows, those rows stamped with their deletion time)."""
    keys = _as_list(keys)
    doomed_keys = doomed.select(*keys).distinct()
    archived = target.join(doomed_keys, on=keys, how="left_semi").select(*target.columns).withColumn(
        "deleted_at", deleted_at)
    return target.join(doomed_keys, on=keys, how="left_anti").select(*target.columns), archived


def update_rows(target: DataFrame, changes: DataFrame, keys, allowed: Sequence[str], now) -> DataFrame:
    """Set allow-listed columns from ``changes`` by key and refresh ``updated_at``."""
    keys = _as_list(keys)
    allowed = [c for c in allowed if c in changes.columns and c not in keys]
    ch = changes.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in allowed]).withColumn("__hit", F.lit(True))
    joined = target.join(ch, on=keys, how="left")
    cols = []
    for c in target.columns:
        if c in allowed:
            cols.append(F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(F.col("__hit"), now).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def evolve_schema(df: DataFrame, defaults: dict) -> DataFrame:
    """Add missing columns with default values."""
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, value if not isinstance(value, (int, float, str, bool)) else F.lit(value))
    return df


def number_rows(df: DataFrame, order_cols: Sequence[str], out_col: str, by: Sequence[str] = (), offset=None) -> DataFrame:
    """Number rows 1, 2, ... in ascending ``order_cols`` (restarting per ``by`` group).

    Works without a window over the whole table or over one hot group: rows
    are range-partitioned and sorted, each partition numbers its rows by
    position, and a small table of counts per (partition, group) supplies the
    offset each partition's run continues from.  ``order_cols`` must form a
    total order (end with a unique key) so a recomputed partition numbers
    the same way.  ``offset`` (a Column) is added to every number.
    """
    from pyspark.sql import Window

    by = list(by)
    keys = by + list(order_cols)
    # An explicit partition count keeps adaptive execution from coalescing
    # the two reads of this exchange differently.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
    )
    # Materialise once: positions and partition ids must agree in both uses below.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint()
    runs = ranged.groupBy("__part", *by).agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    runs = runs.withColumn(
        "__start",
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("__n")
    out = ranged.join(runs, on=["__part", *by]).withColumn(
        out_col, (F.col("__start") + F.col("__pos") - F.col("__first") + 1).cast("bigint")
    )
    if offset is not None:
        out = out.withColumn(out_col, F.col(out_col) + offset)
    return out.drop("__part", "__pos", "__first", "__start")
