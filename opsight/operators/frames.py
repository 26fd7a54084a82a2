"""General DataFrame operators: conforming, slicing, constraints, reshaping, summaries and splits.

Each is a thin composition of Spark's own operators, kept here so jobs
state their intent (``check_constraints``, ``box_stats``, ``time_split``)
instead of repeating the expression plumbing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .aggregates import exact_quantiles


# --------------------------------------------------------------------------- files and catalogue

def route_files(spark: SparkSession, path: str, pattern: str, fmt: str = "parquet",
                schema: T.StructType | None = None) -> DataFrame:
    """Rows of the files under ``path`` whose name matches a glob, with the source file name on each row."""
    reader = spark.read.format(fmt).option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    df = reader.load(path)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def publish_views(views: Mapping[str, DataFrame]) -> list[str]:
    """Register DataFrames as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def table_inventory(spark: SparkSession) -> DataFrame:
    """Tables and views of the session catalogue, with whether each can be read."""
    rows = []
    for t in spark.catalog.listTables():
        try:
            spark.table(t.name).schema
            ok = True
        except Exception:
            ok = False
        rows.append((t.name, t.tableType, bool(t.isTemporary), ok))
    return spark.createDataFrame(rows, "name string, table_type string, temporary boolean, readable boolean")


def load_table(df: DataFrame, target: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Truncate-and-load (``overwrite``) or ``append`` a Parquet table, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


# --------------------------------------------------------------------------- shaping and quality

def conform(df: DataFrame, schema: T.StructType, rename: Mapping[str, str] | None = None,
            by_position: bool = False) -> DataFrame:
    """Rename (by name or position), drop, reorder and ``try_cast`` columns to a target schema.

    Vector and array columns bound for a flat target raise ``TypeError``.
    """
    src = df
    if by_position:
        src = src.toDF(*[f.name for f in schema.fields][: len(df.columns)])
    if rename:
        src = src.withColumnsRenamed(dict(rename))
    cols = []
    for f in schema.fields:
        if f.name not in src.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        current = src.schema[f.name].dataType
        if isinstance(current, T.ArrayType) and not isinstance(f.dataType, T.ArrayType):
            raise TypeError(f"column {f.name} holds an array; flatten it before writing")
        if current.typeName() == "vector":
            raise TypeError(f"column {f.name} holds a vector; convert it with vector_to_array first")
        cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name) if current != f.dataType else F.col(f.name))
    return src.select(*cols)


def slice_rows(df: DataFrame, date_col: str | None = None, start: str | None = None, end: str | None = None,
               equals: Mapping[str, str] | None = None, isin: Mapping[str, Sequence] | None = None,
               case_insensitive: bool = True) -> DataFrame:
    """Inclusive date range plus category filters, where the value 'all' means no filter."""
    out = df
    if date_col and start:
        out = out.filter(F.to_date(date_col) >= F.lit(start).cast("date"))
    if date_col and end:
        out = out.filter(F.to_date(date_col) <= F.lit(end).cast("date"))
    for col, value in (equals or {}).items():
        if value is None or str(value).lower() == "all":
            continue
        out = out.filter(F.lower(F.col(col)) == str(value).lower() if case_insensitive else F.col(col) == value)
    for col, values in (isin or {}).items():
        if values and "all" not in [str(v).lower() for v in values]:
            out = out.filter(F.col(col).isin(*values))
    return out


def drop_incomplete(df: DataFrame, cols: Sequence[str], placeholders: Sequence[str] = ("", "NULL", "nan")) -> DataFrame:
    """Rows whose given columns are all present: not NULL, not blank, not a placeholder."""
    cond = F.lit(True)
    for c in cols:
        if isinstance(df.schema[c].dataType, T.StringType):
            cond = cond & F.col(c).isNotNull() & ~F.trim(F.col(c)).isin(*placeholders)
        else:
            cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def check_constraints(df: DataFrame, not_null: Sequence[str] = (), domains: Mapping[str, Sequence] | None = None,
                      ranges: Mapping[str, tuple] | None = None, positive: Sequence[str] = (),
                      unique: Sequence[str] = ()) -> DataFrame:
    """Violation counts per rule in one aggregate (plus one grouped count per unique key)."""
    rules: list[tuple[str, Column]] = []
    rules += [(f"not_null:{c}", F.col(c).isNull()) for c in not_null]
    rules += [(f"domain:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*vals)) for c, vals in (domains or {}).items()]
    rules += [(f"range:{c}", (F.col(c) < lo) | (F.col(c) > hi)) for c, (lo, hi) in (ranges or {}).items()]
    rules += [(f"positive:{c}", F.col(c) <= 0) for c in positive]
    spark = df.sparkSession
    rows = []
    if rules:
        agg = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(rules)]).collect()[0]
        rows += [(name, int(agg[f"r{i}"])) for i, (name, _) in enumerate(rules)]
    for c in unique:
        dup = df.groupBy(c).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).agg(
            F.coalesce(F.sum("n"), F.lit(0))).collect()[0][0]
        rows.append((f"unique:{c}", int(dup)))
    return spark.createDataFrame(rows, "rule string, violations long")


def impute_case_rules(cases: DataFrame) -> DataFrame:
    """Ordered fills: missing SLA is 1 when resolved within an hour, else 0; missing duration is half a
    day for SLA-met or promoter cases, else a day."""
    sla = F.coalesce(F.col("in_sla_flag"), F.when(F.col("resolution_minutes") < 60, 1).otherwise(0))
    out = cases.withColumn("in_sla_flag", sla)
    dur = F.coalesce(F.col("duration_days"), F.when((F.col("in_sla_flag") == 1) | (F.col("rating") >= 4), 0.5)
                     .otherwise(1.0))
    return out.withColumn("duration_days", dur)


# --------------------------------------------------------------------------- joins, reshaping, summaries

def align_outer(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on keys (e.g. two forecast tables on month)."""
    return left.join(right, list(keys), "full")


def common_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Both frames restricted to the keys they share."""
    shared = left.select(*keys).intersect(right.select(*keys))
    return left.join(shared, list(keys), "left_semi"), right.join(shared, list(keys), "left_semi")


def crosstab(df: DataFrame, row: str, col: str, values: Sequence | None = None, margins: bool = False) -> DataFrame:
    """Contingency counts with ``col`` values as columns (explicit values avoid an extra job), optional totals."""
    vals = list(values) if values is not None else sorted(r[0] for r in df.select(col).distinct().collect()
                                                          if r[0] is not None)
    wide = df.groupBy(row).pivot(col, vals).count().fillna(0)
    if margins:
        wide = wide.withColumn("total", sum((F.col(f"`{v}`") for v in vals), F.lit(0)))
        totals = wide.agg(*[F.sum(F.col(f"`{c}`")).alias(c) for c in wide.columns if c != row])
        wide = wide.unionByName(totals.withColumn(row, F.lit("total").cast(df.schema[row].dataType)))
    return wide


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "variable",
            value: str = "value") -> DataFrame:
    """Unpivot value columns into (variable, value) rows."""
    return df.unpivot(list(ids), list(values), name, value)


def to_wide(df: DataFrame, ids: Sequence[str], name: str, value: str, names: Sequence) -> DataFrame:
    """Pivot (name, value) rows into one column per name (explicit names, first value)."""
    return df.groupBy(*ids).pivot(name, list(names)).agg(F.first(value))


def describe(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = (), top: int = 5) -> DataFrame:
    """Count, mean, deviation and quartiles of numeric columns; the most frequent values of categories."""
    long = to_long(df.select(*[F.col(c).cast("double").alias(c) for c in numeric]), [], list(numeric), "column", "v")
    stats = long.groupBy("column").agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                                       F.stddev_samp("v").alias("sd"), F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_quantiles(long, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["column"]).drop("__n")
    out = stats.join(q, "column", "left").withColumn("top_values", F.lit(None).cast("array<string>"))
    if categorical:
        cats = to_long(df.select(*[F.col(c).cast("string").alias(c) for c in categorical]), [], list(categorical),
                       "column", "value").filter(F.col("value").isNotNull())
        counts = cats.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        ranked = counts.withColumn("r", F.row_number().over(Window.partitionBy("column").orderBy(F.col("n").desc(), "value")))
        tops = ranked.filter(F.col("r") <= top).groupBy("column").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("r", "value"))), lambda s: s["value"]).alias("top_values"),
            F.sum("n").alias("count"))
        tops = tops.select("column", "count", *[F.lit(None).cast("double").alias(c) for c in
                                                 ("mean", "sd", "min", "max", "q1", "median", "q3")], "top_values")
        out = out.unionByName(tops)
    return out


def box_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles and whiskers (most extreme values within 1.5 IQR of the box) per group."""
    by = list(by)
    q = exact_quantiles(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by).drop("__n")
    joined = df.join(F.broadcast(q), by) if by else df.crossJoin(F.broadcast(q))
    iqr = F.col("q3") - F.col("q1")
    v = F.col(value)
    agg = joined.groupBy(*by, "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("q1") - 1.5 * iqr, v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("q3") + 1.5 * iqr, v)).alias("upper_whisker"),
        F.count_if((v < F.col("q1") - 1.5 * iqr) | (v > F.col("q3") + 1.5 * iqr)).alias("outliers"))
    return agg


def column_domains(df: DataFrame, cols: Sequence[str], date_cols: Sequence[str] = ()) -> DataFrame:
    """Sorted distinct values of categorical columns and the bounds of date columns."""
    long = to_long(df.select(*[F.col(c).cast("string").alias(c) for c in cols]), [], list(cols), "column", "value")
    vals = long.filter(F.col("value").isNotNull()).distinct().groupBy("column").agg(
        F.array_sort(F.collect_list("value")).alias("values"))
    vals = vals.select("column", "values", F.lit(None).cast("date").alias("min_date"), F.lit(None).cast("date").alias("max_date"))
    if date_cols:
        bounds = df.agg(*[F.struct(F.lit(c).alias("column"), F.min(F.to_date(c)).alias("min_date"),
                                   F.max(F.to_date(c)).alias("max_date")).alias(c) for c in date_cols])
        dates = bounds.select(F.explode(F.array(*[F.col(c) for c in date_cols])).alias("d")).select(
            F.col("d.column"), F.lit(None).cast("array<string>").alias("values"), "d.min_date", "d.max_date")
        vals = vals.unionByName(dates)
    return vals


def time_split(df: DataFrame, keys: Sequence[str], ts: str, fraction: float | None = None,
               last_n: int | None = None) -> DataFrame:
    """Mark each series' first ``fraction`` of points (or all but the last ``last_n``) as training rows.

    The window is per series, which are bounded by their calendar length.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    out = df.withColumn("__i", F.row_number().over(w)).withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    train = F.col("__i") <= F.col("__n") - last_n if last_n is not None else F.col("__i") <= F.floor(F.col("__n") * fraction)
    return out.withColumn("is_train", train).drop("__i", "__n")


def format_columns(df: DataFrame, percent: Sequence[str] = (), thousands: Sequence[str] = (),
                   minutes: Sequence[str] = (), zone: str | None = None) -> DataFrame:
    """Display labels: percents with one decimal, thousands separators, minute-precision times (optionally zoned)."""
    out = df
    for c in percent:
        out = out.withColumn(f"{c}_label", F.format_string("%.1f%%", F.col(c)))
    for c in thousands:
        out = out.withColumn(f"{c}_label", F.format_number(F.col(c), 0))
    for c in minutes:
        t = F.from_utc_timestamp(F.col(c).cast("timestamp"), zone) if zone else F.col(c)
        out = out.withColumn(f"{c}_label", F.date_format(t, "yyyy-MM-dd HH:mm"))
    return out


def ranking_curves(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC and precision-recall points per distinct score (cumulative counts from the top score down)."""
    from .statistics import cutoff_counts

    return cutoff_counts(df, label, score).select("threshold", F.try_divide("fp", F.col("fp") + F.col("tn")).alias("fpr"),
                                                  F.col("recall").alias("tpr"), "precision", "recall")


def regression_metrics(df: DataFrame, y: str, yhat: str, by: Sequence[str] = (), order: str | None = None) -> DataFrame:
    """RMSE, MAE, R2, sMAPE (0 when both values are 0) and MASE (naive error of the evaluated window) per group."""
    by = list(by)
    e = F.col(y) - F.col(yhat)
    den = F.abs(F.col(y)) + F.abs(F.col(yhat))
    x = df.withColumn("__e", e).withColumn("__s", F.when(den == 0, 0.0).otherwise(200.0 * F.abs(e) / den))
    if order:
        x = x.withColumn("__naive", F.abs(F.col(y) - F.lag(y).over(Window.partitionBy(*by).orderBy(order))))
    else:
        x = x.withColumn("__naive", F.lit(None).cast("double"))
    agg = x.groupBy(*by).agg(
        F.sqrt(F.avg(F.col("__e") * F.col("__e"))).alias("rmse"), F.avg(F.abs("__e")).alias("mae"),
        F.avg("__s").alias("smape"), F.avg("__naive").alias("__nv"),
        F.var_pop(y).alias("__var"), F.count(F.lit(1)).alias("n"))
    r2 = 1 - F.col("rmse") * F.col("rmse") / F.col("__var")
    return agg.select(*by, "n", "rmse", "mae", F.when(F.col("__var") > 0, r2).alias("r2"), "smape",
                      F.when(F.col("__nv") > 0, F.col("mae") / F.col("__nv")).alias("mase"))
