"""Readers: Parquet tables, delimited text with tolerant parsing, JSON records, JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalar import NULL_TOKENS
from ..session import read_table

__all__ = ["read_table", "read_delimited", "read_tolerant", "json_records", "to_json_records", "read_jdbc"]


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   null_tokens: Sequence[str] = NULL_TOKENS, trim: bool = True) -> DataFrame:
    """CSV with a header; fields are trimmed, placeholder tokens become NULL, types via ``try_cast``.

    Columns are read as text first so that one bad value becomes NULL instead
    of failing or dropping the row.
    """
    raw = spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"').csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if trim:
            c = F.trim(c)
        c = F.when(c.isin(*null_tokens) | (c == ""), None).otherwise(c)
        cols.append(c.try_cast(field.dataType).alias(field.name) if field.dataType != T.StringType() else c.alias(field.name))
    return raw.select(*cols)


def read_tolerant(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """(well-formed rows, malformed rows with their raw text) from a delimited file."""
    full = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType(), True)])
    df = (spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt_record").schema(full).csv(path))
    df = df.cache()
    good = df.filter(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    bad = df.filter(F.col("_corrupt_record").isNotNull()).select("_corrupt_record")
    return good, bad


def json_records(df: DataFrame, col: str, schema: T.StructType) -> DataFrame:
    """A column holding a JSON array of records, as typed rows; blank strings become NULL."""
    arr = F.from_json(F.col(col), T.ArrayType(schema))
    rows = df.select(F.inline(arr))
    return rows.select(*[
        (F.when(F.trim(F.col(f.name)) == "", None).otherwise(F.col(f.name)) if f.dataType == T.StringType() else F.col(f.name)).alias(f.name)
        for f in schema.fields
    ])


def to_json_records(df: DataFrame) -> DataFrame:
    """Each row as one JSON object string (column ``json``)."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("json"))


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8, lowercase_names: bool = False) -> DataFrame:
    """A database table, view or ``(query) alias`` as a DataFrame, read in parallel ranges when asked."""
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower,
                             upperBound=upper, numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table_or_query, properties=props)
    if lowercase_names:
        df = df.toDF(*[c.lower() for c in df.columns])
    return df
