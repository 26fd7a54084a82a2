import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsight.operators import frames as X


def test_conform_casts_renames_and_fills(spark):
    df = spark.createDataFrame([("1", "x", "3.5")], "a string, b string, c string")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("c", T.DoubleType()),
                           T.StructField("z", T.StringType())])
    out = X.conform(df, schema, rename={"a": "id"})
    assert out.columns == ["id", "c", "z"] and tuple(out.collect()[0]) == (1, 3.5, None)


def test_slice_all_means_no_filter(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "Phone"), (dt.date(2024, 2, 1), "email")], "d date, ch string")
    assert X.slice_rows(df, "d", "2024-01-01", "2024-01-31", equals={"ch": "all"}).count() == 1
    assert X.slice_rows(df, equals={"ch": "PHONE"}).count() == 1


def test_constraints_and_incomplete(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "NULL", -1), (None, " ", 200)], "k int, s string, v int")
    rep = {r.rule: r.violations for r in X.check_constraints(df, not_null=["k"], ranges={"v": (0, 100)},
                                                             positive=["v"], unique=["k"]).collect()}
    assert rep == {"not_null:k": 1, "range:v": 2, "positive:v": 1, "unique:k": 2}
    assert X.drop_incomplete(df, ["k", "s"]).count() == 1


def test_crosstab_with_margins(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x")], "r string, c string")
    rows = {r.r: r for r in X.crosstab(df, "r", "c", ["x", "y"], margins=True).collect()}
    assert rows["a"].x == 1 and rows["a"].y == 1 and rows["total"].total == 3


def test_box_stats_and_describe(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "v double")
    b = X.box_stats(df, "v").collect()[0]
    assert (b.q1, b.median, b.q3) == (2.0, 3.0, 4.0) and b.upper_whisker == 4.0 and b.outliers == 1
    d = X.describe(df, ["v"]).collect()[0]
    assert d["count"] == 5 and d.median == 3.0


def test_time_split_last_n(spark):
    df = spark.createDataFrame([("s", i) for i in range(10)], "k string, t int")
    out = X.time_split(df, ["k"], "t", last_n=3)
    assert [r.t for r in out.filter(~F.col("is_train")).orderBy("t").collect()] == [7, 8, 9]


def test_ranking_curves_end_at_one(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.1)], "y int, s double")
    pts = X.ranking_curves(df, "y", "s").orderBy(F.col("threshold").desc()).collect()
    assert pts[-1].tpr == 1.0 and pts[-1].fpr == 1.0 and pts[0].precision == 1.0


def test_regression_metrics(spark):
    df = spark.createDataFrame([("a", 1, 1.0, 1.5), ("a", 2, 2.0, 2.0), ("a", 3, 0.0, 0.0)], "k string, t int, y double, f double")
    m = X.regression_metrics(df, "y", "f", by=["k"], order="t").collect()[0]
    assert math.isclose(m.mae, 0.5 / 3) and math.isclose(m.rmse, math.sqrt(0.25 / 3))
    assert math.isclose(m.smape, (200 * 0.5 / 2.5) / 3)


def test_common_keys_and_domains(spark):
    a = spark.createDataFrame([(1,), (2,)], "t int")
    b = spark.createDataFrame([(2,), (3,)], "t int")
    l, r = X.common_keys(a, b, ["t"])
    assert [x.t for x in l.collect()] == [2] and [x.t for x in r.collect()] == [2]
    df = spark.createDataFrame([("b", dt.date(2024, 1, 5)), ("a", dt.date(2023, 3, 1))], "c string, d date")
    dom = {r.column: r for r in X.column_domains(df, ["c"], ["d"]).collect()}
    assert dom["c"].values == ["a", "b"] and dom["d"].min_date == dt.date(2023, 3, 1)
