"""Hand-built edge cases: versioned prices, inclusive promotions, elasticity and calendar months."""

import datetime as dt

from pyspark.sql import functions as F

from opsight.functions.scalar import months_between_calendar
from opsight.operators.joins import asof_join, interval_join


def test_asof_drops_sales_before_first_price_and_prefers_later_entry(spark):
    sales = spark.createDataFrame([(1, 7, dt.date(2022, 1, 1)), (2, 7, dt.date(2022, 3, 1)), (3, 7, dt.date(2022, 5, 5))],
                                  "sale_id long, product_id long, sale_date date")
    # two versions on one date: the greater price_id was entered later and wins
    prices = spark.createDataFrame([(10, 7, dt.date(2022, 2, 1), 5.0), (11, 7, dt.date(2022, 5, 5), 6.0),
                                    (12, 7, dt.date(2022, 5, 5), 6.5)],
                                   "price_id long, product_id long, effective_date date, price double")
    got = {r.sale_id: (r.price_id, r.price) for r in asof_join(sales, prices, "product_id", "sale_date",
                                                               "effective_date", "price_id").collect()}
    assert got == {2: (10, 5.0), 3: (12, 6.5)}


def test_asof_shuffle_path_matches_broadcast_path(spark):
    sales = spark.range(0, 300).select(F.col("id").alias("sale_id"), (F.col("id") % 5).alias("product_id"),
                                       F.date_add(F.lit("2022-01-01").cast("date"), (F.col("id") * 3).cast("int")).alias("sale_date"))
    prices = spark.range(0, 40).select(F.col("id").alias("price_id"), (F.col("id") % 5).alias("product_id"),
                                       F.date_add(F.lit("2021-12-15").cast("date"), (F.col("id") * 23).cast("int")).alias("effective_date"),
                                       F.col("id").cast("double").alias("price"))
    a = sorted(tuple(r) for r in asof_join(sales, prices, "product_id", "sale_date", "effective_date", "price_id").collect())
    b = sorted(tuple(r) for r in asof_join(sales, prices, "product_id", "sale_date", "effective_date", "price_id",
                                           max_broadcast_rows=1).collect())
    assert a == b and len(a) > 0


def test_interval_join_is_inclusive_and_skips_inverted(spark):
    sales = spark.createDataFrame([(1, dt.date(2024, 3, 31)), (2, dt.date(2024, 4, 1))], "sale_id long, sale_date date")
    promos = spark.createDataFrame([(1, dt.date(2024, 3, 1), dt.date(2024, 3, 31)), (2, dt.date(2024, 4, 2), dt.date(2024, 4, 1))],
                                   "pid long, start_date date, end_date date")
    got = [(r.sale_id, r.pid) for r in interval_join(sales, promos, "sale_date", "start_date", "end_date").collect()]
    assert got == [(1, 1)]


def test_calendar_months_count_boundaries(spark):
    r = spark.range(1).select(months_between_calendar(F.lit("2024-02-01").cast("date"),
                                                      F.lit("2024-01-31").cast("date")).alias("m")).collect()[0]
    assert r.m == 1


def test_elasticity_example(spark):
    q, q0, p, p0 = 80.0, 100.0, 12.0, 10.0
    e = ((q - q0) / ((q + q0) / 2)) / ((p - p0) / ((p + p0) / 2))
    assert round(e, 4) == -1.2222


def test_interval_shuffle_path_matches_broadcast_path(spark):
    sales = spark.range(0, 400).select(F.col("id").alias("sale_id"),
                                       F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 120).cast("int")).alias("sale_date"))
    promos = spark.range(0, 30).select(F.col("id").alias("pid"),
                                       F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") * 4).cast("int")).alias("start_date"),
                                       F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") * 4 + (F.col("id") % 7) * 9 - 5).cast("int")).alias("end_date"))
    a = sorted(tuple(r) for r in interval_join(sales, promos, "sale_date", "start_date", "end_date").collect())
    b = sorted(tuple(r) for r in interval_join(sales, promos, "sale_date", "start_date", "end_date",
                                               max_broadcast_rows=1).collect())
    assert a == b and len(a) > 0
