import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from opsight.plans import customers
from opsight.session import read_table, scratch_path
from opsight.sources.sinks import read_current


def test_history_does_not_depend_on_how_files_arrive(spark, sf001):
    files = read_table(spark, sf001, "shopper_files")
    whole = customers.customer_history(spark, sf001)
    folder = scratch_path(spark, "history-in-parts")
    late = F.crc32("file_name") % 2 == 0
    for part in (files.where(late), files.where(~late), files):
        out = customers.run_customer_history(part, folder)
    assert out.exceptAll(whole).isEmpty() and whole.exceptAll(out).isEmpty()
    kept = read_current(spark, f"{folder}/quarantine")
    assert kept.count() == files.where(customers.snapshot_date(F.col("file_name")).isNull()).distinct().count() > 0


def test_a_value_that_returns_starts_a_new_version(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [(1, day(1), None, "Lima", 1, "web"), (1, day(5), None, "Lima", 1, "web"), (1, day(9), None, "Cusco", 1, "web"), (1, day(20), None, "Lima", 1, "web")]
    out = customers.customer_versions(spark.createDataFrame(
        rows, "customer_id long, valid_from date, email string, city string, region_id long, preferred_channel string")).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.city) for r in out] == [
        (1, day(1), day(8), "Lima"), (2, day(9), day(19), "Cusco"), (3, day(20), None, "Lima")]


def test_sale_without_a_price_is_a_purchase_without_revenue(spark):
    sales = spark.createDataFrame([(1, dt.date(2024, 1, 3), 7, 1, 2, None), (2, dt.date(2024, 3, 3), 7, 2, 2, None)],
                                  "sale_id long, sale_date date, customer_id long, product_id long, quantity long, promotion_id long")
    prices = spark.createDataFrame([(1, 2, dt.date(2024, 1, 1), 5.0, 1.0)], "price_id long, product_id long, effective_date date, price double, cost double")
    offers = spark.createDataFrame([], "promotion_id long, discount_pct int, start_date date, end_date date")
    out = customers.retention_frame(sales, prices, offers).orderBy("month_no").collect()
    assert [(r.month_no, r.active, r.retention_pct, r.value_per_customer) for r in out] == [(0, 1, 100, 0), (1, 0, 0, 0), (2, 1, 100, 10)]
