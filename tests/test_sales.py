import pytest
from pyspark.sql import functions as F

from opsight.plans import sales as S
from opsight.plans.sales_common import sale_lines

from helpers import assert_same, duck

CASES = [
    (S.monthly_sales_mart, S.MONTHLY_SALES_MART_SQL,
     "month date, region_id bigint, category string, product_id bigint, m3 double, tickets bigint, units bigint, "
     "mean_price double, gross double, net double, discount double, discount_pct double, cost double, profit double, "
     "margin_pct double"),
    (S.sale_price_asof, S.SALE_PRICE_ASOF_SQL,
     "sale_id bigint, product_id bigint, sale_date date, price_id bigint, effective_date date, price double, cost double"),
    (S.active_promotions, S.ACTIVE_PROMOTIONS_SQL,
     "sale_id bigint, sale_date date, active_count bigint, mean_discount_pct double, min_promotion_id bigint"),
    (S.price_observations, S.PRICE_OBSERVATIONS_SQL,
     "sale_id bigint, product_id bigint, category string, brand string, price double, purchased boolean, month_of_year int"),
    (S.customer_recency, S.CUSTOMER_RECENCY_SQL,
     "customer_id bigint, first_purchase date, last_purchase date, months_as_customer int, days_since_last int"),
    (S.conversion_rate, S.CONVERSION_RATE_SQL,
     "channel_id bigint, region_id bigint, buyers bigint, all_customers bigint, conversion_pct double"),
    (S.average_ticket, S.AVERAGE_TICKET_SQL,
     "region_id bigint, channel_id bigint, gross double, tickets bigint, avg_ticket double"),
    (S.purchase_frequency, S.PURCHASE_FREQUENCY_SQL, "customer_id bigint, purchases bigint, rank bigint"),
    (S.customer_favourites, S.CUSTOMER_FAVOURITES_SQL,
     "customer_id bigint, purchases bigint, favourite_channel bigint, favourite_product bigint, favourite_category string"),
    (S.brand_market_share, S.BRAND_MARKET_SHARE_SQL,
     "category string, brand string, gross double, category_gross double, share double"),
    (S.price_elasticity, S.PRICE_ELASTICITY_SQL,
     "product_id bigint, month date, quantity bigint, mean_price double, prev_month date, prev_quantity bigint, "
     "prev_mean_price double, elasticity double"),
    (S.sales_trend_lines, S.SALES_TREND_LINES_SQL, "product_id bigint, days bigint, slope double, intercept double"),
    (S.scenario_trailing, S.SCENARIO_TRAILING_SQL,
     "region_id bigint, product_id bigint, month date, price double, discount_pct double, source string"),
    (S.scenario_uplift, S.SCENARIO_UPLIFT_SQL,
     "region_id bigint, product_id bigint, month date, price double, discount_pct double"),
    (S.calendar_spine, S.CALENDAR_SPINE_SQL,
     "date date, month_start date, year_month string, week_start_sunday date, week_start_monday date, weekday int, day_name string"),
    (S.latest_customer_snapshot, S.LATEST_CUSTOMER_SNAPSHOT_SQL,
     "file_name string, row_no int, customer_id bigint, first_name string, last_name string, email string, age int, "
     "gender string, city string, region_id bigint, preferred_channel string, snapshot_date date"),
    (S.sales_fact_load, S.SALES_FACT_LOAD_SQL,
     "sale_id bigint, sale_date date, sale_month date, loaded_at timestamp_ntz, customer_id bigint, product_id bigint, "
     "quantity bigint, channel_id bigint, region_id bigint, promotion_id bigint"),
]


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ddl", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, base_name, fn, sql, ddl):
    import os
    base = os.path.join(data_root, base_name)
    assert_same(fn(spark, base), duck(base), sql, expected_ddl=ddl)


@pytest.fixture(scope="module")
def many_sales(spark, tmp_path_factory):
    """Folder with 1.2 million sale lines, every thousandth of them loaded twice."""
    base = str(tmp_path_factory.mktemp("many_sales"))
    day = F.lit("2024-01-01").cast("date")
    lines = spark.range(1_200_000, numPartitions=2).select(
        F.col("id").alias("sale_id"), day.alias("sale_date"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
        (F.col("id") % 1000).alias("customer_id"), (F.col("id") % 7).alias("product_id"), F.lit(2).cast("long").alias("quantity"),
        F.lit(1).cast("long").alias("channel_id"), F.lit(1).cast("long").alias("region_id"), F.lit(1).cast("long").alias("promotion_id"))
    lines.union(lines.where("sale_id % 1000 = 0")).write.parquet(f"{base}/purchases.parquet")
    spark.range(7).select(F.col("id").alias("product_id"), F.lit("water").alias("category")).write.parquet(f"{base}/products.parquet")
    return base


def tasks_and_rows(df):
    """Number of partitions, and of rows in all and in the largest."""
    sizes = [r[0] for r in df.groupBy(F.spark_partition_id()).count().select("count").collect()]
    return df.rdd.getNumPartitions(), sum(sizes), max(sizes)


def test_customer_favourites_read_lines_in_bounded_tasks(spark, many_sales):
    tasks, rows, largest = tasks_and_rows(sale_lines(spark.read.parquet(f"{many_sales}/purchases.parquet")))
    assert tasks == 13 and rows == 1_200_000 and largest < 110_000
    found = S.customer_favourites(spark, many_sales)
    assert found.count() == found.where("purchases = 1200 AND favourite_category = 'water'").count() == 1000


def test_active_promotions_keep_to_bounded_tasks(spark, many_sales):
    spark.createDataFrame([(1, 10, "2024-01-01", "2024-01-31"), (2, 20, "2023-12-01", "2024-01-01"), (3, 5, "2024-01-02", "2024-02-01")],
                          "promotion_id long, discount_pct int, start_date string, end_date string").withColumns(
        {c: F.col(c).cast("date") for c in ("start_date", "end_date")}).write.parquet(f"{many_sales}/promotions.parquet")
    found = S.active_promotions(spark, many_sales)
    tasks, rows, largest = tasks_and_rows(found)
    assert tasks == 13 and rows == 1_200_000 and largest < 110_000
    assert found.where("active_count = 2 AND mean_discount_pct = 15 AND min_promotion_id = 1").count() == 1_200_000


def test_average_ticket_prices_lines_in_bounded_tasks(spark, many_sales):
    spark.range(7).select(F.col("id").alias("price_id"), F.col("id").alias("product_id"), F.lit("2023-01-01").cast("date").alias(
        "effective_date"), F.lit(3.0).alias("price"), F.lit(1.0).alias("cost")).write.parquet(f"{many_sales}/price_history.parquet")
    tasks, rows, largest = tasks_and_rows(S.sale_price_asof(spark, many_sales))
    assert tasks == 13 and rows == 1_200_000 and largest < 110_000
    assert [tuple(r) for r in S.average_ticket(spark, many_sales).collect()] == [(1, 1, 7_200_000.0, 1_200_000, 6.0)]


def test_sales_fact_load_keeps_to_bounded_tasks(spark, many_sales):
    tasks, rows, largest = tasks_and_rows(S.sales_fact_load(spark, many_sales))
    assert tasks == 13 and rows == 1_200_000 and largest < 110_000


def test_customer_profile_discounts_lines_in_bounded_tasks(spark, many_sales):
    from opsight.plans.sales_common import priced_lines, with_line_discount

    prices = spark.sql("SELECT id AS price_id, id AS product_id, DATE'2023-01-01' AS effective_date, 3D AS price, 1D AS cost FROM range(7)")
    promotions = spark.sql("SELECT 1L AS promotion_id, 50 AS discount_pct, DATE'2024-01-01' AS start_date, DATE'2024-01-31' AS end_date")
    purchases = spark.read.parquet(f"{many_sales}/purchases.parquet")
    tasks, rows, largest = tasks_and_rows(with_line_discount(priced_lines(sale_lines(purchases), prices), promotions))
    assert tasks == 13 and rows == 1_200_000 and largest < 110_000
    found = S.customer_profile_frame(purchases, spark.sql("SELECT id AS product_id, 'water' AS category FROM range(7)"), prices, promotions,
                                     purchases.select("customer_id"))
    assert found.where("tickets = 1200 AND revenue = 3600 AND discounted_pct = 100").count() == 1000
