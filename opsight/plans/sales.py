"""Beverage sales jobs over the star schema: mart, prices, promotions, customers and KPIs.

Each public query takes ``(spark, base)`` where ``base`` is the folder that
holds the Parquet tables, and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL over views named like the
tables; the test suite compares both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import ceil_to, months_between_calendar, month_start, pct
from ..operators.joins import interval_join
from ..operators.tables import number_rows, one_per_key
from ..sources.sinks import path_exists
from ..session import ensure_checkpoint_dir, read_table
from .sales_common import (DISCOUNTED_LINES_SQL, PRICED_LINES_SQL, priced_lines, sale_lines,
                           with_line_discount, with_products)


def _t(spark, base, name):
    return read_table(spark, base, name)


# --------------------------------------------------------------------------- monthly mart

def monthly_sales_frame(purchases: DataFrame, products: DataFrame, price_history: DataFrame,
                        promotions: DataFrame, as_of: str = "2025-01-10") -> DataFrame:
    """Monthly volume, tickets, revenue, discount, cost and margin per region, category and product.

    Lines are priced by the version in force, discounted by their running
    promotion, and cut to complete months: the latest sale month is left out
    when it is the month of ``as_of``.
    """
    lines = with_line_discount(priced_lines(sale_lines(purchases), price_history), promotions)
    lines = with_products(lines, products, cols=("category", "volume_ml", "pack_units"))
    lines = lines.withColumn("month", month_start("sale_date")).withColumn(
        "__gross", F.col("quantity") * F.col("price")
    ).withColumn("__net", F.col("__gross") * (F.lit(1.0) - F.col("discount_pct") / 100.0))
    agg = lines.groupBy("month", "region_id", "category", "product_id").agg(
        (F.sum(F.col("quantity") * F.col("volume_ml") * F.col("pack_units")) / 1e6).alias("m3"),
        F.count(F.lit(1)).alias("tickets"),
        F.sum("quantity").alias("units"),
        F.avg("price").alias("mean_price"),
        F.sum("__gross").alias("gross"),
        F.sum("__net").alias("net"),
        F.sum(F.col("quantity") * F.col("cost")).alias("cost"),
    )
    agg = agg.withColumn("discount", F.col("gross") - F.col("net")).withColumn(
        "profit", F.col("net") - F.col("cost")
    )
    agg = agg.withColumn(
        "discount_pct", F.when(F.col("gross") > 0, F.col("discount") * 100.0 / F.col("gross")).otherwise(F.lit(0.0))
    ).withColumn(
        "margin_pct", F.when(F.col("net") > 0, F.col("profit") * 100.0 / F.col("net")).otherwise(F.lit(0.0))
    )
    # The monthly aggregate is small; checkpointing it lets the cut-off read it instead of the facts again.
    ensure_checkpoint_dir(agg.sparkSession)
    agg = agg.checkpoint()
    as_of_month = F.trunc(F.lit(as_of).cast("date"), "month")
    latest = agg.agg(F.max("month")).scalar()
    cutoff = F.when(latest == as_of_month, F.add_months(latest, -1)).otherwise(latest)
    out = agg.filter(F.col("month") <= cutoff)
    return out.select(
        "month", "region_id", "category", "product_id", "m3", "tickets", "units", "mean_price", "gross",
        "net", "discount", "discount_pct", "cost", "profit", "margin_pct",
    )


def monthly_sales_mart(spark: SparkSession, base: str, as_of: str = "2025-01-10") -> DataFrame:
    """Monthly sales mart over complete months (see :func:`monthly_sales_frame`)."""
    return monthly_sales_frame(_t(spark, base, "purchases"), _t(spark, base, "products"),
                               _t(spark, base, "price_history"), _t(spark, base, "promotions"), as_of)


def write_monthly_sales_mart(mart: DataFrame, path: str) -> None:
    """Write the mart partitioned by month, so readers of a month prune the rest."""
    mart.write.mode("overwrite").partitionBy("month").parquet(path)


MONTHLY_SALES_MART_SQL = "WITH " + DISCOUNTED_LINES_SQL + """,
enriched AS (
  SELECT d.*, CAST(date_trunc('month', d.sale_date) AS DATE) AS month, pr.category, pr.volume_ml, pr.pack_units,
         d.quantity * d.price AS g, d.quantity * d.price * (1.0 - d.discount_pct / 100.0) AS n
  FROM discounted d LEFT JOIN products pr ON pr.product_id = d.product_id
),
agg AS (
  SELECT month, region_id, category, product_id,
         CAST(sum(quantity * volume_ml * pack_units) AS DOUBLE) / 1e6 AS m3,
         count(*) AS tickets, CAST(sum(quantity) AS BIGINT) AS units, avg(price) AS mean_price,
         sum(g) AS gross, sum(n) AS net, sum(quantity * cost) AS cost
  FROM enriched GROUP BY ALL
),
cut AS (SELECT CASE WHEN max(month) = DATE '{as_of_month}' THEN max(month) - INTERVAL 1 MONTH ELSE max(month) END AS c FROM agg)
SELECT month, region_id, category, product_id, m3, tickets, units, mean_price, gross, net,
       gross - net AS discount,
       CASE WHEN gross > 0 THEN (gross - net) * 100.0 / gross ELSE 0.0 END AS discount_pct,
       cost, net - cost AS profit,
       CASE WHEN net > 0 THEN (net - cost) * 100.0 / net ELSE 0.0 END AS margin_pct
FROM agg, cut WHERE month <= cut.c
""".replace("{as_of_month}", "2025-01-01")


# --------------------------------------------------------------------------- prices and promotions

def sale_price_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each sale (any quantity) with the price version in force on its date."""
    lines = sale_lines(_t(spark, base, "purchases"), positive_only=False).select("sale_id", "product_id", "sale_date")
    priced = priced_lines(lines, _t(spark, base, "price_history"))
    return priced.select("sale_id", "product_id", "sale_date", "price_id", "effective_date", "price", "cost")


SALE_PRICE_ASOF_SQL = """
WITH lines AS (SELECT DISTINCT sale_id, product_id, sale_date FROM purchases)
SELECT l.sale_id, l.product_id, l.sale_date, ph.price_id, ph.effective_date, ph.price, ph.cost
FROM lines l JOIN price_history ph ON ph.product_id = l.product_id AND ph.effective_date <= l.sale_date
QUALIFY row_number() OVER (PARTITION BY l.sale_id ORDER BY ph.effective_date DESC, ph.price_id DESC) = 1
"""


def active_promotions(spark: SparkSession, base: str) -> DataFrame:
    """For each sale, the promotions running on its date (whatever it carries) and their mean discount."""
    lines = sale_lines(_t(spark, base, "purchases"), positive_only=False).select("sale_id", "sale_date")
    promos = _t(spark, base, "promotions").select(
        F.col("promotion_id").alias("running_id"), "discount_pct", "start_date", "end_date")
    matched = interval_join(lines, promos, "sale_date", "start_date", "end_date")
    return matched.groupBy("sale_id", "sale_date").agg(
        F.count(F.lit(1)).alias("active_count"),
        F.avg("discount_pct").alias("mean_discount_pct"),
        F.min("running_id").alias("min_promotion_id"),
    )


ACTIVE_PROMOTIONS_SQL = """
WITH lines AS (SELECT DISTINCT sale_id, sale_date FROM purchases)
SELECT l.sale_id, l.sale_date, count(*) AS active_count, avg(p.discount_pct) AS mean_discount_pct,
       min(p.promotion_id) AS min_promotion_id
FROM lines l JOIN promotions p ON l.sale_date BETWEEN p.start_date AND p.end_date
GROUP BY l.sale_id, l.sale_date
"""


def price_observations(spark: SparkSession, base: str) -> DataFrame:
    """Per-sale rows for demand models: price in force, category, brand, purchase flag, month of year."""
    lines = sale_lines(_t(spark, base, "purchases"), positive_only=False)
    priced = priced_lines(lines.select("sale_id", "product_id", "sale_date", "quantity"), _t(spark, base, "price_history"))
    priced = with_products(priced, _t(spark, base, "products"), cols=("category", "brand"))
    return priced.select(
        "sale_id", "product_id", "category", "brand", "price",
        (F.col("quantity") > 0).alias("purchased"),
        F.month("sale_date").alias("month_of_year"),
    )


PRICE_OBSERVATIONS_SQL = """
WITH lines AS (SELECT DISTINCT sale_id, product_id, sale_date, quantity FROM purchases),
priced AS (
  SELECT l.*, ph.price FROM lines l JOIN price_history ph
    ON ph.product_id = l.product_id AND ph.effective_date <= l.sale_date
  QUALIFY row_number() OVER (PARTITION BY l.sale_id ORDER BY ph.effective_date DESC, ph.price_id DESC) = 1
)
SELECT p.sale_id, p.product_id, pr.category, pr.brand, p.price, p.quantity > 0 AS purchased,
       CAST(month(p.sale_date) AS INTEGER) AS month_of_year
FROM priced p LEFT JOIN products pr ON pr.product_id = p.product_id
"""


# --------------------------------------------------------------------------- customers

def customer_recency(spark: SparkSession, base: str, as_of: str = "2025-01-01") -> DataFrame:
    """First and last purchase, months as a customer and days since the last purchase per known customer."""
    customers = _t(spark, base, "shopper_files").select("customer_id").distinct()
    lines = sale_lines(_t(spark, base, "purchases")).select("customer_id", "sale_date")
    spans = lines.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_purchase"), F.max("sale_date").alias("last_purchase"))
    out = customers.join(spans, on="customer_id", how="left")
    asof = F.lit(as_of).cast("date")
    return out.select(
        "customer_id", "first_purchase", "last_purchase",
        months_between_calendar(asof, F.col("first_purchase")).cast("int").alias("months_as_customer"),
        F.datediff(asof, F.col("last_purchase")).cast("int").alias("days_since_last"),
    )


CUSTOMER_RECENCY_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM shopper_files),
l AS (SELECT DISTINCT sale_id, customer_id, sale_date FROM purchases WHERE quantity > 0),
s AS (SELECT customer_id, min(sale_date) AS f, max(sale_date) AS la FROM l GROUP BY 1)
SELECT c.customer_id, s.f AS first_purchase, s.la AS last_purchase,
       CAST(12 * (2025 - year(s.f)) + (1 - month(s.f)) AS INTEGER) AS months_as_customer,
       CAST(DATE '2025-01-01' - s.la AS INTEGER) AS days_since_last
FROM c LEFT JOIN s USING (customer_id)
"""


def conversion_rate(spark: SparkSession, base: str) -> DataFrame:
    """Distinct buyers per channel and region over all known customers."""
    total = _t(spark, base, "shopper_files").agg(F.countDistinct("customer_id")).scalar()
    lines = sale_lines(_t(spark, base, "purchases")).select("channel_id", "region_id", "customer_id")
    buyers = lines.groupBy("channel_id", "region_id").agg(F.countDistinct("customer_id").alias("buyers"))
    out = buyers.withColumn("all_customers", total)
    return out.select("channel_id", "region_id", "buyers", "all_customers",
                      pct("buyers", "all_customers").alias("conversion_pct"))


CONVERSION_RATE_SQL = """
WITH t AS (SELECT count(DISTINCT customer_id) AS all_customers FROM shopper_files),
l AS (SELECT DISTINCT sale_id, channel_id, region_id, customer_id FROM purchases WHERE quantity > 0)
SELECT channel_id, region_id, count(DISTINCT customer_id) AS buyers, any_value(t.all_customers) AS all_customers,
       100.0 * count(DISTINCT customer_id) / any_value(t.all_customers) AS conversion_pct
FROM l, t GROUP BY channel_id, region_id
"""


def average_ticket(spark: SparkSession, base: str) -> DataFrame:
    """Gross revenue per sale for each region and channel."""
    priced = priced_lines(sale_lines(_t(spark, base, "purchases")), _t(spark, base, "price_history"))
    agg = priced.groupBy("region_id", "channel_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("gross"),
        F.countDistinct("sale_id").alias("tickets"))
    return agg.withColumn("avg_ticket", F.col("gross") / F.col("tickets"))


AVERAGE_TICKET_SQL = "WITH " + PRICED_LINES_SQL + """
SELECT region_id, channel_id, sum(quantity * price) AS gross, count(DISTINCT sale_id) AS tickets,
       sum(quantity * price) / count(DISTINCT sale_id) AS avg_ticket
FROM priced GROUP BY region_id, channel_id
"""


def purchase_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per buying customer, ranked from most to least frequent (ties by customer_id)."""
    lines = sale_lines(_t(spark, base, "purchases")).select("customer_id")
    counts = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"))
    counts = counts.withColumn("__neg", -F.col("purchases"))
    ranked = number_rows(counts, ["__neg", "customer_id"], "rank")
    return ranked.select("customer_id", "purchases", "rank")


PURCHASE_FREQUENCY_SQL = """
WITH l AS (SELECT DISTINCT sale_id, customer_id FROM purchases WHERE quantity > 0),
c AS (SELECT customer_id, count(*) AS purchases FROM l GROUP BY 1)
SELECT customer_id, purchases, row_number() OVER (ORDER BY purchases DESC, customer_id) AS rank FROM c
"""


def customer_favourites_frame(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Each buying customer's purchase count and most frequent channel, product and category.

    One pass over the lines: every line is counted under three (kind,
    value) keys, the counts are aggregated on the map side before the
    shuffle, and the best value per customer and kind is a grouped minimum
    of (-count, value).  Ties go to the smallest id or the alphabetically
    first category; a customer with a large share of all sales is combined
    in every map task and never sorted in one.
    """
    lines = with_products(sale_lines(purchases).select("sale_id", "customer_id", "channel_id", "product_id"),
                          products, cols=("category",))
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    keyed = lines.select("customer_id", F.explode(F.array(
        F.struct(F.lit("channel").alias("kind"), F.col("channel_id").alias("num"), null_s.alias("txt")),
        F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("num"), null_s.alias("txt")),
        F.struct(F.lit("category").alias("kind"), null_l.alias("num"), F.col("category").alias("txt")),
    )).alias("k")).select("customer_id", "k.*")
    counts = keyed.groupBy("customer_id", "kind", "num", "txt").agg(F.count(F.lit(1)).alias("n"))
    valued = counts.filter(F.col("num").isNotNull() | F.col("txt").isNotNull())
    best = valued.groupBy("customer_id", "kind").agg(
        F.min(F.struct((-F.col("n")).alias("n"), F.col("num"), F.col("txt"))).alias("b"), F.sum("n").alias("lines"))
    # Every line has a product, so the product counts add up to the customer's purchases.
    out = best.groupBy("customer_id").agg(
        F.max(F.when(F.col("kind") == "product", F.col("lines"))).alias("purchases"),
        F.max(F.when(F.col("kind") == "channel", F.col("b.num"))).alias("favourite_channel"),
        F.max(F.when(F.col("kind") == "product", F.col("b.num"))).alias("favourite_product"),
        F.max(F.when(F.col("kind") == "category", F.col("b.txt"))).alias("favourite_category"))
    return out.select("customer_id", F.col("purchases").cast("bigint").alias("purchases"), "favourite_channel",
                      "favourite_product", "favourite_category")


def customer_favourites(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent channel, product and category of every buying customer."""
    return customer_favourites_frame(_t(spark, base, "purchases"), _t(spark, base, "products"))


CUSTOMER_FAVOURITES_SQL = """
WITH l AS (SELECT DISTINCT p.sale_id, p.customer_id, p.channel_id, p.product_id, pr.category
           FROM purchases p LEFT JOIN products pr USING (product_id) WHERE p.quantity > 0),
t AS (SELECT customer_id, count(*) AS purchases FROM l GROUP BY 1),
ch AS (SELECT customer_id, channel_id AS v FROM (SELECT customer_id, channel_id, count(*) n FROM l WHERE channel_id IS NOT NULL GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel_id) = 1),
pd AS (SELECT customer_id, product_id AS v FROM (SELECT customer_id, product_id, count(*) n FROM l GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_id) = 1),
ca AS (SELECT customer_id, category AS v FROM (SELECT customer_id, category, count(*) n FROM l WHERE category IS NOT NULL GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, category) = 1)
SELECT t.customer_id, t.purchases, ch.v AS favourite_channel, pd.v AS favourite_product, ca.v AS favourite_category
FROM t LEFT JOIN ch USING (customer_id) LEFT JOIN pd USING (customer_id) LEFT JOIN ca USING (customer_id)
"""


def brand_market_share(spark: SparkSession, base: str) -> DataFrame:
    """Each brand's gross revenue as a fraction of its category's gross revenue."""
    priced = priced_lines(sale_lines(_t(spark, base, "purchases")), _t(spark, base, "price_history"))
    priced = with_products(priced, _t(spark, base, "products"), cols=("category", "brand"))
    agg = priced.groupBy("category", "brand").agg(F.sum(F.col("quantity") * F.col("price")).alias("gross"))
    agg = agg.withColumn("category_gross", F.sum("gross").over(Window.partitionBy("category")))
    return agg.withColumn("share", F.col("gross") / F.col("category_gross"))


BRAND_MARKET_SHARE_SQL = "WITH " + PRICED_LINES_SQL + """,
g AS (SELECT pr.category, pr.brand, sum(p.quantity * p.price) AS gross
      FROM priced p LEFT JOIN products pr USING (product_id) GROUP BY 1, 2)
SELECT category, brand, gross, sum(gross) OVER (PARTITION BY category) AS category_gross,
       gross / sum(gross) OVER (PARTITION BY category) AS share
FROM g
"""


def price_elasticity(spark: SparkSession, base: str) -> DataFrame:
    """Arc elasticity of demand per product against its previous month with sales."""
    priced = priced_lines(sale_lines(_t(spark, base, "purchases")), _t(spark, base, "price_history"))
    monthly = priced.groupBy("product_id", month_start("sale_date").alias("month")).agg(
        F.sum("quantity").alias("quantity"), F.avg("price").alias("mean_price"))
    w = Window.partitionBy("product_id").orderBy("month")
    m = monthly.select(
        "*",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("quantity").over(w).alias("prev_quantity"),
        F.lag("mean_price").over(w).alias("prev_mean_price"),
    ).filter(F.col("prev_month").isNotNull())
    q, q0, p, p0 = (F.col("quantity"), F.col("prev_quantity"), F.col("mean_price"), F.col("prev_mean_price"))
    qm, pm = (q + q0) / 2.0, (p + p0) / 2.0
    undefined = (p0 == 0) | (F.abs(p - p0) / p0 < 0.0001) | (qm == 0) | (pm == 0)
    e = F.when(~undefined, ((q - q0) / qm) / ((p - p0) / pm))
    return m.select("product_id", "month", "quantity", "mean_price", "prev_month", "prev_quantity",
                    "prev_mean_price", e.alias("elasticity"))


PRICE_ELASTICITY_SQL = "WITH " + PRICED_LINES_SQL + """,
m AS (SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS quantity,
             avg(price) AS mean_price FROM priced GROUP BY 1, 2),
l AS (SELECT *, lag(month) OVER w AS prev_month, lag(quantity) OVER w AS prev_quantity,
             lag(mean_price) OVER w AS prev_mean_price
      FROM m WINDOW w AS (PARTITION BY product_id ORDER BY month))
SELECT product_id, month, quantity, mean_price, prev_month, prev_quantity, prev_mean_price,
  CASE WHEN prev_mean_price = 0 OR abs(mean_price - prev_mean_price) / prev_mean_price < 0.0001
         OR (quantity + prev_quantity) / 2.0 = 0 OR (mean_price + prev_mean_price) / 2.0 = 0 THEN NULL
       ELSE ((quantity - prev_quantity) / ((quantity + prev_quantity) / 2.0))
            / ((mean_price - prev_mean_price) / ((mean_price + prev_mean_price) / 2.0)) END AS elasticity
FROM l WHERE prev_month IS NOT NULL
"""


def sales_trend_lines(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of daily units against the day number, per product."""
    lines = sale_lines(_t(spark, base, "purchases")).select("product_id", "sale_date", "quantity")
    daily = lines.groupBy("product_id", "sale_date").agg(F.sum("quantity").alias("units"))
    daily = daily.withColumn("x", F.datediff(F.col("sale_date"), F.lit("1970-01-01").cast("date")).cast("double"))
    daily = daily.withColumn("y", F.col("units").cast("double"))
    return daily.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )


SALES_TREND_LINES_SQL = """
WITH l AS (SELECT DISTINCT sale_id, product_id, sale_date, quantity FROM purchases WHERE quantity > 0),
d AS (SELECT product_id, sale_date, CAST(sum(quantity) AS DOUBLE) AS y,
             CAST(sale_date - DATE '1970-01-01' AS DOUBLE) AS x FROM l GROUP BY 1, 2)
SELECT product_id, count(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM d GROUP BY 1
"""


# --------------------------------------------------------------------------- scenario regressors

def series_monthly_history(purchases: DataFrame, price_history: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per (region_id, product_id) series and month with lines: unweighted mean price and discount."""
    lines = with_line_discount(priced_lines(sale_lines(purchases), price_history), promotions)
    return lines.groupBy("region_id", "product_id", month_start("sale_date").alias("month")).agg(
        F.avg("price").alias("mean_price"), F.avg("discount_pct").alias("mean_discount"))


def _future_months(start: str, horizon: int):
    s = F.lit(start).cast("date")
    return F.sequence(s, F.add_months(s, horizon - 1), F.expr("interval 1 month"))


def scenario_trailing_frame(history: DataFrame, start: str = "2025-01-01", horizon: int = 12) -> DataFrame:
    """Future price and discount per series from the 12 history months before each forecast month.

    Each history month is expanded into the forecast months whose trailing
    window contains it (a generator, not a join); months with no trailing
    history fall back to the series' all-time means.
    """
    s = F.lit(start).cast("date")
    last = F.add_months(s, horizon - 1)
    feeds = history.filter(
        (F.add_months("month", 12) >= s) & (F.add_months("month", 1) <= last)
    ).withColumn(
        "month",
        F.explode(F.sequence(F.greatest(F.add_months("month", 1), s), F.least(F.add_months("month", 12), last),
                             F.expr("interval 1 month"))),
    )
    trailing = feeds.groupBy("region_id", "product_id", "month").agg(
        F.avg("mean_price").alias("__tp"), F.avg("mean_discount").alias("__td"))
    all_time = history.groupBy("region_id", "product_id").agg(
        F.avg("mean_price").alias("__ap"), F.avg("mean_discount").alias("__ad"))
    grid = all_time.withColumn("month", F.explode(_future_months(start, horizon)))
    out = grid.join(trailing, on=["region_id", "product_id", "month"], how="left")
    has = F.col("__tp").isNotNull()
    return out.select(
        "region_id", "product_id", "month",
        ceil_to(F.when(has, F.col("__tp")).otherwise(F.col("__ap")), 100).alias("price"),
        F.round(F.when(has, F.col("__td")).otherwise(F.col("__ad")), 0).alias("discount_pct"),
        F.when(has, F.lit("trailing")).otherwise(F.lit("all_time")).alias("source"),
    )


def scenario_trailing(spark: SparkSession, base: str, start: str = "2025-01-01") -> DataFrame:
    """Trailing-twelve-month price and discount regressors for twelve forecast months."""
    hist = series_monthly_history(_t(spark, base, "purchases"), _t(spark, base, "price_history"),
                                  _t(spark, base, "promotions"))
    return scenario_trailing_frame(hist, start)


SERIES_HISTORY_SQL = DISCOUNTED_LINES_SQL + """,
hist AS (SELECT region_id, product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
                avg(price) AS mean_price, avg(discount_pct) AS mean_discount FROM discounted GROUP BY 1, 2, 3)"""

SCENARIO_TRAILING_SQL = "WITH " + SERIES_HISTORY_SQL + """,
f AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (SELECT region_id, product_id, avg(mean_price) AS ap, avg(mean_discount) AS ad FROM hist GROUP BY 1, 2),
t AS (SELECT h.region_id, h.product_id, f.month, avg(h.mean_price) AS tp, avg(h.mean_discount) AS td
      FROM hist h JOIN f ON h.month >= f.month - INTERVAL 12 MONTH AND h.month < f.month GROUP BY 1, 2, 3)
SELECT s.region_id, s.product_id, f.month,
       ceil(coalesce(t.tp, s.ap) / 100.0) * 100.0 AS price,
       CAST(round(coalesce(t.td, s.ad)) AS DOUBLE) AS discount_pct,
       CASE WHEN t.tp IS NOT NULL THEN 'trailing' ELSE 'all_time' END AS source
FROM s CROSS JOIN f LEFT JOIN t ON t.region_id = s.region_id AND t.product_id = s.product_id AND t.month = f.month
"""


def scenario_uplift_frame(history: DataFrame, start: str = "2025-01-01", factor: float = 1.05,
                          horizon: int = 12) -> DataFrame:
    """Historical peak monthly price x factor (rounded up to 100) and all-time mean discount."""
    per = history.groupBy("region_id", "product_id").agg(
        F.max("mean_price").alias("__peak"), F.avg("mean_discount").alias("__d"))
    return per.select(
        "region_id", "product_id", F.explode(_future_months(start, horizon)).alias("month"),
        ceil_to(F.col("__peak") * factor, 100).alias("price"),
        F.round(F.col("__d"), 0).alias("discount_pct"),
    )


def scenario_uplift(spark: SparkSession, base: str, start: str = "2025-01-01", factor: float = 1.05) -> DataFrame:
    """Uplift scenario regressors for twelve forecast months."""
    hist = series_monthly_history(_t(spark, base, "purchases"), _t(spark, base, "price_history"),
                                  _t(spark, base, "promotions"))
    return scenario_uplift_frame(hist, start, factor)


SCENARIO_UPLIFT_SQL = "WITH " + SERIES_HISTORY_SQL + """,
f AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (SELECT region_id, product_id, max(mean_price) AS peak, avg(mean_discount) AS d FROM hist GROUP BY 1, 2)
SELECT s.region_id, s.product_id, f.month, ceil(s.peak * 1.05 / 100.0) * 100.0 AS price,
       CAST(round(s.d) AS DOUBLE) AS discount_pct
FROM s CROSS JOIN f
"""


# --------------------------------------------------------------------------- calendar and snapshots

def calendar_spine(spark: SparkSession, base: str) -> DataFrame:
    """Every day between the earliest and latest business date across sales, cases and applications."""
    bounds = (
        _t(spark, base, "purchases").select(F.col("sale_date").alias("d"))
        .unionByName(_t(spark, base, "cases").select(F.to_date("opened_at").alias("d")))
        .unionByName(_t(spark, base, "applications").select(F.col("applied_on").alias("d")))
        .agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))
    from ..functions.scalar import day_name, iso_weekday, week_start
    return days.select(
        "date",
        month_start("date").alias("month_start"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        week_start("date", "sunday").alias("week_start_sunday"),
        week_start("date", "monday").alias("week_start_monday"),
        iso_weekday("date").cast("int").alias("weekday"),
        day_name("date").alias("day_name"),
    )


CALENDAR_SPINE_SQL = """
WITH d AS (SELECT sale_date AS d FROM purchases UNION ALL SELECT CAST(opened_at AS DATE) FROM cases
           UNION ALL SELECT applied_on FROM applications),
b AS (SELECT min(d) lo, max(d) hi FROM d),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date, CAST(date_trunc('month', date) AS DATE) AS month_start, strftime(date, '%Y-%m') AS year_month,
       CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start_sunday,
       CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start_monday,
       CAST(isodow(date) AS INTEGER) AS weekday, dayname(date) AS day_name
FROM s
"""


def latest_customer_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the customer drop file whose name carries the latest valid date."""
    files = _t(spark, base, "shopper_files")
    return latest_snapshot_frame(files)


def snapshot_date(file_name_col) -> F.Column:
    """Date in a drop-file name ``customer YYYY-MM-DD.xlsx`` (any letter case); NULL when invalid."""
    name = F.lower(file_name_col)
    text = F.regexp_extract(name, r"^customer ([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def latest_snapshot_frame(files: DataFrame) -> DataFrame:
    """Keep the rows of the file(s) whose valid name date is the greatest."""
    dated = files.withColumn("snapshot_date", snapshot_date(F.col("file_name")))
    latest = dated.filter(F.col("snapshot_date").isNotNull()).agg(F.max("snapshot_date").alias("__d"))
    out = dated.join(F.broadcast(latest), dated["snapshot_date"] == latest["__d"], "inner").drop("__d")
    return out.select(*files.columns, "snapshot_date")


LATEST_CUSTOMER_SNAPSHOT_SQL = """
WITH d AS (SELECT *, CASE WHEN regexp_matches(lower(file_name), '^customer [0-9]{4}-[0-9]{2}-[0-9]{2}\\.xlsx$')
                          THEN TRY_CAST(substr(file_name, 10, 10) AS DATE) END AS snapshot_date FROM shopper_files)
SELECT file_name, row_no, customer_id, first_name, last_name, email, age, gender, city, region_id,
       preferred_channel, snapshot_date
FROM d WHERE snapshot_date = (SELECT max(snapshot_date) FROM d)
"""


# --------------------------------------------------------------------------- fact load

SALE_COLUMNS = ["sale_id", "sale_date", "loaded_at", "customer_id", "product_id", "quantity", "channel_id",
                "region_id", "promotion_id"]


def sales_fact_split(purchases: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean distinct lines with sale_month, rejected distinct lines with the rule they failed)."""
    distinct = one_per_key(purchases, "sale_id")
    dim = products.select(F.col("product_id").alias("__pid")).distinct()
    from ..operators.joins import fits_broadcast
    dim = F.broadcast(dim) if fits_broadcast(dim) else dim
    checked = distinct.join(dim, distinct["product_id"] == dim["__pid"], "left")
    rule = (F.when(~(F.col("quantity") > 0) | F.col("quantity").isNull(), F.lit("quantity_positive"))
            .when(F.col("__pid").isNull(), F.lit("product_exists")))
    checked = checked.withColumn("failed_rule", rule).drop("__pid")
    good = checked.filter(F.col("failed_rule").isNull()).select(
        *SALE_COLUMNS[:2], month_start("sale_date").alias("sale_month"), *SALE_COLUMNS[2:])
    bad = checked.filter(F.col("failed_rule").isNotNull()).select(*SALE_COLUMNS, "failed_rule")
    return good, bad


def sales_fact_load(spark: SparkSession, base: str) -> DataFrame:
    """Clean monthly fact lines: one per valid distinct sale, with its sale month."""
    good, _bad = sales_fact_split(_t(spark, base, "purchases"), _t(spark, base, "products"))
    return good


def run_sales_fact_load(spark: SparkSession, purchases: DataFrame, products: DataFrame, target: str,
                        quarantine: str) -> dict:
    """Add unseen lines to the fact table (partitioned by sale_month) and to the quarantine; return a reconciliation.

    A sale_id that is already stored is skipped, so loading the same input
    again, or in several batches, gives the same table.  The counts are those of
    this batch: read = loaded + duplicates + rejected.
    """
    def add_unseen(rows: DataFrame, path: str, by: str) -> dict:
        """Append new lines; return how many were added for each value of ``by`` that the batch has."""
        def stored() -> DataFrame:
            # Copies agree in the partition column, so only the batch's partitions are read.
            return spark.read.parquet(path).where(F.col(by).isin(values))

        count = lambda: dict(stored().groupBy(by).count().collect()) if path_exists(spark, path) else {}
        values = [r[0] for r in rows.select(by).distinct().collect()]
        before = count()
        if before:
            rows = rows.join(stored().select("sale_id"), "sale_id", "left_anti").select(*rows.columns)
        rows.write.mode("append").partitionBy(by).parquet(path)
        return {value: n - before.get(value, 0) for value, n in count().items() if n > before.get(value, 0)}

    good, bad = sales_fact_split(purchases, products)
    loaded = sum(add_unseen(good, target, "sale_month").values())
    rules = add_unseen(bad, quarantine, "failed_rule")
    read, rejected = purchases.count(), sum(rules.values())
    return {"read": read, "duplicates": read - loaded - rejected, "loaded": loaded, "rejected": rejected, "rules": rules}


SALES_FACT_LOAD_SQL = """
SELECT DISTINCT p.sale_id, p.sale_date, CAST(date_trunc('month', p.sale_date) AS DATE) AS sale_month, p.loaded_at,
       p.customer_id, p.product_id, p.quantity, p.channel_id, p.region_id, p.promotion_id
FROM purchases p WHERE p.quantity > 0 AND p.product_id IN (SELECT product_id FROM products)
"""


# --------------------------------------------------------------------------- stock and customer profiles

def monthly_units(purchases: DataFrame) -> DataFrame:
    """Units sold per product, region and sale month (distinct lines, quantity > 0)."""
    lines = sale_lines(purchases)
    return lines.groupBy("product_id", "region_id", month_start("sale_date").alias("month")).agg(
        F.sum("quantity").alias("units"))


def inventory_turnover_frame(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Units sold in each month over that month's stock, per stock row (product, region, month).

    ``stock`` holds (product_id, region_id, month, stock) month-end snapshots;
    units are 0 for months without sales and turnover is NULL at zero stock.
    """
    units = monthly_units(purchases)
    out = stock.select("product_id", "region_id", "month", "stock").join(
        units, ["product_id", "region_id", "month"], "left")
    return out.select("product_id", "region_id", "month", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                      F.col("stock").cast("int").alias("stock"),
                      F.when(F.col("stock") != 0, F.coalesce("units", F.lit(0)) / F.col("stock")).alias("turnover"))


def stock_features_frame(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Sell-through model features per product, region, stock level and month of year.

    Each month's units are matched to that month's stock snapshot (the
    snapshot of the same product, region and month), then grouped by the
    stock level and the calendar month: sell_through = units / mean stock,
    mean_units = mean monthly units.
    """
    units = monthly_units(purchases)
    joined = stock.select("product_id", "region_id", "month", "stock").join(
        units, ["product_id", "region_id", "month"], "left").fillna(0, ["units"])
    agg = joined.groupBy("product_id", "region_id", F.col("stock").alias("stock_level"),
                         F.month("month").alias("month_of_year")).agg(
        F.sum("units").alias("units"), F.avg("stock").alias("mean_stock"), F.avg("units").alias("mean_units"))
    return agg.select("product_id", "region_id", "stock_level", F.col("month_of_year").cast("int").alias("month_of_year"),
                      "units", F.when(F.col("mean_stock") > 0, F.col("units") / F.col("mean_stock")).alias("sell_through"),
                      "mean_units")


def customer_profile_frame(purchases: DataFrame, products: DataFrame, price_history: DataFrame,
                           promotions: DataFrame, shopper_files: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """One behavioural row per known customer: volume, revenue, discounts, margin, variety, gaps, favourites, recency.

    Line revenue (net of the running promotion) is rounded to 2 decimals and
    line margin percent to 1 decimal before averaging.  Customers who never
    bought keep zero counts and NULL averages.
    """
    lines = with_line_discount(priced_lines(sale_lines(purchases), price_history), promotions)
    lines = with_products(lines, products, cols=("category",))
    net = F.round(F.col("quantity") * F.col("price") * (1 - F.col("discount_pct") / 100.0), 2)
    cost = F.col("quantity") * F.col("cost")
    lines = lines.withColumn("revenue", net).withColumn(
        "margin_pct", F.when(F.col("revenue") > 0, F.round((F.col("revenue") - cost) * 100.0 / F.col("revenue"), 1)))
    per = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"),
        F.avg("discount_pct").alias("mean_discount_pct"), F.avg("margin_pct").alias("mean_margin_pct"),
        F.countDistinct("channel_id").alias("channels"), F.countDistinct("product_id").alias("products"),
        F.countDistinct("category").alias("categories"),
        F.countDistinct(month_start("sale_date")).alias("active_months"),
        F.countDistinct("sale_date").alias("__days"), F.min("sale_date").alias("first_purchase"),
        F.max("sale_date").alias("last_purchase"),
        (F.count_if(F.col("discount_pct") > 0) * 100.0 / F.count(F.lit(1))).alias("discounted_pct"))
    per = per.withColumn("tickets_per_month", F.col("tickets") / F.col("active_months")).withColumn(
        "revenue_per_month", F.col("revenue") / F.col("active_months")).withColumn(
        "mean_days_between", F.when(F.col("__days") > 1, F.datediff("last_purchase", "first_purchase") / (F.col("__days") - 1)))
    fav = customer_favourites_frame(purchases, products).drop("purchases")
    known = shopper_files.select("customer_id").distinct()
    asof = F.lit(as_of).cast("date")
    out = known.join(per, "customer_id", "left").join(fav, "customer_id", "left")
    return out.select(
        "customer_id", F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "tickets_per_month", "revenue_per_month", "mean_discount_pct", "mean_margin_pct", "discounted_pct",
        F.coalesce("channels", F.lit(0)).cast("bigint").alias("channels"),
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"),
        "mean_days_between", "favourite_channel", "favourite_product", "favourite_category",
        "first_purchase", "last_purchase",
        months_between_calendar(asof, F.col("first_purchase")).cast("int").alias("months_as_customer"),
        F.datediff(asof, F.col("last_purchase")).cast("int").alias("days_since_last"))


def customer_profile(spark: SparkSession, base: str, as_of: str = "2025-01-01") -> DataFrame:
    """Behavioural profile of every known customer."""
    return customer_profile_frame(_t(spark, base, "purchases"), _t(spark, base, "products"),
                                  _t(spark, base, "price_history"), _t(spark, base, "promotions"),
                                  _t(spark, base, "shopper_files"), as_of)
