"""Customers over time: retention by first month, baskets, late sales and the history of the customer master.

The facts are grouped once, by keys that every map task can pre-aggregate;
windows run only over these small groups (months, cohorts, versions of one customer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import clean_label, month_start
from ..operators.tables import pick_per_key
from ..session import ensure_checkpoint_dir, read_table, scratch_path
from ..sources.sinks import read_current, write_version
from .sales import snapshot_date
from .sales_common import DISCOUNTED_LINES_SQL, priced_lines, sale_lines, with_line_discount

# Revenue of a sale line after its promotion.
NET = "quantity * price * (1 - discount_pct / 100)"


# --------------------------------------------------------------------------- retention

def retention_frame(purchases: DataFrame, price_history: DataFrame, promotions: DataFrame) -> DataFrame:
    """Share of each cohort that buys again, and its revenue per customer so far, month by month.

    A cohort holds the customers whose first purchase fell in one month.  Its rows
    run to the latest month with any purchase, also when none of it bought.  A sale
    without a price counts as a purchase and adds no revenue.
    """
    priced = with_line_discount(priced_lines(sale_lines(purchases), price_history, how="left"), promotions)
    months = priced.groupBy("customer_id", month_start("sale_date").alias("month")).agg(F.coalesce(F.sum(F.expr(NET)), F.lit(0.0)).alias("net"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = months.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("net").alias("net"))
    ensure_checkpoint_dir(active.sparkSession)
    active = active.checkpoint()
    last = active.agg(F.max("month")).scalar()
    spine = active.select("cohort").distinct().select("cohort", F.explode(
        F.sequence("cohort", last, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month")
    customers = F.first("active").over(so_far)
    return spine.join(active, ["cohort", "month"], "left").fillna(0, ["active", "net"]).select(
        "cohort", (F.row_number().over(so_far) - 1).alias("month_no"), customers.alias("customers"), "active",
        (100 * F.col("active") / customers).alias("retention_pct"), (F.sum("net").over(so_far) / customers).alias("value_per_customer"))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Retention and lifetime value of customers by the month of their first purchase."""
    return retention_frame(*[read_table(spark, base, t) for t in ("purchases", "price_history", "promotions")])


CUSTOMER_RETENTION_SQL = "WITH " + DISCOUNTED_LINES_SQL + """,
net AS (SELECT sale_id, quantity * price * (1 - discount_pct / 100) AS net FROM discounted),
buys AS (SELECT l.customer_id, CAST(date_trunc('month', l.sale_date) AS DATE) AS month, coalesce(n.net, 0) AS net
         FROM lines l LEFT JOIN net n ON n.sale_id = l.sale_id),
firsts AS (SELECT customer_id, min(month) AS cohort FROM buys GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY 1),
months AS (SELECT cohort, customers, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM buys), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes),
own AS (SELECT f.cohort, b.month, count(DISTINCT b.customer_id) AS active, sum(b.net) AS net FROM buys b JOIN firsts f USING (customer_id) GROUP BY 1, 2)
SELECT m.cohort, CAST(date_diff('month', m.cohort, m.month) AS INTEGER) AS month_no, m.customers, coalesce(o.active, 0) AS active,
       100.0 * coalesce(o.active, 0) / m.customers AS retention_pct,
       (SELECT sum(p.net) FROM own p WHERE p.cohort = m.cohort AND p.month <= m.month) / m.customers AS value_per_customer
FROM months m LEFT JOIN own o ON o.cohort = m.cohort AND o.month = m.month
"""


# --------------------------------------------------------------------------- baskets

def affinity_frame(purchases: DataFrame) -> DataFrame:
    """Support, confidence and lift of every two products that share a basket.

    A basket is what one customer buys in a day.  Its products become a set before
    any row is shuffled, so a customer with very many lines weighs no more than the
    range of products; pairs are counted on the map side too.
    """
    baskets = purchases.where("quantity > 0").groupBy("customer_id", "sale_date").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    # One pass counts single products (no partner) and pairs.
    later = lambda x, i: F.transform(F.filter("items", lambda y: y >= x), lambda y: F.struct(x.alias("product_id"), y.alias("other_product_id")))
    counts = baskets.select(F.explode(F.flatten(F.transform("items", later))).alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("baskets")).select("pair.*", "baskets")
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    single = counts.where("product_id = other_product_id")
    total = baskets.agg(F.count(F.lit(1))).scalar()
    out = counts.where("product_id < other_product_id").join(
        single.select("product_id", F.col("baskets").alias("__a")), "product_id").join(
        single.select("other_product_id", F.col("baskets").alias("__b")), "other_product_id").withColumn("__all", total)
    n = F.col("baskets")
    return out.select("product_id", "other_product_id", "baskets", (n / F.col("__all")).alias("support"), (n / F.col("__a")).alias("confidence"),
                      (n / F.col("__b")).alias("reverse_confidence"), (n / F.col("__a") * F.col("__all") / F.col("__b")).alias("lift"))


def product_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Which products are bought together, for offers and shelf plans."""
    return affinity_frame(read_table(spark, base, "purchases"))


PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT customer_id, sale_date, product_id FROM purchases WHERE quantity > 0),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, sale_date FROM b)),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS baskets FROM b x JOIN b y
      ON x.customer_id = y.customer_id AND x.sale_date = y.sale_date AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.*, baskets / n.n AS support, baskets / s.c AS confidence, baskets / t.c AS reverse_confidence,
       (baskets / n.n) / ((s.c / n.n) * (t.c / n.n)) AS lift
FROM p JOIN s ON s.product_id = p.product_id JOIN s t ON t.product_id = p.other_product_id, n
"""


# --------------------------------------------------------------------------- late sales

def restatement_frame(purchases: DataFrame, price_history: DataFrame, promotions: DataFrame, as_of: str = "2025-01-10") -> DataFrame:
    """Revenue of each sale month by the month in which its lines were loaded, and what was known by then.

    Covers the months of the monthly mart: the latest one is left out while it is the month of ``as_of``.
    """
    lines = with_line_discount(priced_lines(sale_lines(purchases), price_history), promotions)
    loads = lines.groupBy(month_start("sale_date").alias("sale_month"), month_start("loaded_at").alias("load_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.expr(NET)).alias("net"))
    ensure_checkpoint_dir(loads.sparkSession)
    loads = loads.checkpoint()
    running = F.trunc(F.lit(as_of).cast("date"), "month")
    loads = loads.where((F.col("sale_month") != running) | (loads.agg(F.max("sale_month")).scalar() != running))
    month = Window.partitionBy("sale_month")
    known, whole = F.sum("net").over(month.orderBy("load_month")), F.sum("net").over(month)
    late = (F.year("load_month") - F.year("sale_month")) * 12 + F.month("load_month") - F.month("sale_month")
    return loads.select("sale_month", "load_month", late.alias("months_late"), "lines", "net", known.alias("known_net"),
                        F.when(whole != 0, 100 * known / whole).alias("known_pct"))


def sales_restatement(spark: SparkSession, base: str, as_of: str = "2025-01-10") -> DataFrame:
    """How late sale lines restate the revenue of past months."""
    return restatement_frame(*[read_table(spark, base, t) for t in ("purchases", "price_history", "promotions")], as_of)


SALES_RESTATEMENT_SQL = "WITH " + DISCOUNTED_LINES_SQL + """,
loads AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
             count(*) AS lines, sum(quantity * price * (1 - discount_pct / 100)) AS net FROM discounted GROUP BY 1, 2)
SELECT sale_month, load_month, CAST(date_diff('month', sale_month, load_month) AS INTEGER) AS months_late, lines, net,
       sum(net) OVER (PARTITION BY sale_month ORDER BY load_month) AS known_net,
       100 * sum(net) OVER (PARTITION BY sale_month ORDER BY load_month) / nullif(sum(net) OVER (PARTITION BY sale_month), 0) AS known_pct
FROM loads WHERE sale_month < DATE '2025-01-01' OR (SELECT max(sale_month) FROM loads) > DATE '2025-01-01'
"""


# --------------------------------------------------------------------------- history of the customer master

TRACKED = ["email", "city", "region_id", "preferred_channel"]


def customer_versions(observed: DataFrame) -> DataFrame:
    """Versions with their validity from what each dated file said: (customer_id, valid_from, tracked columns)."""
    by_date = Window.partitionBy("customer_id").orderBy("valid_from")
    now = F.struct(*TRACKED)
    changed = observed.withColumn("__before", F.lag(now).over(by_date)).where(F.col("__before").isNull() | ~F.col("__before").eqNullSafe(now))
    return changed.select("customer_id", F.row_number().over(by_date).alias("version"), "valid_from",
                          F.date_sub(F.lead("valid_from").over(by_date), 1).alias("valid_to"), *TRACKED)


def run_customer_history(files: DataFrame, folder: str) -> DataFrame:
    """Add drop files to the customer history stored in ``folder`` and return the whole history.

    ``folder`` holds three versioned tables: ``observed`` (what each dated file said about
    each customer), ``history`` and ``quarantine`` (rows of files without a valid date).
    Files may come singly, together, in any order or again; the result is the same.
    """
    spark = files.sparkSession

    def merged(rows: DataFrame, name: str, one_of) -> DataFrame:
        stored = read_current(spark, f"{folder}/{name}")
        return spark.read.parquet(write_version(one_of(rows if stored is None else stored.unionByName(rows)), f"{folder}/{name}"))

    dated = files.withColumn("valid_from", snapshot_date(F.col("file_name")))
    merged(dated.where("valid_from IS NULL").drop("valid_from"), "quarantine", lambda rows: rows.distinct())
    email = clean_label("email")
    rows = dated.where("valid_from IS NOT NULL").withColumn("email", F.when(email != "", email)).select("customer_id", "valid_from", "row_no", *TRACKED)
    observed = merged(rows, "observed", lambda rows: pick_per_key(rows, ["customer_id", "valid_from"], ["row_no", *TRACKED]))
    return spark.read.parquet(write_version(customer_versions(observed), f"{folder}/history"))


def customer_history(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every customer's versions with the dates on which each was valid, so sales meet the customer as they were."""
    return run_customer_history(read_table(spark, base, "shopper_files"), folder or scratch_path(spark, "customer-history"))


CUSTOMER_HISTORY_SQL = """
WITH d AS (SELECT customer_id, CASE WHEN regexp_matches(lower(file_name), '^customer [0-9]{4}-[0-9]{2}-[0-9]{2}\\.xlsx$')
                  THEN TRY_CAST(substr(file_name, 10, 10) AS DATE) END AS valid_from, row_no,
                  nullif(lower(trim(email)), '') AS email, city, region_id, preferred_channel FROM shopper_files),
o AS (SELECT * FROM d WHERE valid_from IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY row_no DESC,
      email DESC NULLS LAST, city DESC NULLS LAST, region_id DESC NULLS LAST, preferred_channel DESC NULLS LAST) = 1),
c AS (SELECT * FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from) QUALIFY row_number() OVER w = 1 OR email IS DISTINCT FROM lag(email) OVER w OR city IS DISTINCT FROM lag(city) OVER w
      OR region_id IS DISTINCT FROM lag(region_id) OVER w OR preferred_channel IS DISTINCT FROM lag(preferred_channel) OVER w)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       email, city, region_id, preferred_channel
FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
"""
