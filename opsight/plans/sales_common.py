"""Shared building blocks of the sales jobs: clean sale lines, prices in force, line discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import asof_join, fits_broadcast
from ..operators.tables import one_per_key


def sale_lines(purchases: DataFrame, positive_only: bool = True) -> DataFrame:
    """One row per sale_id (double loads are identical copies), optionally only quantity > 0.

    The filter runs before the de-duplication so fewer rows are shuffled.
    """
    df = purchases.filter(F.col("quantity") > 0) if positive_only else purchases
    return one_per_key(df, "sale_id")


def priced_lines(lines: DataFrame, price_history: DataFrame, how: str = "inner") -> DataFrame:
    """Lines with the price version in force on the sale date; unpriced lines are dropped, or kept with ``how="left"``.

    Adds price_id, effective_date, price and cost.  A version dated on the
    sale date applies; of two versions on one date the greater price_id wins.
    """
    return asof_join(lines, price_history, "product_id", "sale_date", "effective_date", tiebreak="price_id", how=how)


def with_line_discount(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add ``discount_pct``: the line's own promotion when it runs on the sale date, else 0."""
    promo = promotions.select(
        F.col("promotion_id").alias("__pid"),
        F.col("discount_pct").alias("__pct"),
        F.col("start_date").alias("__start"),
        F.col("end_date").alias("__end"),
    )
    promo = F.broadcast(promo) if fits_broadcast(promo) else promo
    cond = (F.col("promotion_id") == F.col("__pid")) & F.col("sale_date").between(F.col("__start"), F.col("__end"))
    out = lines.join(promo, on=cond, how="left")
    return out.withColumn("discount_pct", F.coalesce(F.col("__pct"), F.lit(0)).cast("double")).drop(
        "__pid", "__pct", "__start", "__end"
    )


def with_products(lines: DataFrame, products: DataFrame, cols=("category", "brand", "volume_ml", "pack_units"),
                  how: str = "left") -> DataFrame:
    """Attach product attributes; the product dimension is broadcast after a size check."""
    dim = products.select("product_id", *cols)
    dim = F.broadcast(dim) if fits_broadcast(dim) else dim
    return lines.join(dim, on="product_id", how=how)


# DuckDB statement: distinct positive sale lines priced by the version in force.
PRICED_LINES_SQL = """
lines AS (SELECT DISTINCT * FROM purchases WHERE quantity > 0),
priced AS (
  SELECT l.*, ph.price_id, ph.effective_date, ph.price, ph.cost
  FROM lines l JOIN price_history ph
    ON ph.product_id = l.product_id AND ph.effective_date <= l.sale_date
  QUALIFY row_number() OVER (PARTITION BY l.sale_id ORDER BY ph.effective_date DESC, ph.price_id DESC) = 1
)"""

# DuckDB statement: priced lines with their running promotion's discount (else 0).
DISCOUNTED_LINES_SQL = PRICED_LINES_SQL + """,
discounted AS (
  SELECT p.*, CAST(coalesce(pr.discount_pct, 0) AS DOUBLE) AS discount_pct
  FROM priced p LEFT JOIN promotions pr
    ON pr.promotion_id = p.promotion_id AND p.sale_date BETWEEN pr.start_date AND pr.end_date
)"""
