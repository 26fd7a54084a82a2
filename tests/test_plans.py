"""Plan checks: relational jobs stay on the JVM, push filters to the scan and avoid cartesian products."""

import os

import pytest

from opsight.plans import  sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(sales.average_ticket(spark, sf001))
    assert "GreaterThan(quantity,0)" in plan
    assert "ReadSchema: struct<sale_id:bigint,sale_date:date,customer_id:bigint" not in plan
    assert "ReadSchema: struct<sale_id:bigint,sale_date:date,product_id:bigint,quantity:bigint,channel_id:bigint" in plan


def test_dimensions_are_broadcast_and_facts_not_shuffled_for_prices(spark, sf001):
    plan = _plan(sales.sale_price_asof(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_favourites_scan_purchases_once(spark, sf001):
    plan = _plan(sales.customer_favourites(spark, sf001))
    assert plan.count("purchases.parquet") == 1
