import numpy as np
import pytest
from pyspark.sql import functions as F

from opsight.operators.graph import local_moving_communities, louvain_communities, modularity
from opsight.plans import loads, people, waste
from opsight.session import read_table, scratch_path
from helpers import assert_same, duck


def test_every_incoming_row_is_accounted_for(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(loads.load_reconciliation(spark, folder), duck(folder), loads.LOAD_RECONCILIATION_SQL)


def test_a_second_load_repeats_and_an_empty_one_is_zero(spark):
    rows = spark.createDataFrame([(1, 1, True), (1, 2, True), (2, 1, False), (3, 1, None)], "k long, t int, good boolean")
    path = scratch_path(spark, "counted")
    first = loads.counted_load(rows, ~F.col("good"), "k", ["t"], path)
    assert first == {"received": 4, "loaded": 2, "repeated": 1, "rejected": 1}
    assert loads.counted_load(rows, ~F.col("good"), "k", ["t"], path) == {"received": 4, "loaded": 0, "repeated": 3, "rejected": 1}
    assert loads.counted_load(rows.limit(0), ~F.col("good"), "k", ["t"], path) == dict.fromkeys(first, 0)
    assert sorted((r.k, r.t) for r in spark.read.parquet(path).where("outcome = 'loaded'").collect()) == [(1, 1), (3, 1)]


def test_survey_load_inserts_once_and_keeps_orphans_with_the_reason(spark, sf001):
    surveys, staff = read_table(spark, sf001, "staff_surveys"), read_table(spark, sf001, "staff")
    target, quarantine = scratch_path(spark, "surveys"), scratch_path(spark, "orphans")
    halves = [people.run_survey_load(spark, surveys.where(f"survey_id % 2 = {i}"), staff, target, quarantine) for i in (0, 1)]
    again = people.run_survey_load(spark, surveys, staff, target, quarantine)
    assert sum(sum(h.values()) for h in halves) == surveys.count() == again["skipped"]
    want = people.survey_ingest(spark, sf001)
    assert spark.read.parquet(target).exceptAll(want).isEmpty() and spark.read.parquet(target).count() == want.count()
    assert {r.reason for r in spark.read.parquet(quarantine).select("reason").distinct().collect()} == {"unknown employee"}
    with pytest.raises(ValueError, match="satisfaction"):
        people.run_survey_load(spark, surveys.drop("satisfaction"), staff, target, quarantine)


def test_dimension_tables_and_rejects_are_written(spark, sf001):
    records = read_table(spark, sf001, "waste_records")
    paths = waste.run_dimension_load(records, scratch_path(spark, "dimensions"))
    handlers, entries = spark.read.parquet(paths["handler"]), spark.read.parquet(paths["entries"])
    assert len(paths) == 9 and handlers.columns == ["id", "name"]
    assert entries.join(handlers, entries.handler_id == handlers.id, "left_anti").isEmpty()
    rejected = spark.read.parquet(paths["rejected"])
    assert rejected.where("handler is null").count() == rejected.where("missing_field = 'handler'").count() > 0
    assert entries.count() + rejected.count() == waste.live_entries(records).count()


def test_partial_autocorrelation_solves_the_equations(spark, sf001):
    rows = [("x", 1, 0.5, 0.1), ("x", 2, 0.4, 0.1), ("flat", 1, None, 0.1), ("flat", 2, None, 0.1)]
    got = {(r.department, r.lag): r for r in people.partial_autocorrelation_frame(
        spark.createDataFrame(rows, "department string, lag int, acf double, band double")).collect()}
    assert abs(got["x", 2].pacf - 0.2) < 1e-12 and got["x", 1].pacf == 0.5 and got["flat", 2].pacf is None and not got["flat", 2].significant
    acf = {(r.department, r.lag): r.acf for r in people.overtime_autocorrelation(spark, sf001).collect()}
    out = people.overtime_partial_autocorrelation(spark, sf001).collect()
    assert {r.lag for r in out} == set(range(1, 21))
    for r in out:
        rho = [1.0] + [acf[r.department, i] for i in range(1, r.lag + 1)]
        matrix = [[rho[abs(i - j)] for j in range(r.lag)] for i in range(r.lag)]
        assert abs(np.linalg.solve(matrix, rho[1:])[-1] - r.pacf) < 1e-8


def test_contraction_joins_communities_that_single_moves_cannot(spark):
    # A ring of 24 nodes: single moves stop at small communities.
    ring = [(f"n{i:02}", f"n{(i + step) % 24:02}", 1.0) for i in range(24) for step in (1, -1)]
    weights = spark.createDataFrame(ring, "i string, j string, w double")
    single, whole = local_moving_communities(weights), louvain_communities(weights)
    assert modularity(weights, whole) >= modularity(weights, single) - 1e-12
    assert whole.count() == 24 and whole.select("c").distinct().count() <= single.select("c").distinct().count()
