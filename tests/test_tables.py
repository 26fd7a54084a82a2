import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from opsight.operators.tables import insert_new, number_rows, pick_per_key, split_orphans, upsert
from opsight.session import read_table
from opsight.sources.sinks import export_csv, list_versions, read_current, write_version


def _fresh():
    return tempfile.mkdtemp(prefix="opsight-test-", dir="/tmp")


def test_insert_new_first_wins_and_replay_adds_nothing(spark):
    # invented customer rows for the test
    batch = spark.createDataFrame([(1, "a", 2), (1, "b", 1), (2, "c", 1)], "k long, v string, pos int")
    first = insert_new(None, batch, "k", ["pos"])
    assert sorted((r.k, r.v) for r in first.collect()) == [(1, "b"), (2, "c")]
    again = insert_new(first, batch, "k", ["pos"])
    assert again.count() == 0


def test_upsert_one_by_one_equals_all_at_once(spark):
    e1 = spark.createDataFrame([(1, 1, "x"), (2, 1, "y")], "k long, ts int, v string")
    e2 = spark.createDataFrame([(2, 2, "y2"), (3, 2, "z")], "k long, ts int, v string")
    step = upsert(upsert(None, e1, "k", ["ts"]), e2, "k", ["ts"])
    once = upsert(None, e1.unionByName(e2), "k", ["ts"])
    twice = upsert(step, e2, "k", ["ts"])
    as_set = lambda df: sorted(tuple(r) for r in df.collect())
    assert as_set(step) == as_set(once) == as_set(twice) == [(1, 1, "x"), (2, 2, "y2"), (3, 2, "z")]


def test_split_orphans(spark):
    child = spark.createDataFrame([(1, 10), (2, 99)], "id long, parent long")
    parent = spark.createDataFrame([(10,)], "parent long")
    kept, orphans = split_orphans(child, parent, "parent")
    assert [r.id for r in kept.collect()] == [1] and [r.id for r in orphans.collect()] == [2]


def test_number_rows_is_dense_per_group_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("k")).repartition(7)
    out = number_rows(df, ["k"], "n", by=["g"]).collect()
    by = {}
    for r in out:
        by.setdefault(r.g, []).append((r.k, r.n))
    for g, rows in by.items():
        rows.sort()
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))


def test_versions_never_overwrite(spark):
    path = os.path.join(_fresh(), "t")
    assert read_current(spark, path) is None
    write_version(spark.createDataFrame([(1,)], "x int"), path)
    current = read_current(spark, path)
    write_version(current.withColumn("x", F.col("x") + 1), path)
    assert list_versions(spark, path) == [1, 2]
    assert read_current(spark, path).collect()[0].x == 2
    assert spark.read.parquet(f"{path}/v=1").collect()[0].x == 1


def test_staff_extract_laws(spark, sf001):
    from opsight.plans.people import apply_staff_extract, current_staff_frame
    staff = read_table(spark, sf001, "staff")
    stamps = sorted(r.extracted_at for r in staff.select("extracted_at").distinct().collect())
    table = None
    for ts in stamps:
        table = apply_staff_extract(table, staff.filter(F.col("extracted_at") == ts))
    again = apply_staff_extract(table, staff.filter(F.col("extracted_at") == stamps[-1]))
    all_at_once = current_staff_frame(staff)
    as_set = lambda df: sorted(tuple(str(v) for v in r) for r in df.collect())
    assert as_set(table) == as_set(again) == as_set(all_at_once)


def test_sales_fact_load_round_trip(spark, sf001):
    from opsight.plans.sales import run_sales_fact_load
    out = _fresh()
    purchases, products = read_table(spark, sf001, "purchases"), read_table(spark, sf001, "products")
    r1 = run_sales_fact_load(spark, purchases, products, f"{out}/facts", f"{out}/rejects")
    r2 = run_sales_fact_load(spark, purchases, products, f"{out}/facts", f"{out}/rejects")
    assert r1["loaded"] + r1["rejected"] + r1["duplicates"] == r1["read"] and sum(r1["rules"].values()) == r1["rejected"] > 0
    assert r2 == {"read": r1["read"], "duplicates": r1["read"], "loaded": 0, "rejected": 0, "rules": {}}
    facts = spark.read.parquet(f"{out}/facts")
    assert "sale_month" in facts.columns and facts.select("sale_id").distinct().count() == r1["loaded"]
    assert os.path.isdir(f"{out}/facts") and any(n.startswith("sale_month=") for n in os.listdir(f"{out}/facts"))


def test_register_published_as_versions(spark, sf001):
    from opsight.plans.waste import publish_register
    out = _fresh()
    rec = read_table(spark, sf001, "waste_records")
    live_v, arch_v = publish_register(rec, f"{out}/live", f"{out}/archive")
    live, arch = spark.read.parquet(live_v), spark.read.parquet(arch_v)
    assert live.select("record_id").distinct().count() == live.count()
    assert arch.filter(F.col("deleted_at").isNull()).count() == 0
    assert live.join(arch, "record_id").count() == 0


def test_scorecard_csv_is_quoted_with_header(spark, sf001):
    from opsight.plans.contact_centre import export_scorecard, monthly_scorecard
    out = os.path.join(_fresh(), "csv")
    export_scorecard(monthly_scorecard(spark, sf001), out)
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    lines = open(os.path.join(out, part), encoding="utf-8").read().splitlines()
    assert lines[0].startswith('"month_start","channel"') and lines[1].startswith('"')


def test_sales_fact_load_in_batches_keeps_every_line(spark, sf001):
    from opsight.plans.sales import run_sales_fact_load
    from opsight.session import read_table, scratch_path
    purchases, products = read_table(spark, sf001, "purchases"), read_table(spark, sf001, "products")
    whole, parts = scratch_path(spark, "facts"), scratch_path(spark, "facts")
    run_sales_fact_load(spark, purchases, products, f"{whole}/facts", f"{whole}/rejects")
    for half in ("sale_id % 2 = 0", "sale_id % 2 = 1"):
        run_sales_fact_load(spark, purchases.where(half), products, f"{parts}/facts", f"{parts}/rejects")
    a, b = spark.read.parquet(f"{whole}/facts"), spark.read.parquet(f"{parts}/facts")
    assert a.count() == b.count() and a.exceptAll(b.select(*a.columns)).isEmpty()


def test_interrupted_version_can_be_written_again(spark):
    from opsight.session import scratch_path
    from opsight.sources.sinks import read_current, write_version
    path = scratch_path(spark, "versions")
    write_version(spark.range(2), path)
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v=2")
    assert write_version(spark.range(3), path).endswith("v=3") and read_current(spark, path).count() == 3
