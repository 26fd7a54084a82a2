"""Multi-step refresh jobs that clean their input once and feed several outputs from it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.forecasting import spread_series
from ..operators.models import auc
from ..session import read_table, scratch_path, ship_package
from . import contact_centre as cc
from . import contact_models, credit, credit_models, handoffs, series_jobs

LEAST_CASES_OF_A_CLASS = 20


def contact_centre_refresh(spark: SparkSession, base: str, date_from: str | None = None, date_to: str | None = None,
                           channel: str = "all", out_dir: str | None = None) -> DataFrame:
    """Clean cases once for one filter, then write every output of the contact centre.

    Outputs: scorecard, trends, capability, projections, hand-off edges and,
    where promoters and detractors have LEAST_CASES_OF_A_CLASS cases each, the
    promoter forest's held-out probabilities and the promoter tree's rules.

    The cleaned, filtered cases are persisted and every output reads them;
    ``channel`` 'all' means no channel filter.  Returns one row per written
    output with its row count; ``metric`` is the AUC of the promoter forest on held-out cases.
    """
    ship_package(spark)
    out_dir = out_dir or scratch_path(spark, "contact-centre-refresh")
    flags = cc.clean_cases(read_table(spark, base, "cases"))
    if date_from:
        flags = flags.filter(F.to_date("opened_at") >= F.lit(date_from).cast("date"))
    if date_to:
        flags = flags.filter(F.to_date("opened_at") <= F.lit(date_to).cast("date"))
    if channel != "all":
        flags = flags.filter(F.col("channel") == channel.strip().lower())
    flags = flags.persist()
    outputs = {}
    outputs["scorecard"] = cc.monthly_scorecard_frame(flags)
    trends = cc.monthly_trends_frame(flags).cache()
    outputs["trends"] = trends
    long = trends.select("month_start", F.explode(F.array(
        F.struct(F.lit("csat").alias("kpi"), F.col("csat").alias("value")),
        F.struct(F.lit("sla").alias("kpi"), F.col("sla").alias("value")))).alias("k")).select(
        F.col("month_start").alias("month"), "k.kpi", "k.value")
    outputs["capability"] = cc.process_capability(long, "kpi", "value", cc.KPI_LOWER_LIMITS)
    outputs["projection"] = spread_series(long, ["kpi"]).groupBy("kpi").applyInPandas(
        series_jobs._projection_group(5, 100.0, 12, 24),
        "kpi string, month date, value double, lower double, upper double, model string, is_projection boolean")
    outputs["handoff_edges"] = handoffs.handoff_edges_frame(flags)
    rated = contact_models.rated_frame(flags)
    classes = [r["count"] for r in rated.groupBy("label").count().collect()]
    if len(classes) == 2 and min(classes) >= LEAST_CASES_OF_A_CLASS:
        outputs["promoter_forest"] = contact_models.promoter_forest_frame(rated)
        outputs["promoter_rules"] = contact_models.promoter_tree_frame(rated)
    rows = []
    for name, df in outputs.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        done = spark.read.parquet(path)
        metric = auc(done.withColumn("label", F.col("promoter").cast("int")), "label", "probability") \
            if name == "promoter_forest" else None
        rows.append((name, done.count(), metric))
    cc.export_scorecard(spark.read.parquet(f"{out_dir}/scorecard"), f"{out_dir}/scorecard_csv")
    flags.unpersist()
    return spark.createDataFrame(rows, "output string, rows long, metric double")


def credit_daily_refresh(spark: SparkSession, base: str, out_dir: str | None = None,
                         run_ts: _dt.datetime | None = None) -> DataFrame:
    """Daily credit job: monthly aggregates, forecasts, clusters, approval model and pending scores, published.

    Writes each table below ``out_dir`` (replacing the previous run's
    aggregates) and returns the combined history-plus-forecast table.
    """
    ship_package(spark)
    out_dir = out_dir or scratch_path(spark, "credit-daily-refresh")
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    apps = credit.applications(spark, base).persist()
    credit.monthly_approvals_frame(apps).write.mode("overwrite").parquet(f"{out_dir}/monthly_approvals")
    series_jobs.credit_kpi_forecast(spark, base).write.mode("overwrite").parquet(f"{out_dir}/combined")
    credit_models.application_clusters(spark, base).write.mode("overwrite").parquet(f"{out_dir}/clusters")
    credit_models.run_approval_model(spark, base, f"{out_dir}/approval", run_ts)
    preds = spark.read.parquet(f"{out_dir}/approval/predictions")
    preds.filter(F.col("status") == "pending").write.mode("overwrite").parquet(f"{out_dir}/pending_scores")
    apps.unpersist()
    return spark.read.parquet(f"{out_dir}/combined")
