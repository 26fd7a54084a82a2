"""Per-series forecasting jobs: weekly overtime, weekly CSAT, monthly KPIs and monthly credit figures.

Spark builds each series as a long table (keys, time, value) with joins and
grouped sums; ``applyInPandas`` then hands every series to the NumPy
kernels of :mod:`opsight.operators.forecasting`, so series fit in parallel
and only one series (weeks or months of one key) is ever in a Python task.
Short, flat or failing series fall back to simpler models and say why.
"""

from __future__ import annotations

import datetime as _dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import pct, week_start
from ..operators import forecasting as K
from ..session import read_table, ship_package
from .contact_centre import clean_cases, monthly_trends_frame
from .credit import applications, monthly_approvals_frame
from .people import regular_weeks, weekly_overtime

FORECAST_SCHEMA = ("department string, week_start date, step int, yhat double, lower double, upper double, "
                   "model string, reason string")


def overtime_series(spark: SparkSession, base: str) -> DataFrame:
    """Weekly overtime per department on a full weekly calendar (missing weeks 0)."""
    ship_package(spark)
    return regular_weeks(weekly_overtime(spark, base))


def _sorted(pdf: pd.DataFrame, time_col: str) -> pd.DataFrame:
    return pdf.sort_values(time_col).reset_index(drop=True)


def choose_and_forecast(y: np.ndarray, h: int, season: int = 13, min_points: int = 30, floor: float | None = 0.0):
    """Seasonal ARIMA by AIC search, with the damped-Holt fallback and the reason for it.

    Falls back for series under ``min_points``, flat series, series that
    stay non-stationary after one difference, an all-zero order, residuals
    failing Ljung-Box, or an ARIMA that loses to damped Holt on the last h points.
    Returns (forecast dict, model name, reason, fitted in-sample values).
    """
    n = len(y)

    def fallback(reason):
        if n >= 2 and np.std(y) > 0:
            r = K.holt(y, h, damped=True, floor=floor)
            return r, "damped_holt", reason, r["fitted"]
        level = float(y[-1]) if n else 0.0
        fc = np.full(h, level)
        return {"forecast": fc, "lower": fc, "upper": fc}, "naive", reason, np.full(n, level)

    if n < min_points:
        return fallback("short")
    if np.std(y) == 0:
        return fallback("flat")
    if K.adf_test(y)["stationary"]:
        d = 0
    elif K.adf_test(np.diff(y))["stationary"]:
        d = 1
    else:
        return fallback("non_stationary")
    s = season if n >= 3 * season else 1
    try:
        fit = K.auto_arima(y, s=s, d=d)
    except ValueError:
        return fallback("fit_failed")
    p, _, q = fit["order"]
    P, _, Q, _ = fit["seasonal"]
    if p + q + P + Q == 0:
        return fallback("zero_order")
    if not K.ljung_box(fit["residuals"])["white"]:
        return fallback("residuals_not_white")
    if n >= min_points + h:
        try:
            train, test = y[:-h], y[-h:]
            a_fit = K.fit_arima(train, fit["order"], fit["seasonal"])
            a_err = K.error_metrics(test, K.forecast_arima(train, a_fit, h)[0])["mae"]
            h_err = K.error_metrics(test, K.holt(train, h, damped=True)["forecast"])["mae"]
            if a_err > h_err:
                return fallback("backtest")
        except ValueError:
            return fallback("fit_failed")
    fc, lo, hi = K.forecast_arima(y, fit, h)
    if floor is not None:
        fc, lo, hi = np.maximum(fc, floor), np.maximum(lo, floor), np.maximum(hi, floor)
    order = f"sarima{fit['order']}{fit['seasonal'][:3]}_{fit['seasonal'][3]}".replace(" ", "")
    fitted = np.r_[np.full(n - len(fit["residuals"]), np.nan), y[n - len(fit["residuals"]):] - fit["residuals"]]
    return {"forecast": fc, "lower": lo, "upper": hi}, order, "selected", fitted


def _overtime_forecast_group(h: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf, "week_start")
        y = pdf["y"].to_numpy(dtype=float)
        res, model, reason, _ = choose_and_forecast(y, h)
        last = pd.Timestamp(pdf["week_start"].iloc[-1])
        weeks = [(last + pd.Timedelta(days=7 * k)).date() for k in range(1, h + 1)]
        return pd.DataFrame({"department": pdf["department"].iloc[0], "week_start": weeks, "step": range(1, h + 1),
                             "yhat": res["forecast"], "lower": res["lower"], "upper": res["upper"],
                             "model": model, "reason": reason})
    return run


def overtime_auto_forecast(spark: SparkSession, base: str, h: int = 8) -> DataFrame:
    """Eight-week overtime forecast per department with the model used and why."""
    series = overtime_series(spark, base)
    return K.spread_series(series, ["department"]).groupBy("department").applyInPandas(_overtime_forecast_group(h), FORECAST_SCHEMA)


def _grade_overtime(m: dict, mean: float) -> str:
    if mean and m["mae"] < 0.05 * mean and m["rmse"] < 0.10 * mean and m["smape"] < 10 and m["mase"] < 0.8:
        return "good"
    if mean and m["mae"] < 0.10 * mean and m["rmse"] < 0.20 * mean and m["smape"] < 20 and m["mase"] < 1.2:
        return "acceptable"
    return "poor"


def _backtest_group(folds: int, h: int, min_train: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf, "week_start")
        y = pdf["y"].to_numpy(dtype=float)
        n = len(y)
        rows = []
        for k in range(folds, 0, -1):
            cut = n - k * h
            if cut < min_train:
                continue
            train, test = y[:cut], y[cut:cut + h]
            res, model, _, _ = choose_and_forecast(train, len(test))
            m = K.error_metrics(test, res["forecast"], train)
            rows.append(m)
        out = {"department": pdf["department"].iloc[0], "folds": len(rows)}
        for key in ("rmse", "mae", "smape", "mase"):
            vals = [r[key] for r in rows]
            out[f"{key}_mean"] = float(np.mean(vals)) if vals else float("nan")
            out[f"{key}_sd"] = float(np.std(vals, ddof=1)) if len(vals) > 1 else float("nan")
        means = {k: out[f"{k}_mean"] for k in ("rmse", "mae", "smape", "mase")}
        out["grade"] = _grade_overtime(means, float(np.mean(y)) if n else 0.0) if rows else "not_evaluated"
        return pd.DataFrame([out])
    return run


def overtime_backtest(spark: SparkSession, base: str, folds: int = 5, h: int = 8, min_train: int = 5) -> DataFrame:
    """Expanding-window backtest per department (refit on each window): error means, spreads and grade."""
    schema = ("department string, folds int, rmse_mean double, rmse_sd double, mae_mean double, mae_sd double, "
              "smape_mean double, smape_sd double, mase_mean double, mase_sd double, grade string")
    return K.spread_series(overtime_series(spark, base), ["department"]).groupBy("department").applyInPandas(_backtest_group(folds, h, min_train), schema)


def _whiteness_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _sorted(pdf, "week_start")
    y = pdf["y"].to_numpy(dtype=float)
    _, model, reason, fitted = choose_and_forecast(y, 8)
    resid = (y - fitted)[~np.isnan(fitted)]
    if len(resid) < 4 or np.std(resid) == 0:
        return pd.DataFrame([{"department": pdf["department"].iloc[0], "model": model, "lags": 0, "q": float("nan"),
                              "p_value": float("nan"), "white": False}])
    lb = K.ljung_box(resid)
    return pd.DataFrame([{"department": pdf["department"].iloc[0], "model": model, "lags": lb["lags"], "q": lb["q"],
                          "p_value": lb["p_value"], "white": lb["white"]}])


def overtime_residual_whiteness(spark: SparkSession, base: str) -> DataFrame:
    """Ljung-Box test on in-sample residuals of each department's chosen model."""
    schema = "department string, model string, lags int, q double, p_value double, white boolean"
    return K.spread_series(overtime_series(spark, base), ["department"]).groupBy("department").applyInPandas(_whiteness_group, schema)


def _fitted_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _sorted(pdf, "week_start")
    y = pdf["y"].to_numpy(dtype=float)
    _, model, _, fitted = choose_and_forecast(y, 8)
    return pd.DataFrame({"department": pdf["department"], "t": pdf["t"], "y": y, "fitted": fitted, "model": model})


def overtime_fitted(spark: SparkSession, base: str) -> DataFrame:
    """In-sample fitted values of each department's chosen model."""
    return K.spread_series(overtime_series(spark, base), ["department"]).groupBy("department").applyInPandas(
        _fitted_group, "department string, t int, y double, fitted double, model string")


def overtime_best_lag(spark: SparkSession, base: str, max_lag: int = 26) -> DataFrame:
    """Lag (0..26 weeks) with the largest absolute correlation of actual with later fitted values.

    Lagged pairs come from an equi-join of the fitted table with itself on
    (department, t + lag); the correlation per lag is one grouped aggregate.
    """
    fitted = overtime_fitted(spark, base).filter(F.col("fitted").isNotNull() & ~F.isnan("fitted")).cache()
    lags = fitted.select("department").distinct().select("department", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    a = fitted.select("department", "t", "y").join(lags, "department")
    b = fitted.select("department", F.col("t").alias("t2"), "fitted")
    pairs = a.join(b, (a["department"] == b["department"]) & (b["t2"] == a["t"] + a["lag"])).select(
        a["department"], "lag", "y", "fitted")
    per = pairs.groupBy("department", "lag").agg(F.count(F.lit(1)).alias("n"), F.corr("y", "fitted").alias("ccf"),
                                                 F.stddev_pop("y").alias("sy"), F.stddev_pop("fitted").alias("sf"))
    per = per.filter((F.col("n") >= 3) & (F.col("sy") > 0) & (F.col("sf") > 0))
    best = per.groupBy("department").agg(F.max(F.struct(F.abs("ccf").alias("a"), (-F.col("lag")).alias("nl"),
                                                        F.col("ccf").alias("c"), F.col("n").alias("n"))).alias("b"))
    return best.select("department", (-F.col("b.nl")).cast("int").alias("best_lag"), F.col("b.c").alias("ccf"),
                       F.col("b.n").alias("pairs"))


def _stationarity_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _sorted(pdf, "week_start")
    r = K.adf_test(pdf["y"].to_numpy(dtype=float))
    return pd.DataFrame([{"department": pdf["department"].iloc[0], "n": r["n"], "adf_stat": r["stat"],
                          "p_value": r["p_value"], "lags": r["lags"], "stationary": r["stationary"]}])


def overtime_stationarity(spark: SparkSession, base: str) -> DataFrame:
    """Augmented Dickey-Fuller per department (AIC lag order); stationary at p < 0.05, false under 10 points."""
    schema = "department string, n int, adf_stat double, p_value double, lags int, stationary boolean"
    return K.spread_series(overtime_series(spark, base), ["department"]).groupBy("department").applyInPandas(_stationarity_group, schema)


# --------------------------------------------------------------------------- contact-centre series

def weekly_csat(spark: SparkSession, base: str) -> DataFrame:
    """Weekly CSAT (100 x promoters / cases; NULL when no case is rated) over Sunday-starting weeks."""
    flags = clean_cases(read_table(spark, base, "cases"))
    agg = flags.groupBy("week_start").agg(F.count(F.lit(1)).alias("cases"), F.count("rating").alias("rated"),
                                          F.count_if(F.col("classification") == "promoter").alias("promoters"))
    return agg.select("week_start", F.when(F.col("rated") > 0, pct("promoters", "cases")).alias("csat"))


def _hw_weekly_group(period: int, h: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf.dropna(subset=["csat"]), "week_start")
        actual = pd.Series(pdf["csat"].to_numpy(dtype=float), index=pd.DatetimeIndex(pdf["week_start"])).asfreq("7D")
        y = actual.interpolate().to_numpy()  # a week without ratings keeps its place in the season
        weeks = [day.date() for day in actual.index]
        try:
            r = K.holt_winters(y, period, h)
        except ValueError:
            r = K.holt(y, h, damped=True) if len(y) >= 2 else None
        if r is None:
            return pd.DataFrame(columns=["week_start", "actual", "fitted", "yhat", "lower", "upper", "kind", "model"])
        hist = pd.DataFrame({"week_start": weeks, "actual": actual.to_numpy(), "fitted": r["fitted"], "yhat": np.nan,
                             "lower": np.nan, "upper": np.nan, "kind": "history", "model": r["model"]})
        last = pd.Timestamp(weeks[-1])
        fut = pd.DataFrame({"week_start": [(last + pd.Timedelta(days=7 * k)).date() for k in range(1, h + 1)],
                            "actual": np.nan, "fitted": np.nan, "yhat": r["forecast"], "lower": r["lower"],
                            "upper": r["upper"], "kind": "forecast", "model": r["model"]})
        return pd.concat([hist, fut], ignore_index=True)
    return run


def weekly_csat_holt_winters(spark: SparkSession, base: str, period: int = 13, h: int = 10) -> DataFrame:
    """Additive Holt-Winters (13-week season) of weekly CSAT: fitted history, ten-week forecast and bounds."""
    ship_package(spark)
    series = weekly_csat(spark, base).withColumn("__series", F.lit("csat"))
    schema = ("week_start date, actual double, fitted double, yhat double, lower double, upper double, kind string, "
              "model string")
    return K.spread_series(series, ["__series"]).groupBy("__series").applyInPandas(_hw_weekly_group(period, h), schema)


def _projection_group(h: int, cap: float, season: int, min_hw: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        kpi = pdf["kpi"].iloc[0]
        pdf = _sorted(pdf.dropna(subset=["value"]), "month")
        y = pdf["value"].to_numpy(dtype=float)
        months = list(pdf["month"])
        hist = pd.DataFrame({"kpi": kpi, "month": months, "value": y, "lower": np.nan, "upper": np.nan,
                             "model": "actual", "is_projection": False})
        r, model = None, "none"
        if len(y) >= min_hw:
            try:
                r, model = K.holt_winters(y, season, h), "holt_winters"
            except ValueError:
                r = None
        if r is None and len(y) >= 2:
            r, model = K.holt(y, h), "holt"
        if r is None:
            return hist
        last = pd.Timestamp(months[-1])
        fut_m = [(last + pd.DateOffset(months=k)).date() for k in range(1, h + 1)]
        clip = lambda a: np.minimum(np.maximum(a, 0.0), cap)
        fut = pd.DataFrame({"kpi": kpi, "month": fut_m, "value": clip(r["forecast"]), "lower": clip(r["lower"]),
                            "upper": clip(r["upper"]), "model": model, "is_projection": True})
        return pd.concat([hist, fut], ignore_index=True)
    return run


def kpi_projection(spark: SparkSession, base: str, h: int = 5, cap: float = 100.0) -> DataFrame:
    """Five-month projection of monthly CSAT and SLA (Holt-Winters from 24 months, Holt from 2), capped at 100."""
    ship_package(spark)
    trends = monthly_trends_frame(clean_cases(read_table(spark, base, "cases")))
    long = trends.select("month_start", F.explode(F.array(
        F.struct(F.lit("csat").alias("kpi"), F.col("csat").alias("value")),
        F.struct(F.lit("sla").alias("kpi"), F.col("sla").alias("value")))).alias("k")).select(
        F.col("month_start").alias("month"), "k.kpi", "k.value")
    schema = "kpi string, month date, value double, lower double, upper double, model string, is_projection boolean"
    return K.spread_series(long, ["kpi"]).groupBy("kpi").applyInPandas(_projection_group(h, cap, 12, 24), schema)


def _credit_forecast_group(h: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        metric = pdf["metric"].iloc[0]
        pdf = _sorted(pdf.dropna(subset=["value"]), "month")
        y = pdf["value"].to_numpy(dtype=float)
        months = list(pdf["month"])
        hist = pd.DataFrame({"metric": metric, "month": months, "value": y, "lower": np.nan, "upper": np.nan,
                             "kind": "history", "model": "actual"})
        if len(y) < 2:
            return hist
        model = "holt"
        try:
            if len(y) < 12 or np.std(y) == 0:
                raise ValueError("short or flat")
            fit = K.auto_arima(y, s=12 if len(y) >= 36 else 1)
            fc, lo, hi = K.forecast_arima(y, fit, h)
            model = f"arima{fit['order']}".replace(" ", "")
        except ValueError:
            r = K.holt(y, h, damped=True)
            fc, lo, hi, model = r["forecast"], r["lower"], r["upper"], "damped_holt"
        floor = np.maximum
        fc, lo, hi = floor(fc, 0), floor(lo, 0), floor(hi, 0)
        if metric == "approval_rate":
            fc, lo, hi = np.minimum(fc, 100), np.minimum(lo, 100), np.minimum(hi, 100)
        last = pd.Timestamp(months[-1])
        fut = pd.DataFrame({"metric": metric, "month": [(last + pd.DateOffset(months=k)).date() for k in range(1, h + 1)],
                            "value": fc, "lower": lo, "upper": hi, "kind": "forecast", "model": model})
        return pd.concat([hist, fut], ignore_index=True)
    return run


def credit_kpi_forecast(spark: SparkSession, base: str, h: int = 6) -> DataFrame:
    """Six-month forecasts with 95% bounds of monthly applications, approvals and approval rate, under history."""
    ship_package(spark)
    m = monthly_approvals_frame(applications(spark, base))
    long = m.select("month", F.explode(F.array(
        F.struct(F.lit("applications").alias("metric"), F.col("total").cast("double").alias("value")),
        F.struct(F.lit("approvals").alias("metric"), F.col("approved").cast("double").alias("value")),
        F.struct(F.lit("approval_rate").alias("metric"), F.col("approval_rate").alias("value")))).alias("k")).select(
        "month", "k.metric", "k.value")
    schema = "metric string, month date, value double, lower double, upper double, kind string, model string"
    return K.spread_series(long, ["metric"]).groupBy("metric").applyInPandas(_credit_forecast_group(h), schema)
