import numpy as np
import pytest

from opsight.operators import forecasting as K


def test_holt_recovers_linear_trend():
    t = np.arange(60)
    y = 10 + 0.5 * t
    r = K.holt(y, 3)
    assert np.allclose(r["forecast"], 10 + 0.5 * np.arange(60, 63), atol=1e-3)
    assert np.all(r["lower"] <= r["forecast"]) and np.all(r["forecast"] <= r["upper"])


def test_holt_winters_recovers_season():
    rng = np.random.default_rng(1)
    season = np.array([0, 2, 4, 2, 0, -2, -4, -2, 0, 1, 2, 1, 0], dtype=float)
    y = 10 + np.tile(season, 6) + rng.normal(0, 0.05, 78)
    r = K.holt_winters(y, 13, 13)
    assert np.max(np.abs(r["forecast"] - (10 + season))) < 0.3


def test_arima_css_matches_least_squares_for_ar1():
    rng = np.random.default_rng(0)
    e = rng.normal(0, 1, 400)
    x = np.zeros(400)
    for i in range(1, 400):
        x[i] = 0.6 * x[i - 1] + e[i]
    ols = np.linalg.lstsq(np.c_[np.ones(399), x[:-1]], x[1:], rcond=None)[0][1]
    fit = K.fit_arima(x, (1, 0, 0))
    assert abs(fit["params"][0] - ols) < 1e-3
    assert K.auto_arima(x)["order"][0] >= 1


def test_seasonal_search_finds_seasonal_terms():
    rng = np.random.default_rng(2)
    y = 5 + np.tile([0, 1, 3, 1, 0, -1, -3, -1, 0, 0.5, 1, 0.5, 0], 8) + rng.normal(0, 0.3, 104)
    fit = K.auto_arima(y, s=13)
    assert fit["seasonal"][3] == 13 and (fit["seasonal"][0] + fit["seasonal"][1] + fit["seasonal"][2]) > 0
    fc, lo, hi = K.forecast_arima(y, fit, 13)
    assert np.all(lo <= fc) and np.all(fc <= hi)


def test_adf_and_mackinnon_critical_values():
    assert abs(K.mackinnon_p(-2.86) - 0.05) < 0.002
    assert abs(K.mackinnon_p(-3.43) - 0.01) < 0.002
    rng = np.random.default_rng(3)
    assert K.adf_test(rng.normal(0, 1, 200))["stationary"]
    assert not K.adf_test(np.cumsum(rng.normal(0, 1, 200)))["stationary"]
    assert not K.adf_test(np.ones(50))["stationary"] and not K.adf_test(rng.normal(0, 1, 9))["stationary"]


def test_ljung_box_and_chi_square_tail():
    assert abs(K.chi2_sf(18.307, 10) - 0.05) < 1e-4
    assert abs(K.chi2_sf(3.0, 2) - np.exp(-1.5)) < 1e-9
    rng = np.random.default_rng(4)
    assert K.ljung_box(rng.normal(0, 1, 200))["white"]
    x = np.zeros(200)
    e = rng.normal(0, 1, 200)
    for i in range(1, 200):
        x[i] = 0.8 * x[i - 1] + e[i]
    assert not K.ljung_box(x)["white"]


def test_error_metrics_edge_cases():
    m = K.error_metrics([0, 0, 2], [0, 0, 1])
    assert m["smape"] == pytest.approx(200 * (1 / 3) / 3)
    assert m["mae"] == pytest.approx(1 / 3)


@pytest.mark.parametrize("n", [1, 11, 23, 24, 29])
def test_short_series_fall_back(n):
    from opsight.plans.series_jobs import choose_and_forecast
    y = np.linspace(1, 2, n)
    res, model, reason, _ = choose_and_forecast(y, 8)
    assert reason == "short" and len(res["forecast"]) == 8


def test_flat_series_fall_back():
    from opsight.plans.series_jobs import choose_and_forecast
    res, model, reason, _ = choose_and_forecast(np.full(40, 3.0), 8)
    assert reason == "flat" and np.allclose(res["forecast"], 3.0)
