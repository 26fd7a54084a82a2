"""Single-series forecasting kernels in NumPy, run per series inside grouped pandas functions.

Spark groups a long table by series key and hands each (small) series to
these functions through ``applyInPandas``; many series are fitted in
parallel.  Implemented from the published methods: Holt's linear and damped
trend and additive Holt-Winters (Hyndman and Athanasopoulos), seasonal ARIMA
by conditional sum of squares with a small AIC search (after Hyndman and
Khandakar 2008), the augmented Dickey-Fuller test with MacKinnon's (1994)
response-surface p-values, and the Ljung-Box portmanteau test.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np

Z95 = 1.959963984540054


# --------------------------------------------------------------------------- optimisation

def nelder_mead(f, x0, step=0.1, iters=400, tol=1e-10, bounds=None):
    """Minimise ``f`` from ``x0`` with the Nelder-Mead simplex; optional box bounds by clipping."""
    x0 = np.asarray(x0, dtype=float)
    n = len(x0)

    def clip(x):
        if bounds is None:
            return x
        lo, hi = bounds
        return np.minimum(np.maximum(x, lo), hi)

    pts = [clip(x0)] + [clip(x0 + step * np.eye(n)[i]) for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = clip(centroid + (centroid - pts[-1]))
        fr = f(xr)
        if fr < vals[0]:
            xe = clip(centroid + 2 * (centroid - pts[-1]))
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = clip(centroid + 0.5 * (pts[-1] - centroid))
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                best = pts[0]
                pts = [best] + [clip(best + 0.5 * (p - best)) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    i = int(np.argmin(vals))
    return pts[i], vals[i]


# --------------------------------------------------------------------------- exponential smoothing

def _holt_pass(y, alpha, beta, phi):
    level, trend = y[0], (y[1] - y[0]) if len(y) > 1 else 0.0
    fitted = np.empty(len(y))
    for t, v in enumerate(y):
        fitted[t] = level + phi * trend
        new_level = alpha * v + (1 - alpha) * (level + phi * trend)
        trend = beta * (new_level - level) + (1 - beta) * phi * trend
        level = new_level
    return fitted, level, trend


def holt(y, h, damped=False, floor=None):
    """Holt's linear (or damped) trend: dict of fitted, forecast, lower, upper, sigma, params."""
    y = np.asarray(y, dtype=float)
    if len(y) < 2:
        raise ValueError("Holt needs at least two points")

    def sse(p):
        a, b = p[0], p[1]
        phi = p[2] if damped else 1.0
        f, _, _ = _holt_pass(y, a, b, phi)
        return float(np.sum((y[1:] - f[1:]) ** 2))

    x0 = [0.5, 0.1, 0.9] if damped else [0.5, 0.1]
    lo = np.array([0.01, 0.0, 0.8] if damped else [0.01, 0.0])
    hi = np.array([0.99, 0.99, 0.98] if damped else [0.99, 0.99])
    best, _ = nelder_mead(sse, x0, bounds=(lo, hi))
    a, b = best[0], best[1]
    phi = best[2] if damped else 1.0
    fitted, level, trend = _holt_pass(y, a, b, phi)
    resid = y[1:] - fitted[1:]
    sigma = float(np.std(resid, ddof=1)) if len(resid) > 1 else 0.0
    steps = np.arange(1, h + 1)
    damp = np.cumsum(phi ** steps) if damped else steps.astype(float)
    fc = level + damp * trend
    width = Z95 * sigma * np.sqrt(steps)
    lower, upper = fc - width, fc + width
    if floor is not None:
        fc, lower, upper = np.maximum(fc, floor), np.maximum(lower, floor), np.maximum(upper, floor)
    return {"fitted": fitted, "forecast": fc, "lower": lower, "upper": upper, "sigma": sigma,
            "params": {"alpha": a, "beta": b, "phi": phi}, "model": "damped_holt" if damped else "holt"}


def _hw_pass(y, m, alpha, beta, gamma):
    level = np.mean(y[:m])
    trend = (np.mean(y[m:2 * m]) - np.mean(y[:m])) / m
    season = list(y[:m] - level)
    fitted = np.empty(len(y))
    for t, v in enumerate(y):
        s = season[t % m] if t >= m else season[t]
        fitted[t] = level + trend + s
        new_level = alpha * (v - s) + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        season_val = gamma * (v - new_level) + (1 - gamma) * s
        level = new_level
        if t >= m:
            season[t % m] = season_val
        else:
            season[t] = season_val
    return fitted, level, trend, season


def holt_winters(y, m, h):
    """Additive trend and season (period ``m``); needs two full cycles."""
    y = np.asarray(y, dtype=float)
    if len(y) < 2 * m:
        raise ValueError("Holt-Winters needs two full seasons")

    def sse(p):
        f, *_ = _hw_pass(y, m, *p)
        return float(np.sum((y[m:] - f[m:]) ** 2))

    best, _ = nelder_mead(sse, [0.3, 0.05, 0.1], bounds=(np.array([0.01, 0.0, 0.0]), np.array([0.99, 0.99, 0.99])))
    fitted, level, trend, season = _hw_pass(y, m, *best)
    n = len(y)
    resid = y[m:] - fitted[m:]
    sigma = float(np.std(resid, ddof=1)) if len(resid) > 1 else 0.0
    steps = np.arange(1, h + 1)
    fc = np.array([level + k * trend + season[(n + k - 1) % m] for k in steps])
    width = Z95 * sigma * np.sqrt(1 + (steps - 1) * best[0] ** 2)
    return {"fitted": fitted, "forecast": fc, "lower": fc - width, "upper": fc + width, "sigma": sigma,
            "params": {"alpha": best[0], "beta": best[1], "gamma": best[2]}, "model": "holt_winters"}


# --------------------------------------------------------------------------- ARIMA

def _poly_mul(a, b):
    return np.convolve(a, b)


def _difference(y, d, D, s):
    x = np.asarray(y, dtype=float)
    for _ in range(D):
        x = x[s:] - x[:-s]
    for _ in range(d):
        x = np.diff(x)
    return x


def _arma_polys(params, p, q, P, Q, s):
    ar = params[:p]
    ma = params[p:p + q]
    sar = params[p + q:p + q + P]
    sma = params[p + q + P:p + q + P + Q]
    phi = np.r_[1.0, -ar]
    Phi = np.zeros(P * s + 1)
    Phi[0] = 1.0
    for i, v in enumerate(sar):
        Phi[(i + 1) * s] = -v
    theta = np.r_[1.0, ma]
    Theta = np.zeros(Q * s + 1)
    Theta[0] = 1.0
    for i, v in enumerate(sma):
        Theta[(i + 1) * s] = v
    return _poly_mul(phi, Phi), _poly_mul(theta, Theta)


def _css_residuals(x, ar_poly, ma_poly, mean):
    """Innovations of an ARMA filter: the AR side is one convolution, the MA side a short recursion."""
    z = x - mean
    n = len(z)
    pa, qa = len(ar_poly) - 1, len(ma_poly) - 1
    w = np.convolve(z, ar_poly)[:n]
    if qa == 0:
        return w, pa
    ma = np.asarray(ma_poly[1:], dtype=float)
    nz = np.nonzero(ma)[0]
    lags, coefs = nz + 1, ma[nz]
    e = np.zeros(n)
    for t in range(n):
        acc = w[t]
        for lag, c in zip(lags, coefs):
            if lag > t:
                break
            acc -= c * e[t - lag]
        e[t] = acc
    return e, pa


def fit_arima(y, order, seasonal=(0, 0, 0, 0)):
    """Seasonal ARIMA by conditional sum of squares; returns params, sigma2, aic, residuals."""
    p, d, q = order
    P, D, Q, s = seasonal
    x = _difference(y, d, D, s)
    k = p + q + P + Q
    with_mean = d + D == 0
    if len(x) < max(10, p + q + (P + Q) * max(s, 1) + 3):
        raise ValueError("series too short for this order")

    def css(par):
        arp, map_ = _arma_polys(par[:k], p, q, P, Q, s)
        mean = par[k] if with_mean else 0.0
        e, start = _css_residuals(x, arp, map_, mean)
        r = e[start:]
        if not np.all(np.isfinite(r)):
            return 1e300
        return float(np.sum(r * r))

    x0 = np.zeros(k + (1 if with_mean else 0))
    if with_mean:
        x0[-1] = float(np.mean(x))
    bounds = (np.r_[np.full(k, -0.98), [-np.inf] if with_mean else []], np.r_[np.full(k, 0.98), [np.inf] if with_mean else []])
    best, val = nelder_mead(css, x0, step=0.1, iters=100 * max(1, k), tol=1e-8, bounds=bounds) if len(x0) else (x0, css(x0))
    arp, map_ = _arma_polys(best[:k], p, q, P, Q, s)
    mean = best[k] if with_mean else 0.0
    e, start = _css_residuals(x, arp, map_, mean)
    nobs = len(x) - start
    sigma2 = val / nobs if nobs > 0 else float("nan")
    aic = nobs * math.log(max(sigma2, 1e-300)) + 2 * (len(best) + 1)
    return {"params": best, "sigma2": sigma2, "aic": aic, "order": order, "seasonal": seasonal, "mean": mean,
            "residuals": e[start:], "ar_poly": arp, "ma_poly": map_, "d": d, "D": D, "s": s}


def forecast_arima(y, fit, h):
    """Point forecasts and 95% bounds, integrating the differences back (psi weights for the variance)."""
    y = np.asarray(y, dtype=float)
    d, D, s = fit["d"], fit["D"], max(fit["s"], 1)
    diff_poly = np.array([1.0])
    for _ in range(d):
        diff_poly = _poly_mul(diff_poly, [1.0, -1.0])
    for _ in range(D):
        sp = np.zeros(s + 1)
        sp[0], sp[s] = 1.0, -1.0
        diff_poly = _poly_mul(diff_poly, sp)
    full_ar = _poly_mul(fit["ar_poly"], diff_poly)
    ma = fit["ma_poly"]
    n = len(y)
    x = _difference(y, d, D, s)
    e_x, start = _css_residuals(x, fit["ar_poly"], ma, fit["mean"])
    offset = n - len(x)
    errs = np.zeros(n + h)
    errs[offset:n] = e_x
    vals = np.r_[y, np.zeros(h)]
    c = fit["mean"] * np.sum(fit["ar_poly"]) if d + D == 0 else 0.0
    for t in range(n, n + h):
        v = c
        for i in range(1, len(full_ar)):
            if t - i >= 0:
                v -= full_ar[i] * vals[t - i]
        for j in range(1, len(ma)):
            if t - j >= 0:
                v += ma[j] * errs[t - j]
        vals[t] = v
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        v = ma[j] if j < len(ma) else 0.0
        for i in range(1, min(j, len(full_ar) - 1) + 1):
            v -= full_ar[i] * psi[j - i]
        psi[j] = v
    se = np.sqrt(fit["sigma2"] * np.cumsum(psi ** 2))
    fc = vals[n:]
    return fc, fc - Z95 * se, fc + Z95 * se


def auto_arima(y, s=1, max_p=3, max_q=3, max_P=1, max_Q=1, d=None, D=None, max_fits=20):
    """Stepwise order search by AIC (after Hyndman and Khandakar 2008).

    d comes from the ADF test and D = 1 when a seasonal difference clearly
    lowers the variance.  Starting from four candidate orders, neighbours
    (p, q, P or Q changed by one) are tried while the AIC improves.
    """
    y = np.asarray(y, dtype=float)
    if d is None:
        d = 0 if adf_test(y)["stationary"] else 1
    seasonal = s > 1
    if D is None:
        D = 0
        if seasonal and len(y) >= 3 * s:
            D = 1 if np.var(_difference(y, d, 1, s)) < 0.8 * np.var(_difference(y, d, 0, s)) else 0
    tried = {}

    def fit(order):
        if order in tried:
            return tried[order]
        p, q, P, Q = order
        try:
            f = fit_arima(y, (p, d, q), (P, D, Q, s if seasonal else 0))
            tried[order] = f if np.isfinite(f["aic"]) else None
        except (ValueError, FloatingPointError, OverflowError, np.linalg.LinAlgError):
            tried[order] = None
        return tried[order]

    starts = [(2, 2, 1, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1)] if seasonal else \
        [(2, 2, 0, 0), (0, 0, 0, 0), (1, 0, 0, 0), (0, 1, 0, 0)]
    best = None
    for o in starts:
        f = fit(o)
        if f is not None and (best is None or f["aic"] < best[1]["aic"]):
            best = (o, f)
    improved = best is not None
    while improved and len(tried) < max_fits:
        improved = False
        p, q, P, Q = best[0]
        for o in [(p + 1, q, P, Q), (p - 1, q, P, Q), (p, q + 1, P, Q), (p, q - 1, P, Q),
                  (p, q, P + 1, Q), (p, q, P - 1, Q), (p, q, P, Q + 1), (p, q, P, Q - 1)]:
            if min(o) < 0 or o[0] > max_p or o[1] > max_q or o[2] > (max_P if seasonal else 0) \
                    or o[3] > (max_Q if seasonal else 0):
                continue
            f = fit(o)
            if f is not None and f["aic"] < best[1]["aic"] - 1e-9:
                best, improved = (o, f), True
    if best is None:
        raise ValueError("no ARIMA order could be fitted")
    return best[1]


# --------------------------------------------------------------------------- tests

def _norm_cdf(x):
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


# MacKinnon (1994) response-surface coefficients for the constant-only Dickey-Fuller test, one regressor.
MACKINNON_C_SMALLP = (2.1659, 1.4412, 0.038269)
MACKINNON_C_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)
MACKINNON_C_TAU = {"min": -18.83, "max": 2.74, "star": -1.61}


def mackinnon_p(tau):
    """Approximate p-value of a constant-only ADF statistic."""
    if tau > MACKINNON_C_TAU["max"]:
        return 1.0
    if tau < MACKINNON_C_TAU["min"]:
        return 0.0
    coefs = MACKINNON_C_SMALLP if tau <= MACKINNON_C_TAU["star"] else MACKINNON_C_LARGEP
    return _norm_cdf(sum(c * tau ** i for i, c in enumerate(coefs)))


def adf_test(y, max_lag=None, min_points=10):
    """Augmented Dickey-Fuller with a constant, lag order by AIC on a common sample; stationary when p < 0.05."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < min_points or np.std(y) == 0:
        return {"stat": float("nan"), "p_value": float("nan"), "lags": 0, "stationary": False, "n": n}
    if max_lag is None:
        max_lag = int(math.floor(12 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(max_lag, n // 2 - 2))
    dy = np.diff(y)

    def design(k, start):
        rows = []
        for t in range(start, len(dy)):
            rows.append([1.0, y[t]] + [dy[t - i] for i in range(1, k + 1)])
        return np.array(rows), dy[start:]

    best = None
    for k in range(max_lag + 1):
        X, target = design(k, max_lag)
        if len(target) <= X.shape[1] + 1:
            continue
        beta, *_ = np.linalg.lstsq(X, target, rcond=None)
        resid = target - X @ beta
        sigma2 = resid @ resid / len(target)
        aic = len(target) * math.log(max(sigma2, 1e-300)) + 2 * X.shape[1]
        if best is None or aic < best[0]:
            best = (aic, k)
    k = best[1] if best else 0
    X, target = design(k, k)
    beta, *_ = np.linalg.lstsq(X, target, rcond=None)
    resid = target - X @ beta
    dof = len(target) - X.shape[1]
    s2 = resid @ resid / dof if dof > 0 else float("nan")
    cov = s2 * np.linalg.pinv(X.T @ X)
    stat = beta[1] / math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    p = mackinnon_p(stat) if np.isfinite(stat) else float("nan")
    return {"stat": float(stat), "p_value": float(p), "lags": k, "stationary": bool(p < 0.05), "n": n}


def _gammq(a, x):
    """Regularised upper incomplete gamma Q(a, x) (series or continued fraction)."""
    if x <= 0:
        return 1.0
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(1000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a)))
    b = x + 1 - a
    c = 1e300
    dd = 1.0 / b
    hh = dd
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2
        dd = an * dd + b
        dd = 1e-300 if abs(dd) < 1e-300 else dd
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        dd = 1.0 / dd
        delta = dd * c
        hh *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * hh


def chi2_sf(x, df):
    return _gammq(df / 2.0, x / 2.0)


def acf(x, lags):
    x = np.asarray(x, dtype=float)
    z = x - x.mean()
    den = z @ z
    return np.array([(z[:-k] @ z[k:]) / den if den > 0 else float("nan") for k in range(1, lags + 1)])


def ljung_box(resid, lags=None):
    """Ljung-Box Q at min(10, n / 2) lags (or ``lags``); passes (white noise) when p >= 0.05."""
    r = np.asarray(resid, dtype=float)
    n = len(r)
    lags = lags or max(1, min(10, n // 2))
    rho = acf(r, lags)
    q = n * (n + 2) * np.sum(rho ** 2 / (n - np.arange(1, lags + 1)))
    p = chi2_sf(float(q), lags) if np.isfinite(q) else float("nan")
    return {"q": float(q), "p_value": float(p), "lags": lags, "white": bool(p >= 0.05)}


def error_metrics(actual, predicted, train=None):
    """RMSE, MAE, sMAPE (0-200; 0 when both are 0) and MASE scaled by the naive error of the evaluated window."""
    a, f = np.asarray(actual, dtype=float), np.asarray(predicted, dtype=float)
    err = a - f
    den = np.abs(a) + np.abs(f)
    smape = float(np.mean(np.where(den == 0, 0.0, 200.0 * np.abs(err) / np.where(den == 0, 1, den))))
    ref = np.asarray(a if train is None else np.r_[train[-1:], a], dtype=float)
    naive = np.mean(np.abs(np.diff(ref))) if len(ref) > 1 else float("nan")
    return {"rmse": float(np.sqrt(np.mean(err ** 2))), "mae": float(np.mean(np.abs(err))), "smape": smape,
            "mase": float(np.mean(np.abs(err)) / naive) if naive else float("nan")}


def spread_series(df, keys):
    """Range-partition a long table by series key with an explicit partition count.

    Grouped pandas functions then run one task per partition.  Range
    partitioning gives each of a few series its own task (hashing a handful
    of keys often collides), spreads many series evenly, and the explicit
    count keeps adaptive execution from coalescing a small but
    compute-heavy series table into a single task.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartitionByRange(n, *keys)
