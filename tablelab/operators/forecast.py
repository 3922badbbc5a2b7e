"""Per-series forecasts: piecewise-linear trend plus weekly Fourier seasonality (Taylor and Letham, 2018).

Spark groups the long (series keys, date, value) table by series and fits
every series in parallel with ``applyInPandas``; a group is one series, so
its size is bounded by the length of its history, not by the table.  The
fit is a ridge regression on a fixed design (trend, changepoint hinges,
weekly sine and cosine terms).  Intervals are analytic: the residual
deviation, widened with the horizon, times the normal quantile of the level.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOURIER_ORDER = 3
CHANGEPOINTS = 15
CHANGEPOINT_RANGE = 0.8
RIDGE = 1e-2
MIN_DAYS = 14


def _design(t: np.ndarray, dow: np.ndarray, cps: np.ndarray, span: float) -> tuple[np.ndarray, np.ndarray]:
    tt = t / span
    trend = [np.ones_like(tt), tt] + [np.maximum(tt - c / span, 0.0) for c in cps]
    weekly = []
    for k in range(1, FOURIER_ORDER + 1):
        weekly += [np.sin(2 * np.pi * k * dow / 7.0), np.cos(2 * np.pi * k * dow / 7.0)]
    return np.column_stack(trend), np.column_stack(weekly) if weekly else np.zeros((len(t), 0))


def fit_series(frame: pd.DataFrame, z: float) -> pd.DataFrame:
    """Fit one series; ``frame`` has day (int days since epoch), y (float or NaN), is_future."""
    frame = frame.sort_values("day")
    obs = frame[~frame["is_future"] & frame["y"].notna()]
    day0 = obs["day"].min()
    t_obs = (obs["day"] - day0).to_numpy(dtype=float)
    span = max(t_obs.max(), 1.0)
    n_cp = min(CHANGEPOINTS, max(len(t_obs) // 3, 0))
    cps = np.quantile(t_obs[t_obs <= CHANGEPOINT_RANGE * span], np.linspace(0, 1, n_cp + 2)[1:-1]) if n_cp else \
        np.array([])
    xt, xw = _design(t_obs, obs["day"].to_numpy() % 7, cps, span)
    x = np.hstack([xt, xw])
    y = obs["y"].to_numpy(dtype=float)
    scale = max(np.abs(y).max(), 1.0)
    penalty = np.full(x.shape[1], RIDGE)
    penalty[:2] = 1e-8
    a = np.vstack([x, np.diag(np.sqrt(penalty))])
    b = np.concatenate([y / scale, np.zeros(x.shape[1])])
    beta = np.linalg.lstsq(a, b, rcond=None)[0] * scale
    resid = y - x @ beta
    sigma = float(np.sqrt(np.mean(resid ** 2))) if len(resid) else 0.0
    t_all = (frame["day"] - day0).to_numpy(dtype=float)
    at, aw = _design(t_all, frame["day"].to_numpy() % 7, cps, span)
    trend = at @ beta[:at.shape[1]]
    weekly = aw @ beta[at.shape[1]:]
    yhat = trend + weekly
    horizon = np.maximum(t_all - t_obs.max(), 0.0)
    width = z * sigma * np.sqrt(1.0 + horizon / 7.0)
    return pd.DataFrame({"day": frame["day"].to_numpy(), "is_future": frame["is_future"].to_numpy(),
                         "yhat": yhat, "yhat_lower": yhat - width, "yhat_upper": yhat + width,
                         "trend": trend, "weekly": weekly})


def forecast(frame: DataFrame, keys: Sequence[str], levels: dict[str, float], level_key: str) -> DataFrame:
    """Fit every series of ``frame`` (keys..., date, y, is_future) and return fitted and future values.

    ``levels`` maps a value of ``level_key`` to its normal quantile (for the
    interval).  Series with fewer than ``MIN_DAYS`` observed values are left out.
    """
    keys = list(keys)
    counts = frame.where(~F.col("is_future") & F.col("y").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"))
    eligible = frame.join(counts.where(F.col("__n") >= MIN_DAYS).select(*keys), keys, "left_semi")
    prepared = eligible.select(*keys, F.datediff("date", F.lit("1970-01-01")).alias("day"),
                               F.col("y").cast("double").alias("y"), "is_future")
    key_types = {f.name: f.dataType.simpleString() for f in prepared.schema.fields if f.name in keys}
    schema = ", ".join(f"{k} {key_types[k]}" for k in keys) + \
        ", day int, is_future boolean, yhat double, yhat_lower double, yhat_upper double, trend double, weekly double"

    def fit_group(key, pdf):
        z = levels[key[keys.index(level_key)]]
        out = fit_series(pdf, z)
        for i, k in enumerate(keys):
            out.insert(i, k, key[i])
        return out

    fitted = prepared.groupBy(*keys).applyInPandas(fit_group, schema)
    return fitted.withColumn("date", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day"))).drop("day")
