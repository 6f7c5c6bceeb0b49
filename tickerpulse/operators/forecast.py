"""Forecasts of many daily series at once: one ``applyInPandas`` group per series.

Series are (keys..., measure) groups of ``forecast_inputs``; each group is one
series of at most a few hundred daily points, fitted by a short NumPy routine
inside its task, so the work spreads over the cluster by series and no series
is ever collected to the driver. A fit that fails records its error on its own
rows and never stops the other series.

* ARIMA(1,1,1), conditional least squares on first differences, no constant
  (Box and Jenkins); bounds from the psi weights of the integrated process.
* Seasonal: ridge-penalised least squares on a linear trend with a few
  piecewise-linear changepoints and weekly Fourier terms of order 3 (after
  Taylor and Letham, 2018); bounds from the residual deviation.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.tasks import ship_by_value

HORIZON = 7
MIN_POINTS = 5
Z95 = 1.959964
FAILED_METRIC = 999.0
MEASURES = ("avg_sentiment", "avg_risk")


def forecast_inputs(daily: DataFrame, keys=(), measures=MEASURES, min_points: int = MIN_POINTS) -> DataFrame:
    """(keys, measure, date, position, value) for series with at least ``min_points`` dates."""
    keys = list(keys)
    long = daily.select(*keys, "date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures])).alias("m")).select(*keys, "m.measure", "date", "m.value")
    long = long.where(F.col("value").isNotNull())
    series = Window.partitionBy(*keys, "measure")
    ordered = series.orderBy("date")
    out = long.withColumn("position", F.row_number().over(ordered).cast("int")) \
        .withColumn("_n", F.count(F.lit(1)).over(series))
    return out.where(F.col("_n") >= min_points).select(*keys, "measure", "date", "position", "value")


def future_dates(inputs: DataFrame, keys=(), horizon: int = HORIZON) -> DataFrame:
    keys = list(keys)
    last = inputs.groupBy(*keys, "measure").agg(F.max("date").alias("_last"))
    steps = last.select(*keys, "measure", "_last",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*keys, "measure", F.col("step").cast("int").alias("step"),
                        F.date_add("_last", F.col("step")).alias("date"))


# -- per-series fits (NumPy, run inside tasks) -----------------------------------------------

def _css(w: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Sum of squared conditional residuals e_t, t >= 3, e_2 = 0, for arrays of (phi, theta)."""
    e = np.zeros_like(phi)
    sse = np.zeros_like(phi)
    for t in range(1, len(w)):
        e = w[t] - phi * w[t - 1] - theta * e
        sse = sse + e * e
    return sse


def arima_fit(y: np.ndarray, horizon: int = HORIZON):
    """phi, theta, sigma2, in-sample one-step fits and the forecast with 95% bounds."""
    y = np.asarray(y, dtype=float)
    if len(y) < 3 or not np.all(np.isfinite(y)):
        raise ValueError("series needs at least three finite points")
    w = np.diff(y)
    lim = np.nextafter(1.0, 0.0)  # the open interval's last value
    grid = np.linspace(-0.999, 0.999, 81)
    best = (0.0, 0.0)
    span = grid[1] - grid[0]
    p, q = np.meshgrid(grid, grid, indexing="ij")
    sse = _css(w, p.ravel(), q.ravel())
    i = int(np.argmin(sse))
    best = (float(p.ravel()[i]), float(q.ravel()[i]))
    for _ in range(12):
        local = np.linspace(-2 * span, 2 * span, 21)
        p, q = np.meshgrid(np.clip(best[0] + local, -lim, lim), np.clip(best[1] + local, -lim, lim),
                           indexing="ij")
        sse = _css(w, p.ravel(), q.ravel())
        i = int(np.argmin(sse))
        best = (float(p.ravel()[i]), float(q.ravel()[i]))
        span = span / 5.0
    phi, theta = best
    e = np.zeros(len(w))
    fitted = np.full(len(y), np.nan)
    for t in range(1, len(w)):
        pred_w = phi * w[t - 1] + theta * e[t - 1]
        e[t] = w[t] - pred_w
        fitted[t + 1] = y[t] + pred_w
    terms = max(len(w) - 1, 1)
    sigma2 = float(np.sum(e[1:] ** 2) / terms)
    steps = []
    w_prev, e_prev = w[-1], e[-1]
    level = y[-1]
    for h in range(1, horizon + 1):
        w_next = phi * w_prev + theta * e_prev if h == 1 else phi * w_prev
        level = level + w_next
        steps.append(level)
        w_prev, e_prev = w_next, 0.0
    psi = [1.0] + [(phi + theta) * phi ** (j - 1) for j in range(1, horizon)]
    cum = np.cumsum(psi)
    var = sigma2 * np.cumsum(cum ** 2)
    values = np.array(steps)
    half = Z95 * np.sqrt(var)
    return {"phi": phi, "theta": theta, "sigma2": sigma2, "fitted": fitted,
            "value": values, "lower": values - half, "upper": values + half}


def seasonal_fit(days: np.ndarray, y: np.ndarray, horizon: int = HORIZON, order: int = 3,
                 changepoints: int = 5, ridge: float = 1.0):
    """Trend with changepoints plus weekly Fourier terms; forecast ``horizon`` calendar days."""
    y = np.asarray(y, dtype=float)
    if len(y) < 2 or not np.all(np.isfinite(y)):
        raise ValueError("series needs at least two finite points")
    t0, span = days[0], max(days[-1] - days[0], 1)
    cps = np.quantile(days[: max(int(len(days) * 0.8), 1)], np.linspace(0, 1, changepoints + 2)[1:-1]) \
        if len(days) > changepoints + 2 else np.array([])

    def design(d):
        d = np.asarray(d, dtype=float)
        tt = (d - t0) / span
        cols = [np.ones_like(tt), tt]
        cols += [np.maximum(0.0, tt - (c - t0) / span) for c in cps]
        for k in range(1, order + 1):
            cols += [np.sin(2 * np.pi * k * d / 7.0), np.cos(2 * np.pi * k * d / 7.0)]
        return np.column_stack(cols)

    X = design(days)
    penalty = np.full(X.shape[1], ridge * 1e-3)
    penalty[0] = 0.0
    penalty[2:2 + len(cps)] = ridge
    beta = np.linalg.solve(X.T @ X + np.diag(penalty), X.T @ y)
    fitted = X @ beta
    resid = y - fitted
    sd = float(np.sqrt(np.sum(resid ** 2) / max(len(y) - 1, 1)))
    future = days[-1] + np.arange(1, horizon + 1)
    values = design(future) @ beta
    half = Z95 * sd * np.sqrt(1.0 + np.arange(1, horizon + 1) / max(len(y), 1))
    return {"fitted": fitted, "value": values, "lower": values - half, "upper": values + half}


def forecast_series(model: str, days: np.ndarray, y: np.ndarray, horizon: int = HORIZON) -> dict:
    """Fit ``model`` to one series (``days`` as ordinals) and forecast; raises when it gives no finite forecast."""
    res = arima_fit(y, horizon) if model == "arima" else seasonal_fit(days, y, horizon)
    if not all(np.all(np.isfinite(res[part])) for part in ("value", "lower", "upper")):
        raise FloatingPointError("forecast is not finite")
    return res


def _fit_schema(keys_schema) -> T.StructType:
    return T.StructType(list(keys_schema) + [
        T.StructField("measure", T.StringType()), T.StructField("model", T.StringType()),
        T.StructField("kind", T.StringType()), T.StructField("step", T.IntegerType()),
        T.StructField("date", T.DateType()), T.StructField("value", T.DoubleType()),
        T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
        T.StructField("success", T.BooleanType()), T.StructField("error", T.StringType())])


def _series_fitter(model: str, keys, horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        head = {k: pdf[k].iloc[0] for k in keys}
        measure = pdf["measure"].iloc[0]
        dates = pd.to_datetime(pdf["date"]).dt.date.tolist()
        last = dates[-1]
        future = [last + pd.Timedelta(days=h) for h in range(1, horizon + 1)]
        y = pdf["value"].to_numpy(dtype=float)
        rows = []
        try:
            ordinals = np.array([d.toordinal() for d in dates], dtype=float)
            res = forecast_series(model, ordinals, y, horizon)
            for h in range(horizon):
                rows.append({**head, "measure": measure, "model": model, "kind": "forecast",
                             "step": h + 1, "date": future[h], "value": float(res["value"][h]),
                             "lower": float(res["lower"][h]), "upper": float(res["upper"][h]),
                             "success": True, "error": None})
            for d, f in zip(dates, res["fitted"]):
                if np.isfinite(f):
                    rows.append({**head, "measure": measure, "model": model, "kind": "fitted",
                                 "step": None, "date": d, "value": float(f), "lower": None,
                                 "upper": None, "success": True, "error": None})
        except Exception as exc:  # a failed fit is recorded on its own rows
            rows = [{**head, "measure": measure, "model": model, "kind": "forecast", "step": h + 1,
                     "date": future[h], "value": None, "lower": None, "upper": None,
                     "success": False, "error": f"{type(exc).__name__}: {exc}"}
                    for h in range(horizon)]
        cols = list(keys) + ["measure", "model", "kind", "step", "date", "value", "lower", "upper",
                             "success", "error"]
        return pd.DataFrame(rows, columns=cols)
    return fit


def fit_series(inputs: DataFrame, model: str, keys=(), horizon: int = HORIZON) -> DataFrame:
    """Forecast and in-sample fitted rows (``kind``) of every series with ``model``."""
    keys = list(keys)
    key_fields = [f for f in inputs.schema.fields if f.name in keys]
    schema = _fit_schema(key_fields)
    ship_by_value(sys.modules[__name__])
    return (inputs.select(*keys, "measure", "date", "value")
            .groupBy(*keys, "measure")
            .applyInPandas(_series_fitter(model, keys, horizon), schema))


def forecast_rows(fits: DataFrame, keys=()) -> DataFrame:
    return fits.where(F.col("kind") == "forecast").select(
        *keys, "measure", "model", "step", "date", "value", "lower", "upper", "success", "error")


def naive_fits(inputs: DataFrame, keys=()) -> DataFrame:
    """The naive fit: each point's fitted value is the previous point's value."""
    w = Window.partitionBy(*keys, "measure").orderBy("date")
    return inputs.select(*keys, "measure", F.lit("naive").alias("model"), "date",
                         F.lag("value").over(w).alias("value")).where(F.col("value").isNotNull())


def forecast_errors(inputs: DataFrame, fitted: DataFrame, keys=()) -> DataFrame:
    """In-sample MAE and RMSE of fitted values against actuals, matched by date."""
    keys = list(keys)
    actual = inputs.select(*keys, "measure", "date", F.col("value").alias("actual"))
    matched = fitted.select(*keys, "measure", "model", "date", F.col("value").alias("fit")) \
        .join(actual, keys + ["measure", "date"])
    err = F.col("actual") - F.col("fit")
    return matched.groupBy(*keys, "measure", "model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"))


def model_errors(fits: DataFrame, inputs: DataFrame, keys=()) -> DataFrame:
    """Per (keys, measure, model): rounded mae and rmse, or 999 for a failed model."""
    from tickerpulse.functions.numbers import round_exact
    keys = list(keys)
    status = fits.where(F.col("kind") == "forecast").groupBy(*keys, "measure", "model") \
        .agg(F.min(F.col("success").cast("int")).alias("ok"))
    errs = forecast_errors(inputs, fits.where(F.col("kind") == "fitted"), keys)
    joined = status.join(errs, keys + ["measure", "model"], "left")
    failed = (F.col("ok") == 0) | F.col("mae").isNull()
    return joined.select(*keys, "measure", "model",
                         F.when(failed, F.lit(None)).otherwise(round_exact("mae", 4)).alias("mae"),
                         F.when(failed, F.lit(None)).otherwise(round_exact("rmse", 4)).alias("rmse"),
                         (~failed).alias("ok"))


def forecast_winner(errors: DataFrame, keys=()) -> DataFrame:
    """Per (keys, measure, metric): arima wins only when strictly lower; failed counts as 999."""
    keys = list(keys)
    metric_rows = errors.select(*keys, "measure", "model", F.explode(F.array(
        F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("v")),
        F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("v")))).alias("m"))
    pivot = metric_rows.groupBy(*keys, "measure", "m.metric").agg(
        F.coalesce(F.max(F.when(F.col("model") == "arima", F.col("m.v"))), F.lit(FAILED_METRIC))
        .alias("arima"),
        F.coalesce(F.max(F.when(F.col("model") == "seasonal", F.col("m.v"))), F.lit(FAILED_METRIC))
        .alias("seasonal"))
    return pivot.select(*keys, "measure", "metric", "arima", "seasonal",
                        F.when(F.col("arima") < F.col("seasonal"), "arima").otherwise("seasonal")
                        .alias("winner"))


def forecast_points(fits: DataFrame, inputs: DataFrame, keys=()) -> DataFrame:
    """Rounded forecast rows of both models with their errors and the measure's winners."""
    from tickerpulse.functions.numbers import round_exact
    keys = list(keys)
    errors = model_errors(fits, inputs, keys)
    winners = forecast_winner(errors, keys)
    win = winners.groupBy(*keys, "measure").agg(
        F.max(F.when(F.col("metric") == "mae", F.col("winner"))).alias("mae_winner"),
        F.max(F.when(F.col("metric") == "rmse", F.col("winner"))).alias("rmse_winner"))
    rows = forecast_rows(fits, keys)
    out = (rows.join(errors.select(*keys, "measure", "model", "mae", "rmse"),
                     keys + ["measure", "model"], "left")
           .join(win, keys + ["measure"], "left"))
    return out.select(*keys, "measure", "model", "step", "date",
                      round_exact("value", 4).alias("value"), round_exact("lower", 4).alias("lower"),
                      round_exact("upper", 4).alias("upper"), "mae", "rmse", "success", "error",
                      "mae_winner", "rmse_winner")
