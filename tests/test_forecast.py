from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from tickerpulse.operators.forecast import (arima_fit, fit_series, forecast_inputs, forecast_rows,
                                           forecast_winner, future_dates)


def test_arima_recovers_known_coefficients():
    rng = np.random.default_rng(1)
    w, e_prev = [0.0], 0.0
    for _ in range(3000):
        e = rng.normal(0, 0.1)
        w.append(0.5 * w[-1] + e + 0.3 * e_prev)
        e_prev = e
    fit = arima_fit(np.cumsum(w))
    assert abs(fit["phi"] - 0.5) < 0.08 and abs(fit["theta"] - 0.3) < 0.08
    assert abs(fit["sigma2"] - 0.01) < 0.002
    assert np.all(fit["lower"] <= fit["value"]) and np.all(fit["value"] <= fit["upper"])


def test_constant_series_forecasts_itself():
    fit = arima_fit(np.full(10, 0.25))
    assert np.allclose(fit["value"], 0.25) and np.allclose(fit["upper"] - fit["lower"], 0)


def _daily(spark, n, start=date(2024, 1, 1), key="k", gap_every=0):
    rows, d = [], start
    for i in range(n):
        rows.append((key, d, float(np.sin(i)), 0.3 + 0.01 * i))
        d += timedelta(days=2 if gap_every and i % gap_every == 0 else 1)
    return rows


def test_short_series_skipped_and_bad_series_isolated(spark):
    rows = _daily(spark, 4, key="short") + _daily(spark, 12, key="ok", gap_every=3) \
        + [("bad", date(2024, 1, 1) + timedelta(days=i), float("nan") if i == 3 else 0.1, 0.1)
           for i in range(8)]
    daily = spark.createDataFrame(rows, "key string, date date, avg_sentiment double, "
                                        "avg_risk double")
    inputs = forecast_inputs(daily, keys=["key"])
    assert {r.key for r in inputs.select("key").distinct().collect()} == {"ok", "bad"}
    fits = fit_series(inputs, "arima", keys=["key"])
    out = forecast_rows(fits, keys=["key"]).collect()
    bad = [r for r in out if r.key == "bad" and r.measure == "avg_sentiment"]
    assert len(bad) == 7 and not any(r.success for r in bad) and bad[0].error
    good = [r for r in out if r.key == "ok"]
    assert len(good) == 14 and all(r.success and r.lower <= r.value <= r.upper for r in good)
    dates = {(r.measure, r.step): r.date for r in future_dates(inputs, keys=["key"])
             .where(F.col("key") == "ok").collect()}
    last = max(d for k, d, *_ in rows if k == "ok")
    assert [dates[("avg_risk", s)] for s in range(1, 8)] == \
        [last + timedelta(days=s) for s in range(1, 8)]


def test_winner_rules(spark):
    errors = spark.createDataFrame(
        [("m", "arima", 0.1, 0.2, True), ("m", "seasonal", 0.1, 0.3, True),
         ("n", "arima", None, None, False), ("n", "seasonal", 0.5, 0.5, True)],
        "measure string, model string, mae double, rmse double, ok boolean")
    got = {(r.measure, r.metric): r.winner for r in forecast_winner(errors).collect()}
    assert got == {("m", "mae"): "seasonal", ("m", "rmse"): "arima",
                   ("n", "mae"): "seasonal", ("n", "rmse"): "seasonal"}
