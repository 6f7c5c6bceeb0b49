"""How good forecasts were: each forecaster refitted as of many past days.

A series is gathered into one row (one point a day) and fanned out into forecast origins.
Each origin holds only what was known then and the few observed days after it, so
origins are fitted independently, spread over the cluster, and nothing is joined back.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.tasks import ship_by_value
from tickerpulse.operators import forecast as fc
from tickerpulse.operators.layout import spread

MODELS = ("arima", "seasonal", "naive")
FIRST_ORIGIN, ORIGIN_EVERY = fc.MIN_POINTS, 7
_STEPS = "array<struct<model:string,step:int,value:double,lower:double,upper:double>>"


def forecast_origins(inputs: DataFrame, keys=(), horizon: int = fc.HORIZON, first: int = FIRST_ORIGIN,
                     every: int = ORIGIN_EVERY) -> DataFrame:
    """Each series as of its ``first`` point and every ``every`` points later, the last point left out.

    Gives the keys, ``measure``, ``origin``, ``known`` (the points up to the origin) and
    ``ahead`` (the observed points among which the next ``horizon`` days are).
    """
    series = (inputs.groupBy(*keys, "measure").agg(F.sort_array(F.collect_list(F.struct("date", "value"))).alias("points"))
              .where(F.size("points") > first))
    origins = F.when(F.size("points") > first, F.sequence(F.lit(first), F.size("points") - 1, F.lit(every)))
    return (series.select("*", F.explode(origins).alias("origin"))
            .select(*keys, "measure", "origin", F.slice("points", F.lit(1), F.col("origin")).alias("known"),
                    F.slice("points", F.col("origin") + 1, F.lit(horizon)).alias("ahead")))


def _forecast(model: str, days: np.ndarray, values: np.ndarray, horizon: int) -> list[tuple]:
    if model == "naive":
        return [(model, step, float(values[-1]), None, None) for step in range(1, horizon + 1)]
    try:
        found = fc.forecast_series(model, days, values, horizon)
    except Exception:  # a failed fit costs its own origin only
        return [(model, step, None, None, None) for step in range(1, horizon + 1)]
    return [(model, step + 1, *(float(found[part][step]) for part in ("value", "lower", "upper")))
            for step in range(horizon)]


def _forecasts(models, horizon: int) -> Column:
    """Every model's forecasts from the points in ``known``."""
    ship_by_value(fc)
    ship_by_value(sys.modules[__name__])
    names = ("model", "step", "value", "lower", "upper")

    def fit(days: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, row)) for model in models
                           for row in _forecast(model, np.asarray(when, dtype=float), np.asarray(known, dtype=float), horizon)]
                          for when, known in zip(days, values)], dtype=object)

    # ordinals as Python's dates count them
    days = F.transform("known", lambda point: F.unix_date(point["date"]) + 719163)
    return F.pandas_udf(fit, _STEPS)(days, F.transform("known", lambda point: point["value"]))


def backtest(inputs: DataFrame, keys=(), models=MODELS, horizon: int = fc.HORIZON) -> DataFrame:
    """Out-of-sample errors per series, model and days ahead (``step``).

    ``n`` counts the origins whose step date was observed. ``mae``, ``rmse`` and ``coverage`` (the
    share of values within the forecast's bounds) are over those with a forecast, else null.
    """
    fitted = spread(forecast_origins(inputs, keys, horizon)).select(
        *keys, "measure", "ahead", F.element_at("known", -1)["date"].alias("last"),
        F.explode(_forecasts(tuple(models), horizon)).alias("f"))
    on_day = F.filter("ahead", lambda point: point["date"] == F.date_add("last", F.col("f.step")))
    rows = fitted.select(*keys, "measure", "f.*", F.get(on_day, F.lit(0))["value"].alias("actual"))
    error = F.col("actual") - F.col("value")
    return rows.groupBy(*keys, "measure", "model", "step").agg(
        F.count("actual").alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")).alias("coverage"))
