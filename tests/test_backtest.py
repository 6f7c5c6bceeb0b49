from datetime import date, timedelta

import numpy as np
import pytest

from tickerpulse.operators.backtest import backtest, forecast_origins
from tickerpulse.operators.forecast import arima_fit, seasonal_fit


def _series(spark, values, gaps=()):
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(len(values) + len(gaps)) if i not in gaps]
    return spark.createDataFrame([("m", day, value) for day, value in zip(days, values)],
                                 "measure string, date date, value double"), days


def test_errors_equal_those_of_fits_by_hand(spark):
    draw = np.random.default_rng(5)
    values = [float(v) for v in np.cumsum(draw.normal(size=22))]
    inputs, days = _series(spark, values, gaps=(7, 14))
    found = {(row["model"], row["step"]): row for row in backtest(inputs).collect()}
    assert len(found) == 21
    errors = {key: [] for key in found}
    for origin in (5, 12, 19):
        known, when = np.array(values[:origin]), np.array([day.toordinal() for day in days[:origin]], dtype=float)
        for model, fit in (("arima", arima_fit(known)), ("seasonal", seasonal_fit(when, known)),
                           ("naive", {"value": [known[-1]] * 7})):
            for step in range(1, 8):
                day = days[origin - 1] + timedelta(days=step)
                if day in days:
                    actual = values[days.index(day)]
                    inside = model != "naive" and fit["lower"][step - 1] <= actual <= fit["upper"][step - 1]
                    errors[model, step].append((actual - fit["value"][step - 1], inside))
    for (model, step), row in found.items():
        gap = np.array([error for error, _ in errors[model, step]])
        assert row["n"] == len(gap) > 0
        assert row["mae"] == pytest.approx(np.abs(gap).mean()) and row["rmse"] == pytest.approx(np.sqrt((gap ** 2).mean()))
        assert row["coverage"] == (None if model == "naive" else pytest.approx(np.mean([i for _, i in errors[model, step]])))


def test_a_failed_fit_costs_its_own_origin(spark):
    values = [0.1, 0.3, 0.2, 0.4, 0.3, 0.5, 0.4, float("inf"), 0.5, 0.6, 0.4, 0.5, 0.7, 0.6]
    inputs, _ = _series(spark, values)
    found = {(row["model"], row["step"]): row for row in backtest(inputs, models=("arima", "naive")).collect()}
    # from the twelfth point on the infinite value is part of what the model sees
    assert found["arima", 1]["n"] == found["naive", 1]["n"] == 2
    assert found["arima", 1]["mae"] == pytest.approx(abs(0.5 - arima_fit(np.array(values[:5]))["value"][0]))
    assert found["arima", 7]["n"] == 1


def test_origins_leave_the_last_point_to_compare(spark):
    for points, origins in ((5, []), (6, [5]), (12, [5]), (13, [5, 12])):
        inputs, _ = _series(spark, [0.5] * points)
        found = forecast_origins(inputs).orderBy("origin").collect()
        assert [row["origin"] for row in found] == origins
        assert all(len(row["known"]) == row["origin"] for row in found)
    assert backtest(_series(spark, [0.5] * 5)[0]).count() == 0
