from datetime import date, datetime, timedelta
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerpulse.operators.features import build_features, drop_rare_classes, encode_labels, prepare_training_rows
from tickerpulse.operators.forecast import forecast_errors, naive_fits, seasonal_fit
from tickerpulse.operators.reports import monthly_sentiment_quartiles, sentiment_summaries


def test_features_by_hand(spark):
    row = ("1", "energy", -0.5, 0.1, 0.3, 0.6, 0.8, 0.75, None)
    scored = spark.createDataFrame([row], "article_id string, sector string, sentiment_compound double, sentiment_positive double, "
                                          "sentiment_negative double, sentiment_neutral double, risk_score double, "
                                          "sentiment_risk double, keyword_risk double")
    found = build_features(scored).first().asDict()
    flags = {name: value for name, value in found.items() if name.startswith("sector_")}
    assert len(flags) == 6 and [name for name, value in flags.items() if value] == ["sector_energy"]
    assert found["keyword_risk"] == 0.0 and found["sentiment_strength"] == 0.5
    assert found["neg_dominance"] == pytest.approx(0.2) and found["combined_risk"] == pytest.approx(0.775)


def test_rare_classes_and_too_few_rows(spark):
    def rows(pairs):
        return spark.createDataFrame([(str(i), *pair) for i, pair in enumerate(pairs)],
                                     "article_id string, risk_label string, sentiment_label string")
    # without its only "high" row, "odd" is left with a single row and goes too
    pairs = [("low", "good")] * 3 + [("high", "odd"), ("low", "odd"), (None, "good"), ("low", None)]
    assert drop_rare_classes(rows(pairs[:5]), ["risk_label", "sentiment_label"]).count() == 3
    for n, enough in ((49, False), (50, True)):
        found = prepare_training_rows(rows([("low", "good")] * n + pairs[3:])).collect()
        assert len(found) == n and {row.enough for row in found} == {enough}


def test_label_numbers(spark):
    df = spark.createDataFrame([("low", "Zed"), ("high", None), ("low", "a"), ("medium", "B")], "risk string, move string")
    found = {(row.target, row.label): row["index"] for row in encode_labels(df, ["risk", "move"]).collect()}
    assert found == {("risk", "high"): 0, ("risk", "low"): 1, ("risk", "medium"): 2,
                     ("move", "B"): 0, ("move", "Zed"): 1, ("move", "a"): 2}


def test_seasonal_forecast_continues_a_weekly_pattern():
    days = np.arange(738_000, 738_140, dtype=float)
    pattern = np.array([0.0, 1.0, 0.5, -0.5, 0.0, 2.0, -1.0])
    fit = seasonal_fit(days, pattern[days.astype(int) % 7] + 0.01 * (days - days[0]))
    ahead = np.arange(738_140, 738_147)
    assert fit["value"] == pytest.approx(pattern[ahead % 7] + 0.01 * (ahead - days[0]), abs=0.05)


def test_forecast_errors_by_hand(spark):
    rows = [("m", date(2024, 1, day), value) for day, value in ((1, 1.0), (2, 3.0), (5, 2.0))]
    inputs = spark.createDataFrame(rows, "measure string, date date, value double")
    found = forecast_errors(inputs, naive_fits(inputs)).first()
    assert (found.n, found.mae) == (2, 1.5) and found.rmse == pytest.approx(2.5 ** 0.5)


def test_monthly_quartiles_come_from_stored_summaries(spark, tmp_path):
    draw = np.random.default_rng(9)
    start = datetime(2024, 1, 1)
    rows = [("tech" if i % 50 else "health", start + timedelta(hours=float(h)), round(float(v), 2))
            for i, (h, v) in enumerate(zip(draw.random(20_000) * 24 * 60, draw.normal(size=20_000)))]
    rows += [("tech", None, 0.5), ("tech", start, None)]
    scored = spark.createDataFrame(rows, "sector string, published timestamp, sentiment_compound double")
    late = F.col("published") == rows[0][1]
    for part in (~late, late):   # one article arrives late
        sentiment_summaries(scored.where(part)).write.mode("append").parquet(f"{tmp_path}/summaries")
    stored = spark.read.parquet(f"{tmp_path}/summaries")
    found = monthly_sentiment_quartiles(stored).collect()
    assert {(row.sector, row.month) for row in found} == {(s, date(2024, m, 1)) for s in ("tech", "health") for m in (1, 2)}
    for row in found:
        values = sorted(v for s, at, v in rows if s == row.sector and at and v is not None and at.month == row.month.month)
        assert row.n == len(values)
        for share, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = [rank for rank, other in enumerate(values, 1) if other == value]
            assert min(abs(rank - ceil(share * row.n)) for rank in ranks) <= ceil(0.01 * row.n)
