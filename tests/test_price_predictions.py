from datetime import date, datetime

import numpy as np
from pyspark.sql import functions as F

from tickerpulse.operators.features import FEATURES, build_features
from tickerpulse.operators.models import fit_classifier
from tickerpulse.operators.prices import enrich_with_prices
from tickerpulse.plans.training import evaluate_models, predict_price_moves


def _labelled(spark, n=150):
    """Made-up training rows whose label follows from one feature."""
    rows = [(f"r{i}", "up" if x[0] > 0.5 else "down", *map(float, x))
            for i, x in enumerate(np.random.default_rng(2).random((n, len(FEATURES))))]
    return spark.createDataFrame(rows, "article_id string, price_label string, " + ", ".join(f"{c} double" for c in FEATURES))


def test_articles_without_a_label_are_predicted(spark):
    model = fit_classifier("logistic", _labelled(spark), "price_label")
    rows = [("a", "T", None, 0.9, "tech"), ("b", None, None, 0.9, "tech"), ("c", "T", "up", 0.1, "tech"), ("d", None, None, None, "energy")]
    enriched = spark.createDataFrame(rows, "article_id string, ticker string, price_label string, sentiment_compound double, sector string")
    for name in ("sentiment_positive", "sentiment_negative", "sentiment_neutral", "risk_score", "sentiment_risk", "keyword_risk"):
        enriched = enriched.withColumn(name, F.lit(0.2))
    found = {row.article_id: row for row in predict_price_moves(enriched, model).collect()}
    assert {key: row.ticker for key, row in found.items()} == {"a": "T", "b": None, "d": None}
    assert found["a"].probabilities == found["b"].probabilities and found["a"].model == "logistic"
    assert (found["a"].price_movement, found["d"].price_movement) == ("up", "down")
    assert found["a"].confidence == max(found["a"].probabilities.values())
    assert [tuple(row)[2:] for row in predict_price_moves(enriched, None).collect()] == [(None,) * 4] * 3


def test_report_on_all_classifiers(spark, tmp_path):
    frames = {"price_label": _labelled(spark)}
    rows = evaluate_models(frames, f"{tmp_path}/models", f"{tmp_path}/report", kinds=("logistic", "boosted")).collect()
    assert {(row.model, row.label) for row in rows} == {(model, label) for model in ("logistic", "boosted")
                                                        for label in ("up", "down", "accuracy", "macro avg", "weighted avg")}
    for model in ("logistic", "boosted"):
        classes = {row.label: row for row in rows if row.model == model and row.confusion}
        assert all(sum(row.confusion.values()) == row.support for row in classes.values())
        assert sum(row.support for row in classes.values()) == 30
        up = classes["up"]
        assert up.recall == up.confusion.get("up", 0) / up.support
    weighted = {row.model: round(row.f1, 4) for row in rows if row.label == "weighted avg"}
    best = {row.model for row in rows if row.is_best}
    assert best == {"boosted" if weighted["boosted"] > weighted["logistic"] else "logistic"}
    report = spark.read.json(f"{tmp_path}/report").first()
    assert {report.winner} == best and report.classes == ["down", "up"] and len(report.leaderboard) == 2
    assert evaluate_models({}, f"{tmp_path}/models", f"{tmp_path}/none").count() == 0


def test_articles_get_the_move_that_followed(spark):
    scored = spark.createDataFrame([("1", datetime(2024, 1, 8, 9), "A"), ("2", datetime(2024, 1, 8, 20), "A"),
                                    ("3", datetime(2024, 1, 8), "B"), ("4", datetime(2024, 1, 8), None)],
                                   "article_id string, published timestamp, ticker string")
    closes = spark.createDataFrame([("A", date(2024, 1, 5), 100.0), ("A", date(2024, 1, 8), 50.0), ("A", date(2024, 1, 9), 51.0),
                                    ("A", date(2024, 1, 10), 52.0), ("A", date(2024, 1, 11), 53.0), ("A", date(2024, 1, 12), 99.0)],
                                   "ticker string, trade_date date, close double")
    found = {row.article_id: tuple(row)[2:] for row in enrich_with_prices(scored, closes).collect()}
    moved = ("A", 50.0, 52.0, 4.0, "bullish")
    assert found == {"1": moved, "2": moved, "3": ("B", None, None, None, None), "4": (None,) * 5}
