import math
import random

import numpy as np
from pyspark.sql import functions as F

from tickerpulse.operators.features import holdout_split, stratified_folds
from tickerpulse.operators.metrics import _cuts_up_to, classification_report, roc_auc_ovr


def test_recorded_confusion_matrix(spark):
    labels = ["bearish", "bullish", "neutral"]
    matrix = [[1, 0, 2], [2, 1, 2], [1, 2, 8]]
    rows = [(labels[i], labels[j]) for i in range(3) for j in range(3) for _ in range(matrix[i][j])]
    df = spark.createDataFrame(rows, "truth string, prediction string")
    rep = {r.label: r for r in classification_report(df).collect()}
    assert round(rep["accuracy"].f1, 4) == 0.5263
    assert round(rep["macro avg"].f1, 4) == 0.4105
    assert round(rep["weighted avg"].f1, 4) == 0.5136
    assert rep["bullish"].confusion == {"bearish": 2, "bullish": 1, "neutral": 2}
    assert rep["accuracy"].support == 19 and rep["accuracy"].confusion is None


def test_zero_denominator_gives_zero(spark):
    df = spark.createDataFrame([("a", "b"), ("a", "b")], "truth string, prediction string")
    rep = {r.label: r for r in classification_report(df).collect()}
    assert rep["a"].precision == 0.0 and rep["b"].recall == 0.0 and rep["b"].support == 0


def _auc_brute(truth, scores, cls):
    pos = [s for t, s in zip(truth, scores) if t == cls]
    neg = [s for t, s in zip(truth, scores) if t != cls]
    if not pos or not neg:
        return None
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xyz"), round(rng.random(), 1), round(rng.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "truth string, sx double, sy double")
    got = {r.label: r for r in roc_auc_ovr(df, "truth", {"x": "sx", "y": "sy"}).collect()}
    truth = [r[0] for r in rows]
    for cls, idx in (("x", 1), ("y", 2)):
        assert abs(got[cls].auc - _auc_brute(truth, [r[idx] for r in rows], cls)) < 1e-12
    assert got["z"].auc is None
    support = {c: truth.count(c) for c in "xy"}
    want = sum(got[c].auc * support[c] for c in "xy") / sum(support.values())
    assert abs(got["weighted"].auc - want) < 1e-12 and got["weighted"].support == 300


def test_holdout_is_exact_and_layout_free(spark):
    ids = spark.createDataFrame([(f"id{i:05d}",) for i in range(1237)], "article_id string")
    a = holdout_split(ids)
    assert a.where("is_test").count() == math.ceil(0.2 * 1237)
    b = holdout_split(ids.repartition(7))
    assert sorted(a.collect()) == sorted(b.collect())
    c = holdout_split(ids, seed=7)
    assert sorted(a.collect()) != sorted(c.collect())


def test_stratified_folds_balance(spark):
    rows = [(f"id{i}", "a" if i % 3 else "b") for i in range(301)]
    df = spark.createDataFrame(rows, "article_id string, label string")
    counts = {(r.label, r.fold): r["count"] for r in
              stratified_folds(df, "label").groupBy("label", "fold").count().collect()}
    for label in "ab":
        sizes = [counts.get((label, f), 0) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_models_meet_quality_and_checks(spark, small_dir):
    from tickerpulse.operators.features import FEATURES
    from tickerpulse.operators.models import fit_classifier
    rng = np.random.default_rng(0)
    # made-up rows whose label is a threshold of one feature, as the text labels are
    rows = []
    for i in range(400):
        x = rng.random(len(FEATURES))
        label = "high" if x[4] > 0.6 else "medium" if x[4] > 0.3 else "low"
        rows.append((f"r{i}", label, *[float(v) for v in x]))
    schema = "article_id string, risk_label string, " + ", ".join(f"{c} double" for c in FEATURES)
    df = spark.createDataFrame(rows, schema)
    train, test = df.where(F.col("article_id") < "r3"), df.where(F.col("article_id") >= "r3")
    for kind in ("logistic", "forest", "boosted"):
        model = fit_classifier(kind, train, "risk_label", boost_rounds=10)
        pred = model.predict(test).collect()
        for r in pred:
            assert abs(sum(r.probabilities.values()) - 1) < 1e-6
            assert r.confidence == max(r.probabilities.values())
            assert r.prediction == min(k for k, v in r.probabilities.items() if v == r.confidence)
        accuracy = sum(r.prediction == r.risk_label for r in pred) / len(pred)
        assert accuracy >= 0.8, kind


def test_evaluation_report(spark, tmp_path):
    from tickerpulse.operators.metrics import evaluation
    from tickerpulse.sources.exports import write_report
    rows = [("up", "up", 0.9, 0.1), ("up", "down", 0.4, 0.6), ("down", "down", 0.2, 0.8), ("down", "down", 0.5, 0.5)]
    df = spark.createDataFrame(rows, "truth string, prediction string, u double, d double")
    report = write_report(evaluation(df, "truth", "prediction", {"up": "u", "down": "d"}, "move", "rule"),
                          f"{tmp_path}/report").first()
    assert (report.target, report.model, report.accuracy, report.roc_auc) == ("move", "rule", 0.75, 0.75)
    down, up = report.classes
    assert (down.label, down.recall, down.support, down.auc, down.confusion) == ("down", 1.0, 2, 0.75, {"down": 2})
    assert (up.label, up.precision, up.recall, up.confusion) == ("up", 1.0, 0.5, {"up": 1, "down": 1})


def test_auc_of_many_distinct_scores(spark):
    rng = random.Random(8)
    rows = [(rng.choice("xy"), rng.random() ** 9) for _ in range(1500)]
    df = spark.createDataFrame(rows, "truth string, s double")
    got = {r.label: r.auc for r in roc_auc_ovr(df, "truth", {"x": "s"}).collect()}
    assert abs(got["x"] - _auc_brute([r[0] for r in rows], [r[1] for r in rows], "x")) < 1e-12


def test_leaderboard_saves_model_and_evaluations(spark, tmp_path):
    from tickerpulse.operators.features import FEATURES
    from tickerpulse.operators.metrics import EVALUATION
    from tickerpulse.operators.models import Classifier
    from tickerpulse.plans.training import select_best_model
    rng = np.random.default_rng(1)
    # made-up rows whose label is a threshold of one feature
    rows = [(f"r{i}", "high" if x[4] > 0.5 else "low", *map(float, x)) for i, x in enumerate(rng.random((90, len(FEATURES))))]
    data = spark.createDataFrame(rows, "article_id string, risk_label string, " + ", ".join(f"{c} double" for c in FEATURES))
    board = select_best_model(data, "risk_label", f"{tmp_path}/models", kinds=("logistic",),
                              evaluation_dir=f"{tmp_path}/evaluation").first()
    found = spark.read.schema(EVALUATION + ", fold_f1 array<double>").json(f"{tmp_path}/evaluation/risk_label").first()
    assert board.is_best and round(found.accuracy, 4) == board.accuracy and round(found.roc_auc, 4) == board.roc_auc
    assert round(sum(found.fold_f1) / 3, 4) == board.cv_mean_f1
    assert sum(sum(entry.confusion.values()) for entry in found.classes) == 18
    assert Classifier.load(spark, f"{tmp_path}/models/risk_label").labels == ["high", "low"]


def test_score_ranges_count_the_cuts_up_to_a_score(spark):
    cuts = sorted([n // 3 / 10 for n in range(254)] + [100.0])
    scores = [-1.0, 0.0, 0.05, 4.2, 8.4, 99.0, 100.0, 101.0]
    rows = spark.createDataFrame([(cuts, score) for score in scores] + [(None, 1.0), (cuts, None)], "cuts array<double>, score double")
    found = [row[0] for row in rows.select(_cuts_up_to(F.col("cuts"), F.col("score"))).collect()]
    assert found == [sum(cut <= score for cut in cuts) for score in scores] + [None, 0]
