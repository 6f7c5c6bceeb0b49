"""Training jobs: leaderboards of the three classifiers per target, best model saved.

The feature frame is cached once and every fit (hold-out and cross-validation)
reads it; independent fits are submitted concurrently.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import round_exact
from tickerpulse.operators import features as ft
from tickerpulse.operators import metrics as mt
from tickerpulse.operators.layout import spread
from tickerpulse.operators.models import MODEL_ORDER, Classifier, fit_classifier, parallel_map

LEADERBOARD_COLUMNS = ("target", "model", "accuracy", "f1_weighted", "roc_auc", "cv_mean_f1",
                       "cv_std_f1", "is_best")


def training_frame(scored: DataFrame, targets=("risk_label", "sentiment_label")) -> DataFrame:
    """prepare_training_rows joined to build_features (one row per usable article)."""
    rows = ft.prepare_training_rows(scored, targets)
    return rows.join(ft.build_features(scored), "article_id")


def evaluate(model: Classifier, test: DataFrame, target: str) -> dict:
    """The nested evaluation of a model on held-out rows."""
    columns = {label: f"_p_{i}" for i, label in enumerate(model.labels)}
    # the figures read the answers many times
    pred = model.predict(spread(test)).select(target, "prediction", *[
        F.col("probabilities")[label].alias(column) for label, column in columns.items()]).persist()
    found = mt.evaluation(pred, target, "prediction", columns, target, model.kind).first().asDict(recursive=True)
    pred.unpersist()
    return found


def _fold_f1(folded: DataFrame, kind: str, fold: int, target: str, seed: int,
             boost_rounds: int | None) -> float:
    train = folded.where(F.col("fold") != fold)
    test = folded.where(F.col("fold") == fold)
    extra = {} if boost_rounds is None else {"boost_rounds": boost_rounds}
    model = fit_classifier(kind, train, target, seed=seed, **extra)
    answers = model.predict(spread(test)).select(target, "prediction").persist()
    rows = mt.classification_report(answers, target, "prediction") \
        .where(F.col("label") == "weighted avg").collect()
    answers.unpersist()
    return rows[0]["f1"] if rows else 0.0


def cross_validate_scores(data: DataFrame, target: str, kinds=MODEL_ORDER, k: int = 3,
                          seed: int = 42, boost_rounds: int | None = None) -> dict:
    """kind -> list of weighted F1 over ``k`` stratified folds (fits run concurrently)."""
    folded = ft.stratified_folds(data, target, seed=seed, k=k).persist()
    jobs = [(kind, fold) for kind in kinds for fold in range(k)]
    results = parallel_map(lambda j: (j[0], j[1], _fold_f1(folded, j[0], j[1], target, seed,
                                                             boost_rounds)), jobs, threads=6)
    folded.unpersist()
    out = {kind: [0.0] * k for kind in kinds}
    for kind, fold, f1 in results:
        out[kind][fold] = f1
    return out


def _mean_std(xs):
    mean = sum(xs) / len(xs)
    return mean, math.sqrt(sum((x - mean) ** 2 for x in xs) / len(xs))


def cross_validate(data: DataFrame, target: str, kinds=MODEL_ORDER, **kw) -> DataFrame:
    scores = cross_validate_scores(data, target, kinds, **kw)
    rows = []
    for kind in kinds:
        mean, std = _mean_std(scores[kind])
        rows.append((target, kind, scores[kind], mean, std))
    return data.sparkSession.createDataFrame(
        rows, "target string, model string, fold_f1 array<double>, cv_mean_f1 double, "
              "cv_std_f1 double")


def select_best_model(data: DataFrame, target: str, model_dir: str | None = None,
                      seed: int = 42, kinds=MODEL_ORDER, evaluation_dir: str | None = None) -> DataFrame:
    """Leaderboard of the models for ``target``; the best is saved under ``model_dir/target``.

    The full evaluation of each model, confusion matrix and fold scores included, goes to
    ``evaluation_dir/target`` as JSON.
    """
    data = data.persist()
    split = ft.holdout_split(data, seed=seed).persist()
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))

    folded = ft.stratified_folds(data, target, seed=seed, k=3).persist()

    def run(job):
        kind, fold = job
        if fold is None:     # the hold-out fit
            model = fit_classifier(kind, train, target, seed=seed)
            return job, (model, evaluate(model, test, target))
        return job, _fold_f1(folded, kind, fold, target, seed, None)

    # hold-out and cross-validation fits are independent: submit them all at once
    jobs = [(kind, None) for kind in kinds] + [(kind, f) for kind in kinds for f in range(3)]
    done = dict(parallel_map(run, jobs, threads=6))
    folded.unpersist()
    fitted = [(kind,) + done[(kind, None)] for kind in kinds]
    cv = {kind: [done[(kind, f)] for f in range(3)] for kind in kinds}
    rows = []
    for kind, _model, sc in fitted:
        mean, std = _mean_std(cv[kind])
        rows.append([target, kind, sc["accuracy"], sc["f1_weighted"], sc["roc_auc"], mean, std])
    rounded = [[r[0], r[1]] + [None if v is None else _round4(v) for v in r[2:]] for r in rows]
    best = max(range(len(rounded)), key=lambda i: (rounded[i][3], -i))
    if model_dir:
        fitted[best][1].save(f"{model_dir.rstrip('/')}/{target}")
    if evaluation_dir:
        data.sparkSession.createDataFrame([found | {"fold_f1": cv[kind]} for kind, _model, found in fitted],
                                          mt.EVALUATION + ", fold_f1 array<double>") \
            .coalesce(1).write.json(f"{evaluation_dir}/{target}")
    split.unpersist()
    data.unpersist()
    out = [tuple(r) + (i == best,) for i, r in enumerate(rounded)]
    return data.sparkSession.createDataFrame(
        out, "target string, model string, accuracy double, f1_weighted double, roc_auc double, "
             "cv_mean_f1 double, cv_std_f1 double, is_best boolean")


def _round4(v: float) -> float:
    from decimal import ROUND_HALF_EVEN, Decimal
    return float(Decimal(v).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN))


def train_text_classifiers(scored: DataFrame, model_dir: str, report_dir: str,
                           targets=("risk_label", "sentiment_label")) -> DataFrame:
    """Leaderboards for the text labels; a target under 50 usable rows is skipped."""
    data = training_frame(scored, targets).persist()
    boards = []
    if data.where(F.col("enough")).limit(1).count() > 0:
        for target in targets:
            boards.append(select_best_model(data.drop("enough"), target, model_dir,
                                            evaluation_dir=f"{report_dir}-evaluation"))
    data.unpersist()
    return _write_board(scored, boards, report_dir)


def price_training_frame(enriched: DataFrame) -> DataFrame:
    rows = enriched.where(F.col("price_label").isNotNull())
    for c in ft.SCORE_FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    kept = ft.drop_rare_classes(rows.select("article_id", "price_label"), ["price_label"])
    return kept.join(ft.build_features(rows), "article_id")


def train_price_classifier(enriched: DataFrame, model_dir: str, report_dir: str) -> DataFrame:
    data = price_training_frame(enriched).persist()
    boards = []
    if data.count() >= ft.MIN_PRICE_ROWS:
        boards.append(select_best_model(data, "price_label", model_dir,
                                        evaluation_dir=f"{report_dir}-evaluation"))
    data.unpersist()
    return _write_board(enriched, boards, report_dir)


def evaluate_models(frames: dict[str, DataFrame], model_dir: str, report_dir: str, seed: int = 42,
                    kinds=MODEL_ORDER) -> DataFrame:
    """Train every classifier for every target and report how each does on the test side.

    ``frames`` has the training rows per target. Gives one row per target, model and class,
    with ``accuracy``, ``macro avg`` and ``weighted avg`` rows, and marks each target's
    winner, which is saved under ``model_dir``. ``report_dir`` gets one nested JSON row per target.
    """
    spark, rows, reports = SparkSession.active(), [], []
    for target, data in frames.items():
        split = ft.holdout_split(data, seed=seed).persist()
        train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))

        def run(kind, train=train, test=test, target=target):
            model = fit_classifier(kind, train, target, seed=seed)
            answers = model.predict(spread(test)).select(target, "prediction").persist()
            found = mt.classification_report(answers, target, "prediction").collect()
            answers.unpersist()
            return model, [row.asDict() for row in found]

        fitted = dict(zip(kinds, parallel_map(run, kinds)))
        split.unpersist()
        f1 = {kind: next(_round4(row["f1"]) for row in found if row["label"] == "weighted avg" and row["confusion"] is None)
              for kind, (_model, found) in fitted.items()}
        best = max(kinds, key=lambda kind: (f1[kind], -kinds.index(kind)))
        fitted[best][0].save(f"{model_dir.rstrip('/')}/{target}")
        for kind in kinds:
            rows += [{"target": target, "model": kind, "is_best": kind == best, **row} for row in fitted[kind][1]]
        reports.append({"target": target, "classes": fitted[best][0].labels, "winner": best, "leaderboard": [
            {"model": kind, "f1_weighted": f1[kind], "figures": fitted[kind][1]} for kind in kinds]})
    figures = ("label: string, precision: double, recall: double, f1: double, support: bigint, "
               "confusion: map<string,bigint>")
    nested = ("struct<target: string, classes: array<string>, winner: string, leaderboard: "
              f"array<struct<model: string, f1_weighted: double, figures: array<struct<{figures}>>>>>")
    spark.createDataFrame(reports, nested).coalesce(1).write.json(report_dir)
    return spark.createDataFrame(rows, f"struct<target: string, model: string, {figures}, is_best: boolean>")


def text_training_frames(scored: DataFrame, targets=("risk_label", "sentiment_label")) -> dict[str, DataFrame]:
    """The training rows of each text target; none if there are too few."""
    data = training_frame(scored, targets)
    return {} if data.where("enough").isEmpty() else {target: data.drop("enough") for target in targets}


def price_training_frames(enriched: DataFrame) -> dict[str, DataFrame]:
    """The training rows of the price target; none if there are too few."""
    data = price_training_frame(enriched)
    return {"price_label": data} if data.count() >= ft.MIN_PRICE_ROWS else {}


def predict_price_moves(enriched: DataFrame, model: Classifier | None) -> DataFrame:
    """The likely price move of every article without a price label, and the kind of model that says so.

    Without a model the four answers are null.
    """
    open_rows = enriched.where(F.col("price_label").isNull())
    if model is None:
        return open_rows.select("article_id", "ticker", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("model", "string"), ("price_movement", "string"), ("confidence", "double"), ("probabilities", "map<string,double>"))])
    answers = model.predict(ft.build_features(open_rows, keep=("article_id", "ticker")))
    return answers.select("article_id", "ticker", F.lit(model.kind).alias("model"), F.col("prediction").alias("price_movement"),
                          round_exact("confidence", 4).alias("confidence"),
                          F.transform_values("probabilities", lambda _, share: round_exact(share, 4)).alias("probabilities"))


def _write_board(any_df: DataFrame, boards, report_dir: str) -> DataFrame:
    spark = any_df.sparkSession
    if boards:
        board = boards[0]
        for b in boards[1:]:
            board = board.unionByName(b)
    else:
        board = spark.createDataFrame(
            [], "target string, model string, accuracy double, f1_weighted double, "
                "roc_auc double, cv_mean_f1 double, cv_std_f1 double, is_best boolean")
    board.coalesce(1).write.json(report_dir)
    return spark.read.schema(board.schema).json(report_dir)


__all__ = ["training_frame", "cross_validate", "select_best_model", "train_text_classifiers",
           "train_price_classifier", "round_exact"]
