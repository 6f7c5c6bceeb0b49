"""Text and price classifiers: logistic regression, random forest, boosted trees.

* logistic: multinomial, L2 with C = 1 (MLlib regParam = 1 / sum of weights),
  no standardisation, at most 1000 iterations, balanced class weights
  n / (k * n_class);
* forest: 100 trees, seed 42, balanced weights, sqrt feature subsets, deep trees;
  see ``operators.forest``;
* boosted: one tree per class and round, all classes grown together (100
  rounds, rate 0.1, depth 4, unweighted); see ``operators.boosting``.

Every model predicts a ``probabilities`` map over the training labels (kept in
alphabetical order); the prediction is the most probable label, ties to the
alphabetically first, and ``confidence`` its probability.
"""

from __future__ import annotations

import json
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators.boosting import BoostedTrees, fit_boosted_trees
from tickerpulse.operators.features import FEATURES, assemble
from tickerpulse.operators.forest import SAVED, Forest, fit_forest
from tickerpulse.operators.layout import place_for_training
from tickerpulse.sources.folders import last_version, new_version

MODEL_ORDER = ("logistic", "forest", "boosted")
FOREST_TREES = 100
FOREST_DEPTH = 20
BOOST_ROUNDS = 100
BOOST_RATE = 0.1
BOOST_DEPTH = 4
SEED = 42


@dataclass
class Classifier:
    """A fitted classifier: kind, label order, the MLlib model(s) and the feature columns."""
    kind: str
    labels: list
    models: list
    features: tuple = FEATURES
    meta: dict = field(default_factory=dict)

    def _probabilities(self, df: DataFrame) -> DataFrame:
        if isinstance(self.models[0], (BoostedTrees, Forest)):
            values = F.array(*[F.col(name).cast("double") for name in self.features])
            return df.withColumn("_probs", self.models[0].probabilities(values))
        out = self.models[0].setFeaturesCol("_features").setProbabilityCol("_p") \
            .setPredictionCol("_pred").setRawPredictionCol("_raw").transform(assemble(df, self.features, "_features"))
        return out.withColumn("_probs", vector_to_array("_p")).drop("_p", "_pred", "_raw", "_features")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add prediction, confidence and probabilities (label -> probability)."""
        out = self._probabilities(df)
        labels = F.array(*[F.lit(x) for x in self.labels])
        best = F.array_max("_probs")
        return (out.withColumn("probabilities", F.map_from_arrays(labels, F.col("_probs")))
                .withColumn("confidence", best)
                .withColumn("prediction", F.get(labels, F.array_position("_probs", best) - 1))
                .drop("_probs"))

    def save(self, path: str) -> None:
        """Save a new version under ``path``; earlier ones stay."""
        spark = SparkSession.getActiveSession()
        path = new_version(spark, path)
        meta = {"kind": self.kind, "labels": self.labels, "features": list(self.features), **self.meta}
        if self.kind == "boosted":
            meta["trees"] = self.models[0].as_dict()
        elif isinstance(self.models[0], Forest):
            meta["edges"] = self.models[0].edges
            spark.createDataFrame(self.models[0].as_rows(), SAVED).write.parquet(f"{path}/trees")
        else:
            self.models[0].write().save(f"{path}/model")
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """The version saved last."""
        path = last_version(spark, path)
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        if meta["kind"] == "boosted":
            model = BoostedTrees.from_dict(meta.pop("trees"))
        elif "edges" in meta:
            model = Forest.from_rows(meta.pop("edges"), spark.read.parquet(f"{path}/trees").collect())
        else:
            loader = {"logistic": LogisticRegressionModel, "forest": RandomForestClassificationModel}[meta["kind"]]
            model = loader.load(f"{path}/model")
        extra = {k: v for k, v in meta.items() if k not in ("kind", "labels", "features")}
        return cls(meta["kind"], meta["labels"], [model], tuple(meta["features"]), extra)


# at most this many MLlib fits run at once in one driver, however pools nest
MAX_CONCURRENT_FITS = 6
_FIT_SLOTS = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)


def _fit(estimator, rows):
    with _FIT_SLOTS:
        return estimator.fit(rows)


def parallel_map(fn, items, threads: int = 4) -> list:
    """Run independent Spark fits concurrently from driver threads, keeping order."""
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(threads, len(items))) as pool:
        return list(pool.map(fn, items))


def _labels(train: DataFrame, target: str) -> list:
    return sorted(r[0] for r in train.select(target).distinct().collect() if r[0] is not None)


def _indexed(train: DataFrame, target: str, labels: list) -> DataFrame:
    idx = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(target)) - 1
    return train.withColumn("_y", idx.cast("double"))


def _balanced(train: DataFrame, labels: list) -> DataFrame:
    counts = train.groupBy("_y").agg(F.count(F.lit(1)).alias("_nc"))
    total = counts.agg(F.sum("_nc")).first()[0]
    k = len(labels)
    weights = counts.select("_y", (F.lit(float(total)) / (k * F.col("_nc"))).alias("_w"))
    return train.join(F.broadcast(weights), "_y"), float(total)


def fit_classifier(kind: str, train: DataFrame, target: str, features=FEATURES,
                   boost_rounds: int = BOOST_ROUNDS, seed: int = SEED) -> Classifier:
    """Fit one model kind on rows holding the feature columns and ``target``."""
    labels = _labels(train, target)
    rows = assemble(_indexed(train, target, labels), features, "_features")
    if kind == "logistic":
        rows, total = _balanced(rows, labels)
        model = LogisticRegression(featuresCol="_features", labelCol="_y", weightCol="_w",
                                   maxIter=1000, tol=1e-4, regParam=1.0 / total,
                                   elasticNetParam=0.0,
                                   standardization=False, family="multinomial")
        model = _fit(model, place_for_training(rows))
        return Classifier(kind, labels, [model], tuple(features))
    if kind == "forest":
        with _FIT_SLOTS:
            forest = fit_forest(_indexed(train, target, labels), "_y", features, len(labels), FOREST_TREES, FOREST_DEPTH, seed)
        return Classifier(kind, labels, [forest], tuple(features))
    if kind == "boosted":
        with _FIT_SLOTS:
            trees = fit_boosted_trees(_indexed(train, target, labels), "_y", features, len(labels), boost_rounds,
                                      BOOST_RATE, BOOST_DEPTH)
        return Classifier(kind, labels, [trees], tuple(features))
    raise ValueError(f"unknown model kind {kind!r}")


def predictions(model: Classifier, rows: DataFrame, target: str, id_col: str = "article_id") -> DataFrame:
    out = model.predict(rows)
    return out.select(id_col, F.lit(target).alias("target"), "prediction", "confidence",
                      "probabilities")
