"""Daily label series, sliding seven-day windows and the next-day label model.

The daily tables hold one row per (key, day), so windows over a series are
small; with series keys every key is its own window partition. The sequence
model is MLlib's multilayer perceptron on the 21 standardised values of a
window: a feed-forward stand-in for a recurrent network, with the same inputs
and outputs.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, \
    MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import round_exact
from tickerpulse.operators.layout import place_for_training
from tickerpulse.operators.reports import exact_mean
from tickerpulse.sources.folders import last_version, new_version

SEQUENCE_FEATURES = ("sentiment_compound", "risk_score", "keyword_risk")
SEQ_LEN = 7
MIN_ARTICLES, MIN_DAYS = 10, 8


def daily_label_series(enriched: DataFrame, keys=()) -> DataFrame:
    rows = enriched.where(F.col("published").isNotNull() & F.col("price_label").isNotNull())
    for c in SEQUENCE_FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    return rows.groupBy(*keys, F.to_date("published").alias("date")).agg(
        *[exact_mean(c) for c in SEQUENCE_FEATURES],
        F.mode("price_label", deterministic=True).alias("price_label"),
        F.count(F.lit(1)).alias("n"))


def sliding_sequences(daily: DataFrame, keys=(), seq_len: int = SEQ_LEN) -> DataFrame:
    """Each observed day after the first ``seq_len`` with the previous ``seq_len`` days' features."""
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(-seq_len, -1)
    step = F.array(*[F.col(c).cast("double") for c in SEQUENCE_FEATURES])
    seqs = daily.select(*keys, F.col("date").alias("label_date"), "price_label",
                        F.collect_list(step).over(w).alias("steps"))
    return seqs.where(F.size("steps") == seq_len).select(*keys, "label_date", "steps",
                                                         "price_label")


def chronological_split(seqs: DataFrame, train_fraction: float = 0.8, keys=()) -> DataFrame:
    """The first floor(0.8 s) sequences of each series by label_date are train.

    The only sequence of a series is train too. Raises if either side is empty over all.
    """
    series = Window.partitionBy(*keys)
    last = F.greatest(F.lit(1), F.floor(F.round(F.count(F.lit(1)).over(series) * train_fraction, 9)))
    split = seqs.withColumn("is_test", F.row_number().over(series.orderBy("label_date")) > last)
    sides = split.agg(F.count_if("is_test").alias("test"), F.count_if(~F.col("is_test")).alias("train")).first()
    if not sides["test"] or not sides["train"]:
        raise ValueError(f"cannot split {sum(sides)} sequences into non-empty train and test sides")
    return split


def standardize(daily: DataFrame, cols=SEQUENCE_FEATURES, keys=()) -> DataFrame:
    """z = (x - mean) / population sd over each series; a zero sd divides by 1."""
    series = Window.partitionBy(*keys)

    def scaled(c):
        sd = F.stddev_pop(c).over(series)
        return ((F.col(c) - F.avg(c).over(series)) / F.when(sd > 0, sd).otherwise(1.0)).alias(f"z_{c}")
    return daily.select(*keys, "date", *[scaled(c) for c in cols])


class SequenceModel:
    """Scaler (per-feature mean and population sd from training windows), labels and MLP."""

    def __init__(self, labels, means, sds, model=None):
        self.labels, self.means, self.sds, self.model = list(labels), list(means), list(sds), model

    def _vector(self, steps_col: str = "steps"):
        flat = F.flatten(F.col(steps_col))
        scaled = F.transform(flat, lambda x, i: (x - F.get(F.array(*[F.lit(m) for m in self.means]),
                                                             i % len(self.means)))
                             / F.get(F.array(*[F.lit(s) for s in self.sds]), i % len(self.sds)))
        return array_to_vector(scaled)

    def predict(self, df: DataFrame, steps_col: str = "steps") -> DataFrame:
        labels = F.array(*[F.lit(x) for x in self.labels])
        if self.model is None:
            probs = F.array(F.lit(1.0))
            out = df.withColumn("_probs", probs)
        else:
            staged = df.withColumn("_x", self._vector(steps_col))
            out = (self.model.setFeaturesCol("_x").setProbabilityCol("_p").setPredictionCol("_pr")
                   .setRawPredictionCol("_raw").transform(staged)
                   .withColumn("_probs", vector_to_array("_p")).drop("_x", "_p", "_pr", "_raw"))
        rounded = F.transform("_probs", lambda p: round_exact(p, 4))
        best = F.array_max("_probs")
        return (out.withColumn("label", F.get(labels, F.array_position("_probs", best) - 1))
                .withColumn("confidence", round_exact(best, 4))
                .withColumn("probabilities", F.map_from_arrays(labels, rounded)).drop("_probs"))

    def save(self, path: str) -> None:
        """Save a new version under ``path``; earlier ones stay."""
        spark = SparkSession.getActiveSession()
        path = new_version(spark, path)
        meta = {"labels": self.labels, "means": self.means, "sds": self.sds,
                "has_model": self.model is not None}
        if self.model is not None:
            self.model.write().save(f"{path}/mlp")
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SequenceModel":
        """The version saved last."""
        path = last_version(spark, path)
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        model = MultilayerPerceptronClassificationModel.load(f"{path}/mlp") \
            if meta["has_model"] else None
        return cls(meta["labels"], meta["means"], meta["sds"], model)


def fit_sequence_model(train: DataFrame, seed: int = 42, hidden: int = 16,
                       max_iter: int = 200) -> SequenceModel:
    labels = sorted(r[0] for r in train.select("price_label").distinct().collect())
    k = len(SEQUENCE_FEATURES)
    flat = train.select(F.posexplode(F.flatten("steps")).alias("i", "x")) \
        .select((F.col("i") % k).alias("f"), "x")
    stats = {r["f"]: (r["m"], r["s"]) for r in flat.groupBy("f").agg(
        F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).collect()}
    means = [stats[i][0] for i in range(k)]
    sds = [stats[i][1] if stats[i][1] and stats[i][1] > 0 else 1.0 for i in range(k)]
    model = SequenceModel(labels, means, sds)
    if len(labels) < 2:
        return model
    idx = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("price_label")) - 1
    rows = place_for_training(train.withColumn("_y", idx.cast("double")).withColumn("_x", model._vector()))
    mlp = MultilayerPerceptronClassifier(featuresCol="_x", labelCol="_y",
                                         layers=[SEQ_LEN * k, hidden, len(labels)],
                                         seed=seed, maxIter=max_iter).fit(rows)
    model.model = mlp
    return model


def single_article_steps(compound="sentiment_compound", risk="risk_score", keyword="keyword_risk"):
    """A lone article as a window: its three scores repeated seven times."""
    return F.array_repeat(F.array(F.col(compound).cast("double"), F.col(risk).cast("double"),
                                  F.col(keyword).cast("double")), SEQ_LEN)
