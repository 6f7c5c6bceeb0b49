"""The forecasting job and the sequence training job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.operators import forecast as fc
from tickerpulse.operators import metrics as mt
from tickerpulse.operators import sequences as sq
from tickerpulse.operators.reports import daily_series
from tickerpulse.sources.exports import write_report
from tickerpulse.sources.folders import newest_run


#: One row per forecast point, as reports hold them.
POINTS = ("measure string, model string, step int, date date, value double, lower double, upper double, "
          "mae double, rmse double, success boolean, error string, mae_winner string, rmse_winner string")


def fit_both(inputs: DataFrame, keys=(), horizon: int = fc.HORIZON) -> DataFrame:
    return fc.fit_series(inputs, "arima", keys, horizon).unionByName(
        fc.fit_series(inputs, "seasonal", keys, horizon))


def latest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The points of the report under ``root`` that was saved last; no rows if there is none."""
    run = newest_run(spark, root, "points")
    if run is None:
        return spark.createDataFrame([], POINTS)
    return spark.read.schema(POINTS).option("mode", "FAILFAST").json(f"{run}/points")


def forecast_daily_signals(scored: DataFrame, report_dir: str, keys=(),
                           horizon: int = fc.HORIZON) -> DataFrame:
    """Daily series -> both forecasters per series -> errors, winners, points; written as JSON."""
    inputs = fc.forecast_inputs(daily_series(scored, keys), keys)
    spark = scored.sparkSession
    inputs_dir = f"{report_dir}/inputs"
    inputs.write.parquet(inputs_dir)
    inputs = spark.read.parquet(inputs_dir)
    fits_dir = f"{report_dir}/fits"
    fit_both(inputs, keys, horizon).write.parquet(fits_dir)
    fits = spark.read.parquet(fits_dir)
    points = fc.forecast_points(fits, inputs, keys)
    points_dir = f"{report_dir}/points"
    points.write.json(points_dir)
    return spark.read.schema(points.schema).json(points_dir)


def train_sequence_model(enriched: DataFrame, model_path: str | None, report_dir: str | None,
                         seed: int = 42) -> DataFrame:
    """Daily sequences -> chronological split -> model -> test metrics, one summary row."""
    spark = enriched.sparkSession
    schema = ("trained boolean, n_sequences bigint, n_train bigint, n_test bigint, "
              "classes array<string>, accuracy double, f1_weighted double")
    daily = sq.daily_label_series(enriched).persist()
    stats = daily.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("articles"), F.count(F.lit(1)).alias("days")).first()
    if stats["articles"] < sq.MIN_ARTICLES or stats["days"] < sq.MIN_DAYS:
        daily.unpersist()
        return spark.createDataFrame([(False, None, None, None, None, None, None)], schema)
    split = sq.chronological_split(sq.sliding_sequences(daily)).persist()
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    model = sq.fit_sequence_model(train, seed=seed)
    pred = model.predict(test)
    report = {r["label"]: r for r in mt.classification_report(pred, "price_label", "label").collect()}
    n_train, n_test = train.count(), test.count()
    from tickerpulse.plans.training import _round4
    row = (True, n_train + n_test, n_train, n_test, model.labels,
           _round4(report["accuracy"]["f1"]), _round4(report["weighted avg"]["f1"]))
    if model_path:
        model.save(model_path)
    out = spark.createDataFrame([row], schema)
    if report_dir:
        out.coalesce(1).write.json(report_dir)
    split.unpersist()
    daily.unpersist()
    return out


def train_shared_sequence_model(enriched: DataFrame, model_path: str | None, report_dir: str, keys=("ticker",),
                                seed: int = 42) -> DataFrame:
    """Train one next-day label model on the daily windows of every series and predict each one's latest.

    Windows stay within a series (``keys``, ``ticker`` by default), and each series is split in
    its own time order. A series with fewer than two windows takes no part. Gives one row per test
    window: the keys, ``label_date``, ``price_label``, ``predicted``, ``confidence`` and
    ``probabilities``. ``report_dir`` receives the windows, these rows and the evaluation. With too few
    labelled articles, or no series to split, there are no rows, no report and no model.
    """
    spark, keys = enriched.sparkSession, list(keys)
    known = enriched
    for key in keys:
        known = known.where(F.col(key).isNotNull())
    daily = sq.daily_label_series(known, keys)
    daily.write.parquet(f"{report_dir}/days")
    daily = spark.read.parquet(f"{report_dir}/days")
    windows = sq.sliding_sequences(daily, keys)
    several = windows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where("_n > 1").drop("_n")
    articles = daily.agg(F.sum("n")).first()[0] or 0
    if articles < sq.MIN_ARTICLES or several.isEmpty():
        return windows.select(*keys, "label_date", "price_label", F.lit(None).cast("string").alias("predicted"),
                              F.lit(None).cast("double").alias("confidence"),
                              F.lit(None).cast("map<string,double>").alias("probabilities")).where("false")
    sq.chronological_split(several, keys=keys).write.parquet(f"{report_dir}/windows")
    split = spark.read.parquet(f"{report_dir}/windows")
    model = sq.fit_sequence_model(split.where(~F.col("is_test")), seed=seed)
    if model_path:
        model.save(model_path)
    model.predict(split.where("is_test")).select(
        *keys, "label_date", "price_label", F.col("label").alias("predicted"), "confidence",
        "probabilities").write.parquet(f"{report_dir}/predictions")
    found = spark.read.parquet(f"{report_dir}/predictions")
    scores = {label: f"_score_{at}" for at, label in enumerate(model.labels)}
    scored = found.select("price_label", "predicted", *[F.col("probabilities")[label].alias(column)
                                                        for label, column in scores.items()])
    write_report(mt.evaluation(scored, "price_label", "predicted", scores, "price_label", "sequence"),
                 f"{report_dir}/evaluation")
    return found
