"""What is kept between calls and sessions: exports, scores, models, reports, stores."""

import os
import subprocess
import sys
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerpulse.operators.features import FEATURES
from tickerpulse.operators.forecast import _css, arima_fit
from tickerpulse.operators.models import fit_classifier
from tickerpulse.operators.prices import price_movement
from tickerpulse.plans import catalog
from tickerpulse.plans.forecasting import latest_forecast
from tickerpulse.plans.store import deduplicate_articles
from tickerpulse.session import new_run_dir
from tickerpulse.sources.exports import export_scored, pick_snapshot, read_snapshot, scan_scored


def test_export_keeps_white_space_and_whole_runs(spark, small_dir):
    scored = catalog.score_articles(spark, small_dir).limit(60).withColumn(
        "source", F.concat(F.lit("  "), "source", F.lit(" "))).persist()
    root = new_run_dir(spark, "snapshots")
    export_scored(scored.repartition(6), f"{root}/first")
    export_scored(scored.limit(25).coalesce(1), f"{root}/second")
    assert scan_scored(spark, f"{root}/first").select("article_id", "source").exceptAll(
        scored.select("article_id", "source")).count() == 0
    largest, newest = (pick_snapshot(spark, root, rule).first() for rule in ("largest", "newest"))
    assert (largest.run_dir[-5:], largest.files) == ("first", 6) and newest.run_dir.endswith("second")
    assert read_snapshot(spark, root, "largest").count() == 60
    assert read_snapshot(spark, root, "newest").count() == 25


def test_new_articles_show_in_scores(spark, small_dir):
    folder = new_run_dir(spark, "growing")
    for name in ("lexicon", "ticker_aliases"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    articles = spark.read.parquet(f"{small_dir}/articles.parquet")
    articles.limit(40).write.parquet(f"{folder}/articles.parquet")
    assert catalog.score_articles(spark, folder).count() == 40
    more = articles.limit(5).withColumn("article_id", F.concat(F.lit("new"), "article_id"))
    more.write.mode("append").parquet(f"{folder}/articles.parquet")
    assert catalog.score_articles(spark, folder).count() == 45
    assert catalog.daily_series(spark, folder).agg(F.sum("article_count")).first()[0] == 45


def test_price_of_zero_affects_its_own_pair_only(spark):
    day = lambda d: datetime(2024, 1, d).date()
    closes = spark.createDataFrame([("A", day(2), 0.0), ("A", day(3), 5.0), ("B", day(2), 10.0), ("B", day(3), 11.0)],
                                   "ticker string, trade_date date, close double")
    pairs = spark.createDataFrame([("A", day(2)), ("B", day(2))], "ticker string, article_date date")
    found = {row.ticker: (row.pct_change, row.price_label) for row in price_movement(pairs, closes).collect()}
    assert found == {"A": (None, None), "B": (10.0, "bullish")}


def test_arima_searches_up_to_the_edge():
    rng = np.random.default_rng(5)
    noise = rng.standard_normal(200)
    series = np.cumsum(np.r_[0.0, noise[1:] - noise[:-1]])  # its best theta lies at -1
    fit, steps = arima_fit(series), np.diff(series)
    at = lambda phi, theta: _css(steps, np.array([phi]), np.array([theta]))[0]
    assert abs(fit["theta"]) < 1 and at(fit["phi"], fit["theta"]) <= at(fit["phi"], -0.999)


def test_forest_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(3)
    rows = [(f"a{i}", "high" if values[0] + values[1] > 1 else "low", *map(float, values))
            for i, values in enumerate(rng.random((300, len(FEATURES))))]
    data = spark.createDataFrame(rows, "article_id string, label string, " + ", ".join(f"{f} double" for f in FEATURES))
    answers = [sorted((row.article_id, row.prediction, row.confidence) for row in
                      fit_classifier("forest", data.repartition(parts), "label").predict(data).collect())
               for parts in (1, 5)]
    assert answers[0] == answers[1]


SESSION = """
import sys
from tickerpulse.session import build_session
from tickerpulse.plans import catalog
from tickerpulse.operators.models import fit_classifier
spark = build_session(master="local[2]", conf={"spark.checkpoint.dir": sys.argv[1], "spark.driver.memory": "1g"})
if sys.argv[2] == "train":
    rows = spark.createDataFrame([("up" if i % 2 else "down", float(i % 2), 1.0) for i in range(20)], "y string, a double, b double")
    fit_classifier("logistic", rows, "y", features=("a", "b")).save(catalog.model_dir(spark) + "/price_label")
else:
    price, sequence = catalog._load_models(spark)
    rows = spark.createDataFrame([(1.0, 1.0)], "a double, b double")
    print("ANSWER", price.predict(rows).first().prediction, sequence)
"""


def test_models_outlive_their_session(tmp_path):
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": here}
    for step in ("train", "predict"):
        done = subprocess.run([sys.executable, "-c", SESSION, str(tmp_path), step], env=env, capture_output=True,
                              text=True, timeout=300)
        assert done.returncode == 0, done.stderr[-2000:]
    assert "ANSWER up None" in done.stdout


def test_latest_forecast_report(spark, small_dir):
    points = catalog.latest_forecast(spark, small_dir).collect()
    assert sorted((row.measure, row.model, row.step) for row in points) == sorted(
        (measure, model, step) for measure in {row.measure for row in points}
        for model in ("arima", "seasonal") for step in range(1, 8))
    assert latest_forecast(spark, new_run_dir(spark, "nothing")).count() == 0


def test_store_keeps_first_of_each_title(spark):
    at = lambda day: datetime(2024, 1, day)
    rows = [("b", "s", "t", at(2)), ("a", "s", "t", at(2)), ("c", "s", "t", at(3)), ("d", "S", "t", at(1)), ("e", "s", None, at(1))]
    articles = spark.createDataFrame(rows, "article_id string, source string, title string, ingested_at timestamp")
    root = new_run_dir(spark, "dedup")
    kept = deduplicate_articles(articles, f"{root}/kept", f"{root}/aside")
    assert sorted(row.article_id for row in kept.collect()) == ["a", "d", "e"]
    aside = spark.read.parquet(f"{root}/aside").collect()
    assert sorted((row.article_id, row.kept_id) for row in aside) == [("b", "a"), ("c", "a")]
