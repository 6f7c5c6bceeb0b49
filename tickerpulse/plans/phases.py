"""The complete run: ingest, score, label, train and forecast, each phase on what the last one left."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.prices import enrich_with_prices
from tickerpulse.operators.scoring import score_articles
from tickerpulse.plans.forecasting import forecast_daily_signals, train_sequence_model
from tickerpulse.plans.ingest import ingest_feeds
from tickerpulse.plans.scoring import updates_from_scores
from tickerpulse.plans.store import ArticleStore
from tickerpulse.plans.training import train_price_classifier, train_text_classifiers
from tickerpulse.sources.prices import latest_bars

REPORT = "position int, phase string, rows bigint"


def run_all_phases(payloads: DataFrame, store: ArticleStore, lexicon: DataFrame, aliases: DataFrame, bars: DataFrame,
                   run_dir: str, model_dir: str, as_of=None) -> DataFrame:
    """Bring the store, scores, price labels, models and forecasts up to date; one report row per phase.

    New feed entries are appended to ``store``. Then all its articles, old and new, are scored against
    one keyword vocabulary and marked processed. Everything later reads the tables written under
    ``run_dir``, a new folder: ``scored``, ``enriched``, the leaderboards and evaluations, ``forecast``
    and ``phases``, the report itself. The best models go to ``model_dir``.

    ``rows`` counts the articles appended, scored and labelled, the leaderboard rows, the sequences
    and the forecast rows. A phase with too little data has none, and the run goes on. A
    second run with the same inputs appends nothing and repeats the other figures.
    """
    spark, run_id = lexicon.sparkSession, run_dir.rstrip("/").rsplit("/", 1)[-1]
    rows = {"ingest": ingest_feeds(payloads, store, as_of, part=f"feeds-{run_id}").appended.count()}

    score_articles(store.articles(), lexicon, aliases=aliases, barrier=False).write.parquet(f"{run_dir}/scored")
    scored = spark.read.parquet(f"{run_dir}/scored")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    store.record_updates(updates_from_scores(scored, F.to_timestamp(F.lit(now))), run_id)
    rows["score"] = scored.count()

    enrich_with_prices(scored, latest_bars(bars)).write.parquet(f"{run_dir}/enriched")
    enriched = spark.read.parquet(f"{run_dir}/enriched")
    rows["label"] = enriched.where("price_label is not null").count()

    rows["train"] = (train_text_classifiers(scored, model_dir, f"{run_dir}/text-leaderboard").count()
                     + train_price_classifier(enriched, model_dir, f"{run_dir}/price-leaderboard").count())
    trained = train_sequence_model(enriched, f"{model_dir}/sequence", f"{run_dir}/sequence-evaluation").first()
    rows["sequence"] = trained["n_sequences"] or 0
    rows["forecast"] = forecast_daily_signals(scored, f"{run_dir}/forecast").count()

    report = spark.createDataFrame([(place, *row) for place, row in enumerate(rows.items(), 1)], REPORT)
    report.coalesce(1).write.json(f"{run_dir}/phases")
    return report
