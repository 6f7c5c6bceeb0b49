"""The scoring job: score the work queue once, write the run, mark articles processed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import article_text
from tickerpulse.operators.keywords import fit_keywords
from tickerpulse.operators.scoring import score_articles
from tickerpulse.plans.store import ArticleStore
from tickerpulse.sources.exports import export_scored


@dataclass
class ScoringRun:
    scored: DataFrame
    export: DataFrame | None
    run_id: str


def updates_from_scores(scored: DataFrame, run_time) -> DataFrame:
    return scored.select("article_id", F.lit(run_time).cast("timestamp").alias("processed_at"),
                         F.col("sentiment_compound").alias("sentiment"), "keywords", "sector",
                         "risk_score", "risk_label", "sentiment_label")


def score_new_articles(store: ArticleStore, lexicon: DataFrame, run_dir: str,
                       run_time: str | None = None) -> ScoringRun:
    """Score unprocessed articles (keywords fitted on this queue), write and mark them."""
    spark = lexicon.sparkSession
    run_id = run_dir.rstrip("/").rsplit("/", 1)[-1]
    run_time = run_time or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    queue = store.current().where(~F.coalesce(F.col("processed"), F.lit(False))) \
        .select("article_id", "title", "summary", "source", "published")
    model = fit_keywords(queue.select(article_text().alias("text")), "text")
    scored = score_articles(queue, lexicon, model, barrier=False)
    scored_dir = f"{run_dir}/scored"
    scored.write.parquet(scored_dir)
    written = spark.read.parquet(scored_dir)
    export = export_scored(written, f"{run_dir}/export")
    store.record_updates(updates_from_scores(written, F.to_timestamp(F.lit(run_time))), run_id)
    return ScoringRun(written, export, run_id)
