import os
from datetime import datetime

from pyspark.sql import functions as F

from tickerpulse.plans.scoring import score_new_articles
from tickerpulse.plans.store import ArticleStore, overlay
from tickerpulse.session import new_run_dir
from tickerpulse.sources.exports import export_scored, scan_scored
from tickerpulse.sources.tables import read_table, table_path


def test_scoring_run_marks_processed_and_rerun_scores_nothing(spark, small_dir):
    store = ArticleStore(spark, new_run_dir(spark, "test-scoring-store"),
                         base=table_path(small_dir, "articles"))
    lexicon = read_table(spark, small_dir, "lexicon")
    queue = store.articles().where(~F.col("processed")).count()
    first = score_new_articles(store, lexicon, new_run_dir(spark, "test-scoring-run"))
    assert first.scored.count() == queue > 0
    current = store.current()
    assert current.count() == store.articles().count()
    assert current.where(~F.col("processed")).count() == 0
    updated = current.join(first.scored.select("article_id", "sentiment_compound"), "article_id")
    assert updated.where(F.col("sentiment") != F.col("sentiment_compound")).count() == 0
    assert updated.where(F.col("sector").isNull()).count() == 0
    second = score_new_articles(store, lexicon, new_run_dir(spark, "test-scoring-run"))
    assert second.scored.count() == 0


def test_overlay_ignores_unknown_ids(spark, small_dir):
    stored = read_table(spark, small_dir, "articles")
    updates = spark.createDataFrame(
        [("no-such-id", datetime(2025, 1, 1), 0.5, ["x"], "tech", 0.1, "low", "positive")],
        "article_id string, processed_at timestamp, sentiment double, keywords array<string>, "
        "sector string, risk_score double, risk_label string, sentiment_label string")
    out = overlay(stored, updates)
    assert out.count() == stored.count()
    assert out.where(F.col("sector").isNotNull()).count() == 0


def test_export_round_trip_keeps_awkward_titles(spark, lexicon):
    from tickerpulse.operators.scoring import score_articles
    # made-up articles with commas, quotes, line breaks and empty lists
    rows = [("a1", 'Valtrix, "the" firm\nwins', "good news, very good", "wire",
             datetime(2025, 1, 2, 3, 4, 5, 678901)),
            ("a2", "Plain title here", "", "wire", datetime(2025, 1, 3))]
    arts = spark.createDataFrame(rows, "article_id string, title string, summary string, "
                                       "source string, published timestamp")
    scored = score_articles(arts, lexicon)
    path = new_run_dir(spark, "test-export")
    export_scored(scored, path)
    back = scan_scored(spark, path)
    assert sorted(back.collect()) == sorted(scored.collect())
