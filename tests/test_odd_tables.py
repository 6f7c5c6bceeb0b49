"""The queries run on tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from tickerpulse.plans import catalog

QUICK = ["sentiment_scores", "detect_sector", "risk_keywords", "score_articles", "clean_text",
         "top_keywords", "fallback_keywords", "recent_only", "unprocessed_articles",
         "validate_articles", "scan_prices", "forward_fill", "match_ticker", "price_movement",
         "collection_stats", "counts_by_source", "daily_series", "feed_items", "csv_articles",
         "parse_published", "append_new_articles", "ingest_report", "predict_requests"]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", QUICK)
def test_runs_on_odd_tables(spark, odd_dir, name):
    df = getattr(catalog, name)(spark, odd_dir)
    df.collect()


def test_keys_are_unique_on_odd_tables(spark, odd_dir):
    for name, key in [("score_articles", ["article_id"]), ("validate_articles", ["request_id"]),
                      ("csv_articles", ["file_name", "line_no"]),
                      ("append_new_articles", ["source", "title"]),
                      ("scan_prices", ["ticker", "trade_date"])]:
        df = getattr(catalog, name)(spark, odd_dir)
        assert df.groupBy(*key).count().where(F.col("count") > 1).count() == 0, name
