"""Values of the summary tables, worked out by hand for a few made-up articles."""

from datetime import date, datetime

import pytest

from tickerpulse.operators import reports


@pytest.fixture(scope="module")
def enriched(spark):
    # made-up scores: article, source, day, sentiment, its label, risk, its label, sector, ticker, movement
    rows = [("a1", "wire", 1, 0.5, "positive", 0.2, "low", "tech", "AAA", "bullish"),
            ("a2", "wire", 1, -0.1, "negative", 0.8, "high", "tech", "AAA", "bearish"),
            ("a3", "post", 2, 0.2, "positive", 0.5, "medium", "energy", "BBB", "bullish"),
            ("a4", "post", 2, 0.0, "neutral", 0.1, "low", None, "BBB", None),
            ("a5", "wire", 2, 0.6, "positive", 0.4, "medium", "tech", None, None),
            ("a6", "wire", None, 0.9, "positive", 0.7, "high", "tech", "AAA", "bullish")]
    rows = [(i, f"title {i}", s, day and datetime(2024, 3, day, 23, 59), *rest, 1.5)
            for i, s, day, *rest in rows]
    return spark.createDataFrame(rows, (
        "article_id string, title string, source string, published timestamp, sentiment_compound double, "
        "sentiment_label string, risk_score double, risk_label string, sector string, ticker string, "
        "price_label string, pct_change double")).persist()


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


def test_counts_and_labels(enriched):
    assert _rows(reports.counts_by_source(enriched)) == [("post", 2, 2), ("wire", 4, 1)]
    found = _rows(reports.label_distribution(enriched, ("sector", "price_label")))
    assert found == [("price_label", "bearish", 1, 0.25), ("price_label", "bullish", 3, 0.75),
                     ("sector", "energy", 1, 0.2), ("sector", "tech", 4, 0.8)]


def test_kpis(enriched):
    assert _rows(reports.overview_kpis(enriched)) == [(6, 0.35, "Positive", 0.45, 2)]
    assert _rows(reports.overview_kpis(enriched.limit(0))) == [(0, None, None, None, 0)]
    assert _rows(reports.price_kpis(enriched)) == [(6, 5, 4, 3, 1)]
    assert _rows(reports.ticker_price_kpis(enriched)) == [
        ("AAA", 3, 2, 1, 0, round(1.3 / 3, 9), round(1.7 / 3, 9)), ("BBB", 1, 1, 0, 0, 0.2, 0.5)]


def test_tickers_and_labelled_articles(enriched):
    assert _rows(reports.top_tickers(enriched)) == [(1, "AAA", 3), (2, "BBB", 1)]
    assert _rows(reports.top_tickers(enriched, k=1)) == [(1, "AAA", 3)]
    # an article without a date sorts first
    assert [row.article_id for row in reports.labelled_articles(enriched, 3).collect()] == ["a6", "a1", "a2"]


def test_daily_series(enriched):
    first, second = date(2024, 3, 1), date(2024, 3, 2)
    assert _rows(reports.daily_series(enriched)) == [
        (first, 0.2, 0.5, 2), (second, round(0.8 / 3, 9), round(1 / 3, 9), 3)]
    assert _rows(reports.daily_series(enriched, ("ticker",))) == [
        ("AAA", first, 0.2, 0.5, 2), ("BBB", second, 0.1, 0.3, 2)]


def test_sentiment_by_movement(enriched):
    bearish, bullish = _rows(reports.sentiment_by_movement(enriched))
    assert bearish == ("bearish", 1, -0.1, -0.1, -0.1, -0.1, -0.1, -0.1, -0.1, 0)
    assert bullish == ("bullish", 3, 0.2, 0.35, 0.5, 0.7, 0.9, 0.2, 0.9, 0)


def test_filters_and_exploring(enriched):
    assert _rows(reports.filter_options(enriched, ("source", "risk_label"))) == [
        ("risk_label", "high", 1), ("risk_label", "low", 2), ("risk_label", "medium", 3),
        ("source", "post", 1), ("source", "wire", 2)]
    some = reports.explore_articles(enriched, source="wire", risk_label="high")
    assert sorted(row.article_id for row in some.collect()) == ["a2", "a6"]
    assert reports.explore_articles(enriched).count() == 6


def test_collection_stats(enriched):
    store = enriched.selectExpr("source", "article_id in ('a1', 'a2') as processed", "sentiment_label", "risk_label")
    row = reports.collection_stats(store).first()
    assert (row.total, row.processed, row.unprocessed) == (6, 2, 4)
    assert row.by_source == {"wire": 4, "post": 2}
    assert row.by_sentiment_label == {"positive": 1, "negative": 1} and row.by_risk_label == {"low": 1, "high": 1}


def test_approximate_quartiles(enriched):
    found = {(row.sector, row.date): (row.n, row.q1, row.median, row.q3)
             for row in reports.sentiment_quartiles_approx(enriched).collect()}
    assert found[("tech", date(2024, 3, 1))] == (2, -0.1, -0.1, 0.5)
    assert found[("energy", date(2024, 3, 2))] == (1, 0.2, 0.2, 0.2) and len(found) == 4
