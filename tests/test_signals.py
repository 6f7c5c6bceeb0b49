import random
import statistics
from datetime import date, datetime, timedelta

import pytest

from tickerpulse.operators.label_history import price_label_history
from tickerpulse.operators.prices import price_movement
from tickerpulse.operators.signals import risk_alerts, sentiment_return_lags
from tickerpulse.operators.trending import trending_keywords
from tickerpulse.sources.prices import latest_bars

BARS = "ticker string, trade_date date, close double, fetched_at timestamp"


def test_unusual_risk(spark):
    rng, first = random.Random(4), date(2024, 1, 1)
    days = {(ticker, first + timedelta(day)): (rng.choice([0.1, 0.12, 0.2, 0.9]), rng.randint(1, 9))
            for ticker in ("AAA", "BBB") for day in range(150) if rng.random() < (0.8 if ticker == "AAA" else 0.2)}
    days |= {("FLAT", first + timedelta(day)): (0.3 + (day == 9) * 0.00004 + (day == 10) * 0.01, 1) for day in range(12)}
    expected = {}
    for (ticker, day), (risk, count) in days.items():
        base = [r for (t, d), (r, _) in days.items() if t == ticker and 1 <= (day - d).days <= 30]
        if len(base) >= 5 and risk - statistics.fmean(base) > max(2 * statistics.pstdev(base), 0.00005):
            expected[ticker, day] = (risk, count, len(base), statistics.fmean(base), statistics.pstdev(base))
    daily = spark.createDataFrame([key + value for key, value in days.items()],
                                  "ticker string, date date, avg_risk double, article_count long")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in risk_alerts(daily).collect()}
    assert found == {key: pytest.approx(values, abs=0.000051) for key, values in expected.items()}
    assert {ticker for ticker, _ in expected} == {"AAA", "BBB", "FLAT"} and ("FLAT", first + timedelta(9)) not in expected
    assert risk_alerts(daily.limit(0)).count() == 0


def test_sentiment_against_returns(spark):
    rng, first = random.Random(5), date(2024, 1, 1)   # a Monday
    trading = [first + timedelta(day) for day in range(80) if day % 7 < 5]
    closes = {(ticker, day): float(rng.randint(90, 110)) for ticker in ("AAA", "BBB") for day in trading}
    closes["AAA", trading[20]] = 0.0
    articles = [(rng.choice(["AAA", "BBB", "NONE", None]), datetime(2024, 1, 1) + timedelta(hours=rng.randint(-90, 2100)),
                 rng.randint(-99, 99) / 100) for _ in range(400)] + [("BBB", None, 0.5)]
    signals = {}
    for ticker, published, sentiment in articles:
        placed = [published.date() - timedelta(back) for back in range(3)] if published else []
        placed = [day for day in placed if (ticker, day) in closes]
        if placed:
            signals.setdefault((ticker, placed[0]), []).append(sentiment)
    expected = {}
    for lag in range(-5, 6):
        pairs = {"AAA": [], "BBB": []}
        for (ticker, day), scores in signals.items():
            at = trading.index(day) + lag
            if 1 <= at < len(trading) and closes[ticker, trading[at - 1]]:
                change = closes[ticker, trading[at]] / closes[ticker, trading[at - 1]] - 1
                pairs[ticker].append((statistics.fmean(scores), change))
        pairs[None] = pairs["AAA"] + pairs["BBB"]
        expected |= {(ticker, lag): (len(found), statistics.correlation(*zip(*found))) for ticker, found in pairs.items()}
    linked = spark.createDataFrame(articles, "ticker string, published timestamp, sentiment_compound double")
    prices = spark.createDataFrame([key + (close,) for key, close in closes.items()],
                                   "ticker string, trade_date date, close double")
    found = {(row.ticker, row.lag): row for row in sentiment_return_lags(linked, prices).collect()}
    assert found.keys() == expected.keys()
    for key, (n, correlation) in expected.items():
        assert found[key].n == n and abs(found[key].correlation - correlation) < 1e-9
    # one signal, or prices that never change: no correlation
    flat = sentiment_return_lags(linked.where("ticker = 'AAA'"), prices.selectExpr("ticker", "trade_date", "5D as close"))
    assert {row.correlation for row in flat.collect()} == {None}


def test_terms_on_the_rise(spark):
    rng, words = random.Random(6), [f"term{i}" for i in range(12)]
    rows = [(str(i), " ".join(rng.choices(words, k=3)), rng.choice(["", "the Élan", "ELAN term1"]),
             datetime(2024, 1, 1) + timedelta(days=rng.choice([*range(30), *range(75, 100)]), hours=rng.randint(0, 23)))
            for i in range(300)] + [("x", "undated", "", None)]
    weeks = {}
    for _, title, summary, published in rows[:-1]:
        kept = [word for word in f"{title} {summary}".lower().split() if word != "the"]
        week = published.date() - timedelta(published.weekday())
        weeks.setdefault(week, []).append({*kept, *map(" ".join, zip(kept, kept[1:]))})
    expected = []
    for week, articles in weeks.items():
        prior = [terms for back in range(1, 5) for terms in weeks.get(week - timedelta(7 * back), [])]
        rises = []
        for term in set().union(*articles) if prior else ():
            n, before = sum(term in terms for terms in articles), sum(term in terms for terms in prior)
            rise = round(n / len(articles) - before / len(prior), 6)
            if rise > 0:
                rises.append((-rise, term, n, n / len(articles), before / len(prior)))
        expected += [(week, rank, term, n, share, before, -rise)
                     for rank, (rise, term, n, share, before) in enumerate(sorted(rises)[:10], 1)]
    articles = spark.createDataFrame(rows, "article_id string, title string, summary string, published timestamp")
    assert sorted(map(tuple, trending_keywords(articles).collect())) == sorted(expected)
    assert min(expected)[0] == date(2024, 1, 8) and date(2024, 3, 11) not in {row[0] for row in expected}


def test_labels_as_they_were_known(spark):
    rng, first = random.Random(7), date(2024, 1, 1)
    bars = []
    for ticker in ("AAA", "BBB"):
        for day in range(40):
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                bars.append((ticker, first + timedelta(day), rng.choice([None, 0.0, 100.0, 100.0, 101.0, 103.0]),
                             datetime(2024, 1, 1) + timedelta(days=day + rng.randint(0, 6))))
    prices = spark.createDataFrame(bars + bars[:9], BARS)
    pairs = spark.createDataFrame([(ticker, first + timedelta(day)) for ticker in ("AAA", "BBB", "NONE")
                                   for day in range(0, 40, 3)], "ticker string, article_date date")
    history = [tuple(row) for row in price_label_history(pairs, prices).collect()]
    for when in [datetime(2023, 12, 1), *sorted({bar[3] for bar in bars})[::6], datetime(2025, 1, 1)]:
        known = price_movement(pairs, latest_bars(prices.where(prices.fetched_at <= when))).collect()
        valid = [row[:2] + row[5:] for row in history if row[3] <= when and (row[4] is None or row[4] > when)]
        assert sorted(valid, key=str) == sorted(map(tuple, known), key=str)
    versions = {}
    for row in sorted(history, key=lambda row: row[:3]):
        versions.setdefault(row[:2], []).append(row)
    for rows in versions.values():
        assert [row[2] for row in rows] == list(range(1, len(rows) + 1))
        assert all(a[4] == b[3] and a[5:] != b[5:] for a, b in zip(rows, rows[1:])) and rows[-1][4] is None
    assert max(map(len, versions.values())) > 3
