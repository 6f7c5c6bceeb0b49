from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tickerpulse.operators.articles import recent_only, validate_requests
from tickerpulse.operators.sequences import SequenceModel, chronological_split, daily_label_series, \
    sliding_sequences, standardize
from tickerpulse.plans.forecasting import train_shared_sequence_model


def test_title_lengths(spark):
    rows = [(1, "abcd"), (2, "abcde"), (3, "  abcd  "), (4, None), (5, "   "), (6, "Électra"),
            (2, "abcde")]
    df = spark.createDataFrame([(i, datetime(2025, 1, 1), t, None) for i, t in rows],
                               "request_id bigint, received_at timestamp, title string, "
                               "summary string")
    got = {r.request_id: (r.valid, r.reason) for r in validate_requests(df).collect()}
    assert got == {1: (False, "title_short"), 2: (True, None), 3: (False, "title_short"),
                   4: (False, "title_missing"), 5: (False, "title_missing"), 6: (True, None)}


def test_exactly_thirty_days_is_recent(spark):
    as_of = datetime(2025, 7, 1)
    edge = as_of - timedelta(days=30)
    rows = [("kept", edge), ("dropped", edge - timedelta(microseconds=1)),
            ("future", as_of + timedelta(days=3))]
    df = spark.createDataFrame([(i, "title", "src", p) for i, p in rows],
                               "article_id string, title string, source string, published timestamp")
    assert {r.article_id for r in recent_only(df).collect()} == {"kept", "future"}


def _enriched(spark, days, labels=None):
    rows, d = [], datetime(2024, 1, 1)
    for i in range(days):
        d = d + timedelta(days=2 if i % 3 == 0 else 1)      # observed days with gaps
        for j, label in enumerate((labels or {}).get(i, ["bullish"])):
            rows.append((f"a{i}-{j}", d, label, 0.1 * i, 0.2, 0.0))
    return spark.createDataFrame(rows, "article_id string, published timestamp, price_label string, "
                                       "sentiment_compound double, risk_score double, "
                                       "keyword_risk double")


def test_sequences_need_eight_observed_days(spark):
    assert sliding_sequences(daily_label_series(_enriched(spark, 7))).count() == 0
    seqs = sliding_sequences(daily_label_series(_enriched(spark, 8))).collect()
    assert len(seqs) == 1 and len(seqs[0].steps) == 7
    assert all(abs(s[0] - 0.1 * i) < 1e-12 for i, s in enumerate(seqs[0].steps))


def test_tied_daily_label_goes_alphabetical(spark):
    daily = daily_label_series(_enriched(spark, 1, {0: ["neutral", "bearish", "neutral",
                                                        "bearish"]})).first()
    assert daily.price_label == "bearish" and daily.n == 4


def test_chronological_split_and_failure(spark):
    seqs = sliding_sequences(daily_label_series(_enriched(spark, 20)))
    split = chronological_split(seqs).orderBy("label_date").collect()
    n_train = sum(not r.is_test for r in split)
    assert n_train == int(0.8 * len(split))
    assert all(not r.is_test for r in split[:n_train]) and all(r.is_test for r in split[n_train:])
    one = sliding_sequences(daily_label_series(_enriched(spark, 8)))
    try:
        chronological_split(one)
        raised = False
    except ValueError:
        raised = True
    assert raised


def test_each_series_is_split_in_its_own_time_order(spark):
    rows = [(key, date(2024, 1, 1) + timedelta(days=i + shift), "bullish", [[0.0]])
            for key, n, shift in (("A", 10, 0), ("B", 5, 100), ("C", 1, 50)) for i in range(n)]
    seqs = spark.createDataFrame(rows, "ticker string, label_date date, price_label string, steps array<array<double>>")
    split = chronological_split(seqs, keys=["ticker"]).orderBy("label_date").collect()
    sides = {key: [r.is_test for r in split if r.ticker == key] for key in "ABC"}
    assert sides == {"A": [False] * 8 + [True] * 2, "B": [False] * 4 + [True], "C": [False]}


def test_one_sequence_model_for_all_tickers(spark, tmp_path):
    labels = {i: ["bullish" if i % 2 else "bearish"] for i in range(18)}

    def series(ticker, days):
        return _enriched(spark, days, labels).withColumn("ticker", F.lit(ticker).cast("string"))

    # 11, 2 and 1 windows of seven days each, then articles without a ticker
    every = series("A", 18).union(series("B", 9)).union(series("C", 8)).union(series(None, 18))
    found = train_shared_sequence_model(every, f"{tmp_path}/model", f"{tmp_path}/report").collect()
    dates = [row.published.date() for row in _enriched(spark, 18).orderBy("published").collect()]
    latest = [("A", day) for day in dates[15:18]] + [("B", dates[8])]
    assert sorted((row.ticker, row.label_date) for row in found) == latest
    for row in found:
        assert row.price_label == labels[dates.index(row.label_date)][0]
        assert set(row.probabilities) == {"bearish", "bullish"} and abs(sum(row.probabilities.values()) - 1) < 1e-3
        assert row.confidence == row.probabilities[row.predicted] == max(row.probabilities.values())
    report = spark.read.json(f"{tmp_path}/report/evaluation").first()
    right = sum(row.predicted == row.price_label for row in found)
    assert report.accuracy == right / 4 and sum(c.support for c in report.classes) == 4
    assert SequenceModel.load(spark, f"{tmp_path}/model").labels == ["bearish", "bullish"]


def test_too_little_data_trains_no_sequence_model(spark, tmp_path):
    for name, days in (("few", 8), ("none", 0)):
        rows = _enriched(spark, days).withColumn("ticker", F.lit("A"))
        assert train_shared_sequence_model(rows, f"{tmp_path}/{name}-model", f"{tmp_path}/{name}").count() == 0
        assert not (tmp_path / f"{name}-model").exists()


def test_standardized_series(spark):
    days = [("A", date(2024, 1, d), float(d), 1.0, 0.0) for d in (1, 2, 3)] + [("B", date(2024, 1, 1), 9.0, 1.0, 0.0)]
    daily = spark.createDataFrame(days, "ticker string, date date, sentiment_compound double, risk_score double, "
                                        "keyword_risk double")
    found = {(r.ticker, r.date.day): (round(r.z_sentiment_compound, 4), r.z_risk_score)
             for r in standardize(daily, keys=["ticker"]).collect()}
    assert found == {("A", 1): (-1.2247, 0.0), ("A", 2): (0.0, 0.0), ("A", 3): (1.2247, 0.0), ("B", 1): (0.0, 0.0)}
