import math

import pytest
from pyspark.sql import functions as F

from tickerpulse.operators.risk import risk_struct
from tickerpulse.operators.scoring import score_text
from tickerpulse.operators.sectors import sector_hits
from tickerpulse.operators.sentiment import with_sentiment


def _sent(spark, lexicon, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = with_sentiment(df, lexicon).select("sentiment.*").collect()
    return [r.asDict() for r in rows]


def _compound(total):
    return round(total / math.sqrt(total * total + 15), 4)


def test_single_word_recorded_shares(spark, lexicon):
    # eight tokens, one of valence 2.3: compound 0.5106, positive 0.32, neutral 0.68
    s = _sent(spark, lexicon, ["one two three four five six seven encouraging"])[0]
    assert s == {"compound": 0.5106, "positive": 0.32, "negative": 0.0, "neutral": 0.68,
                 "label": "positive"}


def test_rules(spark, lexicon):
    texts = ["good", "not good", "very good", "slightly good", "not very good",
             "good but bad", "GOOD news today", "good!!", "good??", "good????", "", "   ",
             "(good),", "never good at all"]
    got = [s["compound"] for s in _sent(spark, lexicon, texts)]
    want = [_compound(1.9), _compound(1.9 * -0.74), _compound(1.9 + 0.293),
            _compound(1.9 - 0.293), _compound((1.9 + 0.293) * -0.74),
            _compound(1.9 * 0.5 + -2.5 * 1.5), _compound(1.9 + 0.733),
            _compound(1.9 + 2 * 0.292), _compound(1.9 + 2 * 0.18), _compound(1.9 + 0.96),
            0.0, 0.0, _compound(1.9), _compound(1.9 * -0.74)]
    assert got == want


def test_labels_at_thresholds(spark):
    from tickerpulse.operators.sentiment import _finish
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0499,), (-0.0499,)], "c double")
    raw = F.struct(F.col("c").alias("c"), F.lit(1.0).alias("p"), F.lit(0.0).alias("n"),
                   F.lit(1.0).alias("u"), F.lit(0.0).alias("e"), F.lit(1).alias("k"))
    labels = [r[0] for r in df.select(_finish(raw)["label"]).collect()]
    assert labels == ["positive", "negative", "neutral", "neutral"]


RECORDED = [  # compound, sector, hits -> sentiment_risk, keyword_risk, risk_score, label
    (0.0, "general", 0, 0.5, 0.0, 0.2, "low"),
    (0.0, "tech", 0, 0.5, 0.0, 0.2667, "low"),
    (0.0, "general", 1, 0.5, 0.2, 0.28, "low"),
    (-0.1531, "tech", 0, 0.5766, 0.0, 0.2973, "low"),
    (0.2023, "general", 0, 0.3988, 0.0, 0.1595, "low"),
    (-0.8979, "finance", 2, 0.9489, 0.4, 0.6729, "high"),
    (-0.8481, "macro", 2, 0.9241, 0.4, 0.7296, "high"),
]


def test_risk_recorded_values(spark):
    df = spark.createDataFrame([r[:3] for r in RECORDED], "c double, sector string, hits int")
    kw = F.least(F.col("hits") / 5.0, F.lit(1.0))
    out = df.select(risk_struct(F.col("c"), kw, F.col("sector")).alias("r")).collect()
    for row, rec in zip(out, RECORDED):
        assert (row.r.sentiment_risk, row.r.risk_score, row.r.risk_label) == (rec[3], rec[5], rec[6])


def test_risk_label_boundaries(spark):
    from tickerpulse.operators.risk import HIGH_RISK, MEDIUM_RISK
    assert (HIGH_RISK, MEDIUM_RISK) == (0.6, 0.3)
    # compound 0.0, keyword risk 0.25 (not reachable by hits, fine for the rule), general
    df = spark.createDataFrame([(0.0, 0.25), (-0.5, 0.125)], "c double, kw double")
    out = [r[0] for r in df.select(risk_struct(F.col("c"), F.col("kw"),
                                               F.lit("general"))["risk_label"]).collect()]
    assert out == ["medium", "medium"]


def test_sector_ties_and_substrings(spark):
    df = spark.createDataFrame([("raises rates at the fed",), ("nothing here",),
                                ("oil and gas and ai",), ("inflation",)], "t string")
    got = [tuple(r) for r in df.select(sector_hits(F.lower("t")).alias("s")).select("s.*").collect()]
    assert got == [("tech", 1), ("general", 0), ("energy", 2), ("macro", 1)]


def test_score_text_six_risk_words(spark, lexicon):
    df = spark.createDataFrame([("crash fraud debt loss fear risk",), ("",)], "text string")
    rows = score_text(df, lexicon).select("neg_keywords_hit", "keyword_risk").collect()
    assert rows[0].keyword_risk == 1.0 and len(rows[0].neg_keywords_hit) == 6
    assert rows[0].neg_keywords_hit == sorted(rows[0].neg_keywords_hit)
    assert rows[1].keyword_risk == 0.0 and rows[1].neg_keywords_hit == []


@pytest.mark.parametrize("n", [1, 4])
def test_scoring_does_not_depend_on_partitioning(spark, small_dir, n):
    from tickerpulse.operators.scoring import score_articles
    from tickerpulse.sources.tables import read_table
    arts = read_table(spark, small_dir, "articles")
    lex = read_table(spark, small_dir, "lexicon")
    base = sorted(score_articles(arts, lex).collect())
    again = sorted(score_articles(arts.repartition(n * 3), lex).collect())
    assert base == again


def test_large_lexicon_path_gives_same_scores(spark, small_dir, monkeypatch):
    from tickerpulse.operators import sentiment
    from tickerpulse.sources.tables import read_table
    arts = read_table(spark, small_dir, "articles")
    lex = read_table(spark, small_dir, "lexicon")
    small = sorted(sentiment.sentiment_scores(arts, lex).collect())
    monkeypatch.setattr(sentiment, "LITERAL_LIMIT", 10)
    large = sorted(sentiment.sentiment_scores(arts, lex).collect())
    assert small == large


def test_tokens_keep_their_entry_in_a_lexicon_of_thousands(spark, small_dir):
    from tickerpulse.operators import sentiment
    from tickerpulse.sources.tables import read_table
    arts = read_table(spark, small_dir, "articles")
    lex = read_table(spark, small_dir, "lexicon").select("token", "valence", "kind")
    # made-up tokens that no article holds
    more = spark.range(5000).selectExpr("concat('\u00fcnseen', id)", "1.5D", "'word'")
    assert (sorted(sentiment.sentiment_scores(arts, lex.union(more)).collect())
            == sorted(sentiment.sentiment_scores(arts, lex).collect()))
    known = spark.createDataFrame([("\u00fcnseen4711",), ("nothing here",)], "text string")
    found = sentiment.with_sentiment(known, lex.union(more)).select("sentiment.compound").collect()
    assert [row[0] for row in found] == [0.3612, 0.0]


def test_sectors_by_whole_words(spark):
    df = spark.createDataFrame([("raises rates at the fed",), ("ai: oil, gas",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(sector_hits(F.lower("t"), whole_words=True)["sector"]).collect()]
    assert got == ["finance", "energy", "general", "general"]


def test_each_sector_keyword_is_searched_once(spark):
    from tickerpulse.functions.text import article_text
    from tickerpulse.operators.sectors import sector_hits
    from tickerpulse.vocab import SECTOR_KEYWORDS
    articles = spark.createDataFrame([("Oil", "prices")], "title string, summary string")
    found = articles.select(sector_hits(F.lower(article_text()))["sector"].alias("sector"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Contains(") == sum(len(words) for _, words in SECTOR_KEYWORDS)
