"""Scoring of articles: sector, sentiment, risk and keywords in one projection.

Every score is a per-row expression of the article text, so scoring is a
single map-only stage over the article table; only fitting the keyword
vocabulary aggregates, and keywords never affect risk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import round_exact
from tickerpulse.functions.text import article_text
from tickerpulse.operators.keywords import KeywordModel, fit_keywords, keyword_column
from tickerpulse.operators.layout import spread
from tickerpulse.operators.risk import keyword_risk_raw, risk_struct, risk_words_hit
from tickerpulse.operators.sectors import sector_hits
from tickerpulse.operators.tickers import load_aliases, with_ticker
from tickerpulse.operators.sentiment import finish_sentiment, lexicon_map, sentiment_struct
from tickerpulse.vocab import RISK_WORDS, SECTOR_BOOST, SECTOR_KEYWORDS

SCORED_COLUMNS = (
    "article_id", "title", "source", "published", "sector", "sentiment_compound",
    "sentiment_label", "sentiment_positive", "sentiment_negative", "sentiment_neutral",
    "risk_score", "risk_label", "sentiment_risk", "keyword_risk", "keywords", "neg_keywords_hit",
)


def score_text(df: DataFrame, lexicon: DataFrame, text_col: str = "text",
               sectors=SECTOR_KEYWORDS, risk_words=RISK_WORDS, boosts=SECTOR_BOOST,
               whole_words: bool = False) -> DataFrame:
    """Add sector, sentiment_* and risk columns computed from ``text_col``.

    Three projections only: every ``withColumn`` would analyse the whole plan,
    with its large scoring expressions, once more.
    """
    lex = lexicon_map(lexicon)
    low = F.lower(F.col(text_col))
    staged = df.select("*", sector_hits(low, sectors, whole_words)["sector"].alias("_sector"),
                       risk_words_hit(low, risk_words).alias("neg_keywords_hit"),
                       finish_sentiment(sentiment_struct(F.col(text_col), lex)).alias("_sent"))
    kw_raw = keyword_risk_raw(F.size("neg_keywords_hit"), F.col(text_col))
    staged = staged.select("*", kw_raw.alias("_kw_raw"))
    staged = staged.select("*", risk_struct(F.col("_sent.compound"), F.col("_kw_raw"),
                                            F.col("_sector"), boosts).alias("_risk"))
    keep = [c for c in df.columns if c != "neg_keywords_hit"]
    return staged.select(
        *keep, F.col("_sector").alias("sector"),
        F.col("_sent.compound").alias("sentiment_compound"),
        F.col("_sent.label").alias("sentiment_label"),
        F.col("_sent.positive").alias("sentiment_positive"),
        F.col("_sent.negative").alias("sentiment_negative"),
        F.col("_sent.neutral").alias("sentiment_neutral"),
        F.col("_risk.risk_score").alias("risk_score"), F.col("_risk.risk_label").alias("risk_label"),
        F.col("_risk.sentiment_risk").alias("sentiment_risk"),
        round_exact(F.col("_kw_raw"), 4).alias("keyword_risk"), "neg_keywords_hit")


def score_articles(articles: DataFrame, lexicon: DataFrame,
                   keyword_model: KeywordModel | None = None, stop_words=None,
                   aliases=None, keep=(), barrier: bool = True,
                   whole_words: bool = False) -> DataFrame:
    """The 16-column scored table, one row per article.

    Keywords come from ``keyword_model``, by default fitted on ``articles`` as
    one corpus. Repeated (source, title) pairs are scored separately. With an
    alias table (or a loaded alias list) a ``ticker`` column is added from the
    same text, and ``keep`` names further input columns to carry along.

    ``whole_words`` keeps sector keywords and aliases from matching inside words.

    With ``barrier`` the result ends in an ``observe`` node (it counts the
    scored rows): later filters on score columns then run on the computed
    scores instead of being pushed below them, which would evaluate the
    scoring expressions a second time inside the filter.
    """
    docs = spread(articles).select("article_id", "title", "source", "published",
                                   *[c for c in keep if c not in SCORED_COLUMNS],
                                   article_text().alias("text"))
    model = keyword_model or fit_keywords(docs.select("text"), "text", stop_words)
    scored = score_text(docs, lexicon, whole_words=whole_words).withColumn("keywords", keyword_column(F.col("text"), model))
    extra = [c for c in keep if c not in SCORED_COLUMNS]
    if aliases is not None:
        alias_list = aliases if isinstance(aliases, list) else load_aliases(aliases)
        scored = with_ticker(scored, F.lower("text"), alias_list, whole_words=whole_words)
        extra.append("ticker")
    out = scored.select(*SCORED_COLUMNS, *extra)
    if barrier:
        out = out.observe(f"scored_rows_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("rows"))
    return out
