"""Risk words, keyword risk and the combined risk score with its label.

sentiment_risk = (1 - compound) / 2; keyword_risk = min(hits / 5, 1);
risk_score = min(0.4 * sentiment_risk + 0.4 * keyword_risk + 0.2 * boost / 0.15, 1)
from the unrounded terms, where boost depends on the sector. Published values
are rounded to 4 places on their exact binary value. Labels: high at 0.6 or
more, medium at 0.3 or more, else low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.binding import let
from tickerpulse.functions.numbers import round_exact
from tickerpulse.functions.text import article_text, has_text
from tickerpulse.operators.layout import fence, spread
from tickerpulse.vocab import RISK_WORDS, SECTOR_BOOST

KEYWORD_SATURATION = 5
SENTIMENT_WEIGHT, KEYWORD_WEIGHT, SECTOR_WEIGHT = 0.4, 0.4, 0.2
MAX_BOOST = 0.15
HIGH_RISK, MEDIUM_RISK = 0.6, 0.3


def risk_words_hit(lower_text: Column, words=RISK_WORDS) -> Column:
    """Sorted distinct risk words found as substrings of a lower-cased text."""
    ordered = sorted(set(words))
    return let(lower_text, lambda low: F.array_compact(F.array(*[
        F.when(F.contains(low, F.lit(w)), F.lit(w)) for w in ordered])))


def keyword_risk_raw(hit_count: Column, text: Column | None = None) -> Column:
    raw = F.least(hit_count / F.lit(float(KEYWORD_SATURATION)), F.lit(1.0))
    if text is None:
        return raw
    return F.when(has_text(text), raw).otherwise(F.lit(0.0))


def sector_boost(sector: Column, boosts=SECTOR_BOOST) -> Column:
    expr = None
    for name, value in boosts.items():
        expr = (F.when(sector == name, F.lit(value)) if expr is None
                else expr.when(sector == name, F.lit(value)))
    return expr.otherwise(F.lit(0.0))


def risk_struct(compound: Column, keyword_risk: Column, sector: Column,
                boosts=SECTOR_BOOST) -> Column:
    """Struct(sentiment_risk, risk_score, risk_label) from compound, raw keyword risk, sector."""
    sentiment_risk = (F.lit(1.0) - compound) / F.lit(2.0)
    score = F.least(F.lit(SENTIMENT_WEIGHT) * sentiment_risk
                    + F.lit(KEYWORD_WEIGHT) * keyword_risk
                    + F.lit(SECTOR_WEIGHT) * (sector_boost(sector, boosts) / F.lit(MAX_BOOST)),
                    F.lit(1.0))
    rounded = round_exact(score, 4)
    label = (F.when(rounded >= HIGH_RISK, "high").when(rounded >= MEDIUM_RISK, "medium")
             .otherwise("low"))
    return F.struct(round_exact(sentiment_risk, 4).alias("sentiment_risk"),
                    rounded.alias("risk_score"), label.alias("risk_label"))


def risk_keywords(articles: DataFrame, words=RISK_WORDS) -> DataFrame:
    """Per article: risk words hit, their count and the keyword risk."""
    staged = spread(articles).select("article_id", article_text().alias("text"))
    hits = fence(staged.withColumn("neg_keywords_hit", risk_words_hit(F.lower("text"), words)),
                 "risk_words")
    return hits.select(
        "article_id", "neg_keywords_hit",
        F.size("neg_keywords_hit").cast("int").alias("hit_count"),
        round_exact(keyword_risk_raw(F.size("neg_keywords_hit"), F.col("text")), 4)
        .alias("keyword_risk"))
