"""Explicit schemas of the stored and landed tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, B, TS, DT, I = (T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(),
                         T.TimestampType(), T.DateType(), T.IntegerType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ARTICLES = _struct(("article_id", S), ("title", S), ("summary", S), ("source", S), ("link", S),
                   ("published", TS), ("ingested_at", TS), ("processed", B),
                   ("processed_at", TS), ("sentiment", D), ("keywords", T.ArrayType(S)),
                   ("tags", T.ArrayType(S)))

FEED_PAYLOADS = _struct(("payload_id", L), ("source", S), ("feed_url", S), ("fetched_at", TS),
                        ("xml", S))

CSV_ROWS = _struct(("file_name", S), ("line_no", L), ("header", S), ("title", S), ("summary", S),
                   ("description", S), ("content", S), ("published", S), ("publishedAt", S),
                   ("date", S), ("link", S), ("url", S), ("source", S))

PREDICT_REQUESTS = _struct(("request_id", L), ("received_at", TS), ("title", S), ("summary", S))

PRICE_BARS = _struct(("ticker", S), ("trade_date", DT), ("open", D), ("high", D), ("low", D),
                     ("close", D), ("volume", L), ("fetched_at", TS))

TICKER_ALIASES = _struct(("priority", I), ("alias", S), ("ticker", S))

LEXICON = _struct(("token", S), ("valence", D), ("kind", S))

SCORED = _struct(("article_id", S), ("title", S), ("source", S), ("published", TS), ("sector", S),
                 ("sentiment_compound", D), ("sentiment_label", S), ("sentiment_positive", D),
                 ("sentiment_negative", D), ("sentiment_neutral", D), ("risk_score", D),
                 ("risk_label", S), ("sentiment_risk", D), ("keyword_risk", D),
                 ("keywords", T.ArrayType(S)), ("neg_keywords_hit", T.ArrayType(S)))

# The CSV export: the scored layout with both lists pipe-joined.
SCORED_EXPORT = T.StructType([
    T.StructField(f.name, S if f.name in ("keywords", "neg_keywords_hit") else f.dataType, True)
    for f in SCORED.fields])

TABLES = {
    "articles": ARTICLES,
    "feed_payloads": FEED_PAYLOADS,
    "csv_rows": CSV_ROWS,
    "predict_requests": PREDICT_REQUESTS,
    "price_bars": PRICE_BARS,
    "ticker_aliases": TICKER_ALIASES,
    "lexicon": LEXICON,
}
