"""The price move that followed an article: as-of and range joins as equi-joins.

Articles are reduced to distinct (ticker, article date) pairs first, so each
pair is priced once however many articles share it. Each pair is expanded to
the handful of calendar days its windows can touch (two days back, up to
``days + 4`` ahead) and equi-joined to the corrected closes on
(ticker, trade_date); no range or cartesian join is needed. Both sides grow
only with tickers times days, and adaptive execution broadcasts the smaller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import round_exact

LOOKBACK_DAYS = 2
DEFAULT_DAYS = 3
MOVE_THRESHOLD = 1.0


def article_pairs(linked: DataFrame) -> DataFrame:
    """Distinct (ticker, article_date) of articles with a ticker."""
    return (linked.where(F.col("ticker").isNotNull() & F.col("published").isNotNull())
            .select("ticker", F.to_date("published").alias("article_date")).distinct())


def _window_closes(pairs: DataFrame, closes: DataFrame, days: int) -> DataFrame:
    offsets = F.sequence(F.lit(-LOOKBACK_DAYS), F.lit(days + 4))
    expanded = pairs.select("ticker", "article_date", F.explode(offsets).alias("offset"))
    expanded = expanded.withColumn("trade_date", F.date_add("article_date", F.col("offset")))
    return expanded.join(closes.select("ticker", "trade_date", "close"),
                         ["ticker", "trade_date"], "inner")


def price_window(pairs: DataFrame, closes: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per pair: unrounded before close and date, mean of the first ``days`` later closes."""
    hits = _window_closes(pairs, closes, days)
    agg = hits.groupBy("ticker", "article_date").agg(
        F.max_by(F.when(F.col("offset") <= 0, F.struct("trade_date", "close")),
                 F.when(F.col("offset") <= 0, F.col("trade_date"))).alias("b"),
        F.array_sort(F.collect_list(F.when(F.col("offset") > 0, F.struct("trade_date", "close"))))
        .alias("a"))
    first = F.slice(F.col("a"), 1, days)
    n_after = F.size(first)
    total = F.aggregate(first, F.lit(0.0), lambda acc, x: acc + x["close"])
    with_keys = pairs.join(agg, ["ticker", "article_date"], "left")
    return with_keys.select(
        "ticker", "article_date",
        F.col("b.trade_date").alias("before_date"), F.col("b.close").alias("before"),
        F.coalesce(n_after, F.lit(0)).cast("int").alias("n_after"),
        F.when(n_after > 0, total / n_after).alias("after"))


def price_before(pairs: DataFrame, closes: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    w = price_window(pairs, closes, days)
    return w.select("ticker", "article_date", "before_date",
                    round_exact(F.col("before"), 4).alias("price_before"))


def price_after(pairs: DataFrame, closes: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    w = price_window(pairs, closes, days)
    return w.select("ticker", "article_date", "n_after",
                    round_exact(F.col("after"), 4).alias("price_after"))


def move_columns() -> list[Column]:
    """The move from the column ``before`` to ``after``: rounded prices, percent change and label."""
    # a move from a price of 0 has no size: its change and label are null
    pct = F.try_divide(F.col("after") - F.col("before"), F.col("before")) * F.lit(100.0)
    label = (F.when(pct.isNull(), None).when(pct > MOVE_THRESHOLD, "bullish").when(pct < -MOVE_THRESHOLD, "bearish")
             .otherwise("neutral"))
    return [round_exact(F.col("before"), 4).alias("price_before"), round_exact(F.col("after"), 4).alias("price_after"),
            round_exact(pct, 4).alias("pct_change"), label.alias("price_label")]


def price_movement(pairs: DataFrame, closes: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Pairs with both closes: rounded prices, percent change and the move label."""
    w = price_window(pairs, closes, days).where(F.col("before").isNotNull()
                                                & F.col("after").isNotNull())
    return w.select("ticker", "article_date", *move_columns())


ENRICHED_EXTRA = ("ticker", "price_before", "price_after", "pct_change", "price_label")


def enrich_with_prices(scored_linked: DataFrame, closes: DataFrame | None = None,
                       days: int = DEFAULT_DAYS, moves: DataFrame | None = None) -> DataFrame:
    """Left outer: every scored article (with its ``ticker``) plus its price move.

    Moves are computed once per (ticker, date) and joined back on that key, so
    no article is lost or repeated. ``moves`` takes a stored ``price_movement`` table
    instead: Spark then knows its size and need not shuffle the articles if it is small.
    """
    if moves is None:
        moves = price_movement(article_pairs(scored_linked), closes, days)
    keyed = scored_linked.withColumn("article_date", F.to_date("published"))
    joined = keyed.join(moves, ["ticker", "article_date"], "left").drop("article_date")
    front = [c for c in scored_linked.columns if c != "ticker"]
    return joined.select(*front, *ENRICHED_EXTRA)
