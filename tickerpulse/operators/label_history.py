"""Every version of a price move, as closes arrived and were corrected.

A model trained on the labels that were known at a given time sees no later correction. Each
(ticker, article date) pair meets the few bars of its window once; what was known at each instant
is worked out inside that row, so no further data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.operators.prices import DEFAULT_DAYS, LOOKBACK_DAYS, move_columns

VALUES = ("price_before", "price_after", "pct_change", "price_label")


def close_versions(bars: DataFrame) -> DataFrame:
    """Each close of a ticker and day with the time it came, leaving out those that repeat the one before."""
    sent = (bars.where("close is not null").groupBy("ticker", "trade_date", "fetched_at")
            .agg(F.max("close").alias("close")))
    earlier = F.lag("close").over(Window.partitionBy("ticker", "trade_date").orderBy("fetched_at"))
    return sent.withColumn("_earlier", earlier).where(~F.col("close").eqNullSafe(F.col("_earlier"))).drop("_earlier")


def price_label_history(pairs: DataFrame, bars: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """The versions of each pair's price move: its values, and from when to when they held.

    ``pairs`` has distinct ``ticker`` and ``article_date``. A version begins when a bar first
    completes the move or changes one of its values; bars with equal ``fetched_at`` arrive together.
    ``valid_to`` is null for the current version, which equals ``price_movement``.
    """
    offsets = range(-LOOKBACK_DAYS, days + 5)
    touched = pairs.select("ticker", "article_date", F.explode(F.array(*map(F.lit, offsets))).alias("offset"))
    touched = touched.withColumn("trade_date", F.date_add("article_date", F.col("offset")))
    windows = (touched.join(close_versions(bars), ["ticker", "trade_date"]).groupBy("ticker", "article_date")
               .agg(F.collect_list(F.struct("fetched_at", "close", "offset")).alias("sent")))
    known = (windows.withColumn("valid_from", F.explode(F.array_distinct("sent.fetched_at")))
             .withColumn("sent", F.filter("sent", lambda bar: bar["fetched_at"] <= F.col("valid_from"))))

    def close_on(offset):
        return F.array_max(F.filter("sent", lambda bar: bar["offset"] == offset))["close"]

    later = F.slice(F.array_compact(F.array(*[close_on(offset) for offset in offsets if offset > 0])), 1, days)
    known = known.select("ticker", "article_date", "valid_from", later.alias("later"),
                         F.coalesce(*[close_on(-back) for back in range(LOOKBACK_DAYS + 1)]).alias("before"))
    total = F.aggregate("later", F.lit(0.0), lambda so_far, close: so_far + close)
    moves = (known.where("before is not null and size(later) > 0").withColumn("after", total / F.size("later"))
             .select("ticker", "article_date", "valid_from", *move_columns()))
    in_time = Window.partitionBy("ticker", "article_date").orderBy("valid_from")
    values = F.struct(*VALUES)
    changed = moves.withColumn("_last", F.lag(values).over(in_time)).where(~values.eqNullSafe(F.col("_last")))
    return changed.select("ticker", "article_date", F.row_number().over(in_time).alias("version"), "valid_from",
                          F.lead("valid_from").over(in_time).alias("valid_to"), *VALUES)
