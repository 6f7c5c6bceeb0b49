"""Daily price bars: corrected closes per ticker and trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_bars(bars: DataFrame, require_close: bool = True) -> DataFrame:
    """One bar per (ticker, trade_date): the latest sent, so corrections replace the first.

    With ``require_close`` bars without a close are dropped before choosing.
    The aggregation combines map-side, so the shuffle carries one row per key
    and partition.
    """
    src = bars.where(F.col("close").isNotNull()) if require_close else bars
    return (src.groupBy("ticker", "trade_date")
            .agg(F.max_by("close", latest_first()).alias("close")))


def latest_first():
    """Order of bars of one day: latest sent; on a tie a bar with a close, then the larger."""
    return F.struct(F.col("fetched_at"), F.col("close").isNotNull(),
                    F.coalesce(F.col("close"), F.lit(float("-inf"))))


def scan_prices(bars: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Closes for chosen tickers and an inclusive date range; filters reach the scan."""
    src = bars.select("ticker", "trade_date", "close", "fetched_at")
    if tickers is not None:
        src = src.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        src = src.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        src = src.where(F.col("trade_date") <= F.lit(end).cast("date"))
    return latest_bars(src)


def forward_fill(bars: DataFrame) -> DataFrame:
    """Carry each ticker's last known close over days whose latest bar has none.

    Rows are the latest bar per (ticker, trade_date), null closes included; no
    day is inserted. The window is partitioned by ticker, so a ticker's history
    is one sorted run inside one task.
    """
    latest = (bars.groupBy("ticker", "trade_date")
              .agg(F.max_by("close", latest_first()).alias("close")))
    w = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return latest.select("ticker", "trade_date", "close",
                         F.last("close", ignorenulls=True).over(w).alias("close_filled"))
