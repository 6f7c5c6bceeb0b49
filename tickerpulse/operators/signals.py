"""What daily news signals say about a company: unusual risk, and sentiment against returns.

Both start from one row per ticker and day, so their windows are as long as a ticker's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import round_exact
from tickerpulse.operators.prices import price_window

#: Half of the last place of a risk score: a smaller excess is rounding.
LEAST_EXCESS = 0.00005


def risk_alerts(daily: DataFrame, days: int = 30, least_days: int = 5, deviations: float = 2.0) -> DataFrame:
    """Days on which a ticker's mean risk stands out from its own previous ``days`` calendar days.

    ``daily`` has ``ticker``, ``date``, ``avg_risk`` and ``article_count``. The baseline is the
    ticker's earlier days with news, each weighing the same. An alert needs ``least_days`` of them
    and a risk above their mean by more than ``deviations`` population standard deviations.
    """
    earlier = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    against = daily.select("ticker", "date", "avg_risk", "article_count",
                           F.count("avg_risk").over(earlier).alias("base_days"),
                           F.avg("avg_risk").over(earlier).alias("base_risk"),
                           F.stddev_pop("avg_risk").over(earlier).alias("base_deviation"))
    excess = F.col("avg_risk") - F.col("base_risk")
    alerts = against.where((F.col("base_days") >= least_days) & (excess > LEAST_EXCESS)
                           & (excess > deviations * F.col("base_deviation")))
    return (alerts.withColumn("base_risk", round_exact("base_risk", 4))
            .withColumn("base_deviation", round_exact("base_deviation", 4)))


def daily_returns(closes: DataFrame) -> DataFrame:
    """Each close's change against the ticker's previous close, as ``daily_return``.

    It is null on a ticker's first date and after a close of 0.
    """
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    return closes.select("ticker", "trade_date", (F.try_divide("close", previous) - 1).alias("daily_return"))


def sentiment_return_lags(linked: DataFrame, closes: DataFrame, longest: int = 5) -> DataFrame:
    """Correlation of daily sentiment with the returns up to ``longest`` trading days before and after.

    ``linked`` has ``ticker``, ``published`` and ``sentiment_compound`` per article. Articles count
    for the last trading day up to their date, so weekend news joins Friday's; those without a close
    in the two days before are left out. A positive ``lag`` pairs sentiment with later returns.
    One row per lag and ticker, and one per lag with a null ticker over all pairs. ``correlation``
    is null for fewer than two pairs and where either side never changes.
    """
    by_date = (linked.where("ticker is not null and published is not null and sentiment_compound is not null")
               .groupBy("ticker", F.to_date("published").alias("article_date"))
               .agg(F.sum(F.col("sentiment_compound").cast("decimal(18,8)")).alias("total"), F.count("*").alias("n")))
    placed = price_window(by_date.select("ticker", "article_date"), closes).where("before_date is not null")
    signals = (by_date.join(placed.select("ticker", "article_date", F.col("before_date").alias("trade_date")),
                            ["ticker", "article_date"])
               .groupBy("ticker", "trade_date")
               .agg((F.sum("total").cast("double") / F.sum("n")).alias("sentiment")))
    history = Window.partitionBy("ticker").orderBy("trade_date")
    around = F.array(*[F.struct(F.lit(lag).alias("lag"), F.lead("daily_return", lag).over(history).alias("later"))
                       for lag in range(-longest, longest + 1)])
    returns = daily_returns(closes).select("ticker", "trade_date", around.alias("around"))
    pairs = signals.join(returns, ["ticker", "trade_date"]).select("ticker", "sentiment", F.inline("around"))
    paired = F.when(F.col("later").isNotNull(), F.col("sentiment"))
    varied = (F.min(paired) < F.max(paired)) & (F.min("later") < F.max("later"))
    # corr() fails where a side never changes
    spread = F.stddev_pop(paired) * F.stddev_pop("later")
    correlation = F.when(varied, F.try_divide(F.covar_pop(paired, "later"), spread))
    return (pairs.rollup("lag", "ticker").agg(F.count("later").alias("n"), correlation.alias("correlation"))
            .where("lag is not null").select("ticker", "lag", "n", "correlation"))
