"""Summary tables an analyst reads: counts, shares, KPIs, daily series, box plots.

Every report is an aggregation with partial (map-side) combining, so the
shuffle carries pre-aggregated rows; windows only run over the small
aggregated results (one row per source, label or ticker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMAL = "decimal(20,4)"


def exact_mean(c: str):
    """Mean of 4-place scores, summed as decimals so row order cannot change it."""
    return (F.sum(F.col(c).cast(SCORE_DECIMAL)).cast("double") / F.count(c)).alias(c)


def _ranked(df: DataFrame, order, name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def counts_by_source(articles: DataFrame) -> DataFrame:
    counts = articles.groupBy("source").agg(F.count(F.lit(1)).alias("count"))
    return _ranked(counts, [F.desc("count"), F.asc("source")]).select("source", "count", "rank")


def collection_stats(scored_store: DataFrame) -> DataFrame:
    """One row of store statistics from articles carrying processed and both labels."""
    processed = F.coalesce(F.col("processed"), F.lit(False))
    facets = F.array(
        F.struct(F.lit("total").alias("facet"), processed.cast("string").alias("value")),
        F.struct(F.lit("source").alias("facet"), F.col("source").alias("value")),
        F.struct(F.lit("sentiment").alias("facet"),
                 F.when(processed, F.col("sentiment_label")).alias("value")),
        F.struct(F.lit("risk").alias("facet"), F.when(processed, F.col("risk_label")).alias("value")))
    counts = (scored_store.select(F.explode(facets).alias("f"))
              .groupBy("f.facet", "f.value").agg(F.count(F.lit(1)).alias("n")))

    def facet_map(name):
        entries = F.collect_list(F.when((F.col("facet") == name) & F.col("value").isNotNull(),
                                        F.struct("value", "n")))
        return F.when(F.size(entries) > 0, F.map_from_entries(entries))

    total = F.sum(F.when(F.col("facet") == "total", F.col("n")).otherwise(0))
    done = F.sum(F.when((F.col("facet") == "total") & (F.col("value") == "true"), F.col("n"))
                 .otherwise(0))
    return counts.agg(
        total.cast("long").alias("total"), done.cast("long").alias("processed"),
        (total - done).cast("long").alias("unprocessed"),
        facet_map("source").alias("by_source"),
        facet_map("sentiment").alias("by_sentiment_label"),
        facet_map("risk").alias("by_risk_label"))


def label_distribution(enriched: DataFrame,
                       facets=("risk_label", "sentiment_label", "sector", "price_label")) -> DataFrame:
    stacked = enriched.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("label")) for f in facets
    ])).alias("x")).where(F.col("x.label").isNotNull())
    counts = stacked.groupBy("x.facet", "x.label").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("facet"))
    return counts.select("facet", "label", "count", (F.col("count") / total).alias("share"))


def overview_kpis(scored: DataFrame) -> DataFrame:
    avg_sent = F.avg("sentiment_compound")
    return scored.agg(
        F.count(F.lit(1)).alias("article_count"),
        avg_sent.alias("avg_sentiment"),
        F.when(avg_sent > 0, "Positive").when(avg_sent.isNotNull(), "Negative").alias("direction"),
        F.avg("risk_score").alias("avg_risk"),
        F.count_if(F.col("risk_label") == "high").alias("high_risk"))


def price_kpis(enriched: DataFrame) -> DataFrame:
    return enriched.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("ticker").alias("with_ticker"),
        F.count("price_label").alias("matched"),
        F.count_if(F.col("price_label") == "bullish").alias("bullish"),
        F.count_if(F.col("price_label") == "bearish").alias("bearish"))


def top_tickers(enriched: DataFrame, k: int = 10) -> DataFrame:
    counts = (enriched.where(F.col("price_label").isNotNull())
              .groupBy("ticker").agg(F.count(F.lit(1)).alias("count")))
    top = counts.orderBy(F.desc("count"), F.asc("ticker")).limit(k)
    return _ranked(top, [F.desc("count"), F.asc("ticker")]).select("rank", "ticker", "count")


def labelled_articles(enriched: DataFrame, n: int = 50) -> DataFrame:
    return (enriched.where(F.col("price_label").isNotNull())
            .orderBy("published", "article_id").limit(n)
            .select("article_id", "title", "source", "ticker", "price_label", "pct_change",
                    "sentiment_compound", "risk_score"))


def daily_series(scored: DataFrame, keys=()) -> DataFrame:
    """Per (keys, UTC date): mean sentiment, mean risk and the count of titled rows."""
    keys = list(keys)
    rows = scored.where(F.col("published").isNotNull() & F.col("sentiment_compound").isNotNull()
                        & F.col("risk_score").isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    daily = rows.groupBy(*keys, F.to_date("published").alias("date")).agg(
        exact_mean("sentiment_compound"), exact_mean("risk_score"),
        F.count("title").alias("article_count"))
    return daily.select(*keys, "date", F.col("sentiment_compound").alias("avg_sentiment"),
                        F.col("risk_score").alias("avg_risk"), "article_count")


def sentiment_by_movement(enriched: DataFrame) -> DataFrame:
    """Box-plot numbers of sentiment per price label.

    Scores have 4 places, so each label has at most 20,001 distinct values:
    the input is first reduced to (label, value, count) and all statistics are
    computed from that bounded table, never from a whole group of rows.
    """
    vc = (enriched.where(F.col("price_label").isNotNull() & F.col("sentiment_compound").isNotNull())
          .groupBy("price_label", F.col("sentiment_compound").alias("v"))
          .agg(F.count(F.lit(1)).alias("c")))
    stats = vc.groupBy("price_label").agg(
        F.sum("c").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("c")).alias("q"))
    stats = stats.select("price_label", "n", "min", F.col("q")[0].alias("q1"),
                         F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")
    fences = stats.select("price_label", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"))
    whiskers = vc.join(F.broadcast(fences), "price_label").groupBy("price_label").agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi")), F.col("c"))
              .otherwise(0)).cast("long").alias("outliers"))
    return stats.join(whiskers, "price_label").select(
        "price_label", F.col("n").cast("long").alias("n"), "min", "q1", "median", "q3", "max",
        "lower_whisker", "upper_whisker", "outliers")


def sentiment_quartiles_approx(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per (sector, date) with a rank error of about n / accuracy."""
    rows = scored.where(F.col("sentiment_compound").isNotNull() & F.col("published").isNotNull())
    q = F.percentile_approx("sentiment_compound", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("sector", F.to_date("published").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("sector", "date", "n", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


#: Size of a summary: a quartile's rank is then off by less than half a percent.
SUMMARY_SIZE = 1024


def sentiment_summaries(scored: DataFrame) -> DataFrame:
    """One mergeable summary (a KLL sketch) of the sentiment per sector and day, with its exact count.

    Summaries are for storing. Those of late articles can be appended: several rows for one
    sector and day add up.
    """
    rows = scored.where(F.col("sentiment_compound").isNotNull() & F.col("published").isNotNull())
    return rows.groupBy("sector", F.to_date("published").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("sentiment_compound", F.lit(SUMMARY_SIZE)).alias("summary"))


def monthly_sentiment_quartiles(summaries: DataFrame) -> DataFrame:
    """Sentiment quartiles per sector and calendar month, from stored summaries alone."""
    merged = summaries.groupBy("sector", F.trunc("date", "month").alias("month")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("summary", F.lit(SUMMARY_SIZE)).alias("summary"))
    return merged.select("sector", "month", "n", *[
        F.kll_sketch_get_quantile_double("summary", F.lit(rank)).alias(name)
        for name, rank in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])


def filter_options(scored: DataFrame, facets=("source", "sentiment_label", "risk_label")) -> DataFrame:
    stacked = scored.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).alias("value")) for f in facets
    ])).alias("x")).where(F.col("x.value").isNotNull()).select("x.facet", "x.value").distinct()
    pos = F.row_number().over(Window.partitionBy("facet").orderBy("value")).cast("int")
    return stacked.select("facet", "value", pos.alias("position"))


def explore_articles(scored: DataFrame, source=None, sentiment_label=None,
                     risk_label=None) -> DataFrame:
    rows = scored
    for name, value in (("source", source), ("sentiment_label", sentiment_label),
                        ("risk_label", risk_label)):
        if value is not None:
            rows = rows.where(F.col(name) == F.lit(value))
    return rows.select("article_id", "title", "source", "published", "sector",
                       "sentiment_compound", "sentiment_label", "risk_score", "risk_label")


def ticker_price_kpis(enriched: DataFrame) -> DataFrame:
    """Per ticker: price-labelled articles by label, and their mean sentiment and risk."""
    rows = enriched.where(F.col("ticker").isNotNull() & F.col("price_label").isNotNull())
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("price_label") == "bullish").alias("bullish"),
        F.count_if(F.col("price_label") == "bearish").alias("bearish"),
        F.count_if(F.col("price_label") == "neutral").alias("neutral"),
        exact_mean("sentiment_compound").alias("avg_sentiment"),
        exact_mean("risk_score").alias("avg_risk"))
