"""Deciding which incoming entries become new stored articles, and the load report.

An entry is stored when it is recent, passes the article rule and its exact
(source, title) is not stored yet; among repeats the first arrival wins. The
anti join against the store shuffles only the (source, title) key projection,
and the first arrival per key is found with a partially aggregated ``min_by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.articles import as_of_literal, is_recent, valid_article
from tickerpulse.plans.store import first_by

REPORT_COLUMNS = ("source", "entries", "stale", "invalid", "duplicates", "inserted", "errors")


def new_article_id(source="source", title="title"):
    """A stable id derived from the unique (source, title) key."""
    return F.sha2(F.to_json(F.struct(F.col(source).alias("source"), F.col(title).alias("title"))),
                  256)


def classify_entries(entries: DataFrame, as_of=None) -> DataFrame:
    """Add ``published_eff`` (parsed or as_of) and ``status`` stale / invalid / candidate."""
    published = F.coalesce(F.col("published"), as_of_literal(as_of))
    staged = entries.withColumn("published_eff", published)
    status = (F.when(~is_recent(F.col("published_eff"), as_of), "stale")
              .when(~valid_article(F.col("title"), F.col("source")), "invalid")
              .otherwise("candidate"))
    return staged.withColumn("status", status)


def first_arrivals(fresh: DataFrame, order, as_of=None) -> DataFrame:
    """Store-ready rows from candidates that are not stored yet: the first by ``order`` per key."""
    first = first_by(fresh.select("source", "title", "summary", "link", "published_eff", "tags",
                                  *order), ["source", "title"], order)
    return first.select(
        new_article_id().alias("article_id"), "title", "summary", "source", "link",
        F.col("published_eff").alias("published"), as_of_literal(as_of).alias("ingested_at"),
        F.lit(False).alias("processed"), F.lit(None).cast("timestamp").alias("processed_at"),
        F.lit(None).cast("double").alias("sentiment"),
        F.array().cast("array<string>").alias("keywords"), "tags")


FEED_ORDER = ("fetched_at", "payload_id", "item_pos")
CSV_ORDER = ("file_name", "line_no")


def append_new_articles(items: DataFrame, store_articles: DataFrame, as_of=None) -> DataFrame:
    """Feed entries that would be appended: recent, valid, new key, first arrival."""
    classified = classify_entries(items, as_of)
    candidates = classified.where(F.col("status") == "candidate")
    fresh = candidates.join(store_articles.select("source", "title"), ["source", "title"], "left_anti")
    return first_arrivals(fresh, FEED_ORDER, as_of)


def ingest_report(classified: DataFrame, inserted: DataFrame, by_source: bool = True,
                  errors: int = 0) -> DataFrame:
    """Per source and in total (source null): entries, stale, invalid, duplicates, inserted, errors.

    Duplicates are the recent valid entries not inserted: their key was stored
    already or arrived earlier in the load. The total row is summed from the
    per-source rows, so an empty load still gives one all-zero total row.
    """
    counts = classified.groupBy("source").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("status") == "stale").alias("stale"),
        F.count_if(F.col("status") == "invalid").alias("invalid"),
        F.count_if(F.col("status") == "candidate").alias("candidates"))
    ins = inserted.groupBy("source").agg(F.count(F.lit(1)).alias("inserted"))
    inserted_col = F.coalesce(F.col("inserted"), F.lit(0)).cast("long")
    per_source = counts.join(ins, "source", "left").select(
        "source", F.col("entries").cast("long"), F.col("stale").cast("long"),
        F.col("invalid").cast("long"), (F.col("candidates") - inserted_col).alias("duplicates"),
        inserted_col.alias("inserted"), F.lit(errors).cast("long").alias("errors"))
    total = per_source.agg(
        F.lit(None).cast("string").alias("source"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("entries", "stale", "invalid", "duplicates", "inserted")],
        F.lit(errors).cast("long").alias("errors"))
    return per_source.unionByName(total) if by_source else total
