"""Article-level rules: validation, recency, the work queue and text cleaning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import clean_text as clean_text_col
from tickerpulse.functions.text import trim_space

DEFAULT_AS_OF = "2025-07-01 00:00:00"  # UTC
RECENT_DAYS = 30
MIN_TITLE_CHARS = 5


def as_of_literal(as_of=None) -> Column:
    """A UTC instant given as 'yyyy-MM-dd HH:mm:ss' text or a naive UTC datetime."""
    value = as_of or DEFAULT_AS_OF
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def recent_cutoff(as_of=None, days: int = RECENT_DAYS) -> Column:
    return as_of_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")


def is_recent(published: Column, as_of=None, days: int = RECENT_DAYS) -> Column:
    """Published at or after ``as_of`` minus ``days`` (inclusive); future times pass."""
    return published >= recent_cutoff(as_of, days)


def title_chars(title: Column) -> Column:
    return F.coalesce(F.length(trim_space(title)), F.lit(0))


def valid_title(title: Column) -> Column:
    return title_chars(title) >= MIN_TITLE_CHARS


def valid_article(title: Column, source: Column) -> Column:
    """The article rule: a title of at least 5 characters and a non-empty source."""
    return valid_title(title) & F.coalesce(source != "", F.lit(False))


def title_problem(title: Column) -> Column:
    n = title_chars(title)
    return F.when(n == 0, "title_missing").when(n < MIN_TITLE_CHARS, "title_short")


def recent_only(articles: DataFrame, as_of=None, days: int = RECENT_DAYS) -> DataFrame:
    return (articles.where(is_recent(F.col("published"), as_of, days))
            .select("article_id", "title", "source", "published"))


def unprocessed_articles(articles: DataFrame, limit: int | None = None) -> DataFrame:
    queue = articles.where(~F.coalesce(F.col("processed"), F.lit(False)))
    if limit is not None:
        queue = queue.orderBy("ingested_at", "article_id").limit(int(limit))
    return queue.select("article_id", "title", "summary", "source", "published")


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id: valid, and the reason when it is not."""
    one = requests.dropDuplicates(["request_id"])
    problem = title_problem(F.col("title"))
    return one.select("request_id", problem.isNull().alias("valid"), problem.alias("reason"))


def clean_summaries(articles: DataFrame) -> DataFrame:
    return articles.select("article_id", clean_text_col("summary").alias("summary_clean"))
