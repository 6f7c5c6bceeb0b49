"""Historical CSV exports, landed one row per data line, mapped to article records.

Files name their columns differently: the body may be ``summary``,
``description`` or ``content``, the date ``published``, ``publishedAt`` or
``date``, the link ``link`` or ``url``. The first non-null alias wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.dates import parse_loose_timestamp
from tickerpulse.functions.text import clean_text, trim_space
from tickerpulse.operators.articles import as_of_literal, is_recent, valid_article

CSV_ARTICLE_COLUMNS = ("file_name", "line_no", "title", "summary", "source", "link", "published",
                       "tags")
DEFAULT_CSV_SOURCE = "csv_import"


def distinct_lines(rows: DataFrame) -> DataFrame:
    """A file landed twice repeats its lines exactly; keep each (file, line) once."""
    return rows.dropDuplicates(["file_name", "line_no"])


def parse_published(rows: DataFrame, as_of=None) -> DataFrame:
    raw = F.coalesce("published", "publishedAt", "date")
    lines = distinct_lines(rows).select("file_name", "line_no", raw.alias("published_raw"))
    parsed = lines.withColumn("published", parse_loose_timestamp("published_raw", needs_weekday=True))
    return parsed.withColumn("published_or_now",
                             F.coalesce(F.col("published"), as_of_literal(as_of)))


def map_csv_rows(rows: DataFrame, as_of=None) -> DataFrame:
    """Every distinct line with a title, mapped to the article record (not yet filtered)."""
    lines = distinct_lines(rows).where(F.col("title").isNotNull())
    published = F.coalesce(parse_loose_timestamp(F.coalesce("published", "publishedAt", "date"), needs_weekday=True),
                           as_of_literal(as_of))
    return lines.select(
        "file_name", "line_no", trim_space(F.col("title")).alias("title"),
        F.coalesce(clean_text(F.coalesce("summary", "description", "content")), F.lit(""))
        .alias("summary"),
        F.coalesce(F.col("source"), F.lit(DEFAULT_CSV_SOURCE)).alias("source"),
        F.coalesce(F.col("link"), F.col("url"), F.lit("")).alias("link"),
        published.alias("published"), F.array().cast("array<string>").alias("tags"))


def csv_articles(rows: DataFrame, as_of=None) -> DataFrame:
    """Mapped lines that pass the article rule and are at most 30 days older than as_of."""
    mapped = map_csv_rows(rows, as_of)
    return mapped.where(valid_article(F.col("title"), F.col("source"))
                        & is_recent(F.col("published"), as_of)).select(*CSV_ARTICLE_COLUMNS)
