"""Which feeds need attention: broken and empty payloads per wire."""

from __future__ import annotations

import sys
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.tasks import ship_by_value
from tickerpulse.sources.feeds import feed_items


def _is_document(xml: str | None) -> bool:
    """Reads the text once from start to end, without building a tree.

    The text is already decoded, so a declared encoding does not count; name prefixes
    need no declaration.
    """
    parser = expat.ParserCreate("utf-8")
    try:
        parser.Parse((xml or "").encode("utf-8"), True)
    except (expat.ExpatError, UnicodeEncodeError):
        return False
    return True


def well_formed(xml: str | Column) -> Column:
    """Whether a text is a whole, well-formed XML document; null is not."""
    ship_by_value(sys.modules[__name__])

    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([_is_document(text) for text in texts], dtype=bool)

    return F.pandas_udf(judge, "boolean")(F.col(xml) if isinstance(xml, str) else xml)


def feed_health(payloads: DataFrame) -> DataFrame:
    """Per source: payloads, malformed and empty ones, entries, last good fetch and newest entry.

    A payload is empty if it yields no usable entry. Malformed ones may still yield some.
    """
    items = feed_items(payloads).groupBy("source", "payload_id").agg(
        F.count("*").alias("entries"), F.max("published").alias("newest"))
    fetched = payloads.select("source", "payload_id", "fetched_at", well_formed("xml").alias("whole")).groupBy(
        "source", "payload_id").agg(F.count("*").alias("n"), F.count_if(~F.col("whole")).alias("malformed"),
                                    F.max(F.when(F.col("whole"), F.col("fetched_at"))).alias("whole_at"))
    found = fetched.alias("f").join(items.alias("i"), F.col("f.source").eqNullSafe(F.col("i.source"))
                                    & F.col("f.payload_id").eqNullSafe(F.col("i.payload_id")), "left")
    return found.groupBy("f.source").agg(
        F.sum("n").alias("payloads"), F.sum("malformed").alias("malformed"),
        F.sum(F.when(F.col("entries").isNull(), F.col("n")).otherwise(0)).alias("empty"),
        F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"),
        F.max(F.when(F.col("entries") > 0, F.col("whole_at"))).alias("last_good"),
        F.max("newest").alias("newest_published"))
