"""Landed RSS payloads -> one row per usable feed entry.

Each payload is cut at its ``<item`` start tags; every piece that reaches an
``</item>`` end tag is parsed on its own with ``from_xml``, so a malformed entry
(or the unfinished last entry of a cut-off payload) loses only itself. The work
is a per-row ``explode``, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.dates import parse_feed_date
from tickerpulse.operators.layout import spread
from tickerpulse.functions.text import clean_text, trim_space

ITEM_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("pubDate", T.StringType()),
    T.StructField("category", T.ArrayType(T.StringType())),
    T.StructField("_corrupt_record", T.StringType()),
])
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

FEED_ITEM_COLUMNS = ("payload_id", "item_pos", "source", "fetched_at", "title", "summary", "link",
                     "published", "tags")


def item_elements(payloads: DataFrame) -> DataFrame:
    """(payload_id, source, fetched_at, item_pos, element): complete ``<item>`` elements only."""
    pieces = F.split(F.col("xml"), r"<item(?=[\s>/])")
    exploded = payloads.select("payload_id", "source", "fetched_at",
                               F.posexplode(pieces).alias("item_pos", "piece"))
    closed = exploded.where((F.col("item_pos") >= 1) & (F.instr("piece", "</item>") > 0))
    element = F.concat(F.lit("<item"), F.substring_index("piece", "</item>", 1), F.lit("</item>"))
    return closed.select("payload_id", "source", "fetched_at",
                         F.col("item_pos").cast("int").alias("item_pos"), element.alias("element"))


def feed_items(payloads: DataFrame) -> DataFrame:
    """Usable entries of every payload (repeated deliveries included)."""
    parsed = item_elements(spread(payloads)).withColumn(
        "r", F.from_xml(F.col("element"), ITEM_SCHEMA, _XML_OPTIONS))
    ok = parsed.where(F.col("r._corrupt_record").isNull())
    title = trim_space(F.col("r.title"))
    items = ok.select(
        "payload_id", "item_pos", "source", "fetched_at", title.alias("title"),
        F.coalesce(clean_text(F.col("r.description")), F.lit("")).alias("summary"),
        F.coalesce(F.col("r.link"), F.lit("")).alias("link"),
        parse_feed_date(F.col("r.pubDate")).alias("published"),
        F.coalesce(F.col("r.category"), F.array().cast("array<string>")).alias("tags"))
    return items.where(F.col("title").isNotNull() & (F.col("title") != ""))
