"""Sector detection: the sector with most distinct keywords present in the text.

Keywords match as substrings of the lower-cased text, inside words too
("raises" holds "ai") unless whole words are asked for; each keyword counts once. Ties go to the earlier sector
of the vocabulary order; no hit gives the general sector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.binding import let
from tickerpulse.functions.text import article_text, mentions
from tickerpulse.operators.layout import fence, spread
from tickerpulse.vocab import GENERAL_SECTOR, SECTOR_KEYWORDS


def sector_hits(lower_text: Column, sectors=SECTOR_KEYWORDS, whole_words: bool = False) -> Column:
    """Struct(sector, hits) for a lower-cased text (evaluated once, then tested per keyword)."""
    return let(lower_text, lambda low: _sector_hits(low, sectors, whole_words))


def _sector_hits(lower_text: Column, sectors, whole_words: bool) -> Column:
    candidates = []
    for rank, (name, words) in enumerate(sectors):
        hits = sum((F.when(mentions(lower_text, w, whole_words), 1).otherwise(0) for w in words),
                   F.lit(0))
        # greatest() on structs compares fields in order: most hits, then earliest sector
        candidates.append(F.struct(hits.alias("hits"), F.lit(-rank).alias("order"),
                                   F.lit(name).alias("sector")))
    # bound, so that the keywords are searched once and not for every use of the winner
    return let(F.greatest(*candidates) if len(candidates) > 1 else candidates[0], lambda best: F.struct(
        F.when(best["hits"] > 0, best["sector"]).otherwise(F.lit(GENERAL_SECTOR)).alias("sector"),
        F.when(best["hits"] > 0, best["hits"]).otherwise(F.lit(0)).alias("hits")))


def detect_sector(articles: DataFrame, sectors=SECTOR_KEYWORDS, whole_words: bool = False) -> DataFrame:
    """Per article: sector and the winning sector's keyword count."""
    found = spread(articles).select("article_id",
                            sector_hits(F.lower(article_text()), sectors, whole_words).alias("s"))
    return fence(found, "sectors").select("article_id", F.col("s.sector").alias("sector"),
                        F.col("s.hits").cast("int").alias("hits"))
