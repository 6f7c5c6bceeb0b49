"""Linking articles to tickers through company aliases.

The alias with the smallest priority that occurs anywhere in the lower-cased
text wins, whatever its position in the text; substrings count inside words
unless whole words are asked for.
The alias table is embedded in the plan, so linking is a per-row expression without a
join: a few hundred aliases as one ``coalesce`` of tests in priority order, more as an index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.binding import let
from tickerpulse.functions.text import article_text, mentions
from tickerpulse.operators.alias_index import find_alias
from tickerpulse.operators.layout import fence, spread
from tickerpulse.operators.sectors import sector_hits

MAX_ALIASES = 1_000_000  # about 100 MB of plan
EXPRESSION_LIMIT = 500   # above this many aliases, look them up by letter groups


def load_aliases(aliases: DataFrame, max_aliases: int = MAX_ALIASES) -> list[tuple[str, str]]:
    """(alias, ticker) pairs in priority order, after a size check."""
    rows = (aliases.select("priority", "alias", "ticker")
            .where(F.col("alias").isNotNull() & (F.col("alias") != ""))
            .limit(max_aliases + 1).collect())
    if len(rows) > max_aliases:
        raise ValueError(f"alias table has more than {max_aliases} rows")
    ordered = sorted(rows, key=lambda r: (r.priority, r.alias))
    return [(r.alias.lower(), r.ticker) for r in ordered]


def ticker_match(lower_text: Column, alias_list, whole_words: bool = False) -> Column:
    """Struct(alias, ticker) of the first alias (by priority) found in the text, or null."""
    named = [(alias, ticker) for alias, ticker in alias_list if alias]
    if not named:
        return F.lit(None).cast("struct<alias:string,ticker:string>")
    return let(lower_text, lambda low: F.coalesce(*[
        F.when(mentions(low, alias, whole_words), F.struct(F.lit(alias).alias("alias"), F.lit(ticker).alias("ticker")))
        for alias, ticker in named]))


def _linked(lower_text: Column, alias_list, whole_words: bool) -> Column:
    """One test per alias for small tables, the index beyond."""
    search = ticker_match if len(alias_list) <= EXPRESSION_LIMIT else find_alias
    return search(lower_text, alias_list, whole_words)


def match_ticker(articles: DataFrame, aliases: DataFrame, whole_words: bool = False) -> DataFrame:
    """Per article: the matched alias and its ticker (both null without a match).

    With ``whole_words`` an alias counts only where it is not part of a longer word.
    """
    match = _linked(F.lower(article_text()), load_aliases(aliases), whole_words)
    found = spread(articles).select("article_id", match.alias("m"))
    return fence(found, "tickers").select("article_id", F.col("m.alias").alias("alias"),
                                          F.col("m.ticker").alias("ticker"))


def with_ticker(df: DataFrame, lower_text: Column, alias_list, out: str = "ticker",
                whole_words: bool = False) -> DataFrame:
    """Add the linked ticker as ``out``."""
    return df.withColumn(out, _linked(lower_text, alias_list, whole_words)["ticker"])


def whole_word_links(articles: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each article's sector and ticker by whole words, and whether substrings would give another answer."""
    alias_list, low = load_aliases(aliases), F.lower(article_text())

    def both(text: Column) -> Column:
        # whole words are among the substrings, so the second search can use what the first one found
        return let(F.struct(sector_hits(text).alias("sector"), _linked(text, alias_list, False).alias("link")), lambda loose: F.struct(
            F.when(loose["sector"]["hits"] > 0, sector_hits(text, whole_words=True)).otherwise(loose["sector"]).alias("sector"),
            loose["sector"]["sector"].alias("loose_sector"),
            F.when(mentions(text, loose["link"]["alias"], True), loose["link"])
            .when(loose["link"].isNotNull(), _linked(text, alias_list, True)).alias("link"),
            loose["link"]["ticker"].alias("loose_ticker")))

    found = spread(articles).select("article_id", let(low, both).alias("f"))
    found = fence(found, "links")
    return found.select("article_id", "f.sector.sector", F.col("f.sector.hits").cast("int").alias("hits"),
                        "f.link.alias", "f.link.ticker",
                        (F.col("f.sector.sector") != F.col("f.loose_sector")).alias("sector_changed"),
                        (~F.col("f.link.ticker").eqNullSafe(F.col("f.loose_ticker"))).alias("ticker_changed"))
