"""The tables of one data folder and the frames derived from them.

Derived frames (scored, linked, enriched) are built lazily and reused within a
process, so a report that needs the enriched table and one that needs the
scored table share one fitted keyword vocabulary.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators.keywords import KeywordModel, fit_keywords
from tickerpulse.operators.prices import article_pairs, enrich_with_prices, price_movement
from tickerpulse.operators.scoring import SCORED_COLUMNS, score_articles
from tickerpulse.functions.text import article_text
from tickerpulse.operators.tickers import load_aliases
from tickerpulse.sources.folders import file_state
from tickerpulse.session import new_run_dir, use_utc
from tickerpulse.sources.prices import latest_bars
from tickerpulse.sources.tables import read_table, table_path

#: The tables that derived frames depend on: when their files change, frames are built anew.
SCORING_TABLES = ("articles", "lexicon", "ticker_aliases", "price_bars")
_CACHE: dict = {}


class NewsTables:
    """Named tables of a folder plus lazily derived frames."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "NewsTables":
        key = (spark.sparkContext.applicationId, id(spark), folder)
        state = tuple(file_state(spark, table_path(folder, name)) for name in SCORING_TABLES)
        if key not in _CACHE or _CACHE[key][0] != state:
            _CACHE[key] = state, cls(spark, folder)
        return _CACHE[key][1]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def articles(self) -> DataFrame:
        return self.table("articles")

    @property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon")

    @cached_property
    def alias_list(self):
        return load_aliases(self.table("ticker_aliases"))

    @cached_property
    def keyword_model(self) -> KeywordModel:
        return fit_keywords(self.articles.select(article_text().alias("text")), "text")

    @cached_property
    def scored_store(self) -> DataFrame:
        """Every article scored once, with its ticker and processed flag, as a written table.

        The table lands in a new run folder under the shared checkpoint folder;
        every report of this folder then reads it with column pruning and
        filter pushdown instead of scoring again.
        """
        path = new_run_dir(self.spark, "scored")
        scored = score_articles(self.articles, self.lexicon, self.keyword_model,
                                aliases=self.alias_list, keep=("processed",), barrier=False)
        scored.write.parquet(path)
        return self.spark.read.parquet(path)

    def scored(self, keep=()) -> DataFrame:
        return self.scored_store.select(*SCORED_COLUMNS, *keep)

    def scored_linked(self, keep=()) -> DataFrame:
        return self.scored_store.select(*SCORED_COLUMNS, "ticker", *keep)

    def closes(self) -> DataFrame:
        return latest_bars(self.table("price_bars"))

    @cached_property
    def moves(self) -> DataFrame:
        """The price move after each ticker and day in the news, as a written table."""
        path = new_run_dir(self.spark, "price-moves")
        price_movement(article_pairs(self.scored_linked()), self.closes()).write.parquet(path)
        return self.spark.read.parquet(path)

    def enriched(self) -> DataFrame:
        return enrich_with_prices(self.scored_linked(), moves=self.moves)

    def linked_pairs_source(self) -> DataFrame:
        """Articles with their ticker only (no scoring), for price lookups."""
        from tickerpulse.operators.layout import fence, spread
        from tickerpulse.operators.tickers import with_ticker
        base = spread(self.articles).select("article_id", "published", article_text().alias("_t"))
        return fence(with_ticker(base, F.lower("_t"), self.alias_list).drop("_t"), "linked")
