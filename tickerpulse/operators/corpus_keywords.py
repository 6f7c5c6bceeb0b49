"""TF-IDF keywords fitted separately for each of many corpora, such as the wires of a feed.

All vocabularies are fitted by one aggregation over (corpus, term). The largest terms are
picked within each task before any rows move, so a corpus of any size sends only a few
per task. A corpus ends up as one row with at most ``max_features`` terms; articles
are joined to that row by their corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.binding import let
from tickerpulse.functions.text import article_text
from tickerpulse.operators import keywords as kw
from tickerpulse.operators.layout import spread


def fit_vocabularies(articles: DataFrame, corpus: str = "source", stop_words=None,
                     max_features: int = kw.MAX_FEATURES) -> DataFrame:
    """One row per corpus: ``corpus``, ``n_docs`` and ``idf``, its terms with their inverse document frequency.

    Articles with exactly equal values in the column ``corpus`` form a corpus; null is a value too.
    """
    stop = kw.default_stop_words() if stop_words is None else stop_words
    docs = articles.select(F.col(corpus).alias("corpus"), article_text().alias("text"))
    # each corpus's document count has a null term and comes first
    largest = Window.partitionBy("corpus").orderBy(F.col("term").isNotNull(), F.desc("total_count"), "term")
    top = (kw.term_counts(docs, "text", stop, ["corpus"]).withColumn("place", F.row_number().over(largest))
           .where(F.col("place") <= max_features + 1))
    terms = F.collect_list(F.when(F.col("term").isNotNull(), F.struct("term", "doc_freq")))
    found = top.groupBy("corpus").agg(F.max(F.when(F.col("term").isNull(), F.col("doc_freq"))).alias("n_docs"),
                                      terms.alias("terms"))
    idf = F.transform("terms", lambda t: F.struct(
        t["term"], F.log((1 + F.col("n_docs")) / (1 + t["doc_freq"])) + 1.0))
    return found.select("corpus", "n_docs", F.map_from_entries(idf).alias("idf"))


def _keywords(text: Column, stop_words, k: int) -> Column:
    known = let(kw.doc_terms(text, stop_words), lambda terms: let(
        F.array_intersect(terms, F.map_keys("idf")),
        lambda found: F.filter(terms, lambda term: F.array_contains(found, term))))
    return (F.when(F.col("n_docs") == 1, kw.fallback_keyword_column(text, k))
            .otherwise(kw.best_terms(kw.weigh(known, F.col("idf")), k)))


def corpus_keywords(articles: DataFrame, vocabularies: DataFrame, corpus: str = "source", stop_words=None,
                    k: int = kw.TOP_K) -> DataFrame:
    """Up to ``k`` keywords of each article by the vocabulary of its own corpus, best first.

    Write ``vocabularies`` to a table before: Spark then knows its size and sends it to all
    tasks if it is small. Beyond that the articles are joined by corpus, large ones in parts.
    """
    stop = kw.default_stop_words() if stop_words is None else stop_words
    docs = spread(articles).select("article_id", F.col(corpus).alias("_corpus"), article_text().alias("text"))
    joined = docs.join(vocabularies, F.col("_corpus").eqNullSafe(F.col("corpus")))
    return joined.select("article_id", F.col("_corpus").alias(corpus), _keywords(F.col("text"), stop, k).alias("keywords"))
