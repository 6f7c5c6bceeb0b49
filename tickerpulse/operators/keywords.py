"""TF-IDF keywords over a corpus of articles, and the single-text fallback.

Tokens are lower-cased runs of two or more Unicode letters, digits or
underscores; stop words are removed and bigrams join tokens adjacent after
removal. The vocabulary is the ``max_features`` terms with the largest total
count (ties to the smaller term). A term's weight in a document is
``tf * (ln((1 + N) / (1 + df)) + 1)``, L2-normalised over the document's
vocabulary terms.

Fitting is one aggregation: tasks count the terms of many documents at once,
so the shuffle carries at most one row per distinct term and partition. The
fitted vocabulary is at most ``max_features`` rows and travels with the tasks,
so weighting and keyword selection need no join and no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.binding import let
from tickerpulse.operators.layout import spread
from tickerpulse.functions.text import article_text
from tickerpulse.operators.term_counting import batch_counter, best_known_terms

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
MAX_FEATURES = 50
TOP_K = 10
FALLBACK_MIN_LENGTH = 5
COUNTS = T.StructType().add("term", "string").add("total_count", "long").add("doc_freq", "long")


def default_stop_words(spark: SparkSession | None = None) -> list[str]:
    """Spark's built-in English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def doc_terms(text: Column, stop_words) -> Column:
    """Unigrams then bigrams of one text, after stop-word removal."""
    toks = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    kept = F.filter(toks, lambda t: ~t.isin(list(stop_words))) if stop_words else toks

    def with_bigrams(kp):
        pairs = F.transform(kp, lambda x, i: F.when(
            i < F.size(kp) - 1, F.concat(x, F.lit(" "), F.get(kp, i + 1))))
        return F.concat(kp, F.filter(pairs, lambda b: b.isNotNull()))
    return let(kept, with_bigrams)


def term_frequencies(terms: Column) -> Column:
    """Array of struct(term, tf) over the distinct terms of one document."""
    return let(terms, lambda ts: F.transform(F.array_distinct(ts), lambda t: F.struct(
        t.alias("term"), F.size(F.filter(ts, lambda x: x == t)).cast("long").alias("tf"))))


@dataclass
class KeywordModel:
    """A fitted vocabulary: term -> (rank, total_count, doc_freq), and the corpus size."""
    n_docs: int
    terms: list = field(default_factory=list)   # (term, rank, total_count, doc_freq)
    stop_words: tuple = ()

    def idf(self, term_df: int) -> float:
        return math.log((1 + self.n_docs) / (1 + term_df)) + 1.0

    def idf_map(self) -> Column:
        if not self.terms:
            return F.create_map().cast("map<string,double>")
        args = []
        for term, _rank, _total, dfreq in self.terms:
            args += [F.lit(term), F.lit(self.idf(dfreq))]
        return F.create_map(*args)


def term_counts(docs: DataFrame, text_col: str, stop_words, keys=()) -> DataFrame:
    """(keys..., term, total_count, doc_freq) plus one row with a null term holding N.

    Tasks count the terms of a batch of documents before they pass them on, so what
    is aggregated has one row per distinct term and batch.
    """
    keys = list(keys)
    rows = spread(docs).select(*keys, F.lower(F.col(text_col)).alias("_text"))
    return (rows.mapInArrow(batch_counter(stop_words), T.StructType([rows.schema[key] for key in keys] + COUNTS.fields))
            .groupBy(*keys, "term").agg(F.sum("total_count").alias("total_count"), F.sum("doc_freq").alias("doc_freq")))


def vocabulary(docs: DataFrame, text_col: str = "text", stop_words=None,
               max_features: int = MAX_FEATURES) -> DataFrame:
    """The vocabulary as a DataFrame: term, rank, total_count, doc_freq."""
    stop = default_stop_words() if stop_words is None else stop_words
    stats = term_counts(docs, text_col, stop).where(F.col("term").isNotNull())
    top = stats.orderBy(F.desc("total_count"), F.asc("term")).limit(max_features)
    rank = F.row_number().over(Window.orderBy(F.desc("total_count"), F.asc("term")))
    return top.select("term", rank.cast("int").alias("rank"), "total_count", "doc_freq")


def fit_keywords(docs: DataFrame, text_col: str = "text", stop_words=None,
                 max_features: int = MAX_FEATURES) -> KeywordModel:
    """Fit the vocabulary and document frequencies on a corpus (one row per document)."""
    stop = tuple(default_stop_words() if stop_words is None else stop_words)
    stats = term_counts(docs, text_col, stop)
    rows = (stats.orderBy(F.col("term").isNotNull(), F.desc("total_count"), F.asc("term"))
            .limit(max_features + 1).collect())
    n_docs, terms = 0, []
    for r in rows:
        if r.term is None:
            n_docs = int(r.doc_freq)
        else:
            terms.append((r.term, len(terms) + 1, int(r.total_count), int(r.doc_freq)))
    return KeywordModel(n_docs=n_docs, terms=terms[:max_features], stop_words=stop)


def weigh(terms: Column, idf: Column) -> Column:
    """Array of struct(term, tf, weight) from the occurrences of vocabulary terms in one text."""
    raw = F.transform(term_frequencies(terms), lambda t: F.struct(t["term"].alias("term"), t["tf"].alias("tf"),
                                              (t["tf"] * F.element_at(idf, t["term"])).alias("raw")))

    def normalise(rw):
        norm = F.sqrt(F.aggregate(rw, F.lit(0.0), lambda a, t: a + t["raw"] * t["raw"]))
        return F.transform(rw, lambda t: F.struct(t["term"].alias("term"), t["tf"].alias("tf"),
                                                  (t["raw"] / norm).alias("weight")))
    return let(raw, normalise)


def weighted_terms(text: Column, model: KeywordModel) -> Column:
    """Array of struct(term, tf, weight) for the vocabulary terms of one text."""
    vocab = [t for t, *_ in model.terms]
    # keep vocabulary terms first (hash-set test), then count only those
    in_vocab = F.filter(doc_terms(text, model.stop_words), lambda t: t.isin(vocab)) if vocab \
        else F.array().cast("array<string>")
    return weigh(in_vocab, model.idf_map())


def best_terms(weights: Column, k: int = TOP_K) -> Column:
    """Up to k terms of positive weight, best first, ties by term."""
    ordered = F.sort_array(F.transform(F.filter(weights, lambda t: t["weight"] > 0), lambda t: F.struct(
        (-t["weight"]).alias("w"), t["term"].alias("term"))))
    return F.slice(F.transform(ordered, lambda t: t["term"]), 1, k)


def fallback_keyword_column(text: Column, k: int = TOP_K) -> Column:
    """Distinct lower-cased white-space tokens longer than 4 characters, sorted, first k."""
    words = F.split(F.lower(text), r"(?U)\s+")
    long_words = F.filter(words, lambda w: F.length(w) >= FALLBACK_MIN_LENGTH)
    return F.slice(F.array_sort(F.array_distinct(long_words)), 1, k)


def keyword_column(text: Column, model: KeywordModel, k: int = TOP_K) -> Column:
    """Up to k keywords, best weight first, ties by term; fallback for a corpus of one."""
    if model.n_docs == 1:
        return fallback_keyword_column(text, k)
    return best_known_terms(F.lower(text), {term: model.idf(doc_freq) for term, _, _, doc_freq in model.terms}, model.stop_words, k)


def _docs(articles: DataFrame) -> DataFrame:
    return spread(articles).select("article_id", article_text().alias("text"))


def tfidf_vocabulary(articles: DataFrame, stop_words=None,
                     max_features: int = MAX_FEATURES) -> DataFrame:
    return vocabulary(_docs(articles), "text", stop_words, max_features)


def tfidf_weights(articles: DataFrame, stop_words=None, max_features: int = MAX_FEATURES,
                  model: KeywordModel | None = None) -> DataFrame:
    docs = _docs(articles)
    model = model or fit_keywords(docs, "text", stop_words, max_features)
    exploded = docs.select("article_id", F.explode(weighted_terms(F.col("text"), model)).alias("t"))
    return exploded.select("article_id", "t.term", "t.tf", "t.weight")


def top_keywords(articles: DataFrame, stop_words=None, max_features: int = MAX_FEATURES,
                 model: KeywordModel | None = None, k: int = TOP_K) -> DataFrame:
    docs = _docs(articles)
    model = model or fit_keywords(docs, "text", stop_words, max_features)
    return docs.select("article_id", keyword_column(F.col("text"), model, k).alias("keywords"))


def fallback_keywords(requests: DataFrame, id_col: str = "request_id", k: int = TOP_K) -> DataFrame:
    """Keywords of each request as its own corpus of one; repeated requests count once."""
    one = requests.select(id_col, article_text().alias("text")).dropDuplicates([id_col])
    return one.select(id_col, fallback_keyword_column(F.col("text"), k).alias("keywords"))
