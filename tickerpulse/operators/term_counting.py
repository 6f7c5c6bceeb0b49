"""The terms of lower-case texts, counted and weighted within tasks, which get them in Arrow batches."""

from __future__ import annotations

import math
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpulse.functions.tasks import ship_by_value

_TOKEN = re.compile(r"\w{2,}")
#: Blanks for all ASCII characters outside words: cutting at blanks is faster than the pattern.
_BLANKS = {code: chr(code) if re.match(r"\w", chr(code)) else " " for code in range(128)}


def terms_of(low: str, stop_words: frozenset) -> list[str]:
    """Unigrams then bigrams of one text, after stop-word removal."""
    found = low.translate(_BLANKS).split() if low.isascii() else _TOKEN.findall(low)
    words = [word for word in found if len(word) > 1 and word not in stop_words]
    return words + [f"{word} {after}" for word, after in zip(words, words[1:])]


def batch_counter(stop_words) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of (keys..., text) into (keys..., term, total_count, doc_freq).

    A null term has the number of documents. Null texts do not count.
    """
    ship_by_value(sys.modules[__name__])
    stop_words = frozenset(stop_words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *keys, texts = [column.to_pylist() for column in batch.columns]
            total, docs = defaultdict(Counter), defaultdict(Counter)
            for key, text in zip(zip(*keys) if keys else [()] * len(texts), texts):
                if text is not None:
                    terms = terms_of(text, stop_words)
                    total[key].update(terms)
                    docs[key].update(set(terms))
                    docs[key][None] += 1
            found = [(*key, term, total[key][term], n) for key, terms in docs.items() for term, n in terms.items()]
            types = [*batch.schema.types[:-1], pa.string(), pa.int64(), pa.int64()]
            names = [*batch.schema.names[:-1], "term", "total_count", "doc_freq"]
            columns = zip(*found) if found else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)

    return count


def best_known_terms(low: Column, idf: dict[str, float], stop_words, k: int) -> Column:
    """Up to ``k`` terms of ``idf`` that each lower-case text holds, largest TF-IDF weight first, ties by term."""
    ship_by_value(sys.modules[__name__])
    stop_words = frozenset(stop_words)

    def best(text: str | None) -> list[str] | None:
        if text is None:
            return None
        weights = {term: n * idf[term] for term, n in Counter(filter(idf.__contains__, terms_of(text, stop_words))).items()}
        norm = math.sqrt(sum_in_order(weight * weight for weight in weights.values()))
        return sorted(weights, key=lambda term: (-weights[term] / norm, term))[:k]

    return F.pandas_udf(lambda texts: pd.Series([best(text) for text in texts], dtype=object), "array<string>")(low)


def sum_in_order(values) -> float:
    """A plain running sum, as Spark has it; Python's ``sum`` corrects its rounding errors."""
    total = 0.0
    for value in values:
        total += value
    return total
