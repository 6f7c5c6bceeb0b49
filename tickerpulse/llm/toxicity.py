"""Toxicity by a weighted lexicon, matched by Aho-Corasick on folded text."""

from __future__ import annotations

import heapq
import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from .staging import stage

#: Insults every lexicon starts from, whatever the labelled documents hold.
INSULTS = ("idiot", "moron", "scum", "imbecile", "scumbag", "retard", "bastard", "bitch",
           "asshole", "dumbass", "stupid", "pathetic", "worthless", "disgusting", "loser")
#: Harmless phrases that contain an insult or a word often used as one.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "idiot proof", "sore loser",
              "pond scum", "retard the", "bastard title", "pathetic fallacy")
#: Cyrillic and Greek characters that look like Latin letters.
HOMOGLYPHS = {"а": "a", "в": "b", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l",
              "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "ѕ": "s", "т": "t", "у": "y",
              "х": "x", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
              "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
#: Digits and signs written in place of letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
_DISGUISED = re.compile(r"(?<=[^\W\d_])[0-9@$]+|[0-9@$]+(?=[^\W\d_])")
_BREAKS = {code: " " for code in range(128) if not chr(code).isalnum()}
_FOLD = _BREAKS | {ord(seen): meant for seen, meant in HOMOGLYPHS.items()}
_PLAIN = {ord(seen): meant for seen, meant in SUBSTITUTES.items()}


def fold(text: str | None) -> list[str]:
    """The words of a text in plain lower-case letters, disguises undone."""
    text = (text or "").lower()
    if not text.isascii():
        text = "".join(filter(lambda c: not unicodedata.combining(c), unicodedata.normalize("NFKD", text)))
    text = _DISGUISED.sub(lambda part: part[0].translate(_PLAIN), text)
    return text.translate(_FOLD).split()


def _terms(word: str, shortest: int, longest: int) -> Iterable[str]:
    """The word itself, closed by a space, and its beginnings."""
    yield word + " "
    for end in range(shortest, min(len(word), longest) + 1):
        yield word[:end]


def _cover(documents: list[list[str]], weights: dict[str, float], least: int) -> set[str]:
    """Few, telling terms that together mark the documents: each adds at least ``least`` new ones."""
    holders: dict[str, set[int]] = defaultdict(set)
    for place, terms in enumerate(documents):
        for term in terms:
            holders[term].add(place)
    queue = [(-len(places) * weights[term], -len(term), term) for term, places in holders.items()]
    heapq.heapify(queue)
    chosen, covered = set(), set()
    while queue:
        gain, length, term = heapq.heappop(queue)
        fresh = len(holders[term] - covered)
        if fresh < least:
            continue
        if fresh * weights[term] < -gain:  # others have covered some since: look at it again later
            heapq.heappush(queue, (-fresh * weights[term], length, term))
            continue
        chosen.add(term)
        covered |= holders[term]
    return chosen


def learn_lexicon(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                  least_documents: int = 5, least_ratio: float = 8.0, certainty: float = 3.0,
                  longest: int = 24) -> dict[str, float]:
    """Choose and weigh the words and word beginnings that mark toxic documents.

    A term's weight is the logarithm of how much more often it is used in toxic texts than in
    others of the same length, at most 8. Candidates are used ``least_ratio`` times as often, and
    the odds of finding them in a toxic document stand ``certainty`` standard errors above even.
    That admits the terms of a language with few labelled documents, while chance finds stay out.
    Of these, a term enters the lexicon if it marks ``least_documents`` toxic documents that no
    stronger term marks; words that merely accompany an insult do not. Beginnings of 4 to
    ``longest`` letters cover inflected forms that the labelled rows do not show. ``labelled``
    should be a bounded sample: the candidate terms of its toxic rows are compared on the driver.
    Rows with a null label are left out.
    """
    def terms_of(text: str) -> Counter[str]:
        found: Counter[str] = Counter()
        for word, times in Counter(fold(text)).items():
            for term in _terms(word, 4, longest):
                found[term] += times
        return found

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders, uses = (Counter(), Counter()), (Counter(), Counter())
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"]):
                found = terms_of(text)
                holders[label].update(found.keys())
                uses[label].update(found)
        terms = list(holders[0].keys() | holders[1].keys())
        if terms:
            yield pd.DataFrame({"term": pd.Series(terms, dtype=object)}
                               | {name: [seen[term] for term in terms] for name, seen in
                                  zip(("clean", "toxic", "clean_uses", "toxic_uses"), holders + uses)})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = stage(rows.where("label in (0, 1)"), "labelled-texts")
    totals = {row["label"]: (row["documents"] + 1, (row["letters"] or 0) + 1) for row in rows.groupBy("label")
              .agg(F.count("*").alias("documents"), F.sum(F.length("text")).alias("letters")).collect()}
    (clean, clean_letters), (toxic, toxic_letters) = totals.get(0, (1, 1)), totals.get(1, (1, 1))
    counts = (rows.mapInPandas(count, "term string, clean long, toxic long, clean_uses long, toxic_uses long")
              .groupBy("term").agg(*[F.sum(name).alias(name) for name in ("clean", "toxic", "clean_uses", "toxic_uses")])
              .where(F.col("toxic") >= least_documents))
    ratio = F.expr(f"(toxic_uses / {toxic_letters}D) / ((clean_uses + 0.5D) / {clean_letters}D)")
    surely = F.expr(f"ln((toxic / {toxic}D) / ((clean + 0.5D) / {clean}D)) / sqrt(1D / toxic + 1D / (clean + 0.5D))")
    learned = counts.where((ratio >= least_ratio) & (surely >= certainty)).select("term", ratio.alias("ratio"))
    weights = {row["term"]: min(math.log(row["ratio"]), 8.0) for row in learned.collect()}

    def known(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"terms": [sorted(terms_of(text).keys() & weights.keys())
                                          for text in frame["text"]]})

    marked = rows.where("label = 1").mapInPandas(known, "terms array<string>").collect()
    chosen = _cover([row["terms"] for row in marked], weights, least_documents)
    insults = {insult + " ": weights.get(insult + " ", 4.0) for insult in INSULTS}
    return insults | {term: weights[term] for term in sorted(chosen)}


class Matcher:
    """Sums the weights of lexicon terms in a text, less what exception phrases cover."""

    def __init__(self, lexicon: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS):
        self.automaton = ahocorasick.Automaton()
        # words are set apart by two spaces, so that neighbours can both match
        for term, weight in lexicon.items():
            self.automaton.add_word(" " + term, weight)
        for phrase in exceptions:
            self.automaton.add_word(" " + "  ".join(fold(phrase)) + " ", 0.0)
        self.automaton.make_automaton()

    def score(self, text: str | None) -> float:
        words = fold(text)
        if not words or not len(self.automaton):
            return _likelihood(0.0, 0)
        line = " " + "  ".join(words) + " "
        # the longest match wins, so a phrase hides the insult that it contains
        return _likelihood(sum(weight for _, weight in self.automaton.iter_long(line)), len(words))


def _likelihood(weight: float, words: int) -> float:
    """A weight sum as a share between 0 and 1; long texts need more of it.

    Any long text holds some listed beginning by chance, so the sum counts against the length.
    """
    return 1 / (1 + math.exp(3 - weight / (1 + words / 500)))


def toxicity(text: Column | str, lexicon: dict[str, float],
             exceptions: Iterable[str] = EXCEPTIONS) -> Column:
    """How likely a text is toxic, from 0 to 1, by its lexicon terms and its length.

    Look-alike letters, accents and digits in place of letters are undone first. Every word
    of the text counts. A null or empty text scores as one without any lexicon term.
    """
    matcher: list[Matcher] = []
    exceptions = tuple(exceptions)

    def score(texts: pd.Series) -> pd.Series:
        if not matcher:
            matcher.append(Matcher(lexicon, exceptions))
        return texts.map(matcher[0].score, na_action=None).astype(float)
    return pandas_udf(score, "double")(text)


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """The labelled documents to learn from: at most ``max_rows``, half of them per label.

    The choice goes by a hash of the document id. Its bound is what makes the join a
    broadcast, so documents are read once and not shuffled.
    """
    halves = [labels.where(F.col("toxic") == label).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2) for label in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(halves[0].union(halves[1])), "doc_id")
