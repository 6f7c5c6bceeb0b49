"""The sentiment of single texts by a lexicon: the part of the rules that looks at every token.

Tasks hold the lexicon as a dictionary and get texts in Arrow batches.
"""

from __future__ import annotations

import math
import re
import string
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpulse.functions.tasks import ship_by_value

CAPS_STEP = 0.733
NEGATION = -0.74
BOOSTER_DECAY = (1.0, 0.95, 0.9)
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAIM_STEP, EXCLAIM_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MAX = 0.18, 0.96
NORMALISER = 15.0

SUMS = "c double, p double, n double, u double, e double, k int"
# Unicode white space; Python's own also has four control characters, which no printable text holds
_WORD = re.compile("[^\t-\r \x85\xa0  -     　]+")


def _words(text: str) -> list[str]:
    """White-space tokens with leading and trailing ASCII punctuation stripped."""
    found = text.split() if text.isprintable() else _WORD.findall(text)
    return [word for word in [word.strip(string.punctuation) for word in found] if word]


def _valence(low: list[str], at: int, base: float, caps: bool, but: int, lexicon: dict) -> float | None:
    """The valence of the sentiment word at ``at`` after its neighbours had their say; None if one has no value."""
    sign = math.copysign(1.0, base)
    v, negators = base + (sign * CAPS_STEP if caps else 0.0), 0
    for place, decay in zip(range(at - 1, -1, -1), BOOSTER_DECAY):
        kind, step = lexicon.get(low[place], (None, None))
        if kind == "booster":
            if step is None:
                return None
            v += sign * (step * decay)
        negators += kind == "negator"
    for _ in range(negators):
        v *= NEGATION
    if but < 0 or at == but:
        return v
    return v * (BUT_BEFORE if at < but else BUT_AFTER)


def text_sums(text: str | None, lexicon: dict) -> tuple:
    """Compound score, positive, negative and neutral sums, emphasis and number of tokens of one text."""
    if text is None:
        return (None,) * 6
    low, questions = _words(text.lower()), text.count("?")
    emphasis = min(text.count("!"), EXCLAIM_MAX) * EXCLAIM_STEP + (
        0.0 if questions <= 1 else questions * QUESTION_STEP if questions <= 3 else QUESTION_MAX)
    felt = [(at, lexicon[word][1]) for at, word in enumerate(low) if word in lexicon and lexicon[word][0] == "word"]
    total, positive, negative, neutral = 0.0, 0.0, 0.0, len(low)
    if felt:
        caps = {at for at, (word, small) in enumerate(zip(_words(text), low)) if word != small and word.upper() == word}
        mixed, but = len(caps) < len(low), low.index("but") if "but" in low else -1
        for at, base in felt:
            if base == 0:
                continue
            v = None if base is None else _valence(low, at, base, mixed and at in caps, but, lexicon)
            if v == 0:
                continue
            neutral -= 1
            total = None if v is None or total is None else total + v
            if v is not None and v > 0:
                positive += v + 1.0
            elif v is not None:
                negative += 1.0 - v
    if total is None:   # a sentiment word or booster without a value
        compound = 1.0
    else:
        total += emphasis if total > 0 else -emphasis if total < 0 else 0.0
        compound = max(min(total / math.sqrt(total * total + NORMALISER), 1.0), -1.0)
    return compound, positive, negative, float(neutral), emphasis, len(low)


def sums_column(text: Column, lexicon: dict, shared=None) -> Column:
    """``text_sums`` of a column; ``shared`` is the broadcast lexicon, if it is too large to travel with the function."""
    ship_by_value(sys.modules[__name__])
    names = [part.split()[0] for part in SUMS.split(", ")]

    def look_up(texts: pd.Series) -> pd.DataFrame:
        known = lexicon if shared is None else shared.value
        return pd.DataFrame(dict(zip(names, zip(*[text_sums(text, known) for text in texts]))), columns=names)

    return F.pandas_udf(look_up, SUMS)(text)
