"""Lexicon-based sentiment: compound score, positive/negative/neutral shares, label.

The rules follow the VADER heuristics (Hutto and Gilbert, 2014) on a caller's
lexicon table ``(token, valence, kind)``:

* tokens are the white-space separated words with edge punctuation removed,
  looked up lower-case; ``word`` entries carry a valence, others score 0;
* an all-capitals word in text that also has non-capital words gains 0.733;
* each ``booster`` among the three preceding tokens adds its signed step times
  1, 0.95 or 0.9 (by distance) in the direction of the word's valence, and each
  ``negator`` there multiplies the valence by -0.74;
* words before the first "but" count half, words after it 1.5 times;
* "!" (up to four) adds 0.292 each and repeated "?" a little, in the direction
  of the sum; compound = T / sqrt(T^2 + 15), rounded to 4 places;
* shares weigh a sentiment word as |v| + 1 and a neutral one as 1, 3 places.

The tokens of a text are looked up in a dictionary that every task holds, see
``operators.lexicon_lookup``; shares, rounding and label are expressions on the sums. The
lexicon is bounded (a vocabulary), so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.binding import let
from tickerpulse.functions.numbers import round_exact
from tickerpulse.functions.text import article_text
from tickerpulse.operators.layout import fence, spread
from tickerpulse.operators.lexicon_lookup import sums_column

MAX_LEXICON = 5_000_000
LITERAL_LIMIT = 100_000   # above this many tokens, the lexicon is broadcast

SENTIMENT_FIELDS = ("compound", "positive", "negative", "neutral", "label")


@dataclass
class Lexicon:
    """A loaded lexicon: lower-case token -> (kind, valence), or its broadcast if it is large."""
    entries: dict | None
    shared: object = None


def lexicon_map(lexicon: DataFrame, max_entries: int = MAX_LEXICON) -> Lexicon:
    """Load lower(token) -> (kind, valence) after a size check."""
    rows = (lexicon.select(F.lower("token").alias("token"), "kind", "valence")
            .where(F.col("token").isNotNull())
            .limit(max_entries + 1).collect())
    if len(rows) > max_entries:
        raise ValueError(f"lexicon has more than {max_entries} entries")
    entries: dict = {}
    for r in sorted(rows, key=lambda r: (r.token, r.kind or "", r.valence or 0.0)):
        entries.setdefault(r.token, (r.kind, r.valence))
    if len(entries) > LITERAL_LIMIT:
        return Lexicon(None, lexicon.sparkSession.sparkContext.broadcast(entries))
    return Lexicon(entries)


def sentiment_struct(text: Column, lex: Lexicon) -> Column:
    """Raw sums of one text: struct(c, p, n, u, e, k), finished by ``_finish``."""
    return sums_column(text, lex.entries, lex.shared)


def finish_sentiment(raw: Column) -> Column:
    """Rounded scores and the label from the raw sums of ``sentiment_struct``."""
    return let(raw, _finish)


def _finish(raw: Column) -> Column:
    return let(_shares(raw), _label)


def _shares(raw: Column) -> Column:
    """The compound score, rounded, and the shares before rounding."""
    k, e = raw["k"], raw["e"]
    p = F.when(raw["p"] > raw["n"], raw["p"] + e).otherwise(raw["p"])
    n = F.when(raw["p"] < raw["n"], raw["n"] + e).otherwise(raw["n"])

    def split(s):
        total = s["p"] + s["n"] + s["u"]
        return let(total, lambda t: F.struct(F.when(k == 0, F.lit(0.0)).otherwise(round_exact(raw["c"], 4)).alias("c"), *[
            F.when((k == 0) | (t == 0), F.lit(0.0)).otherwise(F.abs(s[name] / t)).alias(name) for name in "pnu"]))
    return let(F.struct(p.alias("p"), n.alias("n"), raw["u"].alias("u")), split)


def _label(s: Column) -> Column:
    label = (F.when(s["c"] >= 0.05, "positive").when(s["c"] <= -0.05, "negative")
             .otherwise("neutral"))
    return F.struct(s["c"].alias("compound"), round_exact(s["p"], 3).alias("positive"),
                    round_exact(s["n"], 3).alias("negative"), round_exact(s["u"], 3).alias("neutral"),
                    label.alias("label"))


def with_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "text",
                   out: str = "sentiment") -> DataFrame:
    """Add a struct column ``out`` with the sentiment of ``text_col``."""
    lex = lexicon_map(lexicon)
    return df.withColumn(out, finish_sentiment(sentiment_struct(F.col(text_col), lex)))


def sentiment_scores(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per article: compound, positive, negative, neutral and label."""
    scored = fence(with_sentiment(spread(articles).select("article_id", article_text().alias("text")),
                                  lexicon), "sentiment")
    return scored.select("article_id", *[F.col("sentiment")[f].alias(f) for f in SENTIMENT_FIELDS])
