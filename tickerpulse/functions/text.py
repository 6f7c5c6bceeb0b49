"""Text cleaning expressions. All run inside the JVM, no Python workers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes: (?U) makes \s cover Unicode white space (no-break space, tabs, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE_RUN = r"(?U)\s+"
_TAG = r"<[^>]+>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Trim Unicode white space at both ends (``trim`` alone keeps tabs)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c) -> Column:
    """Replace each tag-shaped run with a space, collapse white space, trim.

    Entities such as ``&amp;`` are kept; null stays null.
    """
    no_tags = F.regexp_replace(_col(c), _TAG, " ")
    return trim_space(F.regexp_replace(no_tags, _ANY_SPACE_RUN, " "))


def article_text(title="title", summary="summary") -> Column:
    """Title, a space and the summary (null as ''), trimmed: the input of every scorer."""
    return trim_space(F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "),
                               F.coalesce(_col(summary), F.lit(""))))


def has_text(c) -> Column:
    """True when the string holds at least one non-white-space character."""
    return F.coalesce(F.regexp_like(_col(c), F.lit(r"(?U)\S")), F.lit(False))


_WORD = r"[\p{L}\p{M}\p{Nd}_]"


def mentions(text: Column, term: str | Column, whole_word: bool = False) -> Column:
    """True when ``text`` holds ``term``; with ``whole_word`` only where no word character adjoins it.

    Word characters are letters, combining marks, decimal digits and the underscore. Case counts.
    """
    term = F.lit(term) if isinstance(term, str) else term
    found = F.contains(text, term)
    if not whole_word:
        return found
    quoted = F.concat(F.lit(rf"(?<!{_WORD})\Q"), F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(rf"\E(?!{_WORD})"))
    return F.when(found, F.regexp_like(text, quoted)).otherwise(found)
