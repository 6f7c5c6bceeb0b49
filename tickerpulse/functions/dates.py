"""Parsing of the loosely formatted publish dates found in feeds and CSV files.

Accepted: ISO 8601 date-times with 'Z' or a +hh:mm offset (seconds and fractions may be
missing), 'yyyy-MM-dd HH:mm:ss' and 'yyyy-MM-dd' read as UTC, and RFC 822 dates with a
numeric zone or GMT. Anything else is null. Results are UTC instants; the session time
zone must be UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpulse.functions.text import trim_space

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
_ZONE = r"(Z|[+-]\d{2}:\d{2})"
_DAY = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
_WEEKDAY = r"((Mon|Tue|Wed|Thu|Fri|Sat|Sun),\s*)"
_RFC822 = r"\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}(:\d{2})? (GMT|[+-]\d{4})$"


def _iso(raw: Column) -> Column:
    """Spark reads a zone only after seconds."""
    return F.regexp_replace(raw, r"(T\d{2}:\d{2})(?=Z|[+-]|$)", "$1:00").try_cast("timestamp")


def _rfc822(raw: Column) -> Column:
    plain = F.regexp_replace(F.regexp_replace(raw, f"^{_WEEKDAY}", ""), "GMT$", "+0000")
    return F.coalesce(F.try_to_timestamp(plain, F.lit("d MMM yyyy HH:mm:ss Z")),
                      F.try_to_timestamp(plain, F.lit("d MMM yyyy HH:mm Z")))


def parse_loose_timestamp(c, needs_weekday: bool = False, needs_zone: bool = True) -> Column:
    """Parse one raw date string; null when it matches no accepted form.

    ``needs_weekday`` refuses RFC 822 dates without one. Without ``needs_zone`` an ISO 8601
    date-time that names no zone is read as UTC.
    """
    raw = trim_space(F.col(c) if isinstance(c, str) else c)
    return (F.when(raw.rlike(f"{_ISO}{_ZONE}{'' if needs_zone else '?'}$"), _iso(raw))
            .when(raw.rlike(_DAY), raw.try_cast("timestamp"))
            .when(raw.rlike(f"^{_WEEKDAY}{'' if needs_weekday else '?'}{_RFC822}"), _rfc822(raw)))


def parse_feed_date(c) -> Column:
    """Feed ``pubDate``: RFC 822 or ISO 8601, null when absent or unreadable."""
    return parse_loose_timestamp(c, needs_zone=False)
