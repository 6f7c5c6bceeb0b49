"""Column -> Column building blocks shared by the operators."""

from tickerpulse.functions.dates import parse_loose_timestamp, parse_feed_date
from tickerpulse.functions.numbers import round_exact
from tickerpulse.functions.text import article_text, clean_text, trim_space

__all__ = ["article_text", "clean_text", "trim_space", "round_exact",
           "parse_loose_timestamp", "parse_feed_date"]
