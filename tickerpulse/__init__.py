"""tickerpulse: market-news analytics as composable Spark DataFrame operators.

Articles are ingested from landed RSS payloads or CSV exports, scored for
sentiment, sector and risk, linked to tickers and to the price move that
followed, used to train MLlib classifiers, rolled up into daily series that are
forecast per key, and summarised into the tables an analyst reads.
"""

__version__ = "0.1.0"
