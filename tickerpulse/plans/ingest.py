"""Ingestion jobs: landed feed payloads or CSV rows -> new articles in the store.

Both jobs classify the incoming entries, append the new ones as one part of
the store and write the load report next to it. A rerun with the same inputs
finds every key stored already and appends nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.ingest import (CSV_ORDER, FEED_ORDER, classify_entries, first_arrivals,
                                           ingest_report)
from tickerpulse.plans.store import ArticleStore
from tickerpulse.sources.csv_rows import map_csv_rows
from tickerpulse.sources.feeds import feed_items
from tickerpulse.sources.folders import write_once


@dataclass
class LoadResult:
    appended: DataFrame
    report: DataFrame
    part: str


def _run_load(store: ArticleStore, classified: DataFrame, order, as_of, part: str,
              by_source: bool, report_dir: str | None) -> LoadResult:
    # parse and classify once: the written entries feed both the append and the report
    staging = f"{store.root}/staging/part={part}"
    write_once(classified, staging)
    classified = classified.sparkSession.read.parquet(staging)
    candidates = classified.where(F.col("status") == "candidate")
    appended = store.append(first_arrivals(store.without_stored(candidates, part), order, as_of), part)
    report = ingest_report(classified, appended, by_source=by_source)
    target = report_dir or f"{store.root}/reports/part={part}"
    write_once(report.coalesce(1), target, "json")
    return LoadResult(appended, report.sparkSession.read.schema(report.schema).json(target), part)


def ingest_feeds(payloads: DataFrame, store: ArticleStore, as_of=None, part: str | None = None,
                 report_dir: str | None = None) -> LoadResult:
    """Parse payloads, drop stale or invalid entries and append new keys to the store."""
    classified = classify_entries(feed_items(payloads), as_of)
    return _run_load(store, classified, FEED_ORDER, as_of, part or f"feeds-{uuid.uuid4().hex[:12]}",
                     True, report_dir)


def ingest_csv(rows: DataFrame, store: ArticleStore, as_of=None, part: str | None = None,
               report_dir: str | None = None) -> LoadResult:
    """Map CSV lines to articles and append those whose (source, title) is new."""
    classified = classify_entries(map_csv_rows(rows, as_of), as_of)
    return _run_load(store, classified, CSV_ORDER, as_of, part or f"csv-{uuid.uuid4().hex[:12]}",
                     False, report_dir)
