"""The (source, title) keys of an article store, kept so that large loads need not shuffle them.

Keys lie in runs, each a table bucketed by key. A load is dealt into the same buckets once and
compared with run after run; the runs stay where they are. What was appended since the last
time becomes a new run first. When several runs of a level have gathered they are merged into
one of the next level, so their number grows only with the logarithm of the store. A run
names the store's parts that it covers: one that a larger run covers too is passed over.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.sources.folders import list_parts

KEYS = ("source", "title")
#: Runs of one level that are merged into one of the next.
MERGE_AT = 4


@dataclass(frozen=True)
class Run:
    path: str
    level: int
    parts: frozenset
    buckets: int


class KeyIndex:
    """Runs under ``root``, each a folder ``part=<name>`` with the tables ``keys`` and ``meta``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def runs(self) -> list[Run]:
        """The runs that together cover all indexed parts, largest first."""
        found = []
        for name in list_parts(self.spark, f"{self.root}/meta"):
            meta = json.loads(self.spark.read.text(f"{self.root}/meta/part={name}").first()[0])
            found.append(Run(f"{self.root}/keys/{name}", meta["level"], frozenset(meta["parts"]), meta["buckets"]))
        found.sort(key=lambda run: (-len(run.parts), run.path))
        kept: list[Run] = []
        for run in found:
            if not any(run.parts <= other.parts for other in kept):
                kept.append(run)
        return kept

    def read(self, run: Run) -> DataFrame:
        """A run as the bucketed table it is; sessions that did not write it register it first."""
        table = f"article_keys_{run.path.rpartition('/')[2]}"
        if not self.spark.catalog.tableExists(table):
            by = ", ".join(KEYS)
            self.spark.sql(f"CREATE TABLE {table} (source STRING, title STRING) USING parquet CLUSTERED BY ({by}) "
                           f"SORTED BY ({by}) INTO {run.buckets} BUCKETS LOCATION '{run.path}'")
        return self.spark.table(table)

    def _write(self, keys: DataFrame, level: int, parts: frozenset, buckets: int) -> None:
        name = uuid.uuid4().hex
        (keys.select(*KEYS).repartition(buckets, *KEYS).write.bucketBy(buckets, *KEYS).sortBy(*KEYS)
         .option("path", f"{self.root}/keys/{name}").saveAsTable(f"article_keys_{name}"))
        # the run counts once its description is complete
        meta = json.dumps({"level": level, "parts": sorted(parts), "buckets": buckets})
        self.spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.text(f"{self.root}/meta/part={name}")

    def cover(self, keys_of, parts: list[str]) -> None:
        """Index the parts that no run covers yet; ``keys_of`` reads a list of parts."""
        runs = self.runs()
        buckets = runs[0].buckets if runs else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        missing = frozenset(parts).difference(*[run.parts for run in runs])
        if missing:
            self._write(keys_of(sorted(missing)), 0, missing, buckets)
        level = 0
        while True:
            same = [run for run in self.runs() if run.level == level]
            if len(same) >= MERGE_AT:
                keys = self.read(same[0])
                for run in same[1:]:
                    keys = keys.union(self.read(run))
                self._write(keys, level + 1, frozenset().union(*[run.parts for run in same]), buckets)
            elif not any(run.level > level for run in self.runs()):
                return
            level += 1

    def without_known(self, rows: DataFrame) -> DataFrame:
        """The rows whose key is in no run."""
        for run in self.runs():
            rows = rows.join(self.read(run).hint("merge"), list(KEYS), "left_anti")
        return rows
