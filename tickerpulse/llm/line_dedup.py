"""Lines repeated across documents, found with levelled sorted runs of line hashes."""

from __future__ import annotations

from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.folders import list_parts
from ..session import new_run_dir
from .staging import stage

BLANK = " \t\n\x0b\x0c\r"
SHORTEST = 10


def line_key(line: str) -> bytes | None:
    """What makes lines equal: a hash of the trimmed line, A-Z lower-cased; None if short."""
    line = line.strip(BLANK)
    if len(line) < SHORTEST:
        return None
    return blake2b(line.encode("utf-8", "replace").lower(), digest_size=16).digest()


def _keys(texts: pd.Series) -> pd.Series:
    return pd.Series([list({line_key(line) for line in (text or "").split("\n")} - {None})
                      for text in texts], dtype=object)


class LineRuns:
    """The line hashes seen so far, as sorted runs that are merged level by level.

    Each batch of documents adds one run. When ``fanout`` runs of a level have come
    together they are merged into one run of the next level, so there are few runs to join
    however many batches came before. Runs lie in ``folder``, each named for the first and
    last batch it covers; opening the folder again continues where it ended. Runs that a
    merge has replaced stay there, unused.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.folder = folder or new_run_dir(spark, "line-runs")

    def runs(self) -> list[tuple[int, int]]:
        """First and last batch of each run in use, oldest first."""
        spans = sorted((tuple(map(int, name.split("-"))) for name in list_parts(self.spark, self.folder)),
                       key=lambda span: (span[0], -span[1]))
        live: list[tuple[int, int]] = []
        for first, last in spans:
            if not live or first > live[-1][1]:
                live.append((first, last))
        return live

    def _read(self, spans: list[tuple[int, int]]) -> DataFrame:
        paths = [f"{self.folder}/part={first}-{last}" for first, last in spans]
        return self.spark.read.schema("key binary, doc_id long").parquet(*paths)

    def _write(self, run: DataFrame, first: int, last: int) -> None:
        run.repartitionByRange("key").sortWithinPartitions("key").write.parquet(
            f"{self.folder}/part={first}-{last}")

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of (``doc_id``, ``key``) rows; return those to drop.

        A key is new if no earlier batch had it, and then belongs to the batch's smallest
        document id. Every other document loses it.
        """
        live = self.runs()
        fresh = lines.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        if live:
            fresh = fresh.join(self._read(live), "key", "left_anti")
        batch = live[-1][1] + 1 if live else 0
        self._write(fresh, batch, batch)
        dropped = stage(lines.join(self._read([(batch, batch)]), ["key", "doc_id"], "left_anti"),
                        "dropped-lines")
        self._merge()
        return dropped

    def _merge(self) -> None:
        span = 1
        while True:
            level = [run for run in self.runs() if run[1] - run[0] + 1 == span]
            if len(level) < self.fanout:
                return
            self._write(self._read(level), level[0][0], level[-1][1])
            span *= self.fanout


def _keep(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, keys in zip(texts, dropped):
        lines = (text or "").split("\n")
        gone = set(map(bytes, keys)) if keys is not None else set()
        kept = [line for line in lines if line_key(line) not in gone] if gone else lines
        rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept_text"], dtype=object)


def drop_repeated_lines(docs: DataFrame, runs: LineRuns | None = None, batches: int = 4,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep each line of ten or more characters only in the first document that has it.

    Lines are equal if they differ only in white space at their ends and in the case of A-Z.
    Documents go through ``runs`` in ``batches`` of ascending id, so "first" means the
    smallest id here; with runs from an earlier call, older documents come before all.
    A document keeps repeats of a line within itself, and all its short lines.

    Returns one row per input row: ``doc_id``, ``n_lines`` before dropping, ``n_dropped``
    and ``kept_text``. A null or empty text is one empty line. Rows that share an id are
    one document; rows with a null id keep all their lines and count for no other row.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = runs or LineRuns(docs.sparkSession)
    cuts = docs.agg(F.percentile_approx("doc_id", [n / batches for n in range(1, batches)])
                    if batches > 1 else F.array()).first()[0] or []
    dropped = None
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = docs.where("doc_id is not null")
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        lines = batch.select("doc_id", F.explode(pandas_udf(_keys, "array<binary>")("text")).alias("key"))
        part = runs.add(stage(lines, "line-keys"))
        dropped = part if dropped is None else dropped.union(part)
    lost = stage(dropped.groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "lines-to-drop")
    kept = pandas_udf(_keep, "n_lines long, n_dropped long, kept_text string")("text", "keys")
    return docs.join(lost, "doc_id", "left").select("doc_id", kept.alias("kept")).select("doc_id", "kept.*")
