"""Scored exports as CSV run folders, reading them back, picking one run, JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse import schemas

LIST_COLUMNS = ("keywords", "neg_keywords_hit")
EXPORT_COLUMNS = tuple(f.name for f in schemas.SCORED_EXPORT.fields)
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def flatten_scored(scored: DataFrame) -> DataFrame:
    """The export layout: both lists joined with '|' ('' for an empty list)."""
    cols = [F.array_join(F.coalesce(F.col(c), F.array().cast("array<string>")), "|").alias(c)
            if c in LIST_COLUMNS else F.col(c) for c in EXPORT_COLUMNS]
    return scored.select(*cols)


def export_scored(scored: DataFrame, run_dir: str) -> DataFrame:
    """Write one run as CSV with a header under ``run_dir``; returns the exported rows."""
    flat = flatten_scored(scored)
    flat.write.mode("errorifexists").options(**CSV_OPTIONS).csv(run_dir)
    return read_export(scored.sparkSession, run_dir)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SCORED_EXPORT).options(**CSV_OPTIONS).csv(path)


def scan_scored(spark: SparkSession, path: str) -> DataFrame:
    """Exports read back with the fixed schema, lists split on '|' ('' or null -> [])."""
    flat = read_export(spark, path)
    cols = [F.when(F.coalesce(F.col(c), F.lit("")) == "", F.array().cast("array<string>"))
            .otherwise(F.split(F.col(c), r"\|")).alias(c)
            if c in LIST_COLUMNS else F.col(c) for c in EXPORT_COLUMNS]
    return flat.select(*cols)


def pick_snapshot(spark: SparkSession, root: str, rule: str = "newest") -> DataFrame:
    """The newest or the largest run under ``root``, all of its data files taken together.

    A run is one folder. Its time is that of its newest file, its size the sum of all;
    both come from file metadata (``_metadata``).
    """
    order = {"newest": "modified", "largest": "bytes"}[rule]
    files = (spark.read.schema(schemas.SCORED_EXPORT).options(**CSV_OPTIONS).csv(f"{root}/*")
             .select("_metadata.file_path", "_metadata.file_size",
                     "_metadata.file_modification_time").distinct())
    runs = files.groupBy(F.regexp_extract("file_path", r"^(.*)/[^/]+$", 1).alias("run_dir")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"),
        F.max("file_modification_time").alias("modified"))
    best = runs.agg(F.max_by(F.struct("run_dir", "files", "bytes", "modified"),
                             F.struct(F.col(order), F.col("run_dir"))).alias("b"))
    return best.select(F.lit(rule).alias("rule"), "b.*")


def read_snapshot(spark: SparkSession, root: str, rule: str = "newest") -> DataFrame:
    """All rows of the chosen run, with their lists split; no rows where there is no run."""
    chosen = pick_snapshot(spark, root, rule).first()["run_dir"]
    return scan_scored(spark, chosen) if chosen else scan_scored(spark, f"{root}/*")


def write_forecast_report(points: DataFrame, path: str) -> DataFrame:
    """Nest forecast points as measure -> models -> dated points; write JSON and read it back."""
    per_model = points.groupBy("measure", "model").agg(
        F.first("success").alias("success"), F.first("error").alias("error"),
        F.first("mae").alias("mae"), F.first("rmse").alias("rmse"),
        F.array_sort(F.collect_list(F.struct(
            "step", F.date_format("date", "yyyy-MM-dd").alias("date"), "value", "lower",
            "upper"))).alias("points"))
    nested = per_model.groupBy("measure").agg(
        F.array_sort(F.collect_list(F.struct("model", "success", "error", "mae", "rmse",
                                             "points"))).alias("models"))
    return write_report(nested, path)


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Write a small table as one JSON file in a new folder and read it back."""
    rows.coalesce(1).write.json(path)
    return rows.sparkSession.read.schema(rows.schema).json(path)
