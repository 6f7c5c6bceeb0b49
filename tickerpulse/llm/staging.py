"""Intermediate tables in the cluster's shared folder, so lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared work folder and read it back.

    The result no longer depends on the plan that made it, and it is computed once
    however often it is used.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
