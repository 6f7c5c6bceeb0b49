"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


#: Stored bytes of input per task of CPU-heavy work: some 50,000 articles, scored in under a minute.
TASK_BYTES = 4 << 20
#: Spark gives rows that come from Python or an RDD an estimate above this.
UNKNOWN_BYTES = 1 << 60


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a plan, or None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def input_bytes(df: DataFrame) -> int | None:
    """The estimated size of what a plan reads, or None when unavailable.

    Joins do not distort it, as they do the estimate of a whole plan.
    """
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        size = sum(int(str(leaves.apply(at).stats().sizeInBytes())) for at in range(leaves.size()))
    except Exception:
        return None
    return size if size < UNKNOWN_BYTES else None


def spread(df: DataFrame, min_partitions: int | None = None, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core, and more as the input grows.

    Files are only split between row groups, and one group of short texts can hold a million rows.
    Rows are therefore dealt out round-robin: no task gets much more than ``task_bytes`` of the
    input, so that its time does not grow with the table.
    """
    size = input_bytes(df)
    if size is None:
        return df
    return df.repartition(max(min_partitions or df.sparkSession.sparkContext.defaultParallelism, -(-size // task_bytes)))


def fence(df: DataFrame, name: str = "rows") -> DataFrame:
    """End a plan in an ``observe`` node (it counts rows).

    Catalyst does not push filters through it, so a later filter on a computed
    column reads the computed value instead of copying its expression below.
    """
    import uuid
    from pyspark.sql import functions as F
    return df.observe(f"{name}_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("rows"))


TRAINING_PARTITION_ROWS = 200_000


def place_for_training(df: DataFrame, partition_rows: int = TRAINING_PARTITION_ROWS) -> DataFrame:
    """Place a learner's rows by their content, so that equal rows give an equal model.

    Tree learners draw their samples per partition and in row order. The number of
    partitions follows from the row count, a row's partition and place from its values:
    how the input was partitioned no longer matters. Few large partitions also suit
    learners that run several jobs per round.
    """
    from pyspark.sql import functions as F
    comparable = [F.col(f"`{name}`") for name, kind in df.dtypes
                  if not kind.startswith(("vector", "map", "udt"))]
    parts = max(1, -(-df.count() // partition_rows))
    placed = df.withColumn("_place", F.xxhash64(*comparable))
    return placed.repartition(parts, "_place").sortWithinPartitions("_place").drop("_place")
