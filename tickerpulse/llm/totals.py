"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: Parts that each group is summed in.
PARTS = 1024


def running_totals(rows: DataFrame, group: str, key: str, value: str, before: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows that precede a row in its group.

    Rows are in random order, by a hash of ``key``; ties go by ``key`` and ``value``. A
    group is dealt into parts by that hash: parts are summed first, so no task sees more
    than one part of a group. ``group`` must not be null. ``rows`` is read twice, so it
    should be a stored table.
    """
    rows = rows.withColumn("_order", F.xxhash64(key))
    rows = rows.withColumn("_part", F.shiftrightunsigned("_order", 54).cast("int"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
             .withColumn("_sum", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))))
    within = (Window.partitionBy(group, "_part").orderBy("_order", key, value)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(parts, [group, "_part"])
            .withColumn(before, F.col("_sum") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_order", "_part", "_sum"))
