"""Split a corpus into shards of nearly equal bytes along its metadata, by a k-d tree."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from .staging import stage
from .totals import running_totals

#: Steps that each dimension is cut into, and parts of a shard that one cell may weigh.
STEPS, FINENESS = 64, 64


def text_metadata(text_col: str = "text", language_col: str = "lang") -> dict[str, Column]:
    """Dimensions in which equal texts are equal: the language's first letters and the length."""
    letters = F.rpad(F.coalesce(F.col(language_col).cast("string"), F.lit("")), 2, " ")
    return {"language": F.ascii(letters) * 128.0 + F.ascii(F.substring(letters, 2, 1)),
            "length": F.log1p(F.coalesce(F.octet_length(text_col), F.lit(0)).cast("double"))}


def halve(cells: DataFrame, axes: list[str]) -> DataFrame:
    """Halve every shard at its weighted median along its widest axis.

    Cells are summed by block first. Only these sums, at most ``STEPS`` for each combination of
    axis steps, are put in order for a whole shard; each block is then ordered on its own.
    """
    block, whole = ["shard", *axes, "block"], Window.partitionBy("shard")
    blocks = cells.groupBy(*block).agg(F.sum("bytes").alias("_bytes"))
    widths = {axis: F.max(axis).over(whole) - F.min(axis).over(whole) for axis in axes}
    blocks = blocks.withColumns({"_" + axis: width for axis, width in widths.items()})
    widest = F.greatest(*["_" + axis for axis in axes], F.lit(0))
    across = F.coalesce(*[F.when(F.col("_" + axis) == widest, F.col(axis)) for axis in axes])
    earlier = whole.orderBy("_across", *axes, "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_across", across).select(
        *block, F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_before"),
        (F.sum("_bytes").over(whole) / 2).alias("_half"))
    upto = Window.partitionBy(*block).orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_before") + F.sum("bytes").over(upto) - F.col("bytes") / 2
    return (cells.join(blocks, block).withColumn("_upper", (middle > F.col("_half")).cast("int"))
            .select(*axes, "block", "cell", "part", "bytes", (F.col("shard") * 2 + F.col("_upper")).alias("shard")))


def kd_shards(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None,
              dimensions: dict[str, Column] | None = None, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Assign documents to shards of nearly equal bytes whose documents are alike.

    The corpus is halved again and again, each part at its weighted median along its widest
    metadata dimension, until parts reach ``target_bytes``; or give the number of ``shards``,
    a power of two. ``dimensions`` are numeric columns, by default language and length.

    Medians are taken over cells: documents alike in every dimension and in a hash of the
    text. So equal texts stay together, except where a cut falls inside a group that is
    itself a good part of a shard; such heavy cells are divided by document id.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus one),
    ``text_crc32``, ``shard`` and ``slot``, its place in the shard, without gaps from 0.
    A null text counts as an empty one, a null dimension as 0. An empty table gives an empty result.
    """
    dimensions = dimensions or text_metadata(text_col)
    axes = [f"axis{place}" for place in range(len(dimensions))]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stage(docs.select(
        F.col(id_col).alias("doc_id"), F.crc32(text).alias("text_crc32"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.xxhash64(text).alias("text_hash"),
        *[F.coalesce(column.cast("double"), F.lit(0.0)).alias(axis)
          for axis, column in zip(axes, dimensions.values())]), "document-metadata")
    totals = rows.agg(F.sum("size").alias("bytes"), *[F.struct(F.min(axis), F.max(axis)).alias(axis)
                                                      for axis in axes]).first()
    total = totals["bytes"] or 0
    if shards is None:
        shards = 2 ** max(0, math.ceil(math.log2(max(1, total) / target_bytes)))
    if shards & shards - 1:
        raise ValueError("the number of shards must be a power of two")
    for axis in axes:
        low, high = totals[axis]
        span = (high or 0) - (low or 0) or 1.0
        rows = rows.withColumn(axis, F.floor((F.col(axis) - F.lit(low or 0.0)) / span * (STEPS - 1)).cast("int"))
    cell = [*axes, "cell"]
    rows = rows.withColumn("cell", F.pmod("text_hash", F.lit(shards * FINENESS)))
    limit = max(1, total // (shards * FINENESS))
    # stored, so that its size is known: while it is small, rows of a very common text stay where they are
    heavy = stage(rows.groupBy(*cell).agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * limit)
                  .select(*cell, F.ceil(F.col("bytes") / limit).alias("parts")), "heavy-cells")
    rows = stage(rows.join(heavy, cell, "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0))).drop("parts", "text_hash"),
        "document-cells")
    cells = stage(rows.groupBy(*cell, "part").agg(F.sum("size").alias("bytes")).withColumns(
        {"block": F.floor(F.col("cell") / shards), "shard": F.lit(0)}), "cells")
    for _ in range(shards.bit_length() - 1):
        cells = stage(halve(cells, axes), "cells")
    placed = stage(rows.join(cells.drop("bytes", "block"), [*cell, "part"])
                   .select("doc_id", "size", "text_crc32", "shard", F.lit(1).alias("one")), "document-shards")
    return (running_totals(placed, "shard", "doc_id", "one", "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
