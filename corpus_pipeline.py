"""Prepares a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``, where ``folder``
holds the labelled and benchmark tables, and returns the documents that remain, with the
columns of ``docs``; the last returns each document's shard. A null id never leads to a
document being dropped as a copy, and a null text passes the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerpulse.llm import contamination, mixing, near_duplicates, queries, sharding, toxicity
from tickerpulse.llm.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic."""
    score = toxicity.toxicity("text", queries.toxicity_lexicon(spark, folder))
    return docs.where(score < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Every row is stored under a number of its own and grouped by that, so ids may repeat:
    different texts under one id are documents of their own, and a row that repeats both
    the id and the text of another is its copy.
    """
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    groups = near_duplicates.near_duplicates(rows.where("doc.doc_id is not null"), id_col="row", text_col="doc.text")
    # texts without words are alike only if they and their ids are the same
    text = F.col("doc.text")
    blank = F.when(~F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), F.struct("doc.doc_id", text))
    members = stage(groups.select(F.col("doc_id").alias("row"), "component_id")
                    .join(rows.select("row", "doc.doc_id", blank.alias("blank")), "row")
                    .select("row", "doc_id", F.struct(F.when(F.col("blank").isNull(), F.col("component_id")).alias("of"),
                                                      "blank").alias("group")), "near-copy-groups")
    first = members.groupBy("group").agg(F.min(F.struct("doc_id", "row"))["row"].alias("first"))
    copies = stage(members.join(first, "group").where("row != first").select("row"), "near-copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    marked = contamination.mark_contaminated(docs, benchmark, found_col="_benchmark_items")
    return marked.where(F.size("_benchmark_items") == 0).drop("_benchmark_items")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 1, 2 and 3 in turn; training order."""
    plan = stage(mixing.plan_mix(docs, mixing.repeating_weights(docs, (1, 2, 3))), "mix-plan")
    return mixing.training_sequence(docs, plan)


def shard_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign the mixed documents to sixteen shards of nearly equal bytes."""
    return sharding.kd_shards(docs, shards=16)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("benchmark decontamination", drop_contaminated), ("source mixing", mix_sources),
          ("sharding", shard_corpus)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, storing what each one leaves."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
