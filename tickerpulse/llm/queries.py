"""The corpus operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import (contamination, licences, line_dedup, mixing, near_duplicates, neighbours, sharding,
               toxicity, url_filter, warc)

#: Scores from which a document counts as toxic.
TOXIC_FROM = 0.7
#: Sites and folders that a crawl is told to keep or to leave out.
SITE_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> F.Column:
    """A third of the documents, chosen by id, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_lexicon(spark: SparkSession, folder: str) -> dict[str, float]:
    """The toxic terms that the labelled documents show, held-out rows left aside."""
    known = _table(spark, folder, "labels").where(~held_out())
    return toxicity.learn_lexicon(toxicity.training_rows(_table(spark, folder, "documents"), known))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document's whole text."""
    score = toxicity.toxicity("text", toxicity_lexicon(spark, folder))
    return (_table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    marked = contamination.mark_contaminated(_table(spark, folder, "documents"),
                                             _table(spark, folder, "benchmark"))
    return marked.select("doc_id", F.inline("benchmark_items"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a run takes when sources weigh 1, 2 and 3 in turn.

    Documents come in the order in which the run first reads them; those it never reads come last.
    """
    docs = _table(spark, folder, "documents")
    plan = mixing.plan_mix(docs, mixing.repeating_weights(docs, (1, 2, 3)))
    return (plan.select("doc_id", "size", "source_size", "target", "taken", "position")
            .orderBy(F.asc_nulls_last("position"), "doc_id"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes over all documents."""
    placed = sharding.kd_shards(_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in every document."""
    return _table(spark, folder, "documents").select("doc_id", F.inline(licences.licence_notices("text")))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that an earlier one has."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through WARC archives that were made seekable."""
    archives = warc.export_pages(_table(spark, folder, "pages"))
    records = warc.read_records(warc.normalise_archives(archives))
    return records.select(warc.page_id_of("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", warc.page_id_of("refers_to").alias("refers_to"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep or block every page, by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), SITE_RULES)
