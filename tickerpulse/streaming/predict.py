"""Prediction requests as a stream: each request_id answered once, retries included.

A micro-batch answers its distinct request ids that no other batch answered
(checked against the answer table itself, so retries arriving much later are
still skipped) and writes them as its own part, which a replay leaves as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse import schemas
from tickerpulse.operators.predict import predict_requests
from tickerpulse.sources.folders import list_parts, write_once
from tickerpulse.streaming.ingest import stream_part
from tickerpulse.streaming.sources import read_stream


def run_predict_stream(spark: SparkSession, requests_path: str, lexicon: DataFrame, alias_list,
                       answers_dir: str, checkpoint: str, price_model=None, sequence_model=None,
                       max_files: int | None = None) -> DataFrame:
    def answer(batch: DataFrame, batch_id: int) -> None:
        part = stream_part(checkpoint, batch_id)
        others = [p for p in list_parts(spark, answers_dir) if p != part]
        if others:
            done = spark.read.parquet(*[f"{answers_dir}/part={p}" for p in others]) \
                .select("request_id")
            batch = batch.join(done, "request_id", "left_anti")
        out = predict_requests(batch, lexicon, alias_list, price_model, sequence_model)
        write_once(out, f"{answers_dir}/part={part}")

    stream = read_stream(spark, requests_path, schemas.PREDICT_REQUESTS, max_files)
    query = (stream.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    parts = list_parts(spark, answers_dir)
    if not parts:
        empty = predict_requests(spark.createDataFrame([], schemas.PREDICT_REQUESTS), lexicon,
                                 alias_list, price_model, sequence_model)
        return empty
    return spark.read.parquet(*[f"{answers_dir}/part={p}" for p in parts])
