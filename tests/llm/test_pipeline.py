import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_the_whole_pipeline_on_repeated_ids_and_clashing_columns(spark, tmp_path):
    """Made-up documents: toxic ones, copies, benchmark passages and clean texts."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abdegiklmnoprstuv", k=draw.randrange(3, 9))) for _ in range(3000)]
    prose = lambda n=80: " ".join(draw.choices(words, k=n))
    items, clean, copied = [prose(40) for _ in range(3)], [prose() for _ in range(60)], prose()
    rows = [(i, text, "en", "ab"[i % 2]) for i, text in enumerate(clean)]
    toxic = [(100 + i, f"{prose(30)} you filthy vrakken {prose(30)}", "en", "a") for i in range(30)]
    rows += toxic
    rows += [(200, copied, "en", "a"), (201, copied + " end", "en", "b"), (200, copied, "en", "a"), (202, copied.upper(), "en", "a")]
    rows += [(200, prose() + " second text", "en", "b"), (None, prose() + " no id", "en", "b"), (300, None, None, None)]
    rows += [(400 + i, f"{prose(50)} {item} {prose(50)}", "en", "a") for i, item in enumerate(items)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in ("_key", "row", "doc", "_row", "_position", "_id", "_own"):
        docs = docs.withColumn(name, F.concat(F.lit("as is "), F.col("doc_id")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0, 0) for i in range(60)] + [(i, 0, 1) for i, *_ in toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left, kept = docs, {}
    for name, step in corpus_pipeline.STAGES[:3]:
        left = corpus_pipeline.stage(step(spark, left, str(tmp_path)), f"test-{name.replace(' ', '-')}")
        assert left.columns == docs.columns
        kept[name] = left.collect()
    assert {row["doc_id"] for row in kept["toxicity"]} == {row[0] for row in rows} - {row[0] for row in toxic}
    texts = [row["text"] for row in kept["near duplicates"]]
    assert sorted(map(str, texts)) == sorted(map(str, clean + [copied] + [row[1] for row in rows[-6:]]))
    assert all(row["_key"] == (row["doc_id"] is not None and f"as is {row['doc_id']}" or None) for row in kept["near duplicates"])
    assert len(kept["benchmark decontamination"]) == len(texts) - 3

    shards = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in shards} <= {row["doc_id"] for row in kept["benchmark decontamination"]}
    assert len({row["shard"] for row in shards}) == 16
