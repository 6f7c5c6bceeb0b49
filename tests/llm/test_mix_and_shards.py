import random
import zlib

import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import queries
from tickerpulse.llm.mixing import plan_mix, repeating_weights, training_sequence
from tickerpulse.llm.sharding import halve, kd_shards

SCHEMA = "doc_id long, text string, source string, lang string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(1, 60), "hot" if i % 3 else f"s{i % 5}", rng.choice(["en", "de"]), "x")
            for i in range(900)]
    rows += [(900, None, "hot", None, None), (901, "", None, "en", None), (902, "a b\tc\n", None, "en", None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def filled(sizes, weights, limit):
    """Targets by the rule itself: cap, share out the excess by weight, repeat."""
    total, target, open_ = sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        rest = total - sum(target[i] for i in range(len(sizes)) if i not in open_)
        for i in open_:
            target[i] = rest * weights[i] / sum(weights[j] for j in open_)
        over = {i for i in open_ if target[i] > limit * sizes[i]}
        for i in over:
            target[i] = limit * sizes[i]
        if not over:
            return target
        open_ -= over
    return target


def test_targets_and_taken_words(docs):
    plan = plan_mix(docs, repeating_weights(docs, (1, 2, 3)))
    rows = plan.join(docs.select("doc_id", "source", "text"), "doc_id").collect()
    assert len(rows) == 903
    assert all(row["size"] == len((row.text or "").split()) for row in rows)
    assert all(row.taken <= 3 * row["size"] for row in rows)
    sources = sorted({row.source for row in rows}, key=lambda name: (name is None, name))
    sizes = [sum(row["size"] for row in rows if row.source == name) for name in sources]
    targets = filled(sizes, [(1, 2, 3)[i % 3] for i in range(len(sources))], 3)
    for name, size, target in zip(sources, sizes, targets):
        own = [row for row in rows if row.source == name]
        assert {row.source_size for row in own} == {size}
        assert own[0].target == pytest.approx(target)
        assert sum(row.taken for row in own) == pytest.approx(target, abs=1)
    again = plan_mix(docs.repartition(7), repeating_weights(docs, (1, 2, 3)))
    assert again.drop("demand").exceptAll(plan.drop("demand")).count() == 0


def test_changing_weights_order_the_run(spark, docs):
    schedule = spark.createDataFrame([("hot", [0.0, 1.0]), ("s0", [1.0, 0.0])], "source string, weights array<double>")
    plan = plan_mix(docs, schedule, budget=1000)
    rows = plan.where("taken > 0").join(docs.select("doc_id", "source"), "doc_id").collect()
    assert {row.source for row in rows} == {"hot", "s0"}
    assert all((row.position >= 0.5) == (row.source == "hot") for row in rows)
    mixed = training_sequence(docs, plan)
    assert mixed.columns == docs.columns
    order = [row.source for row in mixed.collect()]
    assert order == sorted(order, reverse=True)


def test_documents_without_an_id_are_mixed_in(spark):
    rows = [(None, "a b c", "s", "en", "x"), (None, "d e f", "s", "en", "x"), (1, "g h i", "s", "en", "x")]
    few = spark.createDataFrame(rows, SCHEMA)
    mixed = training_sequence(few, plan_mix(few, repeating_weights(few, (1,))))
    assert sorted(row.text for row in mixed.collect()) == ["a b c", "d e f", "g h i"]


def test_mix_of_nothing(docs):
    empty = docs.limit(0)
    assert plan_mix(empty, repeating_weights(empty, (1, 2))).count() == 0
    blank = docs.where("doc_id in (900, 901)")
    rows = plan_mix(blank, repeating_weights(blank, (1, 2))).collect()
    assert [(row["size"], row.taken, row.position) for row in rows] == [(0, 0, None)] * 2


def test_shards_are_even_and_numbered(docs):
    copies = docs.unionAll(docs.where("doc_id < 30").withColumn("doc_id", F.col("doc_id") + 5000))
    rows = kd_shards(copies, shards=8).collect()
    assert len(rows) == 933
    texts = {row.doc_id: (row.text or "").encode() for row in copies.collect()}
    assert all((row["size"], row.text_crc32) == (len(texts[row.doc_id]) + 1, zlib.crc32(texts[row.doc_id]))
               for row in rows)
    weights = [sum(row["size"] for row in rows if row.shard == shard) for shard in range(8)]
    assert max(weights) < 1.06 * min(weights)
    for shard in range(8):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_one_text_in_a_third_of_all_rows(spark):
    rows = [(i, "same text " * 20 if i % 3 == 0 else f"text {i} " * 25, "s", "en", None) for i in range(3000)]
    found = kd_shards(spark.createDataFrame(rows, SCHEMA), shards=16).groupBy("shard").agg(F.sum("size").alias("b")).collect()
    assert len(found) == 16 and max(row.b for row in found) < 1.1 * min(row.b for row in found)


def test_shards_by_bytes_and_odd_input(docs):
    total = docs.agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1)).first()[0]
    assert kd_shards(docs, target_bytes=total // 3).select("shard").distinct().count() == 4
    assert kd_shards(docs.limit(0), shards=4).count() == 0
    assert kd_shards(docs.limit(0), target_bytes=10).count() == 0
    with pytest.raises(ValueError):
        kd_shards(docs, shards=3)


def test_halving_equals_brute_force(spark):
    rng = random.Random(8)
    cells = [(rng.randrange(5), rng.randrange(30), cell // 4, cell, part, rng.randrange(1, 900), rng.randrange(3))
             for cell in range(64) for part in range(rng.choice([1, 1, 3]))]
    frame = spark.createDataFrame(cells, "axis0 int, axis1 int, block long, cell long, part long, bytes long, shard int")
    expected = set()
    for shard in range(3):
        own = [cell for cell in cells if cell[6] == shard]
        widths = [max(cell[axis] for cell in own) - min(cell[axis] for cell in own) for axis in (0, 1)]
        axis, so_far = widths.index(max(widths)), 0
        for cell in sorted(own, key=lambda cell: (cell[axis], *cell[:5])):
            upper = so_far + cell[5] / 2 > sum(other[5] for other in own) / 2
            expected.add((cell[3], cell[4], 2 * shard + upper))
            so_far += cell[5]
    found = halve(frame, ["axis0", "axis1"]).collect()
    assert {(row.cell, row.part, row.shard) for row in found} == expected and len(found) == len(cells)


def test_mixed_documents_come_in_reading_order(spark, tmp_path):
    # texts made up for the test; the last two are never read
    texts = [(number, f"source {number % 4}", "word " * (1 + number * 7 % 5)) for number in range(60)]
    docs = spark.createDataFrame(texts + [(60, "source 1", ""), (61, "source 2", None)], "doc_id long, source string, text string")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    positions = [row["position"] for row in queries.mix_documents(spark, str(tmp_path)).collect()]
    read = [position for position in positions if position is not None]
    assert len(positions) == 62 and len(read) > 30
    assert positions == sorted(read) + [None] * (62 - len(read))
