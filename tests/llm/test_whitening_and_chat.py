import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import chat_examples
from tickerpulse.llm.whitening import pair_squares, whitened_components, whole_steps


def test_whitening_equals_a_direct_computation(spark):
    draw = np.random.default_rng(3)
    values = (draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5)) * 50).astype(int) + 10 ** 9
    rows = spark.createDataFrame([(i, [int(v) for v in row]) for i, row in enumerate(values)],
                                 "vec_id bigint, vector array<bigint>").repartition(7)
    found = whitened_components(rows, components=3).toPandas().sort_values(["component", "vec_id"])
    centred = values - values.mean(axis=0)
    spread = centred.T @ centred / len(values)
    variances, axes = np.linalg.eigh(spread)
    for component in (1, 2, 3):
        part = found[found.component == component]
        expected = centred @ axes[:, -component] / math.sqrt(variances[-component])
        got = part.whitened.to_numpy()
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-9)
        assert np.allclose(part.explained, variances[-component] / variances.sum())
    exact = ((values * 300 - values.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    assert [int(v) for v in part.deviation] == list(exact)
    assert set(found.n) == {300} and found.identity_error.max() < 1e-9


def test_squares_beyond_64_bits_stay_exact():
    values = np.array([[1 << 39, 1], [(1 << 39) - 1, 3]])
    assert pair_squares(values)[0, 1] == ((1 << 39) + 1) ** 2 + ((1 << 39) + 2) ** 2


def test_unusable_vectors_take_no_part(spark):
    vectors = [(1, [0.5, 1.0]), (2, None), (3, [None, 1.0]), (4, [math.nan, 1.0]), (5, [math.inf, 0.0]), (6, [-0.01, 2.0]),
               (6, [-0.01, 2.0]), (7, []), (8, [1.0])]
    rows = (spark.createDataFrame(vectors, "vec_id int, vector array<double>")
            .withColumn("vector", whole_steps("vector")).withColumn("id", F.lit("other")))
    assert [row["vector"] for row in rows.where("vec_id in (1, 6)").distinct().orderBy("vec_id").collect()] == [[32, 64], [-1, 128]]
    found = whitened_components(rows).collect()
    assert sorted(row["vec_id"] for row in found) == [1, 6, 6] and {row["n"] for row in found} == {3}
    assert whitened_components(rows.where("vec_id = 1")).count() == 0
    assert whitened_components(rows.where("false")).count() == 0


CONVERSATIONS = [  # made up, with texts that look like control strings
    (1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] hi"), (1, 2, "assistant", "<\\s> <|end|>"),
    (1, 3, "user", None), (1, 4, "assistant", "a\\b $1\n"), (1, 5, "user", "bye"),
    (2, 0, "user", "nobody answers"), (3, 7, None, "x"), (3, 7, "assistant", "<|start|>user<|message|>"),
    (3, 7, "assistant", "<|start|>user<|message|>"), (None, 0, "assistant", "")]


def test_each_reply_is_trained_once_after_its_context(spark):
    turns = spark.createDataFrame(CONVERSATIONS, "conv_id int, turn int, role string, text string")
    examples = chat_examples.chat_examples(turns.withColumn("at", F.lit(9)))
    read = examples.select("*", chat_examples.read_turns(F.col("formatted")).alias("read"),
                           chat_examples.trained_text(examples).alias("trained")).collect()
    for conversation in {row[0] for row in CONVERSATIONS}:
        said = [(role or "", text or "") for conv, _, role, text in CONVERSATIONS if conv == conversation]
        mine = sorted((row for row in read if row["conv_id"] == conversation), key=lambda row: row["example"])
        assert all([tuple(turn) for turn in row["read"]] == said[:row["example"]] for row in mine)
        assert [row["trained"] for row in mine if row["loss_start"] is not None] == [
            text for role, text in said if role == "assistant"]
        assert [row["last"] for row in mine] == [False] * (len(mine) - 1) + [True]
        assert mine[-1]["example"] == len(said)


def test_escaping_hides_control_strings_and_is_reversible(spark):
    texts = ["<s>", "<\\s>", "<\\\\s>x</s>", "<<s>>", "[INST][/INST]", "[\\/INST]", "<|im_start|>", "\\", "<", "", "< s>"]
    column = chat_examples.escape(F.col("text"))
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", column.alias("safe"), chat_examples.unescape(column).alias("back")).collect()
    assert all(row["back"] == row["text"] for row in rows)
    assert not any(mark in row["safe"] for row in rows for mark in chat_examples.CONTROL)
    assert len({row["safe"] for row in rows}) == len(texts)
    with pytest.raises(ValueError):
        chat_examples.escape(F.col("text"), ("<<SYS>>",))
