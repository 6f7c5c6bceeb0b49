import random

import pytest
from pyspark.sql import functions as F

from tickerpulse.llm.repeated_passages import find_runs, most_repetitive, repeated_passages


def runs_by_comparison(words, min_words, min_periods):
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_periods * period):
                part = words[start:start + length]
                if all(part[:-q] != part[q:] for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (5, 3), (12, 3)])
def test_runs_equal_a_direct_comparison_of_all_places(limits):
    draw = random.Random(7)
    for _ in range(400):
        words = [draw.choice("abcde"[:draw.choice([1, 2, 3, 5])]) for _ in range(draw.randrange(50))]
        start, period = draw.randrange(len(words) + 1), draw.randrange(1, 7)
        for at in range(start + period, len(words)):
            if draw.random() < 0.97:
                words[at] = words[at - period]
        words = [word.encode() for word in words]
        assert find_runs(words, *limits) == runs_by_comparison(words, *limits)


def test_a_very_long_repeat_is_one_run():
    words = [b"so", b"it", b"goes"] * 20_000 + [b"end"]
    assert find_runs(words, 6, 4) == [(0, 60_000, 3)]


def test_texts_lose_their_repeats(spark):
    # made-up texts
    texts = [(1, "He said  no no no\tno no no and left"), (2, "Go go go go go go"), (3, None), (4, " \n"),
             (5, "a b a b a b a b a b a b"), (5, "a b a b a b a b a b a b")]
    found = spark.createDataFrame(texts, "id int, text string").select("id", repeated_passages("text").alias("f"))
    rows = [(row["id"], [tuple(run) for run in row["f"]["runs"]], row["f"]["collapsed"]) for row in found.collect()]
    twice = (5, [(0, 12, 2)], "a b")
    assert rows == [(1, [(2, 6, 1)], "He said no and left"), (2, [], "Go go go go go go"), (3, [], ""), (4, [], ""),
                    twice, twice]
    assert spark.createDataFrame([], "text string").select(repeated_passages("text")).count() == 0


def test_the_most_repetitive_run_is_chosen_exactly(spark):
    kind = "array<struct<start:bigint,length:bigint,period:bigint>>"
    rows = [([(0, 8, 2), (9, 13, 3), (30, 26, 6), (60, 39, 9)],), ([(4, 6, 1), (20, 12, 2)],), ([],)]
    best = spark.createDataFrame(rows, f"runs {kind}").select(most_repetitive(F.col("runs")).alias("best")).collect()
    assert [row["best"] and tuple(row["best"]) for row in best] == [(9, 13, 3), (4, 6, 1), None]
