import random
from datetime import datetime

from pyspark.sql import functions as F

from tickerpulse.functions.dates import parse_feed_date, parse_loose_timestamp
from tickerpulse.functions.numbers import round_exact
from tickerpulse.functions.text import article_text, clean_text


def test_round_exact_matches_python_rounding(spark):
    rng = random.Random(7)
    values = [k / 20000 for k in range(-20000, 20001, 7)]          # decimal ties
    values += [(1 - k / 10000) / 2 for k in range(-10000, 10001, 3)]  # halved 4-place scores
    values += [rng.uniform(-2, 2) for _ in range(2000)]
    values += [0.03125, -0.03125, 0.57655, 0.39885, 2.5e-5, -2.5e-5, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_exact("x", 4)).collect()]
    assert got == [round(v, 4) for v in values]
    got3 = [r[0] for r in df.select(round_exact("x", 3)).collect()]
    assert got3 == [round(v, 3) for v in values]


def test_round_exact_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(round_exact("x")).first()[0] is None


def test_clean_text(spark):
    cases = [("<p>Valtrix  faces <b>supply</b> issues</p>", "Valtrix faces supply issues"),
             ("  a\t b  c \n", "a b c"), ("", ""), (None, None),
             ("Fish &amp; chips", "Fish &amp; chips"), ("a<br/>b", "a b")]
    df = spark.createDataFrame(cases, "raw string, want string")
    for raw, want, got in df.select("raw", "want", clean_text("raw")).collect():
        assert got == want, raw
    once = df.select(clean_text("raw").alias("c")).select(F.col("c"), clean_text("c")).collect()
    assert all(a == b for a, b in once)


def test_article_text(spark):
    df = spark.createDataFrame([("  Title ", None), ("T", "\tsummary ")],
                               "title string, summary string")
    assert [r[0] for r in df.select(article_text()).collect()] == ["Title", "T \tsummary"]


def test_parse_loose_timestamp(spark):
    cases = [("2024-03-01T10:00:00Z", datetime(2024, 3, 1, 10)),
             ("2024-03-01T10:00:00+05:30", datetime(2024, 3, 1, 4, 30)),
             ("2024-03-01 10:00:00", datetime(2024, 3, 1, 10)),
             ("2024-03-01", datetime(2024, 3, 1)),
             (" Fri, 10 May 2024 01:02:03 -0500 ", datetime(2024, 5, 10, 6, 2, 3)),
             ("Thu, 9 May 2024 19:46:33 GMT", datetime(2024, 5, 9, 19, 46, 33)),
             ("09 May 2024 19:46:33 +0000", datetime(2024, 5, 9, 19, 46, 33)),
             ("unknown", None), ("n/a", None), ("", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_loose_timestamp("s")).collect()]
    assert got == [w for _, w in cases]


def test_forms_that_are_no_publish_date(spark):
    wrong = ["2025-06-01T10:00:00", "Sun, 01 Jun 2025 10:00:00 EST", "Sun, 01 Jun 2025 10:00:00", "2025-06-31T10:00:00Z",
             "2025-06-01T10:00:00+0530", "01/06/2025", "2025-06", "2025", "Xyz, 01 Jun 2025 10:00:00 GMT",
             "2025-06-01 10:00", "tomorrow", "2025-13-01", "Sun, 01 Jun 2025 25:00:00 GMT"]
    df = spark.createDataFrame([(text,) for text in wrong], "s string")
    assert [row[0] for row in df.select(parse_loose_timestamp("s")).collect()] == [None] * len(wrong)


def test_weekdays_zones_and_seconds_may_be_missing(spark):
    ten = datetime(2025, 6, 1, 10)
    cases = [("2025-06-01T10:00Z", ten, ten), ("2025-06-01T12:00+02:00", ten, ten), ("2025-06-01T10:00:00.5Z",) + (ten.replace(microsecond=500000),) * 2,
             ("01 Jun 2025 10:00:00 GMT", None, ten), ("Sun, 1 Jun 2025 10:00 GMT", ten, ten),
             ("2025-06-01T10:00:00", None, ten), ("2025-06-01T10:00", None, ten)]
    df = spark.createDataFrame([(case[0],) for case in cases], "s string")
    found = df.select(parse_loose_timestamp("s", needs_weekday=True), parse_feed_date("s")).collect()
    assert [tuple(row) for row in found] == [case[1:] for case in cases]
