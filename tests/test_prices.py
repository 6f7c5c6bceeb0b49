import random
from datetime import date, datetime

from pyspark.sql import functions as F

from tickerpulse.operators.prices import price_movement, price_window
from tickerpulse.sources.prices import forward_fill, latest_bars


def _bars(spark, rows):
    return spark.createDataFrame(
        [(t, d, 1.0, 1.0, 1.0, c, 1, f) for t, d, c, f in rows],
        "ticker string, trade_date date, open double, high double, low double, close double, "
        "volume bigint, fetched_at timestamp")


def test_weekend_holiday_and_one_percent(spark):
    f = datetime(2024, 1, 20)
    bars = _bars(spark, [
        ("AAA", date(2024, 1, 12), 100.0, f),   # Friday
        ("AAA", date(2024, 1, 16), 101.0, f),   # Tuesday after a Monday holiday
        ("AAA", date(2024, 1, 17), 101.0, f),
        ("AAA", date(2024, 1, 18), 101.0, f),
        ("AAA", date(2024, 1, 18), 99.0, datetime(2024, 1, 25)),  # corrected later
    ])
    closes = latest_bars(bars)
    pairs = spark.createDataFrame([("AAA", date(2024, 1, 14)), ("AAA", date(2024, 1, 15))],
                                  "ticker string, article_date date")
    w = {r.article_date: r for r in price_window(pairs, closes).collect()}
    sunday, holiday = w[date(2024, 1, 14)], w[date(2024, 1, 15)]
    assert sunday.before == 100.0 and sunday.before_date == date(2024, 1, 12)
    assert holiday.before is None                       # nothing in [d-2, d]
    assert sunday.n_after == 3 and abs(sunday.after - (101 + 101 + 99) / 3) < 1e-12
    moves = {r.article_date: r for r in price_movement(pairs, closes).collect()}
    assert set(moves) == {date(2024, 1, 14)}            # the holiday pair has no before close
    assert moves[date(2024, 1, 14)].price_label == "neutral"   # +0.333% is neutral


def test_exactly_one_percent_is_neutral(spark):
    f = datetime(2024, 2, 1)
    bars = _bars(spark, [("B", date(2024, 1, 8), 100.0, f), ("B", date(2024, 1, 9), 101.0, f)])
    pairs = spark.createDataFrame([("B", date(2024, 1, 8))], "ticker string, article_date date")
    row = price_movement(pairs, latest_bars(bars)).first()
    assert row.pct_change == 1.0 and row.price_label == "neutral"


def test_forward_fill(spark):
    f = datetime(2024, 2, 1)
    bars = _bars(spark, [("C", date(2024, 1, 1), None, f), ("C", date(2024, 1, 2), 5.0, f),
                         ("C", date(2024, 1, 3), None, f), ("C", date(2024, 1, 5), None, f)])
    got = [(r.trade_date.day, r.close_filled) for r in forward_fill(bars).orderBy("trade_date")
           .collect()]
    assert got == [(1, None), (2, 5.0), (3, 5.0), (5, 5.0)]


def test_ticker_priority_not_position(spark):
    from tickerpulse.operators.tickers import ticker_match
    aliases = [("fed", "CBIX"), ("valtrix", "VLTX"), ("nova", "NOVX"), ("électra", "ELCX")]
    df = spark.createDataFrame([("Valtrix and the Fed",), ("innovation day",),
                                ("Electra motors",), ("Électra motors",)], "t string")
    got = [r[0] for r in df.select(ticker_match(F.lower("t"), aliases)["ticker"]).collect()]
    assert got == ["CBIX", "NOVX", None, "ELCX"]


def test_many_aliases_are_found_without_python_workers(spark):
    from tickerpulse.operators.alias_index import find_alias
    draw = random.Random(2)
    # made-up names, many of them alike, with repeats and very short ones
    parts = ["nova", "arc", "élan", "bit", "corp", "ag", "\U0001d538x", "q", "holding"]
    aliases = [(" ".join(draw.choices(parts, k=draw.randrange(1, 5))) + (str(draw.randrange(40_000)) if at > 300 else ""), f"T{at}")
               for at in range(100_000)] + [("zé", "T1"), ("ß", "T2"), ("", "T3"), ("q\\e(", "T4")]
    draw.shuffle(aliases)
    texts = ["", None, "zé", "a ß", "x q\\e( y"] + [
        " ".join(draw.choices(parts + ["news", "of the"], k=6)) + str(draw.randrange(99_999)) for _ in range(60)]
    texts += ["n/a " * 5000 + aliases[7][0]]
    ranked = [(alias, ticker) for alias, ticker in aliases if alias]
    want = [next(((alias, ticker) for alias, ticker in ranked if alias in text), None) if text else None for text in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, low string")
    found = df.select("id", find_alias(F.col("low"), aliases).alias("m")).orderBy("id")
    assert [row["m"] and tuple(row["m"])[1:] for row in found.collect()] == want
    assert "EvalPython" not in found._jdf.queryExecution().optimizedPlan().treeString() and len(set(want)) > 10


def test_whole_word_aliases(spark):
    from tickerpulse.operators.alias_index import find_alias
    from tickerpulse.operators.tickers import ticker_match
    aliases = [("fed", "CBIX"), ("arc well", "ARCQ"), ("?!", "ODDX"), ("nova", "NOVX"), ("a\\eb", "SLSH")]
    cases = [("fedex delivers", None), ("the fed, again", "CBIX"), ("arc-well and nova", "NOVX"), ("innovation", None),
             ("", None), (None, None), ("nova", "NOVX"), ("nova_x xnova nova2", None), ("nova\u0301", None),
             ("innovation by nova-led", "NOVX"), ("arc well", "ARCQ"), ("so ?! x", "ODDX"), ("a\\eb", "SLSH"), ("xa\\eb", None)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "id int, low string").orderBy("id")
    for search in (ticker_match, find_alias):
        assert [r[0] for r in df.select(search(F.col("low"), aliases, True)["ticker"]).collect()] == [t for _, t in cases]


def test_where_whole_words_change_the_answer(spark):
    from tickerpulse.operators.tickers import whole_word_links
    rows = [("1", "Nation raises taxes", ""), ("2", "AI-led innovation", None), ("3", "Nova buys chips", "cloud"),
            ("4", "Nothing", "")]
    articles = spark.createDataFrame(rows, "article_id string, title string, summary string")
    aliases = spark.createDataFrame([(1, "nova", "NOVX")], "priority int, alias string, ticker string")
    found = {row["article_id"]: tuple(row)[1:] for row in whole_word_links(articles, aliases).collect()}
    assert found == {"1": ("general", 0, None, None, True, False), "2": ("tech", 1, None, None, False, True),
                     "3": ("tech", 1, "nova", "NOVX", False, False), "4": ("general", 0, None, None, False, False)}


def test_whole_word_links_look_past_an_alias_inside_a_word(spark):
    from tickerpulse.operators.tickers import whole_word_links
    aliases = spark.createDataFrame([(1, "arc", "ARC"), (2, "marcol", "MCL"), (3, "solen", "SLN")], "priority int, alias string, ticker string")
    articles = spark.createDataFrame([("a", "Marcol rises", None), ("b", "Arc falls", "Solen too"), ("c", "A march", None), ("d", "None", None)],
                                     "article_id string, title string, summary string")
    found = {r.article_id: (r.alias, r.ticker, r.ticker_changed) for r in whole_word_links(articles, aliases).collect()}
    assert found == {"a": ("marcol", "MCL", True), "b": ("arc", "ARC", False), "c": (None, None, True), "d": (None, None, False)}
