from datetime import datetime

from pyspark.sql import functions as F

from tickerpulse.sources.feed_health import feed_health, well_formed


# made-up payloads, some deliberately broken
ITEM = "<item><title>{}</title><pubDate>Sun, 01 Jun 2025 {}:00:00 GMT</pubDate></item>"


def _rss(*items):
    return f"<rss><channel>{''.join(items)}</channel></rss>"


def test_broken_empty_and_cut_off_payloads(spark):
    hour = lambda h: datetime(2025, 6, 2, h)
    good = _rss(ITEM.format("One", "10"), ITEM.format("Two", "11"))
    rows = [(1, "a", hour(1), good), (2, "a", hour(2), _rss()), (3, "a", hour(3), good[:-30]),
            (4, "a", hour(4), ""), (5, "b", hour(1), "<rss><channel>"), (6, "b", hour(2), "no feed"),
            (7, "A", hour(5), _rss(ITEM.format("", "12"), "<item><title>Undated</title></item>")),
            (8, "c", hour(6), good), (8, "c", hour(6), good)]
    payloads = spark.createDataFrame(rows, "payload_id bigint, source string, fetched_at timestamp, xml string")
    found = {row["source"]: tuple(row)[1:] for row in feed_health(payloads).collect()}
    eleven = datetime(2025, 6, 1, 11)
    assert found == {"a": (4, 2, 2, 3, hour(1), eleven), "b": (2, 2, 2, 0, None, None),
                     "A": (1, 0, 0, 1, hour(5), None), "c": (2, 0, 0, 4, hour(6), eleven)}
    assert feed_health(payloads.where("false")).count() == 0


def test_what_counts_as_a_whole_document(spark):
    cases = [("<a/>", True), ("<?xml version='1.0' encoding='latin-1'?><a>\u00e9\u20ac</a>", True), ("<x:a y:b='1'/>", True),
             ("<a>&amp;&#65;</a>", True), ("<a>&nbsp;</a>", False), ("<a/><b/>", False), ("<a><b></a></b>", False),
             ("<a b=1/>", False), ("<a b='1' b='2'/>", False), (" <?xml version='1.0'?><a/>", False), ("", False),
             (None, False), ("<a>\u0001</a>", False), ("<a>" + "x" * 300_000, False),
             ("<a>" * 5000 + "</a>" * 5000, True)]
    df = spark.createDataFrame([(text,) for text, _ in cases], "xml string")
    assert [row[0] for row in df.select(well_formed(F.col("xml"))).collect()] == [whole for _, whole in cases]
