from datetime import datetime

from pyspark.sql import functions as F

from tickerpulse import schemas
from tickerpulse.operators.ingest import append_new_articles, classify_entries, ingest_report
from tickerpulse.plans.ingest import ingest_feeds
from tickerpulse.plans.store import ArticleStore
from tickerpulse.session import new_run_dir
from tickerpulse.sources.feeds import feed_items

# made-up feed payloads for the test: one broken entry, one cut off at the end
GOOD = ("<item><title><![CDATA[Valtrix  wins deal]]></title><link>http://x/1</link>"
        "<description>&lt;p&gt;Big&lt;/p&gt;</description>"
        "<pubDate>Sat, 28 Jun 2025 10:00:00 +0000</pubDate><category>A</category>"
        "<category>A</category></item>")
BROKEN = "<item><title>Broken <link>http://x/2</link></item>"
SECOND = ("<item><title>Fish &amp; chips rally</title><pubDate>2025-06-29T00:00:00Z</pubDate>"
          "</item>")
CUT = "<item><title>Cut off"
XML = f"<rss><channel>{GOOD}\n{BROKEN}{SECOND}{CUT}"


def _payloads(spark, xml=XML, pid=1, src="wire"):
    return spark.createDataFrame([(pid, src, "http://feed", datetime(2025, 6, 30), xml)],
                                 schemas.FEED_PAYLOADS)


def test_feed_items_drop_bad_entries_alone(spark):
    items = feed_items(_payloads(spark)).orderBy("item_pos").collect()
    assert [(r.item_pos, r.title) for r in items] == [(1, "Valtrix  wins deal"),
                                                       (3, "Fish & chips rally")]
    assert items[0].summary == "Big" and items[0].tags == ["A", "A"]
    assert items[0].published == datetime(2025, 6, 28, 10)
    assert items[1].summary == "" and items[1].link == "" and items[1].tags == []


def test_second_load_appends_nothing(spark):
    store = ArticleStore(spark, new_run_dir(spark, "test-store"))
    payloads = _payloads(spark).unionByName(_payloads(spark, pid=2))   # redelivered payload
    first = ingest_feeds(payloads, store)
    assert first.appended.count() == 2
    total = first.report.where(F.col("source").isNull()).first()
    assert (total.entries, total.inserted, total.duplicates) == (4, 2, 2)
    second = ingest_feeds(payloads, store)
    assert second.appended.count() == 0
    total = second.report.where(F.col("source").isNull()).first()
    assert (total.inserted, total.duplicates, total.stale + total.invalid) == (0, 4, 0)
    assert store.articles().count() == 2


def test_stale_and_invalid_entries(spark):
    old = "<item><title>Old news story</title><pubDate>2020-01-01</pubDate></item>"
    short = "<item><title>Shrt</title></item>"
    items = feed_items(_payloads(spark, f"<rss>{old}{short}{SECOND}"))
    classified = classify_entries(items)
    store = spark.createDataFrame([], schemas.ARTICLES)
    report = ingest_report(classified, append_new_articles(items, store)) \
        .where(F.col("source").isNull()).first()
    assert (report.entries, report.stale, report.invalid, report.inserted) == (3, 1, 1, 1)


def test_empty_load_reports_zero_total(spark):
    empty = spark.createDataFrame([], schemas.FEED_PAYLOADS)
    items = feed_items(empty)
    store = spark.createDataFrame([], schemas.ARTICLES)
    rows = ingest_report(classify_entries(items), append_new_articles(items, store)).collect()
    assert len(rows) == 1 and rows[0].source is None and rows[0].entries == 0
