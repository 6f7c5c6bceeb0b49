from datetime import datetime

from tickerpulse.plans import store as stores
from tickerpulse.plans.ingest import ingest_feeds
from tickerpulse.plans.key_index import KeyIndex


def _payloads(spark, *titles):
    """A made-up feed payload per title."""
    xml = "<rss><item><title>{}</title><pubDate>Sun, 15 Jun 2025 10:00:00 GMT</pubDate></item></rss>"
    rows = [(i, "wire", "", datetime(2025, 6, 16), xml.format(title)) for i, title in enumerate(titles)]
    return spark.createDataFrame(rows, "payload_id bigint, source string, feed_url string, fetched_at timestamp, xml string")


def test_large_loads_store_each_key_once_without_moving_the_store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "BROADCAST_BYTES", -1)   # every load is a large one
    store = stores.ArticleStore(spark, f"{tmp_path}/store")
    for load in range(6):
        titles = [f"Title {number}" for number in range(3 * load, 3 * load + 6)]
        found = ingest_feeds(_payloads(spark, *titles), store, part=f"load-{load}")
        assert found.appended.count() == (6 if load == 0 else 3)
        again = ingest_feeds(_payloads(spark, *titles), store, part=f"load-{load}")
        assert again.appended.count() == found.appended.count()
    assert store.articles().count() == store.articles().select("title").distinct().count() == 21

    index = KeyIndex(spark, f"{store.root}/index")
    assert [len(run.parts) for run in index.runs()] == [4, 1]   # four runs were merged into one
    # only the new rows are dealt out; a session that did not write the runs finds them
    for run in index.runs():
        spark.sql(f"DROP TABLE article_keys_{run.path.rpartition('/')[2]}")
    other = KeyIndex(spark.newSession(), f"{store.root}/index")
    rows = other.spark.createDataFrame([("wire", f"Title {number}") for number in range(50)], "source string, title string")
    fresh = other.without_known(rows)
    assert sorted(int(row["title"][6:]) for row in fresh.collect()) == list(range(18, 50))
    assert fresh._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
