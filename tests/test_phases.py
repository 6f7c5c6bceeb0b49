from datetime import date, datetime, timedelta

from tickerpulse.plans.phases import run_all_phases
from tickerpulse.plans.store import ArticleStore

PHASES = ["ingest", "score", "label", "train", "sequence", "forecast"]


def test_complete_run_and_its_repeat(spark, lexicon, tmp_path):
    # made-up feeds: six new items over six days, one of them delivered twice
    items = "".join(f"<item><title>Acme reports great news {day}</title><link>l</link>"
                    f"<pubDate>2025-06-{day}T09:00:00Z</pubDate></item>" for day in range(16, 22))
    xml = f"<rss><channel>{items}</channel></rss>"
    payloads = spark.createDataFrame([(i, "wire", "u", datetime(2025, 6, 22), xml) for i in (1, 2)],
                                     "payload_id bigint, source string, feed_url string, fetched_at timestamp, xml string")
    aliases = spark.createDataFrame([(1, "acme", "ACME")], "priority int, alias string, ticker string")
    bars = spark.createDataFrame([("ACME", date(2025, 6, 10) + timedelta(days=i), *[100.0 + 3 * i] * 4, 1, datetime(2025, 7, 1))
                                  for i in range(9)],
                                 "ticker string, trade_date date, open double, high double, low double, close double, "
                                 "volume bigint, fetched_at timestamp")
    store = ArticleStore(spark, f"{tmp_path}/store")

    def run(name):
        rows = run_all_phases(payloads, store, lexicon, aliases, bars, f"{tmp_path}/{name}", f"{tmp_path}/models").collect()
        assert [(row.position, row.phase) for row in rows] == list(enumerate(PHASES, 1))
        return {row.phase: row.rows for row in rows}

    first = run("first")
    # closes end on the 18th, so only the articles of the 16th and 17th have a price after them
    assert (first["ingest"], first["score"], first["label"], first["train"], first["sequence"]) == (6, 6, 2, 0, 0)
    assert first["forecast"] > 0
    assert store.current().where("processed").count() == 6
    assert run("second") == first | {"ingest": 0}
    assert store.articles().count() == 6
    assert spark.read.json(f"{tmp_path}/second/phases").count() == 6
