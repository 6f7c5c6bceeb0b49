import gzip
import hashlib
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import warc
from tickerpulse.llm.line_dedup import LineRuns, drop_repeated_lines
from tickerpulse.llm.neighbours import nearest
from tickerpulse.llm.url_filter import host_of, judge_urls, learn_verdicts, path_of


def test_repeated_lines_stay_in_the_first_document(spark):
    texts = [(3, "Shared line one\nown line three\nshort"), (1, "  shared LINE one\t\n\nShared line one\nshort"),
             (2, "shared line one"), (4, None), (5, ""), (None, "Shared line one"), (6, "own line six\n" * 3)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, key string")
    for batches in (1, 3):
        found = {row.doc_id: tuple(row)[1:] for row in drop_repeated_lines(docs, batches=batches).collect()}
        assert found == {1: (4, 0, texts[1][1]), 2: (1, 1, ""), 3: (3, 1, "own line three\nshort"), 4: (1, 0, ""),
                         5: (1, 0, ""), None: (1, 0, "Shared line one"), 6: (4, 0, "own line six\n" * 3)}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_runs_are_merged_and_reopened(spark):
    runs = LineRuns(spark, fanout=2)
    for batch in range(5):
        docs = spark.createDataFrame([(batch, f"line of batch {batch}\na line of every batch")], "doc_id long, text string")
        again = LineRuns(spark, runs.folder, fanout=2)
        row = drop_repeated_lines(docs, again, batches=1).first()
        assert row.n_dropped == (batch > 0)
    assert runs.runs() == [(0, 3), (4, 4)]


def test_neighbours_against_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(16).tolist()) for i in range(3000)]
    rows += [(5000 + i, rows[40][1]) for i in range(30)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 20 = 0"), k=10, block_rows=1500).collect()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    for query in np.flatnonzero(ids % 20 == 0):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:10]]
        own = sorted((row for row in found if row.query_id == ids[query]), key=lambda row: row["rank"])
        assert [row["rank"] for row in own] == list(range(1, 11))
        assert [(row.score, row.vec_id) for row in own] == sorted(
            ((row.score, row.vec_id) for row in own), key=lambda pair: (-pair[0], pair[1]))
        hits += len(set(best) & {row.vec_id for row in own})
    assert hits >= 0.9 * 10 * (ids % 20 == 0).sum()
    few = table.where("vec_id in (0, 20, 9000)")
    assert sorted((row.query_id, row.vec_id) for row in nearest(few, few).collect()) == [(0, 20), (20, 0)]
    assert nearest(table.limit(0), table).count() == nearest(table, table.limit(0)).count() == 0


def test_pages_survive_the_round_trip(spark):
    rng = random.Random(1)
    long = "".join(rng.choices("abc<é>", k=300_000))
    pages = [(1, "http://a.b/1", "x" * 1000), (2, "http://a.b/\r\n2 é", "x" * 1000), (3, None, "x" * 999),
             (4, "u", "x" * 999), (5, "u", None), (6, "u", ""), (7, "u", long), (8, "u", "\r\n\r\nWARC/1.1\r\n\r\n")]
    table = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, refers_to string")
    index = warc.normalise_archives(warc.export_pages(table))
    found = {row.page_id: row for row in warc.read_records(index).withColumn(
        "page_id", warc.page_id_of("record_id")).collect()}
    assert len(found) == len(pages) == index.count()
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.payload == (b"" if page_id == 1 else payload)
        assert (row.record_type, row.refers_to) == (("revisit", "<urn:page:2>") if page_id == 1 else ("response", None))
    assert warc.normalise_archives(warc.export_pages(table.limit(0))).count() == 0


def test_pages_beside_one_without_an_id(spark):
    large = 2 ** 53
    pages = [(1, "a"), (None, "b"), (None, "x" * 1000), (large, "x" * 1000), (large + 1, "x" * 1000)]
    table = spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string").coalesce(1)
    records = warc.read_records(warc.normalise_archives(warc.export_pages(table))).select(
        "record_id", warc.page_id_of("record_id").alias("page_id"), warc.page_id_of("refers_to").alias("refers_to")).collect()
    assert len({row.record_id for row in records}) == len(pages)
    assert sorted((row.page_id or 0, row.refers_to) for row in records if row.page_id != large) == [
        (0, None), (0, None), (1, None), (large + 1, None)]
    assert [row.refers_to for row in records if row.page_id == large] == [large + 1]


def test_stream_cut_off_in_a_record():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    members = gzip.compress(record) + gzip.compress(record * 2)
    assert [block for _, block, _ in warc.read_stream(io.BytesIO(members))] == [b"hello"] * 3
    with pytest.raises(ValueError):
        list(warc.read_stream(io.BytesIO(gzip.compress(record[:-6]))))


RULES = [("allow", "com", "/"), ("block", "bad.com", "/ads/"), ("allow", "www.bad.com", "/ads/"), ("block", "net", "/x/")]


def test_rules_and_model_judge_urls(spark):
    rng = random.Random(6)
    urls = ["HTTP://Shop.BAD.com/ads/1?q=/#z", "http://www.bad.com/ads/1", "http://notbad.com/ads/", "http://a.net/x/",
            "http://bad.com", None, "no url", "x://"]
    # invented sites: long paths full of digits are blocked
    train = [f"http://s{i}.site.com/{rng.choice('abcdef') * 4}" for i in range(150)]
    train += [f"http://s{i}.site.net/x/{rng.randrange(10 ** 12)}/{rng.randrange(10 ** 12)}" for i in range(150)]
    other = ["http://u.site.net/abab"] * 2 + ["http://u.site.net/y/928374928374/827364827364"] * 2
    other += ["http://u.org/y/928374928374/827364827364"]  # no rule says anything about this domain
    rows = [(i, url, "x") for i, url in enumerate(urls + train + other)]
    found = [tuple(row)[1:] for row in judge_urls(spark.createDataFrame(rows, "page_id int, url string, host string"), RULES)
             .orderBy("page_id").collect()]
    assert found[:4] == [("shop.bad.com", "/ads/1", "bad.com/ads/", "block"), ("www.bad.com", "/ads/1", "www.bad.com/ads/", "allow"),
                         ("notbad.com", "/ads/", "com/", "allow"), ("a.net", "/x/", "net/x/", "block")]
    assert [row[:3] for row in found[4:8]] == [("bad.com", "", None)] + [("", "", None)] * 3
    assert [row[3] for row in found[-5:]] == ["allow"] * 2 + ["block"] * 2 + ["allow"]


def test_urls_without_examples(spark):
    table = spark.createDataFrame([(1, "http://u.org/a"), (2, None)], "page_id int, url string")
    assert [row.verdict for row in judge_urls(table, RULES).collect()] == ["allow"] * 2
    assert judge_urls(table.limit(0), RULES).count() == 0


def test_verdicts_hold_on_unknown_hosts(spark):
    # made-up addresses: the folder decides, on one domain the other way round
    rng = random.Random(3)
    urls = []
    for i in range(1500):
        domain, folder = rng.choice(["good.com", "good.com", "odd.net"]), rng.choice(["ads", "news", "wiki"])
        label = float((folder == "ads") != (domain == "odd.net"))
        urls.append((i % 40, f"http://h{i % 40}.{domain}/{folder}/{rng.randint(1, 9999)}?p={i}", label))
    rows = (spark.createDataFrame(urls, "place int, url string, label double")
            .withColumn("host", host_of("url")).withColumn("path", path_of("url")))
    judge = learn_verdicts(rows.where("place % 4 > 0").drop("place"))
    found = judge(rows.where("place % 4 = 0")).select("label", "guess").collect()
    assert sum((row.guess == "block") == row.label for row in found) > 0.95 * len(found) > 300
    # nothing is known about other domains
    other = rows.limit(20).withColumn("host", host_of(F.lit("http://h1.new.org/ads/1")))
    assert {row.guess for row in judge(other).collect()} == {"allow"}
