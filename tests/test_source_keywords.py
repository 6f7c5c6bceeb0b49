from pyspark.sql import functions as F

from tickerpulse.operators.corpus_keywords import corpus_keywords, fit_vocabularies
from tickerpulse.operators.keywords import top_keywords


def _keywords(articles, **options):
    found = corpus_keywords(articles, fit_vocabularies(articles, **options), **options)
    return {row["article_id"]: row["keywords"] for row in found.collect()}


def test_each_wire_gets_the_keywords_it_has_alone(spark, small_dir):
    articles = spark.read.parquet(f"{small_dir}/articles.parquet").withColumn(
        "source", F.when(F.col("source") != "northgate_wire", F.col("source")))   # null is a wire too
    found, expected = _keywords(articles), {}
    for source, in articles.select("source").distinct().collect()[:6]:
        own = articles.where(F.col("source").eqNullSafe(F.lit(source)))
        expected |= {row["article_id"]: row["keywords"] for row in top_keywords(own).collect()}
    assert len(found) == articles.count() and len(expected) > 100
    assert {article: found[article] for article in expected} == expected


def test_one_wire_equals_the_whole_table(spark, small_dir):
    articles = spark.read.parquet(f"{small_dir}/articles.parquet").withColumn("desk", F.lit("only"))
    whole = {row["article_id"]: row["keywords"] for row in top_keywords(articles).collect()}
    assert _keywords(articles, corpus="desk") == whole


def test_small_and_odd_wires(spark):
    # made-up articles
    rows = [("1", "Single", "Markets rally while traders cheer markets", None), ("2", "single", "the and of", ""),
            ("3", "single", "Oil oil gas", ""), ("4", "single ", "The", "")]
    articles = spark.createDataFrame(rows, "article_id string, source string, title string, summary string")
    assert _keywords(articles) == {"1": ["cheer", "markets", "rally", "traders", "while"], "2": [],
                                   "3": ["oil", "gas", "oil gas", "oil oil"], "4": []}
    assert _keywords(articles.where("false")) == {}
