"""Terms that the news suddenly uses more: weekly shares of articles against the weeks before.

Articles are counted once, by week and term, before any rows move. From then on the data has one
row per term and week in which the term occurs, so it grows with the vocabulary and not with the
number of articles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.binding import let
from tickerpulse.functions.numbers import round_exact
from tickerpulse.functions.text import article_text
from tickerpulse.operators.keywords import default_stop_words, doc_terms
from tickerpulse.operators.layout import spread


def trending_keywords(articles: DataFrame, k: int = 10, weeks_before: int = 4, stop_words=None) -> DataFrame:
    """Per week, the ``k`` terms whose share of articles rose most against the weeks before.

    Weeks begin on Monday (UTC). ``prior_share`` pools all articles of the ``weeks_before``
    preceding calendar weeks; a week has no rows if those hold no article. Only terms with a rise
    above 0 count, equal rises are ranked by term. Articles without a date are left out.
    """
    stop = default_stop_words() if stop_words is None else stop_words
    # a null term in every article counts the articles themselves
    terms = let(doc_terms(article_text(), stop),
                lambda found: F.concat(F.array_distinct(found), F.array(F.lit(None).cast("string"))))
    counts = (spread(articles.where("published is not null"))
              .select(F.to_date(F.date_trunc("week", "published")).alias("week"), F.explode(terms).alias("term"))
              .groupBy("week", "term").agg(F.count("*").alias("articles")))
    before = Window.partitionBy("term").orderBy(F.unix_date("week")).rangeBetween(-7 * weeks_before, -1)
    counts = counts.withColumn("prior", F.coalesce(F.sum("articles").over(before), F.lit(0)))
    weeks = (counts.where("term is null and prior > 0")
             .select("week", F.col("articles").alias("all_articles"), F.col("prior").alias("all_prior")))
    shares = (counts.where("term is not null").join(weeks, "week")
              .select("week", "term", "articles", (F.col("articles") / F.col("all_articles")).alias("share"),
                      (F.col("prior") / F.col("all_prior")).alias("prior_share"))
              .withColumn("rise", round_exact(F.col("share") - F.col("prior_share"), 6)).where("rise > 0"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("rise"), "term"))
    return (shares.withColumn("rank", place).where(F.col("rank") <= k)
            .select("week", "rank", "term", "articles", "share", "prior_share", "rise"))
