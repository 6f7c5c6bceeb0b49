"""Allow or block URLs by host and path rules, and by boosted trees where no rule fits."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from .staging import stage

#: Verdict, host and path of a rule.
Rule = tuple[str, str, str]


def host_of(url: Column | str) -> Column:
    """The host of a URL with A-Z lower-cased; empty without ``://`` or for a null URL."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://`` or for a null URL."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule, as a struct of ``rule`` and ``verdict``, for ``host`` and ``path``.

    A rule holds for its host and all subdomains where the path starts with the rule's.
    """
    fitting = []
    for verdict, host, path in sorted(rules, key=lambda rule: -len(rule[1] + rule[2])):
        fits = (F.concat(F.lit("."), "host").endswith("." + host)) & F.col("path").startswith(path)
        fitting.append(F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def _places(host: str, path: str) -> tuple[str, str, str]:
    """The registered domain, the first folder on any host, and the folder on that domain."""
    domain, (folder, slash, _) = ".".join(host.split(".")[-2:]), path[1:].partition("/")
    folder = "/" + folder + slash if slash else "/"
    return domain, folder, domain + folder


def blocked_rates(urls: pd.DataFrame, least: int = 5) -> dict[str, float]:
    """How often labelled URLs are blocked in each domain and folder that has ``least`` of them."""
    seen, bad = Counter(), Counter()
    for host, path, label in zip(urls["host"], urls["path"], urls["label"]):
        for place in _places(host, path):
            seen[place] += 1
            bad[place] += label
    return {place: (bad[place] + 1) / (n + 2) for place, n in seen.items() if n >= least}


def lexical_features(rates: list[dict[str, float]], fold: Column) -> Column:
    """Features of ``url``, ``host`` and ``path``; the last says whether labels know the domain.

    ``fold`` picks the rates by which the folders of a URL are judged. A domain's own rate is no
    feature: rules often name only the bad part of a domain, which says little about the rest.
    """
    def measure(urls: pd.Series, hosts: pd.Series, paths: pd.Series, folds: pd.Series) -> pd.Series:
        rows = []
        for url, host, path, part in zip(urls.fillna(""), hosts, paths, folds):
            size = len(url) or 1
            counts = Counter(url).values()
            query = url.partition("?")[2].partition("#")[0]
            domain, folder, place = _places(host, path)
            usual = rates[part].get(folder, 0.5)
            rows.append([len(url), len(host), host.count("."), path.count("/"),
                         sum(map(url.count, "0123456789")) / size,
                         -sum(n / size * math.log2(n / size) for n in counts),
                         len(re.findall("[^&]+", query)), url.count("-"),
                         usual, rates[part].get(place, usual), float(domain in rates[part])])
        return pd.Series(rows, dtype=object)
    return pandas_udf(measure, "array<double>")("url", "host", "path", fold)


def learn_verdicts(known: DataFrame, rounds: int = 10, folds: int = 5) -> Callable[[DataFrame], DataFrame]:
    """Learn from labelled URLs; returns a function that adds the column ``guess`` to others.

    ``known`` has ``url``, ``host``, ``path`` and ``label`` (1: block) and should be a bounded
    sample. Its hosts are dealt into ``folds``; the folders of a training URL are judged by the
    other folds' hosts, so the trees see how far those rates hold on hosts they do not know.
    Domains without labels are allowed: nothing speaks against them.
    """
    usual, classes = known.agg(F.avg("label"), F.count_distinct("label")).first()
    if not classes:
        return lambda urls: urls.withColumn("guess", F.lit("allow"))
    fold = (F.crc32("host") % folds).cast("int")
    rows = known.select("host", "path", "label", fold.alias("fold")).toPandas()
    rates = [blocked_rates(rows[rows["fold"] != part]) for part in range(folds)] + [blocked_rates(rows)]
    everything = array_to_vector(lexical_features(rates, F.lit(folds)))
    if classes == 1:
        prediction, judge = F.lit(usual), lambda urls: urls
    else:
        # both verdicts weigh the same, however many URLs the rules block
        weight = F.when(F.col("label") == 1, 0.5 / usual).otherwise(0.5 / (1 - usual))
        examples = known.select(array_to_vector(lexical_features(rates, fold)).alias("features"), "label",
                                weight.alias("weight"))
        model = GBTClassifier(maxIter=rounds, maxDepth=4, stepSize=0.3, seed=9,
                              weightCol="weight").fit(examples.coalesce(4))
        prediction, judge = F.col("prediction"), model.transform

    def guess(urls: DataFrame) -> DataFrame:
        covered = F.element_at(vector_to_array("features"), -1) == 1
        return (judge(urls.withColumn("features", everything))
                .withColumn("guess", F.when(covered & (prediction == 1), "block").otherwise("allow")))
    return guess


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               max_rows: int = 20_000, rounds: int = 10) -> DataFrame:
    """Give every URL a verdict: that of its longest rule, else that of a learned model.

    URLs that a rule decides are the labelled examples. Boosted trees learn from at most
    ``max_rows`` of them, chosen by a hash of the URL: length, depth, digits, entropy,
    parameters, and how often each folder is blocked, on its domain and anywhere. URLs of
    domains that no rule touches are allowed, and so is everything without examples.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``
    (``allow`` or ``block``). A null URL, or one without ``://``, has an empty host and path.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    ruled = parts.withColumn("found", matching_rule(rules))
    known = stage(ruled.where("found is not null")
                  .select("url", "host", "path", (F.col("found.verdict") == "block").cast("double").alias("label"))
                  .orderBy(F.xxhash64("url"), "url").limit(max_rows), "labelled-urls")
    judged = learn_verdicts(known, rounds)(ruled)
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", "guess").alias("verdict"))
