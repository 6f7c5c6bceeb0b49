"""Model inputs: training rows, the 16 features, label indexes and seeded splits.

Splits are exact and depend only on the seed and the row ids. Rows are ranked
by a seeded 64-bit hash of their id without a global sort: the hash's top 16
bits name one of 65,536 buckets, bucket counts (a small table) give each
bucket's offset, and only rows of one bucket are ever sorted together.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.vocab import SECTORS

SCORE_FEATURES = ("sentiment_compound", "sentiment_positive", "sentiment_negative",
                  "sentiment_neutral", "risk_score", "sentiment_risk", "keyword_risk")
SECTOR_FEATURES = tuple(f"sector_{s}" for s in SECTORS)
DERIVED_FEATURES = ("sentiment_strength", "neg_dominance", "combined_risk")
FEATURES = SCORE_FEATURES + SECTOR_FEATURES + DERIVED_FEATURES
MIN_TEXT_ROWS = 50
MIN_PRICE_ROWS = 30
BUCKET_BITS = 16


def build_features(scored: DataFrame, keep=("article_id",)) -> DataFrame:
    """Seven scores (null as 0), one flag per sector (none dropped) and three derived values."""
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SCORE_FEATURES]
    flags = [F.when(F.col("sector") == s, 1.0).otherwise(0.0).alias(f"sector_{s}") for s in SECTORS]
    base = scored.select(*keep, *filled, *flags)
    return base.select(
        *keep, *SCORE_FEATURES, *SECTOR_FEATURES,
        F.abs("sentiment_compound").alias("sentiment_strength"),
        (F.col("sentiment_negative") - F.col("sentiment_positive")).alias("neg_dominance"),
        ((F.col("risk_score") + F.col("sentiment_risk")) / 2.0).alias("combined_risk"))


def assemble(features: DataFrame, cols=FEATURES, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(features)


def drop_rare_classes(rows: DataFrame, targets, min_rows: int = 2) -> DataFrame:
    """Remove classes under ``min_rows``, one target after another (later counts see earlier
    removals). Works on the small table of label combinations, then joins back."""
    combos = rows.groupBy(*targets).agg(F.count(F.lit(1)).alias("_n"))
    for t in targets:
        keep = combos.groupBy(t).agg(F.sum("_n").alias("_c")).where(F.col("_c") >= min_rows)
        combos = combos.join(F.broadcast(keep.select(t)), t, "left_semi")
    return rows.join(F.broadcast(combos.select(*targets)), list(targets), "left_semi")


def prepare_training_rows(scored: DataFrame, targets=("risk_label", "sentiment_label"),
                          min_rows: int = MIN_TEXT_ROWS) -> DataFrame:
    rows = scored
    for t in targets:
        rows = rows.where(F.col(t).isNotNull())
    kept = drop_rare_classes(rows.select("article_id", *targets), targets)
    combos = kept.groupBy(*targets).agg(F.count(F.lit(1)).alias("_n"))
    # combos holds one row per label combination, so a window over all of it is tiny
    enough = F.sum("_n").over(Window.partitionBy()) >= min_rows
    combos = combos.select(*targets, enough.alias("enough"))
    return kept.join(F.broadcast(combos), list(targets)).select("article_id", *targets, "enough")


def encode_labels(df: DataFrame, targets=("risk_label", "sentiment_label", "price_label")) -> DataFrame:
    """Label -> 0-based index in code-point order, per target."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).cast("string").alias("label")) for t in targets
    ])).alias("x")).where(F.col("x.label").isNotNull()).select("x.target", "x.label").distinct()
    idx = F.row_number().over(Window.partitionBy("target").orderBy("label")) - 1
    return stacked.select("target", "label", idx.cast("int").alias("index"))


def seeded_hash(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(id_col).cast("string"))


def rank_within(df: DataFrame, id_col: str, seed: int, keys=()) -> DataFrame:
    """Add ``_rank`` (1-based) within ``keys``, ordered by (seeded hash, id); no global sort."""
    keys = list(keys)
    staged = df.withColumn("_h", seeded_hash(id_col, seed)) \
        .withColumn("_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    counts = staged.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_b", F.coalesce(F.sum("_c").over(before), F.lit(0))
                            .alias("_off"))
    within = Window.partitionBy(*keys, "_b").orderBy("_h", id_col)
    joined = staged.join(F.broadcast(offsets), keys + ["_b"])
    return joined.withColumn("_rank", F.row_number().over(within) + F.col("_off")) \
        .drop("_h", "_b", "_off")


def holdout_split(rows: DataFrame, id_col: str = "article_id", seed: int = 42,
                  test_fraction: float = 0.2) -> DataFrame:
    """Exactly ceil(test_fraction * n) rows get is_test true, chosen by the seeded hash."""
    n = rows.count()
    k = math.ceil(round(test_fraction * n, 9))
    ranked = rank_within(rows, id_col, seed)
    return ranked.withColumn("is_test", F.col("_rank") <= F.lit(k)).drop("_rank")


def stratified_folds(rows: DataFrame, label_col: str, id_col: str = "article_id", seed: int = 42,
                     k: int = 3) -> DataFrame:
    """Fold 0..k-1 per row; each class is dealt round-robin in seeded-hash order."""
    ranked = rank_within(rows, id_col, seed, keys=[label_col])
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")
