"""Classification metrics from (truth, prediction) rows and one-vs-rest ROC AUC.

Both reduce the rows to small count tables first ((truth, prediction) pairs;
(class, score) pairs), so the work after the first aggregation is independent
of the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLASS_METRIC_COLUMNS = ("label", "precision", "recall", "f1", "support", "confusion")
#: Ranges that the scores of a class are ranked in, a power of two.
SCORE_RANGES = 256
#: The row that ``evaluation`` gives.
EVALUATION = ("target string, model string, accuracy double, f1_weighted double, roc_auc double, "
              "classes array<struct<label:string,precision:double,recall:double,f1:double,support:bigint,"
              "auc:double,confusion:map<string,bigint>>>")


def confusion_counts(rows: DataFrame, truth: str = "truth", pred: str = "prediction") -> DataFrame:
    return rows.groupBy(F.col(truth).alias("truth"), F.col(pred).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("n"))


def classification_report(rows: DataFrame, truth: str = "truth",
                          pred: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1, support and confusion; accuracy, macro and weighted rows."""
    cm = confusion_counts(rows, truth, pred)
    classes = (cm.select(F.col("truth").alias("label"))
               .union(cm.select(F.col("prediction").alias("label"))).distinct())
    support = cm.groupBy(F.col("truth").alias("label")).agg(F.sum("n").alias("support"),
                                                          F.map_from_entries(F.collect_list(
                                                              F.struct("prediction", "n")))
                                                          .alias("confusion"))
    predicted = cm.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    tp = cm.where(F.col("truth") == F.col("prediction")).select(F.col("truth").alias("label"),
                                                                F.col("n").alias("tp"))
    per = (classes.join(support, "label", "left").join(predicted, "label", "left")
           .join(tp, "label", "left").na.fill(0, ["support", "predicted", "tp"]))
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.select("label", precision.alias("precision"), recall.alias("recall"),
                     F.col("support").cast("long").alias("support"), "confusion", "tp")
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    totals = per.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"), F.count(F.lit(1)).alias("k"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.when(F.col("n") > 0, F.col("correct") / F.col("n")).otherwise(0.0)
    def wavg(c):
        return F.when(F.col("n") > 0, F.col(c) / F.col("n")).otherwise(0.0)

    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1")),
        F.struct(F.lit("weighted avg").alias("label"), wavg("wp").alias("precision"),
                 wavg("wr").alias("recall"), wavg("wf").alias("f1")))).alias("s"), "n")
    summary = summary.select("s.label", "s.precision", "s.recall", "s.f1",
                             F.col("n").cast("long").alias("support"),
                             F.lit(None).cast("map<string,bigint>").alias("confusion"))
    return per.select(*CLASS_METRIC_COLUMNS).unionByName(summary)


def evaluation(rows: DataFrame, truth: str, pred: str, score_cols: dict, target: str, model: str) -> DataFrame:
    """One nested row on how ``model`` predicts ``target``.

    Accuracy, weighted F1 and AUC, then for each class its precision, recall, F1, support,
    AUC and row of the confusion matrix.
    """
    report = classification_report(rows, truth, pred)
    auc = roc_auc_ovr(rows, truth, score_cols).select("label", "auc")
    auc = auc.withColumn("label", F.when(F.col("label") == "weighted", "weighted avg").otherwise(F.col("label")))
    summary = F.col("label").isin("accuracy", "macro avg", "weighted avg") & F.col("confusion").isNull()
    of = lambda label, c: F.max(F.when(summary & (F.col("label") == label), F.col(c)))
    entry = F.struct("label", "precision", "recall", "f1", "support", "auc", "confusion")
    return report.join(auc, "label", "left").agg(
        F.lit(target).alias("target"), F.lit(model).alias("model"), of("accuracy", "f1").alias("accuracy"),
        of("weighted avg", "f1").alias("f1_weighted"), of("weighted avg", "auc").alias("roc_auc"),
        F.collect_list(F.when(~summary, entry)).alias("classes")).withColumn(
        "classes", F.array_sort("classes", lambda a, b: F.when(a["label"] < b["label"], -1).otherwise(1)))


def _cuts_up_to(cuts: Column, score: Column) -> Column:
    """How many of the ``SCORE_RANGES`` - 1 ascending ``cuts`` are at most ``score``, by halving; null without cuts."""
    steps = F.array(*[F.lit(SCORE_RANGES >> at) for at in range(1, SCORE_RANGES.bit_length())])
    return F.when(cuts.isNotNull(), F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get(cuts, found + step - 1) <= score, found + step).otherwise(found)))


def roc_auc_ovr(rows: DataFrame, truth: str, score_cols: dict) -> DataFrame:
    """One-vs-rest AUC per truth class (ties count one half) and the support-weighted mean.

    ``score_cols`` maps each class to the column holding that class's score. Scores are
    ranked within ranges of about equal weight, with running totals over the ranges, so
    no task sorts all scores of a class.
    """
    stacked = rows.select(F.col(truth).alias("truth"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("cls"), F.col(col).cast("double").alias("score"))
        for c, col in score_cols.items()])).alias("s"))
    counts = stacked.groupBy("s.cls", "s.score").agg(
        F.count_if(F.col("truth") == F.col("s.cls")).alias("pos"),
        F.count_if(F.col("truth") != F.col("s.cls")).alias("neg"))
    cuts = counts.groupBy("cls").agg(F.percentile_approx(
        "score", [n / SCORE_RANGES for n in range(1, SCORE_RANGES)]).alias("cuts"))
    counts = counts.join(F.broadcast(cuts), "cls").withColumn(
        "range", _cuts_up_to(F.col("cuts"), F.col("score"))).drop("cuts")
    lower = Window.partitionBy("cls").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("cls", "range").agg(F.sum("neg").alias("_neg")).select(
        "cls", "range", F.coalesce(F.sum("_neg").over(lower), F.lit(0)).alias("neg_lower"))
    below = Window.partitionBy("cls", "range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.join(F.broadcast(ranges), ["cls", "range"]).withColumn(
        "neg_below", F.col("neg_lower") + F.coalesce(F.sum("neg").over(below), F.lit(0)))
    per = counts.groupBy("cls").agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("U"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / (F.col("P") * F.col("N")))
    support = rows.groupBy(F.col(truth).alias("cls")).agg(F.count(F.lit(1)).alias("support"))
    per = support.join(per, "cls", "left").select(F.col("cls").alias("label"), auc.alias("auc"),
                                                  F.col("support").cast("long").alias("support"))
    weighted = per.agg(
        F.lit("weighted").alias("label"),
        (F.sum(F.when(F.col("auc").isNotNull(), F.col("auc") * F.col("support")))
         / F.sum(F.when(F.col("auc").isNotNull(), F.col("support")))).alias("auc"),
        F.sum("support").cast("long").alias("support"))
    return per.unionByName(weighted)
