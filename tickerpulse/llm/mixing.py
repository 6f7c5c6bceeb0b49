"""Mix sources to target weights that may change over the training run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .staging import stage
from .totals import running_totals

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Words of a text between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(docs: DataFrame, weights: tuple[float, ...],
                      source_col: str = "source") -> DataFrame:
    """A constant schedule: the sources in code-point order, null last, take turns."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    choices = F.array(*[F.lit(float(weight)) for weight in weights])
    return (docs.select(F.col(source_col).alias("source")).distinct()
            .withColumn("weights", F.array(F.get(choices, place % len(weights)))))


def _targets(sizes: DataFrame, schedule: DataFrame, budget: int | None, max_passes: int) -> DataFrame:
    """Each source's demand over time and in total, none above ``max_passes`` of its words."""
    known = sizes.join(schedule, sizes["source"].eqNullSafe(schedule["source"]), "left")
    known = known.select(sizes["source"], "source_size", F.coalesce(
        "weights", F.array(F.lit(0.0))).alias("weights"))
    every = Window.partitionBy()
    steps = F.max(F.size("weights")).over(every)
    slices = known.withColumn("steps", steps).select(
        "source", "source_size", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.col("steps") - 1),
            lambda step: F.get("weights", F.least(step, F.size("weights") - 1)))).alias("step", "weight"))
    # a source's share of one time slice, then its share of the whole run
    at_once = F.sum("weight").over(Window.partitionBy("step"))
    shares = slices.withColumn("part", F.coalesce(F.try_divide("weight", at_once), F.lit(0.0)))
    shares = (shares.groupBy("source", "source_size")
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("step", "part"))),
                               lambda item: item["part"]).alias("parts"))
              .withColumn("share", F.aggregate("parts", F.lit(0.0), lambda a, b: a + b)))
    # sources whose limit binds come first; the others divide what these leave by weight
    limit = F.col("source_size") * max_passes
    order = Window.orderBy(F.asc_nulls_last(F.try_divide(limit, F.col("share"))), F.asc_nulls_last("source"))
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.lit(budget).cast("double") if budget is not None else F.sum("source_size").over(every)
    level = F.try_divide(total - F.coalesce(F.sum(limit).over(before), F.lit(0)), F.sum("share").over(onward))
    fits = F.when(level * F.col("share") <= limit, level)
    return (shares.withColumn("fits", fits)
            .withColumn("level", F.first("fits", ignorenulls=True).over(order.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.when(F.col("share") > 0, F.least(
                limit.cast("double"), F.coalesce(F.col("level") * F.col("share"), limit.cast("double"))))
                .otherwise(0.0))
            .withColumn("group", F.row_number().over(order))
            .select("source", "source_size", "target", "group", F.transform(
                F.sequence(F.lit(0), F.size("parts")), lambda end: F.aggregate(
                    F.slice("parts", F.lit(1), end), F.lit(0.0), lambda a, b: a + b)
                / F.greatest("share", F.lit(1e-300)) * F.col("target")).alias("demand")))


def plan_mix(docs: DataFrame, schedule: DataFrame, budget: int | None = None, max_passes: int = 3,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how many words of each document a training run takes, and when.

    ``schedule`` has ``source`` and ``weights``: the source's weight in each of several equal
    parts of the run (its last value holds to the end). Sources share ``budget`` words (all
    words of the corpus by default) by weight. A source gives at most ``max_passes`` times
    its words; what it cannot give is shared among the others by weight.

    Documents of a source come in random order, pass after pass, until its target is met;
    the last one may count in part. Where a source's cumulative demand reaches the words
    before a document, the run has come to that document's ``position``, from 0 to 1.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken`` (words, repeats counted), and the first pass's ``position`` with ``demand``
    (null and empty texts take part with size 0 and are never taken). A null source is a
    source of its own; one that the schedule lacks has weight 0. Reruns give equal results.
    """
    sized = stage(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              word_count(text_col).alias("size")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage(_targets(sizes, schedule, budget, max_passes), "source-targets")
    rows = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
            .select("doc_id", "size", "source_size", "target", "group", "demand"))
    rows = running_totals(rows, "group", "doc_id", "size", "before")
    goal = F.round("target").cast("long")
    passes = F.coalesce(F.expr("try_divide(round(target), source_size)"), F.lit(0)).cast("long")
    rest = F.greatest(F.lit(0), F.least("size", goal - passes * F.col("source_size") - F.col("before")))
    return (rows.withColumn("taken", passes * F.col("size") + rest)
            .withColumn("position", F.when(F.col("taken") > 0, position_of("before")))
            .select("doc_id", "size", "source_size", "target", "taken", "position", "before", "demand"))


def position_of(words: Column | str) -> Column:
    """When a source's ``demand`` has used up so many of its words: 0 is the start, 1 the end."""
    words = F.col(words) if isinstance(words, str) else words
    done = F.size(F.filter("demand", lambda end: end <= words))
    last = F.size("demand") - 1
    step = F.least(done, last)
    low, high = F.get("demand", step - 1), F.get("demand", step)
    return F.least(F.lit(1.0), (step - 1 + F.coalesce(F.try_divide(words - low, high - low), F.lit(0.0))) / last)


def training_sequence(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed documents in training order, one row for each time a document is read.

    A document of which the last pass takes half or more is read whole, else not. Rows that
    share an id, or have none, are read equally often. Columns are those of ``docs``.
    """
    reads = F.round(F.try_divide("taken", "size")).cast("int")
    per_id = (plan.withColumn("reads", reads).where("reads > 0").groupBy("doc_id")
              .agg(F.min(F.struct("before", "source_size", "demand", "reads")).alias("plan"))
              .select(F.col("doc_id").alias("_id"), F.explode(F.transform(
                  F.sequence(F.lit(0), F.col("plan.reads") - 1),
                  lambda turn: F.struct((F.col("plan.before") + turn * F.col("plan.source_size"))
                                        .alias("words")))).alias("_turn"), F.col("plan.demand").alias("demand"))
              .select("_id", position_of(F.col("_turn.words")).alias("_position")))
    # the plan grows with the documents, so it is never broadcast
    mixed = (docs.select(F.col(id_col).alias("_own"), F.struct("*").alias("_doc"))
             .join(per_id.hint("merge"), F.col("_own").eqNullSafe(F.col("_id"))))
    return mixed.orderBy("_position", "_id").select("_doc.*")
