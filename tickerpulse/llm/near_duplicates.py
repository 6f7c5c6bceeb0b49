"""Near-duplicate documents by MinHash signatures, banding and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from .graph import connected_components
from .shingles import hash_family, minima, mix, shingle_set
from .staging import stage

BANDS, ROWS = 32, 4
#: Signature agreement, as a similarity, below which a pair cannot reach the threshold:
#: about five standard errors of the 128 two-bit minima under 0.75.
SCREEN = 0.54
#: Members of a group that are compared in one task; larger groups are split into blocks.
BLOCK_ROWS, BLOCK_SHINGLES = 2048, 1_000_000


PRINT = "shingles int, digest binary, sketch binary, bands array<long>"
#: Gives the links within each group of sorted rows.
Compare = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def _prints(texts: pd.Series) -> pd.DataFrame:
    factors, offsets = hash_family(BANDS * ROWS, seed=20)
    slots = np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    lanes = np.arange(BANDS, dtype=np.uint64) << np.uint64(32)
    rows = []
    for text in texts:
        found = shingle_set(text)
        if not len(found):
            rows.append((0, None, None, None))
            continue
        least = minima(found, factors, offsets)
        bands = mix((least.reshape(BANDS, ROWS) * (slots | np.uint64(1))).sum(axis=1) + lanes)
        bits = np.stack([least & np.uint64(1), least >> np.uint64(1) & np.uint64(1)])
        rows.append((len(found), blake2b(found.tobytes(), digest_size=16).digest(),
                     np.packbits(bits.astype(np.uint8)).tobytes(), bands.view(np.int64)))
    return pd.DataFrame(rows, columns=["shingles", "digest", "sketch", "bands"])


def _whole_groups(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup sorted batches so that each holds whole groups; gives each group's start."""
    keys, held = ["group", "left", "right"], None
    for frame in frames:
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        last = (held[keys] == held[keys].iloc[-1]).all(axis=1).to_numpy()
        first = int(np.argmax(last))
        if first:
            yield _starts(held.iloc[:first], keys)
            held = held.iloc[first:].reset_index(drop=True)
    if held is not None and len(held):
        yield _starts(held, keys)


def _starts(frame: pd.DataFrame, keys: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
    values = frame[keys].to_numpy()
    return frame, np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1)])


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of each pair; a set's label is its first member's position."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
    return labels


def _links(frame: pd.DataFrame, labels: np.ndarray) -> pd.DataFrame:
    """A star for each set: one link from every other member to the first."""
    ids = frame["doc_id"].to_numpy()
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return pd.DataFrame({"a": ids[moved], "b": ids[labels[moved]]})


def _alike_by_sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within each group, join documents whose signatures agree often enough."""
    # two equal low bits turn up by chance in a quarter of unrelated minima
    least_equal = BANDS * ROWS * (SCREEN + (1 - SCREEN) / 4)
    for frame, starts in _whole_groups(frames):
        sketch = np.frombuffer(b"".join(frame["sketch"]), dtype=np.uint64).reshape(len(frame), -1)
        half = sketch.shape[1] // 2
        ends = np.repeat(np.r_[starts[1:], len(frame)], np.diff(np.r_[starts, len(frame)]))
        labels = np.arange(len(frame))
        here, step = np.arange(len(frame)), 1
        while len(here := here[here + step < ends[here]]):
            pair = here[labels[here] != labels[here + step]]
            differ = sketch[pair] ^ sketch[pair + step]
            differ = np.bitwise_count(differ[:, :half] | differ[:, half:]).sum(axis=1)
            pair = pair[BANDS * ROWS - differ >= least_equal]
            labels = _merge(labels, pair, pair + step)
            step += 1
        yield _links(frame, labels)


def _alike_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label sets joined by links; each step compares one set with all later ones."""
    labels = np.arange(len(sets))
    ends = np.cumsum([len(found) for found in sets])
    sizes = np.diff(ends, prepend=0)
    codes, place = np.unique(np.concatenate(sets), return_inverse=True)
    for one in range(len(sets) - 1):
        if (labels[one + 1:] == labels[one]).all():
            continue
        present = np.zeros(len(codes), dtype=np.int64)
        present[place[ends[one] - sizes[one]:ends[one]]] = 1
        running = np.cumsum(present[place[ends[one]:]])
        shared = np.diff(np.r_[0, running][ends[one:] - ends[one]])
        union = sizes[one] + sizes[one + 1:] - shared
        other = one + 1 + np.flatnonzero((shared > 0) & (100 * shared >= percent * union))
        labels = _merge(labels, np.full(len(other), one), other)
    return labels


def _alike_by_text(percent: int) -> Compare:
    """Within each group, join documents whose full shingle sets reach the similarity."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in _whole_groups(frames):
            labels = np.arange(len(frame))
            texts = frame["text"].to_numpy()
            for start, end in zip(starts, [*starts[1:], len(frame)]):
                sets = [shingle_set(text) for text in texts[start:end]]
                labels[start:end] = start + _alike_sets(sets, percent)
            yield _links(frame, labels)
    return compare


def _by_group(rows: DataFrame) -> DataFrame:
    """Bring rows together that share a group and both of its blocks."""
    keys = ["group", "left", "right"]
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def _grouped_components(rows: DataFrame, groups: DataFrame, compare: Compare) -> DataFrame:
    """Components of the links that ``compare`` finds within each group of ``rows``.

    ``groups`` has ``group``, its number of ``blocks`` and its ``hub``, one of its members.
    Each member meets its own block and the hub, so a group whose members are all alike is
    joined in one pass over its rows. Only members that stay apart from the hub, the strays,
    then meet the blocks of the whole group. No task holds more than two blocks of a group.
    """
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = (rows.join(groups, "group")
             .withColumn("left", F.explode(F.when(F.col("doc_id") == F.col("hub"), every).otherwise(F.array(own))))
             .withColumn("right", F.lit(0)).drop("blocks", "hub"))
    found = connected_components(_by_group(dealt).mapInPandas(compare, "a long, b long"))
    large = groups.where("blocks > 1")
    if large.isEmpty():
        return found
    hubs = (large.join(found, F.col("hub") == F.col("node"), "left")
            .select("group", "blocks", F.coalesce("component", "hub").alias("hub_component")))
    members = (rows.join(hubs, "group").join(found, F.col("doc_id") == F.col("node"), "left")
               .withColumn("stray", F.coalesce("component", "doc_id") != F.col("hub_component"))
               .drop("node", "component", "hub_component"))
    strays = (members.groupBy("group", "blocks").agg(F.count_if("stray").alias("strays"), F.count("*").alias("n"))
              .where("strays > 0")
              .select("group", F.ceil(F.col("strays") * F.col("blocks") / F.col("n")).alias("stray_blocks")))
    stray_own = F.pmod(F.xxhash64("doc_id", F.lit(1)), "stray_blocks")
    as_member = F.transform(F.sequence(F.lit(0).cast("long"), F.col("stray_blocks") - 1),
                            lambda right: F.struct(own.alias("left"), right.alias("right")))
    as_stray = F.transform(every, lambda left: F.struct(left.alias("left"), stray_own.alias("right")))
    places = F.when(F.col("stray"), F.array_union(as_member, as_stray)).otherwise(as_member)
    again = (members.join(strays, "group").withColumn("place", F.explode(places))
             .select(*rows.columns, "place.*"))
    return connected_components(found.toDF("a", "b").union(_by_group(again).mapInPandas(compare, "a long, b long")))


def _with_shared_ids(components: DataFrame, prints: DataFrame, classes: DataFrame) -> DataFrame:
    """Join the components of different texts that stand under one id."""
    texts = prints.where("shingles > 0").groupBy("doc_id").agg(F.min("digest").alias("digest"),
                                                               F.max("digest").alias("other"))
    several = stage(texts.where("digest != other").select("doc_id"), "ids-of-several-texts")
    if several.isEmpty():
        return components
    links = prints.join(several, "doc_id", "left_semi").join(classes, "digest").select("doc_id", "first")
    return connected_components(components.toDF("a", "b").union(links))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles are alike, directly or in a chain.

    Two documents are linked when their sets share at least ``percent`` (75 or more) of
    their union. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the least id that links reach, its own included) and ``kept``
    (whether it is that document).

    Documents with equal sets are one node from the start. 128 hash minima in 32 bands
    find candidates; signatures screen them, which gives families of possible copies, and
    the full sets of each family decide. Every comparison gives a spanning forest, so the
    output of a group grows with its members, not its pairs.

    Null, empty and blank texts have no shingles and stay alone. Rows that share an id are
    one document. Rows with a null id have a null component and are kept. An empty table
    gives an empty result; other columns are ignored.
    """
    if percent < 75:
        raise ValueError("the bands are laid out for a similarity of 75 percent or more")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = stage(docs.select("doc_id", pandas_udf(_prints, PRINT)("text").alias("print")).select("doc_id", "print.*"),
                   "shingle-prints")
    classes = stage(prints.where("shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")),
                    "equal-sets")
    nodes = prints.join(classes, (prints["doc_id"] == classes["first"])
                        & (prints["digest"] == classes["digest"]), "left_semi")
    banded = nodes.select("doc_id", "sketch", F.explode("bands").alias("group"))
    buckets = stage(banded.groupBy("group").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where("n > 1")
                    .select("group", "hub", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")), "buckets")
    families = _grouped_components(banded, buckets, _alike_by_sketch)
    families = stage(families.union(families.select("component", "component")).distinct()
                     .toDF("doc_id", "group"), "families")
    sizes = stage(nodes.select("doc_id", "shingles").join(families, "doc_id").groupBy("group")
                  .agg(F.min("doc_id").alias("hub"),
                       F.greatest(F.ceil(F.count("*") / BLOCK_ROWS),
                                  F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).alias("blocks")), "family-sizes")
    components = _grouped_components(docs.join(families, "doc_id"), sizes, _alike_by_text(percent))
    components = _with_shared_ids(components, prints, classes)
    return (prints.join(classes, "digest", "left")
            .join(components, F.col("first") == F.col("node"), "left")
            .select("doc_id", F.col("shingles").cast("long").alias("n_shingles"),
                    F.coalesce("component", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
