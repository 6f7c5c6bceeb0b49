"""The article store: a read-only base snapshot plus append-only parts.

Appends never rewrite existing files: each load writes one new part folder
(``part=<name>``) under the store root, and a replayed load finds its part
complete and leaves it, which makes appends idempotent. Scoring results are kept the same
way in a separate updates table; an article's current state is the stored
row overlaid with its latest update (a left join on article_id), so scoring
never inserts articles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse import schemas
from tickerpulse.plans.key_index import KeyIndex
from tickerpulse.sources.folders import list_parts, write_once

ARTICLE_COLUMNS = tuple(f.name for f in schemas.ARTICLES.fields)
UPDATE_COLUMNS = ("article_id", "processed_at", "sentiment", "keywords", "sector", "risk_score",
                  "risk_label", "sentiment_label")

#: Size up to which the keys of a load are sent to every task.
BROADCAST_BYTES = 64 << 20
#: How the key index names the base snapshot, beside the parts.
BASE = "(base)"


class ArticleStore:
    """Articles = base snapshot (optional) + appended parts under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    @property
    def parts_dir(self) -> str:
        return f"{self.root}/articles"

    @property
    def updates_dir(self) -> str:
        return f"{self.root}/updates"

    def _read_parts(self, folder, schema, columns, exclude=()) -> DataFrame | None:
        names = [n for n in list_parts(self.spark, folder) if n not in set(exclude)]
        if not names:
            return None
        paths = [f"{folder}/part={n}" for n in names]
        return self.spark.read.schema(schema).parquet(*paths).select(*columns)

    def articles(self, exclude_parts=()) -> DataFrame:
        """The stored articles as of now (a fixed file listing)."""
        frames = []
        if self.base:
            frames.append(self.spark.read.schema(schemas.ARTICLES).parquet(self.base)
                          .select(*ARTICLE_COLUMNS))
        appended = self._read_parts(self.parts_dir, schemas.ARTICLES, ARTICLE_COLUMNS,
                                    exclude_parts)
        if appended is not None:
            frames.append(appended)
        if not frames:
            return self.spark.createDataFrame([], schemas.ARTICLES)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def appended(self, parts=None) -> DataFrame:
        names = list_parts(self.spark, self.parts_dir) if parts is None else list(parts)
        if not names:
            return self.spark.createDataFrame([], schemas.ARTICLES)
        return (self.spark.read.schema(schemas.ARTICLES)
                .parquet(*[f"{self.parts_dir}/part={n}" for n in names]).select(*ARTICLE_COLUMNS))

    def without_stored(self, candidates: DataFrame, part: str) -> DataFrame:
        """The candidates whose (source, title) no part but ``part`` has.

        The keys of a small load go to every task and reduce the store's keys where they lie. Those
        of a larger one are compared with the store's key index; either way the store is not shuffled.
        """
        keys = candidates.select("source", "title").distinct()
        size = keys.agg(F.sum(F.octet_length("source") + F.octet_length("title") + 64)).first()[0] or 0
        if size <= BROADCAST_BYTES:
            stored = self.articles(exclude_parts=[part]).select("source", "title")
            known = stored.join(F.broadcast(keys), ["source", "title"], "left_semi")
            return candidates.join(known, ["source", "title"], "left_anti")
        index = KeyIndex(self.spark, f"{self.root}/index")
        names = [name for name in list_parts(self.spark, self.parts_dir) if name != part]
        index.cover(self._keys_of, names + [BASE] * bool(self.base))
        return index.without_known(candidates)

    def _keys_of(self, parts: list[str]) -> DataFrame:
        names = [name for name in parts if name != BASE]
        keys = self.appended(names).select("source", "title")
        if BASE in parts:
            keys = keys.union(self.spark.read.schema(schemas.ARTICLES).parquet(self.base).select("source", "title"))
        return keys

    def append(self, rows: DataFrame, part: str) -> DataFrame:
        """Write ``rows`` as part ``part``, unless that is complete already, and return the part."""
        path = f"{self.parts_dir}/part={part}"
        write_once(rows.select(*ARTICLE_COLUMNS), path)
        return self.spark.read.schema(schemas.ARTICLES).parquet(path).select(*ARTICLE_COLUMNS)

    def record_updates(self, updates: DataFrame, part: str) -> None:
        write_once(updates.select(*UPDATE_COLUMNS), f"{self.updates_dir}/part={part}")

    def updates(self, exclude_parts=()) -> DataFrame | None:
        schema = update_schema()
        return self._read_parts(self.updates_dir, schema, UPDATE_COLUMNS, exclude_parts)

    def current(self) -> DataFrame:
        """Stored rows overlaid with their latest update; no row is ever added."""
        stored = self.articles()
        ups = self.updates()
        if ups is None:
            return stored.select(*ARTICLE_COLUMNS, *[F.lit(None).cast(t).alias(c) for c, t in
                                                     (("sector", "string"), ("risk_score", "double"),
                                                      ("risk_label", "string"),
                                                      ("sentiment_label", "string"))])
        return overlay(stored, ups)


def update_schema():
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField("article_id", T.StringType()), T.StructField("processed_at", T.TimestampType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("sector", T.StringType()), T.StructField("risk_score", T.DoubleType()),
        T.StructField("risk_label", T.StringType()), T.StructField("sentiment_label", T.StringType())])


def overlay(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Each stored article with its latest update applied (ids not in the store are ignored)."""
    latest = (updates.groupBy("article_id")
              .agg(F.max_by(F.struct(*[c for c in UPDATE_COLUMNS if c != "article_id"]),
                            "processed_at").alias("u")))
    joined = stored.join(latest, "article_id", "left")
    hit = F.col("u").isNotNull()
    return joined.select(
        "article_id", "title", "summary", "source", "link", "published", "ingested_at",
        F.when(hit, F.lit(True)).otherwise(F.col("processed")).alias("processed"),
        F.when(hit, F.col("u.processed_at")).otherwise(F.col("processed_at")).alias("processed_at"),
        F.when(hit, F.col("u.sentiment")).otherwise(F.col("sentiment")).alias("sentiment"),
        F.when(hit, F.col("u.keywords")).otherwise(F.col("keywords")).alias("keywords"),
        "tags", F.col("u.sector").alias("sector"), F.col("u.risk_score").alias("risk_score"),
        F.col("u.risk_label").alias("risk_label"),
        F.col("u.sentiment_label").alias("sentiment_label"))


def first_by(rows: DataFrame, keys, order) -> DataFrame:
    """One row per key: the one that sorts first by ``order`` (partially aggregated)."""
    payload = [c for c in rows.columns if c not in keys]
    agg = rows.groupBy(*keys).agg(F.min_by(F.struct(*payload), F.struct(*order)).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])


def deduplicate_articles(articles: DataFrame, kept_dir: str, aside_dir: str) -> DataFrame:
    """Write a store in which each (source, title) occurs once, and its copies separately.

    The article stored first is kept, ties going to the smallest ``article_id``. Copies go to
    ``aside_dir`` with the ``kept_id`` of the one they repeat. Returns the cleaned store.
    """
    first = articles.groupBy(F.col("source").alias("_source"), F.col("title").alias("_title")).agg(
        F.min(F.struct("ingested_at", "article_id"))["article_id"].alias("kept_id"))
    marked = articles.join(first, F.col("source").eqNullSafe(F.col("_source"))
                           & F.col("title").eqNullSafe(F.col("_title"))).drop("_source", "_title")
    marked.where("article_id = kept_id").drop("kept_id").write.parquet(kept_dir)
    marked.where("article_id <> kept_id").write.parquet(aside_dir)
    return articles.sparkSession.read.schema(articles.schema).parquet(kept_dir)
