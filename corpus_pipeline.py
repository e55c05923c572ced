"""From raw documents to sharded training data: language, near copies, test items, mix of sources, shards.

Each stage takes the session, the documents that the stage before kept and the corpus folder, and returns a
DataFrame.  Stages can be written and read again one by one, or chained with :func:`run`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.language_id import identify_languages, train_language_models
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import group_near_duplicates
from tidemark.llm.sharding import shard_documents
from tidemark.operators.history import reliable_checkpoint
from tidemark.sources.tables import read_table

SHARDS = 40


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no learned language: null texts, texts without letters, and letters that no model expects.

    Where no document names its language, nothing can be learned and all documents stay.
    """
    models = train_language_models(docs)
    if not models.names:
        return docs
    others = F.struct(*[c for c in docs.columns if c != "text"])
    judged = identify_languages(docs.select(others.alias("document"), "text"), models, keep=("document", "text"))
    return judged.where("accepted").select(*["text" if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with ``key``, which tells apart rows of one ``doc_id`` by their texts and never is null."""
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def _by_key(docs: DataFrame) -> DataFrame:
    """What the operators read of the documents, known to them by key."""
    return docs.select(F.col("key").alias("doc_id"), "text", "source")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest ``doc_id``, and one of repeated rows."""
    keyed = _keyed(docs)
    groups = reliable_checkpoint(group_near_duplicates(_by_key(keyed)).select(F.col("doc_id").alias("key"), "component_id"))
    # Only groups of several documents have one to drop.
    copied = groups.where("key != component_id")
    members = copied.unionByName(copied.select(F.col("component_id").alias("key"), "component_id").distinct())
    ranked = members.join(keyed.select("key", "doc_id"), "key")
    first = ranked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("first"))
    dropped = members.join(first, "component_id").where("key != first").select("key")
    kept = keyed.join(dropped, "key", "left_anti")
    repeated = groups.groupBy("key").count().where("count > 1")
    return (kept if repeated.isEmpty() else kept.dropDuplicates(["key"])).select(docs.columns)


def drop_leaked_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the folder's ``benchmark`` table."""
    keyed = _keyed(docs)
    leaks = find_leaks(_by_key(keyed), read_table(spark, root, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the mix of sources needs it: never, once or up to three times.

    A document that the mix cuts stays whole if it takes at least half.  Texts without words have no place in the
    mix.  Repeated rows share what the mix takes of them.
    """
    keyed = _keyed(docs)
    times = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("int")
    taken = mix_sources(_by_key(keyed)).groupBy(F.col("doc_id").alias("key")).agg(F.sum(times).alias("times"), F.count(F.lit(1)).alias("rows"))
    place = F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    chosen = keyed.join(taken.where("times > 0"), "key").withColumn("place", place)
    own = F.floor((F.col("times") + F.col("rows") - 1 - F.col("place")) / F.col("rows")).cast("int")
    return chosen.select(F.struct(*docs.columns).alias("document"), F.explode(F.array_repeat(F.lit(1), own))).select("document.*")


def write_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the documents into shards of near-equal bytes; adds ``shard`` and ``slot``."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked_items),
    ("mixing", balance_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table.  Each stage's result is stored once for the next one."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, root))
    return docs
