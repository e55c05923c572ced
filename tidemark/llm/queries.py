"""Jobs over the tables of a corpus folder; each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.conversation_trie import conversation_trie, digest_members
from tidemark.llm.decontamination import find_leaks
from tidemark.llm.html_text import extract_main_text
from tidemark.llm.language_id import identify_languages, train_language_models
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import group_near_duplicates
from tidemark.llm.quality_rules import certified_cutoffs, judge_quality, measure_texts
from tidemark.llm.repeated_passages import remove_repeated_passages
from tidemark.llm.repeated_spans import remove_repeated_spans
from tidemark.llm.sharding import shard_documents
from tidemark.llm.source_divergence import source_divergence
from tidemark.llm.toxicity import score_toxicity, train_toxicity
from tidemark.llm.url_filter import judge_urls
from tidemark.operators.history import reliable_checkpoint
from tidemark.sources.tables import read_table

#: Hosts with path prefixes, and what happens to the pages below them.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
SHARDS = 40
#: Score from which a document counts as toxic.
TOXIC = 0.7


def held_out(doc_id: Column) -> Column:
    """The third of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL, with the rule that decided."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mix_sources(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, for shards of near-equal bytes."""
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        "text",
    )
    return shard_documents(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents")
    models = train_language_models(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    predicted = (F.col("score") >= TOXIC).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition and symbols of every document, and whether it is kept under rules certified per language."""
    docs = read_table(spark, root, "documents").select("doc_id", F.col("lang").alias("stratum"), "text")
    measured = reliable_checkpoint(measure_texts(docs))
    judged = judge_quality(measured, certified_cutoffs(measured, read_table(spark, root, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document contains."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document: 85 % of all runs of three words in common."""
    return group_near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    cut = remove_repeated_spans(read_table(spark, root, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 20 words that occur earlier."""
    cut = remove_repeated_passages(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the words of each source are from those of its language and of its other sources."""
    return source_divergence(read_table(spark, root, "documents"))


def conversation_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations with what sharing it saves, and a digest of those that end there."""
    nodes, ends = conversation_trie(turns, conversations)
    return nodes.join(digest_members(ends), "first_end", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_words").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
