"""Queries that run each operator on a full table in a data directory, replacing text with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.llm.chat import ChatTemplate, compute_round_trip_digests
from cabledger.llm.corpus import held_out, read_table, filter_training_rows
from cabledger.llm.decontamination import find_contamination
from cabledger.llm.language import fit_languages, identify_languages
from cabledger.llm.licenses import scan_licenses
from cabledger.llm.packing import pack_documents
from cabledger.llm.repetition import evaluate_repetition
from cabledger.llm.sharding import (
    build_uniform_tree,
    assign_shards,
    shard_for_key,
    add_shard,
)
from cabledger.llm.simhash import near_duplicate_groups
from cabledger.llm.substrings import remove_repeated_substrings
from cabledger.llm.texts import text_bytes
from cabledger.llm.tokens import BytePairEncoder
from cabledger.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), BytePairEncoder()
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return evaluate_repetition(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_chars",
        "longest_repeat",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, filter_training_rows(read_table(spark, data_dir, "labels"))
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 13-grams that also occur in the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after adding a 17th."""
    tree = build_uniform_tree(regions=2, racks=2, shards=4)
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (text_bytes() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = shard_for_key(F.col("doc_id"), add_shard(tree))
    return assign_shards(manifest, tree).withColumn("grown_shard", rebalanced_shard)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, fit_languages(filter_training_rows(docs))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Compute digests of each conversation after a round trip through the chat template."""
    return compute_round_trip_digests(conversations, ChatTemplate(BytePairEncoder()))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings seen in earlier documents."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_substrings(docs).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions by name and those whose notices it contains."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count("mentions").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def _count(array_col: str) -> Column:
    return F.size(array_col).cast("long")
