"""Queries that run the operators on a data directory and return compact, auditable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktrail.llm.batches import encode_utf8
from ticktrail.llm.decontamination import find_leaks, mark_contaminated
from ticktrail.llm.language import fit_language_model, identify_languages
from ticktrail.llm.licenses import scan_licenses
from ticktrail.llm.near_duplicates import cluster_near_duplicates
from ticktrail.llm.packing import PackingConfig, pack_pieces
from ticktrail.llm.page_differencing import extract_articles
from ticktrail.llm.quality import apply_quality_rules, learn_quality_rules
from ticktrail.llm.repeats import mark_repeats
from ticktrail.llm.sharding import assign_shards, compute_shard
from ticktrail.llm.staging import stage
from ticktrail.llm.text_statistics import with_text_statistics
from ticktrail.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from ticktrail.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated passages of 100+ bytes and hash the remaining text."""
    return mark_repeats(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        F.length(encode_utf8("text")).cast("long").alias("n_bytes"),
        (F.length(encode_utf8("text")) - F.length("kept_bytes"))
        .cast("long")
        .alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched item count and coverage."""
    texts = _read_document_texts(spark, data_dir)
    leaks = find_leaks(texts, read_table(spark, data_dir, "benchmark"))
    return mark_contaminated(texts, leaks).drop("text")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, scoring 0.5 for a mention and 1 for a template match."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    mention_labels = F.col("mentions.label")
    template_labels = F.col("licenses.label")
    return scan_licenses(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mention_labels).cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(mention_labels).alias("base_labels"),
        format_labels(F.concat(mention_labels, template_labels)).alias("labels"),
        F.when(F.size(template_labels) > 0, 1.0)
        .when(F.size(mention_labels) > 0, 0.5)
        .otherwise(0.0)
        .alias("score"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling to ``num_shards + 1``."""
    manifest = _read_document_texts(spark, data_dir).select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + 1).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest, num_shards).withColumn(
        "grown_shard", compute_shard("doc_id", num_shards + 1)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    clusters = cluster_near_duplicates(_read_document_texts(spark, data_dir))
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``documents`` and pack the pieces into sequences of 2048 byte-level BPE tokens."""
    config = PackingConfig()
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, config.longest_piece, keep_ids=False
    )
    return pack_pieces(pieces, config)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into training sequences."""
    return pack_documents(_read_document_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    predictions = identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    statistics = stage(
        with_text_statistics(_read_document_texts(spark, data_dir)).drop("text"),
        "statistics",
    )
    rules = learn_quality_rules(statistics, read_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    classified = apply_quality_rules(statistics, rules)
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "rule")
