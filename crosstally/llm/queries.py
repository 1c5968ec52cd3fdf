"""Queries that run each corpus operator with production settings on the tables in a data directory.

The operators return text and spans, which these queries summarize as counts and hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from crosstally.llm.embeddings import group_similar_vectors
from crosstally.llm.licenses import scan_licenses
from crosstally.llm.minhash import MinHash
from crosstally.llm.mixing import plan_mix
from crosstally.llm.near_duplicates import group_near_duplicates
from crosstally.llm.packing import BinConstraints, pack_documents
from crosstally.llm.personal_data import KINDS, find_personal_data
from crosstally.llm.quality import fit_quality_filter
from crosstally.llm.substrings import remove_repeated_passages
from crosstally.llm.suffix_sort import remove_repeated_bytes
from crosstally.llm.toxicity import fit_from_labels
from crosstally.sources.tables import read_table

MIX_CONFIG = {"weights": (5, 2, 1), "total_share": 1.5, "max_repeats": 2}
TOXICITY_THRESHOLD = 0.7

_N_REMOVED_EXPR = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5x the corpus size."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = _read_documents(spark, data_dir)
    model = fit_from_labels(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated substrings of 200+ bytes."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), 200).selectExpr(
        "doc_id",
        "n_bytes",
        _N_REMOVED_EXPR,
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from keep-first deduplication of passages of 50+ words."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(_read_documents(spark, data_dir), 50).select(
        "doc_id",
        "n_words",
        expr(_N_REMOVED_EXPR),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document by phrase or template matching."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "BIGINT(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule and forest filters."""
    docs = _read_documents(spark, data_dir)
    scored_df = fit_quality_filter(docs, read_table(spark, data_dir, "labels")).judge(
        docs
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 80% similarity on two-word shingles."""
    clusters_df = group_near_duplicates(
        _read_documents(spark, data_dir), MinHash(shingle_words=2)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and edge count, at 0.93 cosine similarity within a label."""
    clusters_df = group_similar_vectors(read_table(spark, data_dir, "embeddings"), 0.93)
    return clusters_df.select("vec_id", "n_links", "component_id", "kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unobfuscated PII counts by kind, and all spans, obfuscated or not."""
    pii_df = find_personal_data(_read_documents(spark, data_dir))
    count_cols = (
        expr(f"BIGINT(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}") for k in KINDS
    )
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: ~span.disguised)
    ).select(
        "doc_id",
        *count_cols,
        sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences and return the position of each chunk."""
    constraints = BinConstraints(capacity=2048)
    packed_df = pack_documents(read_table(spark, data_dir, "documents"), constraints)
    return packed_df.withColumn("capacity", lit(constraints.capacity))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_spans(spans_col: str) -> Column:
    return array_join(
        transform(spans_col, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )
