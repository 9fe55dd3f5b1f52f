"""The corpus operators over a tables folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelab.llm import bpe, exact_dedup, language_id, mixing, near_dedup, packing, quality_model, quality_rules, sharding, source_audit, suffix_dedup
from pricelab.session import read_table


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes that occur elsewhere."""
    return suffix_dedup.passage_digests(read_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of each document, and which one stays."""
    found = exact_dedup.exact_groups(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight even shards that keep equal texts together."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    return language_id.held_out_languages(read_table(spark, tables_dir, "documents"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of each document."""
    return near_dedup.near_groups(read_table(spark, tables_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix at the target weights takes from each document."""
    found = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the labels."""
    return quality_model.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of each document, encoded and decoded again."""
    return bpe.token_digests(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 4096."""
    pieces = packing.pack_pieces(packing.token_pieces(read_table(spark, tables_dir, "documents"), with_ids=False))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's words depart from the other sources and from its language."""
    return source_audit.audit_sources(read_table(spark, tables_dir, "documents"))
