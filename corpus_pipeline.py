"""From raw documents to training tokens, in stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept; its result is written as Parquet and read again as the
next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelab.llm.bpe import encode_documents
from pricelab.llm.common import materialize
from pricelab.llm.exact_dedup import drop_copies
from pricelab.llm.language_id import keep_known_languages
from pricelab.llm.mixing import take_mix
from pricelab.llm.near_dedup import drop_near_copies
from pricelab.session import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    return keep_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return take_mix(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode_documents(docs)


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed_sources),
    ("bpe_tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
