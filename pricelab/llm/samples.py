"""Bounded samples of labelled documents for fitting small models.

Fitting happens where the job is started, so a sample has fixed bounds: a
number of documents, chosen by a hash of doc_id and thus the same in every run,
and, where their text is collected, a number of characters from all over each.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.common import body


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from its id alone; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def spread(text: Column, chars: int, pieces: int = 8) -> Column:
    """About ``chars`` characters of a text, as pieces that are evenly spread over it.

    A shorter text stays whole."""
    size = chars // pieces
    apart = (F.length(text) - size) / (pieces - 1)
    places = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: (i * apart).cast("int") + 1)
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(F.transform(places, lambda at: text.substr(at, F.lit(size))), " "))


def _texts(docs: DataFrame, chosen: DataFrame, chars: int) -> pd.DataFrame:
    picked = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", spread(body(), chars).alias("text"), "label")
    return picked.toPandas().drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)


def known_labels(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """doc_id and label of at most ``rows`` documents with a 0 or 1 in ``label``, where ``learn`` holds."""
    known = labels.where(F.col(label).isin(0, 1) & learn).select("doc_id", F.col(label).alias("label"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    return known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)


def labelled(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int, chars: int) -> pd.DataFrame:
    """The documents of ``known_labels`` with about ``chars`` characters from all over their text."""
    return _texts(docs.select("doc_id", "text"), known_labels(docs, labels, label, learn, rows), chars)


def by_class(docs: DataFrame, label: str, learn: Column, rows: int, chars: int) -> pd.DataFrame:
    """At most ``rows`` documents of every value of ``label``, where ``learn`` holds.

    Each of ``rows`` slots of a value keeps the document with the least hash,
    so a frequent value costs no more than a rare one.
    """
    hashed = F.xxhash64("doc_id")
    known = docs.where(F.col(label).isNotNull() & learn & F.col("doc_id").isNotNull())
    chosen = known.groupBy(F.col(label).alias("label"), F.pmod(hashed, F.lit(rows)).alias("slot")).agg(F.min_by("doc_id", hashed).alias("doc_id"))
    return _texts(docs.select("doc_id", "text"), chosen.select("doc_id", "label"), chars)
