"""Audit how far each source's use of words departs from its language's.

Terms are counted for each language and source; a language keeps those found in
enough of its documents. Every source is then compared with each other source of
its language over all kept terms, and the terms that it uses more than its
language are ranked.

A term can't be among a source's k leading ones if k others have at least its
count in the source, at most its count in the language, and come first by
code point: each of them is sure to rank before it. Parts of a source's terms
thus drop all terms dominated k times before their remainders meet, where
the same is done again; only the few that are left need a ranking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.llm.arrays import slices
from pricelab.llm.common import body, materialize

MIN_DOCS, LEADING = 30, 50
PART_TERMS = 20_000  # terms of a source that are thinned out together
BLOCK_CELLS = 4_000_000  # sources times terms compared together
# Lower case for A to Z; a space for every other ASCII character that is no letter.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each term occurs in each language and source (n), and in how many documents (docs).

    Terms are runs of ASCII letters and of characters beyond ASCII; only A to Z are
    lower-cased. Null texts, languages and sources count as empty ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4_000_000):
            texts = [raw.translate(LETTERS).split() for raw in batch.column("text").cast(pa.binary()).to_pylist()]
            sizes = [len(terms) for terms in texts]
            terms = pa.array([term for own in texts for term in own], pa.binary()).dictionary_encode()
            lang, source = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            kinds = max(1, len(terms.dictionary))
            # Once for each document and term, then for each group and term.
            in_doc, n = np.unique(np.repeat(np.arange(len(texts)), sizes) * kinds + terms.indices.to_numpy(), return_counts=True)
            key, place = np.unique(group[in_doc // kinds] * kinds + in_doc % kinds, return_inverse=True)
            columns = [
                lang.dictionary.take(pa.array(key // kinds // len(source.dictionary))),
                source.dictionary.take(pa.array(key // kinds % len(source.dictionary))),
                terms.dictionary.cast(pa.string()).take(pa.array(key % kinds)),
                pa.array(np.bincount(place, n, len(key)).astype(np.int64)),
                pa.array(np.bincount(place, minlength=len(key))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    texts = docs.select(_named("lang"), _named("source"), body().alias("text"))
    counted = texts.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _named(column: str):
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def _share(count: str, total: str) -> F.Column:
    """1 and the whole billionths of a smoothed share of all kept terms; no term has one where none is kept."""
    return F.expr(f"1 + (CAST({count} + 5 AS DECIMAL(28, 0)) * 1000000000) div CAST(greatest(1, {total} + 5 * kept_terms) AS DECIMAL(28, 0))")


def skyband(count: np.ndarray, common: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Places of the items that fewer than ``k`` others dominate.

    One dominates another with a count as high or higher, a ``common`` as low or
    lower and a lower ``name``. Whatever dominates an item comes before it here, and if
    there are k of them, then k that are themselves kept.
    """
    kept, commons, names = [], np.empty(len(count), common.dtype), np.empty(len(count), name.dtype)
    for i in np.lexsort([name, common, -count]).tolist():
        n = len(kept)
        if n < k or np.count_nonzero((commons[:n] <= common[i]) & (names[:n] < name[i])) < k:
            commons[n], names[n] = common[i], name[i]
            kept.append(i)
    return np.array(kept, np.int64)


def _thinned(terms: DataFrame, leading: int, parts: int) -> DataFrame:
    def thin(group: pa.Table) -> pa.Table:
        name = np.empty(len(group), np.int64)
        name[pc.sort_indices(group["term"].cast(pa.binary())).to_numpy()] = np.arange(len(group))
        return group.take(pa.array(skyband(group["n"].to_numpy(), group["lang_n"].to_numpy(), name, leading)))

    part = F.pmod(F.xxhash64("term"), F.lit(parts))
    return terms.groupBy("lang", "source", part).applyInArrow(thin, terms.schema)


def leading_terms(terms: DataFrame, leading: int = LEADING, part_terms: int = PART_TERMS) -> DataFrame:
    """The ``leading`` terms that each source uses most beyond its language, ranked.

    ``terms`` has lang, source, term, n and lang_n (its counts in both), source_total,
    lang_total and kept_terms. Equal differences rank by code point.
    """
    most = terms.groupBy("lang", "source").count().agg(F.max("count")).first()[0] or 0
    parts = -(-most // part_terms)
    while parts > 1:
        terms = materialize(_thinned(terms, leading, parts), "skyband")
        parts //= 16
    terms = _thinned(terms, leading, 1)
    own, usual = _share("n", "source_total"), _share("lang_n", "lang_total")
    ahead = terms.select("lang", "source", F.col("term").alias("item"), (own - usual).alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return ahead.withColumn("rank", rank).where(F.col("rank") <= leading)


def source_distances(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Each source with each other one of its language, and the sum of their differences over all kept terms.

    ``sources`` has lang, source, source_total and kept_terms for every source,
    ``terms`` is as for ``leading_terms``. Blocks of terms are compared side by side, each
    as a matrix of all the language's sources; their sums are added up.
    """
    widths = sources.groupBy("lang").agg((F.count("*") * F.max("kept_terms")).alias("cells"))
    blocks = widths.select("lang", (F.floor(F.col("cells") / BLOCK_CELLS) + 1).alias("blocks"))
    unused = sources.join(blocks, "lang").withColumn("n", F.lit(0)).select("lang", "source", "blocks", _share("n", "source_total").alias("unused"))
    unused = unused.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    used = terms.join(blocks, "lang").select("lang", "source", "term", _share("n", "source_total").alias("share"), F.expr("pmod(xxhash64(term), blocks)").alias("block"))

    def compare(own: pa.Table, used: pa.Table) -> pa.Table:
        own = own.sort_by("source")
        names, term = own["source"], used["term"].combine_chunks().dictionary_encode()
        if isinstance(term, pa.ChunkedArray):
            term = term.combine_chunks()
        shares = np.repeat(own["unused"].to_numpy()[:, None], len(term.dictionary), axis=1)
        shares[pc.index_in(used["source"], names.combine_chunks()).to_numpy(), term.indices.to_numpy()] = used["share"].to_numpy()
        apart = [np.abs(shares[i + 1 :] - shares[i]).sum(axis=1) for i in range(len(shares))]
        a = np.repeat(np.arange(len(shares)), [len(x) for x in apart])
        b = np.concatenate([np.arange(i + 1, len(shares)) for i in range(len(shares))])
        columns = [own["lang"].take(pa.array(a)), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(np.concatenate(apart), pa.int64())]
        return pa.Table.from_arrays(columns, ["lang", "source", "item", "value"])

    pairs = unused.groupBy("lang", "block").cogroup(used.groupBy("lang", "block"))
    parts = pairs.applyInArrow(compare, "lang string, source string, item string, value bigint")
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    both = summed.select("lang", both.alias("pair"), "value").select("lang", "pair.*", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return both.withColumn("rank", rank)


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, leading: int = LEADING) -> DataFrame:
    """How each source's words depart from other sources and from its language.

    A language keeps the terms in at least ``min_docs`` of its documents. Shares are
    smoothed by 5 occurrences a kept term and measured in billionths. Rows of part
    ``pair`` give the sum of differences from each other source of the language;
    those of part ``term`` the ``leading`` terms that the source uses more than its language.
    A language without kept terms has pairs at distance 0. Null languages
    and sources are one with empty ones; repeated rows are documents of their own. No
    document gives no row. Returns lang, source, part, item, value and rank.
    """
    counts = materialize(term_counts(docs), "term_counts")
    usual = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("_docs")).where(F.col("_docs") >= min_docs)
    kept = materialize(counts.drop("docs").join(usual.drop("_docs"), ["lang", "term"]), "kept_terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    wide = kept.groupBy("lang", "term").agg(F.max("lang_n").alias("lang_n")).groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("kept_terms"))
    sources = docs.select(_named("lang"), _named("source")).distinct().join(totals, ["lang", "source"], "left").join(wide, "lang", "left")
    sources = materialize(sources.fillna(0, ["source_total", "lang_total", "kept_terms"]), "sources")
    terms = kept.join(sources, ["lang", "source"])
    pairs = source_distances(terms, sources).withColumn("part", F.lit("pair"))
    found = pairs.unionByName(leading_terms(terms, leading).withColumn("part", F.lit("term")))
    return found.select("lang", "source", "part", "item", "value", "rank")
