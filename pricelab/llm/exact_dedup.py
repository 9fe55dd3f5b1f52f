"""Exact duplicates by deterministic block naming.

Each text is cut into fixed-size blocks. The distinct blocks are sorted and
numbered, so a block's name is an integer and equal names mean equal bytes.
Adjacent names are then paired and the distinct pairs numbered the same way,
until every document is left with one name. Documents have the same final
name exactly if their texts are equal; no hash decides it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.common import SPACE, body, materialize

BLOCK_BYTES = 4096


def normalized(text: str = "text") -> Column:
    """The text without ASCII white space; null as empty."""
    return F.regexp_replace(body(text), SPACE + "+", "")


def _numbered(distinct: DataFrame, *keys: str) -> DataFrame:
    """Sort distinct keys and give each an integer name."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def exact_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    compare without ASCII white space, null as empty. Of equal texts the row
    with the most code points stays, then the smallest ``doc_id`` (null last).
    Rows that repeat a ``doc_id`` count as documents of their own, and exactly
    one row of each group is ``kept``. An empty table gives no rows.

    Returns doc_id, keep_id, group_size, kept, text_sha256, n_points.
    """
    texts = docs.select("doc_id", F.char_length(body()).alias("n_points"), normalized().alias("norm"))
    texts = texts.select("doc_id", "n_points", F.encode("norm", "UTF-8").alias("norm"))
    count = F.greatest(F.ceil(F.length("norm") / F.lit(block_bytes)), F.lit(1)).cast("int")
    starts = F.sequence(F.lit(0), count - 1)
    cut = F.transform(starts, lambda i: F.substring(F.col("norm"), i * block_bytes + 1, F.lit(block_bytes)))

    contents = texts.select(F.explode(cut).alias("block")).distinct()
    names = _numbered(contents, "block").select(F.sha2("block", 256).alias("digest"), "name")
    # The digest only carries a block's name back to its documents. Should two
    # blocks ever share one, the job stops here instead of merging them.
    names = names.groupBy("digest").agg(F.max("name").alias("name"), F.count("*").alias("n"))
    names = names.select("digest", F.when(F.col("n") == 1, F.col("name")).otherwise(
        F.raise_error(F.lit("two blocks share a digest")).cast("long")).alias("name"))
    # Read back as a table, so that the join below can split a block that fills the corpus.
    names = materialize(names, "names")

    row = F.monotonically_increasing_id()
    digests = F.transform(cut, lambda b: F.sha2(b, 256))
    rows = texts.select(row.alias("row"), "doc_id", "n_points", F.sha2("norm", 256).alias("text_sha256"), digests.alias("digests"))
    rows = materialize(rows, "block-digests")
    blocks = rows.select("row", F.size("digests").alias("n"), F.posexplode("digests").alias("pos", "digest"))
    named = materialize(blocks.join(names, "digest").select("row", "n", "pos", "name"), "block-names")

    final = named.where("n = 1").select("row", F.lit(0).alias("level"), "name")
    longest = named.agg(F.max("n")).first()[0] or 1
    level = 0
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        even, half = F.col("pos") % 2 == 0, F.expr("cast(pos div 2 as int)")
        pairs = (
            named.where("n > 1")
            .groupBy("row", F.expr("cast((n + 1) div 2 as int)").alias("n"), half.alias("pos"))
            .agg(F.max(F.when(even, F.col("name"))).alias("a"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("b"))
        )
        named = materialize(pairs.join(_numbered(pairs.select("a", "b").distinct(), "a", "b"), ["a", "b"]).select("row", "n", "pos", "name"), "pair-names")
        final = final.unionByName(named.where("n = 1").select("row", F.lit(level).alias("level"), "name"))

    members = materialize(rows.drop("digests").join(final, "row"), "named-documents")
    best = F.min(F.struct(-F.col("n_points"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = members.groupBy("level", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
    return members.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "n_points",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    key = F.concat_ws("|", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), "_points", "_digest")
    kept = exact_groups(docs).where("kept")
    kept = kept.withColumnsRenamed({"n_points": "_points", "text_sha256": "_digest"}).select(key.alias("_key"))
    keyed = docs.withColumns({"_points": F.char_length(body()), "_digest": F.sha2(normalized(), 256)}).withColumn("_key", key)
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
