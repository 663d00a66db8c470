"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of fixed size.  Equal blocks get one integer name,
from the position in their sorted order; then adjacent names are paired and the
pairs named in the same way, until each document is left with a single name.
Equal names mean equal texts: contents are compared, never hashes alone.

Documents of one block, the great majority, are done after the first naming,
and every later step works on at most half the names of the one before.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.session import shared_dir
from ratewise.sources.tables import read_input

BLOCK_BYTES = 4096


def normalised(text: str = "text"):
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``name``: one integer for each distinct value of ``keys``.

    The distinct values are sorted within hash partitions and numbered there.
    Joining the names back leaves it to Spark to split values that many rows
    share."""
    names = rows.select(*keys).distinct().sortWithinPartitions(*keys).withColumn(
        "name", F.monotonically_increasing_id())
    return rows.join(names, keys)


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, level, name)``: documents with equal level and name have equal
    texts, apart from the case of A-Z, and no others do."""
    shared_dir(docs.sparkSession)
    size = F.octet_length("_bytes")
    blocks = (docs.select("doc_id", F.encode(normalised(), "UTF-8").alias("_bytes"))
              .select("doc_id", F.greatest(F.ceil(size / block_bytes), F.lit(1)).cast("int").alias("blocks"), "_bytes")
              .select("doc_id", "blocks", F.posexplode(F.transform(
                  F.sequence(F.lit(0), F.col("blocks") - 1),
                  lambda i: F.substring(F.col("_bytes"), i * block_bytes + 1, F.lit(block_bytes)))).alias("at", "block")))
    named = _named(blocks.withColumn("hash", F.xxhash64("block")), ["hash", "block"])
    named = named.select("doc_id", "blocks", "at", "name").checkpoint()
    level, done = 0, []
    while True:
        done.append(named.where("blocks = 1").select("doc_id", F.lit(level).alias("level"), "name"))
        rest = named.where("blocks > 1")
        if rest.isEmpty():
            break
        pairs = rest.groupBy("doc_id", F.floor(F.col("at") / 2).alias("at")).agg(
            F.ceil(F.first("blocks") / 2).alias("blocks"),
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            # The last pair of an odd number of names has no right half.
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        named = _named(pairs, ["left", "right"]).select("doc_id", "blocks", "at", "name").checkpoint()
        level += 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept)`` for every document.

    Of documents with equal texts, the one with the largest ``doc_id`` stays.
    Null and empty texts are equal.  ``doc_id`` must be unique; a row repeated
    with its ``doc_id`` counts once.  Columns besides ``doc_id`` and ``text`` are
    ignored, and an empty table gives an empty result.
    """
    names = document_names(docs, block_bytes).distinct()
    groups = names.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return names.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of every document stays, with the digest of its normalised
    text."""
    docs = read_input(spark, tables_dir, "documents")
    digests = docs.select("doc_id", F.sha2(normalised(), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")


#: What ``duplicate_report`` returns.
DUPLICATE_REPORT_SQL = """
WITH texts AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
               FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY t)
"""
