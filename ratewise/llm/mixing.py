"""Mixing sources to target weights by a low-discrepancy schedule.

The documents of a source are shuffled and laid end to end, and the stream is
cut into blocks of equally many words.  The multiples of the golden ratio,
taken modulo 1, fall into the sources' cumulative shares and so say whose block
comes next: every stretch of the mix, however short, holds the sources close to
their shares.  A source's slots are ranked, and slot ``k`` takes its block ``k``.

All steps are DataFrame functions.  Running sums and ranks are taken in two
steps, over ranges and within them, so that no source meets in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.session import shared_dir
from ratewise.sources.tables import read_input

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1024
GOLDEN = (math.sqrt(5) - 1) / 2
# Documents or slots that a running sum takes in one range.
RANGE_ROWS = 4096


def word_count(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, repeats: int = MOST_REPEATS) -> DataFrame:
    """``(number, source, source_size, documents, target)`` per source.

    ``weights`` repeat over the sources in code-point order, null last.  The
    targets add up to ``share`` of all words and stop at ``repeats`` times the
    source's size; what is above is shared again by weight.  In order of
    ``limit / weight`` the sources that stop come first, and the rest share by
    the highest rate met on the way."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("number", number).withColumn(
        "weight", F.element_at(listed, (F.col("number") - 1) % len(weights) + 1))
    limit = F.col("source_size") * repeats
    before = Window.orderBy(limit / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rate = F.max("_rate").over(everything)
    return (sources.withColumn("_rate", left / open_weight)
            .withColumn("target", F.least(limit.cast("double"), rate * F.col("weight")))
            .select("number", "source", "source_size", "documents", "target"))


def _running(rows: DataFrame, value: Column, keys: list[str], range_key: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows before, per ``keys``."""
    before = (Window.unboundedPreceding, -1)
    ranges = rows.groupBy(*keys, range_key).agg(F.sum(value).alias("_sum"))
    ranges = ranges.select(*keys, range_key, F.coalesce(F.sum("_sum").over(
        Window.partitionBy(*keys).orderBy(range_key).rowsBetween(*before)), F.lit(0)).alias("_base"))
    within = F.sum(value).over(Window.partitionBy(*keys, range_key).orderBy(*order).rowsBetween(*before))
    return (rows.withColumn(name, F.coalesce(within, F.lit(0))).join(ranges, [*keys, range_key])
            .withColumn(name, F.col(name) + F.col("_base")).drop("_base"))


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(slot, number, block)``: which block of which source comes when.

    The golden-ratio points give a source its due number of slots but for a few;
    slots above its target are left out and missing ones follow at the end."""
    spark = sources.sparkSession
    total, count = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")).first()
    slots, cells = math.ceil(total / block_words), max(1024, 4 * count)
    below = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = sources.where("target > 0").select(
        "number", F.ceil(F.floor("target") / block_words).alias("blocks"),
        (F.sum("target").over(below) / (total or 1.0)).alias("high"), (F.col("target") / (total or 1.0)).alias("share"))
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
    cell = lambda x: F.least(F.floor(x * cells), F.lit(cells - 1))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.expr(f"(id + 1) * {GOLDEN!r}D % 1").alias("point"))
    placed = points.withColumn("cell", cell(F.col("point"))).join(
        shares.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high"))))), "cell").where(
        "point >= low and point < high").select("slot", "number", "blocks", F.floor(F.col("slot") / RANGE_ROWS).alias("range"))
    ranked = _running(placed, F.lit(1), ["number"], "range", ["slot"], "block").where("block < blocks")
    ranked = ranked.select("slot", "number", "block")
    have = ranked.groupBy("number").agg(F.count("*").alias("have"))
    missing = shares.join(have, "number", "left").withColumn("have", F.coalesce("have", F.lit(0))).where("have < blocks")
    missing = missing.select("number", F.explode(F.sequence(F.col("have"), F.col("blocks") - 1)).alias("block"))
    tail = missing.select((slots - 1 + F.row_number().over(Window.orderBy("block", "number"))).cast("long").alias("slot"),
                          "number", "block")
    return ranked.unionByName(tail)


def mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, repeats: int = MOST_REPEATS,
        block_words: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs(doc_id, source, text)``: returns the mix and its documents.

    The mix has a row for each part of a document in each slot: ``(slot, number,
    block, doc_id, round, first_word, words)``, where ``round`` counts the passes
    through the source.  The documents have ``(doc_id, size, source,
    source_size, target)``.  Texts that are null, empty or without words have
    size 0 and take no part; a null source is a source of its own; ``doc_id``
    must be unique; other columns are ignored.  Reruns give the same mix.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count().alias("size")).checkpoint()
    sources = source_targets(sizes, weights, share, repeats).checkpoint()
    ranges = F.greatest(F.ceil(F.col("documents") / RANGE_ROWS), F.lit(1))
    known = sources.withColumnRenamed("source", "_source")
    documents = sizes.join(known, sizes["source"].eqNullSafe(known["_source"])).drop("_source")
    shuffled = (documents.where("size > 0").withColumn("_order", F.xxhash64("doc_id", F.lit(seed)))
                .withColumn("_range", F.floor((F.col("_order") / 2.0**64 + 0.5) * ranges)))
    laid = _running(shuffled, F.col("size"), ["number"], "_range", ["_order", "doc_id"], "_at")
    passes = laid.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn(
        "_at", F.col("_at") + F.col("round") * F.col("source_size")).withColumn(
        "_end", F.least(F.col("_at") + F.col("size"), F.floor("target"))).where("_at < _end")
    parts = passes.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("_at") / block_words), F.floor((F.col("_end") - 1) / block_words))))
    start = F.greatest("_at", F.col("block") * block_words)
    parts = parts.select(
        "number", "block", "doc_id", "round", (start - F.col("_at")).alias("first_word"),
        (F.least("_end", (F.col("block") + 1) * block_words) - start).alias("words"))
    return (parts.join(schedule(sources, block_words), ["number", "block"]),
            documents.select("doc_id", "size", "source", "source_size", "target"))


def taken_words(docs: DataFrame, **settings) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: the words that the mix
    takes of every document, repeats counted."""
    parts, documents = mix(docs, **settings)
    taken = parts.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, all columns kept, in
    the order of the slots in which they begin.

    The document on which a source's target ends comes whole, so a source may
    exceed its target by less than one document."""
    parts, _ = mix(docs, **settings)
    begins = parts.groupBy("doc_id", "round").agg(F.min("slot").alias("_slot")).drop("round")
    return docs.join(begins, "doc_id").orderBy("_slot", "doc_id").select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each one."""
    return taken_words(read_input(spark, tables_dir, "documents"))
