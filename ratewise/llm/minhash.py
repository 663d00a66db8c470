"""Near-duplicate groups by b-bit MinHash.

A document is the set of its word shingles.  The minima of many hash functions
over the set are cut into bands, and documents that share a band are candidates.
Of every minimum the signature keeps only its lowest bits, packed; the share of
equal bit groups, corrected for groups equal by chance, estimates the similarity
of a candidate pair, and pairs that may reach the threshold are confirmed on
their full sets.

Documents with equal sets count as one.  In a bucket all others are first
compared with the document that shares most buckets, which joins large groups by
few pairs; then only pairs from different groups are left to compare, and of each
document's links into another group one is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.rows import slices
from ratewise.llm.tokens import forget_encoders
from ratewise.operators.common import join_sized
from ratewise.session import new_path, shared_dir, ship_package
from ratewise.sources.tables import read_input

WORDS = 5
SIMILARITY = 0.8
HASHES = 128
BANDS = 32
BITS = 4
# Five standard errors of the estimate.
MARGIN = 0.18
# Members of a bucket that one task compares with as many others.
PART_ROWS = 2048

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; all its words form one when
    there are fewer.  Words end at ASCII white space, A-Z count as a-z."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    out = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        out = (out ^ hashes[i : i + len(out)]) * _WORD
        out ^= out >> np.uint64(31)
    return np.unique(out)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    out = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(hashes), 4096):
        out = np.minimum(out, (hashes[i : i + 4096, None] * _FACTORS).min(axis=0))
    return out >> np.uint64(16)


@lru_cache(maxsize=1)
def _equal_groups() -> np.ndarray:
    """How many of the two 4-bit groups of a byte are zero."""
    byte = np.arange(256)
    return ((byte & 15) == 0).astype(np.uint8) + (byte >> 4 == 0)


def pack_bits(values: np.ndarray) -> bytes:
    """The lowest 4 bits of every value, two values a byte."""
    low = (values & np.uint64(15)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2]).tobytes()


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of a packed signature with others."""
    equal = _equal_groups()[one ^ others].sum(axis=-1) / HASHES
    chance = 1 / 2**BITS
    return (equal - chance) / (1 - chance)


def signatures(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``(doc_id, n_shingles, set_key, signature, bands)`` per document."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in slices(batches):
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = shingles(text, words)
                if not len(found):
                    out.append((doc_id, 0, None, None, []))
                    continue
                values = minima(found)
                bands = [xxhash.xxh3_64_intdigest(row.tobytes(), i) - (1 << 63)
                         for i, row in enumerate(values.reshape(BANDS, -1))]
                out.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), pack_bits(values), bands))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), [
                pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())])],
                names=["doc_id", "n_shingles", "set_key", "signature", "bands"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>")


def _similar(common, union, similarity: float):
    """Whether sets with so many shingles in common and in all reach ``similarity``."""
    return 100 * common >= round(100 * similarity) * union


def _links(rows: list, similarity: float) -> list[tuple[int, int]]:
    """Links between different groups in one bucket, one for each document and
    group.  Rows are (band, doc, label, side, signature, bands, shingles)."""
    sides: tuple[list, list] = ([], [])
    for row in rows:
        for s in (0, 1) if row[3] == 2 else (row[3],):
            sides[s].append(row)
    if not all(sides):
        return []
    band = rows[0][0]
    docs, labels = (np.array([row[i] for row in sides[1]]) for i in (1, 2))
    packed = np.frombuffer(b"".join(row[4] for row in sides[1]), dtype=np.uint8).reshape(len(docs), -1)
    bands, sets = np.array([row[5] for row in sides[1]]), [np.frombuffer(row[6], dtype=np.uint64) for row in sides[1]]
    sizes, out = np.array([len(x) for x in sets]), []
    for _, doc, label, side, signature, own_bands, own in sides[0]:
        other = np.flatnonzero((labels != label) & ((docs > doc) | (side != 2)))
        # Each pair is compared in the first band that it shares.
        other = other[(bands[other] == np.array(own_bands)).argmax(axis=1) == band]
        other = other[estimate(np.frombuffer(signature, dtype=np.uint8), packed[other]) >= similarity - MARGIN]
        if len(other):
            own, theirs = np.frombuffer(own, dtype=np.uint64), np.concatenate([sets[i] for i in other])
            place = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            common = np.add.reduceat(own[place] == theirs, np.cumsum(sizes[other]) - sizes[other], dtype=np.int64)
            near = other[_similar(common, len(own) + sizes[other] - common, similarity)]
            out += [(min(doc, d), max(doc, d)) for d in dict(zip(labels[near].tolist(), docs[near].tolist())).values()]
    return out


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``(doc_id, shingles)`` of the documents whose ids are ``wanted``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t, words).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    texts = join_sized(docs.select("doc_id", "text"), wanted.distinct().checkpoint(), "doc_id")
    return texts.mapInArrow(gather, "doc_id long, shingles binary").checkpoint()


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach ``similarity``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            same = []
            for x, y in zip(batch["one"], batch["two"]):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                same.append(_similar(common, len(x) + len(y) - common, similarity))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    one = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")), "a")
    both = one.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("two")), "b")
    return both.select("a", "b", "one", "two").mapInArrow(compare, "a long, b long")


def _links_between(members: DataFrame, groups: DataFrame, signed: DataFrame, docs: DataFrame, words: int,
                   similarity: float) -> DataFrame:
    """Links ``(a, b)`` between documents of different groups that share a bucket."""
    grouped = members.select("band", "key", "members", "doc").join(
        groups.withColumnRenamed("id", "doc"), "doc", "left").withColumn("label", F.coalesce("component", "doc"))
    mixed = grouped.groupBy("band", "key").agg(F.min("label").alias("_low"), F.max("label").alias("_high")).where("_low < _high")
    open_rows = grouped.join(mixed.select("band", "key"), ["band", "key"]).select(
        "band", "key", "members", "doc", "label").checkpoint()
    sets = _full_sets(docs, open_rows.select(F.col("doc").alias("doc_id")), words)

    about = signed.select(F.col("doc_id").alias("doc"), "signature", "bands")
    about = sets.withColumnRenamed("doc_id", "doc").join(about, "doc")
    # Large buckets are dealt out in parts, and every two parts meet once.
    parts = F.ceil(F.col("members") / PART_ROWS).cast("int")
    dealt = open_rows.withColumn("part", F.pmod(F.xxhash64("doc"), parts).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))).join(about, "doc")
    low, high = F.least("part", "other"), F.greatest("part", "other")
    side = F.when(F.col("part") == F.col("other"), 2).when(F.col("part") < F.col("other"), 0).otherwise(1)
    dealt = dealt.select("key", low.alias("low"), high.alias("high"), "band", "doc", "label", side.alias("side"),
                         "signature", "bands", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket and parts."""
        forget_encoders()
        rows = (row for batch in batches for part in slices([batch]) for row in zip(*(c.to_pylist() for c in part.columns)))
        for _, bucket in groupby(rows, lambda row: row[:4]):
            if found := _links([row[3:] for row in bucket], similarity):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    bucket = ["key", "low", "high", "band"]
    return dealt.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, path: str, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Documents whose shingle sets have at least ``similarity`` of their union in
    common are linked; ``component_id`` is the smallest ``doc_id`` that links
    lead to, and that document is kept.  Texts that are null or without words
    are linked with nothing.  ``doc_id`` must be unique, rows without it are left
    out, and other columns are ignored.  Signatures are kept below ``path``."""
    spark = docs.sparkSession
    shared_dir(spark)
    signatures(docs, words).write.parquet(path)
    signed = spark.read.parquet(path)
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc"), F.min("signature").alias("signature"), F.min("bands").alias("bands"))
    buckets = sets.select("doc", F.posexplode("bands").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    members = buckets.join(shared, ["band", "key"]).checkpoint()
    # The document in the largest buckets resembles most others.
    reach = members.groupBy("doc").agg(F.sum("members").alias("reach"))
    members = members.join(reach, "doc")
    centres = members.groupBy("band", "key").agg(F.max_by("doc", F.struct("reach", -F.col("doc"))).alias("centre"))
    stars = members.join(centres, ["band", "key"]).where("doc <> centre").select(
        F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct().checkpoint()
    ends = stars.select(F.explode(F.array("a", "b")).alias("doc_id"))
    groups = connected_components(_confirmed(stars, _full_sets(docs, ends, words), similarity))
    contracted = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
    groups = connected_components(contracted.unionByName(
        _links_between(members, groups, signed, docs, words, similarity)))

    found = signed.select("doc_id", "n_shingles", "set_key").join(sets.select("set_key", "doc"), "set_key", "left").join(
        groups.withColumnRenamed("id", "doc"), "doc", "left")
    component = F.coalesce("component", "doc", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of four words."""
    return near_duplicates(read_input(spark, tables_dir, "documents"), new_path(spark, "minhash"), words=4)
