"""Hard negatives by Four-Russians scoring.

Vectors of whole numbers are stored as bit planes, eight dimensions a byte.  For
an anchor, the sums of all subsets of eight dimensions are worked out once; the
inner product with any other vector is then one lookup for every byte, shifted and
added plane by plane, and exact.

The stored rows are dealt into blocks of bounded size, one block a task, and the
anchors, far fewer, travel to every block.  A task holds its block in memory, scores
a few anchors at a time and passes on their best rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import ship_package

GROUP = 8
POSITIVES = 5
NEGATIVES = 10
# Percent of the positive's score that a negative's must reach, and may reach.
LEAST, MOST = 30, 90
BLOCK_ROWS = 1 << 16
ANCHORS_AT_ONCE = 64

_LOWEST = np.iinfo(np.int64).min


def plane_count(low: int, high: int) -> int:
    """Bits that hold every whole number from ``low`` to ``high``, with a sign."""
    return max(int(high).bit_length(), int(~low).bit_length() if low < 0 else 0) + 1


def pack_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """``vectors(row, dimension)`` as bytes ``(row, plane, group)``, highest plane
    first."""
    bits = vectors[:, None, :] >> np.arange(planes - 1, -1, -1)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``(group, byte, anchor)``: the sum of an anchor's components whose bits are
    set in the byte."""
    groups = -(-anchors.shape[1] // GROUP)
    parts = np.zeros((groups * GROUP, len(anchors)), dtype=np.int64)
    parts[: anchors.shape[1]] = anchors.T
    parts = parts.reshape(groups, GROUP, -1)
    sums = np.zeros((groups, 1 << GROUP, len(anchors)), dtype=np.int64)
    for i in range(GROUP):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + parts[:, i, None]
    return sums


def inner_products(sums: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """``(anchor, row)``: exact inner products of the anchors behind ``sums`` with
    the packed rows."""
    out = np.empty((sums.shape[2], len(packed)), dtype=np.int64)
    for at in range(0, len(packed), 2048):
        rows = packed[at : at + 2048]
        total = np.zeros((len(rows), sums.shape[2]), dtype=np.int64)
        for plane in range(rows.shape[1]):
            total <<= 1
            for group, table in enumerate(sums):
                # The highest plane holds the signs.
                total += table[rows[:, plane, group]] if plane else -table[rows[:, plane, group]]
        out[:, at : at + 2048] = total.T
    return out


def best_of_rows(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row among those that
    fit; ties go to the smaller id."""
    kept = np.where(fits, scores, _LOWEST)
    if kept.shape[1] > k:
        fits = fits & (kept >= np.partition(kept, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(fits)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _packed(rows: DataFrame, path: str) -> tuple[DataFrame, int, int]:
    """Store ``rows`` as bit planes; also their number and that of the planes."""
    size = rows.agg(F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high"),
                    F.count("*").alias("rows")).first()
    planes = plane_count(size["low"] or 0, size["high"] or 0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                vectors = part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)
                data = [x.tobytes() for x in pack_planes(vectors, planes)]
                slots = pa.array(np.arange(seen, seen + part.num_rows))
                seen += part.num_rows
                yield pa.RecordBatch.from_arrays([part["id"], part["label"], pa.array(data, pa.binary()), slots],
                                                 names=["id", "label", "data", "slot"])

    rows.select("id", "label", "vector").mapInArrow(pack, "id long, label long, data binary, slot long").write.parquet(path)
    return rows.sparkSession.read.parquet(path), size["rows"], planes


def _search(stored: DataFrame, rows: int, planes: int, anchors: DataFrame, block_rows: int,
            wanted: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]],
            k: int) -> DataFrame:
    """``(anchor_id, asked, id, score)``: the ``k`` best rows of every block for
    each anchor, once for each selection that ``wanted`` makes of the scores."""
    cores = rows and anchors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-rows // block_rows), min(cores, rows // 2048))
    candidates = stored.select(F.pmod("slot", F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("anchor"),
                               "id", "label", "data", F.lit(None).cast("array<long>").alias("asked"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("anchor"),
                            "id", "label", "data", "asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted: those of the block by id, then the anchors."""
        held, block = [], None
        for batch in batches:
            split = batch["anchor"].true_count
            if own := batch.num_rows - split:
                held.append(batch.slice(0, own))
            for at in range(own, batch.num_rows, ANCHORS_AT_ONCE):
                part = batch.slice(at, ANCHORS_AT_ONCE)
                if held:
                    table = pa.Table.from_batches(held)
                    data = np.frombuffer(b"".join(table["data"].to_pylist()), dtype=np.uint8)
                    block = [table["id"].to_numpy(), table["label"].to_numpy(), data.reshape(table.num_rows, planes, -1)]
                    held = []
                if block is None:
                    return
                ids, labels, packed = block
                vectors = np.frombuffer(b"".join(part["data"].to_pylist()), dtype=np.int64).reshape(part.num_rows, -1)
                scores = inner_products(subset_sums(vectors), packed)
                same = part["label"].to_numpy()[:, None] == labels
                same_row = part["id"].to_numpy()[:, None] == ids
                for number, fits in wanted(scores, same, same_row, part["asked"]):
                    row, column = best_of_rows(scores, fits, ids, k)
                    yield pa.RecordBatch.from_arrays(
                        [part["id"].take(pa.array(row)), pa.array(np.full(len(row), number)), pa.array(ids[column]),
                         pa.array(scores[row, column])], names=["anchor_id", "asked", "id", "score"])

    return candidates.unionByName(asking).repartitionById(blocks, F.col("block")).sortWithinPartitions(
        "anchor", "id").mapInArrow(search, "anchor_id long, asked long, id long, score long")


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each key over all blocks, ranked from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, path: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)`` for the anchors among ``rows(id, label, vector)``.

    An anchor's positives are the ``positives`` rows of its label with the highest
    inner product.  For each, the negatives are the best rows of other labels whose
    score is from ``least`` to ``most`` percent of the positive's.  Ties go to the
    smaller id; a positive without negatives gives no row.

    ``vector`` holds whole numbers (``array<long>``) and has one length.  Rows with
    a null id, label, vector or component take no part, nor do empty vectors.  An
    anchor meets every row but those of its own id, so ids should be unique; rows
    that share one are separate candidates.  Other columns are ignored.  Scores are
    exact while they fit in 62 bits.  The bit planes are kept in ``path``."""
    spark = rows.sparkSession
    ship_package(spark)
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    anchored = rows.where(whole).select("id", F.col("label").cast("long"), F.col("vector").cast("array<long>"), is_anchor.alias("_anchor"))
    stored, count, planes = _packed(anchored, path)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.array(v, dtype=np.int64).tobytes() for v in batch["vector"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(data, pa.binary())], names=["id", "label", "data"])

    anchors = anchored.where("_anchor").select("id", "label", "vector").mapInArrow(raw, "id long, label long, data binary")

    def alike(scores, same, same_row, asked):
        yield 0, same & ~same_row

    near = _search(stored, count, planes, anchors.withColumn("asked", F.array().cast("array<long>")), block_rows, alike, positives)
    near = _first(near, ["anchor_id"], positives).select(
        "anchor_id", (F.col("rank") - 1).alias("asked"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")).checkpoint()

    def between(scores, same, same_row, asked):
        for number in range(positives):
            score = np.array([x[number] if number < len(x) else 0 for x in asked.to_pylist()])[:, None]
            known = np.array([number < len(x) for x in asked.to_pylist()])[:, None]
            yield number, known & ~same & (least * score <= 100 * scores) & (100 * scores <= most * score)

    asked = near.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("asked", "positive_score"))),
                                                      lambda x: x["positive_score"]).alias("asked"))
    anchors = anchors.join(asked.withColumnRenamed("anchor_id", "id"), "id")
    far = _first(_search(stored, count, planes, anchors, block_rows, between, negatives), ["anchor_id", "asked"], negatives)
    return far.join(near, ["anchor_id", "asked"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                                         "positive_score", F.col("score").alias("negative_score"))
