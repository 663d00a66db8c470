"""Harmonic packing of token sequences.

A piece of ``r`` tokens belongs to class ``j`` when ``capacity / (j + 1) < r <=
capacity / j``, and a bin of that class takes exactly ``j`` pieces.  Every
worker fills its own bins, so packing needs no shuffle.  Documents are cut so
that bins of every class are nearly full: full sequences first, then a piece of
exactly ``capacity / (j + 1)`` as long as the rest would fill its class badly.
The few pieces in bins that a worker can't complete meet in groups of workers,
where they are laid end to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.rows import slices
from ratewise.llm.tokens import tokenizer_file, worker_encoder
from ratewise.session import new_path, ship_package
from ratewise.sources.tables import read_input

CAPACITY = 2048
END_ID = 1
LEAST_FILL = 0.95
WORKERS_PER_GROUP = 64

_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_NAMES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


def cuts(n: int, capacity: int = CAPACITY, least_fill: float = LEAST_FILL) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens."""
    full, rest = divmod(n, capacity)
    lengths = [capacity] * full
    while rest:
        held = capacity // rest
        if held * rest >= least_fill * capacity:
            return [*lengths, rest]
        piece = capacity // (held + 1)
        if not piece:
            return [*lengths, rest]
        lengths.append(piece)
        rest -= piece
    return lengths


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(_NAMES)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(_NAMES, columns)], names=_NAMES)


def pack(docs: DataFrame, path: str, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
         least_fill: float = LEAST_FILL) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of ``capacity`` tokens.

    Returns one row per piece: ``(doc_id, start, length, doc_tokens,
    sequence_id, offset, ids)``, ids as little-endian unsigned 32-bit integers.
    Every document ends with ``end_id``, so null and empty texts are one token
    long.  Repeated rows are packed as often as they come; other columns are
    ignored.  The pieces are kept below ``path`` while leftovers are placed.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, first = worker_encoder(tokenizer), TaskContext.get().partitionId() << 32
        end = np.array([end_id], dtype="<u4").tobytes()
        bins: dict[int, list[tuple]] = {}
        closed = 0
        for batch in slices(batches):
            out = []
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                packed += end
                total, start = len(packed) // 4, 0
                for length in cuts(total, capacity, least_fill):
                    held = capacity // length
                    mine = bins.setdefault(held, [])
                    mine.append((doc_id, start, length, total, packed[4 * start : 4 * (start + length)]))
                    start += length
                    if len(mine) == held:
                        offset = 0
                        for d, s, n, t, ids in mine:
                            out.append((d, s, n, t, first + closed, offset, ids))
                            offset += n
                        bins[held], closed = [], closed + 1
            yield _batch(out)
        yield _batch([(d, s, n, t, None, None, ids) for mine in bins.values() for d, s, n, t, ids in mine])

    docs.select("doc_id", "text").mapInArrow(fill, _SCHEMA).withColumn(
        "worker", F.spark_partition_id()).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.schema(f"{_SCHEMA}, worker int").parquet(path)

    def join_ends(key: tuple, groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lay pieces end to end and cut them where a sequence is full."""
        place, first = 0, (1 << 30) + key[0].as_py() << 32
        for batch in slices(groups):
            out = []
            for r in batch.to_pylist():
                done = 0
                while done < r["length"]:
                    n = min(r["length"] - done, capacity - place % capacity)
                    out.append((r["doc_id"], r["start"] + done, n, r["doc_tokens"], first + place // capacity,
                                place % capacity, r["ids"][4 * done : 4 * (done + n)]))
                    done, place = done + n, place + n
            yield _batch(out)

    left = pieces.where("sequence_id is null").withColumn("worker", F.floor(F.col("worker") / WORKERS_PER_GROUP))
    placed = left.groupBy("worker").applyInArrow(join_ends, _SCHEMA)
    return pieces.where("sequence_id is not null").drop("worker").unionByName(placed)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents and report each piece by the checksum of its ids."""
    return packed_digest(pack(read_input(spark, tables_dir, "documents"), new_path(spark, "packing"),
                              tokenizer or tokenizer_file()))


def packed_digest(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
