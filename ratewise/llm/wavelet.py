"""Token ids stored as one wavelet matrix per shard.

A wavelet matrix keeps the ids of a shard as bit planes, the highest bit first;
each plane orders the ids by the bits above it.  Counts of set bits at regular
steps let a reader fetch any token, count a token and find its places without
unpacking the shard.

``write_tokens`` encodes texts and writes the shards in ascending order of
``doc_id``, one shard a file: a Parquet file with a single compressed row.
``read_documents`` restores every document's ids, ``count_token`` and
``locate_token`` answer from the planes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.rows import slices
from ratewise.llm.tokens import tokenizer_file, worker_encoder
from ratewise.operators.common import join_sized
from ratewise.session import new_path, ship_package
from ratewise.sources.tables import read_input

SHARD_TOKENS = 1 << 20
RANK_STEP = 512
END_ID = 0

SHARD_SCHEMA = ("part int, shard int, n_tokens long, doc_ids binary, doc_ends binary, "
                "zeros array<long>, planes array<binary>, ranks array<binary>")


class WaveletMatrix:
    """Bit planes of a sequence of ids below ``2 ** len(planes)``."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.n, self.zeros = n, zeros
        self.planes = [np.frombuffer(p, dtype=np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, dtype="<u4") for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        for level in reversed(range(bits)):
            bit = (ids & ids.dtype.type(1 << level)) != 0
            plane = np.packbits(bit)
            padded = np.zeros(-(-len(ids) // RANK_STEP) * RANK_STEP // 8, dtype=np.uint8)
            padded[: len(plane)] = plane
            steps = np.bitwise_count(padded.view(np.uint64)).reshape(-1, RANK_STEP // 64).sum(axis=1, dtype=np.int64)
            ranks.append(np.concatenate([[0], np.cumsum(steps)]).astype("<u4").tobytes())
            planes.append(plane.tobytes())
            low = ids.compress(~bit)
            zeros.append(len(low))
            ids = np.concatenate([low, ids.compress(bit)])
        return cls(len(ids), zeros, planes, ranks)

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            bit = np.unpackbits(plane, count=self.n).view(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~bit)] = out[:zeros]
            above[np.flatnonzero(bit)] = out[zeros:] | out.dtype.type(1 << level)
            out = above
        return out

    def _ones(self, level: int, i: int) -> int:
        """Set bits of a plane before position ``i``."""
        step = i // RANK_STEP
        first = step * RANK_STEP
        bits = np.unpackbits(self.planes[level][first // 8 : -(-i // 8)], count=i - first)
        return int(self.ranks[level][step]) + int(bits.sum())

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][i // 8] >> (7 - i % 8) & 1)
            ones = self._ones(level, i)
            i = zeros + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the last plane's order holds ``token`` of the first ``end`` ids."""
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.zeros) - 1 - level) & 1:
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, token: int, i: int) -> int:
        """How often ``token`` occurs before position ``i``."""
        if token >> len(self.zeros):
            return 0
        start, end = self._range(token, i)
        return end - start

    def _select_bit(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) bit of that value in a plane."""
        ones = self.ranks[level].astype(np.int64)
        before = ones if bit else np.arange(len(ones)) * RANK_STEP - ones
        step = int(np.searchsorted(before, k, side="right")) - 1
        first = step * RANK_STEP
        bits = np.unpackbits(self.planes[level][first // 8 : (first + RANK_STEP) // 8])
        return first + int(np.flatnonzero(bits == bit)[k - int(before[step])])

    def locate(self, token: int) -> list[int]:
        """All positions of ``token``, ascending."""
        if token >> len(self.zeros):
            return []
        places = []
        for place in range(*self._range(token, self.n)):
            for level in reversed(range(len(self.zeros))):
                bit = token >> (len(self.zeros) - 1 - level) & 1
                place = self._select_bit(level, bit, place - self.zeros[level] if bit else place)
            places.append(place)
        return places


def write_tokens(docs: DataFrame, path: str, tokenizer: str, shard_tokens: int = SHARD_TOKENS,
                 end_id: int = END_ID) -> str:
    """Encode ``docs(doc_id, text)`` and write the shards below ``path``.

    Every document ends with ``end_id``; null and empty texts hold nothing
    else.  Documents are never cut: a shard closes once it holds
    ``shard_tokens``.  Rows without ``doc_id`` are left out, repeated rows are
    stored as often as they come, other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = worker_encoder(tokenizer)
        part, shard = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        ids, packed, held = [], [], 0
        for batch in slices(batches):
            ids += batch["doc_id"].to_pylist()
            new = [x + end for x in encoder.encode(batch["text"].to_pylist())]
            packed += new
            held += sum(map(len, new)) // 4
            if held >= shard_tokens:
                yield _shard(part, shard, ids, packed, encoder.id_bits)
                ids, packed, held, shard = [], [], 0, shard + 1
        if ids:
            yield _shard(part, shard, ids, packed, encoder.id_bits)

    ordered = (docs.select("doc_id", "text").where("doc_id is not null")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(encode, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1)
     .option("compression", "zstd").parquet(path))
    return path


def _shard(part: int, shard: int, ids: list[int], packed: list[bytes], bits: int) -> pa.RecordBatch:
    tokens = np.frombuffer(b"".join(packed), dtype="<u4")
    matrix = WaveletMatrix.build(tokens.astype(np.uint16 if bits <= 16 else np.uint32), bits)
    ends = np.cumsum([len(x) // 4 for x in packed]).astype("<i8").tobytes()
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([matrix.n], pa.int64()),
        pa.array([np.array(ids, dtype="<i8").tobytes()], pa.binary()), pa.array([ends], pa.binary()),
        pa.array([matrix.zeros], pa.list_(pa.int64())),
        pa.array([[p.tobytes() for p in matrix.planes]], pa.list_(pa.binary())),
        pa.array([[r.tobytes() for r in matrix.ranks]], pa.list_(pa.binary())),
    ], names=["part", "shard", "n_tokens", "doc_ids", "doc_ends", "zeros", "planes", "ranks"])


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in slices(batches, 1):
        row = batch.to_pylist()[0]
        yield row, WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"])


def shard_starts(shards: DataFrame) -> DataFrame:
    """Tokens before each shard: ``(part, shard, first)``."""
    sizes = shards.select("part", "shard", "n_tokens")
    in_part = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("_all"))
    before = parts.select("part", F.coalesce(F.sum("_all").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = sizes.withColumn("_within", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)))
    return within.join(before, "part").select("part", "shard", (F.col("_before") + F.col("_within")).alias("first"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document, from its shard's planes: ``(doc_id, start,
    n_tokens, ids)`` with ids as little-endian unsigned 32-bit integers and
    ``start`` the tokens of all documents before it."""
    ship_package(spark)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            ids, ends = matrix.decode().astype("<u4"), np.frombuffer(row["doc_ends"], dtype="<i8")
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            docs = np.frombuffer(row["doc_ids"], dtype="<i8")
            for i in range(0, len(docs), 1024):
                a, b = starts[i : i + 1024], ends[i : i + 1024]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(a), row["part"], dtype=np.int32)),
                    pa.array(np.full(len(a), row["shard"], dtype=np.int32)),
                    pa.array(docs[i : i + 1024]), pa.array(a), pa.array(b - a),
                    pa.array([ids[x:y].tobytes() for x, y in zip(a, b)], pa.binary()),
                ], names=["part", "shard", "doc_id", "offset", "n_tokens", "ids"])

    docs = shards.mapInArrow(decode, "part int, shard int, doc_id long, offset long, n_tokens long, ids binary")
    return join_sized(docs, shard_starts(shards), ["part", "shard"], small_rows=shards.count()).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids")


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often ``token`` occurs, by rank queries on every shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in _matrices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([matrix.rank(token, matrix.n)], pa.int64())], names=["n"])

    ship_package(spark)
    found = spark.read.schema(SHARD_SCHEMA).parquet(path).mapInArrow(count, "n long").agg(F.sum("n")).first()[0]
    return found or 0


def locate_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of ``token``, by select queries: ``(doc_id, position)``,
    counted from the document's first token."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            places = np.array(matrix.locate(token), dtype=np.int64)
            ends = np.frombuffer(row["doc_ends"], dtype="<i8")
            at = np.searchsorted(ends, places, side="right")
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.frombuffer(row["doc_ids"], dtype="<i8")[at]), pa.array(places - starts[at]),
            ], names=["doc_id", "position"])

    ship_package(spark)
    return spark.read.schema(SHARD_SCHEMA).parquet(path).mapInArrow(locate, "doc_id long, position long")


def wavelet_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Store the ids of all documents and report each one as read back:
    ``(doc_id, start, n_tokens, ids_crc32)``."""
    path = write_tokens(read_input(spark, tables_dir, "documents"), new_path(spark, "tokens"),
                        tokenizer or tokenizer_file())
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
