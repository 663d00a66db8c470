"""Removal of passages that repeat across documents, to the byte.

Every string of ``length`` bytes that also starts earlier is removed.  To find
them, documents are cut into fragments such that equal strings always lie in
fragments with the same key: the key of a string is the smallest hash among its
48-byte substrings, and neighbouring strings form one fragment as long as the
first of these substrings is the same.
A fragment holds no string twice, so one that equals an earlier fragment is
settled at once.  Others go on only if a different fragment has the same key.

The texts of such fragments are joined in blocks.  A block's Burrows-Wheeler
transform is extended backwards breadth first: prefixes common to ``l`` bytes
give those common to ``l + 1``, so boundaries between suffixes appear in the
order of their common prefix, and the search stops at ``length``.  Suffixes with
no boundary between them start with the same string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.rows import slices
from ratewise.session import new_path, ship_package
from ratewise.sources.tables import read_input

LENGTH = 100
ANCHOR = 48
# Windows that are hashed at a time, and bytes of a transform.
STEP = 1 << 20
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    def powers(base: int) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    out, have = hashes, 1
    while have < width:
        more = min(have, width - have)
        out, have = np.minimum(out[: len(out) - more], out[more:]), have + more
    return out


def fragments(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """``text, start, windows, key, mark`` of every fragment: it holds that many
    strings of ``length`` bytes from ``start`` on, and equal fragments have equal
    marks."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    width, found = length - ANCHOR + 1, []
    for first in range(0, len(data) - length + 1, STEP):
        part = data[first : first + STEP + length - 1]
        up, down = _powers(STEP + length)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)])])
        hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(part) - ANCHOR + 1]
        hashes = (hashes ^ hashes >> np.uint64(32)) * _MIX
        hashes ^= hashes >> np.uint64(29)
        key = _smallest(hashes, width)
        at = np.arange(len(key))
        text = np.searchsorted(ends, at + first, side="right")
        inside = at + first + length <= ends[text]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        # In periodic texts the next fragment may have the same smallest hash.
        new[1:] |= hashes[: len(key) - 1] == key[:-1]
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(key)))
        starts, counts = starts[inside[starts]], counts[inside[starts]]
        mark = (sums[starts + counts + length - 1] - sums[starts]) * down[starts]
        begin = np.concatenate([[0], ends])[text[starts]]
        found.append((text[starts], starts + first - begin, counts, key[starts].view(np.int64), mark.view(np.int64)))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    return tuple(np.concatenate(column) for column in zip(*found))


def _repeated(key: np.ndarray, mark: np.ndarray, windows: np.ndarray, doc: np.ndarray,
              start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which fragments equal an earlier one, and which have the key of a different
    fragment."""
    order = np.lexsort((start, doc, windows, mark, key))
    key, mark, windows = key[order], mark[order], windows[order]
    same_key = np.append(False, key[1:] == key[:-1])
    same = same_key & np.append(False, (mark[1:] == mark[:-1]) & (windows[1:] == windows[:-1]))
    group = np.cumsum(~same_key) - 1
    copies, mixed = np.empty(len(key), dtype=bool), np.empty(len(key), dtype=bool)
    copies[order], mixed[order] = same, np.bincount(group, same_key & ~same)[group] > 0
    return copies, mixed


def _order(data: np.ndarray, length: int) -> np.ndarray:
    """Rotations of ``data``, sorted by more than their first ``length`` bytes."""
    rank, have = data.astype(np.uint64), 1
    while have < 8:
        rank, have = rank << np.uint64(8 * have) | np.roll(rank, -have), 2 * have
    while True:
        order = np.argsort(rank)
        if have > length:
            return order
        steps = np.diff(rank[order], prepend=rank[order[:1]]) != 0
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(steps)
        rank, have = rank * np.uint64(len(data)) + np.roll(rank, -have), 2 * have


def common_prefix_groups(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotations in sorted order, and where a group with another first ``length``
    bytes begins."""
    n = len(data)
    order = _order(data, length)
    transform = data[order - 1]
    # Where each rotation lies once the byte before it is put in front.
    backwards = np.empty(n, dtype=np.int64)
    backwards[np.argsort(transform, kind="stable")] = np.arange(n)
    boundary = np.zeros(n + 1, dtype=bool)
    boundary[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    owner, used = np.full(n + 2, -1, dtype=np.int64), 0
    for _ in range(length):
        if not len(low):
            break
        sizes = high - low
        interval = np.repeat(np.arange(len(low)), sizes)
        inside = np.arange(len(interval)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        # Rotations of one interval that follow the same byte stay neighbours.
        place = backwards[inside]
        group = (interval + used) * 256 + transform[inside]
        owner[place + 1] = group
        used += len(low)
        low, high = np.sort(place[owner[place] != group]), np.sort(place[owner[place + 2] != group]) + 1
        new = ~boundary[high]
        low, high = low[new], high[new]
        boundary[high] = True
    return order, boundary[:n]


def repeated_windows(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes also start earlier
    in the list."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    order, boundary = common_prefix_groups(data, length)
    ends = np.cumsum([len(t) for t in texts])
    whole = np.ones(len(data), dtype=bool)
    for end, text in zip(ends, texts):
        whole[max(end - length + 1, end - len(text)) : end] = False
    first = np.minimum.reduceat(np.where(whole[order], order, len(data)), np.flatnonzero(boundary))
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order] = order != first[np.cumsum(boundary) - 1]
    repeated &= whole
    return [repeated[end - len(text) : end] for end, text in zip(ends, texts)]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _blocks(rows: list[tuple], block_bytes: int) -> Iterator[list[tuple]]:
    """Rows of whole keys in blocks; the rows of a key beyond that size meet in
    every pair of its parts."""
    def parts(rows: list[tuple], most: int) -> list[list[tuple]]:
        out, held = [[]], 0
        for row in rows:
            if held + len(row[3]) > most and out[-1]:
                out.append([])
                held = 0
            out[-1].append(row)
            held += len(row[3])
        return out

    keys: dict[int, list[tuple]] = {}
    for row in rows:
        keys.setdefault(row[0], []).append(row)
    block, held = [], 0
    for group in keys.values():
        size = sum(len(row[3]) for row in group)
        if size > 4 * block_bytes:
            halves = parts(group, 2 * block_bytes)
            yield from (a + b for j, b in enumerate(halves) for a in halves[:j])
            continue
        if held + size > block_bytes and block:
            yield block
            block, held = [], 0
        block, held = block + group, held + size
    if block:
        yield block


def repeated_spans(docs: DataFrame, path: str, length: int = LENGTH) -> DataFrame:
    """``(doc_id, start, end)``: bytes of ``docs(doc_id, text)`` covered by
    strings of ``length`` bytes that also start earlier.  Spans may overlap.
    What is found along the way is kept below ``path``."""
    spark = docs.sparkSession
    ship_package(spark)
    schema = "doc_id long, start int, windows int, key long, mark long, copy boolean"
    names = ["doc_id", "start", "windows", "key", "mark", "copy"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            texts = [(t or "").encode() for t in batch["text"].to_pylist()]
            text, start, windows, key, mark = fragments(texts, length)
            doc = batch["doc_id"].to_numpy()[text]
            copy, _ = _repeated(key, mark, windows, doc, start)
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start.astype(np.int32)), pa.array(
                windows.astype(np.int32)), pa.array(key), pa.array(mark), pa.array(copy)], names=names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All fragments of a key are in one partition, known copies aside."""
        table = pa.Table.from_batches(list(batches), pa.schema(
            list(zip(names, [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]))))
        known = table["copy"].to_numpy()
        open_rows = table.filter(pa.array(~known))
        copy, mixed = _repeated(*(open_rows[c].to_numpy() for c in ("key", "mark", "windows", "doc_id", "start")))
        open_rows = open_rows.set_column(5, "copy", pa.array(copy)).filter(pa.array(copy | mixed))
        yield from pa.concat_tables([table.filter(pa.array(known)), open_rows]).to_batches(max_chunksize=1 << 16)

    # Copies found within a batch are settled: they go anywhere.
    target = F.when(F.col("copy"), F.xxhash64("doc_id", "start")).otherwise(F.col("key"))
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    texts.mapInArrow(cut, schema).repartition(target).mapInArrow(meet, schema).drop("mark").write.parquet(path)
    found = spark.read.schema("doc_id long, start int, windows int, key long, copy boolean").parquet(path)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            out = [(p["key"], d, p["start"], text[p["start"] : p["start"] + p["windows"] + length - 1])
                   for d, places, text in zip(batch["doc_id"].to_pylist(), batch["places"].to_pylist(),
                                              (t.encode() for t in batch["text"].to_pylist())) for p in places]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                zip(*out), [pa.int64(), pa.int64(), pa.int32(), pa.binary()])], names=["key", "doc_id", "start", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(tuple(r.values()) for batch in batches for r in batch.to_pylist())
        for block in _blocks(rows, BLOCK_BYTES):
            spans = [(doc, start + a, start + b + length - 1)
                     for (_, doc, start, _), flags in zip(block, repeated_windows([r[3] for r in block], length))
                     for a, b in _runs(flags)]
            if spans:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*spans)],
                                                 names=["doc_id", "start", "end"])

    places = found.where("not copy").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "key")).alias("places"))
    distinct = texts.join(places, "doc_id").mapInArrow(fetch, "key long, doc_id long, start int, bytes binary")
    compared = distinct.repartition("key").mapInArrow(compare, "doc_id long, start long, end long")
    copies = found.where("copy").select("doc_id", F.col("start").cast("long"), (
        F.col("start") + F.col("windows") + (length - 1)).cast("long").alias("end"))
    return copies.unionByName(compared)


def remove_repeats(docs: DataFrame, path: str, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document.

    ``kept`` are the bytes left of the UTF-8 text; they may not be valid UTF-8,
    since a repeat can begin within a character.  Null counts as empty, texts
    under ``length`` bytes stay whole, rows without ``doc_id`` are left out, and
    ``doc_id`` must be unique.  Other columns are ignored."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
                data, kept, end, n = (text or "").encode(), [], 0, 0
                for span in sorted((s["start"], s["end"]) for s in spans or []):
                    if span[0] > end or not n:
                        kept.append(data[end : span[0]])
                        n += 1
                    end = max(end, span[1])
                kept = b"".join([*kept, data[end:]])
                out.append((doc_id, len(data), len(data) - len(kept), n, kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                zip(*out), [pa.int64()] * 4 + [pa.binary()])], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(docs, path, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.select("doc_id", "text").where("doc_id is not null").join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from every document, with the
    digest of what stays."""
    kept = remove_repeats(read_input(spark, tables_dir, "documents"), new_path(spark, "repeats"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def removed_by_search(texts: list[bytes], length: int = LENGTH) -> list[bytes]:
    """What stays of each text, found by looking up every string: the plain
    definition, for checks on small inputs."""
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if (part := text[i : i + length]) in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(part)
        out.append(bytes(b for b, g in zip(text, gone) if not g))
    return out
