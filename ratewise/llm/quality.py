"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text is described by terms: the shapes of its words and of pairs of words,
its short words, and what it repeats.  Weighted term counts of a bounded sample
of labelled documents give the latent space, by singular value decomposition.
The sample's vectors and labels go to every worker, which compares each document
with all of them and lets the nearest vote, weighted by cosine.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.language import is_held_out
from ratewise.llm.rows import slices
from ratewise.session import ship_package
from ratewise.sources.tables import read_input

TERMS = 2048
DIMENSIONS = 64
SAMPLE_ROWS = 8192
NEIGHBOURS = 25
GOOD = 0.7
BLOCK = 256

_RUNS = re.compile(r"(.)\1+")


@lru_cache(maxsize=1)
def _shapes() -> dict[int, str]:
    """Letters by case and digits by one sign each; the rest as it is."""
    kinds = {"Lu": "A", "Lt": "A", "Ll": "a", "Lo": "a", "Lm": "a", "Nd": "9"}
    return {c: kinds[k] for c in range(sys.maxunicode + 1) if (k := unicodedata.category(chr(c))) in kinds}


def _hashed(term: str) -> int:
    return crc32(term.encode("utf-8", "replace")) % TERMS


# Long terms are rare, and would fill the memory of the cache.
_remembered = lru_cache(maxsize=1 << 16)(_hashed)


def term_counts(text: str | None) -> np.ndarray:
    """Hashed term counts of a text, as shares of its words."""
    words = (text or "").split()
    shapes = _RUNS.sub(r"\1+", " ".join(words).translate(_shapes())).split(" ") if words else []
    counts = Counter(shapes)
    counts.update(map("{} {}".format, shapes, shapes[1:]))
    counts.update("=" + w for w in map(str.lower, words) if len(w) < 5)
    counts["again:word"] = 4 * sum(a == b for a, b in zip(words, words[1:]))
    counts["again:words"] = len(words) - len(set(words))
    lines = [x for x in (text or "").split("\n") if x]
    counts["again:line"] = (len(lines) - len(set(lines))) * len(words) // max(len(lines), 1)
    counts[f"length:{len(words).bit_length()}"] = max(len(words) // 8, 1)
    out = np.zeros(TERMS, dtype=np.float32)
    for term, n in counts.items():
        out[(_remembered if len(term) <= 40 else _hashed)(term)] += n
    return out / max(len(words), 1)


@dataclass
class QualityModel:
    weights: np.ndarray     # of each term
    axes: np.ndarray        # terms x dimensions
    vectors: np.ndarray     # labelled documents x dimensions, unit length
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        vectors = np.sqrt(counts) * self.weights @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.embed(counts) @ self.vectors.T
        k = min(neighbours, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6).astype(np.float64) ** 4
        return (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, dimensions: int = DIMENSIONS) -> QualityModel:
    """Fit on ``labelled(doc_id, text, quality)``.

    Rows without a label are passed over.  About ``sample_rows`` of the rest are
    used, chosen by a hash of ``doc_id``; their term counts go to the driver."""
    ship_package(labelled.sparkSession)
    labelled = labelled.select("doc_id", "text", "quality").where("quality is not null")
    share = min(1.0, sample_rows / max(labelled.count(), 1))
    chosen = labelled.where((F.xxhash64("doc_id") / 2.0**64 + 0.5) <= share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK):
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["quality"].cast(pa.float64()),
                pa.array([term_counts(t).astype("<f2").tobytes() for t in batch["text"].to_pylist()], pa.binary()),
            ], names=["doc_id", "quality", "terms"])

    rows = sorted(chosen.mapInArrow(count, "doc_id long, quality double, terms binary").collect())
    counts = np.array([np.frombuffer(r.terms, dtype="<f2") for r in rows], dtype=np.float32).reshape(len(rows), TERMS)
    labels = np.array([r.quality for r in rows])
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = np.sqrt(counts) * weights
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    model = QualityModel(weights, axes[:, ::-1][:, :dimensions].copy(), np.zeros((0, dimensions), np.float32), labels)
    model.vectors = model.embed(counts)
    return model


def score(docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``, from 0 to 1.

    Null and empty texts are scored as texts without words; without labelled
    documents every score is 0.5.  Other columns are ignored."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK):
            counts = np.stack([term_counts(t) for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(shared.value.score(counts, neighbours).astype(np.float64))],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(vote, "doc_id long, score double")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents of
    which every fourth or so is held out."""
    docs = read_input(spark, tables_dir, "documents")
    labels = read_input(spark, tables_dir, "labels").select("doc_id", "quality").where(~is_held_out())
    model = fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                     (F.col("score") >= GOOD).cast("int").alias("predicted"))
