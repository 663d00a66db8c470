"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vector of an n-gram is the
product of its letters' vectors, each rotated by its place; a text's vector is
the sum over its n-grams, and a language's prototype the sum over its sample
texts.  The prototype with the largest cosine names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.rows import slices
from ratewise.llm.tokens import forget_encoders
from ratewise.session import ship_package
from ratewise.sources.tables import read_input

DIMENSIONS = 1024
NGRAM = 3
# Vectors of this many n-grams are in memory at a time, whatever the alphabet.
GRAMS_AT_ONCE = 1 << 13
SAMPLE_ROWS = 20_000
# Rows that are used of every language, however rare it is.
LANGUAGE_ROWS = 1000
UNKNOWN = "und"
# Documents whose text vectors are computed in one matrix product.
BLOCK = 128


@lru_cache(maxsize=1 << 16)
def _letter(code: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng([code, dimensions]).choice(np.array([-1, 1], dtype=np.int8), dimensions)


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _numbered(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and each one's number among them."""
    if not len(codes) or codes.max() >= 1 << 22:
        return np.unique(codes, return_inverse=True)
    seen = np.zeros(int(codes.max()) + 1, dtype=bool)
    seen[codes] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[codes]


def text_vectors(texts: list[str | None], dimensions: int = DIMENSIONS, n: int = NGRAM) -> np.ndarray:
    """Unit vectors of texts; zero where a text is null or has no letter.

    Letters count in lower case, and everything between words as one space."""
    out = np.zeros((len(texts), dimensions), dtype=np.float32)
    points = [np.frombuffer((t or "").lower().encode("utf-32-le", "replace"), dtype="<u4") for t in texts]
    codes = np.concatenate([np.concatenate([[32], p, [32] * n]) for p in points]).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), [len(p) + n + 1 for p in points])
    letter = _is_letter()[codes]
    keep = letter | np.concatenate([[True], letter[:-1]]) | (np.diff(doc, prepend=-1) > 0)
    codes, doc, letter = np.where(letter, codes, 32)[keep], doc[keep], letter[keep]
    alphabet, place = _numbered(codes)
    last = len(codes) - n + 1
    grams = sum(place[i : last + i] * len(alphabet) ** (n - 1 - i) for i in range(n))
    within = (doc[:last] == doc[n - 1 :]) & np.logical_or.reduce([letter[i : last + i] for i in range(n)])
    kinds, gram = _numbered(grams[within])
    if not len(kinds):
        return out
    letters = np.stack([_letter(int(c), dimensions) for c in alphabet])
    owner = doc[:last][within]
    if len(kinds) > GRAMS_AT_ONCE:
        order = np.argsort(gram, kind="stable")
        owner, gram = owner[order], gram[order]
    for first in range(0, len(kinds), GRAMS_AT_ONCE):
        part = kinds[first : first + GRAMS_AT_ONCE]
        own = slice(None) if len(part) == len(kinds) else slice(*np.searchsorted(gram, [first, first + len(part)]))
        vectors = np.ones((len(part), dimensions), dtype=np.int8)
        for i in range(n):
            vectors *= np.roll(letters, n - 1 - i, axis=1)[part // len(alphabet) ** (n - 1 - i) % len(alphabet)]
        counts = np.bincount(owner[own] * len(part) + gram[own] - first, minlength=len(texts) * len(part))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ vectors.astype(np.float32)
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


def fit_prototypes(samples: DataFrame, dimensions: int = DIMENSIONS, sample_rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Prototypes from ``samples(doc_id, text, lang)``.

    Rows without ``lang`` are passed over.  About ``sample_rows`` of the rest
    are used, chosen by a hash of ``doc_id``, and more of a language that would
    have under ``LANGUAGE_ROWS`` of them."""
    spark = samples.sparkSession
    ship_package(spark)
    samples = samples.select("doc_id", "text", "lang").where("lang is not null")
    sizes = samples.groupBy("lang").count().collect()
    if not sizes:
        return {}
    share = sample_rows / sum(n for _, n in sizes)
    shares = spark.createDataFrame([(lang, max(share, LANGUAGE_ROWS / n)) for lang, n in sizes], "lang string, share double")
    chosen = samples.join(F.broadcast(shares), "lang").where((F.xxhash64("doc_id") / 2.0**64 + 0.5) <= F.col("share"))
    chosen = chosen.select("doc_id", "text", "lang").repartition(16, "doc_id")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, BLOCK):
            vectors = text_vectors(batch["text"].to_pylist(), dimensions)
            for lang, vector in zip(batch["lang"].to_pylist(), vectors):
                sums[lang] = sums.get(lang, 0) + vector
        yield pa.RecordBatch.from_arrays([
            pa.array(list(sums), pa.string()), pa.array([v.astype("<f4").tobytes() for v in sums.values()], pa.binary()),
        ], names=["lang", "vector"])

    prototypes: dict[str, np.ndarray] = {}
    for lang, vector in chosen.mapInArrow(bundle, "lang string, vector binary").orderBy("lang", "vector").collect():
        prototypes[lang] = prototypes.get(lang, 0) + np.frombuffer(vector, dtype="<f4")
    return {lang: v / max(float(np.linalg.norm(v)), 1e-9) for lang, v in prototypes.items()}


def recogniser(spark: SparkSession, prototypes: dict[str, np.ndarray]):
    """A function of a text column that gives ``struct<lang, score>``.

    ``score`` is the cosine with the named language's prototype, at least 0.  A
    text that is null or has no letter is ``und`` with score 0, as is every text
    when there are no prototypes; ties go to the first language by name."""
    ship_package(spark)
    names = sorted(prototypes)
    matrix = np.stack([prototypes[x] for x in names]) if names else np.zeros((1, DIMENSIONS), dtype=np.float32)

    def recognise(texts: pa.Array) -> pa.Array:
        forget_encoders()
        langs, scores = [], []
        for i in range(0, len(texts), BLOCK):
            vectors = text_vectors(texts[i : i + BLOCK].to_pylist(), matrix.shape[1])
            cosines, known = vectors @ matrix.T, vectors.any(axis=1) & bool(names)
            langs += [names[b] if k else UNKNOWN for b, k in zip(cosines.argmax(axis=1), known)]
            scores += np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(recognise, "lang string, score double")


def has_letter(spark: SparkSession):
    """A function of a text column: whether the text has a letter; null has none."""
    ship_package(spark)

    def check(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], pa.bool_())

    return F.arrow_udf(check, "boolean")


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text)``;
    see ``recogniser``.  Other columns are ignored."""
    recognise = recogniser(docs.sparkSession, prototypes)
    return docs.select("doc_id", recognise("text").alias("_found")).select(
        "doc_id", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def is_held_out(doc_id: str = "doc_id"):
    """Every fourth document or so, never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_input(spark, tables_dir, "documents")
    found = identify(docs, fit_prototypes(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
