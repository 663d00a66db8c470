"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, with the
columns of ``docs``; the last returns the packed pieces.  ``run`` stores every
stage's result below the shared folder, so a stage reads what the one before it
wrote.  Null texts go in the first stage, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.llm import language, minhash, mixing, naming, packing
from ratewise.llm.tokens import tokenizer_file
from ratewise.operators.common import join_sized
from ratewise.session import new_path, shared_dir
from ratewise.sources.tables import read_input


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised.

    Languages are learned from the labelled documents.  Where none is labelled,
    every text with a letter stays."""
    prototypes = language.fit_prototypes(docs)
    if not prototypes:
        return docs.where(language.has_letter(spark)("text"))
    recognise = language.recogniser(spark, prototypes)
    return docs.where(recognise("text")["lang"] != language.UNKNOWN)


def _without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` but for those that the decisions don't keep."""
    return join_sized(docs, decisions.where("not kept").select("doc_id").checkpoint(), "doc_id", "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    shared_dir(spark)
    return _without(docs, naming.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    shared_dir(spark)
    return _without(docs, minhash.near_duplicates(docs, new_path(spark, "minhash")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as the sources' target weights ask for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack(docs, new_path(spark, "packing"), tokenizer_file())


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_input(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = new_path(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
