"""The pipeline from raw documents to packed sequences, on small tables."""

import random

import pytest

import corpus_pipeline
from ratewise.session import new_path


@pytest.fixture(scope="module")
def rows():
    """Invented texts of two sources, and three without a letter."""
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdeilé", k=5)) for _ in range(50)) for _ in range(40)]
    return [(i, t, "ab"[i % 2]) for i, t in enumerate([*texts, None, "", "12 !"])]


def test_unlabelled_documents_reach_the_sequences(spark, rows):
    folder = new_path(spark, "test")
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, source string, lang string")
    docs.write.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()} == set(range(40))
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} <= set(range(40))
    assert corpus_pipeline.run(spark, folder).count() > 0
