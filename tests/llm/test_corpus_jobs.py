"""The corpus jobs and the pipeline run over whole small tables, odd rows included."""

from __future__ import annotations

import pytest

import corpus_pipeline
from valuecast.llm import queries
from valuecast.llm.common import read

PER_DOCUMENT = [
    queries.shard_documents, queries.document_mix, queries.toxic_documents, queries.document_languages,
    queries.document_likelihoods, queries.near_duplicate_documents, queries.repeated_passages_removed,
    queries.repeated_substrings_removed,
]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda f: f.__name__)
def test_one_row_per_document(spark, odd, job):
    ids = sorted(r[0] for r in read(spark, odd, "documents").select("doc_id").collect())
    assert sorted(r["doc_id"] for r in job(spark, odd).collect()) == ids


def test_leaks_and_neighbours(spark, odd):
    assert queries.leaked_benchmark_items(spark, odd).count() > 0
    assert queries.nearest_embeddings(spark, odd).count() > 0


def test_pipeline_keeps_the_columns_until_the_last_stage(spark, sf001):
    docs = read(spark, sf001, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns, name
    done = corpus_pipeline.run(spark, sf001)
    assert done.columns == [*columns, "shard", "slot", "grown_shard"] and done.count() > 0


def test_stages_keep_documents_with_null_and_repeated_ids(spark, sf001):
    # Texts made up for the test; the first two are copies under one id, the next two copies without any.
    texts = ["red kites fly over the hill", "red kites fly over the hill", "a cold lake in winter", "a cold lake in winter",
             "seven boats left the harbour", "the baker sold all of his bread", "snow fell on the long road"]
    made = [(i, t, "web") for i, t in zip([4, 4, None, None, None, 4, 9], texts)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, sf001)
    assert sorted(r["text"] for r in kept.collect()) == sorted(set(texts))
    # One source gets one and a half times its words: each document once or twice.
    mixed = [r["text"] for r in corpus_pipeline.mix(spark, kept, sf001).collect()]
    assert set(mixed) == set(texts) and max(map(mixed.count, texts)) <= 2
