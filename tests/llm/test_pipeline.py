"""The corpus pipeline and its single queries on small tables, on tables with odd rows and on empty ones."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from clicktrail.llm import queries

QUERIES = [queries.document_shards, queries.document_token_counts, queries.source_mix, queries.common_lines_dropped, queries.document_quality,
           queries.sampled_encodings, queries.document_copies, queries.similar_documents]


@pytest.fixture(scope="module")
def empty_dir(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "pages"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_queries_return_every_document(spark, odd_dir, empty_dir, tokenizers, query):
    ids = [r.doc_id for r in query(spark, odd_dir).select("doc_id").collect()]
    assert sorted(ids) == sorted(r.doc_id for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id").collect())
    assert query(spark, empty_dir).count() == 0


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, odd_dir, empty_dir, tokenizers, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    ids = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(number))
        stage(spark, docs, odd_dir).write.parquet(path)
        after = spark.read.parquet(path)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert after.dtypes == docs.dtypes
        ids.append({r.doc_id for r in after.select("doc_id").collect()})
        docs = after
    assert all(b <= a for a, b in zip(ids, ids[1:])) and ids[-1]
    assert len(ids[1]) == len(ids[0]) > len(ids[2])
    assert docs.filter("not lossless").isEmpty()
    assert corpus_pipeline.run(spark, empty_dir).count() == 0


def _words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))


def test_a_shared_line_outlives_near_deduplication(spark, docs, tmp_path):
    line = "a line that three documents share"
    texts = {1: _words(1, 5000), 2: f"{_words(2, 100)}\n{line}", 3: f"{_words(3, 100)}\n{line}", 4: f"{_words(1, 5000)}\n{line}"}
    docs(texts.items()).write.parquet(f"{tmp_path}/0")
    table = spark.read.parquet(f"{tmp_path}/0")
    corpus_pipeline.drop_common_lines(spark, table, "").write.parquet(f"{tmp_path}/1")
    left = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/1"), "").collect()
    assert {r.doc_id: line in r.text for r in left} == {2: False, 3: False, 4: True}


def test_rows_with_repeated_or_no_ids_are_documents_of_their_own(spark, docs, tmp_path):
    # Invented documents: ids 1 and null come several times, with different, equal and bad texts.
    texts = [(1, _words(1, 300)), (1, _words(1, 300)), (1, _words(2, 300)), (1, "short"), (None, _words(3, 300)), (None, _words(4, 300)), (None, "short"), (2, _words(4, 300))]
    docs(texts).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    good = corpus_pipeline.reject_low_quality(spark, table, str(tmp_path))
    assert sorted(r.text for r in good.collect()) == sorted(t for _, t in texts if t != "short")
    good.write.parquet(f"{tmp_path}/good")
    single = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/good"), "")
    assert sorted((r.doc_id or 0, r.text) for r in single.collect()) == sorted([(1, _words(1, 300)), (1, _words(2, 300)), (0, _words(3, 300)), (2, _words(4, 300))])
    single.write.parquet(f"{tmp_path}/single")
    mixed = corpus_pipeline.mix_sources(spark, spark.read.parquet(f"{tmp_path}/single"), "").collect()
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * 4 * 300) <= 128
    assert {(r.doc_id or 0, w) for r in mixed for w in r.text.split()} == {(r.doc_id or 0, w) for r in single.collect() for w in r.text.split()}
