"""Check each report on the sample corpus against its reference SQL or a brute-force version."""

from __future__ import annotations

import hashlib
import itertools
import os
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, parametrize_jobs
from tests.llm import test_repeats, test_similar_vectors
from tests.llm.corpus import reference_connected_components
from tests.llm.test_collocations import reference_collocations
from tests.llm.test_katz import ReferenceKatzModel
from tests.llm.test_near_duplicates import shingles, reference_similar_pairs
from tests.llm.test_periodic import reference_report
from tests.llm.test_sharding import reference_shard_assignments
from tests.llm.test_tokens import reference_encode, reference_decode
from tests.test_statements import to_spark_type
from tillbook.llm import __main__ as command_line
from tillbook.llm import jobs
from tillbook.llm.statements import read_report_sql


def parametrize_corpus_job(job):
    return parametrize_jobs(job, on=["corpus"])


@pytest.fixture(scope="module")
def corpus() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet").select(columns)
    return sorted(zip(*arrow_table.to_pydict().values()))


@pytest.fixture(scope="module")
def docs(corpus):
    return table(corpus, "documents", "doc_id", "text")


def sha256_hex(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def columns(result) -> str:
    return ", ".join(map(" ".join, result.dtypes)).replace(" bigint", "")


@parametrize_jobs(jobs.toxicity_scores, jobs.quality_scores, on=["corpus"])
def test_every_document_is_scored(job, result, docs):
    threshold = 0.5 if job is jobs.toxicity_scores else 0.3
    assert columns(result) == "doc_id, held_out boolean, score double, predicted int"
    assert sorted(row[:2] for row in result.rows) == [
        (n, assign_fold(n, 5) == 0) for n, _ in docs
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in result.rows
    )


@parametrize_corpus_job(jobs.packed_tokens)
def test_packed_tokens_match_reference_tokenizer(result, docs):
    assert columns(result) == "doc_id, start, n_tokens, ids_crc32"
    ids = [
        np.array([*reference_encode(jobs.BYTE_TOKENIZER, text), 2], "<u4")
        for _, text in docs
    ]
    offsets = itertools.accumulate(map(len, ids), initial=0)
    assert_same_rows(
        result.rows, zip(dict(docs), offsets, map(len, ids), map(zlib.crc32, ids))
    )


@parametrize_jobs(jobs.url_verdicts, jobs.benchmark_overlap, on=["corpus"])
def test_report_matches_reference_sql(job, result, corpus):
    connection = duckdb.connect()
    for name in ("pages", "documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
    expected = connection.execute(read_report_sql(job.__name__))
    assert result.dtypes == [
        (c[0], to_spark_type(str(c[1]).lower())) for c in expected.description
    ]
    assert_same_rows(result.rows, expected.fetchall())
    assert len({row[-1] for row in result.rows}) == 2


@parametrize_corpus_job(jobs.near_duplicate_groups)
def test_near_duplicates_are_grouped(result, docs):
    assert columns(result) == "doc_id, n_shingles, component_id, kept boolean"
    components = reference_connected_components(
        dict(docs), reference_similar_pairs(docs, 4)
    )
    expected = [
        (n, len(shingles(text, 4)), components[n], components[n] == n)
        for n, text in docs
    ]
    assert_same_rows(result.rows, expected)


@parametrize_corpus_job(jobs.document_shards)
def test_every_document_is_assigned_to_one_shard(result, docs):
    assignments = reference_shard_assignments(
        dict(docs), [f"shard-{n:05d}" for n in range(64)], 65_537
    )
    expected = [
        (n, *assignment, len(text.encode()))
        for (n, text), assignment in zip(docs, assignments)
    ]
    assert_same_rows(result.rows, expected)


@parametrize_corpus_job(jobs.repeated_passages)
def test_repeated_passages_are_removed(result, docs):
    assert columns(result) == "doc_id, n_bytes, n_removed, n_spans, kept_sha256 string"
    report = test_repeats.brute_force(docs, 200)
    expected = [
        (n, size, size - len(deduped), len(spans), sha256_hex(deduped))
        for n, size, spans, deduped in report
    ]
    assert_same_rows(result.rows, expected)


@parametrize_corpus_job(jobs.language_model_scores)
def test_language_model_trains_on_six_of_seven_folds(result, docs):
    assert (
        "held_out boolean, n_tokens, n_known, train_tokens, base_score double"
        in columns(result)
    )
    reference = ReferenceKatzModel(
        [text for doc_id, text in docs if assign_fold(doc_id, 7) != 2], order=3
    )
    rows = (
        (doc_id, assign_fold(doc_id, 7) == 2, *reference.row(text))
        for doc_id, text in docs
    )
    train_tokens = reference.followers[()].total()
    assert_same_rows(result.rows, [(*row[:4], train_tokens, *row[4:]) for row in rows])


@parametrize_corpus_job(jobs.embedding_groups)
def test_embeddings_are_grouped(result, corpus):
    assert columns(result).startswith("vec_id, n_links, component_id, kept boolean")
    vectors = np.array(
        [vector for _, vector in table(corpus, "embeddings", "vec_id", "embedding")]
    )
    expected = test_similar_vectors.reference_similarity_groups(
        vectors / np.linalg.norm(vectors, axis=1)[:, None]
    )
    assert_same_rows([row[:4] for row in result.rows], expected)


def test_borderline_embeddings_link_only_above_cosine_threshold(spark, tmp_path):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    cosines = 0.95 + np.resize([1e-9, -1e-9], (20, 1))
    vectors = np.vstack(
        [basis[:20], cosines * basis[:20] + np.sqrt(1 - cosines**2) * basis[20:]]
    )
    embeddings_df = test_similar_vectors.make_embeddings_df(
        spark, enumerate(vectors.tolist())
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [
        (n, 1 - n % 2, n if n % 2 else n % 20, n < 20 or n % 2, 1) for n in range(40)
    ]
    assert_same_rows(jobs.embedding_groups(spark, str(tmp_path)), expected)


@parametrize_corpus_job(jobs.bpe_round_trip)
def test_bpe_round_trip_matches_reference_tokenizer(result, docs):
    assert (
        columns(result) == "doc_id, n_tokens, ids_sha256 string, decoded_sha256 string"
    )

    def make_expected_row(doc_id, text):
        ids = reference_encode(jobs.WORD_TOKENIZER, text)
        decoded = reference_decode(jobs.WORD_TOKENIZER, ids)
        return (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(decoded),
        )

    assert_same_rows(result.rows, itertools.starmap(make_expected_row, docs))


@parametrize_corpus_job(jobs.top_collocations)
def test_top_collocations_match_reference(result, corpus):
    assert columns(result).startswith(
        "lang string, rank, phrase string, a, l, r, n, score"
    )
    expected = reference_collocations(table(corpus, "documents", "lang", "text"))
    assert expected
    assert_same_rows([row[:8] for row in result.rows], expected)


@parametrize_corpus_job(jobs.periodic_runs)
def test_periodic_runs_are_reported(result, docs):
    assert columns(result).startswith(
        "doc_id, n_runs, start, length, period, exponent_milli, runs"
    )
    assert_same_rows(
        result.rows, [reference_report(n, text.encode().split()) for n, text in docs]
    )
    assert any(row.n_runs for row in result.rows)


def test_cli_writes_report(spark, corpus, monkeypatch, tmp_path):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["url_verdicts", corpus, f"{tmp_path}/report"])
    assert spark.read.parquet(f"{tmp_path}/report").count() == len(
        table(corpus, "pages", "url")
    )
