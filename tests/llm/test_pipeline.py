from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import values
from tests.llm.corpus import documents, prose
from tests.llm.test_near_duplicates import apply_random_edits
from tests.llm.test_toxicity import insulting

LEAK, PASSAGE = prose(900, 14), prose(901, 60)
TEXTS = {n: (insulting if n % 4 == 0 else prose)(n, 60 + n) for n in range(120)}
INJECTED_TEXTS = {
    200: TEXTS[1],
    201: apply_random_edits(TEXTS[99], 1, 1),
    202: f"{prose(903, 40)} {PASSAGE}.",
    203: f"{prose(904, 40)}:{PASSAGE}!",
    204: f"{prose(902, 30)} {LEAK}",
    205: None,
    206: "",
    207: prose(905, 150_000),
    208: f"{prose(906, 150_000)} {LEAK}",
    None: "no id",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, [*TEXTS.items(), *INJECTED_TEXTS.items(), (2, TEXTS[2])])
    tables = {
        "documents": docs_df.withColumn("n_chars", F.length("text").cast("long")),
        "labels": spark.createDataFrame(
            [(n, int(n % 4 == 0)) for n in TEXTS], ["doc_id", "toxic"]
        ),
        "benchmark": spark.createDataFrame([(1, LEAK)], ["item_id", "text"]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    rows = values(corpus_pipeline.run(spark, folder), "doc_id", "decoded")
    actual = [
        (doc_id, decoded.replace(" ", "").replace("</w>", " ").strip())
        for doc_id, decoded in rows
    ]
    clean_rows = [(doc_id, text) for doc_id, text in TEXTS.items() if doc_id % 4]
    trimmed_rows = [
        (202, f"{prose(903, 40)} ."),
        (203, f"{prose(904, 40)} :!"),
        (205, ""),
        (206, ""),
    ]
    assert actual == [
        (None, "no id"),
        *clean_rows,
        *trimmed_rows,
        (207, INJECTED_TEXTS[207]),
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_preserves_schema(spark, folder, name, stage):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    result_df = stage(spark, docs_df, folder)
    assert result_df.count() == 0
    assert result_df.dtypes == docs_df.dtypes or name == "bpe_encoding"


def test_empty_corpus_produces_no_tokens(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{folder}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
