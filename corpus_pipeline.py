"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Every stage takes the Spark session, the output of the previous stage, and the input table
directory. All but the last return documents with every input column preserved, regardless of its
name. Texts are never truncated, rows with a null id are kept unless filtered out by their text,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, jobs
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.phrase_index import drop_contaminated
from tillbook.llm.pieces import read_tokenizer
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.toxicity import drop_toxic
from tillbook.workspace import make_alternating_materializer, working_space


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each connected component of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Texts without words are never grouped and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, updating ``n_chars`` on those rows.

    Documents left with no text are dropped, including duplicate rows of 200 bytes or more. Null
    and empty input texts are kept.
    """
    return remove_repeats(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its BPE token ``ids``, their ``decoded`` text and ``n_tokens``.

    A null or empty text has no tokens.
    """
    encoded_df = bpe.round_trip(docs, read_tokenizer(jobs.WORD_TOKENIZER))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with working_space(spark, last_name) as materialize_result:
        materialize = make_alternating_materializer(spark, "documents")
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir))
