"""Jobs that run the corpus operators on a directory of tables. Most report one row per input row.

The tables are ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings``. Reports contain
digests in place of texts and ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    bpe,
    katz,
    periodic,
    phrase_index,
    quality,
    repeats,
    sharding,
    token_files,
    toxicity,
    urls,
    word_ids,
)
from tillbook.llm.collocations import collocations
from tillbook.llm.near_duplicates import SimilarityConfig, near_duplicates
from tillbook.llm.pieces import read_tokenizer
from tillbook.llm.similar_vectors import similar_vectors
from tillbook.sources.tables import table_path
from tillbook.workspace import resolve_output_root

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Each rule matches a host, including its subdomains, and a path prefix.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# URL patterns for non-prose content, blocked unless a site rule matches.
BLOCKED_PATTERNS = (
    "/wp-admin/",
    "/wp-login.php",
    "/cgi-bin/",
    "/checkout^",
    "^sessionid=",
    "^replytocom=",
    "/ads/*/banner",
    ".exe|",
    ".zip|",
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on 80% of the labels, holding out the rest for testing."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return toxicity.train(read_corpus_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.classify(docs, toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and its longest matching site rule, if any."""
    rules = [(f"||{site}", verdict, 1) for site, verdict in SITE_RULES.items()]
    rules += [(pattern, "block", 0) for pattern in BLOCKED_PATTERNS]
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts = urls.apply_url_rules(
        pages, spark.createDataFrame(rules, urls.RULE_COLUMNS)
    )
    site_rule = F.when(F.col("pattern").startswith("||"), F.substr("pattern", F.lit(3)))
    return verdicts.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict"
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return one row per document."""
    path = f"{resolve_output_root(spark, output_dir)}/packed_tokens"
    docs = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, path, read_tokenizer(BYTE_TOKENIZER, tokenizer_dir), end_id
    )
    return token_files.read_token_files(spark, path, with_ids=False)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination, measured by word 10-gram overlap with benchmark items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    overlap = phrase_index.contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents that share at least 80% of their four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates(docs, SimilarityConfig(shingle_words=4))


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write the corpus as balanced shards and return each document's shard assignment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    assigned = sharding.assign_shards(docs, sharding.equal_shards(shards))
    stored = sharding.write_shards(
        assigned, f"{resolve_output_root(spark, output_dir)}/document_shards"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return stored.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing all duplicated passages of at least 200 bytes."""
    report = repeats.repeat_report(read_corpus_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on 6/7 of the corpus."""
    corpus = word_ids.encode(
        read_corpus_table(spark, data_dir, "documents"), ~_in_fold(2, 7)
    )
    model = katz.train(corpus, order)
    return katz.score(corpus, model).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's group and neighbour count at a cosine similarity of at least 0.95."""
    return similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = bpe.round_trip(docs, read_tokenizer(WORD_TOKENIZER, tokenizer_dir))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations per language among those occurring at least 100 times."""
    return collocations(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    scored = quality.classify(docs, quality.train(docs, train_labels))
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's most repetitive run, with digests of all its runs and its collapsed text."""
    strongest = periodic.strongest_run("runs").alias("run")
    serialized_runs = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", *(run[name] for name in periodic.RUN_FIELDS)
        ),
    )
    return (
        periodic.find_runs(docs)
        .select("*", strongest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "run.*",
            F.expr("1000 * run.length div run.period").alias("exponent_milli"),
            F.sha2(F.array_join(serialized_runs, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of three or more consecutive repetitions that span at least 24 words."""
    return periodic_run_report(read_corpus_table(spark, data_dir, "documents"))


REPORTS = (
    toxicity_scores,
    url_verdicts,
    packed_tokens,
    benchmark_overlap,
    near_duplicate_groups,
    document_shards,
    repeated_passages,
    language_model_scores,
    embedding_groups,
    bpe_round_trip,
    top_collocations,
    quality_scores,
    periodic_runs,
)
