"""Summaries and reconciliation of the posting attempt log, which may contain duplicate records."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import null_to_zero, sum_money
from tillbook.operators.relational import lookup

DOC_NUMBER_KEYS = ["doc_kind", "doc_number"]


def is_accepted() -> Column:
    """Return true for a 2xx HTTP status. A null status (no response) counts as a failure."""
    status = F.col("http_status")
    return status.isNotNull() & status.between(200, 299)


def _summarize_attempts(attempt_log: DataFrame) -> DataFrame:
    attempt = F.struct("attempted_at", "attempt_id", "http_status", "response_body")
    return (
        attempt_log.filter(F.col("doc_number").isNotNull())
        .groupBy(*DOC_NUMBER_KEYS)
        .agg(
            F.count_distinct("attempt_id").alias("attempts"),
            F.max(is_accepted()).alias("accepted"),
            F.min("attempted_at").alias("first_attempt"),
            F.max(attempt).alias("latest"),
        )
    )


def never_accepted(attempt_log: DataFrame) -> DataFrame:
    """Return document numbers whose attempts have all failed, with the latest response."""
    return (
        _summarize_attempts(attempt_log)
        .filter(~F.col("accepted"))
        .select(
            *DOC_NUMBER_KEYS,
            "attempts",
            "first_attempt",
            F.col("latest.attempted_at").alias("last_attempt"),
            F.col("latest.http_status").alias("last_status"),
            F.col("latest.response_body").alias("last_body"),
        )
    )


def with_earlier_attempts(documents: DataFrame, attempt_log: DataFrame) -> DataFrame:
    """Add each document number's prior attempt count and whether it was ever ``accepted``."""
    history = _summarize_attempts(attempt_log).select(
        *DOC_NUMBER_KEYS, F.col("attempts").alias("earlier_attempts"), "accepted"
    )
    return lookup(documents, history, DOC_NUMBER_KEYS).withColumns(
        {
            "earlier_attempts": null_to_zero("earlier_attempts"),
            "accepted": F.coalesce("accepted", F.lit(False)),
        }
    )


def reconcile_postings(documents: DataFrame, attempt_log: DataFrame) -> DataFrame:
    """Reconcile valid documents against accepted postings, per document kind and number."""
    document_counts = documents.dropna(subset="doc_number").groupBy(*DOC_NUMBER_KEYS)
    document_counts = document_counts.agg(
        F.count("*").alias("n_documents"), sum_money("total").alias("total")
    )
    posting_counts = (
        attempt_log.dropna(subset="doc_number")
        .filter(is_accepted())
        .groupBy(*DOC_NUMBER_KEYS)
    )
    posting_counts = posting_counts.agg(
        F.count_distinct("attempt_id").alias("n_postings")
    )
    n_documents = null_to_zero("n_documents")
    n_postings = null_to_zero("n_postings")
    outcome = (
        F.when(n_documents == 0, "not_in_ledgers")
        .when(n_postings == 0, "not_posted")
        .when(n_postings > n_documents, "posted_too_often")
        .when(n_postings < n_documents, "partly_posted")
        .otherwise("agreed")
    )
    return document_counts.join(posting_counts, DOC_NUMBER_KEYS, "full").select(
        *DOC_NUMBER_KEYS,
        n_documents.alias("n_documents"),
        n_postings.alias("n_postings"),
        "total",
        outcome.alias("outcome"),
    )


def replay_outcomes(
    requested: DataFrame, sent: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Derive each requested number's replay outcome from its ``sent`` and ``rejected`` documents."""
    sent_counts = sent.groupBy(*DOC_NUMBER_KEYS).agg(
        F.count("*").alias("n_sent"),
        F.count_if("ok").alias("n_accepted"),
        sum_money("total", F.col("ok")).alias("accepted_total"),
    )
    rejected_counts = rejected.groupBy(*DOC_NUMBER_KEYS).agg(
        F.count("*").alias("n_rejected")
    )
    counts = (
        requested.join(sent_counts, DOC_NUMBER_KEYS, "left")
        .join(rejected_counts, DOC_NUMBER_KEYS, "left")
        .fillna(0)
    )
    n_found = F.col("n_sent") + F.col("n_rejected")
    outcome = F.when(n_found == 0, "not_found").when(
        F.col("n_accepted") == n_found, "posted"
    )
    return counts.withColumn("outcome", outcome.otherwise("failed"))


def hourly_outcomes(attempts: DataFrame) -> DataFrame:
    """Count already deduplicated attempts by outcome, per document kind and wall-clock hour."""
    status = F.col("http_status")
    attempted_at = F.col("attempted_at")
    is_throttled = status.eqNullSafe(HTTPStatus.TOO_MANY_REQUESTS.value)
    outcome_conditions = {
        "attempts": F.lit(True),
        "succeeded": is_accepted(),
        "throttled": is_throttled,
        "no_reply": status.isNull(),
        "other_failures": status.isNotNull() & ~is_accepted() & ~is_throttled,
    }
    # Avoid date_trunc, which depends on the session time zone and its DST transitions.
    hour_start = attempted_at.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(attempted_at)
    )
    return attempts.groupBy("doc_kind", hour_start.alias("hour_start")).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in outcome_conditions.items()
        )
    )
