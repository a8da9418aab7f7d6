"""Fingerprint documents so they can be matched across repeated exports of a ledger.

Row positions, file names and service-assigned IDs can all change, so none is a stable key. Documents
are identified by their content instead: kind, party, number, date, item names and amounts. Dates
and amounts are compared by parsed value, regardless of formatting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType

from tillbook.functions.measures import to_cents, to_money, total
from tillbook.operators.ledger.segments import is_header, is_line_item
from tillbook.operators.ledger.validation import DOCUMENT_KEYS
from tillbook.operators.relational import lookup, build_duplicate_splitter
from tillbook.operators.running import add_running_aggs_by_order, running_sum
from tillbook.schemas import LONG, MONEY, TEXT, make_schema
from tillbook.workspace import ZSTD_WRITE_OPTIONS, materialize

KEY_COLUMN = "document_key"
# Business key: documents that share these values are versions of the same voucher.
VOUCHER_KEYS = ["doc_kind", "party", "doc_number"]

IDENTITY_SCHEMA = make_schema(
    source_file=TEXT,
    header_pos=LONG,
    doc_kind=TEXT,
    party=TEXT,
    doc_number=TEXT,
    total=MONEY,
    content=TEXT,
    digest=TEXT,
    document_key=TEXT,
)


def hash_fields(*fields: Column | str) -> Column:
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def parse_content(content: Column | str) -> Column:
    """Parse the ``content`` JSON written by :func:`fingerprint_documents`.

    The result is a struct of ``doc_date``, ``adjustment`` and ``lines``.
    """
    lines_type = ArrayType(make_schema(item=TEXT, rate=MONEY))
    return F.from_json(
        content, make_schema(doc_date=DateType(), adjustment=MONEY, lines=lines_type)
    )


def fingerprint_documents(segments: DataFrame) -> DataFrame:
    """Return one ``IDENTITY_SCHEMA`` row per document, whether or not it is valid for posting.

    ``content`` holds the date, adjustment and ordered lines as JSON, and ``digest`` is a hash of the
    whole document. Duplicates are distinguished by occurrence number, which gives each a unique
    ``document_key``. Only duplicates are sorted to assign that number.
    """
    header = F.struct("doc_kind", F.col("entry_name").alias("party"), "header.*")
    line_item = F.struct(
        F.when(~F.col("is_service"), F.col("entry_name")).alias("item"), "rate"
    )
    lines = F.collect_list(
        F.when(is_line_item(), F.struct("row_pos", line_item.alias("entry")))
    )
    documents = (
        segments.filter(F.col("header_pos").isNotNull())
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            F.max(F.when(is_header(), header)).alias("header"),
            F.sort_array(lines)["entry"].alias("lines"),
            total(to_cents("rate"), is_line_item()).alias("cents"),
        )
        .select(*DOCUMENT_KEYS, "header.*", "lines", "cents")
        .withColumnRenamed("number", "doc_number")
    )
    fingerprints = documents.withColumn(
        "content", F.to_json(F.struct("doc_date", "adjustment", "lines"))
    )
    fingerprints = fingerprints.select(
        *DOCUMENT_KEYS,
        *VOUCHER_KEYS,
        to_money(F.col("cents") + to_cents("adjustment")).alias("total"),
        "content",
        hash_fields(*VOUCHER_KEYS, "supplier", "reference", "content").alias("digest"),
    )
    fingerprints = materialize(fingerprints, "texts", options=ZSTD_WRITE_OPTIONS)
    duplicates, unique = build_duplicate_splitter("digest", fingerprints)(fingerprints)
    numbered = add_running_aggs_by_order(
        duplicates, ["digest"], DOCUMENT_KEYS, {"occurrence": running_sum(F.lit(1))}
    )
    numbered = numbered.unionByName(unique.withColumn("occurrence", F.lit(1)))
    return numbered.withColumn(KEY_COLUMN, hash_fields("digest", "occurrence")).select(
        *IDENTITY_SCHEMA.names
    )


def detect_edits(
    documents: DataFrame, existing: DataFrame, match_keys: Sequence[str] = VOUCHER_KEYS
) -> DataFrame:
    """Return each edited document's ``document_key``, with the key it replaces as ``edit_of``.

    An edit is a removed and an added document in the same file with the same ``match_keys``. If
    there are several, they are paired in file order, and any unpaired ones are inserts or deletes.
    """
    group_keys = ["source_file", *match_keys]
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_keys).orderBy("header_pos", KEY_COLUMN))
        .alias("turn")
    )

    def anti_join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.select(KEY_COLUMN, "header_pos", *group_keys).join(
            right.select(KEY_COLUMN), KEY_COLUMN, "left_anti"
        )

    def semi_join_on_group(left: DataFrame, right: DataFrame) -> DataFrame:
        return lookup(
            left, right.select(*group_keys).distinct(), group_keys, "left_semi"
        )

    removed = materialize(
        anti_join_on_key(existing, documents), "lost", options=ZSTD_WRITE_OPTIONS
    )
    if removed.isEmpty():
        return removed.select(KEY_COLUMN, F.col(KEY_COLUMN).alias("edit_of"))
    added = materialize(
        anti_join_on_key(semi_join_on_group(documents, removed), existing),
        "gained",
        options=ZSTD_WRITE_OPTIONS,
    )
    new_versions, old_versions = (
        df.select(*group_keys, row_number, F.col(KEY_COLUMN).alias(key_alias))
        for df, key_alias in (
            (added, KEY_COLUMN),
            (semi_join_on_group(removed, added), "edit_of"),
        )
    )
    return new_versions.join(old_versions, [*group_keys, "turn"]).select(
        KEY_COLUMN, "edit_of"
    )


def select_created_versions(originals: DataFrame, *keys: Column | str) -> DataFrame:
    """Select the source position, total and content of posted documents.

    The columns are prefixed with ``created_`` so they do not collide with an edited version's.
    """
    suffixes = {
        "source_file": "file",
        "header_pos": "pos",
        "total": "total",
        "content": "content",
    }
    return originals.select(
        *keys,
        *(F.col(name).alias(f"created_{suffix}") for name, suffix in suffixes.items()),
    )


def difference() -> Column:
    return (F.col("total") - F.col("created_total")).cast(MONEY).alias("difference")
