"""Detect changes that a later export makes to vouchers that have already been posted.

This module does not modify the ledger. It returns corrections for an accountant to enter manually.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import null_to_zero
from tillbook.operators.ledger.identity import (
    IDENTITY_SCHEMA,
    VOUCHER_KEYS,
    hash_fields,
    parse_content,
)
from tillbook.operators.ledger.segments import is_header
from tillbook.operators.ledger.validation import DOCUMENT_KEYS
from tillbook.operators.relational import lookup
from tillbook.schemas import LONG, MONEY, TEXT, make_schema

AMENDMENT_SCHEMA = make_schema(
    source_file=TEXT,
    header_pos=LONG,
    digest=TEXT,
    doc_kind=TEXT,
    party=TEXT,
    doc_number=TEXT,
    created_content=TEXT,
    edited_content=TEXT,
)

_EDIT_KEYS = [*DOCUMENT_KEYS, "digest"]
_SIDES = ("created", "edited")
# Keys used to match lines between the two versions, in priority order.
_LINE_MATCH_KEYS = (("item", "rate"), ("item",), ("rate",))


def itemize_changes(amendments: DataFrame) -> DataFrame:
    """Deduplicate ``AMENDMENT_SCHEMA`` rows and return one row per ``change`` in each amendment.

    - ``date`` and ``adjustment`` are header changes.
    - ``rate`` and ``item`` are line changes, and ``line_added`` and ``line_removed`` are unmatched
      lines. Lines are matched in order: first on item and rate, then on item, then on rate. An
      inserted line therefore does not mark the lines below it as changed.
    - ``line_order`` means the same lines were reordered, and ``reference`` means only the supplier
      name or the reference number was edited.

    An amendment's ``difference`` values sum to the change in its total. Unparseable amounts are
    null and are treated as zero.
    """
    versions = [parse_content(f"{side}_content").alias(side) for side in _SIDES]
    parsed_df = amendments.dropDuplicates(_EDIT_KEYS).select(
        *_EDIT_KEYS, *VOUCHER_KEYS, *versions
    )
    changes = _line_changes(parsed_df).unionByName(
        _header_changes(parsed_df), allowMissingColumns=True
    )
    comparison_cols = (
        f"{side}_{name}"
        for name in ("line", "item", "date", "amount")
        for side in _SIDES
    )
    difference = (null_to_zero("edited_amount") - null_to_zero("created_amount")).cast(
        MONEY
    )
    return changes.select(
        *_EDIT_KEYS,
        *VOUCHER_KEYS,
        "change",
        *comparison_cols,
        difference.alias("difference"),
    )


def find_withdrawn_documents(
    created: DataFrame, files: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return ``created`` documents whose file was re-exported but whose voucher is not in any file.

    These vouchers were deleted, or changed party or number and are now treated as new. Vouchers
    that moved or are no longer valid for posting still count as present. Documents whose source
    file is not among the exported ``files`` are not checked.
    """
    headers = segments.filter(is_header()).select(
        "doc_kind", "entry_name", "header.number"
    )
    voucher_hash = hash_fields(*VOUCHER_KEYS).alias("voucher")
    exported_df = headers.toDF(*VOUCHER_KEYS).select(voucher_hash).distinct()
    expected_df = lookup(
        created, files.select("source_file").distinct(), ["source_file"], "left_semi"
    )
    withdrawn_df = expected_df.select(*IDENTITY_SCHEMA.names, voucher_hash).join(
        exported_df, "voucher", "left_anti"
    )
    return withdrawn_df.drop("voucher").distinct()


def _differs(field: str) -> Column:
    return ~F.col("created")[field].eqNullSafe(F.col("edited")[field])


def _version_columns(
    field: str, suffix: str, condition: Column | None = None
) -> list[Column]:
    """Return a field from both versions as columns ``created_<suffix>`` and ``edited_<suffix>``."""
    condition = F.lit(True) if condition is None else condition
    return [
        F.when(condition, F.col(side)[field]).alias(f"{side}_{suffix}")
        for side in _SIDES
    ]


def _header_changes(parsed_df: DataFrame) -> DataFrame:
    same_lines = F.sort_array("created.lines") == F.sort_array("edited.lines")
    conditions = {
        "date": _differs("doc_date"),
        "adjustment": _differs("adjustment"),
        "line_order": _differs("lines") & same_lines,
        "reference": F.col("created") == F.col("edited"),
    }
    change_types = F.array_compact(
        F.array(
            *(F.when(condition, change) for change, condition in conditions.items())
        )
    )
    return parsed_df.withColumn("change", F.explode(change_types)).select(
        *_EDIT_KEYS,
        *VOUCHER_KEYS,
        "change",
        *_version_columns("doc_date", "date", F.col("change") == "date"),
        *_version_columns("adjustment", "amount", F.col("change") == "adjustment"),
    )


def _numbered_lines(side: str) -> Column:
    def add_line_number(line: Column, index: Column) -> Column:
        fields = (
            (index + 1).alias("line"),
            line["item"].alias("item"),
            line["rate"].alias("rate"),
        )
        return F.struct(F.lit(side).alias("side"), *fields)

    return F.transform(f"{side}.lines", add_line_number)


def _line_changes(parsed_df: DataFrame) -> DataFrame:
    """Match and diff lines by sorting within each amendment, avoiding pairwise comparisons.

    A ``pair`` is identified by its line number in the created version.
    """
    lines = parsed_df.select(
        *_EDIT_KEYS, *VOUCHER_KEYS, F.inline(F.concat(*map(_numbered_lines, _SIDES)))
    )
    lines = lines.withColumn("pair", F.lit(None).cast("int"))
    created_line = F.when(F.col("side") == "created", F.col("line"))
    for match_keys in _LINE_MATCH_KEYS:
        partition_cols = [*_EDIT_KEYS, "pair", *match_keys]
        occurrence = F.row_number().over(
            Window.partitionBy(*partition_cols, "side").orderBy("line")
        )
        pair_window = Window.partitionBy(*partition_cols, "turn")
        pair_id = F.when(
            F.count("*").over(pair_window) == 2, F.max(created_line).over(pair_window)
        )
        lines = lines.withColumn("turn", occurrence).withColumn(
            "pair", F.coalesce("pair", pair_id)
        )

    line = F.struct("line", "item", "rate")
    pairs = lines.groupBy(
        *_EDIT_KEYS, *VOUCHER_KEYS, F.coalesce("pair", created_line, -F.col("line"))
    ).agg(*(F.max(F.when(F.col("side") == side, line)).alias(side) for side in _SIDES))
    change = (
        F.when(F.isnull("created"), "line_added")
        .when(F.isnull("edited"), "line_removed")
        .when(_differs("item"), "item")
        .when(_differs("rate"), "rate")
    )
    comparison_cols = (
        *_version_columns("line", "line"),
        *_version_columns("item", "item"),
        *_version_columns("rate", "amount"),
    )
    return pairs.select(
        *_EDIT_KEYS, *VOUCHER_KEYS, change.alias("change"), *comparison_cols
    ).dropna(subset="change")
