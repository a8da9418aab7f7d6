"""Tests for atomic version commits of reports and tables, and incremental exact distinct counts."""

from __future__ import annotations

import random
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, files_under, make_df, make_bill_line, values
from tests.test_restarts import Stopped, stop
from tillbook import storage
from tillbook.operators import distinct
from tillbook.operators.sales.trade import REPORT_SCHEMA
from tillbook.plans.reports.versioned import REPORT, prepare_versions, publish_versions
from tillbook.sinks.reports import (
    publish_months,
    read_month,
    read_published,
    read_versions,
)
from tillbook.sinks.stored_table import StoredTable
from tillbook.sinks.versions import Versions

APRIL, MAY = date(2023, 4, 1), date(2023, 5, 1)


@pytest.mark.parametrize("step", ["write_new", "move"])
def test_publish_is_atomic_across_months(spark, tmp_path, monkeypatch, step):
    location = (str(tmp_path), "sums")
    schema = spark.createDataFrame([], "day date, sum long").schema

    def publish(*rows):
        publish_months(
            spark.createDataFrame(rows, schema).coalesce(1), *location, F.col("day")
        )

    publish((APRIL, 1), (MAY, 2))
    initial_files = files_under(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, step, stop)
        publish((APRIL, 10), (MAY, 20))
    assert values(read_published(spark, *location, schema), "sum") == [(1,), (2,)]
    with pytest.raises(LookupError):
        read_month(spark, *location, schema, MAY, version=2)

    publish((APRIL, 1), (MAY, 30))
    versions = values(read_versions(spark, *location, schema).drop("day"))
    assert versions == [(APRIL, 1, 1, True), (MAY, 1, 2, False), (MAY, 2, 30, True)]
    assert values(read_month(spark, *location, schema, MAY, version=1)) == [(MAY, 2)]
    assert initial_files < files_under(tmp_path)


def test_stored_table_stays_consistent_after_interrupted_partition_overwrite(
    spark, tmp_path
):
    table = StoredTable.like(spark.range(0), str(tmp_path), F.col("id") % 2)
    table.replace_parts(spark.range(2))
    table.replace_parts(spark.range(2, 4))
    table.draft_parts(spark.range(4, 6), ["0", "1"])
    # Simulate a crash during Spark's own commit, which leaves the target directory deleted.
    shutil.rmtree(tmp_path / "rows/part=1/slot=1")
    assert values(table.read()) == [(2,), (3,)]
    table.replace_parts(spark.range(7, 8))
    assert values(table.read()) == [(2,), (7,)]


def test_only_first_concurrent_writer_can_commit(spark, tmp_path):
    first_draft, second_draft = (
        Versions.current(spark, str(tmp_path)).draft([partition]) for partition in "ab"
    )
    first_draft.switch()
    with pytest.raises(OSError):
        second_draft.switch()
    assert Versions.current(spark, str(tmp_path)).numbers == {"a": 1}


def test_late_lines_merge_with_stored_bills_and_republish_is_idempotent(
    spark, tmp_path
):
    def make_export_df(month, *row_overrides):
        source_fields = {"source_file": f"WS_{month}_2023_Detail.csv"}
        return make_df(
            spark,
            "sales_detail",
            [
                make_bill_line(**source_fields, **overrides)
                for overrides in row_overrides
            ],
        )

    output_dir = str(tmp_path)
    publish_versions(
        make_export_df("May", {}, {"billnumber": "01"}, {"billdate": "1/4/2023"}),
        output_dir,
    )
    late_df = make_export_df(
        "Jun", {}, {"billseries": "SR", "customercode": 6}, {"billnumber": None}
    )
    prepare_versions(late_df, output_dir)
    for _ in range(2):
        publish_versions(late_df, output_dir)
    versions_df = read_versions(spark, output_dir, REPORT, REPORT_SCHEMA)
    counts = values(
        versions_df, "month", "version", "n_lines", "bills", "customers", "amount"
    )
    assert counts == [
        (APRIL, 1, 1, 1, 1, 10),
        (MAY, 1, 2, 2, 1, 20),
        (MAY, 2, 5, 3, 2, 50),
    ]


def test_merged_bitmaps_match_count_distinct_with_fewer_rows(spark):
    rng = random.Random(1)
    random_strings = [
        "".join(rng.choices("0159.- é", k=rng.randrange(5))) for _ in range(6000)
    ]
    rows = [(rng.randrange(3), rng.randrange(5), text) for text in random_strings] + [
        (3, 0, None)
    ]
    rows += [(4, n % 5, f"{n % 1000:06d}") for n in range(3000)]
    input_df = spark.createDataFrame(rows, "key int, batch int, text string")
    bitmaps_df = input_df.select("key", "batch", *distinct.encode_bitmap("text"))
    merged_df = distinct.union_bitmaps(
        distinct.union_bitmaps(bitmaps_df, ["key", "batch"]), ["key"]
    )
    expected_df = input_df.groupBy("key").agg(F.count_distinct("text"))
    assert_same_rows(
        merged_df.groupBy("key").agg(distinct.count()), values(expected_df)
    )
    assert merged_df.filter("key = 4").count() == 20
