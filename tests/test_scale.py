"""Tests for query plan and scratch space properties that only matter on a large cluster."""

from __future__ import annotations

import re
import shutil
import threading
import time
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, run_reference_sql, values
from tests.odd_tables import make_zip
from tillbook import storage, workspace
from tillbook.learning.recommendations import recommend
from tillbook.operators.ledger.layouts import PURCHASES
from tillbook.operators.ledger.segments import segment
from tillbook.operators.relational import lookup, pick
from tillbook.plans.inputs import REPORT_PERIOD, Tables
from tillbook.plans.intake.facts import bucket_bills, clean_sales_lines
from tillbook.plans.intake.landed import restore_landing
from tillbook.plans.ledger.controls import party_balances
from tillbook.plans.ledger.conversion import purchase_bills
from tillbook.plans.reports.salespeople import (
    minmax_sales,
    new_customer_sales,
    offer_sales,
    scorecard,
)
from tillbook.schemas import POLICY_COLUMNS
from tillbook.sources import landing
from tillbook.sources.archives import unzip
from tillbook.sources.csv_lines import parse_with_header
from tillbook.sources.files import FileSet, scan_text


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_pushes_down_filters_prunes_columns_and_parses_dates_once(
    spark, odd_data
):
    plan = get_physical_plan(offer_sales(spark, odd_data, period=REPORT_PERIOD))
    pushed_filters = re.search(r"PushedFilters: \[(.*)\], ReadSchema", plan)[1]
    assert (
        "EqualTo(billseries,SC)" in pushed_filters
        and "StringEndsWith(billdate,5/2023)" in pushed_filters
    )
    assert "customername" not in plan and "billtime" not in plan
    assert plan.count("RLIKE(billdate") == 1
    assert plan.count("Exchange") == 1


def test_period_filter_prunes_fact_table_partitions(spark, odd_data, tmp_path):
    clean_sales_lines(spark, odd_data, output_dir=str(tmp_path))
    plan = get_physical_plan(offer_sales(spark, str(tmp_path), period=REPORT_PERIOD))
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ >= 2023-05-01", plan)
    assert "RLIKE" not in plan


def test_ledger_rows_are_shuffled_by_block_without_cells_column(spark, odd_data):
    plan = get_physical_plan(segment(Tables(spark, odd_data)["ledger_rows"], PURCHASES))
    assert "StringStartsWith(source_file,purchase_a/)" in plan
    block_exchange = re.search(
        r"Exchange hashpartitioning\(source_file#\d+, _block", plan
    )
    assert block_exchange and "cells#" not in plan[: block_exchange.start()]


def test_filters_do_not_repeat_path_decoding_or_line_splitting(spark, tmp_path):
    (tmp_path / "policy.csv").write_text("StoreCode,MinStock\n1,2\n")
    records = scan_text(spark, str(tmp_path.parent), FileSet(tmp_path.name)).records()
    filtered_df = parse_with_header(records, POLICY_COLUMNS).rows.filter(
        "storecode > 0 AND minstock > 0"
    )
    filter_nodes = re.findall(r" Filter .*", get_physical_plan(filtered_df))
    assert filter_nodes and not any(
        re.search("decode|split\\(|lambda", node) for node in filter_nodes
    )


def test_large_archive_is_parsed_in_parallel(spark):
    content = make_zip(dump=b"a line\n" * 10_000)
    archive_df = spark.createDataFrame(
        [("a.zip", content)], ["file_path", "file_bytes"]
    ).coalesce(1)
    lines_df = unzip(archive_df, block_bytes=100).text.lines
    num_partitions = lines_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions >= spark.sparkContext.defaultParallelism // 2


def test_large_ledger_file_does_not_skew_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    ledger_df = spark.range(20_000).select(
        F.lit("purchase_a/all.csv").alias("source_file"),
        F.col("id").alias("row_pos"),
        F.lit(["1-Jun-23", "Eko", "", "B1", "1"]).alias("cells"),
    )
    segmented_df = segment(ledger_df, block_rows=100).select(
        F.spark_partition_id().alias("task"), "header_pos"
    )
    partition_sizes = [
        count
        for _, count in segmented_df.groupBy("task")
        .agg(F.count("header_pos"))
        .collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


def test_document_totals_avoid_collect_list(spark, odd_data):
    assert "collect_list" not in get_physical_plan(party_balances(spark, odd_data))


def test_lookup_broadcasts_below_threshold_and_uses_skew_join_above(spark, configure):
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    )
    facts_df = spark.range(0, 300_000, 1, 16).select(skewed_key, "id")
    lookup_df = facts_df.groupBy("key").count()

    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(facts_df, lookup_df, ["key"])
    )

    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    joined_df = lookup(facts_df, lookup_df, ["key"]).filter("id < coalesce(count, 0)")
    joined_df.collect()
    assert "skew=true" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)


def test_broadcast_joins_can_be_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    for join_fn in (lookup, pick):
        assert "Broadcast" not in get_physical_plan(
            join_fn(spark.range(9), spark.range(3), ["id"])
        )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return plans


def find_file_scans(plans: list[str], table_name: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table_name}\.parquet.*", "\n".join(plans))


def test_conversion_pushes_down_layout_filter_and_shuffles_cells_only_for_candidate_rejects(
    spark, configure, sample_data, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    purchase_bills(spark, sample_data)
    scans = find_file_scans(written_plans, "ledger_rows")
    assert scans and all(
        "StringStartsWith(source_file,purchase_a/)" in scan for scan in scans
    )
    (rejects_plan,) = [plan for plan in written_plans if "bit_or" in plan]
    plan_above_scan = rejects_plan[: rejects_plan.index("ledger_rows.parquet")]
    assert (
        "LeftSemi"
        in plan_above_scan[plan_above_scan.rindex("Exchange hashpartitioning") :]
    )


def test_scorecard_scans_sales_detail_twice(spark, odd_data, written_plans):
    result_plan = get_physical_plan(scorecard(spark, odd_data))
    assert len(find_file_scans([*written_plans, result_plan], "sales_detail")) == 2


def get_bill_join_subplan(plan: str) -> str:
    return plan[
        re.search(r"Join \[storecode#\d+L, billdate#\d+, billnumber#", plan).start() :
    ]


def test_bucketed_lines_join_headers_without_shuffle(
    spark, configure, odd_data, tmp_path, written_plans
):
    data_dir = str(shutil.copytree(odd_data, tmp_path / "it's data"))
    bucket_bills(spark, data_dir, buckets=3, output_dir=data_dir)
    may_query = "FROM result WHERE strftime(billdate, '%Y-%m') = '2023-05'"
    assert_same_rows(
        scorecard(spark, data_dir), run_reference_sql(odd_data, "scorecard", may_query)
    )
    (header_join_plan,) = [
        plan for plan in written_plans if "bill_headers.parquet" in plan
    ]
    join_subplan = get_bill_join_subplan(header_join_plan)
    assert (
        "sales_lines.parquet" in join_subplan
        and "hashpartitioning(storecode" not in join_subplan
    )

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    report_df = new_customer_sales(spark, data_dir)
    assert "Exchange" not in get_bill_join_subplan(get_physical_plan(report_df))
    assert "Exchange" in get_bill_join_subplan(
        get_physical_plan(new_customer_sales(spark, odd_data))
    )
    assert_same_rows(report_df, run_reference_sql(odd_data, "new_customer_sales"))


def test_product_links_join_purchases_without_shuffle(spark, odd_data, written_plans):
    lines_df = Tables(spark, odd_data).lines()
    assert values(recommend(lines_df, block_links=30)) == values(recommend(lines_df))
    scoring_plans = [plan for plan in written_plans if "companions" in plan]
    assert len(scoring_plans) > 2
    assert all(
        "Exchange" not in plan[: plan.index("BroadcastHashJoin")]
        for plan in scoring_plans
    )


def test_lines_are_aggregated_before_policy_join(spark, configure, odd_data):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_physical_plan(minmax_sales(spark, odd_data))
    assert (
        "partial_sum" in plan[plan.index("Join") : plan.index("sales_detail.parquet")]
    )


def test_restores_only_requested_months(spark, sample_data):
    april_file_set = landing.get_history_file_set([date(2023, 4, 1)])
    restored_files = list(
        storage.walk(
            spark, restore_landing(Tables(spark, sample_data), april_file_set)[0]
        )
    )
    assert restored_files and all(
        file.path.endswith("WS_Apr_2023_Detail.csv") for file in restored_files
    )


def test_workspace_keeps_result_and_deletes_intermediates(spark):
    with workspace.working_space(spark, "result") as persist_result:
        intermediate_df = workspace.materialize(spark.range(3), "step")
        result_df = persist_result(intermediate_df.groupBy().count())
    assert values(result_df) == [(3,)] and not storage.exists(
        spark, intermediate_df.inputFiles()[0]
    )


def test_concurrent_workspaces_restore_session_config(spark):
    config_key = workspace._SHUFFLE_CLEANUP_SETTING
    barrier = threading.Barrier(2)

    def read_config_in_workspace(delay):
        time.sleep(delay)
        with workspace.working_space(spark, "result"):
            barrier.wait()
            time.sleep(delay)
            return spark.conf.get(config_key)

    assert workspace.run_concurrently(
        spark,
        lambda: read_config_in_workspace(0),
        lambda: read_config_in_workspace(0.3),
    ) == ["true", "true"]
    assert spark.conf.get(config_key) == "false"


def test_scratch_space_uses_configured_shared_directory(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    configure({workspace.SHARED_FOLDER_SETTING: str(tmp_path)})
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    def write_scratch_file():
        return workspace.materialize(spark.range(3), "numbers").inputFiles()[0]

    existing_path = write_scratch_file()
    with workspace.short_lived_scratch(spark):
        scoped_paths = [
            write_scratch_file(),
            *workspace.run_concurrently(spark, write_scratch_file),
        ]
    assert [storage.exists(spark, path) for path in (existing_path, *scoped_paths)] == [
        True,
        False,
        False,
    ]


def test_cluster_without_shared_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
