"""Tests for counting duplicate sales lines without holding every line in memory."""

from __future__ import annotations

from tests.helpers import (
    assert_same_rows,
    make_df,
    make_bill_line,
    run_reference_sql,
    values,
)
from tests.test_scale import get_physical_plan
from tillbook.operators.running import BLOCK_ROWS
from tillbook.operators.sales.audit import build_quality_report
from tillbook.plans.inputs import Tables


def test_detects_duplicates_across_blocks_and_ignores_hash_collisions(spark):
    duplicate_rows = [
        make_bill_line(row_pos=position)
        for position in (1, 2, BLOCK_ROWS + 1, 5 * BLOCK_ROWS)
    ]
    # Spark's hash functions skip nulls, so these two distinct rows collide.
    colliding_rows = [
        make_bill_line(row_pos=3, productname="Tea", batch=None),
        make_bill_line(row_pos=4, productname=None, batch="Tea"),
    ]
    report_df = build_quality_report(
        make_df(spark, "sales_detail", [*duplicate_rows, *colliding_rows])
    )
    assert values(report_df) == [("export.csv", "kept", 6, 60, 0, 3)]


def test_groups_only_candidate_duplicates_and_scales_partitions_with_row_count(
    spark, odd_data
):
    lines_df = Tables(spark, odd_data)["sales_detail"]
    rows_per_task = lines_df.count() // (2 * spark.sparkContext.defaultParallelism)
    report_df = build_quality_report(lines_df, task_rows=rows_per_task)
    plan = get_physical_plan(report_df)
    plan_above_semi_join = plan[: plan.index("LeftSemi")]
    shuffle_plan = plan_above_semi_join[
        plan_above_semi_join.rindex("Exchange hashpartitioning") :
    ]
    assert (
        f", {lines_df.count() // rows_per_task + 1})" in shuffle_plan
        and "Aggregate" not in shuffle_plan
    )
    assert_same_rows(report_df, run_reference_sql(odd_data, "sales_quality_report"))
