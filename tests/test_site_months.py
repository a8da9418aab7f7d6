"""Tests for incremental loads from the landing directory. The corrupt files are synthetic."""

from __future__ import annotations

import os
from datetime import date

import pytest

from tests.helpers import files_under, values
from tests.odd_tables import make_zip
from tests.test_files import write_file
from tests.test_restarts import Stopped, stop
from tillbook import storage
from tillbook.operators.sales.repeat import build_customer_history
from tillbook.plans.intake import site_months
from tillbook.plans.intake.folders import (
    customer_month_history,
    monthly_sales_import,
    open_visit_masks,
)
from tillbook.plans.reports import daily


def make_sales_export(*visits: tuple[int, int]) -> bytes:
    """Build a CSV sales export with one line per (month, customer) pair."""
    header = "AlternateStoreCode,StoreCode,BillSeries,SalesmanName,Amount,BillDate,CustomerCode"
    lines = (f"7,70,SC,Ana,10,1/{month}/2023,{customer}" for month, customer in visits)
    return "\n".join([*[""] * 5, header, *lines]).encode()


def corrupt_files_preserving_metadata(directory) -> None:
    """Overwrite every file, preserving size and mtime so that only a read can detect the change."""
    for file in filter(lambda path: path.is_file(), directory.rglob("*")):
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def folders(tmp_path) -> dict[str, str]:
    return {"landing_dir": f"{tmp_path}/in", "output_dir": f"{tmp_path}/out"}


def test_retracts_superseded_data_without_rereading_old_files(
    spark, no_data, tmp_path, folders
):
    write_file(
        tmp_path,
        "in/a/history/WS_Feb_2023_Detail.csv",
        make_sales_export((2, 1), (1, 2)),
    )
    write_file(
        tmp_path,
        "in/a/dump/salesdetailmonthly_20230510.zip",
        make_zip(d=make_sales_export((5, 1), (5, 3))),
    )
    write_file(tmp_path, "in/a/dump/salesdetailmonthly_20230530.zip", b"cut off")
    customer_month_history(spark, no_data, batches=1, **folders)
    corrupt_files_preserving_metadata(tmp_path / "in")
    write_file(
        tmp_path,
        "in/a/dump/salesdetailmonthly_20230520.zip",
        make_zip(d=make_sales_export((5, 1), (5, 2))),
    )
    history_df = customer_month_history(spark, no_data, batches=1, **folders)

    january, february, may = (date(2023, month, 1) for month in (1, 2, 5))
    expected = [(7, 1, [february, may], [may], True), (7, 2, [january, may], [], True)]
    assert values(history_df) == expected
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/out/customer_months/quarantine/dumps"
    )
    assert values(quarantined_df, "file_path") == [
        ("a/dump/salesdetailmonthly_20230530.zip",)
    ]
    may_history_df = build_customer_history(
        open_visit_masks(spark, folders["output_dir"]).read(), may
    )
    assert values(may_history_df, "customercode", "repeat_now") == [
        (1, True),
        (2, False),
    ]


def test_interrupted_import_recovers_without_data_loss_or_duplicates(
    spark, no_data, tmp_path, folders, monkeypatch
):
    def run_import():
        lines_df = monthly_sales_import(spark, no_data, batches=1, **folders)
        return values(lines_df, "site", "customercode")

    write_file(
        tmp_path,
        "in/a/dump/salesdetailmonthly_20230510.zip",
        make_zip(d=make_sales_export((5, 1))),
    )
    write_file(
        tmp_path,
        "in/b/dump/salesdetailmonthly_20230510.zip",
        make_zip(d=make_sales_export((5, 2))),
    )
    run_import()
    write_file(
        tmp_path,
        "in/a/history/WS_May_2023_Detail.csv",
        make_sales_export((5, 3), (13, 4)) + b"\ntoo,short",
    )
    write_file(tmp_path, "in/b/dump/salesdetailmonthly_20230511.zip", b"")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, "write_new", stop)
        run_import()
    assert run_import() == [("a", 3), ("b", 2)]
    files_before = files_under(tmp_path / "out")
    assert (
        run_import() == [("a", 3), ("b", 2)]
        and files_under(tmp_path / "out") == files_before
    )
    assert len(files_under(tmp_path / "out/site_sales/rows/part=2023-05-01_b")) == 1
    for name in ("dumps", "lines", "rows"):
        assert (
            spark.read.parquet(f"{tmp_path}/out/site_sales/quarantine/{name}").count()
            == 1
        )


def test_small_sites_share_partitions_and_are_replaced_independently(
    spark, no_data, tmp_path, folders, monkeypatch
):
    def run_import():
        lines_df = monthly_sales_import(spark, no_data, batches=1, **folders)
        return values(lines_df, "site", "customercode")

    monkeypatch.setattr(site_months, "NEW_PARTS", 2)
    for customer, site in enumerate("abcdef"):
        dump = make_zip(d=make_sales_export((5, customer)))
        write_file(tmp_path, f"in/{site}/dump/salesdetailmonthly_20230510.zip", dump)
    assert run_import() == list(zip("abcdef", range(6)))
    first_partition, second_partition = sorted(
        (tmp_path / "out/site_sales/rows").glob("part=*")
    )
    files_before = files_under(second_partition)

    write_file(tmp_path, "in/a/history/WS_May_2023_Detail.csv", make_sales_export())
    write_file(
        tmp_path, "in/b/history/WS_May_2023_Detail.csv", make_sales_export((5, 8))
    )
    write_file(
        tmp_path, "in/g/history/WS_May_2023_Detail.csv", make_sales_export((5, 9))
    )
    assert run_import() == list(zip("bcdefg", (8, 2, 3, 4, 5, 9)))
    assert (
        files_under(second_partition) == files_before
        and len(files_under(first_partition)) == 2
    )


def test_next_daily_run_does_not_reread_history_files(
    spark, no_data, tmp_path, folders
):
    def run_daily_report(day: int):
        dump = make_zip(d=make_sales_export((5, 1), (5, 2), (5, 9)))
        write_file(tmp_path, f"in/a/dump/salesdetailmonthly_202306{day:02d}.zip", dump)
        reports = {"repeat_customers": daily.ALL_REPORTS["repeat_customers"]}
        options = {"run_date": date(2023, 6, day), "reports": reports}
        daily.daily_report_run(spark, no_data, **options, **folders)

    for month, month_name in enumerate(("Feb", "Mar", "Apr"), 2):
        write_file(
            tmp_path,
            f"in/a/history/WS_{month_name}_2023_Detail.csv",
            make_sales_export((month, month - 1)),
        )
    run_daily_report(1)
    corrupt_files_preserving_metadata(tmp_path / "in")
    run_daily_report(2)
    published_df = spark.read.csv(
        f"{tmp_path}/out/monthly/repeat_customers", header=True
    )
    assert (
        values(published_df, "month", "amount", "repeatbills")
        == [("2023-05-01", "30.00", "2")] * 2
    )
