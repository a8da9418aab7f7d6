"""Command-line entry point for corpus reports. ``python -m tillbook.llm --help`` lists them."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillbook.llm.jobs import REPORTS
from tillbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillbook.llm")
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        subparser.set_defaults(report=report)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "save", metavar="new_folder", help="where to write the report"
        )
        if "output_dir" in inspect.signature(report).parameters:
            subparser.add_argument(
                "--output-dir", required=True, help="where the job's files go"
            )
    options = vars(parser.parse_args(argv))
    report = options.pop("report")
    report_path = options.pop("save")
    report(build_session(), **options).write.parquet(report_path)


if __name__ == "__main__":
    main()
