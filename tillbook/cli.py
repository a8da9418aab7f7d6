"""Run any job from the command line. ``tillbook --help`` lists the available jobs."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from tillbook.catalog import JOBS
from tillbook.operators.ledger.layouts import LAYOUTS, Accounts, Layout
from tillbook.periods import Period
from tillbook.plans.inputs import Tables
from tillbook.plans.intake.imports import (
    import_back_office,
    import_table,
    read_csv_folder,
)
from tillbook.plans.reports.daily import ALL_REPORTS
from tillbook.session import build_session
from tillbook.sinks.pacing import RateLimit
from tillbook.sinks.senders import http_sender
from tillbook.sources.exports import EXPORTED_TABLES


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def period(text: str) -> Period:
    start, end = text.split("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end))


def layout(text: str) -> Layout:
    """Look up a built-in layout by name, or load a custom layout from a JSON file."""
    layouts_by_name = {builtin.name: builtin for builtin in LAYOUTS}
    return layouts_by_name.get(text) or Layout(**json_file(text))


def accounts(path: str) -> Accounts:
    fields = json_file(path)
    if "tax_ids" in fields:
        fields["tax_ids"] = {
            int(slab): tax_id for slab, tax_id in fields["tax_ids"].items()
        }
    return Accounts(**fields)


def address(text: str) -> tuple[str, str]:
    kind, url = text.split("=", 1)
    return kind, url


def json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Job parameters listed here are exposed as CLI options. The others, such as rules,
# are Python objects; call the job from Python to pass those.
_OPTIONS = {
    "landing_dir": {"help": "the folder tree that sites send their files to"},
    "output_dir": {"help": "where the job writes", "required": True},
    "amendments_dir": {
        "help": "the amendments that a posting or release job has stored"
    },
    "run_date": {
        "help": "the day of the run; it reports on the previous day's month",
        **_DATE_OPTION,
    },
    "as_of": {"help": "the day from which days are counted", **_DATE_OPTION},
    "month": {"type": month, "metavar": "YYYY-MM"},
    "period": {"type": period, "metavar": "YYYY-MM-DD..YYYY-MM-DD"},
    "numbers": {"nargs": "+", "help": "the document numbers to take"},
    "layouts": {
        "nargs": "+",
        "type": layout,
        "help": "names of layouts, or JSON files of others",
    },
    "accounts": {
        "type": accounts,
        "metavar": "JSON_FILE",
        "help": "the ids of your books",
    },
    "reports": {
        "nargs": "+",
        "choices": ALL_REPORTS,
        "help": "by default all but the last",
    },
    "whole": {
        "action": "store_true",
        "help": "post the layouts in full, without a list",
    },
    "retry_failed": {
        "action": "store_true",
        "help": "also send what failed in earlier runs",
    },
    "strict": {"action": "store_true", "help": "fail if anything is rejected"},
    "preamble": {"type": int, "help": "title lines at the top of each file"},
    "skip": {"type": int, "help": "lines to skip at the top of each file"},
    "width": {"type": int, "help": "cells to keep of each line"},
    "rows": {"type": int, "help": "rows to show"},
    "factor": {"type": int, "help": "how many times off the usual a price must be"},
    "buckets": {"type": int, "help": "hash buckets to store each month in"},
    "batches": {"type": int, "help": "batches to load the input in"},
    "deliveries": {"type": int, "help": "deliveries to stream the input in"},
}
_PACE_OPTIONS = {
    "pause": {"type": float, "help": "seconds between any two requests"},
    "rate": {"type": float, "help": "the most requests per second"},
    "burst": {"type": int, "help": "requests that may go out together after a lull"},
    "connections": {"type": int, "help": "the most requests in flight"},
    "retries": {
        "type": int,
        "help": "repeats of a request that is throttled or gets no answer",
    },
    "backoff": {
        "type": float,
        "help": "seconds before the first repeat; then they double",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
        )
        parameters = inspect.signature(job).parameters
        if "sender" in parameters:
            _add_posting_arguments(subparser)
        for parameter in parameters:
            if parameter in _OPTIONS:
                flag = f"--{parameter.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **_OPTIONS[parameter]
                )
    _add_import_arguments(
        subparsers.add_parser("import", help="Add CSV exports to an input table.")
    )
    _add_back_office_arguments(
        subparsers.add_parser("back_office", help="Import names, registers and stock.")
    )
    _add_records_arguments(
        subparsers.add_parser("records", help="Read any CSV files as numbered records.")
    )
    return parser


def _add_posting_arguments(parser: argparse.ArgumentParser) -> None:
    description = "Without --address the job only rehearses."
    group = parser.add_argument_group(
        "posting", description, argument_default=argparse.SUPPRESS
    )
    add = group.add_argument
    add(
        "--address",
        nargs="+",
        type=address,
        metavar="KIND=URL",
        help="where each kind is sent",
    )
    add(
        "--credentials",
        type=json_file,
        metavar="JSON_FILE",
        help="headers for every request",
    )
    for name, option in _PACE_OPTIONS.items():
        add(f"--{name}", **option)
    add(
        "--replay-list",
        dest="numbers",
        metavar="FOLDER",
        help="a list from an earlier run",
    )


def _to_job_parameters(options: dict) -> dict:
    """Build the sender and rate limit from their CLI options, and resolve reports by name."""
    headers = options.pop("credentials", {})
    if "address" in options:
        options["sender"] = http_sender(dict(options.pop("address")), headers)
    if rate_limit_args := {
        name: options.pop(name) for name in _PACE_OPTIONS if name in options
    }:
        options["pace"] = RateLimit(**rate_limit_args)
    if "reports" in options:
        options["reports"] = {name: ALL_REPORTS[name] for name in options["reports"]}
    return options


def _add_import_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("table", choices=EXPORTED_TABLES)
    parser.add_argument("csv_dir", help="the folder of that table's CSV files")
    parser.add_argument("--exported-on", help="needed for book_masters", **_DATE_OPTION)
    parser.add_argument("--preamble", **_OPTIONS["preamble"])


def _add_back_office_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "csv_dir", help="the folder that holds names, register and stock"
    )
    parser.add_argument(
        "--exported-on",
        required=True,
        help="the date of the name lists",
        **_DATE_OPTION,
    )
    for flag in ("--register-preamble", "--stock-preamble"):
        parser.add_argument(flag, default=argparse.SUPPRESS, **_OPTIONS["preamble"])


def _add_records_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("csv_dir", help="the folder of the CSV files")
    parser.add_argument(
        "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
    )
    parser.add_argument("--output-dir", **_OPTIONS["output_dir"])
    parser.add_argument("--width", **_OPTIONS["width"])
    parser.add_argument("--preamble", default=0, **_OPTIONS["preamble"])
    parser.add_argument(
        "--header", nargs="+", metavar="TITLE", help="take these headed columns"
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save", None)
    if job_name == "import":
        result_df = import_table(
            Tables(build_session(), options.pop("data_dir")), **options
        )
    else:
        run_job = (
            JOBS | {"back_office": import_back_office, "records": read_csv_folder}
        )[job_name]
        result_df = run_job(build_session(), **_to_job_parameters(options))
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()
