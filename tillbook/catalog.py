"""Registry of jobs by name, used by the CLI and any other caller that runs all jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillbook.plans.insights import dashboards, models
from tillbook.plans.intake import audits, facts, folders, landed
from tillbook.plans.ledger import controls, conversion, names, posting, release
from tillbook.plans.reports import daily, salespeople, stores, versioned
from tillbook.plans.stock import inventory
from tillbook.plans.streams import replays

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Collect each module's public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS_BY_AREA = {
    "intake": _discover_jobs(landed, folders, facts, audits),
    "reports": _discover_jobs(daily, salespeople, stores, versioned),
    "stock": _discover_jobs(inventory),
    "insights": _discover_jobs(dashboards, models),
    "ledger": _discover_jobs(conversion, controls, names, posting, release),
    "streams": _discover_jobs(replays),
}
JOBS = {name: job for jobs in JOBS_BY_AREA.values() for name, job in jobs.items()}
