"""Job registry. Each job takes a SparkSession and a table directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from chalkline.plans.allocation import jobs as allocation
from chalkline.plans.audit import jobs as audit
from chalkline.plans.enrollment import jobs as enrollment
from chalkline.plans.forecasts import jobs as forecasts
from chalkline.plans.occupancy import jobs as occupancy
from chalkline.plans.reports import jobs as reports
from chalkline.plans.reports import steps
from chalkline.plans.warehouse import jobs as warehouse
from chalkline.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: func
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS_BY_CATEGORY = {
    "reports": _discover_jobs(reports),
    "report steps": _discover_jobs(steps),
    "audit": _discover_jobs(audit),
    "occupancy": _discover_jobs(occupancy),
    "enrollment": _discover_jobs(enrollment),
    "allocation": _discover_jobs(allocation),
    "forecasts": _discover_jobs(forecasts),
    "warehouse": _discover_jobs(warehouse),
    "streams": _discover_jobs(streaming),
}
JOBS = {name: job for jobs in JOBS_BY_CATEGORY.values() for name, job in jobs.items()}
