"""Job discovery. A job is a public function in ``plans``, ``models`` or ``streaming`` that takes ``spark`` first."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from cohortlake import models, plans, streaming
from cohortlake.sources.reports_json import load_reports
from cohortlake.sources.responses import load_responses
from cohortlake.sources.rosters import load_cohort
from cohortlake.sources.tables import read_table
from cohortlake.sources.workbooks import read_sheet

FILE_JOBS = (load_cohort, load_reports, load_responses, read_sheet, read_table)


def get_all_jobs() -> dict[str, Callable]:
    """Return all jobs keyed by name, including the file readers."""
    jobs = list(FILE_JOBS)
    for package in (plans, models, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    is_public_definition
                    and next(iter(inspect.signature(function).parameters), None)
                    == "spark"
                ):
                    jobs.append(function)
    return {job.__name__: job for job in sorted(jobs, key=lambda job: job.__name__)}
