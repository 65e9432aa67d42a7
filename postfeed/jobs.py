"""Job discovery.

A job is a public function in ``plans``, ``streaming`` or ``models`` whose first parameters are
``spark`` and ``source``. Every such function is automatically exposed as a CLI subcommand.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from postfeed import models, plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    return {
        name: job
        for module in _iter_job_modules()
        for name, job in jobs_in(module).items()
    }


def jobs_in(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters after ``spark`` and ``source``. All of them have defaults."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)
