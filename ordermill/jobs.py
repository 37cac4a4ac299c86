"""Registry of the jobs that run on a folder of tables, keyed by name."""

import inspect
from collections.abc import Callable
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame

from ordermill.functions import dates

PACKAGES = (
    "sources",
    "quality",
    "warehouse",
    "analyses",
    "reports",
    "plans",
    "insights",
    "baskets",
    "sketches",
    "models",
    "streaming",
)

Job = Callable[..., DataFrame]


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the functions defined in a package's ``queries`` module.

    Each takes a SparkSession and a folder, and returns a DataFrame.
    """
    module = import_module(f"ordermill.{package}.queries")
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: function
        for name, function in functions.items()
        if function.__module__ == module.__name__
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def get_option_names(job: Job) -> list[str]:
    """Return the names of a job's keyword-only parameters."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def get_current_time_options(job: Job) -> dict[str, datetime | None]:
    """Return the ``as_of`` option, if supported, that runs a job at the current time.

    Jobs that accept None are given None, because they read and persist the current time themselves.
    """
    parameter = inspect.signature(job).parameters.get("as_of")
    if parameter is None:
        return {}
    return {"as_of": None if isinstance(None, parameter.annotation) else dates.now()}
