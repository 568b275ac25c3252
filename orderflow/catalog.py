"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from orderflow import models, plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return the order intake, import tracing and sales reporting jobs, keyed by name."""
    return discover_jobs(
        importlib.import_module(module.name)
        for package in (plans, streaming, models)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find the public functions in ``modules`` that take ``spark``, a location and otherwise keyword-only arguments."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    positional_args = inspect.getfullargspec(function).args
    return (
        not function.__name__.startswith("_")
        and len(positional_args) == 2
        and positional_args[0] == "spark"
    )
