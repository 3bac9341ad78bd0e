"""Registry of the jobs exposed by the CLI."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("longshot.plans", "longshot.streaming")
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function that takes a session, a source and options as a CLI command, and return it unchanged."""
    if _JOBS.setdefault(function.__name__, function).__module__ != function.__module__:
        raise ValueError(f"Two jobs are called {function.__name__}")
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_JOBS)
