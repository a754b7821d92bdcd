"""Registry of built-in jobs, used by the CLI and tests to look up jobs by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_REGISTRY: dict[str, Callable[..., DataFrame]] = {}


def ready_made(job: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a job, keyed by its function name."""
    _JOB_REGISTRY[job.__name__] = job
    return job


def get_registered_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in ("plans", "streaming"):
        for module in pkgutil.walk_packages(
            [str(Path(__file__).parent / package)], f"tieout.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))
