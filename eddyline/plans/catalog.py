"""Discover this package's jobs and queries and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from eddyline import plans
from eddyline.job import Job

Query = Callable[[SparkSession, str], DataFrame]


def _iter_public_members() -> Iterator[tuple[str, Any]]:
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            if (
                not name.startswith("_")
                and getattr(member, "__module__", None) == module.name
            ):
                yield name, member


def discover_jobs() -> dict[str, type[Job]]:
    """Return all concrete job classes keyed by command name, such as ``hourly-buys`` for ``HourlyBuys``."""
    return {
        re.sub("(?<=.)(?=[A-Z])", "-", name).lower(): member
        for name, member in _iter_public_members()
        if inspect.isclass(member)
        and issubclass(member, Job)
        and not inspect.isabstract(member)
    }


def queries() -> dict[str, Query]:
    """Return all public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
