"""Discovery of job and report entry points."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from finsheet import jobs, reports, streaming


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job, report and streaming functions that take ``(spark, source_dir)``, keyed by name."""
    entry_points = {}
    for package in (jobs, reports, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_local_public = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_local_public and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "source_dir"]:
                    entry_points[name] = function
    return entry_points
