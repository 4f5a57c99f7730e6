"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from placeknot import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `plans` and `streaming` functions that take `spark` and `input_dir` first, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_local_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_local_public and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "input_dir"]:
                    jobs[name] = function
    return jobs
