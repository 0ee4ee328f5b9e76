"""Report discovery. A report is a job that needs only a SparkSession and an input directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill import models, plans, streaming

Report = Callable[[SparkSession, str], DataFrame]


def _is_report_function(name: str, function: Callable) -> bool:
    has_report_signature = list(inspect.signature(function).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
    return has_report_signature and not name.startswith(("_", "read_"))


def reports() -> dict[str, Report]:
    """Return the public ``(spark, data_dir)`` functions by name, excluding ``read_*`` helpers."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and _is_report_function(name, function)
    }
