"""Query discovery, used by the CLI to look up queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "behaviour",
    "controls",
    "jobs",
    "models",
    "plans",
    "reports",
    "rings",
    "sketches",
    "streaming",
)


def _iter_modules() -> Iterator[ModuleType]:
    for name in _PACKAGES:
        package = importlib.import_module(f"cartwarden.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def find_queries() -> dict[str, Query]:
    """Return the public analytics functions that require only ``spark`` and ``data_dir``, keyed by name in module order."""
    queries = {}
    for module in _iter_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            argspec = inspect.getfullargspec(function)
            if (
                argspec.args[:2] == ["spark", "data_dir"]
                and not argspec.varargs
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries
