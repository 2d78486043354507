"""Discovery of the built-in queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import queries


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public ``(spark, data_dir) -> DataFrame`` function in this package, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        queries_by_name.update(
            inspect.getmembers(importlib.import_module(module.name), _is_query)
        )
    return dict(sorted(queries_by_name.items()))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
