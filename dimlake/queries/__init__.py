"""Entry points that run jobs and reports on a data directory. Each takes ``(spark, data_dir)``.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. Where a result can be
expressed in SQL, an accompanying ``<NAME>_SQL`` constant provides an independent DuckDB reference
implementation, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            if (
                function.__module__ == module_info.name
                and not name.startswith("_")
                and list(signature.parameters)[:2] == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                queries[name] = function
    return queries
