"""Registry of built-in queries: all public functions that take ``(spark, data_dir)``."""

from __future__ import annotations

import importlib.util
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from arcmatch import analytics, jobs, learning, streaming


class Query(NamedTuple):
    """A built-in query."""

    run: Callable[..., DataFrame]

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def sql(self) -> str | None:
        """The query's reference DuckDB SQL, if any. Running the query never loads it.

        Read from the constant named after the query in its package's ``sql`` module.
        """
        sql_module = f"{self.run.__module__.rpartition('.')[0]}.sql"
        if importlib.util.find_spec(sql_module) is None:
            return None
        return getattr(
            importlib.import_module(sql_module), self.run.__name__.upper(), None
        )


def all_queries() -> dict[str, Query]:
    queries = {}
    for package in (jobs, analytics, streaming, learning):
        module_names = {
            info.name for info in pkgutil.iter_modules(package.__path__)
        } - {"sql"}
        for module_name in sorted(module_names):
            module = importlib.import_module(f"{package.__name__}.{module_name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and _is_query(function):
                    queries[name] = Query(function)
    return queries


def _is_query(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters[:2] == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
