"""Discover the built-in jobs and index them by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from types import ModuleType

from pyspark.sql import DataFrame

from marginbook.queries import (
    changes,
    deduplication,
    fulfilment,
    loading,
    margins,
    predictions,
    products,
    quality,
    report,
    steps,
)


@dataclass(frozen=True)
class Query:
    """A job and its optional DuckDB reference query."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def get_all_queries() -> dict[str, Query]:
    return discover_queries(
        report,
        steps,
        loading,
        deduplication,
        margins,
        products,
        fulfilment,
        quality,
        changes,
        predictions,
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return a `Query` for each public function defined in `modules`, keyed by function name."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
