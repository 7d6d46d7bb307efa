"""Catalog of predefined queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from staylift.plans import campaign, diagnostics, features, modelling, quality, streams


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions that take ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (quality, features, diagnostics, modelling, campaign, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_query_description(query: Callable) -> str:
    return inspect.getdoc(query).splitlines()[0]


def writes_files(query: Callable) -> bool:
    return "output" in inspect.signature(query).parameters
