"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketscreen.plans import (
    history,
    ingestion,
    messages,
    rankings,
    screens,
    statistics,
    streams,
)

QUERY_MODULES = (ingestion, messages, streams, screens, rankings, history, statistics)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
