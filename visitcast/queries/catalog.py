"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from visitcast.queries import (
    evaluation,
    features,
    monitoring,
    quality,
    scoring,
    serving,
    training,
)


def all_queries() -> dict[str, Callable]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            features,
            scoring,
            serving,
            quality,
            training,
            evaluation,
            monitoring,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
