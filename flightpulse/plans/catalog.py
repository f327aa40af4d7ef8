"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flightpulse.plans import (
    dashboard,
    feed,
    flights,
    learning,
    streams,
    traffic,
    upkeep,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (feed, streams, upkeep, dashboard, traffic, flights, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).partition("\n")[0]
