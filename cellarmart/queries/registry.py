"""Registry of all queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cellarmart.queries import changes, dashboard, learning, live, mart, reports, steps

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (mart, changes, dashboard, reports, live, learning, steps)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
