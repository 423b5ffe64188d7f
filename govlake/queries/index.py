"""Look up entry points by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from govlake.queries import (
    access,
    capacity,
    inventory,
    load_checks,
    maintenance,
    measures,
    refreshes,
    streams,
    tables,
)

LOADS = (tables, maintenance, streams)
REPORTS = (inventory, refreshes, capacity, access, load_checks, measures)


def entry_points(modules=(*LOADS, *REPORTS)) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given query modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def needs_feeds(entry_point: Callable[..., DataFrame]) -> bool:
    """Return whether an entry point requires raw feeds and cannot run against a lakehouse."""
    return "feeds" in inspect.signature(entry_point).parameters
