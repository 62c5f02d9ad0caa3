"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sendledger.plans import (
    attribution,
    audits,
    cleaning,
    dashboards,
    engagement,
    estimates,
    facts,
    models,
    publishing,
    revenue,
    streams,
)

_MODULES = (
    publishing,
    cleaning,
    engagement,
    revenue,
    facts,
    dashboards,
    attribution,
    audits,
    estimates,
    models,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
