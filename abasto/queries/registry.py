"""Registry of the built-in queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame

from abasto.queries import (
    cleaning,
    demand,
    estimates,
    evaluation,
    forecasts,
    orders,
    streams,
    training,
)

Query = Callable[..., DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


STREAMS = _discover_queries(streams)
QUERIES = _discover_queries(
    cleaning, demand, orders, forecasts, evaluation, estimates, training, streams
)
