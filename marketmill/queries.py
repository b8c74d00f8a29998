"""Registry of built-in queries by name. Each takes a session and a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketmill.plans.files import queries as files
from marketmill.plans.funding import queries as funding
from marketmill.plans.keys import queries as keys
from marketmill.plans.prices import queries as prices
from marketmill.plans.ranking import queries as ranking
from marketmill.streaming import queries as streams

QUERIES: Mapping[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (ranking, prices, funding, files, keys, streams)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
