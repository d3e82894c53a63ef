"""Registry of built-in queries over a data directory, by name. Each takes `(spark, data_dir)`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from caredesk.customers import history, identity
from caredesk.learning import (
    behavior,
    churn,
    forecast,
    lateness,
    sentiment,
    themes,
    topics,
)
from caredesk.models import curated, gold
from caredesk.plans import ingest, load, merge, quarantine, rebuild, restate
from caredesk.quality import checks, freshness, keys, sources, staged, values
from caredesk.reports import (
    agents,
    calls,
    customers,
    journeys,
    resolution,
    sketches,
    volume,
)
from caredesk.streaming import calls as live_calls
from caredesk.streaming import complaints as live_complaints

_MODULES = (
    *(curated, gold),
    *(ingest, load, rebuild, quarantine, merge, restate),
    *(checks, keys, values, freshness, staged, sources),
    *(history, identity),
    *(volume, resolution, calls, agents, customers, journeys, sketches),
    *(live_complaints, live_calls),
    *(churn, lateness, sentiment, forecast, behavior, themes, topics),
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
