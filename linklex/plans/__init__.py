"""Built-in reports: functions that take a SparkSession and data directory and return a DataFrame.

Reports with an ``output`` argument also write to that path, or to a scratch directory if it is
omitted. Each report module has a companion ``*_sql`` module that defines the exact results in
DuckDB SQL, which the tests use as an independent reference implementation.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linklex.plans import (
    crawl,
    dump,
    edits,
    estimates,
    history,
    leagues,
    samples,
    search,
    stages,
    words,
)

_REPORT_MODULES = (
    words,
    samples,
    search,
    history,
    dump,
    edits,
    crawl,
    leagues,
    estimates,
    stages,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}
