"""Registry of the jobs and reports that can be run by name against a data folder."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillsight.loading import queries as loading
from tillsight.quality import queries as quality
from tillsight.reports import queries as reports
from tillsight.risk import queries as risk
from tillsight.streaming import queries as streaming

Queries = dict[str, Callable[..., DataFrame]]


def public_functions(*modules: ModuleType) -> Queries:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = public_functions(loading, quality, reports, risk, streaming)
