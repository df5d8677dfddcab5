"""Report registry. Each report is a function that takes a SparkSession and a folder of Parquet exports."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import queries as analytics
from kerbline.assistant import queries as assistant
from kerbline.learning import queries as learning
from kerbline.plans import queries as plans
from kerbline.quality import queries as quality
from kerbline.search import queries as search

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, search, analytics, quality, assistant, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
