"""Every runnable job by name, for the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import inspect

from emporium.plans import checks, learning, models, reports, versions, warehouse

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    **{name: getattr(models, name) for name in models.ALL_MODELS},
    **{
        name: fn
        for module in (reports, checks, learning)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_")
    },
    "order_status_history": versions.order_status_history,
    "build_warehouse_models": warehouse.build_warehouse_models,
    "run_data_tests": warehouse.run_data_tests,
    "publish_documented_models": warehouse.publish_documented_models,
}
