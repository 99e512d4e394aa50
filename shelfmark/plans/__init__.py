"""Predefined jobs that run over a whole catalog, with one package per domain.

Each job is a function that takes a Spark session and the catalog's table directory and returns a DataFrame. Any
other options are keyword arguments with defaults. Jobs that also write tables, reports or files accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A .sql file next to a job holds
the equivalent DuckDB query and is used to test it.
"""

import datetime as dt
import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# Default business date that jobs record on their output.
BUSINESS_DATE = dt.date(2025, 7, 1)

# Local directory trees: the platform mirror and the directories pending upload.
MIRROR, OUTBOX = "mirror", "outbox"

# Columns common to the files of most datasets.
QUOTE_SCHEMA = "instrument string, as_of date, price double, volume bigint, currency string, note string"
QUOTE_COLUMNS = ("instrument", "as_of", "price", "volume")


def find_jobs() -> dict[str, Job]:
    """Return the public functions of all ``jobs`` modules, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{package.name}.jobs")
        for package in pkgutil.iter_modules(__path__)
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def get_job_sql(job: Job) -> str | None:
    """Return the reference SQL for a job run with default arguments, or ``None`` if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
