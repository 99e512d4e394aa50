"""Compute a job's expected results without Spark, using its SQL in DuckDB or its brute-force implementation."""

import importlib
from functools import cache

import duckdb

from shelfmark.plans import get_job_sql
from shelfmark.sources.tables import TABLE_SCHEMAS
from tests.brute_force import rules

load_tables = cache(rules.Tables)


def run_duckdb_query(query, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.execute(query).fetchall()


def iter_expected_results(job, data_dir):
    """Yield the expected rows from each reference implementation available for the job."""
    module_name = job.__module__.split(".")[-2]
    if brute_force := getattr(
        importlib.import_module(f"tests.brute_force.{module_name}"), job.__name__, None
    ):
        yield list(brute_force(load_tables(data_dir)))
    if query := get_job_sql(job):
        yield run_duckdb_query(query, data_dir)


def get_expected_rows(job, data_dir):
    return next(iter_expected_results(job, data_dir))
