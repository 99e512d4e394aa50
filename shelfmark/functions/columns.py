"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_named(name: str) -> Column:
    """Reference a top-level column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def literal_map(mapping: Mapping[str, str]) -> Column:
    """Build a literal map column from a Python mapping."""
    return F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair))


def matching_condition_names(**conditions: Column) -> Column:
    """Return the names of the true conditions, in argument order. Used to list all of a row's validation errors."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once regardless of how often ``fn`` references it."""
    return F.transform(F.array(value), fn)[0]
