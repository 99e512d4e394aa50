"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter

from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def _normalize_value(value):
    if isinstance(value, float):
        return repr(value) if not math.isfinite(value) else float(f"{value:.9f}")
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return frozenset((key, _normalize_value(item)) for key, item in value.items())
    return bytes(value) if isinstance(value, bytearray) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and their duplicate counts match, ignoring order and rounding floats to nine decimals."""
    actual, expected = (
        Counter(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus rows: {str(extra[:3])[:900]}\n{len(missing)} lacking rows: {str(missing[:3])[:900]}"
