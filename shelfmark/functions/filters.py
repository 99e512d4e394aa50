"""Row filters in disjunctive normal form (DNF).

``[(column, operator, value), ...]`` is an AND of conditions, and a list of such lists is an OR of ANDs.
"""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from shelfmark.functions.columns import column_named

Condition = tuple[str, str, Any]
Filters = Sequence[Condition] | Sequence[Sequence[Condition]]

_COMPARISONS = {
    "=": operator.eq,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def to_conjunctions(filters: Filters | None) -> Sequence[Sequence[Condition]]:
    """Normalize filters to a list of AND groups, of which a row must match at least one. No filters gives []."""
    groups = (
        [filters]
        if filters and filters[0] and isinstance(filters[0][0], str)
        else filters or []
    )
    if not all(groups):
        raise ValueError("A group of conditions must not be empty.")
    return groups


def to_predicate(
    filters: Filters | None,
    schema: StructType,
    get_column: Callable[[str], Column] = column_named,
) -> Column:
    """Build a predicate from comparisons that can be pushed down to Parquet scans.

    Null satisfies only 'not in'. NaN satisfies only '!=' and 'not in', although Spark sorts it above every number.
    """
    if not filters:
        return F.lit(True)
    groups = (
        [_build_condition(schema, get_column, *cond) for cond in group]
        for group in to_conjunctions(filters)
    )
    return reduce(operator.or_, (reduce(operator.and_, group) for group in groups))


def may_match_range(op: str, value: Any, min_value: Any, max_value: Any) -> bool:
    """Check whether any value in [min_value, max_value] could satisfy a condition. Returns true if undetermined."""
    if op == "in":
        return any(may_match_range("=", item, min_value, max_value) for item in value)
    if {type(value), type(min_value)} == {int, float}:
        value, min_value, max_value = float(value), float(min_value), float(max_value)
    if type(value) is not type(min_value) or op in ("!=", "not in"):
        return True
    is_below = value < min_value
    is_above = value > max_value
    return not (
        is_below if "<" in op else is_above if ">" in op else is_below or is_above
    )


def _build_condition(
    schema: StructType, get_column: Callable, name: str, op: str, value: Any
) -> Column:
    if name not in schema.names:
        raise ValueError(f"Cannot filter on {name!r}: the columns are {schema.names}.")
    column = get_column(name)
    if op in ("in", "not in"):
        if isinstance(value, (str, bytes)):
            raise ValueError(f"{op!r} needs a collection of values, not {value!r}.")
        is_in_list = column.isin(
            [item for item in value if item is not None and not _is_nan(item)]
        )
        return is_in_list if op == "in" else column.isNull() | ~is_in_list
    if op not in _COMPARISONS:
        raise ValueError(f"Unknown filter operator {op!r}.")
    if _is_nan(value):
        return column.isNotNull() if op == "!=" else F.lit(False)
    predicate = _COMPARISONS[op](column, F.lit(value))
    if op in (">", ">=") and isinstance(schema[name].dataType, (DoubleType, FloatType)):
        return predicate & (column <= math.inf)
    return predicate


def _is_nan(value: Any) -> bool:
    return isinstance(value, float) and math.isnan(value)


def filter_and_select(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    filters: Filters | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Filter, then select ``keep`` and ``columns``. A filter may therefore use a column that is not returned."""
    filtered_df = df.where(to_predicate(filters, df.schema)) if filters else df
    if columns is None:
        return filtered_df
    return filtered_df.select(*map(column_named, dict.fromkeys([*keep, *columns])))
