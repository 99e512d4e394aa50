"""Resolve date expressions to dataset members: 'latest', a single member ID, or a 'start:end' range."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import (
    last_per_key,
    join_aggregate,
    union_all,
    with_columns_computed_once,
    with_preceding_aggregates,
)
from shelfmark.functions.columns import matching_condition_names
from shelfmark.functions.dates import (
    LATEST,
    DateRange,
    parse_expression,
    range_bounds,
    parse_stamp,
    format_stamp,
    parse_timestamp,
)
from shelfmark.model import ADDRESS_KEY, DATASET, MEMBER_KEY, OperatorResult
from shelfmark.workspace import materialize

EXPRESSION_KEY = [*DATASET, "dt_str"]
SELECTION_KEY = [*EXPRESSION_KEY, "file_format"]
SIZE_COLUMNS = ["member_count", "file_count", "total_bytes"]

_SERIES_KEY = [*DATASET, "file_format"]


def get_latest_members(members: DataFrame) -> DataFrame:
    """Return each dataset's most recently created member and the tie count, breaking ties by highest member ID."""
    per_date = members.groupBy(*DATASET, "created_date").agg(
        F.max("member_id").alias("member_id"),
        F.count_distinct("member_id").alias("tied_members"),
    )
    return last_per_key(per_date, DATASET, "created_date").select(
        *MEMBER_KEY, "created_date", "tied_members"
    )


def select_members(members: DataFrame, expression: str) -> DataFrame:
    """Return the distinct members matching the expression in each dataset."""
    if expression == LATEST:
        latest = F.max(F.struct("created_date", "member_id"))
        return members.groupBy(DATASET).agg(latest["member_id"].alias("member_id"))
    member_id = F.col("member_id")
    is_selected = (
        DateRange.parse(expression).contains(member_id)
        if ":" in expression
        else member_id == expression
    )
    return members.where(is_selected).select(MEMBER_KEY).distinct()


def build_pruning_predicate(expression: str) -> Column:
    """Build a ``member_id`` predicate that prunes partitions and row groups without excluding any selected member."""
    if expression == LATEST:
        return F.lit(True)
    if ":" not in expression:
        return F.col("member_id") == expression
    date_range = DateRange.parse(expression)
    exclusion_predicates = (
        f"(member_id < '{start}' or member_id >= '{end}')"
        for start, end in date_range.excluded_spans()
    )
    return F.expr(
        " and ".join(exclusion_predicates) or "true"
    ) & date_range.may_contain("member_id")


def select_members_in_ranges(members: DataFrame, ranges: Sequence[str]) -> DataFrame:
    """Return one row per range (``dt_str``) and member whose ``member_time`` falls within it, in a single pass."""
    date_ranges = {expression: DateRange.parse(expression) for expression in ranges}
    stamp = F.col("stamp")
    matching_ranges = matching_condition_names(
        **{
            expression: stamp.between(bounds.low, bounds.high)
            for expression, bounds in date_ranges.items()
        }
    )
    member_keys = members.select(MEMBER_KEY).distinct()
    timestamped = with_columns_computed_once(
        member_keys,
        stamp=parse_stamp("member_id"),
        member_time=parse_timestamp("member_id"),
    )
    return timestamped.select(
        F.explode(matching_ranges).alias("dt_str"), *MEMBER_KEY, "member_time"
    )


def describe_expressions(requests: DataFrame) -> DataFrame:
    """Add the expression kind and the normalised start and end times of each ``dt_str``."""
    parsed_columns = {
        "expression_kind": F.col("_parsed.kind"),
        "range_start": format_stamp("_parsed.start"),
        "range_end": format_stamp("_parsed.end"),
    }
    return _with_parsed_expression(requests).withColumns(parsed_columns).drop("_parsed")


def _with_parsed_expression(expressions: DataFrame) -> DataFrame:
    return with_columns_computed_once(
        expressions, _parsed=parse_expression(F.col("dt_str"))
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join on member rows, or on an aggregate of them, to be a shuffle sort-merge join.

    The planner estimates table size from the compressed files, even after a checkpoint. Member IDs compress so well
    that millions of members would fall under the broadcast threshold and be broadcast in full for every join.
    """
    return df.hint("merge")


def _resolve_single_members(expressions: DataFrame, members: DataFrame) -> DataFrame:
    """Resolve single-member expressions (an explicit ID or 'latest') to their ``member_id``."""
    member_id = F.col("member_id")
    selectable_by_id = (
        members.where((member_id != LATEST) & ~member_id.contains(":"))
        .select(MEMBER_KEY)
        .distinct()
    )
    member_lookups = [
        selectable_by_id.withColumn("dt_str", member_id),
        select_members(members, LATEST).withColumn("dt_str", F.lit(LATEST)),
    ]
    return expressions.join(
        _force_shuffle_join(union_all(member_lookups)), EXPRESSION_KEY
    )


def _extract_ranges(expressions: DataFrame) -> DataFrame:
    low, high = range_bounds(F.col("_parsed.start"), F.col("_parsed.end"))
    parsed = _with_parsed_expression(
        expressions.where(F.col("dt_str").contains(":"))
    ).where(F.col("_parsed.kind") == "range")
    return (
        parsed.withColumns({"low": low, "high": high})
        .where("low <= high")
        .drop("_parsed")
    )


def _with_member_timestamp(members: DataFrame) -> DataFrame:
    member_keys = _force_shuffle_join(members.select(MEMBER_KEY).distinct())
    return member_keys.withColumn(
        "stamp", F.coalesce(parse_stamp("member_id"), F.lit(""))
    )


def _materialize_with_day(df: DataFrame) -> DataFrame:
    """Materialize member rows and add ``stamp`` and ``day``, both empty strings if the member has no timestamp."""
    timestamped = df.withColumn(
        "stamp", F.coalesce(parse_stamp("member_id"), F.lit(""))
    )
    return _force_shuffle_join(materialize(timestamped)).withColumn(
        "day", F.substring("stamp", 1, 8)
    )


def _join_overlapping_days(
    expressions: DataFrame,
    dated_members: DataFrame,
    series_key: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Join each range to the days it overlaps in its series, with daily ``first``/``last`` timestamps and aggregates.

    Binning by day avoids comparing every request against every member of a heavily requested dataset.
    """
    days = dated_members.groupBy(*series_key, "day").agg(
        F.min("stamp").alias("first"), F.max("stamp").alias("last"), *aggregates
    )
    return join_aggregate(
        _extract_ranges(expressions), days, series_key, "inner"
    ).where("low <= last and first <= high")


def _expand_days_to_members(
    days: DataFrame, dated_members: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    return days.join(dated_members, [*series_key, "day"]).where(
        "stamp between low and high"
    )


def resolve_requests(
    requests: DataFrame, members: DataFrame, among: DataFrame | None = None
) -> OperatorResult:
    """Return one row per request (request_id, dataset, dt_str) and matching member, plus the unmatched requests.

    Unmatched requests are found without fully expanding any range. If ``among`` is given, ranges match only those members.
    """
    requests = materialize(requests)
    dated_members = _materialize_with_day(
        (among or members).select(MEMBER_KEY).distinct()
    )
    single_matches = _resolve_single_members(requests, members)
    days = _join_overlapping_days(requests, dated_members, DATASET)
    selected = union_all(
        [single_matches, _expand_days_to_members(days, dated_members, DATASET)]
    ).select(*requests.columns, "member_id")

    contains_first_or_last = F.expr("low <= first or last <= high")
    matches = [
        single_matches,
        days.where(contains_first_or_last),
        _expand_days_to_members(
            days.where(~contains_first_or_last), dated_members, DATASET
        ),
    ]
    # Most requests match, so both sides of the anti join have similar row counts. Use a sort-merge join.
    matched_ids = union_all(matches).select("request_id").distinct().hint("merge")
    unmatched = requests.join(matched_ids, "request_id", "left_anti")
    return OperatorResult(selected, unmatched.withColumn("reason", F.lit("no_members")))


def summarise_selections(
    selections: DataFrame,
    members: DataFrame,
    metrics: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate the per-address metrics of listed members for each non-empty (dataset, dt_str, file_format) selection.

    ``agg_funcs`` maps each column to a function that can re-aggregate its own partial results, such as sum or max.
    Ranges use daily aggregates for fully covered days and individual members only for the two boundary days.
    """
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    dated_metrics = _materialize_with_day(metrics.groupBy(ADDRESS_KEY).agg(*aggregates))
    days = _join_overlapping_days(selections, dated_metrics, _SERIES_KEY, *aggregates)
    is_fully_covered = F.expr("low <= first and last <= high")
    partial_aggregates = [
        _resolve_single_members(selections, members).join(dated_metrics, ADDRESS_KEY),
        days.where(is_fully_covered),
        _expand_days_to_members(
            days.where(~is_fully_covered).drop(*agg_funcs), dated_metrics, _SERIES_KEY
        ),
    ]
    return union_all(partial_aggregates).groupBy(SELECTION_KEY).agg(*aggregates)


def get_selected_addresses(selections: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct addresses matched by any (dataset, dt_str, file_format) selection.

    A sweep line avoids expanding each overlapping range: a member matches if any range is open at its timestamp.
    """
    ranges = _extract_ranges(selections)
    member_events = join_aggregate(
        _with_member_timestamp(members),
        ranges.select(_SERIES_KEY).distinct(),
        DATASET,
        "inner",
    )
    events = union_all(
        [member_events, ranges.selectExpr(*_SERIES_KEY, "low as stamp", "high")]
    )
    # Range starts have a null member_id, so they sort before members with the same timestamp.
    with_range_end = with_preceding_aggregates(
        events, _SERIES_KEY, ["stamp", "member_id"], F.max, open_until=F.col("high")
    )
    in_range = with_range_end.where("member_id is not null and stamp <= open_until")
    return (
        union_all([_resolve_single_members(selections, members), in_range])
        .select(ADDRESS_KEY)
        .distinct()
    )


def compute_selection_sizes(
    selections: DataFrame, members: DataFrame, files: DataFrame
) -> DataFrame:
    """Count the members, files and bytes of each distinct, non-empty (dataset, dt_str, file_format) selection.

    A range's size is the difference between two running totals, which avoids expanding it into its members.
    """
    address_sizes = files.groupBy(ADDRESS_KEY).agg(
        F.count("*").alias("file_count"),
        F.sum(F.length("file_bytes")).alias("total_bytes"),
    )

    def with_size_columns(addresses: DataFrame) -> DataFrame:
        joined = join_aggregate(
            addresses, _force_shuffle_join(address_sizes), ADDRESS_KEY
        )
        return joined.withColumn("member_count", F.lit(1).cast("bigint")).fillna(
            0, SIZE_COLUMNS
        )

    ranges = _extract_ranges(selections)
    member_events = with_size_columns(
        join_aggregate(
            _with_member_timestamp(members),
            ranges.select(_SERIES_KEY).distinct(),
            DATASET,
            "inner",
        )
    )
    # On timestamp ties, range starts sort before members and range ends after them, making both bounds inclusive.
    boundary_events = ranges.selectExpr(
        *_SERIES_KEY, "dt_str", "stack(2, low, -1, high, 1) as (stamp, side)"
    )
    events = materialize(
        union_all(
            [
                member_events.drop("member_id").withColumn("side", F.lit(0)),
                boundary_events,
            ]
        )
    )
    running_totals = with_preceding_aggregates(
        events,
        _SERIES_KEY,
        ["stamp", "side"],
        F.sum,
        **{name: F.col(name) for name in SIZE_COLUMNS},
    )
    range_sizes = (
        running_totals.where("side != 0")
        .groupBy(*_SERIES_KEY, "dt_str")
        .agg(*(F.sum(F.col("side") * F.col(name)).alias(name) for name in SIZE_COLUMNS))
        .where("member_count > 0")
    )
    return union_all(
        [
            with_size_columns(_resolve_single_members(selections, members)).drop(
                "member_id"
            ),
            range_sizes,
        ]
    )
