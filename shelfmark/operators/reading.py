"""Read datasets: check the subscription, select members and files, then fetch their rows or verified files.

File selection uses only metadata columns, so only the selected files are fetched and hashed.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import fetch_by_ids, join_aggregate, union_all
from shelfmark.functions.filters import Filters, filter_and_select
from shelfmark.functions.names import (
    KNOWN_FORMATS,
    RAW,
    TABULAR_FORMATS,
    is_servable_format,
)
from shelfmark.model import (
    ADDRESS_KEY,
    DATASET,
    FILE_COLUMNS,
    MEMBER_KEY,
    OperatorResult,
)
from shelfmark.operators.integrity import fetch_verified
from shelfmark.operators.members import build_pruning_predicate, select_members
from shelfmark.sources.distributions import ReadOptions, parse_files_positional
from shelfmark.workspace import run_concurrently, stage

SUBSCRIBED = "Subscribed"
SAMPLE_MEMBER = "sample"
ALL_FORMATS = "*"


class FileReadResult(NamedTuple):
    """Rows read from served files, plus the datasets, files and records rejected at each step."""

    rows: DataFrame
    refused_datasets: DataFrame
    failed_files: DataFrame
    rejected: DataFrame


class AddressReadResult(NamedTuple):
    """Rows with positional values from the verified files (``sound``), plus failed files and rejected records."""

    rows: DataFrame
    sound: DataFrame
    failed_files: DataFrame
    rejected: DataFrame


def subscribed(datasets: DataFrame) -> DataFrame:
    """Return the keys of the subscribed datasets."""
    return datasets.where(F.col("status") == SUBSCRIBED).select(DATASET)


def select_subscribed_members(
    datasets: DataFrame, members: DataFrame, expression: str
) -> OperatorResult:
    """Return the matching members of subscribed datasets, plus the datasets that are unsubscribed or have no match."""
    selected_members = stage(
        select_members(members, expression).join(
            subscribed(datasets), DATASET, "left_semi"
        )
    )
    reason = F.when(F.col("status") == SUBSCRIBED, "no_members").otherwise(
        "not_subscribed"
    )
    matched_datasets = selected_members.select(DATASET).distinct()
    return OperatorResult(
        selected_members,
        datasets.join(matched_datasets, DATASET, "left_anti").select(
            *DATASET, reason.alias("reason")
        ),
    )


def read_member_rows(
    rows: DataFrame,
    selected_members: DataFrame,
    expression: str,
    columns: Sequence[str] | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Read the selected members' rows, pushing the filters, column projection and date range down to the scan."""
    scanned = filter_and_select(
        rows.where(build_pruning_predicate(expression)),
        columns,
        filters,
        keep=MEMBER_KEY,
    )
    # As in ``join_aggregate``, a struct join key lets Spark split a skewed member. The plain member_id enables dynamic
    # partition pruning, which requires a filter on the other side of the join; the one here matches every member.
    dataset_struct = F.struct(*DATASET)
    member_id = F.col("member_id")
    member_keys = selected_members.where(member_id >= "").select(
        dataset_struct.alias("_dataset"), member_id.alias("_member")
    )
    return scanned.join(
        member_keys,
        (dataset_struct == F.col("_dataset")) & (member_id == F.col("_member")),
        "left_semi",
    )


def select_member_files(
    files: DataFrame,
    selected_members: DataFrame,
    file_format: str | None,
    file_names: Sequence[str] | None = None,
) -> OperatorResult:
    """Return file metadata for the selected members, plus the datasets with selected members but no matching files.

    ``file_format`` is a format, ``ALL_FORMATS``, or ``None`` to use each dataset's only format. Rejection reasons are
    'no_distributions', 'format_unavailable', 'format_ambiguous' and 'no_files' (the dataset has the format, but the
    selected members have no matching files).
    """
    if file_format not in (None, ALL_FORMATS, RAW, *KNOWN_FORMATS):
        raise ValueError(f"{file_format!r} is no known file format.")
    file_metadata = files.select(FILE_COLUMNS)
    format_col = F.col("file_format")
    has_format = (
        is_servable_format(format_col)
        if file_format in (None, ALL_FORMATS)
        else format_col == file_format
    )
    is_ambiguous = F.lit(file_format is None) & (F.min(format_col) != F.max(format_col))
    reason = F.when(is_ambiguous, "format_ambiguous").when(
        F.bool_or(has_format), "no_files"
    )
    reasons = file_metadata.groupBy(DATASET).agg(
        reason.otherwise("format_unavailable").alias("reason")
    )

    candidates = file_metadata.where(has_format)
    if file_names is not None:
        candidates = candidates.where(F.col("file_name").isin(list(file_names)))
    if file_format is None:
        candidates = join_aggregate(
            candidates,
            reasons.where("reason = 'format_ambiguous'"),
            DATASET,
            "left_anti",
        )
    selected_files = join_aggregate(
        candidates, selected_members, MEMBER_KEY, "left_semi"
    )
    unmatched = (
        selected_members.select(DATASET)
        .distinct()
        .join(selected_files.select(DATASET).distinct(), DATASET, "left_anti")
    )
    return OperatorResult(
        selected_files,
        unmatched.join(reasons, DATASET, "left").fillna({"reason": "no_distributions"}),
    )


def verify_selected_files(
    selected_files: DataFrame,
    files: DataFrame,
    datasets: DataFrame,
    group_key: Sequence[str] = DATASET,
) -> OperatorResult:
    """Return the selected files of each group in which every file passes verification, plus the failed files.

    Reads are all-or-nothing per group, because silently dropping rows would make partial data look complete.
    """
    verification_results = stage(
        fetch_verified(selected_files, files, datasets).select(
            *selected_files.columns, "verdict", "passed"
        )
    )
    failed_files = verification_results.where("not passed").select(
        "file_id", *ADDRESS_KEY, F.col("verdict").alias("reason")
    )
    verified_files = join_aggregate(
        verification_results.select(selected_files.columns),
        failed_files.select(*group_key).distinct(),
        group_key,
        "left_anti",
    )
    return OperatorResult(stage(verified_files), failed_files)


def with_file_contents(
    selected_files: DataFrame, files: DataFrame, file_format: str
) -> DataFrame:
    """Filter a staged file selection to the given format and add ``file_bytes``."""
    has_format = F.col("file_format") == file_format
    return fetch_by_ids(
        files.where(has_format).select("file_id", "file_bytes"),
        selected_files.where(has_format),
        "file_id",
    )


def read_addresses(
    selected_files: DataFrame,
    files: DataFrame,
    datasets: DataFrame,
    options: ReadOptions,
) -> AddressReadResult:
    """Verify the selected files and parse those in tabular formats, treating each address independently."""
    verified_files, failed_files = verify_selected_files(
        selected_files, files, datasets, ADDRESS_KEY
    )

    def parse_format(file_format: str) -> OperatorResult:
        return parse_files_positional(
            with_file_contents(verified_files, files, file_format),
            file_format,
            options,
            ADDRESS_KEY,
        )

    rows, rejected = zip(
        *run_concurrently(
            files.sparkSession,
            [partial(parse_format, name) for name in TABULAR_FORMATS],
        )
    )
    column_renames = dict.fromkeys(["line_no", "row_no"], "record_no")
    rows = union_all(df.withColumnsRenamed(column_renames) for df in reversed(rows))
    return AddressReadResult(rows, verified_files, failed_files, union_all(rejected))


def get_files_by_address(files: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each file at the given addresses once, with its contents unmodified."""
    return join_aggregate(
        files,
        stage(addresses.select(ADDRESS_KEY).dropna().distinct()),
        ADDRESS_KEY,
        "left_semi",
    ).select(
        *FILE_COLUMNS,
        F.length("file_bytes").cast("bigint").alias("size_bytes"),
        "file_bytes",
    )
