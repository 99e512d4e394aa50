"""Track the state of a local file tree: scans, addresses parsed from file names, content tokens and changes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.frames import union_all, with_columns_computed_once
from shelfmark.functions.checksums import token
from shelfmark.functions.names import (
    base_name,
    parse_lenient_address,
    sanitize_file_name,
    parse_standard_address,
)
from shelfmark.model import DATASET
from shelfmark.workspace import stage

STATE_SCHEMA = "file_path string, mtime timestamp, token string"
SCANNED_FILE_KEY = ["scan_no", "file_path"]

# Adds file contents to a DataFrame of paths, so that only the required files are opened.
Loader = Callable[[DataFrame], DataFrame]

_FILE_VERSION_KEY = ["file_path", "mtime"]


def list_scan_numbers(scans: DataFrame) -> list[int]:
    """Return the distinct scan numbers in ascending order."""
    return scans.agg(F.sort_array(F.collect_set("scan_no"))).first()[0]


def get_scan(
    scans: DataFrame, scan_no: int | None, tree_name: str | None = None
) -> DataFrame:
    """Return the files of one scan, optionally filtered by tree. The result is empty if ``scan_no`` is ``None``."""
    files = scans.where(F.col("scan_no") == scan_no).drop("scan_no")
    return (
        files
        if tree_name is None
        else files.where(F.col("tree_name") == tree_name).drop("tree_name")
    )


def get_latest_scan(scans: DataFrame, tree_name: str | None = None) -> DataFrame:
    """Return the files with the highest ``scan_no``, resolved eagerly so all steps of a job see the same scan."""
    return get_scan(scans, scans.agg(F.max("scan_no")).first()[0], tree_name)


def with_address(files: DataFrame) -> DataFrame:
    """Add the address columns parsed from the file name. They are null for non-standard names."""
    parsed = with_columns_computed_once(
        files, _address=parse_standard_address(base_name("file_path"))
    )
    return parsed.select(*files.columns, "_address.*")


def filter_standard_files(files: DataFrame) -> DataFrame:
    """Return the files that have a standard name, with their address columns."""
    return with_address(files).where(F.col("dataset_id").isNotNull())


def compute_content_token(files: DataFrame) -> Column:
    """Return each file's content token, or null if it has no content."""
    bytes_token = token(F.col("file_bytes"))
    return (
        F.coalesce("large_file.token", bytes_token)
        if "large_file" in files.columns
        else bytes_token
    )


def hash_files(files: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and the ``token`` of each file. Deduplication runs after hashing, when the rows are small."""
    return files.select(
        *columns, compute_content_token(files).alias("token")
    ).distinct()


def validate_file_names(files: DataFrame) -> DataFrame:
    """Check that each distinct path's file name is a three-part address, returning the parts and a sanitized name."""
    name = base_name("file_path")
    return with_columns_computed_once(
        files.select("file_path").distinct(), address=parse_lenient_address(name)
    ).select(
        "file_path",
        F.col("address").isNotNull().alias("is_valid"),
        "address.dataset_id",
        "address.catalog_id",
        "address.member_id",
        F.col("address.file_format").alias("extension"),
        sanitize_file_name(name).alias("clean_name"),
    )


def refresh_state(
    files: DataFrame, previous: DataFrame, loader: Loader | None = None
) -> DataFrame:
    """Return (file_path, mtime, rehashed, token) for a tree, hashing only new files and those whose mtime changed."""
    return track_tokens(
        files.withColumn("scan_no", F.lit(1)), [1], previous, loader
    ).drop("scan_no")


def track_tokens(
    scans: DataFrame,
    scan_numbers: list[int],
    previous: DataFrame,
    loader: Loader | None = None,
) -> DataFrame:
    """Compute ``refresh_state`` for successive scans in one batch, starting from the ``previous`` state.

    Each path's window partition has one row per scan. Without ``loader``, contents are read from ``scans``. An
    unreadable file is excluded from its scan, so it counts as new in the next one.
    """
    scan_index = F.col("turn")
    window = Window.partitionBy("file_path").orderBy("turn")
    scanned_files = scans.select("scan_no", *_FILE_VERSION_KEY).distinct()
    versions = union_all(
        [
            previous.select(
                *_FILE_VERSION_KEY,
                F.col("token").alias("known_token"),
                F.lit(0).alias("turn")
            ),
            scanned_files.withColumn(
                "turn", F.array_position(F.lit(scan_numbers), F.col("scan_no"))
            ),
        ]
    )
    is_unchanged = (F.lag(scan_index).over(window) == scan_index - 1) & (
        F.lag("mtime").over(window) == F.col("mtime")
    )
    flagged = stage(
        versions.withColumn(
            "rehashed", (scan_index > 0) & ~is_unchanged.eqNullSafe(True)
        )
    )

    changed = flagged.where("rehashed").select(SCANNED_FILE_KEY)
    contents = (
        loader(changed)
        if loader
        else scans.join(changed, SCANNED_FILE_KEY, "left_semi")
    )
    return (
        flagged.join(hash_files(contents, *SCANNED_FILE_KEY), SCANNED_FILE_KEY, "left")
        .where("not rehashed or token is not null")
        .withColumn(
            "token",
            F.last(F.coalesce("token", "known_token"), ignorenulls=True).over(window),
        )
        .where(scan_index > 0)
        .select("scan_no", *_FILE_VERSION_KEY, "rehashed", "token")
    )


def has_changed(files: DataFrame, previous: DataFrame) -> bool:
    """Return whether any file was added, removed or modified since the previous state."""
    new = files.select(_FILE_VERSION_KEY)
    old = previous.select(_FILE_VERSION_KEY)
    return not new.subtract(old).union(old.subtract(new)).isEmpty()


def detect_changes(scans: DataFrame, tree_name: str) -> DataFrame:
    """Count the tree's files added, removed or modified since the previous scan, per scan and dataset.

    Each file is emitted for its own scan and, as the previous state, for the next one. File contents are not read.
    """
    scan_numbers = scans.agg(F.sort_array(F.collect_set("scan_no"))).scalar()
    stack_expr = (
        "stack(2, scan_no, mtime, null, next_no, null, mtime) as (scan_no, new, old)"
    )
    compared = (
        filter_standard_files(
            scans.where(F.col("tree_name") == tree_name).select(
                "scan_no", *_FILE_VERSION_KEY
            )
        )
        .withColumn(
            "next_no",
            F.get(
                scan_numbers,
                F.array_position(scan_numbers, F.col("scan_no")).cast("int"),
            ),
        )
        .selectExpr(*DATASET, "file_path", stack_expr)
        .where(F.col("scan_no").isNotNull())
        .groupBy("scan_no", *DATASET, "file_path")
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
    )
    new_mtime, old_mtime = F.col("new"), F.col("old")
    return compared.groupBy("scan_no", *DATASET).agg(
        F.count_if(old_mtime.isNull()).alias("files_added"),
        F.count_if(new_mtime.isNull()).alias("files_removed"),
        F.count_if(new_mtime != old_mtime).alias("files_modified"),
        F.bool_or(~new_mtime.eqNullSafe(old_mtime)).alias("has_changed"),
    )
