"""Jobs for file name validation, checksums and change detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.catalog import Catalog
from shelfmark.frames import repartition_small_scan
from shelfmark.model import ADDRESS_KEY
from shelfmark.operators import integrity, trees
from shelfmark.plans import MIRROR
from shelfmark.sinks.tables import Output


def check_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate file names from all mirror scans against the naming convention, and parse and sanitise them."""
    return trees.validate_file_names(
        Catalog(spark, data_dir)
        .table("local_files")
        .where(F.col("tree_name") == MIRROR)
    )


def _load_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return trees.get_latest_scan(Catalog(spark, data_dir).table("local_files")).select(
        "tree_name", "file_path", "file_bytes"
    )


def multipart_chunk_digests(
    spark: SparkSession, data_dir: str, *, chunk_bytes: int = 4096
) -> DataFrame:
    """Split each local file into multipart upload chunks, and compute the per-chunk and overall digests."""
    return integrity.compute_chunk_digests(
        _load_current_files(spark, data_dir), chunk_bytes
    )


def file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six supported checksums for each local file, in single-part and multipart form."""
    return integrity.compute_all_digests(
        repartition_small_scan(_load_current_files(spark, data_dir), "file_path")
    )


def verify_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify distribution file checksums. Save valid and exempt files with their contents, and report the rest."""
    files, datasets = Catalog(spark, data_dir).tables("distribution_files", "datasets")
    output = Output(spark, output_dir)
    checksum_results = output.table("checksum_verdicts").write(
        integrity.verify(files, datasets)
    )
    failed = checksum_results.where("not passed").select(
        "file_id", *ADDRESS_KEY, "file_name", "verdict"
    )
    output.save(
        verified_files=files.join(failed, "file_id", "left_anti"), rejected_files=failed
    )
    return checksum_results.select("file_id", "verdict", "computed_checksum")


def incremental_local_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the mirror state from the previous scan, hashing only new files and those with a changed mtime."""
    scans = Catalog(spark, data_dir).table("local_files")
    previous_scan_no, latest_scan_no = [None, None, *trees.list_scan_numbers(scans)][
        -2:
    ]
    previous_state = trees.hash_files(
        trees.get_scan(scans, previous_scan_no, MIRROR), "file_path", "mtime"
    )
    state = trees.refresh_state(
        trees.filter_standard_files(trees.get_scan(scans, latest_scan_no, MIRROR)),
        previous_state,
    )
    return Output(spark, output_dir).table("local_state").write(state)


def tree_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to mirrored files per scan and dataset, so that no-op syncs can be skipped."""
    return trees.detect_changes(Catalog(spark, data_dir).table("local_files"), MIRROR)
