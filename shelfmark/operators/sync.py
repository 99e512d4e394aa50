"""Sync a local file tree with the platform, transferring files whose content tokens differ. Never deletes files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.frames import last_per_key, join_aggregate, union_all
from shelfmark.functions.names import DownloadLayout, local_path
from shelfmark.model import ADDRESS_KEY, DATASET
from shelfmark.operators.downloads import write_verified_files
from shelfmark.operators.integrity import fetch_verified
from shelfmark.operators.trees import (
    hash_files,
    filter_standard_files,
    compute_content_token,
)
from shelfmark.operators.uploads import (
    resolve_file_addresses,
    resolve_address_conflicts,
)
from shelfmark.workspace import materialize


def local_state(files: DataFrame) -> DataFrame:
    """Return the address and ``token`` of every local file with a standard name."""
    return hash_files(filter_standard_files(files), "file_path", *ADDRESS_KEY)


def plan_sync_upload(
    files: DataFrame, remote: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Build an upload plan, including ``remote_token``, for local files that are missing or differ on the platform.

    Files that cannot be uploaded stay in the plan with their ``reason``.
    """
    remote_tokens = remote.select(*ADDRESS_KEY, F.col("token").alias("remote_token"))
    compared = join_aggregate(
        resolve_file_addresses(files, datasets), remote_tokens, ADDRESS_KEY
    )
    return resolve_address_conflicts(
        compared.where("reason is not null or (token = remote_token) is not true")
    )


def get_upload_candidates_by_scan(states: DataFrame, remote: DataFrame) -> DataFrame:
    """Select one candidate per scan and address from ``states`` (scan_no, file_path, token) and add ``is_upload``.

    The platform starts as ``remote`` and holds a scan's candidates after that scan, so each candidate is compared with
    the previous one. Each address's window partition has one row per scan.
    """
    files = filter_standard_files(states.select("scan_no", "file_path", "token"))
    candidates = last_per_key(files, ["scan_no", *ADDRESS_KEY], "file_path")
    previous_token = F.lag("token").over(
        Window.partitionBy(ADDRESS_KEY).orderBy(F.asc_nulls_first("scan_no"))
    )
    history = union_all([candidates, remote.select(*ADDRESS_KEY, "token")])
    return history.withColumn(
        "is_upload", ~F.col("token").eqNullSafe(previous_token)
    ).dropna(subset="scan_no")


def find_out_of_sync(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Return remote addresses that have no local file with the same token. A null token is always out of sync."""
    join_key = [*ADDRESS_KEY, "token"]
    return remote.join(local.select(join_key).distinct(), join_key, "left_anti").select(
        ADDRESS_KEY
    )


def get_main_files(files: DataFrame) -> DataFrame:
    """Return the main files with a ``precedence`` that ranks the lowest ``file_id`` at each address highest."""
    return files.where("file_name = file_format").withColumn(
        "precedence", F.bitwise_not("file_id")
    )


def with_revisions(files: DataFrame, revisions: DataFrame) -> DataFrame:
    """Union main files with their revisions. The latest revision by ``feed_no`` takes precedence, else the last file.

    Revisions are assigned file IDs above the highest existing file ID.
    """
    max_file_id = files.agg(F.max("file_id")).first()[0]
    min_revision_id = revisions.agg(F.min("revision_id")).first()[0]
    file_id = F.col("revision_id") + ((max_file_id or 0) + 1 - (min_revision_id or 0))
    versions = union_all(
        [get_main_files(files), revisions.withColumn("file_id", file_id)]
    )
    return versions.withColumn("precedence", F.struct("feed_no", "file_id"))


def fetch_main_files(
    addresses: DataFrame,
    remote_files: DataFrame,
    folder: str,
    layout: DownloadLayout = DownloadLayout.NESTED,
) -> DataFrame:
    """Download each address's highest-precedence file, reporting 'written' (with ``token``), 'failed' or 'not_found'.

    Checksums are required for every delivery channel, since an unverified copy would be flagged as out of sync again.
    """
    selected_ids = remote_files.groupBy(ADDRESS_KEY).agg(
        F.max_by("file_id", "precedence").alias("file_id")
    )
    targets = materialize(
        addresses.join(selected_ids, ADDRESS_KEY, "left").withColumn(
            "target_path", local_path(layout)
        )
    )
    verified = fetch_verified(targets.dropna(subset="file_id"), remote_files, None)
    fetched = write_verified_files(
        verified.withColumn("token", compute_content_token(verified)),
        folder,
        F.col("file_id"),
        "written",
    )
    fetched = fetched.withColumn(
        "token", F.when(F.col("outcome") == "written", F.col("token"))
    )
    return union_all(
        [
            fetched,
            targets.where("file_id is null").withColumn("outcome", F.lit("not_found")),
        ]
    )


def audit_sync_status(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Count the addresses per dataset that are in sync, different, local-only or remote-only."""
    combined = union_all(
        [
            local.select(*ADDRESS_KEY, "token", F.lit(True).alias("is_local")),
            remote.select(
                *ADDRESS_KEY,
                F.coalesce("token", F.lit("")).alias("token"),
                F.lit(False).alias("is_local")
            ),
        ]
    )
    state = (
        F.when(F.bool_and("is_local"), "only_local")
        .when(~F.bool_or("is_local"), "only_remote")
        .when(F.min("token") == F.max("token"), "in_step")
        .otherwise("differing")
    )
    state_names = ("in_step", "differing", "only_local", "only_remote")
    addresses = combined.groupBy(ADDRESS_KEY).agg(state.alias("state"))
    return addresses.groupBy(DATASET).agg(
        *(F.count_if(F.col("state") == name).alias(name) for name in state_names)
    )
