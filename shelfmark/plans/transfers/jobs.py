"""Download, upload, publish and sync jobs.

Upload jobs read the latest scan of a local tree, or the files under ``folder`` if provided. They write through
``Catalog(spark, data_dir, write_to=output_dir)``, so the catalog is updated in place if both directories are the same.
"""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.catalog import Catalog, Datasets
from shelfmark.frames import join_aggregate, union_all
from shelfmark.functions.checksums import format_digest_header
from shelfmark.functions.names import (
    TABULAR_FORMATS,
    DownloadLayout,
    is_servable_format,
)
from shelfmark.model import ADDRESS_KEY, DATASET, FILE_COLUMNS, MEMBER_KEY
from shelfmark.operators import downloads, sync, upload_checks, uploads
from shelfmark.operators.products import filter_by_products
from shelfmark.operators.reading import ALL_FORMATS, read_addresses, subscribed
from shelfmark.operators.trees import get_latest_scan
from shelfmark.operators.uploads import ValidityPeriod
from shelfmark.plans import BUSINESS_DATE, MIRROR, OUTBOX, QUOTE_COLUMNS, QUOTE_SCHEMA
from shelfmark.sinks.exports import EXPORT_FORMATS, export, nullify_non_finite
from shelfmark.sinks.tables import Output
from shelfmark.sources.distributions import ReadOptions
from shelfmark.sources.folders import (
    list_folder,
    read_folder,
    snapshot_folder,
    with_contents,
)
from shelfmark.sources.scans import scan_files
from shelfmark.streaming.batches import await_all
from shelfmark.streaming.sync import ContinuousUpload, SnapshotDownload
from shelfmark.workspace import run_concurrently, stage

FIRST_QUARTER_DATE_RANGE = "20250101:20250331"

# Subfolder of the output folder that downloads are written to.
DOWNLOAD_FOLDER = "files"


def download_date_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    datasets: Datasets = None,
    expression: str = FIRST_QUARTER_DATE_RANGE,
    file_format: str = "csv",
) -> DataFrame:
    """Download a date range of subscribed datasets into one folder per member, and report the rejected datasets."""
    output = Output(spark, output_dir)
    folder = output.path(DOWNLOAD_FOLDER)
    report, rejected = Catalog(spark, data_dir).download(
        folder, datasets, expression, file_format, DownloadLayout.PER_MEMBER
    )
    output.save(refused_datasets=rejected)
    return report.select("file_id", "target_path", "outcome", "error")


def download_latest_forced(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    datasets: Datasets = None,
) -> DataFrame:
    """Download the latest snapshot of subscribed datasets in a flat layout, overwriting existing files."""
    folder = Output(spark, output_dir).path(DOWNLOAD_FOLDER)
    report, _ = Catalog(spark, data_dir).download(
        folder, datasets, file_format=ALL_FORMATS, overwrite=True
    )
    return report.select("file_id", "member_id", "target_path", "outcome")


def download_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume a bulk download of all subscribed datasets, skipping files already mirrored or downloaded."""
    datasets, remote_files, scans = Catalog(spark, data_dir).tables(
        "datasets", "distribution_files", "local_files"
    )
    servable = remote_files.select(FILE_COLUMNS).where(
        is_servable_format(F.col("file_format"))
    )
    selected = join_aggregate(
        servable, subscribed(datasets).distinct(), DATASET, "left_semi"
    )
    folder = Output(spark, output_dir).path(DOWNLOAD_FOLDER)
    mirror_files = get_latest_scan(scans, MIRROR)
    report = downloads.download(
        selected,
        remote_files,
        datasets,
        folder,
        DownloadLayout.NESTED,
        present=mirror_files,
    )
    return report.select(
        "file_id", "target_path", "outcome", downloads.succeeded().alias("succeeded")
    )


def download_requested_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Execute all valid download requests, fetching each file once even if several requests select it."""
    catalog = Catalog(spark, data_dir)
    datasets, members, files = catalog.tables(
        "datasets", "series_members", "distribution_files"
    )
    requests = downloads.parse_download_requests(catalog.calls("member", "download"))
    addresses = downloads.resolve_requested_addresses(
        requests, datasets, catalog.formats(), members
    )
    selected = join_aggregate(
        files.select(FILE_COLUMNS), addresses, ADDRESS_KEY, "left_semi"
    )
    report = downloads.download(
        selected,
        files,
        datasets,
        Output(spark, output_dir).path(DOWNLOAD_FOLDER),
        DownloadLayout.NESTED,
    )
    return report.select("file_id", *ADDRESS_KEY, "target_path", "outcome")


def _open_writable_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Catalog, Output]:
    output = Output(spark, output_dir)
    return Catalog(spark, data_dir, write_to=output.folder), output


def _load_local_files(
    catalog: Catalog, tree_name: str, folder: str | None
) -> DataFrame:
    if folder is None:
        return get_latest_scan(catalog.table("local_files"), tree_name)
    return snapshot_folder(catalog.spark, folder)


def upload_named_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    today: dt.date = BUSINESS_DATE,
) -> DataFrame:
    """Upload the mirror's files to the addresses parsed from their names, with digests and validity dates."""
    catalog, _ = _open_writable_catalog(spark, data_dir, output_dir)
    files = _load_local_files(catalog, MIRROR, folder)
    validity = ValidityPeriod(today)
    plan = catalog.carry_out_uploads(
        uploads.plan_named_uploads(files, catalog.table("datasets")), files, validity
    )
    enriched = plan.withColumns(
        {"digest": format_digest_header(F.col("token")), **validity.columns()}
    )
    detail_columns = [*ADDRESS_KEY, "digest", "from_date", "to_date"]
    is_accepted = F.col("reason").isNull()
    return enriched.select(
        "file_path",
        "outcome",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in detail_columns),
    )


def upload_and_read_back(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    today: dt.date = BUSINESS_DATE,
) -> DataFrame:
    """Upload the mirror, then read and verify every tabular address of the subscribed datasets from the catalog.

    Each address is read independently and returns no rows if any of its files fails. ``is_uploaded`` flags rows from
    uploaded files.
    """
    catalog, output = _open_writable_catalog(spark, data_dir, output_dir)
    upload_report = upload_named_files(
        spark, data_dir, output.folder, folder=folder, today=today
    )
    files, datasets = catalog.tables("distribution_files", "datasets")
    listing = files.selectExpr(*FILE_COLUMNS, "digest is not null as is_uploaded")
    tabular = listing.where(F.col("file_format").isin(TABULAR_FORMATS))
    selected = join_aggregate(
        tabular, catalog.members(expression=":").rows, MEMBER_KEY, "left_semi"
    )
    read_options = ReadOptions(QUOTE_SCHEMA, QUOTE_COLUMNS)
    result = read_addresses(selected, files, datasets, read_options)
    rejected = upload_report.where(
        "outcome not in ('uploaded', 'replaced')"
    ).selectExpr("file_path", "outcome as reason")
    output.save(
        refused_uploads=rejected,
        aborted_reads=result.failed_files,
        unreadable=result.rejected,
    )
    return read_options.label(result.rows).select(
        *ADDRESS_KEY, "file_name", "is_uploaded", *QUOTE_COLUMNS
    )


def upload_directories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    today: dt.date = BUSINESS_DATE,
) -> DataFrame:
    """Upload the outbox's folders, flattening nested paths into member names. A folder may contain one raw file."""
    catalog, _ = _open_writable_catalog(spark, data_dir, output_dir)
    files = _load_local_files(catalog, OUTBOX, folder)
    plan = uploads.plan_folder_uploads(files, catalog.table("datasets"))
    plan = catalog.carry_out_uploads(plan, files, ValidityPeriod(today))
    return plan.selectExpr(
        "file_path", "file_name as flat_name", *ADDRESS_KEY, "outcome"
    )


def upload_with_schema_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    today: dt.date = BUSINESS_DATE,
) -> DataFrame:
    """Validate the mirror's CSV files against their dataset schemas; upload valid files and quarantine the rest."""
    catalog, output = _open_writable_catalog(spark, data_dir, output_dir)
    files = (
        _load_local_files(catalog, MIRROR, None)
        if folder is None
        else stage(read_folder(spark, folder, ("csv",)))
    )
    validation_results = upload_checks.validate_against_schemas(
        files, *catalog.tables("datasets", "dataset_attributes")
    )
    report = output.table("schema_check_report").write(validation_results)
    valid_files = output.save_result(
        "checked_files", upload_checks.split_validated_files(report, files)
    )
    catalog.carry_out_uploads(
        uploads.plan_named_uploads(valid_files, catalog.table("datasets")),
        valid_files,
        ValidityPeriod(today),
    )
    return report


def publish_in_all_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all member rows as CSV, JSON Lines and Parquet, then read them back and summarise by format and member.

    NaN and infinite prices are published as null, because JSON cannot represent them.
    """
    rows = nullify_non_finite(Catalog(spark, data_dir).table("series_rows"))
    folder = Output(spark, output_dir).new_path("distributions")
    run_concurrently(
        spark, [partial(export, rows, f"{folder}/{fmt}", fmt) for fmt in EXPORT_FORMATS]
    )
    exported_dfs = (
        scan_files(spark, f"{folder}/{fmt}", fmt, rows.schema).withColumn(
            "file_format", F.lit(fmt)
        )
        for fmt in EXPORT_FORMATS
    )
    return (
        union_all(exported_dfs)
        .groupBy("file_format", *MEMBER_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count("price").alias("price_count"),
            F.max("price").alias("max_price"),
            F.max("volume").alias("max_volume"),
            F.max("observed_at").alias("last_observed_at"),
            F.sum(F.coalesce(F.length("note"), F.lit(0))).alias("note_characters"),
        )
    )


def sync_upload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    today: dt.date = BUSINESS_DATE,
) -> DataFrame:
    """Upload mirror files that are missing or different on the platform, and report the skipped file names."""
    catalog, output = _open_writable_catalog(spark, data_dir, output_dir)
    files = _load_local_files(catalog, MIRROR, folder)
    plan = sync.plan_sync_upload(
        files, catalog.remote_state(), catalog.table("datasets")
    )
    output.save(
        sync_report=catalog.carry_out_uploads(plan, files, ValidityPeriod(today))
    )
    return plan.where("reason is null").selectExpr(
        "file_path", *ADDRESS_KEY, "token as local_token", "remote_token"
    )


def sync_download(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Download all active products' distributions that are missing or different in the mirror."""
    catalog = Catalog(spark, data_dir)
    products, scans, remote_files = catalog.tables(
        "products", "local_files", "distribution_files"
    )
    remote_state = filter_by_products(
        catalog.remote_state(), products.where("is_active")
    )
    out_of_sync = sync.find_out_of_sync(
        sync.local_state(get_latest_scan(scans, MIRROR)), remote_state
    )
    report = sync.fetch_main_files(
        out_of_sync,
        sync.get_main_files(remote_files),
        Output(spark, output_dir).path(DOWNLOAD_FOLDER),
    )
    return report.select(*ADDRESS_KEY, "target_path", "outcome")


def sync_continuous(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    today: dt.date = BUSINESS_DATE,
) -> DataFrame:
    """Stream the mirror's scans and upload the files that changed in each one.

    A rerun resumes where the previous run stopped, even partway through a scan.
    """
    catalog, output = _open_writable_catalog(spark, data_dir, output_dir)
    upload = ContinuousUpload(catalog, output, today)
    await_all(
        upload.follow_scans(
            catalog.stream("local_files").where(F.col("tree_name") == MIRROR)
        )
    )
    return upload.log.rows()


def sync_continuous_download(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Stream the change feed's snapshots and download the files needed to sync the local tree with each one.

    The tree is ``folder`` if provided; otherwise it starts from the mirror's latest scan. Failed transfers are retried
    with the next snapshot. A rerun resumes where the previous run stopped, even partway through a snapshot.
    """
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir)
    if folder is None:
        folder = output.path(DOWNLOAD_FOLDER)
        files = _load_local_files(catalog, MIRROR, None)
    else:
        files = with_contents(list_folder(spark, folder), folder, cell_bytes=0)
    download = SnapshotDownload(catalog, sync.local_state(files), folder, output)
    await_all(download.follow(catalog.stream("feed_snapshots")))
    return download.log.rows().drop("error")


def mirror_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's addresses by sync status: in sync, different, mirror-only or platform-only."""
    catalog = Catalog(spark, data_dir)
    return sync.audit_sync_status(
        sync.local_state(_load_local_files(catalog, MIRROR, None)),
        catalog.remote_state(),
    )
