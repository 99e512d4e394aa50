"""Plan downloads, write verified files to a directory tree, and report the outcome for each file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate, union_all
from shelfmark.functions.dates import LATEST
from shelfmark.functions.names import (
    TABULAR_FORMATS,
    DownloadLayout,
    is_servable_format,
    local_path,
)
from shelfmark.model import ADDRESS_KEY, DATASET
from shelfmark.operators.integrity import fetch_verified
from shelfmark.operators.members import (
    EXPRESSION_KEY,
    SELECTION_KEY,
    SIZE_COLUMNS,
    get_selected_addresses,
    compute_selection_sizes,
)
from shelfmark.operators.reading import subscribed
from shelfmark.sinks.files import write_files
from shelfmark.sources.fields import TEXT, given, parse_payload_fields
from shelfmark.sources.folders import folder_exists, list_folder
from shelfmark.workspace import materialize, stage


def parse_download_requests(
    calls: DataFrame, default_expression: str | None = LATEST
) -> DataFrame:
    """Parse download calls into (request_id, dataset, dt_str, dataset_format), dropping malformed payloads."""
    return (
        parse_payload_fields(calls, {"dt_str": TEXT, "dataset_format": TEXT})
        .where("is_readable")
        .select(
            "request_id",
            "catalog_id",
            F.col("parent_id").alias("dataset_id"),
            given("dt_str", default_expression).alias("dt_str"),
            given("dataset_format").alias("dataset_format"),
        )
    )


def _with_available_formats(datasets: DataFrame, formats: DataFrame) -> DataFrame:
    formats = formats.groupBy(DATASET).agg(
        F.collect_set("file_format").alias("available_formats")
    )
    available_formats = F.sort_array(F.coalesce("available_formats", F.array()))
    return datasets.join(formats, DATASET, "left").withColumn(
        "available_formats", available_formats
    )


def resolve_formats(datasets: DataFrame, formats: DataFrame) -> DataFrame:
    """Return each dataset's available formats and the default used when a download specifies no format."""
    format_count = F.size("available_formats")
    first_format = F.get("available_formats", 0)
    outcome = (
        F.when(format_count == 0, "none")
        .when(format_count > 1, "ambiguous")
        .when(is_servable_format(first_format), "resolved")
        .otherwise("unsupported")
    )
    return (
        _with_available_formats(datasets.select(DATASET), formats)
        .withColumn("outcome", outcome)
        .withColumn("file_format", F.when(F.col("outcome") == "resolved", first_format))
        .withColumn(
            "is_tabular",
            F.coalesce(F.col("file_format").isin(TABULAR_FORMATS), F.lit(False)),
        )
    )


def validate_requests(
    requests: DataFrame, datasets: DataFrame, formats: DataFrame
) -> DataFrame:
    """Add the resolved ``file_format``, and a ``refusal`` reason if a subscription or format check fails."""
    requested_format = F.col("dataset_format")
    available_formats = F.col("available_formats")
    rejection_reason = (
        F.when(F.col("is_subscribed").isNull(), "not_subscribed")
        .when(F.size(available_formats) == 0, "no_distributions")
        .when(
            ~F.array_contains(available_formats, requested_format), "format_unavailable"
        )
        .when(
            requested_format.isNull() & (F.size(available_formats) > 1),
            "format_ambiguous",
        )
    )
    subscriptions = (
        subscribed(datasets).distinct().withColumn("is_subscribed", F.lit(True))
    )
    file_format = F.coalesce(requested_format, F.get(available_formats, 0)).alias(
        "file_format"
    )
    enriched = join_aggregate(
        requests, _with_available_formats(subscriptions, formats), DATASET
    )
    return materialize(
        enriched.select(
            "request_id",
            *EXPRESSION_KEY,
            file_format,
            rejection_reason.alias("refusal")
        )
    )


def resolve_requested_addresses(
    requests: DataFrame, datasets: DataFrame, formats: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the distinct addresses selected by valid requests."""
    is_valid = F.col("refusal").isNull() & is_servable_format(F.col("file_format"))
    valid_requests = validate_requests(requests, datasets, formats).where(is_valid)
    return get_selected_addresses(
        valid_requests.select(SELECTION_KEY).distinct(), members
    )


def plan_downloads(
    requests: DataFrame,
    datasets: DataFrame,
    formats: DataFrame,
    members: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Return each request's first failed check, or 'ready' with its format and transfer size."""
    validated = validate_requests(requests, datasets, formats)
    sizes = compute_selection_sizes(
        validated.where(F.col("refusal").isNull()).select(SELECTION_KEY).distinct(),
        members,
        files,
    )
    selection_outcome = (
        F.when(F.col("member_count").isNull(), "no_members")
        .when(~is_servable_format(F.col("file_format")), "format_unsupported")
        .otherwise("ready")
    )
    planned = join_aggregate(validated, sizes, SELECTION_KEY).withColumn(
        "outcome", F.coalesce("refusal", selection_outcome)
    )
    transfer_columns = (
        F.when(F.col("outcome") == "ready", F.col(name)).alias(name)
        for name in ("file_format", *SIZE_COLUMNS)
    )
    return planned.select("request_id", *EXPRESSION_KEY, "outcome", *transfer_columns)


def download(
    selected_files: DataFrame,
    files: DataFrame,
    datasets: DataFrame,
    folder: str,
    layout: DownloadLayout = DownloadLayout.FLAT,
    overwrite: bool = False,
    present: DataFrame | None = None,
) -> DataFrame:
    """Verify the selected files (file_id, address, file_name), write valid ones under ``folder``, and report on each.

    The ``outcome`` is 'written', 'failed' (with an ``error``), 'kept' if the path already exists in the folder or in
    ``present`` (a table of ``file_path``), or 'skipped' if an earlier file has the same target path. With
    ``overwrite``, existing files are replaced: the last file for each path is written and the others are reported as
    'overwritten'. Files reported as 'kept' are never read. The rest are fetched, verified and written in one pass.
    """
    spark = files.sparkSession
    pending = selected_files.select(
        "file_id",
        *ADDRESS_KEY,
        local_path(layout, F.col("file_name")).alias("target_path")
    )
    listings = [] if present is None or overwrite else [present]
    existing_reports = []
    if not overwrite and folder_exists(spark, folder):
        listings.append(list_folder(spark, folder))
    if listings:
        existing_paths = union_all(
            listing.select(F.col("file_path").alias("target_path"))
            for listing in listings
        )
        targets = stage(
            join_aggregate(
                pending,
                existing_paths.distinct().withColumn("outcome", F.lit("kept")),
                ["target_path"],
            )
        )
        pending = targets.where("outcome is null").drop("outcome")
        existing_reports = [targets.dropna(subset="outcome")]
    priority, conflict_outcome = (
        (F.col("file_id"), "overwritten")
        if overwrite
        else (F.bitwise_not("file_id"), "skipped")
    )
    return union_all(
        [
            write_verified_files(
                fetch_verified(pending, files, datasets),
                folder,
                priority,
                conflict_outcome,
            ),
            *existing_reports,
        ]
    )


def write_verified_files(
    verified: DataFrame, folder: str, priority: Column, conflict_outcome: str
) -> DataFrame:
    """Write valid files to their ``target_path``, replacing the content and verdict columns with outcome and error."""
    error = F.when(F.col("passed"), F.col("write_error")).otherwise(
        F.concat(F.lit("checksum "), "verdict")
    )
    outcome = (
        F.when(error.isNotNull(), "failed")
        .when(F.col("is_written"), "written")
        .otherwise(conflict_outcome)
    )
    report = write_files(verified, folder, priority).withColumns(
        {"outcome": outcome, "error": error}
    )
    return report.drop("verdict", "passed", "is_written", "write_error")


def succeeded() -> Column:
    """Return whether a download report row succeeded, including when another file already occupies its path."""
    return F.col("outcome") != "failed"
