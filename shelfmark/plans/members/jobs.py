"""Jobs for series members, date expressions and the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark.catalog import Catalog
from shelfmark.functions.names import DownloadLayout, local_path, remote_path
from shelfmark.model import ADDRESS_KEY, MEMBER_KEY
from shelfmark.operators import deletions, downloads, members
from shelfmark.sinks.tables import Output
from shelfmark.sources import change_feed
from shelfmark.sources.pages import explode_listing_items, get_unreadable_pages

# Date-only, timestamp, mixed and open-ended ranges.
TIME_RANGES = (
    "20250201:20250228",
    "20250131T1200:20250331T1200",
    "2025-03-31T09-30:2025-04-30",
    "20250531T0000:",
    ":20250131",
)


def latest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest member of each dataset, with the number of members created on the same date."""
    return members.get_latest_members(Catalog(spark, data_dir).table("series_members"))


def members_in_time_ranges(
    spark: SparkSession, data_dir: str, *, ranges: Sequence[str] = TIME_RANGES
) -> DataFrame:
    """Select the members in each date range, across all datasets."""
    return members.select_members_in_ranges(
        Catalog(spark, data_dir).table("series_members"), ranges
    )


def _load_download_requests(catalog: Catalog) -> DataFrame:
    return downloads.parse_download_requests(catalog.calls("member", "download"))


def parse_date_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and normalise the date expression of each download request."""
    return members.describe_expressions(
        _load_download_requests(Catalog(spark, data_dir)).select("request_id", "dt_str")
    )


def resolve_requested_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each download request to its matching members, and report unmatched requests."""
    catalog = Catalog(spark, data_dir)
    matched, unmatched = members.resolve_requests(
        _load_download_requests(catalog), catalog.table("series_members")
    )
    Output(spark, output_dir).save(unanswered_calls=unmatched)
    return matched.select("request_id", *MEMBER_KEY)


def plan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the subscription, format and members of each download request, and compute its transfer size."""
    catalog = Catalog(spark, data_dir)
    tables = (
        catalog.table("datasets"),
        catalog.formats(),
        *catalog.tables("series_members", "distribution_files"),
    )
    return downloads.plan_downloads(_load_download_requests(catalog), *tables).drop(
        *members.EXPRESSION_KEY
    )


def delete_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply member delete requests, cascading to rows and files, and return the remaining counts per member.

    Read the updated tables with ``Catalog(spark, data_dir, write_to=output_dir)``. Their partitioning is preserved.
    """
    output = Output(spark, output_dir)
    catalog = Catalog(spark, data_dir, write_to=output.folder)
    tables = catalog.tables("series_members", "series_rows", "distribution_files")
    plan = deletions.plan_deletions(
        catalog.calls("member", "delete", "delete_all"), *tables
    )
    catalog.store.delete(plan.deleted())
    output.save(unknown_members=plan.unknown())
    return plan.kept()


def resolve_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's available formats and its default download format."""
    catalog = Catalog(spark, data_dir)
    return downloads.resolve_formats(catalog.table("datasets"), catalog.formats())


def feed_member_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each dataset's members and their formats from the change feed, and quarantine unreadable pages."""
    pages = Catalog(spark, data_dir).table("change_pages")
    Output(spark, output_dir).quarantine("change_pages").write(
        get_unreadable_pages(pages)
    )
    return change_feed.extract_member_formats(pages)


def feed_remote_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remote state of each distribution address: URL, local destination paths, size and token."""
    return change_feed.remote_state(
        Catalog(spark, data_dir).table("change_pages")
    ).select(
        *ADDRESS_KEY,
        remote_path().alias("remote_url"),
        local_path(DownloadLayout.NESTED).alias("local_path"),
        local_path(DownloadLayout.FLAT).alias("flat_path"),
        "size_bytes",
        "token",
    )


def merge_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pages of each listing, concatenating arrays and taking scalar values from the first page."""
    return change_feed.merge_pages(Catalog(spark, data_dir).table("change_pages"))


def read_paged_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode paginated change feed responses into ordered dataset rows, and quarantine responses that yield none."""
    item_schema = (
        "key: string, lastModified: string, distributions: array<struct<key: string>>"
    )
    items, rejected = explode_listing_items(
        Catalog(spark, data_dir).table("change_pages"), item_schema, "datasets"
    )
    Output(spark, output_dir).quarantine("listings").write(rejected)
    return items.selectExpr(
        "listing_id",
        "item_no",
        "key as dataset_id",
        "lastModified as last_modified",
        "coalesce(array_size(distributions), 0) as entry_count",
    )
