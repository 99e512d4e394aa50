"""Parse paginated listings: responses whose lists are split across JSON pages (listing_id, page_no, payload)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import (
    join_aggregate,
    with_columns_computed_once,
    with_preceding_aggregates,
)
from shelfmark.functions.json_values import is_object, parse_object
from shelfmark.model import OperatorResult
from shelfmark.workspace import materialize

PAGE_KEY = ["listing_id", "page_no"]


def parse_pages(pages_df: DataFrame, schema: str) -> DataFrame:
    """Replace ``payload`` with a ``page`` struct, which is null if the payload is not a JSON object."""
    return with_columns_computed_once(
        pages_df, page=parse_object(F.col("payload"), schema)
    ).drop("payload")


def get_unreadable_pages(pages_df: DataFrame) -> DataFrame:
    """Return the pages whose payload is not a JSON object, deduplicated by page key."""
    return (
        pages_df.where(~is_object(F.col("payload")))
        .dropDuplicates(PAGE_KEY)
        .withColumn("reason", F.lit("no_json_object"))
    )


def explode_listing_items(
    pages_df: DataFrame, item_schema: str, list_name: str = "resources"
) -> OperatorResult:
    """Return one row per listing item, with a 1-based ``item_no`` across pages, and report listings with no rows.

    A listing with an unreadable page is rejected, since partial results would look complete. The list must be present
    on the first page. Item numbers are derived from page sizes, so a listing is never collected in one place.
    """
    parsed_df = parse_pages(pages_df, f"`{list_name}` array<struct<{item_schema}>>")
    is_readable = F.col("page").isNotNull()
    items = F.col("page")[list_name]
    parsed_df = materialize(
        parsed_df.select(
            *PAGE_KEY, is_readable.alias("is_readable"), items.alias("items")
        ).distinct()
    )

    reason = (
        F.when(~F.bool_and("is_readable"), "unreadable_page")
        .when(F.min_by(F.col("items").isNull(), "page_no"), "no_list")
        .when(F.sum(F.array_size("items")) == 0, "no_items")
    )
    rejected_df = (
        parsed_df.groupBy("listing_id")
        .agg(reason.alias("reason"))
        .dropna(subset="reason")
    )
    with_offsets_df = with_preceding_aggregates(
        parsed_df, ["listing_id"], ["page_no"], F.sum, before=F.array_size("items")
    )
    items_df = (
        join_aggregate(with_offsets_df, rejected_df, ["listing_id"], "left_anti")
        .select("listing_id", "before", F.posexplode("items").alias("at", "item"))
        .selectExpr("listing_id", "coalesce(before, 0) + at + 1 as item_no", "item.*")
    )
    return OperatorResult(items_df, rejected_df)
