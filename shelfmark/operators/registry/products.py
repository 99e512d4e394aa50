"""Register and maintain products, and the links between products and datasets."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate, union_all
from shelfmark.functions.text import (
    fold_case,
    tidy_or_default,
    title_from_identifier,
    to_identifier,
)
from shelfmark.model import PRODUCT_KEY, OperatorResult
from shelfmark.operators.products import (
    DATASET_JOIN_KEY,
    explode_product_links,
    with_dataset_key,
)
from shelfmark.operators.registry import changes
from shelfmark.sources.fields import (
    DATE,
    FLAG,
    LIST,
    TEXT,
    Field,
    given,
    is_invalid_date,
    parse_payload_fields,
    unreadable,
)

LINK_KEY = [*PRODUCT_KEY, "dataset_key"]

# Output column -> source payload field, with the catalog's default.
_PASSTHROUGH_COLUMNS = {
    "categories": Field("category", LIST),
    "sub_categories": Field("sub_category", LIST),
    "regions": Field("region", LIST, ["Global"]),
    "tags": Field("tags", LIST),
    "maintainers": Field("maintainer", LIST),
    "dataset_ids": Field("dataset", LIST),
    "delivery_channels": Field("delivery_channel", LIST, ["API"]),
    "status": Field("status", TEXT, "Available"),
    "language": Field("language", TEXT, "English"),
    "publisher": Field("publisher", TEXT),
    "theme": Field("theme", TEXT),
    "image": Field("image", TEXT, ""),
    "logo": Field("logo", TEXT, ""),
    "is_active": Field("is_active", FLAG, True),
    "is_restricted": Field("is_restricted", FLAG),
}
_FIELDS = {
    **dict.fromkeys(["identifier", "title", "description", "short_abstract"], TEXT),
    "release_date": DATE,
    **{field.name: field.type for field in _PASSTHROUGH_COLUMNS.values()},
}


def build_product_rows(
    calls: DataFrame, default_release_date: dt.date | None = None
) -> DataFrame:
    """Build a full, normalised product row for each call, with defaults applied and a rejection ``reason`` if invalid."""
    verb = F.col("verb")
    product_id = F.when(verb == "create", to_identifier(given("identifier"))).otherwise(
        F.col("entity_id")
    )
    title = tidy_or_default(given("title"), title_from_identifier(product_id))
    columns = {
        "catalog_id": F.col("catalog_id"),
        "product_id": product_id,
        "title": title,
        **{
            name: tidy_or_default(given(name), title)
            for name in ("description", "short_abstract")
        },
        **{column: field.value() for column, field in _PASSTHROUGH_COLUMNS.items()},
        "release_date": given("release_date.date", default_release_date).cast("string"),
    }
    validation_error = (
        unreadable()
        .when(F.col("product_id").isNull(), "missing_identifier")
        .when(is_invalid_date(given("release_date")), "bad_date")
    )
    return changes.to_change_rows(
        parse_payload_fields(calls, _FIELDS),
        columns,
        F.when(verb != "delete", validation_error),
    )


def register_products(
    calls: DataFrame, products: DataFrame, today: dt.date
) -> changes.RegistrationResult:
    """Insert products from 'create' calls, skipping invalid calls and IDs that already exist."""
    return changes.register(
        build_product_rows(calls, today), PRODUCT_KEY, products, "product_no"
    )


def apply_product_changes(calls: DataFrame, products: DataFrame) -> OperatorResult:
    """Apply 'update' and 'delete' calls. An update that omits datasets leaves ``dataset_ids`` unchanged."""
    change_rows = build_product_rows(calls)
    is_update = F.col("verb") == "update"
    non_key_columns = set(change_rows.columns).difference(PRODUCT_KEY)
    update_conditions = dict.fromkeys(
        (name for name in products.columns if name in non_key_columns), is_update
    )
    update_conditions["dataset_ids"] = is_update & F.col("dataset_ids").isNotNull()
    return changes.apply_updates_and_deletes(
        products, change_rows, PRODUCT_KEY, update_conditions
    )


def apply_link_changes(calls: DataFrame, products: DataFrame) -> OperatorResult:
    """Apply 'add_to_product' and 'remove_from_product' calls, using the latest accepted call for each link."""
    parsed = parse_payload_fields(calls, {"product": TEXT}).withColumns(
        {"product_id": given("product"), "dataset_key": fold_case("entity_id")}
    )
    reason = (
        unreadable()
        .when(F.col("dataset_key").isNull(), "missing_dataset")
        .when(F.col("product_id").isNull(), "missing_product")
        .when(F.col("is_listed").isNull(), "unknown_product")
    )
    product_keys = products.select(
        *PRODUCT_KEY, F.lit(True).alias("is_listed")
    ).distinct()
    validated = join_aggregate(parsed, product_keys, PRODUCT_KEY).withColumn(
        "reason", reason
    )
    history = [
        explode_product_links(products).select(LINK_KEY),
        validated.where(changes.is_accepted()).select(*LINK_KEY, "request_id", "verb"),
    ]
    is_removed = F.max_by(
        F.col("verb") == "remove_from_product", "request_id"
    ).eqNullSafe(True)
    links = (
        union_all(history)
        .groupBy(LINK_KEY)
        .agg(is_removed.alias("is_removed"))
        .where("not is_removed")
        .select(LINK_KEY)
    )
    return OperatorResult(links, changes.rejected(validated, LINK_KEY))


def sync_dataset_ids(
    products: DataFrame, links: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Sync each product's ``dataset_ids`` with the links, so that searches and scopes reflect them.

    Retained IDs keep their order and casing. New IDs are appended, using the casing from ``datasets`` where available.
    """
    existing_links = explode_product_links(products).select(LINK_KEY)
    canonical_ids = (
        with_dataset_key(datasets)
        .groupBy(DATASET_JOIN_KEY)
        .agg(F.min("dataset_id").alias("added"))
    )
    added = join_aggregate(
        links.subtract(existing_links), canonical_ids, DATASET_JOIN_KEY
    ).withColumn("added", F.nvl("added", "dataset_key"))
    removed = existing_links.subtract(links).withColumnRenamed("dataset_key", "removed")
    aggregates = (
        F.sort_array(F.collect_list(name)).alias(name) for name in ("added", "removed")
    )
    link_changes = union_all([added, removed]).groupBy(PRODUCT_KEY).agg(*aggregates)
    retained_ids = F.filter(
        "dataset_ids",
        lambda dataset_id: ~F.array_contains("removed", fold_case(dataset_id)),
    )
    dataset_ids = F.coalesce(
        F.concat(F.coalesce(retained_ids, F.array()), "added"), "dataset_ids"
    )
    return (
        products.join(link_changes, PRODUCT_KEY, "left")
        .withColumn("dataset_ids", dataset_ids)
        .select(products.columns)
    )
