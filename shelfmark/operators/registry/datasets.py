"""Register and maintain datasets."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import (
    tidy_or_default,
    title_from_identifier,
    to_identifier,
)
from shelfmark.model import DATASET, OperatorResult
from shelfmark.operators.registry import changes
from shelfmark.sources.fields import (
    APPLICATION,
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

# Boolean dataset fields with no default.
_FLAG_FIELDS = [
    "is_active",
    "is_client",
    "is_confidential",
    "is_highly_confidential",
    "is_immutable",
    "is_internal",
    "is_mnpi",
    "is_pci",
    "is_pii",
    "is_public",
    "is_restricted",
]

# Output column -> source payload field, with the catalog's default.
_PASSTHROUGH_COLUMNS = {
    "categories": Field("category", LIST),
    "sub_categories": Field("sub_category", LIST),
    "regions": Field("region", LIST),
    "tags": Field("tags", LIST),
    "sources": Field("source", LIST),
    "products": Field("product", LIST),
    "owners": Field("owners", LIST),
    "delivery_channels": Field("delivery_channel", LIST, ["API"]),
    "frequency": Field("frequency", TEXT, "Once"),
    "status": Field("status", TEXT, "Available"),
    "dataset_type": Field("type", TEXT, "Source"),
    "container_type": Field("container_type", TEXT, "Snapshot-Full"),
    "language": Field("language", TEXT, "English"),
    "publisher": Field("publisher", TEXT),
    "maintainer": Field("maintainer", TEXT),
    "complexity": Field("complexity", TEXT),
    "snowflake": Field("snowflake", TEXT),
    "application_id": Field("application_id", APPLICATION),
    "is_raw_data": Field("is_raw_data", FLAG, True),
    "is_third_party_data": Field("is_third_party_data", FLAG, True),
    "is_internal_only_dataset": Field("is_internal_only_dataset", FLAG, False),
    **{name: Field(name, FLAG) for name in _FLAG_FIELDS},
}
_DATE_FIELDS = ["created_date", "modified_date"]
_FIELDS = {
    **dict.fromkeys(["identifier", "title", "description"], TEXT),
    **dict.fromkeys(_DATE_FIELDS, DATE),
    **{field.name: field.type for field in _PASSTHROUGH_COLUMNS.values()},
}


def build_dataset_rows(calls: DataFrame, today: dt.date) -> DataFrame:
    """Build a full, normalised dataset row for each call, with defaults applied and a rejection ``reason`` if invalid."""
    verb = F.col("verb")
    dataset_id = F.when(verb == "create", to_identifier(given("identifier"))).otherwise(
        F.col("entity_id")
    )
    title = tidy_or_default(given("title"), title_from_identifier(dataset_id))
    columns = {
        "catalog_id": F.col("catalog_id"),
        "dataset_id": dataset_id,
        "title": title,
        "description": tidy_or_default(given("description"), title),
        **{column: field.value() for column, field in _PASSTHROUGH_COLUMNS.items()},
        **{name: given(f"{name}.date", today).cast("string") for name in _DATE_FIELDS},
    }
    validation_error = (
        unreadable()
        .when(F.col("dataset_id").isNull(), "missing_identifier")
        .when(
            is_invalid_date(given("created_date"))
            | is_invalid_date(given("modified_date")),
            "bad_date",
        )
    )
    return changes.to_change_rows(
        parse_payload_fields(calls, _FIELDS),
        columns,
        F.when(verb.isin("create", "update"), validation_error),
    )


def register_datasets(
    calls: DataFrame, datasets: DataFrame, today: dt.date
) -> changes.RegistrationResult:
    """Insert datasets from 'create' calls, skipping invalid calls and IDs that already exist."""
    return changes.register(
        build_dataset_rows(calls, today), DATASET, datasets, "dataset_no"
    )


def apply_dataset_changes(
    calls: DataFrame, datasets: DataFrame, today: dt.date
) -> OperatorResult:
    """Apply 'update', 'activate' and 'delete' calls. An update overwrites every table column that a call can set."""
    verb = F.col("verb")
    change_rows = build_dataset_rows(calls, today)
    change_rows = change_rows.withColumn(
        "is_active", F.when(verb == "activate", True).otherwise(F.col("is_active"))
    )
    non_key_columns = set(change_rows.columns).difference(DATASET)
    update_conditions = dict.fromkeys(
        (name for name in datasets.columns if name in non_key_columns), verb == "update"
    )
    return changes.apply_updates_and_deletes(
        datasets,
        change_rows,
        DATASET,
        update_conditions | {"is_active": verb.isin("update", "activate")},
    )
