"""Maintain dataset attributes and register catalog-level attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import (
    last_per_key,
    join_aggregate,
    union_all,
    with_group_aggregates,
)
from shelfmark.functions.columns import matching_condition_names
from shelfmark.functions.text import (
    strip,
    tidy_or_default,
    title_from_identifier,
    to_identifier,
)
from shelfmark.functions.types import parse_as_named_type, type_name
from shelfmark.model import ATTRIBUTE_KEY
from shelfmark.operators.registry import changes
from shelfmark.sources.fields import (
    APPLICATION,
    DATE,
    FLAG,
    TEXT,
    Field,
    given,
    parse_payload_fields,
    unreadable,
)
from shelfmark.workspace import materialize

CATALOG_ATTRIBUTE_KEY = ["catalog_id", "attribute_id"]

# Output column -> source payload field, with the catalog's default.
_PASSTHROUGH_COLUMNS = {
    "unit": Field("unit", TEXT),
    "term": Field("term", TEXT, "bizterm1"),
    "attribute_type": Field("attribute_type", TEXT),
    "publisher": Field("publisher", TEXT),
    "application_id": Field("application_id", APPLICATION),
    "is_dataset_key": Field("is_dataset_key", FLAG, False),
    "is_internal_dataset_key": Field("is_internal_dataset_key", FLAG),
    "is_externally_visible": Field("is_externally_visible", FLAG, True),
    "is_propagation_eligible": Field("is_propagation_eligible", FLAG),
    "is_metric": Field("is_metric", FLAG),
    "is_critical_data_element": Field("is_key_data_element", FLAG),
}
_DATE_FIELDS = ["available_from", "deprecated_from"]
_TEXT_FIELDS = [
    "identifier",
    "index",
    "data_type",
    "title",
    "description",
    "source",
    "source_field_id",
    "multiplier",
]
_FIELDS = {
    **dict.fromkeys(_TEXT_FIELDS, TEXT),
    **dict.fromkeys(_DATE_FIELDS, DATE),
    **{field.name: field.type for field in _PASSTHROUGH_COLUMNS.values()},
}


def _build_attribute_columns() -> dict[str, Column]:
    attribute_id = F.when(
        F.col("verb") == "create", to_identifier(given("identifier"))
    ).otherwise(F.col("entity_id"))
    title = tidy_or_default(given("title"), title_from_identifier(attribute_id))
    return {
        "catalog_id": F.col("catalog_id"),
        "attribute_id": attribute_id,
        "attribute_index": F.coalesce(
            parse_as_named_type(given("index"), "Integer"), F.lit(-1)
        ),
        "data_type": type_name(given("data_type")),
        "title": title,
        "description": tidy_or_default(given("description"), title),
        "source_name": strip(given("source")),
        "source_field_id": F.coalesce(
            to_identifier(given("source_field_id")), attribute_id
        ),
        "multiplier": F.coalesce(
            parse_as_named_type(given("multiplier"), "Double"), F.lit(1.0)
        ),
        **{name: given(f"{name}.date").cast("string") for name in _DATE_FIELDS},
        **{column: field.value() for column, field in _PASSTHROUGH_COLUMNS.items()},
    }


def upsert_attributes(
    calls: DataFrame, attributes: DataFrame, datasets: DataFrame
) -> changes.RegistrationResult:
    """Apply 'create' (full-row upsert) and 'delete' calls, using the latest accepted call for each attribute.

    The ``outcome`` is 'stored' for that call, 'replaced' for earlier calls and 'invalid' for rejected calls.
    A ``request_id`` needs to be unique only within a dataset.
    """
    dataset_keys = datasets.select(
        "catalog_id",
        F.col("dataset_id").alias("parent_id"),
        F.lit(True).alias("is_listed"),
    )
    parsed = join_aggregate(
        parse_payload_fields(calls, _FIELDS),
        dataset_keys.distinct(),
        ["catalog_id", "parent_id"],
    )
    reason = (
        unreadable()
        .when(F.col("is_listed").isNull(), "unknown_dataset")
        .when(F.col("attribute_id").isNull(), "missing_identifier")
        .when((F.col("verb") == "create") & F.col("data_type").isNull(), "unknown_type")
    )
    validated = materialize(
        changes.to_change_rows(
            parsed,
            {"dataset_id": F.col("parent_id"), **_build_attribute_columns()},
            reason,
        )
    )

    accepted = validated.where(changes.is_accepted()).drop("payload")
    latest_calls = last_per_key(accepted, ATTRIBUTE_KEY, "request_id")
    max_attribute_no = attributes.agg(
        F.coalesce(F.max("attribute_no"), F.lit(0))
    ).scalar()
    upserts = (
        latest_calls.where(F.col("verb") == "create")
        .join(
            attributes.groupBy(ATTRIBUTE_KEY).agg(
                F.min("attribute_no").alias("attribute_no")
            ),
            ATTRIBUTE_KEY,
            "left",
        )
        .orderBy("request_id", *ATTRIBUTE_KEY)
        .withColumn(
            "attribute_no",
            F.coalesce(
                "attribute_no", max_attribute_no + 1 + F.monotonically_increasing_id()
            ),
        )
    )
    unchanged = attributes.join(
        accepted.select(ATTRIBUTE_KEY).distinct(), ATTRIBUTE_KEY, "left_anti"
    )

    latest_accepted_id = F.max(F.when(changes.is_accepted(), F.col("request_id")))
    outcome = F.when(~changes.is_accepted(), "invalid").when(
        F.expr("request_id < decisive"), "replaced"
    )
    report = with_group_aggregates(
        validated, ATTRIBUTE_KEY, decisive=latest_accepted_id
    ).withColumn("outcome", outcome.otherwise("stored"))
    table = union_all([unchanged, changes.select_entity_columns(upserts)])
    return changes.RegistrationResult(
        report.drop("decisive"), table, changes.rejected(validated, ATTRIBUTE_KEY)
    )


def register_catalog_attributes(
    calls: DataFrame, existing: DataFrame | None = None
) -> changes.RegistrationResult:
    """Register catalog attributes, which require a publisher and an application. ``errors`` lists all invalid fields."""
    errors = matching_condition_names(
        attribute_id=F.col("attribute_id").isNull(),
        data_type=F.col("data_type").isNull(),
        publisher=F.col("publisher").isNull(),
        application_id=F.col("application_id.id").isNull(),
    )
    change_rows = materialize(
        changes.to_change_rows(
            parse_payload_fields(calls, _FIELDS),
            _build_attribute_columns(),
            changes.missing(errors),
        )
    )
    report = changes.resolve_create_outcomes(
        change_rows, CATALOG_ATTRIBUTE_KEY, existing
    )
    created = changes.select_entity_columns(report.where(F.col("outcome") == "created"))
    table = created if existing is None else union_all([existing, created])
    return changes.RegistrationResult(
        report.withColumn("errors", errors),
        table,
        changes.rejected(change_rows, CATALOG_ATTRIBUTE_KEY),
    )
