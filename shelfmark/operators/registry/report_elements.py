"""Load and maintain the data elements (attributes) of reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate
from shelfmark.model import OperatorResult
from shelfmark.operators.registry import changes
from shelfmark.sources.fields import TEXT, given, parse_payload_fields, unreadable
from shelfmark.workspace import materialize

# Output column -> source payload field. Text values are not normalized.
_FIELDS = {
    "source_identifier": "source_identifier",
    "title": "title",
    "description": "description",
    "technical_data_type": "technical_data_type",
    "element_path": "path",
}


def _build_element_rows(requests: DataFrame) -> DataFrame:
    columns = {
        "report_id": F.col("parent_id"),
        "element_id": F.col("entity_id"),
        **{column: given(field) for column, field in _FIELDS.items()},
    }
    return changes.to_change_rows(
        parse_payload_fields(requests, dict.fromkeys(_FIELDS.values(), TEXT)),
        columns,
        unreadable(),
    )


def load_elements(
    requests: DataFrame, existing: DataFrame | None = None
) -> changes.RegistrationResult:
    """Parse spreadsheet rows or JSON into data elements and upsert them into ``existing``, dropping unmapped fields."""
    report = materialize(_build_element_rows(requests))
    table = changes.upsert_entities(existing, report, "element_id")
    return changes.RegistrationResult(
        report, table, changes.rejected(report, ["report_id", "element_id"])
    )


def _get_element_lifecycles(change_rows: DataFrame) -> DataFrame:
    """Return the request IDs of each element's first valid create (``created_by``) and next delete (``deleted_by``)."""
    key = ["element_id"]
    events = change_rows.where(
        changes.is_accepted() & F.col("verb").isin("create", "delete")
    )
    first_creates = (
        events.where("verb = 'create'")
        .groupBy(key)
        .agg(F.min("request_id").alias("created_by"))
    )
    delete_id = F.when(
        F.expr("verb = 'delete' and request_id > created_by"), F.col("request_id")
    )
    return (
        join_aggregate(events, first_creates, key, "inner")
        .groupBy(*key, "created_by")
        .agg(F.min(delete_id).alias("deleted_by"))
    )


def apply_element_changes(requests: DataFrame) -> OperatorResult:
    """Replay 'create', 'update', 'patch' and 'delete' requests. Deletes are soft and block any further changes."""
    verb = F.col("verb")
    request_id = F.col("request_id")
    key = ["element_id"]
    created_by = F.col("created_by")
    deleted_by = F.col("deleted_by")
    change_rows = materialize(_build_element_rows(requests))
    reason = (
        F.when(F.col("element_id").isNull(), "missing_id")
        .when(~changes.is_accepted(), F.col("reason"))
        .when(created_by.isNull() | (request_id < created_by), "not_found")
        .when(request_id > deleted_by, "already_deleted")
        .when((verb == "create") & (request_id > created_by), "exists")
    )
    validated = join_aggregate(
        change_rows, _get_element_lifecycles(change_rows), key
    ).withColumn("reason", reason)

    is_full_write = verb.isin("create", "update")
    is_patch = verb == "patch"
    write_conditions = dict.fromkeys(["report_id", "title"], verb == "create")
    write_conditions |= {
        name: is_full_write | (is_patch & F.col(name).isNotNull())
        for name in _FIELDS
        if name != "title"
    }
    is_applied = changes.is_accepted()
    elements = validated.groupBy(key).agg(
        *(
            F.max_by(name, F.when(is_applied & is_set, request_id)).alias(name)
            for name, is_set in write_conditions.items()
        ),
        F.bool_or(F.when(is_applied, verb == "delete")).alias("is_deleted"),
        F.count("reason").alias("refused_calls"),
    )
    return OperatorResult(
        elements.dropna(subset="is_deleted"), changes.rejected(validated, key)
    )
