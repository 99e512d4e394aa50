"""Create, update and delete logic shared by all entity types.

Calls are never replayed sequentially. Each call is validated using aggregates over its entity's calls, and one more
aggregation gives the final state, so entities with very long histories need no special handling.

The inputs are calls with ``request_id``, ``verb``, the entity's key and columns, and a rejection ``reason`` that is
null unless the call failed row-level validation.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import (
    last_per_key,
    join_aggregate,
    union_all,
    with_preceding_aggregates,
)
from shelfmark.model import OperatorResult
from shelfmark.workspace import materialize

_METADATA_COLUMNS = ["request_id", "verb", "payload", "reason", "outcome"]


class RegistrationResult(NamedTuple):
    """A ``report`` with one row per call, the updated ``table``, and the ``rejected`` calls."""

    report: DataFrame
    table: DataFrame
    rejected: DataFrame

    @property
    def result(self) -> OperatorResult:
        """The outputs to store: the table and the rejected calls."""
        return OperatorResult(self.table, self.rejected)


def to_change_rows(
    calls: DataFrame, columns: Mapping[str, Column], reason: Column
) -> DataFrame:
    """Project parsed calls to this module's input schema. ``reason`` may reference the new columns."""
    return calls.withColumns(dict(columns)).select(
        "request_id", "verb", "payload", *columns, reason.alias("reason")
    )


def is_accepted() -> Column:
    """Return a predicate matching calls with no rejection reason."""
    return F.col("reason").isNull()


def missing(field_names: Column) -> Column:
    """Build a rejection reason listing the missing fields, or null if there are none."""
    return F.when(
        F.size(field_names) > 0,
        F.concat(F.lit("missing "), F.array_join(field_names, ", ")),
    )


def select_entity_columns(calls: DataFrame) -> DataFrame:
    """Drop the call metadata, leaving only the entity columns."""
    return calls.drop(*_METADATA_COLUMNS)


def rejected(calls: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rejected calls with their original payloads, so they can be corrected and resubmitted."""
    return calls.where(~is_accepted()).select(
        "request_id", "verb", *key, "payload", "reason"
    )


def resolve_create_outcomes(
    calls: DataFrame, key: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Add each create's ``outcome``: 'invalid', 'exists' (key already stored or created earlier), or 'created'."""
    key_sources = [calls.where(is_accepted()).select(*key, "request_id")]
    if existing is not None:
        key_sources.append(existing.select(*key))
    is_new_key = F.count("request_id") == F.count("*")
    first_creates = (
        union_all(key_sources)
        .groupBy(*key)
        .agg(F.when(is_new_key, F.min("request_id")).alias("owner"))
    )
    outcome = (
        F.when(~is_accepted(), "invalid")
        .when(F.expr("request_id = owner"), "created")
        .otherwise("exists")
    )
    return (
        join_aggregate(calls, first_creates, key)
        .withColumn("outcome", outcome)
        .drop("owner")
    )


def next_number(existing: DataFrame, sequence_col: str, calls: DataFrame) -> Column:
    """Generate sequence numbers above the existing maximum, in call order and without a sort. Gaps are possible."""
    max_sequence_no = existing.agg(F.coalesce(F.max(sequence_col), F.lit(0))).scalar()
    return (
        max_sequence_no
        + 1
        + (F.col("request_id") - calls.agg(F.min("request_id")).scalar())
    )


def register(
    calls: DataFrame, key: Sequence[str], existing: DataFrame, sequence_col: str
) -> RegistrationResult:
    """Append entities with new keys to the existing table, adding any columns it lacks."""
    calls = materialize(calls)
    report = resolve_create_outcomes(calls, key, existing)
    created = report.where(F.col("outcome") == "created").withColumn(
        sequence_col, next_number(existing, sequence_col, calls)
    )
    return RegistrationResult(
        report,
        union_all([existing, select_entity_columns(created)]),
        rejected(calls, key),
    )


def upsert_entities(
    existing: DataFrame | None, calls: DataFrame, key: str
) -> DataFrame:
    """Idempotently upsert the entities from accepted calls into the existing table.

    The latest row per key is kept. Entities with a null key are deduplicated on a hash of all their columns.
    """
    accepted = calls.where(is_accepted())
    columns = select_entity_columns(accepted).columns
    combined = union_all(
        [
            accepted.select(*columns, "request_id"),
            *([] if existing is None else [existing]),
        ]
    )
    row_hash = F.when(F.col(key).isNull(), F.sha2(F.to_json(F.struct(*columns)), 256))
    latest = last_per_key(
        combined.withColumn("_identity", row_hash), [key, "_identity"], "request_id"
    )
    return latest.select(select_entity_columns(combined).columns)


def get_latest_values(
    accepted: DataFrame, key: Sequence[str], update_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the last value written to each column per entity, with ``last_verb`` and ``last_request_id``."""
    request_id = F.col("request_id")
    return accepted.groupBy(*key).agg(
        *(
            F.max_by(name, F.when(condition, request_id)).alias(name)
            for name, condition in update_conditions.items()
        ),
        F.max_by("verb", request_id).alias("last_verb"),
        F.max(request_id).alias("last_request_id"),
    )


def apply_updates_and_deletes(
    existing: DataFrame,
    calls: DataFrame,
    key: Sequence[str],
    update_conditions: Mapping[str, Column],
) -> OperatorResult:
    """Apply updates and deletes to existing entities, rejecting calls on unknown or already deleted ones."""
    calls = materialize(calls)
    first_deletes = (
        calls.where(F.col("verb") == "delete")
        .groupBy(*key)
        .agg(F.min("request_id").alias("deleted_by"))
    )
    entity_status = (
        existing.select(*key, F.lit(True).alias("is_listed"))
        .distinct()
        .join(first_deletes, list(key), "left")
    )
    reason = (
        F.when(F.col("is_listed").isNull(), "not_found")
        .when(F.col("request_id") > F.col("deleted_by"), "already_deleted")
        .otherwise(F.col("reason"))
    )
    validated = join_aggregate(calls, entity_status, key).withColumn("reason", reason)

    # Wrap each value in a struct to distinguish a column explicitly set to null from one that was never set.
    wrapped = validated.where(is_accepted()).withColumns(
        {f"new_{name}": F.struct(name) for name in update_conditions}
    )
    latest_values = get_latest_values(
        wrapped,
        key,
        {f"new_{name}": condition for name, condition in update_conditions.items()},
    )
    existing_columns = existing.columns
    updated_columns = {
        name: F.expr(
            f"if(new_{name} is null, {name if name in existing_columns else 'null'}, new_{name}.{name})"
        )
        for name in update_conditions
    }
    remaining = existing.join(latest_values, list(key), "left").where(
        ~F.col("last_verb").eqNullSafe("delete")
    )
    return OperatorResult(
        remaining.withColumns(updated_columns).select(
            *dict.fromkeys([*existing_columns, *updated_columns])
        ),
        rejected(validated, key),
    )


def replay_changes(
    calls: DataFrame, key: str, update_conditions: Mapping[str, Column]
) -> OperatorResult:
    """Return the entities that exist after all creates, updates and deletes. Deleted entities can be recreated.

    An entity exists at the time of a call if the last valid create or delete before that call is a create.
    """
    verb = F.col("verb")
    validation_error = F.when(F.col(key).isNull(), "missing_id").otherwise(
        F.col("reason")
    )
    calls = materialize(calls.withColumn("reason", validation_error))
    lifecycle_event = F.when(
        is_accepted() & verb.isin("create", "delete"), F.struct("request_id", "verb")
    )
    exists = F.col("last_turn.verb").eqNullSafe("create")
    conflict = F.when(exists & (verb == "create"), "exists").when(
        ~exists & (verb != "create"), "not_found"
    )
    validated = with_preceding_aggregates(
        calls, [key], ["request_id"], F.max, last_turn=lifecycle_event
    )
    validated = validated.withColumn("reason", F.coalesce("reason", conflict))
    state = get_latest_values(validated.where(is_accepted()), [key], update_conditions)
    return OperatorResult(
        state.where(F.col("last_verb") != "delete").drop("last_verb"),
        rejected(validated, [key]),
    )
