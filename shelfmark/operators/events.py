"""Parse and filter change events. The parsers support both batch and streaming notifications."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate, with_columns_computed_once
from shelfmark.functions.json_values import parse_object

HEARTBEAT = "HeartBeatNotification"
DISTRIBUTION_ADDED = "DistributionAdded"

# Deduplication key: notifications that match on these columns are the same event.
EVENT_KEY = ["catalog_id", "event_id", "event_type", "event_timestamp"]

# Event payload field -> output column name.
_FIELD_TO_COLUMN = {
    "id": "event_id",
    "type": "event_type",
    "timestamp": "event_timestamp",
    "dataset": "dataset_id",
    "seriesMember": "member_id",
    "distribution": "file_format",
}
EVENT_SCHEMA = (
    ", ".join(f"{field} string" for field in _FIELD_TO_COLUMN)
    + ", metaData map<string, string>"
)


def parse_notifications(notifications: DataFrame) -> DataFrame:
    """Parse payloads into event columns and a ``meta_data`` string map. Malformed payloads are kept with a ``reason``.

    Fields in the metaData object override the event's top-level fields, even when their value is null.
    """
    event = F.col("_event")
    meta_data = F.col("_event.metaData")
    parsed = with_columns_computed_once(
        notifications, _event=parse_object(F.col("payload"), EVENT_SCHEMA)
    )
    event_columns = {
        column: F.when(
            F.map_contains_key(meta_data, field), meta_data[field]
        ).otherwise(event[field])
        for field, column in _FIELD_TO_COLUMN.items()
    }
    error_columns = {
        "payload": F.when(event.isNull(), F.col("payload")),
        "reason": F.when(event.isNull(), "no_json_object"),
    }
    return parsed.withColumns(
        {**event_columns, "meta_data": meta_data, **error_columns}
    ).drop("_event")


def parse_events(notifications: DataFrame) -> DataFrame:
    """Parse events with ``parse_notifications``, dropping malformed payloads."""
    return (
        parse_notifications(notifications)
        .where("reason is null")
        .drop("payload", "reason")
    )


def drop_heartbeats(events: DataFrame) -> DataFrame:
    """Filter out heartbeat events. Events with a null type are kept."""
    return events.where(~F.col("event_type").eqNullSafe(HEARTBEAT))


def get_last_event_ids(events: DataFrame, stopped_at: dt.datetime) -> DataFrame:
    """Return the ``last_event_id`` received for each catalog before the listener stopped."""
    received = events.where(
        F.col("event_id").isNotNull() & (F.col("received_at") < stopped_at)
    )
    return received.groupBy("catalog_id").agg(
        F.max_by("event_id", "arrival_no").alias("last_event_id")
    )


def resume_after(
    events: DataFrame, last_ids: DataFrame | Mapping[str, str]
) -> DataFrame:
    """Return the change events that arrived strictly after the first occurrence of each catalog's last event id.

    If a catalog has no last id, or the id is not found, replay it from the beginning to avoid data loss.
    """
    if not isinstance(last_ids, DataFrame):
        schema = "catalog_id string, last_event_id string"
        last_ids = events.sparkSession.createDataFrame(list(last_ids.items()), schema)
    resume_ids = last_ids.withColumn("event_id", F.col("last_event_id"))
    offsets = (
        events.select("catalog_id", "event_id", "arrival_no")
        .join(resume_ids, ["catalog_id", "event_id"])
        .groupBy("catalog_id", "last_event_id")
        .agg(F.min("arrival_no").alias("position"))
    )
    events_with_offsets = join_aggregate(
        drop_heartbeats(events), offsets, ["catalog_id"]
    )
    return events_with_offsets.where("position is null or arrival_no > position").drop(
        "position"
    )
