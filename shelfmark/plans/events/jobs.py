"""Jobs that process the change event stream.

A streaming job processes all available data and stops; rerunning it with the same ``output_dir`` resumes from its
checkpoint. By default, all new files form one micro-batch, so row order does not matter. If the files were written in
arrival order, ``files_per_batch`` can split a large backlog into smaller micro-batches.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.catalog import Catalog
from shelfmark.frames import repartition_small_scan
from shelfmark.model import ADDRESS_KEY
from shelfmark.operators import events
from shelfmark.operators.documents import flatten_json
from shelfmark.operators.events import EVENT_KEY
from shelfmark.sinks.tables import Output
from shelfmark.streaming import events as streams
from shelfmark.streaming.batches import await_all
from shelfmark.workspace import materialize

LISTENER_STOPPED_AT = dt.datetime(2025, 5, 1, tzinfo=dt.UTC)


def listen_to_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream notifications into a deduplicated table of change events, dropping heartbeats."""
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir)
    await_all(
        streams.ingest_events(catalog.stream("notifications", files_per_batch), output)
    )
    event_log = output.table(streams.EVENTS_TABLE).history()
    return event_log.select(
        "arrival_no", *EVENT_KEY, "dataset_id", "member_id", "file_format"
    )


def dedupe_events_bounded_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dedupe_window: str = "24 hours",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate events within ``dedupe_window`` using bounded state, and count how often each event was emitted."""
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir)
    await_all(
        streams.ingest_events_with_bounded_state(
            catalog.stream("notifications", files_per_batch), output, dedupe_window
        )
    )
    return (
        output.table(streams.PASSED_EVENTS_TABLE)
        .history()
        .groupBy(EVENT_KEY)
        .agg(F.count("*").alias("times_passed"))
    )


def dataset_change_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of the latest change per dataset, tolerating late and duplicate events."""
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir)
    await_all(
        streams.track_dataset_changes(
            catalog.stream("notifications", files_per_batch), output
        )
    )
    return streams.dataset_changes(output)


def event_driven_download(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Verify and store the files of subscribed datasets as their events arrive, processing each file once."""
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir)
    await_all(
        streams.download_announced_files(
            catalog.stream("notifications", files_per_batch), catalog, output
        )
    )
    return (
        output.table(streams.ANNOUNCED_FILES_TABLE)
        .history()
        .select("file_id", *ADDRESS_KEY, "first_arrival_no", "outcome")
    )


def resume_after_event(
    spark: SparkSession,
    data_dir: str,
    *,
    last_event_ids: Mapping[str, str] | None = None,
    stopped_at: dt.datetime = LISTENER_STOPPED_AT,
) -> DataFrame:
    """Return the change events a stopped listener receives when resuming after its last seen event ID.

    ``last_event_ids`` maps each catalog to its last seen ID. If omitted, the IDs are derived from ``stopped_at``.
    """
    event_columns = ["event_id", "event_type", "event_timestamp", "dataset_id"]
    parsed = events.parse_events(
        repartition_small_scan(
            Catalog(spark, data_dir).table("notifications"), "arrival_no"
        )
    )
    parsed = materialize(
        parsed.select("arrival_no", "received_at", "catalog_id", *event_columns)
    )
    last_ids = (
        events.get_last_event_ids(parsed, stopped_at)
        if last_event_ids is None
        else last_event_ids
    )
    return events.resume_after(parsed, last_ids).select(
        "arrival_no", "catalog_id", "last_event_id", *event_columns
    )


def flatten_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw event payload into dotted field paths and their values."""
    notifications = (
        Catalog(spark, data_dir).table("notifications").select("arrival_no", "payload")
    )
    return flatten_json(repartition_small_scan(notifications, "arrival_no")).select(
        "arrival_no", "field_path", "field_value"
    )
