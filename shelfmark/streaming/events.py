"""Streaming jobs that consume change notifications, which arrive ordered by ``arrival_no``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.catalog import Catalog
from shelfmark.frames import join_aggregate, union_all
from shelfmark.functions.types import parse_as_named_type
from shelfmark.model import ADDRESS_KEY, DATASET, FILE_COLUMNS, content_columns
from shelfmark.operators.events import (
    DISTRIBUTION_ADDED,
    EVENT_KEY,
    parse_events,
    parse_notifications,
    drop_heartbeats,
)
from shelfmark.operators.integrity import fetch_verified
from shelfmark.operators.reading import subscribed
from shelfmark.sinks.tables import Output
from shelfmark.streaming.batches import (
    deduplicate_by_first_arrival,
    merge_batch,
    start_table_sink,
    deduplicate_within_batches,
)
from shelfmark.workspace import materialize

# Output table names.
EVENTS_TABLE = "events"
QUARANTINED_EVENTS_TABLE = "quarantine/events"
PASSED_EVENTS_TABLE = "passed_events"
DATASET_CHANGES_TABLE = "dataset_changes"
ANNOUNCED_FILES_TABLE = "announced_files"


def ingest_events(
    notifications: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Write deduplicated change events to ``EVENTS_TABLE`` and invalid payloads to ``QUARANTINED_EVENTS_TABLE``.

    Duplicates are dropped no matter how late they arrive. The state store holds only each event's key and first
    arrival number, never the full event. The deduplicated arrival numbers are unioned with the batch's rows, then
    joined back to them when the batch is written.
    """
    parsed_df = drop_heartbeats(parse_notifications(notifications))
    first_arrivals = deduplicate_by_first_arrival(
        parsed_df.where("reason is null").select(*EVENT_KEY, "arrival_no"), EVENT_KEY
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        rejected_df = batch_df.dropna(subset="reason").select(
            *notifications.columns, "reason"
        )
        output.table(QUARANTINED_EVENTS_TABLE).write(rejected_df, batch_id)
        new_events = batch_df.join(
            batch_df.selectExpr("first_no as arrival_no").dropna(),
            "arrival_no",
            "left_semi",
        )
        output.table(EVENTS_TABLE).write(
            new_events.drop("payload", "reason", "first_no"), batch_id
        )

    return start_table_sink(
        union_all([parsed_df, first_arrivals.selectExpr("arrival_no as first_no")]),
        output,
        EVENTS_TABLE,
        interval,
        write_batch,
    )


def ingest_events_with_bounded_state(
    notifications: DataFrame,
    output: Output,
    watermark_delay: str = "24 hours",
    interval: str | None = None,
) -> StreamingQuery:
    """Write change events to ``PASSED_EVENTS_TABLE``, deduplicated within a watermark on ``received_at``.

    Duplicates that arrive more than ``watermark_delay`` apart may be written again.
    """
    events = deduplicate_within_batches(
        drop_heartbeats(parse_events(notifications)), EVENT_KEY
    )
    deduplicated_df = events.withWatermark(
        "received_at", watermark_delay
    ).dropDuplicatesWithinWatermark(EVENT_KEY)
    return start_table_sink(deduplicated_df, output, PASSED_EVENTS_TABLE, interval)


def track_dataset_changes(
    notifications: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Maintain the event count and latest event for each dataset. Read the result with ``dataset_changes``."""
    event_at = parse_as_named_type(
        F.regexp_extract("event_timestamp", r"\A(.*)Z\z", 1), "Timestamp"
    )
    events = drop_heartbeats(parse_events(notifications)).select(
        *EVENT_KEY, "arrival_no", "dataset_id", "member_id"
    )
    valid_events = events.withColumn("event_at", event_at).dropna(
        subset=["dataset_id", "event_at"]
    )

    def merge_states(states: DataFrame) -> DataFrame:
        return states.groupBy(DATASET).agg(
            F.sum("event_count").alias("event_count"), F.max("last").alias("last")
        )

    def write_batch(new_events: DataFrame, batch_id: int) -> None:
        last_event = F.struct("event_at", "arrival_no", "event_type", "member_id")
        states = new_events.select(
            *DATASET, F.lit(1).alias("event_count"), last_event.alias("last")
        )
        merge_batch(
            output.table(DATASET_CHANGES_TABLE), states, DATASET, merge_states, batch_id
        )

    return start_table_sink(
        deduplicate_by_first_arrival(valid_events, EVENT_KEY),
        output,
        DATASET_CHANGES_TABLE,
        interval,
        write_batch,
    )


def dataset_changes(output: Output) -> DataFrame:
    """Read the current state of the table maintained by ``track_dataset_changes``."""
    current_df = output.table(DATASET_CHANGES_TABLE).merged(DATASET)
    last_event_cols = (
        F.col(f"last.{name}").alias(f"last_{name}")
        for name in ("event_at", "event_type", "member_id")
    )
    return current_df.select(*DATASET, "event_count", *last_event_cols)


def download_announced_files(
    notifications: DataFrame,
    catalog: Catalog,
    output: Output,
    interval: str | None = None,
) -> StreamingQuery:
    """Verify files of subscribed datasets when first announced, and write the results to ``ANNOUNCED_FILES_TABLE``.

    The results include the contents of files that pass verification. The catalog tables are reloaded for every
    micro-batch to pick up the current files and subscriptions.
    """
    added_events = parse_events(notifications).where(
        F.col("event_type") == DISTRIBUTION_ADDED
    )
    announcements = deduplicate_by_first_arrival(
        added_events.select(*ADDRESS_KEY, "arrival_no").dropna(), ADDRESS_KEY
    )

    def write_batch(addresses: DataFrame, batch_id: int) -> None:
        datasets, files = catalog.tables("datasets", "distribution_files")
        subscribed_addresses = materialize(addresses).join(
            subscribed(datasets), DATASET, "left_semi"
        )
        downloads = fetch_verified(
            join_aggregate(
                files.select(FILE_COLUMNS), subscribed_addresses, ADDRESS_KEY, "inner"
            ),
            files,
            datasets,
        ).select(
            *FILE_COLUMNS,
            F.col("arrival_no").alias("first_arrival_no"),
            F.when(F.col("passed"), "written").otherwise("failed").alias("outcome"),
            "verdict",
            *content_columns(files),
        )
        output.table(ANNOUNCED_FILES_TABLE).write(downloads, batch_id)

    return start_table_sink(
        announcements, output, ANNOUNCED_FILES_TABLE, interval, write_batch
    )
