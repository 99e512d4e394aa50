"""Shared streaming helpers for starting queries and writing each micro-batch exactly once."""

import logging
from collections.abc import Callable, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfmark.frames import join_aggregate, union_all
from shelfmark.sinks.tables import Output, VersionedTable
from shelfmark.workspace import materialize, self_contained_step

BatchHandler = Callable[[DataFrame, int], object]

_log = logging.getLogger(__name__)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def start(
    stream: DataFrame,
    output: Output,
    checkpoint_name: str,
    batch_handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query triggered every ``interval`` (e.g. '10 seconds'), or ``availableNow`` if unset."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The union moves the batch out of the stream's own session, where adaptive query execution is disabled.
        with self_contained_step():
            batch_handler(
                create_empty_df(output.spark, batch_df.schema).union(batch_df), batch_id
            )

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", output.path(f"checkpoints/{checkpoint_name}")
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def start_table_sink(
    stream: DataFrame,
    output: Output,
    table_name: str,
    interval: str | None = None,
    write_batch: BatchHandler | None = None,
) -> StreamingQuery:
    """Write each micro-batch as a table version numbered by its batch ID, directly or through ``write_batch``.

    A batch written before a restart is not written again. It is still fully consumed, because a stateful operator
    commits its state as its output is read.
    """
    table = output.table(table_name)

    def write_if_absent(batch_df: DataFrame, batch_id: int) -> None:
        if table.exists(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            (write_batch or table.write)(batch_df, batch_id)

    return start(stream, output, table_name, write_if_absent, interval)


def merge_batch(
    table: VersionedTable,
    updates: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge a batch with the existing rows for the same keys, and upsert only those keys."""
    if table.exists():
        updates = materialize(merge_fn(updates))
        updates = union_all(
            [
                updates,
                join_aggregate(
                    table.merged(keys), updates.select(*keys), keys, "left_semi"
                ),
            ]
        )
    table.upsert(merge_fn(updates), keys, batch_id)


def start_periodic_job(
    job: Callable[[], object], output: Output, job_name: str, interval: str
) -> StreamingQuery:
    """Run a batch job periodically until the query is stopped. Failures are logged and retried on the next trigger."""

    def run_job(_batch_df: DataFrame, _batch_id: int) -> None:
        try:
            job()
        except (PySparkException, Py4JJavaError, OSError):
            _log.exception(
                "%s failed and will be tried again in %s.", job_name, interval
            )

    rate_stream = (
        output.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(rate_stream, output, job_name, run_job, interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def deduplicate_within_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle.

    Streaming deduplication sends all duplicates of a key to one task, so running this first limits skew from hot keys.
    Only the key columns are serialized to Python.
    """

    @F.arrow_udf("boolean")
    def is_first(json_keys: pa.Array) -> pa.Array:
        return pa.array(~json_keys.dictionary_encode().indices.to_pandas().duplicated())

    return stream.where(is_first.asNondeterministic()(F.to_json(F.struct(*keys))))


def deduplicate_by_first_arrival(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key: the one with the lowest ``arrival_no`` in the first micro-batch containing that key.

    ``dropDuplicates`` would pick an arbitrary row from that batch and shuffle all duplicates of a key to one task.
    Instead, an aggregation selects the row, and a key counts as new while all its rows share the same batch timestamp.
    The selected row stays in the state store, so keep the input rows narrow.
    """
    first_row = F.min_by(
        F.struct(*(name for name in stream.columns if name not in keys)), "arrival_no"
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(first_row.alias("_row"), is_new.alias("_is_new"))
        .where("_is_new")
        .select(*keys, "_row.*")
    )
