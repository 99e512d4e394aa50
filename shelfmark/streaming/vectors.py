"""Update vector indexes from a stream of bulk requests, which may be retried or arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.vectors.bulk import (
    DOCUMENT_KEY,
    merge_writes,
    parse_bulk_pairs,
    split_valid_pairs,
)
from shelfmark.sinks.tables import Output
from shelfmark.streaming.batches import (
    merge_batch,
    start_table_sink,
    deduplicate_within_batches,
)
from shelfmark.workspace import materialize

LIVE_DOCUMENTS_TABLE = "live_documents"


def upsert_documents(
    requests: DataFrame, indexes: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Apply each bulk request once and quarantine invalid writes. Read the result with ``read_current_documents``.

    The state store holds only request IDs; the documents are stored in the table.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_valid_pairs(
            materialize(parse_bulk_pairs(batch_df, indexes))
        )
        output.quarantine(LIVE_DOCUMENTS_TABLE).write(rejected_df, batch_id)
        merge_batch(
            output.table(LIVE_DOCUMENTS_TABLE),
            valid_df,
            DOCUMENT_KEY,
            merge_writes,
            batch_id,
        )

    bulk_requests = requests.where(F.col("verb") == "bulk").select(
        "request_id", "verb", "knowledge_bases", "payload"
    )
    unique_requests = deduplicate_within_batches(
        bulk_requests, ["request_id"]
    ).dropDuplicates(["request_id"])
    return start_table_sink(
        unique_requests, output, LIVE_DOCUMENTS_TABLE, interval, write_batch
    )


def read_current_documents(output: Output) -> DataFrame:
    """Return the latest version of each document with its write count."""
    return output.table(LIVE_DOCUMENTS_TABLE).merged(DOCUMENT_KEY).drop("pair_no")
