"""Parse and merge bulk writes: newline-delimited JSON in which each action line is followed by its document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate, with_columns_computed_once
from shelfmark.functions.json_values import parse_object
from shelfmark.model import OperatorResult
from shelfmark.operators.vectors.indexes import INDEX_KEY

DOCUMENT_KEY = [*INDEX_KEY, "doc_id"]

_ACTION_SCHEMA = "index struct<_id: string, _index: string>"
_DOCUMENT_SCHEMA = (
    "embedding array<double>, vector array<double>, content string, `chunk-id` string"
)
_STORED_COLUMNS = ["request_id", "pair_no", "chunk_id", "content", "embedding"]


def parse_bulk_pairs(requests: DataFrame, indexes: DataFrame) -> DataFrame:
    """Parse bulk requests into one row per action/document pair, with a rejection ``reason`` for invalid pairs.

    All pairs in a request target the first _index its actions specify. An empty request produces one row.
    """
    lines = F.array_remove(F.split("payload", "\r?\n"), "")
    bulk_requests = with_columns_computed_once(
        requests.where(F.col("verb") == "bulk"), lines=lines
    )
    action_lines = F.filter("lines", lambda _, i: i % 2 == 0)
    actions = F.transform(
        action_lines, lambda line: parse_object(line, _ACTION_SCHEMA)["index"]
    )
    keyed_requests = with_columns_computed_once(
        bulk_requests, action=actions, line=F.filter("lines", lambda _, i: i % 2 == 1)
    ).select(
        "request_id",
        F.when(F.array_size("knowledge_bases") == 1, F.get("knowledge_bases", 0)).alias(
            "knowledge_base"
        ),
        F.get(F.array_compact("action._index"), 0).alias("index_name"),
        F.arrays_zip("action", "line").alias("pairs"),
    )
    pairs = keyed_requests.select(
        "request_id", *INDEX_KEY, F.posexplode_outer("pairs").alias("pair_no", "pair")
    )
    document = F.col("document")
    parsed = with_columns_computed_once(
        pairs, document=parse_object(F.col("pair.line"), _DOCUMENT_SCHEMA)
    ).select(
        "request_id",
        "pair_no",
        *INDEX_KEY,
        F.col("pair.action._id").alias("doc_id"),
        document.isNotNull().alias("has_document"),
        document["chunk-id"].alias("chunk_id"),
        document["content"].alias("content"),
        _extract_embedding(document, F.col("pair.line")).alias("embedding"),
    )
    reason = (
        F.when(F.col("knowledge_base").isNull(), "not_one_knowledge_base")
        .when(F.col("index_name").isNull(), "no_index_named")
        .when(F.col("dimension").isNull(), "undefined_index")
        .when(F.col("doc_id").isNull(), "bad_action")
        .when(~F.col("has_document"), "bad_document")
        .when(
            F.col("embedding").isNull() | F.exists("embedding", F.isnull), "bad_vector"
        )
        .when(F.size("embedding") != F.col("dimension"), "wrong_dimension")
    )
    validated = join_aggregate(
        parsed, indexes.select(*INDEX_KEY, "dimension"), INDEX_KEY
    ).withColumn("reason", reason)
    return validated.drop("dimension", "has_document")


def _extract_embedding(document: Column, line: Column) -> Column:
    """Return 'embedding', falling back to 'vector' only if it is missing, not if it is malformed."""
    is_missing = (
        ~line.contains("embedding") | F.get_json_object(line, "$.embedding").isNull()
    )
    return F.coalesce(document["embedding"], F.when(is_missing, document["vector"]))


def split_valid_pairs(pairs: DataFrame) -> OperatorResult:
    """Split pairs into valid writes, each with a ``write_count`` of 1, and rejected rows."""
    is_valid = F.col("reason").isNull()
    return OperatorResult(
        pairs.where(is_valid).select(
            *DOCUMENT_KEY,
            *_STORED_COLUMNS,
            F.lit(1).cast("bigint").alias("write_count"),
        ),
        pairs.where(~is_valid)
        .select("request_id", "pair_no", *DOCUMENT_KEY, "reason")
        .distinct(),
    )


def merge_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write and total ``write_count`` per document. Results can be merged again in any order."""
    latest_write = F.max_by(
        F.struct(*_STORED_COLUMNS), F.struct("request_id", "pair_no")
    )
    merged = writes.groupBy(DOCUMENT_KEY).agg(
        latest_write.alias("last"), F.sum("write_count").alias("write_count")
    )
    return merged.select(*DOCUMENT_KEY, "last.*", "write_count")


def stored_documents(pairs: DataFrame) -> OperatorResult:
    """Return the indexed documents after upserting all valid pairs, along with the rejected pairs.

    Retried requests are idempotent, so no shuffle is needed to deduplicate their payloads first.
    """
    writes, rejected = split_valid_pairs(pairs)
    return OperatorResult(merge_writes(writes).drop("pair_no", "write_count"), rejected)
