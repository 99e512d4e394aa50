"""Build and parse vector index definitions. Each index is defined by the first 'define' request that names it."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import first_per_key, with_columns_computed_once
from shelfmark.functions.json_values import parse_object
from shelfmark.functions.types import parse_as_named_type
from shelfmark.operators.documents import flatten_json

INDEX_KEY = ["knowledge_base", "index_name"]

_DEFINITION_SCHEMA = """
    settings struct<index: struct<
        provided_name: string, creation_date: string, number_of_shards: string, number_of_replicas: string>>,
    mappings struct<properties: map<string, struct<type: string, dimension: string>>>"""

# Supported timestamp range (years 1 to 9999, inclusive) in epoch milliseconds.
_EARLIEST_MILLIS = -62_135_596_800_000
_LATEST_MILLIS = 253_402_300_799_999


def build_index_definition(
    name: str, dimension: int = 1536, shards: int = 1, replicas: int = 1
) -> str:
    """Build the 'define' request payload for an index of passages and their embeddings."""
    settings = {
        "provided_name": name,
        "knn": True,
        "number_of_shards": shards,
        "number_of_replicas": replicas,
    }
    fields = {"vector": {"type": "knn_vector", "dimension": dimension}}
    fields |= {field: {"type": "text"} for field in ("content", "chunk-id")}
    return json.dumps(
        {"settings": {"index": settings}, "mappings": {"properties": fields}}
    )


def _parse_definitions(requests: DataFrame) -> DataFrame:
    define_requests = requests.where(F.col("verb") == "define")
    definitions = with_columns_computed_once(
        define_requests, body=parse_object(F.col("payload"), _DEFINITION_SCHEMA)
    ).select(
        F.get("knowledge_bases", 0).alias("knowledge_base"),
        F.substring_index("body.settings.index.provided_name", "index-", -1).alias(
            "index_name"
        ),
        "request_id",
        "payload",
        F.col("body.settings.index").alias("settings"),
        F.map_entries("body.mappings.properties").alias("properties"),
    )
    return first_per_key(definitions.dropna(subset=INDEX_KEY), INDEX_KEY, "request_id")


def _parse_epoch_millis(text: Column) -> Column:
    millis = parse_as_named_type(text, "Long")
    return F.when(millis.between(_EARLIEST_MILLIS, _LATEST_MILLIS), millis)


def summarise_indexes(requests: DataFrame) -> DataFrame:
    """Return each index's vector field (the last of type knn_vector), dimension, shards, replicas and creation time."""
    vector_field = F.try_element_at(
        F.filter("properties", lambda field: field["value"]["type"] == "knn_vector"),
        F.lit(-1),
    )
    count_columns = (
        parse_as_named_type(
            F.coalesce(f"settings.number_of_{name}", F.lit("1")), "Integer"
        ).alias(name)
        for name in ("shards", "replicas")
    )
    return _parse_definitions(requests).select(
        *INDEX_KEY,
        vector_field["key"].alias("vector_field"),
        parse_as_named_type(vector_field["value"]["dimension"], "Integer").alias(
            "dimension"
        ),
        *count_columns,
        F.timestamp_millis(_parse_epoch_millis(F.col("settings.creation_date"))).alias(
            "created_at"
        ),
    )


def _method_path(field_name: Column) -> Column:
    return F.array(F.lit("mappings"), F.lit("properties"), field_name, F.lit("method"))


def get_index_details(requests: DataFrame) -> DataFrame:
    """Flatten index settings and mappings to dotted paths, omitting the unsupported ``method`` of vector fields."""
    vector_fields = F.filter(
        "properties", lambda field: field["value"]["type"].rlike("(?i)vector|knn")
    )["key"]
    unsupported_paths = F.transform(vector_fields, _method_path)
    flattened = flatten_json(
        _parse_definitions(requests).select(
            *INDEX_KEY, unsupported_paths.alias("unsupported"), "payload"
        )
    )

    path = F.col("field_path")
    value = F.col("field_value")
    millis = F.when(path == "settings.index.creation_date", _parse_epoch_millis(value))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    timestamp_text = F.timestamp_add("SECOND", F.floor(millis / 1000), epoch).cast(
        "string"
    )
    created_at = F.concat(
        timestamp_text, F.lit("."), F.lpad(F.pmod(millis, 1000).cast("string"), 3, "0")
    )
    is_unsupported = F.array_contains("unsupported", F.slice("keys", 1, 4)).eqNullSafe(
        True
    )
    return flattened.where(~is_unsupported).select(
        *INDEX_KEY,
        path.alias("setting_path"),
        F.coalesce(created_at, value).alias("setting_value"),
    )
