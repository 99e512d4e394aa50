"""Catalog table schemas and readers. Each table is a ``<name>.parquet`` file or directory under a common root."""

from pyspark.sql import DataFrame, SparkSession

_NODE_SCHEMA = "struct<entity_type: string, entity_id: string, attribute_id: string, data_space: string>"

TABLE_SCHEMAS = {
    "datasets": """
        dataset_no bigint, catalog_id string, dataset_id string, title string, description string,
        categories array<string>, regions array<string>, status string, dataset_type string, container_type string,
        frequency string, coverage_start_date string, coverage_end_date string, is_raw_data boolean,
        is_active boolean, delivery_channels array<string>, tags array<string>, created_date string,
        modified_date string, application_id struct<id: string, type: string>""",
    "products": """
        product_no bigint, catalog_id string, product_id string, title string, description string,
        short_abstract string, categories array<string>, regions array<string>, status string, is_active boolean,
        release_date string, dataset_ids array<string>""",
    "dataset_attributes": """
        attribute_no bigint, catalog_id string, dataset_id string, attribute_id string, attribute_index int,
        data_type string, title string, description string, is_dataset_key boolean, source_name string""",
    "series_members": """
        catalog_id string, dataset_id string, member_id string, created_date string, from_date string,
        to_date string""",
    "series_rows": """
        catalog_id string, dataset_id string, member_id string, instrument string, observed_at timestamp,
        price double, volume bigint, currency string, venue string, note string""",
    "distribution_files": """
        file_id bigint, catalog_id string, dataset_id string, member_id string, file_format string, file_name string,
        checksum_text string, checksum_algorithm string, file_bytes binary""",
    "local_files": "file_path string, tree_name string, scan_no int, mtime timestamp, file_bytes binary",
    "change_pages": "listing_id bigint, page_no int, catalog_id string, payload string",
    "feed_snapshots": "listing_id bigint, page_no int, feed_no int, catalog_id string, payload string",
    "file_revisions": """
        revision_id bigint, feed_no int, catalog_id string, dataset_id string, member_id string, file_format string,
        checksum_text string, checksum_algorithm string, file_bytes binary""",
    "notifications": "arrival_no bigint, received_at timestamp, catalog_id string, payload string",
    "catalog_requests": """
        request_id bigint, requested_at timestamp, catalog_id string, entity string, verb string, parent_id string,
        entity_id string, payload string""",
    "lineage_requests": f"""
        request_id bigint, requested_at timestamp, link_kind string, verb string, target_node {_NODE_SCHEMA},
        source_nodes array<{_NODE_SCHEMA}>, term_id string, is_kde boolean""",
    "vector_requests": """
        request_id bigint, requested_at timestamp, verb string, knowledge_bases array<string>, index_name string,
        question string, payload string""",
}

# Sort columns for each listing table.
LISTING_SORT_KEYS = {
    "datasets": ["dataset_no"],
    "products": ["product_no"],
    "dataset_attributes": [
        "catalog_id",
        "dataset_id",
        "attribute_index",
        "attribute_no",
    ],
    "series_members": ["catalog_id", "dataset_id", "member_id"],
    "distribution_files": ["file_id"],
}


def read_table(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps stored without a time zone are read as UTC."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{root}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, root: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files, oldest first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a plain path to a single file; a glob pattern can match a file or a directory.
    return reader.parquet(f"{root}/{{{table_name}.parquet}}")
