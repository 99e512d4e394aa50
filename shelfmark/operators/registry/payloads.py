"""Serialise registry rows back to JSON call payloads for migration to another platform or catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import matching_condition_names

# Registry column -> field name in the platform's JSON payloads.
DATASET_FIELD_MAPPING = {
    "dataset_id": "identifier",
    "title": "title",
    "description": "description",
    "categories": "category",
    "regions": "region",
    "status": "status",
    "dataset_type": "type",
    "container_type": "containerType",
    "frequency": "frequency",
    "is_raw_data": "isRawData",
    "is_active": "isActive",
    "delivery_channels": "deliveryChannel",
    "tags": "tag",
    "created_date": "createdDate",
    "modified_date": "modifiedDate",
    "application_id": "applicationId",
}
PRODUCT_FIELD_MAPPING = {
    "product_id": "identifier",
    "title": "title",
    "description": "description",
    "short_abstract": "shortAbstract",
    "categories": "category",
    "regions": "region",
    "status": "status",
    "is_active": "isActive",
    "release_date": "releaseDate",
    "dataset_ids": "dataset",
}
ATTRIBUTE_FIELD_MAPPING = {
    "attribute_id": "identifier",
    "attribute_index": "index",
    "data_type": "dataType",
    "title": "title",
    "description": "description",
    "is_dataset_key": "isDatasetKey",
    "source_name": "source",
}


def to_payloads(
    df: DataFrame, key: Sequence[str], field_mapping: Mapping[str, str]
) -> DataFrame:
    """Serialise each row's non-null fields to a JSON ``payload`` and list them, sorted, in ``field_names``.

    ``field_mapping`` maps the columns to export to their JSON field names.
    """
    fields = {name: F.col(column) for column, name in field_mapping.items()}
    payload_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    return df.select(
        *key,
        matching_condition_names(
            **{name: fields[name].isNotNull() for name in sorted(fields)}
        ).alias("field_names"),
        F.to_json(payload_struct, {"ignoreNullFields": "true"}).alias("payload"),
    )
