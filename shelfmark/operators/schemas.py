"""Build schemas from dataset attributes and find schema violations in stored files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from shelfmark.frames import join_aggregate, union_all, with_preceding_aggregates
from shelfmark.functions import types
from shelfmark.functions.text import title_from_identifier
from shelfmark.model import ATTRIBUTE_KEY, DATASET
from shelfmark.sources import delimited

SHEET_COLUMNS = "attribute_id attribute_index title data_type is_dataset_key description source_name".split()

# Example row for the attribute sheet of a dataset that has no attributes.
TEMPLATE_ROW = {
    "attribute_id": "example_attribute",
    "attribute_index": 0,
    "title": "Example Attribute",
    "data_type": "String",
    "is_dataset_key": False,
    "description": "Example Attribute",
}


def _attribute_order() -> list[Column]:
    return [F.coalesce("attribute_index", F.lit(-1)), F.col("attribute_no")]


def get_declared_columns(attributes: DataFrame) -> DataFrame:
    """Collect each dataset's attributes into ``columns`` in declared order. ``type_name`` is null for unknown types."""
    type_name = types.type_name("data_type").alias("type_name")
    column = F.struct(*_attribute_order(), "attribute_id", type_name, "is_dataset_key")
    return attributes.groupBy(DATASET).agg(
        F.sort_array(F.collect_list(column)).alias("columns")
    )


def get_declared_schemas(attributes: DataFrame) -> DataFrame:
    """Return each dataset's column names, Spark types and key columns, and whether all its types are known."""
    column_types = F.transform(
        "columns.type_name",
        lambda name: F.coalesce(types.to_spark_type(name), F.lit("unknown")),
    )
    return get_declared_columns(attributes).select(
        *DATASET,
        F.col("columns.attribute_id").alias("column_names"),
        column_types.alias("column_types"),
        F.filter("columns", lambda column: column["is_dataset_key"])[
            "attribute_id"
        ].alias("key_columns"),
        F.forall("columns.type_name", F.isnotnull).alias("is_usable"),
    )


def build_spark_schema(attributes: DataFrame) -> StructType:
    """Build a Spark schema from the attributes of a single dataset."""
    schemas = get_declared_schemas(attributes).take(2)
    if len(schemas) != 1:
        raise ValueError("A schema needs the attributes of exactly one dataset.")
    (schema,) = schemas
    if not schema.is_usable:
        raise ValueError(
            f"{schema.dataset_id} declares an attribute of an unknown type."
        )
    columns = zip(schema.column_names, schema.column_types)
    return StructType(
        [StructField(name, DataType.fromDDL(ddl)) for name, ddl in columns]
    )


def derive_attributes(df: DataFrame) -> DataFrame:
    """Generate draft attribute rows from a DataFrame's schema, ready to edit and register."""
    rows = [
        (field.name, index, types.to_type_name(field.dataType))
        for index, field in enumerate(df.schema)
    ]
    drafts = df.sparkSession.createDataFrame(
        rows, "attribute_id string, attribute_index int, data_type string"
    )
    return drafts.withColumn("title", title_from_identifier("attribute_id"))


def build_attribute_sheets(datasets: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return each dataset's attributes numbered in declared order, or ``TEMPLATE_ROW`` if it has none."""
    matched = attributes.join(datasets.select(DATASET), DATASET, "left_semi")
    numbered = with_preceding_aggregates(
        matched, DATASET, _attribute_order(), F.sum, rows_before=F.lit(1)
    )
    without_attributes = datasets.select(DATASET).join(
        attributes.select(DATASET).distinct(), DATASET, "left_anti"
    )
    templates = without_attributes.withColumns(
        {name: F.lit(value) for name, value in TEMPLATE_ROW.items()}
    )
    row_no = (F.coalesce("rows_before", F.lit(0)) + 1).cast("int")
    return union_all([numbered, templates]).select(
        *DATASET, row_no.alias("row_no"), *SHEET_COLUMNS
    )


def find_schema_violations(
    files: DataFrame, attributes: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Audit CSV files of non-raw datasets against their schemas, returning counts and an example per attribute."""
    typed_datasets = datasets.where(~F.col("is_raw_data")).select(DATASET)
    declared_types = (
        attributes.join(typed_datasets, DATASET, "left_semi")
        .select(*ATTRIBUTE_KEY, types.type_name("data_type").alias("type_name"))
        .where(F.col("type_name").isNotNull())
    )
    files_to_audit = files.select(*DATASET, "file_bytes").join(
        typed_datasets, DATASET, "left_semi"
    )
    # Pre-aggregate the cells before joining, leaving a few rows per column: one for each set of compatible types.
    value_stats = (
        delimited.cells(delimited.open_files(files_to_audit))
        .withColumns(
            {
                "attribute_id": F.col("column_name"),
                "fits": types.fitting_types(F.col("value")),
            }
        )
        .groupBy(*ATTRIBUTE_KEY, "fits")
        .agg(
            F.count_if(F.col("record_no") == 0).alias("headers"),
            F.count("value").alias("values"),
            F.min("value").alias("least"),
        )
    )
    is_invalid = ~types.mask_has_type(F.col("fits"), F.col("type_name"))
    file_counts = files.groupBy(DATASET).agg(F.count("*").alias("files"))
    return (
        join_aggregate(declared_types, file_counts, DATASET)
        .join(value_stats, ATTRIBUTE_KEY, "left")
        .fillna(0, ["files", "headers", "values"])
        .groupBy(ATTRIBUTE_KEY)
        .agg(
            (F.max("files") - F.sum("headers")).alias("files_lacking"),
            F.sum("values").alias("checked_values"),
            F.sum(F.when(is_invalid, F.col("values")).otherwise(0)).alias("bad_values"),
            F.min(F.when(is_invalid, F.col("least"))).alias("example_value"),
        )
    )
