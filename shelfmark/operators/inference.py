"""Infer dataset schemas from file contents, and read files that have no declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.frames import join_aggregate
from shelfmark.functions import json_values, types
from shelfmark.functions.names import RAW, validate_tabular_format
from shelfmark.model import ATTRIBUTE_KEY, DATASET, OperatorResult
from shelfmark.operators.schemas import build_spark_schema
from shelfmark.sources import archives, delimited, json_lines, parquet_files
from shelfmark.sources.distributions import ReadOptions, parse_files
from shelfmark.workspace import materialize, stage


def _profile_column_types(
    files: DataFrame, file_format: str, delimiter: str | None
) -> DataFrame:
    """Return rows that each summarize ``value_count`` values of a file's column, with their compatible type mask."""
    if file_format == "parquet":
        return parquet_files.get_column_metadata(files).withColumn(
            "fits", types.supertype_mask(F.col("type_name"))
        )
    if file_format == "json":
        values = json_lines.cells(files).withColumn(
            "fits", json_values.compatible_type_mask(F.col("value"))
        )
    else:
        delimited_files = (
            archives.unzip(files, test_first=True) if file_format == RAW else files
        )
        cells = delimited.cells(delimited.open_files(delimited_files, delimiter))
        values = cells.withColumn("fits", types.fitting_types(F.col("value")))
    return values.withColumn("value_count", F.col("value").isNotNull().cast("bigint"))


def infer_attributes(
    files: DataFrame, file_format: str = "csv", delimiter: str | None = ","
) -> DataFrame:
    """Infer each dataset's attributes from a full scan of its files. A single outlier can widen a column's type.

    A column's index is its position in the first file containing it. ``delimiter=None`` detects the delimiter per file.
    """
    validate_tabular_format(file_format)
    position_stats = (
        _profile_column_types(
            files.select("file_id", *DATASET, "file_bytes"), file_format, delimiter
        )
        .groupBy(*DATASET, F.col("column_name").alias("attribute_id"), "position")
        .agg(
            F.min("file_id").alias("file_id"),
            F.bit_and("fits").alias("fits"),
            F.sum("value_count").alias("values"),
        )
    )
    return position_stats.groupBy(ATTRIBUTE_KEY).agg(
        F.min(F.struct("file_id", "position"))["position"].alias("attribute_index"),
        types.narrowest_type(F.bit_and("fits")).alias("data_type"),
        F.sum("values").alias("value_count"),
    )


def infer_schema(
    files: DataFrame, file_format: str, delimiter: str | None = ","
) -> StructType:
    """Infer a Spark schema from one dataset's files. The schema is empty if the files have no columns."""
    attributes = materialize(infer_attributes(files, file_format, delimiter))
    if attributes.isEmpty():
        return StructType()
    return build_spark_schema(
        attributes.withColumns(
            {"attribute_no": F.lit(0), "is_dataset_key": F.lit(False)}
        )
    )


def read_inferred(files: DataFrame) -> OperatorResult:
    """Read one dataset's delimited files into a typed table, inferring delimiters and column types."""
    return parse_files(
        files,
        "csv",
        ReadOptions(infer_schema(files, "csv", delimiter=None), delimiter=None),
    )


def read_without_schema(files: DataFrame) -> OperatorResult:
    """Read delimited files from multiple datasets, inferring delimiters and each dataset's column types.

    Schemas differ between datasets, so the result is in long format: one row per field, with the value in the column
    for its type. Files with encoding or quoting errors are parsed on a best-effort basis and reported.
    """
    inferred = infer_attributes(files, delimiter=None)
    column_types = stage(
        inferred.select(
            *DATASET, F.col("attribute_id").alias("column_name"), "data_type"
        )
    )
    opened_files = delimited.open_files(files, delimiter=None)
    cells = delimited.cells(opened_files).where("record_no > 0")
    typed_columns = {
        f"{name.lower()}_value": F.when(
            F.col("data_type") == name, types.parse_as_named_type(F.col("value"), name)
        )
        for name in (*types.INFERRED_TYPES, "String")
    }
    malformed_files = (
        opened_files.dropna(subset="fault")
        .drop("header", "lines")
        .withColumnRenamed("fault", "reason")
    )
    return OperatorResult(
        join_aggregate(cells, column_types, [*DATASET, "column_name"])
        .withColumns(typed_columns)
        .drop("value"),
        malformed_files,
    )


def check_union_compatibility(files: DataFrame) -> DataFrame:
    """Report per dataset whether all CSV headers match, the union-by-name columns, and those missing in some files."""
    headers = (
        delimited.open_files(files.select("file_id", *DATASET, "file_bytes"))
        .where(F.col("header").isNotNull())
        .groupBy(*DATASET, "header")
        .agg(F.count("*").alias("files"), F.min("file_id").alias("file_id"))
    )
    # Every header has exactly one name at position 0, so those rows give the dataset's header and file counts.
    is_first_column = F.col("position") == 0
    column_stats = (
        headers.select(
            "*",
            F.posexplode(delimited.nullify_duplicate_names(F.col("header"))).alias(
                "position", "name"
            ),
        )
        .where(F.col("name").isNotNull())
        .groupBy(*DATASET, "name")
        .agg(
            F.min(F.struct("file_id", "position")).alias("first_seen"),
            F.sum("files").alias("files"),
            F.count_if(is_first_column).alias("headers_led"),
            F.sum(F.when(is_first_column, F.col("files"))).alias("files_led"),
        )
    )
    summary = column_stats.groupBy(DATASET).agg(
        F.sum("files_led").alias("file_count"),
        F.sum("headers_led").alias("header_count"),
        F.sort_array(F.collect_list(F.struct("first_seen", "name", "files"))).alias(
            "columns"
        ),
    )
    return summary.select(
        *DATASET,
        "file_count",
        "header_count",
        (F.col("header_count") == 1).alias("is_strict"),
        F.col("columns.name").alias("union_columns"),
        F.filter("columns", lambda column: column["files"] < F.col("file_count"))[
            "name"
        ].alias("partial_columns"),
    )
