"""Jobs for declared and inferred schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.catalog import Catalog
from shelfmark.frames import union_all
from shelfmark.functions.names import TABULAR_FORMATS
from shelfmark.model import DATASET
from shelfmark.operators import inference, schemas
from shelfmark.sinks.exports import export
from shelfmark.sinks.tables import Output


def declared_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each dataset's ordered table schema and key columns from its declared attributes."""
    return schemas.get_declared_schemas(
        Catalog(spark, data_dir).table("dataset_attributes")
    )


def export_attribute_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each dataset's attributes to CSV in declared order, with a template row for datasets without attributes."""
    sheets = schemas.build_attribute_sheets(
        *Catalog(spark, data_dir).tables("datasets", "dataset_attributes")
    )
    export(
        sheets.sortWithinPartitions(*DATASET, "row_no"),
        Output(spark, output_dir).new_path("sheets"),
        "csv",
    )
    return sheets


def infer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's attributes from the headers and values of all its CSV files."""
    return inference.infer_attributes(Catalog(spark, data_dir).contents("csv"))


def infer_schemas_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types for each dataset and tabular format."""
    catalog = Catalog(spark, data_dir)
    return union_all(
        inference.infer_attributes(catalog.contents(fmt), fmt).select(
            F.lit(fmt).alias("file_format"), "*"
        )
        for fmt in TABULAR_FORMATS
    )


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored CSV data against the declared types, returning counts and a sample invalid value per attribute."""
    catalog = Catalog(spark, data_dir)
    return schemas.find_schema_violations(
        catalog.contents("csv"), *catalog.tables("dataset_attributes", "datasets")
    )


def strict_union_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each dataset's CSV files share the same header, and list the columns a union by name would produce."""
    return inference.check_union_compatibility(Catalog(spark, data_dir).contents("csv"))
