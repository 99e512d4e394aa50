"""Validate CSV uploads against their datasets' declared schemas before they are stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate
from shelfmark.functions.types import fitting_types, mask_has_type, type_name
from shelfmark.model import DATASET, OperatorResult
from shelfmark.operators.schemas import get_declared_columns
from shelfmark.operators.trees import filter_standard_files, with_address
from shelfmark.operators.uploads import attach_contents
from shelfmark.sources import delimited
from shelfmark.workspace import stage


def _get_validation_policies(
    uploads: DataFrame, datasets: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return a dataset-level ``verdict`` for each dataset with uploads, or null if its files must be parsed."""
    schema_flags = attributes.groupBy(DATASET).agg(
        F.bool_and(type_name("data_type").isNotNull()).alias("has_schema")
    )
    verdict = (
        F.when(F.coalesce("is_raw_data", F.lit(True)), "unchecked")
        .when(~F.col("has_schema").eqNullSafe(True), "no_schema")
        .alias("verdict")
    )
    target_datasets = datasets.join(uploads.select(DATASET).distinct(), DATASET)
    return target_datasets.join(schema_flags, DATASET, "left").select(*DATASET, verdict)


def _value_violation(value: Column, column: Column) -> Column:
    is_invalid = (value != "") & ~mask_has_type(
        fitting_types(value), column["type_name"]
    )
    return F.when(
        is_invalid,
        F.struct(
            "record_no", column["attribute_id"].alias("column"), value.alias("value")
        ),
    )


def validate_against_schemas(
    files: DataFrame, datasets: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Validate each CSV upload against its dataset's declared schema and report the first error.

    The ``outcome`` is 'unchecked' (raw data), 'no_schema', 'bad_header', 'bad_record', 'bad_value' or 'accepted'.
    """
    uploads = filter_standard_files(files.select("file_path", "file_bytes")).where(
        F.col("file_format") == "csv"
    )
    policies = stage(_get_validation_policies(uploads, datasets, attributes))
    needs_validation = F.col("verdict").isNull()
    with_policy = join_aggregate(uploads, policies, DATASET, "inner")
    csv_files = delimited.open_files(
        with_policy.withColumn(
            "file_bytes", F.when(needs_validation, F.col("file_bytes"))
        )
    )

    # Include the column count in the join key so that a very wide schema is not copied to every file.
    schemas = get_declared_columns(
        join_aggregate(
            attributes, policies.where(needs_validation), DATASET, "left_semi"
        )
    )
    csv_files = join_aggregate(
        csv_files.withColumn("width", F.array_size("header")),
        schemas.withColumn("width", F.array_size("columns")),
        [*DATASET, "width"],
    )
    header_matches = F.coalesce(
        F.col("header") == F.col("columns.attribute_id"), F.lit(False)
    )
    csv_files = csv_files.withColumn(
        "verdict", F.coalesce("verdict", F.when(~header_matches, "bad_header"))
    )
    records = delimited.explode_records(
        csv_files.withColumn("lines", F.when(header_matches, F.col("lines"))),
        keep_empty=True,
    )

    violations = F.zip_with(
        delimited.parse_fields(F.col("line")), "columns", _value_violation
    )
    first_errors = (
        records.withColumn(
            "offence", F.explode_outer(F.slice(F.array_compact(violations), 1, 1))
        )
        .groupBy("file_path", *DATASET, "verdict")
        .agg(
            F.min(F.when(F.col("is_malformed"), F.col("record_no"))).alias(
                "malformed_no"
            ),
            F.min("offence").alias("offence"),
        )
    )
    is_malformed = F.col("malformed_no").isNotNull()
    violation = F.when(~is_malformed, F.col("offence"))
    record_outcome = (
        F.when(is_malformed, "bad_record")
        .when(violation.isNotNull(), "bad_value")
        .otherwise("accepted")
    )
    return first_errors.select(
        "file_path",
        *DATASET,
        F.coalesce("verdict", record_outcome).alias("outcome"),
        F.coalesce("malformed_no", violation["record_no"]).alias("record_no"),
        violation["column"].alias("bad_column"),
        violation["value"].alias("bad_value"),
    )


def split_validated_files(report: DataFrame, files: DataFrame) -> OperatorResult:
    """Split a ``validate_against_schemas`` report into whole files to store (with addresses) and to quarantine."""
    is_accepted = F.col("outcome").isin("accepted", "unchecked")
    return OperatorResult(
        with_address(
            attach_contents(
                report.where(is_accepted).select("file_path", "outcome"), files
            )
        ),
        attach_contents(
            report.where(~is_accepted).withColumnRenamed("outcome", "reason"), files
        ),
    )
