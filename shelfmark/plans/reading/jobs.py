"""Jobs that read datasets from tables or distribution files. If ``folder`` is set, files are read from there instead."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.catalog import Catalog, Datasets
from shelfmark.functions.dates import LATEST
from shelfmark.functions.filters import Filters, filter_and_select
from shelfmark.functions.names import RAW
from shelfmark.model import DATASET, MEMBER_KEY, OperatorResult
from shelfmark.operators import inference, reading
from shelfmark.operators.downloads import parse_download_requests
from shelfmark.operators.requested_reads import Measure
from shelfmark.plans import QUOTE_COLUMNS, QUOTE_SCHEMA
from shelfmark.sinks.tables import Output
from shelfmark.sources import delimited
from shelfmark.sources.distributions import ReadOptions, parse_files, parse_folder

Columns = Sequence[str] | None

SPRING_DATE_RANGE = "20250301:20250531"

# High-priced quotes in the major currencies, or high-volume over-the-counter trades.
NOTABLE_QUOTE_FILTERS = [
    [("currency", "in", ["ALD", "BRN"]), ("price", ">", 100)],
    [("venue", "=", "otc"), ("volume", ">=", 1000)],
]
# Thinly traded quotes: low volume outside the main venues, or selected quotes in the minor currencies.
THIN_QUOTE_FILTERS = [
    [
        ("venue", "not in", ["harbor", "uptown", "auction"]),
        ("price", "!=", 100),
        ("volume", "<", 200),
    ],
    [("currency", "==", "DUC"), ("price", ">", 150)],
    [("currency", "in", ["ESK", "FLN"]), ("price", ">=", 0), ("volume", "<=", 50)],
]


def read_dataset_by_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    datasets: Datasets = None,
    expression: str = SPRING_DATE_RANGE,
    columns: Columns = ("instrument", "observed_at", "price", "volume"),
    filters: Filters | None = NOTABLE_QUOTE_FILTERS,
) -> DataFrame:
    """Read the members of subscribed datasets that match a date expression, and report datasets that yield no data."""
    rows, rejected = Catalog(spark, data_dir).read(
        datasets, expression, columns, filters
    )
    Output(spark, output_dir).save(refused_datasets=rejected)
    return rows


def read_latest_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    datasets: Datasets = None,
) -> DataFrame:
    """Read the latest snapshot of each subscribed dataset in full, and report datasets with no snapshot."""
    return read_dataset_by_date(
        spark,
        data_dir,
        output_dir,
        datasets=datasets,
        expression=LATEST,
        columns=None,
        filters=None,
    )


def filter_rows_with_nulls(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Columns = ("instrument", "price", "volume", "currency", "venue"),
    filters: Filters = THIN_QUOTE_FILTERS,
) -> DataFrame:
    """Apply filters in disjunctive normal form (OR of ANDs). Null matches only 'not in'; NaN fails all ordering comparisons."""
    return filter_and_select(
        Catalog(spark, data_dir).table("series_rows"), columns, filters, keep=MEMBER_KEY
    )


def read_verified_csv_by_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    datasets: Datasets = None,
    expression: str = SPRING_DATE_RANGE,
    schema: str = QUOTE_SCHEMA,
    columns: Columns = QUOTE_COLUMNS,
    filters: Filters | None = (("volume", ">=", 100),),
) -> DataFrame:
    """Read subscribed datasets' CSV files for a date range. A dataset is skipped if any selected file fails verification."""
    result = Catalog(spark, data_dir).read_files(
        datasets, expression, "csv", schema, columns, filters
    )
    Output(spark, output_dir).save(
        refused_datasets=result.refused_datasets,
        aborted_datasets=result.failed_files,
        malformed_records=result.rejected,
    )
    return result.rows


def _parse_distributions(
    spark: SparkSession, data_dir: str, folder: str | None, file_format: str, *read_args
) -> OperatorResult:
    if folder is not None:
        return parse_folder(spark, folder, file_format, ReadOptions(*read_args))
    return parse_files(
        Catalog(spark, data_dir).contents(file_format),
        file_format,
        ReadOptions(*read_args),
    )


def read_csv_distributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    schema: str = QUOTE_SCHEMA,
    columns: Columns = (*QUOTE_COLUMNS, "note"),
    filters: Filters | None = ([("price", ">", 50)], [("currency", "=", "CRW")]),
) -> DataFrame:
    """Read all CSV files into one typed table, tolerating schema drift in headers, and quarantine malformed records."""
    rows, rejected = _parse_distributions(
        spark, data_dir, folder, "csv", schema, columns, filters
    )
    Output(spark, output_dir).quarantine("csv_records").write(rejected)
    return rows


def read_json_distributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    schema: str = QUOTE_SCHEMA,
    columns: Columns = (*QUOTE_COLUMNS, "note"),
    filters: Filters | None = (("currency", "not in", ["ALD", "BRN"]),),
) -> DataFrame:
    """Read all JSON Lines files into one typed table, and quarantine lines that are not valid JSON objects."""
    rows, rejected = _parse_distributions(
        spark, data_dir, folder, "json", schema, columns, filters
    )
    Output(spark, output_dir).quarantine("json_lines").write(rejected)
    return rows


def read_parquet_distributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    schema: str = QUOTE_SCHEMA,
    columns: Columns = (*QUOTE_COLUMNS, "currency"),
    filters: Filters | None = (
        ("price", "<=", 150),
        ("as_of", ">=", dt.date(2025, 2, 1)),
    ),
) -> DataFrame:
    """Read each dataset's Parquet files with a common schema, and report unreadable files and type conflicts."""
    rows, rejected = _parse_distributions(
        spark, data_dir, folder, "parquet", schema, columns, filters
    )
    Output(spark, output_dir).quarantine("parquet_files").write(rejected)
    return rows


def read_zipped_distributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    schema: str = QUOTE_SCHEMA,
    columns: Columns = QUOTE_COLUMNS,
    filters: Filters | None = None,
) -> DataFrame:
    """Read the zipped CSV files in all raw distributions, and quarantine corrupt archives and malformed records."""
    rows, rejected = _parse_distributions(
        spark, data_dir, folder, RAW, schema, columns, filters
    )
    Output(spark, output_dir).quarantine("archives").write(rejected)
    return rows


def read_sample_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each subscribed dataset's verified sample, returning the column names and field values of each record."""
    catalog = Catalog(spark, data_dir)
    sample_files = catalog.files(
        expression=reading.SAMPLE_MEMBER, file_format="csv"
    ).rows
    files, datasets = catalog.tables("distribution_files", "datasets")
    verified_files = reading.with_file_contents(
        reading.verify_selected_files(sample_files, files, datasets).rows, files, "csv"
    )
    records = delimited.explode_records(delimited.open_files(verified_files)).where(
        "not is_malformed"
    )
    names = F.col("header").alias("column_names")
    values = delimited.parse_fields(F.col("line")).alias("field_values")
    return records.select("file_id", "record_no", *DATASET, names, values)


def read_member_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the raw bytes of all files for the members named in download requests. The format defaults to Parquet."""
    catalog = Catalog(spark, data_dir)
    addresses = parse_download_requests(
        catalog.calls("member", "download"), default_expression=None
    ).withColumns(
        {
            "member_id": F.col("dt_str"),
            "file_format": F.coalesce("dataset_format", F.lit("parquet")),
        }
    )
    return reading.get_files_by_address(catalog.table("distribution_files"), addresses)


def read_csv_any_dialect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all delimited files without a schema, inferring delimiters and types, and return one row per field.

    Files with invalid UTF-8 or stray quotes are still read, and are listed in ``mended_files``.
    """
    rows, repaired_files = inference.read_without_schema(
        Catalog(spark, data_dir).contents("csv", "psv")
    )
    Output(spark, output_dir).save(mended_files=repaired_files)
    return rows


def read_requested_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the data for each download request in its format, and return quote aggregates or the reason there is no data.

    Each file's rows are written only once, regardless of how many requests read it.
    """
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir)

    def finite_or_null(price: Column) -> Column:
        return F.when(F.abs(price) < math.inf, price)

    measures = {
        "price_sum": Measure(F.sum, "price", finite_or_null),
        "price_count": Measure(
            F.sum, "price", lambda price: finite_or_null(price).isNotNull().cast("int")
        ),
        "max_volume": Measure(F.max, "volume"),
        "first_as_of": Measure(F.min, "as_of"),
        "last_as_of": Measure(F.max, "as_of"),
    }
    requests = parse_download_requests(catalog.calls("member", "download"))
    result = catalog.answer_reads(
        requests, ReadOptions(QUOTE_SCHEMA, QUOTE_COLUMNS), measures
    )
    output.save_result("requested_rows", OperatorResult(result.rows, result.rejected))
    output.save(refused_calls=result.refused)
    metric_columns = [
        "row_count",
        "mean_price",
        "max_volume",
        "first_as_of",
        "last_as_of",
    ]
    report = result.report.withColumn(
        "mean_price", F.try_divide("price_sum", "price_count")
    )
    return report.select(
        "request_id", "outcome", "file_format", "file_count", *metric_columns
    )
