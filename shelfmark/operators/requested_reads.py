"""Process a batch of read requests, verifying and parsing each file once even if several requests select it."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate, union_all
from shelfmark.functions.names import TABULAR_FORMATS, is_servable_format
from shelfmark.model import ADDRESS_KEY, DATASET, FILE_COLUMNS, value_column
from shelfmark.operators import reading
from shelfmark.operators.downloads import validate_requests
from shelfmark.operators.members import (
    EXPRESSION_KEY,
    SELECTION_KEY,
    resolve_requests,
    get_selected_addresses,
    summarise_selections,
)
from shelfmark.sources import parquet_files
from shelfmark.sources.distributions import ReadOptions
from shelfmark.workspace import materialize, stage


class Measure(NamedTuple):
    """An aggregate over a request's rows: the sum, min or max of a column, optionally transformed by ``prepare``."""

    combine: Callable[[str], Column]
    column: str
    prepare: Callable[[Column], Column] = lambda value: value


class ReadRequestResults(NamedTuple):
    """A ``report`` with one row per request, and the ``rows`` of all files read, with each file included once.

    ``refused`` has one row per unsuccessful request, or one per failed file of that request. ``rejected`` lists
    unreadable files and malformed records.
    """

    report: DataFrame
    rows: DataFrame
    refused: DataFrame
    rejected: DataFrame


def answer_reads(
    requests: DataFrame,
    datasets: DataFrame,
    formats: DataFrame,
    members: DataFrame,
    files: DataFrame,
    options: ReadOptions,
    measures: Mapping[str, Measure],
) -> ReadRequestResults:
    """Process requests (request_id, dataset, dt_str, dataset_format), setting ``outcome`` to 'read' or an error code.

    Download validation runs first, with samples always requested as CSV. The remaining checks are, in order,
    'no_files', 'failed' (checksum), 'not_tabular' and 'schema_conflict' (among the request's Parquet files). The report
    has ``file_format`` and ``file_count`` for requests that pass download validation, and ``row_count`` and the
    measures for successful reads.
    """
    requested_format = F.when(
        F.col("dt_str") == reading.SAMPLE_MEMBER, "csv"
    ).otherwise(F.col("dataset_format"))
    validated = validate_requests(
        requests.withColumn("dataset_format", requested_format), datasets, formats
    )
    selections = materialize(
        validated.where("refusal is null").select(SELECTION_KEY).distinct()
    )
    addresses = stage(get_selected_addresses(selections, members))
    servable = addresses.where(is_servable_format(F.col("file_format")))
    selected_files = join_aggregate(
        files.select(FILE_COLUMNS), servable, ADDRESS_KEY, "left_semi"
    )
    read_result = reading.read_addresses(selected_files, files, datasets, options)

    columns_by_name = {
        name: F.col(value_column(index)) for index, name in enumerate(options.names())
    }
    measure_inputs = {
        name: measure.prepare(columns_by_name[measure.column])
        for name, measure in measures.items()
    }
    count_sources = {
        "member_count": addresses,
        "file_count": selected_files,
        "failures": read_result.failed_files,
    }
    metrics = [
        *(
            df.select(*ADDRESS_KEY, F.lit(1).alias(name))
            for name, df in count_sources.items()
        ),
        read_result.rows.withColumns(measure_inputs).select(
            *ADDRESS_KEY, F.lit(1).alias("row_count"), *measure_inputs
        ),
        _find_type_conflicts(
            reading.with_file_contents(read_result.sound, files, "parquet"), options
        ),
    ]
    aggregators = dict.fromkeys([*count_sources, "row_count"], F.sum) | {
        name: measure.combine for name, measure in measures.items()
    }
    aggregators["types"] = lambda name: F.array_distinct(F.flatten(F.collect_set(name)))
    summaries = summarise_selections(
        selections, members, union_all(metrics), aggregators
    )

    outcome = (
        F.when(F.col("member_count").isNull(), "no_members")
        .when(~is_servable_format(F.col("file_format")), "format_unsupported")
        .when(F.col("file_count").isNull(), "no_files")
        .when(F.col("failures") > 0, "failed")
        .when(~F.col("file_format").isin(TABULAR_FORMATS), "not_tabular")
        .when(
            F.array_size(F.array_distinct("types.column_name")) < F.array_size("types"),
            "schema_conflict",
        )
        .otherwise("read")
    )
    is_valid_request = F.col("outcome").isin(
        "no_files", "failed", "not_tabular", "schema_conflict", "read"
    )
    is_read = F.col("outcome") == "read"
    outcomes = join_aggregate(validated, summaries, SELECTION_KEY).withColumn(
        "outcome", F.coalesce("refusal", outcome)
    )
    report = stage(
        outcomes.fillna(0, ["file_count", "row_count"]).select(
            "request_id",
            *EXPRESSION_KEY,
            "outcome",
            *(
                F.when(is_valid_request, F.col(name)).alias(name)
                for name in ("file_format", "file_count")
            ),
            *(
                F.when(is_read, F.col(name)).alias(name)
                for name in ("row_count", *measures)
            ),
        )
    )
    output_addresses = stage(
        get_selected_addresses(
            report.where(is_read).select(SELECTION_KEY).distinct(), members
        )
    )
    rows = options.label(
        join_aggregate(read_result.rows, output_addresses, ADDRESS_KEY, "left_semi")
    )
    return ReadRequestResults(
        report,
        rows,
        _build_rejections(report, members, read_result.failed_files),
        read_result.rejected,
    )


def _find_type_conflicts(contents: DataFrame, options: ReadOptions) -> DataFrame:
    """Return each address's ``types`` for columns stored with more than one type within the dataset."""
    inspected = parquet_files.inspect_files(contents, options.needed(), options.filters)
    columns = materialize(inspected.select(*ADDRESS_KEY, F.inline("stored")))
    key = [*DATASET, "column_name"]
    conflict_flags = columns.groupBy(key).agg(
        (F.min("stored_type") != F.max("stored_type")).alias("is_contested")
    )
    types = F.array(F.struct("column_name", "stored_type")).alias("types")
    return join_aggregate(
        columns, conflict_flags.where("is_contested"), key, "left_semi"
    ).select(*ADDRESS_KEY, types)


def _build_rejections(
    report: DataFrame, members: DataFrame, failed_files: DataFrame
) -> DataFrame:
    rejected = report.where("outcome != 'read'").selectExpr(
        "request_id", *SELECTION_KEY, "outcome as reason"
    )
    failed_addresses = resolve_requests(
        rejected.where("reason = 'failed'"), members, among=failed_files
    ).rows
    file_failures = failed_addresses.join(
        failed_files.withColumnRenamed("reason", "verdict"), ADDRESS_KEY
    )
    return union_all([rejected.where("reason != 'failed'"), file_failures])
