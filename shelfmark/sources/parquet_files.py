"""Decode Parquet files stored in a ``file_bytes`` column with Arrow in the tasks, as Spark's reader cannot open them.

Only the requested columns are decoded, and row groups are pruned when their statistics rule out a filter match.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from shelfmark.arrow_tasks import BATCH_ROWS, flat_map_rows
from shelfmark.frames import join_aggregate, union_all
from shelfmark.functions.filters import Filters, to_conjunctions, may_match_range
from shelfmark.functions.types import parse_as_type
from shelfmark.model import OperatorResult, value_column
from shelfmark.workspace import materialize, stage

_CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, ValueError)
_INSPECTION_SCHEMA = (
    "stored array<struct<column_name: string, stored_type: string>>, error string"
)

# Maps each type name to a predicate matching the Arrow types it covers. All other types are read as String.
_TYPE_FAMILIES = {
    "Long": pa.types.is_integer,
    "Double": lambda arrow_type: pa.types.is_floating(arrow_type)
    or pa.types.is_decimal(arrow_type),
    "Boolean": pa.types.is_boolean,
    "Date": pa.types.is_date,
    "Timestamp": pa.types.is_timestamp,
}
# Types that are safe for row group pruning: their statistics compare in Python exactly as their values do in Spark.
_PRUNABLE_TYPES = (
    pa.int8(),
    pa.int16(),
    pa.int32(),
    pa.int64(),
    pa.float64(),
    pa.date32(),
    pa.string(),
)


class _FileChunk(NamedTuple):
    """Consecutive rows from the file at index ``origin`` in the input batch."""

    origin: int
    first_row_no: int
    rows: pa.RecordBatch


def parse_parquet(
    files: DataFrame,
    schema: StructType,
    filters: Filters | None,
    group_cols: Sequence[str],
) -> OperatorResult:
    """Parse Parquet files into ``row_no`` and positional values, and report unreadable files and type conflicts.

    Columns are matched by name, missing columns are null, and values are converted where possible. If a column has
    conflicting types within a ``group_cols`` group, that group's files produce no rows. Filters only prune row groups.
    """
    file_key, group_cols = files.columns[0], [
        name for name in group_cols if name in files.columns
    ]
    inspected_df = materialize(
        inspect_files(files, schema, filters).withColumn(
            "_unit", F.struct(F.lit(True), *group_cols)
        )
    )
    conflicts_df = (
        inspected_df.select("_unit", *group_cols, F.inline("stored"))
        .groupBy("_unit", *group_cols, "column_name")
        .agg(F.sort_array(F.collect_set("stored_type")).alias("stored_types"))
        .where(F.size("stored_types") > 1)
    )
    unreadable_df = inspected_df.dropna(subset="error")
    invalid_df = unreadable_df.union(
        join_aggregate(
            inspected_df, conflicts_df.select("_unit"), ["_unit"], "left_semi"
        )
    )
    valid_df = files.join(stage(invalid_df.select(file_key)), file_key, "left_anti")
    rejected_dfs = [
        unreadable_df.drop("stored", "_unit").withColumn(
            "reason", F.lit("unreadable_file")
        ),
        conflicts_df.drop("_unit").withColumn("reason", F.lit("conflicting_types")),
    ]
    return OperatorResult(
        _decode_files(valid_df, schema, filters), union_all(rejected_dfs)
    )


def inspect_files(
    files: DataFrame, schema: StructType, filters: Filters | None = None
) -> DataFrame:
    """Replace ``file_bytes`` with ``stored`` (the column names and types in the footer) or an ``error``.

    Validates the data that a read with this schema and these filters would decode, so corruption is detected here.
    """
    target_schema = to_arrow_schema(schema)

    def inspect_file(content: bytes | None) -> Iterator[tuple[list | None, str | None]]:
        try:
            file = pq.ParquetFile(pa.BufferReader(content or b""))
            for _, batch in _read_batches(file, target_schema, filters):
                batch.validate(full=True)
            yield [
                (field.name, str(_get_value_type(field.type)))
                for field in file.schema_arrow
            ], None
        except _CORRUPT_FILE_ERRORS as error:
            yield None, repr(error)

    return flat_map_rows(files, ["file_bytes"], inspect_file, _INSPECTION_SCHEMA)


def get_column_metadata(files: DataFrame) -> DataFrame:
    """Return ``position``, ``column_name``, ``type_name`` and ``value_count`` for each column of each readable file."""
    schema = "position int, column_name string, type_name string, value_count bigint"
    return flat_map_rows(files, ["file_bytes"], _describe_columns, schema)


def _describe_columns(content: bytes | None) -> list[tuple[int, str, str, int]]:
    try:
        file = pq.ParquetFile(pa.BufferReader(content or b""))
        non_null_counts = np.zeros(len(file.schema_arrow), np.int64)
        for batch in file.iter_batches(BATCH_ROWS, use_threads=False):
            non_null_counts += [
                len(column) - column.null_count for column in batch.columns
            ]
    except _CORRUPT_FILE_ERRORS:
        return []
    return [
        (i, field.name, _get_type_family(field.type), non_null_counts[i])
        for i, field in enumerate(file.schema_arrow)
    ]


def _read_batches(
    file: pq.ParquetFile, target_schema: pa.Schema, filters: Filters | None
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (first row number, batch) pairs for the requested columns, skipping pruned row groups."""
    file_schema, next_row_no = file.schema_arrow, 1
    present_cols = [name for name in target_schema.names if name in file_schema.names]
    candidate_fields = (
        field
        for field in target_schema
        if field.type in _PRUNABLE_TYPES and file_schema.names.count(field.name) == 1
    )
    prunable_cols = {
        field.name
        for field in candidate_fields
        if file_schema.field(field.name).type == field.type
    }
    for group_index in range(file.num_row_groups):
        row_group = file.metadata.row_group(group_index)
        row_no = next_row_no
        next_row_no = next_row_no + row_group.num_rows
        if not filters or _row_group_may_match(row_group, prunable_cols, filters):
            for batch in file.iter_batches(
                BATCH_ROWS, [group_index], present_cols, use_threads=False
            ):
                yield row_no, batch.select(
                    [batch.schema.names.index(name) for name in present_cols]
                )
                row_no += len(batch)


def _row_group_may_match(
    row_group: pq.RowGroupMetaData, prunable_cols: set[str], filters: Filters
) -> bool:
    chunks = (
        chunk
        for chunk in map(row_group.column, range(row_group.num_columns))
        if chunk.path_in_schema in prunable_cols
    )
    stats = {
        chunk.path_in_schema: chunk.statistics for chunk in chunks if chunk.is_stats_set
    }
    return any(
        all(
            may_match_range(op, value, stats[name].min, stats[name].max)
            for name, op, value in conditions
            if name in stats and stats[name].has_min_max
        )
        for conditions in to_conjunctions(filters)
    )


def _decode_files(
    files: DataFrame, schema: StructType, filters: Filters | None
) -> DataFrame:
    passthrough_schema = StructType(
        [field for field in files.schema if field.name != "file_bytes"]
    )
    decoded_schema = StructType.fromDDL("row_no bigint")
    for i, field in enumerate(schema):
        decoded_schema.add(f"_typed{i}", field.dataType).add(f"_text{i}", BinaryType())
    decoded_arrow_schema = to_arrow_schema(decoded_schema)
    target_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_indices, columns in _decode_contents(
                batch["file_bytes"], target_schema, filters
            ):
                arrays = (
                    batch.select(passthrough_schema.names).take(file_indices).columns
                )
                for name, arrow_type in zip(
                    decoded_arrow_schema.names, decoded_arrow_schema.types
                ):
                    arrays.append(
                        pa.array(columns[name], arrow_type)
                        if name in columns
                        else pa.nulls(len(file_indices), arrow_type)
                    )
                yield pa.RecordBatch.from_arrays(
                    arrays, passthrough_schema.names + decoded_arrow_schema.names
                )

    text_cols = (
        F.try_validate_utf8(F.col(f"_text{i}").cast("string"))
        for i in range(len(schema))
    )
    value_cols = (
        F.coalesce(f"_typed{i}", parse_as_type(text, field.dataType)).alias(
            value_column(i)
        )
        for i, (text, field) in enumerate(zip(text_cols, schema))
    )
    return files.mapInArrow(
        decode_batches, StructType(passthrough_schema.fields + decoded_schema.fields)
    ).select(*passthrough_schema.names, "row_no", *value_cols)


def _decode_contents(
    contents: pa.Array, target_schema: pa.Schema, filters: Filters | None
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield batches of decoded columns, along with the source file index of each row."""
    chunks, pending_rows = [], 0
    for file_index, content in enumerate(contents):
        for row_no, batch in _read_batches(
            pq.ParquetFile(pa.BufferReader(content.as_buffer())), target_schema, filters
        ):
            chunks.append(_FileChunk(file_index, row_no, batch))
            pending_rows += len(batch)
            if pending_rows >= BATCH_ROWS:
                yield from _convert_chunks(chunks, target_schema)
                chunks, pending_rows = [], 0
    yield from _convert_chunks(chunks, target_schema)


def _convert_chunks(
    chunks: list[_FileChunk], target_schema: pa.Schema
) -> Iterator[tuple[np.ndarray, dict]]:
    """Convert chunks that share a schema together, amortizing the overhead across small files."""
    chunks_by_schema = defaultdict(list)
    for chunk in chunks:
        chunks_by_schema[*chunk.rows.schema.names, *chunk.rows.schema.types].append(
            chunk
        )
    for chunk_group in chunks_by_schema.values():
        row_ranges = [
            np.arange(chunk.first_row_no, chunk.first_row_no + len(chunk.rows))
            for chunk in chunk_group
        ]
        columns = {"row_no": np.concatenate(row_ranges)}
        table = pa.Table.from_batches(chunk.rows for chunk in chunk_group)
        for name, column in zip(table.column_names, table.columns):
            index = target_schema.get_field_index(name)
            values = _cast_or_stringify(
                column.cast(_get_value_type(column.type)).combine_chunks(),
                target_schema[index].type,
            )
            columns[
                (
                    f"_typed{index}"
                    if values.type == target_schema[index].type
                    else f"_text{index}"
                )
            ] = values
        yield np.repeat(
            [chunk.origin for chunk in chunk_group],
            [len(row_range) for row_range in row_ranges],
        ), columns


def _get_value_type(stored_type: pa.DataType) -> pa.DataType:
    """Return the value type without the in-memory encodings (dictionary, large, view) that some writers record."""
    value_type = (
        stored_type.value_type if pa.types.is_dictionary(stored_type) else stored_type
    )
    if pa.types.is_large_string(value_type) or pa.types.is_string_view(value_type):
        return pa.string()
    return pa.binary() if pa.types.is_large_binary(value_type) else value_type


def _get_type_family(arrow_type: pa.DataType) -> str:
    return next(
        (
            name
            for name, predicate in _TYPE_FAMILIES.items()
            if predicate(_get_value_type(arrow_type))
        ),
        "String",
    )


def _cast_or_stringify(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast between numeric types or between temporal types; return other values as text bytes for strict parsing.

    The conversion depends only on the source and target types, so one value never affects how another is converted.
    """
    families = {_get_type_family(values.type), _get_type_family(target_type)}
    if values.type == target_type:
        return values
    if pa.types.is_decimal(values.type) and pa.types.is_integer(target_type):
        return pc.replace_substring_regex(
            values.cast(pa.string()), r"\.0*$|^(0)E-\d+$", r"\1"
        ).cast(pa.binary())
    if families <= {"Long", "Double"} and pa.types.is_integer(target_type):
        integers = values.cast(target_type, safe=False)
        is_lossless = pc.equal(
            integers.cast(pa.float64(), safe=False),
            values.cast(pa.float64(), safe=False),
        )
        if pa.types.is_floating(values.type):
            # On ARM, casting 2**63 saturates to the maximum long, which rounds back to 2**63 and so appears lossless.
            is_lossless = pc.and_(
                is_lossless, pc.less(values.cast(pa.float64()), 2.0**63)
            )
        return pc.if_else(is_lossless, integers, None)
    if families <= {"Date", "Timestamp"} or (
        families <= {"Long", "Double"} and pa.types.is_floating(target_type)
    ):
        return values.cast(target_type, safe=False)
    if pa.types.is_binary(values.type) or pa.types.is_fixed_size_binary(values.type):
        return values.cast(pa.binary())
    try:
        return values.cast(pa.string()).cast(pa.binary())
    except pa.ArrowException:
        return pa.nulls(len(values), target_type)
