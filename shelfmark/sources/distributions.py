"""Entry point for reading distribution files in any tabular format, from a DataFrame of files or from a folder."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.functions.filters import Filters, to_conjunctions, to_predicate
from shelfmark.functions.names import RAW, validate_tabular_format
from shelfmark.model import DATASET, OperatorResult, value_column
from shelfmark.sources.archives import UNREADABLE_ARCHIVE, parse_zipped_csv
from shelfmark.sources.delimited import parse_csv
from shelfmark.sources.folders import read_folder
from shelfmark.sources.json_lines import parse_json_lines
from shelfmark.sources.parquet_files import parse_parquet
from shelfmark.workspace import stage

_EXTENSIONS = {
    "csv": ("csv",),
    "json": ("json", "jsonl"),
    "parquet": ("parquet", "parq"),
    RAW: (RAW, "zip"),
}
_ERROR_COLUMNS = ["reason", "line", "error", "read_error"]


class ReadOptions(NamedTuple):
    """Options for reading files: a schema, an optional column projection and optional row filters.

    With ``delimiter=None``, the delimiter is inferred per CSV file, and encoding and quoting errors are repaired.
    """

    schema: StructType | str
    columns: Sequence[str] | None = None
    filters: Filters | None = None
    delimiter: str | None = ","

    def names(self) -> list[str]:
        """Return the output column names."""
        return list(
            dict.fromkeys(
                self._declared().names if self.columns is None else self.columns
            )
        )

    def needed(self) -> StructType:
        """Return the read schema: output columns followed by filter-only columns. No other columns are decoded."""
        declared_schema = self._declared()
        names = dict.fromkeys(
            [
                *self.names(),
                *(
                    condition[0]
                    for conjunction in to_conjunctions(self.filters)
                    for condition in conjunction
                ),
            ]
        )
        if unknown := [name for name in names if name not in declared_schema.names]:
            raise ValueError(
                f"Cannot select or filter on {unknown}: the columns are {declared_schema.names}."
            )
        return StructType([declared_schema[name] for name in names])

    def label(self, df: DataFrame) -> DataFrame:
        """Rename positional columns to their output names. Conflicting metadata columns become source_<name>."""
        output_names = {value_column(i): name for i, name in enumerate(self.names())}
        reserved_names = {name.lower() for name in output_names.values()}

        def resolve_collision(name: str) -> str:
            return (
                resolve_collision(f"source_{name}") if name in reserved_names else name
            )

        return df.toDF(
            *(
                output_names[name] if name in output_names else resolve_collision(name)
                for name in df.columns
            )
        )

    def _declared(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )


def parse_files(
    files: DataFrame, file_format: str, options: ReadOptions
) -> OperatorResult:
    """Parse the ``file_bytes`` of all files into one DataFrame and report every unreadable file or record.

    Each row contains the file key (the first column of ``files``), the row's position in that file, the remaining
    columns of ``files``, and then the requested columns.
    """
    rows_df, rejected_df = parse_files_positional(files, file_format, options)
    return OperatorResult(options.label(rows_df), rejected_df)


def parse_files_positional(
    files: DataFrame,
    file_format: str,
    options: ReadOptions,
    group_cols: Sequence[str] = DATASET,
) -> OperatorResult:
    """Parse files like ``parse_files``, but give the requested columns positional names to avoid collisions.

    Text formats are parsed once: valid and rejected rows are staged together and then split. Parquet files must have
    consistent column types within each ``group_cols`` group.
    """
    validate_tabular_format(file_format)
    schema = options.needed()
    file_key = files.columns[0]
    value_cols = [value_column(i) for i in range(len(schema))]
    output_cols = value_cols[: len(options.names())]
    predicate = to_predicate(
        options.filters, schema, dict(zip(schema.names, map(F.col, value_cols))).get
    )
    if file_format == "parquet":
        rows_df, rejected_df = parse_parquet(files, schema, options.filters, group_cols)
        rows_df = rows_df.where(predicate)
    else:
        if file_format == "json":
            parsed_df = parse_json_lines(files, schema)
        else:
            parsed_df = (parse_zipped_csv if file_format == RAW else parse_csv)(
                files, schema, options.delimiter
            )
        parsed_df = stage(
            parsed_df.where(F.col("reason").isNotNull() | predicate).drop(
                *value_cols[len(output_cols) :]
            )
        )
        rows_df, rejected_df = parsed_df.where("reason is null"), parsed_df.where(
            "reason is not null"
        ).drop(*output_cols)
    if file_format == RAW:
        corrupt_archives_df = stage(
            rejected_df.where(F.col("reason") == UNREADABLE_ARCHIVE).select(file_key)
        )
        rows_df = rows_df.join(corrupt_archives_df, file_key, "left_anti")
    metadata_cols = [
        name
        for name in rows_df.columns
        if name not in (file_key, *value_cols, *_ERROR_COLUMNS)
    ]
    return OperatorResult(
        rows_df.select(
            file_key,
            *sorted(metadata_cols, key=files.columns.__contains__),
            *output_cols,
        ),
        rejected_df,
    )


def parse_folder(
    spark: SparkSession, folder: str, file_format: str, options: ReadOptions
) -> OperatorResult:
    """Run ``parse_files`` on all files of the given format under a folder. The first column is ``file_path``."""
    validate_tabular_format(file_format)
    return parse_files(
        read_folder(spark, folder, _EXTENSIONS[file_format]), file_format, options
    )
