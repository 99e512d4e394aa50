"""Export tables as CSV, JSON Lines or Parquet, using write options that round-trip values losslessly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import column_named
from shelfmark.sources.scans import TIMESTAMP_FORMAT

_WRITE_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
    },
    "json": {"timestampFormat": TIMESTAMP_FORMAT},
    "parquet": {},
}
EXPORT_FORMATS = list(_WRITE_OPTIONS)


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_columns = {
        name: column_named(name)
        for name, dtype in rows.dtypes
        if dtype in ("float", "double")
    }
    return rows.withColumns(
        {
            name: F.when(F.abs(column) < math.inf, column)
            for name, column in float_columns.items()
        }
    )


def export(rows: DataFrame, path: str, file_format: str) -> None:
    """Write rows to a folder that must not exist yet. Use ``sources.scans.scan_files`` to read them back."""
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(
            f"Cannot export as {file_format!r}; choose from {EXPORT_FORMATS}."
        )
    rows.write.options(**_WRITE_OPTIONS[file_format]).format(file_format).save(path)
