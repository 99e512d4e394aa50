"""Scan well-formed files with Spark's native readers, which split large files and push down filters and projections.

For served files that may be corrupt or whose headers drift, use ``sources.distributions`` instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.functions.filters import Filters, filter_and_select

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_READ_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "inferSchema": "true",
        "enforceSchema": "false",
        # Empty fields are null regardless. With the default nullValue, quoted empty strings would also be null.
        "nullValue": "\uffff",
    },
    "json": {},
    "parquet": {"mergeSchema": "true"},
}


def scan_files(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str,
    schema: StructType | str | None = None,
    columns: Sequence[str] | None = None,
    filters: Filters | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV, JSON Lines or Parquet files. If no schema is given, it is inferred and merged across the files.

    Each CSV file is read by a single task unless ``multi_line=False``, which requires that no field has a line break.
    """
    if file_format not in _READ_OPTIONS:
        raise ValueError(
            f"Cannot scan {file_format!r} files; choose from {list(_READ_OPTIONS)}."
        )
    reader = spark.read.options(
        **_READ_OPTIONS[file_format], multiLine=multi_line and file_format == "csv"
    )
    return filter_and_select(reader.load(paths, file_format, schema), columns, filters)
