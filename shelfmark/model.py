"""The data model shared by all modules.

A catalog contains datasets. A dataset is a series of members (snapshots). A distribution is a member in one format,
is identified by its address, and consists of one or more files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

DATASET = ["catalog_id", "dataset_id"]
PRODUCT_KEY = ["catalog_id", "product_id"]
ATTRIBUTE_KEY = [*DATASET, "attribute_id"]
MEMBER_KEY = [*DATASET, "member_id"]
ADDRESS_KEY = [*MEMBER_KEY, "file_format"]
FILE_COLUMNS = ["file_id", *ADDRESS_KEY, "file_name"]

# File content is stored inline in ``file_bytes``. For files too large to inline, the ``large_file`` column holds the
# location, plain base64 SHA-256 checksum and token.
LARGE_FILE_SCHEMA = (
    "struct<uri: string, size_bytes: bigint, checksum: string, token: string>"
)


class OperatorResult(NamedTuple):
    """An operator's output rows and its rejected input rows, which have a ``reason`` column."""

    rows: DataFrame
    rejected: DataFrame


def content_columns(files: DataFrame) -> list[str]:
    """Return the file content columns present in ``files``. Tables without large files may omit ``large_file``."""
    return [name for name in ("file_bytes", "large_file") if name in files.columns]


def value_column(position: int) -> str:
    """Return a parser's internal name for a data column, which avoids collisions with the lineage columns."""
    return f"_value{position}"
