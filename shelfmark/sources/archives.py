"""Read raw distributions: zip archives of CSV files, stored in a ``file_bytes`` column."""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.arrow_tasks import flat_map_rows
from shelfmark.sources.delimited import parse_csv

UNREADABLE_ARCHIVE = "unreadable_archive"

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def unzip(files: DataFrame, test_first: bool = False) -> DataFrame:
    """Decompress archives one entry at a time, returning one row per file with ``entry_name`` and ``file_bytes``.

    A corrupt archive yields the entries read so far, then one row with an ``error``. With ``test_first``, the archive
    is verified up front and yields only the error row if it is corrupt.
    """

    def extract_entries(
        content: bytes | None,
    ) -> Iterator[tuple[str | None, bytes | None, str | None]]:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                if test_first and (corrupt_entry := archive.testzip()):
                    raise zipfile.BadZipFile(f"Bad CRC-32 for file {corrupt_entry!r}")
                for entry in archive.infolist():
                    if not entry.is_dir():
                        yield entry.filename, archive.read(entry), None
        except _CORRUPT_ARCHIVE_ERRORS as exc:
            yield None, None, repr(exc)

    return flat_map_rows(
        files,
        ["file_bytes"],
        extract_entries,
        "entry_name string, file_bytes binary, error string",
    )


def parse_zipped_csv(
    files: DataFrame, schema: StructType, delimiter: str | None = ","
) -> DataFrame:
    """Apply ``parse_csv`` to every archive entry using its own header. Each corrupt archive adds an error row."""
    reason = F.when(F.col("error").isNotNull(), UNREADABLE_ARCHIVE).otherwise(
        F.col("reason")
    )
    return parse_csv(unzip(files), schema, delimiter).withColumn("reason", reason)
