"""File formats, and the file names and paths that encode a distribution's address."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW = "raw"

# Recognized file formats. Any other content is stored as RAW.
KNOWN_FORMATS = [
    "arrow",
    "bmp",
    "css",
    "csv",
    "doc",
    "docm",
    "docx",
    "dot",
    "dotm",
    "dotx",
    "gif",
    "gtar",
    "gz",
    "htm",
    "html",
    "ipynb",
    "jpeg",
    "jpg",
    "json",
    "jsonl",
    "jsonld",
    "m4a",
    "md",
    "mkv",
    "mov",
    "mp3",
    "mp4",
    "odt",
    "parquet",
    "pdb",
    "pdf",
    "png",
    "pptx",
    "psv",
    "rtf",
    "sql",
    "sqlite",
    "tar",
    "tif",
    "tiff",
    "txt",
    "wav",
    "xls",
    "xlsb",
    "xlsm",
    "xlsx",
    "xltm",
    "xltx",
    "xml",
    "zip",
]

# The formats that can be read as rows. A raw distribution is a zip archive of CSV files.
TABULAR_FORMATS = ["csv", "json", "parquet", RAW]


class DownloadLayout(Enum):
    """Path layout of a downloaded main file under catalog/dataset/. Named part files keep their own names."""

    FLAT = "dataset__catalog__member.format"
    NESTED = "member/dataset__catalog__member.format"
    PER_MEMBER = "member/dataset.format"


def validate_tabular_format(file_format: str) -> None:
    """Raise ``ValueError`` unless the format is one of ``TABULAR_FORMATS``."""
    if file_format not in TABULAR_FORMATS:
        raise ValueError(
            f"{file_format!r} files cannot be read as rows; choose from {TABULAR_FORMATS}."
        )


def is_known_format(file_format: Column) -> Column:
    """Check whether the format exactly matches one of ``KNOWN_FORMATS``."""
    return file_format.isin(KNOWN_FORMATS)


def is_servable_format(file_format: Column) -> Column:
    """Check whether files in this format can be downloaded."""
    return is_known_format(file_format) | (file_format == RAW)


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def sanitize_stem(text: Column | str) -> Column:
    """Replace every character except ASCII letters, digits, '_' and '-' with '_'."""
    return F.regexp_replace(text, "[^A-Za-z0-9_-]", "_")


def sanitize_file_name(name: Column) -> Column:
    """Apply ``sanitize_stem`` to a file name, preserving its extension.

    The extension starts at the last dot, unless that dot is the first or last character.
    """
    suffix = F.regexp_extract(name, r"(?!\A)\.[^.]+\z", 0)
    return F.concat(
        sanitize_stem(F.left(name, F.length(name) - F.length(suffix))), suffix
    )


def _address(parts: Column, file_format: Column) -> Column:
    return F.struct(
        F.get(parts, 1).alias("catalog_id"),
        F.get(parts, 0).alias("dataset_id"),
        F.get(parts, 2).alias("member_id"),
        file_format.alias("file_format"),
    )


def _split_stem(name: Column) -> Column:
    return F.split(F.substring_index(name, ".", 1), "__")


def parse_lenient_address(name: Column) -> Column:
    """Parse 'dataset__catalog__member.extension' into an address. Member and extension may be arbitrary or empty."""
    parts = _split_stem(name)
    is_valid = (F.size(parts) == 3) & ~F.array_contains(F.slice(parts, 1, 2), "")
    return F.when(is_valid, _address(parts, F.regexp_extract(name, r"(?s)\.(.*)", 1)))


def parse_standard_address(name: Column) -> Column:
    """Parse a standard file name (exactly one dot, no empty parts) into an address. Other names return null."""
    parts = _split_stem(name)
    is_standard = (
        name.rlike(r"\A[^.]+\.[^.]+\z")
        & (F.size(parts) == 3)
        & ~F.array_contains(parts, "")
    )
    return F.when(is_standard, _address(parts, F.substring_index(name, ".", -1)))


def local_path(layout: DownloadLayout, file_name: Column | None = None) -> Column:
    """Build a file's relative path from the address columns. Omit ``file_name`` to get the main file's path."""
    file_format = F.col("file_format")
    standard_stem = F.concat_ws("__", "dataset_id", "catalog_id", "member_id")
    stem = F.col("dataset_id") if layout is DownloadLayout.PER_MEMBER else standard_stem
    if file_name is not None:
        stem = F.when(file_name == file_format, stem).otherwise(file_name)
    folders = ["catalog_id", "dataset_id"] + (
        [] if layout is DownloadLayout.FLAT else ["member_id"]
    )
    return F.concat_ws(
        "/", *folders, F.concat_ws(".", sanitize_stem(stem), file_format)
    )


def remote_path() -> Column:
    """Build a distribution's path on the platform from the address columns."""
    template = "%s/datasets/%s/datasetseries/%s/distributions/%s"
    return F.format_string(
        template, "catalog_id", "dataset_id", "member_id", "file_format"
    )
