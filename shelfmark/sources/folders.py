"""Read directory trees as DataFrames of files.

Spark's binaryFile source skips empty files and names starting with '_' or '.', keeps the whole listing in one process,
and limits files to 2 GB. Transfers must see every file, so this module lists and reads the tree in Spark tasks.
"""

import base64
import datetime as dt
import hashlib
import os
from collections.abc import Iterator
from contextlib import suppress
from pathlib import Path
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.arrow_tasks import flat_map_rows
from shelfmark.frames import union_all
from shelfmark.functions.checksums import CHUNK_BYTES
from shelfmark.functions.text import fold_case
from shelfmark.model import LARGE_FILE_SCHEMA
from shelfmark.workspace import resolve_hadoop_path, shares_local_disk, stage

STAGING_FOLDER = ".staging"

# Transfers store files below this size inline in the row. Larger files are streamed from their source in chunks.
CELL_BYTES = 64 * 2**20
# Maximum size of a single cell, and therefore of a file that can be parsed record by record.
MAX_CELL_BYTES = 2**31 - 2**26

_LISTING_SCHEMA = "file_path string, mtime timestamp, size_bytes bigint"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a folder to an Arrow URI using Spark's path rules. Reject local paths not shared with the executors."""
    uri = resolve_hadoop_path(spark, folder)[1].toUri()
    if uri.getScheme() != "file":
        scheme, _, rest = uri.toASCIIString().partition(":")
        return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    if not shares_local_disk(spark):
        raise ValueError(
            f"On a cluster, {folder} would be another folder on every executor."
        )
    return Path(uri.getPath()).as_uri()


def open_folder(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Return the folder's Arrow filesystem and its path within that filesystem."""
    return fs.FileSystem.from_uri(resolve_folder_uri(spark, folder))


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether the path is an existing directory."""
    filesystem, root = open_folder(spark, folder)
    return filesystem.get_file_info(root).type == fs.FileType.Directory


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder if it does not exist."""
    filesystem, root = open_folder(spark, folder)
    filesystem.create_dir(root)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files as (file_path, mtime, size_bytes), running one parallel job per directory level."""
    if not folder_exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    filesystem, root = open_folder(spark, folder)

    def list_children(parent: str) -> Iterator[tuple[str, dt.datetime, int, bool]]:
        for entry in _entries(filesystem, f"{root}/{parent}"):
            path = parent + entry.base_name
            if entry.is_file:
                yield path, entry.mtime, entry.size, False
            elif entry.type == fs.FileType.Directory and path != STAGING_FOLDER:
                yield f"{path}/", None, None, True

    level_dfs = []
    parents_df = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    while not level_dfs or not parents_df.isEmpty():
        partitioned_df = (
            parents_df.repartition(spark.sparkContext.defaultParallelism)
            if level_dfs
            else parents_df
        )
        level_dfs.append(
            stage(
                flat_map_rows(
                    partitioned_df,
                    ["file_path"],
                    list_children,
                    f"{_LISTING_SCHEMA}, is_folder boolean",
                )
            )
        )
        parents_df = level_dfs[-1].where("is_folder").select("file_path")
    return union_all(level_dfs).where("not is_folder").drop("is_folder")


def _entries(filesystem: fs.FileSystem, directory: str) -> Iterator[fs.FileInfo]:
    """Yield directory entries. Local directories are streamed; for other stores Arrow only returns a full listing."""
    if filesystem.type_name != "local":
        yield from filesystem.get_file_info(
            fs.FileSelector(directory, allow_not_found=True)
        )
        return
    with suppress(FileNotFoundError), os.scandir(directory) as entries:
        yield from (filesystem.get_file_info(entry.path) for entry in entries)


def repartition_paths(paths_df: DataFrame, column: str) -> DataFrame:
    """Repartition paths explicitly: the table is tiny relative to its workload, so its size must not set parallelism."""
    spark = paths_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return paths_df.repartition(num_partitions, column)


def read_chunks(filesystem: fs.FileSystem, path: str) -> Iterator[bytes]:
    """Yield a file in the chunks used to compute its checksum token, with one ranged read per chunk."""
    with filesystem.open_input_file(path) as file:
        for offset in range(0, file.size(), CHUNK_BYTES):
            yield file.read_at(CHUNK_BYTES, offset)


def with_contents(
    listing: DataFrame, folder: str, cell_bytes: int | None = None
) -> DataFrame:
    """Add each file's content to a folder listing. Filter the listing first: only the listed files are opened.

    Files smaller than ``cell_bytes`` (default ``CELL_BYTES``) are loaded into ``file_bytes``; the rest get a
    ``large_file`` descriptor. Missing or unreadable files get a ``read_error`` instead.
    """
    uri = resolve_folder_uri(listing.sparkSession, folder)
    filesystem, root = fs.FileSystem.from_uri(uri)
    cell_bytes = CELL_BYTES if cell_bytes is None else cell_bytes

    def describe_large_file(path: str) -> tuple[str, int, str, str]:
        file_hash = hashlib.sha256()
        composite_hash = hashlib.sha256()
        size = 0
        for chunk in read_chunks(filesystem, f"{root}/{path}"):
            file_hash.update(chunk)
            composite_hash.update(hashlib.sha256(chunk).digest())
            size += len(chunk)
        hashers = file_hash, composite_hash if size > CHUNK_BYTES else file_hash
        return (
            f"{uri}/{quote(path)}",
            size,
            *(base64.b64encode(hasher.digest()).decode() for hasher in hashers),
        )

    def read_file(path: str) -> Iterator[tuple[bytes | None, tuple | None, str | None]]:
        try:
            with filesystem.open_input_file(f"{root}/{path}") as file:
                yield (
                    (file.read(), None, None)
                    if file.size() < cell_bytes
                    else (None, describe_large_file(path), None)
                )
        except OSError as error:
            yield None, None, str(error)

    paths_df = repartition_paths(listing, "file_path").withColumn(
        "_path", F.col("file_path")
    )
    return flat_map_rows(
        paths_df,
        ["_path"],
        read_file,
        f"file_bytes binary, large_file {LARGE_FILE_SCHEMA}, read_error string",
    )


def read_folder(
    spark: SparkSession, folder: str, extensions: tuple[str, ...]
) -> DataFrame:
    """Recursively read files with the given extensions as (file_path, file_bytes, read_error)."""
    listing = list_folder(spark, folder).select("file_path")
    listing = listing.where(
        fold_case(F.substring_index("file_path", ".", -1)).isin(*extensions)
    )
    error = F.coalesce(
        "read_error",
        F.when(F.col("large_file").isNotNull(), "too large for a cell; use scans.scan"),
    )
    return (
        with_contents(listing, folder, MAX_CELL_BYTES)
        .withColumn("read_error", error)
        .drop("large_file")
    )


def snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the files under a folder so that hashed and stored content match even if the tree changes meanwhile."""
    return stage(with_contents(list_folder(spark, folder).drop("size_bytes"), folder))
