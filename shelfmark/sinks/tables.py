"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new folder, ``version=N/attempt=ID``, and is committed once Spark writes its _SUCCESS marker.
Nothing is overwritten or deleted, so reads are safe during a write. Each table supports one writer at a time.
"""

import datetime as dt
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.frames import join_aggregate, union_all
from shelfmark.model import OperatorResult
from shelfmark.workspace import run_concurrently, glob_paths, make_unique_path, stage

# Attempt ID prefix for a version that contains all keys, which lets readers skip earlier layers.
_COMPACTED_PREFIX = "compacted-"


class VersionedTable:
    """A folder of numbered versions, read as snapshots (``latest``), a log (``history``) or upsert layers (``merged``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_written: dict[str, StructType] = {}

    def versions(self) -> dict[int, str]:
        """Return the folder of each committed version, in ascending version order."""
        return self._find("*")

    def last_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        return next((version for version, _ in self._newest_first()), None)

    def exists(self, version: int | None = None) -> bool:
        """Return whether the given version is committed, or whether any is if ``version`` is omitted."""
        return (
            self.last_version() is not None
            if version is None
            else bool(self._find(version))
        )

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next version, or as ``version`` unless it already exists. Return the stored rows."""
        return self._write(df, version, "plain-")

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        version: int | None = None,
        max_layers: int = 16,
    ) -> None:
        """Upsert ``df`` by key as a new layer, also compacting the table once it has ``max_layers`` layers."""
        if len(self._layer_folders()) < max_layers:
            self.write(df, version)
        else:
            unchanged = join_aggregate(
                self.merged(keys), df.select(*keys).distinct(), keys, "left_anti"
            )
            self._write(union_all([df, unchanged]), version, _COMPACTED_PREFIX)

    def compact(self, keys: Sequence[str]) -> None:
        """Merge all layers into a new version. ``merged`` returns the same rows without reading older versions."""
        self._write(self.merged(keys), None, _COMPACTED_PREFIX)

    def version(self, number: int) -> DataFrame:
        """Read the given version."""
        return self._read(list(self._find(number).values())).drop("version")

    def latest(self) -> DataFrame:
        """Read the latest version."""
        return self._read(
            [folder for _, folder in islice(self._newest_first(), 1)]
        ).drop("version")

    def history(self) -> DataFrame:
        """Read all versions, with a ``version`` column."""
        return self._read(list(self.versions().values()))

    def layers(self) -> DataFrame:
        """Read all versions from the latest compaction onwards, with a ``version`` column."""
        return self._read(self._layer_folders())

    def merged(self, keys: Sequence[str]) -> DataFrame:
        """Return each key's rows from the latest version containing it, so every write acts as an upsert."""
        folders = self._layer_folders()
        df = self._read(folders)
        if len(folders) == 1:
            return df.drop("version")
        latest_versions = (
            self._read(folders[1:]).groupBy(*keys).agg(F.max("version").alias("_last"))
        )
        return (
            join_aggregate(df, latest_versions, keys)
            .where("_last is null or version = _last")
            .drop("version", "_last")
        )

    def _find(self, version: int | str) -> dict[int, str]:
        markers = glob_paths(
            self.spark, f"{self.path}/version={version}/attempt=*/_SUCCESS"
        )
        folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return dict(
            sorted(
                (int(folder.split("/")[-2].removeprefix("version=")), folder)
                for folder in folders
            )
        )

    def _newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield committed versions, newest first. Markers are checked lazily because streams create many versions."""
        candidate_versions = (
            int(path.rpartition("=")[2])
            for path in glob_paths(self.spark, f"{self.path}/version=*")
        )
        for version in sorted(candidate_versions, reverse=True):
            yield from self._find(version).items()

    def _layer_folders(self) -> list[str]:
        folders = []
        for _, folder in self._newest_first():
            folders.append(folder)
            if folder.rpartition("=")[2].startswith(_COMPACTED_PREFIX):
                break
        return folders[::-1]

    def _write(
        self, df: DataFrame, version: int | None, attempt_prefix: str
    ) -> DataFrame:
        if version is None:
            last_version = self.last_version()
            version = 0 if last_version is None else last_version + 1
            folder = None
        else:
            folder = self._find(version).get(version)
        if folder is None:
            folder = f"{self.path}/version={version}/attempt={attempt_prefix}{uuid.uuid4().hex}"
            df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(folder)
            self._last_written = {posixpath.basename(folder): df.schema}
        return self.spark.read.schema(df.schema).parquet(folder)

    def _read(self, folders: list[str]) -> DataFrame:
        """Read the folders using the schema of the last one."""
        if not folders:
            raise FileNotFoundError(f"The table {self.path} has no complete version.")
        schema = (
            self._last_written.get(posixpath.basename(folders[-1]))
            or self.spark.read.parquet(folders[-1]).schema
        )
        return (
            self.spark.read.option("basePath", self.path)
            .schema(schema)
            .parquet(*folders)
            .drop("attempt")
        )


class ChangeOverlay:
    """Merge-on-read upserts and deletes by key, stored as separate layers so the base table is never rewritten."""

    def __init__(self, table: VersionedTable, keys: Sequence[str]):
        self.table = table
        self.keys = keys

    def put(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all rows with matching keys. It may add new columns."""
        self._add_layer(df.withColumn("_is_deleted", F.lit(False)))

    def delete(self, df: DataFrame) -> None:
        """Delete all rows whose keys appear in ``df`` by writing tombstones."""
        self._add_layer(
            df.select(*self.keys).distinct().withColumn("_is_deleted", F.lit(True))
        )

    def apply(self, base: DataFrame) -> DataFrame:
        """Apply the changes to ``base``. Predicate pushdown still works, and small change sets do not shuffle it."""
        if not self.table.exists():
            return base
        changed_keys = stage(self.table.layers().select(*self.keys).distinct())
        upserts = (
            self.table.merged(self.keys).where("not _is_deleted").drop("_is_deleted")
        )
        return union_all(
            [join_aggregate(base, changed_keys, self.keys, "left_anti"), upserts]
        )

    def _add_layer(self, df: DataFrame) -> None:
        schema_only_dfs = [self.table.latest().limit(0)] if self.table.exists() else []
        self.table.upsert(union_all([*schema_only_dfs, df]), self.keys)


class Output:
    """A job's output folder. Defaults to a new folder under the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or make_unique_path(spark, "output")).rstrip("/")
        self._tables: dict[str, VersionedTable] = {}

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output folder."""
        return f"{self.folder}/{name}"

    def new_path(self, name: str) -> str:
        """Return a new timestamped export path under ``name``. Paths from successive runs sort chronologically."""
        return f"{self.path(name)}/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"

    def table(self, name: str) -> VersionedTable:
        """Return the named table, which may not have been written yet."""
        return self._tables.setdefault(
            name, VersionedTable(self.spark, self.path(name))
        )

    def quarantine(self, name: str) -> VersionedTable:
        """Return the quarantine table for ``name``, which stores rejected rows with their ``reason``."""
        return self.table(f"quarantine/{name}")

    def save(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write each DataFrame as the next version of its named table, and return the stored DataFrames by name."""
        writes = [partial(self.table(name).write, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def save_result(self, name: str, result: OperatorResult) -> DataFrame:
        """Write an operator's valid rows to a table and quarantine its rejected rows. Return the stored valid rows."""
        writes = [
            partial(self.table(name).write, result.rows),
            partial(self.quarantine(name).write, result.rejected),
        ]
        return run_concurrently(self.spark, writes)[0]
