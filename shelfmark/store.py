"""Read the current state of a catalog's tables, and upsert or delete their members and files.

Large tables are never rewritten. Uploads, publications and deletions are stored as separate change overlays and merged
on read, so a table keeps its partitioning and the cost of a write depends only on the size of the change.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.frames import union_all
from shelfmark.functions.checksums import digest, format_digest_header
from shelfmark.functions.dates import LATEST, member_id_for_date
from shelfmark.functions.names import base_name
from shelfmark.model import ADDRESS_KEY, MEMBER_KEY, content_columns
from shelfmark.operators.trees import Loader, compute_content_token
from shelfmark.operators.uploads import ValidityPeriod
from shelfmark.sinks.files import write_files
from shelfmark.sinks.tables import ChangeOverlay, VersionedTable
from shelfmark.sources.folders import resolve_folder_uri, repartition_paths
from shelfmark.sources.tables import TABLE_SCHEMAS, read_table
from shelfmark.workspace import run_concurrently, stage

# Merge key for each table that has a change overlay.
CHANGE_KEYS = {
    "series_members": MEMBER_KEY,
    "series_rows": MEMBER_KEY,
    "distribution_files": [*ADDRESS_KEY, "file_name"],
}

# Folder for files too large to store inline in a binary column. Each file is named by its checksum.
LARGE_FILES_FOLDER = "large_files"


class TableStore:
    """Access to the tables under ``root``. Changes go to ``folder``; pass a separate one to leave the root untouched."""

    def __init__(self, spark: SparkSession, root: str, folder: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder = (folder or root).rstrip("/")

    def find(self, table_name: str) -> DataFrame | None:
        """Read a table's latest version, or else its source Parquet, with changes applied; ``None`` if not found."""
        df = None
        for folder in dict.fromkeys([self.root, self.folder]):
            if (
                versioned_table := VersionedTable(self.spark, f"{folder}/{table_name}")
            ).exists():
                df = versioned_table.latest()
            elif df is None and table_name in TABLE_SCHEMAS:
                df = read_table(self.spark, self.root, table_name)
            if table_name in CHANGE_KEYS:
                df = self.changes(table_name, folder).apply(df)
        return df

    def changes(self, table_name: str, folder: str | None = None) -> ChangeOverlay:
        """Return the change overlay for one of the large tables."""
        return ChangeOverlay(
            VersionedTable(self.spark, f"{folder or self.folder}/changes/{table_name}"),
            CHANGE_KEYS[table_name],
        )

    def uploaded_files(self) -> DataFrame | None:
        """Return the distribution files that were uploaded, or ``None`` if there have been no uploads.

        In addition to the standard columns, rows have digest, size_bytes, upload_name, file_path and validity dates.
        """
        has_changes = any(
            self.changes("distribution_files", path).table.exists()
            for path in {self.root, self.folder}
        )
        if (
            has_changes
            and "digest" in (files := self.find("distribution_files")).columns
        ):
            return files.where("digest is not null")
        return None

    def put_files(
        self, uploads: DataFrame, loader: Loader, validity: ValidityPeriod
    ) -> DataFrame:
        """Upsert each upload (address, file_path, token) as the main file of its address and register its member.

        Content already uploaded to the same address is skipped, and ``loader`` reads only the remaining files.
        Returns (file_path, error) for files that were deleted or modified after they were hashed.
        """
        upload_name = (
            F.col("file_name")
            if "file_name" in uploads.columns
            else base_name("file_path")
        )
        new_uploads = uploads.withColumns(
            {"digest": format_digest_header(F.col("token")), "upload_name": upload_name}
        )
        if (existing_uploads := self.uploaded_files()) is not None:
            new_uploads = stage(
                new_uploads.join(
                    existing_uploads, [*ADDRESS_KEY, "digest"], "left_anti"
                )
            )
        files, failures = self._secured(loader(new_uploads))

        max_file_id = (
            self.find("distribution_files")
            .agg(F.coalesce(F.max("file_id"), F.lit(0)))
            .scalar()
        )
        metadata_cols = {
            "file_id": max_file_id + 1 + F.monotonically_increasing_id(),
            "file_name": F.col("file_format"),
            "checksum_algorithm": F.lit("SHA-256"),
            **validity.columns(),
        }
        output_cols = [
            *ADDRESS_KEY,
            *metadata_cols,
            "checksum_text",
            "digest",
            "size_bytes",
            "upload_name",
            "file_path",
        ]
        self.changes("distribution_files").put(
            files.withColumns(metadata_cols).select(
                *output_cols, *content_columns(files)
            )
        )
        self._list_members(uploads.join(failures, "file_path", "left_anti"), validity)
        return failures

    def publish(
        self, df: DataFrame, validity: ValidityPeriod, label: str | None = None
    ) -> None:
        """Overwrite whole members with ``df``, using ``label`` as the ``member_id`` if given; 'latest' means today.

        Member schemas may differ: the table has the union of their columns, with nulls where a member lacks one.
        """
        if label is not None:
            df = df.withColumn(
                "member_id",
                F.lit(member_id_for_date(validity.today) if label == LATEST else label),
            )
        df = df.withColumns(validity.columns())
        new_types = dict(df.dtypes)
        if mismatched_cols := [
            name
            for name, dtype in self.find("series_rows").dtypes
            if new_types.get(name, dtype) != dtype
        ]:
            raise ValueError(f"The stored rows have other types for {mismatched_cols}.")
        self.changes("series_rows").put(df)
        self._list_members(df, validity)

    def delete(self, members: DataFrame) -> None:
        """Delete members with their rows and files. Members are unlisted first so readers never see a partial delete."""
        self.changes("series_members").delete(members)
        files = self.find("distribution_files").join(members, MEMBER_KEY, "left_semi")
        deletions = {"series_rows": members, "distribution_files": files}
        run_concurrently(
            self.spark,
            [
                partial(self.changes(name).delete, keys)
                for name, keys in deletions.items()
            ],
        )

    def _list_members(self, df: DataFrame, validity: ValidityPeriod) -> None:
        new_members = (
            df.select(MEMBER_KEY)
            .distinct()
            .join(self.find("series_members"), MEMBER_KEY, "left_anti")
        )
        date_cols = {
            name: date.cast("string") for name, date in validity.columns().items()
        }
        self.changes("series_members").put(new_members.withColumns(date_cols))

    def _secured(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add checksums and sizes, copy large files into the store, and return (valid files, failures).

        A file fails if it was deleted or modified after it was hashed, or if it cannot be copied.
        """
        content = F.col("file_bytes")
        large_file = F.col("large_file")
        checksum = F.base64(digest(content, "SHA-256"))
        size = F.length(content).cast("bigint")
        if "large_file" not in files.columns:
            empty_failures = files.limit(0).select(
                "file_path", F.lit("").alias("error")
            )
            return (
                files.withColumns({"checksum_text": checksum, "size_bytes": size}),
                empty_failures,
            )

        error = F.when(
            ~compute_content_token(files).eqNullSafe(F.col("token")),
            "the file has gone or changed since it was hashed",
        )
        validation_cols = {
            "checksum_text": F.coalesce(large_file["checksum"], checksum),
            "error": error,
        }
        files = stage(
            files.withColumns(
                {
                    **validation_cols,
                    "size_bytes": F.coalesce(large_file["size_bytes"], size),
                }
            )
        )

        folder = f"{self.folder}/{LARGE_FILES_FOLDER}"
        needs_copy = large_file.isNotNull() & F.col("error").isNull()
        target_name = F.hex(F.unbase64("checksum_text"))
        stored_file = large_file.withField(
            "uri",
            F.concat(F.lit(f"{resolve_folder_uri(self.spark, folder)}/"), target_name),
        )
        copies = (
            files.where(needs_copy)
            .withColumns({"target_path": target_name, "stored": stored_file})
            .drop("error")
        )
        copies = write_files(
            repartition_paths(copies, "file_path"), folder, F.col("file_path")
        )
        copies = copies.withColumnsRenamed(
            {"stored": "large_file", "write_error": "error"}
        )
        files = union_all([files.where(~needs_copy), copies])
        return files.where("error is null"), files.where("error is not null").select(
            "file_path", "error"
        )
