"""Write contents to plain files with caller-specified names, which Spark's built-in writers do not support."""

import base64
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import suppress

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.arrow_tasks import flat_map_rows
from shelfmark.frames import with_group_aggregates
from shelfmark.model import content_columns
from shelfmark.sources.folders import (
    STAGING_FOLDER,
    open_folder,
    read_chunks,
    repartition_paths,
)
from shelfmark.workspace import materialize


def write_files(files: DataFrame, folder: str, priority: Column) -> DataFrame:
    """Write each row's content to its ``target_path`` under ``folder``, overwriting any existing file.

    Contents are read once and written to a staging folder. For each path, the staged file with the highest ``priority``
    is then moved into place, so a failed task never leaves a partial target file. Rows without content are skipped.
    Returns the rows without their contents, plus ``is_written`` and ``write_error``. A failed write does not stop others.
    """
    filesystem, root = open_folder(files.sparkSession, folder)
    staging_dir = f"{root}/{STAGING_FOLDER}"
    filesystem.create_dir(staging_dir)

    def delete_staged_file(staged_name: str) -> None:
        with suppress(OSError):
            filesystem.delete_file(f"{staging_dir}/{staged_name}")

    def stage_file(
        path: str, content: bytes | None, large_file: dict | None = None
    ) -> Iterator[tuple]:
        if content is None and large_file is None:
            yield None, None
        elif ".." in path.split("/"):
            yield None, "the path leaves its folder"
        else:
            staged_name = uuid.uuid4().hex
            try:
                with filesystem.open_output_stream(
                    f"{staging_dir}/{staged_name}", compression=None
                ) as stream:
                    stream.writelines(
                        _iter_verified_chunks(large_file)
                        if content is None
                        else [content]
                    )
                yield staged_name, None
            except (OSError, ValueError) as exc:
                delete_staged_file(staged_name)
                yield None, str(exc)

    def commit_file(
        path: str, staged_name: str | None, selected_name: str | None, error: str | None
    ) -> Iterator[tuple]:
        is_selected = staged_name is not None and staged_name == selected_name
        try:
            # A missing staged file was already moved by an earlier attempt of this task.
            if (
                is_selected
                and filesystem.get_file_info(f"{staging_dir}/{staged_name}").is_file
            ):
                filesystem.create_dir(posixpath.dirname(f"{root}/{path}"))
                filesystem.move(f"{staging_dir}/{staged_name}", f"{root}/{path}")
            elif is_selected and not filesystem.get_file_info(f"{root}/{path}").is_file:
                error = "the file could not be moved into place"
        except (OSError, ValueError) as exc:
            error = str(exc)
        if staged_name and (error or not is_selected):
            delete_staged_file(staged_name)
        yield is_selected and not error, error

    def with_path(df: DataFrame) -> DataFrame:
        return df.withColumn("_path", F.col("target_path"))

    input_columns = ["_path", *content_columns(files)]
    staged = materialize(
        flat_map_rows(
            with_path(files), input_columns, stage_file, "_draft string, _error string"
        )
    )
    candidate = F.when(F.col("_draft").isNotNull(), F.struct(priority, "_draft"))
    ranked = repartition_paths(
        with_group_aggregates(
            staged, ["target_path"], _winner=F.max(candidate)["_draft"]
        ),
        "target_path",
    )
    input_columns = ["_path", "_draft", "_winner", "_error"]
    return materialize(
        flat_map_rows(
            with_path(ranked),
            input_columns,
            commit_file,
            "is_written boolean, write_error string",
        )
    )


def _iter_verified_chunks(large_file: dict) -> Iterator[bytes]:
    digest = hashlib.sha256()
    for chunk in read_chunks(*fs.FileSystem.from_uri(large_file["uri"])):
        digest.update(chunk)
        yield chunk
    if base64.b64encode(digest.digest()).decode() != large_file["checksum"]:
        raise ValueError("the file has changed since it was hashed")
