"""Plan uploads by resolving and validating each local file's address. ``store.TableStore`` stores the files.

The planners accept any DataFrame of (file_path, file_bytes), or the output of ``sources.folders.snapshot_folder``.
Files without content are rejected as 'unreadable'.
"""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate, with_group_aggregates
from shelfmark.functions.dates import LATEST, member_id_for_date
from shelfmark.functions.names import RAW, base_name, is_known_format
from shelfmark.functions.text import fold_case
from shelfmark.model import ADDRESS_KEY, DATASET, content_columns
from shelfmark.operators.trees import hash_files, with_address
from shelfmark.workspace import materialize, stage

OPEN_END_DATE = dt.date(2199, 12, 31)


class ValidityPeriod(NamedTuple):
    """The validity dates of an upload. Unless both bounds are given, the period starts today and is open-ended."""

    today: dt.date
    from_date: dt.date | None = None
    to_date: dt.date | None = None

    def columns(self) -> dict[str, Column]:
        """Return ``from_date``, ``to_date`` and ``created_date`` as literal columns."""
        start, end = (
            (self.from_date, self.to_date)
            if self.from_date and self.to_date
            else (self.today, OPEN_END_DATE)
        )
        return {
            "from_date": F.lit(start),
            "to_date": F.lit(end),
            "created_date": F.lit(self.today),
        }


def _with_dataset(files: DataFrame, datasets: DataFrame) -> DataFrame:
    dataset_lookup = datasets.groupBy(DATASET).agg(
        F.max("is_raw_data").alias("is_raw_data")
    )
    return join_aggregate(
        files, dataset_lookup.withColumn("is_known", F.lit(True)), DATASET
    )


def resolve_file_addresses(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return each distinct file's address, ``file_name`` and ``token``, with a ``reason`` if it cannot be uploaded.

    In raw datasets, files of unknown formats are stored as 'raw'.
    """
    extension = F.col("file_format")
    addressed = _with_dataset(with_address(hash_files(files, "file_path")), datasets)
    columns = {
        "file_format": F.when(
            F.col("is_raw_data") & ~is_known_format(extension), RAW
        ).otherwise(extension),
        "file_name": base_name("file_path"),
        "reason": F.when(extension.isNull(), "bad_name").when(
            F.col("is_known").isNull(), "unknown_dataset"
        ),
    }
    return addressed.withColumns(columns).drop("is_known", "is_raw_data")


def resolve_address_conflicts(candidates: DataFrame) -> DataFrame:
    """Add ``outcome``: the rejection ``reason``, 'uploaded' for an address's greatest valid path, or 'replaced'."""
    path = F.col("file_path")
    candidates = candidates.withColumn(
        "reason", F.coalesce("reason", F.when(F.col("token").isNull(), "unreadable"))
    )
    max_valid_path = F.max(F.when(F.col("reason").isNull(), path))
    ranked = with_group_aggregates(
        materialize(candidates), ADDRESS_KEY, winner=max_valid_path
    )
    outcome = F.coalesce(
        "reason", F.when(path == F.col("winner"), "uploaded").otherwise("replaced")
    )
    return stage(ranked.withColumn("outcome", outcome).drop("winner"))


def plan_named_uploads(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """Plan the upload of files named dataset__catalog__member.extension."""
    return resolve_address_conflicts(resolve_file_addresses(files, datasets))


def plan_folder_uploads(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """Plan the upload of whole folders (catalog/dataset/folder/...), deriving each file's member ID from its path.

    Files of unknown formats are stored as 'raw'. If a folder has more than one, the entire folder is rejected.
    """
    segments = F.split("file_path", "/")
    flat_name = F.col("file_name")
    extension = fold_case(F.regexp_extract(flat_name, r"\.([^.]*)\z", 1))
    addressed = (
        hash_files(files.where(F.size(segments) >= 4), "file_path")
        .withColumns(
            {name: segments[index] for index, name in enumerate([*DATASET, "folder"])}
        )
        .withColumn(
            "file_name", F.array_join(F.slice(segments, 3, F.size(segments)), "__")
        )
        .withColumn("member_id", F.regexp_replace(flat_name, r"\.[^.]*\z", ""))
        .withColumn(
            "file_format", F.when(is_known_format(extension), extension).otherwise(RAW)
        )
    )
    raw_path = F.when(F.col("file_format") == RAW, F.col("file_path"))
    too_many_raw = F.min(raw_path) != F.max(raw_path)
    flagged = _with_dataset(
        with_group_aggregates(
            addressed, [*DATASET, "folder"], too_many_raw=too_many_raw
        ),
        datasets,
    )
    reason = F.when(F.col("too_many_raw"), "too_many_raw").when(
        F.col("is_known").isNull(), "unknown_dataset"
    )
    return resolve_address_conflicts(
        flagged.select(
            "file_path", "file_name", *ADDRESS_KEY, "token", reason.alias("reason")
        )
    )


def plan_member_uploads(
    files: DataFrame, datasets: DataFrame, today: dt.date
) -> DataFrame:
    """Plan the upload of files with explicit addresses. 'latest' resolves to today, and unknown formats to 'raw'."""
    member_id = F.col("member_id")
    file_format = F.col("file_format")
    columns = {
        "member_id": F.when(member_id == LATEST, member_id_for_date(today)).otherwise(
            member_id
        ),
        "file_format": F.when(is_known_format(file_format), file_format).otherwise(RAW),
        "file_name": base_name("file_path"),
        "reason": F.when(F.col("is_known").isNull(), "unknown_dataset"),
    }
    addressed = _with_dataset(hash_files(files, "file_path", *ADDRESS_KEY), datasets)
    return resolve_address_conflicts(
        addressed.withColumns(columns).drop("is_known", "is_raw_data")
    )


def attach_contents(
    chosen: DataFrame, files: DataFrame, key: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Join file contents onto ``chosen`` (one row per file), deduplicating ``files`` by ``key``.

    The bytes are shuffled once, without duplicates. When ``chosen`` is small, the semi join can filter them first.
    """
    key = list(key)
    contents = files.select(*key, *content_columns(files)).dropDuplicates(key)
    return contents.join(chosen.select(key), key, "left_semi").join(chosen, key)
