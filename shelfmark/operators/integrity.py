"""Verify served files against their checksum headers, and compute digests for uploads.

Digests are always computed in the stage that scans the bytes, so only the small results are shuffled.
"""

import base64
import hashlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfmark.frames import fetch_by_ids, join_aggregate, with_columns_computed_once
from shelfmark.functions import checksums
from shelfmark.functions.checksums import (
    ALGORITHMS,
    CHUNK_BYTES,
    digest,
    format_digest_header,
)
from shelfmark.functions.text import fold_case, is_empty, strip
from shelfmark.model import DATASET, content_columns
from shelfmark.sources.folders import read_chunks
from shelfmark.workspace import stage

# Files of datasets with this delivery channel are served without checksum headers.
CHECKSUM_EXEMPT_CHANNEL = "glue"

_MULTIPART_SUFFIX_PATTERN = r"-\d+\z"


def verify(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """Verify file checksums, replacing the content columns with ``verdict``, ``computed_checksum`` and ``passed``.

    The verdict is 'ok', 'mismatch', 'unsupported' (algorithm) or 'missing' (header). A file that lacks both headers
    is 'skipped', and passes, if its dataset is delivered through ``CHECKSUM_EXEMPT_CHANNEL``.
    """
    return _finalize_verdicts(
        _with_exemptions(
            _compare_checksums(files).drop(*content_columns(files)), datasets
        )
    )


def fetch_verified(
    selected_files: DataFrame, files: DataFrame, datasets: DataFrame | None
) -> DataFrame:
    """Fetch the selected files by ``file_id``, adding the ``verify`` verdicts and the contents of those that pass.

    Only the selected files are hashed. If ``datasets`` is None, no file is exempt from verification.
    """
    selected_files = (
        selected_files.withColumn("_is_exempt", F.lit(False))
        if datasets is None
        else _with_exemptions(selected_files, datasets)
    )
    content_cols = content_columns(files)
    fetched = fetch_by_ids(
        files.select("file_id", "checksum_text", "checksum_algorithm", *content_cols),
        stage(selected_files),
        "file_id",
    )
    verified = _finalize_verdicts(_compare_checksums(fetched)).drop(
        "checksum_text", "checksum_algorithm", "computed_checksum"
    )
    return verified.withColumns(
        {name: F.when(F.col("passed"), F.col(name)) for name in content_cols}
    )


def _with_exemptions(files: DataFrame, datasets: DataFrame) -> DataFrame:
    is_exempt = F.exists(
        "delivery_channels",
        lambda channel: fold_case(strip(channel)) == CHECKSUM_EXEMPT_CHANNEL,
    )
    exempt_datasets = (
        datasets.where(is_exempt)
        .select(*DATASET, F.lit(True).alias("_is_exempt"))
        .distinct()
    )
    return join_aggregate(files, exempt_datasets, DATASET)


def _finalize_verdicts(comparisons: DataFrame) -> DataFrame:
    is_skipped = (
        F.col("_is_exempt") & is_empty("checksum_text") & is_empty("checksum_algorithm")
    )
    results = comparisons.withColumn(
        "verdict", F.when(is_skipped, "skipped").otherwise(F.col("verdict"))
    )
    return results.withColumn("passed", F.col("verdict").isin("ok", "skipped")).drop(
        "_is_exempt"
    )


@F.arrow_udf(StringType())
def _compute_large_file_checksums(uris: pa.Array) -> pa.Array:
    def compute_checksum(uri: str) -> str:
        hasher = hashlib.sha256()
        try:
            for chunk in read_chunks(*fs.FileSystem.from_uri(uri)):
                hasher.update(chunk)
        except OSError:
            return "unreadable"
        return base64.b64encode(hasher.digest()).decode()

    return pa.array(
        [uri and compute_checksum(uri) for uri in uris.to_pylist()], pa.string()
    )


def _compare_checksums(files: DataFrame) -> DataFrame:
    expected = F.col("checksum_text")
    algorithm = F.col("checksum_algorithm")
    is_missing = is_empty(expected) | is_empty(algorithm)
    is_multipart = expected.rlike(_MULTIPART_SUFFIX_PATTERN)
    computed = checksums.checksum(
        F.col("file_bytes"), F.when(~is_missing, algorithm), is_multipart
    )
    if "large_file" in files.columns:
        computed = F.coalesce(computed, _compute_large_file_checksums("large_file.uri"))
    verdict = (
        F.when(is_missing, "missing")
        .when(~algorithm.isin(ALGORITHMS), "unsupported")
        .when(
            F.col("computed_checksum")
            == F.regexp_replace(expected, _MULTIPART_SUFFIX_PATTERN, ""),
            "ok",
        )
        .otherwise("mismatch")
    )
    return with_columns_computed_once(files, computed_checksum=computed).withColumn(
        "verdict", verdict
    )


def compute_all_digests(files: DataFrame) -> DataFrame:
    """Return one row per distinct file and algorithm, with its plain and multipart checksums."""
    keys = [name for name in files.columns if name != "file_bytes"]
    plain_digests = F.array(
        *(digest(F.col("file_bytes"), algorithm) for algorithm in ALGORITHMS)
    )
    checksum_structs = (
        F.struct(
            F.lit(algorithm).alias("algorithm"),
            F.base64(F.col("digests")[index]).alias("plain_checksum"),
            F.base64(digest(F.col("digests")[index], algorithm)).alias(
                "multipart_checksum"
            ),
        )
        for index, algorithm in enumerate(ALGORITHMS)
    )
    file_digests = files.select(*keys, plain_digests.alias("digests")).distinct()
    return file_digests.select(*keys, F.array(*checksum_structs).alias("forms")).select(
        *keys, F.inline("forms")
    )


def compute_chunk_digests(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per upload chunk of each distinct file, with the chunk digest and the overall file digest."""
    keys = [name for name in files.columns if name != "file_bytes"]
    hashes = checksums.chunk_hashes(F.col("file_bytes"), chunk_bytes)
    return (
        files.select(
            *keys, F.length("file_bytes").alias("size"), hashes.alias("hashes")
        )
        .distinct()
        .withColumn(
            "file_digest",
            format_digest_header(checksums.token_from_chunk_hashes(F.col("hashes"))),
        )
        .select(
            *keys, "size", "file_digest", F.posexplode("hashes").alias("at", "hash")
        )
        .select(
            *keys,
            (F.col("at") + 1).alias("chunk_no"),
            F.least(
                F.lit(chunk_bytes), F.col("size") - F.col("at") * chunk_bytes
            ).alias("chunk_bytes"),
            format_digest_header(F.base64(F.unhex("hash"))).alias("chunk_digest"),
            "file_digest",
        )
    )
