"""Write pages to WARC archives, and read archives with segmented records and chunked transfer encoding.

Archives are streamed inside tasks, which hold one record in memory at a time.
"""

import datetime as dt
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.arrow_tasks import flat_map_rows
from shelfmark.frames import join_aggregate, with_group_aggregates
from shelfmark.llm import warc_format
from shelfmark.sources.folders import STAGING_FOLDER, list_folder, open_folder
from shelfmark.workspace import stage

# Column name -> WARC header field. Page-ID is an extension field.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "page_id": "page-id",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_HEADER_SCHEMA = (
    "head struct<" + ", ".join(f"{column}: string" for column in _HEADER_FIELDS) + ">"
)
_RECORD_SCHEMA = f"{_HEADER_SCHEMA}, payload binary, stated_digest string, error string"
_SEGMENT_SCHEMA = (
    f"origin string, number string, total_length string, {_HEADER_SCHEMA}, block binary"
)


class ArchiveLayout(NamedTuple):
    """Sizes in bytes of a compressed file, a segment block, an HTTP chunk, and the smallest payload to deduplicate."""

    archive_bytes: int = 2**30
    segment_bytes: int = 16 * 2**10
    chunk_bytes: int = 4 * 2**10
    revisit_bytes: int = 1000


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write a record for every (page_id, url, html) to new .warc.gz files, and return (file_path, size_bytes).

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest page_id (then url) is the response
    and the rest are revisits. Long responses are split into continuation records, which may roll over to the next file.

    Null html becomes an empty payload, a null url becomes about:blank, and a null page_id sorts first. Whitespace and
    control characters in a url are percent-encoded. Duplicate rows produce duplicate records, other columns are ignored,
    and empty input writes no files. Files are committed only after all tasks succeed, so retries add no duplicates.
    """
    if min(layout) < 1:
        raise ValueError("All sizes of the layout must be positive.")
    date = (
        (captured_at or dt.datetime.now())
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    filesystem, root = open_folder(pages.sparkSession, folder)
    staging_dir = f"{root}/{STAGING_FOLDER}"
    filesystem.create_dir(staging_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        captures = (
            capture for sub_batch in sub_batches for capture in sub_batch.to_pylist()
        )
        records = (
            record
            for capture in captures
            for record in _serialize_page_records(date, layout, **capture)
        )
        gzip_members = (
            zlib.compress(record, zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
            for record in records
        )
        for first_member in gzip_members:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with filesystem.open_output_stream(
                f"{staging_dir}/{name}", compression=None, buffer_size=2**20
            ) as archive:
                size = archive.write(first_member)
                while size < layout.archive_bytes and (
                    member := next(gzip_members, None)
                ):
                    size += archive.write(member)
            yield pa.record_batch({"name": [name], "size_bytes": [size]})

    def commit_file(name: str) -> Iterator[tuple[str]]:
        if not filesystem.get_file_info(f"{root}/{name}").is_file:
            filesystem.move(f"{staging_dir}/{name}", f"{root}/{name}")
        yield (name,)

    files = stage(
        _deduplicate_payloads(pages, layout.revisit_bytes).mapInArrow(
            write_partition, "name string, size_bytes bigint"
        )
    )
    return stage(
        flat_map_rows(files, ["name"], commit_file, "file_path string").select(
            "file_path", "size_bytes"
        )
    )


def _deduplicate_payloads(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return (page, payload, original). Revisits have an original instead of a payload. Only digests are grouped."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct("page_id", "url", F.sha1(payload).alias("digest"))
    captures = pages.select(page.alias("page"), payload.alias("payload"))
    candidates = stage(
        captures.where(F.length("payload") >= revisit_bytes).select("page")
    ).select("page", "page.digest")
    candidates = with_group_aggregates(candidates, ["digest"], original=F.max("page"))
    revisits = stage(
        candidates.where("page != original").select("page", "original").distinct()
    )
    return captures.join(revisits, "page", "left").withColumn(
        "payload", F.expr("if(original is null, payload, null)")
    )


def _serialize_page_records(
    date: str, layout: ArchiveLayout, page: dict, payload: bytes, original: dict
) -> Iterator[bytes]:
    def make_record_id(page_info: dict, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, page_info, segment_number))).urn}>"

    def format_target_uri(page_info: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page_info["url"] or "about:blank",
        )

    common_fields = {"WARC-Date": date, "WARC-Target-URI": format_target_uri(page)}
    first_header = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        **common_fields,
        "WARC-Payload-Digest": warc_format.format_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    block = warc_format.format_http_response(payload, layout.chunk_bytes)
    segments = [
        block[start : start + layout.segment_bytes]
        for start in range(0, len(block), layout.segment_bytes)
    ]
    if original:
        first_header["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        first_header["WARC-Refers-To"] = make_record_id(original)
        (
            first_header["WARC-Refers-To-Target-URI"],
            first_header["WARC-Refers-To-Date"],
        ) = (format_target_uri(original), date)
    first_header["WARC-Segment-Number"] = 1 if len(segments) > 1 else None
    yield warc_format.format_record(first_header, segments[0])
    for segment_number, segment in enumerate(segments[1:], 2):
        continuation_header = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(page, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": first_header["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segments) else None
            ),
        }
        yield warc_format.format_record(continuation_header, segment)


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = 2**30
) -> DataFrame:
    """Read the .warc and .warc.gz files under a folder, returning one row per logical record.

    The columns are record_id, record_type, url, captured_at, content_type, page_id, refers_to_record, payload,
    payload_bytes, payload_digest (hex SHA-1) and error. A revisit has no payload; see ``resolve_revisits``. Segments
    may be spread across files in any order, and only segmented records are shuffled. Duplicate records are preserved.

    Corrupt data never fails the job. A record whose ``error`` is missing_segment, conflicting_segments, wrong_total_length,
    too_large (segments exceed ``max_record_bytes``) or bad_chunking has no payload; one with digest_mismatch keeps it.
    A truncated archive yields the records read so far, plus one row whose error starts with unreadable_archive.
    """
    filesystem, root = open_folder(spark, folder)
    archives = (
        list_folder(spark, folder)
        .select("file_path")
        .where(F.col("file_path").rlike(r"\.warc(\.gz)?$"))
    )
    archives = archives.repartition(max(1, archives.count()))

    def scan_archives(
        convert: Callable[[dict, bytes], Iterator[tuple]], segmented: bool, schema: str
    ) -> DataFrame:
        def read_file(path: str) -> Iterator[tuple]:
            with io.BufferedReader(
                filesystem.open_input_stream(f"{root}/{path}")
            ) as archive:
                try:
                    for fields, block in warc_format.parse_records(archive):
                        if ("warc-segment-number" in fields) == segmented:
                            yield from convert(fields, block)
                except (OSError, ValueError) as error:
                    if not segmented:
                        yield None, None, None, f"unreadable_archive {path}: {error}"

        return flat_map_rows(archives, ["file_path"], read_file, schema)

    unsegmented = scan_archives(
        lambda fields, block: _decode_record(_extract_header(fields), block),
        False,
        _RECORD_SCHEMA,
    )
    reassembled = reassemble_segments(
        scan_archives(_parse_segment, True, _SEGMENT_SCHEMA), max_record_bytes
    )
    records = unsegmented.union(
        flat_map_rows(
            reassembled, ["head", "block", "error"], _decode_record, _RECORD_SCHEMA
        )
    )
    records = records.withColumn("digest", F.sha1("payload"))
    return records.select(
        *(
            F.col("head")[column].alias(column)
            for column in _HEADER_FIELDS
            if column != "stated_digest"
        ),
        "payload",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.coalesce("digest", "stated_digest").alias("payload_digest"),
        F.coalesce(
            "error",
            F.when(F.col("digest") != F.col("stated_digest"), "digest_mismatch"),
        ).alias("error"),
    ).withColumn("page_id", F.col("page_id").try_cast("bigint"))


def reassemble_segments(segments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return (head, block, error) per segmented record, concatenating a complete record's blocks in segment order.

    Duplicate segments are combined before the shuffle. Validation needs only segment numbers and lengths and runs
    first, so a record's blocks are collected only once they are known to be within the size limit.
    """
    numeric_columns = {
        name: F.col(name).try_cast("bigint") for name in ("number", "total_length")
    }
    segments = segments.withColumns(numeric_columns).groupBy(*segments.columns).count()
    segments = stage(segments.withColumn("length", F.length("block")))
    is_first = F.col("number") == 1
    last_number = F.max(F.when(F.col("total_length").isNotNull(), F.col("number")))
    is_complete = (
        (F.min("number") == 1)
        & (F.max("number") == last_number)
        & (F.count("number") == last_number)
    )
    error = (
        F.when(F.count_distinct("number") < F.count("*"), "conflicting_segments")
        .when(~F.coalesce(is_complete, F.lit(False)), "missing_segment")
        .when(
            F.sum("length") != F.max_by("total_length", "number"), "wrong_total_length"
        )
        .when(F.sum("length") > max_record_bytes, "too_large")
    )
    records = segments.groupBy("origin").agg(
        F.max(F.when(is_first, F.col("head"))).alias("head"),
        F.coalesce(F.max(F.when(is_first, F.col("count"))), F.lit(1))
        .cast("int")
        .alias("copies"),
        error.alias("error"),
    )
    records = stage(records)
    sorted_blocks = F.array_sort(F.collect_list(F.struct("number", "block")))["block"]
    blocks = (
        segments.join(
            records.where("error is null").select("origin"), "origin", "left_semi"
        )
        .groupBy("origin")
        .agg(
            F.concat_ws("", sorted_blocks.cast("array<string>"))
            .cast("binary")
            .alias("block")
        )
    )
    fallback_header = F.struct(
        *(
            (F.col("origin") if name == "record_id" else F.lit(None)).alias(name)
            for name in _HEADER_FIELDS
        )
    )
    return (
        records.join(blocks, "origin", "left")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), "copies")))
        .select(F.coalesce("head", fallback_header).alias("head"), "block", "error")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and join each revisit to its response to get payload_bytes and page_id (as ``refers_to``).

    A revisit with no valid response matching its digest gets the error missing_response.
    """
    metadata = stage(records.drop("payload"))
    responses = (
        metadata.where(
            "record_type = 'response' and error is null and record_id is not null"
        )
        .groupBy(F.col("record_id").alias("refers_to_record"), "payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = join_aggregate(
        metadata.where(is_revisit).drop("payload_bytes"),
        responses,
        ["refers_to_record", "payload_digest"],
    )
    error = F.coalesce(
        "error", F.when(F.col("payload_bytes").isNull(), "missing_response")
    )
    return metadata.where(~is_revisit).unionByName(
        revisits.withColumn("error", error), allowMissingColumns=True
    )


def _extract_header(fields: dict[str, str]) -> dict[str, str | None]:
    return {column: fields.get(field) for column, field in _HEADER_FIELDS.items()}


def _parse_segment(fields: dict[str, str], block: bytes) -> Iterator[tuple]:
    origin_id = fields.get("warc-segment-origin-id")
    segment_info = fields["warc-segment-number"], fields.get(
        "warc-segment-total-length"
    )
    yield origin_id or fields.get("warc-record-id", ""), *segment_info, (
        None if origin_id else _extract_header(fields)
    ), block


def _decode_record(
    head: dict[str, str | None], block: bytes | None, error: str | None = None
) -> Iterator[tuple]:
    payload = None
    if not error and head["record_type"] != "revisit":
        try:
            is_http = (
                (head["content_type"] or "").lower().startswith("application/http")
            )
            payload = warc_format.parse_http_payload(block) if is_http else block
        except ValueError:
            error = "bad_chunking"
    yield head, payload, warc_format.parse_digest(head["stated_digest"] or ""), error
