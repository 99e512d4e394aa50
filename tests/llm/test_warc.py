import datetime as dt
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import jobs, warc, warc_format
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.helpers import read_tree, write_tree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    prose,
    run_reference_sql,
    write_corpus,
)

HTTP_RECORD_HEADERS = {"Content-Type": "application/http; msgtype=response"}


def make_segmented_records(name, blocks, total=None, **extra_headers):
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Segment-Number": 1,
        **extra_headers,
    }
    records = [warc_format.format_record(first_headers, blocks[0])]
    for segment_number, block in enumerate(blocks[1:], 2):
        headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Number": segment_number,
        }
        headers["WARC-Segment-Total-Length"] = (
            total or sum(map(len, blocks)) if segment_number == len(blocks) else None
        )
        records.append(warc_format.format_record(headers, block))
    return records


def test_archive_round_trip_matches_reference_sql_on_edge_case_pages(spark, tmp_path):
    # This synthetic payload mimics the end of a response followed by the start of another record.
    fake_boundary = "\r\n0\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 900
    payloads = [
        *EDGE_CASE_TEXTS,
        *["x" * 999] * 2,
        *["é" * 500] * 3,
        *[fake_boundary] * 2,
        prose(0, 400_000),
    ]
    urls = [None, "", "http://a.example/ b\r\nWARC-Type: x", "http://ä.example/"]
    pages = [(index - 3, urls[index % 4], html) for index, html in enumerate(payloads)]
    corpus_dir = write_corpus(
        tmp_path, pages=[*pages, pages[0], pages[10], pages[14], (None, None, None)]
    )
    assert_same_rows(
        jobs.archive_round_trip(spark, corpus_dir),
        run_reference_sql(jobs.archive_round_trip, corpus_dir),
    )


def test_reassembles_payloads_segmented_across_files(spark, tmp_path):
    pages = [
        (page_id, f"http://a.example/{page_id}", prose(page_id, 40 * page_id, "dd"))
        for page_id in range(8)
    ]
    pages_df = (
        spark.createDataFrame(pages, PAGES_SCHEMA)
        .coalesce(2)
        .withColumns({"payload": F.lit(1), "page": F.lit(2)})
    )
    captured_at = dt.datetime(2025, 7, 1, tzinfo=dt.UTC)
    layout = warc.ArchiveLayout(4000, 201, 7)
    manifest_df = warc.write_archives(pages_df, str(tmp_path), captured_at, layout)
    files = read_tree(tmp_path)
    assert dict(collect_sorted_rows(manifest_df)) == {
        name: len(content) for name, content in files.items()
    }
    first_headers = [
        next(warc_format.parse_records(io.BytesIO(gzip.decompress(content))))[0]
        for content in files.values()
    ]
    assert "continuation" in {headers["warc-type"] for headers in first_headers}
    records_df = warc.read_archives(spark, str(tmp_path)).select(
        "page_id", "url", "payload", "captured_at", "error"
    )
    assert_same_rows(
        records_df,
        [(*page[:2], page[2].encode(), "2025-07-01T00:00:00Z", None) for page in pages],
    )


def test_reports_corruption_without_affecting_valid_records(spark, tmp_path):
    # All of these archives are synthetic and intentionally corrupted.
    payload = random.Random(0).randbytes(300)
    response = warc_format.format_http_response(payload, 50)
    valid_segments = make_segmented_records(
        "sound",
        [response[start : start + 37] for start in range(0, len(response), 37)],
        **HTTP_RECORD_HEADERS,
    )
    bad_digest_header = {
        "WARC-Payload-Digest": warc_format.format_digest(
            hashlib.sha1(b"other").hexdigest()
        )
    }
    records = [
        *valid_segments,
        valid_segments[3],
        *make_segmented_records("gap", [b"a", b"b", b"c"])[::2],
        *make_segmented_records("no end", [b"a", b"b", b"c"])[:2],
        *make_segmented_records("no start", [b"a", b"b"])[1:],
        *make_segmented_records("length", [b"a", b"b"], total=3),
        *make_segmented_records("conflict", [b"a", b"b"]),
        *make_segmented_records("conflict", [b"a", b"c"])[1:],
        *make_segmented_records("huge", [b"a" * 600] * 2),
        warc_format.format_record(
            {"WARC-Record-ID": "chunks", **HTTP_RECORD_HEADERS}, response[:-9]
        ),
        warc_format.format_record(
            {"WARC-Record-ID": "digest", **bad_digest_header}, b"body"
        ),
        warc_format.format_record(
            {
                "WARC-Record-ID": "orphan",
                "WARC-Type": "revisit",
                "WARC-Refers-To": "gap",
            },
            b"",
        ),
    ]
    random.Random(1).shuffle(records)
    truncated_archive = b"".join(records[10:]) + records[0][:-8]
    write_tree(
        tmp_path,
        {
            "a.warc.gz": b"".join(map(gzip.compress, records[:10])),
            "b/b.warc": truncated_archive,
            "c.txt": b"x",
        },
    )
    records_df = warc.read_archives(spark, str(tmp_path), max_record_bytes=1000)
    assert collect_sorted_rows(
        records_df.dropna(subset="payload"), "record_id", "payload"
    ) == [("digest", b"body"), ("sound", payload)]
    assert dict(
        collect_sorted_rows(warc.resolve_revisits(records_df), "record_id", "error")
    ) == {
        "sound": None,
        "gap": "missing_segment",
        "no end": "missing_segment",
        "no start": "missing_segment",
        "length": "wrong_total_length",
        "conflict": "conflicting_segments",
        "huge": "too_large",
        "chunks": "bad_chunking",
        "digest": "digest_mismatch",
        "orphan": "missing_response",
        None: "unreadable_archive b/b.warc: a record does not have its stated length",
    }


def test_parse_http_payload_handles_chunk_extensions_trailers_and_plain_bodies():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding: CHUNKED\r\n\r\n"
    body = b"A;x=1\r\n0123456789\r\n2\r\n\r\n\r\n0\r\nA: b\r\n\r\n"
    assert warc_format.parse_http_payload(headers + body) == b"0123456789\r\n"
    assert (
        warc_format.parse_http_payload(b"HTTP/1.1 200 OK\r\n\r\n2\r\n\r\nab")
        == b"2\r\n\r\nab"
    )
    for malformed_body in (b"", b"3\r\nab\r\n0\r\n", b"-1\r\n", b"f" * 40 + b"\r\n"):
        with pytest.raises(ValueError):
            warc_format.parse_http_payload(headers + malformed_body)
