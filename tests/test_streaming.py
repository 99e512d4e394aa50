"""Streaming jobs must produce the same result regardless of micro-batch boundaries and restarts."""

import datetime as dt
import json
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfmark import Catalog
from shelfmark.model import ADDRESS_KEY
from shelfmark.operators import events
from shelfmark.plans.events import jobs
from shelfmark.plans.transfers.jobs import (
    DOWNLOAD_FOLDER,
    sync_continuous,
    sync_continuous_download,
)
from shelfmark.plans.vectors.jobs import vector_stream_upsert
from shelfmark.streaming import events as streams
from shelfmark.streaming.batches import (
    await_all,
    start_periodic_job,
    start,
    deduplicate_within_batches,
)
from shelfmark.streaming.sync import ContinuousDownload, ContinuousUpload
from shelfmark.streaming.vectors import LIVE_DOCUMENTS_TABLE
from tests import odd_catalog
from tests.brute_force import rules
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.expectations import get_expected_rows
from tests.helpers import get_executed_plan, read_tree, write_tree
from tests.odd_catalog import make_distribution_file


class GrowingCatalog:
    """A copy of the edge-case catalog in which one table starts empty and is appended to one file at a time."""

    def __init__(self, folder, name):
        self.root = str(folder)
        self.name = name
        self.parts = 0
        tables = odd_catalog.tables()
        self.rows = tables.pop(name)
        (folder / f"{name}.parquet").mkdir(parents=True)
        for table_name, rows in tables.items():
            odd_catalog.write_rows(folder / f"{table_name}.parquet", table_name, rows)

    def add(self, rows):
        self.parts += 1
        path = f"{self.root}/{self.name}.parquet/part-{self.parts}.parquet"
        odd_catalog.write_rows(path, self.name, rows)
        # The streaming file source orders files by modification time, so each mtime must be unique.
        os.utime(path, (time.time() + self.parts,) * 2)


def cut(rows, num_batches):
    return [
        rows[len(rows) * i // num_batches : len(rows) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


def run_until(query, is_done):
    deadline = time.monotonic() + 120
    try:
        while query.isActive and not is_done() and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()


def delete_last_commits(output):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commit_dirs = list(Path(output.path("checkpoints")).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(path.name) for path in commit_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            commit_dir / str(last_batch_id),
            *commit_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()


@pytest.mark.parametrize(
    "job",
    [jobs.listen_to_events, jobs.dataset_change_state, jobs.event_driven_download],
)
def test_event_jobs_handle_restarts_and_replayed_batches(
    spark, odd_dir, output, tmp_path, job
):
    source = GrowingCatalog(tmp_path / "tables", "notifications")
    for i, batch in enumerate(
        cut(sorted(source.rows, key=lambda row: row["arrival_no"]), 3)
    ):
        source.add(batch)
        result_df = job(spark, source.root, output.folder)
        if i == 1:
            delete_last_commits(output)
    assert_same_rows(result_df, get_expected_rows(job, odd_dir))


def test_processes_backlog_in_small_batches(spark, odd_dir, output, tmp_path):
    source = GrowingCatalog(tmp_path / "tables", "notifications")
    for batch in cut(sorted(source.rows, key=lambda row: row["arrival_no"]), 4):
        source.add(batch)
    result_df = jobs.dataset_change_state(
        spark, source.root, output.folder, files_per_batch=1
    )
    assert len(output.table(streams.DATASET_CHANGES_TABLE).versions()) == 4
    assert_same_rows(result_df, get_expected_rows(jobs.dataset_change_state, odd_dir))


def test_deduplicates_within_batches_without_shuffle(spark):
    skewed_df = spark.range(3000, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, id, null) as key"
    )
    deduplicated_df = deduplicate_within_batches(skewed_df, ["key"])
    assert collect_sorted_rows(
        deduplicated_df.selectExpr("count(key)", "count_if(key is null)")
    ) == [(1000, 3)]
    assert "Exchange" not in get_executed_plan(deduplicated_df)


def test_listener_preserves_metadata_and_quarantines_invalid_payloads(
    spark, odd_dir, output
):
    jobs.listen_to_events(spark, odd_dir, output.folder)
    assert_same_rows(
        output.table(streams.QUARANTINED_EVENTS_TABLE).history().select("payload"),
        zip(odd_catalog.INVALID_PAYLOADS),
    )
    assert (
        not output.table(streams.EVENTS_TABLE)
        .history()
        .where("meta_data.seriesMember = member_id")
        .isEmpty()
    )
    (checkpoint,) = Path(output.path("checkpoints")).iterdir()
    assert (
        "string"
        not in spark.read.format("statestore")
        .load(str(checkpoint))
        .schema["value"]
        .simpleString()
    )


def test_hashes_only_files_referenced_by_events(spark, odd_dir, files_hashed):
    assert jobs.event_driven_download(spark, odd_dir).count() == files_hashed.value > 0


def test_bounded_deduplication_state_persists_across_restarts_and_expires(
    spark, output, tmp_path
):
    source = GrowingCatalog(tmp_path / "tables", "notifications")
    state_sizes = []
    for hours, event_ids in [(0, "aab"), (23, "ac"), (100, "d"), (200, "a")]:
        arrival = {
            "arrival_no": hours,
            "received_at": odd_catalog.NOON + dt.timedelta(hours=hours),
        }
        source.add(
            [
                {**arrival, "payload": f'{{"id": "{event_id}"}}'}
                for event_id in event_ids
            ]
        )
        query = streams.ingest_events_with_bounded_state(
            Catalog(spark, source.root).stream("notifications"), output
        )
        await_all(query)
        state_sizes.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert collect_sorted_rows(
        output.table(streams.PASSED_EVENTS_TABLE).history(), "event_id"
    ) == list(zip("aabcd"))
    assert state_sizes == [2, 3, 1, 1]


def test_listener_resumes_after_first_occurrence_of_event_id(spark):
    arrivals = enumerate(["xa", "xb", "ya", "xc", "xb", "za"])
    rows = [
        (arrival_no, catalog_id, f'{{"id": "{event_id}"}}')
        for arrival_no, (catalog_id, event_id) in arrivals
    ]
    parsed_df = events.parse_events(
        spark.createDataFrame(
            rows, "arrival_no bigint, catalog_id string, payload string"
        )
    )
    assert collect_sorted_rows(
        events.resume_after(parsed_df, {"x": "b", "y": "lost"}), "arrival_no"
    ) == [(2,), (3,), (4,), (5,)]


def test_vector_upserts_are_idempotent_and_order_independent(
    spark, odd_dir, output, tmp_path
):
    source = GrowingCatalog(tmp_path / "tables", "vector_requests")
    source.add([row for row in source.rows if row["verb"] == "define"])
    for i, batch in enumerate(cut(source.rows, 3)):
        source.add(batch)
        result_df = vector_stream_upsert(spark, source.root, output.folder)
        if i == 1:
            delete_last_commits(output)
    assert_same_rows(result_df, get_expected_rows(vector_stream_upsert, odd_dir))
    rejected_keys = collect_sorted_rows(
        output.quarantine(LIVE_DOCUMENTS_TABLE).history(), "request_id", "pair_no"
    )
    assert len(rejected_keys) == len(set(rejected_keys)) > 0


def test_scans_can_span_batches_and_restarts(spark, odd_dir, output, tmp_path):
    source = GrowingCatalog(tmp_path / "tables", "local_files")
    files = sorted(source.rows, key=lambda row: (row["scan_no"], row["file_path"]))
    first_batch_end = 1 + max(
        i for i, row in enumerate(files) if row["file_path"].startswith("a/")
    )
    for i, batch in enumerate(
        [files[:first_batch_end], files[first_batch_end:10], files[10:40], files[40:]]
    ):
        source.add(batch)
        result_df = sync_continuous(spark, source.root, output.folder)
        if i == 1:
            delete_last_commits(output)
    expected = get_expected_rows(sync_continuous, odd_dir)
    assert_same_rows(result_df, expected)
    store = Catalog(spark, source.root, write_to=output.folder).store
    stored_rows = collect_sorted_rows(
        store.uploaded_files(), *ADDRESS_KEY, "file_bytes"
    )
    # One batch uploads a file superseded by a later-sorting path in the same scan, so the original content is restored.
    superseded_address = ("common", "BOND", "20250301", "csv")
    restored_tokens = {
        superseded_address: rules.get_remote_tokens(rules.Tables(odd_dir))[
            superseded_address
        ]
    }
    assert {row[:4]: rules.token(row[4]) for row in stored_rows} == {
        row[1:5]: row[6] for row in expected
    } | restored_tokens

    source.add(files[:1])
    assert_same_rows(sync_continuous(spark, source.root, output.folder), expected)
    assert collect_sorted_rows(output.quarantine("open_scan").history(), "reason") == [
        ("already_closed",)
    ]


def test_snapshots_can_span_batches_and_restarts(
    spark, odd_dir, output, tmp_path, files_hashed
):
    source = GrowingCatalog(tmp_path / "tables", "feed_snapshots")
    pages = sorted(
        source.rows, key=lambda row: (row["feed_no"], row["listing_id"], row["page_no"])
    )
    for i, batch in enumerate([pages[:1], pages[1:-3], pages[-3:]]):
        source.add(batch)
        result_df = sync_continuous_download(spark, source.root, output.folder)
        if i == 1:
            delete_last_commits(output)
    expected = get_expected_rows(sync_continuous_download, odd_dir)
    assert_same_rows(result_df, expected)
    assert files_hashed.value == sum(
        outcome != "not_found" for *_, outcome, _ in expected
    )
    local_tokens = {
        path: rules.token(content)
        for path, content in read_tree(output.path(DOWNLOAD_FOLDER)).items()
    }
    assert local_tokens == {path: token for *_, path, _, token in expected if token}


@pytest.fixture
def upload(spark, empty_dir, output):
    return ContinuousUpload(Catalog(spark, empty_dir, write_to=output.folder), output)


def test_failed_transfer_does_not_advance_state(spark, upload):
    files_df = spark.sql(
        "select 1 as scan_no, 'd__c__m.csv' as file_path, now() as mtime, x'01' as file_bytes"
    )

    def load_with_upload_failure(paths_df):
        is_uploading = "token" in paths_df.columns
        return paths_df.withColumn(
            "file_bytes",
            F.raise_error("lost").cast("binary") if is_uploading else F.lit(b"\1"),
        )

    with pytest.raises(PySparkException):
        upload.sync_scans(files_df, [1], load_with_upload_failure)
    assert upload.local_state().isEmpty() and upload.log.rows().isEmpty()
    for _ in range(2):
        upload.sync_scans(files_df, [1])
    assert collect_sorted_rows(upload.log.rows(), "scan_no", "token") == [
        (1, rules.token(b"\1"))
    ]


def test_uploads_changed_files_from_watched_folder(upload, tmp_path):
    watched_dir = tmp_path / "tree"
    write_tree(watched_dir, {"d__c__a.csv": b"one", "d__c__b.csv": b"", "notes": b""})
    for _ in range(2):
        upload.sync_folder(str(watched_dir))
    assert upload.log.last_closed() == 1
    write_tree(watched_dir, {"d__c__a.csv": b"two"})
    for name in ("d__c__a.csv", "d__c__b.csv"):
        os.utime(watched_dir / name, (1e9, 1e9))
    query = upload.watch_folder(str(watched_dir), "1 hour")
    run_until(query, lambda: query.lastProgress)
    assert collect_sorted_rows(upload.log.rows(), "scan_no", "member_id") == [
        (1, "a"),
        (1, "b"),
        (2, "a"),
    ]
    uploaded_df = upload.catalog.store.changes("distribution_files").table.history()
    assert collect_sorted_rows(uploaded_df, "version", "member_id", "file_bytes") == [
        (0, "a", b"one"),
        (0, "b", b""),
        (1, "a", b"two"),
    ]


def test_uploads_only_files_in_scope(spark, empty_dir, upload, tmp_path):
    write_tree(
        tmp_path / "tree",
        dict.fromkeys(["d__c__a.csv", "d__c__a.json", "e__c__a.csv"], b""),
    )
    upload.sync_folder(
        str(tmp_path / "tree"),
        Catalog(spark, empty_dir).scope("c/d", file_format="csv"),
    )
    assert collect_sorted_rows(upload.log.rows(), "file_path") == [("d__c__a.csv",)]


def test_download_sync_restores_deleted_and_modified_files(
    spark, output, tmp_path, files_hashed
):
    def make_dataset_change(dataset_id):
        values = ["", "", f"SHA-256={rules.token(dataset_id.encode())}"]
        entries = [
            {"key": f"{dataset_id}/m/distribution.{ext}", "values": values}
            for ext in ("csv", "json")
        ]
        return {"key": dataset_id, "distributions": entries}

    tables = {
        "products": [{"product_no": 1, "product_id": "P", "dataset_ids": ["a", "b"]}],
        "change_pages": [
            {
                "listing_id": 1,
                "page_no": 1,
                "payload": json.dumps(
                    {"datasets": [*map(make_dataset_change, "ABCD")]}
                ),
            }
        ],
        "distribution_files": [
            make_distribution_file(name, "m", "csv", name.encode(), file_id=ord(name))
            for name in "ABCD"
        ],
    }
    catalog = Catalog(spark, odd_catalog.write(tmp_path / "tables", tables))
    folder = tmp_path / "mirror"
    download = ContinuousDownload(
        catalog,
        str(folder),
        output,
        catalog.scope(["B", "C"], ["P"], "csv"),
        flatten=True,
    )
    expected = {f"common/{name}/{name}__common__m.csv": name.encode() for name in "ABC"}
    assert collect_sorted_rows(download.sync(), "dataset_id", "outcome") == [
        (name, "written") for name in "ABC"
    ]
    assert download.sync().isEmpty() and files_hashed.value == 3

    (folder / "common/A/A__common__m.csv").unlink()
    write_tree(folder, {"common/B/B__common__m.csv": b"edited", "own notes": b"kept"})
    assert collect_sorted_rows(download.sync(), "dataset_id") == [("A",), ("B",)]
    assert read_tree(folder) == expected | {"own notes": b"kept"}


def test_periodic_job_continues_after_failure(spark, output, tmp_path):
    runs = []

    def fail_first_two_runs():
        runs.append(len(runs))
        if len(runs) == 1:
            raise OSError("the folder is away")
        if len(runs) == 2:
            spark.read.schema("id int").parquet(
                str(tmp_path / "damaged.parquet")
            ).collect()

    # Write a corrupt file to trigger a Spark task failure.
    write_tree(tmp_path, {"damaged.parquet": b"no parquet file"})
    run_until(
        start_periodic_job(fail_first_two_runs, output, "flaky", "1 second"),
        lambda: len(runs) > 2,
    )
    assert len(runs) > 2


def test_stateful_stream_batches_use_adaptive_execution(spark, odd_dir, output):
    plans = []
    deduplicated_df = (
        Catalog(spark, odd_dir).stream("notifications").dropDuplicates(["payload"])
    )

    def capture_plan(batch_df, _batch_id):
        plans.append(get_executed_plan(batch_df.groupBy("catalog_id").count()))

    await_all(start(deduplicated_df, output, "counts", capture_plan))
    assert plans and all("AdaptiveSparkPlan" in plan for plan in plans)
