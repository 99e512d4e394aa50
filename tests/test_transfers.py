"""Tests for the files and tables written by the transfer jobs."""

import datetime as dt
import random
import uuid

import pytest

from shelfmark import Catalog
from shelfmark.functions.names import DownloadLayout
from shelfmark.model import ADDRESS_KEY, MEMBER_KEY
from shelfmark.operators.uploads import OPEN_END_DATE, ValidityPeriod
from shelfmark.plans.files.jobs import verify_checksums
from shelfmark.plans.transfers import jobs
from shelfmark.sources import folders
from shelfmark.sources.folders import list_folder
from tests import odd_catalog
from tests.brute_force import rules
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.helpers import configured, get_executed_plan, read_tree, write_tree
from tests.odd_catalog import make_distribution_file

TODAY = dt.date(2025, 7, 1)


@pytest.fixture
def catalog(spark, odd_dir, output):
    return Catalog(spark, odd_dir, write_to=output.folder)


def get_expected_written_files(report, odd_dir):
    contents = {
        file.file_id: file.file_bytes
        for file in rules.Tables(odd_dir).distribution_files
    }
    return {
        row.target_path: contents[row.file_id]
        for row in report.collect()
        if row.outcome == "written"
    }


@pytest.mark.parametrize(
    "job",
    [
        jobs.download_date_range,
        jobs.download_latest_forced,
        jobs.download_resume,
        jobs.download_requested_files,
    ],
)
def test_download_writes_and_hashes_exactly_the_reported_files(
    spark, odd_dir, output, files_hashed, job
):
    report = job(spark, odd_dir, output.folder)
    assert read_tree(output.path(jobs.DOWNLOAD_FOLDER)) == get_expected_written_files(
        report, odd_dir
    )
    assert files_hashed.value == report.where("outcome != 'kept'").count()


def test_forced_download_overwrites_files_only_on_success(spark, odd_dir, output):
    existing_files = {
        "common/BOND/BOND__common__v9.csv": b"old",
        "common/BROKEN/x.csv": b"old",
    }
    write_tree(output.path(jobs.DOWNLOAD_FOLDER), existing_files)
    first, second = (
        jobs.download_latest_forced(spark, odd_dir, output.folder) for _ in range(2)
    )
    assert_same_rows(first, second)
    assert [
        path in get_expected_written_files(first, odd_dir) for path in existing_files
    ] == [True, False]
    assert read_tree(
        output.path(jobs.DOWNLOAD_FOLDER)
    ) == existing_files | get_expected_written_files(first, odd_dir)


def test_resumed_download_fetches_only_missing_files(spark, odd_dir, output):
    all_files = get_expected_written_files(
        jobs.download_resume(spark, odd_dir), odd_dir
    )
    existing_files = dict.fromkeys(sorted(all_files)[::2], b"from the interrupted run")
    write_tree(output.path(jobs.DOWNLOAD_FOLDER), existing_files)
    report = jobs.download_resume(spark, odd_dir, output.folder)
    assert (
        get_expected_written_files(report, odd_dir).keys()
        == all_files.keys() - existing_files.keys()
    )
    assert read_tree(output.path(jobs.DOWNLOAD_FOLDER)) == all_files | existing_files


def test_write_failure_does_not_affect_other_files(spark, tmp_path):
    # Synthetic malicious IDs: one attempts path traversal, one exceeds the file name length limit.
    member_ids = ["../../../escaped", "x" * 300, "fine"]
    tables = {
        "datasets": [{"dataset_no": 1, "dataset_id": "D", "status": "Subscribed"}],
        "series_members": [
            {"dataset_id": "D", "member_id": member_id} for member_id in member_ids
        ],
        "distribution_files": [
            make_distribution_file("D", member_id, "gz", b"not gzip", file_id=i)
            for i, member_id in enumerate(member_ids)
        ],
    }
    catalog = Catalog(spark, odd_catalog.write(tmp_path / "tables", tables))
    report, _ = catalog.download(
        str(tmp_path / "outer/inner"), "D", ":", layout=DownloadLayout.PER_MEMBER
    )
    assert collect_sorted_rows(report, "file_id", "outcome") == [
        (0, "failed"),
        (1, "failed"),
        (2, "written"),
    ]
    assert read_tree(tmp_path / "outer") == {"inner/common/D/fine/D.gz": b"not gzip"}


def test_sync_download_writes_verified_main_files(spark, odd_dir, output, files_hashed):
    report = jobs.sync_download(spark, odd_dir, output.folder).collect()
    assert files_hashed.value == sum(row.outcome != "not_found" for row in report)
    files = rules.Tables(odd_dir).distribution_files
    main_files = {
        rules.address(file): file.file_bytes
        for file in files
        if file.file_name == file.file_format
    }
    assert {row.outcome for row in report} == {"written", "failed", "not_found"}
    expected = {
        row.target_path: main_files[row[:4]]
        for row in report
        if row.outcome == "written"
    }
    assert read_tree(output.path(jobs.DOWNLOAD_FOLDER)) == expected


def test_verified_store_contains_only_valid_files(spark, odd_dir, output):
    verify_checksums(spark, odd_dir, output.folder)
    tables = rules.Tables(odd_dir)
    verified_ids = rules.get_verified_file_ids(tables)
    rejected = output.table("rejected_files").latest()
    stored = output.table("verified_files").latest().select("file_id", "file_bytes")
    assert_same_rows(
        stored,
        [
            (f.file_id, f.file_bytes)
            for f in tables.distribution_files
            if f.file_id in verified_ids
        ],
    )
    assert rejected.count() == len(tables.distribution_files) - len(verified_ids)
    assert "file_bytes" not in rejected.columns


@pytest.mark.parametrize(
    ("job", "tree"),
    [(jobs.upload_named_files, "mirror"), (jobs.upload_directories, "outbox")],
)
def test_upload_is_idempotent(spark, odd_dir, output, catalog, job, tree):
    files = rules.get_scanned_files(rules.Tables(odd_dir), tree)
    for _ in range(2):
        report = job(spark, odd_dir, output.folder)
    uploaded = collect_sorted_rows(
        report.where("outcome = 'uploaded'"), *ADDRESS_KEY, "file_path"
    )
    stored = (
        catalog.store.changes("distribution_files")
        .table.history()
        .select(*ADDRESS_KEY, "file_bytes", "created_date")
    )
    assert_same_rows(
        stored, [(*row[:4], files[row[4]].file_bytes, TODAY) for row in uploaded]
    )


def test_sync_upload_stores_max_path_per_address(spark, odd_dir, output, catalog):
    uploaded = collect_sorted_rows(
        jobs.sync_upload(spark, odd_dir, output.folder), *ADDRESS_KEY, "file_path"
    )
    expected = map(max, rules.group_by(uploaded, lambda row: row[:4]).values())
    assert_same_rows(
        catalog.store.uploaded_files().select(*ADDRESS_KEY, "file_path"), expected
    )
    outcomes = {row.outcome for row in output.table("sync_report").latest().collect()}
    assert outcomes == {"uploaded", "replaced", "bad_name", "unknown_dataset"}


def test_schema_checked_upload_stores_or_quarantines_entire_files(
    spark, odd_dir, output
):
    report = collect_sorted_rows(
        jobs.upload_with_schema_check(spark, odd_dir, output.folder),
        "file_path",
        "outcome",
    )
    files = rules.get_scanned_files(rules.Tables(odd_dir), "mirror")
    results = [(path, outcome, files[path].file_bytes) for path, outcome in report]
    by_acceptance = rules.group_by(
        results, lambda row: row[1] in ("accepted", "unchecked")
    )
    stored = output.table("checked_files").latest()
    quarantined = output.quarantine("checked_files").latest()
    assert_same_rows(
        stored.select("file_path", "outcome", "file_bytes"), by_acceptance[True]
    )
    assert_same_rows(
        quarantined.select("file_path", "reason", "file_bytes"), by_acceptance[False]
    )


def test_directory_upload_includes_empty_files_and_upserts_changes(catalog, tmp_path):
    source_dir = str(tmp_path / "tree")
    write_tree(
        source_dir,
        {
            "a/b/BOND__common__v1.csv": b"",
            "BOND__common__v2.gz": b"one",
            "_notes": b"x",
        },
    )
    report = catalog.upload(source_dir, ValidityPeriod(TODAY))
    assert collect_sorted_rows(report, "outcome") == [
        ("bad_name",),
        ("uploaded",),
        ("uploaded",),
    ]
    write_tree(source_dir, {"BOND__common__v2.gz": b"two"})
    catalog.upload(
        source_dir, ValidityPeriod(TODAY, dt.date(2025, 1, 1), dt.date(2025, 1, 2))
    )
    assert collect_sorted_rows(
        catalog.store.uploaded_files(), "member_id", "file_bytes", "to_date"
    ) == [
        ("v1", b"", OPEN_END_DATE),
        ("v2", b"two", dt.date(2025, 1, 2)),
    ]


def test_folder_listing_above_threshold_is_not_broadcast(spark, tmp_path):
    write_tree(tmp_path, {f"{uuid.uuid4()}.csv": b"" for _ in range(300)})
    paths = spark.range(10**6).selectExpr("string(id) as file_path")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4kb"}):
        assert "Broadcast" not in get_executed_plan(
            paths.join(list_folder(spark, str(tmp_path)), "file_path")
        )


def test_upload_by_folder_flattens_nested_paths(catalog, tmp_path):
    write_tree(
        tmp_path / "tree/common/BOND",
        {"f/sub/.empty.TXT": b"", "g/a": b"1", "g/b": b"2"},
    )
    catalog.upload(str(tmp_path / "tree"), by_folder=True)
    stored = collect_sorted_rows(
        catalog.store.uploaded_files(),
        "upload_name",
        "member_id",
        "file_format",
        "file_bytes",
    )
    assert stored == [("f__sub__.empty.TXT", "f__sub__.empty", "txt", b"")]


def test_upload_bytes_creates_member(catalog):
    catalog.upload_bytes(
        b"one", "BOND", file_format="dat", validity=ValidityPeriod(TODAY)
    )
    rejected = catalog.upload_bytes(b"two", "NOWHERE", "v1")
    assert collect_sorted_rows(rejected, "outcome") == [("unknown_dataset",)]
    stored = collect_sorted_rows(
        catalog.store.uploaded_files(), *ADDRESS_KEY, "file_bytes"
    )
    assert stored == [("common", "BOND", "20250701", "raw", b"one")]


def test_upload_is_visible_in_listings_reads_and_downloads(catalog, tmp_path):
    write_tree(tmp_path, {"any name.CSV": b"n\n7\n"})
    catalog.upload_file(str(tmp_path / "any name.CSV"), "TYPES", "new")
    assert collect_sorted_rows(catalog.members("TYPES").rows, "member_id") == [("new",)]
    assert catalog.sole_format("TYPES") == "csv"
    assert (
        "common",
        "TYPES",
        "new",
        "csv",
        4,
        rules.token(b"n\n7\n"),
    ) in collect_sorted_rows(catalog.remote_state())
    assert collect_sorted_rows(
        catalog.read_files("TYPES", file_format="csv", schema="n int").rows, "n"
    ) == [(7,)]
    catalog.download(str(tmp_path / "copy"), "TYPES", file_format="csv")
    assert read_tree(tmp_path / "copy") == {
        "common/TYPES/TYPES__common__new.csv": b"n\n7\n"
    }


def test_upload_and_read_back_reports_rejects_and_is_idempotent(
    spark, odd_dir, output, catalog
):
    first, second = (
        jobs.upload_and_read_back(spark, odd_dir, output.folder) for _ in range(2)
    )
    assert_same_rows(first, second)
    for name in ("distribution_files", "series_members"):
        assert catalog.store.changes(name).table.latest().isEmpty()
    file_ids = collect_sorted_rows(catalog.table("distribution_files"), "file_id")
    assert len(file_ids) == len(set(file_ids))
    expected_reasons = {
        "refused_uploads": "bad_name",
        "aborted_reads": "mismatch",
        "unreadable": "not_utf8",
    }
    assert all(
        (reason,) in collect_sorted_rows(output.table(name).latest(), "reason")
        for name, reason in expected_reasons.items()
    )


def test_file_above_inline_size_limit_is_transferred_in_chunks_and_verified(
    catalog, output, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "CELL_BYTES", 1000)
    content = random.Random(0).randbytes(11 * 2**20)
    write_tree(tmp_path / "a tree", {"BOND__common__größer%41.gz": content})
    assert collect_sorted_rows(
        catalog.upload(str(tmp_path / "a tree")), "outcome", "token"
    ) == [("uploaded", rules.token(content))]
    write_tree(
        tmp_path / "a tree", {"BOND__common__größer%41.gz": b"changed afterwards"}
    )
    assert collect_sorted_rows(
        catalog.store.uploaded_files(), "file_bytes", "size_bytes"
    ) == [(None, len(content))]
    catalog.download(str(tmp_path / "copy"), "BOND", "größer%41", "gz")
    assert list(read_tree(tmp_path / "copy").values()) == [content]

    # Simulate corruption by truncating the stored copy.
    write_tree(
        output.path("large_files"),
        dict.fromkeys(read_tree(output.path("large_files")), content[:-1]),
    )
    report, _ = catalog.download(str(tmp_path / "second"), "BOND", "größer%41", "gz")
    assert collect_sorted_rows(report, "error") == [
        ("checksum mismatch",)
    ] and not read_tree(tmp_path / "second")


def test_file_deleted_after_listing_is_rejected_without_affecting_others(
    catalog, tmp_path, monkeypatch
):
    def list_then_delete_file(spark, folder):
        listing = list_folder(spark, folder)
        (tmp_path / "tree/BOND__common__gone.csv").unlink()
        return listing

    monkeypatch.setattr(folders, "list_folder", list_then_delete_file)
    write_tree(
        tmp_path / "tree",
        {"BOND__common__gone.csv": b"", "BOND__common__here.csv": b""},
    )
    report = catalog.upload(str(tmp_path / "tree"))
    assert collect_sorted_rows(report, "member_id", "outcome") == [
        ("gone", "unreadable"),
        ("here", "uploaded"),
    ]


def test_publish_fully_overwrites_only_target_members(spark, tmp_path):
    def make_volume_df(*volumes):
        return spark.createDataFrame(zip(volumes), "volume bigint")

    existing_rows = [
        {"dataset_id": name, "member_id": "m", "volume": volume}
        for volume, name in enumerate("AAB", 1)
    ]
    catalog = Catalog(
        spark, odd_catalog.write(tmp_path, {"series_rows": existing_rows})
    )
    start = dt.date(2025, 1, 1)
    for _ in range(2):
        catalog.publish(
            make_volume_df(4), "A", "m", ValidityPeriod(TODAY, start, start)
        )
        catalog.publish(
            make_volume_df(5, 5), "A", validity=ValidityPeriod(TODAY, start)
        )
    assert collect_sorted_rows(
        catalog.table("series_rows"),
        *MEMBER_KEY[1:],
        "volume",
        "from_date",
        "to_date",
        "created_date",
    ) == [
        *[("A", "20250701", 5, TODAY, OPEN_END_DATE, TODAY)] * 2,
        ("A", "m", 4, start, start, TODAY),
        ("B", "m", 3, None, None, None),
    ]
    members = collect_sorted_rows(
        catalog.table("series_members"), "member_id", "to_date"
    )
    assert members == [("20250701", "2199-12-31"), ("m", "2025-01-01")]


def test_publish_allows_different_columns_but_rejects_type_changes(spark, catalog):
    catalog.publish(spark.sql("select 1 as old"), "A", "v1")
    catalog.publish(spark.sql("select 2 as new"), "A", "v2")
    with pytest.raises(ValueError, match="other types"):
        catalog.publish(spark.sql("select 'text' as old"), "A", "v3")
    assert collect_sorted_rows(
        catalog.table("series_rows", "A"), "member_id", "old", "new"
    ) == [("v1", 1, None), ("v2", None, 2)]
