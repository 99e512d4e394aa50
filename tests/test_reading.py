import datetime as dt
import io
import json
import math
import zipfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmark import Catalog
from shelfmark.functions.dates import date_range
from shelfmark.model import MEMBER_KEY
from shelfmark.operators import inference, schemas
from shelfmark.plans.reading import jobs
from shelfmark.sinks.exports import EXPORT_FORMATS, export, nullify_non_finite
from shelfmark.sources import folders
from shelfmark.sources.distributions import ReadOptions, parse_files, parse_folder
from shelfmark.sources.scans import scan_files
from tests import odd_catalog
from tests.brute_force import rules
from tests.brute_force.reading import resolve_requested_files
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.helpers import configured, get_executed_plan
from tests.odd_catalog import make_parquet_bytes, make_distribution_file, make_zip_bytes


@pytest.fixture
def catalog(spark, odd_dir):
    return Catalog(spark, odd_dir)


def create_files_df(spark, *contents):
    """Create a single-partition DataFrame with one file per dataset, so all files are in the same batch."""
    rows = [
        (file_id, "c", f"d{file_id}", content)
        for file_id, content in enumerate(contents)
    ]
    schema = "file_id bigint, catalog_id string, dataset_id string, file_bytes binary"
    return spark.createDataFrame(rows, schema).coalesce(1)


def create_catalog_with_files(spark, folder, *files):
    """Create a catalog that subscribes to the given files' datasets and lists their members and formats."""
    files_by_dataset = rules.group_by(files, lambda file: file["dataset_id"])
    dataset_changes = [
        {
            "key": dataset_id,
            "distributions": [
                {"values": [file["file_format"]] * 7} for file in dataset_files
            ],
        }
        for dataset_id, dataset_files in files_by_dataset.items()
    ]
    tables = {
        "datasets": [
            {"dataset_id": dataset_id, "status": "Subscribed"}
            for dataset_id in [*files_by_dataset, "FILELESS"]
        ],
        "series_members": [*files, {"dataset_id": "FILELESS", "member_id": "m"}],
        "distribution_files": [
            {**file, "file_id": file_id} for file_id, file in enumerate(files)
        ],
        "change_pages": [
            {
                "listing_id": 1,
                "page_no": 1,
                "payload": json.dumps({"datasets": dataset_changes}),
            }
        ],
    }
    return Catalog(spark, odd_catalog.write(folder, tables))


def test_named_datasets_are_read_or_rejected_with_reason(catalog):
    rows_df, rejected_df = catalog.read(
        ["BOND", "other/BOND", "TYPES", "NOWHERE"], "2025-03-01", columns=["price"]
    )
    assert rows_df.columns == ["catalog_id", "dataset_id", "member_id", "price"]
    assert collect_sorted_rows(rows_df.drop("price").distinct()) == [
        ("common", "BOND", "2025-03-01")
    ]
    assert collect_sorted_rows(rejected_df) == [
        ("common", "NOWHERE", "not_subscribed"),
        ("common", "TYPES", "no_members"),
        ("other", "BOND", "not_subscribed"),
    ]


def test_read_pushes_down_filters_and_prunes_columns(spark, catalog):
    filters = [[("price", ">", 100)], [("venue", "not in", ["otc"])]]
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            catalog.read("BOND", "20250101:", ["volume"], filters).rows
        )
    pushed = next(
        line for line in plan.splitlines() if "series_rows" in line
    ).partition("PushedFilters")[2]
    assert (
        "EqualTo(dataset_id,BOND)" in pushed
        and "GreaterThan(price,100.0)" in pushed
        and "IsNull(venue)" in pushed
    )
    assert "note" not in pushed


@pytest.mark.parametrize(
    ("expression", "member_id"), [("20250301:20250331", "20250301"), ("latest", "v9")]
)
def test_read_prunes_partitions_of_unselected_members(
    spark, catalog, tmp_path, expression, member_id
):
    for name in ("datasets", "series_members", "distribution_files"):
        catalog.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    rows_df = catalog.table("series_rows", "BOND").where(
        "member_id in ('20250301', '20250601', 'v9')"
    )
    rows_df.write.partitionBy("member_id").parquet(f"{tmp_path}/series_rows.parquet")
    # Add a corrupt file so the read fails unless its partition is pruned.
    (tmp_path / "series_rows.parquet/member_id=20250601/damaged.parquet").write_bytes(
        b"no parquet file"
    )
    partitioned_catalog = Catalog(spark, str(tmp_path))
    expected_count = rows_df.where(rows_df.member_id == member_id).count()
    assert (
        partitioned_catalog.read("BOND", expression, ["volume"]).rows.count()
        == expected_count
        > 0
    )

    partitioned_catalog.store.delete(
        spark.createDataFrame([("common", "BOND", "sample")], MEMBER_KEY)
    )
    partitioned_catalog.publish(spark.sql("select 1L as volume"), "BOND", "v10")
    assert (
        partitioned_catalog.read("BOND", expression, ["volume"]).rows.count()
        == expected_count
    )
    assert collect_sorted_rows(
        partitioned_catalog.read("BOND", "v10", ["volume"]).rows, "volume"
    ) == [(1,)]


@pytest.mark.parametrize("spelling", ["%Y%m%d", "%Y-%m-%dT06:30"])
def test_read_skips_row_groups_outside_date_range(spark, tmp_path, spelling):
    months = [(2024, 3), (2025, 2), (2025, 3), (2025, 4), (2025, 11)]
    days = [dt.date(*month, day) for month in months for day in (1, 28)]
    rows = [
        {"dataset_id": "D", "member_id": day.strftime(spelling), "volume": i}
        for i, day in enumerate(days)
    ]
    tables = {
        "datasets": [{"dataset_id": "D", "status": "Subscribed"}],
        "series_members": rows,
        "series_rows": rows,
    }
    root = odd_catalog.write(tmp_path, tables)
    path = tmp_path / "series_rows.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=2, use_dictionary=False)
    # Corrupt the other months' row groups so the read fails unless they are skipped.
    content = bytearray(path.read_bytes())
    footer = pq.read_metadata(path)
    for row_group in (0, 1, 3, 4):
        offset = (
            footer.row_group(row_group)
            .column(footer.schema.names.index("volume"))
            .data_page_offset
        )
        content[offset : offset + 16] = b"\xff" * 16
    path.write_bytes(content)
    assert collect_sorted_rows(
        Catalog(spark, root).read("D", "20250301:20250331", ["volume"]).rows, "volume"
    ) == [(4,), (5,)]


def test_single_dataset_read_uses_declared_schema(catalog):
    result = catalog.read_files("BOND", "sample", file_names=["csv"])
    assert result.rows.dtypes[-3:] == [
        ("instrument", "string"),
        ("price", "double"),
        ("volume", "bigint"),
    ]
    assert collect_sorted_rows(result.rows, "instrument", "price", "volume") == [
        ("A", 60.5, 100)
    ]


def test_invalid_arguments_raise_value_error(catalog):
    with pytest.raises(ValueError, match="unknown type"):
        catalog.schema("BROKEN")
    with pytest.raises(ValueError, match="exactly one dataset"):
        catalog.read_files(["BOND", "TYPES"])
    with pytest.raises(ValueError, match="no known file format"):
        catalog.read_files("BOND", file_format="feather")
    with pytest.raises(ValueError, match="cannot be read as rows"):
        catalog.read_files("BOND", file_format="pdf")


def test_verified_read_reports_all_excluded_datasets_and_records(
    spark, odd_dir, output
):
    jobs.read_verified_csv_by_date(spark, odd_dir, output.folder)
    aborted_df = output.table("aborted_datasets").latest()
    assert collect_sorted_rows(aborted_df, "dataset_id", "reason") == [
        ("BROKEN", "mismatch"),
        ("BROKEN", "missing"),
    ]
    assert collect_sorted_rows(
        output.table("malformed_records").latest(), "reason", "record_no", "line"
    ) == [
        *[("bad_quoting", None, None)] * 2,
        ("malformed_record", 1, "A;60,5;100"),
        ("malformed_record", 2, "short"),
        ("not_utf8", None, None),
    ]
    assert ("common", "bond", "not_subscribed") in collect_sorted_rows(
        output.table("refused_datasets").latest()
    )


@pytest.mark.parametrize(
    ("job", "name", "reasons"),
    [
        (
            jobs.read_parquet_distributions,
            "parquet_files",
            [("conflicting_types", 1), ("unreadable_file", 3)],
        ),
        (
            jobs.read_zipped_distributions,
            "archives",
            [
                ("bad_quoting", 2),
                ("malformed_record", 2),
                ("not_utf8", 1),
                ("unreadable_archive", 3),
            ],
        ),
        (jobs.read_json_distributions, "json_lines", [("no_json_object", 9)]),
    ],
)
def test_readers_quarantine_unreadable_input(
    spark, odd_dir, output, job, name, reasons
):
    job(spark, odd_dir, output.folder)
    assert (
        collect_sorted_rows(output.quarantine(name).latest().groupBy("reason").count())
        == reasons
    )


def test_quarantines_all_malformed_csv_files_and_records(spark, odd_dir, output):
    jobs.read_csv_distributions(spark, odd_dir, output.folder)
    expected = []
    for file in rules.get_files_by_format(rules.Tables(odd_dir), "csv"):
        header, records = rules.parse_csv(file.file_bytes)
        if header is None and rules.parse_csv(rules.mended(file.file_bytes, ","))[0]:
            expected.append((file.file_id, None))
        expected += [
            (file.file_id, record_no)
            for record_no, fields in enumerate(records, 1)
            if len(fields) != len(header)
        ]
    assert_same_rows(
        output.quarantine("csv_records").latest().select("file_id", "record_no"),
        expected,
    )


def test_nonstandard_csv_is_rejected_unless_parsing_is_lenient(spark, output, tmp_path):
    nonstandard_csv = {
        "a": b'item;n\n5" pipe;1\n',
        "b": "item,n\ncafé,2".encode("latin-1"),
    }
    catalog = create_catalog_with_files(
        spark,
        tmp_path / "tables",
        *(
            make_distribution_file("D", member_id, "csv", data)
            for member_id, data in nonstandard_csv.items()
        ),
    )
    strict, lenient = (
        catalog.read_files("D", ":", None, "item string, n int", delimiter=sep)
        for sep in (",", None)
    )
    assert strict.rows.isEmpty() and collect_sorted_rows(strict.rejected, "reason") == [
        ("bad_quoting",),
        ("not_utf8",),
    ]
    assert (
        collect_sorted_rows(lenient.rows, "item", "n") == [('5" pipe', 1), ("café", 2)]
        and lenient.rejected.isEmpty()
    )
    assert jobs.read_csv_any_dialect(spark, catalog.root, output.folder).count() == 4
    assert_same_rows(
        output.table("mended_files").latest().select("reason"),
        strict.rejected.select("reason"),
    )


def test_datasets_without_selected_files_are_rejected_with_reason(spark, tmp_path):
    addresses = [
        "CSV m csv",
        "BOTH m csv",
        "BOTH m parquet",
        "OLD a parquet",
        "OLD m csv",
    ]
    catalog = create_catalog_with_files(
        spark,
        tmp_path,
        *(make_distribution_file(*address.split(), b"") for address in addresses),
    )
    no_distributions = ("FILELESS", "no_distributions")
    rejected_df = catalog.read_files(schema="a int").refused_datasets
    assert collect_sorted_rows(rejected_df, "dataset_id", "reason") == [
        ("CSV", "format_unavailable"),
        no_distributions,
        ("OLD", "no_files"),
    ]
    selected_df, rejected_df = catalog.files()
    assert collect_sorted_rows(selected_df, "dataset_id") == [("CSV",)]
    ambiguous = [(dataset_id, "format_ambiguous") for dataset_id in ("BOTH", "OLD")]
    assert_same_rows(
        rejected_df.select("dataset_id", "reason"), [no_distributions, *ambiguous]
    )


def test_read_requests_handle_reserved_and_dotted_column_names(spark, tmp_path):
    columns = ["member_id", "reason", "a.b", "FILE_ID"]
    int_parquet = make_parquet_bytes(**dict.fromkeys(columns, [1, 2]))
    string_parquet = make_parquet_bytes(reason=["text"])
    files = make_distribution_file(
        "D", "20250101", "parquet", int_parquet
    ), make_distribution_file("D", "20250102", "parquet", string_parquet)
    catalog = create_catalog_with_files(
        spark,
        tmp_path,
        *files,
        make_distribution_file(
            "D", "20250101", "csv", f"{';'.join(columns)}\n2;2;2;2".encode()
        ),
    )
    options = ReadOptions(
        ", ".join(f"`{name}` int" for name in columns),
        None,
        [("member_id", ">", 1)],
        delimiter=None,
    )
    rows_df = catalog.answer_read("D", ":20250101", "csv", options).rows
    assert rows_df.columns[-4:] == columns and collect_sorted_rows(
        rows_df, "source_member_id", "member_id"
    ) == [("20250101", 2)]

    request_rows = [
        (i, "common", "D", dt_str, "parquet")
        for i, dt_str in enumerate(["20250101", "20250101:20250102"])
    ]
    requests_df = spark.createDataFrame(
        request_rows,
        ["request_id", "catalog_id", "dataset_id", "dt_str", "dataset_format"],
    )
    report_df = catalog.answer_reads(requests_df, options).report
    assert collect_sorted_rows(report_df, "request_id", "outcome", "row_count") == [
        (0, "read", 1),
        (1, "schema_conflict", None),
    ]


def test_requested_rows_are_written_once_and_rejections_include_file_ids(
    spark, sample_dir, output
):
    jobs.read_requested_datasets(spark, sample_dir, output.folder)
    tables, rows_by_file, rejections = rules.Tables(sample_dir), {}, []
    verified_ids = rules.get_verified_file_ids(tables)
    for request_id, outcome, _, files, quotes in resolve_requested_files(tables):
        rows_by_file |= rules.group_by(
            [(file.file_id, *quote) for file, quote in quotes or []], lambda row: row[0]
        )
        failed_ids = (
            [file.file_id for file in files if file.file_id not in verified_ids]
            if outcome == "failed"
            else [None]
        )
        rejections += [
            (request_id, outcome, file_id)
            for file_id in failed_ids
            if outcome != "read"
        ]
    written_df = (
        output.table("requested_rows")
        .latest()
        .select("file_id", "instrument", "as_of", "price", "volume")
    )
    assert_same_rows(
        written_df, [row for file_rows in rows_by_file.values() for row in file_rows]
    )
    assert_same_rows(
        output.table("refused_calls")
        .latest()
        .select("request_id", "reason", "file_id"),
        rejections,
    )
    assert ("malformed_record",) in collect_sorted_rows(
        output.quarantine("requested_rows").latest(), "reason"
    )


def test_parquet_values_are_cast_independently(spark):
    file_values = [
        [12345678901.0],
        [1.5, 3.0, math.nan, 2.0**63],
        [Decimal("4.00"), Decimal("4.50")],
        [b"\xff", b"5"],
    ]
    files_df = create_files_df(
        spark, *(make_parquet_bytes(volume=values) for values in file_values)
    )
    rows_df = parse_files(
        files_df, "parquet", ReadOptions("volume bigint")
    ).rows.orderBy("file_id", "row_no")
    assert [row.volume for row in rows_df.collect()] == [
        12345678901,
        None,
        3,
        None,
        None,
        4,
        None,
        None,
        5,
    ]


def test_parquet_parser_prunes_columns_and_row_groups(spark):
    buffer = io.BytesIO()
    pq.write_table(
        pa.table({"a": [1, 2, 3, 4], "b": list("wxyz")}), buffer, row_group_size=2
    )
    content = bytearray(buffer.getvalue())
    metadata = pq.read_metadata(buffer)
    # Corrupt every column chunk except column a in the second row group.
    for row_group, column in [(0, 0), (0, 1), (1, 1)]:
        offset = metadata.row_group(row_group).column(column).dictionary_page_offset
        content[offset : offset + 12] = b"\xff" * 12
    files_df = create_files_df(spark, bytes(content))
    rows_df, rejected_df = parse_files(
        files_df, "parquet", ReadOptions("a bigint, b string", ["a"], [("a", ">", 3)])
    )
    assert (
        collect_sorted_rows(rows_df, "row_no", "a") == [(4, 4)]
        and rejected_df.isEmpty()
    )
    rows_df, rejected_df = parse_files(files_df, "parquet", ReadOptions("a bigint"))
    assert rows_df.isEmpty() and collect_sorted_rows(rejected_df, "reason") == [
        ("unreadable_file",)
    ]


def test_archive_with_corrupt_last_entry_returns_no_rows(spark):
    # Corrupt the entry in a way that only its checksum detects.
    content = make_zip_bytes(
        {"p": b"a\n1\n", "q": b"a\n22222\n"}, zipfile.ZIP_STORED
    ).replace(b"22222", b"33333")
    rows_df, rejected_df = parse_files(
        create_files_df(spark, content), "raw", ReadOptions("a int")
    )
    assert rows_df.isEmpty() and collect_sorted_rows(rejected_df, "reason") == [
        ("unreadable_archive",)
    ]


parametrize_schema_drift = pytest.mark.parametrize(
    ("file_format", "first", "second"),
    [
        ("csv", b"a,b\n1,x\n2,y\n", b"c,a\nz,3\n"),
        ("json", b'{"a": 1, "b": "x"}\n{"a": 2, "b": "y"}\n', b'{"c": "z", "a": 3}'),
        (
            "parquet",
            make_parquet_bytes(a=[1, 2], b=["x", "y"]),
            make_parquet_bytes(c=["z"], a=[3]),
        ),
        (
            "raw",
            make_zip_bytes({"p": b"a,b\n1,x\n", "q": b"b,a\ny,2\n"}),
            make_zip_bytes({"p": b"c,a\nz,3\n"}),
        ),
    ],
    ids=["csv", "json", "parquet", "raw"],
)


@parametrize_schema_drift
def test_infers_schema_for_dataset_without_attributes(
    spark, tmp_path, file_format, first, second
):
    contents = {"20250101": first, "20250102": second, "20250103": b"outside the range"}
    tables = {
        "datasets": [{"dataset_no": 1, "dataset_id": "D", "status": "Subscribed"}],
        "series_members": [{"dataset_id": "D", "member_id": day} for day in contents],
        "distribution_files": [
            make_distribution_file("D", day, file_format, data, file_id=int(day))
            for day, data in contents.items()
        ],
    }
    catalog = Catalog(spark, odd_catalog.write(tmp_path, tables))
    result = catalog.read_files(
        "D", date_range(end=dt.date(2025, 1, 2)), file_format, infer_schema=True
    )
    assert collect_sorted_rows(result.rows, "a", "b", "c") == [
        (1, "x", None),
        (2, "y", None),
        (3, None, "z"),
    ]
    empty_result = catalog.read_files(
        "D", "v9", file_format, columns=["a"], infer_schema=True
    )
    assert empty_result.rows.isEmpty() and collect_sorted_rows(
        empty_result.refused_datasets, "reason"
    ) == [("no_members",)]


@parametrize_schema_drift
def test_reads_folder_with_schema_drift_as_one_table(
    spark, tmp_path, monkeypatch, file_format, first, second
):
    (tmp_path / "sub folder").mkdir()
    names = [
        f"_first.{file_format}",
        f"sub folder/sécond.{file_format}",
        f"empty.{file_format}",
        "notes.txt",
    ]
    for name, content in zip(names, [first, second, b"", first]):
        (tmp_path / name).write_bytes(content)
    (deleted_path := tmp_path / f"gone.{file_format}").write_bytes(first)
    listing = folders.list_folder(spark, str(tmp_path))
    deleted_path.unlink()
    monkeypatch.setattr(folders, "list_folder", lambda *_: listing)
    rows_df, rejected_df = parse_folder(
        spark,
        str(tmp_path),
        file_format,
        ReadOptions("a int, b string", ["b"], [("a", ">", 1)]),
    )
    assert collect_sorted_rows(
        rejected_df.dropna(subset="read_error"), "file_path"
    ) == [(deleted_path.name,)]
    assert collect_sorted_rows(rows_df, "file_path", "b") == [
        (names[0], "y"),
        (names[1], None),
    ]
    assert "a" not in rows_df.columns


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_export_round_trip_preserves_values(spark, catalog, tmp_path, file_format):
    rows_df = nullify_non_finite(catalog.table("series_rows"))
    path = str(tmp_path / "export")
    export(rows_df, path, file_format)
    assert_same_rows(scan_files(spark, path, file_format, rows_df.schema), rows_df)


def test_infers_column_types_for_files_without_schema(spark):
    contents = [b"n;day\n1;2025-01-01\n", b'n\tflag\tnote\n2.5\tTRUE\t"a\tb"\n']
    rows = [(file_id, "c", "d", content) for file_id, content in enumerate(contents)]
    files_df = spark.createDataFrame(
        rows, "file_id bigint, catalog_id string, dataset_id string, file_bytes binary"
    )
    assert collect_sorted_rows(
        inference.read_inferred(files_df).rows, "n", "day", "flag", "note"
    ) == [
        (1.0, dt.date(2025, 1, 1), None, None),
        (2.5, None, True, "a\tb"),
    ]


def test_derives_attributes_from_dataframe(spark):
    df = spark.sql(
        "select 1L as row_count, 1.5 as amount, timestamp_ntz'2025-01-01' as seen"
    )
    assert collect_sorted_rows(schemas.derive_attributes(df)) == [
        ("amount", 1, "Decimal", "Amount"),
        ("row_count", 0, "Long", "Row Count"),
        ("seen", 2, "Timestamp", "Seen"),
    ]
    with pytest.raises(ValueError):
        schemas.derive_attributes(spark.sql("select array(1) as numbers"))
