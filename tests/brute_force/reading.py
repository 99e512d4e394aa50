import datetime as dt
import io
import math
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import members, rules
from tests.brute_force.schemas import infer_narrowest_type

TABULAR_FORMATS = ("csv", "json", "parquet", "raw")
QUOTE_TYPES = {
    "instrument": "String",
    "as_of": "Date",
    "price": "Double",
    "volume": "Long",
}


def _parse_quote(fields):
    return [
        rules.try_cast(fields.get(name) or None, data_type)
        for name, data_type in QUOTE_TYPES.items()
    ]


def _get_verified_files(tables, expression):
    selected_members = rules.select_subscribed_members(tables, expression)
    verified_ids = rules.get_verified_file_ids(tables)
    selected_files = [
        file
        for file in rules.get_files_by_format(tables, "csv")
        if rules.member(file) in selected_members
    ]
    failed_datasets = {
        rules.dataset(file)
        for file in selected_files
        if file.file_id not in verified_ids
    }
    return [
        file for file in selected_files if rules.dataset(file) not in failed_datasets
    ]


def read_verified_csv_by_date(tables):
    for file in _get_verified_files(tables, "20250301:20250531"):
        for row_no, fields in rules.parse_valid_records(file.file_bytes):
            if (_parse_quote(fields)[3] or 0) >= 100:
                yield file.file_id, row_no, *rules.member(file), *_parse_quote(fields)


def read_sample_members(tables):
    for file in _get_verified_files(tables, "sample"):
        header, records = rules.parse_csv(file.file_bytes)
        for row_no, fields in enumerate(records, 1):
            if len(fields) == len(header):
                yield file.file_id, row_no, *rules.dataset(file), header, fields


def read_csv_distributions(tables):
    for file in rules.get_files_by_format(tables, "csv"):
        for row_no, fields in rules.parse_valid_records(file.file_bytes):
            if (_parse_quote(fields)[2] or 0) > 50 or fields.get("currency") == "CRW":
                yield file.file_id, row_no, *rules.member(file), *_parse_quote(
                    fields
                ), fields.get("note") or None


def _parse_json_rows(content):
    for line_no, line in enumerate(content.split(b"\n"), 1):
        if (row := rules.parse_json_object(line)) is not None:
            string_fields = {
                key: value for key, value in row.items() if isinstance(value, str)
            }
            numeric_fields = {
                key: value for key, value in row.items() if rules.is_number(value)
            }
            as_of = rules.try_cast(string_fields.get("as_of"), "Date")
            price = (
                float(numeric_fields["price"]) if "price" in numeric_fields else None
            )
            volume = rules.try_cast(rules.as_text(numeric_fields.get("volume")), "Long")
            yield line_no, string_fields, (
                string_fields.get("instrument"),
                as_of,
                price,
                volume,
            )


def read_json_distributions(tables):
    for file in rules.get_files_by_format(tables, "json"):
        for line_no, string_fields, quote in _parse_json_rows(file.file_bytes):
            if string_fields.get("currency") not in ("ALD", "BRN"):
                yield file.file_id, line_no, *rules.member(
                    file
                ), *quote, string_fields.get("note")


def _parse_parquet_rows(files):
    """Return the rows of all readable Parquet files, or None if their column types conflict."""
    readable_files, rows = [], []
    for file in files:
        try:
            readable_files.append(
                (file, pq.ParquetFile(io.BytesIO(file.file_bytes)).read())
            )
        except (pa.ArrowException, OSError):
            continue
    columns = {
        (field.name, field.type)
        for _, table in readable_files
        for field in table.schema
    }
    for file, table in readable_files:
        for row_no, row in enumerate(table.to_pylist(), 1):
            values = [
                (row.get(name), data_type) for name, data_type in QUOTE_TYPES.items()
            ]
            quote = [
                rules.try_cast(value, data_type) if isinstance(value, str) else value
                for value, data_type in values
            ]
            rows.append((file, row_no, row, quote))
    return rows if len(columns) == len(dict(columns)) else None


def read_parquet_distributions(tables):
    for files in rules.group_by(
        rules.get_files_by_format(tables, "parquet"), rules.dataset
    ).values():
        for file, row_no, row, quote in _parse_parquet_rows(files) or []:
            if (
                None not in quote[1:3]
                and quote[2] <= 150
                and quote[1] >= dt.date(2025, 2, 1)
            ):
                yield file.file_id, row_no, *rules.member(file), *quote, row.get(
                    "currency"
                )


def _parse_zipped_rows(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [
            (entry.filename, archive.read(entry))
            for entry in archive.infolist()
            if not entry.is_dir()
        ]
    except zipfile.BadZipFile:
        entries = []
    return [
        (name, row_no, _parse_quote(fields))
        for name, csv_bytes in entries
        for row_no, fields in rules.parse_valid_records(csv_bytes)
    ]


def read_zipped_distributions(tables):
    for file in rules.get_files_by_format(tables, "raw"):
        for name, row_no, quote in _parse_zipped_rows(file.file_bytes):
            yield file.file_id, name, row_no, *rules.member(file), *quote


def read_quotes(files, file_format):
    """Read files of one format into a (file, quote) pair per row, or return None on a schema conflict."""
    if file_format == "parquet":
        rows = _parse_parquet_rows(files)
        return rows and [(row[0], row[-1]) for row in rows]
    if file_format == "csv":
        return [
            (file, _parse_quote(fields))
            for file in files
            for _, fields in rules.parse_valid_records(file.file_bytes)
        ]
    parse_rows = _parse_json_rows if file_format == "json" else _parse_zipped_rows
    return [(file, row[-1]) for file in files for row in parse_rows(file.file_bytes)]


def resolve_requested_files(tables):
    """Yield (request_id, outcome, file_format, files, quotes) for each download request."""
    members_by_request = rules.group_by(
        members.resolve_requested_members(tables), lambda row: row[0]
    )
    files_by_address = rules.group_by(tables.distribution_files, rules.address)
    verified_ids = rules.get_verified_file_ids(tables)
    for request_id, outcome, file_format, *_ in members.plan_downloads(
        tables, sample_format="csv"
    ):
        files, quotes = [
            file
            for member in members_by_request[request_id]
            for file in files_by_address[*member[1:], file_format]
        ], None
        if outcome != "ready":
            files = None
        elif not files:
            outcome = "no_files"
        elif any(file.file_id not in verified_ids for file in files):
            outcome = "failed"
        elif file_format not in TABULAR_FORMATS:
            outcome = "not_tabular"
        else:
            outcome = (
                "schema_conflict"
                if (quotes := read_quotes(files, file_format)) is None
                else "read"
            )
        yield request_id, outcome, file_format, files, quotes


def read_requested_datasets(tables):
    for request_id, outcome, file_format, files, quotes in resolve_requested_files(
        tables
    ):
        dates, prices, volumes = (
            [row[i] for _, row in quotes or [] if row[i] is not None] for i in (1, 2, 3)
        )
        prices = list(filter(math.isfinite, prices))
        counts = (None if items is None else len(items) for items in (files, quotes))
        aggregates = (
            max(volumes, default=None),
            min(dates, default=None),
            max(dates, default=None),
        )
        yield request_id, outcome, file_format, *counts, (
            math.fsum(prices) / len(prices) if prices else None
        ), *aggregates


def read_member_bytes(tables):
    requested_addresses = {
        (
            request.catalog_id,
            request.parent_id,
            fields.text("dt_str"),
            fields.text("dataset_format", "parquet"),
        )
        for request, fields in rules.calls(tables, "member", "download")
    }
    for file in tables.distribution_files:
        if rules.address(file) in requested_addresses:
            yield file.file_id, *rules.address(file), file.file_name, len(
                file.file_bytes
            ), file.file_bytes


def read_csv_any_dialect(tables):
    cells = []
    for file in rules.get_files_by_format(tables, "csv") + rules.get_files_by_format(
        tables, "psv"
    ):
        unquoted_header = b"".join(file.file_bytes.split(b"\n")[0].split(b'"')[::2])
        delimiter = chr(max(b",;\t|", key=unquoted_header.count))
        content = rules.mended(file.file_bytes, delimiter)
        header, _ = rules.parse_csv(content, delimiter)
        for row_no, fields in rules.parse_valid_records(content, delimiter):
            cells += [
                (file, delimiter, row_no, header.index(name), name, value or None)
                for name, value in fields.items()
            ]
    for column in rules.group_by(
        cells, lambda cell: (rules.dataset(cell[0]), cell[4])
    ).values():
        inferred_type = infer_narrowest_type([cell[5] for cell in column if cell[5]])
        data_types = ("Long", "Double", "Boolean", "Date", "Timestamp", "String")
        for file, *cell_metadata, value in column:
            typed_values = (
                rules.try_cast(value, data_type) if data_type == inferred_type else None
                for data_type in data_types
            )
            yield file.file_id, *rules.member(
                file
            ), *cell_metadata, inferred_type, *typed_values
