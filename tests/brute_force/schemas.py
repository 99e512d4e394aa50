import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import rules

CANDIDATE_TYPES = ("Long", "Double", "Boolean", "Date", "Timestamp")


def infer_narrowest_type(values):
    candidates = CANDIDATE_TYPES if values else ()
    return next(
        (
            dtype
            for dtype in candidates
            if all(rules.try_cast(value, dtype) is not None for value in values)
        ),
        "String",
    )


def _read_csv_columns(files):
    """Return each file's header (None for an empty file) and the non-empty values by column name."""
    fields = (
        pair
        for file in files
        for _, record in rules.parse_valid_records(file.file_bytes)
        for pair in record.items()
    )
    by_name = rules.group_by(fields, lambda field: field[0])
    values = {
        name: [value for _, value in pairs if value] for name, pairs in by_name.items()
    }
    return [rules.parse_csv(file.file_bytes)[0] for file in files], values


def infer_attributes(tables):
    for key, files in rules.group_by(
        rules.get_files_by_format(tables, "csv"), rules.dataset
    ).items():
        headers, values = _read_csv_columns(files)
        positions = {
            name: header.index(name)
            for header in reversed(headers)
            for name in header or []
        }
        for name, position in positions.items():
            yield *key, name, position, infer_narrowest_type(values.get(name)), len(
                values.get(name, [])
            )


def _get_compatible_types(text, candidates=CANDIDATE_TYPES):
    return {dtype for dtype in candidates if rules.try_cast(text, dtype) is not None}


def _profile_csv(content):
    """Yield (position, name, compatible types, value count) for each header column and non-empty value."""
    header = rules.parse_csv(content)[0] or []
    yield from ((header.index(name), name, None, 0) for name in header)
    for _, record in rules.parse_valid_records(content):
        yield from (
            (header.index(name), name, _get_compatible_types(text), 1)
            for name, text in record.items()
            if text
        )


def _profile_zip(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            profile
            for entry in archive.infolist()
            for profile in _profile_csv(archive.read(entry))
        ]
    except zipfile.BadZipFile:
        return []


def _profile_json(content):
    for line in content.split(b"\n"):
        for position, (name, value) in enumerate(
            (rules.parse_json_object(line) or {}).items()
        ):
            if value is None:
                yield position, name, None, 0
            elif isinstance(value, bool):
                yield position, name, {"Boolean"}, 1
            else:
                candidates = (
                    ("Long", "Double")
                    if rules.is_number(value)
                    else ("Date", "Timestamp")
                )
                yield position, name, _get_compatible_types(
                    rules.as_text(value), candidates
                ), 1


def _profile_parquet(content):
    arrow_type_prefixes = {
        "Long": ("int", "uint"),
        "Double": ("int", "uint", "float", "double", "decimal"),
        "Boolean": "bool",
        "Date": "date",
        "Timestamp": "timestamp",
    }
    try:
        table = pq.ParquetFile(io.BytesIO(content)).read()
    except (pa.ArrowException, OSError):
        return
    for position, (name, column) in enumerate(zip(table.column_names, table.columns)):
        compatible_types = {
            dtype
            for dtype in CANDIDATE_TYPES
            if str(column.type).startswith(arrow_type_prefixes[dtype])
        }
        yield position, name, compatible_types, len(column.drop_null())


def infer_schemas_by_format(tables):
    profilers = {
        "csv": _profile_csv,
        "json": _profile_json,
        "parquet": _profile_parquet,
        "raw": _profile_zip,
    }
    all_profiles = [
        (file, *profile)
        for file_format, profiler in profilers.items()
        for file in rules.get_files_by_format(tables, file_format)
        for profile in profiler(file.file_bytes)
    ]
    for key, profiles in rules.group_by(
        all_profiles, lambda p: (p[0].file_format, *rules.dataset(p[0]), p[2])
    ).items():
        _, first_position = min(
            (file.file_id, position) for file, position, *_ in profiles
        )
        type_sets = [dtypes for *_, dtypes, _ in profiles if dtypes is not None]
        data_type = next(
            (
                dtype
                for dtype in CANDIDATE_TYPES
                if type_sets and all(dtype in dtypes for dtypes in type_sets)
            ),
            "String",
        )
        yield *key, first_position, data_type, sum(profile[-1] for profile in profiles)


def schema_violations(tables):
    files = rules.group_by(rules.get_files_by_format(tables, "csv"), rules.dataset)
    attributes = rules.group_by(tables.dataset_attributes, rules.dataset)
    for key in (
        rules.dataset(row) for row in tables.datasets if row.is_raw_data is False
    ):
        headers, values = _read_csv_columns(files[key])
        for attribute in attributes[key]:
            name, dtype = attribute.attribute_id, rules.type_name(attribute.data_type)
            if dtype:
                invalid = [
                    value
                    for value in values.get(name, [])
                    if rules.try_cast(value, dtype) is None
                ]
                missing_count = sum(name not in (header or []) for header in headers)
                yield *key, name, missing_count, len(values.get(name, [])), len(
                    invalid
                ), min(invalid, default=None)


def strict_union_check(tables):
    for key, files in rules.group_by(
        rules.get_files_by_format(tables, "csv"), rules.dataset
    ).items():
        headers = [tuple(header) for header in _read_csv_columns(files)[0] if header]
        all_columns = list(dict.fromkeys(name for header in headers for name in header))
        partial_columns = [
            name
            for name in all_columns
            if any(name not in header for header in headers)
        ]
        if headers:
            yield *key, len(headers), len(set(headers)), len(
                set(headers)
            ) == 1, all_columns, partial_columns
