"""Shared catalog rules for handling timestamps, files, checksums and payloads."""

import base64
import csv
import datetime as dt
import hashlib
import io
import json
import re
import string
import zlib
from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

TODAY = dt.date(2025, 7, 1)
KNOWN_FORMATS = set(
    """csv parquet psv json pdf txt doc docx htm html xls xlsx xlsm dot dotx docm dotm rtf odt xltx xlsb jpg jpeg bmp
    png tif gif mp3 wav mp4 mov mkv gz xml xltm pptx md ipynb css jsonl jsonld arrow m4a pdb sql sqlite tiff zip gtar
    tar""".split()
)
SERVABLE_FORMATS = KNOWN_FORMATS | {"raw"}
CHECKSUM_ALGORITHMS = ["SHA-256", "SHA-1", "MD5", "CRC32", "CRC32C", "CRC64NVME"]


class Tables:
    """Catalog tables, lazily loaded from Parquet as lists of rows."""

    def __init__(self, root):
        self.root = root

    def __getattr__(self, name):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.root}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def dataset(row):
    return row.catalog_id, row.dataset_id


def member(row):
    return *dataset(row), row.member_id


def address(row):
    return *member(row), row.file_format


def subscribed(tables):
    return {dataset(row) for row in tables.datasets if row.status == "Subscribed"}


def strip(text):
    return text.strip(string.whitespace)


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def titled(text):
    return re.sub("[A-Za-z]+", lambda match: match[0].capitalize(), text)


def normalize_whitespace(text):
    return None if text is None else re.sub(" +", " ", strip(text)).replace("/ ", "/")


def sanitize_name(text):
    return re.sub("[^A-Za-z0-9_-]", "_", text)


def parse_timestamp(text):
    digits = "".join(character for character in text if character not in " -:T")
    if not (digits.isascii() and digits.isdigit() and len(digits) in (8, 12, 14)):
        return None
    try:
        return dt.datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, len(digits), 2))
        )
    except ValueError:
        return None


def select_members(member_rows, expression):
    """Return the member IDs in one dataset's listing that match the expression."""
    member_ids = {row.member_id for row in member_rows}
    if expression == "latest":
        ranked = sorted(
            (row.created_date is not None, row.created_date or "", row.member_id)
            for row in member_rows
        )
        return {entry[2] for entry in ranked[-1:]}
    if ":" not in expression:
        return member_ids & {expression}
    bounds = expression.split(":")
    if len(bounds) > 2 or any(
        bound_text and not parse_timestamp(bound_text) for bound_text in bounds
    ):
        return set()

    def is_within_bound(member_id, bound_text, sign):
        timestamp = parse_timestamp(member_id)
        bound = parse_timestamp(bound_text)
        if not bound_text or not timestamp:
            return not bound_text
        delta = (
            timestamp.date() - bound.date()
            if bound.time() == dt.time()
            else timestamp - bound
        )
        return sign * delta >= dt.timedelta()

    return {
        member_id
        for member_id in member_ids
        if is_within_bound(member_id, bounds[0], 1)
        and is_within_bound(member_id, bounds[1], -1)
    }


def select_subscribed_members(tables, expression):
    members_by_dataset = group_by(tables.series_members, dataset)
    return {
        (*key, member_id)
        for key in subscribed(tables)
        for member_id in select_members(members_by_dataset[key], expression)
    }


@cache
def _crc_step(byte, polynomial):
    for _ in range(8):
        byte = byte >> 1 ^ (polynomial if byte & 1 else 0)
    return byte


@cache
def digest(algorithm, content):
    if algorithm == "CRC32":
        return zlib.crc32(content).to_bytes(4)
    if not algorithm.startswith("CRC"):
        return hashlib.new(algorithm.replace("-", ""), content).digest()
    width, polynomial = (
        (4, 0x82F63B78) if algorithm == "CRC32C" else (8, 0x9A6C9329AC4BC9B5)
    )
    crc_table = [_crc_step(byte, polynomial) for byte in range(256)]
    crc = mask = 256**width - 1
    for byte in content:
        crc = crc_table[(crc ^ byte) & 255] ^ crc >> 8
    return (crc ^ mask).to_bytes(width)


def b64(content):
    return base64.b64encode(content).decode()


def token(content, chunk_size=5 * 2**20):
    if len(content) > chunk_size:
        content = b"".join(
            hashlib.sha256(content[i : i + chunk_size]).digest()
            for i in range(0, len(content), chunk_size)
        )
    return b64(hashlib.sha256(content).digest())


def checksum_matches(file):
    if file.checksum_algorithm not in CHECKSUM_ALGORITHMS or not file.checksum_text:
        return False
    file_digest = digest(file.checksum_algorithm, file.file_bytes)
    multipart_pattern = (
        re.escape(b64(digest(file.checksum_algorithm, file_digest))) + "-[0-9]+"
    )
    return file.checksum_text == b64(file_digest) or bool(
        re.fullmatch(multipart_pattern, file.checksum_text)
    )


def get_checksum_exempt_datasets(tables):
    return {
        dataset(row)
        for row in tables.datasets
        if any(
            channel and lower(strip(channel)) == "glue"
            for channel in row.delivery_channels or []
        )
    }


def get_verified_file_ids(tables):
    exempt_datasets = get_checksum_exempt_datasets(tables)
    return {
        file.file_id
        for file in tables.distribution_files
        if checksum_matches(file)
        or (
            not (file.checksum_text or file.checksum_algorithm)
            and dataset(file) in exempt_datasets
        )
    }


def get_files_by_format(tables, file_format):
    return sorted(
        (f for f in tables.distribution_files if f.file_format == file_format),
        key=lambda f: f.file_id,
    )


def parse_csv(content, delimiter=","):
    """Parse CSV bytes into (header, records). The header is None if the file is empty or unreadable."""
    try:
        text = content.decode("utf-8-sig")
        rows = [
            row
            for row in csv.reader(
                io.StringIO(text, newline=""), strict=True, delimiter=delimiter
            )
            if row
        ]
    except (UnicodeDecodeError, csv.Error):
        rows = []
    return (rows[0], rows[1:]) if rows else (None, [])


def mended(content, delimiter):
    """Re-encode CSV content as valid UTF-8, treating fields with malformed quoting as literal text."""
    content = content.removeprefix("\N{BYTE ORDER MARK}".encode())
    try:
        text = content.decode()
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    terminators = re.escape(delimiter) + "\r\n"

    def quote_field(match):
        return match[1] or '"' + match[0].replace('"', '""') + '"'

    return re.sub(
        f'("(?:[^"]|"")*+")(?![^{terminators}])|[^{terminators}]+', quote_field, text
    ).encode()


def parse_valid_records(content, delimiter=","):
    """Yield (row number, fields by column name) for each CSV record, skipping malformed records."""
    header, records = parse_csv(content, delimiter)
    for row_no, fields in enumerate(records, 1):
        if len(fields) == len(header):
            yield row_no, {name: fields[header.index(name)] for name in header}


def type_name(declared_type):
    name = titled(
        strip("String" if declared_type is None else declared_type).rpartition(".")[2]
    )
    supported_types = "String Boolean Decimal Float Double Timestamp Date Binary Long Integer Short Byte".split()
    return (
        "Timestamp" if name == "Datetime" else name if name in supported_types else None
    )


def try_cast(text, name):
    """Cast text to the named data type, returning None if the cast fails."""
    bits = {"Byte": 8, "Short": 16, "Integer": 32, "Long": 64}.get(name)
    if text is None or name in ("String", "Binary"):
        return text
    if bits:
        limit = 2 ** (bits - 1)
        return (
            int(text)
            if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
            else None
        )
    if name == "Boolean":
        return {"true": True, "false": False}.get(lower(text))
    if name in ("Date", "Timestamp"):
        try:
            value = (dt.date if name == "Date" else dt.datetime).fromisoformat(text)
        except ValueError:
            return None
        return value if value.isoformat() == text and len(text) in (10, 19) else None
    return (
        float(text)
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", text)
        else None
    )


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json_object(text):
    try:
        value = json.loads(text or "", parse_constant=_reject_json_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_number(value):
    return type(value) in (int, float)


def flatten_json(value, key_path=()):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from flatten_json(child, (*key_path, key))
    else:
        is_null_or_string = value is None or isinstance(value, str)
        yield ".".join(key_path), (
            value
            if is_null_or_string
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )


def parse_standard_address(path):
    name = path.rpartition("/")[2]
    stem, _, extension = name.partition(".")
    parts = stem.split("__")
    if name.count(".") == 1 and len(parts) == 3 and all(parts) and extension:
        return parts[1], parts[0], parts[2], extension
    return None


def get_scan_numbers(tables):
    return sorted({file.scan_no for file in tables.local_files})


def get_scanned_files(tables, tree, scan_no=None):
    """Return a directory tree's deduplicated files, keyed by path, for the given scan (default: latest)."""
    scan_numbers = get_scan_numbers(tables)[-1:] if scan_no is None else [scan_no]
    return {
        file.file_path: file
        for file in tables.local_files
        if file.tree_name == tree and file.scan_no in scan_numbers
    }


def get_feed_entries(tables):
    entries = {}
    for page in sorted(
        tables.change_pages, key=lambda page: (page.listing_id, page.page_no)
    ):
        for item in (parse_json_object(page.payload) or {}).get("datasets") or []:
            if item and item.get("key") is not None:
                entries.setdefault(
                    (page.catalog_id, item["key"]), item.get("distributions") or []
                )
    return entries


def value_at(entry, index):
    values = (entry or {}).get("values") or []
    return values[index] if index < len(values) else None


def get_current_entries(tables):
    current_entries = {}
    for (catalog_id, _), entries in get_feed_entries(tables).items():
        for entry in entries:
            if match := re.fullmatch(
                r"([^/]+)/([^/]+)/distribution\.([^/]+)", (entry or {}).get("key") or ""
            ):
                current_entries.setdefault((catalog_id, *match.groups()), entry)
    return current_entries


def get_remote_tokens(tables):
    checksums = {
        key: value_at(entry, 2) for key, entry in get_current_entries(tables).items()
    }
    return {
        key: checksum and checksum.rpartition("SHA-256=")[2][:44]
        for key, checksum in checksums.items()
    }


def deduplicate_and_sort_requests(requests):
    return [
        request
        for _, request in sorted(
            {request.request_id: request for request in requests}.items()
        )
    ]


def calls(tables, entity, *verbs):
    """Return matching (request, payload fields) pairs, deduplicated and sorted by request ID."""
    matching_requests = (
        request
        for request in tables.catalog_requests
        if request.entity == entity and request.verb in verbs
    )
    return [
        (request, PayloadFields(request.payload))
        for request in deduplicate_and_sort_requests(matching_requests)
    ]


class PayloadFields:
    """Typed accessors for the fields of a JSON request payload."""

    BAD_DATE = "bad date"
    _SPELLINGS = {
        "tag": "tags",
        "report/processname": "title",
        "dataelementname": "title",
        "report/processdescription": "description",
        "dataelementdescription": "description",
        "localdataelementreferenceid": "sourceidentifier",
        "regulatorydesignated": "regulatoryrelated",
        "cdooffice": "businessdomain",
    }

    def __init__(self, payload):
        document = parse_json_object(payload)
        self.is_readable = document is not None
        names = (lower(re.sub("[ _]", "", key)) for key in document or {})
        self.pairs = [
            (self._SPELLINGS.get(name, name), value)
            for name, value in zip(names, (document or {}).values())
        ]

    def get(self, name, *allowed_types):
        return next(
            (
                value
                for key, value in self.pairs
                if key == name.replace("_", "") and type(value) in allowed_types
            ),
            None,
        )

    def text(self, name, default=None):
        value = as_text(self.get(name, str, int, float))
        return default if value is None else value

    def list(self, name, default=None):
        value = self.get(name, str, list)
        return (
            default
            if value is None
            else (
                [strip(item) for item in value.split(",")]
                if type(value) is str
                else value
            )
        )

    def flag(self, name, default=None):
        value = self.get(name, str, bool, int, float)
        if value is None:
            return default
        return (
            lower(strip(value)) not in ("", "f", "false", "0")
            if type(value) is str
            else bool(value)
        )

    def date(self, name, default=None):
        if not self.text(name):
            return default
        for date_format in ("%Y-%m-%d", "%Y%m%d", "%Y/%m/%d", "%B %d, %Y", "%d %b %Y"):
            try:
                return dt.datetime.strptime(self.text(name), date_format).date()
            except ValueError:
                continue
        return self.BAD_DATE


def as_text(value):
    if is_number(value):
        return str(int(value)) if value == int(value) else str(value)
    return value if isinstance(value, str) else None
