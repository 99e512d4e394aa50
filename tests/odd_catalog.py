"""A small catalog of edge-case test data. All data is synthetic, including the corrupt files and payloads."""

import datetime as dt
import io
import itertools
import json
import math
import random
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import rules

NOON = dt.datetime(2025, 3, 9, 12)

_STRING_LIST_TYPE = pa.list_(pa.string())
_NODE_TYPE = pa.struct(
    [
        (name, pa.string())
        for name in ("entity_type", "entity_id", "attribute_id", "data_space")
    ]
)
_COLUMNS_BY_TYPE = {
    pa.int64(): "dataset_no product_no attribute_no volume file_id revision_id listing_id arrival_no request_id",
    pa.int32(): "attribute_index scan_no page_no feed_no",
    pa.float64(): "price",
    pa.bool_(): "is_raw_data is_active is_dataset_key is_kde",
    pa.timestamp("us"): "observed_at mtime received_at requested_at",
    pa.binary(): "file_bytes",
    _STRING_LIST_TYPE: "categories regions delivery_channels tags dataset_ids knowledge_bases",
    pa.struct([("id", pa.string()), ("type", pa.string())]): "application_id",
    _NODE_TYPE: "target_node",
    pa.list_(_NODE_TYPE): "source_nodes",
}
_COLUMNS_BY_TABLE = {
    "datasets": """
        dataset_no catalog_id dataset_id title description categories regions status dataset_type container_type
        frequency coverage_start_date coverage_end_date is_raw_data is_active delivery_channels tags created_date
        modified_date application_id""",
    "products": """
        product_no catalog_id product_id title description short_abstract categories regions status is_active
        release_date dataset_ids""",
    "dataset_attributes": """
        attribute_no catalog_id dataset_id attribute_id attribute_index data_type title description is_dataset_key
        source_name""",
    "series_members": "dataset_id catalog_id member_id created_date from_date to_date",
    "series_rows": "dataset_id catalog_id member_id instrument observed_at price volume currency venue note",
    "distribution_files": """
        file_id catalog_id dataset_id member_id file_format file_name checksum_text checksum_algorithm file_bytes""",
    "local_files": "file_path tree_name scan_no mtime file_bytes",
    "change_pages": "listing_id page_no catalog_id payload",
    "feed_snapshots": "listing_id page_no feed_no catalog_id payload",
    "file_revisions": """
        revision_id feed_no catalog_id dataset_id member_id file_format checksum_text checksum_algorithm file_bytes""",
    "notifications": "arrival_no received_at catalog_id payload",
    "catalog_requests": "request_id requested_at catalog_id entity verb parent_id entity_id payload",
    "lineage_requests": "request_id requested_at link_kind verb target_node source_nodes term_id is_kde",
    "vector_requests": "request_id requested_at verb knowledge_bases index_name question payload",
}


def write_rows(path, name, rows):
    """Write dict rows to a Parquet file using the named table's schema. ``catalog_id`` defaults to 'common'."""
    types = {
        column: dtype
        for dtype, columns in _COLUMNS_BY_TYPE.items()
        for column in columns.split()
    }
    schema = pa.schema(
        [
            (column, types.get(column, pa.string()))
            for column in _COLUMNS_BY_TABLE[name].split()
        ]
    )
    pq.write_table(
        pa.Table.from_pylist([{"catalog_id": "common", **row} for row in rows], schema),
        path,
    )


def write(folder, rows_by_table):
    """Write every catalog table to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in _COLUMNS_BY_TABLE:
        write_rows(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def tables():
    """Return the test rows for every table, keyed by table name."""
    return {
        "datasets": _assign_ids_and_shuffle("dataset_no", _make_datasets()),
        "products": _assign_ids_and_shuffle("product_no", _products()),
        "dataset_attributes": _assign_ids_and_shuffle(
            "attribute_no", _make_attributes()
        ),
        "series_members": _with_duplicates(_make_members()),
        "series_rows": _with_duplicates(_make_series_rows()),
        "distribution_files": _assign_ids_and_shuffle(
            "file_id", _make_distribution_files()
        ),
        "local_files": _with_duplicates(_make_local_files()),
        "change_pages": _with_duplicates(_make_change_pages()),
        "feed_snapshots": _with_duplicates(_make_feed_snapshots()),
        "file_revisions": _assign_ids_and_shuffle("revision_id", _make_revisions()),
        "notifications": _assign_ids_and_shuffle("arrival_no", _make_notifications()),
        "catalog_requests": _to_request_rows(_make_catalog_requests()),
        "lineage_requests": _to_request_rows(_make_lineage_requests()),
        "vector_requests": _to_request_rows(_make_vector_requests()),
    }


def _shuffled(rows):
    return random.Random(1).sample(rows, len(rows))


def _assign_ids_and_shuffle(id_column, rows):
    return _shuffled([{id_column: 2**32 + 7 * i, **row} for i, row in enumerate(rows)])


def _with_duplicates(rows):
    rows = list(rows)
    return _shuffled(rows + rows[::3])


def _to_request_rows(rows):
    return _with_duplicates(
        _assign_ids_and_shuffle(
            "request_id", [{"requested_at": NOON, **row} for row in rows]
        )
    )


def _to_json(value):
    return json.dumps(value) if isinstance(value, dict) else value


def _sample_fields(rng, choices):
    """Return a dict with a random choice for each field, occasionally omitting fields."""
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < 0.93
    }


INVALID_PAYLOADS = [
    None,
    "",
    "[]",
    '[{"id": "e1"}]',
    "null",
    '{"id": "e1"',
    '{"id": "e1"} x',
    "{'id': 'e1'}",
    '{"id": NaN}',
    "{}{}",
]
MEMBER_LABELS = [
    "20250301",
    "2025-03-01",
    "20250531T2359",
    "20250131",
    "20250131T1200",
    "20250331T120001",
    "2025-03-31 09:30",
]
MEMBER_LABELS += [
    "20250230",
    "20250301T2400",
    "00000101",
    "2025030",
    "٢٠٢٥٠٣٠١",
    "20250601",
]
MEMBER_LABELS += ["v9", "v10", "sample", "latest", "a,b"]


def _make_datasets():
    base = {"status": "Subscribed", "dataset_type": "Source", "is_raw_data": False}
    return [
        {
            **base,
            "dataset_id": "BOND",
            "title": "Bonds",
            "regions": ["East", None, ""],
            "categories": [],
            "tags": [None],
        },
        {
            **base,
            "dataset_id": "bond",
            "status": "subscribed",
            "description": "Émile\nCURVE",
            "is_raw_data": None,
        },
        {
            **base,
            "dataset_id": "BOND",
            "catalog_id": "other",
            "status": "Restricted",
            "title": "Secret",
        },
        {
            **base,
            "dataset_id": "CURVE",
            "delivery_channels": [None, "\tGLUE "],
            "is_raw_data": True,
            "regions": [None],
        },
        {
            **base,
            "dataset_id": "BROKEN",
            "description": "spread",
            "application_id": {"id": "7"},
            "is_active": False,
        },
        {
            **base,
            "dataset_id": "ÉCO",
            "description": "",
            "application_id": {},
            "delivery_channels": ["glued"],
        },
        {**base, "dataset_id": "TYPES"},
        {"dataset_id": "BARE"},
        *(
            {
                **base,
                "dataset_id": f"BOND_{i}",
                "status": "Available" if i % 2 else "Subscribed",
            }
            for i in range(55)
        ),
    ]


def _products():
    bond_ids = [f"bond_{i}" for i in range(55)]
    return [
        {
            "product_id": "Credit_Pack",
            "is_active": False,
            "dataset_ids": ["curve", None, "CURVE", "éco", "NOWHERE"],
        },
        {
            "product_id": "SUITE",
            "is_active": True,
            "description": "FREIGHT",
            "dataset_ids": ["Bond", "Curve", "Éco", *bond_ids],
        },
        {
            "product_id": "SUITE",
            "catalog_id": "other",
            "is_active": True,
            "dataset_ids": ["CURVE"],
        },
        {
            "product_id": "REPAIRS",
            "is_active": True,
            "dataset_ids": ["broken"],
            "regions": [],
        },
        *(
            {"product_id": f"bond_{i}", "dataset_ids": [] if i % 2 else None}
            for i in range(28)
        ),
    ]


_TYPED_COLUMNS = [
    "byte",
    "short",
    "integer",
    "long",
    "float",
    "decimal",
    "boolean",
    "date",
    "datetime",
    "binary",
]
_GOOD_VALUES = "-128,32767,007,-9223372036854775808,1e-3,-1.5,TRUE,2024-02-29,2025-03-09T02:30:00,x".split(
    ","
)
_BAD_VALUES = (
    "128,+1,1.0,9223372036854775808,NaN,.5,yes,2025-02-29,2025-03-09T24:00:00".split(
        ","
    )
)


def _make_attributes():
    columns = (
        "dataset_id",
        "attribute_id",
        "attribute_index",
        "data_type",
        "is_dataset_key",
    )
    rows = [
        ("BOND", "price", 5, " Types.DOUBLE\n", None),
        ("BOND", "volume", 5, "long", False),
        ("BOND", "instrument", None, None, True),
        ("BROKEN", "price", 0, "int", True),
        ("BROKEN", "volume", -2, "", None),
        ("ÉCO", "price", 0, "Float", None),
        ("NOWHERE", "price", 0, "Float", None),
        *(("TYPES", name, i, name, None) for i, name in enumerate(_TYPED_COLUMNS)),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _make_members():
    for i, label in enumerate(MEMBER_LABELS):
        yield {
            "dataset_id": "BOND",
            "member_id": label,
            "created_date": "2025-06-01" if label[0] == "v" else None,
        }
        if i % 5 == 0:
            yield {
                "dataset_id": "CURVE",
                "member_id": label,
                "created_date": "" if i == 0 else None,
            }
    for dataset_id, label in itertools.product(
        ["BROKEN", "bond", "NOWHERE"], ["20250301", "sample"]
    ):
        yield {"dataset_id": dataset_id, "member_id": label}


def _make_series_rows():
    rng = random.Random(2)
    choices = {
        "instrument": ["A", "", " "],
        "observed_at": [
            NOON,
            dt.datetime(2025, 3, 9, 2, 30, 0, 123456),
            dt.datetime(2025, 11, 2, 4, 15),
        ],
        "price": [math.nan, math.inf, -math.inf, 100.0, 151.5, 0.0, 5e-324],
        "volume": [0, 50, 199, 1000, 2**63 - 1],
        "currency": ["ALD", "ald", "DUC", "ESK", ""],
        "venue": ["otc", "OTC", "harbor", ""],
        "note": [
            "",
            " padded ",
            'a "b", c',
            "two\nlines",
            "two\r\nlines",
            "cr\r",
            "back\\",
            '\\"',
            "#",
            "東🙂",
            '""',
            "\0",
        ],
    }
    for dataset_id, label, _ in itertools.product(
        ["BOND", "CURVE", "bond"], [*MEMBER_LABELS, "20250302"], range(8)
    ):
        yield {
            "dataset_id": dataset_id,
            "member_id": label,
            **_sample_fields(rng, choices),
        }
    yield {"catalog_id": "#", "dataset_id": "", "member_id": " ", "price": math.nan}


QUOTES_CSV = b"instrument,price,volume\nA,60.5,100\n"
CSV_CONTENTS = [
    QUOTES_CSV,
    b"",
    b"\xef\xbb\xbf",
    b"instrument,price,volume",
    b'\xef\xbb\xbf"instrument",price,volume\r\n"a,""b""\r\nc",1e2,0100\r\n\r\nshort\r\n"",70, 200\r\n,,\r\n',
    b"instrument,price,volume\nA,51,1\nB,Infinity,1.0\nC,x,y\n",
    b"note,volume,as_of,price,price,currency,\n \xe6\x9d\xb1 ,300,2025-02-30,1,99,CRW,\nn,300,2025-02-28,51,1,,\n",
    b'instrument\n""\n\n \n',
    b"instrument;price;volume\nA;60,5;100\nB;7;\n",
    b"instrument,price,volume\n\xff,60,100\n",
    b'instrument,price,volume\nA,60,100\n"open,61,100\n',
    b'instrument,price,volume\n"A"B,60,100\n',
]


def _make_typed_csv_contents():
    records = [
        _GOOD_VALUES,
        *(
            [*_GOOD_VALUES[:i], bad, *_GOOD_VALUES[i + 1 :]]
            for i, bad in enumerate(_BAD_VALUES)
        ),
    ]
    return [
        "\n".join(map(",".join, (_TYPED_COLUMNS, _GOOD_VALUES, record))).encode()
        for record in records
    ]


def make_parquet_bytes(**columns):
    """Serialize the given columns to Parquet bytes."""
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size=2)
    return buffer.getvalue()


def make_zip_bytes(entries, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a zip archive built from a mapping of entry name to content."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, entry in entries.items():
            archive.writestr(zipfile.ZipInfo(name), entry, compression)
    return buffer.getvalue()


def make_distribution_file(
    dataset_id,
    member_id,
    file_format,
    content,
    name=None,
    algorithm="SHA-256",
    suffix="",
    **overrides,
):
    """Build a ``distribution_files`` row whose checksum is valid unless ``overrides`` invalidates it."""
    digest = rules.digest(algorithm, content)
    return {
        "dataset_id": dataset_id,
        "member_id": member_id,
        "file_format": file_format,
        "file_name": name or file_format,
        "checksum_text": rules.b64(
            rules.digest(algorithm, digest) if suffix else digest
        )
        + suffix,
        "checksum_algorithm": algorithm,
        "file_bytes": content,
        **overrides,
    }


def _make_distribution_files():
    checksum_variants = itertools.cycle(
        itertools.product(rules.CHECKSUM_ALGORITHMS, ["", "-12"])
    )
    for (i, content), label in itertools.product(
        enumerate(CSV_CONTENTS), ["20250301", "sample", "v9"]
    ):
        yield make_distribution_file(
            "BOND", label, "csv", content, i and f"piece {i}", *next(checksum_variants)
        )
    for i, content in enumerate(_make_typed_csv_contents()):
        yield make_distribution_file("TYPES", "v1", "csv", content, f"piece {i}")
    yield make_distribution_file("ÉCO", "v1", "csv", _make_typed_csv_contents()[0])
    yield make_distribution_file("ÉCO", "v1", "psv", b'a|"b,c,d"\n1|"x|y"\n')

    no_checksum = {"checksum_text": None, "checksum_algorithm": ""}
    for dataset_id in ("CURVE", "BROKEN", "NOWHERE"):
        yield make_distribution_file(
            dataset_id, "20250301", "csv", QUOTES_CSV + b"B,61,200\n", **no_checksum
        )
        yield make_distribution_file(
            dataset_id, "20250301", "csv", QUOTES_CSV + b"C,62,300\n", "a b"
        )
        yield make_distribution_file(
            dataset_id, "20250301", "csv", QUOTES_CSV + b"D,63,400\n", "a/b"
        )
    yield make_distribution_file(
        "BROKEN", "20250301", "csv", QUOTES_CSV, "a🙂b", file_bytes=b"altered"
    )
    yield make_distribution_file(
        "BROKEN", "sample", "csv", QUOTES_CSV, "x", checksum_algorithm="sha-256"
    )
    yield make_distribution_file(
        "BROKEN", "sample", "csv", QUOTES_CSV, "y", checksum_algorithm=None
    )
    yield make_distribution_file("BROKEN", "sample", "csv", QUOTES_CSV, "z", suffix="-")
    yield make_distribution_file("BROKEN", "sample", "feather", QUOTES_CSV)

    lines = [
        '{"instrument": "A", "as_of": "2025-03-01", "price": 7, "volume": 5.0, '
        + '"note": " \\u00e9\\n", "currency": null}',
        '{"instrument": 5, "as_of": "2025-3-1", "price": "7", "volume": 5.5, "note": {"a": 1}, "currency": "ald"}\r',
        '{"Instrument": "A", "as_of": 20250301, "price": true, "volume": 9223372036854775808, "currency": ["ALD"]}',
        '{"price": 1e2, "volume": 1e3, "note": "", "instrument": "null"}',
        '{"currency": "ALD"}',
        " {} ",
        *INVALID_PAYLOADS[1:],
    ]
    yield make_distribution_file(
        "BOND",
        "v9",
        "json",
        "\n".join(lines).encode() + b'\n{"note": "\xff"}\n{"note": "\xc3\xa9"}',
    )

    days = [dt.date(2025, 1, 31), *[dt.date(2025, 2, 1)] * 4]
    valid_parquet = make_parquet_bytes(
        as_of=days,
        price=[1.0, 150.0, math.nan, None, -math.inf],
        volume=pa.array([1] * 5, pa.int32()),
    )
    yield make_distribution_file("BOND", "v9", "parquet", valid_parquet)
    yield make_distribution_file(
        "BOND",
        "v10",
        "parquet",
        make_parquet_bytes(price=[2.0], as_of=days[1:2], currency=[""], Price=["x"]),
    )
    yield make_distribution_file("BOND", "v9", "parquet", valid_parquet[:-9], "cut")
    yield make_distribution_file(
        "BOND",
        "v9",
        "parquet",
        valid_parquet[:4] + b"\xff" * 20 + valid_parquet[24:],
        "scrambled",
    )
    yield make_distribution_file("BOND", "v9", "parquet", b"", "empty")
    yield make_distribution_file(
        "CURVE",
        "v9",
        "parquet",
        make_parquet_bytes(price=["1.5", " 2", "n/a"], as_of=["2025-02-01"] * 3),
    )
    yield make_distribution_file("BROKEN", "v9", "parquet", valid_parquet)
    yield make_distribution_file(
        "BROKEN", "v10", "parquet", make_parquet_bytes(volume=pa.array([], pa.int64()))
    )

    entries = {
        "folder/": b"",
        **{f"folder/é {i}.csv": content for i, content in enumerate(CSV_CONTENTS)},
    }
    yield make_distribution_file("BOND", "v9", "raw", make_zip_bytes(entries))
    yield make_distribution_file(
        "BOND",
        "v9",
        "raw",
        make_zip_bytes({"a": QUOTES_CSV}, zipfile.ZIP_BZIP2),
        "bzip",
    )
    yield make_distribution_file(
        "BOND", "v9", "raw", make_zip_bytes(entries)[:-30], "cut"
    )
    yield make_distribution_file(
        "BOND",
        "v9",
        "raw",
        make_zip_bytes({"a": b"x\n1\n", "b": QUOTES_CSV}, 0).replace(b"60.5", b"60.6"),
        "altered",
    )
    yield make_distribution_file("BOND", "v9", "raw", b"", "empty")


def _make_local_files():
    def make_file(path, content=QUOTES_CSV, scan_no=9, hours=0, tree="mirror"):
        mtime = NOON + dt.timedelta(hours=hours)
        return {
            "file_path": path,
            "tree_name": tree,
            "scan_no": scan_no,
            "mtime": mtime,
            "file_bytes": content,
        }

    for i, content in enumerate(CSV_CONTENTS):
        yield make_file(f"common/BOND/BOND__common__m{i}.csv", content)
    for i, content in enumerate(_make_typed_csv_contents()):
        yield make_file(f"TYPES__common__m{i}.csv", content)
    names = """
        CURVE__common__v1.CSV CURVE__common__v1.bin CURVE__common__v1.csv BOND__common__v1.bin bond__common__v1.csv
        BROKEN__common__v1.csv BOND_1__common__v1.csv NOWHERE__common__v1.csv BOND__common__.csv BOND__common__v1
        BOND__common__v1.tar.gz BOND__common__v1. __common__v1.csv BOND___common___v1.csv a__b__c__d.csv a____b.csv
        .hidden 🙂é.tär.g+z BOND__common__20250301.csv"""
    for name in names.split():
        yield make_file(f"x.y/{name}")
    yield make_file("common/BOND/20250301/BOND__common__20250301.csv", b"other")
    yield make_file("common/BROKEN/sample/x.csv")
    histories = {
        "v9": [(2, b"first", 0), (5, b"second", 0), (9, b"third", 0)],
        "v10": [(2, QUOTES_CSV, 0), (5, b"second", 1), (9, QUOTES_CSV, -1)],
        "back": [(2, b"first", 0), (9, b"second", 0)],
        "touched": [(2, QUOTES_CSV, 0), (5, QUOTES_CSV, 1)],
        "sample": [(9, QUOTES_CSV, 0)],
    }
    for label, history in histories.items():
        for scan_no, content, hours in history:
            yield make_file(
                f"common/BOND/BOND__common__{label}.csv", content, scan_no, hours
            )
    yield make_file("GONE__common__v1.csv", scan_no=2)
    yield make_file(
        "a/BOND__common__v10.csv", b"overruled by a greater path", scan_no=2
    )
    uploads = """
        BOND/f/a/b.CSV BOND/f/a__b.csv BOND/f__a/b.csv BOND/f/v1.2/notes BOND/g/x.bin BOND/g/sub/y BOND/g/z.csv
        BOND/g__z/.csv NOWHERE/f/a.csv NOWHERE/g/a. NOWHERE/g/b.raw BOND/loose.csv"""
    for path in uploads.split():
        yield make_file(f"common/{path}", path.encode(), tree="outbox")


def _make_change_pages():
    def make_entry(key, checksum=None, size="1", num_values=9):
        dataset_id, member_id, name = key.split("/")
        values = [
            "t",
            size,
            checksum,
            "common",
            dataset_id,
            member_id,
            name.partition(".")[2] or None,
            "store",
            "v",
        ]
        return {"key": key, "values": values[:num_values]}

    def make_page(listing_id, page_no, dataset_entries, **extra_fields):
        datasets = [
            {"key": key, "distributions": entries} for key, entries in dataset_entries
        ]
        return {
            "listing_id": listing_id,
            "page_no": page_no,
            "payload": _to_json({**extra_fields, "datasets": datasets}),
        }

    token = rules.token(QUOTES_CSV)
    bond_entries = [
        make_entry(
            "BOND/v10/distribution.csv", f"CRC32=x,SHA-256=y SHA-256={token}-3", "007"
        ),
        make_entry("BOND/v10/distribution.csv", "older"),
        make_entry("BOND/20250301/distribution.csv", token, "1.0"),
        make_entry("BOND/sample/distribution.csv", token, num_values=6),
        make_entry("BOND/v9/distribution.csv", num_values=2),
        make_entry("BOND/v9/distribution.raw", "", "-5", num_values=7),
        make_entry("BOND/ré vision/distribution.tar.gz"),
        make_entry("BOND/v9/other"),
        make_entry("CURVE/20250301/distribution.csv", "from another dataset"),
        {"key": "BOND/v9"},
        None,
    ]
    yield make_page(
        1, 2, [("BOND", bond_entries), ("BOND", []), ("ÉCO", None)], lastModified="t2"
    )
    yield make_page(
        1,
        10,
        [("BOND", [make_entry("BOND/stale/distribution.csv")]), (None, bond_entries)],
        checksum="c",
    )
    yield make_page(2, 1, [("CURVE", [make_entry("CURVE/20250301/distribution.csv")])])
    yield {
        "listing_id": 2,
        "page_no": 2,
        "payload": make_page(2, 2, [("BROKEN", bond_entries)])["payload"][:-1],
    }
    yield {"listing_id": 3, "page_no": 1, "payload": '{"checksum": "only"}'}
    yield make_page(
        3,
        2,
        [
            ("BROKEN", [make_entry("BROKEN/sample/distribution.feather")]),
            ("ÉCO", bond_entries),
        ],
    )
    yield make_page(4, 1, [])
    yield {
        **make_page(4, 2, [("CURVE", [make_entry("CURVE/v1/distribution.pdf")])]),
        "catalog_id": "other",
    }
    for i, payload in enumerate(INVALID_PAYLOADS):
        yield {"listing_id": 10 + i, "page_no": 1, "payload": payload}


def _make_feed_snapshots():
    def make_page(feed_no, listing_id, **content_by_member):
        entries = [
            {
                "key": f"BOND/{label}/distribution.csv",
                "values": ["t", "1", content and rules.token(content)],
            }
            for label, content in content_by_member.items()
        ]
        payload = _to_json({"datasets": [{"key": "BOND", "distributions": entries}]})
        return {
            "feed_no": feed_no,
            "listing_id": listing_id,
            "page_no": 1,
            "payload": payload,
        }

    yield from ({**page, "feed_no": 1} for page in _make_change_pages())
    unchanged = {
        "late": b"late",
        "mended": b"mended",
        "tokenless": None,
        "v10": QUOTES_CSV,
    }
    yield make_page(3, 2, v10=b"from a stale mention")
    yield make_page(3, 1, sample=b"second", **unchanged)
    yield make_page(4, 1, **unchanged)
    yield make_page(7, 1, sample=QUOTES_CSV, **unchanged)


def _make_revisions():
    for feed_no, label, content in [
        (3, "sample", b"first"),
        (3, "sample", b"second"),
        (7, "sample", QUOTES_CSV),
    ]:
        yield make_distribution_file("BOND", label, "csv", content, feed_no=feed_no)
    yield make_distribution_file("BOND", "late", "csv", b"late", feed_no=4)
    yield make_distribution_file(
        "BOND", "mended", "csv", b"mended", feed_no=2, file_bytes=b"damaged"
    )
    yield make_distribution_file(
        "BOND", "mended", "csv", b"mended", feed_no=5, algorithm="CRC32C"
    )
    yield make_distribution_file("BOND", "tokenless", "csv", b"", feed_no=1)


def _make_notifications():
    rng = random.Random(3)
    member_fields = {
        "dataset": ["BOND", "CURVE", "BROKEN", "bond", None],
        "seriesMember": ["20250301", 20250301, "v9"],
    }
    event_fields = {
        "id": ["e1", "e2", 7, None],
        "type": ["DistributionAdded"] * 3
        + ["HeartBeatNotification", "DistributionDeleted", None],
        "timestamp": [
            "2025-03-09T02:30:00Z",
            "2025-01-01T00:00:00Z",
            "2025-02-30T00:00:00Z",
            "2025-06-01T00:00:00",
        ],
    }
    nested = {
        "a.b": {
            "": {},
            "c": [1.0, {"z": "🙂", "a": None}, "é\n"],
            "d": 'say "hi"',
            "e": -0.5,
            "f": {"g": {"h": False}},
        }
    }
    payloads = [*INVALID_PAYLOADS, "{}", nested]
    for _ in range(150):
        meta = _sample_fields(
            rng, member_fields | {"distribution": ["csv", "csv", "raw"]}
        )
        overrides = dict(
            rng.sample(
                list(_sample_fields(rng, event_fields).items()) or [("id", None)], 1
            )
        )
        choices = event_fields | {
            "dataset": ["OWN"],
            "metaData": [meta, meta, meta | overrides, None, '{"id": "text"}', [1]],
        }
        payloads.append(_sample_fields(rng, choices))
    for i, payload in enumerate(payloads):
        received_at = dt.datetime(2025, 4, 20) + dt.timedelta(hours=3 * i)
        catalog_id = "late" if i > 150 else "other" if i % 5 == 0 else "common"
        yield {
            "received_at": received_at,
            "catalog_id": catalog_id,
            "payload": _to_json(payload),
        }


def _make_catalog_requests():
    rng = random.Random(4)
    texts = [
        " a  b/  c\t",
        "plain",
        "Plain",
        "plain",
        "é-x 3d",
        5.0,
        1.5,
        "",
        " ",
        None,
        True,
        ["x"],
    ]
    mostly_nonblank = ["one", " two  words ", 7.0] * 8 + texts
    flags = [True, False, 0, 2, 0.0, " f ", "FALSE", "no", "", "0.0", None, []]
    lists = ["a, b ,,", "", ["a", None, " b"], [], None, {"a": 1}]
    dates = [
        "2025-03-09",
        "20250309",
        20250309,
        "2025/03/09",
        "May 9, 2025",
        "19 Mar 2025",
        "",
        None,
    ] * 3
    dates += ["2025-02-30", " ", "soon"]
    datasets = ["BOND", "BOND", "bond", "CURVE", "BROKEN", "ÉCO", "NOWHERE", None]
    products = ["SUITE", "suite", "Credit_Pack", "REPAIRS", None]
    identifiers = [
        "BOND",
        "SUITE",
        "new  one",
        " new one",
        "x/ y-3d_éa",
        "price",
        12.0,
        " ",
        None,
    ]
    applications = [
        "70",
        70,
        {"id": "70", "type": "Tool"},
        {"id": 71},
        "72",
        {"type": "Tool"},
        None,
    ]
    nodes = [
        {"name": " risk  store ", "type": "Tool"},
        {"name": 5.0, "type": "App"},
    ] * 4
    nodes += [{"name": " ", "type": "x"}, "x"]
    endpoints = [
        {"attribute": name, "applicationId": app}
        for name in ("a", " A")
        for app in applications
    ] + [None]
    datetime_ranges = ["20250131T1200:20250331T1200", "2025-03-31T09-30:2025-05-31"]
    ranges = [":", "20250301:", ":20250301", *datetime_ranges, "20250601:20250101"]
    expressions = [*MEMBER_LABELS, *ranges * 3, "20250131T1200:20250131"]
    expressions += ["a:b", "20250230:", "::", "LATEST", "", 20250301, None]

    common_fields = {
        "identifier": identifiers,
        "Title": texts,
        "title": texts,
        "description": texts,
        "status": texts,
    }
    common_fields |= {
        "category": lists,
        "REGION": lists,
        "delivery Channel": lists,
        "isActive": flags,
    }
    dataset = common_fields | {
        "tag": lists,
        "tags": lists,
        "is_raw_data": flags,
        "isRestricted": flags,
        "type": texts,
    }
    dataset |= {"frequency": texts, "createdDate": dates, "modified_date": dates}
    product = common_fields | {"shortAbstract": texts, "Release Date": dates}
    attribute = common_fields | {
        "index": [7, 7.0, "7", "-3", "7.5", 2**31, "x", None, True],
        "isDatasetKey": flags,
    }
    attribute |= {
        "dataType": [" types.long ", "DATETIME", None, "Double", "int", ""],
        "publisher": mostly_nonblank,
    }
    attribute |= {"applicationId": applications, "isKeyDataElement": flags}
    yes_no_values = [True, False, " YES ", "no", "maybe", "true"] * 3 + ["", None]
    report = dict.fromkeys(
        ["Report/Process Name", "description", "frequency", "category", "Sub Category"],
        mostly_nonblank,
    )
    report |= dict.fromkeys(
        ["CDO Office", "LOB", "ownerNode_name", "ownerNode_type", "publisherNodeName"],
        mostly_nonblank,
    )
    report |= {
        "publisher_node_type": mostly_nonblank,
        "Regulatory Designated": yes_no_values,
        "mnpiIndicator": yes_no_values,
    }
    element = dict.fromkeys(
        ["Data Element Name", "description", "Local Data Element Reference ID", "path"],
        texts,
    )
    dataflow = dict.fromkeys(
        ["description", "transportType", "frequency", "startTime"], texts
    )
    dataflow |= {
        "connectionType": mostly_nonblank,
        "providerNode": nodes,
        "consumer_node": nodes,
    }
    dataflow["datasets"] = [
        {"identifier": " A "},
        [{"identifier": "B"}, {}, None, {"identifier": "B"}],
        [],
        None,
        "text",
    ]
    lifecycle_verbs = ["create"] * 3 + ["update", "patch", "patch", "delete"]
    search = {
        "contains": [
            "BOND",
            "bond",
            "Bond",
            "curve|SPREAD",
            "émile",
            "Émile",
            "_1",
            "zz|",
            "b.nd",
            "",
            5,
            None,
        ]
    }
    search |= {"idContains": flags, "status": ["Subscribed", "Available", None, None]}
    formats = ["csv"] * 5 + ["CSV", "feather", "raw", None, None]
    id_pool = [f"id{i}" for i in range(14)] + [None]

    # Each spec is (entity, verbs, parent IDs, entity IDs, payload fields, request count).
    request_specs = [
        ("dataset", ["create"], [None], [None], dataset, 60),
        ("product", ["create"], [None], [None], product, 50),
        (
            "dataset",
            ["update"] * 8 + ["activate"] * 3 + ["delete"],
            [None],
            datasets + [f"BOND_{n}" for n in range(20)],
            dataset,
            70,
        ),
        (
            "product",
            ["update"] * 8 + ["delete"],
            [None],
            products + [f"bond_{n}" for n in range(15)],
            product,
            50,
        ),
        (
            "dataset",
            ["copy"],
            [None],
            datasets,
            {"catalog_to": ["other", "vault", "common", "", None]},
            40,
        ),
        (
            "product",
            ["copy"],
            [None],
            products,
            {"catalog_to": ["other", "vault", None]},
            20,
        ),
        (
            "dataset",
            ["add_to_product", "remove_from_product"],
            [None],
            datasets,
            {"product": products},
            50,
        ),
        ("dataset", ["search"], [None], [None], search, 60),
        (
            "attribute",
            ["create"] * 3 + ["delete"],
            datasets,
            ["price", "new_one", None],
            attribute,
            90,
        ),
        ("catalog_attribute", ["create"], [None], [None], attribute, 50),
        (
            "catalog_attribute",
            ["set_lineage"],
            [None],
            [None],
            {
                "source": endpoints,
                "targets": [endpoints[:5], endpoints[7:9], endpoints, [], None],
            },
            40,
        ),
        ("report", lifecycle_verbs, [None], id_pool, report, 200),
        ("report_attribute", lifecycle_verbs, ["r1", None], id_pool, element, 90),
        ("dataflow", lifecycle_verbs, [None], id_pool, dataflow, 150),
        (
            "member",
            ["download"],
            ["BOND"] * 6 + ["CURVE", "BROKEN"] + datasets,
            [None],
            {"dtStr": expressions, "dataset_format": formats},
            300,
        ),
        (
            "member",
            ["delete"],
            datasets,
            [None],
            {"seriesMembers": ["a,b", 20250301, ["v9", None, "v11"], [], None]},
            20,
        ),
        ("member", ["delete_all"], ["BROKEN", None], [None], {}, 4),
    ]
    for entity, verbs, parent_ids, entity_ids, fields, count in request_specs:
        for _ in range(count):
            yield {
                "catalog_id": "common" if rng.random() < 0.9 else "other",
                "entity": entity,
                "verb": rng.choice(verbs),
                "parent_id": rng.choice(parent_ids),
                "entity_id": rng.choice(entity_ids),
                "payload": (
                    rng.choice(INVALID_PAYLOADS)
                    if rng.random() < 0.08
                    else _to_json(_sample_fields(rng, fields))
                ),
            }


def _make_lineage_requests():
    rng = random.Random(5)

    def make_node(*values):
        return dict(zip(_NODE_TYPE.names, values))

    def make_request(link_kind, verb, target, sources=None, **extra_fields):
        return {
            "link_kind": link_kind,
            "verb": verb,
            "target_node": target,
            "source_nodes": sources,
            **extra_fields,
        }

    names = ["BOND", "bond", "CURVE", "BROKEN", "NOWHERE", "BARE", None]
    datasets = [
        make_node("Dataset", name, None, space)
        for name in names
        for space in ("common", "common", "other", None)
    ]
    for _ in range(25):
        yield make_request(
            "dataset",
            "link",
            rng.choice([*datasets, None]),
            rng.sample([*datasets, None], rng.randrange(4)),
        )
    yield make_request("dataset", "link", datasets[0], [datasets[0], datasets[2]])
    yield make_request("dataset", "link", datasets[0])
    chain = ["BROKEN", *(f"BOND_{i}" for i in range(13)), "BOND_4"]
    for source, target in itertools.pairwise(
        make_node("Dataset", name, "price", "common") for name in chain
    ):
        yield make_request("dataset", "link", target, [source])
        yield make_request("attribute", "link", target, [source])
    yield make_request(
        "attribute",
        "link",
        make_node("Report", "far", "e", None),
        [make_node("Dataset", "BOND_12", "price", "common")],
    )

    attributes = [
        make_node(entity_type, "BOND", name, "common")
        for entity_type in ("Dataset", "DATASET")
        for name in ("price", "volume")
    ]
    attributes += [
        make_node("Report", f"r{i}", "e", space)
        for i in range(4)
        for space in (None, "ignored")
    ]
    invalid_nodes = [
        make_node("dataset", "BOND", "price", ""),
        make_node("Report", None, "e", None),
        make_node(None, "r1", "e", None),
        None,
    ]
    for _ in range(60):
        sources = rng.sample(
            [
                *attributes * 2,
                *invalid_nodes,
                make_node("App", "a", "x", None),
                make_node("App", "a", "X", None),
            ],
            2,
        )
        yield make_request(
            "attribute",
            rng.choice(["link", "link", "unlink"]),
            rng.choice(attributes + invalid_nodes),
            sources,
        )
        term = _sample_fields(rng, {"term_id": ["t1", "T1"], "is_kde": [True, False]})
        yield make_request(
            "term",
            rng.choice(["link", "link", "update", "unlink"]),
            rng.choice(attributes + invalid_nodes),
            **term,
        )


def _make_vector_requests():
    rng = random.Random(6)

    def make_request(verb, knowledge_bases, payload, **extra_fields):
        return {
            "verb": verb,
            "knowledge_bases": knowledge_bases,
            "payload": _to_json(payload),
            **extra_fields,
        }

    def make_define_request(knowledge_bases, name, fields, **settings):
        body = {
            "settings": {"index": {"provided_name": name, **settings}},
            "mappings": {"properties": fields},
        }
        return make_request("define", knowledge_bases, body)

    def make_vector():
        return [rng.randrange(-999, 999) / 1000 for _ in range(3)]

    method = {"name": "graph", "parameters": {"links": 4}}
    fields = {
        "z": {"type": "knn_vector", "dimension": 2},
        "a": {"type": "knn_vector", "dimension": 3, "method": method},
    }
    fields |= {
        "b": {"type": "Dense_Vector", "method": "x"},
        "method": {"type": "text", "method": method},
        "c": {},
    }
    yield make_define_request(
        ["A", "B"],
        "x-index-y-index-main",
        fields,
        creation_date="1741487400007",
        number_of_shards="2",
        tags=[1],
    )
    yield make_define_request(
        ["A"], "main", {"a": {"type": "knn_vector", "dimension": 2}}
    )
    yield make_define_request(
        ["A"], "index-plain", {"a": {"type": "text"}}, creation_date="soon", codec=None
    )
    yield make_define_request([None], "main", fields)
    yield make_define_request(None, "main", fields)
    yield make_define_request(["A"], None, fields)

    duplicate_vector = make_vector()
    edge_case_vectors = [
        [0, 0, -0.0],
        [1, 2],
        [1, None, 3],
        [1, "2", 3],
        [True, 1, 1],
        "[1, 2, 3]",
        None,
    ]
    contents = [
        "bond yields rise",
        "Bond, bond & curve",
        "{question} {context}",
        "",
        None,
        "курс bond",
        "freight rates",
    ]
    for _ in range(50):
        lines = []
        for _ in range(rng.randrange(7)):
            action = _sample_fields(
                rng,
                {
                    "_id": [*(f"d{i}" for i in range(30)), "D1", 7],
                    "_index": ["main"] * 9 + ["plain", None],
                },
            )
            vectors = [
                make_vector(),
                make_vector(),
                duplicate_vector,
            ] * 8 + edge_case_vectors
            keys = rng.choice([["vector"], ["embedding"], ["vector", "embedding"]])
            document = _sample_fields(
                rng,
                {
                    **dict.fromkeys(keys, vectors),
                    "content": contents,
                    "chunk-id": ["c1", None],
                },
            )
            lines += [
                _to_json({"index": action}),
                _to_json(document)[: rng.choice([999] * 12 + [-1])],
                *[""] * rng.randrange(2),
            ]
        knowledge_bases = rng.choice(
            [["A"], ["B"]] * 6 + [["A", "B"], ["A", "A"], [None], [], None, ["C"]]
        )
        yield make_request(
            "bulk", knowledge_bases, "\n".join(lines[: rng.choice([99, 99, 99, 3])])
        )
    yield make_define_request(
        ["B"], "main", fields, creation_date=-1, number_of_replicas=0
    )

    for _ in range(70):
        query_vectors = [
            make_vector(),
            make_vector(),
            make_vector(),
            duplicate_vector,
            [0, 0, 0],
            [1, 2],
            None,
        ]
        clauses = [
            {
                "knn": {
                    rng.choice(["vector", "embedding"]): {
                        "vector": rng.choice(query_vectors),
                        "k": rng.choice([0, 1, 3, 50]),
                    }
                }
            }
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
        ]
        options = _sample_fields(
            rng,
            {
                "size": [0, 2, 5, 99],
                "_source": [
                    {"excludes": [name, None]} for name in ("content", "vector", "x")
                ],
            },
        )
        knowledge_bases = rng.choice(
            [["A"], ["A"], ["B"], ["B", "A"], ["A", "C"], ["A", "B", "A"], None]
        )
        search_fields = _sample_fields(
            rng,
            {
                "index_name": ["main"],
                "question": ["Bond {context}?", "curve, курс", ""],
            },
        )
        yield make_request(
            "search",
            knowledge_bases,
            {"query": {"bool": {"must": clauses}}, **options},
            **search_fields,
        )
    for verb, payload in itertools.product(
        ["define", "bulk", "search"], INVALID_PAYLOADS
    ):
        yield make_request(
            verb, ["A"], payload, index_name="main", question="unreadable"
        )
