import datetime as dt
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.functions import checksums, dates, text
from shelfmark.functions.crc import crc_digests
from shelfmark.functions.filters import filter_and_select
from shelfmark.functions.json_values import is_object, parse_object
from shelfmark.operators.documents import flatten_json
from tests.brute_force import rules
from tests.comparing import collect_sorted_rows
from tests.odd_catalog import MEMBER_LABELS, INVALID_PAYLOADS


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.tidy,
            {"\t a   b/  c \n": "a b/c", "a\t\tb": "a\t\tb", " a": " a", None: None},
        ),
        (text.title_case, {"abc-DEF 3d": "Abc-Def 3D", "éa Éb": "éA ÉB", "": ""}),
        (text.to_identifier, {" fx  spot ": "fx_spot", " ": None}),
        (
            text.snake_case,
            {
                "isRawData": "is_raw_data",
                "HTTPCode2X": "http_code2_x",
                "Sub Category": "sub _category",
            },
        ),
        (text.camel_case, {"is_raw_data": "isRawData", "_a__b2c": "AB2C"}),
        (
            text.to_flag,
            {
                " false ": False,
                "f": False,
                "0": False,
                "": False,
                "no": True,
                None: None,
            },
        ),
        (text.split_list, {"a, b,": ["a", "b", ""], "": [""]}),
        (
            dates.parse_date,
            dict.fromkeys(
                ["2024-05-06", "20240506", "2024/05/06", "May 6, 2024"],
                dt.date(2024, 5, 6),
            ),
        ),
        (
            dates.parse_date,
            dict.fromkeys(
                ["2024-02-30", "0000-01-01", "2024-05-06\n", "Mai 6, 2024", "", None]
            ),
        ),
    ],
)
def test_text_normalization_and_parsing(spark, function, cases):
    assert apply(spark, function, cases) == list(cases.values())


@pytest.mark.parametrize(
    "expression",
    [
        ":",
        "20250301:",
        ":20250131",
        "20250131T1200:2025-03-31T12-00",
        "20250601:20250101",
    ],
)
def test_date_range_predicates_are_consistent_with_reference(spark, expression):
    members = [rules.SimpleNamespace(member_id=label) for label in MEMBER_LABELS]
    expected = [
        label in rules.select_members(members, expression) for label in MEMBER_LABELS
    ]
    date_range = dates.DateRange.parse(expression)
    assert apply(spark, date_range.contains, MEMBER_LABELS) == expected
    assert all(
        is_candidate >= is_match
        for is_candidate, is_match in zip(
            apply(spark, date_range.may_contain, MEMBER_LABELS), expected
        )
    )


@settings(database=None)
@given(
    st.lists(
        st.dates(dt.date(2024, 10, 1), dt.date(2025, 3, 31)), min_size=3, max_size=3
    ).map(sorted),
    st.lists(st.sampled_from(["", "", "", *" :T-"]), min_size=8, max_size=8),
    st.sampled_from(["", "T23:59", "235959"]),
)
def test_excluded_spans_never_cover_in_range_dates_in_any_format(
    days, separators, time_suffix
):
    start, day, end = days
    labels = [
        f"{day:%Y%m%d}",
        str(day),
        "".join(map("".join, zip(separators, f"{day:%Y%m%d}"))),
    ]
    for bounds in [(start, end), (None, end), (start, None), (day, day)]:
        spans = dates.DateRange.parse(dates.date_range(*bounds)).excluded_spans()
        assert not any(
            lower <= label + time_suffix < upper
            for lower, upper in spans
            for label in labels
        )


def test_date_range_accepts_dates_and_datetimes():
    expression = dates.date_range(dt.datetime(2025, 3, 1, 9, 30), dt.date(2025, 3, 31))
    assert dates.DateRange.parse(expression) == dates.DateRange(
        "20250301093000", "20250331235959"
    )
    assert dates.date_range() == ":"


@pytest.mark.parametrize(
    "expression",
    ["20250101", "a:b", "20250230:", "20250101:20250102:20250103", ":20250101T2400"],
)
def test_rejects_invalid_date_range(expression):
    with pytest.raises(ValueError):
        dates.DateRange.parse(expression)


@pytest.mark.parametrize(
    "filters",
    [
        *(
            [("x", comparison, 1.0)]
            for comparison in ("=", "==", "!=", "<", "<=", ">", ">=")
        ),
        [("x", "in", [1.0, 2.0])],
        [("x", "not in", [1.0])],
        [("a.b", "not in", ["p"]), ("x", "!=", math.nan)],
        [[("a.b", "=", "p"), ("x", ">", 0.0)], [("x", "<", 0.0)]],
    ],
)
def test_filters_match_pyarrow_semantics(spark, filters):
    numbers = [None, math.nan, math.inf, -math.inf, 0.0, 1.0, 2.0] * 3
    table = pa.table({"id": range(21), "x": numbers, "a.b": ["p", "P", None] * 7})
    expected = table.filter(pq.filters_to_expression(filters))["id"].to_pylist()
    assert (
        sorted(
            row.id
            for row in filter_and_select(
                spark.createDataFrame(table), ["id"], filters
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "filters", [[("id", "like", 1)], [("nothing", "=", 1)], [[]], [("id", "in", "12")]]
)
def test_rejects_invalid_filter(spark, filters):
    with pytest.raises(ValueError):
        filter_and_select(spark.range(1), filters=filters)


@pytest.mark.parametrize(
    "accepts",
    [
        is_object,
        lambda payload: parse_object(payload, "a string, c struct<d: int>").isNotNull(),
        lambda payload: parse_object(payload, "map<string, variant>").isNotNull(),
    ],
    ids=["check", "struct", "map"],
)
def test_accepts_only_well_formed_json_objects(spark, accepts):
    document = json.dumps({"a": [1, {"b": "}"}], "c": {"d": True}})
    payloads = [document[:end] for end in range(len(document))] + [
        document + suffix for suffix in ("}", "]", ",{}", "]{}")
    ]
    assert not any(
        apply(spark, accepts, [*payloads, *INVALID_PAYLOADS, '{"a": tru, "b": 1}'])
    )
    assert all(apply(spark, accepts, [document, " {}\r\n", '{"a": 1, "a": 2}']))

    # Fuzz with almost-valid JSON, including payloads that would close an enclosing array or object.
    rng = random.Random(0)
    fragments = [
        '{"a":"x"}',
        '{"c":',
        '{"a":',
        '"d":',
        "[1",
        '],"x":[',
        ",null",
        "{}",
        *'[]{},"1 ',
    ]
    payloads = [
        '{"a":"x"}],"x":[1',
        *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(20_000)),
    ]
    payloads = sorted({payload for payload in payloads if payload.startswith("{")})
    accepted = {
        payload
        for payload, is_valid in zip(payloads, apply(spark, accepts, payloads))
        if is_valid
    }
    assert accepted == {
        payload for payload in payloads if rules.parse_json_object(payload) is not None
    }


def test_flatten_json_preserves_numeric_literals(spark):
    numbers = ["1e999", "0.12345678901234567890123", "-0.0", "1.50", "9" * 5000]
    payload = f'{{"a": {{"b": {numbers[0]}}}, "c": [ {", ".join(numbers)}, {{"d" : "\\u00e9 "}}, null, true ]}}'
    flattened_df = flatten_json(
        spark.createDataFrame([(payload,)], "payload string")
    ).select("field_path", "field_value")
    assert dict(flattened_df.collect()) == {
        "a.b": "1e999",
        "c": f'[{",".join(numbers)},{{"d":"é "}},null,true]',
    }


def test_checksums_match_published_check_values(spark):
    expected = {
        "CRC32": "CBF43926",
        "CRC32C": "E3069283",
        "CRC64NVME": "AE8B14860A799888",
    }
    digests = (
        F.hex(checksums.digest(F.lit(b"123456789"), algorithm))
        for algorithm in expected
    )
    assert collect_sorted_rows(spark.range(1).select(*digests)) == [
        tuple(expected.values())
    ]


@settings(deadline=None, database=None)
@given(st.sampled_from(["CRC32C", "CRC64NVME"]), st.lists(st.binary(max_size=300)))
def test_batched_crcs_match_bytewise_reference(algorithm, messages):
    messages = [*messages, bytes(64), bytes(range(128))]
    assert crc_digests(algorithm, messages) == [
        rules.digest(algorithm, message) for message in messages
    ]


def test_checksum_token_matches_reference_across_chunk_boundaries(spark):
    contents = [b"x" * size for size in (0, 15, 16, 17, 32, 33)]
    tokens = apply(
        spark, lambda content: checksums.token(content, 16), contents, "binary"
    )
    assert tokens == [rules.token(content, 16) for content in contents]
