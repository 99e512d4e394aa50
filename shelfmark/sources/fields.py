"""Parse fields from the handwritten JSON payloads of calls.

Field name matching ignores case, spaces and underscores, and some fields accept spreadsheet headers as aliases. JSON
nulls and values of the wrong JSON kind are treated as missing. If several keys match, the first present value is used.
"""

import string
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import with_columns_computed_once
from shelfmark.functions.columns import literal_map
from shelfmark.functions.dates import parse_date
from shelfmark.functions.json_values import (
    ARRAY,
    BOOLEAN,
    NUMBER,
    OBJECT,
    STRING,
    is_kind_in,
    get_json_kind,
    parse_object,
    text_of,
)
from shelfmark.functions.text import empty_to_null, split_list, tidy, to_flag

# Maps spreadsheet headers and other aliases to canonical field names.
FIELD_ALIASES = {
    "CDO Office": "business_domain",
    "Data Element Description": "description",
    "Data Element Name": "title",
    "Local Data Element Reference ID": "source_identifier",
    "publisherNode_publisherNodeIdentifier": "publisher_node_identifier",
    "Regulatory Designated": "regulatory_related",
    "Report Type": "risk_stripe",
    "Report/Process Description": "description",
    "Report/Process Name": "title",
    "Sub-LOB": "sub_lob",
    "tag": "tags",
    "Tier Type": "tier_designation",
}

# Default type for an application specified only by its ID.
DEFAULT_APPLICATION_TYPE = "Application (SEAL)"


class FieldType(NamedTuple):
    """The JSON kinds a field accepts and the converter applied to its entry, a struct(kind, text, value)."""

    kinds: frozenset[str]
    convert: Callable[[Column], Column]


class Field(NamedTuple):
    """A payload field that maps directly to a column, with its name, type and default value."""

    name: str
    type: FieldType
    default: object = None

    def value(self) -> Column:
        """Return the field's column. Requires ``parse_payload_fields`` to have parsed the field."""
        return given(self.name, self.default)


def squash(name: str) -> str:
    """Normalize a field name for matching by removing spaces and underscores and lowercasing it."""
    return name.replace(" ", "").replace("_", "").lower()


def _build_entry(value: Column, *extra_cols: Column) -> Column:
    """Build the input struct for a ``FieldType`` converter: a JSON value with its kind and text."""
    return F.struct(
        get_json_kind(value).alias("kind"),
        text_of(value).alias("text"),
        value.alias("value"),
        *extra_cols,
    )


def nested_field(value: Column, name: str, field_type: FieldType) -> Column:
    """Extract a field from a nested object by exact name, returning null if it is missing."""
    nested = F.try_variant_get(value, f"$.{name}", "variant")
    return F.when(
        is_kind_in(get_json_kind(nested), field_type.kinds),
        field_type.convert(_build_entry(nested)),
    )


def elements(entry: Column) -> Column:
    """Return the elements of an array entry, wrapping any other value in a single-element array."""
    return F.coalesce(
        entry["value"].try_cast("array<variant>"), F.array(entry["value"])
    )


def _to_list(entry: Column) -> Column:
    array_value = F.when(
        is_kind_in(entry["kind"], ARRAY), entry["value"].try_cast("array<string>")
    )
    return array_value.otherwise(split_list(entry["text"]))


def _to_yes_no(entry: Column) -> Column:
    text = entry["text"]
    return (
        F.when(is_kind_in(entry["kind"], STRING), text)
        .when(text == "true", "yes")
        .otherwise("no")
    )


def _to_date(entry: Column) -> Column:
    return F.when(
        entry["text"] != "", F.struct(parse_date(entry["text"]).alias("date"))
    )


def _to_application(entry: Column) -> Column:
    is_object = is_kind_in(entry["kind"], OBJECT)

    def extract_field(name: str, fallback: Column | str) -> Column:
        return (
            F.when(is_object, nested_field(entry["value"], name, TEXT))
            .otherwise(fallback)
            .alias(name)
        )

    return F.struct(
        extract_field("id", entry["text"]),
        extract_field("type", DEFAULT_APPLICATION_TYPE),
    )


# Raw text, cleaned text, and cleaned text with blanks converted to null. Numbers are read as text.
TEXT = FieldType(STRING | NUMBER, lambda entry: entry["text"])
CLEAN_TEXT = FieldType(STRING | NUMBER, lambda entry: tidy(entry["text"]))
NON_EMPTY_TEXT = FieldType(
    STRING | NUMBER, lambda entry: empty_to_null(tidy(entry["text"]))
)
# An array or a comma-separated string.
LIST = FieldType(ARRAY | STRING, _to_list)
FLAG = FieldType(BOOLEAN | NUMBER | STRING, lambda entry: to_flag(entry["text"]))
# A yes/no answer as text. JSON booleans are converted to "yes" or "no".
YES_NO = FieldType(BOOLEAN | STRING, _to_yes_no)
# struct(date). The struct is null if the field is missing or ''; its date is null if the text cannot be parsed.
DATE = FieldType(STRING | NUMBER, _to_date)
# struct(id, type), parsed from an object with those fields or from a scalar ID.
APPLICATION = FieldType(STRING | NUMBER | OBJECT, _to_application)
# An object kept as JSON text.
DOCUMENT = FieldType(OBJECT, lambda entry: entry["text"])


def is_invalid_date(field: Column) -> Column:
    """Return whether a ``DATE`` field is present but could not be parsed as a date."""
    return field.isNotNull() & field["date"].isNull()


def given(name: str, default: object = None) -> Column:
    """Return a field parsed by ``parse_payload_fields``, or the default if it is missing."""
    field = F.col(f"given.{name}")
    return field if default is None else F.coalesce(field, F.lit(default))


def _build_named_entry(pair: Column) -> Column:
    """Build an entry from a payload (key, value) pair, adding the normalized field name with aliases resolved."""
    alias_map = literal_map(
        {squash(alias): squash(name) for alias, name in FIELD_ALIASES.items()}
    )
    name = F.translate(
        pair["key"], string.ascii_uppercase + " _", string.ascii_lowercase
    )
    return _build_entry(pair["value"], F.coalesce(alias_map[name], name).alias("name"))


def _extract_field_values(
    entries: Column, names: list[str], field_type: FieldType
) -> Column:
    """For each name, return the converted value of the first matching entry of an accepted kind, or null."""

    def get_first_value(name: Column) -> Column:
        matches = F.filter(
            entries,
            lambda entry: (entry["name"] == name)
            & is_kind_in(entry["kind"], field_type.kinds),
        )
        return F.get(F.transform(matches, field_type.convert), 0)

    return F.transform(F.lit([squash(name) for name in names]), get_first_value)


def parse_payload_fields(
    calls_df: DataFrame, fields: Mapping[str, FieldType]
) -> DataFrame:
    """Add ``is_readable`` and a ``given`` struct containing the requested ``payload`` fields (null if missing).

    Fields of the same type share one conversion loop, which keeps the query plan small regardless of field count.
    """
    entries = F.col("_entries")
    group_exprs = {}
    field_exprs = []
    for group_index, field_type in enumerate(dict.fromkeys(fields.values())):
        group_col, names = f"_group{group_index}", [
            name for name in fields if fields[name] == field_type
        ]
        group_exprs[group_col] = _extract_field_values(entries, names, field_type)
        field_exprs += [
            f"get({group_col}, {i}) as {name}" for i, name in enumerate(names)
        ]

    pairs = F.map_entries(parse_object(F.col("payload"), "map<string, variant>"))
    converted_df = with_columns_computed_once(
        with_columns_computed_once(
            calls_df, _entries=F.transform(pairs, _build_named_entry)
        ),
        **group_exprs,
    )
    # As a plain projection the struct would be inlined, and the optimizer's constraints would double with each field.
    parsed_df = with_columns_computed_once(
        converted_df, given=F.expr(f"struct({', '.join(field_exprs)})")
    )
    return parsed_df.select(
        *calls_df.columns, entries.isNotNull().alias("is_readable"), "given"
    )


def unreadable() -> Column:
    """Start a ``when`` chain of rejection reasons: every call except a delete requires a readable payload."""
    return F.when(
        ~F.col("is_readable") & (F.col("verb") != "delete"), "unreadable_payload"
    )
