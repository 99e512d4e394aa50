"""Supported attribute types and strict rules for parsing strings into them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from shelfmark.functions.columns import literal_map
from shelfmark.functions.text import fold_case, strip

# Declared type name -> Spark type.
SPARK_TYPES = {
    "String": "string",
    "Boolean": "boolean",
    "Decimal": "decimal(38,18)",
    "Float": "float",
    "Double": "double",
    "Timestamp": "timestamp",
    "Date": "date",
    "Binary": "binary",
    "Long": "bigint",
    "Integer": "int",
    "Short": "smallint",
    "Byte": "tinyint",
}
# Integral type name -> bit width.
INTEGRAL_TYPES = {"Long": 64, "Integer": 32, "Short": 16, "Byte": 8}
FRACTIONAL_TYPES = ["Double", "Float", "Decimal"]

# Candidates for type inference, most specific first.
INFERRED_TYPES = ["Long", "Double", "Boolean", "Date", "Timestamp"]

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    **dict.fromkeys(INTEGRAL_TYPES, r"-?\d+"),
    **dict.fromkeys(FRACTIONAL_TYPES, r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"),
    "Boolean": "(?i:true|false)",
    "Date": _DATE_PATTERN,
    "Timestamp": _DATE_PATTERN + r"T\d\d:\d\d:\d\d",
}


def type_name(declared: Column | str) -> Column:
    """Canonicalize a declared type name: ' Types.LONG' gives 'Long', null gives 'String', 'int' gives null."""
    aliases = {name.lower(): name for name in SPARK_TYPES} | {"datetime": "Timestamp"}
    unqualified_name = F.substring_index(
        strip(F.coalesce(declared, F.lit("String"))), ".", -1
    )
    return literal_map(aliases)[fold_case(unqualified_name)]


def to_spark_type(name: Column) -> Column:
    """Map a canonical type name to its Spark DDL type string."""
    return literal_map(SPARK_TYPES)[name]


def to_type_name(data_type: DataType) -> str:
    """Map a Spark type to its canonical type name. Raises ``ValueError`` for unsupported types."""
    if isinstance(data_type, DecimalType):
        return "Decimal"
    names_by_ddl = {ddl: name for name, ddl in SPARK_TYPES.items()} | {
        "timestamp_ntz": "Timestamp"
    }
    if data_type.simpleString() not in names_by_ddl:
        raise ValueError(f"An attribute cannot be of type {data_type.simpleString()}.")
    return names_by_ddl[data_type.simpleString()]


def _matches_type_pattern(text: Column, name: str) -> Column:
    return text.rlike(rf"\A{_TYPE_PATTERNS[name]}\z")


def _convert(text: Column, name: str, target_type: DataType | str) -> Column:
    if name not in _TYPE_PATTERNS:
        return text.cast(target_type)
    normalized = F.concat(text, F.lit("Z")) if name == "Timestamp" else text
    return F.when(_matches_type_pattern(text, name), normalized.try_cast(target_type))


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type`` without trimming it, returning null for invalid values.

    This is stricter than a cast, which accepts ' 7' or 'NaN'.
    """
    return _convert(text, to_type_name(data_type), data_type)


def parse_as_named_type(text: Column, name: str) -> Column:
    """Parse text like ``parse_as_type``, given a canonical type name."""
    return _convert(text, name, SPARK_TYPES[name])


def type_mask(*names: str) -> int:
    """Encode a set of type names as a bitmask."""
    return sum(1 << list(SPARK_TYPES).index(name) for name in names)


def _mask_with_text(*names: str) -> int:
    return type_mask("String", "Binary", *names)


def fitting_types(text: Column) -> Column:
    """Return the ``type_mask`` of the types compatible with the text, or null for null input.

    Only integral types are range-checked. There are few distinct masks, so values can be counted by mask before their
    target type is known.
    """
    number = text.try_cast("bigint")
    length = F.octet_length(text)
    integral_mask = F.when(number.isNull(), _mask_with_text(*FRACTIONAL_TYPES))
    for bits in sorted(INTEGRAL_TYPES.values()):
        compatible_types = (
            name for name, width in INTEGRAL_TYPES.items() if width >= bits
        )
        is_in_range = number.between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
        integral_mask = integral_mask.when(
            is_in_range, _mask_with_text(*FRACTIONAL_TYPES, *compatible_types)
        )
    # The length checks short-circuit regex matching for most values.
    return (
        F.when(_matches_type_pattern(text, "Long"), integral_mask)
        .when(_matches_type_pattern(text, "Double"), _mask_with_text(*FRACTIONAL_TYPES))
        .when(
            (length == 10) & parse_as_named_type(text, "Date").isNotNull(),
            _mask_with_text("Date"),
        )
        .when(
            (length == 19) & parse_as_named_type(text, "Timestamp").isNotNull(),
            _mask_with_text("Timestamp"),
        )
        .when(
            (length <= 5) & _matches_type_pattern(text, "Boolean"),
            _mask_with_text("Boolean"),
        )
        .when(text.isNotNull(), _mask_with_text())
    )


def supertype_mask(name: Column) -> Column:
    """Return the ``type_mask`` of the inferred types that can represent all values of the named type."""
    mask = F.when(name == "Long", _mask_with_text("Long", "Double"))
    for inferred_type in INFERRED_TYPES[1:]:
        mask = mask.when(name == inferred_type, _mask_with_text(inferred_type))
    return mask.otherwise(_mask_with_text())


def mask_has_type(mask: Column, name: Column) -> Column:
    """Check whether a ``type_mask`` includes the named type."""
    return (
        F.bit_get(
            mask, F.array_position(F.lit(list(SPARK_TYPES)), name).cast("int") - 1
        )
        == 1
    )


def narrowest_type(mask: Column) -> Column:
    """Return the first of ``INFERRED_TYPES`` in a ``type_mask``, or 'String' if there is none or the mask is null."""
    candidates = (
        F.when(mask.bitwiseAND(type_mask(name)) > 0, name) for name in INFERRED_TYPES
    )
    return F.coalesce(*candidates, F.lit("String"))
