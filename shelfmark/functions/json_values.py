"""Strict JSON parsing. Values of unknown type are stored as variants to distinguish "5" from 5."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfmark.functions import types
from shelfmark.functions.columns import let

# JSON kinds, each defined as the set of codes ``get_json_kind`` returns for it. Combine them with '|'.
STRING = frozenset({"STR"})
NUMBER = frozenset({"BIG", "DEC", "DOU"})
BOOLEAN = frozenset({"BOO"})
ARRAY = frozenset({"ARR"})
OBJECT = frozenset({"OBJ"})

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# ``from_json`` ignores content after the first value and recovers from errors inside fields. To validate the input, we
# wrap it in an array followed by a random sentinel that it cannot forge. The sentinel is parsed as the second element
# only if the input is exactly one value. If the input closes the array early, the sentinel is never parsed.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_SENTINEL_SUFFIX = f',{{"{_SENTINEL_KEY}":"intact"}}]'


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object.

    No data fields are extracted, so this is as fast as having the parser skip the object.
    """
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(_SENTINEL_SUFFIX)),
        f"array<struct<{_SENTINEL_KEY}: string>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.coalesce(
        text.rlike(r"\A\s*\{")
        & (F.array_position(elements[_SENTINEL_KEY], "intact") == 2),
        F.lit(False),
    )


def parse_object(text: Column, schema: DataType | str) -> Column:
    """Parse a JSON object into a struct or a map of strings or variants.

    The result is null if and only if ``is_object`` is false. Fields that do not match the schema are null. Most inputs
    are parsed only once, inside an envelope that shows whether the entire input parsed without errors. Only the rest
    are validated with ``is_object`` and parsed again.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    is_struct = isinstance(schema, StructType)
    element_schema = (
        StructType(list(schema)).add(_SENTINEL_KEY, "string") if is_struct else schema
    )
    envelope_schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(element_schema))
        .add("error", "string")
    )
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(_SENTINEL_SUFFIX + "}")
    )

    def unwrap(parsed: Column) -> Column:
        body = F.get(parsed[_SENTINEL_KEY], 0)
        sentinel = F.get(parsed[_SENTINEL_KEY], 1)[_SENTINEL_KEY]
        is_valid = parsed["error"].isNull() & body.isNotNull() & sentinel.isNotNull()
        payload = (
            F.struct(*(body[name].alias(name) for name in schema.names))
            if is_struct
            else body
        )
        return F.when(is_valid, payload).when(
            is_object(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS)
        )

    return let(
        F.from_json(
            envelope,
            envelope_schema,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
        ),
        unwrap,
    )


def get_json_kind(value: Column) -> Column:
    """Return the first three letters of a variant's type name, which identify its JSON kind."""
    return F.substring(F.schema_of_variant(value), 1, 3)


def is_kind_in(kind: Column, kinds: frozenset[str]) -> Column:
    """Check whether a ``get_json_kind`` result is in ``kinds``. JSON null matches no kind."""
    return kind.isin(sorted(kinds))


def text_of(value: Column) -> Column:
    """Convert a variant to text: strings unquoted, whole numbers without a fraction, arrays and objects as JSON."""
    is_integral_double = (F.schema_of_variant(value) == "DOUBLE") & (
        value.try_cast("double") % 1 == 0
    )
    digits = F.when(is_integral_double, value.try_cast("decimal(38,0)").cast("string"))
    return F.coalesce(digits, value.try_cast("string"))


def try_cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null if its JSON kind or value is incompatible with that type."""
    type_name = types.to_type_name(data_type)
    kind = get_json_kind(value)
    if type_name in types.INTEGRAL_TYPES:
        return F.when(
            is_kind_in(kind, NUMBER), types.parse_as_type(text_of(value), data_type)
        )
    if type_name in types.FRACTIONAL_TYPES:
        return F.when(is_kind_in(kind, NUMBER), value.try_cast(data_type))
    if type_name == "Boolean":
        return F.when(is_kind_in(kind, BOOLEAN), value.try_cast(data_type))
    return F.when(
        is_kind_in(kind, STRING),
        types.parse_as_type(value.try_cast("string"), data_type),
    )


def compatible_type_mask(value: Column) -> Column:
    """Return the ``types.fitting_types`` mask for a variant. Quoted digits count as a string, not a number."""
    allowed = F.when(
        is_kind_in(get_json_kind(value), STRING),
        types.type_mask("String", "Binary", "Date", "Timestamp"),
    )
    return types.fitting_types(text_of(value)).bitwiseAND(
        allowed.otherwise(types.type_mask(*types.SPARK_TYPES))
    )
