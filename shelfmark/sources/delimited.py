"""Parse CSV files stored in a ``file_bytes`` column using regular expressions in the JVM.

Spark's CSV reader applies one header to all files and does not number records. Here each file has its own header,
columns are matched by name, and record numbers are kept for error reporting. Files must be UTF-8 (BOM optional) with
RFC 4180 quoting. A file that violates either rule is reported and treated as empty unless it is repaired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.frames import with_columns_computed_once
from shelfmark.functions.columns import let
from shelfmark.functions.types import parse_as_type
from shelfmark.model import value_column

# Candidates for delimiter inference, in order of preference.
DELIMITERS = [",", ";", "\t", "|"]

# Commas in these patterns are placeholders for the delimiter. Quantifiers never backtrack, so matching is linear-time.
_QUOTED = '(?:"[^"]*")++'
_FIELD = rf'(?>{_QUOTED}|[^",\r\n]*)'
_WELL_QUOTED = rf"\A{_FIELD}(?:[,\r\n]{_FIELD})*+\z"
_LINE = r'(?:[^"\r\n]+|"[^"]*")++'
_FIELD_OR_SEPARATOR = rf"{_QUOTED}(?![^,\r\n])|[^,\r\n]+|[,\r\n]"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def _build_delimiter_pattern(template: str) -> Column:
    return F.replace(F.lit(template), F.lit(","), "delimiter")


def _strip_bom(content: Column) -> Column:
    return F.when(
        F.substring(content, 1, 3) == F.lit(_BYTE_ORDER_MARK),
        F.substr(content, F.lit(4)),
    ).otherwise(content)


def _infer_delimiter(text: Column) -> Column:
    header = F.regexp_replace(F.regexp_extract(text, _LINE, 0), _QUOTED, "")
    stripped_lengths = F.array(
        *(
            F.octet_length(F.replace(header, F.lit(candidate)))
            for candidate in DELIMITERS
        )
    )
    return F.get(
        F.lit(DELIMITERS),
        F.array_position(stripped_lengths, F.array_min(stripped_lengths)).cast("int")
        - 1,
    )


def _escape_stray_quotes(text: Column) -> Column:
    """Quote and escape fields that contain stray quotes so that they are parsed literally."""

    def escape_token(token: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(token, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(
            token.contains('"') & ~token.rlike(rf"\A{_QUOTED}\z"), quoted
        ).otherwise(token)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(
                text, _build_delimiter_pattern(_FIELD_OR_SEPARATOR), 0
            ),
            escape_token,
        ),
        "",
    )


def _count_fields(line: Column) -> Column:
    unquoted_text = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED, "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted_text)
        - F.octet_length(F.replace(unquoted_text, "delimiter"))
        + 1
    )


def _split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, "delimiter"), _build_delimiter_pattern(f"({_FIELD})[,]"), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, _build_delimiter_pattern(r"\,"))
    )


def _unquote(field: Column) -> Column:
    inner = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), inner).otherwise(field)


def _value(field: Column) -> Column:
    """Return the unquoted text of a raw field, or null if it is empty."""
    return F.when(~field.isin("", '""'), _unquote(field))


def parse_fields(line: Column) -> Column:
    """Split a line produced by ``open_files`` into unquoted fields."""
    return F.transform(_split_raw_fields(line), _unquote)


def nullify_duplicate_names(header: Column) -> Column:
    """Replace duplicate header names with null, keeping the first occurrence."""
    return F.transform(
        header, lambda name, i: F.when(F.array_position(header, name) == i + 1, name)
    )


def open_files(files: DataFrame, delimiter: str | None = ",") -> DataFrame:
    """Replace ``file_bytes`` with ``delimiter``, ``header`` (null for an empty file), ``lines`` and ``fault``.

    ``fault`` is 'unreadable_file' (null bytes), 'not_utf8', 'bad_quoting' or null. With ``delimiter=None``, each
    file's delimiter is inferred as the most frequent of ``DELIMITERS`` in its header, and parsing is permissive:
    invalid UTF-8 falls back to Latin-1, and stray quotes are treated as literal characters.
    """
    if delimiter is not None and delimiter not in DELIMITERS:
        raise ValueError(f"The delimiter must be one of {DELIMITERS}.")
    content = _strip_bom(F.col("file_bytes"))
    text = F.col("_text")
    lines = F.col("lines")
    decoded_df = with_columns_computed_once(
        files, _utf8=F.try_validate_utf8(content.cast("string"))
    )
    if delimiter:
        decoded_df = decoded_df.withColumns(
            {"_text": F.col("_utf8"), "delimiter": F.lit(delimiter)}
        )
    else:
        decoded_df = with_columns_computed_once(
            decoded_df, _text=F.coalesce("_utf8", F.decode(content, "ISO-8859-1"))
        )
        decoded_df = decoded_df.withColumn("delimiter", _infer_delimiter(text))
    validated_df = with_columns_computed_once(
        decoded_df,
        _is_sound=~text.contains('"')
        | F.regexp_like(text, _build_delimiter_pattern(_WELL_QUOTED)),
    )
    error_reason = (
        F.when(F.col("file_bytes").isNull(), "unreadable_file")
        .when(F.col("_utf8").isNull(), "not_utf8")
        .when(~F.col("_is_sound"), "bad_quoting")
    )
    parsable_text = F.when(F.col("_is_sound"), text).otherwise(
        None if delimiter else _escape_stray_quotes(text)
    )
    split_df = with_columns_computed_once(
        validated_df,
        lines=F.regexp_extract_all(parsable_text, F.lit(_LINE), 0),
        fault=error_reason,
    )
    opened_df = with_columns_computed_once(
        split_df.drop("file_bytes", "_utf8", "_text", "_is_sound"),
        header=parse_fields(F.get(lines, 0)),
    )
    return opened_df.withColumn("lines", F.slice(lines, 2, F.array_size(lines)))


def explode_records(opened_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``open_files`` output into one row per record: 1-based ``record_no``, ``line`` and ``is_malformed``.

    A record is malformed if its field count differs from the header's. With ``keep_empty``, a file with no records
    produces one row of nulls.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    with_width_df = with_columns_computed_once(opened_df, _width=F.array_size("header"))
    records_df = with_width_df.select("*", explode("lines").alias("record_no", "line"))
    record_cols = {
        "record_no": F.col("record_no").cast("bigint") + 1,
        "is_malformed": _count_fields(F.col("line")) != F.col("_width"),
    }
    return records_df.withColumns(record_cols).drop("lines", "_width")


def cells(opened_df: DataFrame) -> DataFrame:
    """Return one row per field of each well-formed record: ``record_no``, ``position``, ``column_name``, ``value``.

    Empty fields are null. Record 0 is an all-null placeholder for the header, so that columns still appear when a
    file has no records.
    """
    blank_line = F.repeat("delimiter", F.array_size("header") - 1)
    padded_df = opened_df.withColumn("lines", F.concat(F.array(blank_line), "lines"))
    passthrough_cols = [
        name for name in opened_df.columns if name not in ("header", "lines", "fault")
    ]
    return (
        explode_records(
            padded_df.withColumn("_names", nullify_duplicate_names(F.col("header")))
        )
        .where("not is_malformed")
        .select(
            "*",
            F.posexplode(_split_raw_fields(F.col("line"))).alias("position", "_field"),
        )
        .select(
            *passthrough_cols,
            (F.col("record_no") - 1).alias("record_no"),
            "position",
            F.get("_names", "position").alias("column_name"),
            _value(F.col("_field")).alias("value"),
        )
        .dropna(subset="column_name")
    )


def parse_csv(
    files: DataFrame, schema: StructType, delimiter: str | None = ","
) -> DataFrame:
    """Parse CSV files into one row per record, with positional values or the rejected ``line`` and a ``reason``.

    Each unreadable file produces one error row. Missing columns, empty fields and values that fail to parse are null.
    """
    passthrough_cols = [name for name in files.columns if name != "file_bytes"]
    names = F.lit(schema.names).cast("array<string>")
    header_indices = F.transform(
        names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    records_df = explode_records(
        open_files(files, delimiter).withColumn("_places", header_indices),
        keep_empty=True,
    )

    def select_schema_values(fields: Column) -> Column:
        is_well_formed = F.array_size(fields) == F.array_size("header")
        return F.when(
            is_well_formed,
            F.transform("_places", lambda index: _value(F.get(fields, index))),
        )

    # Looping over the columns instead of generating code for each keeps the generated method small enough to compile.
    split_df = with_columns_computed_once(
        records_df, _texts=let(_split_raw_fields(F.col("line")), select_schema_values)
    )
    value_cols = (
        parse_as_type(F.get("_texts", i), field.dataType).alias(value_column(i))
        for i, field in enumerate(schema)
    )
    is_unparsed = F.col("_texts").isNull()
    reason = F.when(F.col("line").isNull(), F.col("fault")).when(
        is_unparsed, "malformed_record"
    )
    error_cols = F.when(is_unparsed, F.col("line")).alias("line"), reason.alias(
        "reason"
    )
    return split_df.where("line is not null or fault is not null").select(
        *passthrough_cols, "record_no", *value_cols, *error_cols
    )
