"""Parse JSON Lines files stored in a ``file_bytes`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.frames import with_columns_computed_once
from shelfmark.functions.columns import let
from shelfmark.functions.json_values import parse_object, try_cast_variant
from shelfmark.model import value_column


def _split_utf8_lines(content: Column) -> Column:
    """Split a file into lines, with null for invalid UTF-8 lines. A Latin-1 round trip preserves such files' bytes."""
    text = content.cast("string")
    raw_lines = F.split(F.decode(content, "ISO-8859-1"), "\n")
    validated_lines = F.transform(
        raw_lines,
        lambda line: F.try_validate_utf8(F.encode(line, "ISO-8859-1").cast("string")),
    )
    return F.when(F.is_valid_utf8(text), F.split(text, "\n")).otherwise(validated_lines)


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_bytes`` into one row per non-empty ``line``, with a 1-based ``line_no`` that counts all lines.

    A file with null ``file_bytes`` produces one row of nulls.
    """
    lines_df = files.select(
        "*",
        F.posexplode_outer(_split_utf8_lines(F.col("file_bytes"))).alias(
            "line_no", "line"
        ),
    )
    non_empty_df = lines_df.where("not line <=> ''").drop("file_bytes")
    return non_empty_df.withColumn("line_no", F.col("line_no").cast("bigint") + 1)


def cells(files: DataFrame) -> DataFrame:
    """Return one row per field of each JSON object: ``position``, ``column_name`` and ``value`` (variant or null)."""
    fields = F.posexplode(parse_object(F.col("line"), "map<string, variant>")).alias(
        "position", "column_name", "value"
    )
    value = F.when(~F.is_variant_null("value"), F.col("value"))
    return (
        _explode_lines(files)
        .select("*", fields)
        .withColumn("value", value)
        .drop("line")
    )


def parse_json_lines(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-empty line into its ``line_no`` and positional values, or the rejected ``line`` and a ``reason``.

    A missing key or a value of the wrong JSON kind nulls only that column. For duplicate keys, the last value is used.
    """
    passthrough_cols = [name for name in files.columns if name != "file_bytes"]
    line = F.col("line")
    parsed = F.col("_found")

    def select_schema_values(json_object: Column) -> Column:
        keys = F.reverse(F.map_keys(json_object))
        values = F.reverse(F.map_values(json_object))
        names = F.lit(schema.names).cast("array<string>")
        selected_values = F.transform(
            names,
            lambda name: F.get(values, F.array_position(keys, name).cast("int") - 1),
        )
        return F.when(json_object.isNotNull(), selected_values)

    objects_df = with_columns_computed_once(
        _explode_lines(files),
        _found=let(parse_object(line, "map<string, variant>"), select_schema_values),
    )
    value_cols = (
        try_cast_variant(F.get(parsed, i), field.dataType).alias(value_column(i))
        for i, field in enumerate(schema)
    )
    reason = F.when(F.col("line_no").isNull(), "unreadable_file").when(
        parsed.isNull(), "no_json_object"
    )
    error_cols = F.when(parsed.isNull(), line).alias("line"), reason.alias("reason")
    return objects_df.select(*passthrough_cols, "line_no", *value_cols, *error_cols)
