"""Operators for JSON documents with no predefined schema."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.arrow_tasks import flat_map_rows
from shelfmark.frames import with_columns_computed_once
from shelfmark.functions.json_values import parse_object
from shelfmark.functions.text import camel_case, snake_case, strip


class _RawNumber(str):
    """A JSON number kept as its source text, because a float could lose precision or overflow."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value.")


def _to_compact_json(value: object) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_to_compact_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(child)}"
                for key, child in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _iter_leaves(text: str | None) -> Iterator[tuple[list[str], str | None]]:
    try:
        document = json.loads(
            text or "",
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=_reject_constant,
        )
        stack = [([], document)] if isinstance(document, dict) else []
        while stack:
            parent_path, obj = stack.pop()
            for key, value in obj.items():
                path = [*parent_path, _replace_lone_surrogates(key)]
                if isinstance(value, dict):
                    stack.append((path, value))
                elif value is None:
                    yield path, None
                else:
                    yield path, _replace_lone_surrogates(
                        value if isinstance(value, str) else _to_compact_json(value)
                    )
    except (ValueError, RecursionError):
        return


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with '?', as Spark does. JSON can escape them, but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def flatten_json(documents: DataFrame, column: str = "payload") -> DataFrame:
    """Flatten JSON objects to one row per leaf, with ``keys`` from the root, dotted ``field_path`` and ``field_value``.

    Arrays are treated as leaves and serialized as compact JSON, and numbers keep their source text. The traversal runs
    in Python because Spark's JSON functions can neither recurse nor preserve number formatting.
    """
    leaves = flat_map_rows(
        documents, [column], _iter_leaves, "keys array<string>, field_value string"
    )
    return leaves.withColumn("field_path", F.array_join("keys", "."))


def detect_field_name_styles(
    documents: DataFrame, column: str = "payload"
) -> DataFrame:
    """Replace the JSON column with ``is_object`` and the names of its non-blank fields in snake case and camel case."""
    fields = F.map_entries(parse_object(F.col(column), "map<string, string>"))
    non_blank_fields = F.filter(fields, lambda field: strip(field["value"]) != "")
    with_names = with_columns_computed_once(
        documents, snake_names=F.transform(non_blank_fields["key"], snake_case)
    )
    return with_names.select(
        *(name for name in documents.columns if name != column),
        F.col("snake_names").isNotNull().alias("is_object"),
        "snake_names",
        F.transform("snake_names", camel_case).alias("camel_names"),
    )
