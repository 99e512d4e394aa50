"""Read catalog API requests from the requests table or from the rows of a CSV sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import column_named
from shelfmark.sources.fields import FIELD_ALIASES, squash

# Spreadsheets export integers as 5.0. Fields with these suffixes hold IDs or indexes, so 5.0 is normalised to 5.
_ID_OR_INDEX_FIELDS = ("identifier", "id", "nodename", "index", "rowno")

# Maps the headers of an exported attribute sheet to field names.
_EXPORTED_HEADERS = {
    "attribute_id": "identifier",
    "attribute_index": "index",
    "source_name": "source",
}


def select_calls(requests: DataFrame, *verbs: str, **filters: str) -> DataFrame:
    """Filter requests by verb and column values, and deduplicate retries."""
    filtered = requests.where(F.col("verb").isin(*verbs))
    for name, value in filters.items():
        filtered = filtered.where(F.col(name) == value)
    return filtered.drop("requested_at").distinct()


def read_sheet(
    spark: SparkSession,
    path: str,
    catalog_id: str,
    verb: str = "create",
    parent_id: str | None = None,
    id_column: str | None = None,
    json_fields: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV sheet as one request per row, in sheet order, with non-empty cells as payload fields.

    ``parent_id`` is the dataset or report that the rows belong to; ``id_column`` holds their ``entity_id``. Columns
    in ``json_fields`` contain JSON-encoded nested values.
    """
    sheet = _read_raw_sheet(spark, path)
    json_columns = [
        name for name in sheet.columns if squash(name) in map(squash, json_fields)
    ]
    return sheet.withColumns(
        {name: F.try_parse_json(column_named(name)) for name in json_columns}
    ).select(
        (F.monotonically_increasing_id() + 1).alias("request_id"),
        F.lit(catalog_id).alias("catalog_id"),
        F.lit(verb).alias("verb"),
        F.lit(parent_id).cast("string").alias("parent_id"),
        (
            _strip_zero_fraction(column_named(id_column))
            if id_column
            else F.lit(None).cast("string")
        ).alias("entity_id"),
        _build_payload(),
    )


def read_attribute_sheet(
    spark: SparkSession, path: str, catalog_id: str, dataset_id: str | None = None
) -> DataFrame:
    """Read attribute sheets as create requests, using the row number within each dataset as ``request_id``.

    Exported sheets include catalog_id, dataset_id and row_no columns. If missing, catalog_id and dataset_id default to
    the arguments, and row_no and index are derived from the row position.
    """
    sheet = _read_raw_sheet(
        spark, path, verbatim=("catalog_id", "dataset_id", "attribute_id")
    )
    sheet = sheet.withColumnsRenamed(_EXPORTED_HEADERS)
    position = F.monotonically_increasing_id()
    headers = set(map(squash, sheet.columns))
    defaults = {
        "catalog_id": catalog_id,
        "dataset_id": dataset_id,
        "row_no": position + 1,
        "index": position,
    }
    missing = {
        name: F.lit(value).cast("string")
        for name, value in defaults.items()
        if squash(name) not in headers
    }
    return sheet.withColumns(missing).select(
        # Manually added rows without a row number sort after the numbered ones.
        F.coalesce(F.col("row_no").try_cast("bigint"), position + 2**31).alias(
            "request_id"
        ),
        "catalog_id",
        F.lit("create").alias("verb"),
        F.col("dataset_id").alias("parent_id"),
        F.lit(None).cast("string").alias("entity_id"),
        _build_payload(),
    )


def _read_raw_sheet(
    spark: SparkSession, path: str, verbatim: Sequence[str] = ()
) -> DataFrame:
    """Read all cells as strings, or null if empty. Cells may contain line breaks, so each file is read by one task."""
    sheet = spark.read.csv(path, header=True, multiLine=True, escape='"')
    aliases = {squash(alias): squash(name) for alias, name in FIELD_ALIASES.items()}

    def clean_column(header: str) -> Column:
        text = F.nullif(column_named(header), F.lit(""))
        field = aliases.get(squash(header), squash(header))
        is_id_or_index = header not in verbatim and field.endswith(_ID_OR_INDEX_FIELDS)
        return (_strip_zero_fraction(text) if is_id_or_index else text).alias(header)

    return sheet.select(*map(clean_column, sheet.columns))


def _strip_zero_fraction(text: Column) -> Column:
    return F.regexp_replace(text, r"\A(-?\d+)\.0+\z", "$1")


def _build_payload() -> Column:
    return F.to_json(F.struct("*"), {"ignoreNullFields": "true"}).alias("payload")
