"""Parse the platform's change feed: paginated JSON listing the distributions of each dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfmark.frames import first_per_key
from shelfmark.functions.checksums import extract_header_token
from shelfmark.functions.types import parse_as_type
from shelfmark.model import ADDRESS_KEY, DATASET
from shelfmark.sources.pages import PAGE_KEY, parse_pages

PAGE_SCHEMA = """
    lastModified string, checksum string,
    datasets array<struct<key: string, distributions: array<struct<key: string, values: array<string>>>>>"""

# Field indexes in an entry's ``values`` array.
_SIZE, _CHECKSUM, _MEMBER, _FORMAT = 1, 2, 5, 6

_MENTION_ORDER = [*PAGE_KEY, "position"]


def extract_feed_entries(pages: DataFrame) -> DataFrame:
    """Return entries (entry_no, key, values) from each dataset's first occurrence in its catalog; later ones are stale."""
    occurrences = (
        parse_pages(pages, PAGE_SCHEMA)
        .select(
            "catalog_id",
            *PAGE_KEY,
            F.posexplode("page.datasets").alias("position", "mention"),
        )
        .select(
            "catalog_id",
            F.col("mention.key").alias("dataset_id"),
            *_MENTION_ORDER,
            "mention.distributions",
        )
        .where(F.col("dataset_id").isNotNull())
    )
    return (
        first_per_key(occurrences, DATASET, *_MENTION_ORDER)
        .select(
            *DATASET,
            *_MENTION_ORDER,
            F.posexplode("distributions").alias("at", "entry"),
        )
        .select(
            *DATASET,
            *_MENTION_ORDER,
            (F.col("at") + 1).alias("entry_no"),
            "entry.key",
            "entry.values",
        )
    )


def extract_member_formats(pages: DataFrame) -> DataFrame:
    """Return the member ID and file format of each entry, dropping entries too short to include a format."""
    return (
        extract_feed_entries(pages)
        .where(F.array_size("values") > _FORMAT)
        .select(
            *DATASET,
            "entry_no",
            F.get("values", _MEMBER).alias("member_id"),
            F.get("values", _FORMAT).alias("file_format"),
        )
    )


def remote_state(pages: DataFrame) -> DataFrame:
    """Return the platform's ``size_bytes`` and ``token`` for each address, keeping the first entry per key."""
    key_parts = F.split("key", "/")
    entries = extract_feed_entries(pages).where(
        F.col("key").rlike(r"\A[^/]+/[^/]+/distribution\.[^/]+\z")
    )
    parsed_entries = entries.select(
        "catalog_id",
        key_parts[0].alias("dataset_id"),
        F.get(key_parts, 1).alias("member_id"),
        F.substr(F.get(key_parts, 2), F.lit(len("distribution.") + 1)).alias(
            "file_format"
        ),
        parse_as_type(F.get("values", _SIZE), LongType()).alias("size_bytes"),
        extract_header_token(F.get("values", _CHECKSUM)).alias("token"),
        F.struct(*_MENTION_ORDER, "entry_no").alias("place"),
    )
    return first_per_key(parsed_entries, ADDRESS_KEY, "place").drop("place")


def merge_pages(pages: DataFrame) -> DataFrame:
    """Merge each paginated listing into one row with all dataset keys in page order and the first page's scalar fields.

    Any unreadable page marks the whole listing unreadable. Arrays are concatenated only if present on the first page.
    """
    summary_schema = (
        "lastModified string, checksum string, datasets array<struct<key: string>>"
    )
    summaries = parse_pages(pages, summary_schema).select(
        *PAGE_KEY,
        "catalog_id",
        F.col("page").isNotNull().alias("is_readable"),
        "page.lastModified",
        "page.checksum",
        F.col("page.datasets.key").alias("keys"),
    )
    page_metadata = F.struct(
        "catalog_id",
        "lastModified",
        "checksum",
        F.col("keys").isNotNull().alias("has_list"),
    )
    page_dataset_keys = F.when(F.col("keys").isNotNull(), F.struct("page_no", "keys"))
    listings = (
        summaries.distinct()
        .groupBy("listing_id")
        .agg(
            F.count("*").cast("int").alias("page_count"),
            F.bool_and("is_readable").alias("is_readable"),
            F.min_by(page_metadata, "page_no").alias("first"),
            F.flatten(F.sort_array(F.collect_list(page_dataset_keys))["keys"]).alias(
                "keys"
            ),
        )
    )
    is_readable = F.col("is_readable")
    dataset_keys = F.when(F.col("first.has_list"), F.col("keys")).otherwise(F.array())
    return listings.select(
        "listing_id",
        "first.catalog_id",
        "page_count",
        F.when(~is_readable, "unreadable")
        .when(F.size(dataset_keys) == 0, "no_data")
        .otherwise("merged")
        .alias("outcome"),
        F.when(is_readable, F.col("first.lastModified")).alias("last_modified"),
        F.when(is_readable, F.col("first.checksum")).alias("checksum_text"),
        F.when(is_readable, dataset_keys).alias("dataset_keys"),
    )
