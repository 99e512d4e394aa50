"""Search catalog listings. Search terms are unanchored, case-insensitive regular expressions."""

from collections import Counter
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.arrow_tasks import match_in_blocks
from shelfmark.frames import limit_per_key, join_aggregate, union_all
from shelfmark.functions.text import fold_case
from shelfmark.model import DATASET, PRODUCT_KEY
from shelfmark.operators.products import filter_by_products
from shelfmark.sources.fields import FLAG, TEXT, given, parse_payload_fields
from shelfmark.workspace import materialize

SearchTerms = str | Sequence[str] | None

DATASET_KEY_COLUMNS = [
    *DATASET,
    "title",
    "container_type",
    "region",
    "category",
    "coverage_start_date",
    "coverage_end_date",
    "description",
    "status",
    "dataset_type",
]
PRODUCT_KEY_COLUMNS = [
    *PRODUCT_KEY,
    "title",
    "region",
    "category",
    "status",
    "description",
]


def _matches_terms(terms: SearchTerms, *columns: str) -> Column:
    if not terms:
        return F.lit(True)
    pattern = "(?i)" + (terms if isinstance(terms, str) else "|".join(terms))
    is_match = F.lit(False)
    for column in columns:
        is_match |= F.col(column).rlike(pattern)
    return is_match


def _select_output_columns(
    listing: DataFrame, key_columns: list[str], all_columns: bool
) -> DataFrame:
    text_columns = {
        "region": F.array_join("regions", ", "),
        "category": F.array_join("categories", ", "),
    }
    formatted = listing.withColumns(text_columns).drop("regions", "categories")
    return formatted if all_columns else formatted.select(key_columns)


def search_products(
    products: DataFrame,
    contains: SearchTerms = None,
    id_only: bool = False,
    limit: int | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Return the first ``limit`` products per catalog whose identifier or description matches a search term."""
    matches = products.where(
        _matches_terms(contains, "product_id", *([] if id_only else ["description"]))
    )
    return _select_output_columns(
        limit_per_key(matches, ["catalog_id"], "product_no", limit),
        PRODUCT_KEY_COLUMNS,
        all_columns,
    )


def search_datasets(
    datasets: DataFrame,
    contains: SearchTerms = None,
    id_only: bool = False,
    products: DataFrame | None = None,
    limit: int | None = None,
    status: str | None = None,
    dataset_type: str | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Filter datasets by terms and ``products``, apply the per-catalog limit, and only then filter by status and type.

    If ``contains`` is a string that exactly matches a dataset ID, that dataset is the only result for its catalog.
    """
    matches = datasets.where(
        _matches_terms(contains, "dataset_id", *([] if id_only else ["description"]))
    )
    if products is not None:
        matches = filter_by_products(matches, products)
    matches = limit_per_key(matches, ["catalog_id"], "dataset_no", limit)
    for name, value in (("status", status), ("dataset_type", dataset_type)):
        if value is not None:
            matches = matches.where(F.col(name) == value)
    if isinstance(contains, str):
        exact = datasets.where(F.col("dataset_id") == contains)
        matches = union_all(
            [exact, matches.join(exact.select("catalog_id"), "catalog_id", "left_anti")]
        )
    return _select_output_columns(matches, DATASET_KEY_COLUMNS, all_columns)


def search_mapping(
    products: DataFrame,
    dataset_terms: SearchTerms = None,
    product_terms: SearchTerms = None,
) -> DataFrame:
    """Return the product-to-dataset mapping entries that match both the dataset and product terms."""
    return (
        products.where(_matches_terms(product_terms, "product_id"))
        .select(
            *PRODUCT_KEY, F.posexplode("dataset_ids").alias("entry_no", "dataset_id")
        )
        .where(
            F.col("dataset_id").isNotNull()
            & _matches_terms(dataset_terms, "dataset_id")
        )
        .withColumn("entry_no", F.col("entry_no") + 1)
    )


def run_batch_search(
    requests: DataFrame, datasets: DataFrame, limit: int, rows_per_block: int = 100_000
) -> DataFrame:
    """Run a batch of search requests whose ``contains`` field holds literal terms separated by '|'.

    To avoid a cross join of searches and datasets, the distinct terms are compiled into Aho-Corasick automata that scan
    each text once. Only the first ``limit`` matches per term are kept, as they include every search's first matches.
    """
    fields = parse_payload_fields(
        requests, {"contains": TEXT, "id_contains": FLAG, "status": TEXT}
    )
    searches = fields.where(given("contains") != "").select(
        "request_id",
        "catalog_id",
        given("contains").alias("text"),
        given("id_contains", False).alias("id_only"),
        given("status").alias("wanted_status"),
    )
    id_lookup = datasets.select(
        "catalog_id", F.col("dataset_id").alias("text"), "dataset_no"
    )
    searches = materialize(searches.join(id_lookup, ["catalog_id", "text"], "left"))
    is_exact = F.col("dataset_no").isNotNull()
    term_searches = searches.where(~is_exact).drop("dataset_no")

    search_key = ["catalog_id", "id_only", "text"]
    term_key = ["catalog_id", "id_only", "term"]
    search_terms = (
        term_searches.select(search_key)
        .distinct()
        .withColumn("term", F.explode(F.split(fold_case("text"), r"\|")))
    )
    occurrences = match_in_blocks(
        search_terms.select("catalog_id", "term").distinct(),
        datasets.select("catalog_id", "dataset_no", "dataset_id", "description"),
        ["catalog_id"],
        lambda terms, texts: _find_first_matches(terms, texts, limit),
        "catalog_id string, id_only boolean, term string, dataset_no bigint",
        rows_per_block,
    )
    term_matches = limit_per_key(occurrences, term_key, "dataset_no", limit)
    matches = (
        join_aggregate(search_terms, term_matches, term_key, "inner")
        .select(*search_key, "dataset_no")
        .distinct()
    )
    search_matches = limit_per_key(matches, search_key, "dataset_no", limit)

    results = [
        searches.where(is_exact).withColumn("is_exact", F.lit(True)),
        join_aggregate(term_searches, search_matches, search_key, "inner").withColumn(
            "is_exact", F.lit(False)
        ),
    ]
    return (
        union_all(results)
        .join(
            datasets.select("dataset_no", "dataset_id", "title", "status"), "dataset_no"
        )
        .where("is_exact or wanted_status is null or status = wanted_status")
        .select("request_id", "dataset_id", "is_exact", "title", "status")
    )


def _find_first_matches(terms: pa.Table, datasets: pa.Table, limit: int) -> pa.Table:
    """Return each term's first ``limit`` matches in the block, both by ID only and by ID or description."""
    automaton = ahocorasick.Automaton()
    match_all_terms = set()
    for term in terms["term"].to_pylist():
        if term:
            automaton.add_word(term, term)
        else:
            match_all_terms.add(term)
    automaton.make_automaton()

    def find_terms(text: str | None) -> set[str]:
        if not (text and len(automaton)):
            return set()
        return {term for _, term in automaton.iter(text.encode().lower().decode())}

    datasets = datasets.sort_by("dataset_no")
    texts = zip(datasets["dataset_id"].to_pylist(), datasets["description"].to_pylist())
    match_counts = Counter()
    row_indices = []
    id_only_flags = []
    matched_terms = []
    for row_index, (identifier, description) in enumerate(texts):
        id_terms = find_terms(identifier) | match_all_terms
        for id_only, row_terms in (
            (True, id_terms),
            (False, id_terms | find_terms(description)),
        ):
            for term in row_terms:
                if match_counts[id_only, term] < limit:
                    match_counts[id_only, term] += 1
                    row_indices.append(row_index)
                    id_only_flags.append(id_only)
                    matched_terms.append(term)
    matches = datasets.select(["catalog_id", "dataset_no"]).take(
        pa.array(row_indices, pa.int64())
    )
    return matches.append_column("id_only", pa.array(id_only_flags)).append_column(
        "term", pa.array(matched_terms)
    )
