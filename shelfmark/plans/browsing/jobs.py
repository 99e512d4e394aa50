"""Jobs that search, summarise and export catalog listings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.catalog import Catalog
from shelfmark.frames import union_all
from shelfmark.model import ATTRIBUTE_KEY, DATASET, PRODUCT_KEY
from shelfmark.operators import listings, products, search
from shelfmark.operators.registry import payloads
from shelfmark.operators.search import SearchTerms
from shelfmark.sinks.tables import Output


def search_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    contains: SearchTerms = ("bond", "curve", "spreads?"),
    limit: int | None = 50,
    status: str | None = "Subscribed",
    dataset_type: str | None = "Source",
) -> DataFrame:
    """Search datasets of active products, take the first ``limit`` matches per catalog, then filter by status and type."""
    datasets, products_df = Catalog(spark, data_dir).tables("datasets", "products")
    return search.search_datasets(
        datasets,
        contains,
        products=products_df.where("is_active"),
        limit=limit,
        status=status,
        dataset_type=dataset_type,
    )


def answer_dataset_searches(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Return the first ``limit`` matches per search request. An exact identifier overrides the request's other arguments."""
    catalog = Catalog(spark, data_dir)
    return search.run_batch_search(
        catalog.calls("dataset", "search"), catalog.table("datasets"), limit
    )


def search_products(
    spark: SparkSession,
    data_dir: str,
    *,
    contains: SearchTerms = ("bond", "credit", "freight"),
    limit: int | None = 25,
) -> DataFrame:
    """Return the first matching products per catalog in both search modes: identifier only, and identifier or description."""
    products_df = Catalog(spark, data_dir).table("products")
    return union_all(
        search.search_products(products_df, contains, id_only, limit).select(
            F.lit(id_only).alias("id_only"), "*"
        )
        for id_only in (True, False)
    )


def search_product_mapping(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset_terms: SearchTerms = ("prices", "curve", "quotes"),
    product_terms: SearchTerms = ("suite", "pack"),
) -> DataFrame:
    """Return the product-to-dataset mappings that match both the dataset and product search terms."""
    return search.search_mapping(
        Catalog(spark, data_dir).table("products"), dataset_terms, product_terms
    )


def expand_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand each product into one row per dataset, and report products with no datasets."""
    product_datasets, empty_products = products.expand_products(
        *Catalog(spark, data_dir).tables("products", "datasets")
    )
    Output(spark, output_dir).save(empty_products=empty_products)
    return product_datasets.select(*PRODUCT_KEY, "dataset_id", "title", "status")


def dataset_first_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each dataset to the first product that lists it."""
    enriched_datasets = products.with_products(
        *Catalog(spark, data_dir).tables("datasets", "products")
    )
    return enriched_datasets.select(*DATASET, "product_id")


def list_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalogs with their product, dataset, subscription, member and file counts."""
    table_names = ("products", "datasets", "series_members", "distribution_files")
    return listings.list_catalogs(*Catalog(spark, data_dir).tables(*table_names))


def list_dataset_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List members with their timestamp, validity and available formats, flagging the latest per dataset."""
    return listings.list_members(
        *Catalog(spark, data_dir).tables("series_members", "distribution_files")
    )


def list_distribution_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distributions and files of each listed member."""
    return listings.list_distributions(
        *Catalog(spark, data_dir).tables("series_members", "distribution_files")
    )


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each dataset's products, attributes, members, time coverage and stored files."""
    table_names = (
        "datasets",
        "products",
        "dataset_attributes",
        "series_members",
        "distribution_files",
    )
    return listings.build_inventory(*Catalog(spark, data_dir).tables(*table_names))


def _export_json_lines(
    df: DataFrame, key: list[str], field_mapping: Mapping[str, str], path: str
) -> DataFrame:
    payloads_df = payloads.to_payloads(df, key, field_mapping)
    payloads_df.select("catalog_id", "payload").write.partitionBy("catalog_id").text(
        path
    )
    return payloads_df


def export_dataset_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export datasets as JSON Lines using the platform's field names, omitting null fields."""
    path = Output(spark, output_dir).new_path("dataset_payloads")
    return _export_json_lines(
        Catalog(spark, data_dir).table("datasets"),
        DATASET,
        payloads.DATASET_FIELD_MAPPING,
        path,
    )


def export_product_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export products and their dataset lists as JSON Lines, one create request payload per product."""
    path = Output(spark, output_dir).new_path("product_payloads")
    return _export_json_lines(
        Catalog(spark, data_dir).table("products"),
        PRODUCT_KEY,
        payloads.PRODUCT_FIELD_MAPPING,
        path,
    )


def export_attribute_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON create request payload for each declared attribute, along with its dataset key."""
    attributes = Catalog(spark, data_dir).table("dataset_attributes")
    payloads_df = payloads.to_payloads(
        attributes, ATTRIBUTE_KEY, payloads.ATTRIBUTE_FIELD_MAPPING
    )
    return Output(spark, output_dir).table("attribute_payloads").write(payloads_df)
