"""Map products to datasets. A product references dataset IDs in its own catalog, matched case-insensitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate
from shelfmark.functions.text import fold_case
from shelfmark.model import PRODUCT_KEY, OperatorResult

DATASET_JOIN_KEY = ["catalog_id", "dataset_key"]


def explode_product_links(products: DataFrame) -> DataFrame:
    """Return one row per product and ``dataset_key``, the lowercased ID of a dataset it references."""
    dataset_keys = F.array_distinct(
        F.transform(F.array_compact("dataset_ids"), fold_case)
    )
    return products.select(
        *PRODUCT_KEY, "product_no", F.explode(dataset_keys).alias("dataset_key")
    )


def with_dataset_key(df: DataFrame) -> DataFrame:
    """Add ``dataset_key``, the case-insensitive key for joining datasets to products."""
    return df.withColumn("dataset_key", fold_case("dataset_id"))


def filter_by_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows whose dataset belongs to any of the given products."""
    dataset_keys = explode_product_links(products).select(DATASET_JOIN_KEY).distinct()
    return join_aggregate(
        with_dataset_key(df), dataset_keys, DATASET_JOIN_KEY, "left_semi"
    ).drop("dataset_key")


def expand_products(products: DataFrame, datasets: DataFrame) -> OperatorResult:
    """Return one row per product and matching dataset in its catalog, plus the products with no matching datasets."""
    product_datasets = (
        explode_product_links(products)
        .join(with_dataset_key(datasets), DATASET_JOIN_KEY)
        .drop("dataset_key", "product_no")
    )
    unmatched = products.select(PRODUCT_KEY).join(
        product_datasets.select(PRODUCT_KEY).distinct(), PRODUCT_KEY, "left_anti"
    )
    return OperatorResult(
        product_datasets, unmatched.withColumn("reason", F.lit("no_datasets"))
    )


def with_products(datasets: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_id``, the first product that references each dataset (null if none does), and ``product_count``."""
    per_dataset = (
        explode_product_links(products)
        .groupBy(DATASET_JOIN_KEY)
        .agg(
            F.min_by("product_id", "product_no").alias("product_id"),
            F.count("*").alias("product_count"),
        )
    )
    joined = join_aggregate(with_dataset_key(datasets), per_dataset, DATASET_JOIN_KEY)
    return joined.fillna({"product_count": 0}).drop("dataset_key")
