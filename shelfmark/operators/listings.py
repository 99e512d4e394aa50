"""List and summarize catalogs, datasets, members and distributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate, union_all
from shelfmark.functions.dates import LATEST, parse_timestamp
from shelfmark.model import ADDRESS_KEY, DATASET, MEMBER_KEY
from shelfmark.operators.members import select_members
from shelfmark.operators.products import with_products
from shelfmark.operators.reading import subscribed


def _file_aggregates() -> list[Column]:
    return [F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")]


def _with_file_size(files: DataFrame) -> DataFrame:
    return files.withColumn("size_bytes", F.length("file_bytes")).drop("file_bytes")


def list_catalogs(
    products: DataFrame, datasets: DataFrame, members: DataFrame, files: DataFrame
) -> DataFrame:
    """List every catalog found in any input, with its product, dataset, subscription, member and file counts."""
    tables_by_metric = {
        "product_count": products,
        "dataset_count": datasets,
        "subscribed_count": subscribed(datasets),
        "member_count": members.select(MEMBER_KEY).distinct(),
        "file_count": files,
    }
    indicators = union_all(
        table.select("catalog_id", F.lit(1).alias(name))
        for name, table in tables_by_metric.items()
    )
    return indicators.groupBy("catalog_id").agg(
        *(F.count(name).alias(name) for name in tables_by_metric)
    )


def list_members(members: DataFrame, files: DataFrame) -> DataFrame:
    """List distinct members with their timestamp, available formats and an ``is_latest`` flag."""
    formats = files.groupBy(MEMBER_KEY).agg(
        F.collect_set("file_format").alias("file_formats")
    )
    latest = select_members(members, LATEST).withColumnRenamed("member_id", "latest_id")
    return join_aggregate(
        members.distinct().join(formats, MEMBER_KEY, "left"), latest, DATASET
    ).select(
        *MEMBER_KEY,
        parse_timestamp("member_id").alias("member_time"),
        "created_date",
        "from_date",
        "to_date",
        F.sort_array(F.coalesce("file_formats", F.array())).alias("file_formats"),
        (F.col("member_id") == F.col("latest_id")).alias("is_latest"),
    )


def list_distributions(members: DataFrame, files: DataFrame) -> DataFrame:
    """List the distributions of the given members, with their file names, file count and total size."""
    file_names = F.sort_array(F.collect_list(F.struct("file_id", "file_name")))[
        "file_name"
    ]
    distributions = (
        _with_file_size(files)
        .groupBy(ADDRESS_KEY)
        .agg(file_names.alias("file_names"), *_file_aggregates())
    )
    # Use an inner join: a semi join would be pushed below the aggregate and shuffle the file contents.
    return distributions.join(members.select(MEMBER_KEY).distinct(), MEMBER_KEY)


def build_inventory(
    datasets: DataFrame,
    products: DataFrame,
    attributes: DataFrame,
    members: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Return each dataset's product, attribute, member and file counts, total bytes and member time range."""
    member_times = (
        members.select(MEMBER_KEY)
        .distinct()
        .withColumn("time", parse_timestamp("member_id"))
    )
    summaries = [
        attributes.groupBy(DATASET).agg(F.count("*").alias("attribute_count")),
        member_times.groupBy(DATASET).agg(
            F.count("*").alias("member_count"),
            F.min("time").alias("first_member_time"),
            F.max("time").alias("last_member_time"),
        ),
        _with_file_size(files).groupBy(DATASET).agg(*_file_aggregates()),
    ]
    inventory = with_products(datasets.select(DATASET), products).drop("product_id")
    for summary in summaries:
        inventory = inventory.join(summary, DATASET, "left")
    return inventory.fillna(0)
