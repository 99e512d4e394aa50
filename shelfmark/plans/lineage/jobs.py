"""Jobs that build and traverse lineage graphs."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.catalog import Catalog
from shelfmark.model import ATTRIBUTE_KEY, DATASET, OperatorResult
from shelfmark.operators import lineage
from shelfmark.operators.integrity import verify
from shelfmark.sinks.tables import Output


def _load_lineage_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).table("lineage_requests")


def build_dataset_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a table of distinct edges from dataset link requests, and quarantine incomplete edges."""
    links, rejected = lineage.extract_dataset_links(
        _load_lineage_requests(spark, data_dir)
    )
    return Output(spark, output_dir).save_result(
        "dataset_edges", OperatorResult(lineage.dataset_edges(links), rejected)
    )


def maintain_attribute_dependencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply attribute link and unlink requests in order, and return the current column-level lineage."""
    result = lineage.attribute_dependencies(_load_lineage_requests(spark, data_dir))
    node_exprs = (
        f"{node}.{field} as {node}_{field}"
        for node in ("source", "target")
        for field in lineage.NODE_FIELDS
    )
    return (
        Output(spark, output_dir)
        .save_result("attribute_dependencies", result)
        .selectExpr(*node_exprs, "last_request_id")
    )


def maintain_attribute_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply business term link, update and unlink requests in order, and return the current mappings."""
    result = lineage.attribute_terms(_load_lineage_requests(spark, data_dir))
    term_mappings = Output(spark, output_dir).save_result("attribute_terms", result)
    columns = [
        "entity_type",
        "entity_id",
        "attribute_id",
        "data_space",
        "term_id",
        "is_kde",
    ]
    return term_mappings.select("node.*", "term_id", "is_kde").toDF(*columns)


def set_catalog_attribute_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the distinct edges between catalog attributes. A request with an incomplete source or target is rejected entirely."""
    result = lineage.catalog_attribute_edges(
        Catalog(spark, data_dir).calls("catalog_attribute", "set_lineage")
    )
    return Output(spark, output_dir).save_result("catalog_attribute_edges", result)


def dataset_lineage_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's direct upstream and downstream datasets with their titles, masking restricted datasets."""
    requests, datasets = Catalog(spark, data_dir).tables("lineage_requests", "datasets")
    return lineage.get_direct_lineage(
        lineage.extract_dataset_links(requests).rows, datasets
    )


def attribute_sources_and_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the direct sources and business terms of each declared attribute."""
    requests, attributes = Catalog(spark, data_dir).tables(
        "lineage_requests", "dataset_attributes"
    )
    dependencies = lineage.attribute_dependencies(requests).rows
    terms = lineage.attribute_terms(requests).rows
    enriched_attributes = lineage.with_sources_and_terms(
        lineage.get_attribute_nodes(attributes), dependencies, terms
    )
    return enriched_attributes.select(
        *ATTRIBUTE_KEY, "source_attributes", "term_ids", "key_term_ids"
    )


def report_element_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per direct source or business term of each report element."""
    requests = _load_lineage_requests(spark, data_dir)
    dependencies = lineage.attribute_dependencies(requests).rows
    terms = lineage.attribute_terms(requests).rows
    links = lineage.get_source_and_term_links(dependencies, terms, "report").drop(
        "data_space"
    )
    return links.withColumnsRenamed(
        {"entity_id": "report_id", "attribute_id": "element_id"}
    )


def upstream_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of upstream dataset lineage, with the distance to each source."""
    return lineage.compute_upstream_closure(
        lineage.extract_dataset_links(_load_lineage_requests(spark, data_dir)).rows
    )


def corrupt_file_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets with a file that fails verification and their downstream datasets, each with its nearest root cause."""
    files, datasets, requests = Catalog(spark, data_dir).tables(
        "distribution_files", "datasets", "lineage_requests"
    )
    corrupt_datasets = verify(files, datasets).where("not passed").select(DATASET)
    return lineage.compute_downstream_impact(
        corrupt_datasets, lineage.extract_dataset_links(requests).rows
    )


def trace_report_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each report element upstream through column-level lineage to its origin attributes."""
    traces = lineage.trace_to_origins(
        lineage.attribute_dependencies(_load_lineage_requests(spark, data_dir)).rows,
        "report",
    )
    origin_exprs = (
        f"origin.{field} as origin_{field}"
        for field in ("type", "space", "entity", "attribute")
    )
    return traces.selectExpr(
        "start.entity as report_id",
        "start.attribute as element_id",
        *origin_exprs,
        "hops",
    )
