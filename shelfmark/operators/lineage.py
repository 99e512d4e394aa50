"""Build and query dataset lineage, attribute lineage and business term mappings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import (
    last_per_key,
    join_aggregate,
    union_all,
    with_columns_computed_once,
)
from shelfmark.functions.columns import let
from shelfmark.functions.json_values import ARRAY, OBJECT
from shelfmark.functions.text import fold_case, is_empty
from shelfmark.model import ATTRIBUTE_KEY, DATASET, OperatorResult
from shelfmark.operators.graph import breadth_first_search
from shelfmark.sources.fields import (
    APPLICATION,
    TEXT,
    FieldType,
    elements,
    given,
    nested_field,
    parse_payload_fields,
    unreadable,
)
from shelfmark.workspace import materialize

RESTRICTED = "Restricted"
RESTRICTED_PLACEHOLDER = "Access Restricted"

NODE_FIELDS = ["type", "entity", "attribute", "space"]


def _filter_requests(requests: DataFrame, link_kind: str, *verbs: str) -> DataFrame:
    """Filter requests by link kind and verb. Retries are kept, as duplicates do not affect downstream aggregates."""
    return requests.where(
        (F.col("link_kind") == link_kind) & F.col("verb").isin(*verbs)
    )


def _split_rejected(validated: DataFrame, *report_columns: str) -> OperatorResult:
    is_rejected = F.col("reason").isNotNull()
    return OperatorResult(
        validated.where(~is_rejected),
        validated.where(is_rejected).select(*report_columns, "reason").distinct(),
    )


def _parse_dataset_node(node: Column) -> Column:
    catalog = node["data_space"]
    dataset = node["entity_id"]
    is_complete = catalog.isNotNull() & dataset.isNotNull()
    return F.when(
        is_complete, F.struct(catalog.alias("catalog_id"), dataset.alias("dataset_id"))
    )


def _parse_attribute_node(node: Column) -> Column:
    """Return the node with a lowercase type, or null if incomplete. Only dataset nodes keep, and require, a space."""
    entity = node["entity_id"]
    attribute = node["attribute_id"]
    space = node["data_space"]

    def build_node(entity_type: Column) -> Column:
        is_dataset = entity_type == "dataset"
        is_valid = (
            entity_type.isNotNull()
            & entity.isNotNull()
            & attribute.isNotNull()
            & ~(is_dataset & is_empty(space))
        )
        fields = zip(
            [entity_type, entity, attribute, F.when(is_dataset, space)], NODE_FIELDS
        )
        return F.when(
            is_valid, F.struct(*(field.alias(name) for field, name in fields))
        )

    return let(fold_case(node["entity_type"]), build_node)


def extract_dataset_links(requests: DataFrame) -> OperatorResult:
    """Extract every occurrence of a dataset edge (request_id, position, source, target), rejecting incomplete ones."""
    raw_links = _filter_requests(requests, "dataset", "link").select(
        "request_id",
        "target_node",
        F.posexplode("source_nodes").alias("position", "source_node"),
    )
    links = raw_links.withColumns(
        {
            endpoint: _parse_dataset_node(F.col(f"{endpoint}_node"))
            for endpoint in ("source", "target")
        }
    )
    reason = F.when(F.col("target").isNull(), "incomplete_target").when(
        F.col("source").isNull(), "incomplete_source"
    )
    accepted, rejected = _split_rejected(
        links.withColumn("reason", reason), *raw_links.columns
    )
    return OperatorResult(
        accepted.select("request_id", "position", "source", "target"), rejected
    )


def dataset_edges(links: DataFrame) -> DataFrame:
    """Deduplicate the edges from ``extract_dataset_links``, keeping the first request id for each."""
    edges = links.groupBy("source", "target").agg(
        F.min("request_id").alias("first_request_id")
    )
    endpoint_columns = [
        f"{endpoint}.{field}_id as {endpoint}_{field}"
        for endpoint in ("source", "target")
        for field in ("catalog", "dataset")
    ]
    return edges.selectExpr(*endpoint_columns, "first_request_id")


def get_direct_lineage(links: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return each dataset's direct upstream and downstream neighbours with their titles.

    The latest link between two datasets determines their relation. Restricted neighbours are fully masked;
    neighbours missing from the catalog have only their title masked.
    """

    def select_neighbours(
        dataset_col: str, neighbour_col: str, relation: str
    ) -> DataFrame:
        return links.select(
            f"{dataset_col}.*",
            F.col(f"{neighbour_col}.dataset_id").alias("neighbour_dataset"),
            F.col(f"{neighbour_col}.catalog_id").alias("neighbour_catalog"),
            F.lit(relation).alias("relation"),
            "request_id",
            "position",
        )

    bidirectional_links = union_all(
        [
            select_neighbours("target", "source", "source"),
            select_neighbours("source", "target", "produced"),
        ]
    )
    self_link_tiebreaker = F.col("relation") == "produced"
    latest_links = last_per_key(
        bidirectional_links,
        [*DATASET, "neighbour_dataset"],
        "request_id",
        "position",
        self_link_tiebreaker,
    )
    neighbour_metadata = datasets.selectExpr(
        "catalog_id as neighbour_catalog",
        "dataset_id as neighbour_dataset",
        "title",
        "status",
        "true as is_listed",
    )
    neighbour_columns = {
        "neighbour_dataset": F.col("neighbour_dataset"),
        "neighbour_catalog": F.col("neighbour_catalog"),
        "neighbour_title": F.when(F.col("is_listed"), F.col("title")).otherwise(
            RESTRICTED_PLACEHOLDER
        ),
    }
    masked_columns = (
        F.when(F.col("status") == RESTRICTED, RESTRICTED_PLACEHOLDER)
        .otherwise(value)
        .alias(name)
        for name, value in neighbour_columns.items()
    )
    return (
        latest_links.join(datasets.select(DATASET), DATASET, "left_semi")
        .join(neighbour_metadata, ["neighbour_catalog", "neighbour_dataset"], "left")
        .select(*DATASET, "relation", *masked_columns)
    )


def compute_upstream_closure(links: DataFrame) -> DataFrame:
    """Return each dataset's direct and transitive upstream datasets, with the shortest path length from each."""
    start_nodes = links.selectExpr("source as origin", "source as node")
    reachable = breadth_first_search(start_nodes, links, ["origin", "node"]).where(
        "hops > 0"
    )
    return reachable.selectExpr(
        "node.*",
        "origin.catalog_id as upstream_catalog",
        "origin.dataset_id as upstream_dataset",
        "hops",
    )


def compute_downstream_impact(causes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the datasets in ``causes`` and all datasets downstream of them, each with its nearest cause."""
    start_nodes = causes.select(
        F.struct(*DATASET).alias("origin"), F.struct(*DATASET).alias("node")
    )
    return breadth_first_search(start_nodes, links, ["node"]).selectExpr(
        "node.*",
        "hops",
        "origin.catalog_id as cause_catalog",
        "origin.dataset_id as cause_dataset",
    )


def attribute_dependencies(requests: DataFrame) -> OperatorResult:
    """Apply links and unlinks, returning active dependencies (source, target, last_request_id) and rejected calls."""
    calls = with_columns_computed_once(
        _filter_requests(requests, "attribute", "link", "unlink"),
        target=_parse_attribute_node(F.col("target_node")),
        sources=F.transform("source_nodes", _parse_attribute_node),
    )
    reason = F.when(F.col("target").isNull(), "invalid_target").when(
        F.exists("sources", F.isnull), "invalid_source"
    )
    accepted, rejected = _split_rejected(
        calls.withColumn("reason", reason),
        "request_id",
        "verb",
        "target_node",
        "source_nodes",
    )
    last_link = F.max(F.when(F.col("verb") == "link", F.col("request_id")))
    dependencies = (
        accepted.select(
            "request_id", "verb", "target", F.explode("sources").alias("source")
        )
        .groupBy("source", "target")
        .agg(F.max("request_id").alias("last_request_id"), last_link.alias("last_link"))
    )
    return OperatorResult(
        dependencies.where("last_link = last_request_id").drop("last_link"), rejected
    )


def attribute_terms(requests: DataFrame) -> OperatorResult:
    """Apply links, updates and unlinks, returning active mappings (node, term_id, is_kde) and rejected calls."""
    verb = F.col("verb")
    request_id = F.col("request_id")
    node = _parse_attribute_node(F.col("target_node"))
    calls = with_columns_computed_once(
        _filter_requests(requests, "term", "link", "update", "unlink"), node=node
    )
    reason = (
        F.when(F.col("node").isNull(), "invalid_attribute")
        .when(F.col("term_id").isNull(), "missing_term")
        .when((verb != "unlink") & F.col("is_kde").isNull(), "missing_is_kde")
    )
    accepted, rejected = _split_rejected(
        calls.withColumn("reason", reason),
        "request_id",
        "verb",
        "target_node",
        "term_id",
    )
    # If a mapping is still active, every update since its last link applied to it, so the latest is_kde is current.
    mappings = accepted.groupBy("node", "term_id").agg(
        F.max_by(verb == "link", F.when(verb != "update", request_id)).alias(
            "is_linked"
        ),
        F.max_by("is_kde", F.when(verb != "unlink", request_id)).alias("is_kde"),
    )
    return OperatorResult(mappings.where("is_linked").drop("is_linked"), rejected)


def with_sources_and_terms(
    nodes: DataFrame, dependencies: DataFrame, terms: DataFrame
) -> DataFrame:
    """Add sorted lists of direct sources, terms and key terms to (entity_type, entity_id, attribute_id, data_space)."""
    source_path = F.concat_ws(
        "/",
        "source.type",
        F.coalesce("source.space", F.lit("")),
        "source.entity",
        "source.attribute",
    )
    array_columns = ["source_attributes", "term_ids", "key_term_ids"]
    link_tables = [
        dependencies.select(
            F.col("target").alias("node"), source_path.alias("source_attributes")
        ),
        terms.selectExpr(
            "node", "term_id as term_ids", "if(is_kde, term_id, null) as key_term_ids"
        ),
    ]
    links_by_node = (
        union_all(link_tables)
        .groupBy("node")
        .agg(*(F.collect_list(name).alias(name) for name in array_columns))
    )
    node = _parse_attribute_node(
        F.struct("entity_type", "entity_id", "attribute_id", "data_space")
    )
    enriched = (
        nodes.withColumn("node", node).join(links_by_node, "node", "left").drop("node")
    )
    return enriched.withColumns(
        {name: F.sort_array(F.coalesce(name, F.array())) for name in array_columns}
    )


def get_attribute_nodes(attributes: DataFrame) -> DataFrame:
    """Return declared dataset attributes with the columns that identify them as lineage nodes."""
    return attributes.selectExpr(
        *ATTRIBUTE_KEY,
        "'dataset' as entity_type",
        "dataset_id as entity_id",
        "catalog_id as data_space",
    )


def get_source_and_term_links(
    dependencies: DataFrame, terms: DataFrame, entity_type: str
) -> DataFrame:
    """Return one row per direct source and one per business term for the attributes of ``entity_type``.

    Unlike ``with_sources_and_terms``, this collects no arrays, so it scales to attributes with any number of sources.
    """
    source_columns = (f"source.{field} as source_{field}" for field in NODE_FIELDS)
    links = union_all(
        [
            dependencies.selectExpr(
                "target as node", "'source' as relation", *source_columns
            ),
            terms.selectExpr("node", "'term' as relation", "term_id", "is_kde"),
        ]
    )
    matching_links = links.where(F.col("node.type") == entity_type.lower())
    node_columns = [
        "node.space as data_space",
        "node.entity as entity_id",
        "node.attribute as attribute_id",
    ]
    return matching_links.selectExpr(*node_columns, "*").drop("node")


def trace_to_origins(dependencies: DataFrame, entity_type: str) -> DataFrame:
    """Trace each attribute (``start``) of ``entity_type`` to its root sources (``origin``), which have no upstream."""
    reversed_edges = materialize(
        dependencies.where("source != target").selectExpr(
            "target as source", "source as target"
        )
    )
    start_nodes = reversed_edges.where(F.col("source.type") == entity_type).selectExpr(
        "source as origin", "source as node"
    )
    dependents = reversed_edges.select(F.col("source").alias("node")).distinct()
    roots = join_aggregate(
        breadth_first_search(start_nodes, reversed_edges, ["origin", "node"]),
        dependents,
        ["node"],
        "left_anti",
    )
    return roots.selectExpr("origin as start", "node as origin", "hops")


def _parse_catalog_endpoint(value: Column) -> Column:
    return F.struct(
        nested_field(value, "attribute", TEXT).alias("attribute"),
        nested_field(value, "applicationId", APPLICATION)["id"].alias("application"),
    )


_LINEAGE_FIELDS = {
    "source": FieldType(OBJECT, lambda entry: _parse_catalog_endpoint(entry["value"])),
    "targets": FieldType(
        ARRAY, lambda entry: F.transform(elements(entry), _parse_catalog_endpoint)
    ),
}


def catalog_attribute_edges(calls: DataFrame) -> OperatorResult:
    """Return the distinct edges from 'set_lineage' calls, rejecting malformed payloads and incomplete endpoints."""

    def is_incomplete(endpoint: Column) -> Column:
        return endpoint["attribute"].isNull() | endpoint["application"].isNull()

    reason = (
        unreadable()
        .when(is_incomplete(given("source")), "incomplete_source")
        .when(F.exists(given("targets"), is_incomplete), "incomplete_target")
    )
    validated = parse_payload_fields(calls, _LINEAGE_FIELDS).withColumn(
        "reason", reason
    )
    accepted, rejected = _split_rejected(
        validated, "request_id", "catalog_id", "payload"
    )
    edges = accepted.select(
        "request_id",
        "catalog_id",
        "given.source",
        F.explode(given("targets")).alias("target"),
    )
    fields = ("attribute", "application")
    endpoint_columns = [
        F.col(f"{endpoint}.{field}").alias(f"{endpoint}_{field}")
        for endpoint in ("source", "target")
        for field in fields
    ]
    return OperatorResult(
        edges.groupBy("catalog_id", *endpoint_columns).agg(
            F.min("request_id").alias("first_request_id")
        ),
        rejected,
    )
