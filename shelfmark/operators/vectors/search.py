"""Run nearest-neighbour search requests against one or more knowledge bases."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.frames import with_columns_computed_once
from shelfmark.functions.json_values import parse_object
from shelfmark.operators.vectors.bulk import DOCUMENT_KEY
from shelfmark.operators.vectors.nearest import QUERY_KEY
from shelfmark.workspace import materialize

DEFAULT_SIZE = 10

_CLAUSE = "struct<vector: array<double>, k: double>"
_SEARCH_SCHEMA = f"""
    query struct<bool: struct<must: array<struct<knn: struct<vector: {_CLAUSE}, embedding: {_CLAUSE}>>>>>,
    size double, _source struct<excludes: array<string>>"""


def _clamp_count(count: Column) -> Column:
    return F.greatest(F.least(count, F.lit(2**31 - 1)), F.lit(0)).cast("int")


def parse_search_queries(requests: DataFrame) -> DataFrame:
    """Return one query per search request, clause and distinct knowledge base, with the request's settings.

    If a clause omits k, it defaults to the request's ``size``.
    """
    knowledge_bases = F.array_distinct(F.array_compact("knowledge_bases"))
    clauses = with_columns_computed_once(
        requests, body=parse_object(F.col("payload"), _SEARCH_SCHEMA)
    ).select(
        "request_id",
        "index_name",
        "question",
        knowledge_bases.alias("bases"),
        _clamp_count(F.coalesce("body.size", F.lit(DEFAULT_SIZE))).alias("size"),
        "body._source.excludes",
        F.array_size("body.query.bool.must").alias("clause_count"),
        F.posexplode("body.query.bool.must.knn").alias("clause_no", "knn"),
    )
    clause = F.coalesce("knn.vector", "knn.embedding")
    columns = {
        "vector": clause["vector"],
        "k": _clamp_count(F.coalesce(clause["k"], "size")),
        "base_count": F.size("bases"),
    }
    return (
        clauses.withColumns(columns)
        .withColumn("knowledge_base", F.explode("bases"))
        .drop("bases", "knn")
    )


def parse_single_base_queries(requests: DataFrame) -> DataFrame:
    """Parse queries from requests with one knowledge base and one clause, capping k at the request's ``size``."""
    queries = parse_search_queries(requests).where(
        "base_count = 1 and clause_count = 1"
    )
    return materialize(queries.withColumn("k", F.least("k", "size")))


def with_sources(
    hits: DataFrame, queries: DataFrame, documents: DataFrame
) -> DataFrame:
    """Join each hit to its document's source fields, setting those the request excludes to null."""

    def null_if_excluded(column: str, *field_names: str) -> Column:
        return F.when(
            F.arrays_overlap("excludes", F.lit(list(field_names))), None
        ).otherwise(F.col(column))

    fields = {
        "content": null_if_excluded("content", "content"),
        "chunk_id": null_if_excluded("chunk_id", "chunk-id"),
        "embedding": null_if_excluded("embedding", "vector", "embedding"),
    }
    joined = hits.join(queries.select(*QUERY_KEY, "excludes"), QUERY_KEY).join(
        documents.select(*DOCUMENT_KEY, *fields), DOCUMENT_KEY
    )
    return joined.withColumns(fields).drop("excludes")


def format_client_hits(hits: DataFrame) -> DataFrame:
    """Format hits and their source fields in the schema search clients expect: ``_id``, ``_score`` and ``_source``."""
    source = F.struct(
        "content",
        F.col("chunk_id").alias("chunk-id"),
        F.col("embedding").alias("vector"),
    )
    return hits.select(
        "request_id",
        "hit_rank",
        F.col("doc_id").alias("_id"),
        F.col("score").alias("_score"),
        source.alias("_source"),
    )


def search_multiple_bases(
    requests: DataFrame, find_hits: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one merged ranking for each request that targets multiple knowledge bases.

    A clause's candidates are its top k from ``find_hits`` in each knowledge base, with scores min-max normalised to
    [0, 1]. A document's score is the mean over the request's clauses, counting 0 where it is not a candidate.
    """
    queries = materialize(parse_search_queries(requests).where("base_count > 1"))
    clause_window = Window.partitionBy("request_id", "clause_no")
    min_score = F.min("score").over(clause_window)
    max_score = F.max("score").over(clause_window)
    normalised_score = F.when(max_score == min_score, 1.0).otherwise(
        (F.col("score") - min_score) / (max_score - min_score)
    )
    # Sum in sorted order so that equal sets of scores tie exactly, regardless of clause order.
    total_score = F.aggregate(
        F.sort_array(F.collect_list("scaled")), F.lit(0.0), lambda acc, x: acc + x
    )
    rank_window = Window.partitionBy("request_id").orderBy(
        F.desc("score"), "knowledge_base", "doc_id"
    )
    return (
        find_hits(queries)
        .join(queries.select(*QUERY_KEY, "size", "clause_count"), QUERY_KEY)
        .repartition("request_id")
        .withColumn("scaled", normalised_score)
        .groupBy("request_id", "knowledge_base", "doc_id", "size", "clause_count")
        .agg((total_score / F.col("clause_count")).alias("score"))
        .withColumn("hit_rank", F.row_number().over(rank_window))
        .where("hit_rank <= size")
        .select("request_id", "hit_rank", "knowledge_base", "doc_id", "score")
    )
