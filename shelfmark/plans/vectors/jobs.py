"""Load and search the vector store.

Searches read the documents that ``vector_bulk_load`` stored in the catalog's folder, and fall back to replaying the
bulk requests if none are stored. ``trained_dir`` is the output folder of ``train_vector_cells`` for those documents.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.catalog import Catalog
from shelfmark.operators.vectors import (
    cells,
    indexes,
    keywords,
    nearest,
    prompts,
    search,
)
from shelfmark.operators.vectors.bulk import (
    DOCUMENT_KEY,
    parse_bulk_pairs,
    stored_documents,
)
from shelfmark.sinks.tables import Output
from shelfmark.sources.calls import select_calls
from shelfmark.streaming.batches import await_all
from shelfmark.streaming.vectors import read_current_documents, upsert_documents
from shelfmark.workspace import run_concurrently, materialize

# Tables written by the load and training jobs.
DOCUMENTS = "vector_documents"
CELL_DOCUMENTS = "cell_documents"
CELL_CENTRES = "cell_centres"


def _load_vector_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).table("vector_requests")


def _get_bulk_pairs(requests: DataFrame) -> DataFrame:
    return parse_bulk_pairs(requests, indexes.summarise_indexes(requests))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = Catalog(spark, data_dir).store.find(DOCUMENTS)
    return stored or materialize(
        stored_documents(_get_bulk_pairs(_load_vector_requests(spark, data_dir))).rows
    )


def _load_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.parse_single_base_queries(
        select_calls(_load_vector_requests(spark, data_dir), "search")
    )


def _load_queries_and_documents(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return run_concurrently(
        spark,
        [
            lambda: _load_queries(spark, data_dir),
            lambda: _load_documents(spark, data_dir),
        ],
    )


def _load_trained_cells(spark: SparkSession, trained_dir: str) -> list[DataFrame]:
    return [
        Output(spark, trained_dir).table(name).latest()
        for name in (CELL_DOCUMENTS, CELL_CENTRES)
    ]


def _find_exact_hits(
    queries: DataFrame, documents: DataFrame, trained_dir: str | None
) -> DataFrame:
    if trained_dir is None:
        return nearest.find_exact_knn(queries, documents)
    return nearest.find_exact_knn_by_cells(
        queries, *_load_trained_cells(queries.sparkSession, trained_dir)
    )


def vector_index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every vector index with its vector field, dimension, shards and creation time."""
    return indexes.summarise_indexes(_load_vector_requests(spark, data_dir))


def vector_index_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings and mappings of every vector index, flattened to dotted paths."""
    return indexes.get_index_details(_load_vector_requests(spark, data_dir))


def vector_bulk_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the documents from all bulk requests into their indexes, and quarantine rejected records."""
    pairs = materialize(_get_bulk_pairs(_load_vector_requests(spark, data_dir)))
    return Output(spark, output_dir).save_result(DOCUMENTS, stored_documents(pairs))


def vector_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert documents from the stream of bulk requests, applying each request once even if it is redelivered."""
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir)
    index_definitions = materialize(
        indexes.summarise_indexes(catalog.table("vector_requests"))
    )
    await_all(
        upsert_documents(
            catalog.stream("vector_requests", files_per_batch),
            index_definitions,
            output,
        )
    )
    return read_current_documents(output).select(
        *DOCUMENT_KEY, "request_id", "write_count", "content", "embedding"
    )


def vector_knn_search(
    spark: SparkSession,
    data_dir: str,
    *,
    client_shape: bool = False,
    trained_dir: str | None = None,
) -> DataFrame:
    """Run exact k-NN search for every single-knowledge-base query, omitting each query's excluded fields.

    If ``client_shape`` is set, hits are returned as _id, _score and _source.
    """
    queries, documents = _load_queries_and_documents(spark, data_dir)
    hits = search.with_sources(
        _find_exact_hits(queries, documents, trained_dir), queries, documents
    )
    if client_shape:
        return search.format_client_hits(hits)
    return hits.select(
        "request_id", "hit_rank", "doc_id", "score", "content", "embedding"
    )


def vector_multi_base_search(
    spark: SparkSession, data_dir: str, *, trained_dir: str | None = None
) -> DataFrame:
    """Run every multi-knowledge-base query, merging the hits from its clauses into one ranking."""
    requests = select_calls(_load_vector_requests(spark, data_dir), "search")
    documents = _load_documents(spark, data_dir)
    return search.search_multiple_bases(
        requests, lambda queries: _find_exact_hits(queries, documents, trained_dir)
    )


def vector_text_hybrid_search(
    spark: SparkSession, data_dir: str, *, keyword_weight: float = 0.5
) -> DataFrame:
    """Rank documents for every single-knowledge-base query by combining question keyword and vector relevance."""
    hits = keywords.hybrid_search(
        *_load_queries_and_documents(spark, data_dir), keyword_weight
    )
    return hits.select("request_id", "hit_rank", "knowledge_base", "doc_id", "score")


def assemble_prompts(
    spark: SparkSession,
    data_dir: str,
    *,
    package: str = "langchain",
    task: str = "RAG",
    templates: prompts.PromptTemplates | None = None,
    trained_dir: str | None = None,
) -> DataFrame:
    """Build a prompt for every query that has a question, using its retrieved passages and the selected template."""
    queries, documents = _load_queries_and_documents(spark, data_dir)
    question_queries = queries.dropna(subset="question")
    hits = _find_exact_hits(question_queries, documents, trained_dir)
    return prompts.assemble_prompts(
        question_queries.select("request_id", "question"),
        hits,
        documents,
        package,
        task,
        templates,
    )


def train_vector_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster each index's documents into cells, and save the assignments and centroids for later searches."""
    output = Output(spark, output_dir)
    assignments = output.table(CELL_DOCUMENTS).write(
        cells.assign_cells(_load_documents(spark, data_dir))
    )
    centroids = output.table(CELL_CENTRES).write(cells.cell_centres(assignments))
    return cells.with_distances(assignments, centroids).select(
        *DOCUMENT_KEY, "cell_no", "squared_distance"
    )


def vector_approximate_search(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_dir: str | None = None,
    reach: float = nearest.DEFAULT_PROBE_RATIO,
) -> DataFrame:
    """Run approximate k-NN search for every single-knowledge-base query, probing only the nearest cells.

    Without ``trained_dir``, the cells are trained on the fly. A larger ``reach`` probes more cells.
    """
    if trained_dir is None:
        queries, documents = _load_queries_and_documents(spark, data_dir)
        assignments = materialize(cells.assign_cells(documents))
        centroids = materialize(cells.cell_centres(assignments))
    else:
        queries, (assignments, centroids) = _load_queries(
            spark, data_dir
        ), _load_trained_cells(spark, trained_dir)
    hits = nearest.find_approximate_knn(queries, assignments, centroids, reach)
    return hits.select("request_id", "doc_id", "hit_rank", "score")
