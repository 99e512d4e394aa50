"""Tests for vector search and clustering, using small blocks to exercise the large-index code paths."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark import Catalog
from shelfmark.operators.vectors import (
    arrays,
    cells,
    indexes,
    keywords,
    nearest,
    prompts,
    search,
)
from shelfmark.plans.vectors import jobs
from shelfmark.sources.calls import select_calls
from shelfmark.workspace import materialize
from tests import odd_catalog
from tests.brute_force.vectors import converged_k_means_cost
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.expectations import get_expected_rows

TOP_K = 5


def make_clustered_vectors(count, seed):
    centroids = np.random.default_rng(0).normal(size=(12, 8))
    rng = np.random.default_rng(seed)
    return centroids[rng.integers(12, size=count)] + rng.normal(
        scale=0.25, size=(count, 8)
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


STORED = make_clustered_vectors(1500, 1)
WANTED = make_clustered_vectors(600, 2)
STORED[::3] = STORED[0]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        ("kb", "main", f"d{i:04}", f"word{i % 7} common", vector)
        for i, vector in enumerate(STORED.tolist())
    ]
    rows.append(("kb", "small", "d0000", None, STORED[0].tolist()))
    schema = "knowledge_base string, index_name string, doc_id string, content string, embedding array<double>"
    return materialize(spark.createDataFrame(rows, schema))


@pytest.fixture(scope="module")
def queries(spark):
    indexed_vectors = enumerate(WANTED.tolist())
    rows = [
        (i, 0, "kb", "main" if i else "small", "common word3", vector, TOP_K)
        for i, vector in indexed_vectors
    ]
    key_schema = (
        "request_id bigint, clause_no int, knowledge_base string, index_name string"
    )
    return materialize(
        spark.createDataFrame(
            rows, f"{key_schema}, question string, vector array<double>, k int"
        )
    )


def compute_exact_neighbors():
    for request_id, vector in enumerate(unit(WANTED)):
        scores = (unit(STORED if request_id else STORED[:1]) * vector).sum(axis=1)
        for rank, doc_index in enumerate(np.argsort(-scores, kind="stable")[:TOP_K], 1):
            yield request_id, rank, f"d{doc_index:04}", float(scores[doc_index])


@pytest.fixture(scope="module")
def trained(documents):
    assignments = materialize(cells.assign_cells(documents))
    return assignments, materialize(cells.cell_centres(assignments))


def compute_compared_pair_ratio(queries, centroids, **options):
    probed_cells = nearest.select_probe_cells(queries, centroids, **options).join(
        centroids, cells.CELL_KEY
    )
    candidate_cells = nearest.filter_valid_queries(queries).join(
        centroids, indexes.INDEX_KEY
    )
    return (
        probed_cells.agg(F.sum("doc_count")).first()[0]
        / candidate_cells.agg(F.sum("doc_count")).first()[0]
    )


@pytest.mark.parametrize(
    "has_cells", [False, True], ids=["all blocks", "cells in reach"]
)
def test_exact_search_on_large_index_matches_brute_force(
    queries, documents, trained, has_cells
):
    hits = (
        nearest.find_exact_knn_by_cells(queries, *trained, 64)
        if has_cells
        else nearest.find_exact_knn(queries, documents, 400)
    )
    assert_same_rows(
        hits.select("request_id", "hit_rank", "doc_id", "score"),
        compute_exact_neighbors(),
    )


@settings(deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 400),
    st.lists(st.integers(1, 30), min_size=1, max_size=5),
)
def test_top_k_selection_is_exact_with_near_ties(seed, count, limits):
    rng = np.random.default_rng(seed)
    doc_vectors = unit(
        rng.integers(1, 3, size=(count, 3)) + rng.choice([0, 1e-9], size=(count, 3))
    )
    query_vectors = unit(rng.normal(size=(len(limits), 3)))
    query_indices, doc_indices, _ = map(
        np.concatenate,
        zip(*arrays.iter_top_k_pairs(query_vectors, doc_vectors, np.array(limits))),
    )
    for query_index, limit in enumerate(limits):
        expected = np.argsort(
            -(doc_vectors * query_vectors[query_index]).sum(axis=1), kind="stable"
        )[:limit]
        assert doc_indices[query_indices == query_index].tolist() == expected.tolist()


def test_approximate_search_on_large_index_has_high_recall_with_few_comparisons(
    queries, trained
):
    assert compute_compared_pair_ratio(queries, trained[1]) < 0.15
    assert compute_compared_pair_ratio(queries, trained[1], reach=1e9) == 1
    hits = nearest.find_approximate_knn(queries, *trained)
    expected = {
        (request_id, doc_id) for request_id, _, doc_id, _ in compute_exact_neighbors()
    }
    assert len(
        expected & set(collect_sorted_rows(hits, "request_id", "doc_id"))
    ) >= 0.95 * len(expected)


def test_distributed_clustering_is_deterministic_with_low_k_means_cost(documents):
    main_docs = documents.where("index_name = 'main'")
    clusterings = (
        cells.assign_cells(df, rows_per_block=200)
        for df in (main_docs, main_docs.repartition(3))
    )
    first, second = (
        collect_sorted_rows(clustering, "doc_id", "cell_no")
        for clustering in clusterings
    )
    assert first == second and len(first) == len(STORED)
    labels = np.array([cell_no for _, cell_no in first])
    points = unit(STORED)
    assert set(labels) <= set(range(39)) and len(set(labels[::3])) == 1
    cost = sum(
        np.square(points[labels == label] - points[labels == label].mean(axis=0)).sum()
        for label in set(labels)
    )
    assert cost <= 1.5 * converged_k_means_cost(points, 39)


def test_is_finite_nonzero_accepts_only_valid_vectors(spark):
    valid = [[-1.0, -2.0], [0.0, 1e-300]]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [None, np.nan],
        [1.0, np.inf],
        [-np.inf, 1.0],
    ]
    vectors = spark.createDataFrame(zip(valid + invalid), "vector array<double>")
    assert_same_rows(vectors.where(cells.is_finite_nonzero("vector")), zip(valid))


def test_keyword_ranking_is_independent_of_block_size(queries, documents):
    single_block, multi_block = (
        keywords.hybrid_search(queries, documents, 0.9, block_size)
        for block_size in (5000, 400)
    )
    assert_same_rows(single_block, multi_block)
    hits = single_block.where("index_name = 'main'").join(
        documents, ["index_name", "doc_id"]
    )
    assert collect_sorted_rows(hits.select("content").distinct()) == [("word3 common",)]


def test_knn_search_returns_hits_in_client_schema(spark, odd_dir):
    client_hits = jobs.vector_knn_search(spark, odd_dir, client_shape=True).select(
        "_id", "_score", "_source.*"
    )
    assert client_hits.columns[2:] == ["content", "chunk-id", "vector"]
    hits = jobs.vector_knn_search(spark, odd_dir)
    assert_same_rows(
        client_hits.drop("chunk-id"),
        hits.select("doc_id", "score", "content", "embedding"),
    )
    stored = jobs.vector_bulk_load(spark, odd_dir)
    assert set(collect_sorted_rows(client_hits, "_id", "chunk-id")) <= set(
        collect_sorted_rows(stored, "doc_id", "chunk_id")
    )


def test_approximate_search_reuses_saved_cells(spark, sample_dir, output):
    jobs.train_vector_cells(spark, sample_dir, output.folder)
    hits = jobs.vector_approximate_search(spark, sample_dir, trained_dir=output.folder)
    expected = {
        (row[0], row[2])
        for row in get_expected_rows(jobs.vector_knn_search, sample_dir)
    }
    assert len(
        expected & set(collect_sorted_rows(hits, "request_id", "doc_id"))
    ) >= 0.95 * len(expected)
    assert_same_rows(jobs.vector_approximate_search(spark, sample_dir), hits)
    parsed_queries = search.parse_single_base_queries(
        select_calls(Catalog(spark, sample_dir).table("vector_requests"), "search")
    )
    assert (
        compute_compared_pair_ratio(
            parsed_queries, output.table(jobs.CELL_CENTRES).latest()
        )
        < 0.6
    )


@pytest.mark.parametrize("job", [jobs.vector_knn_search, jobs.vector_multi_base_search])
def test_exact_search_returns_same_hits_with_saved_cells(spark, odd_dir, output, job):
    jobs.train_vector_cells(spark, odd_dir, output.folder)
    assert_same_rows(
        job(spark, odd_dir, trained_dir=output.folder), get_expected_rows(job, odd_dir)
    )


def test_search_reads_stored_documents_instead_of_bulk_requests(
    spark, odd_dir, tmp_path
):
    requests = odd_catalog.tables()["vector_requests"]
    root = odd_catalog.write(tmp_path, {"vector_requests": requests})
    jobs.vector_bulk_load(spark, root, root)
    odd_catalog.write(
        tmp_path,
        {
            "vector_requests": [
                request for request in requests if request["verb"] == "search"
            ]
        },
    )
    assert_same_rows(
        jobs.vector_knn_search(spark, root),
        get_expected_rows(jobs.vector_knn_search, odd_dir),
    )


def test_registered_template_is_selected_by_package_and_task(queries, documents):
    templates = prompts.PromptTemplates()
    templates["own", "quiz"] = "{question} {unknown} <{context}> {question}"
    assert templates.tasks_by_package() == {
        "haystack": ["RAG"],
        "langchain": ["RAG"],
        "own": ["quiz"],
    }
    questions = queries.where("request_id = 1").select(
        "request_id", F.lit("{context}?").alias("question")
    )
    hits = documents.where("doc_id = 'd0001'").selectExpr(
        "1L as request_id", "1 as hit_rank", *indexes.INDEX_KEY, "doc_id"
    )
    assembled = prompts.assemble_prompts(
        questions, hits, documents, "own", "quiz", templates
    )
    assert collect_sorted_rows(assembled) == [
        (1, 1, "{context}? {unknown} <word1 common> {context}?")
    ]


def test_index_summary_matches_built_definition(spark):
    request = (
        1,
        "define",
        ["kb"],
        indexes.build_index_definition("notes", dimension=4, shards=3),
    )
    requests = spark.createDataFrame(
        [request],
        "request_id bigint, verb string, knowledge_bases array<string>, payload string",
    )
    assert collect_sorted_rows(indexes.summarise_indexes(requests)) == [
        ("kb", "notes", "vector", 4, 3, 1, None)
    ]
