"""Hybrid search that combines BM25 keyword relevance with vector similarity."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate
from shelfmark.operators.vectors.bulk import DOCUMENT_KEY
from shelfmark.operators.vectors.cells import ROWS_PER_BLOCK, is_finite_nonzero
from shelfmark.operators.vectors.indexes import INDEX_KEY
from shelfmark.operators.vectors.nearest import (
    QUERY_KEY,
    filter_valid_queries,
    find_top_k,
)
from shelfmark.workspace import materialize, stage

# Standard BM25 parameters (Robertson and Zaragoza, 2009): term frequency saturation and length normalisation.
_BM25_K1, _BM25_B = 1.2, 0.75


def _tokenise(column_name: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(column_name, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def hybrid_search(
    queries: DataFrame,
    documents: DataFrame,
    keyword_weight: float = 0.5,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Rank all documents in a query's index by (1 - w) * cosine similarity + w * keyword relevance.

    Keyword relevance is the content's BM25 score, normalised by the maximum possible score for the question's terms.
    Spark computes term statistics per index and each block only sums the weights, so a term that occurs in every
    document and question does not explode into one row per query/document pair.
    """
    if not 0 <= keyword_weight < 1:
        raise ValueError("The keyword weight must be at least 0 and below 1.")
    valid_documents = documents.where(is_finite_nonzero("embedding"))
    tokenised = materialize(
        valid_documents.select(
            *DOCUMENT_KEY, "embedding", _tokenise("content").alias("words")
        )
    )
    index_stats = stage(
        tokenised.groupBy(INDEX_KEY).agg(
            F.count("*").alias("total"), F.avg(F.size("words")).alias("mean_length")
        )
    )
    relative_length = F.coalesce(
        F.try_divide(F.size("words"), "mean_length"), F.lit(1.0)
    )
    length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * relative_length)
    weighted_documents = join_aggregate(tokenised, index_stats, INDEX_KEY).select(
        *DOCUMENT_KEY, "embedding", "words", length_norm.alias("damping")
    )

    doc_freq = F.col("count")
    idf = F.log1p((F.col("total") - doc_freq + 0.5) / (doc_freq + 0.5))
    document_terms = tokenised.select(
        *INDEX_KEY, F.explode(F.array_distinct("words")).alias("word")
    )
    doc_freqs = document_terms.groupBy(*INDEX_KEY, "word").count()
    term_idfs = join_aggregate(doc_freqs, index_stats, INDEX_KEY).select(
        *INDEX_KEY, "word", idf.alias("rarity")
    )
    query_terms = queries.select(
        *QUERY_KEY, F.explode(F.array_distinct(_tokenise("question"))).alias("word")
    )
    weighted_terms = (
        join_aggregate(query_terms, term_idfs, [*INDEX_KEY, "word"], "inner")
        .groupBy(QUERY_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("word", "rarity"))).alias("terms"))
    )
    weighted_queries = materialize(
        filter_valid_queries(queries).join(weighted_terms, QUERY_KEY, "left")
    )

    def build_keyword_boost(
        query_block: pa.Table, document_block: pa.Table
    ) -> Callable[[int], np.ndarray]:
        return _build_bm25_scorer(
            query_block, document_block, keyword_weight / (1 - keyword_weight)
        )

    hits = find_top_k(
        weighted_queries,
        weighted_documents,
        INDEX_KEY,
        rows_per_block,
        build_keyword_boost,
    )
    return hits.withColumn("score", F.col("score") * (1 - keyword_weight))


def _build_bm25_scorer(
    queries: pa.Table, documents: pa.Table, scale: float
) -> Callable[[int], np.ndarray]:
    """Build the block's inverted index and return a function that gives a query's scaled BM25 score per document."""
    tokens = documents["words"].combine_chunks()
    doc_count = len(documents)
    encoded = tokens.flatten().dictionary_encode()
    term_ids = {
        term: term_id for term_id, term in enumerate(encoded.dictionary.to_pylist())
    }
    occurrences = (
        encoded.indices.to_numpy().astype(np.int64) * doc_count
        + pc.list_parent_indices(tokens).to_numpy()
    )
    postings, term_freqs = np.unique(occurrences, return_counts=True)
    offsets = np.searchsorted(postings, np.arange(len(term_ids) + 1) * doc_count)
    doc_indices = postings % doc_count
    saturated_tf = term_freqs / (
        term_freqs + documents["damping"].to_numpy()[doc_indices]
    )
    terms_by_query = queries["terms"].to_pylist()

    def score_documents(query_index: int) -> np.ndarray:
        scores = np.zeros(doc_count)
        query_terms = terms_by_query[query_index] or []
        max_score = sum(term["rarity"] for term in query_terms)
        for term in query_terms:
            if (term_id := term_ids.get(term["word"])) is not None:
                term_slice = slice(offsets[term_id], offsets[term_id + 1])
                scores[doc_indices[term_slice]] += saturated_tf[term_slice] * (
                    scale * term["rarity"] / max_score
                )
        return scores

    return score_documents
