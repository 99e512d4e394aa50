import datetime as dt
import math
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np

from tests.brute_force import rules


def _get_requests(tables, verb):
    return rules.deduplicate_and_sort_requests(
        request for request in tables.vector_requests if request.verb == verb
    )


def _get_index_definitions(tables):
    definitions = {}
    for request in _get_requests(tables, "define"):
        body = rules.parse_json_object(request.payload) or {}
        base = (request.knowledge_bases or [None])[0]
        name = body.get("settings", {}).get("index", {}).get("provided_name")
        if None not in (base, name):
            definitions.setdefault((base, name.rpartition("index-")[2]), body)
    return definitions


def _parse_created_at(body):
    millis = rules.try_cast(
        rules.as_text(body["settings"]["index"].get("creation_date")), "Long"
    )
    return (
        None
        if millis is None
        else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)
    )


def vector_index_summary(tables):
    for index, body in _get_index_definitions(tables).items():
        fields = body.get("mappings", {}).get("properties", {}).items()
        vector_fields = [
            (name, field.get("dimension"))
            for name, field in fields
            if field.get("type") == "knn_vector"
        ]
        counts = (
            int(body["settings"]["index"].get(f"number_of_{name}", 1))
            for name in ("shards", "replicas")
        )
        yield *index, *(
            vector_fields[-1] if vector_fields else (None, None)
        ), *counts, _parse_created_at(body)


def vector_index_details(tables):
    for index, body in _get_index_definitions(tables).items():
        for field in body.get("mappings", {}).get("properties", {}).values():
            if re.search("vector|knn", field.get("type", ""), re.IGNORECASE):
                field.pop("method", None)
        if created_at := _parse_created_at(body):
            body["settings"]["index"]["creation_date"] = created_at.isoformat(
                " ", "milliseconds"
            )
        for leaf in rules.flatten_json(body):
            yield *index, *leaf


def documents(tables):
    """Replay the bulk upserts and return each index's documents, keyed by document ID."""
    dimensions = {row[:2]: row[3] for row in vector_index_summary(tables)}
    docs_by_index = defaultdict(dict)
    for request in _get_requests(tables, "bulk"):
        lines = [
            rules.parse_json_object(line)
            for line in (request.payload or "").split("\n")
            if line
        ]
        actions = [(line or {}).get("index") or {} for line in lines[::2]]
        name = next(
            (
                action["_index"]
                for action in actions
                if action.get("_index") is not None
            ),
            None,
        )
        index = (*(request.knowledge_bases or []), name)
        for action, body in zip(actions, lines[1::2]):
            if body is None or (doc_id := rules.as_text(action.get("_id"))) is None:
                continue
            vector = (
                body.get("vector")
                if body.get("embedding") is None
                else body["embedding"]
            )
            if (
                isinstance(vector, list)
                and len(vector) == dimensions.get(index)
                and all(map(rules.is_number, vector))
            ):
                docs_by_index[index][doc_id] = SimpleNamespace(
                    request_id=request.request_id,
                    writes=(
                        docs_by_index[index][doc_id].writes + 1
                        if doc_id in docs_by_index[index]
                        else 1
                    ),
                    chunk_id=body.get("chunk-id"),
                    content=body.get("content"),
                    embedding=list(map(float, vector)),
                )
    return docs_by_index


def vector_bulk_load(tables):
    for index, docs in documents(tables).items():
        yield from (
            (*index, doc_id, doc.request_id, doc.chunk_id, doc.content, doc.embedding)
            for doc_id, doc in docs.items()
        )


def vector_stream_upsert(tables):
    for index, docs in documents(tables).items():
        yield from (
            (*index, doc_id, doc.request_id, doc.writes, doc.content, doc.embedding)
            for doc_id, doc in docs.items()
        )


def compute_cosine_similarities(vector, docs):
    if not vector or None in vector or not any(vector):
        return {}
    return {
        doc_id: math.sumprod(vector, doc.embedding)
        / (math.hypot(*vector) * math.hypot(*doc.embedding))
        for doc_id, doc in docs.items()
        if any(doc.embedding) and len(doc.embedding) == len(vector)
    }


def best(scores, k):
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[: max(k, 0)]


def _parse_search_requests(tables):
    for request in _get_requests(tables, "search"):
        body = rules.parse_json_object(request.payload) or {}
        clauses = [
            next(iter(clause["knn"].values()))
            for clause in body.get("query", {}).get("bool", {}).get("must", [])
        ]
        bases = sorted(set(request.knowledge_bases or []) - {None})
        yield request, bases, clauses, body.get("size", 10), body.get(
            "_source", {}
        ).get("excludes", [])


def score_single_base_searches(tables):
    """Yield (request, documents, similarities, limit, excludes) per single-clause search on one knowledge base."""
    docs_by_index = documents(tables)
    for request, bases, clauses, size, excludes in _parse_search_requests(tables):
        if len(bases) == len(clauses) == 1:
            docs = docs_by_index[bases[0], request.index_name]
            yield request, docs, compute_cosine_similarities(
                clauses[0]["vector"], docs
            ), min(size, clauses[0].get("k", size)), excludes


def vector_knn_search(tables):
    for request, docs, scores, limit, excludes in score_single_base_searches(tables):
        for rank, (doc_id, score) in enumerate(best(scores, limit), 1):
            content = None if "content" in excludes else docs[doc_id].content
            embedding = (
                None
                if {"vector", "embedding"} & set(excludes)
                else docs[doc_id].embedding
            )
            yield request.request_id, rank, doc_id, score, content, embedding


def assemble_prompts(tables):
    for request, docs, scores, limit, _ in score_single_base_searches(tables):
        passages = [
            docs[doc_id].content
            for doc_id, _ in best(scores, limit)
            if docs[doc_id].content is not None
        ]
        if request.question is not None:
            instruction = "Given the following information, answer the question."
            context = "\n\n".join(passages)
            yield request.request_id, len(
                passages
            ), f"{instruction}\n\n{context}\n\nQuestion: {request.question}"


def vector_multi_base_search(tables):
    docs_by_index = documents(tables)
    for request, bases, clauses, size, _ in _parse_search_requests(tables):
        total_scores = defaultdict(float)
        for clause in clauses if len(bases) > 1 else []:
            hits = {}
            for base in bases:
                scores = compute_cosine_similarities(
                    clause["vector"], docs_by_index[base, request.index_name]
                )
                hits |= {
                    (base, doc_id): score
                    for doc_id, score in best(scores, clause.get("k", size))
                }
            min_score = min(hits.values(), default=0)
            max_score = max(hits.values(), default=0)
            for key, score in hits.items():
                total_scores[key] += (
                    1
                    if max_score == min_score
                    else (score - min_score) / (max_score - min_score)
                )
        for rank, (key, total_score) in enumerate(best(total_scores, size), 1):
            yield request.request_id, rank, *key, total_score / len(clauses)


def _tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def vector_text_hybrid_search(tables):
    for request, docs, scores, limit, _ in score_single_base_searches(tables):
        term_freqs = {
            doc_id: Counter(_tokenize(docs[doc_id].content)) for doc_id in scores
        }
        doc_freqs = Counter(
            term
            for term in set(_tokenize(request.question))
            for tf in term_freqs.values()
            if term in tf
        )
        idf = {
            term: math.log(1 + (len(term_freqs) - count + 0.5) / (count + 0.5))
            for term, count in doc_freqs.items()
        }
        total_terms = sum(tf.total() for tf in term_freqs.values())
        hybrid_scores = {}
        for doc_id, tf in term_freqs.items():
            length_norm = 1.2 * (
                0.25 + 0.75 * tf.total() * len(term_freqs) / (total_terms or 1)
            )
            bm25 = sum(
                weight * tf[term] * 2.2 / (tf[term] + length_norm)
                for term, weight in idf.items()
            )
            hybrid_scores[doc_id] = (
                scores[doc_id] + (bm25 and bm25 / (2.2 * sum(idf.values())))
            ) / 2
        for rank, (doc_id, score) in enumerate(best(hybrid_scores, limit), 1):
            yield request.request_id, rank, next(
                filter(None, request.knowledge_bases)
            ), doc_id, score


def converged_k_means_cost(points, k):
    centroids = np.array(list(dict.fromkeys(map(tuple, points)))[:k])
    while True:
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        labels = distances.argmin(axis=1)
        new_centroids = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else centroid
                for i, centroid in enumerate(centroids)
            ]
        )
        if np.allclose(new_centroids, centroids):
            return distances.min(axis=1).sum()
        centroids = new_centroids
