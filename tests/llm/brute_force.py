"""Brute-force reference implementations that share no code with the operators under test."""

import re
from collections import Counter
from fractions import Fraction

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_near_duplicate_pairs(fingerprints, max_distance):
    """Return the key pairs whose fingerprints have a Hamming distance of at most `max_distance`."""
    items = list(fingerprints.items())
    return [
        (a, b)
        for position, (a, fingerprint_a) in enumerate(items)
        for b, fingerprint_b in items[:position]
        if ((fingerprint_a ^ fingerprint_b) % 2**64).bit_count() <= max_distance
    ]


def compute_repetition_metrics(text, ngram_sizes=range(5, 11)):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, line coverage, n-gram coverages)."""
    words = split_words(text)
    lines = (text or "").split("\n")
    word_chars = sum(map(len, words))

    def get_ngrams(n):
        return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]

    def find_duplicate_positions(items):
        first_positions = {
            item: position for position, item in reversed(list(enumerate(items)))
        }
        return [
            position
            for position, item in enumerate(items)
            if first_positions[item] < position
        ]

    trigram_counts = Counter(get_ngrams(3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(get_ngrams(3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    dup_line_chars = [
        len("".join(split_words(lines[position])))
        for position in find_duplicate_positions(lines)
    ]
    covered_positions = (
        {
            start + offset
            for start in find_duplicate_positions(get_ngrams(n))
            for offset in range(n)
        }
        for n in ngram_sizes
    )
    return (
        len(words),
        word_chars,
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(map(bool, dup_line_chars)),
        len(repeated_positions),
        sum(dup_line_chars) / max(word_chars, 1),
        [
            sum(len(words[position]) for position in positions) / max(word_chars, 1)
            for positions in covered_positions
        ],
    )


def find_top_k_neighbors(vectors, query_ids, k):
    """Return (query_id, rank, vec_id, score) for each query's top k neighbors by exhaustive dot-product search."""
    hits = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return hits


def compute_mix_targets(sizes, weights, budget=1, max_copies=3):
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its limit."""
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            max_copies * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: Fraction(remaining_budget)
            * weights[source]
            / (uncapped_weight or 1)
            for source in sizes
        }
        targets |= {source: max_copies * sizes[source] for source in capped}
        if not (
            over_limit := {
                source
                for source in sizes
                if targets[source] > max_copies * sizes[source]
            }
        ):
            return {source: float(target) for source, target in targets.items()}
        capped |= over_limit
