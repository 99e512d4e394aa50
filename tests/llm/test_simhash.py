import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import jobs, simhash
from shelfmark.llm.components import LINK_SCHEMA, connected_components
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.helpers import configured
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    document,
    prose,
    write_corpus,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    words = prose(0, 1500).split()
    near_duplicates = [
        " ".join([*words[:index], "changed", *words[index + 1 :]])
        for index in range(0, 1500, 100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two É",
        "two é",
        "a b c d",
        "a b " * 20_000,
        *near_duplicates,
        *map(prose, [1, 2, 1, 3]),
    ]
    fingerprints = {
        100 - index: brute_force.fingerprint(text) for index, text in enumerate(texts)
    }
    roots = brute_force.find_connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )
    corpus_dir = write_corpus(tmp_path, documents=map(document, fingerprints, texts))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(jobs.near_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize("max_distance", [1, 2])
def test_cell_size_limit_splits_dense_cluster_without_losing_pairs(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(150)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 3)))
        for _ in range(800)
    )
    fingerprints = {
        (centre ^ mask) - 2**63
        for centre, mask in zip(centres * 2 + centres[:1] * 500, flip_masks)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    expected_pairs = brute_force.find_near_duplicate_pairs(
        dict(zip(fingerprints, fingerprints)), max_distance
    )

    grouped_by_cell = simhash.partition_into_cells(
        fingerprints_df, max_distance, 64
    ).groupBy("cell", "mask")
    cells = [
        row[2] for row in grouped_by_cell.agg(F.collect_list("fingerprint")).collect()
    ]
    assert max(map(len, cells)) <= 64
    assert set(map(frozenset, expected_pairs)) <= {
        frozenset(pair) for cell in cells for pair in combinations(cell, 2)
    }
    edges = collect_sorted_rows(
        simhash.link_fingerprints(fingerprints_df, max_distance, 256)
    )
    assert brute_force.find_connected_components(
        fingerprints, edges
    ) == brute_force.find_connected_components(fingerprints, expected_pairs)


def test_pivot_table_prunes_most_distant_pairs_and_keeps_all_near_pairs():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64)
    candidate_pairs = np.hstack(
        list(
            simhash.iter_candidate_pairs(
                np.append(fingerprints, fingerprints ^ np.uint64(0b101)), 2
            )
        )
    )
    assert (
        np.bitwise_count(candidate_pairs[0] ^ candidate_pairs[1]) == 2
    ).sum() == 2000
    assert candidate_pairs.shape[1] < 2010


def test_connected_components_handles_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(0).sample(range(-500, 500), 200)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
        (8001, 8000),
        (8000, 8001),
    ]
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with configured(spark, NO_COALESCE_CONF):
        components_df = connected_components(spark.createDataFrame(edges, LINK_SCHEMA))
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    id_seed_pairs = [
        (5, 1),
        (5, 1),
        (6, 1),
        (None, 1),
        (None, 2),
        (None, 2),
        (None, 3),
        (7, 4),
        (7, 5),
        (8, 5),
    ]
    rows = [document(doc_id, prose(seed)) for doc_id, seed in id_seed_pairs] + [
        document(9, None),
        document(10, " "),
    ]
    extra_columns = dict.fromkeys(
        ["key", "fingerprint", "stays", "text_hash"], F.lit("mine")
    )
    docs_df = (
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumns(extra_columns)
    )
    expected = [(*rows[index], *["mine"] * 4) for index in (0, 4, 6, 7, 8, 10)]
    assert_same_rows(simhash.drop_near_duplicates(docs_df), expected)
