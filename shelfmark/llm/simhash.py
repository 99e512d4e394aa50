"""Near-duplicate detection using 64-bit SimHash fingerprints and pivot filtering.

If two fingerprints are within Hamming distance k, their distances to any reference fingerprint (pivot) differ by at
most k. A pair is therefore pruned when the maximum difference between its two rows of the pivot table exceeds k, and
the exact Hamming distance is computed only for the remaining candidates.

A pivot table must fit in a single task, so the distinct fingerprints are partitioned into cells of bounded size such
that every near-duplicate pair shares a cell. Each cell builds its own pivot table.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate, union_all, with_group_aggregates
from shelfmark.llm import batches
from shelfmark.llm.components import (
    LINK_SCHEMA,
    contract_to_stars,
    connected_components,
)
from shelfmark.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
NUM_PIVOTS = 24
MAX_CELL_ROWS = 4096

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace the SimHash ``fingerprint``: a bit is set if it is set in over half of the shingle hashes.

    The full ``text`` is split on ASCII whitespace, with only A to Z lowercased. Shingles are space-joined word n-grams,
    including duplicates, and are hashed with XXH64. A text shorter than ``shingle_words`` forms a single shingle. Null
    or blank text has fingerprint 0.
    """

    def hash_shingles(text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        return np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            "<u8",
        )

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        hashes = [
            hash_shingles(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        counts = np.array([len(text_hashes) for text_hashes in hashes])
        bin_offsets = 256 * batches.lengths_to_parent_indices(counts)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
        ]
        return [
            np.packbits(
                2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
            )
            .view("<i8")
            .ravel()
        ]

    return batches.with_arrow_columns(
        docs, F.col("text"), compute_fingerprints, "fingerprint bigint"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint, component_id) for every input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the minimum doc_id in the
    connected component. Exact duplicates collapse to a single graph node. Null and blank texts share fingerprint 0 and
    are linked like any other. Duplicate rows are preserved. Rows with a null doc_id are also linked, and a component
    containing only such rows has a null id. Other columns are ignored.
    """
    return _assign_components(docs, shingle_words, max_distance, cell_rows).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the minimum doc_id, preserving all columns.

    Null ids sort last. Ties on doc_id are broken by text hash, and duplicate rows are reduced to one.
    """
    key = ["doc_id", "text_hash"]
    counts = (
        _assign_components(docs, shingle_words, max_distance, cell_rows)
        .groupBy("root", *key)
        .count()
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), *key)
    counts = with_group_aggregates(counts, ["root"], first=F.min(sort_key)).withColumn(
        "stays", sort_key == F.col("first")
    )
    # Usually few rows are dropped, so joining on only their keys can avoid shuffling the texts.
    duplicates = stage(
        counts.where("not stays or count > 1").select(
            F.struct(*key).alias("key"), "stays"
        )
    )
    join_key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))
    unique_docs = docs.join(duplicates, join_key == duplicates["key"], "left_anti")
    if duplicates.where("stays").isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        duplicates.where("stays"), join_key == duplicates["key"], "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    fingerprinted = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    doc_hashes = stage(
        fingerprinted.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"
        )
    )
    nodes = stage(
        doc_hashes.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    roots = connected_components(link_fingerprints(nodes, max_distance, cell_rows))
    nodes = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = nodes.withColumn("root", F.coalesce("root", "fingerprint"))
    nodes = with_group_aggregates(nodes, ["root"], component_id=F.min("least_id")).drop(
        "least_id"
    )
    return join_aggregate(doc_hashes, nodes, ["fingerprint"])


def link_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return (node, root) edges with the same connectivity as the near-duplicate graph of the distinct fingerprints.

    Each cell emits a spanning forest of its pairs, so a dense cluster produces fewer edges than it has nodes.
    """
    if not 0 <= max_distance < cell_rows.bit_length() - 1:
        raise ValueError(
            "max_distance may not be negative, and cell_rows must be at least 2 ** (max_distance + 1)."
        )

    def build_cell_edges(cell: pa.Table) -> pa.Table:
        fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
        verified_pairs = [
            pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance]
            for pairs in iter_candidate_pairs(fingerprints, max_distance)
        ]
        return contract_to_stars(*np.hstack(verified_pairs).view(np.int64))

    return (
        partition_into_cells(nodes, max_distance, cell_rows)
        .groupBy("cell", "mask")
        .applyInArrow(build_cell_edges, LINK_SCHEMA)
    )


def iter_candidate_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield batches of pairs whose distances to every pivot differ by at most ``max_distance``."""
    pivots = np.array(
        [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(NUM_PIVOTS)],
        np.uint64,
    )
    fingerprints = fingerprints[
        np.argsort(np.bitwise_count(fingerprints ^ pivots[0]), kind="stable")
    ]
    first_distances, *other_distances = np.bitwise_count(
        fingerprints ^ pivots[:, None]
    ).astype(np.int8)
    # Rows are sorted by distance to the first pivot, so the candidates for each distance form a contiguous window.
    for distance in np.unique(first_distances).tolist():
        start, end, window_end = np.searchsorted(
            first_distances, [distance, distance + 1, distance + max_distance + 1]
        )
        max_difference = np.zeros((end - start, window_end - start), np.int8)
        for distances in other_distances:
            differences = np.abs(
                distances[start:end, None] - distances[start:window_end]
            )
            np.maximum(max_difference, differences, out=max_difference)
        pairs = np.stack(np.nonzero(max_difference <= max_distance))
        yield fingerprints[start + pairs[:, pairs[0] < pairs[1]]]


def partition_into_cells(
    nodes: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return (cell, mask, fingerprint) with at most ``cell_rows`` rows per cell. Every near-duplicate pair shares a cell.

    All fingerprints start in one cell. An oversized cell splits the bits outside its mask into ``max_distance + 1``
    bands, at least one of which must match for a near-duplicate pair, and hash-partitions its rows once per band. Masks
    grow on every iteration and fingerprints are distinct, so even a dense cluster ends up in small cells.
    """
    key = ["cell", "mask"]
    zero = F.lit(0).cast("bigint")
    # Materialize the initial cell key as a regular column. As a literal it would turn the joins into nested loop joins.
    pending = stage(nodes.select(zero.alias("cell"), zero.alias("mask"), "fingerprint"))
    completed = []
    while not (
        oversized_cells := stage(
            pending.groupBy(*key).count().where(F.col("count") > cell_rows)
        )
    ).isEmpty():
        completed.append(pending.join(oversized_cells, key, "left_anti"))
        splits = oversized_cells.select(
            *key,
            F.explode(_refine_mask(F.col("mask"), max_distance + 1)).alias("finer"),
            F.ceil(2 * F.col("count") / cell_rows).alias("ways"),
        )
        bucket = F.pmod(
            F.xxhash64("cell", F.col("fingerprint").bitwiseAND(F.col("finer"))),
            F.col("ways"),
        )
        subcell_columns = (
            F.xxhash64("cell", "finer", bucket).alias("cell"),
            F.col("finer").alias("mask"),
            "fingerprint",
        )
        pending = stage(pending.join(splits, key).select(*subcell_columns))
    return union_all([*completed, pending])


def _refine_mask(mask: Column, n_bands: int) -> Column:
    """Split the unset bits of ``mask`` into ``n_bands`` bands and return one extended mask per band."""
    bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda n: F.call_function("shiftleft", F.expr("1L"), n),
    )
    unset_bits = F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def extend_mask(band: int) -> Column:
        band_bits = F.filter(unset_bits, lambda _, index: index % n_bands == band)
        return F.aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.array(*map(extend_mask, range(n_bands)))
