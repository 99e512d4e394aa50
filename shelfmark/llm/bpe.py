"""Byte-level BPE encoding and decoding, using speculative tokenization with verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible (Berglund and van
der Merwe, "Formalizing BPE Tokenization", 2023). The encoder proposes tokens for each distinct word in a slice by
greedy longest match, validates all adjacent pairs at once, and falls back to rank-ordered merging only for words with
an incompatible pair.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm import batches
from shelfmark.llm.bpe_vocabulary import NO_MERGE_RANK, NO_TOKEN, Vocabulary
from shelfmark.llm.bpe_words import word_offsets

# Vectorized merging is quadratic in word length, so longer words are merged individually with a heap.
_LONG_WORD_BYTES = 256


def encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``token_ids`` by tokenizing the full ``text``, matching the ``tokenizers`` library's output.

    Special tokens in the text are mapped to their IDs, but none are added. Null or empty text produces no tokens. Each
    input row, including duplicates, produces one output row, with no shuffle.
    """

    def encode_slice(texts: pa.Array) -> list[pa.Array]:
        return [encode_texts(texts, vocabulary)]

    return batches.with_arrow_columns(
        df, F.col("text"), encode_slice, "token_ids array<int>", 2 * batches.SLICE_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids`` to text, including special tokens.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode_slice(token_lists: pa.Array) -> list[list[str]]:
        return [decode_lists(token_lists, vocabulary)]

    return batches.with_arrow_columns(
        df, F.col("token_ids"), decode_slice, "decoded string", batches.SLICE_BYTES // 4
    )


def round_trip(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

    def round_trip_slice(texts: pa.Array) -> list:
        token_lists = encode_texts(texts, vocabulary)
        return [token_lists, decode_lists(token_lists, vocabulary)]

    schema = "token_ids array<int>, decoded string"
    return batches.with_arrow_columns(
        df, F.col("text"), round_trip_slice, schema, 2 * batches.SLICE_BYTES
    )


def decode_lists(token_lists: pa.Array, vocabulary: Vocabulary) -> list[str]:
    """Decode each list of token IDs to a string."""
    ids = token_lists.flatten().fill_null(NO_TOKEN).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(vocabulary.spellings))
    data, offsets = batches.unpack(
        vocabulary.spellings.take(pa.array(ids, mask=is_unknown))
    )
    texts = batches.pack(
        data,
        offsets[
            batches.lengths_to_offsets(
                pc.list_value_length(token_lists).fill_null(0).to_numpy()
            )
        ],
    )
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text as a list of token IDs. Each distinct word is encoded only once."""
    data, text_offsets = batches.unpack(texts)
    offsets = word_offsets(data, text_offsets, vocabulary.special_tokens)
    words = pc.dictionary_encode(batches.pack(data, offsets).cast(pa.large_binary()))
    word_tokens = _encode_words(words.dictionary, vocabulary).take(words.indices)
    return pa.LargeListArray.from_arrays(
        word_tokens.offsets.take(np.searchsorted(offsets, text_offsets)),
        word_tokens.values,
    )


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each word as a list of token IDs.

    All steps share ``tokens_by_pos``, which stores each token at the position of its first byte.
    """
    data, offsets = batches.unpack(words)
    lengths = np.diff(offsets)
    tokens_by_pos = propose_greedy_tokens(data, offsets, vocabulary)
    is_invalid = find_invalid_encodings(tokens_by_pos, offsets, vocabulary)
    np.copyto(
        tokens_by_pos,
        vocabulary.byte_tokens.take(data),
        where=np.repeat(is_invalid, lengths),
    )
    use_vectorized = is_invalid & (lengths <= _LONG_WORD_BYTES)
    _merge_vectorized(
        tokens_by_pos,
        np.flatnonzero(np.repeat(use_vectorized, lengths)),
        lengths[use_vectorized],
        vocabulary,
    )
    for word_idx in np.flatnonzero(is_invalid & ~use_vectorized):
        _merge_with_heap(
            tokens_by_pos[offsets[word_idx] : offsets[word_idx + 1]], vocabulary
        )

    for word_idx in np.flatnonzero(
        pc.is_in(words, pa.array(list(vocabulary.special_tokens), words.type))
    ):
        tokens_by_pos[offsets[word_idx] : offsets[word_idx + 1]] = NO_TOKEN
        tokens_by_pos[offsets[word_idx]] = vocabulary.special_tokens[
            words[word_idx].as_py()
        ]
    positions = np.flatnonzero(tokens_by_pos != NO_TOKEN)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(positions, offsets), tokens_by_pos[positions].astype(np.int32)
    )


def propose_greedy_tokens(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Tokenize each word by greedy longest match.

    Traverses the trie from all byte positions at once, then chains the longest matches from the start of each word.
    """
    word_ends = np.repeat(offsets[1:], np.diff(offsets))
    longest_tokens = np.empty(len(data), np.int64)
    match_ends = np.empty(len(data), np.int64)
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    depth = 0
    while len(starts):
        edges = vocabulary.edges.get_indexer(256 * nodes + data[starts + depth])
        starts = starts[edges >= 0]
        edges = edges[edges >= 0]
        depth = depth + 1
        tokens = vocabulary.completed[edges]
        match_starts = starts[tokens != NO_TOKEN]
        longest_tokens[match_starts], match_ends[match_starts] = (
            tokens[tokens != NO_TOKEN],
            match_starts + depth,
        )
        has_more = starts + depth < word_ends[starts]
        starts = starts[has_more]
        nodes = edges[has_more] + 1

    tokens_by_pos = np.full(len(data), NO_TOKEN)
    positions = offsets[:-1]
    while len(positions):
        tokens_by_pos[positions] = longest_tokens[positions]
        positions = match_ends[positions][match_ends[positions] < word_ends[positions]]
    return tokens_by_pos


def find_invalid_encodings(
    tokens_by_pos: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return a boolean mask of the words whose proposed tokens contain an incompatible adjacent pair."""
    positions = np.flatnonzero(tokens_by_pos != NO_TOKEN)
    tokens = tokens_by_pos[positions]
    word_indices = batches.lengths_to_parent_indices(np.diff(offsets))[positions]
    pairs = np.flatnonzero(word_indices[:-1] == word_indices[1:])
    invalid_pairs = pairs[~vocabulary.compatible(tokens[pairs], tokens[pairs + 1])]
    return np.bincount(word_indices[invalid_pairs], minlength=len(offsets) - 1) > 0


def _merge_vectorized(
    tokens_by_pos: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    vocabulary: Vocabulary,
) -> None:
    """Apply exact BPE to many words in place. Each iteration merges the leftmost lowest-rank pair in every word."""

    def get_ranks(left: np.ndarray, distance: int) -> np.ndarray:
        return vocabulary.rank(
            tokens_by_pos[positions[left]], tokens_by_pos[positions[left + distance]]
        )

    ranks = vocabulary.rank(
        tokens_by_pos[positions], tokens_by_pos[np.roll(positions, -1)]
    )
    ranks[np.cumsum(lengths) - 1] = NO_MERGE_RANK
    while len(positions):
        offsets = batches.lengths_to_offsets(lengths)
        min_keys = np.minimum.reduceat(
            ranks << 32 | np.arange(len(ranks)), offsets[:-1]
        )
        can_merge = min_keys >> 32 < NO_MERGE_RANK
        idx = min_keys[can_merge] & (2**32 - 1)
        tokens_by_pos[positions[idx]], tokens_by_pos[positions[idx + 1]] = (
            vocabulary.merged[ranks[idx]],
            NO_TOKEN,
        )
        left_pairs = idx[idx > offsets[:-1][can_merge]] - 1
        right_pairs = idx[idx + 2 < offsets[1:][can_merge]]
        ranks[idx] = NO_MERGE_RANK
        ranks[left_pairs], ranks[right_pairs] = get_ranks(left_pairs, 1), get_ranks(
            right_pairs, 2
        )
        is_active = np.repeat(can_merge, lengths)
        is_active[idx + 1] = False
        positions, ranks, lengths = (
            positions[is_active],
            ranks[is_active],
            lengths[can_merge] - 1,
        )


def _merge_with_heap(tokens_by_pos: np.ndarray, vocabulary: Vocabulary) -> None:
    """Apply exact BPE to a single word in place, in O(n log n) time."""
    tokens = tokens_by_pos.tolist()
    end = len(tokens_by_pos)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 1))
    heap = []

    def get_pair_key(left: int) -> int:
        has_pair = left >= 0 and tokens[left] != NO_TOKEN and next_pos[left] < end
        return (
            tokens[left] * len(vocabulary.spellings) + tokens[next_pos[left]]
            if has_pair
            else NO_TOKEN
        )

    def push_candidate(left: int) -> None:
        if (pair_key := get_pair_key(left)) in vocabulary.pairs:
            heapq.heappush(heap, (vocabulary.pairs.get_loc(pair_key), left, pair_key))

    for left in range(end):
        push_candidate(left)
    while heap:
        rank, left, pair_key = heapq.heappop(heap)
        if pair_key == get_pair_key(left):
            tokens[left], tokens[next_pos[left]] = (
                int(vocabulary.merged[rank]),
                NO_TOKEN,
            )
            next_pos[left] = next_pos[next_pos[left]]
            prev_pos[next_pos[left]] = left
            push_candidate(prev_pos[left])
            push_candidate(left)
    tokens_by_pos[:] = tokens
