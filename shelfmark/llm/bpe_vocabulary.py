"""A byte-level BPE vocabulary stored as lookup tables for vectorized token operations."""

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

DEFAULT_FILE = "byte_bpe_50k.json"
NO_TOKEN = -1
NO_MERGE_RANK = 2**30


class Vocabulary(NamedTuple):
    """Lookup tables (a few MB) built from a tokenizer file. Merges are indexed by rank; lower ranks apply first."""

    spellings: pa.Array
    special_tokens: dict[bytes, int]
    byte_tokens: np.ndarray
    # Indexed by rank: the input token pair, packed into one key, and the resulting token.
    pairs: pd.Index
    merged: np.ndarray
    # Indexed by token ID: the rank of the merge that produces the token, or -1 for a single byte.
    made_at: np.ndarray
    # Trie of token byte sequences. Edge n, keyed by 256 * node + byte, leads to node n + 1 and may complete a token.
    edges: pd.Index | None = None
    completed: np.ndarray | None = None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE_RANK`` if the pair has no merge rule."""
        ranks = self.pairs.get_indexer(
            left.astype(np.int64) * len(self.spellings) + right
        )
        return np.where(ranks < 0, NO_MERGE_RANK, ranks)

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` crosses the token boundary when encoding each pair's bytes.

        The merges that produced the two tokens are undone in reverse order. At each step, the tokens adjacent to the
        boundary must not merge before the rank at which either was merged into a longer token.
        """
        pairs = self.pairs.to_numpy()
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self.rank(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                (self.made_at[left] >= 0) | (self.made_at[right] >= 0)
            )
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            undo_left = self.made_at[left] > self.made_at[right]
            last_rank = self.made_at[np.where(undo_left, left, right)]
            head, tail = np.divmod(pairs[last_rank], len(self.spellings))
            # Equal-rank merges apply left to right, so the boundary pair takes precedence over the same pair on its right.
            left = np.where(undo_left, tail, left)
            right = np.where(undo_left, right, head)
            rank_limit = last_rank + ~undo_left
        return is_compatible


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a ``tokenizers`` JSON file, defaulting to ``DEFAULT_FILE`` in $TOKENIZER_DIR.

    Raises ValueError unless the file describes plain byte-level BPE. Truncation and padding settings are ignored.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer(tokenizer)
    ids, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    special_tokens = {
        token["content"].encode(): token["id"] for token in tokenizer["added_tokens"]
    }

    # The file stores visible Latin-1 bytes as is and maps the rest, in order, to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 256))
    id_to_bytes = [b""] * (max(*ids.values(), *special_tokens.values()) + 1)
    for token_text, token in ids.items():
        id_to_bytes[token] = token_text.translate(unicode_to_byte).encode(
            "latin-1", "ignore"
        )
    for token_bytes, token in special_tokens.items():
        id_to_bytes[token] = token_bytes
    byte_to_unicode = {byte: code_point for code_point, byte in unicode_to_byte.items()}
    byte_tokens = np.array(
        [ids[chr(byte_to_unicode.get(byte, byte))] for byte in range(256)]
    )

    left, right, merged = (
        np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64)
        .reshape(-1, 3)
        .T
    )
    ranks = np.arange(len(merges))
    token_ranks = np.full(len(id_to_bytes), -1)
    token_ranks[merged] = ranks
    if (token_ranks[merged] != ranks).any() or (
        np.maximum(token_ranks[left], token_ranks[right]) >= ranks
    ).any():
        raise ValueError(
            "Every token must be made by one merge, of tokens that were made before it."
        )
    pairs = pd.Index(left * len(id_to_bytes) + right)
    vocabulary = Vocabulary(
        pa.array(id_to_bytes, pa.large_binary()),
        special_tokens,
        byte_tokens,
        pairs,
        merged,
        token_ranks,
    )

    # A token is a valid candidate only if encoding its own bytes reproduces it.
    reachable = set(byte_tokens.tolist())
    for head, tail, token in np.column_stack([left, right, merged])[
        vocabulary.compatible(left, right, ranks)
    ].tolist():
        if head in reachable and tail in reachable:
            reachable.add(token)
    return _with_trie(vocabulary, {id_to_bytes[token]: token for token in reachable})


def _validate_tokenizer(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = [
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if "merges" not in model or not is_byte_level or any(unsupported_options):
        raise ValueError(
            "Only byte-level BPE without a normalizer, affixes or dropout is supported."
        )


def _with_trie(vocabulary: Vocabulary, tokens: dict[bytes, int]) -> Vocabulary:
    edges, token_by_node = {}, {}
    for token_bytes, token in tokens.items():
        node = 0
        for byte in token_bytes:
            node = edges.setdefault(256 * node + byte, len(edges) + 1)
        token_by_node[node] = token
    token_by_edge = np.array(
        [token_by_node.get(node, NO_TOKEN) for node in edges.values()]
    )
    return vocabulary._replace(edges=pd.Index(list(edges)), completed=token_by_edge)
