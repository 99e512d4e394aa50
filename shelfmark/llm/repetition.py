"""Quality rules that measure repetition within a text.

Word n-grams are hashed with a rolling polynomial hash that is extended by one word per step. An n-gram can repeat
only if its prefix does, so each step processes only the few n-grams that the previous step found to be duplicated.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import matching_condition_names
from shelfmark.llm import batches

SYMBOLS = b"#*$%&|<>"
MIN_NGRAM_SIZE = 3

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    dup_line_coverage double, dup_ngram_coverage array<double>"""


class RepetitionLimits(NamedTuple):
    """Thresholds a text must meet to be kept. Coverage limits follow Rae et al., "Scaling Language Models" (2021)."""

    min_words: int = 50
    repeat_percent: int = 50
    line_coverage: float = 0.2
    ngram_coverage: tuple[tuple[int, float], ...] = (
        (5, 0.15),
        (6, 0.14),
        (7, 0.13),
        (8, 0.12),
        (9, 0.11),
        (10, 0.1),
    )


def judge_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics and rule results, computed over the full ``text`` without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in trigrams that occur at least twice, including the first occurrence.
    - ``dup_line_coverage``, ``dup_ngram_coverage``: the fraction of ``word_chars`` in lines, and in n-grams of each
      configured size, that duplicate earlier ones. Overlaps are counted once.
    - ``base_failed``: too few words or too many repeated words. ``failed_rules`` lists every rule the text violates,
      and ``kept`` is true when that list is empty.

    Null, empty or blank text scores zero on all metrics and fails as too short. Limits are inclusive. Each input row,
    including duplicates, produces one output row. Existing columns with an output column's name are overwritten.
    """
    sizes = [size for size, _ in limits.ngram_coverage]
    if not sizes or min(sizes) < MIN_NGRAM_SIZE:
        raise ValueError(
            f"Give at least one n-gram length, and none below {MIN_NGRAM_SIZE}."
        )
    metrics = batches.with_arrow_columns(
        docs,
        F.col("text"),
        lambda texts: _compute_repetition_metrics(texts, sizes),
        _SCHEMA,
    )
    is_too_short = F.col("n_words") < limits.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > limits.repeat_percent * F.col(
        "n_words"
    )
    failed_rules = matching_condition_names(
        too_short=is_too_short,
        repeated_words=is_repetitive,
        repeated_lines=F.col("dup_line_coverage") > limits.line_coverage,
        **{
            f"repeated_{size}_grams": F.col("dup_ngram_coverage")[index] > limit
            for index, (size, limit) in enumerate(limits.ngram_coverage)
        },
    )
    rule_results = {
        "base_failed": is_too_short | is_repetitive,
        "kept": F.size(failed_rules) == 0,
        "failed_rules": failed_rules,
    }
    return metrics.drop(*rule_results).withColumns(rule_results)


def _compute_repetition_metrics(texts: pa.Array, ngram_sizes: list[int]) -> list:
    words = batches.split_words(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.numbers]
    char_offsets = batches.lengths_to_offsets(word_lengths)
    word_chars = words.total(word_lengths)
    vocab_bytes, offsets = batches.unpack(words.distinct)
    symbol_counts = np.diff(
        batches.lengths_to_offsets(_IS_SYMBOL.take(vocab_bytes))[offsets]
    )

    def count_covered(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Count the words and characters per text that are covered by at least one of the given n-grams."""
        ends = np.minimum(starts + size, np.append(starts[1:], len(word_lengths)))
        span_lengths = (ends - starts, char_offsets[ends] - char_offsets[starts])
        return tuple(
            np.bincount(words.owners[starts], lengths, len(texts)).astype(np.int64)
            for lengths in span_lengths
        )

    n_repeat_words, dup_ngram_chars = None, {}
    for size, starts, is_duplicate in _find_repeated_ngrams(words, max(ngram_sizes)):
        if size == MIN_NGRAM_SIZE:
            n_repeat_words = count_covered(starts, size)[0]
        dup_ngram_chars[size] = count_covered(starts[is_duplicate], size)[1]
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts)
    denominator = np.maximum(word_chars, 1)
    coverage = np.column_stack(
        [dup_ngram_chars[size] / denominator for size in ngram_sizes]
    )
    return [
        words.per_text,
        word_chars,
        words.total(symbol_counts[words.numbers]),
        n_dup_lines,
        n_repeat_words,
        dup_line_chars / denominator,
        batches.to_list_array(coverage.ravel(), np.full(len(texts), len(ngram_sizes))),
    ]


def _find_repeated_ngrams(
    words: batches.TokenizedTexts, max_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size, the start positions of n-grams repeated within a text, and a mask of non-first occurrences."""
    word_hashes = words.hashes()[words.numbers]
    text_ends = np.repeat(np.cumsum(words.per_text), words.per_text)
    starts = np.arange(len(word_hashes))
    rolling_hashes = words.owners.astype(np.uint64)
    for size in range(1, max_size + 1):
        in_bounds = starts + size <= text_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * _HASH_BASE + word_hashes[starts + (size - 1)]
        )
        if size >= MIN_NGRAM_SIZE:
            is_repeated = pd.Series(rolling_hashes).duplicated(keep=False).to_numpy()
            starts = starts[is_repeated]
            rolling_hashes = rolling_hashes[is_repeated]
            yield size, starts, pd.Series(rolling_hashes).duplicated().to_numpy()


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that duplicate an earlier line and the word characters they contain."""
    text_lines = pc.split_pattern(texts.fill_null(""), "\n")
    lines = text_lines.flatten()
    text_ids = batches.lengths_to_parent_indices(
        pc.list_value_length(text_lines).to_numpy()
    )
    is_duplicate = (
        pd.Series(
            text_ids * len(lines) + pc.dictionary_encode(lines).indices.to_numpy()
        )
        .duplicated()
        .to_numpy()
    )
    words = batches.split_words(lines.filter(is_duplicate))
    word_chars = words.total(pc.utf8_length(words.distinct).to_numpy()[words.numbers])
    text_ids = text_ids[is_duplicate]
    return np.bincount(text_ids[word_chars > 0], minlength=len(texts)), np.bincount(
        text_ids, word_chars, len(texts)
    )
