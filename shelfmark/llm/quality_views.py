"""Two independent feature views of a document: text content and page metadata.

A view is a fixed list of features, each of which maps a document to a bucket. Bucket boundaries are also fixed, so
feature extraction needs no corpus statistics.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import let
from shelfmark.llm import batches


class Feature(NamedTuple):
    """A bucketed feature. ``ordered`` marks it as ordinal: adjacent buckets hold similar documents."""

    name: str
    buckets: int = 16
    ordered: bool = True


_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@^_~",
    "separators": b"/[\\]{|}",
}
_WORD_RATIO_FEATURES = (
    "short_words",
    "long_words",
    "repeated_words",
    "repeated_pairs",
    "doubled_words",
)
_COMMONEST_WORDS, _WORD_BUCKETS = 3, 64

VIEWS = {
    "content": [
        *(Feature(name) for name in (*_CHARACTER_CLASSES, *_WORD_RATIO_FEATURES)),
        *(
            Feature(f"commonest_word_{rank}", _WORD_BUCKETS, ordered=False)
            for rank in range(_COMMONEST_WORDS)
        ),
    ],
    "page": [
        Feature("source", 128, ordered=False),
        Feature("lang", 32, ordered=False),
        *(
            Feature(name, 40)
            for name in ("n_chars", "lines", "mean_line", "longest_line")
        ),
        Feature("lines_of_equal_length"),
    ],
}


def extract_features(docs: DataFrame) -> DataFrame:
    """Add ``content_view`` and ``page_view``, arrays with the bucket index of each feature in ``VIEWS``.

    The content view uses the characters and words of the full ``text``. The page view uses ``source``, ``lang``,
    ``n_chars`` and line lengths, but never line contents. Null text is treated as empty, null ``n_chars`` as zero,
    and a null ``source`` or ``lang`` as its own category. Existing view columns are overwritten.
    """
    with_content = batches.with_arrow_columns(
        docs, F.col("text"), _extract_content_features, "content_view array<smallint>"
    )
    line_lengths = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"), F.octet_length
    )
    return with_content.drop("page_view").withColumn(
        "page_view", let(line_lengths, _extract_page_features)
    )


def _extract_page_features(line_lengths: Column) -> Column:
    n_lines = F.size(line_lengths)
    size_metrics = {
        "n_chars": F.col("n_chars"),
        "lines": n_lines,
        "mean_line": F.octet_length("text") / n_lines,
        "longest_line": F.array_max(line_lengths),
    }

    def bucketize(feature: Feature) -> Column:
        if not feature.ordered:
            return F.pmod(F.xxhash64(feature.name), F.lit(feature.buckets))
        if feature.name in size_metrics:
            log_bucket = F.floor(
                2 * F.log2(F.greatest(size_metrics[feature.name], F.lit(1)))
            )
            return F.least(log_bucket, F.lit(feature.buckets - 1))
        return F.floor(
            feature.buckets * (1 - F.size(F.array_distinct(line_lengths)) / n_lines)
        )

    return F.array(*(bucketize(feature).cast("smallint") for feature in VIEWS["page"]))


def _extract_content_features(texts: pa.Array) -> list[pa.Array]:
    words = batches.split_words(texts)
    vocab_bytes, offsets = batches.unpack(words.distinct)
    text_word_keys, term_freqs = np.unique(
        words.owners * len(words.distinct) + words.numbers, return_counts=True
    )
    text_ids, word_ids = np.divmod(text_word_keys, len(words.distinct))

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, term_freqs * vocab_values[word_ids], len(texts))

    word_lengths = np.diff(offsets)
    n_words = np.maximum(words.per_text, 1)
    n_bytes = np.maximum(sum_per_text(word_lengths), 1)
    ratios = [
        sum_per_text(
            np.diff(
                batches.lengths_to_offsets(
                    np.isin(np.arange(256), list(chars)).take(vocab_bytes)
                )[offsets]
            )
        )
        / n_bytes
        for chars in _CHARACTER_CLASSES.values()
    ]
    n_repeated = words.per_text - np.bincount(text_ids, minlength=len(texts))
    counts = (
        sum_per_text(word_lengths <= 3),
        sum_per_text(word_lengths >= 12),
        n_repeated,
        *_count_repeated_bigrams(words),
    )
    ratios += [count / n_words for count in counts]
    # Square-root scaling gives finer buckets to small ratios, where small differences matter.
    buckets = np.minimum(np.sqrt(np.column_stack(ratios)) * 16, 15).astype(np.int16)
    word_buckets = (words.hashes() % (_WORD_BUCKETS - 1) + 1).astype(np.int64)
    view = np.column_stack(
        [
            buckets,
            _most_frequent_word_buckets(
                text_ids, term_freqs, word_buckets[word_ids], len(texts)
            ),
        ]
    )
    return [batches.to_list_array(view.ravel(), np.full(len(texts), view.shape[1]))]


def _count_repeated_bigrams(
    words: batches.TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two counts per text: bigrams that repeat an earlier bigram, and bigrams of two identical words."""
    same_text = words.owners[1:] == words.owners[:-1]
    text_ids, left, right = (
        values[same_text]
        for values in (words.owners[1:], words.numbers[:-1], words.numbers[1:])
    )
    n_texts = len(words.per_text)
    vocab_size = len(words.distinct)
    bigram_keys = np.sort((left * vocab_size + right) * n_texts + text_ids)
    repeat_text_ids = bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] % n_texts
    return np.bincount(repeat_text_ids, minlength=n_texts), np.bincount(
        text_ids[left == right], minlength=n_texts
    )


def _most_frequent_word_buckets(
    text_ids: np.ndarray, term_freqs: np.ndarray, buckets: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the buckets of each text's most frequent repeated words, padded with 0. Ties are broken by bucket."""
    text_ids, term_freqs, buckets = (
        values[term_freqs > 1] for values in (text_ids, term_freqs, buckets)
    )
    buckets = buckets[np.lexsort((buckets, -term_freqs, text_ids))]
    ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    is_top_word = ranks < _COMMONEST_WORDS
    top_buckets = np.zeros((n_texts, _COMMONEST_WORDS), np.int16)
    top_buckets[text_ids[is_top_word], ranks[is_top_word]] = buckets[is_top_word]
    return top_buckets
