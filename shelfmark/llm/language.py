"""Language identification for multilingual documents.

Each word is assumed to come from one language, and its likelihood under that language is computed from its byte
n-grams. Expectation-maximisation (EM) estimates each text's mixture weights. Languages are then selected greedily in
descending weight order, each only if it improves the log-likelihood by more than a penalty. The selection
follows Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm import batches

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
BUCKET_BITS = 16
MAX_LANGUAGES = 256

_SCHEMA = (
    "lang_pred string, score double, languages array<string>, shares array<double>"
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Interpolation weight of the background n-gram distribution, which is pooled over all languages.
_SMOOTHING = 0.02
# Names and loanwords can appear in any text, so a word's likelihood ratio against a language is capped at this value
# plus the word count. This tolerates about one outlier word at any text length, but not a whole passage.
_OUTLIER_ODDS = 1000
# EM has converged for a text when the changes in its shares and log-likelihood are within these tolerances.
_SHARE_TOLERANCE, _FIT_TOLERANCE = 1e-3, 0.5


class LanguageModel(NamedTuple):
    """Log-probabilities of hashed n-grams, one row per language. At most 64 MiB, regardless of training set size."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on the full ``text`` of documents labelled with ``lang``. Rows missing either are ignored.

    Raises ValueError if ``lang`` has more than ``MAX_LANGUAGES`` distinct values.
    """
    labelled = docs.select("lang", "text").where("lang is not null")
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")

    def count_ngrams(batch: pa.RecordBatch, ngram_counts: np.ndarray) -> None:
        for language in batch["lang"].unique().to_pylist():
            row = ngram_counts[languages.index(language)]
            for texts in batches.iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = _split_alphabetic_words(texts)
                word_counts = np.bincount(words.numbers, minlength=len(words.distinct))
                for word_indices, buckets in _iter_hashed_ngrams(words.distinct):
                    row += np.bincount(
                        buckets, word_counts[word_indices], len(row)
                    ).astype(np.int64)

    counts = batches.sum_counts(
        labelled, count_ngrams, (len(languages), 2**BUCKET_BITS)
    )
    trained_indices = np.flatnonzero(counts.any(axis=1))
    language_probs = counts[trained_indices] / counts[trained_indices].sum(
        axis=1, keepdims=True
    )
    background_probs = (language_probs.sum(axis=0) + 2.0**-BUCKET_BITS) / (
        len(trained_indices) + 1
    )
    smoothed = (1 - _SMOOTHING) * language_probs + _SMOOTHING * background_probs
    return LanguageModel(
        [languages[index] for index in trained_indices],
        np.log(smoothed).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add the ``languages`` detected in the full ``text`` and their word ``shares``, largest first, without a shuffle.

    ``lang_pred`` is the top language. ``score`` is its share times its probability relative to unselected languages.
    Each additional language must improve the log-likelihood by ``penalty`` times the log of the word count.

    If the text is null or has no letters, or the model has no languages, the result is 'und', score 0 and empty
    arrays. Ties are broken by language sort order. Returns one row per input row, including duplicates, and overwrites
    existing columns that have an output column's name.
    """
    language_names = pa.array(model.languages, pa.string())

    def predict_batch(texts: pa.Array) -> list:
        is_scorable = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_scorable = is_scorable & bool(model.languages)
        shares = np.zeros((len(texts), max(len(language_names), 1)))
        scores = np.zeros(len(texts))
        if is_scorable.any():
            words = _split_alphabetic_words(texts.filter(is_scorable))
            likelihoods = _word_likelihoods(words.distinct, model).take(
                words.numbers, axis=1
            )
            shares[is_scorable], scores[is_scorable] = _select_languages(
                likelihoods, words.per_text, penalty
            )
        ranking = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, ranking, axis=1)
        is_selected = shares > 0
        return [
            language_names.take(pa.array(ranking[:, 0], mask=~is_scorable)).fill_null(
                UNDETERMINED
            ),
            scores.clip(0, 1),
            batches.to_list_array(
                language_names.take(ranking[is_selected]), is_selected.sum(axis=1)
            ),
            batches.to_list_array(shares[is_selected], is_selected.sum(axis=1)),
        ]

    # A slice holds one likelihood per word and language, so use smaller slices for models with more languages.
    slice_bytes = batches.SLICE_BYTES // (1 + len(model.languages) // 16)
    return batches.with_arrow_columns(
        docs, F.col("text"), predict_batch, _SCHEMA, slice_bytes
    )


def _split_alphabetic_words(texts: pa.Array) -> batches.TokenizedTexts:
    data, offsets = batches.unpack(texts)
    return batches.split_words(batches.pack(_LETTERS_ONLY.take(data), offsets))


def _iter_hashed_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hash buckets) for each n-gram size from 2 up. Words are space-padded on both sides."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    data, offsets = batches.unpack(
        pc.binary_join_element_wise(space, pc.utf8_lower(words), space, separator)
    )
    word_indices = batches.lengths_to_parent_indices(np.diff(offsets))
    hashes = data * _HASH_MULTIPLIER
    for shift in range(1, MAX_NGRAM_SIZE):
        hashes = (hashes[:-1] + data[shift:]) * _HASH_MULTIPLIER
        within_word = word_indices[:-shift] == word_indices[shift:]
        yield word_indices[shift:][within_word], (
            hashes[within_word] >> (32 - BUCKET_BITS)
        ).astype(np.intp)


def _word_likelihoods(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return likelihoods of shape (languages, words), relative to each word's most likely language."""
    log_likelihoods = np.zeros((len(model.languages), len(words)))
    for word_indices, buckets in _iter_hashed_ngrams(words):
        for total, log_probabilities in zip(log_likelihoods, model.log_probabilities):
            total += np.bincount(
                word_indices, log_probabilities.take(buckets), len(words)
            )
    # Every n-gram size covers the same letters, so average across sizes to avoid double counting.
    return np.exp(
        (log_likelihoods - log_likelihoods.max(axis=0)) / (MAX_NGRAM_SIZE - 1)
    ).astype(np.float32)


def fit_mixtures(
    likelihoods: np.ndarray, lengths: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages. Return shares of shape (languages, texts) and log-likelihoods.

    Convergence is checked per text, so a result does not depend on the other texts in the batch.
    """
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    loglik = np.full(len(lengths), -np.inf)
    active_indices = np.arange(len(lengths))
    while len(active_indices):
        starts = batches.lengths_to_offsets(lengths)[:-1]
        weighted = np.repeat(shares[:, active_indices], lengths, axis=1) * likelihoods
        marginals = weighted.sum(axis=0)
        new_shares = np.add.reduceat(weighted / marginals, starts, axis=1) / lengths
        new_loglik = np.add.reduceat(np.log(marginals), starts, dtype=float)
        unconverged = (
            np.abs(new_shares - shares[:, active_indices]).max(axis=0)
            > _SHARE_TOLERANCE
        )
        unconverged |= new_loglik - loglik[active_indices] > _FIT_TOLERANCE
        shares[:, active_indices], loglik[active_indices] = new_shares, new_loglik
        if not unconverged.all():
            likelihoods = likelihoods.compress(np.repeat(unconverged, lengths), axis=1)
            lengths = lengths[unconverged]
            active_indices = active_indices[unconverged]
    return shares, loglik


def _select_languages(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select each text's languages. Return shares of shape (texts, languages) and top-language scores."""
    text_indices = np.arange(len(lengths))
    likelihoods = np.maximum(
        likelihoods,
        np.repeat((1 / (_OUTLIER_ODDS + lengths)).astype(np.float32), lengths),
    )
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods),
        batches.lengths_to_offsets(lengths)[:-1],
        axis=1,
        dtype=float,
    )
    unrestricted_shares, max_loglik = fit_mixtures(
        likelihoods, lengths, np.ones_like(monolingual_loglik, bool)
    )
    primary, *candidates = np.argsort(-unrestricted_shares, axis=0, kind="stable")
    shares = np.zeros(monolingual_loglik.shape)
    loglik = monolingual_loglik[primary, text_indices]
    min_gain = penalty * np.log1p(lengths)
    shares[primary, text_indices] = 1
    for candidate in candidates:
        # The mixture of all languages is an upper bound on the log-likelihood, so skip texts already close to it.
        can_improve = max_loglik - loglik > min_gain
        if not can_improve.any():
            break
        allowed = shares > 0
        allowed[candidate, text_indices] = True
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, lengths), axis=1
        )
        new_shares, new_loglik = fit_mixtures(
            active_likelihoods, lengths[can_improve], allowed[:, can_improve]
        )
        is_accepted = new_loglik - loglik[can_improve] > min_gain[can_improve]
        improved = text_indices[can_improve][is_accepted]
        shares[:, improved], loglik[improved] = (
            new_shares[:, is_accepted],
            new_loglik[is_accepted],
        )
    unselected_odds = np.exp(
        np.where(shares > 0, -np.inf, np.minimum(monolingual_loglik - loglik, 0))
    ).sum(axis=0)
    return shares.T, shares.max(axis=0) / (1 + unselected_odds)
