"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

One linear classifier uses content features and another uses page metadata (``quality_views``). In each round, each
classifier pseudo-labels the unlabelled documents it predicts with high confidence, and the other is refitted with
those labels. The final score combines their calibrated predictions.

Each classifier is a ridge regression on one-hot encoded feature buckets, so bucket co-occurrence counts are sufficient
statistics. A round therefore takes a single pass over the documents' features, and only a fixed-size count matrix is
collected to the driver.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.batches import lengths_to_offsets, sum_counts
from shelfmark.llm.quality_views import VIEWS
from shelfmark.workspace import stage

# In a co-occurrence matrix, the two labels come first, followed by the view's feature buckets.
_BUCKET_OFFSETS = {
    view: 2 + lengths_to_offsets([feature.buckets for feature in features])
    for view, features in VIEWS.items()
}
_WIDTH = int(max(offsets[-1] for offsets in _BUCKET_OFFSETS.values()))
_COUNTS_SHAPE = (len(VIEWS), _WIDTH, _WIDTH)


class ViewClassifier(NamedTuple):
    """Linear classifier for one view. The calibrated log-odds of good quality are the bias plus the bucket weights."""

    weights: np.ndarray
    bias: float

    def log_odds(self, buckets: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of bucket indices."""
        return self.weights[buckets].sum(axis=1) + self.bias


class QualityModel(NamedTuple):
    """Per-view classifiers, their ensemble weights and bias, and the pseudo-label count each received per round."""

    classifiers: dict[str, ViewClassifier]
    trust: dict[str, float]
    bias: float
    received: list[dict[str, int]]


def co_train(
    doc_features: DataFrame,
    labels: DataFrame,
    n_rounds: int = 3,
    confidence: float = 0.95,
    pseudo_weight: float = 0.25,
    calibration_rows: int = 20_000,
) -> QualityModel:
    """Train a quality model from document features and ``labels`` (doc_id, quality: 1 good, 0 bad).

    All labelled documents are used for training. A view pseudo-labels an unlabelled document if its probability reaches
    ``confidence``, unless the other view confidently disagrees. The total pseudo-label weight is capped at
    ``pseudo_weight`` times that of the true labels. Only calibration uses a sample (``calibration_rows`` labelled rows).

    Documents with a null doc_id, or with null, non-binary or conflicting labels, are treated as unlabelled. Unmatched
    labels are ignored. With only one class, all scores are biased towards it; with no labels, all scores are 0.5.
    """
    doc_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    doc_labels = stage(
        doc_labels.where(F.col("label").isin(0, 1)).withColumn(
            "label", F.col("label").cast("int")
        )
    )
    view_columns = [f"{view}_view" for view in VIEWS]
    examples = stage(
        doc_features.select("doc_id", *view_columns).join(doc_labels, "doc_id", "left")
    )
    labelled = examples.where("label is not null")
    unlabelled = examples.where("label is null").select(*view_columns)

    sample = (
        labelled.orderBy(F.xxhash64("doc_id"), *view_columns)
        .limit(calibration_rows)
        .toArrow()
    )
    labelled_counts = sum_counts(labelled, _count_labelled, _COUNTS_SHAPE)
    model = _fit_quality_model(labelled_counts, sample, [])
    for _ in range(n_rounds):
        pseudo_labelled_counts = _count_pseudo_labelled(
            unlabelled, model, np.log(confidence / (1 - confidence))
        )
        n_labelled, n_pseudo_labelled = (
            counts[:, 0, 0] + counts[:, 1, 1]
            for counts in (labelled_counts, pseudo_labelled_counts)
        )
        weights = pseudo_weight * np.minimum(
            1, n_labelled / np.maximum(n_pseudo_labelled, 1)
        )
        pseudo_label_history = [
            *model.received,
            dict(zip(VIEWS, n_pseudo_labelled.tolist())),
        ]
        model = _fit_quality_model(
            labelled_counts + weights[:, None, None] * pseudo_labelled_counts,
            sample,
            pseudo_label_history,
        )
    return model


def score_quality(
    doc_features: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability that a document is good) and the ``kept`` flag, without a shuffle.

    ``content_score`` and ``page_score`` are the per-view probabilities. The threshold is inclusive. Returns one row per
    input row, including duplicates and rows with nulls. Existing columns with these names are overwritten.
    """

    def compute_log_odds(view: str) -> Column:
        classifier = model.classifiers[view]
        offsets = _BUCKET_OFFSETS[view]
        weights = F.from_json(F.lit(str(classifier.weights.tolist())), "array<double>")
        buckets = (
            F.col(f"{view}_view")[position] + int(offset)
            for position, offset in enumerate(offsets[:-1])
        )
        return sum((weights[bucket] for bucket in buckets), F.lit(classifier.bias))

    def sigmoid(logit: Column) -> Column:
        return (1 + F.tanh(logit / 2)) / 2

    logits = {view: compute_log_odds(view) for view in VIEWS}
    score = sigmoid(
        sum((model.trust[view] * logits[view] for view in VIEWS), F.lit(model.bias))
    )
    score_columns = {
        "score": score,
        **{f"{view}_score": sigmoid(logits[view]) for view in VIEWS},
    }
    return (
        doc_features.drop("kept", *score_columns)
        .withColumns(score_columns)
        .withColumn("kept", F.col("score") >= threshold)
    )


def _get_bucket_indices(rows: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    """Return indices into the view's co-occurrence matrix, with shape (documents, features)."""
    values = pc.list_flatten(rows[f"{view}_view"]).to_numpy()
    return values.reshape(-1, len(VIEWS[view])) + _BUCKET_OFFSETS[view][:-1]


def _add_examples(counts: np.ndarray, buckets: np.ndarray, labels: np.ndarray) -> None:
    indices = np.column_stack([labels.astype(np.int64), buckets])
    pair_indices = indices[:, :, None] * _WIDTH + indices[:, None, :]
    counts += np.bincount(pair_indices.ravel(), minlength=counts.size).reshape(
        counts.shape
    )


def _count_labelled(batch: pa.RecordBatch, counts: np.ndarray) -> None:
    for view, view_counts in zip(VIEWS, counts):
        _add_examples(
            view_counts, _get_bucket_indices(batch, view), batch["label"].to_numpy()
        )


def _count_pseudo_labelled(
    unlabelled: DataFrame, model: QualityModel, logit_threshold: float
) -> np.ndarray:
    """Count co-occurrences per view over documents the other view pseudo-labels with |logit| >= ``logit_threshold``."""

    def count_batch(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        buckets = [_get_bucket_indices(batch, view) for view in VIEWS]
        logits = [
            model.classifiers[view].log_odds(view_buckets)
            for view, view_buckets in zip(VIEWS, buckets)
        ]
        for student, teacher in ((0, 1), (1, 0)):
            no_conflict = np.sign(logits[teacher]) * logits[student] > -logit_threshold
            is_selected = (np.abs(logits[teacher]) >= logit_threshold) & no_conflict
            _add_examples(
                counts[student],
                buckets[student][is_selected],
                logits[teacher][is_selected] > 0,
            )

    return sum_counts(unlabelled, count_batch, _COUNTS_SHAPE)


def _fit_quality_model(
    counts: np.ndarray, sample: pa.Table, pseudo_label_history: list[dict[str, int]]
) -> QualityModel:
    """Fit both view classifiers, then calibrate and combine them using leave-one-out predictions on the sample."""
    labels = sample["label"].to_numpy()
    classifiers, logits = {}, []
    for view, view_counts in zip(VIEWS, counts):
        bucket_slice = slice(2, _BUCKET_OFFSETS[view][-1])
        inverse = np.zeros((_WIDTH, _WIDTH))
        inverse[bucket_slice, bucket_slice] = np.linalg.inv(
            view_counts[bucket_slice, bucket_slice] + _build_penalty_matrix(view)
        )
        weights = inverse @ (view_counts[1] - view_counts[0])

        buckets = _get_bucket_indices(sample, view)
        leverage = sum(
            inverse[feature[:, None], buckets].sum(axis=1) for feature in buckets.T
        )
        loo_scores = (weights[buckets].sum(axis=1) - leverage * (2 * labels - 1)) / (
            1 - leverage
        )
        slope, bias = _fit_logistic(loo_scores[:, None], labels)
        classifiers[view] = ViewClassifier(slope * weights, bias)
        logits.append(slope * loo_scores + bias)
    *ensemble_weights, bias = _fit_logistic(np.column_stack(logits), labels)
    return QualityModel(
        classifiers, dict(zip(VIEWS, ensemble_weights)), bias, pseudo_label_history
    )


def _build_penalty_matrix(view: str) -> np.ndarray:
    """Build the regularisation matrix: a first-difference penalty for ordinal features and L2 for categorical ones."""
    offsets = _BUCKET_OFFSETS[view] - 2
    penalty = 1e-3 * np.eye(offsets[-1])
    for feature, start, end in zip(VIEWS[view], offsets, offsets[1:]):
        diff_matrix = np.diff(np.eye(feature.buckets), axis=0)
        penalty[start:end, start:end] += (
            diff_matrix.T @ diff_matrix
            if feature.ordered
            else 20 * np.eye(feature.buckets)
        )
    return penalty


def _fit_logistic(scores: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit Platt scaling and return a slope per score column, then the bias. Refits with negative slopes fixed at 0."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    inputs = np.column_stack([scores, np.ones(len(labels))])
    ridge = 1e-3 * np.eye(inputs.shape[1])

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + weights @ ridge @ weights / 2
        )

    weights, step = np.zeros(inputs.shape[1]), np.ones(inputs.shape[1])
    while np.abs(step).max() > 1e-6:
        predicted = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + ridge
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - predicted) - ridge @ weights
        )
        while np.abs(step).max() > 1e-6 and loss(weights + step) >= loss(weights):
            step /= 2
        weights += step
    if (weights[:-1] < 0).any():
        return _fit_logistic(scores * (weights[:-1] > 0), labels)
    return weights.tolist()
