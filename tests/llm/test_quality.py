import pytest
from pyspark.sql import functions as F

from shelfmark.llm import jobs
from shelfmark.llm.quality import co_train, score_quality
from shelfmark.llm.quality_views import VIEWS, extract_features
from shelfmark.workspace import stage
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    document,
    create_documents_df,
    make_low_quality_text,
    prose,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_holdout_predictions_are_accurate_and_calibrated(spark, sample_dir):
    features_df = stage(
        extract_features(jobs.read_table(spark, sample_dir, "documents"))
    )
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    scored_df = score_quality(
        features_df, co_train(features_df, labels_df.where("doc_id % 2 = 0"))
    )
    rows = (
        scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .select("quality", "kept", "score")
        .collect()
    )
    good_preds, bad_preds = (
        [row.kept for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert sum(good_preds) / len(good_preds) > 0.98
    assert sum(bad_preds) / len(bad_preds) < 0.1
    assert sum(row.score for row in rows) / len(rows) == pytest.approx(
        len(good_preds) / len(rows), abs=0.03
    )


def test_co_training_propagates_pseudo_labels_between_views(spark):
    # All low-quality labels come from 'farm'. 'mill' is unlabelled, so the page view can only learn it from pseudo-labels.
    rows = [document(n, prose(n)) for n in range(300)]
    rows += [
        document(n, prose(n).replace(" ", "$"), source="farm" if n < 400 else "mill")
        for n in range(300, 500)
    ]
    features_df = stage(
        extract_features(spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2))
    )
    labels_df = spark.createDataFrame(
        [(n, int(n < 300)) for n in range(240, 360)], LABELS_SCHEMA
    )

    def compute_mean_mill_page_score(model):
        return (
            score_quality(features_df, model)
            .where("source = 'mill'")
            .agg(F.avg("page_score"))
            .first()[0]
        )

    baseline_model, co_trained_model = (
        co_train(features_df, labels_df, num_rounds) for num_rounds in (0, 2)
    )
    assert all(
        count > 100
        for label_counts in co_trained_model.received
        for count in label_counts.values()
    )
    assert (
        compute_mean_mill_page_score(co_trained_model)
        < compute_mean_mill_page_score(baseline_model) - 0.2
    )


@pytest.mark.parametrize(
    ("labels", "all_kept"),
    [
        ([], True),
        ([(0, None), (1, 7), (2, 0), (2, 1), (99, 0), (None, 0)], True),
        ([(8, 0), (9, 0), (9, 0)], False),
    ],
)
def test_scores_edge_case_rows_with_no_valid_labels_or_single_class(
    spark, labels, all_kept
):
    rows = [
        document(*id_and_text)
        for id_and_text in enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_low_quality_text(1),
                make_low_quality_text(2),
                prose(1, 400_000),
            ]
        )
    ]
    docs_df = spark.createDataFrame(
        [*rows, rows[3], (None,) * 5, (11, "x", None, None, -5)], DOCUMENTS_SCHEMA
    ).coalesce(2)
    features_df = stage(
        extract_features(
            docs_df.withColumns(
                dict.fromkeys(["label", "score", "page_view"], F.lit("mine"))
            )
        )
    )
    scored_rows = score_quality(
        features_df,
        co_train(features_df, spark.createDataFrame(labels, LABELS_SCHEMA), 1),
    ).collect()
    assert len(scored_rows) == len(rows) + 3
    assert all(
        row.kept == all_kept and (row.score == 0.5) == all_kept and row.label == "mine"
        for row in scored_rows
    )
    for row in scored_rows:
        for view, features in VIEWS.items():
            bucket_feature_pairs = zip(row[f"{view}_view"], features, strict=True)
            assert all(
                0 <= bucket < feature.buckets
                for bucket, feature in bucket_feature_pairs
            )


def test_views_are_independent_of_each_other_and_of_other_rows(spark):
    text = prose(3)
    [baseline] = extract_features(create_documents_df(spark, [text])).collect()
    rows = [
        document(1, make_low_quality_text(0)),
        document(2, text, "bb", "other"),
        document(3, text.upper()),
    ]
    _, changed_metadata, uppercased = extract_features(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1)
    ).collect()
    assert (
        changed_metadata.content_view == baseline.content_view
        and changed_metadata.page_view != baseline.page_view
    )
    assert (
        uppercased.content_view != baseline.content_view
        and uppercased.page_view == baseline.page_view
    )
