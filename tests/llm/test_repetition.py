import random

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import jobs
from shelfmark.llm.repetition import RepetitionLimits, judge_repetition
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, prose

METRIC_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words dup_line_coverage dup_ngram_coverage".split()


def make_distinct_words(start, end):
    return " ".join(f"w{index:03}" for index in range(start, end))


def test_metrics_match_brute_force_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é#", "\n", "\r\n", "\t", " ", "<c> ", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "x" * 3_000_000,
        prose(1, 30_000) * 2,
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"n_words": F.lit("mine"), "KEPT": F.lit(7)}
    )
    expected = [
        (doc_id, *brute_force.compute_repetition_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        judge_repetition(docs_df).select("doc_id", *METRIC_COLUMNS), expected
    )


def test_rules_enforce_thresholds(spark):
    long_line = "x" * 200
    cases = {
        make_distinct_words(0, 50): [],
        make_distinct_words(0, 49): ["too_short"],
        None: ["too_short"],
        f"{make_distinct_words(0, 90)} {make_distinct_words(0, 10)}": [],
        f"{make_distinct_words(0, 89)} {make_distinct_words(0, 11)}": [
            "repeated_10_grams"
        ],
        f"{long_line}\n{make_distinct_words(0, 60)}\n{long_line}": ["repeated_lines"],
        " ".join(
            f"a b c {make_distinct_words(3 * n, 3 * n + 3)}" for n in range(10)
        ): [],
        " ".join(f"a b c {make_distinct_words(3 * n, 3 * n + 2)}" for n in range(10)): [
            "repeated_words"
        ],
    }
    for row in judge_repetition(create_documents_df(spark, cases)).collect():
        assert row.failed_rules == cases[row.text]
        assert row.kept == (not cases[row.text])
        assert row.base_failed == bool(
            {"too_short", "repeated_words"} & set(cases[row.text])
        )


def test_rejects_ngram_size_below_minimum(spark):
    with pytest.raises(ValueError):
        judge_repetition(
            create_documents_df(spark, []), RepetitionLimits(ngram_coverage=((2, 0.2),))
        )


def test_repetition_job_matches_brute_force(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    expected = [
        (row.doc_id, *brute_force.compute_repetition_metrics(row.text)) for row in docs
    ]
    assert_same_rows(
        jobs.repetition_verdicts(spark, sample_dir).select("doc_id", *METRIC_COLUMNS),
        expected,
    )
