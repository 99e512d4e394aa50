import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import jobs, mixing
from tests.comparing import assert_same_rows
from tests.helpers import configured
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, document, write_corpus


def assert_mixed_to_targets(rows, weights, budget=1):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in docs) for source, docs in rows_by_source.items()
    }
    for source, target in brute_force.compute_mix_targets(
        source_sizes, weights, budget
    ).items():
        docs, full_copies = rows_by_source[source], target // (
            source_sizes[source] or 1
        )
        assert (
            abs(sum(row.taken for row in docs) - target)
            <= max(row.size for row in docs) / 2 + 1e-6
        )
        for row in docs:
            assert (row.source_size, row.target) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size <= 3 * row.size
            assert row.copies in (full_copies, full_copies + 1)


def test_source_mix_caps_and_redistributes_targets_deterministically(spark, tmp_path):
    rng = random.Random(0)
    doc_counts = {
        "B": 40,
        "Z": 1,
        "a10": 3,
        "a9": 300,
        "empty": 0,
        "é": 60,
        "～": 15,
        "😀": 25,
        None: 20,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        document(n, "word " * rng.randint(1, 60), source=source)
        for n, source in enumerate(sources)
    ]
    rows += [
        document(1000 + n, text, source="é") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        document(2000, None, source="empty"),
        *[document(None, "x y", source="B")] * 2,
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows)
    mixed_rows = jobs.source_mix(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:2] for row in mixed_rows],
        [(row[0], len(brute_force.split_words(row[1]))) for row in rows],
    )
    assert_mixed_to_targets(mixed_rows, dict(zip(doc_counts, cycle([1, 2, 3]))))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(jobs.source_mix(spark, corpus_dir), mixed_rows)


def test_sampling_rates_match_inclusion_probabilities(spark):
    size = F.lit([1, 1, 4, 4, 9, 100])[F.col("id") % 6].cast("int")
    docs_df = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), size).alias("text")
    )
    draws_df = mixing.with_size_and_draw(docs_df.withColumn("source", F.lit("web")))
    mixed_df = mixing.with_copy_counts(
        draws_df, mixing.plan_mix(draws_df, [1], budget=0.92)
    )
    rates = (
        mixed_df.groupBy("size", "inclusion")
        .agg(F.avg("copies").alias("rate"))
        .orderBy("size")
        .collect()
    )
    assert [row.inclusion / rates[0].inclusion for row in rates[:3]] == pytest.approx(
        [1, 2, 3]
    )
    assert rates[3].inclusion == rates[3].rate == 1
    assert [row.rate for row in rates] == pytest.approx(
        [row.inclusion for row in rates], abs=0.03
    )


def test_mix_documents_replicates_full_rows_with_per_source_weights(spark):
    weights = {"a": 1, None: 5}
    rows = [
        document(n, f"{n} " * (n % 7), source=["a", None, "unnamed"][n % 3])
        for n in range(60)
    ]
    rows.append(document(99, "long " * 300_000, source="unnamed"))
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["size", "row", "scale"], F.lit("mine"))
    )
    draws_df = mixing.with_size_and_draw(docs_df, seed=3)
    plan = mixing.plan_mix(draws_df, weights, budget=2**-11)
    copy_count_rows = mixing.with_copy_counts(draws_df, plan).drop("text").collect()
    assert_mixed_to_targets(copy_count_rows, {**weights, "unnamed": 0}, 2**-11)
    copies_by_id = Counter({row.doc_id: row.copies for row in copy_count_rows})
    expected = [
        (*row, "mine", "mine", "mine")
        for row in rows
        for _ in range(copies_by_id[row[0]])
    ]
    assert_same_rows(mixing.mix_documents(docs_df, plan, seed=3), expected)
