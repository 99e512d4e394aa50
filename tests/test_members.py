"""A large member listing must not be broadcast, regardless of its size on disk."""

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import members
from tests.comparing import assert_same_rows
from tests.helpers import configured, get_executed_plan

DATASETS, DAYS = 1000, 28

# Date expression -> the members that it selects in every dataset.
EXPECTED_MEMBERS = {
    "latest": ["20250228"],
    "20250203": ["20250203"],
    "20250210:20250211": ["20250210", "20250211"],
    "20250301:": [],
}


@pytest.fixture(autouse=True)
def broadcasts_by_estimate_only(spark):
    """Disable AQE broadcasts, which are safe because they use runtime sizes, to isolate estimate-based broadcasts."""
    with configured(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def listing(spark, tmp_path_factory):
    """Return a listing with one member per dataset and day, which compresses to a very small Parquet file."""
    path = str(tmp_path_factory.mktemp("members") / "listing")
    spark.range(DATASETS * DAYS, numPartitions=1).selectExpr(
        "'common' as catalog_id",
        f"string(id div {DAYS}) as dataset_id",
        f"string(20250201 + id % {DAYS}) as member_id",
        "'2025-03-01' as created_date",
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def requests(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("members") / "requests")
    rows = [
        (request_id, "common", "7", dt_str, "csv")
        for request_id, dt_str in enumerate(EXPECTED_MEMBERS)
    ]
    spark.createDataFrame(rows, ["request_id", *members.SELECTION_KEY]).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture
def files(listing):
    return listing.withColumns(
        {"file_format": F.lit("csv"), "file_bytes": F.lit(b"a,b")}
    )


def assert_collected_rows_equal(df, columns, expected):
    assert "BroadcastExchange" not in get_executed_plan(df)
    assert_same_rows(
        [[row[name] for name in columns] for row in df.collect()], expected
    )


def test_resolves_requests_without_broadcast(requests, listing):
    selected_df, rejected_df = members.resolve_requests(requests, listing)
    expected = [
        (dt_str, member_id)
        for dt_str, member_ids in EXPECTED_MEMBERS.items()
        for member_id in member_ids
    ]
    assert_collected_rows_equal(selected_df, ["dt_str", "member_id"], expected)
    assert_collected_rows_equal(
        rejected_df, ["dt_str", "reason"], [("20250301:", "no_members")]
    )


def test_finds_unmatched_requests_without_adaptive_broadcast(spark, requests, listing):
    with configured(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "10mb"}):
        rejected_df = members.resolve_requests(requests, listing).rejected
        assert_collected_rows_equal(
            rejected_df, ["request_id", "reason"], [(3, "no_members")]
        )


def test_selects_addresses_without_broadcast(requests, listing):
    addresses_df = members.get_selected_addresses(
        requests.select(members.SELECTION_KEY), listing
    )
    expected = [
        ("7", member_id)
        for member_ids in EXPECTED_MEMBERS.values()
        for member_id in member_ids
    ]
    assert_collected_rows_equal(addresses_df, ["dataset_id", "member_id"], expected)


def test_computes_selection_sizes_without_broadcast(requests, listing, files):
    sizes_df = members.compute_selection_sizes(
        requests.select(members.SELECTION_KEY), listing, files
    )
    expected = [
        (dt_str, len(ids), len(ids), 3 * len(ids))
        for dt_str, ids in EXPECTED_MEMBERS.items()
        if ids
    ]
    assert_collected_rows_equal(sizes_df, ["dt_str", *members.SIZE_COLUMNS], expected)


def test_summarises_selections_without_broadcast(requests, listing, files):
    metrics_df = files.withColumn("file_count", F.lit(1))
    summaries_df = members.summarise_selections(
        requests.select(members.SELECTION_KEY),
        listing,
        metrics_df,
        {"file_count": F.sum},
    )
    expected = [
        (dt_str, len(member_ids))
        for dt_str, member_ids in EXPECTED_MEMBERS.items()
        if member_ids
    ]
    assert_collected_rows_equal(summaries_df, ["dt_str", "file_count"], expected)
