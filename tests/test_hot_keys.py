"""Skew join tests: with broadcast joins disabled, a hot key holding half the rows must be split across tasks."""

import pytest

from shelfmark.operators import events, integrity, reading
from shelfmark.operators.registry import report_elements
from tests.comparing import collect_sorted_rows
from tests.helpers import configured, get_executed_plan

NUM_ROWS = 20_000


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows have the key 'hot'."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id",
        "'common' as catalog_id",
        "if(id % 2 = 0, 'hot', string(id % 1000)) as key",
        "sha2(hex(id), 256) as text",
    )


def test_read_member_rows_uses_skew_join_for_hot_member(skewed):
    rows_df = skewed.selectExpr(
        "catalog_id", "key as dataset_id", "'v1' as member_id", "text"
    )
    result_df = reading.read_member_rows(
        rows_df, rows_df.drop("text").distinct(), "latest"
    )
    assert "skew=true" in get_executed_plan(result_df)
    assert result_df.count() == NUM_ROWS


def test_verify_uses_skew_join_for_hot_dataset(skewed):
    no_checksum_exprs = [
        "text as file_name",
        "string(null) as checksum_text",
        "string(null) as checksum_algorithm",
    ]
    files_df = skewed.selectExpr(
        "catalog_id",
        "key as dataset_id",
        "binary(text) as file_bytes",
        *no_checksum_exprs,
    )
    datasets_df = skewed.where("id < 100").selectExpr(
        "catalog_id", "key dataset_id", "array('Glue') delivery_channels"
    )
    verified_df = integrity.verify(files_df, datasets_df)
    assert "skew=true" in get_executed_plan(verified_df)
    assert (
        verified_df.where("dataset_id = 'hot' and verdict = 'skipped'").count()
        == NUM_ROWS // 2
    )


def test_apply_element_changes_uses_skew_join_for_hot_element(skewed):
    requests_df = skewed.selectExpr(
        "id as request_id",
        "if(id < 1000, 'create', 'patch') as verb",
        "'report' as parent_id",
        "key as entity_id",
        "to_json(struct(text as description, id as path)) as payload",
    )
    elements_df = report_elements.apply_element_changes(requests_df).rows
    assert "skew=true" in get_executed_plan(elements_df)
    assert collect_sorted_rows(
        elements_df.where("element_id = 'hot'"), "element_path", "refused_calls"
    ) == [(str(NUM_ROWS - 2), 499)]


def test_resume_after_uses_skew_join_for_hot_catalog(skewed):
    events_df = skewed.selectExpr(
        "id as arrival_no",
        "key as catalog_id",
        "string(id) as event_id",
        "text as event_type",
    )
    resumed_df = events.resume_after(events_df, {"hot": "10"})
    assert "skew=true" in get_executed_plan(resumed_df)
    assert resumed_df.count() == NUM_ROWS - 6
