from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfmark.workspace import materialize, self_contained_step, stage
from tests.comparing import collect_sorted_rows
from tests.helpers import configured


def test_failed_write_preserves_previous_version(spark, output):
    output.table("numbers").write(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        output.table("numbers").write(failing_df)
    assert collect_sorted_rows(output.table("numbers").latest()) == [(0,), (1,)]
    output.table("numbers").write(spark.range(5, 6))
    assert collect_sorted_rows(output.table("numbers").history()) == [
        (0, 0),
        (1, 0),
        (5, 1),
    ]


def test_existing_version_is_not_overwritten(spark, output):
    table = output.table("batches")
    table.write(spark.range(1), 7)
    assert collect_sorted_rows(table.write(spark.range(5), 7)) == [(0,)]
    assert list(table.versions()) == [7]


def test_layer_replaces_only_matching_keys(spark, output):
    table = output.table("layers")
    for rows in (
        [("a", 1), ("a", 2), ("b", 3), (None, 4)],
        [("a", 5), ("a", 5), (None, 6)],
        [],
        [(None, 7)],
    ):
        table.write(spark.createDataFrame(rows, "key string, value int"))
    assert collect_sorted_rows(output.table("layers").merged(["key"])) == [
        ("a", 5),
        ("a", 5),
        ("b", 3),
        (None, 7),
    ]


def test_upsert_respects_max_layers(spark, output):
    table, expected = output.table("state"), {}
    for version, key in enumerate(["a", None, "b", "a", None]):
        table.upsert(
            spark.createDataFrame([(key, version)], "key string, value int"),
            ["key"],
            version,
            max_layers=2,
        )
        expected[key] = version
        assert dict(collect_sorted_rows(table.merged(["key"]))) == expected
        assert table.layers().select("version").distinct().count() <= 2


def test_compaction_preserves_rows_in_single_layer(spark, output):
    table = output.table("layers")
    for rows in ([("a", 1), ("b", 2), ("b", 2)], [("a", 3)]):
        table.write(spark.createDataFrame(rows, "key string, value int"))
    table.compact(["key"])
    assert collect_sorted_rows(table.layers()) == [
        ("a", 3, 2),
        ("b", 2, 2),
        ("b", 2, 2),
    ]


def test_reading_missing_table_raises_file_not_found(output):
    with pytest.raises(FileNotFoundError):
        output.table("nothing").latest()


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            staged_files = stage(spark.range(3)).inputFiles()
            checkpointed_df = materialize(spark.range(3))
    assert staged_files and all(str(tmp_path) in path for path in staged_files)
    assert list(tmp_path.glob("*/rdd-*/part-*")) and checkpointed_df.count() == 3


def test_self_contained_step_cleans_up_only_its_own_staged_files(spark):
    before_df = stage(spark.range(1))
    with self_contained_step():
        staged_files = stage(spark.range(2)).inputFiles()
    after_df = stage(spark.range(3))
    assert staged_files and not any(
        Path(urlparse(file).path).exists() for file in staged_files
    )
    assert (before_df.count(), after_df.count()) == (1, 3)
