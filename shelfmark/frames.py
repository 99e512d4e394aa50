"""DataFrame utilities that preserve parallelism when keys are heavily skewed."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfmark.functions.columns import column_named
from shelfmark.workspace import materialize

_NUM_ID_RANGES = 32


def union_all(dfs: Iterable[DataFrame], strict: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. ``strict`` requires identical schemas."""
    dfs = list(dfs)
    if strict and any(df.dtypes != dfs[0].dtypes for df in dfs):
        raise ValueError(
            "A strict union needs the same columns, in the same order and of the same types."
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def flatten_columns(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into top-level columns with dot-separated names. Arrays are left unchanged."""

    def flatten_column(
        column: Column, name: str, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten_column(
                    column[field.name], f"{name}.{field.name}", field.dataType
                )
        else:
            yield column.alias(name)

    leaf_groups = (
        flatten_column(column_named(field.name), field.name, field.dataType)
        for field in df.schema
    )
    return df.select([leaf for leaves in leaf_groups for leaf in leaves])


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame to a per-key aggregate using null-safe key equality.

    Adaptive query execution (AQE) splits a hot key only if both join inputs come directly from a shuffle, which is
    not the case for an aggregate on the join keys. Packing the keys into a single struct forces that shuffle.
    """
    join_key = F.struct(*keys)
    value_columns = [name for name in agg_df.columns if name not in keys]
    return df.join(
        agg_df.select(join_key.alias("_key"), *value_columns),
        join_key == F.col("_key"),
        how,
    ).drop("_key")


def fetch_by_ids(df: DataFrame, selected_df: DataFrame, id_column: str) -> DataFrame:
    """Join large rows to a staged selection on a numeric ID, scanning as few unselected rows as possible.

    The selected IDs are summarised as a few range predicates, which are pushed down so the scan skips the row groups
    between them. An empty selection reads no data.
    """
    id_expr = F.col(id_column)
    min_id, max_id = (
        selected_df.agg(agg_fn(id_expr).cast("double")).scalar()
        for agg_fn in (F.min, F.max)
    )
    bucketed = selected_df.withColumn(
        "_run",
        F.width_bucket(id_expr.cast("double"), min_id, max_id + 1, _NUM_ID_RANGES),
    )
    bounds = bucketed.groupBy("_run").agg(F.min(id_expr), F.max(id_expr)).collect()
    in_ranges = reduce(
        or_,
        ((id_expr >= lower) & (id_expr <= upper) for _, lower, upper in bounds),
        F.lit(False),
    )
    return repartition_small_scan(df.where(in_ranges), id_column).join(
        selected_df, id_column
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not force a whole group into one task."""
    agg_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_aggregate(df, agg_df, keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: str | Column
) -> DataFrame:
    """Return the first row per key by ``order``, nulls first. Uses partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, F.min_by, order)


def last_per_key(df: DataFrame, keys: Sequence[str], *order: str | Column) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _select_row_per_key(df, keys, F.max_by, order)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable, order: Sequence[str | Column]
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(values, F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def limit_per_key(
    df: DataFrame, keys: Sequence[str], order: str, limit: int | None
) -> DataFrame:
    """Return the first ``limit`` rows per key, or all rows if ``limit`` is ``None``.

    Spark's window group limit optimization also applies small limits before the shuffle. Limits above its threshold
    use a range-partitioned running count instead.
    """
    if limit is None:
        return df
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_preceding_aggregates(df, keys, [order], F.sum, _before=F.lit(1))
        return ranked.where(F.coalesce("_before", F.lit(0)) < limit).drop("_before")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return (
        df.withColumn("_position", row_number)
        .where(F.col("_position") <= limit)
        .drop("_position")
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    agg_fn: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Add a running aggregate (sum, min or max) of each value over the preceding rows with the same key.

    The first row of each key gets null. Range partitioning splits a hot key across partitions, and the window runs
    within each one. When a key spans partitions, an extra carry row supplies its aggregates from the earlier ones.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumns({**values, "_is_row": F.lit(True)})
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    partition_window = preceding.partitionBy(*keys).orderBy("_slice")
    row_window = preceding.partitionBy(*keys, "_slice").orderBy(
        F.asc_nulls_first("_is_row"), *order
    )
    carry_rows = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name in values))
        .withColumns({name: agg_fn(name).over(partition_window) for name in values})
        .dropna("all", subset=list(values))
    )
    cumulative = union_all([partitioned, carry_rows]).withColumns(
        {name: agg_fn(name).over(row_window) for name in values}
    )
    return cumulative.where("_is_row").drop("_slice", "_is_row")


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluated once per row regardless of how many filters and projections use them.

    The optimizer inlines a plain projection into every pushed-down filter, but does not inline a generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan before expensive per-row work if it would leave at least half the cores idle.

    Spark only creates fewer partitions than cores for small tables, so the shuffle is cheap.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
