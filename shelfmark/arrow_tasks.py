"""Helpers for running Python on executors over bounded-size Arrow data: flat map and blockwise matching."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.frames import join_aggregate, union_all

BATCH_ROWS = 20_000
BATCH_BYTES = 32 * 2**20


def flat_map_rows(
    df: DataFrame,
    input_columns: Sequence[str],
    map_fn: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map ``map_fn`` over ``input_columns``, replacing them with its output. Other columns pass through."""
    passthrough_fields = [
        field for field in df.schema if field.name not in input_columns
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    added_schema = StructType.fromDDL(schema)
    added_types = to_arrow_schema(added_schema).types

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], output_rows: list[tuple]
    ) -> pa.RecordBatch:
        indices = pa.array(source_indices)
        arrays = [batch.column(name).take(indices) for name in passthrough_names]
        arrays += [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*output_rows), added_types)
        ]
        return pa.RecordBatch.from_arrays(
            arrays, passthrough_names + added_schema.names
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices = []
            output_rows = []
            buffered_bytes = 0
            for source_index, args in enumerate(
                zip(*(batch.column(name).to_pylist() for name in input_columns))
            ):
                for row in map_fn(*args):
                    source_indices.append(source_index)
                    output_rows.append(row)
                    buffered_bytes += sum(
                        len(value) for value in row if isinstance(value, bytes)
                    )
                    if len(output_rows) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                        yield build_batch(batch, source_indices, output_rows)
                        source_indices = []
                        output_rows = []
                        buffered_bytes = 0
            if output_rows:
                yield build_batch(batch, source_indices, output_rows)

    return df.mapInArrow(
        map_batches, StructType(passthrough_fields + added_schema.fields)
    )


def match_in_blocks(
    probes: DataFrame,
    items: DataFrame,
    keys: Sequence[str],
    match_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    rows_per_block: int,
) -> DataFrame:
    """Compare each probe (query) with every item that shares its key, without materializing the row pairs.

    Both sides are hash-partitioned into blocks within each key. ``match_fn`` receives one block from each side and
    returns only the top items per probe, so a hot key is split into many tasks of bounded size. The caller must merge
    the per-block results.
    """
    sides = {"probe": probes, "item": items}
    block_counts = (
        union_all(
            df.select(*keys, F.lit(True).alias(f"_is_{name}"))
            for name, df in sides.items()
        )
        .groupBy(*keys)
        .agg(
            *(
                F.ceil(F.count(f"_is_{name}") / rows_per_block).alias(f"_{name}_blocks")
                for name in sides
            )
        )
        .where("_probe_blocks > 0 and _item_blocks > 0")
    )
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def group_by_block_pair(side: str, other_side: str) -> GroupedData:
        columns = sides[side].columns
        replicated = join_aggregate(sides[side], block_counts, keys, "inner").select(
            F.struct(*keys).alias("_group"),
            F.pmod(F.xxhash64(*columns), F.col(f"_{side}_blocks")).alias(
                f"_{side}_block"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_blocks") - 1)).alias(
                f"_{other_side}_block"
            ),
            *columns,
        )
        return replicated.groupBy("_group", "_probe_block", "_item_block")

    def match_block_pair(probe_block: pa.Table, item_block: pa.Table) -> pa.Table:
        if not (probe_block.num_rows and item_block.num_rows):
            return result_schema.empty_table()
        return (
            match_fn(probe_block, item_block)
            .select(result_schema.names)
            .cast(result_schema)
        )

    return (
        group_by_block_pair("probe", "item")
        .cogroup(group_by_block_pair("item", "probe"))
        .applyInArrow(match_block_pair, schema)
    )
