"""Helpers for processing a task's texts with NumPy, in Arrow slices of bounded size.

A task's working memory is a fixed multiple of ``SLICE_BYTES`` plus its longest text. Texts are never split or
truncated.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at a few slices, unless the session already configures a limit.

    The default batch size is 10,000 rows, and the JVM and Python each hold several off-heap copies of a batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array into slices of about ``slice_size`` bytes (for strings) or elements (for lists).

    Structs are sized by their first field.
    """
    payload = values.field(0) if pa.types.is_struct(values.type) else values
    lengths = (
        pc.list_value_length(payload)
        if pa.types.is_nested(payload.type)
        else pc.binary_length(payload)
    )
    boundaries = (
        np.flatnonzero(
            np.diff(
                np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // slice_size
            )
        )
        + 1
    )
    return (
        values[start:end]
        for start, end in pairwise([0, *boundaries, len(values)])
        if end > start
    )


def with_arrow_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` to slices of ``source``.

    Only ``source`` is serialized to Python. The UDF call is wrapped in the ``inline`` generator to keep the optimizer
    from duplicating it.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch, slice_size):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(compute(values), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return df.drop(*output_schema.names).select(
        "*", F.inline(F.array(process_batches(source)))
    )


def sum_counts(
    df: DataFrame,
    update_counts: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple,
) -> np.ndarray:
    """Aggregate counts into a fixed-shape array by calling ``update_counts`` on every batch of ``df``.

    Each task emits only its non-zero cells, which are summed by cell index, so no task receives all partial arrays.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(shape, np.int64)
        for batch in batches:
            update_counts(batch, partial_counts)
        cells = np.flatnonzero(partial_counts)
        yield pa.record_batch([cells, partial_counts.ravel()[cells]], ["cell", "n"])

    limit_arrow_batch_size(df.sparkSession)
    cells = (
        df.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    total_counts = np.zeros(shape, np.int64)
    total_counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return total_counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.LargeListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), values)


def unpack(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from a byte buffer and offsets. This is the inverse of ``unpack``."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order.

    Features that depend only on the word itself are computed on ``distinct``.
    """

    distinct: pa.Array
    numbers: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.per_text)])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize each text into the words matching ``WORD_PATTERN``. Null texts have no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = pc.dictionary_encode(tokens.flatten())
    word_ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[word_ids]
    text_indices = lengths_to_parent_indices(pc.list_value_length(tokens).to_numpy())[
        is_word
    ]
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        encoded.dictionary, word_ids[is_word].astype(np.intp), text_indices, word_counts
    )
