"""NumPy implementations of CRC32C and CRC64NVME, the two supported checksums with no Spark built-in.

CRCs are linear over XOR, so each message in a batch is split into short segments for vectorised processing. Each
segment's remainder is then shifted to the end of its message and XORed with the other remainders.
"""

from collections.abc import Sequence

import numpy as np

# Algorithm -> (digest size in bytes, bit-reversed generator polynomial).
PARAMETERS = {"CRC32C": (4, 0x82F63B78), "CRC64NVME": (8, 0x9A6C9329AC4BC9B5)}

_SEGMENT_BYTES = 64
_SEGMENTS_IN_CACHE = 8192


def crc_digests(algorithm: str, messages: Sequence[bytes]) -> list[bytes]:
    """Return the big-endian CRC digest of each message."""
    if not messages:
        return []
    digest_size, polynomial = PARAMETERS[algorithm]
    table = _build_lookup_table(np.dtype(f"<u{digest_size}"), polynomial)
    lengths = np.array([len(message) for message in messages])
    segment_counts = lengths // _SEGMENT_BYTES + 1
    ends = np.cumsum(segment_counts)

    # Leading zeros have no effect on a zeroed register, so left-padding does not change the remainder.
    padded = b"".join(
        message.rjust(count * _SEGMENT_BYTES, b"\0")
        for message, count in zip(messages, segment_counts)
    )
    segments = np.frombuffer(padded, np.uint8).reshape(-1, _SEGMENT_BYTES)
    block_starts = range(0, len(segments), _SEGMENTS_IN_CACHE)
    remainders = [
        _compute_remainders(table, segments[start : start + _SEGMENTS_IN_CACHE])
        for start in block_starts
    ]
    bytes_after = (
        np.repeat(ends, segment_counts) - np.arange(1, ends[-1] + 1)
    ) * _SEGMENT_BYTES

    initial = np.full(len(messages), 256**digest_size - 1, table.dtype)
    shifted = _append_zeros(
        table,
        np.concatenate([*remainders, initial]),
        np.concatenate([bytes_after, lengths]),
    )
    registers = (
        np.bitwise_xor.reduceat(shifted[: ends[-1]], ends - segment_counts)
        ^ shifted[ends[-1] :]
    )
    return [value.to_bytes(digest_size, "big") for value in (~registers).tolist()]


def _build_lookup_table(dtype: np.dtype, polynomial: int) -> np.ndarray:
    table = np.arange(256, dtype=dtype)
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * dtype.type(polynomial))
    return table


def _compute_remainders(table: np.ndarray, segments: np.ndarray) -> np.ndarray:
    registers = np.zeros(len(segments), table.dtype)
    for next_bytes in np.ascontiguousarray(segments.T):
        registers = table.take(registers.astype(np.uint8) ^ next_bytes) ^ (
            registers >> 8
        )
    return registers


def _append_zeros(
    table: np.ndarray, registers: np.ndarray, zero_counts: np.ndarray
) -> np.ndarray:
    """Advance each CRC register in place by the corresponding number of zero bytes, using repeated squaring."""
    bit_offsets = np.arange(0, 8 * table.itemsize, 8, dtype=table.dtype)
    single_bytes = np.arange(256, dtype=table.dtype) << bit_offsets[:, None]
    shift_table = table.take(single_bytes.astype(np.uint8)) ^ (single_bytes >> 8)

    def apply_shift(shift_table: np.ndarray, values: np.ndarray) -> np.ndarray:
        parts = [
            row.take((values >> offset).astype(np.uint8))
            for row, offset in zip(shift_table, bit_offsets)
        ]
        return np.bitwise_xor.reduce(parts)

    for bit in range(int(zero_counts.max()).bit_length()):
        indices = np.flatnonzero((zero_counts >> bit) & 1)
        registers[indices] = apply_shift(shift_table, registers[indices])
        shift_table = apply_shift(shift_table, shift_table)
    return registers
