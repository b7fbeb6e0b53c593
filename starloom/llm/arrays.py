"""Vectorised helpers for Spark tasks: size-limited slices of Arrow batches, ragged arrays and hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array. The array must not contain nulls."""
    _, offsets_buffer, data_buffer = values.buffers()
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def slice_batches(
    batches: Batches, column: str = "text", size: int = 1 << 19, rows: int = 1024
) -> Batches:
    """Slice batches to at most ``rows`` rows and ``size`` bytes of ``column``. An oversized value gets its own slice."""
    for batch in batches:
        _, offsets = get_bytes_and_offsets(batch[column])
        start = 0
        while start < batch.num_rows:
            rows_within_size = (
                np.searchsorted(offsets, offsets[start] + size, "right") - 1 - start
            )
            num_rows = int(min(max(rows_within_size, 1), rows))
            yield batch.slice(start, num_rows)
            start += num_rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive groups to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_group_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the lengths of consecutive groups."""
    group_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(lengths)[group_indices],
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def count_unique_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(changes(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets, reinterpreting uint64 as int64 as Spark integers are signed."""
    signed_values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(signed_values)
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in eight-byte chunks. Spans must be non-empty."""
    chunk_counts = (lengths + 7) // 8
    span_indices, chunk_indices = expand_group_indices(chunk_counts)
    remaining_bytes = lengths[span_indices] - 8 * chunk_indices
    chunks = (
        read_uint64_windows(data)[starts[span_indices] + 8 * chunk_indices]
        & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(chunk_counts)[:-1],
    )
