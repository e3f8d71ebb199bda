"""Ragged arrays and 64-bit hashing in NumPy. ``offsets`` holds each row's start index, then the last row's end."""

import numpy as np
import pyarrow as pa

# Odd constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
# The base of a second rolling hash, independent of the default one.
SECOND_HASH_BASE = _MIX_SECOND

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true elements in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def window_coverage_mask(
    starts: np.ndarray, window_length: int, size: int
) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by the windows at ``starts``."""
    window_ends = np.zeros(size, np.int64)
    window_ends[starts] = starts + window_length
    return np.maximum.accumulate(window_ends) > np.arange(size)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from UTF-8 bytes and offsets, without copying the bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def read_prefix_uint64(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span, in eight-byte chunks."""
    sizes = ends - starts
    hashes = (
        mix64(read_prefix_uint64(data, starts, sizes)) + sizes.view(np.uint64) * GOLDEN
    )
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) // 8
    chunk_indices = concat_ranges(np.ones_like(long_spans), n_extra_chunks)
    chunk_starts = np.repeat(starts[long_spans], n_extra_chunks) + 8 * chunk_indices
    chunk_hashes = mix64(
        read_prefix_uint64(
            data,
            chunk_starts,
            np.repeat(ends[long_spans], n_extra_chunks) - chunk_starts,
        )
        + mix64(chunk_indices)
    )
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
    )
    return mix64(hashes)


class RollingHash:
    """Karp-Rabin rolling hash over a sequence of hashes. Hashes any contiguous span in constant time."""

    def __init__(self, hashes: np.ndarray, base: int = GOLDEN):
        self._undo = np.cumprod(
            np.full(len(hashes) + 1, pow(base, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes.view(np.uint64) * np.cumprod(np.full(len(hashes), base, np.uint64)),
            out=self._sums[1:],
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash of each span as a signed int64, as Spark requires."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._undo[starts]
        ).view(np.int64)
