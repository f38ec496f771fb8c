"""NumPy and Arrow helpers for the ragged arrays that tasks work on."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers: the golden ratio, and the two of the SplitMix64 finaliser.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit integers in which every bit affects every other."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``length`` values, in about log2(``length``) passes."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    hashes = values = values.astype(np.uint64, copy=False)
    covered = 1
    for bit in f"{length:b}"[1:]:
        hashes = hashes[:-covered] * pow(_BASE, covered, 2**64) + hashes[covered:]
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * _BASE + values[covered:]
            covered += 1
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the segments starts when they are laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of the segments, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, end to end."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first row, and wherever any of the columns differs from the row before."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def overlapping_windows(
    lengths: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """The fewest windows that cover every segment: each one's segment, and its start within it."""
    counts = np.where(lengths > 0, 1 + -(-np.maximum(lengths - width, 0) // stride), 0)
    return lengths_to_segment_ids(counts), concat_ranges(0, counts) * stride


def bounded_slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive segments whose total length is at most ``most``; a longer segment comes alone."""
    first = 0
    while first < len(offsets) - 1:
        end = max(
            first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        )
        yield first, end
        first = end


def slice_by_bytes(values: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """Strings or binaries in slices of bounded size, so that memory does not follow the batch's row count."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    return (
        values[first:end]
        for first, end in bounded_slices(lengths_to_offsets(lengths), most_bytes)
    )


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The contents of strings or binaries as one array of ``dtype``, and each value's offset in it."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``unpack``: one binary value per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(data: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list value per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), data)
