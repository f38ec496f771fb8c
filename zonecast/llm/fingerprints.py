"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), an LSH for edit distance.

Each k-mer is tagged with its occurrence index, so repeated k-mers are distinct. For each hash function,
the tagged k-mers with the smallest hashes are selected, sorted by text position and hashed as a tuple. Two
texts match in a slot only if they share those k-mers in the same order, so reordering a text's paragraphs
changes its fingerprint, whereas plain MinHash would treat the result as a duplicate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    lit,
    regexp_extract_all,
    size,
    zip_with,
)

from zonecast.llm.arrays import to_list_array, ngram_hashes, mix64, run_start_mask

_SLOT_DIGITS = 8
_CHUNK_KMERS = 4096


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of ``slots`` hashed tuples, each with ``order`` k-mers of ``k`` code points.

    Texts are never truncated. Null is treated as empty, and texts with too few k-mers are padded with a
    non-character sentinel. Identical texts get identical fingerprints, regardless of other columns.
    """

    k: int = 8
    order: int = 2
    slots: int = 64
    seed: int = 0

    def __post_init__(self):
        if min(self.k, self.order, self.slots) < 1:
            raise ValueError("k, order and slots must be at least 1")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint as a hex string with eight digits per slot. Requires no shuffle."""
        return self.fingerprints(text)[0]

    def fingerprints(self, *texts: Column | str) -> Column:
        """Return an array with one fingerprint per column. Duplicate texts in a batch are hashed once."""

        def fingerprint_batch(*columns: pa.Array) -> pa.Array:
            encoded = pa.chunked_array(
                [column.fill_null("") for column in columns]
            ).dictionary_encode()
            multipliers = self.multipliers()
            signatures = pa.array(
                [
                    self.sign(text.as_py(), multipliers)
                    for text in encoded.chunks[-1].dictionary
                ]
            )
            indices = np.stack(
                [chunk.indices.to_numpy() for chunk in encoded.chunks], axis=1
            )
            return to_list_array(
                signatures.take(indices.ravel()),
                np.arange(len(indices) + 1) * len(columns),
            )

        return arrow_udf(fingerprint_batch, "array<string>")(*texts)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching slots in two fingerprints (0 to 1), or null if either is null."""
        slots = (
            regexp_extract_all(side, lit("." * _SLOT_DIGITS), 0)
            for side in (left, right)
        )
        return (
            size(array_remove(zip_with(*slots, lambda a, b: a == b), False))
            / self.slots
        )

    def multipliers(self) -> np.ndarray:
        """Return one multiplier per slot. Each is odd, so multiplication permutes the 32-bit hash space."""
        return (
            mix64(
                np.arange(1, self.slots + 1, dtype=np.uint64)
                + (self.seed % 2**32 << 32)
            ).astype(np.uint32)
            | 1
        )

    def sign(self, text: str, multipliers: np.ndarray) -> str:
        code_points = np.frombuffer(
            text.encode("utf-32-le").ljust(4 * (self.k + self.order - 1), b"\xff"),
            np.uint32,
        )
        kmers = ngram_hashes(code_points, self.k) >> 32
        # Sorting by (k-mer, position) makes each k-mer's occurrences contiguous and keeps them in text order.
        positions = np.arange(len(kmers), dtype=np.uint64)
        packed = np.sort(kmers << 32 | positions)
        sorted_kmers = packed >> 32 << 32
        tagged_kmers = mix64(
            sorted_kmers
            | positions
            - np.maximum.accumulate(positions * run_start_mask(sorted_kmers))
        ).astype(np.uint32)

        chunk_starts = range(
            0, max(len(tagged_kmers) - self.order + 1, 1), max(_CHUNK_KMERS, self.order)
        )
        min_indices = [
            start + self._smallest(multipliers[:, None] * tagged_kmers[start:end])
            for start, end in zip(chunk_starts, [*chunk_starts[1:], None])
        ]
        min_indices = np.hstack(min_indices)
        if len(chunk_starts) > 1:
            min_indices = np.take_along_axis(
                min_indices,
                self._smallest(multipliers[:, None] * tagged_kmers[min_indices]),
                axis=1,
            )
        in_text_order = kmers[np.sort(packed[min_indices].astype(np.uint32), axis=1)]
        return (
            ngram_hashes(in_text_order.ravel(), self.order)[:: self.order]
            .astype(">u4")
            .tobytes()
            .hex()
        )

    def _smallest(self, hashes: np.ndarray) -> np.ndarray:
        """Return the column indices of each row's ``order`` smallest values. Modifies ``hashes`` in place."""
        rows = np.arange(self.slots)
        min_indices = np.empty((self.slots, self.order), np.int64)
        for rank in range(self.order):
            min_indices[:, rank] = hashes.argmin(axis=1)
            hashes[rows, min_indices[:, rank]] = 2**32 - 1
        return min_indices
