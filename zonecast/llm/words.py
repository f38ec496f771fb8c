"""Batch word tokenization with dictionary encoding, so each distinct word is stored and hashed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from zonecast.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]

    def spaced_vocabulary(self) -> str:
        """Concatenate the vocabulary into one string, with a space before each word."""
        return (
            unpack_binary(pc.binary_replace_slice(self.vocabulary, 0, 0, " "))[0]
            .tobytes()
            .decode(errors="replace")
        )


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    token_lists = pc.ascii_split_whitespace(
        texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    )
    words = token_lists.flatten()
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.indices.to_numpy(), offsets, encoded.dictionary)


def tokenize_on_whitespace(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. A null text produces no tokens."""
    return _tokenize(pc.ascii_lower(texts.fill_null("")))


def tokenize_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Lowercase the texts and split on whitespace and punctuation. A null text produces no tokens."""
    data, offsets = unpack_binary(pc.utf8_lower(texts))
    data = np.frombuffer(bytearray(data).translate(_PUNCTUATION_TO_SPACE), np.uint8)
    # In UTF-8, Latin-1 symbols start with C2, and typographic spaces, dashes and quotes start with E2 80.
    symbol_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(data == 0xE2)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    data[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = 32
    return _tokenize(pack_binary(data, offsets).view(pa.string()))


def hash_shingles(
    words: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's shingles of ``shingle_size`` words, and the shingle count per text.

    A shorter text becomes a single shingle, and a text without words has none.
    """
    lengths = words.lengths
    starts = lengths_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
    counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    return (
        ngram_hashes(padded, shingle_size)[concat_ranges(starts[:-1], counts)],
        counts,
    )
