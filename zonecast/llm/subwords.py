"""Subword tokenization with a pretrained byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from zonecast.llm.arrays import lengths_to_offsets, pack_binary, concat_ranges
from zonecast.llm.words import TokenizedTexts

_DEFAULT_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokens never span a space. Long runs are split because BPE merging is quadratic in pre-token length.
_PRETOKENIZE_PATTERN = " ?[^ ]{1,48}"


class SubwordTokenizer:
    """BPE tokenizer loaded from a tiktoken rank file, by default one in ``$TOKENIZER_DIR``.

    ``end`` is the end-of-text token id, one past the highest id in the vocabulary.
    """

    def __init__(self, path: str | None = None):
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCAB_FILE))
            .read_bytes()
            .splitlines()
        )
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.end = max(self._ranks.values()) + 1
        self.id_type = np.min_scalar_type(self.end)
        self.opens_word = np.ones(self.end + 1, bool)
        self.opens_word[list(self._ranks.values())] = [
            token.startswith(b" ") for token in self._ranks
        ]

    def encode(self, words: TokenizedTexts) -> pa.Array:
        """Return the packed token ids of each text, terminated by the ``end`` id.

        Each distinct word is encoded once, with a leading space.
        """
        encoding = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        token_ids = encoding.encode_to_numpy(
            words.spaced_vocabulary(), disallowed_special=()
        )
        token_ids = np.append(token_ids, self.end).astype(self.id_type)
        word_starts = np.flatnonzero(self.opens_word[token_ids])
        codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        token_counts = np.diff(word_starts, append=len(token_ids))[codes]
        return pack_binary(
            token_ids[concat_ranges(word_starts[codes], token_counts)],
            lengths_to_offsets(token_counts)[lengths_to_offsets(words.lengths + 1)],
        )
