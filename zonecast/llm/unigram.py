"""A word-level unigram model with add-one smoothing, used as the baseline for language model scores."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log10

from zonecast.llm.arrays import lengths_to_offsets
from zonecast.llm.blocks import partition_into_blocks, with_corpus_counts
from zonecast.llm.rows import DOC_KEY, DOC_KEY_SCHEMA
from zonecast.llm.words import TokenizedTexts, tokenize_on_whitespace

_BLOCK_BYTES = 8 * 2**20
_WORD_COUNTS_SCHEMA = f"""
    {DOC_KEY_SCHEMA}, training boolean, copies long,
    n_tokens long, n_known long, log_counts double, vocabulary_share double, ids binary
"""


class _TokenizedBlock:
    """A block's distinct token hashes, their training counts, and each text's tokens as indices into them."""

    def __init__(self, block: pa.Table):
        self.words = words = tokenize_on_whitespace(block["text"])
        # Append an end-of-sequence token, with hash 0, to every text.
        self.keys, key_indices = np.unique(
            np.append(words.vocabulary_hashes(), np.uint64(0)), return_inverse=True
        )
        self.codes = key_indices[
            np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        ]
        train_weights = block["copies"].to_numpy() * block["training"].to_numpy()
        self.counts = np.bincount(
            self.codes, np.repeat(train_weights, words.lengths + 1)
        )


def count_words(
    texts: DataFrame, encode: Callable[[TokenizedTexts], pa.Array]
) -> DataFrame:
    """Look up the tokens of each keyed ``text`` row in the token counts of all rows flagged as ``training``.

    Returns one row per key and flag, as input for ``with_unigram_scores``. ``encode`` builds the ``ids``
    column from the same tokens, which saves a pass over the corpus.
    """

    def count_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens = _TokenizedBlock(block)
        return tokens.keys, tokens.counts

    def aggregate_per_text(block: pa.Table, corpus_counts: np.ndarray) -> pa.Table:
        tokens = _TokenizedBlock(block)
        starts = lengths_to_offsets(tokens.words.lengths + 1)[:-1]
        # Each token's shares sum to one across blocks, so the sum of all shares is the vocabulary size.
        vocabulary_share = np.zeros(block.num_rows)
        vocabulary_share[0] = np.sum(tokens.counts / np.maximum(corpus_counts, 1))
        columns = {
            "n_tokens": tokens.words.lengths + 1,
            "n_known": np.add.reduceat(
                (corpus_counts > 0)[tokens.codes], starts, dtype=np.int64
            ),
            "log_counts": np.add.reduceat(
                np.log10(corpus_counts + 1)[tokens.codes], starts
            ),
            "vocabulary_share": vocabulary_share,
            "ids": encode(tokens.words),
        }
        return pa.table(
            {name: block[name] for name in (*DOC_KEY, "training", "copies")} | columns
        )

    return with_corpus_counts(
        partition_into_blocks(texts, "text", _BLOCK_BYTES),
        count_tokens,
        aggregate_per_text,
        _WORD_COUNTS_SCHEMA,
    )


def with_unigram_scores(word_counts: DataFrame) -> DataFrame:
    """Add ``train_tokens`` and ``base_score`` to the materialised output of ``count_words``.

    The score is the sum of log10((c + 1) / (N + V + 1)) over a text's tokens, where c is the token's training
    count, N is the total number of training tokens and V is the training vocabulary size.
    """
    train_tokens, vocabulary_size = word_counts.selectExpr(
        "nvl(sum(n_tokens * copies) FILTER (WHERE training), 0)",
        "nvl(round(sum(vocabulary_share)), 0)",
    ).first()
    score = col("log_counts") - col("n_tokens") * log10(
        lit(train_tokens + vocabulary_size + 1)
    )
    return word_counts.withColumns(
        {"train_tokens": lit(train_tokens).cast("long"), "base_score": score}
    )
