"""A toxicity classifier: a bidirectional GRU with attention pooling over overlapping windows of words.

Each word is represented by a word embedding, the mean embedding of its character trigrams, and the log odds
(``evidence``) of the word and its character n-grams occurring in toxic rather than clean examples.
The log-odds features let the network learn from a few dozen toxic examples and generalise to unseen words.

A document's score is the maximum over its windows, so one insult at the end of a book counts. Labels are per
document, so training alternates between selecting each example's top-scoring window and fitting on those.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from zonecast.llm.adam import Adam, Weights
from zonecast.llm.arrays import (
    to_list_array,
    ngram_hashes,
    lengths_to_offsets,
    overlapping_windows,
    concat_ranges,
    run_start_mask,
    slice_by_bytes,
)
from zonecast.llm.gru import RecurrentPass, initial_weights, sigmoid
from zonecast.llm.rows import unpack_row, text_or_empty, pack_row
from zonecast.llm.words import TokenizedTexts, tokenize_words, hash_shingles

_NGRAM_SIZES = (3, 4, 5, 6, 7)
_EVIDENCE_BITS = 21
_WORD_ROWS = 2**15
_TRIGRAM_ROWS = 2**13
# Smoothing pseudo-count for each feature, split between toxic and clean in their overall proportion.
_PRIOR_EXAMPLES = 24.0
_EMBEDDING_LEARNING_RATE = 0.05
_SLICE_BYTES = 2 * 2**20
_SCORING_WINDOWS = 512


@dataclass(frozen=True)
class ToxicitySettings:
    """Architecture and training hyperparameters.

    The model is fitted on a seeded sample of whole labelled documents: at most ``rows_per_class`` per
    label, and at most ``sample_bytes`` of text in total. Only that sample is collected to the driver.
    """

    rows_per_class: int = 4000
    sample_bytes: int = 32 * 2**20
    window: int = 32
    stride: int = 24
    embedding: int = 4
    hidden: int = 8
    passes: int = 3
    steps_per_pass: int = 150
    learning_rate: float = 0.02
    seed: int = 0


class _CharNgramFeatures:
    """Hashed features for a batch's vocabulary. N-grams that cross a word boundary map to feature 0."""

    def __init__(self, words: TokenizedTexts):
        code_points = np.frombuffer(
            (words.spaced_vocabulary() + " " * max(_NGRAM_SIZES)).encode("utf-32-le"),
            np.uint32,
        )
        bounds = np.flatnonzero(code_points == 32)[: len(words.vocabulary) + 1]
        self.starts = bounds[:-1]
        self.sizes = np.diff(bounds)
        remaining = np.repeat(bounds[1:] + 1, self.sizes) - np.arange(bounds[-1])
        self.word = self._feature(words.vocabulary_hashes())
        self.grams = [
            self._feature(ngram_hashes(code_points, size)[: len(remaining)])
            * (remaining >= size)
            for size in _NGRAM_SIZES
        ]
        self.word_rows, self.trigram_rows = (
            self.word % _WORD_ROWS,
            self.grams[0] % _TRIGRAM_ROWS,
        )

    @staticmethod
    def _feature(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - _EVIDENCE_BITS).astype(np.int32)

    def evidence(self, log_odds: np.ndarray) -> np.ndarray:
        """Return each word's log odds and the maximum log odds of its n-grams of each size."""
        ngram_maxima = (
            np.maximum.reduceat(log_odds.take(ngrams), self.starts)
            for ngrams in self.grams
        )
        return (
            np.stack([log_odds.take(self.word), *ngram_maxima], axis=1).astype(
                np.float32
            )
            / 64
        )

    def vectors(self, weights: Weights, log_odds: np.ndarray) -> np.ndarray:
        trigram_sums = np.add.reduceat(
            weights["trigrams"].take(self.trigram_rows, axis=0), self.starts
        )
        parts = [
            weights["words"].take(self.word_rows, axis=0),
            trigram_sums / self.sizes[:, None],
            self.evidence(log_odds),
        ]
        return np.concatenate(parts, axis=1, dtype=np.float32)

    def descend(self, weights: Weights, d_vectors: np.ndarray) -> None:
        """Apply an SGD step. Unlike Adam, this keeps rare words' embeddings too small to memorise examples."""
        dim = weights["words"].shape[1]
        d_trigrams = np.repeat(
            d_vectors[:, dim : 2 * dim] / np.float32(self.sizes[:, None]),
            self.sizes,
            axis=0,
        )
        np.subtract.at(
            weights["words"],
            self.word_rows,
            _EMBEDDING_LEARNING_RATE * d_vectors[:, :dim],
        )
        np.subtract.at(
            weights["trigrams"],
            self.trigram_rows,
            _EMBEDDING_LEARNING_RATE * d_trigrams,
        )


def _encode_windows(
    words: TokenizedTexts, text_ids: np.ndarray, starts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows' word codes, shaped (time, window), and a mask of the positions within their text."""
    positions = starts + np.arange(window_size)[:, None]
    return (
        words.codes.take(words.offsets[text_ids] + positions, mode="clip"),
        positions < words.lengths[text_ids],
    )


def _find_top_scoring_windows(
    words: TokenizedTexts, settings: ToxicitySettings, score_fn: Callable
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's maximum ``score_fn(codes, mask)`` over its windows, and the words of that window."""
    text_ids, starts = overlapping_windows(
        words.lengths, settings.window, settings.stride
    )
    scores = np.empty(len(text_ids))
    for batch_start in range(0, len(text_ids), _SCORING_WINDOWS):
        batch = slice(batch_start, batch_start + _SCORING_WINDOWS)
        scores[batch] = score_fn(
            *_encode_windows(words, text_ids[batch], starts[batch], settings.window)
        )
    top_idx = np.lexsort((-scores, text_ids))[run_start_mask(text_ids)]
    top_scores = np.full(len(words.lengths), -np.inf)
    top_starts = np.zeros(len(words.lengths), np.int64)
    top_scores[text_ids[top_idx]], top_starts[text_ids[top_idx]] = (
        scores[top_idx],
        starts[top_idx],
    )
    sizes = np.minimum(words.lengths - top_starts, settings.window)
    passages = words.vocabulary.take(
        words.codes[concat_ranges(words.offsets[:-1] + top_starts, sizes)]
    )
    return top_scores, pc.binary_join(
        to_list_array(passages, lengths_to_offsets(sizes)), " "
    )


class ToxicityModel(NamedTuple):
    """A trained classifier. Its size is about 3 MB regardless of the training data."""

    settings: ToxicitySettings
    weights: Weights
    evidence: np.ndarray

    def rate(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score`` and its top-scoring ``passage``."""
        return pa.concat_arrays(
            [
                self._rate(tokenize_words(chunk))
                for chunk in slice_by_bytes(texts, _SLICE_BYTES)
            ]
        )

    def _rate(self, words: TokenizedTexts) -> pa.StructArray:
        vectors = _CharNgramFeatures(words).vectors(self.weights, self.evidence)

        def compute_logits(codes: np.ndarray, mask: np.ndarray) -> np.ndarray:
            return RecurrentPass(
                self.weights, vectors.take(codes, axis=0).transpose(0, 2, 1), mask
            ).logits

        max_logits, passages = _find_top_scoring_windows(
            words, self.settings, compute_logits
        )
        return pa.StructArray.from_arrays(
            [pa.array(sigmoid(max_logits)), passages], ["score", "passage"]
        )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> list[pa.Array]:
    """Collect a sample of the labelled texts as ``[clean, toxic]``."""
    sample_key = xxhash64(lit(settings.seed), "doc_id")
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    clean, toxic = (
        labels.filter(condition).orderBy(sample_key).limit(settings.rows_per_class)
        for condition in ("NOT toxic", "toxic")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    texts = texts.withColumns(
        {"digest": xxhash64("text"), "size": octet_length("text")}
    )
    sizes = (
        texts.filter(col("size").between(1, settings.sample_bytes))
        .select("digest", "size")
        .distinct()
    )
    # The window only covers the rows left after the limit. Their cumulative size decides which texts are collected.
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy(col("size") > 0).orderBy("digest")
    )
    selected = (
        sizes.orderBy("digest")
        .limit(2 * settings.rows_per_class)
        .withColumn("spent", cumulative_bytes)
    )
    selected = broadcast(selected.filter(col("spent") <= settings.sample_bytes))
    sample = (
        texts.join(selected, "digest", "semi")
        .groupBy("digest", "text")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = sample.toArrow().sort_by("digest")
    return [
        sample.filter(pc.field("toxic") == is_toxic)["text"].combine_chunks()
        for is_toxic in (False, True)
    ]


def _deduplicate_examples(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Drop near-duplicates and texts without words; return the rest and each feature's document frequency.

    Near-duplicates would skew the log odds of the words they share.
    """
    seen = set()
    unique_rows = []
    doc_freq = np.zeros(2**_EVIDENCE_BITS, np.float32)
    for row in range(len(texts)):
        words = tokenize_words(texts[row : row + 1])
        sketch = set(np.sort(hash_shingles(words, 5)[0])[:16].tolist())
        if len(sketch - seen) > len(sketch) / 2:
            features = _CharNgramFeatures(words)
            doc_freq[np.concatenate([features.word, *features.grams])] += 1
            unique_rows.append(row)
        seen |= sketch
    return texts.take(pa.array(unique_rows, pa.int64())), doc_freq


def _build_log_odds_table(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Compute each feature's toxic-to-clean log odds, quantised to steps of 1/32 with negatives clipped to 0."""
    odds = (toxic_counts.clip(0) / toxic_prior + _PRIOR_EXAMPLES) / (
        clean_counts.clip(0) / (1 - toxic_prior) + _PRIOR_EXAMPLES
    )
    odds[0] = 1
    return (32 * np.log(odds)).clip(0, 255).astype(np.uint8)


def _select_training_passages(
    texts: pa.Array, model: ToxicityModel, trained: bool
) -> pa.Array:
    """Select each text's top-scoring window, ranking by maximum log odds if the model is still untrained."""

    def select_by_log_odds(words: TokenizedTexts) -> pa.Array:
        max_log_odds = _CharNgramFeatures(words).evidence(model.evidence).max(axis=1)
        return _find_top_scoring_windows(
            words,
            model.settings,
            lambda codes, mask: (max_log_odds[codes] * mask).max(axis=0),
        )[1]

    if trained:
        passages = model.rate(texts).field("passage")
    else:
        passages = pa.concat_arrays(
            [
                select_by_log_odds(tokenize_words(chunk))
                for chunk in slice_by_bytes(texts, _SLICE_BYTES)
            ]
        )
    # Truncate very long words, whose n-grams would be recomputed in every step that samples them.
    return pc.replace_substring_regex(passages, r"([^ ]{100})[^ ]+", r"\1")


def _run_gradient_step(
    model: ToxicityModel, passages: pa.Array, label: int, batch_size: int
) -> Weights:
    """Update the embeddings using the log loss of windows that share a label, and return the other gradients."""
    words = tokenize_words(passages)
    features = _CharNgramFeatures(words)
    vectors = features.vectors(model.weights, model.evidence)
    codes, mask = _encode_windows(
        words, np.arange(len(passages)), 0, model.settings.window
    )
    forward_pass = RecurrentPass(model.weights, vectors[codes].transpose(0, 2, 1), mask)
    gradients, d_inputs = forward_pass.gradients(
        (sigmoid(forward_pass.logits) - label) / batch_size
    )
    d_vectors = np.zeros_like(vectors)
    np.add.at(d_vectors, codes, d_inputs.transpose(0, 2, 1))
    features.descend(model.weights, d_vectors)
    return gradients


def _fit_model(sample: list[pa.Array], settings: ToxicitySettings) -> ToxicityModel:
    rng = np.random.default_rng(settings.seed)
    network_weights = initial_weights(
        2 * settings.embedding + 1 + len(_NGRAM_SIZES), settings.hidden, rng
    )
    embedding_rows = {"words": _WORD_ROWS, "trigrams": _TRIGRAM_ROWS}
    weights = network_weights | {
        name: np.zeros((count, settings.embedding), np.float32)
        for name, count in embedding_rows.items()
    }
    examples, (clean_counts, toxic_counts) = zip(*map(_deduplicate_examples, sample))
    toxic_prior = float(
        (toxic_counts.sum(dtype=np.float64) + 1)
        / (toxic_counts.sum(dtype=np.float64) + clean_counts.sum(dtype=np.float64) + 2)
    )
    # Leave-one-out log odds: exclude each example's own count, so that it looks like an unseen document.
    models = {
        label: ToxicityModel(
            settings,
            weights,
            _build_log_odds_table(
                clean_counts - (1 - label), toxic_counts - label, toxic_prior
            ),
        )
        for label in (0, 1)
        if len(examples[label])
    }

    optimiser = Adam(network_weights)
    batch_sizes = {0: 48, 1: 16}
    for pass_idx in range(settings.passes if models else 0):
        passages = {
            label: _select_training_passages(
                examples[label], model, trained=pass_idx > 0
            )
            for label, model in models.items()
        }
        for step in range(settings.steps_per_pass):
            batches = {
                label: texts.take(rng.integers(len(texts), size=batch_sizes[label]))
                for label, texts in passages.items()
            }
            class_grads = [
                _run_gradient_step(
                    models[label], batch, label, sum(batch_sizes.values())
                )
                for label, batch in batches.items()
            ]
            learning_rate = settings.learning_rate * (
                1 - (pass_idx + step / settings.steps_per_pass) / settings.passes
            )
            optimiser.step(
                {
                    name: sum(grads[name] for grads in class_grads)
                    for name in network_weights
                },
                learning_rate,
            )
    return ToxicityModel(
        settings,
        weights,
        _build_log_odds_table(clean_counts, toxic_counts, toxic_prior),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a classifier on the ``docs`` that have a 0 or 1 label in ``labels`` (doc_id, toxic).

    Labels with a null id or value are ignored, and an id with both labels counts as toxic. Duplicate texts
    count once. With no usable examples the model keeps its initial weights, which reject nothing.
    """
    model = _fit_model(_sample_training_texts(docs, labels, settings), settings)
    # Arrow would otherwise hold the sample's memory for the lifetime of the driver process.
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the top-scoring ``passage`` (as normalised words), without a shuffle.

    The score depends only on the full text, so other columns may be null and identical texts get identical
    scores. A null text or one without words scores 0. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return model.rate(texts)

    # Marked non-deterministic so that a filter on the score does not make Spark evaluate the UDF twice.
    prediction = arrow_udf(
        score_batch, "score double, passage string"
    ).asNondeterministic()(text_or_empty())
    scored = docs.select(pack_row(), prediction.alias("rating"))
    return unpack_row(
        scored, {"score": F.round("rating.score", 6), "passage": col("rating.passage")}
    )
