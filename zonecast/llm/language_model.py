"""Document scoring with a causal self-attention language model trained on the corpus itself.

The model uses a class-factored softmax (Goodman, 2001): the network predicts the next subword's class from
a context window, and corpus counts give the subword's probability within that class. The classes are also
learned, so they capture properties that are predictable from context, such as the language.

Every training token contributes to the counts and to a gradient step. Training is data-parallel: in each
phase, shards of bounded size train from the same starting weights, and Spark averages the results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from zonecast.llm.adam import Adam, Weights
from zonecast.llm.arrays import overlapping_windows, slice_by_bytes, unpack_binary
from zonecast.llm.attention import AttentionPass, init_weights
from zonecast.llm.blocks import partition_by_index
from zonecast.llm.rows import (
    DOC_KEY,
    select_with_doc_key,
    unpack_row,
    text_or_empty,
    pack_row,
)
from zonecast.llm.scratch import Scratch, freeing_shuffles
from zonecast.llm.subwords import SubwordTokenizer
from zonecast.llm.unigram import count_words, with_unigram_scores

_SLICE_BYTES = 2 * 2**20
_SMOOTHING_COUNT = 0.01
# Kneser-Ney smoothing: the discount per observed bigram, and the pseudocount for the backoff distribution.
_DISCOUNT, _PRIOR_PAIRS = 0.75, 2.0
_CLASS_PASSES, _CLASS_SMOOTHING = 20, 0.1


@dataclass(frozen=True)
class ModelSettings:
    """Architecture and training hyperparameters. The defaults suit a pass over a full corpus on CPUs.

    Scoring windows start ``stride`` tokens apart, so a token has more than ``window - stride`` tokens of
    context. The most frequent subwords each get their own symbol; the rest share a sixteenth of the ``symbols``.
    """

    width: int = 16
    window: int = 16
    stride: int = 12
    symbols: int = 1536
    classes: int = 32
    phases: int = 4
    shard_tokens: int = 2**21
    # This batch size keeps every matrix multiplication on the BLAS fast path for small matrices.
    batch_windows: int = 120
    learning_rate: float = 0.02
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window or self.symbols < 16 or self.width % 2:
            raise ValueError(
                "The model needs a stride from 1 to the window, 16 symbols or more, and an even width"
            )


class Lexicon(NamedTuple):
    """Count-based lookup tables for each subword's symbol, class and within-class probability."""

    symbol: np.ndarray
    symbol_class: np.ndarray
    # log P(symbol | its class, previous symbol), and log P(subword | its symbol).
    log_pair: np.ndarray
    log_member: np.ndarray


def _sum_sparse_vectors(entries: DataFrame, size: int) -> np.ndarray:
    """Sum sparse vectors stored as (``position``, ``value``) rows. Collects at most ``size`` rows to the driver."""
    sums = entries.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(
        sums["position"].to_numpy(), sums["value"].to_numpy(), size
    ).astype(np.float64)


def _count_occurrences(
    df: DataFrame, id_type: np.dtype, to_bin_indices: Callable, n_bins: int
) -> np.ndarray:
    """Build a histogram with ``n_bins`` bins from ``to_bin_indices(ids, offsets)`` over all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch["ids"], _SLICE_BYTES):
                counts += np.bincount(
                    to_bin_indices(*unpack_binary(chunk, id_type)), minlength=n_bins
                )
        yield pa.record_batch(
            {"position": np.flatnonzero(counts), "value": counts[counts > 0]}
        )

    return _sum_sparse_vectors(
        df.select("ids").mapInArrow(count_partition, "position long, value long"),
        n_bins,
    )


def _equal_mass_buckets(masses: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((np.cumsum(masses) - masses / 2) / masses.sum() * n_buckets).astype(
        np.int32
    )


def _learn_classes(
    bigram_counts: np.ndarray, symbol_counts: np.ndarray, n_classes: int
) -> np.ndarray:
    """Cluster symbols by their distribution of preceding symbols, using k-means with cross-entropy.

    The ``n_classes`` most frequent symbols are pinned to separate classes. A longer context may distinguish
    them even when bigram counts do not, and the network predicts only the class.
    """
    seed_symbols = np.argsort(-symbol_counts, kind="stable")[:n_classes]
    one_hot = np.eye(len(seed_symbols), dtype=bigram_counts.dtype)
    classes = _equal_mass_buckets(symbol_counts, len(seed_symbols))
    classes[np.sort(seed_symbols)] = np.arange(len(seed_symbols))
    for _ in range(_CLASS_PASSES):
        context_counts = bigram_counts @ one_hot[classes] + _CLASS_SMOOTHING
        classes = (
            bigram_counts.T @ np.log(context_counts / context_counts.sum(axis=0))
        ).argmax(axis=1)
        classes[np.sort(seed_symbols)] = np.arange(len(seed_symbols))
    return classes


def _within_class_probabilities(
    bigram_counts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Estimate P(symbol | its class, previous symbol), backing off to Kneser-Ney continuation counts."""
    one_hot = np.eye(classes.max() + 1, dtype=bigram_counts.dtype)[classes]

    def sum_within_class(values: np.ndarray) -> np.ndarray:
        return (values @ one_hot)[..., classes]

    continuation_counts = (bigram_counts > 0).sum(
        axis=0, dtype=bigram_counts.dtype
    ) + _SMOOTHING_COUNT
    discounts = np.minimum(bigram_counts, _DISCOUNT)
    smoothed = (
        bigram_counts
        - discounts
        + (sum_within_class(discounts) + _PRIOR_PAIRS)
        * (continuation_counts / sum_within_class(continuation_counts))
    )
    return smoothed / sum_within_class(smoothed)


def _fit_lexicon(
    training: DataFrame, tokenizer: SubwordTokenizer, settings: ModelSettings
) -> Lexicon:
    n_symbols = settings.symbols
    n_shared = settings.symbols // 16
    counts = (
        _count_occurrences(
            training, tokenizer.id_type, lambda ids, _: ids, tokenizer.end + 1
        )
        + _SMOOTHING_COUNT
    )
    frequent, rare = np.split(
        np.argsort(-counts, kind="stable"), [n_symbols - n_shared]
    )
    id_to_symbol = np.empty(len(counts), np.int32)
    id_to_symbol[
        frequent[np.argsort(~tokenizer.opens_word[frequent], kind="stable")]
    ] = np.arange(len(frequent))
    id_to_symbol[rare] = len(frequent) + _equal_mass_buckets(counts[rare], n_shared)
    symbol_counts = np.maximum(
        np.bincount(id_to_symbol, counts, n_symbols), _SMOOTHING_COUNT
    )

    # Every text ends with the end token, so rolling the ids places one before each text's first token.
    bigram_counts = _count_occurrences(
        training,
        tokenizer.id_type,
        lambda ids, _: np.roll(id_to_symbol[ids], 1) * n_symbols + id_to_symbol[ids],
        n_symbols**2,
    )
    bigram_counts = bigram_counts.reshape(n_symbols, n_symbols).astype(np.float32)
    classes = _learn_classes(bigram_counts, symbol_counts, settings.classes)
    prob_tables = (
        _within_class_probabilities(bigram_counts, classes),
        counts / symbol_counts[id_to_symbol],
    )
    return Lexicon(
        id_to_symbol,
        classes,
        *(np.log(probs).astype(np.float32, order="C") for probs in prob_tables),
    )


class _Batch(NamedTuple):
    texts: np.ndarray
    inputs: np.ndarray
    classes: np.ndarray
    counted: np.ndarray


def _iter_batches(
    symbols: np.ndarray,
    offsets: np.ndarray,
    symbol_to_class: np.ndarray,
    settings: ModelSettings,
    stride: int,
    rng=None,
) -> Iterator[_Batch]:
    """Yield batches of sliding windows, with a ``counted`` mask that selects every token exactly once.

    A text's last window extends into the next text, but the causal mask prevents attention to those tokens.
    """
    window = settings.window
    lengths = np.diff(offsets)
    text_indices, starts = overlapping_windows(lengths, window, stride)
    if rng is not None:
        text_indices, starts = rng.permutation(np.stack([text_indices, starts]), axis=1)
    positions = np.arange(window)
    target_mask = (positions >= np.where(starts, window - stride, 0)[:, None]) & (
        positions < (lengths[text_indices] - starts)[:, None]
    )
    inputs, targets = (
        np.lib.stride_tricks.sliding_window_view(np.pad(values, (0, window)), window)[
            offsets[text_indices] + starts
        ]
        for values in (np.roll(symbols, 1), symbol_to_class.astype(np.int32)[symbols])
    )
    for batch_start in range(0, len(text_indices), settings.batch_windows):
        yield _Batch(
            *(
                values[batch_start : batch_start + settings.batch_windows]
                for values in (text_indices, inputs, targets, target_mask)
            )
        )


class LanguageModel(NamedTuple):
    """A trained model. Its size depends on the settings and the subword vocabulary, not on the corpus."""

    settings: ModelSettings
    id_type: np.dtype
    lexicon: Lexicon
    weights: Weights

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text. Each text's ids must end with the end token."""
        symbols = self.lexicon.symbol[ids]
        within_class_log_probs = self.lexicon.log_pair.take(
            np.roll(symbols, 1) * self.settings.symbols + symbols
        )
        scores = np.add.reduceat(
            within_class_log_probs + self.lexicon.log_member[ids],
            offsets[:-1],
            dtype=np.float64,
        )
        for batch in _iter_batches(
            symbols,
            offsets,
            self.lexicon.symbol_class,
            self.settings,
            self.settings.stride,
        ):
            class_log_probs = AttentionPass(
                self.weights, batch.inputs
            ).log_probabilities(batch.classes)
            np.add.at(
                scores,
                batch.texts,
                np.einsum("ij,ij->i", class_log_probs, batch.counted, dtype=np.float64),
            )
        return scores / np.log(10)

    def score(self, ids: Column) -> Column:
        """Return the log10 probability of each text encoded by ``SubwordTokenizer.encode``."""

        def score_batch(values: pa.Array) -> pa.Array:
            chunks = (
                unpack_binary(chunk, self.id_type)
                for chunk in slice_by_bytes(values, _SLICE_BYTES)
            )
            return pa.array(
                np.concatenate([self.log10_probabilities(*chunk) for chunk in chunks])
            )

        return arrow_udf(score_batch, "double")(ids)


def _train_phase(
    model: LanguageModel, df: DataFrame, total_tokens: int, phase: int
) -> LanguageModel:
    """Train for one pass on each shard, then average the model weights in proportion to shard token counts."""
    # Capture only what the tasks need, keeping the bigram table out of the closure.
    settings, id_type, (id_to_symbol, symbol_to_class, *_), start_weights = model

    def train_shard(shard: pa.Table) -> pa.Table:
        ids, offsets = unpack_binary(shard.sort_by("draw")["ids"], id_type)
        weights = {name: value.copy() for name, value in start_weights.items()}
        optimizer = Adam(weights)
        rng = np.random.default_rng([settings.seed, phase])
        batches = list(
            _iter_batches(
                id_to_symbol[ids],
                offsets,
                symbol_to_class,
                settings,
                settings.window,
                rng,
            )
        )
        for step, batch in enumerate(batches):
            learning_rate = settings.learning_rate * (
                1 - (phase + step / len(batches)) / settings.phases
            )
            optimizer.step(
                AttentionPass(weights, batch.inputs).gradients(
                    batch.classes, batch.counted
                ),
                learning_rate,
            )
        flat_weights = np.concatenate(
            [value.ravel() for value in weights.values()], dtype=np.float64
        )
        return pa.table(
            {
                "position": np.arange(len(flat_weights)),
                "value": flat_weights * (len(ids) / total_tokens),
            }
        )

    n_shards = -(-total_tokens // settings.shard_tokens)
    shards = partition_by_index(
        df.withColumn("shard", pmod("draw", lit(n_shards)).cast("int")),
        "shard",
        n_shards,
    ).groupBy("shard")
    end_offsets = np.cumsum([value.size for value in model.weights.values()])
    with freeing_shuffles(df.sparkSession):
        means = np.split(
            _sum_sparse_vectors(
                shards.applyInArrow(train_shard, "position long, value double"),
                end_offsets[-1],
            ),
            end_offsets[:-1],
        )
    shapes = {name: value.shape for name, value in model.weights.items()}
    weights = {
        name: mean.reshape(shapes[name]).astype(np.float32)
        for name, mean in zip(shapes, means)
    }
    return model._replace(weights=weights)


def fit_language_model(
    training: DataFrame, tokenizer: SubwordTokenizer, settings: ModelSettings
) -> LanguageModel:
    """Train on all rows of document keys and subword ``ids``. Materialize the input first: it is scanned repeatedly."""
    lexicon = _fit_lexicon(training, tokenizer, settings)
    shape = (
        settings.symbols,
        int(lexicon.symbol_class.max()) + 1,
        settings.width,
        settings.window,
    )
    model = LanguageModel(
        settings, tokenizer.id_type, lexicon, init_weights(*shape, settings.seed)
    )
    phase_col = pmod(xxhash64("draw"), lit(settings.phases))
    df = training.select(
        "ids", xxhash64(lit(settings.seed), *DOC_KEY).alias("draw")
    ).withColumn("phase", phase_col)
    for phase, n_bytes in sorted(
        df.groupBy("phase").agg(F.sum(octet_length("ids"))).collect()
    ):
        model = _train_phase(
            model,
            df.filter(col("phase") == phase),
            n_bytes // tokenizer.id_type.itemsize,
            phase,
        )
    return model


def score_documents(
    docs: DataFrame,
    training: Column,
    settings: ModelSettings = ModelSettings(),
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Train on the documents where ``training`` is true, then score every document without truncation.

    Adds the model's ``score`` (a log10 probability) and ``n_subwords``, plus a unigram baseline's
    ``base_score``, ``n_tokens``, ``n_known`` and ``train_tokens``. Both models split text on ASCII
    whitespace, lowercase A-Z and append one end token.

    A null or blank text is scored as just the end token. Rows with the same id and text get the same score;
    the unigram model counts every duplicate, while the network trains on one. Ids may be null or duplicated,
    and a null ``training`` is treated as false. With no training rows, the model keeps its initial weights.
    Empty input produces an empty result.
    """
    tokenizer = SubwordTokenizer(vocabulary_path)
    join_keys = [*DOC_KEY, "training"]
    training = coalesce(training, lit(False)).alias("training")
    texts = select_with_doc_key(docs, training, text_or_empty().alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        encoded = scratch.table(count_words(texts, tokenizer.encode))
        model = fit_language_model(encoded.filter("training"), tokenizer, settings)
        scores = with_unigram_scores(encoded).select(
            *(*join_keys, "n_tokens", "n_known", "train_tokens", "base_score"),
            model.score(col("ids")).alias("score"),
            (octet_length("ids") / tokenizer.id_type.itemsize)
            .cast("long")
            .alias("n_subwords"),
        )
        scores = scratch.result(scores)
    added_columns = {
        name: col(name) for name in scores.columns if name not in join_keys
    }
    return unpack_row(
        select_with_doc_key(docs, training, pack_row()).join(scores, join_keys),
        added_columns,
    )
