"""A causal self-attention block with a softmax output, and its gradients, over batches of windows.

With a single head as wide as the model, the query and key projections reduce to one matrix, and so do
the value and output projections. Positions are encoded as a learned bias on the attention scores.
"""

import math

import numpy as np

from zonecast.llm.adam import Weights

# Scores are clipped to this bound, so softmax needs no extra pass to find their maximum.
_SCORE_BOUND = 40.0
_LOG2_E = math.log2(math.e)


def init_weights(
    symbols: int, num_classes: int, d_model: int, window: int, seed: int
) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {
        "query": (d_model, d_model),
        "value": (d_model, d_model),
        "expand": (d_model, 2 * d_model),
        "project": (2 * d_model, d_model),
        "output": (d_model, num_classes),
    }
    weights = {
        name: rng.normal(0, 0.5 / shape[0] ** 0.5, shape)
        for name, shape in shapes.items()
    }
    weights["embedding"] = rng.normal(0, 0.3, (symbols, d_model))
    weights["position"] = -0.5 * np.abs(
        np.subtract.outer(np.arange(window), np.arange(window))
    )
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _transpose_batch(batch: np.ndarray) -> np.ndarray:
    return batch.transpose(0, 2, 1)


def _row_sums(batch: np.ndarray) -> np.ndarray:
    """Return the row sums broadcast to the input shape. On short rows a matmul is faster than a reduction."""
    width = batch.shape[-1]
    return (batch.reshape(-1, width) @ np.ones((width, width), batch.dtype)).reshape(
        batch.shape
    )


def _exp_in_place(scores: np.ndarray) -> np.ndarray:
    """Clip and exponentiate in place. Scores must be pre-scaled by ``_LOG2_E``, as this uses the cheaper ``exp2``."""
    return np.exp2(scores.clip(-_SCORE_BOUND, _SCORE_BOUND, out=scores), out=scores)


class AttentionPass:
    """A forward pass over ``symbols``, one window per row. Each position attends only to itself and earlier ones."""

    def __init__(self, weights: Weights, symbols: np.ndarray):
        self._weights = weights
        self._symbols = symbols.ravel()
        self._shape = (*symbols.shape, -1)
        self._inputs = weights["embedding"].take(self._symbols, axis=0)
        inputs = self._inputs.reshape(self._shape)
        self._queries = (self._inputs @ (_LOG2_E * weights["query"])).reshape(
            self._shape
        )
        positions = np.arange(symbols.shape[1])
        self._keys = _transpose_batch(inputs).copy()
        self._attention = _exp_in_place(self._queries @ self._keys)
        self._attention *= np.exp(weights["position"]) * (
            positions[:, None] >= positions
        )
        self._attention /= _row_sums(self._attention)
        self._context = (self._attention @ inputs).reshape(self._inputs.shape)
        self._attended = self._context @ weights["value"]
        self._attended += self._inputs
        self._hidden = self._attended @ weights["expand"]
        np.tanh(self._hidden, out=self._hidden)
        self._state = self._hidden @ weights["project"]
        self._state += self._attended
        self._odds = _exp_in_place((_LOG2_E * weights["output"]).T @ self._state.T)
        self._totals = self._odds.sum(axis=0)

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return targets.ravel().astype(np.int64) * targets.size + np.arange(targets.size)

    def log_probabilities(self, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the target class at each position."""
        return np.log(self._odds.take(self._cells(targets)) / self._totals).reshape(
            targets.shape
        )

    def gradients(self, targets: np.ndarray, loss_mask: np.ndarray) -> Weights:
        """Return the gradients of the mean negative log-likelihood over the positions in ``loss_mask``."""
        weights = self._weights
        shape = self._shape
        flat_shape = self._inputs.shape
        loss_weights = (loss_mask.ravel() / loss_mask.sum()).astype(self._odds.dtype)
        d_logits = self._odds * (loss_weights / self._totals)
        d_logits.ravel()[self._cells(targets)] -= loss_weights
        # Copy the transposes: multiplying by a transposed view would miss the fastest small-matrix kernels.
        weights_t = {
            name: weights[name].T.copy()
            for name in ("output", "project", "expand", "value", "query")
        }
        d_state = d_logits.T @ weights_t["output"]
        d_hidden = d_state @ weights_t["project"]
        hidden_squared = np.square(self._hidden)
        d_hidden *= np.subtract(1, hidden_squared, out=hidden_squared)
        d_attended = d_hidden @ weights_t["expand"]
        d_attended += d_state

        inputs = self._inputs.reshape(shape)
        d_context = (d_attended @ weights_t["value"]).reshape(shape)
        d_scores = d_context @ self._keys
        d_scores -= _row_sums(d_scores * self._attention)
        d_scores *= self._attention
        d_queries = (d_scores @ inputs).reshape(flat_shape)
        d_inputs = d_queries @ weights_t["query"]
        d_inputs += d_attended
        d_inputs += (_transpose_batch(self._attention) @ d_context).reshape(flat_shape)
        d_keys = (_transpose_batch(d_scores) @ self._queries).reshape(flat_shape)
        d_inputs += np.multiply(d_keys, 1 / _LOG2_E, out=d_keys)

        d_embedding = np.zeros_like(weights["embedding"])
        # View the values as complex numbers to scatter-add two at a time.
        complex_dtype = np.result_type(d_inputs, np.complex64)
        indices = (
            np.arange(d_embedding.size // 2)
            .reshape(len(d_embedding), -1)
            .take(self._symbols, axis=0)
        )
        np.add.at(
            d_embedding.ravel().view(complex_dtype),
            indices.ravel(),
            d_inputs.ravel().view(complex_dtype),
        )
        return {
            "embedding": d_embedding,
            "position": d_scores.sum(axis=0),
            "query": self._inputs.T @ d_queries,
            "value": self._context.T @ d_attended,
            "expand": self._attended.T @ d_hidden,
            "project": self._hidden.T @ d_state,
            "output": (d_logits @ self._state).T,
        }
