"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (time, feature, window), so each time step is a matrix multiplication over the whole batch.
"""

import numpy as np

from zonecast.llm.adam import Weights

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(inputs: int, hidden_size: int, rng: np.random.Generator) -> Weights:
    weights = {
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.05, 2 * hidden_size),
        "bias": np.full(1, -2.0),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = rng.normal(
            0, inputs**-0.5, (3 * hidden_size, inputs)
        )
        weights[f"{direction}_state"] = rng.normal(
            0, 0.5 * hidden_size**-0.5, (3 * hidden_size, hidden_size)
        )
        weights[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1))
    return {name: value.astype(np.float32) for name, value in weights.items()}


class _DirectionalPass:
    """A GRU pass in one direction. Where ``mask`` is false, the hidden state is left unchanged."""

    def __init__(
        self, weights: Weights, direction: str, inputs: np.ndarray, mask: np.ndarray
    ):
        self._direction = direction
        self._inputs = inputs
        self._present = mask
        self._steps = []
        self._from_input = weights[f"{direction}_input"]
        self._from_state = weights[f"{direction}_state"]
        hidden_size = self._from_state.shape[1]
        state = np.zeros((hidden_size, inputs.shape[2]), inputs.dtype)
        self.states = np.empty((len(inputs), *state.shape), inputs.dtype)
        for t, x_t in enumerate(inputs):
            input_proj = self._from_input @ x_t + weights[f"{direction}_bias"]
            state_proj = self._from_state @ state
            gates = sigmoid(input_proj[hidden_size:] + state_proj[hidden_size:])
            update = gates[:hidden_size]
            reset = gates[hidden_size:]
            candidate = np.tanh(
                input_proj[:hidden_size] + reset * state_proj[:hidden_size]
            )
            self._steps.append(
                (state, update, reset, candidate, state_proj[:hidden_size])
            )
            self.states[t] = state = state + update * mask[t] * (candidate - state)

    def gradients(self, d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_state, d_state_weights, d_input_proj = 0, 0, []
        for t in reversed(range(len(d_states))):
            state, update, reset, candidate, state_proj = self._steps[t]
            d_state = d_state + d_states[t]
            d_gated = d_state * update * self._present[t]
            d_candidate = d_gated * (1 - candidate * candidate)
            d_gates = [
                d_gated * (candidate - state) * (1 - update),
                d_candidate * state_proj * reset * (1 - reset),
            ]
            d_state_proj = np.concatenate([d_candidate * reset, *d_gates])
            d_input_proj.append(np.concatenate([d_candidate, *d_gates]))
            d_state_weights = d_state_weights + d_state_proj @ state.T
            d_state = d_state - d_gated + self._from_state.T @ d_state_proj
        d_input_proj = np.stack(d_input_proj[::-1])
        gradients = {
            f"{self._direction}_input": np.tensordot(
                d_input_proj, self._inputs, ([0, 2], [0, 2])
            ),
            f"{self._direction}_state": d_state_weights,
            f"{self._direction}_bias": d_input_proj.sum(axis=(0, 2))[:, None],
        }
        return gradients, self._from_input.T @ d_input_proj


class RecurrentPass:
    """A forward pass over a batch of windows. ``logits`` holds one value per window."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self._weights = weights
        float_mask = mask.astype(inputs.dtype)
        self._runs = [
            (
                _DirectionalPass(
                    weights, name, inputs[time_slice], float_mask[time_slice]
                ),
                time_slice,
            )
            for name, time_slice in _DIRECTIONS.items()
        ]
        self._states = np.concatenate(
            [gru_pass.states[time_slice] for gru_pass, time_slice in self._runs], axis=1
        )
        attention_scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        # The output layer is linear, so it can be applied to each hidden state before pooling.
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the weight and input gradients."""
        d_step_logits = self._attention * d_logits
        d_heads = {
            "output": d_step_logits,
            "attention": d_step_logits * (self._votes - self._pooled),
        }
        gradients = {
            name: np.einsum("thw,tw->h", self._states, d_head)
            for name, d_head in d_heads.items()
        }
        gradients["bias"] = d_logits.sum(keepdims=True)
        d_states = sum(
            self._weights[name][:, None] * d_head[:, None]
            for name, d_head in d_heads.items()
        )
        d_inputs = 0
        for (gru_pass, time_slice), d_pass_states in zip(
            self._runs, np.split(d_states, 2, axis=1)
        ):
            pass_gradients, d_pass_inputs = gru_pass.gradients(
                d_pass_states[time_slice]
            )
            gradients = gradients | pass_gradients
            d_inputs = d_inputs + d_pass_inputs[time_slice]
        return gradients, d_inputs
