"""The Adam optimiser of Kingma and Ba (2015), used to train this package's small networks."""

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates ``weights`` in place. All moment estimates share one array to avoid many small NumPy calls."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._mean, self._square = np.zeros(
            (2, sum(param.size for param in weights.values())), np.float32
        )
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        flat_grad = np.concatenate(
            [gradients[name].ravel() for name in self._weights], dtype=np.float32
        )
        # The two epsilons stop the moments of unused weights from decaying into slow subnormal floats.
        self._mean += (1 - _MEAN_DECAY) * (flat_grad + 1e-20 - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (
            flat_grad * flat_grad + 1e-16 - self._square
        )
        updates = learning_rate * self._mean / np.sqrt(self._square)
        offset = 0
        for param in self._weights.values():
            param -= updates[offset : offset + param.size].reshape(param.shape)
            offset += param.size
