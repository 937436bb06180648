"""A bidirectional GRU for per-byte classification, implemented and trained in NumPy.

Input sequences have shape (time, batch). The two directions are stacked on one axis, and the
update, reset and candidate gates (Cho et al., 2014) on another, to reduce NumPy calls per step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Token that pads a sequence past the end of its text. It leaves the hidden state unchanged.
PADDING = 256

_SYMBOLS = PADDING + 1
_GATE_SATURATION_LOGIT = 40.0
# Adam's first and second moment decay rates, and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class _Step(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """GRU weights, or the gradients with respect to them."""

    inputs: np.ndarray  # (gate, direction, token, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class,)

    @classmethod
    def initial(cls, n_classes: int, units: int, rng: np.random.Generator) -> ByteGru:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(units), shape).astype(np.float32)

        input_weights = init_weights(3, 2, _SYMBOLS, units)
        # Bias the update gates so initial memory timescales range from one byte to a few dozen.
        input_weights[0] += np.linspace(-1, 3, units, dtype=np.float32)
        input_weights[0, :, PADDING] = _GATE_SATURATION_LOGIT
        bias = np.zeros(n_classes, np.float32)
        return cls(
            input_weights,
            init_weights(3, 2, units, units),
            init_weights(2, n_classes, units),
            bias,
        )

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the class probabilities at every position, with shape (time, class, batch)."""
        return self._classify(np.stack([step.state for step in self._steps(tokens)]))

    def gradient(self, tokens: np.ndarray, targets: np.ndarray) -> ByteGru:
        """Compute the gradient of the mean per-byte cross-entropy by backpropagation through time.

        ``targets`` holds each sequence's target probabilities, with shape (class, batch).
        """
        steps = list(self._steps(tokens))
        states = np.stack([step.state for step in steps])
        valid_mask = (tokens != PADDING).astype(states.dtype)
        d_logits = (self._classify(states) - targets) * (valid_mask / valid_mask.sum())[
            :, None
        ]
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_outputs = d_logits.mT @ self.output

        d_state = 0
        d_recurrent = np.zeros_like(self.recurrent)
        d_gates = []
        for step, d_output in zip(reversed(steps), d_outputs[::-1], strict=True):
            d_state = d_state + d_output
            d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.previous - step.candidate)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_gates.append(np.stack([d_update, d_reset, d_candidate]))
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * step.reset])
            d_recurrent += step.previous.mT @ d_hidden_proj
            d_state = d_state * step.update + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        flat_tokens = np.stack([tokens[::-1].ravel(), tokens.ravel()])
        one_hot = (flat_tokens[:, None] == np.arange(_SYMBOLS)[:, None]).astype(
            states.dtype
        )
        return ByteGru(
            one_hot @ np.concatenate(d_gates, axis=2),
            d_recurrent,
            (d_logits @ states).sum(axis=0),
            d_logits[:, 0].sum(axis=(0, 2)),
        )

    def _steps(self, tokens: np.ndarray) -> Iterator[_Step]:
        units = self.recurrent.shape[-1]
        embeddings = self.inputs.reshape(3, 2 * _SYMBOLS, units)
        state = np.zeros((2, tokens.shape[1], units), embeddings.dtype)
        for indices in np.stack([tokens, tokens[::-1] + _SYMBOLS], axis=1):
            gates = embeddings.take(indices, axis=1)
            hidden_proj = state @ self.recurrent
            update, reset = _sigmoid_in_place(
                np.add(gates[:2], hidden_proj[:2], out=gates[:2])
            )
            candidate = np.tanh(gates[2] + reset * hidden_proj[2])
            prev_state = state
            state = candidate + update * (state - candidate)
            yield _Step(prev_state, update, reset, hidden_proj[2], candidate, state)

    def _classify(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states.mT
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias[:, None]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    network: ByteGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> ByteGru:
    """Train a copy of the network with Adam on ``(tokens, targets)`` batches.

    The learning rate decays linearly towards zero.
    """
    network = ByteGru(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in zip(range(1, steps + 1), batches, strict=False):
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = learning_rate * (1 - step / (steps + 1)) * bias_correction
        param_states = zip(
            network,
            network.gradient(*batch),
            first_moments,
            second_moments,
            strict=True,
        )
        for weights, gradient, first_moment, second_moment in param_states:
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
    return network


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values
