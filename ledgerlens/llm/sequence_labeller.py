"""A small bidirectional LSTM that outputs one logit per sequence element."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from ledgerlens.llm.fitting import Adam, sigmoid

_HIDDEN_SIZE = 24
_CELLS_PER_BATCH = 4_096
_SEQUENCES_PER_STEP = 24
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-5


def _batch_by_length(sequences: Sequence[np.ndarray]) -> Iterator[list[int]]:
    """Yield indices of non-empty sequences in batches of similar length and bounded padded size."""
    batch: list[int] = []
    for index in sorted(range(len(sequences)), key=lambda index: len(sequences[index])):
        if len(batch) * len(sequences[index]) >= _CELLS_PER_BATCH:
            yield batch
            batch = []
        batch += [index] if len(sequences[index]) else []
    if batch:
        yield batch


class _BatchLayout:
    """Maps sequence elements to positions in padded ``(step, direction, sequence)`` arrays.

    Both directions begin at step 0, so padding comes last and never affects a real element.
    """

    def __init__(self, lengths: Sequence[int]) -> None:
        self._shape = max(lengths), 2, len(lengths)
        sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
        forward_steps = np.concatenate([np.arange(length) for length in lengths])
        steps = np.column_stack(
            [forward_steps, np.repeat(lengths, lengths) - 1 - forward_steps]
        )
        self.cells = steps, np.arange(2), sequence_ids[:, None]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter ``(element, direction)`` values into a zero-padded array."""
        padded = np.zeros((*self._shape, values.shape[-1]), values.dtype)
        padded[self.cells] = values
        return padded


@dataclass(frozen=True)
class SequenceLabeller:
    """A dense input layer, one LSTM per direction, and a linear layer over all three outputs."""

    embed: np.ndarray
    embed_bias: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, dtype: type = np.float32) -> "SequenceLabeller":
        """Initialize a model with small random weights and a forget gate bias of 1."""
        rng = np.random.default_rng(0)
        params = (
            rng.normal(0, 0.05, (n_features, _HIDDEN_SIZE)),
            np.zeros(_HIDDEN_SIZE),
            rng.normal(0, _HIDDEN_SIZE**-0.5, (_HIDDEN_SIZE, 8 * _HIDDEN_SIZE)),
            np.tile(np.repeat([0, 1, 0, 0], _HIDDEN_SIZE), 2),
            rng.normal(
                0, 0.5 * _HIDDEN_SIZE**-0.5, (2, _HIDDEN_SIZE, 4 * _HIDDEN_SIZE)
            ),
            rng.normal(0, 0.1, 3 * _HIDDEN_SIZE),
            np.zeros(1),
        )
        return cls(*(param.astype(dtype) for param in params))

    def logits(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return one logit per feature row of each sequence, using the whole sequence as context."""
        results = [np.zeros(0)] * len(sequences)
        for batch in _batch_by_length(sequences):
            lengths = [len(sequences[index]) for index in batch]
            inputs = np.concatenate([sequences[index] for index in batch])
            logits = (
                self._forward(inputs, _BatchLayout(lengths)) @ self.output
                + self.output_bias
            )
            for index, sequence_logits in zip(
                batch, np.split(logits, np.cumsum(lengths))
            ):
                results[index] = sequence_logits
        return results

    def fit(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray], steps: int
    ) -> None:
        """Train in place on random mini-batches of non-empty sequences, with learning rate decay."""
        rng, optimizer = np.random.default_rng(0), Adam(list(vars(self).values()))
        for step in range(steps):
            batch = rng.integers(len(sequences), size=_SEQUENCES_PER_STEP)
            gradients = self.gradients(
                [sequences[i] for i in batch], [labels[i] for i in batch]
            )
            regularized = [
                grad + _WEIGHT_DECAY * param
                for grad, param in zip(gradients, vars(self).values())
            ]
            optimizer.step(regularized, _LEARNING_RATE * min(1, 2 * (1 - step / steps)))

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Compute each parameter's mean cross-entropy gradient by backpropagation through time."""
        inputs = np.concatenate(sequences)
        layout = _BatchLayout(list(map(len, sequences)))
        cache = []
        hidden = self._forward(inputs, layout, cache)
        d_logits = (
            sigmoid(hidden @ self.output + self.output_bias) - np.concatenate(labels)
        ) / len(hidden)
        embedded = hidden[:, :_HIDDEN_SIZE]
        d_hidden = np.outer(d_logits, self.output)
        d_states = layout.spread(
            d_hidden[:, _HIDDEN_SIZE:].reshape(-1, 2, _HIDDEN_SIZE)
        )

        d_gate_inputs = np.zeros((*d_states.shape[:3], 4 * _HIDDEN_SIZE), hidden.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        d_cell = 0
        for step in reversed(range(len(cache))):
            (
                state,
                cell,
                (input_gate, forget_gate, output_gate),
                candidate,
                tanh_cell,
            ) = cache[step]
            d_state = d_state + d_states[step]
            d_cell = d_cell + d_state * output_gate * (1 - tanh_cell * tanh_cell)
            gate_grads = (
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * cell * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate * candidate),
            )
            d_gate_inputs[step] = np.concatenate(gate_grads, axis=-1)
            d_recurrent += state.mT @ d_gate_inputs[step]
            d_state = d_gate_inputs[step] @ self.recurrent.mT
            d_cell = d_cell * forget_gate

        d_gates = d_gate_inputs[layout.cells].reshape(len(inputs), -1)
        d_embedded = (d_hidden[:, :_HIDDEN_SIZE] + d_gates @ self.gates.T) * (
            1 - embedded * embedded
        )
        return [
            inputs.T @ d_embedded,
            d_embedded.sum(axis=0),
            embedded.T @ d_gates,
            d_gates.sum(axis=0),
            d_recurrent,
            d_logits @ hidden,
            d_logits.sum(keepdims=True),
        ]

    def _forward(
        self, inputs: np.ndarray, layout: _BatchLayout, cache: list | None = None
    ) -> np.ndarray:
        """Return each element's embedding concatenated with its forward and backward hidden states."""
        embedded = np.tanh(inputs @ self.embed + self.embed_bias)
        gate_inputs = layout.spread(
            (embedded @ self.gates + self.gate_bias).reshape(len(inputs), 2, -1)
        )
        states = np.zeros((*gate_inputs.shape[:3], _HIDDEN_SIZE), gate_inputs.dtype)
        state = cell = np.zeros_like(states[0])
        for step in range(len(gate_inputs)):
            preactivations = gate_inputs[step] + state @ self.recurrent
            activations = sigmoid(preactivations[..., :-_HIDDEN_SIZE]).reshape(
                2, -1, 3, _HIDDEN_SIZE
            )
            input_gate, forget_gate, output_gate = gate_values = activations.transpose(
                2, 0, 1, 3
            )
            candidate = np.tanh(preactivations[..., -_HIDDEN_SIZE:])
            next_cell = forget_gate * cell + input_gate * candidate
            tanh_cell = np.tanh(next_cell)
            if cache is not None:
                cache.append((state, cell, gate_values, candidate, tanh_cell))
            state, cell = output_gate * tanh_cell, next_cell
            states[step] = state
        return np.hstack([embedded, states[layout.cells].reshape(len(inputs), -1)])
