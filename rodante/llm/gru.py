"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

The cell follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays are laid
out as (step, direction, unit, sequence), so one matrix product advances both directions of a batch.
"""

from dataclasses import dataclass

import numpy as np

from rodante.llm.labelled import sigmoid

Parameters = dict[str, np.ndarray]


def initial_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    def init_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": init_weights(2, 3 * hidden_size, input_size),
        "state": init_weights(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": init_weights(hidden_size // 2, 2 * hidden_size),
        "context": init_weights(hidden_size // 2),
        "output": init_weights(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def _stack_bidirectional(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)


@dataclass(frozen=True)
class ForwardCache:
    """The `logits` of a forward pass and the activations needed for backpropagation."""

    inputs: np.ndarray
    present: np.ndarray
    states: np.ndarray
    cells: list[tuple[np.ndarray, ...]]
    joined: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def forward(
    parameters: Parameters,
    vectors: np.ndarray,
    mask: np.ndarray,
    for_training: bool = False,
) -> ForwardCache:
    """Run a forward pass on (step, input, sequence) `vectors`, skipping steps where the (step, sequence) `mask` is false."""
    num_steps, _, batch_size = vectors.shape
    hidden_size = parameters["state"].shape[-1]
    inputs = _stack_bidirectional(vectors)
    step_mask = _stack_bidirectional(mask[:, None].astype(vectors.dtype))
    states = np.zeros((num_steps + 1, 2, hidden_size, batch_size), vectors.dtype)
    cells = []
    for step in range(num_steps):
        state = states[step]
        input_proj = parameters["input"] @ inputs[step]
        state_proj = parameters["state"] @ state
        input_proj += parameters["gate_bias"]
        gates = sigmoid(input_proj[:, hidden_size:] + state_proj[:, hidden_size:])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * state_proj[:, :hidden_size]
        )
        states[step + 1] = state + step_mask[step] * update * (candidate - state)
        if for_training:
            cells.append((update, reset, candidate, state_proj[:, :hidden_size]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(parameters["attention"] @ outputs)
    scores = np.where(mask, parameters["context"] @ keys, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("ts,tus->us", attention, outputs)
    logits = parameters["output"] @ pooled + parameters["output_bias"]
    return ForwardCache(
        inputs, step_mask, states, cells, outputs, keys, attention, pooled, logits
    )


def backward(
    parameters: Parameters, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Backpropagate `d_logits` and return the loss gradients with respect to the parameters and input vectors."""
    hidden_size = parameters["state"].shape[-1]
    d_pooled = np.outer(parameters["output"], d_logits)
    d_attention = np.einsum("us,tus->ts", d_pooled, cache.joined)
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_keys = d_scores[:, None] * parameters["context"][:, None] * (1 - cache.keys**2)
    d_outputs = cache.attention[:, None] * d_pooled + parameters["attention"].T @ d_keys
    d_cell_outputs = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    d_state, d_input_projs, d_state_projs = 0, [], []
    for step, (update, reset, candidate, state_proj) in reversed(
        list(enumerate(cache.cells))
    ):
        d_state = d_state + d_cell_outputs[step]
        d_candidate = d_state * cache.present[step] * update
        d_pre_tanh = d_candidate * (1 - candidate**2)
        d_gates = [
            d_candidate * (candidate - cache.states[step]) * (1 - update),
            d_pre_tanh * state_proj * reset * (1 - reset),
        ]
        d_input_projs.append(np.concatenate([d_pre_tanh, *d_gates], axis=1))
        d_state_projs.append(np.concatenate([d_pre_tanh * reset, *d_gates], axis=1))
        d_state = d_state - d_candidate + parameters["state"].mT @ d_state_projs[-1]

    d_input_proj = np.stack(d_input_projs[::-1])
    d_state_proj = np.stack(d_state_projs[::-1])
    d_inputs = parameters["input"].mT @ d_input_proj
    gradients = {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "state": (d_state_proj @ cache.states[:-1].mT).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": (d_keys @ cache.joined.mT).sum(axis=0),
        "context": np.einsum("ts,tks->k", d_scores, cache.keys),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `parameters` in place."""

    def __init__(self, parameters: Parameters):
        self._parameters, self._steps = parameters, 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, value in self._parameters.items():
            self._means[name] += 0.1 * (gradients[name] - self._means[name])
            self._squares[name] += 0.01 * (gradients[name] ** 2 - self._squares[name])
            value -= (
                bias_corrected_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-5)
            )
