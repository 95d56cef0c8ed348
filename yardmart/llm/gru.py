"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Both directions are computed in one loop. Activations have shape (direction, feature, window), so
each gate is a contiguous block and each time step takes two small matrix multiplications.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights, with rows ordered as reset gate, update gate, candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        # Initialize the attention query and output weights identically, so that words which raise
        # the score also receive the most attention.
        "heads": np.tile(rng.normal(0, hidden_size**-0.5, 2 * hidden_size), (2, 1)),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function element-wise."""
    with np.errstate(over="ignore"):
        result = np.exp(-values)
    result += 1
    return np.reciprocal(result, out=result)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Backward]:
    """Return one logit per window and a backward function, given (step, window, feature) inputs.

    Attention ignores steps where ``mask`` is false. The backward function requires
    ``learning=True``. It maps the loss gradient with respect to the logits to the gradients with
    respect to the weights and the inputs.
    """
    num_steps, num_windows, _ = inputs.shape
    dim = weights["state"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((num_steps + 1, 2, dim, num_windows), inputs.dtype)
    cache = []
    for step in range(num_steps):
        input_proj = weights["input"] @ bidir_inputs[step].mT
        input_proj += weights["bias"]
        state_proj = weights["state"] @ states[step]
        gates = sigmoid(input_proj[:, : 2 * dim] + state_proj[:, : 2 * dim])
        candidate = np.tanh(
            input_proj[:, 2 * dim :] + gates[:, :dim] * state_proj[:, 2 * dim :]
        )
        np.add(
            candidate, gates[:, dim:] * (states[step] - candidate), out=states[step + 1]
        )
        if learning:
            cache.append((gates, state_proj[:, 2 * dim :], candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores, values = (weights["heads"] @ outputs).transpose(1, 0, 2)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * values).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        gradients = {
            name: np.zeros_like(weights[name]) for name in ("input", "state", "bias")
        }
        d_heads = d_logits * np.stack(
            [attention * (values - pooled), attention], axis=1
        )
        gradients["heads"] = (d_heads @ outputs.mT).sum(axis=0)
        gradients["offset"] = d_logits.sum(keepdims=True)
        d_outputs = weights["heads"].T @ d_heads
        d_outputs = np.stack([d_outputs[:, :dim], d_outputs[::-1, dim:]], axis=1)
        d_state = np.zeros_like(states[0])
        d_inputs = np.empty_like(bidir_inputs)
        for step, (gates, state_proj, candidate) in reversed(list(enumerate(cache))):
            d_state += d_outputs[step]
            reset, update = gates[:, :dim], gates[:, dim:]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_gates = np.hstack(
                [d_candidate * state_proj, d_state * (states[step] - candidate)]
            )
            d_gates *= gates * (1 - gates)
            d_input_proj = np.hstack([d_gates, d_candidate])
            d_state_proj = np.hstack([d_gates, d_candidate * reset])
            gradients["input"] += d_input_proj @ bidir_inputs[step]
            gradients["state"] += d_state_proj @ states[step].mT
            gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_inputs[step] = d_input_proj.mT @ weights["input"]
            d_state = d_state * update + weights["state"].mT @ d_state_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return pooled + weights["offset"], backward
