"""A bidirectional GRU with attention pooling that outputs one logit per window of input vectors.

Inputs have shape (position, window, feature). States have shape (step, direction, unit, window), so both directions
advance in one operation and each gate is contiguous. The second direction processes the sequence in reverse.
"""

import numpy as np

from touchledger.llm.training import (
    Weights,
    gate_activation,
    gate_derivative,
    isru,
    isru_derivative,
)


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "recurrent": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "bias": np.zeros((2, 3 * units, 1)),
        "attention": rng.normal(0, 0.1, 2 * units),
        "output": rng.normal(0, 0.1, 2 * units),
        "offset": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def compute_logits(
    weights: Weights, inputs: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return one logit per window, attending to positions in ``[bounds[0], bounds[1])``, widened to one if empty."""
    return _attention_pool(weights, _encode(weights, inputs), bounds)[0]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, bounds: np.ndarray, d_logit: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logit`` and return the loss gradients with respect to the weights and inputs."""
    tape: list[tuple] = []
    states = _encode(weights, inputs, tape)
    _, attention, pooled = _attention_pool(weights, states, bounds)
    d_pooled = weights["output"][:, None] * d_logit
    d_scores = attention * ((states - pooled) * d_pooled).sum(axis=1)
    d_states = (
        attention[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )

    units = states.shape[1] // 2
    d_steps = np.stack([d_states[:, :units], d_states[::-1, units:]], axis=1)
    d_input_proj = np.empty((len(inputs), 2, 3 * units, len(d_logit)), inputs.dtype)
    d_hidden_proj = np.empty_like(d_input_proj)
    d_state = np.zeros_like(d_steps[0])
    for step in reversed(range(len(inputs))):
        prev_state, reset, update, candidate_proj, candidate = tape[step]
        d_state += d_steps[step]
        d_candidate = d_state * update * isru_derivative(candidate)
        d_input_proj[step, :, :units] = (
            d_candidate * candidate_proj * gate_derivative(reset)
        )
        d_input_proj[step, :, units:-units] = (
            d_state * (candidate - prev_state) * gate_derivative(update)
        )
        d_input_proj[step, :, -units:] = d_candidate
        d_hidden_proj[step] = d_input_proj[step]
        d_hidden_proj[step, :, -units:] *= reset
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[step]

    d_inputs = d_input_proj.mT @ weights["input"]
    return {
        "input": (d_input_proj @ np.stack([inputs, inputs[::-1]], axis=1)).sum(axis=0),
        "recurrent": (d_hidden_proj @ np.stack([entry[0] for entry in tape]).mT).sum(
            axis=0
        ),
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": (d_scores[:, None] * states).sum(axis=(0, 2)),
        "output": pooled @ d_logit,
        "offset": d_logit.sum(keepdims=True),
    }, d_inputs[:, 0] + d_inputs[::-1, 1]


def _encode(
    weights: Weights, inputs: np.ndarray, tape: list[tuple] | None = None
) -> np.ndarray:
    """Return both directions' states, shaped (position, unit, window). ``tape`` records activations for backprop."""
    seq_len, num_windows, _ = inputs.shape
    units = weights["recurrent"].shape[2]
    states = np.empty((seq_len, 2 * units, num_windows), inputs.dtype)
    state = np.zeros((2, units, num_windows), inputs.dtype)
    for step in range(seq_len):
        input_proj = weights["input"] @ inputs[[step, -1 - step]].mT + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = gate_activation(input_proj[:, :-units] + hidden_proj[:, :-units])
        reset = gates[:, :units]
        update = gates[:, units:]
        candidate_proj = hidden_proj[:, -units:]
        candidate = isru(input_proj[:, -units:] + reset * candidate_proj)
        if tape is not None:
            tape.append((state, reset, update, candidate_proj, candidate))
        state = state + update * (candidate - state)
        states[step, :units], states[-1 - step, units:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = weights["attention"] @ states
    positions = np.arange(len(states))[:, None]
    scores[
        (positions < bounds[0]) | (positions >= np.maximum(bounds[1], bounds[0] + 1))
    ] = -np.inf
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tw,tuw->uw", attention, states)
    return weights["output"] @ pooled + weights["offset"], attention, pooled
