"""A bidirectional LSTM with a linear-chain CRF output layer that tags every symbol in a window.

Symbols and tags have shape (position, window), and tag 0 is the background (O) tag. States have shape
(step, direction, unit, window), so both directions advance in one operation. The second direction runs in reverse.
"""

import numpy as np

from touchledger.llm.training import Weights, gate_derivative, isru, isru_derivative

# Added to every term to prevent underflow in products. It can only favour non-background paths.
_LEAST_ODDS = 1e-11
# If all paths sum to less than 2x the background path, it has most of the probability. 1.9 allows for rounding error.
_SETTLED_ODDS = 1.9


def initial_weights(
    num_symbols: int,
    tags: int,
    embedding_dim: int,
    units: int,
    rng: np.random.Generator,
) -> Weights:
    input_size = units + embedding_dim + 1
    weights = {
        "embedding": rng.normal(0, 1, (embedding_dim, num_symbols)),
        "gates": rng.normal(0, input_size**-0.5, (2, 4 * units, input_size)),
        "emission": rng.normal(0, 0.3, (2, tags, units)),
        "bias": np.zeros((tags, 1)),
        "transition": 2 * np.eye(tags) - 2,
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def decode(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the most likely tag sequence for each window using Viterbi decoding."""
    emissions = _emissions(weights, _encode(weights, symbols))
    candidate_windows = np.flatnonzero(
        ~_is_background(emissions, weights["transition"])
    )
    tags = np.zeros(symbols.shape, np.uint8)
    if len(candidate_windows):
        tags[:, candidate_windows] = _viterbi(
            emissions.take(candidate_windows, axis=2), weights["transition"]
        )
    return tags


def _is_background(emissions: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Return whether the all-background path is more likely than all others combined, and therefore optimal.

    Summing over paths uses matrix products, which is much cheaper than Viterbi. Windows that overflow yield False.
    """
    odds = emissions - emissions[:, :1]
    with np.errstate(over="ignore", invalid="ignore"):
        np.exp(odds, out=odds)
        odds += _LEAST_ODDS
        transition_odds = np.exp(transition - transition[0, 0]).T.copy() + _LEAST_ODDS
        for step in range(1, len(odds)):
            odds[step] *= transition_odds @ odds[step - 1]
        return odds[-1].sum(axis=0) < _SETTLED_ODDS


def _viterbi(best: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag path. ``best`` holds the emission scores and is overwritten in place."""
    for step in range(1, len(best)):
        best[step] += (best[step - 1, :, None] + transition[..., None]).max(axis=0)
    tags = np.empty((len(best), best.shape[2]), np.uint8)
    tags[-1] = next_tags = best[-1].argmax(axis=0)
    for step in reversed(range(len(best) - 1)):
        tags[step] = next_tags = (best[step] + transition[:, next_tags]).argmax(axis=0)
    return tags


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean negative log-likelihood of the windows' tags and its gradients."""
    tape: list[tuple] = []
    step_inputs = _encode(weights, symbols, tape)
    loss, d_emissions, d_transition = _crf_loss_and_gradients(
        _emissions(weights, step_inputs), weights["transition"], tags
    )
    d_step_emissions = np.stack([d_emissions, d_emissions[::-1]], axis=1)
    d_states = weights["emission"].mT @ d_step_emissions

    units = weights["emission"].shape[2]
    gates, candidate, prev_cell, cell_activation = map(np.stack, zip(*tape))
    input_gate, forget_gate, output_gate = np.split(gates, 3, axis=2)
    d_state_d_cell = output_gate * isru_derivative(cell_activation)
    d_gates = np.concatenate(
        [
            candidate,
            prev_cell,
            cell_activation,
            input_gate * isru_derivative(candidate),
        ],
        axis=2,
    )
    d_gates[:, :, :-units] *= gate_derivative(gates)
    d_step_inputs = np.zeros_like(step_inputs)
    d_cell = np.zeros_like(cell_activation[0])
    for step in reversed(range(len(symbols))):
        d_state = d_states[step] + d_step_inputs[step + 1, :, :units]
        d_cell += d_state * d_state_d_cell[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
        np.matmul(weights["gates"].mT, d_gates[step], out=d_step_inputs[step])
        d_cell *= forget_gate[step]

    d_embedded = (d_step_inputs[:-1, 0] + d_step_inputs[-2::-1, 1])[
        :, units:-1
    ].swapaxes(0, 1)
    num_symbols = weights["embedding"].shape[1]
    return loss, {
        "embedding": np.stack(
            [
                np.bincount(symbols.ravel(), row.ravel(), num_symbols)
                for row in d_embedded
            ]
        ),
        "gates": (d_gates @ step_inputs[:-1].mT).sum(axis=0),
        "emission": (d_step_emissions @ step_inputs[1:, :, :units].mT).sum(axis=0),
        "bias": d_emissions.sum(axis=(0, 2))[:, None],
        "transition": d_transition,
    }


def _encode(
    weights: Weights, symbols: np.ndarray, tape: list[tuple] | None = None
) -> np.ndarray:
    """Return each step's input: previous state, embedding and a 1 for the bias. ``tape`` records values for backprop."""
    seq_len, num_windows = symbols.shape
    units = weights["emission"].shape[2]
    embedded = weights["embedding"].take(symbols, axis=1).swapaxes(0, 1)
    step_inputs = np.empty(
        (seq_len + 1, 2, weights["gates"].shape[2], num_windows), embedded.dtype
    )
    step_inputs[0, :, :units], step_inputs[:, :, -1] = 0, 1
    step_inputs[:-1, 0, units:-1], step_inputs[:-1, 1, units:-1] = (
        embedded,
        embedded[::-1],
    )
    cell = np.zeros((2, units, num_windows), embedded.dtype)
    # Put the gate axis first so every operation below runs over contiguous memory.
    gate_weights = np.stack(np.split(weights["gates"], 4, axis=1))
    for step in range(seq_len):
        input_gate, forget_gate, output_gate, candidate = activations = isru(
            gate_weights @ step_inputs[step]
        )
        gates, prev_cell = activations[:-1], cell
        gates *= 0.5
        gates += 0.5
        cell = input_gate * candidate
        cell += forget_gate * prev_cell
        cell_activation = isru(cell)
        step_inputs[step + 1, :, :units] = output_gate * cell_activation
        if tape is not None:
            tape.append(
                (np.concatenate(gates, axis=1), candidate, prev_cell, cell_activation)
            )
    return step_inputs


def _emissions(weights: Weights, step_inputs: np.ndarray) -> np.ndarray:
    """Return emission scores with shape (position, tag, window)."""
    forward, backward = weights["emission"]
    scores = forward @ step_inputs[1:, 0, : forward.shape[1]]
    scores += backward @ step_inputs[:0:-1, 1, : forward.shape[1]]
    scores += weights["bias"]
    return scores


def _crf_loss_and_gradients(
    emissions: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its emission and transition gradients using the scaled forward-backward algorithm."""
    seq_len, num_tags, num_windows = emissions.shape
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions).astype(np.float64)
    exp_transition = np.exp(transition).astype(np.float64)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scale = np.empty((seq_len, 1, num_windows))
    for step in range(seq_len):
        if step:
            forward[step] *= exp_transition.T @ forward[step - 1]
        scale[step] = forward[step].sum(axis=0)
        forward[step] /= scale[step]
    exp_emissions /= scale
    for step in reversed(range(1, seq_len)):
        backward[step - 1] = exp_transition @ (exp_emissions[step] * backward[step])

    one_hot_tags = tags[:, None] == np.arange(num_tags)[:, None]
    observed_counts = np.bincount(
        (tags[:-1] * num_tags + tags[1:]).ravel(), minlength=num_tags**2
    ).reshape(num_tags, num_tags)
    expected_counts = exp_transition * (
        forward[:-1] @ (exp_emissions * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - emissions[one_hot_tags].sum()
        - (observed_counts * transition).sum()
    )
    d_emissions = ((forward * backward - one_hot_tags) / num_windows).astype(
        emissions.dtype
    )
    return (
        loss / num_windows,
        d_emissions,
        (expected_counts - observed_counts) / num_windows,
    )
