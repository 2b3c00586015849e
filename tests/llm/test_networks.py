"""Check analytic gradients against finite differences and CRF decoding against exhaustive search."""

from itertools import product

import numpy as np
import pytest

from touchledger.llm import gru, lstm_crf
from touchledger.llm.batches import sizes_to_offsets, sliding_windows


def assert_gradient(loss_fn, values: np.ndarray, gradient: np.ndarray) -> None:
    for index in np.ndindex(values.shape):
        values[index] += 1e-6
        loss_plus = loss_fn()
        values[index] -= 2e-6
        loss_minus = loss_fn()
        values[index] += 1e-6
        assert gradient[index] == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, abs=1e-6
        )


def randomise_weights(weights: dict, rng: np.random.Generator) -> dict:
    return {name: rng.normal(size=value.shape) for name, value in weights.items()}


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = randomise_weights(gru.init_weights(3, 2, rng), rng)
    inputs = rng.normal(size=(5, 4, 3))
    cores = np.array([[0, 0, 0, 1], [5, 2, 0, 4]])
    d_logits = rng.normal(size=4)
    d_weights, d_inputs = gru.compute_gradients(weights, inputs, cores, d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        assert_gradient(
            lambda: gru.compute_logits(weights, inputs, cores) @ d_logits,
            values,
            gradient,
        )


def test_lstm_crf_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = randomise_weights(lstm_crf.initial_weights(4, 3, 2, 2, rng), rng)
    symbols = rng.integers(4, size=(6, 3))
    tags = rng.integers(3, size=(6, 3))
    _, gradients = lstm_crf.loss_and_gradients(weights, symbols, tags)
    for name, values in weights.items():
        assert_gradient(
            lambda: lstm_crf.loss_and_gradients(weights, symbols, tags)[0],
            values,
            gradients[name],
        )


@pytest.mark.parametrize("seed", range(8))
def test_decode_returns_most_likely_path(seed):
    rng = np.random.default_rng(seed)
    weights = randomise_weights(lstm_crf.initial_weights(4, 3, 2, 2, rng), rng)
    weights["bias"][0] += seed / 3
    symbols = rng.integers(4, size=(4, 1))
    paths = np.array(list(product(range(3), repeat=4)))
    path_probs = np.exp(
        [
            -lstm_crf.loss_and_gradients(weights, symbols, path[:, None])[0]
            for path in paths
        ]
    )
    assert path_probs.sum() == pytest.approx(1)
    assert (
        lstm_crf.decode(weights, symbols)[:, 0].tolist()
        == paths[path_probs.argmax()].tolist()
    )


@pytest.mark.parametrize("sharpness", [1, 40], ids=["close calls", "overflow"])
def test_background_fast_path_matches_full_viterbi(monkeypatch, sharpness):
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(50, 3, 400))
    emissions[:, 0] += np.linspace(-2, 14, 400)
    emissions, weights = np.float32(sharpness * emissions), {
        "transition": np.float32(rng.normal(size=(3, 3)))
    }
    monkeypatch.setattr(lstm_crf, "_encode", lambda *_: None)
    monkeypatch.setattr(lstm_crf, "_emissions", lambda *_: emissions)
    assert 0.1 < lstm_crf._is_background(emissions, weights["transition"]).mean() < 0.9
    expected = lstm_crf._viterbi(emissions.copy(), weights["transition"])
    assert np.array_equal(lstm_crf.decode(weights, np.zeros((50, 400), int)), expected)


def test_sliding_windows_overlap_and_cover_each_sequence():
    windows = np.column_stack(
        sliding_windows(sizes_to_offsets([0, 3, 4, 9]), size=4, stride=3)
    )
    assert windows.tolist() == [
        [0, 0, 0],
        [1, 0, 3],
        [2, 3, 4],
        [3, 7, 4],
        [3, 10, 4],
        [3, 12, 4],
    ]
