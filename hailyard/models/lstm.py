"""A single-layer NumPy LSTM with a linear output layer, run within each task of the sequence model.

Weights are stored as one flat vector so that Spark can average them element-wise.
"""

import math

import numpy as np

HIDDEN = 16
BATCH = 64


def initial_weights(input_size: int) -> np.ndarray:
    return np.random.default_rng(0).normal(
        scale=0.15, size=(input_size + HIDDEN + 1) * 4 * HIDDEN + HIDDEN + 1
    )


def _unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the gate weight matrix and the output weight vector. The last row of each is the bias."""
    return weights[: -HIDDEN - 1].reshape(-1, 4 * HIDDEN), weights[-HIDDEN - 1 :]


def _forward(
    weights: np.ndarray, sequences: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list]:
    w_gates, w_out = _unpack_weights(weights)
    ones = np.ones((len(sequences), 1))
    hidden = cell = np.zeros((len(sequences), HIDDEN))
    activations = []
    for inputs in sequences.swapaxes(0, 1):
        combined = np.hstack([inputs, hidden, ones])
        preact = combined @ w_gates
        forget_gate, input_gate, output_gate = np.hsplit(
            0.5 + 0.5 * np.tanh(preact[:, HIDDEN:] / 2), 3
        )
        candidate = np.tanh(preact[:, :HIDDEN])
        prev_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        cell_tanh = np.tanh(cell)
        hidden = output_gate * cell_tanh
        activations.append(
            (
                combined,
                candidate,
                forget_gate,
                input_gate,
                output_gate,
                prev_cell,
                cell_tanh,
            )
        )
    final_hidden = np.hstack([hidden, ones])
    return final_hidden @ w_out, final_hidden, activations


def predict(weights: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """Predict one value per sequence from an array of shape (sequences, steps, inputs)."""
    return _forward(weights, sequences)[0]


def gradient(
    weights: np.ndarray, sequences: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean squared error by backpropagation through time."""
    w_gates, w_out = _unpack_weights(weights)
    predicted, final_hidden, activations = _forward(weights, sequences)
    d_output = 2 * (predicted - targets) / len(targets)
    d_w_gates = np.zeros_like(w_gates)
    d_hidden = np.outer(d_output, w_out[:HIDDEN])
    d_cell = 0
    for (
        combined,
        candidate,
        forget_gate,
        input_gate,
        output_gate,
        prev_cell,
        cell_tanh,
    ) in reversed(activations):
        d_cell = d_cell + d_hidden * output_gate * (1 - cell_tanh**2)
        d_preact = np.hstack(
            [
                d_cell * input_gate * (1 - candidate**2),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_cell * candidate * input_gate * (1 - input_gate),
                d_hidden * cell_tanh * output_gate * (1 - output_gate),
            ]
        )
        d_w_gates += combined.T @ d_preact
        d_hidden = d_preact @ w_gates[-HIDDEN - 1 : -1].T
        d_cell = d_cell * forget_gate
    return np.concatenate([d_w_gates.ravel(), d_output @ final_hidden])


def train(
    weights: np.ndarray,
    sequences: np.ndarray,
    targets: np.ndarray,
    epochs: int,
    rate: float,
    seed: list[int],
) -> np.ndarray:
    """Train with Adam on shuffled mini-batches for the given number of epochs and return the updated weights."""
    rng = np.random.default_rng(seed)
    permutations = (rng.permutation(len(targets)) for _ in range(epochs))
    batches = (
        batch
        for indices in permutations
        for batch in np.array_split(indices, math.ceil(len(indices) / BATCH))
    )
    exp_avg = exp_avg_sq = 0
    for step, batch in enumerate(batches, 1):
        grad = gradient(weights, sequences[batch], targets[batch])
        exp_avg = 0.9 * exp_avg + 0.1 * grad
        exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * grad**2
        weights = weights - rate * (exp_avg / (1 - 0.9**step)) / (
            np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-4
        )
    return weights
