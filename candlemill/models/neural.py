"""Small dense ReLU networks, trained with Adam and early stopping."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from candlemill.models.logistic import sigmoid

# Standard Adam hyperparameters: the moment decay rates (beta1, beta2), and epsilon to avoid division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7
_CACHE_LINE_BYTES = 64

Layers = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters. Classifiers use a sigmoid output and log loss; regressors use squared error."""

    hidden: tuple[int, ...]
    max_epochs: int
    classifies: bool
    dropout: float = 0.2
    learning_rate: float = 0.001
    batch_size: int = 64
    patience: int = 10
    seed: int = 42


CLOSE_NETWORK = NetworkSettings(
    hidden=(128, 64, 32, 16), max_epochs=200, classifies=False
)
DIRECTION_NETWORK = NetworkSettings(hidden=(64, 32), max_epochs=100, classifies=True)


class Network(NamedTuple):
    """A network with all weights and biases in one flat vector. Scores are `base + unit * last_layer_output`."""

    sizes: np.ndarray
    parameters: np.ndarray
    base: float
    unit: float
    classifies: bool

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        scores = self.scores(inputs)
        return sigmoid(scores) if self.classifies else scores

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return (
            self.base
            + self.unit
            * _forward(_get_layer_views(self.parameters, self.sizes), inputs)[-1][:, 0]
        )


class History(NamedTuple):
    """Per-epoch loss and evaluation metric, on the original target scale. `best_epoch` is 1-based.

    The `*_measure` fields hold accuracy for classifiers and mean absolute error for regressors.
    """

    best_epoch: int
    train_loss: list[float]
    train_measure: list[float]
    test_loss: list[float]
    test_measure: list[float]


def fit(
    inputs: np.ndarray,
    targets: np.ndarray,
    test_inputs: np.ndarray,
    test_targets: np.ndarray,
    settings: NetworkSettings,
) -> tuple[Network, History]:
    """Train with early stopping on the test loss and keep the best epoch. Test rows do not otherwise affect the fit.

    Regressors train on standardised targets. Adam updates a weight by roughly the learning rate per step, so on
    raw targets it could neither reach prices around 1e6 nor resolve prices around 1e-3.
    """
    rng = np.random.default_rng(settings.seed)
    sizes = np.array([inputs.shape[1], *settings.hidden, 1])
    shifted_targets = targets - targets[0]
    offset, scale = (
        (0.0, 1.0)
        if settings.classifies
        else (targets[0] + shifted_targets.mean(), shifted_targets.std())
    )
    network = Network(
        sizes, _initialise_parameters(sizes, rng), offset, scale, settings.classifies
    )
    trainer = Trainer(network, settings, rng)
    x = inputs.astype(np.float32)
    y = ((targets - offset) / (scale or 1.0)).astype(np.float32)

    def evaluate(scores: np.ndarray, y_true: np.ndarray) -> tuple[float, float]:
        row_metrics = (
            (scores >= 0) == y_true if settings.classifies else np.abs(scores - y_true)
        )
        return compute_loss(scores, y_true, settings.classifies), float(
            row_metrics.sum() / len(row_metrics)
        )

    # Score test rows at their own precision, using a copy of the parameters that is upcast once per epoch.
    eval_parameters = np.empty(
        len(network.parameters), np.result_type(test_inputs, network.parameters)
    )
    eval_layers = _get_layer_views(eval_parameters, sizes)
    best_network = network
    best_epoch = 0
    best_loss = np.inf
    history = []
    for epoch in range(1, settings.max_epochs + 1):
        train_metrics = evaluate(offset + scale * trainer.run_epoch(x, y), targets)
        eval_parameters[:] = network.parameters
        test_metrics = evaluate(
            offset + scale * _forward(eval_layers, test_inputs)[-1][:, 0], test_targets
        )
        history.append((*train_metrics, *test_metrics))
        if epoch == 1 or test_metrics[0] < best_loss:
            best_network = network._replace(parameters=network.parameters.copy())
            best_epoch = epoch
            best_loss = test_metrics[0]
        elif epoch - best_epoch >= settings.patience:
            break
    return best_network, History(best_epoch, *map(list, zip(*history)))


class Trainer:
    """Mini-batch Adam trainer that updates a network's parameters in place."""

    def __init__(
        self, network: Network, settings: NetworkSettings, rng: np.random.Generator
    ):
        self.settings = settings
        self.random = rng
        self.parameters = network.parameters
        buffers = (_aligned_zeros(len(self.parameters)) for _ in range(5))
        self.gradient, self.mean, self.square, self._change, self._divisor = buffers
        self.layers = _get_layer_views(self.parameters, network.sizes)
        self.layer_gradients = _get_layer_views(self.gradient, network.sizes)
        self.steps = 0

    def run_epoch(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Train for one epoch on shuffled mini-batches. Return each row's output from its training forward pass."""
        indices = self.random.permutation(len(targets))
        outputs = np.empty(len(targets))
        inputs = inputs.take(indices, axis=0)
        targets = targets.take(indices)
        for start in range(0, len(indices), self.settings.batch_size):
            batch = slice(start, start + self.settings.batch_size)
            outputs[indices[batch]] = self.backpropagate(inputs[batch], targets[batch])
            self.descend()
        return outputs

    def backpropagate(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        dropout = self.settings.dropout
        keep_mask = (
            self.random.random((len(inputs), self.settings.hidden[0]), np.float32)
            >= dropout
        )
        dropout_mask = keep_mask.astype(np.float32)
        dropout_mask *= 1 / (1 - dropout)
        activations = _forward(self.layers, inputs, dropout_mask)
        outputs = activations[-1][:, 0]
        output_gradient = (
            sigmoid(outputs) - targets
            if self.settings.classifies
            else 2 * (outputs - targets)
        )
        delta = output_gradient[:, None] / len(targets)
        for depth in reversed(range(len(self.layers))):
            weight_gradient, bias_gradient = self.layer_gradients[depth]
            np.matmul(activations[depth].T, delta, out=weight_gradient)
            np.add.reduce(delta, axis=0, out=bias_gradient)
            if depth > 0:
                delta = delta.dot(self.layers[depth][0].T)
                delta *= (activations[depth] > 0).astype(delta.dtype)
            if depth == 1:
                delta *= dropout_mask
        return outputs

    def descend(self) -> None:
        """Apply one Adam update, reusing two scratch buffers so that they stay in the CPU cache."""
        update, denominator = self._change, self._divisor
        self.steps += 1
        np.subtract(self.gradient, self.mean, out=update)
        update *= 1 - _MEAN_DECAY
        self.mean += update
        np.square(self.gradient, out=update)
        update -= self.square
        update *= 1 - _SQUARE_DECAY
        self.square += update
        bias_correction = math.sqrt(1 - _SQUARE_DECAY**self.steps) / (
            1 - _MEAN_DECAY**self.steps
        )
        np.sqrt(self.square, out=denominator)
        denominator += _EPSILON
        np.multiply(
            self.mean, self.settings.learning_rate * bias_correction, out=update
        )
        update /= denominator
        self.parameters -= update


def _aligned_zeros(size: int) -> np.ndarray:
    """Allocate a cache-line-aligned zero vector, so that SIMD accesses never cross a cache line boundary."""
    padded = np.zeros(size + _CACHE_LINE_BYTES, np.float32)
    return padded[-padded.ctypes.data % _CACHE_LINE_BYTES // padded.itemsize :][:size]


@lru_cache(maxsize=16)
def _relu_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Return a cached zero array for ReLU. `np.maximum` is much faster on two arrays than on an array and a scalar."""
    return np.zeros(shape, dtype)


def _get_layer_views(vector: np.ndarray, sizes: np.ndarray) -> Layers:
    """Return each layer's weight matrix and bias as views into `vector`."""
    layers, start = [], 0
    for n_in, n_out in pairwise(sizes.tolist()):
        block = vector[start : start + (n_in + 1) * n_out].reshape(n_in + 1, n_out)
        layers.append((block[:-1], block[-1]))
        start += block.size
    return layers


def _initialise_parameters(sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a parameter vector with Glorot-uniform weights and zero biases."""
    parameters = _aligned_zeros((sizes[:-1] + 1) @ sizes[1:])
    for weights, _ in _get_layer_views(parameters, sizes):
        limit = math.sqrt(6 / sum(weights.shape))
        weights[:] = rng.uniform(-limit, limit, weights.shape)
    return parameters


def _forward(
    layers: Layers, inputs: np.ndarray, dropout_mask: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the inputs followed by each layer's activations. `dropout_mask` applies to the first hidden layer."""
    activations = [inputs]
    for depth, (weights, bias) in enumerate(layers):
        output = activations[-1].dot(weights)
        output += bias
        if depth < len(layers) - 1:
            np.maximum(output, _relu_zeros(output.shape, output.dtype), out=output)
        if depth == 0 and dropout_mask is not None:
            output *= dropout_mask
        activations.append(output)
    return activations


def compute_loss(scores: np.ndarray, targets: np.ndarray, is_classifier: bool) -> float:
    return float(
        np.mean(
            np.logaddexp(0, scores) - targets * scores
            if is_classifier
            else (scores - targets) ** 2
        )
    )
