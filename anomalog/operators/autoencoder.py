"""Dense autoencoder maths on NumPy arrays, run inside Spark tasks.

The network is ``input → hidden → bottleneck → hidden → input`` with ReLU
after the first three layers and a linear output. Layers are ``(W, b)`` pairs
with ``W`` shaped ``(out, in)``. Training uses Adam with PyTorch's defaults
(β = (0.9, 0.999), ε = 1e-8, no weight decay) on the mean squared error
averaged over the batch and the input positions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Layers = list[tuple[np.ndarray, np.ndarray]]

ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPS = 1e-8


def layer_widths(input_dim: int, hidden_dim: int, bottleneck_dim: int) -> list[tuple[int, int]]:
    """``(out, in)`` of the four layers."""
    return [
        (hidden_dim, input_dim),
        (bottleneck_dim, hidden_dim),
        (hidden_dim, bottleneck_dim),
        (input_dim, hidden_dim),
    ]


def parameter_count(input_dim: int, hidden_dim: int, bottleneck_dim: int) -> int:
    return sum(o * i + o for o, i in layer_widths(input_dim, hidden_dim, bottleneck_dim))


def init_layers(input_dim: int, hidden_dim: int, bottleneck_dim: int, seed: int) -> Layers:
    """Weights and biases uniform in ±1/√fan_in, from one seed."""
    rng = np.random.default_rng(seed)
    layers = []
    for out_dim, in_dim in layer_widths(input_dim, hidden_dim, bottleneck_dim):
        bound = 1.0 / np.sqrt(in_dim)
        w = rng.uniform(-bound, bound, size=(out_dim, in_dim))
        b = rng.uniform(-bound, bound, size=out_dim)
        layers.append((w, b))
    return layers


def forward(layers: Layers, x: np.ndarray) -> np.ndarray:
    """Reconstruction of each row of ``x`` (float64)."""
    h = x
    last = len(layers) - 1
    for i, (w, b) in enumerate(layers):
        h = h @ w.T + b
        if i < last:
            np.maximum(h, 0.0, out=h)
    return h


def reconstruction_errors(layers: Layers, x: np.ndarray) -> np.ndarray:
    """Mean squared difference between each row and its reconstruction."""
    diff = forward(layers, x) - x
    return np.mean(diff * diff, axis=1)


def loss_and_gradients(layers: Layers, x: np.ndarray) -> tuple[float, Layers]:
    """Batch MSE (over rows and positions) and its gradient for every parameter."""
    grads = [(np.empty_like(w), np.empty_like(b)) for w, b in layers]
    return _loss_and_gradients(layers, x, grads), grads


def _loss_and_gradients(layers: Layers, x: np.ndarray, grads: Layers) -> float:
    """The batch's loss; its gradient is written into ``grads``."""
    activations = [x]
    last = len(layers) - 1
    for i, (w, b) in enumerate(layers):
        h = activations[-1] @ w.T
        h += b
        if i < last:
            np.maximum(h, 0.0, out=h)
        activations.append(h)
    diff = activations.pop() - x
    flat = diff.ravel()
    loss = float(flat @ flat) / diff.size
    g = diff
    g *= 2.0 / diff.size
    for i in range(last, -1, -1):
        if i < last:
            g *= activations[i + 1] > 0
        np.matmul(g.T, activations[i], out=grads[i][0])
        np.add.reduce(g, axis=0, out=grads[i][1])
        if i:
            g = g @ layers[i][0]
    return loss


def pack(layers: Layers) -> np.ndarray:
    """All parameters as one flat vector, layer by layer, weight before bias."""
    return np.concatenate([np.concatenate([w.ravel(), b.ravel()]) for w, b in layers])


def views(flat: np.ndarray, shapes: list[tuple[int, int]]) -> Layers:
    """The layers that a flat vector holds; they share its memory."""
    layers = []
    at = 0
    for out_dim, in_dim in shapes:
        w = flat[at: at + out_dim * in_dim].reshape(out_dim, in_dim)
        at += out_dim * in_dim
        layers.append((w, flat[at: at + out_dim]))
        at += out_dim
    return layers


def unpack(flat: np.ndarray, shapes: list[tuple[int, int]]) -> Layers:
    return [(w.copy(), b.copy()) for w, b in views(flat, shapes)]


@dataclass
class AdamState:
    """Parameters and Adam moments as flat vectors, plus the step count."""

    shapes: list[tuple[int, int]]
    params: np.ndarray
    m: np.ndarray | None = None
    v: np.ndarray | None = None
    step: int = 0

    def __post_init__(self):
        if self.m is None:
            self.m = np.zeros_like(self.params)
        if self.v is None:
            self.v = np.zeros_like(self.params)

    def layers(self) -> Layers:
        return unpack(self.params, self.shapes)


def adam_epoch(state: AdamState, batches, lr: float) -> tuple[float, int, int]:
    """Run Adam over an iterable of batches; returns (Σ loss·rows, rows, steps).

    ``state`` gets new arrays, which are then updated in place: a batch is so
    small that making arrays would take longer than the arithmetic.
    """
    weighted_loss = 0.0
    rows = 0
    steps = 0
    state.params, state.m, state.v = state.params.copy(), state.m.copy(), state.v.copy()
    params, m, v = state.params, state.m, state.v
    gradient, change, scale = np.empty_like(params), np.empty_like(params), np.empty_like(params)
    layers, grads = views(params, state.shapes), views(gradient, state.shapes)
    for x in batches:
        loss = _loss_and_gradients(layers, x, grads)
        state.step += 1
        np.multiply(gradient, 1.0 - ADAM_BETA1, out=change)
        m *= ADAM_BETA1
        m += change
        np.multiply(gradient, 1.0 - ADAM_BETA2, out=change)
        change *= gradient
        v *= ADAM_BETA2
        v += change
        np.divide(v, 1.0 - ADAM_BETA2 ** state.step, out=scale)
        np.sqrt(scale, out=scale)
        scale += ADAM_EPS
        np.divide(m, 1.0 - ADAM_BETA1 ** state.step, out=change)
        change *= lr
        change /= scale
        params -= change
        weighted_loss += loss * x.shape[0]
        rows += x.shape[0]
        steps += 1
    return weighted_loss, rows, steps
