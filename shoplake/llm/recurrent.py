"""A gated recurrent layer in numpy, with backpropagation through time, and its optimiser."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_layer(rng: np.random.Generator, symbols: int, width: int) -> Weights:
    """``inputs`` has what each symbol adds to the update gate, reset gate and candidate; ``state`` what the state adds."""
    return {
        "inputs": rng.normal(0, 0.3, (symbols, 3 * width)).astype(np.float32),
        "state": (rng.normal(0, 1, (width, 3 * width)) / np.sqrt(width)).astype(np.float32),
    }


def run(layer: Weights, symbols: np.ndarray, state: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step, (steps, rows, width), for ``symbols`` (steps, rows) from ``state`` (rows, width).

    The gates are sigmoids, taken as half a hyperbolic tangent plus a half. ``keep`` collects what
    ``backward`` needs.
    """
    width = state.shape[1]
    out = np.empty((*symbols.shape, width), np.float32)
    inputs, recurrent = layer["inputs"], layer["state"]
    for step, row in enumerate(symbols):
        added = inputs[row]
        carried = state @ recurrent
        gates = added[:, : 2 * width] + carried[:, : 2 * width]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:, :width], gates[:, width:]
        candidate = reset * carried[:, 2 * width :]
        candidate += added[:, 2 * width :]
        np.tanh(candidate, out=candidate)
        if keep is not None:
            keep.append((state, update, reset, candidate, carried[:, 2 * width :]))
        new = out[step]
        np.subtract(state, candidate, out=new)
        new *= update
        new += candidate
        state = new
    return out


def backward(layer: Weights, symbols: np.ndarray, kept: list, slopes: np.ndarray) -> Weights:
    """Gradients of the layer, from the loss's slope at each state, back through all steps."""
    width = slopes.shape[2]
    gate_slopes = np.empty((*symbols.shape, 3 * width), np.float32)
    recurrent = np.zeros_like(layer["state"])
    later = np.zeros_like(slopes[0])
    for step in range(len(symbols) - 1, -1, -1):
        before, update, reset, candidate, carried = kept[step]
        slope = slopes[step] + later
        inner = slope * (1 - update) * (1 - candidate**2)
        own = gate_slopes[step]
        own[:, :width] = slope * (before - candidate) * update * (1 - update)
        own[:, width : 2 * width] = inner * carried * reset * (1 - reset)
        own[:, 2 * width :] = inner
        through = own.copy()
        through[:, 2 * width :] *= reset
        recurrent += before.T @ through
        later = slope * update + through @ layer["state"].T
    return {"inputs": sum_by(symbols.ravel(), gate_slopes.reshape(-1, 3 * width), len(layer["inputs"])), "state": recurrent}


def sum_by(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Rows summed by key, for keys below ``size``."""
    out = np.zeros((size, rows.shape[1]), np.float32)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    out[keys[first]] = np.add.reduceat(rows[order], first)
    return out


class Adam:
    """Adaptive steps along clipped gradients, with a rate that falls to a tenth over ``steps``."""

    def __init__(self, rate: float, steps: int):
        self.rate, self.steps, self.step = rate, steps, 0
        self.means: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def update(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Move each array of ``pairs`` against its gradient, in place."""
        self.step += 1
        rate = self.rate * (1 - 0.9 * self.step / self.steps)
        norm = np.sqrt(sum(float((g**2).sum()) for _, g in pairs))
        scale = min(1.0, 1.0 / (norm + 1e-9))
        for i, (array, gradient) in enumerate(pairs):
            gradient = gradient * scale
            mean, square = self.means.get(i, (np.zeros_like(array), np.zeros_like(array)))
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient**2
            self.means[i] = mean, square
            array -= rate * (mean / (1 - 0.9**self.step)) / (np.sqrt(square / (1 - 0.99**self.step)) + 1e-8)
