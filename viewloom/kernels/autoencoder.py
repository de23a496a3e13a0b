"""A small fully connected autoencoder with per-shard Adam training."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from viewloom.kernels.arrays import to_numpy_array

_STEPS_PER_PASS = 64

# Rows per block, sized so that the activations fit in the CPU cache.
_CACHE_BLOCK_ROWS = 512

# Shard contributions are rounded to multiples of this, so that their sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-40

# Adam's decay rates for the first and second moments of the gradient (Kingma and Ba, 2015).
_DECAY, _SQUARE_DECAY = 0.9, 0.999

# Clip gradients to this norm; otherwise a single outlier, such as a shared account, would undo many steps.
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class Network:
    """A ReLU network with the given layer ``widths``, a linear output layer and a flat parameter array."""

    widths: Sequence[int]
    parameters: np.ndarray

    @classmethod
    def initial(cls, widths: Sequence[int], seed: int) -> "Network":
        """Initialize random orthogonal weights, with positive biases to avoid dead bottleneck units early on."""
        network = cls(
            widths,
            np.zeros(sum((n_in + 1) * n_out for n_in, n_out in pairwise(widths))),
        )
        rng = np.random.default_rng(seed)
        layers = network.layers()
        for weights, _ in layers:
            u, _, vt = np.linalg.svd(
                rng.normal(size=weights.shape), full_matrices=False
            )
            weights[:] = (u @ vt).round(6)
        for i, (_, biases) in enumerate(layers[:-1], start=1):
            biases[:] = 1.0 if i == len(layers) // 2 else 0.2
        return network

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weights, of shape (n_in, n_out), and biases as views of ``parameters``."""
        layers, start = [], 0
        for n_in, n_out in pairwise(self.widths):
            block = self.parameters[
                start : (start := start + (n_in + 1) * n_out)
            ].reshape(-1, n_out)
            layers.append((block[:-1], block[-1]))
        return layers

    def apply(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return embeddings and reconstructions. Avoids BLAS so identical rows give identical results."""
        activations = _forward(
            self.layers(),
            rows,
            lambda inputs, weights: sum(map(np.outer, inputs.T, weights)),
        )
        return activations[len(activations) // 2], activations[-1]

    def squared_errors(self, rows: np.ndarray) -> np.ndarray:
        layers = self.layers()
        blocks = np.split(rows, range(_CACHE_BLOCK_ROWS, len(rows), _CACHE_BLOCK_ROWS))
        residuals = (_forward(layers, block)[-1] - block for block in blocks)
        return (
            np.concatenate([np.einsum("ij,ij->i", r, r) for r in residuals])
            / rows.shape[1]
        )

    def gradient(self, rows: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean squared reconstruction error by backpropagation."""
        layers, gradients = self.layers(), []
        *activations, outputs = _forward(layers, rows)
        deltas = (outputs - rows) * (2 / rows.size)
        for (weights, _), inputs in zip(reversed(layers), reversed(activations)):
            gradients += [np.einsum("ij->j", deltas), (inputs.T @ deltas).ravel()]
            if inputs is not rows:
                deltas = deltas @ weights.T
                deltas *= inputs > 0
        return np.concatenate(gradients[::-1])


def shard_pass(
    widths: Sequence[int],
    state: np.ndarray,
    sizes: Mapping[bool, int],
    rate: float,
    number: int,
    seed: int,
    shards: pa.RecordBatch,
) -> np.ndarray:
    """Run one pass over the shards and sum their contributions, weighted by row count.

    The result holds the training and held-out losses before the pass, then the flattened state after it.
    """
    totals = np.zeros(2 + state.size)
    for shard_id, is_held_out, values in zip(*shards.columns):
        rows = to_numpy_array(values.values).astype(float).reshape(-1, widths[0])
        is_held_out = is_held_out.as_py()
        shard_result = np.zeros_like(totals)
        shard_result[int(is_held_out)] = (
            Network(widths, state[0]).squared_errors(rows).mean()
        )
        if rate and not is_held_out:
            shuffled = np.random.default_rng(
                [seed, number, shard_id.as_py()]
            ).permutation(rows)
            batches = np.array_split(shuffled, min(_STEPS_PER_PASS, len(rows)))
            shard_result[2:] = run_adam_pass(
                widths, state, batches, rate, number * len(batches)
            ).ravel()
        totals += (
            np.rint(shard_result * len(rows) / sizes[is_held_out] / _QUANTIZATION_STEP)
            * _QUANTIZATION_STEP
        )
    return totals


def run_adam_pass(
    widths: Sequence[int],
    state: np.ndarray,
    batches: Sequence[np.ndarray],
    rate: float,
    step_offset: int,
) -> np.ndarray:
    """Run one Adam step per batch and return the new state (rows: parameters, first and second moments)."""
    parameters, first_moment, second_moment = state = state.copy()
    network = Network(widths, parameters)
    for step, batch in enumerate(batches, start=step_offset + 1):
        gradient = network.gradient(batch)
        gradient /= max(1.0, np.linalg.norm(gradient) / _MAX_GRADIENT_NORM)
        first_moment += (1 - _DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
        bias_corrected_rate = (
            rate * np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _DECAY**step)
        )
        parameters -= (
            bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
        )
    return state


def _forward(layers: list, rows: np.ndarray, matmul=np.matmul) -> list[np.ndarray]:
    activations = [rows]
    for i, (weights, biases) in enumerate(layers, start=1):
        z = matmul(activations[-1], weights)
        z += biases
        activations.append(
            np.maximum(z, _zeros(z.shape), out=z) if i < len(layers) else z
        )
    return activations


@lru_cache(maxsize=16)
def _zeros(shape: tuple[int, ...]) -> np.ndarray:
    """Return a cached zero array, since ``np.maximum`` is twice as fast with an array as with a scalar."""
    return np.zeros(shape)
