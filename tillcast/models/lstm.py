"""NumPy implementation of a two-layer LSTM with a linear head, run on batches of windows within a Spark task.

Follows Hochreiter and Schmidhuber, "Long Short-Term Memory" (1997). Arrays are laid out as
(step, feature, sample), so every gate is one contiguous block, and all buffers are allocated once
per task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np

from tillcast.schemas import WINDOW_FEATURES, WINDOW_ROWS

HIDDEN_SIZE = 64

# Shapes of the trainable tensors. Gate rows are ordered in four blocks: input, forget, candidate, output.
WEIGHT_SHAPES = {
    "w_input_1": (4 * HIDDEN_SIZE, len(WINDOW_FEATURES)),
    "w_hidden_1": (4 * HIDDEN_SIZE, HIDDEN_SIZE),
    "b_input_1": (4 * HIDDEN_SIZE,),
    "b_hidden_1": (4 * HIDDEN_SIZE,),
    "w_input_2": (4 * HIDDEN_SIZE, HIDDEN_SIZE),
    "w_hidden_2": (4 * HIDDEN_SIZE, HIDDEN_SIZE),
    "b_input_2": (4 * HIDDEN_SIZE,),
    "b_hidden_2": (4 * HIDDEN_SIZE,),
    "head_weight": (HIDDEN_SIZE,),
    "head_bias": (1,),
}

Tensors = dict[str, np.ndarray]

_CACHE_LINE_BYTES = 64
_TILE_ROWS = 8

# sigmoid(z) = (tanh(z / 2) + 1) / 2, so halving the sigmoid rows lets one tanh call activate all four gates.
_GATE_TANH_SCALES = np.repeat([0.5, 0.5, 1.0, 0.5], HIDDEN_SIZE)[:, None]

# sigmoid(z) = 1 / (1 + e^-z) and tanh(z) = 2 / (1 + e^-2z) - 1.
_GATE_EXP_SCALES = -2 * _GATE_TANH_SCALES

# In double precision, exp2 is twice as fast as tanh. With these scales, sigmoid(z) = 1 / (1 + 2^(scale * z)) and
# tanh(z) = 2 / (1 + 2^(scale * z)) - 1. Overflow to infinity still gives the correct limit.
_SIGMOID_EXP2_SCALE = -1 / math.log(2)
_TANH_EXP2_SCALE = 2 * _SIGMOID_EXP2_SCALE
_GATE_EXP2_SCALES = np.repeat(
    [_SIGMOID_EXP2_SCALE, _SIGMOID_EXP2_SCALE, _TANH_EXP2_SCALE, _SIGMOID_EXP2_SCALE],
    HIDDEN_SIZE,
)[:, None]


def initialize_weights(seed: int) -> Tensors:
    """Sample initial weights uniformly between -1 / sqrt(HIDDEN_SIZE) and 1 / sqrt(HIDDEN_SIZE)."""
    rng = np.random.default_rng(seed)
    bound = HIDDEN_SIZE**-0.5
    return {
        name: rng.uniform(-bound, bound, shape) for name, shape in WEIGHT_SHAPES.items()
    }


def _aligned_zeros(dtype: type, *shape: int) -> np.ndarray:
    """Allocate cache-line-aligned zeros. NumPy does not guarantee this alignment, which speeds up SIMD loads."""
    num_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + num_bytes].view(dtype).reshape(shape)


def _tiled_matmul(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    np.matmul(
        left.reshape(-1, _TILE_ROWS, len(right)),
        right,
        out=out.reshape(-1, _TILE_ROWS, out.shape[1]),
    )
    return out


def _get_simd_extensions() -> list[str]:
    return np.show_config("dicts").get("SIMD Extensions", {}).get("found", [])


def _matrix_product() -> Callable[..., np.ndarray]:
    """Select the matmul implementation for this CPU.

    With AVX-512, OpenBLAS multiplies small tiles without repacking them, which reduces epoch time by 20%.
    """
    return _tiled_matmul if "AVX512_SKX" in _get_simd_extensions() else np.matmul


def _activate_gates_via_tanh(gates: np.ndarray) -> None:
    """Activate all four gates in place, given pre-activations scaled by `_GATE_TANH_SCALES`."""
    np.tanh(gates, out=gates)
    for sigmoid in (gates[:2], gates[3]):
        sigmoid *= 0.5
        sigmoid += 0.5


def _activate_gates_via_exp(gates: np.ndarray, power: np.ufunc = np.exp2) -> None:
    """Activate all four gates in place using the exponential function `power`.

    Pre-activations must be scaled by `_GATE_EXP2_SCALES` for `np.exp2`, or by `_GATE_EXP_SCALES` for `np.exp`.
    """
    with np.errstate(over="ignore"):
        power(gates, out=gates)
    gates += 1
    for sigmoid in (gates[:2], gates[3]):
        np.divide(1, sigmoid, out=sigmoid)
    candidate = np.divide(2, gates[2], out=gates[2])
    candidate -= 1


def _tanh_via_exp(cell: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute tanh of the cell state using exp. The state grows by at most 1 per step, so exp cannot overflow."""
    np.exp(np.multiply(cell, -2, out=out), out=out)
    out += 1
    np.divide(2, out, out=out)
    out -= 1
    return out


def _select_activations(
    dtype: type,
) -> tuple[np.ndarray, Callable[[np.ndarray], None], Callable[..., np.ndarray]]:
    """Return the pre-activation scales, gate activation function and tanh implementation for this dtype and CPU.

    In single precision, NumPy's tanh takes more than twice as long as exp on CPUs with AVX2 but no AVX-512.
    """
    if dtype != np.float32:
        return _GATE_EXP2_SCALES, _activate_gates_via_exp, np.tanh
    extensions = _get_simd_extensions()
    if "AVX2" in extensions and "AVX512_SKX" not in extensions:
        return (
            _GATE_EXP_SCALES,
            partial(_activate_gates_via_exp, power=np.exp),
            _tanh_via_exp,
        )
    return _GATE_TANH_SCALES, _activate_gates_via_tanh, np.tanh


class _LSTMLayer:
    """An LSTM layer that computes each time step with one matmul over the stacked input, hidden state and bias.

    The first step has no previous hidden state, so its matmuls skip that block.
    """

    def __init__(
        self,
        weights: Tensors,
        layer_number: int,
        width: int,
        dtype: type,
        trainable: bool,
    ):
        bias = weights[f"b_input_{layer_number}"] + weights[f"b_hidden_{layer_number}"]
        matrix = np.column_stack(
            [
                weights[f"w_input_{layer_number}"],
                weights[f"w_hidden_{layer_number}"],
                bias,
            ]
        )
        self.number = layer_number
        self.inputs = matrix.shape[1] - HIDDEN_SIZE - 1
        gate_scales, self.activate, self.squash = _select_activations(dtype)
        self.scaled = (matrix * gate_scales).astype(dtype)
        self.scaled_at_start = np.delete(self.scaled, np.s_[self.inputs : -1], axis=1)
        self.transposed = np.ascontiguousarray(matrix[:, :-1].T, dtype)
        self.gradient = np.zeros(matrix.shape)
        self.product = _matrix_product()
        self.stacked = _aligned_zeros(dtype, WINDOW_ROWS + 1, matrix.shape[1], width)
        self.stacked[:, -1] = 1
        self.start = self.stacked[0, : self.inputs + 1]
        self.start[-1] = 1
        # Only the backward pass needs earlier activations. Inference reuses a single slot, which stays in cache.
        self.slots = WINDOW_ROWS if trainable else 1
        self.gates = _aligned_zeros(dtype, self.slots, 4, HIDDEN_SIZE, width)
        self.retained, self.squashed = _aligned_zeros(
            dtype, 2, self.slots, HIDDEN_SIZE, width
        )
        # Each step's input and hidden state gradients overwrite the next step's operands, which are no longer needed.
        self.d_stacked = self.stacked[1:, :-1]
        self.d_inputs = self.d_stacked[:, : self.inputs]
        self.scratch = _aligned_zeros(dtype, 3, HIDDEN_SIZE, width)

    def forward(self, inputs: np.ndarray, keep: np.ndarray | float = 1.0) -> np.ndarray:
        """Apply the dropout mask `keep` to the inputs and return each step's hidden state, starting from zeros."""
        np.multiply(inputs, keep, out=self.stacked[:-1, : self.inputs])
        hidden = self.stacked[1:, self.inputs : -1]
        cell = self.scratch[0]
        cell.fill(0)
        for step in range(WINDOW_ROWS):
            slot = step % self.slots
            gates = self.gates[slot]
            operands = (
                (self.scaled, self.stacked[step])
                if step
                else (self.scaled_at_start, self.start)
            )
            self.product(*operands, out=gates.reshape(4 * HIDDEN_SIZE, -1))
            self.activate(gates)
            input_gate, forget_gate, candidate, output_gate = gates
            retained_cell = np.multiply(forget_gate, cell, out=self.retained[slot])
            np.multiply(input_gate, candidate, out=cell)
            cell += retained_cell
            np.multiply(
                output_gate,
                self.squash(cell, out=self.squashed[slot]),
                out=hidden[step],
            )
        return hidden

    def backward(self, d_outputs: np.ndarray, to_inputs: bool) -> None:
        """Backpropagate through the last forward pass and accumulate the weight gradients in `gradient`.

        `d_outputs` holds the gradients of the last `len(d_outputs)` hidden states. Gate activations are overwritten
        with their gradients. If `to_inputs` is true, the input gradients are written to `d_inputs`.
        """
        hidden = self.stacked[1:, self.inputs : -1]
        self.scratch.fill(0)
        d_hidden, d_cell, d_cell_total = self.scratch
        batch_grad, step_grad = np.zeros((2, *self.scaled.shape), self.scaled.dtype)
        for step in reversed(range(WINDOW_ROWS)):
            input_gate, forget_gate, candidate, output_gate = gates = self.gates[step]
            if WINDOW_ROWS - step <= len(d_outputs):
                d_hidden += d_outputs[step - WINDOW_ROWS]
            # Backpropagate through hidden = output_gate * tanh(cell).
            np.multiply(hidden[step], self.squashed[step], out=d_cell_total)
            np.subtract(output_gate, d_cell_total, out=d_cell_total)
            d_cell_total *= d_hidden
            d_cell_total += d_cell
            np.subtract(1, output_gate, out=output_gate)
            output_gate *= hidden[step]
            output_gate *= d_hidden

            # Backpropagate through cell = input_gate * candidate + forget_gate * previous cell.
            np.multiply(d_cell_total, forget_gate, out=d_cell)
            cell_update = np.multiply(input_gate, candidate, out=d_hidden)
            candidate *= cell_update
            np.subtract(input_gate, candidate, out=candidate)
            np.subtract(1, gates[:2], out=gates[:2])
            input_gate *= cell_update
            forget_gate *= self.retained[step]
            gates[:3] *= d_cell_total

            d_gates = gates.reshape(4 * HIDDEN_SIZE, -1)
            if to_inputs or step:
                grad_rows = slice(
                    0 if to_inputs else self.inputs, None if step else self.inputs
                )
                self.product(
                    self.transposed[grad_rows],
                    d_gates,
                    out=self.d_stacked[step, grad_rows],
                )
            if step:
                d_hidden = self.d_stacked[step, self.inputs :]
                batch_grad += self.product(d_gates, self.stacked[step].T, out=step_grad)
            else:
                first_step_grad = self.product(
                    d_gates, self.start.T, out=np.empty_like(self.scaled_at_start)
                )
                batch_grad[:, : self.inputs] += first_step_grad[:, :-1]
                batch_grad[:, -1] += first_step_grad[:, -1]
        self.gradient += batch_grad

    def named_gradients(self) -> Tensors:
        return {
            f"w_input_{self.number}": self.gradient[:, : self.inputs],
            f"w_hidden_{self.number}": self.gradient[:, self.inputs : -1],
            f"b_input_{self.number}": self.gradient[:, -1],
            f"b_hidden_{self.number}": self.gradient[:, -1],
        }


class Network:
    """A two-layer LSTM with a linear head, for batches of exactly `width` standardised windows."""

    def __init__(
        self,
        weights: Tensors,
        width: int,
        dtype: type = np.float64,
        trainable: bool = False,
    ):
        self.lower = _LSTMLayer(weights, 1, width, dtype, trainable)
        self.upper = _LSTMLayer(weights, 2, width, dtype, trainable)
        self.head_weight = weights["head_weight"].astype(dtype)
        self.head_bias = weights["head_bias"].astype(dtype)
        self.head_gradients = {
            "head_weight": np.zeros(HIDDEN_SIZE),
            "head_bias": np.zeros(1),
        }

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return one standardised prediction per window."""
        return (
            self.head_weight @ self.upper.forward(self.lower.forward(windows))[-1]
            + self.head_bias
        )

    def learn(
        self, windows: np.ndarray, targets: np.ndarray, keep: np.ndarray | float = 1.0
    ) -> float:
        """Run a forward and backward pass, accumulate gradients and return the batch's sum of squared errors.

        Windows beyond the last target are padding and are excluded from the loss. `keep` is the dropout
        mask between the layers, already divided by the keep probability.
        """
        last_hidden = self.upper.forward(self.lower.forward(windows), keep)[-1]
        errors = self.head_weight @ last_hidden + self.head_bias
        errors[: len(targets)] -= targets
        errors[len(targets) :] = 0
        self.head_gradients["head_weight"] += 2 * (last_hidden @ errors)
        self.head_gradients["head_bias"] += 2 * errors.sum()
        self.upper.backward(
            np.outer(self.head_weight, 2 * errors)[None], to_inputs=True
        )
        self.upper.d_inputs *= keep
        self.lower.backward(self.upper.d_inputs, to_inputs=False)
        return float(np.square(errors, dtype=np.float64).sum())

    def gradients(self) -> Tensors:
        """Return the squared error gradients accumulated over all calls to `learn`."""
        return (
            self.lower.named_gradients()
            | self.upper.named_gradients()
            | self.head_gradients
        )


class Predictor:
    """A faster, inference-only `Network.predict` in double precision that stores nothing for backpropagation.

    Both layers run at each time step over one small shared buffer, which stays in cache. Its row layout is
    [bias 1, input, lower hidden state, bias 1, upper hidden state], so each layer reads a contiguous slice.
    """

    def __init__(self, weights: Tensors, width: int):
        hidden_offset = 1 + len(WINDOW_FEATURES)
        stacked = _aligned_zeros(np.float64, hidden_offset + 2 * HIDDEN_SIZE + 1, width)
        stacked[[0, hidden_offset + HIDDEN_SIZE]] = 1
        bias_1, bias_2 = (
            weights[f"b_input_{layer_number}"] + weights[f"b_hidden_{layer_number}"]
            for layer_number in (1, 2)
        )
        lower_weights = (
            np.column_stack([bias_1, weights["w_input_1"], weights["w_hidden_1"]])
            * _GATE_EXP2_SCALES
        )
        upper_weights = (
            np.column_stack([weights["w_input_2"], bias_2, weights["w_hidden_2"]])
            * _GATE_EXP2_SCALES
        )
        self.layers = (lower_weights, stacked[: hidden_offset + HIDDEN_SIZE]), (
            upper_weights,
            stacked[hidden_offset:],
        )
        self.input = stacked[1:hidden_offset]
        self.output = stacked[-HIDDEN_SIZE:]
        self.cells = _aligned_zeros(np.float64, 2, HIDDEN_SIZE, width)
        self.powers = _aligned_zeros(np.float64, 4 * HIDDEN_SIZE, width)
        self.blocks = np.split(self.powers, 4)
        self.head_weight = weights["head_weight"]
        self.head_bias = weights["head_bias"]
        self.product = _matrix_product()

    def _advance(self, cell: np.ndarray, hidden: np.ndarray) -> None:
        """Update the cell and hidden states in place from the scaled pre-activations in `powers`.

        Sigmoid gates are stored as reciprocals, and the cell state is stored scaled by `_TANH_EXP2_SCALE`.
        """
        np.exp2(self.powers, out=self.powers)
        self.powers += 1
        input_denom, forget_denom, candidate, output_denom = self.blocks
        np.divide(2 * _TANH_EXP2_SCALE, candidate, out=candidate)
        candidate -= _TANH_EXP2_SCALE
        candidate /= input_denom
        cell /= forget_denom
        cell += candidate
        # The unscaled cell state grows by at most 1 per step, so exp2 cannot overflow.
        cell_exp = np.exp2(cell, out=candidate)
        np.subtract(1, cell_exp, out=hidden)
        cell_exp += 1
        cell_exp *= output_denom
        hidden /= cell_exp

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return one standardised prediction per window."""
        self.cells.fill(0)
        with np.errstate(over="ignore"):
            for step, features in enumerate(windows):
                self.input[:] = features
                # Skip the hidden state block on the first step, which has no previous state.
                operand_slice = slice(None if step else -HIDDEN_SIZE)
                for (matrix, stacked), cell in zip(self.layers, self.cells):
                    self.product(
                        matrix[:, operand_slice],
                        stacked[operand_slice],
                        out=self.powers,
                    )
                    self._advance(cell, stacked[-HIDDEN_SIZE:])
        return self.head_weight @ self.output + self.head_bias
