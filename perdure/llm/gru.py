"""A GRU language model with a class-factored softmax, run on one task's partition of a corpus.

A symbol's probability is P(class) * P(symbol | class), so each step costs two softmaxes of roughly the square root
of the vocabulary size. The most frequent symbols are singleton classes and need only the class softmax. Sequences
are processed in batches, and a cell is one (step, batch) position in a window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

# Marks the end of a text. As an input, it starts the next text and resets the hidden state.
EOS_SYMBOL = 0

_TRAINING_BATCH_SIZE = 256
_TRAINING_WINDOW = 16
_MIN_WINDOWS = 32
_SCORING_BATCH_SIZE = 512
_SCORING_CELLS = 1024
_MEMBER_CELLS = 32_768
# The exponentiated logits for this many cells fit in the CPU cache.
_BLOCK_CELLS = 512
_CACHE_LINE_BYTES = 64
# Hidden states lie in [-1, 1], so clipping the output weights bounds the logits and prevents overflow.
_MAX_LOGIT = 60


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. `embedding` is the embedding size and `hidden` is the hidden state size.

    Symbols are ordered by descending frequency: `singles` singleton classes, then `classes` classes of `members` each.
    """

    classes: int = 96
    members: int = 64
    embedding: int = 16
    hidden: int = 24
    singles: int = 32

    @property
    def symbols(self) -> int:
        return self.singles + self.classes * self.members

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Weight shapes. Gates take [state, input, 1], the candidate [input, 1, reset state], and outputs [state, 1]."""
        input_size = self.hidden + self.embedding + 1
        return {
            "embedding": (self.embedding, self.symbols),
            "to_gates": (2 * self.hidden, input_size),
            "to_candidate": (self.hidden, input_size),
            "to_class": (self.singles + self.classes, self.hidden + 1),
            "to_member": (self.classes, self.hidden + 1, self.members),
        }

    def views(self, vector: np.ndarray) -> SimpleNamespace:
        """Return the weight matrices as views into a flat parameter vector."""
        parts = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(self.shapes.items(), parts)
            }
        )


class GRUNetwork:
    """GRU weights, stored in one flat `vector`, with the forward and backward passes.

    Window arrays use a (step, unit, batch) layout, so each gate is contiguous in memory within a step.
    """

    def __init__(self, architecture: Architecture, vector: np.ndarray):
        self.architecture = architecture
        self.vector = vector
        self._weights = architecture.views(vector)
        class_sizes = [1] * architecture.singles + [
            architecture.members
        ] * architecture.classes
        self._class_of = np.repeat(np.arange(len(class_sizes)), class_sizes)

    @classmethod
    def from_unigrams(
        cls, architecture: Architecture, probabilities: np.ndarray, seed: int
    ) -> GRUNetwork:
        """Create an untrained network that predicts the given unigram probabilities regardless of context."""
        num_params = sum(map(math.prod, architecture.shapes.values()))
        network = cls(architecture, np.zeros(num_params, np.float32))
        weights = network._weights
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.to_gates, weights.to_candidate):
            matrix[:] = rng.normal(
                0, 0.5 / math.sqrt(architecture.hidden), matrix.shape
            )
        # Vary the update gate biases so that the units' initial timescales range from one step to about fifty.
        weights.to_gates[architecture.hidden :, -1] = np.linspace(
            1, -2, architecture.hidden
        )
        singleton_probs, member_probs = np.split(
            np.maximum(probabilities, 1e-10), [architecture.singles]
        )
        member_probs = member_probs.reshape(architecture.classes, -1)
        weights.to_class[:, -1] = np.log([*singleton_probs, *member_probs.sum(axis=1)])
        weights.to_member[:, -1] = np.log(
            member_probs / member_probs.sum(axis=1, keepdims=True)
        )
        return network

    def train(
        self, symbols: np.ndarray, squared_grad_sums: np.ndarray, learning_rate: float
    ) -> None:
        """Run one Adagrad epoch over concatenated texts, updating the `squared_grad_sums` accumulator in place.

        Uses truncated backpropagation through time: the hidden state carries across windows, but gradients do not.
        """
        batch_size = min(
            _TRAINING_BATCH_SIZE,
            math.ceil(len(symbols) / (_TRAINING_WINDOW * _MIN_WINDOWS)),
        )
        shape = (batch_size, math.ceil(len(symbols) / batch_size))
        inputs, targets = (
            np.resize(sequence, shape).T.copy()
            for sequence in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.architecture.hidden, batch_size), self.vector.dtype)
        max_weight = _MAX_LOGIT / self.architecture.hidden
        for start in range(0, len(inputs), _TRAINING_WINDOW):
            window = slice(start, start + _TRAINING_WINDOW)
            gradient, state = self.gradient(inputs[window], targets[window], state)
            squared_grad_sums += np.square(gradient)
            gradient /= np.sqrt(squared_grad_sums)
            gradient *= learning_rate
            self.vector -= gradient
            for matrix in (
                self._weights.to_class[:, :-1],
                self._weights.to_member[:, :-1],
            ):
                matrix.clip(-max_weight, max_weight, out=matrix)

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each full text, carrying its hidden state across windows.

        Each sequence in the batch holds the texts that start in its range of `symbols`, and leaves the batch when done.
        """
        scores = np.empty(len(symbols), self.vector.dtype)
        position_buffer = []
        feature_buffer = []
        num_buffered = 0
        for window_positions, features, is_last in self._scoring_windows(
            symbols, offsets
        ):
            scores[window_positions] = _ClassSoftmax(
                self, features, symbols[window_positions]
            ).log_probabilities()
            position_buffer.append(window_positions.ravel())
            feature_buffer.append(_flatten_cells(features))
            num_buffered += window_positions.size
            # Buffer windows: they shrink as sequences finish, and the member softmax has a fixed overhead per class.
            if num_buffered >= _MEMBER_CELLS or is_last:
                positions = np.concatenate(position_buffer)
                member_softmax = _MemberSoftmax(
                    self, np.concatenate(feature_buffer), symbols[positions]
                )
                scores[
                    positions[member_softmax.cells]
                ] += member_softmax.log_probabilities()
                position_buffer = []
                feature_buffer = []
                num_buffered = 0
        return np.add.reduceat(scores, offsets[:-1], dtype=np.float64)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's total negative log-likelihood, and the final hidden state."""
        flat_gradient = np.zeros_like(self.vector)
        gradients = self.architecture.views(flat_gradient)
        cache = self._recur(
            inputs,
            self._weights.embedding.take(inputs, 1, mode="wrap").transpose(1, 0, 2),
            state,
        )
        d_features = _ClassSoftmax(self, cache.features, targets).backward(gradients)
        d_member_features = _MemberSoftmax(
            self, _flatten_cells(cache.features), targets.ravel()
        ).backward(gradients)
        d_features += d_member_features.reshape(*targets.shape, -1).transpose(0, 2, 1)
        self._unrecur(inputs, cache, d_features[:, :-1], gradients)
        return flat_gradient, cache.features[-1, :-1]

    def _scoring_windows(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each window's positions in `symbols`, its features, and whether it is the last window."""
        starts = offsets[
            np.unique(
                offsets[:-1] * _SCORING_BATCH_SIZE // len(symbols), return_index=True
            )[1]
        ]
        lengths = np.diff(starts, append=len(symbols))
        longest_first = np.argsort(-lengths)
        starts = starts[longest_first]
        lengths = lengths[longest_first]
        prev_symbols = np.roll(symbols, 1)
        embedding = self._weights.embedding.T.copy()
        state = np.zeros((self.architecture.hidden, len(starts)), self.vector.dtype)
        steps_done = 0
        while batch_size := np.count_nonzero(lengths > steps_done):
            steps = np.arange(
                steps_done,
                min(steps_done + _SCORING_CELLS // batch_size, lengths[batch_size - 1]),
            )
            positions = starts[:batch_size] + steps[:, None]
            inputs = prev_symbols[positions]
            features = self._recur(
                inputs,
                embedding.take(inputs, axis=0).transpose(0, 2, 1),
                state[:, :batch_size],
            ).features
            state = features[-1, :-1]
            steps_done = steps_done + len(steps)
            yield positions, features, steps_done == lengths[0]

    def _recur(
        self, inputs: np.ndarray, embedded: np.ndarray, state: np.ndarray
    ) -> SimpleNamespace:
        """Run the forward pass over (step, batch) inputs. Each step's operand is [state, input, 1, reset state]."""
        weights, hidden, (num_steps, batch_size) = (
            self._weights,
            self.architecture.hidden,
            inputs.shape,
        )
        operands = _empty_aligned(
            (num_steps, 2 * hidden + self.architecture.embedding + 1, batch_size),
            state.dtype,
        )
        operands[:, hidden : -hidden - 1] = embedded
        activations, features = (
            _empty_aligned((num_steps, rows, batch_size), state.dtype)
            for rows in (3 * hidden, hidden + 1)
        )
        operands[:, -hidden - 1] = features[:, -1] = 1
        carry_masks = (inputs != EOS_SYMBOL).astype(state.dtype)
        for operand, activation, carry_mask, next_state in zip(
            operands, activations, carry_masks, features[:, :-1]
        ):
            prev_state = operand[:hidden]
            gates = activation[: 2 * hidden]
            candidate = activation[2 * hidden :]
            np.multiply(state, carry_mask, out=prev_state)
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is cheaper to compute.
            np.tanh(
                np.matmul(weights.to_gates, operand[:-hidden], out=gates), out=gates
            )
            gates += 1
            gates *= 0.5
            np.multiply(gates[:hidden], prev_state, out=operand[-hidden:])
            np.tanh(
                np.matmul(weights.to_candidate, operand[hidden:], out=candidate),
                out=candidate,
            )
            state = np.subtract(candidate, prev_state, out=next_state)
            state *= gates[hidden:]
            state += prev_state
        return SimpleNamespace(
            operands=operands, units=activations, carry=carry_masks, features=features
        )

    def _unrecur(
        self,
        inputs: np.ndarray,
        cache: SimpleNamespace,
        d_outputs: np.ndarray,
        gradients: SimpleNamespace,
    ) -> None:
        """Run backpropagation through time over one window, writing the results to `gradients`."""
        weights = self._weights
        hidden = self.architecture.hidden
        input_size = weights.to_gates.shape[1]
        batch_size = inputs.shape[1]
        (
            d_state,
            d_candidate,
            d_candidate_preact,
            d_gates_preact,
            gate_factors,
            d_candidate_input,
            d_gates_input,
        ) = (
            _empty_aligned((rows, batch_size), d_outputs.dtype)
            for rows in (*[hidden] * 3, *[2 * hidden] * 2, input_size, input_size)
        )
        d_state[:] = 0
        d_embedded = np.empty(
            (self.architecture.embedding, *inputs.shape), d_outputs.dtype
        )
        for step in reversed(range(len(inputs))):
            operand = cache.operands[step]
            activation = cache.units[step]
            gates = activation[: 2 * hidden]
            candidate = activation[2 * hidden :]
            d_state += d_outputs[step]
            np.multiply(d_state, gates[hidden:], out=d_candidate)
            np.subtract(
                1, np.square(candidate, out=d_candidate_preact), out=d_candidate_preact
            )
            d_candidate_preact *= d_candidate
            gradients.to_candidate += d_candidate_preact @ operand[hidden:].T
            d_reset_state = np.matmul(
                weights.to_candidate.T, d_candidate_preact, out=d_candidate_input
            )[-hidden:]
            np.multiply(d_reset_state, operand[-hidden:], out=d_gates_preact[:hidden])
            d_update_preact = np.subtract(
                candidate, operand[:hidden], out=d_gates_preact[hidden:]
            )
            d_update_preact *= d_candidate
            d_gates_preact *= np.subtract(
                2, np.add(gates, gates, out=gate_factors), out=gate_factors
            )
            gradients.to_gates += d_gates_preact @ operand[:-hidden].T
            np.matmul(weights.to_gates.T, d_gates_preact, out=d_gates_input)
            np.add(
                d_gates_input[hidden:-1],
                d_candidate_input[: -hidden - 1],
                out=d_embedded[:, step],
            )
            d_reset_state *= gates[:hidden]
            d_state -= d_candidate
            d_state += d_gates_input[:hidden]
            d_state += d_reset_state
            d_state *= cache.carry[step]
        symbols = inputs.ravel().astype(np.intp)
        for grad_row, d_embedded_row in zip(gradients.embedding, d_embedded):
            grad_row[:] = np.bincount(symbols, d_embedded_row.ravel(), len(grad_row))


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that SIMD loads do not span two cache lines."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def _flatten_cells(features: np.ndarray) -> np.ndarray:
    """Reshape a window's features to one row per (step, batch) cell."""
    return features.transpose(0, 2, 1).reshape(-1, features.shape[1])


class _ClassSoftmax:
    """Softmax over classes for the (step, batch) cells of a window, computed in blocks of a few steps."""

    def __init__(self, network: GRUNetwork, features: np.ndarray, targets: np.ndarray):
        self._matrix, self._features, (num_steps, batch_size) = (
            network._weights.to_class,
            features,
            targets.shape,
        )
        self._block = min(math.ceil(_BLOCK_CELLS / batch_size), num_steps)
        target_rows = np.arange(num_steps)[:, None] % self._block * len(
            self._matrix
        ) + network._class_of.take(targets)
        self._chosen = target_rows * batch_size + np.arange(batch_size)

    def log_probabilities(self) -> np.ndarray:
        blocks = self._blocks()
        return np.concatenate(
            [
                np.log(exp_logits.take(self._chosen[steps])) - np.log(sums)
                for steps, exp_logits, sums in blocks
            ]
        )

    def backward(self, gradients: SimpleNamespace) -> np.ndarray:
        """Accumulate the weight gradient into `gradients` and return the feature gradient."""
        d_features = _empty_aligned(self._features.shape, self._features.dtype)
        for steps, d_logits, sums in self._blocks():
            d_logits *= (1 / sums)[:, None]
            d_logits.ravel()[self._chosen[steps]] -= 1
            for step_gradient in d_logits @ self._features[steps].transpose(0, 2, 1):
                gradients.to_class += step_gradient
            np.matmul(self._matrix.T, d_logits, out=d_features[steps])
        return d_features

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each block's step slice, exponentiated logits (overwritten by the next block) and per-cell sums."""
        (num_steps, _, batch_size), ones = self._features.shape, np.ones(
            len(self._matrix), self._features.dtype
        )
        buffer = _empty_aligned((self._block, len(ones), batch_size), ones.dtype)
        for start in range(0, num_steps, self._block):
            block = slice(start, start + self._block)
            exp_logits = np.matmul(
                self._matrix, self._features[block], out=buffer[: num_steps - start]
            )
            yield block, np.exp(exp_logits, out=exp_logits), ones @ exp_logits


class _MemberSoftmax:
    """Within-class softmax for the `cells` whose target is not a singleton class, computed one class at a time."""

    def __init__(self, network: GRUNetwork, features: np.ndarray, targets: np.ndarray):
        architecture = network.architecture
        self._matrices = network._weights.to_member
        self._cell_count = len(targets)
        class_ids = network._class_of.take(targets) - architecture.singles
        self.cells = np.argsort(class_ids.astype(np.int16), kind="stable")[
            np.count_nonzero(class_ids < 0) :
        ]
        class_ids = class_ids[self.cells]
        bounds = np.searchsorted(
            class_ids, np.arange(architecture.classes + 1)
        ).tolist()
        self._runs = {
            class_id: slice(start, end)
            for class_id, (start, end) in enumerate(pairwise(bounds))
            if start < end
        }
        self._features = features.take(self.cells, axis=0)
        self._chosen = (
            (np.arange(len(class_ids)) - class_ids) * architecture.members
            + targets[self.cells]
            - architecture.singles
        )
        self._odds = _empty_aligned(
            (len(class_ids), architecture.members), features.dtype
        )
        for class_id, class_slice in self._runs.items():
            self._features[class_slice].dot(
                self._matrices[class_id], self._odds[class_slice]
            )
        self._sums = np.exp(self._odds, out=self._odds) @ np.ones(
            architecture.members, features.dtype
        )

    def log_probabilities(self) -> np.ndarray:
        return np.log(self._odds.take(self._chosen)) - np.log(self._sums)

    def backward(self, gradients: SimpleNamespace) -> np.ndarray:
        """Write the weight gradient to `gradients` and return every cell's feature gradient. Overwrites `_odds`."""
        d_logits = self._odds
        d_logits *= (1 / self._sums)[:, None]
        d_logits.ravel()[self._chosen] -= 1
        d_features = np.zeros(
            (len(self.cells) + 1, self._features.shape[1]), self._features.dtype
        )
        for class_id, class_slice in self._runs.items():
            self._features[class_slice].T.dot(
                d_logits[class_slice], gradients.to_member[class_id]
            )
            d_logits[class_slice].dot(
                self._matrices[class_id].T, d_features[class_slice]
            )
        # Cells with a singleton target map to the last row, which is all zeros.
        row_indices = np.full(self._cell_count, len(self.cells))
        row_indices[self.cells] = np.arange(len(self.cells))
        return d_features.take(row_indices, axis=0)
