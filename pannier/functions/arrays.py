"""Executor-side array helpers, including conversions between Arrow list columns and numpy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

_QUANTIZATION_SCALE = float(2**24)
_COLUMN_BLOCK_SIZE = 64


def list_sizes(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def list_parent_indices(lists: ArrowColumn) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lists)), list_sizes(lists))


def list_values(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single numpy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def to_matrix(vectors: ArrowColumn, k: int) -> np.ndarray:
    """Stack vectors of length `k` as the rows of a new matrix. Null vectors become rows of zeros."""
    is_present = list_sizes(vectors) > 0
    matrix = np.zeros((len(vectors), k))
    matrix[is_present] = list_values(vectors).reshape(is_present.sum(), k)
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


class NameIndex:
    """A hash index from distinct names to their positions, for repeated constant-time lookups."""

    def __init__(self, names: pa.Array):
        self._positions = {
            name: position for position, name in enumerate(names.to_pylist())
        }

    def find(self, names: ArrowColumn) -> np.ndarray:
        """Return the position of each name, or -1 if it is not in the index."""
        unique_names = pc.unique(names)
        positions = np.array(
            [self._positions.get(name, -1) for name in unique_names.to_numpy(False)],
            np.int64,
        )
        return positions[pc.index_in(names, value_set=unique_names).to_numpy()]


def iter_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-24 so that sums are exact regardless of shuffle order."""
    return np.rint(values * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def softplus(x: np.ndarray) -> np.ndarray:
    """Compute ln(1 + exp(x)) without overflowing for any finite x."""
    return np.maximum(x, 0.0) + np.log1p(np.exp(-np.abs(x)))


def top_k_indices(
    scores: np.ndarray, k: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (rows, columns) indices of the top `k` scores in each row, highest first.

    Ties are broken by the lowest column index. Scores of -inf are never selected.
    """
    max_k = max(int(np.max(k, initial=0)), 1)
    if scores.shape[1] > 4 * max_k * _COLUMN_BLOCK_SIZE:
        # Prune wide rows: the top k scores must be in the k column blocks with the highest maxima.
        block_maxima = np.maximum.reduceat(
            scores, np.arange(0, scores.shape[1], _COLUMN_BLOCK_SIZE), axis=1
        )
        top_blocks = np.sort(
            np.argsort(-block_maxima, axis=1, kind="stable")[:, :max_k]
        )
        candidate_cols = (
            top_blocks[:, :, None] * _COLUMN_BLOCK_SIZE + np.arange(_COLUMN_BLOCK_SIZE)
        ).reshape(len(scores), max_k * _COLUMN_BLOCK_SIZE)
        candidate_scores = np.take_along_axis(
            scores, np.minimum(candidate_cols, scores.shape[1] - 1), axis=1
        )
        rows, positions = top_k_indices(
            np.where(candidate_cols < scores.shape[1], candidate_scores, -np.inf), k
        )
        return rows, candidate_cols[rows, positions]

    counts = np.clip(k, 0, np.count_nonzero(scores > -np.inf, axis=1))
    width = int(counts.max(initial=0))
    columns = np.zeros((len(scores), width), np.int64)

    # For k up to about 20, repeated argmax is faster than sorting the whole row.
    needs_sort = counts > 20
    remaining = scores.copy()
    for rank in range(counts[~needs_sort].max(initial=0)):
        columns[:, rank] = remaining.argmax(axis=1)
        remaining[np.arange(len(scores)), columns[:, rank]] = -np.inf
    columns[needs_sort] = np.argsort(-scores[needs_sort], axis=1, kind="stable")[
        :, :width
    ]

    return (
        np.repeat(np.arange(len(scores)), counts),
        columns[np.arange(width) < counts[:, None]],
    )
