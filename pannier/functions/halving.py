"""Recursive bisection of a vector space into cells that hold roughly equal numbers of vectors."""

from dataclasses import dataclass

import numpy as np

_NUM_ROUNDS = 2


@dataclass(frozen=True)
class Halvings:
    """A binary space partitioning tree. Each level stores the normal and offset of every cell's splitting hyperplane.

    A small per-vector `jitter` breaks ties, so even identical vectors are split evenly.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        jitter: np.ndarray,
        depth: int,
        rng: np.random.Generator,
    ) -> "Halvings":
        """Fit a tree with `2 ** depth` cells. Requires at least that many vectors.

        Each normal is initialized randomly and refined towards its cell's direction of greatest spread,
        which separates the fewest neighbours.
        """
        levels = []
        indices = rng.permutation(len(vectors))[: len(vectors) >> depth << depth]
        for level in range(depth):
            indices = indices.reshape(2**level, -1)
            cells = vectors[indices]
            centered = cells - cells.mean(axis=1, keepdims=True)
            normals = rng.normal(size=(len(cells), vectors.shape[1]))
            for _ in range(_NUM_ROUNDS):
                signs = np.sign(np.einsum("cvk,ck->cv", centered, normals))
                normals = np.einsum("cvk,cv->ck", centered, signs)
            norms = np.linalg.norm(normals, axis=1, keepdims=True)
            normals /= np.where(norms > 0, norms, 1)
            projections = np.einsum("cvk,ck->cv", cells, normals) + jitter[indices]
            levels.append((normals, np.median(projections, axis=1)))
            indices = np.take_along_axis(indices, projections.argsort(axis=1), axis=1)
        return cls(levels)

    def cells(self, vectors: np.ndarray, jitter: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        cell_ids = np.zeros(len(vectors), np.int64)
        for normals, offsets in self.levels:
            cell_ids = 2 * cell_ids + (
                np.einsum("vk,vk->v", vectors, normals[cell_ids]) + jitter
                > offsets[cell_ids]
            )
        return cell_ids
