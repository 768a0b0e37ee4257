"""Inverted file index with product-quantized residuals (Jégou, Douze and Schmid, 2011).

The coarse quantizer is a multi-level residual quantizer. Each level splits every inverted list
`BRANCHING_FACTOR` ways on the residuals of the previous levels, so any number of lists can be
trained from a bounded sample, and finding a vector's nearest lists is logarithmic in the list count.
"""

from dataclasses import dataclass

import numpy as np
from numpy.random import Generator

from careerlake.functions.kernels import MAX_MATRIX_ENTRIES

BRANCHING_FACTOR = 16
CODEBOOK_SIZE = 256
SUBSPACE_WIDTH = 8
CALIBRATION_PAIRS = 2000
_KMEANS_ITERATIONS = 8


def _assign_nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((centers**2).sum(axis=1) - 2 * points @ centers.T).argmin(axis=1)


def _fit_kmeans(points: np.ndarray, k: int, rng: Generator) -> np.ndarray:
    centers = points[rng.choice(len(points), k, replace=len(points) < k)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _assign_nearest_center(points, centers)
        sizes = np.bincount(labels, minlength=k)
        sums = np.stack([np.bincount(labels, column, k) for column in points.T], axis=1)
        centers[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centers


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return points.reshape(len(points), -1, SUBSPACE_WIDTH).swapaxes(0, 1)


def _pad_or_truncate(points: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad points to `width` dimensions. This never increases a distance."""
    return np.pad(
        points[:, :width], ((0, 0), (0, max(width - points.shape[1], 0)))
    ).astype("f4")


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer combined with a product quantizer for its residuals.

    A list's center is the sum of one `levels[level, branch]` entry per level. `codebooks` holds one
    codebook per subspace.
    """

    levels: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, rng: Generator) -> "Quantizer":
        residuals = _pad_or_truncate(
            sample, sample.shape[1] + -sample.shape[1] % SUBSPACE_WIDTH
        )
        levels = []
        for _ in range(depth):
            levels.append(_fit_kmeans(residuals, BRANCHING_FACTOR, rng))
            residuals = (
                residuals - levels[-1][_assign_nearest_center(residuals, levels[-1])]
            )
        codebooks = [
            _fit_kmeans(subvectors, CODEBOOK_SIZE, rng)
            for subvectors in _split_subspaces(residuals)
        ]
        return cls(np.stack(levels), np.stack(codebooks))

    @property
    def width(self) -> int:
        return self.levels.shape[2]

    def nearest_lists(
        self, points: np.ndarray, depth: int, num_probes: int
    ) -> np.ndarray:
        """Find each point's `num_probes` nearest lists at `depth` by beam search, nearest first."""
        chunk_size = max(
            1, MAX_MATRIX_ENTRIES // (num_probes * max(self.width, BRANCHING_FACTOR))
        )
        chunks = (
            points[start : start + chunk_size]
            for start in range(0, len(points), chunk_size)
        )
        return np.concatenate(
            [self._beam_search(chunk, depth, num_probes) for chunk in chunks]
        )

    def _beam_search(
        self, points: np.ndarray, depth: int, beam_width: int
    ) -> np.ndarray:
        rows = np.arange(len(points))[:, None]
        list_ids = np.zeros_like(rows)
        residuals = _pad_or_truncate(points, self.width)[:, None]
        for centers in self.levels[:depth]:
            distances = (residuals**2).sum(
                axis=2, keepdims=True
            ) - 2 * residuals @ centers.T
            distances += (centers**2).sum(axis=1)
            top_k = distances.reshape(len(points), -1).argsort(axis=1, kind="stable")[
                :, :beam_width
            ]
            beam, branch = np.divmod(top_k, BRANCHING_FACTOR)
            list_ids = list_ids[rows, beam] * BRANCHING_FACTOR + branch
            residuals = residuals[rows, beam] - centers[branch]
        return list_ids

    def residuals(
        self, points: np.ndarray, depth: int, list_ids: np.ndarray | int
    ) -> np.ndarray:
        """Subtract from each point the center of its inverted list."""
        residuals = _pad_or_truncate(points, self.width)
        for centers in self.levels[:depth][::-1]:
            list_ids, branch = np.divmod(list_ids, BRANCHING_FACTOR)
            residuals -= centers[branch]
        return residuals

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ code (one byte per subspace) and reconstruction error."""
        codes = np.stack(
            list(
                map(_assign_nearest_center, _split_subspaces(residuals), self.codebooks)
            ),
            axis=1,
        )
        decoded = self.codebooks[np.arange(codes.shape[1]), codes].reshape(
            residuals.shape
        )
        return codes.astype(np.uint8), np.linalg.norm(residuals - decoded, axis=1)

    def squared_distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Compute asymmetric squared distances by table lookup, shaped (codes, residuals)."""
        distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ subvectors.T
            distances += lookup_table[code]
        return distances

    def probes_needed(
        self,
        sample: np.ndarray,
        depth: int,
        min_cosine: float,
        target_recall: float,
        rng: Generator,
    ) -> int:
        """Estimate how many lists to probe to reach `target_recall`.

        Calibrates on the hardest matches: pairs whose similarity is exactly `min_cosine`. Synthetic
        neighbors are generated by rotating the sample's unit vectors in directions along which the
        sample itself varies.
        """
        points, origins, targets = sample[
            rng.integers(len(sample), size=(3, CALIBRATION_PAIRS))
        ]
        directions = targets - origins + 1e-6 * rng.standard_normal(points.shape)
        directions -= points * (directions * points).sum(axis=1, keepdims=True)
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), 1e-12
        )
        neighbors = min_cosine * points + np.sqrt(1 - min_cosine**2) * directions
        num_probes = 1
        while num_probes < BRANCHING_FACTOR**depth:
            neighbor_lists = self.nearest_lists(neighbors, depth, num_probes)[:, :1]
            if (self.nearest_lists(points, depth, num_probes) == neighbor_lists).any(
                axis=1
            ).mean() >= target_recall:
                return num_probes
            num_probes += 1 + num_probes // 4
        return BRANCHING_FACTOR**depth
