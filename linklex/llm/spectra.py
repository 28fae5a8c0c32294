"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

The eigenvalues of a diagonal matrix plus ``z z^T`` are the roots of a secular equation
(Bunch, Nielsen and Sorensen, 1978). The eigenvectors stay orthogonal if ``z`` is first replaced by
the vector for which the computed roots are exact (Gu and Eisenstat, 1994).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(np.float64).eps


def _secular_gaps(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve ``1 + sum(weights / (poles - root)) = 0``, returning ``pole[j] - root[i]`` at ``[i, j]``.

    Root ``i`` lies between poles ``i`` and ``i + 1``. It is computed as an offset from the nearer
    pole to keep tiny gaps accurate. Each iteration solves a two-pole approximation that matches the
    value and derivatives (Li, 1993), falling back to bisection if its root is outside the bracket.
    """
    widths = np.append(np.diff(poles), 2 * weights.sum())
    offsets = poles - poles[:, None]
    in_upper_half = 1 + (1 / (offsets - widths[:, None] / 2)) @ weights < 0
    in_upper_half[-1] = False
    offsets = offsets[np.arange(len(poles)) + in_upper_half]
    left = np.where(in_upper_half, -widths, 0)
    right = np.where(in_upper_half, 0, widths)

    is_left = np.tri(len(poles))
    low = left
    high = right
    roots = (left + right) / 2
    while True:
        inverses = 1 / (gaps := offsets - roots[:, None])
        residual = 1 + inverses @ weights
        magnitude = 1 + np.abs(inverses) @ weights
        low = np.where(residual < 0, roots, low)
        high = np.where(residual < 0, high, roots)
        midpoint = (low + high) / 2
        unconverged = (
            (np.abs(residual) > 8 * _EPSILON * magnitude)
            & (low < midpoint)
            & (midpoint < high)
        )
        if not unconverged.any():
            return gaps

        squares = inverses * inverses
        left_squares = squares * is_left
        left_gap = left - roots
        right_gap = right - roots
        left_term = left_gap * (left_squares @ weights)
        right_term = right_gap * ((squares - left_squares) @ weights)
        # The approximation reduces to the quadratic a * x**2 - b * x + c = 0.
        a = residual - left_term - right_term
        b = a * (left + right) + left_gap * left_term + right_gap * right_term
        c = left_gap * left_term * right + right_gap * right_term * left
        sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * c * a))
        with np.errstate(divide="ignore", invalid="ignore"):
            estimates = np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        next_roots = np.where(
            (low < estimates) & (estimates < high), estimates, midpoint
        )
        roots = np.where(unconverged, next_roots, roots)


def _deflate(
    eigenvalues: np.ndarray, basis: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Deflate a problem normalized to unit scale and return the indices of eigenpairs to update.

    Eigenpairs with negligible weight are skipped. For repeated eigenvalues, a Householder
    reflection moves all the weight onto the last eigenvector, so the others are skipped too.
    Modifies ``basis`` and ``weights`` in place.
    """
    is_active = np.abs(weights) * np.linalg.norm(weights) > 8 * _EPSILON
    indices = np.flatnonzero(is_active)
    is_tied = np.diff(eigenvalues[indices]) <= 8 * _EPSILON
    for first, last in np.flatnonzero(
        np.diff(is_tied, prepend=False, append=False)
    ).reshape(-1, 2):
        tied = indices[first : last + 1]
        reflector = weights[tied]
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[-1])
        reflector[-1] += signed_norm
        basis[:, tied] -= np.outer(
            basis[:, tied] @ reflector, reflector / (signed_norm * reflector[-1])
        )
        weights[tied[-1]], is_active[tied[:-1]] = -signed_norm, False
    return np.flatnonzero(is_active)


def rank_one_update(
    eigenvalues: np.ndarray, basis: np.ndarray, vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and column eigenvectors after adding ``vector vector^T``."""
    scale = max(eigenvalues[-1], vector @ vector)
    if not scale:
        return eigenvalues, basis
    eigenvalues, basis, weights = (
        eigenvalues.copy(),
        basis.copy(),
        vector @ basis / np.sqrt(scale),
    )
    if len(active := _deflate(eigenvalues / scale, basis, weights)):
        poles = eigenvalues[active] / scale
        weights = weights[active]
        gaps = _secular_gaps(poles, weights * weights)
        pole_diffs = poles - poles[:, None] - np.eye(len(poles))
        rotation = (
            np.copysign(np.sqrt(np.prod(gaps / pole_diffs, axis=0)), weights) / gaps
        )
        basis[:, active] = basis[:, active] @ (
            rotation.T / np.linalg.norm(rotation, axis=1)
        )
        eigenvalues[active] -= scale * gaps.diagonal()
    order = np.argsort(eigenvalues, kind="stable")
    return eigenvalues[order], basis[:, order]


class ScatterSpectrum(NamedTuple):
    """The row count, mean and centred scatter matrix eigendecomposition of a set of rows."""

    rows: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> ScatterSpectrum:
        """Return the spectrum of an empty dataset."""
        return cls(0, np.zeros(dim), np.zeros(dim), np.eye(dim))

    def with_rows(self, batch: np.ndarray) -> ScatterSpectrum:
        """Return the spectrum with ``batch`` added, applying a rank-one update per centred row.

        The scatter matrix is invariant under orthogonal transformations of the rows. A batch with
        more rows than dimensions is therefore reduced to its QR factor R, which needs fewer updates.
        """
        mean = batch.mean(axis=0)
        centred = batch - mean
        updates = np.linalg.qr(centred, mode="r") if len(batch) > len(mean) else centred
        return self._joined(len(batch), mean, updates)

    def merge(self, other: ScatterSpectrum) -> ScatterSpectrum:
        """Return the combined spectrum, applying a rank-one update per eigenpair of ``other``."""
        return self._joined(
            other.rows, other.mean, (other.basis * np.sqrt(other.values)).T
        )

    def _joined(
        self, num_rows: int, mean: np.ndarray, updates: np.ndarray
    ) -> ScatterSpectrum:
        total = self.rows + num_rows
        delta = mean - self.mean
        eigenvalues = self.values
        basis = self.basis
        # The last update corrects for the two sets of rows being centred on different means.
        for update in (*updates, np.sqrt(self.rows * num_rows / total) * delta):
            eigenvalues, basis = rank_one_update(eigenvalues, basis, update)
        return ScatterSpectrum(
            total, self.mean + delta * (num_rows / total), eigenvalues, basis
        )
