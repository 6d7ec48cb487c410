"""Binary quantization of randomly rotated vectors (one bit per dimension), with unbiased inner product estimates.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound for
Approximate Nearest Neighbor Search", 2024.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )
    return q * np.sign(np.diag(r))


class BinaryCodes(NamedTuple):
    """Packed sign bits of rotated unit vectors, and the cosine similarity between each vector and its code."""

    bits: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> BinaryCodes:
        return cls(
            np.packbits(rotated > 0, axis=1),
            np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1]),
        )

    def estimates(self, queries: np.ndarray) -> np.ndarray:
        """Estimate the cosine similarity of each quantized vector (rows) to each rotated unit query (columns)."""
        dimensions = queries.shape[1]
        signs = np.unpackbits(self.bits, axis=1, count=dimensions) * np.float32(2) - 1
        corrections = (self.factors * math.sqrt(dimensions)).astype(np.float32)
        return (signs / corrections[:, None]) @ queries.T.astype(np.float32)

    def may_reach(
        self, queries: np.ndarray, threshold: float, miss_probability: float
    ) -> np.ndarray:
        """Return a mask of pairs whose upper confidence bound on cosine similarity is at least ``threshold``.

        The estimation error is the product of the query's and the code's components orthogonal to the vector
        and the cosine between those components, which the random rotation keeps small.
        """
        cosine_bound = min(
            math.sqrt(-2 * math.log(miss_probability) / max(queries.shape[1] - 1, 1)), 1
        )
        margins = (
            cosine_bound
            * np.sqrt((1 - threshold**2) * np.maximum(1 - self.factors**2, 0))
            / self.factors
        )
        rounding_tolerance = 1e-4
        return (
            self.estimates(queries)
            >= (threshold - margins - rounding_tolerance).astype(np.float32)[:, None]
        )
