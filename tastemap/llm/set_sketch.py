"""SetSketch: one-byte registers that summarise a set (Ertl, VLDB 2021).

Each element generates an exponentially distributed point for every register, and a register stores
the truncated logarithm of its smallest point. The sketch of a union is therefore the register-wise
maximum, and the probability that two sketches match in a register is at least the Jaccard
similarity of their sets.
"""

import math
from dataclasses import dataclass

import numpy as np

from tastemap.llm.arrays import mix64, lengths_to_segment_ids

NUM_REGISTERS = 256
# With this base and rate, one byte covers cardinalities from one to about a billion.
_BASE = 1.125
_RATE = 20.0
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEARCH_GRID = np.linspace(0, 1, 17)


def compute_sketches(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set, given the sets' concatenated 64-bit element hashes.

    Each element generates its points in ascending order using exponential spacings, and assigns
    each to a random register. It stops once it exceeds every register minimum of its set, which in
    a large set happens after the first point. The sketch of an empty set is all zeros.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_ids = lengths_to_segment_ids(sizes)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        steps = np.arange(
            num_drawn + 1, num_drawn + num_drawn // 2 + 2, dtype=np.uint64
        )
        bits = mix64(elements + steps[:, None] * _STREAM_STEP)
        spacings = np.log(((bits >> 11).view(np.int64) + 0.5) / 2.0**53) / -(
            _RATE * NUM_REGISTERS
        )
        points = last_points + np.cumsum(spacings, axis=0)
        cells = set_ids * NUM_REGISTERS + (bits.view(np.int64) & (NUM_REGISTERS - 1))
        np.minimum.at(minima.ravel(), cells.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        num_drawn += len(steps)
    return np.floor(1 - np.log(minima) / math.log(_BASE)).clip(0, 255).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


@dataclass(frozen=True)
class Comparison:
    """Register comparison counts for sketch pairs; `share` is `|left| / (|left| + |right|)`.

    The counts of higher, lower and equal registers are jointly multinomial, with probabilities that
    depend on the similarity. Together they are more informative than the equal count alone.
    """

    higher: np.ndarray
    lower: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> "Comparison":
        share = left_size / (left_size + right_size)
        return cls((left > right).sum(axis=-1), (left < right).sum(axis=-1), share)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_higher = _higher_register_probability(
            self.share - (1 - self.share) * similarity
        )
        p_lower = _higher_register_probability(1 - self.share - self.share * similarity)
        equal = NUM_REGISTERS - self.higher - self.lower
        return (
            self.higher * np.log(p_higher)
            + self.lower * np.log(p_lower)
            + equal * np.log1p(-p_higher - p_lower)
        )

    def similarity(self) -> np.ndarray:
        """Estimate the maximum-likelihood Jaccard similarity with a coarse-to-fine grid search."""
        max_similarity = np.minimum(self.share, 1 - self.share) / np.maximum(
            self.share, 1 - self.share
        )
        estimate = max_similarity / 2
        radius = max_similarity / 2
        for _ in range(3):
            grid = (estimate + radius * (2 * _SEARCH_GRID[:, None] - 1)).clip(
                0, max_similarity
            )
            estimate = grid[
                self.log_likelihood(grid).argmax(axis=0), np.arange(len(max_similarity))
            ]
            radius = 2 * radius * _SEARCH_GRID[1]
        return estimate

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return a mask of the pairs that may reach `threshold`, using a likelihood-ratio test.

        A pair at the threshold is rejected with probability below `false_negative_rate`. Pairs are
        rejected without the test if they have so few equal registers that, by Hoeffding's
        inequality, the probability of this at the threshold is below the square of that rate.
        """
        min_equal = NUM_REGISTERS * threshold - math.sqrt(
            -NUM_REGISTERS * math.log(false_negative_rate)
        )
        passes = NUM_REGISTERS - self.higher - self.lower >= min_equal
        if passes.any():
            candidates = Comparison(
                self.higher[passes], self.lower[passes], self.share[passes]
            )
            estimate = candidates.similarity()
            log_ratio = candidates.log_likelihood(
                threshold
            ) - candidates.log_likelihood(estimate)
            passes[passes] = (estimate >= threshold) | (
                log_ratio >= math.log(false_negative_rate)
            )
        return passes


@dataclass(frozen=True)
class Banding:
    """LSH bands of `width` registers. A similar pair matches in at least `shared` bands."""

    width: int
    shared: int

    @property
    def count(self) -> int:
        return NUM_REGISTERS // self.width

    @classmethod
    def for_threshold(cls, threshold: float, false_negative_rate: float) -> "Banding":
        """Choose the widest bands for which a pair at the threshold matches in at least three.

        Such a pair is missed with probability at most `false_negative_rate`.
        """
        for width in range(16, 0, -1):
            bands, p_match = NUM_REGISTERS // width, threshold**width
            probabilities = [
                math.comb(bands, k) * p_match**k * (1 - p_match) ** (bands - k)
                for k in range(bands)
            ]
            min_shared = int((np.cumsum(probabilities) <= false_negative_rate).sum())
            if min_shared >= 3:
                return cls(width, min_shared)
        raise ValueError(
            f"A similarity of {threshold} is too low for {NUM_REGISTERS} registers."
        )


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set has the higher register), given the fraction of the union exclusive to it."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-15) * (_BASE - 1) / _BASE
    ) / math.log(_BASE)
