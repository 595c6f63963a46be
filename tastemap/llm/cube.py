"""The cube method of balanced sampling (Deville and Tillé, 2004), for counts and sizes.

A vector of inclusion probabilities is a point in the unit cube, and a sample is a vertex. Each step
of the flight phase moves the point within the null space of two balancing constraints, preserving
the expected number of units and their expected total size. A step ends at a face of the cube, which
decides one unit. Its sign is drawn so that every unit's inclusion probability is preserved.
"""

from itertools import product

import numpy as np

_NUM_CONSTRAINTS = 2
_DECISION_TOLERANCE = 1e-9


def undecided_indices(probs: np.ndarray) -> np.ndarray:
    """Return the indices of units whose inclusion probability is strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_in_triples(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, max_undecided: int
) -> np.ndarray:
    """Decide all but at most `max_undecided` units, updating many disjoint triples per step."""
    probs = probs.copy()
    max_undecided = max(max_undecided, _NUM_CONSTRAINTS)
    while len(undecided := undecided_indices(probs)) > max_undecided:
        num_triples = min(len(undecided) // 3, len(undecided) - max_undecided)
        triples = rng.permutation(undecided)[: 3 * num_triples].reshape(-1, 3)
        # The cross product of the two constraints is orthogonal to both.
        directions = np.cross(np.ones(3), sizes[triples])
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _random_walk_step(probs[triples], directions, rng)
    return probs


def run_flight_largest_first(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but at most two units, largest first, to reduce the landing phase's rounding error."""
    probs = probs.copy()
    while len(units := undecided_indices(probs)) > _NUM_CONSTRAINTS:
        # Perturb the largest unit and compensate with the others, weighted by their variance.
        variances = probs[units] * (1 - probs[units])
        is_largest = np.arange(len(units)) == sizes[units].argmax()
        constraints = np.column_stack(
            [np.ones(len(units)), sizes[units] - sizes[units].mean()]
        )
        weights = np.sqrt(variances)
        coefficients = np.linalg.lstsq(
            constraints * weights[:, None], is_largest * weights
        )[0]
        residual = is_largest - constraints @ coefficients
        if np.abs(residual).max() < 1e-6:
            probs = run_flight_in_triples(probs, sizes, rng, len(units) - 1)
        else:
            probs[units] = _random_walk_step(
                probs[None, units], (variances * residual)[None], rng
            )[0]
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the last undecided units to minimize the total size error, breaking ties by count error."""
    units = undecided_indices(probs)

    def rounding_errors(outcome: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(outcome) - probs[units]
        return abs(delta @ sizes[units]), abs(delta.sum())

    rounded = probs.copy()
    rounded[units] = min(product((0, 1), repeat=len(units)), key=rounding_errors)
    return rounded


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward to a face of the cube, with zero expected displacement."""

    def max_step(direction: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
                axis=1
            )

    forward_step = max_step(directions)
    backward_step = max_step(-directions)
    is_forward = rng.random(len(probs)) * (forward_step + backward_step) < backward_step
    updated = (
        probs + np.where(is_forward, forward_step, -backward_step)[:, None] * directions
    )
    return np.where(
        np.abs(updated - updated.round()) < _DECISION_TOLERANCE,
        updated.round(),
        updated,
    )
