"""The configuration linear program (LP) for bin packing, over a histogram of item lengths.

A configuration is a multiset of lengths that fits in one sequence. The LP determines how many times
to use each configuration so that all items are covered. Its size depends only on the capacity, so
its cost is independent of the number of items.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

# Maps each configuration (its lengths in descending order) to the number of sequences using it.
PackingPlan = Counter[tuple[int, ...]]

# Each solve is warm-started from the previous one's prices and uses a lower learning rate.
_LEARNING_RATES = (0.1, 0.05, 0.02, 0.01)
# Warm-start prices are saved when this fraction of tokens remains; the last few steps distort them.
_WARM_START_RATE = 0.2
# Maximum fraction of a length's remaining demand covered in one step.
_STEP_SIZE = 1 / 16
# Stop early once a plan is within this relative gap of the lower bound.
_GAP_TOLERANCE = 1e-4


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Pack exactly the items in `histogram`, approximately minimizing the number of sequences."""
    plans = []
    lower_bound = sequence_count_lower_bound(histogram, capacity)
    prices = [float(length) for length in range(capacity + 1)]
    for learning_rate in _LEARNING_RATES:
        fractional, prices = solve_relaxation(histogram, prices, learning_rate)
        plans.append(_round_solution(fractional, histogram, capacity))
        if plans[-1].total() <= lower_bound * (1 + _GAP_TOLERANCE):
            break
    return min(plans, key=PackingPlan.total)


def sequence_count_lower_bound(histogram: Mapping[int, int], capacity: int) -> int:
    """Return the Martello-Toth L2 lower bound on the number of sequences."""
    lengths, counts = (
        np.array(list(values), np.int64) for values in (histogram, histogram.values())
    )

    def required_space(min_length: int) -> int:
        sizes = np.where(
            lengths > capacity - min_length, capacity, lengths * (lengths >= min_length)
        )
        return int(sizes @ counts)

    return -(-max(map(required_space, range((capacity + 1) // 2 + 1))) // capacity)


def solve_relaxation(
    histogram: Mapping[int, int], prices: list[float], learning_rate: float
) -> tuple[dict[tuple[int, ...], float], list[float]]:
    """Return fractional configuration counts that cover the histogram, and warm-start prices.

    Uses multiplicative weights, with `prices` holding the weight of each length from 0 to the
    capacity. Each phase solves one knapsack to find the highest-value configurations and takes a
    small step along each. A step multiplies the price of each of its lengths by
    `(1 - f) ** learning_rate`, where `f` is roughly the fraction of remaining demand it covers.
    """
    demand = {
        length: float(count) for length, count in sorted(histogram.items()) if count
    }
    capacity, prices, warm_start_prices = len(prices) - 1, list(prices), prices
    solution: dict[tuple[int, ...], float] = Counter()
    total_tokens = _total_tokens(demand)
    while demand:
        if _total_tokens(demand) >= _WARM_START_RATE * total_tokens:
            warm_start_prices = list(prices)
        best_values, choices = _solve_knapsack(
            np.array([p * (n in demand) for n, p in enumerate(prices)])
        )
        scores = {
            length: prices[length] + best_values[capacity - length] for length in demand
        }
        min_score = max(scores.values()) * (1 - learning_rate * _STEP_SIZE)
        for length in sorted(scores, key=scores.get, reverse=True):
            if scores[length] < min_score:
                break
            lengths = [
                size for size in _backtrack_knapsack(length, choices) if size in demand
            ]
            if sum(prices[size] for size in lengths) < min_score:
                continue
            counts = Counter(lengths)
            # The margin keeps steps from shrinking indefinitely as demand approaches zero.
            scales = {
                s: demand[s] + max(1, _GAP_TOLERANCE * histogram[s]) for s in counts
            }
            step = min(
                min(demand[s], _STEP_SIZE * scales[s]) / n for s, n in counts.items()
            )
            solution[tuple(sorted(lengths, reverse=True))] += step
            for size, count in counts.items():
                demand[size] -= step * count
                prices[size] *= (1 - step * count / scales[size]) ** learning_rate
                if demand[size] <= 1e-12 * histogram[size]:
                    del demand[size]
    return solution, warm_start_prices


def _total_tokens(histogram: Mapping[int, float]) -> float:
    return sum(length * count for length, count in histogram.items())


def _solve_knapsack(prices: np.ndarray) -> tuple[list[float], list[int]]:
    """Return the optimal unbounded knapsack value and one chosen length for every capacity."""
    best_values, choices = np.zeros(len(prices)), [0]
    for capacity in range(1, len(prices)):
        candidates = prices[1 : capacity + 1] + best_values[capacity - 1 :: -1]
        choices.append(int(candidates.argmax()) + 1)
        best_values[capacity] = candidates[choices[-1] - 1]
    return best_values.tolist(), choices


def _backtrack_knapsack(first_length: int, choices: list[int]) -> list[int]:
    lengths = [first_length]
    free_space = len(choices) - 1 - first_length
    while free_space:
        lengths.append(choices[free_space])
        free_space -= choices[free_space]
    return lengths


def _round_solution(
    fractional: Mapping[tuple[int, ...], float],
    histogram: Mapping[int, int],
    capacity: int,
) -> PackingPlan:
    """Round the fractional counts down and pack the remaining items with best-fit decreasing."""
    plan = PackingPlan()
    remaining = Counter(histogram)
    for lengths, amount in fractional.items():
        if amount >= 1 - 1e-6:
            counts = Counter(lengths)
            plan[lengths] = min(
                int(amount + 1e-6), *(remaining[s] // n for s, n in counts.items())
            )
            remaining.subtract(
                {size: count * plan[lengths] for size, count in counts.items()}
            )
    return best_fit_decreasing(+plan, +remaining, capacity)


def best_fit_decreasing(
    plan: PackingPlan, histogram: Mapping[int, int], capacity: int
) -> PackingPlan:
    """Add items to a plan, longest first, placing each in the fullest sequence that can fit it.

    Identical sequences are filled in bulk, so the running time does not grow with the counts.
    """
    by_free_space = [PackingPlan() for _ in range(capacity + 1)]
    for lengths, count in plan.items():
        by_free_space[capacity - sum(lengths)][lengths] += count
    for length, remaining in sorted(histogram.items(), reverse=True):
        space = length
        while remaining:
            while space < capacity and not by_free_space[space]:
                space += 1
            lengths, available = (
                by_free_space[space].popitem() if space < capacity else ((), remaining)
            )
            per_sequence = min(space // length, remaining)
            filled = min(available, remaining // per_sequence)
            if filled < available and lengths:
                by_free_space[space][lengths] = available - filled
            extended = tuple(sorted(lengths + (length,) * per_sequence, reverse=True))
            by_free_space[space - per_sequence * length][extended] += filled
            remaining -= filled * per_sequence
    return PackingPlan(
        {
            lengths: count
            for bucket in by_free_space
            for lengths, count in bucket.items()
        }
    )
