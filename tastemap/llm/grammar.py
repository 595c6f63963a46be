"""Re-Pair compression of an id sequence (Larsson and Moffat, 2000), replacing many pairs per pass."""

from dataclasses import dataclass

import numpy as np

from tastemap.llm.arrays import lengths_to_offsets

# A rule is stored as two symbols and a length, so it only saves space with four or more uses.
_MIN_PAIR_COUNT = 4
# Stop after a pass that replaces at most this fraction of the frequent pair occurrences.
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """Symbols below `terminals` are ids. Nonterminal `terminals + r` expands to the pair `rules[r]`.

    `lengths` holds the number of ids that each symbol expands to.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray, start: int, count: int) -> np.ndarray:
        """Decode `count` ids from `symbols`, beginning at decoded offset `start`.

        Symbol offsets are derived from `lengths`, so symbols outside the range are never expanded.
        """
        ids = np.empty(count, "<u4")
        offsets = lengths_to_offsets(self.lengths[symbols]) - start
        is_partial = offsets[-1] - offsets[0] > count
        offsets = offsets[:-1]
        while len(symbols) and count:
            if is_partial:
                in_range = (offsets < count) & (offsets + self.lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            # A nonterminal is a placeholder at its first id's offset until its descendants overwrite it.
            ids[np.maximum(offsets, 0) if is_partial else offsets] = symbols.astype(
                ids.dtype
            )
            nonterminals = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols.take(nonterminals) - self.terminals, axis=0
            ).T
            offsets = offsets.take(nonterminals)
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + self.lengths[left]])
        return ids


def compress(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Return a grammar and the compressed symbol sequence that expands to `ids`.

    Each pass counts all adjacent pairs and replaces the frequent ones with new symbols. When two
    pairs overlap, the more frequent one takes precedence, as in sequential replacement. Merging
    symbols can only make a pair less frequent, so infrequent pairs are pruned from later passes.
    """
    symbols = ids.astype(np.int64)
    num_terminals = int(ids.max(initial=0)) + 1
    rules = [np.zeros((0, 2), np.int64)]
    lengths = np.ones(num_terminals, np.int64)
    is_active = np.ones(len(ids), bool)
    # Indices of the left and right symbols of each pair that may still be frequent.
    lefts = np.arange(len(ids) - 1)
    rights = np.arange(1, len(ids))
    while len(lefts) >= _MIN_PAIR_COUNT:
        vocab_size = len(lengths)
        pairs, ranks = _rank_frequent_pairs(
            symbols.take(lefts) * vocab_size + symbols.take(rights), vocab_size**2
        )
        frequent = np.flatnonzero(ranks >= 0)
        lefts = lefts.take(frequent)
        rights = rights.take(frequent)
        ranks = ranks.take(frequent)
        overlaps_next = np.append(rights[:-1] == lefts[1:], False)

        selected = _select_local_maxima(ranks, overlaps_next[:-1])
        is_rule = np.bincount(ranks[selected], minlength=len(pairs)) >= _MIN_PAIR_COUNT
        selected = selected[is_rule.take(ranks[selected])]
        rules.append(np.column_stack(np.divmod(pairs[is_rule], vocab_size)))
        lengths = np.append(lengths, lengths[rules[-1]].sum(axis=1))
        symbols[lefts[selected]] = (vocab_size - 1 + np.cumsum(is_rule)).take(
            ranks[selected]
        )
        is_active[rights[selected]] = False
        if len(selected) <= _MIN_GAIN * len(ranks):
            break

        overlapping = selected[overlaps_next[selected]]
        lefts[overlapping + 1] = lefts[overlapping]
        remaining = np.flatnonzero(is_active.take(rights))
        lefts = lefts.take(remaining)
        rights = rights.take(remaining)
    return (
        Grammar(num_terminals, np.concatenate(rules), lengths),
        symbols[np.flatnonzero(is_active)],
    )


def _rank_frequent_pairs(
    pairs: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs by ascending count, and each input pair's rank (-1 if infrequent)."""
    sorted_pairs, indices = _sort_with_indices(pairs, upper_bound)
    starts = np.flatnonzero(np.append(True, sorted_pairs[1:] != sorted_pairs[:-1]))
    counts = np.diff(starts, append=len(pairs))
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    frequent = frequent[np.argsort(counts[frequent], kind="stable")]
    rank_of_value = np.full(len(counts), -1, np.int32)
    ranks = np.empty(len(pairs), np.int32)
    rank_of_value[frequent] = np.arange(len(frequent))
    ranks[indices] = np.repeat(rank_of_value, counts)
    return sorted_pairs[starts[frequent]], ranks


def _select_local_maxima(ranks: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return the indices of pairs that outrank their overlapping neighbours."""
    rank_diffs = np.diff(ranks)
    is_maximum = np.ones(len(ranks), bool)
    is_maximum[:-1] = ~(overlaps_next & (rank_diffs > 0))
    is_maximum[1:] &= ~(overlaps_next & (rank_diffs < 0))
    # Identical pairs overlap within a run of one symbol, so skip every second pair.
    repeats = np.flatnonzero(overlaps_next & (rank_diffs == 0)) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-2) > 1, repeats, 0)
    )
    is_maximum[repeats[(repeats - run_starts) % 2 == 0]] = False
    return np.flatnonzero(is_maximum)


def _sort_with_indices(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values and their original indices. Values must be below `upper_bound`."""
    index_bits = len(values).bit_length()
    if upper_bound.bit_length() + index_bits > 63:
        indices = np.argsort(values)
        return values[indices], indices
    # Sorting value and index packed into one word is several times faster than argsort.
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
