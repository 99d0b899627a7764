"""Suffix array construction with GSACA (Baier, "Linear-time Suffix Sorting", 2016).

Suffixes are initially grouped by their first byte. The first phase processes groups in descending
order, appending each group's prefix to the previous smaller suffix of each member and moving those
suffixes into new groups. After this phase, the suffixes in a group share the same longest Lyndon
prefix. The second phase runs in ascending order and sorts each group by the smaller suffixes that
follow that prefix. The algorithm needs no symbol renaming or recursion.

Consecutive groups whose prefixes are not adjacent in the text are independent, so they are
processed together in one vectorized batch. Within a batch, sorting replaces bucket lists.
"""

from itertools import pairwise

import numpy as np

from maltlens.llm.flat import lengths_to_bounds, run_bounds

_MIN_BATCH_SIZE = 1024


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    groups = _LyndonGroups(text)
    batch_bounds = [len(groups.order)]
    batch_size = _MIN_BATCH_SIZE
    while batch_bounds[-1] > groups.sentinels:
        batch_bounds.append(groups.wave_below(batch_bounds[-1], batch_size))
        groups.hand_on(batch_bounds[-1], batch_bounds[-2])
        batch_size = max(_MIN_BATCH_SIZE, 2 * (batch_bounds[-2] - batch_bounds[-1]))
    for start, stop in pairwise(reversed(batch_bounds)):
        groups.emit(start, stop)
    return groups.order[groups.sentinels :] - 1


class _LyndonGroups:
    """Ordered suffix groups of a text that is padded with a minimal sentinel at each end.

    Attributes:
        order, slot: The suffix in each slot of the array, and the inverse permutation.
        head, end: The first slot of each suffix's group, and the group's end indexed by that slot.
        left, right: The nearest unprocessed suffixes on either side. When a suffix is processed,
            these are its previous and next smaller suffixes, or members of its own group.
        follower: The position where the repetitions of a processed suffix's Lyndon prefix end.
    """

    sentinels = 2

    def __init__(self, text: np.ndarray):
        symbols = np.pad(text.astype(np.uint16) + 1, 1)
        positions = np.arange(len(symbols), dtype=np.int32)
        bounds = lengths_to_bounds(np.bincount(symbols)).astype(np.int32)
        self.order = np.argsort(symbols, kind="stable").astype(np.int32)
        self.slot = np.empty_like(positions)
        self.slot[self.order] = positions
        self.head = bounds[symbols]
        self.end = np.empty_like(positions)
        group_bounds = np.unique(bounds)
        self.end[group_bounds[:-1]] = group_bounds[1:]
        self.left = positions - 1
        self.right = positions + 1
        self.follower = np.empty_like(positions)

    def wave_below(self, stop: int, width: int) -> int:
        """Return the first slot of the batch of independent groups that ends at `stop`.

        The batch spans at most about `width` slots, unless it is a single larger group.
        """
        boundary_head = self.head[self.order[max(stop - width, self.sentinels - 1)]]
        if self.end[boundary_head] == stop:
            return int(boundary_head)
        suffixes = self.order[self.end[boundary_head] : stop].astype(np.intp)
        heads = self.head[suffixes]
        for neighbors in (self.left, self.right):
            neighbor_heads = self.head.take(neighbors[suffixes])
            boundary_head = neighbor_heads.max(
                where=neighbor_heads < heads, initial=boundary_head
            )
        return int(self.end[boundary_head])

    def hand_on(self, start: int, stop: int) -> None:
        """Append a batch's prefixes, including repetitions, to their previous smaller suffixes."""
        suffixes = np.sort(self.order[start:stop]).astype(np.intp)
        right_neighbors = self.right[suffixes]
        bounds = np.concatenate(
            [[True], right_neighbors[:-1] != suffixes[1:], [True]]
        ).nonzero()[0]
        run_starts = suffixes[bounds[:-1]]
        run_stops = right_neighbors[bounds[1:] - 1].astype(np.intp)
        self.follower[suffixes] = run_stops.repeat(bounds[1:] - bounds[:-1])
        parents = self.left[run_starts].astype(np.intp)
        self.right[parents], self.left[run_stops] = run_stops, parents
        self._split_off(parents, self.head[run_starts], run_stops - run_starts)

    def _split_off(
        self, parents: np.ndarray, appended_heads: np.ndarray, run_lengths: np.ndarray
    ) -> None:
        """Move `parents` into new groups at the end of their old ones, keyed by the appended run."""
        heads = self.head[parents].astype(np.intp)
        split_keys = appended_heads.astype(np.int64) * len(self.order) + run_lengths
        sort_order = self._sorted_by(heads, split_keys)
        parents = parents[sort_order]
        heads = heads[sort_order]
        split_keys = split_keys[sort_order]

        old_bounds = run_bounds(heads)
        sizes = old_bounds[1:] - old_bounds[:-1]
        old_heads = heads[old_bounds[:-1]]
        old_ends = self.end[old_heads] - sizes
        target_slots = (old_ends - old_bounds[:-1]).repeat(sizes) + np.arange(
            len(parents)
        )
        source_slots = self.slot[parents]
        free_slots = np.sort(source_slots[source_slots < old_ends.repeat(sizes)])
        self.slot[parents] = -1
        target_suffixes = self.order[target_slots]
        displaced = target_suffixes[self.slot.take(target_suffixes) >= 0]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[target_slots], self.slot[parents] = parents, target_slots

        new_bounds = run_bounds(heads, split_keys)
        sizes = new_bounds[1:] - new_bounds[:-1]
        new_heads = target_slots[new_bounds[:-1]]
        self.head[parents] = new_heads.repeat(sizes)
        self.end[old_heads] = old_ends
        self.end[new_heads] = new_heads + sizes

    def emit(self, start: int, stop: int) -> None:
        """Sort each group in a batch by ascending prefix repetitions, then by the following suffix."""
        suffixes = self.order[start:stop].astype(np.intp)
        run_stops = self.follower[suffixes].astype(np.intp)
        secondary_keys = (run_stops - suffixes) * len(self.order) + self.slot[run_stops]
        suffixes = suffixes[self._sorted_by(self.head[suffixes], secondary_keys)]
        self.order[start:stop], self.slot[suffixes] = suffixes, np.arange(start, stop)

    def _sorted_by(self, heads: np.ndarray, secondary_keys: np.ndarray) -> np.ndarray:
        """Argsort by group head, then by `secondary_keys`, which must be below `len(self.order) ** 2`."""
        length = len(self.order)
        if length**3 < 2**63:
            return (heads.astype(np.int64) * length**2 + secondary_keys).argsort()
        return np.lexsort((secondary_keys, heads))
