"""Non-recursive suffix array construction for one shard, by suffix grouping (Baier, 2016).

Phase 1 groups suffixes by their first symbol and processes the groups in descending order. Each
member is appended to the context of its *previous smaller* suffix, which moves to a new group
directly above its old one. Afterwards, each group holds the suffixes that share the same longest
Lyndon prefix. Phase 2 processes the groups in ascending order and sorts the members of each by
the suffix following that prefix, whose rank is already known.

Consecutive groups whose members are not adjacent in the text are batched into one NumPy step.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfpulse.llm.arrays import run_starts

_MAX_COMPARISON_WIDTH = 1024
_COMPARISON_BATCH_SIZE = 1 << 22


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order; a prefix sorts before its extensions."""
    grouping = _LyndonGrouping(symbols)
    batch_bounds = [len(symbols)]
    lookback = 0
    while stop := batch_bounds[-1]:
        start = grouping.independent_from(stop, lookback)
        grouping.process(start, stop)
        batch_bounds.append(start)
        lookback = 2 * (stop - start) + 256
    return grouping.emit(batch_bounds[::-1])


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Two suffixes are compared only if their preceding symbols differ. Otherwise their LCP is one
    less than that of the pair starting one position earlier (Kärkkäinen et al., 2009).
    """
    size = len(symbols)
    previous = np.empty(size, np.int64)
    previous[suffix_array] = np.append(size, suffix_array[:-1])
    preceding_differs = symbols[previous - 1] != np.roll(symbols, 1)
    preceding_differs[:1] = True
    active = np.flatnonzero(preceding_differs | (previous == 0) | (previous == size))

    padded = np.append(symbols, np.zeros(_MAX_COMPARISON_WIDTH, symbols.dtype))
    match_end, offset = np.zeros(size, np.int64), 0
    while len(active):
        width = max(
            8, min(offset, _MAX_COMPARISON_WIDTH, _COMPARISON_BATCH_SIZE // len(active))
        )
        windows = sliding_window_view(padded, width)
        predecessors = previous[active]
        mismatches = windows[active + offset] != windows[predecessors + offset]
        length = offset + np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), width
        )
        length = np.minimum(length, size - np.maximum(active, predecessors))
        match_end[active] = active + length
        offset += width
        active = active[length == offset]
    return np.maximum.accumulate(match_end)[suffix_array] - suffix_array


class _LyndonGrouping:
    """Suffix grouping state. ``order`` lists suffixes by group, and a group's id is its first slot.

    ``before`` and ``after`` form a doubly linked list of the unprocessed suffixes in text order,
    so a suffix's nearest predecessor outside its own group is its previous smaller suffix. The
    extra last entry of each array is a sentinel that is smaller than all suffixes and represents
    both ends of the text.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = size = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        self.slot = np.full(size + 1, -1)
        self.group = np.full(size + 1, -1)
        self.group_end = np.zeros(size, np.int64)
        self._form_groups(self.order, np.arange(size), symbols[self.order])
        self.before = np.arange(-1, size)
        self.after = np.arange(1, size + 2)
        self.repeats_left = np.zeros(size, np.int32)
        self.moving = np.zeros(size, bool)

    def independent_from(self, stop: int, lookback: int) -> int:
        """Return the first slot of the next batch: the highest groups not adjacent in the text."""
        highest_group = self.group[self.order[stop - 1]]
        start = self.group_end[self.group[self.order[max(stop - lookback - 1, 0)]]]
        if start >= highest_group:
            return int(highest_group)
        members = self.order[start:stop]
        groups = self.group[members]
        neighbour_groups = self.group[self.before[members]]
        conflict_group = np.minimum(groups, neighbour_groups)[
            groups != neighbour_groups
        ].max()
        return int(self.group_end[conflict_group] if conflict_group >= start else start)

    def process(self, start: int, stop: int) -> None:
        """Append each suffix in this slot range to the context of its previous smaller suffix."""
        members = np.sort(self.order[start:stop])
        predecessors = self.before[members]
        # Consecutive members repeat the same Lyndon word and share a parent.
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_boundary[1:-1])
        bounds = is_boundary.nonzero()[0]
        heads, tails = bounds[:-1], bounds[1:] - 1
        parents = predecessors[heads]
        successors = self.after[members[tails]]
        if len(heads) < len(members):
            run_ids = is_boundary[:-1].cumsum() - 1
            self.after[members] = successors[run_ids]
            self.repeats_left[members] = tails[run_ids] - np.arange(len(members))
        self.after[parents], self.before[successors] = successors, parents
        non_sentinel = slice(int(parents[0] < 0), None)
        self._promote(
            parents[non_sentinel],
            (self.group[members[heads]] + tails - heads)[non_sentinel],
        )

    def emit(self, batch_bounds: list[int]) -> np.ndarray:
        """Sort each group by Lyndon word repeat count, then by the rank of the following suffix."""
        for start, stop in zip(batch_bounds, batch_bounds[1:]):
            members = self.order[start:stop]
            prefix_keys = self.group[members] + self.repeats_left[members]
            members = members[
                (
                    prefix_keys * (self.size + 1) + self.slot[self.after[members]]
                ).argsort()
            ]
            self.order[start:stop], self.slot[members] = members, np.arange(start, stop)
        return self.order

    def _promote(self, parents: np.ndarray, sort_keys: np.ndarray) -> None:
        """Move parents into new groups at the end of their old ones, ordered by ``sort_keys``."""
        context = self.group[parents] * self.size + sort_keys
        sort_order = context.argsort()
        parents = parents[sort_order]
        context = context[sort_order]
        old_groups = self.group[parents]
        starts = run_starts(old_groups)
        stops = np.concatenate((starts[1:], (len(old_groups),)))
        shift = self.group_end[old_groups[starts]] - stops
        target_slots = shift.repeat(stops - starts) + np.arange(len(old_groups))
        self.group_end[old_groups[starts]] = shift + starts

        self.moving[parents] = True
        target_suffixes = self.order[target_slots]
        source_slots = self.slot[parents]
        displaced = target_suffixes[~self.moving[target_suffixes]]
        free_slots = source_slots[source_slots < self.group_end[old_groups]]
        self.moving[parents] = False
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[target_slots] = parents
        self._form_groups(parents, target_slots, context)

    def _form_groups(
        self, suffixes: np.ndarray, slots: np.ndarray, context: np.ndarray
    ) -> None:
        starts = run_starts(context)
        sizes = np.concatenate((starts[1:], (len(context),))) - starts
        group_ids = slots[starts]
        self.slot[suffixes], self.group[suffixes] = slots, group_ids.repeat(sizes)
        self.group_end[group_ids] = group_ids + sizes
