"""Minimum bin slack heuristic for packing windows from a histogram of piece lengths."""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` windows, with ``pieces[length]`` pieces of each length."""

    pieces: Counter[int]
    repeats: int


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that exactly cover the ``histogram`` of lengths.

    Each window takes the longest remaining piece, then the pieces that minimize slack. A pattern is
    repeated as often as the remaining counts allow, so runtime depends on the capacity and is
    nearly independent of the number of pieces.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pieces = best_subset_sum(remaining, capacity - longest) + Counter([longest])
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pieces.items())
        remaining.subtract(
            {length: count * repeats for length, count in pieces.items()}
        )
        yield PackingPattern(pieces, repeats)


def best_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of ``available`` lengths with the largest sum not exceeding ``capacity``.

    Uses bitset dynamic programming: bit ``s`` of ``reachable`` is set if a subset of the lengths
    seen so far sums to ``s``. Ties are broken by using as few as possible of the lengths listed
    last.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    snapshots = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        if usable := min(count, capacity // length):
            snapshots.append((length, reachable))
        # Binary splitting: groups of 1, 2, 4 and so on can form every count up to ``usable``.
        group_size = 1
        while usable:
            group_size = min(group_size, usable)
            reachable |= (reachable << group_size * length) & capacity_mask
            usable = usable - group_size
            group_size = group_size * 2

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(snapshots):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected
