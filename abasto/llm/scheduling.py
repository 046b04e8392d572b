"""Earliest-deadline-first scheduling of any slot range, without replaying earlier slots.

Weights are arbitrary-precision integer ``shares``, so there is no rounding error. The *backlog* at
a slot is the number of blocks released before it and not yet served. It is independent of the
service order, and its suffix minima (``Minima``) are the only state a range needs from earlier slots.
"""

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import accumulate

# Suffix minima: (slot, backlog) pairs whose backlog is strictly below that of every later slot.
Minima = list[tuple[int, int]]


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Return integers exactly proportional to ``weights``, treating the float ``1 / 3`` as a third."""

    def to_fraction(weight: float) -> Fraction:
        simplified = Fraction(weight).limit_denominator()
        return simplified if float(simplified) == weight else Fraction(weight)

    ratios = [to_fraction(float(weight)) for weight in weights]
    scale = math.lcm(*(ratio.denominator for ratio in ratios))
    shares = [int(ratio * scale) for ratio in ratios]
    divisor = math.gcd(*shares)
    return [share // divisor for share in shares]


def extend_lows(lows: Minima, later: Iterable[tuple[int, int]]) -> Minima:
    """Return a copy of the suffix minima ``lows`` updated with ``later`` (slot, backlog) pairs."""
    lows = list(lows)
    for slot, backlog in later:
        while lows and lows[-1][1] >= backlog:
            lows.pop()
        lows.append((slot, backlog))
    return lows


def find_range_minima(shares: Sequence[int], start: int, end: int) -> Minima:
    """Return the suffix minima of the backlog over the slots in ``(start, end]``."""
    period, deltas, backlog = sum(shares), [-1] * (end - start), -start
    for share in shares:
        start_block, end_block = (-(-slot * share // period) for slot in (start, end))
        backlog += start_block
        for block in range(start_block, end_block):
            deltas[block * period // share - start] += 1
    return extend_lows(
        [],
        enumerate(
            (backlog + net_change for net_change in accumulate(deltas)), start + 1
        ),
    )


def count_served_before(shares: Sequence[int], slot: int, lows: Minima) -> list[int]:
    """Count the blocks served per source before ``slot``, given the suffix minima ``lows`` up to it.

    Blocks that are due have been served, which leaves at most one undecided block per source. Of
    those, the ones with the latest deadlines are still pending, as far as the minimum backlog since
    their release allows.
    """
    period = sum(shares)
    served = [slot * share // period for share in shares]
    undecided_blocks = [
        (-(-(block + 1) * period // share), source, block * period // share)
        for source, (share, block) in enumerate(zip(shares, served, strict=True))
        if slot * share % period
    ]
    free_positions = list(range(1, len(undecided_blocks) + 1))
    for _, source, release in sorted(undecided_blocks, reverse=True):
        _, min_backlog = lows[bisect_right(lows, release, key=lambda entry: entry[0])]
        if num_free := bisect_right(free_positions, min_backlog):
            del free_positions[num_free - 1]
        else:
            served[source] += 1
    return served


def schedule_range(
    shares: Sequence[int], start: int, end: int, lows: Minima
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(source, block, release, deadline, slot)`` for each slot in ``range(start, end)``.

    ``lows`` holds the suffix minima up to ``start``. Deadline ties go to the lowest source index.
    """
    period = sum(shares)
    served = count_served_before(shares, start, lows)
    unreleased = sorted(
        (served[i] * period // share, i) for i, share in enumerate(shares)
    )
    released: list[tuple[int, int, int]] = []
    for slot in range(start, end):
        while unreleased and unreleased[0][0] <= slot:
            release, source = heapq.heappop(unreleased)
            deadline = -(-(served[source] + 1) * period // shares[source])
            heapq.heappush(released, (deadline, source, release))
        deadline, source, release = heapq.heappop(released)
        yield source, served[source], release, deadline, slot
        served[source] += 1
        heapq.heappush(unreleased, (served[source] * period // shares[source], source))
