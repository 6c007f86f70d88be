"""Partitioning 64-bit fingerprints for a search by Hamming distance.

The generalised pigeonhole principle: split the bits into partitions and give
partition i a threshold t_i with sum(t_i + 1) = distance + 1.  Two fingerprints
within the distance then differ in at most t_i bits of some partition i.  A
threshold of -1 leaves a partition out.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

BITS = 64
#: Cost of writing and sorting one probe, in comparisons of two fingerprints.
PROBE_COST = 20.0


@dataclass(frozen=True)
class Partition:
    mask: int
    threshold: int

    def flips(self) -> list[int]:
        """Every change of at most ``threshold`` bits inside the partition, no change first."""
        bits = [1 << i for i in range(BITS) if self.mask >> i & 1]
        return [sum(c) for n in range(self.threshold + 1) for c in combinations(bits, n)]


def group_bits(sample: np.ndarray, groups: int) -> list[list[int]]:
    """Deals the bits into groups of near-equal width, correlated bits together."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0) if len(bits) else 0
    norm = np.sqrt((bits * bits).sum(axis=0)) + 1e-9
    related = np.abs(bits.T @ bits) / np.outer(norm, norm)
    free, out = set(range(BITS)), []
    for left in range(groups, 0, -1):
        width = -(-len(free) // left)
        rest = sorted(free)
        group = [rest[int(np.argmax(related[np.ix_(rest, rest)].sum(axis=1)))]]
        free.discard(group[0])
        while len(group) < width:
            rest = sorted(free)
            group.append(rest[int(np.argmax(related[np.ix_(rest, group)].sum(axis=1)))])
            free.discard(group[-1])
        out.append(sorted(group))
    return out


def _allocate(cost: np.ndarray, total: int) -> tuple[float, list[int]]:
    """Thresholds of least cost: ``cost[i, t + 1]`` is what threshold t costs in partition i."""
    best = {0: (0.0, [])}
    for row in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, chosen) in best.items():
            for units in range(total - spent + 1):
                option = (so_far + row[units], [*chosen, units - 1])
                if spent + units not in step or option < step[spent + units]:
                    step[spent + units] = option
        best = step
    return best[total]


def plan_partitions(sample: np.ndarray, rows: int, distance: int) -> list[Partition]:
    """Partitions and thresholds with the lowest estimated cost over ``rows`` fingerprints.

    Candidate counts are estimated from the pairs of a sample.  The sample
    decides only the cost; every choice finds every pair within the distance.
    """
    sample = np.asarray(sample, dtype=np.uint64)
    pairs = np.triu_indices(len(sample), 1)
    differ = sample[pairs[0]] ^ sample[pairs[1]]
    best: tuple[float, list[Partition]] | None = None
    for groups in range(1, distance + 2):
        masks = [sum(1 << b for b in g) for g in group_bits(sample, groups)]
        cost = np.zeros((groups, distance + 2))
        for i, mask in enumerate(masks):
            width = mask.bit_count()
            apart = np.bitwise_count(differ & np.uint64(mask))
            for t in range(distance + 1):
                probes = sum(comb(width, n) for n in range(t + 1))
                near = (np.count_nonzero(apart <= t) + len(differ) * probes / 2.0**width) / max(len(differ), 1)
                cost[i, t + 1] = rows * probes * PROBE_COST + near * rows * rows / 2
        price, thresholds = _allocate(cost, distance + 1)
        if best is None or price < best[0]:
            best = price, [Partition(m, t) for m, t in zip(masks, thresholds) if t >= 0]
    return best[1]
