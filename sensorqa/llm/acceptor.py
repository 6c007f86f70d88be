"""A minimised acceptor of many word lists at once, and its composition with a one-edit transducer.

Everything works on whole numpy arrays.  Each list has an initial state of its
own.  States with equal endings are one state, so the composition visits each
ending once, and two paths that meet in one state share all their endings.
"""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item ``i``, ``counts[i]`` entries: the item's index, and the entry's own number from 0."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


class Acceptor:
    """Accepts the words of each list from that list's initial state.

    ``lists`` holds each word's list number; words are sorted by list, then by
    code points, without repeats.  A word's number is the sum of ``skipped``
    along its path, counted from the first word of its list.
    """

    def __init__(self, lists: np.ndarray, words: list[str]) -> None:
        length = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        begin = np.cumsum(length) - length

        # The tree of prefixes, level by level: nodes are runs of words with one prefix.
        active, at = np.arange(len(words)), lists
        node = np.zeros(len(words), np.int64)
        firsts, parents, steps, levels, size = [], [], [], [], 0
        depth = 0
        while len(active):
            letter = letters[begin[active] + depth - 1] if depth else np.zeros(len(active), np.uint32)
            own = at[active]
            new = np.r_[True, (own[1:] != own[:-1]) | (letter[1:] != letter[:-1])]
            firsts.append(active[new])
            parents.append(own[new] if depth else np.full(new.sum(), -1))
            steps.append(letter[new])
            node[active] = size + np.cumsum(new) - 1
            levels.append((size, size := size + int(new.sum())))
            depth += 1
            active, at = active[length[active] >= depth], node
        self.first, parent, letter = np.concatenate(firsts), np.concatenate(parents), np.concatenate(steps)
        final = np.zeros(size, bool)
        final[node] = True

        # From the leaves up: nodes with equal endings get equal signatures.
        endings, sums = final.astype(np.int64), final.astype(np.uint64)
        for low, high in levels[:0:-1]:
            np.add.at(endings, parent[low:high], endings[low:high])
            np.add.at(sums, parent[low:high], _mixed(_mixed(sums[low:high]) + letter[low:high].astype(np.uint64) * _MIX[2]))
        _, some, self.state = np.unique(sums, return_index=True, return_inverse=True)
        self.final, self.endings = final[some], endings[some]

        # Arcs of one node per state.
        arcs = np.flatnonzero(parent >= 0)
        arcs = arcs[some[self.state[parent[arcs]]] == parent[arcs]]
        source = self.state[parent[arcs]]
        order = np.lexsort((letter[arcs], source))
        arcs, self.source = arcs[order], source[order]
        self.target, self.skipped = self.state[arcs], self.first[arcs] - self.first[parent[arcs]]
        self.key = self.source << 32 | letter[arcs]
        self.arcs = np.bincount(self.source, minlength=len(some))
        self.begin = np.cumsum(self.arcs) - self.arcs

    def _arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        item, number = _spread(self.arcs[states])
        return item, self.begin[states[item]] + number

    def _edited(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every state, the pairs of its endings that differ by an edit of the very next letter."""
        arc, other = self._arcs_of(self.source)  # another arc of the same state: a replaced letter
        arc, other = arc[other > arc], other[other > arc]
        every = np.arange(len(self.source))  # an arc that only one side follows: a letter more
        start = np.concatenate([self.source[arc], self.source])
        x, y = np.concatenate([self.target[arc], self.target]), np.concatenate([self.target[other], self.source])
        u, v = np.concatenate([self.skipped[arc], self.skipped[every]]), np.concatenate([self.skipped[other], np.zeros_like(every)])
        found = []
        while len(start):
            same = x == y  # all endings are shared
            item, number = _spread(self.endings[x[same]])
            found.append((start[same][item], u[same][item] + number, v[same][item] + number))
            start, x, y, u, v = (a[~same] for a in (start, x, y, u, v))
            ended = self.final[x] & self.final[y]
            found.append((start[ended], u[ended], v[ended]))
            item, arc = self._arcs_of(x)
            wanted = y[item] << 32 | self.key[arc] & 0xFFFFFFFF
            match = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
            both = self.key[match] == wanted
            item, arc, match = item[both], arc[both], match[both]
            start, x, y = start[item], self.target[arc], self.target[match]
            u, v = u[item] + self.skipped[arc], v[item] + self.skipped[match]
        return tuple(np.concatenate(parts) for parts in zip(*found))

    def one_edit_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words of one list that differ by one inserted, deleted or replaced letter, each pair once."""
        if not len(self.key):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        start, u, v = self._edited()
        order = np.argsort(start, kind="stable")
        u, v = u[order], v[order]
        own = np.bincount(start, minlength=len(self.final))
        begin = np.cumsum(own) - own
        prefix, number = _spread(own[self.state])  # every prefix that leads to a state has its pairs
        pair = begin[self.state[prefix]] + number
        u, v = self.first[prefix] + u[pair], self.first[prefix] + v[pair]
        words = len(self.first) + 1
        pairs = np.unique(np.minimum(u, v) * words + np.maximum(u, v))
        return pairs // words, pairs % words
