"""Stretches of a text in which the same words return at a fixed distance.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that no neighbouring word extends.  Runs of at least ``LEAST`` words and
``TIMES`` periods are found.  Dropping from each all but its first period leaves the
text said once.

The search appends one word after the other to a suffix automaton.  Its suffix links
form a tree in which the way from a prefix up to the root holds all endings of the
prefix, and nodes of one colour last occurred at the same place.  A link-cut tree
keeps every such segment as one path.  Access to the new prefix cuts the way into its
segments and gives them one colour.  If a segment of ``length`` words last ended ``d``
words before, then ``length + d`` words up to here have the period ``d``; with
``length >= 2 d`` these are at least three periods.  The last such end is the run's.

Most texts have no runs.  Every word of one lies in a window of ``WINDOW`` words that
occurs again, so only stretches covered by such windows are searched.

A null text has no words and no runs.  Rows with null or repeated ids are judged on
their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.text import WORDS, covered, windows

LEAST, TIMES = 24, 3
#: A run repeats all windows of this size: LEAST - LEAST // TIMES.
WINDOW = 16

RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


class SuffixAutomaton:
    """All parts of a sequence; the state of each prefix is kept."""

    def __init__(self, words: list[int]) -> None:
        self.length, self.link, self.next = [0], [-1], [{}]
        self.prefixes: list[int] = []
        last = 0
        for word in words:
            last = self._append(last, word)
            self.prefixes.append(last)

    def _state(self, length: int, link: int, arcs: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(arcs)
        return len(self.length) - 1

    def _append(self, last: int, word: int) -> int:
        length, link, arcs = self.length, self.link, self.next
        new, at = self._state(length[last] + 1, 0, {}), last
        while at >= 0 and word not in arcs[at]:
            arcs[at][word] = new
            at = link[at]
        if at >= 0:
            found = arcs[at][word]
            if length[found] > length[at] + 1:
                whole = found
                found = self._state(length[at] + 1, link[whole], arcs[whole].copy())
                while at >= 0 and arcs[at].get(word) == whole:
                    arcs[at][word] = found
                    at = link[at]
                link[whole] = found
            link[new] = found
        return new


class LinkCutTree:
    """A rooted tree cut into paths of one colour, each held as a splay tree by depth."""

    def __init__(self, parents: list[int]) -> None:
        #: Parent within the splay tree, or of the whole path for the tree's root.
        self.up = parents.copy()
        self.left, self.right = [-1] * len(parents), [-1] * len(parents)
        #: The colour of a path, kept at the root of its splay tree; -1 for none.
        self.colour = [-1] * len(parents)

    def _is_root(self, x: int) -> bool:
        up = self.up[x]
        return up < 0 or x not in (self.left[up], self.right[up])

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if z >= 0:
            if left[z] == y:
                left[z] = x
            elif right[z] == y:
                right[z] = x
        near, far = (left, right) if left[y] == x else (right, left)
        moved = far[x]
        near[y], far[x] = moved, y
        if moved >= 0:
            up[moved] = y
        up[y], up[x] = x, z

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its path's splay tree."""
        top = x
        while not self._is_root(x):
            y = self.up[x]
            if self._is_root(y):
                top = y
            else:
                z = self.up[y]
                if self._is_root(z):
                    top = z
                self._rotate(y if (self.left[y] == x) == (self.left[z] == y) else x)
            self._rotate(x)
        self.colour[x] = self.colour[top]

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Recolour the way from ``node`` to the root; return its old segments from
        below, each as its deepest node and its old colour."""
        segments, below, x = [], -1, node
        while x >= 0:
            self._splay(x)
            if self.colour[x] >= 0:
                segments.append((x, self.colour[x]))
            if self.right[x] >= 0:  # deeper nodes become a path of their own
                self.colour[self.right[x]] = self.colour[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self._splay(node)
        self.colour[node] = colour
        return segments


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start, then period."""
    automaton = SuffixAutomaton(words)
    tree, ends = LinkCutTree(automaton.link), {}
    for place, prefix in enumerate(automaton.prefixes):
        for deepest, last in tree.access(prefix, place):
            length, period = automaton.length[deepest], place - last
            if length >= (TIMES - 1) * period:
                ends[place - length - period + 1, period] = place
    found = ((start, end - start + 1, period) for (start, period), end in ends.items())
    return sorted((x for x in found if x[1] >= LEAST), key=lambda x: (x[0], x[2]))


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``runs_of`` a whole text, searching only where windows of words return."""
    hashes = WORDS.of(words)
    _, place, counts = np.unique(windows(hashes, WINDOW), return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[place] > 1)
    if not len(again):
        return []
    edges = np.flatnonzero(np.diff(covered(again, WINDOW, len(words)).astype(np.int8), prepend=0, append=0))
    return [(start + first, length, period) for first, end in edges.reshape(-1, 2).tolist() for start, length, period in runs_of(hashes[first:end].tolist())]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text without the words that follow a run's first period in it."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return b" ".join(w for w, gone in zip(words, dropped.tolist(), strict=True) if not gone)


def periodic_runs(text: Column | str) -> Column:
    """``RESULT`` of each text: its runs and its words with each run said once."""

    def search(texts: pa.Array) -> pa.Array:
        parts = []
        for start in range(0, len(texts), 256):
            words = [(x or b"").split() for x in texts.slice(start, 256).to_pylist()]
            runs = [find_runs(x) for x in words]
            collapsed = pa.array([collapse(*x).decode() for x in zip(words, runs, strict=True)], pa.string())
            named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in x] for x in runs]
            parts.append(pa.StructArray.from_arrays([pa.array(named, pa.list_(_RUN)), collapsed], fields=list(_RESULT)))
        return pa.concat_arrays(parts) if parts else pa.array([], _RESULT)

    return F.arrow_udf(search, RESULT)((F.col(text) if isinstance(text, str) else text).cast("binary"))
