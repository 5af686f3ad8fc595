"""Runs in texts: stretches of words that repeat themselves with a fixed period.

A suffix automaton of the words holds every phrase of a text; its suffix links form a tree in which the
phrases that end at a word are the path from that word's state to the root. Words are taken in order, and
each recolours its path with its own position, as access in a link-cut tree does: the path is a few
segments, each last coloured by one earlier position. If a segment's longest phrase is at least as long
as the distance between the two ends, the phrase and its earlier copy touch or overlap: a square. The
phrase is as long as the two ends agree, so the stretch can't begin earlier, and the last word that
finds it is its end.

Only parts in which every five consecutive words occur again in the text go through the automaton: a
run of the least length looked for lies within one such part, and so do the words beside it that decide
where it ends. Part of a text that never repeats five words costs no more than hashing them.

Words are maximal runs without ASCII white space. A null text has no words. Rows are independent:
repeated rows give equal results, an empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.common import WordSequences, arrow_map, slices

#: Runs have at least this length and this many periods; parts are found by phrases of so many words.
LEAST_WORDS, LEAST_PERIODS, _PHRASE = 6, 4, 5


class SuffixAutomaton:
    """States of all phrases of a word sequence: the longest phrase's length and the suffix link."""

    def __init__(self, words: list):
        self.length, self.link, self.prefixes = [0], [-1], []
        follow: list[dict] = [{}]
        length, link = self.length, self.link
        last = 0
        for word in words:
            new = len(length)
            length.append(length[last] + 1)
            follow.append({})
            at = last
            while at >= 0 and word not in follow[at]:
                follow[at][word] = new
                at = link[at]
            if at < 0:
                link.append(0)
            else:
                target = follow[at][word]
                if length[target] == length[at] + 1:
                    link.append(target)
                else:
                    copy = new + 1
                    link += [copy, link[target]]
                    length.append(length[at] + 1)
                    follow.append(follow[target].copy())
                    link[target] = copy
                    while at >= 0 and follow[at].get(word) == target:
                        follow[at][word] = copy
                        at = link[at]
            self.prefixes.append(new)
            last = new


class ColouredPaths:
    """Paths to the root of a tree, kept as segments of one colour each.

    Segments are splay trees ordered by depth, and the top node of each knows the segment's colour. Taking
    a path over visits as many segments as it has colours, on average a number that grows with the
    logarithm of the tree.
    """

    def __init__(self, parents: list[int]):
        #: Within a segment's splay tree; a top node's parent is the tree node above the segment.
        self.parent = parents
        self.upper, self.lower = [-1] * len(parents), [-1] * len(parents)
        self.colour = [-1] * len(parents)

    def _lift(self, node: int) -> None:
        """Makes the node the top of its splay tree."""
        parent, upper, lower = self.parent, self.upper, self.lower
        while True:
            above = parent[node]
            if above < 0 or upper[above] != node and lower[above] != node:
                return
            top = parent[above]
            inner = top >= 0 and (upper[top] == above or lower[top] == above)
            if inner and (upper[top] == above) == (upper[above] == node):
                self._rotate(above)
            elif inner:
                self._rotate(node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        parent, upper, lower = self.parent, self.upper, self.lower
        above = parent[node]
        top = parent[above]
        if upper[above] == node:
            moved = upper[above] = lower[node]
            lower[node] = above
        else:
            moved = lower[above] = upper[node]
            upper[node] = above
        if moved >= 0:
            parent[moved] = above
        parent[above], parent[node] = node, top
        if top >= 0:
            if upper[top] == above:
                upper[top] = node
            elif lower[top] == above:
                lower[top] = node
            else:
                self.colour[node] = self.colour[above]
        else:
            self.colour[node] = self.colour[above]

    def take_over(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colours the path from the node to the root; returns (lowest node, old colour) per segment."""
        found = []
        below, at = -1, node
        while at >= 0:
            self._lift(at)
            found.append((at, self.colour[at]))
            cut = self.lower[at]
            if cut >= 0:
                self.colour[cut] = self.colour[at]
            self.lower[at] = below
            below, at = at, self.parent[at]
        self.colour[below] = colour
        return found


def runs_of(words: list, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period.

    ``least_periods`` must be 3 or more: only then is the period's own distance the last one between
    copies of the phrase that the run repeats.
    """
    automaton = SuffixAutomaton(words)
    length = automaton.length
    paths = ColouredPaths(automaton.link.copy())
    ends: dict[tuple[int, int], int] = {}
    for i, state in enumerate(automaton.prefixes):
        for lowest, earlier in paths.take_over(state, i):
            if earlier >= 0:
                period, same = i - earlier, length[lowest]
                if period + same >= max(least_words, least_periods * period):
                    ends[i - period - same + 1, period] = i
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def _parts(hashes: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the maximal parts all of whose phrases occur more than once."""
    _, at, times = np.unique(hashes, return_inverse=True, return_counts=True)
    again = np.concatenate([[0], times[at] > 1, [0]]).astype(np.int8)
    change = np.flatnonzero(np.diff(again))
    return [(start, end + _PHRASE - 1) for start, end in zip(change[::2].tolist(), change[1::2].tolist(), strict=True)]


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs`` (start word, length and period of each, by start and then period) and
    ``collapsed``: the words joined by one space, without those that repeat a run's first period."""
    columns = docs.select(key, text)
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def find(batches):
        sequences = WordSequences()
        for batch in slices(batches):
            found, collapsed = [], []
            for content in batch.column(1).to_pylist():
                words = (content or "").encode().split()
                runs = []
                for start, end in _parts(sequences.runs(sequences.sums(words), _PHRASE)):
                    runs += [(start + first, n, period) for first, n, period in runs_of(words[start:end])]
                if runs:
                    keep = np.ones(len(words), bool)
                    for start, n, period in runs:
                        keep[start + period:start + n] = False
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                found.append([dict(zip(("start", "length", "period"), one, strict=True)) for one in runs])
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             [key, "runs", "collapsed"])

    kind = columns.schema[key].dataType.simpleString()
    return arrow_map(columns, find, f"`{key}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """What :func:`find_runs` gives in short: the number of runs, the one with the most periods (of equals
    the first) with its exponent in thousandths, and checksums of all runs and of the collapsed text."""
    most = F.reduce("runs", F.get("runs", F.lit(0)),
                    lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(key, "runs", "collapsed", most.alias("most")).select(
        key, F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
