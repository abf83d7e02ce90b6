"""One deterministic automaton for many byte patterns, with a vectorised scanner."""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser

import numpy as np

LANES, STEPS, BLOCK_BYTES = 2048, 256, 1 << 22


class _Fragments:
    """Nondeterministic states: free moves and moves on a set of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[tuple[np.ndarray, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, parsed, start: int, fold: bool) -> int:
        """Append the states of a parsed pattern after `start`; returns the last one."""
        for kind, value in parsed:
            if kind in (op.LITERAL, op.NOT_LITERAL, op.IN, op.ANY):
                end = self.state()
                self.moves[start], start = (_byte_set(kind, value, fold), end), self.state()
                self.free[end].append(start)
            elif kind is op.SUBPATTERN:
                _, added, removed, inner = value
                start = self.add(inner, start, (fold or bool(added & re.I)) and not removed & re.I)
            elif kind is op.BRANCH:
                end = self.state()
                for inner in value[1]:
                    self.free[start].append(first := self.state())
                    self.free[self.add(inner, first, fold)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start, fold)
                end = self.state()
                for _ in range(1 if most is op.MAXREPEAT else most - least):
                    first = self.state()
                    self.free[start] += [first, end]
                    last = self.add(inner, first, fold)
                    if most is op.MAXREPEAT:
                        self.free[last].append(start)
                        last = self.state()
                    start = last
                self.free[start].append(end)
                start = end
            else:
                raise ValueError(f"{kind} has no place in a finite automaton")
        return start

    def reach(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _byte_set(kind, value, fold: bool) -> np.ndarray:
    chosen = np.zeros(256, bool)
    if kind is op.ANY:
        chosen[:] = True
        chosen[10] = False
    for what, x in value if kind is op.IN else [] if kind is op.ANY else [(op.LITERAL, value)]:
        if what is op.LITERAL:
            chosen[x] = True
        elif what is op.RANGE:
            chosen[x[0]:x[1] + 1] = True
        elif what is not op.NEGATE:
            raise ValueError(f"{what} has no place in a byte set")
    if fold:
        upper, lower = slice(ord("A"), ord("Z") + 1), slice(ord("a"), ord("z") + 1)
        chosen[upper] = chosen[lower] = chosen[upper] | chosen[lower]
    negated = kind is op.NOT_LITERAL or kind is op.IN and value[0][0] is op.NEGATE
    return ~chosen if negated else chosen


class Automaton:
    """Finds where any of the patterns ends, in one pass over the bytes.

    `table` holds the next state for state and byte class, `accepts` the bit set of
    patterns that end in a state, and `resets` the bytes that no match can contain:
    whatever came before, they lead back to the start.
    """

    def __init__(self, patterns: list[bytes]) -> None:
        nfa = _Fragments()
        begin = nfa.state()
        ends = {}
        for i, pattern in enumerate(patterns):
            nfa.free[begin].append(first := nfa.state())
            ends[nfa.add(_parser.parse(pattern), first, False)] = 1 << i
        sets = np.array([m[0] for m in nfa.moves if m])
        columns, self.classes = np.unique(sets, axis=1, return_inverse=True)
        self.classes = self.classes.reshape(-1).astype(np.uint8)
        enters = dict(zip([s for s, m in enumerate(nfa.moves) if m], columns, strict=True))

        first = nfa.reach({begin})
        found, rows, todo = {first: 0}, [], [first]
        for states in todo:  # grows while subsets are found
            row = []
            for c in range(columns.shape[1]):
                after = nfa.reach({begin, *(nfa.moves[s][1] for s in states if s in enters and enters[s][c])})
                if after not in found:
                    found[after] = len(todo)
                    todo.append(after)
                row.append(found[after])
            rows.append(row)
        table = np.array(rows)
        accepts = np.array([sum(ends.get(s, 0) for s in states) for states in todo], np.uint64)

        # States are one as long as they accept alike and lead to states that are one.
        block, n = np.unique(accepts, return_inverse=True)[1].reshape(-1), 0
        while block.max() + 1 != n:
            n = block.max() + 1
            block = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        keep = np.unique(block, return_index=True)[1]
        self.table, self.accepts, self.start = block[table[keep]], accepts[keep], int(block[0])
        self.resets = (self.table == self.start).all(axis=0)[self.classes]

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of bytes that end a match, and the bit set of patterns ending there.

        The bytes are cut at resets into lanes that advance together, one table lookup
        for each step.  Only the states of the last STEPS steps are held, however long a lane is.
        """
        width = self.table.shape[1]
        table, accepting = (self.table * width).astype(np.int32).ravel(), np.repeat(self.accepts > 0, width)
        cuts = np.flatnonzero(self.resets[data]) + 1
        wanted = np.arange(1, LANES) * (len(data) // LANES + 1)
        cuts = np.unique(np.concatenate([[0], cuts[np.searchsorted(cuts, wanted[wanted < (cuts[-1] if len(cuts) else 0)])],
                                         [len(data)]]))
        order = np.argsort(-np.diff(cuts))
        starts, ends = cuts[:-1][order], cuts[1:][order]
        lengths = ends - starts
        now = np.full(len(starts), self.start * width, np.int32)
        at, masks = [], []
        for first in range(0, int(lengths.max(initial=0)), STEPS):
            lanes = np.count_nonzero(lengths > first)
            steps = min(STEPS, int(lengths[0]) - first)
            grid = np.zeros((lanes, steps), np.uint8)
            for row, (start, end) in enumerate(zip((starts[:lanes] + first).tolist(), ends[:lanes].tolist(), strict=True)):
                part = data[start:min(end, start + steps)]
                grid[row, :len(part)] = self.classes[part]
            grid = np.ascontiguousarray(grid.T)
            states = np.empty(grid.shape, np.int32)
            now = now[:lanes]
            for step in range(steps):
                now = table[now + grid[step]]
                states[step] = now
            step, lane = np.nonzero(accepting[states])
            inside = first + step < lengths[lane]
            step, lane = step[inside], lane[inside]
            at.append(starts[lane] + first + step)
            masks.append(self.accepts[states[step, lane] // width])
        return np.concatenate(at or [np.zeros(0, int)]), np.concatenate(masks or [np.zeros(0, np.uint64)])
