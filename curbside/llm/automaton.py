"""Byte automata that match several regular expressions in one pass.

Expressions are parsed with Python's own parser, joined into one
non-deterministic automaton, made deterministic by subset construction and
minimised. The result is one row of next rows per state: scanning is one lookup
for each byte, whatever the number of expressions.
"""

from __future__ import annotations

from itertools import accumulate
from operator import getitem
from re import _constants as op
from re import _parser as parser
from re import IGNORECASE

_CLASSES = {op.CATEGORY_DIGIT: b"0123456789", op.CATEGORY_SPACE: b" \t\n\r\f\v"}


class _Net:
    """States with byte-set edges and free edges."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, parts, at: int, fold: bool, back: bool) -> int:
        """Build ``parts`` from state ``at`` on; ``back``: for texts read from the end."""
        for kind, value in reversed(parts) if back else parts:
            if kind in (op.LITERAL, op.NOT_LITERAL, op.IN, op.ANY):
                end = self.state()
                self.moves[at].append((_bytes(kind, value, fold), end))
            elif kind is op.SUBPATTERN:
                end = self.add(value[-1], at, fold, back)
            elif kind is op.BRANCH:
                end = self.state()
                for choice in value[1]:
                    self.free[self.add(choice, at, fold, back)].append(end)
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    at = self.add(inner, at, fold, back)
                end = self.state()
                self.free[at].append(end)
                if most is op.MAXREPEAT:
                    self.free[self.add(inner, end, fold, back)].append(end)
                for _ in range(0 if most is op.MAXREPEAT else most - least):
                    at = self.add(inner, at, fold, back)
                    self.free[at].append(end)
            else:
                raise ValueError(f"{kind} is not supported in scanned expressions")
            at = end
        return at

    def closure(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def _bytes(kind, value, fold: bool) -> frozenset[int]:
    every = frozenset(range(256))
    if kind is op.ANY:
        return every - {10}
    found, negated = set(), kind is op.NOT_LITERAL
    for k, v in value if kind is op.IN else [(op.LITERAL, value)]:
        if k is op.NEGATE:
            negated = True
        else:
            found |= set(range(v[0], v[1] + 1)) if k is op.RANGE else set(_CLASSES[v]) if k is op.CATEGORY else {v}
    if fold:
        found |= {ord(c) for x in found if x < 128 for c in (chr(x).lower(), chr(x).upper())}
    if max(found, default=0) > 127:
        raise ValueError("scanned expressions name ASCII characters only")
    return every - found if negated else frozenset(found)


class Automaton:
    """``patterns`` as one minimal automaton over bytes.

    ``anywhere``: a match may begin at any byte; else only at the first.
    ``back``: the automaton reads texts from their end.
    """

    def __init__(self, patterns: list[str], anywhere: bool, back: bool = False):
        net = _Net()
        start, ends = net.state(), {}
        for i, pattern in enumerate(patterns):
            parsed = parser.parse(pattern)
            begin = net.state()
            net.free[start].append(begin)
            ends[net.add(parsed, begin, bool(parsed.state.flags & IGNORECASE), back)] = i
        self._build(net, start, ends, anywhere)

    def _build(self, net: _Net, start: int, ends: dict[int, int], anywhere: bool) -> None:
        sets = {chars for moves in net.moves for chars, _ in moves}
        kinds: dict[tuple, int] = {}
        self.classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
        sample = [self.classes.index(k) for k in range(len(kinds))]
        # Sets of states are whole numbers with a bit for each state that reads a byte or ends a match.
        useful = [i for i, moves in enumerate(net.moves) if moves or i in ends]
        bit = {s: 1 << i for i, s in enumerate(useful)}

        def mask(states) -> int:
            return sum(bit.get(s, 0) for s in net.closure(states))

        steps = [[(k, after) for chars, t in net.moves[s] for after in [mask([t])] for k, b in enumerate(sample) if b in chars]
                 for s in useful]
        begin = mask([start])
        # Subset construction: a state is what the expressions can have matched so far.
        number, order, table = {begin: 0}, [begin], []
        for states in order:
            row = [begin if anywhere else 0] * len(kinds)
            while states:
                low = states & -states
                states ^= low
                for k, after in steps[low.bit_length() - 1]:
                    row[k] |= after
            for after in row:
                if after not in number:
                    number[after] = len(order)
                    order.append(after)
            table.append([number[after] for after in row])
        found = [frozenset(i for s, i in ends.items() if states & bit[s]) for states in order]
        # Minimisation: split groups of states until all of a group go to the same groups.
        names: dict = {}
        group = [names.setdefault(f, len(names)) for f in found]
        while True:
            names = {}
            finer = [names.setdefault((group[i], *(group[t] for t in row)), len(names)) for i, row in enumerate(table)]
            if len(names) == len(set(group)):
                break
            group = finer
        rows: list[list] = [[] for _ in names]
        self.found = {}
        for i, row in enumerate(table):
            if not rows[finer[i]]:
                # A row with a match is one longer, which tells it from the others at no cost.
                rows[finer[i]] += [rows[finer[t]] for t in row] + [None] * bool(found[i])
                self.found[id(rows[finer[i]])] = found[i]
        self.start, self.width = rows[finer[0]], len(kinds)
        self.dead = next((r for i, r in enumerate(rows) if len(r) == self.width and all(t is r for t in r)), None)

    def hits(self, data: bytes) -> bool:
        """Whether anything matches: one lookup a byte."""
        return self.width + 1 in map(len, accumulate(data.translate(self.classes), getitem, initial=self.start))

    def marks(self, data: bytes) -> list[frozenset[int]]:
        """The patterns that match up to each byte boundary, from before the first byte on."""
        return list(map(self.found.__getitem__, map(id, accumulate(data.translate(self.classes), getitem, initial=self.start))))

    def longest(self, data: bytes, at: int) -> int:
        """Where the longest match from ``at`` on ends; -1 if there is none."""
        row, end, classes = self.start, -1, self.classes
        while True:
            if len(row) > self.width:
                end = at
            if row is self.dead or at == len(data):
                return end
            row = row[classes[data[at]]]
            at += 1
