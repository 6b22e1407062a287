"""One deterministic automaton for many regular expressions over bytes.

The expressions become one non-deterministic automaton, subset construction makes
it deterministic, and equal states are merged.  It answers whether any expression
matches anywhere, in one step for each byte.  Bytes that lead every state back to
the start part a text into pieces that can be scanned side by side: numpy advances
all pieces by one byte at a time.  Long pieces are cut into parts that are scanned side
by side too, and scanned again where the part before ends in another state than assumed.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np

FOUND = 1
#: Bytes of a long piece that are scanned in a row.
PART_BYTES = 4096


class _Network:
    """A non-deterministic automaton: byte sets and free moves from state to state."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, items, start: int) -> int:
        """Lay a parsed expression from ``start``; returns the state at its end."""
        for kind, value in items:
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.moves[start].append((_bytes_of(kind, value), end))
                start = end
            elif kind is op.SUBPATTERN:
                start = self.add(value[3], start)
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(inner, loop)].append(loop)
                    start = loop
                else:
                    ends = [start]
                    for _ in range(most - least):
                        ends.append(self.add(inner, ends[-1]))
                    start = self.state()
                    for end in ends:
                        self.free[end].append(start)
            else:
                raise ValueError(f"not supported in a rule: {kind}")
        return start

    def closure(self, states) -> frozenset[int]:
        seen, left = set(states), list(states)
        while left:
            for target in self.free[left.pop()]:
                if target not in seen:
                    seen.add(target)
                    left.append(target)
        return frozenset(seen)


def _bytes_of(kind, value) -> frozenset[int]:
    if kind is op.LITERAL:
        return frozenset([value])
    found: set[int] = set()
    for part, what in value:
        if part is op.LITERAL:
            found.add(what)
        elif part is op.RANGE:
            found.update(range(what[0], what[1] + 1))
        else:
            raise ValueError(f"not supported in a rule: {part}")
    return frozenset(found)


@dataclass
class Automaton:
    """``steps[state, kind of byte]`` is the next state; state 0 starts, state ``FOUND`` stays."""

    kinds: np.ndarray  #: for each byte, the column of ``steps``
    steps: np.ndarray
    shortest: int  #: bytes of the shortest match

    @property
    def parting(self) -> bytes:
        """The bytes that no match can hold."""
        back = np.delete(self.steps, FOUND, axis=0) == 0
        return bytes(np.flatnonzero(back.all(axis=0)[self.kinds]).tolist())

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, part_bytes: int = PART_BYTES) -> np.ndarray:
        """Which pieces of ``data`` hold a match."""
        kinds = self.kinds[data]
        parts = np.maximum(1, -((starts - ends) // part_bytes))
        piece = np.repeat(np.arange(len(starts)), parts)
        turn = np.arange(len(piece)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = starts[piece] + turn * part_bytes
        end = np.minimum(begin + part_bytes, ends[piece])
        # Each part first starts afresh.  That misses only matches that began before it.
        entered = np.zeros(len(piece), np.int32)
        left = self._advance(kinds, begin, end, entered)
        while True:
            before = np.where(turn > 0, np.roll(left, 1), 0)
            again = np.flatnonzero((before != entered) & (before != FOUND))
            if not len(again):
                break
            entered[again] = before[again]
            left[again] = self._advance(kinds, begin[again], end[again], entered[again])
        found = np.zeros(len(starts), bool)
        found[piece[left == FOUND]] = True
        return found

    def _advance(self, kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray, entered: np.ndarray) -> np.ndarray:
        """The state behind each stretch of bytes, given by their kinds, that is entered in the given state."""
        flat, width = self.steps.ravel() * self.steps.shape[1], self.steps.shape[1]
        order = np.argsort(starts - ends, kind="stable")
        at, size = starts[order], (ends - starts)[order]
        going_on = len(size) - np.searchsorted(size[::-1], np.arange(size[0] if len(size) else 0), side="right")
        state = entered[order] * width
        for step, n in enumerate(going_on.tolist()):
            state[:n] = flat[state[:n] + kinds[at[:n] + step]]
        left = np.empty_like(state)
        left[order] = state // width
        return left


def _kinds_of_bytes(network: _Network) -> tuple[np.ndarray, list[int]]:
    """Bytes that every move treats alike get one number; and one byte of each kind."""
    sets = {accepted for moves in network.moves for accepted, _ in moves}
    numbers: dict[tuple[bool, ...], int] = {}
    kinds = [numbers.setdefault(tuple(byte in s for s in sets), len(numbers)) for byte in range(256)]
    return np.array(kinds, np.uint8), [kinds.index(k) for k in range(len(numbers))]


def compile_rules(patterns: list[bytes]) -> Automaton:
    """The automaton that finds any of the patterns, which may use sets, groups, branches and repeats."""
    network = _Network()
    start = network.state()
    final = {network.add(_parser.parse(p), start) for p in patterns}
    kinds, examples = _kinds_of_bytes(network)
    moves = [[[target for accepted, target in of_state if byte in accepted] for byte in examples]
             for of_state in network.moves]
    first, found = network.closure([start]), frozenset([-1])
    numbers, rows, left = {first: 0, found: FOUND}, {FOUND: [FOUND] * len(examples)}, [first]
    while left:
        states = left.pop()
        row = []
        for kind in range(len(examples)):
            reached = network.closure({start}.union(*(moves[state][kind] for state in states)))
            if reached & final:
                reached = found
            if reached not in numbers:
                numbers[reached] = len(numbers)
                left.append(reached)
            row.append(numbers[reached])
        rows[numbers[states]] = row
    steps = _merged(np.array([rows[i] for i in range(len(rows))], np.int32))
    reached_so_far, shortest = np.array([0]), 0
    while FOUND not in reached_so_far:
        reached_so_far, shortest = np.unique(steps[reached_so_far]), shortest + 1
    return Automaton(kinds, steps, shortest)


def _merged(steps: np.ndarray) -> np.ndarray:
    """The same automaton with equal states as one: groups are split until no byte tells members apart."""
    group = (np.arange(len(steps)) == FOUND).astype(np.int32)
    while True:
        rows = np.ascontiguousarray(np.column_stack([group, group[steps]]))
        _, first, finer = np.unique(rows.view(f"V{rows.shape[1] * 4}").ravel(), return_index=True, return_inverse=True)
        if len(first) == group.max() + 1:
            break
        group = finer.astype(np.int32)
    new = np.full(len(first), -1, np.int32)
    new[group[0]], new[group[FOUND]] = 0, FOUND
    new[new < 0] = np.arange(2, len(first))
    out = np.empty((len(first), steps.shape[1]), np.int32)
    out[new[group]] = new[group[steps]]
    return out
