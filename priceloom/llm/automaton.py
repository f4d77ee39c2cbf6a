"""Compile regular expressions into a single minimal DFA over bytes.

The patterns are converted to a Glushkov NFA, determinized by subset construction, and minimized by
partition refinement (Moore's algorithm). The result is a pair of arrays, so matching takes one
lookup per byte regardless of the number of patterns.

Patterns use Python's bytes regex syntax: literals, classes, groups, alternation, quantifiers and
the flags `i` and `s`. Anchors, lookarounds, lazy quantifiers and backreferences are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

MAX_STATES = 50_000

_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. `classes` maps each byte to its equivalence class.

    `transitions[state, class]` is the next state, and bit `i` of `accepts[state]` is set if a match
    of pattern `i` ends in that state. `is_dead` marks the states from which no match is possible.
    """

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    is_dead: np.ndarray

    def scan(self, data: bytes, reset_offsets: np.ndarray) -> np.ndarray:
        """Return the state after each byte. Bytes at `reset_offsets` only reset the state to 0.

        The data is split into lanes that are scanned in lockstep, each speculatively from the start
        state. Mispredicted lanes are rescanned until they converge with their previous states.
        """
        num_lanes = -(-len(data) // _LANE_BYTES)
        table = np.pad(self.transitions, ((0, 0), (0, 1)))
        symbols = np.full(num_lanes * _LANE_BYTES, table.shape[1] - 1, np.int16)
        symbols[: len(data)] = np.frombuffer(data.translate(self.classes), np.uint8)
        symbols[reset_offsets] = table.shape[1] - 1
        steps = symbols.reshape(num_lanes, _LANE_BYTES).T.copy()

        states = np.empty(steps.shape, table.dtype)
        entry_states = np.zeros(num_lanes, table.dtype)
        state = entry_states
        for step, symbol in enumerate(steps):
            state = states[step] = table[state, symbol]
        while len(lanes := np.flatnonzero(entry_states[1:] != states[-1, :-1]) + 1):
            state = entry_states[lanes] = states[-1, lanes - 1]
            for step, symbol in enumerate(steps):
                state = table[state, symbol[lanes]]
                differs = state != states[step, lanes]
                lanes, state = lanes[differs], state[differs]
                if not len(lanes):
                    break
                states[step, lanes] = state
        return states.T.ravel()[: len(data)]

    def longest_match(self, data: bytes, start: int, limit: int) -> int:
        """Return the end of the longest match at `start`, up to `limit`, or `start` if none."""
        transitions = self.transitions.data
        accepts = self.accepts.data
        is_dead = self.is_dead.data
        state, end = 0, start
        for offset in range(start, limit):
            state = transitions[state, self.classes[data[offset]]]
            if is_dead[state]:
                break
            if accepts[state]:
                end = offset + 1
        return end


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile up to 63 patterns into one automaton. No pattern may match the empty string.

    With `anywhere`, matching is unanchored and may start at any byte. With `backwards`, the
    automaton reads reversed data, so it accepts at the bytes where matches start.
    """
    if len(patterns) > 63:
        raise ValueError("one automaton holds at most 63 patterns")
    positions = _Positions(backwards)
    first = 0
    finals = []
    for pattern in patterns:
        tree = _parser.parse(pattern.encode())
        fragment = positions.sequence(tree, tree.state.flags)
        if fragment.may_be_empty:
            raise ValueError(f"{pattern!r} matches the empty text")
        first |= fragment.first
        finals.append(fragment.last)

    class_positions = list(dict.fromkeys(positions.of_byte))
    classes = bytes(map(class_positions.index, positions.of_byte))
    # Each DFA state is a pair of bitmasks: (accepted patterns, possible next positions).
    subsets, transitions = [(0, first)], []
    state_ids = {subsets[0]: 0}
    for _, expected in subsets:
        transitions.append([])
        for class_mask in class_positions:
            reached, following = expected & class_mask, first if anywhere else 0
            for position in _iter_set_bits(reached):
                following |= positions.follow[position]
            subset = (
                sum(1 << i for i, last in enumerate(finals) if reached & last),
                following,
            )
            if subset not in state_ids:
                state_ids[subset] = len(subsets)
                subsets.append(subset)
            transitions[-1].append(state_ids[subset])
        if len(subsets) > MAX_STATES:
            raise ValueError(f"the patterns need more than {MAX_STATES} states")
    return _minimize(
        classes, np.array(transitions), np.array([matched for matched, _ in subsets])
    )


def _minimize(
    classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimize the DFA by merging equivalent states."""
    block = np.unique(accepts, return_inverse=True)[1]
    num_blocks = 0
    while block.max() + 1 > num_blocks:
        num_blocks = block.max() + 1
        signatures = np.column_stack([block, block[transitions]])
        _, members, block = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )

    states = np.sort(members)
    merged = states.searchsorted(members)[block][transitions[states]].astype(np.int32)
    is_sink = (merged == np.arange(len(states))[:, None]).all(axis=1)
    return Automaton(classes, merged, accepts[states], is_sink & (accepts[states] == 0))


class _Fragment(NamedTuple):
    """A subpattern with its sets of first and last positions, stored as bitmasks."""

    may_be_empty: bool = True
    first: int = 0
    last: int = 0


class _Positions:
    """Glushkov NFA builder. Each character or class gets one position and a `follow` set."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.follow: list[int] = []
        self.of_byte = [0] * 256

    def sequence(self, nodes: _parser.SubPattern, flags: int) -> _Fragment:
        ordered_nodes = reversed(nodes) if self.backwards else nodes
        return self._chain(
            [self._node(opcode, value, flags) for opcode, value in ordered_nodes]
        )

    def _node(self, opcode: int, value: object, flags: int) -> _Fragment:
        match opcode, value:
            case (_parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY), _:
                return self._position(
                    _parser.SubPattern(_parser.State(), [(opcode, value)]), flags
                )
            case _parser.SUBPATTERN, (_, add_flags, del_flags, nodes):
                return self.sequence(nodes, (flags | add_flags) & ~del_flags)
            case _parser.BRANCH, (_, branches):
                nullable, first, last = zip(
                    *(self.sequence(nodes, flags) for nodes in branches)
                )
                return _Fragment(any(nullable), sum(first), sum(last))
            case _parser.MAX_REPEAT, (n_min, n_max, nodes):
                return self._repeat(nodes, n_min, n_max, flags)
        raise ValueError(f"an automaton cannot express {opcode}")

    def _position(self, byte_pattern: _parser.SubPattern, flags: int) -> _Fragment:
        position_bit = 1 << len(self.follow)
        self.follow.append(0)
        for byte in b"".join(
            _compiler.compile(byte_pattern, flags).findall(bytes(range(256)))
        ):
            self.of_byte[byte] |= position_bit
        return _Fragment(False, position_bit, position_bit)

    def _repeat(
        self, nodes: _parser.SubPattern, n_min: int, n_max: int, flags: int
    ) -> _Fragment:
        unbounded = n_max == _parser.MAXREPEAT
        copies = [
            self.sequence(nodes, flags)
            for _ in range(max(n_min, 1) if unbounded else n_max)
        ]
        if unbounded:
            self._link(copies[-1], copies[-1])
        optional = [copy._replace(may_be_empty=True) for copy in copies[n_min:]]
        return self._chain(copies[:n_min] + optional)

    def _chain(self, fragments: Sequence[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments:
            self._link(combined, fragment)
            combined = _Fragment(
                combined.may_be_empty and fragment.may_be_empty,
                combined.first | (fragment.first if combined.may_be_empty else 0),
                fragment.last | (combined.last if fragment.may_be_empty else 0),
            )
        return combined

    def _link(self, source: _Fragment, target: _Fragment) -> None:
        for position in _iter_set_bits(source.last):
            self.follow[position] |= target.first


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1
