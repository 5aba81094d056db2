"""Compile regular expressions into a single minimal DFA over bytes."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from re import _parser as syntax

import numpy as np

_ALL_BYTES = frozenset(range(256))
_CATEGORIES = {"DIGIT": rb"\d", "SPACE": rb"\s", "WORD": rb"\w"}
_MAX_PATTERNS = 64
_MAX_STATES = 50_000
_LANE_BYTES = 128


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0 and transition table ``moves[state, classes[byte]]``.

    Bit ``i`` of ``accepts[state]`` is set if the state accepts pattern ``i``.
    """

    classes: bytes
    moves: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that are scanned in lockstep, each speculatively starting in
        state 0. If the previous lane ends in a different state, the lane is rescanned until it
        converges with its earlier states, which usually takes a few bytes.
        """
        padded = data.translate(self.classes) + bytes(-len(data) % _LANE_BYTES)
        steps = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        transitions = self.moves.ravel()
        num_classes = self.moves.shape[1]
        states = np.empty(steps.shape, self.moves.dtype)
        current = start_states = np.zeros(steps.shape[1], self.moves.dtype)
        for step, symbols in enumerate(steps):
            current = states[step] = transitions.take(current * num_classes + symbols)
        while len(lanes := np.flatnonzero(start_states[1:] != states[-1, :-1]) + 1):
            current = start_states[lanes] = states[-1, lanes - 1]
            for step, symbols in enumerate(steps):
                current = transitions.take(current * num_classes + symbols[lanes])
                diverged = current != states[step, lanes]
                lanes = lanes[diverged]
                current = current[diverged]
                if not len(lanes):
                    break
                states[step, lanes] = current
        return states.T.ravel()[: len(data)]


class _NFA:
    """An NFA built from Python ``re`` parse trees using Thompson's construction."""

    def __init__(self, backward: bool):
        self.backward = backward
        self.free_moves: list[list[int]] = []
        self.byte_moves: dict[int, tuple[frozenset[int], int]] = {}

    def state(self, *predecessors: int) -> int:
        for source in predecessors:
            self.free_moves[source].append(len(self.free_moves))
        self.free_moves.append([])
        return len(self.free_moves) - 1

    def add(self, nodes: Iterable, state: int, ignore_case: bool) -> int:
        """Append a sequence of parse tree nodes at ``state`` and return the end state."""
        for opcode, value in list(nodes)[:: -1 if self.backward else 1]:
            if opcode is syntax.BRANCH:
                state = self.state(
                    *[self.add(branch, state, ignore_case) for branch in value[1]]
                )
            elif opcode is syntax.SUBPATTERN:
                _, flags_on, flags_off, body = value
                state = self.add(
                    body,
                    state,
                    bool(ignore_case or flags_on & re.I) and not flags_off & re.I,
                )
            elif opcode is syntax.MAX_REPEAT:
                state = self._repeat(*value, state, ignore_case)
            else:
                source, state = self.state(state), self.state()
                self.byte_moves[source] = (
                    _matching_bytes(opcode, value, ignore_case),
                    state,
                )
        return state

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        body: Iterable,
        state: int,
        ignore_case: bool,
    ) -> int:
        for _ in range(min_count):
            state = self.add(body, state, ignore_case)
        if max_count is syntax.MAXREPEAT:
            loop = self.state(state)
            self.free_moves[self.add(body, loop, ignore_case)].append(loop)
            return self.state(loop)
        for _ in range(max_count - min_count):
            state = self.state(state, self.add(body, state, ignore_case))
        return state

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited = set(states)
        stack = list(visited)
        while stack:
            unvisited = set(self.free_moves[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)


def _matching_bytes(opcode, value, ignore_case: bool) -> frozenset[int]:
    """Return the bytes matched by a single-character parse tree node."""
    if opcode is syntax.IN:
        parts = [
            _matching_bytes(*node, ignore_case)
            for node in value
            if node[0] is not syntax.NEGATE
        ]
        members = frozenset().union(*parts)
        return members if len(parts) == len(value) else _ALL_BYTES - members
    if opcode is syntax.NOT_LITERAL:
        return _ALL_BYTES - _matching_bytes(syntax.LITERAL, value, ignore_case)
    if opcode is syntax.CATEGORY:
        pattern = _CATEGORIES[value.name.rpartition("_")[2]]
        members = frozenset(b"".join(re.findall(pattern, bytes(range(256)))))
        return _ALL_BYTES - members if "NOT" in value.name else members
    if opcode is syntax.LITERAL:
        return _matching_bytes(syntax.RANGE, (value, value), ignore_case)
    if opcode is syntax.RANGE and value[1] < 128:
        members = bytes(range(value[0], value[1] + 1))
        return frozenset(members + members.swapcase() if ignore_case else members)
    raise ValueError(f"An automaton over bytes cannot express {opcode} {value}")


def compile_automaton(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Compile ``patterns`` into a single DFA using subset construction and minimisation.

    Matches are anchored at the first input byte. With ``find_starts``, the DFA instead expects
    reversed text and accepts wherever a match begins. Patterns may use ASCII literals and
    character classes, groups, alternation, greedy quantifiers and ``(?i)``.
    """
    if len(patterns) > _MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {_MAX_PATTERNS} patterns")
    nfa = _NFA(backward=find_starts)
    start = nfa.state()
    if find_starts:
        nfa.byte_moves[start] = (_ALL_BYTES, start)
    ends = [
        nfa.state(nfa.add(tree, start, bool(tree.state.flags & re.I)))
        for tree in map(syntax.parse, patterns)
    ]

    byte_sets = {_ALL_BYTES, *(members for members, _ in nfa.byte_moves.values())}
    classes, representatives = _factorize_rows(
        [[byte in s for s in byte_sets] for byte in range(256)]
    )
    closure = cache(nfa.closure)
    subsets = [closure(frozenset([start]))]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        outgoing = [nfa.byte_moves[state] for state in subset & nfa.byte_moves.keys()]
        for byte in representatives.tolist():
            target = closure(
                frozenset(state for members, state in outgoing if byte in members)
            )
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
            transitions.append(state_ids[target])
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                "The patterns need too many states; use fewer counted repeats"
            )
    accepts = [
        sum((end in subset) << bit for bit, end in enumerate(ends))
        for subset in subsets
    ]
    return _minimise_dfa(
        bytes(classes.tolist()),
        np.reshape(transitions, (len(subsets), -1)),
        np.array(accepts, np.uint64),
    )


def _factorize_rows(rows) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's code, assigned in order of appearance, and each code's first row index."""
    _, first_indices, inverse = np.unique(
        rows, axis=0, return_index=True, return_inverse=True
    )
    return np.argsort(np.argsort(first_indices))[inverse.ravel()], np.sort(
        first_indices
    )


def _minimise_dfa(
    classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Merge equivalent states using Moore's partition refinement algorithm."""
    groups, representatives = _factorize_rows(accepts)
    num_groups = 0
    while len(representatives) > num_groups:
        num_groups = len(representatives)
        groups, representatives = _factorize_rows(
            np.column_stack([groups, groups[transitions]])
        )
    return Automaton(
        classes,
        groups[transitions[representatives]].astype(np.int32),
        accepts[representatives],
    )
