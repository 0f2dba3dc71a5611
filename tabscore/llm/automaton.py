"""Compile multiple regular expressions into a single minimal DFA backed by NumPy arrays.

The DFA scans text in reverse, so its state after each byte identifies the patterns with a match
starting at that byte. Patterns operate on bytes and support character classes, groups,
alternation and quantifiers.
"""

import re
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

MAX_PATTERNS = 64

_LANE_BYTES = 256
_TOKEN_PATTERN = re.compile(
    rb"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\{[\d,]+\}|\((?:\?:)?|.", re.DOTALL
)
_UNSUPPORTED_SYNTAX_PATTERN = re.compile(rb"[$^?]|\\[AbBZ0-9]")
_QUANTIFIER_BOUNDS = {b"*": (0, None), b"+": (1, None), b"?": (0, 1)}


@dataclass(frozen=True)
class _Term:
    """Regex AST node: a byte set or an alternation of term sequences, with repetition bounds."""

    body: bytes | list[list["_Term"]]
    least: int = 1
    most: int | None = 1


def _parse(tokens: deque[bytes], flags: int) -> _Term:
    """Consume and parse tokens up to the closing parenthesis of the current group."""
    alternatives = [[]]
    while tokens and (token := tokens.popleft()) != b")":
        terms = alternatives[-1]
        if token == b"|":
            alternatives.append([])
        elif token.startswith(b"("):
            terms.append(_parse(tokens, flags))
        elif token in _QUANTIFIER_BOUNDS and terms:
            terms.append(_Term([[terms.pop()]], *_QUANTIFIER_BOUNDS[token]))
        elif token.startswith(b"{") and len(token) > 1:
            bounds = token[1:-1].split(b",")
            max_repeats = int(bounds[-1]) if bounds[-1] else None
            terms.append(_Term([[terms.pop()]], int(bounds[0] or 0), max_repeats))
        elif _UNSUPPORTED_SYNTAX_PATTERN.fullmatch(token):
            raise ValueError(
                "Anchors, look-arounds and back-references are not supported"
            )
        else:
            terms.append(_Term(b"".join(re.findall(token, bytes(range(256)), flags))))
    return _Term(alternatives)


class _ReverseNfa:
    """Thompson NFA for the reversed patterns; state ``p`` accepts pattern ``p``."""

    def __init__(self, patterns: Sequence[re.Pattern[bytes]]):
        self.forks: list[list[int]] = [[] for _ in patterns]
        self.steps: dict[int, tuple[bytes, int]] = {}
        terms = [
            _parse(deque(_TOKEN_PATTERN.findall(p.pattern)), p.flags) for p in patterns
        ]
        self.start = self._state(
            self._repeated(term, accept) for accept, term in enumerate(terms)
        )

    def _state(self, epsilon_targets: Iterable[int] = ()) -> int:
        self.forks.append(list(epsilon_targets))
        return len(self.forks) - 1

    def _once(self, term: _Term, next_state: int) -> int:
        if isinstance(term.body, bytes):
            state = self._state()
            self.steps[state] = (term.body, next_state)
            return state
        entry_states = []
        for alternative in term.body:
            entry_states.append(next_state)
            for subterm in alternative:
                entry_states[-1] = self._repeated(subterm, entry_states[-1])
        return self._state(entry_states)

    def _repeated(self, term: _Term, next_state: int) -> int:
        entry_state = self._state([next_state])
        if term.most is None:
            self.forks[entry_state].append(self._once(term, entry_state))
        for _ in range(term.least, term.most or 0):
            entry_state = self._state([next_state, self._once(term, entry_state)])
        for _ in range(term.least):
            entry_state = self._once(term, entry_state)
        return entry_state

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states`` and the start state.

        Only byte-consuming and accepting states are included.
        """
        visited, stack = set(), [self.start, *states]
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.forks[state]
        return frozenset(state for state in visited if not self.forks[state])


def _nfa_to_dfa(
    nfa: _ReverseNfa, alphabet: list[int]
) -> tuple[np.ndarray, list[frozenset[int]]]:
    """Run subset construction; return the transition table and each DFA state's NFA states."""
    subsets = [nfa.closure([])]
    state_ids, transitions = {frozenset(): 0}, []
    for subset in subsets:
        edges = [nfa.steps[state] for state in subset if state in nfa.steps]
        transitions.append([])
        for symbol in alphabet:
            next_states = frozenset(
                target for byte_set, target in edges if symbol in byte_set
            )
            if next_states not in state_ids:
                state_ids[next_states] = len(subsets)
                subsets.append(nfa.closure(next_states))
            transitions[-1].append(state_ids[next_states])
    return np.array(transitions), subsets


def _find_equivalent_states(
    transitions: np.ndarray, accept_masks: np.ndarray
) -> np.ndarray:
    """Assign each state an equivalence class id using Moore's partition refinement."""
    block_ids = np.unique(accept_masks, return_inverse=True)[1]
    while True:
        signatures = np.column_stack([block_ids, block_ids[transitions]])
        refined_ids = np.unique(signatures, axis=0, return_inverse=True)[1].ravel()
        if refined_ids.max() == block_ids.max():
            return block_ids
        block_ids = refined_ids


@dataclass(frozen=True)
class Automaton:
    """Table-driven DFA whose next state is ``transitions[state, byte_classes[byte]]``.

    ``accepted[state]`` is a bitmask of the patterns that the state accepts.
    """

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepted: np.ndarray
    start: int

    @classmethod
    def compile(cls, patterns: Sequence[re.Pattern[bytes]]) -> "Automaton":
        if not 0 < len(patterns) <= MAX_PATTERNS:
            raise ValueError(f"An automaton takes 1 to {MAX_PATTERNS} patterns")
        if any(pattern.match(b"") for pattern in patterns):
            raise ValueError("A pattern must not match the empty text")
        nfa = _ReverseNfa(patterns)
        byte_sets = sorted({byte_set for byte_set, _ in nfa.steps.values()})
        membership = [
            [byte in byte_set for byte_set in byte_sets] for byte in range(256)
        ]
        _, alphabet, classes = np.unique(
            membership, axis=0, return_index=True, return_inverse=True
        )

        transitions, subsets = _nfa_to_dfa(nfa, alphabet.tolist())
        masks = [
            sum(1 << state for state in subset if state < len(patterns))
            for subset in subsets
        ]
        accept_masks = np.array(masks, dtype=np.uint64)
        block_ids = _find_equivalent_states(transitions, accept_masks)
        representatives = np.unique(block_ids, return_index=True)[1]
        byte_classes = classes.ravel().astype(np.uint8)
        return cls(
            byte_classes,
            block_ids[transitions[representatives]],
            accept_masks[representatives],
            int(block_ids[0]),
        )

    def match_starts(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return match start offsets in ascending order, and the pattern bitmask at each."""
        n_lanes = -(-len(data) // _LANE_BYTES)
        classes = np.zeros(n_lanes * _LANE_BYTES, np.uint8)
        classes[: len(data)] = self.byte_classes.take(data[::-1])
        states = self._run(classes.reshape(n_lanes, _LANE_BYTES).T.copy()).T.ravel()[
            : len(data)
        ]
        match_steps = np.flatnonzero((self.accepted > 0).take(states))[::-1]
        return len(data) - 1 - match_steps, self.accepted[states[match_steps]]

    def _run(self, classes: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte of an input with shape (steps, lanes).

        All lanes first run speculatively in lockstep from the start state. Each lane is then
        rerun from the previous lane's final state until it converges with the earlier run, which
        usually takes one or two bytes.
        """
        table = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        n_steps, n_lanes = classes.shape
        states = np.empty(classes.shape, np.int32)
        state = np.full(n_lanes, self.start)
        for step in range(n_steps):
            states[step] = state = table.take(state * n_classes + classes[step])

        lanes = np.arange(n_lanes)
        while len(lanes := lanes[lanes < n_lanes - 1] + 1):
            step, state = 0, states[-1, lanes - 1]
            while step < n_steps and len(lanes):
                state = table.take(state * n_classes + classes[step, lanes])
                changed = state != states[step, lanes]
                lanes, state = lanes[changed], state[changed]
                states[step, lanes] = state
                step += 1
        return states
