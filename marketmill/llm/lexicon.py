"""Fuzzy matching of words against a lexicon by edit distance."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

MAX_CACHED_TRANSITIONS = 300_000


class FuzzyMatch(NamedTuple):
    """A term and its edit distance: insertions, deletions, substitutions and transpositions."""

    edits: int
    term: str


@dataclass(eq=False)
class _TrieNode:
    """A prefix in the trie. ``reach`` is the largest edit limit of any term in its subtree."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    reach: int = 0
    term: str | None = None


@dataclass(eq=False)
class _AutomatonState:
    """The trie prefixes that match the input so far, each with its minimum edit distance.

    ``swaps`` holds pending transpositions as (expected character, target node, edit distance).
    """

    edits: dict[_TrieNode, int]
    swaps: frozenset[tuple[str, _TrieNode, int]]
    match: FuzzyMatch | None
    after: dict[str, _AutomatonState] = field(default_factory=dict)


class FuzzyMatcher:
    """A fuzzy matcher that intersects the terms' Levenshtein automata with their trie.

    Each state holds the trie nodes still within their edit limit. States and transitions are built
    lazily and cached, so a warm matcher needs one lookup per character regardless of lexicon size.
    Most words are rejected after a few characters.
    """

    def __init__(self, max_edits: Mapping[str, int]):
        """Build the trie from ``max_edits``, which maps each term to its maximum edit distance."""
        self._max_edits = max_edits
        self._root = _TrieNode(reach=max(max_edits.values(), default=0))
        for term, edit_limit in max_edits.items():
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _TrieNode())
                node.reach = max(node.reach, edit_limit)
            node.term = term
        self._forget_states()

    def nearest(self, word: str) -> FuzzyMatch | None:
        """Return the closest term within its edit limit, or None. Ties break lexicographically."""
        if self._n_steps > MAX_CACHED_TRANSITIONS:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.after.get(char) or self._step(state, char)
            if not state.edits:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[tuple, _AutomatonState] = {}
        self._n_steps = 0
        self._start = self._state_of([(self._root, 0)], frozenset())

    def _step(self, state: _AutomatonState, char: str) -> _AutomatonState:
        frontier = [
            (node, edits) for expected, node, edits in state.swaps if expected == char
        ]
        swaps = set()
        for node, edits in state.edits.items():
            if char in node.children:
                frontier.append((node.children[char], edits))
            if edits < node.reach:
                # Insertion, or substitution for the term's next character.
                frontier += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
                # Transposition: the character appears one position early.
                for skipped_char, child in node.children.items():
                    if char in child.children:
                        swaps.add((skipped_char, child.children[char], edits + 1))
        state.after[char] = self._state_of(frontier, frozenset(swaps))
        self._n_steps += 1
        return state.after[char]

    def _state_of(
        self, frontier: list[tuple[_TrieNode, int]], swaps: frozenset
    ) -> _AutomatonState:
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.reach + 1):
                min_edits[node] = edits
                if edits < node.reach:
                    # Deletion: the word omits the term's next character.
                    frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(min_edits.items()), swaps
        if key not in self._states:
            matches = (
                FuzzyMatch(edits, node.term)
                for node, edits in min_edits.items()
                if node.term is not None and edits <= self._max_edits[node.term]
            )
            self._states[key] = _AutomatonState(
                min_edits, swaps, min(matches, default=None)
            )
        return self._states[key]
