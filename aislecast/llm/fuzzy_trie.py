"""Fuzzy matching of words against a lexicon by edit distance."""

from collections.abc import Iterable

# A match allows at most one edit per this many letters of the term.
_LETTERS_PER_EDIT = 4
_MAX_CACHED_TRANSITIONS = 200_000


class _State(dict):
    """A DFA state: the reachable trie nodes with their minimum edit counts. Maps a character to the next state.

    ``swaps`` holds pending transpositions as (expected character, target node, edit count) tuples.
    """

    __slots__ = ("match", "reached", "swaps")


class FuzzyTrie:
    """The intersection of a Levenshtein automaton with a trie of terms.

    A matching character advances through the trie at no cost; an insertion, substitution, deletion or adjacent
    transposition costs one edit. The product automaton is determinised lazily, so with a warm cache a word takes
    one lookup per character regardless of lexicon size, and most words are rejected after a few characters.
    """

    def __init__(self, terms: Iterable[str], max_edits: int):
        self._max_edits = max_edits
        self._children: list[dict[str, int]] = [{}]
        self._terms: dict[int, str] = {}
        for term in terms:
            node = 0
            for char in term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
            self._terms[node] = term
        self._forget_states()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return (edits, term) for the closest term within the edit limit, or None. Ties break lexicographically."""
        if self._moves > _MAX_CACHED_TRANSITIONS:
            self._forget_states()
        state = self._start
        for char in word:
            if char not in state:
                state[char] = self._read(state, char)
            if (state := state[char]) is None:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._moves = 0
        self._start = self._state_of([(0, 0)], ())

    def _read(self, state: _State, char: str) -> _State | None:
        self._moves += 1
        frontier = [
            (node, edits)
            for expected_char, node, edits in state.swaps
            if expected_char == char
        ]
        swaps = []
        for node, edits in state.reached:
            children = self._children[node]
            if char in children:
                frontier.append((children[char], edits))
            if edits < self._max_edits:
                frontier.extend(
                    (target, edits + 1) for target in (node, *children.values())
                )
                for expected_char, child in children.items():
                    if char in self._children[child]:
                        swaps.append(
                            (expected_char, self._children[child][char], edits + 1)
                        )
        return self._state_of(frontier, tuple(sorted(swaps))) if frontier else None

    def _state_of(
        self, frontier: list[tuple[int, int]], swaps: tuple[tuple[str, int, int], ...]
    ) -> _State:
        """Get or create the state for the epsilon closure of ``frontier``, reached by skipping term characters."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._max_edits + 1):
                min_edits[node] = edits
                if edits < self._max_edits:
                    frontier.extend(
                        (child, edits + 1) for child in self._children[node].values()
                    )
        reached = tuple(sorted(min_edits.items()))
        if (reached, swaps) not in self._states:
            state = self._states[reached, swaps] = _State()
            candidates = [
                (edits, self._terms[node])
                for node, edits in reached
                if node in self._terms
            ]
            state.reached, state.swaps = reached, swaps
            state.match = min(
                (
                    (n, term)
                    for n, term in candidates
                    if n * _LETTERS_PER_EDIT <= len(term)
                ),
                default=None,
            )
        return self._states[reached, swaps]
