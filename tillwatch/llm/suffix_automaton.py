"""A generalised suffix automaton (Blumer et al., 1987) that recognises every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton in which each state represents the substrings that share a set of end positions.

    Attributes:
        moves: each state's transitions, mapping a token to the next state.
        links: each state's suffix link, to its longest suffix with more end positions; None for the root.
        lengths: the length of each state's longest substring.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links: list[int | None] = [None]
        self.lengths = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def matching_statistics(self, tokens: Iterable[int]) -> tuple[list[int], list[int]]:
        """Return the state and length of the longest match ending at each token."""
        transitions = self.moves
        links = self.links
        max_lengths = self.lengths
        states, match_lengths = [], []
        state = match_length = 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(token, ROOT)
            match_length = 0 if state == ROOT else match_length + 1
            states.append(state)
            match_lengths.append(match_length)
        return states, match_lengths

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and the states along its suffix links, excluding the root."""
        while state != ROOT:
            yield state
            state = self.links[state]

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._successor(last_state, token)
        new_state = self._add(self.lengths[last_state] + 1, {}, ROOT)
        state = last_state
        while state is not None and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state is not None:
            self.links[new_state] = self._successor(state, token)
        return new_state

    def _successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning one if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            self.lengths[state] + 1, dict(self.moves[target]), self.links[target]
        )
        self.links[target] = clone
        while state is not None and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, length: int, transitions: dict[int, int], suffix_link: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.lengths) - 1
