"""Suffix automaton for a set of word sequences (Blumer et al., 1985)."""

import marshal
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import zstandard


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts every word n-gram of its passages. State 0 is the initial state.

    A state represents the n-grams that share the same end positions. For each state, `lengths`
    holds the length of the longest n-gram, `links` the suffix link, and `owners` the minimum id of
    a passage that contains the n-grams.
    """

    symbols: dict[bytes, int]
    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]
    owners: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, list[bytes]]]) -> "SuffixAutomaton":
        """Build an automaton from (id, words) pairs in linear time."""
        automaton = cls({}, [{}], [-1], [0], [0])
        symbols = automaton.symbols
        extend = automaton._extend
        for passage_id, words in sorted(passages):
            state = 0
            for word in words:
                state = extend(
                    state, symbols.setdefault(word, len(symbols)), passage_id
                )
        return automaton

    @classmethod
    def from_bytes(cls, data: bytes) -> "SuffixAutomaton":
        words, *columns = map(zstandard.decompress, marshal.loads(data))
        degrees, labels, target_deltas, links, lengths, owners = map(
            _from_byte_planes, columns
        )
        targets = target_deltas + np.repeat(np.arange(len(degrees)), degrees)
        transitions = zip(labels.tolist(), targets.tolist())
        return cls(
            {word: symbol for symbol, word in enumerate(words.split())},
            [dict(islice(transitions, degree)) for degree in degrees.tolist()],
            links.tolist(),
            lengths.cumsum().tolist(),
            owners.tolist(),
        )

    def to_bytes(self) -> bytes:
        """Serialize the automaton to about ten bytes per word.

        Most transitions lead to the next state, so their targets are delta-encoded.
        """
        degrees = list(map(len, self.moves))
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, self.moves)), np.int64
        )
        columns = (
            degrees,
            list(chain.from_iterable(self.moves)),
            targets - np.repeat(np.arange(len(degrees)), degrees),
            self.links,
            np.diff(self.lengths, prepend=0),
            self.owners,
        )
        parts = b" ".join(self.symbols), *map(_to_byte_planes, columns)
        return marshal.dumps(list(map(zstandard.compress, parts)))

    def matching_statistics(self, words: list[bytes], before_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word.

        Only passages with an id less than `before_id` are matched.
        """
        symbols, moves, links, lengths, owners = self
        state = match_length = 0
        for symbol in map(symbols.get, words):
            while True:
                target = moves[state].get(symbol)
                if target is not None and owners[target] < before_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            yield match_length

    def _extend(self, state: int, symbol: int, passage_id: int) -> int:
        """Get or create the state for the longest n-gram of `state` followed by `symbol`."""
        _, moves, links, lengths, owners = self
        if symbol in moves[state]:
            return self._solid_move(state, symbol)
        new_state = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        owners.append(passage_id)
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new_state
            state = links[state]
        if state >= 0:
            links[new_state] = self._solid_move(state, symbol)
        return new_state

    def _solid_move(self, state: int, symbol: int) -> int:
        """Follow a transition, first cloning the target if it also represents longer n-grams."""
        _, moves, links, lengths, owners = self
        target = moves[state][symbol]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(moves)
        moves.append(moves[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        owners.append(owners[target])
        links[target] = clone
        while state >= 0 and moves[state].get(symbol) == target:
            moves[state][symbol] = clone
            state = links[state]
        return clone


def _to_byte_planes(numbers: list[int] | np.ndarray) -> bytes:
    """Byte-shuffle integers (all lowest bytes first, and so on) for much better compression."""
    return np.asarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.ravel().view("<i8")
