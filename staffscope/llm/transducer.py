"""A set of words as a minimal acyclic transducer that numbers them in order."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Transducer:
    """Words that share beginnings or endings share states; the last state is the root.

    ``edges`` holds state * 256 + byte in ascending order, ``targets`` the
    states they lead to, and ``skipped`` how many words of a state come before
    those behind the edge. The sum of ``skipped`` along a word is its ordinal.
    """

    edges: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    final: np.ndarray

    @classmethod
    def build(cls, words: Iterable[bytes]) -> Transducer:
        """From distinct words in ascending order, each adding to the path of the last one."""
        known: dict[tuple, int] = {}
        final, n_words, edges, targets, skipped = [], [], [], [], []

        def close(state: list) -> int:
            """The number of the finished state that continues in the same ways."""
            key = (state[0], *state[1])
            if (number := known.get(key)) is None:
                number = known[key] = len(final)
                before = int(state[0])
                for byte, target in state[1]:
                    edges.append(number << 8 | byte)
                    targets.append(target)
                    skipped.append(before)
                    before += n_words[target]
                final.append(state[0])
                n_words.append(before)
            return number

        # States of the current word: [whether a word ends there, [(byte, next state)]].
        path, last = [[False, []]], b""
        for word in words:
            same = 0
            while same < len(last) and same < len(word) and last[same] == word[same]:
                same += 1
            for depth in range(len(last), same, -1):
                state = close(path.pop())
                path[-1][1].append((last[depth - 1], state))
            path += [[False, []] for _ in word[same:]]
            path[-1][0] = True
            last = word
        for depth in range(len(last), 0, -1):
            state = close(path.pop())
            path[-1][1].append((last[depth - 1], state))
        # The root has a number of its own even if nothing follows it.
        known.clear()
        close(path[0])
        return cls(np.array(edges, np.int64), np.array(targets, np.int32),
                   np.array(skipped, np.int32), np.array(final, bool))

    def ordinals(self, words: list[bytes]) -> np.ndarray:
        """The ordinal of each word, or -1; all words take a step at a time."""
        out = np.full(len(words), -1, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data, start = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        active = np.arange(len(words))
        state, found = np.full(len(words), len(self.final) - 1, np.int64), np.zeros(len(words), np.int64)
        depth = 0
        while len(active):
            done = sizes[active] == depth
            out[active[done & self.final[state]]] = found[done & self.final[state]]
            active, state, found = active[~done], state[~done], found[~done]
            if not len(active) or not len(self.edges):
                break
            edge = state << 8 | data[start[active] + depth]
            at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            there = self.edges[at] == edge
            at, active = at[there], active[there]
            state, found, depth = self.targets[at].astype(np.int64), found[there] + self.skipped[at], depth + 1
        return out

    def word(self, ordinal: int) -> bytes:
        """The word with an ordinal."""
        state, out = len(self.final) - 1, bytearray()
        while not (self.final[state] and ordinal == 0):
            low, high = np.searchsorted(self.edges, (state << 8, (state + 1) << 8))
            at = low + np.searchsorted(self.skipped[low:high], ordinal, "right") - 1
            ordinal -= int(self.skipped[at])
            out.append(int(self.edges[at]) & 255)
            state = int(self.targets[at])
        return bytes(out)
