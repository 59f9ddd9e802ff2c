"""Minimal acyclic transducer: sorted words share prefixes and suffixes, arcs carry additive outputs.

The outputs along a word's path add up to its number, which selects its token
ids. All parts lie in one file of 32-bit integers, so a task maps the file
into memory instead of loading it.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(entries: dict[str, list[int]]) -> bytes:
    """The file of a lexicon from words to ids."""
    words = sorted((w.encode(), ids) for w, ids in entries.items())
    registered: dict[tuple, int] = {}
    states: list[tuple] = []  # (is final, words reachable, arcs as (byte, state))
    path: list[tuple[bool, list]] = [(False, [])]

    def freeze(depth: int) -> None:
        """Replace the open states below ``depth`` by equal registered ones."""
        while len(path) > depth + 1:
            final, arcs = path.pop()
            key = (final, tuple(arcs))
            if key not in registered:
                registered[key] = len(states)
                states.append((final, final + sum(states[s][1] for _, s in arcs), arcs))
            label = path[-1][1][-1][0]
            path[-1][1][-1] = (label, registered[key])

    previous = b""
    for word, _ in words:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        freeze(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append((False, []))
        path[-1] = (True, path[-1][1])
        previous = word
    freeze(0)
    states.append((path[0][0], len(words), path[0][1]))

    first, arcs = [0], []
    for final, _, out in states:
        number = int(final)
        for byte, target in out:
            arcs.append((byte, target, number))
            number += states[target][1]
        first.append(len(arcs))
    starts = np.cumsum([0, *[len(ids) for _, ids in words]])
    parts = [
        np.array(first), np.array([s[0] for s in states]), *np.array(arcs, dtype=np.int64).reshape(-1, 3).T,
        starts, np.array([i for _, ids in words for i in ids]),
    ]
    return np.concatenate([[len(p) for p in parts], *parts]).astype("<i4").tobytes()


class Lexicon:
    """A compiled lexicon, mapped from its file."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype="<i4", mode="r")
        ends = 7 + np.cumsum(data[:7])
        parts = [memoryview(data[end - n : end]) for n, end in zip(data[:7], ends)]
        self._first, self._final, self._bytes, self._targets, self._outputs, self._starts, self._ids = parts

    def __len__(self) -> int:
        return len(self._starts) - 1

    def get(self, word: str) -> list[int] | None:
        """The ids of ``word``, or None if it is not in the lexicon."""
        state, number = len(self._final) - 1, 0
        for byte in word.encode():
            for arc in range(self._first[state], self._first[state + 1]):
                if self._bytes[arc] == byte:
                    state, number = self._targets[arc], number + self._outputs[arc]
                    break
            else:
                return None
        return list(self._ids[self._starts[number] : self._starts[number + 1]]) if self._final[state] else None
