"""A word list with values as a minimal acyclic automaton that tasks map into memory."""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

#: Where the moves' labels begin in the file, after its four sizes.
_LABELS = 32


class Lexicon:
    """Words compiled to an automaton that shares prefixes and suffixes, with one number list per word.

    Every state knows how many words can still be completed from it. Adding up the words that are passed
    over on the way gives a word's place in the sorted list, and that place selects its output, so
    states stay shareable although outputs differ. The compiled form is plain arrays. A worker puts it into a
    nameless file of its own and reads it through a memory map, outside Python's heap.
    """

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            self.file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        states, moves, words, self.start = memoryview(self.file)[:32].cast("q")
        place, parts = _LABELS + moves + -moves % 4, []
        for size in (states, states + 1, moves, moves, words + 1):
            parts.append(memoryview(self.file)[place:place + 4 * size].cast("i"))
            place += 4 * size
        self.final, self.first, self.target, self.skip, self.output = parts
        self.values = place

    @staticmethod
    def compile(entries: dict[bytes, bytes]) -> bytes:
        """The automaton of words and their packed int32 values."""
        words = sorted(entries)
        known: dict[tuple, int] = {}

        def close(depth: int) -> None:
            """Finish the states below ``depth``; a state equal to an earlier one is replaced by it."""
            while len(path_states) > depth + 1:
                final, moves, label = path_states.pop()
                path_states[-1][1].append((label, known.setdefault((final, tuple(moves)), len(known))))

        path_states: list[list] = [[False, [], None]]  # is a word, finished moves, label that leads here
        previous = b""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
            close(shared)
            path_states.extend([False, [], byte] for byte in word[shared:])
            path_states[-1][0] = True
            previous = word
        close(0)
        root = known.setdefault((path_states[0][0], tuple(path_states[0][1])), len(known))

        completions, finals, first, label, target, skip = [], [], [0], [], [], []
        for final, moves in known:
            passed = int(final)
            for byte, to in moves:
                label.append(byte)
                target.append(to)
                skip.append(passed)
                passed += completions[to]
            completions.append(passed)
            finals.append(int(final))
            first.append(len(label))
        ends = np.cumsum([0, *(len(entries[word]) // 4 for word in words)])
        sizes = np.array([len(finals), len(label), len(words), root], dtype=np.int64).tobytes()
        arrays = [np.array(part, dtype=np.int32).tobytes() for part in (finals, first, target, skip, ends)]
        return b"".join([sizes, bytes(label), bytes(-len(label) % 4), *arrays, *(entries[word] for word in words)])

    def get(self, word: bytes) -> bytes | None:
        """The packed values of a word, or None for a word outside the list."""
        state, place = self.start, 0
        for i in range(len(word)):
            move = self.file.find(word[i:i + 1], _LABELS + self.first[state], _LABELS + self.first[state + 1]) - _LABELS
            if move < 0:
                return None
            place += self.skip[move]
            state = self.target[move]
        if not self.final[state]:
            return None
        return self.file[self.values + 4 * self.output[place]:self.values + 4 * self.output[place + 1]]
