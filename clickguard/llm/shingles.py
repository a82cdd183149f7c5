"""Hashed sets of word shingles, computed with numpy inside Spark tasks."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, size=256, dtype=np.uint64) | np.uint64(1)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_CHUNK = 1 << 16
_POWERS = np.full(_CHUNK, _BASE, dtype=np.uint64)
_POWERS[0] = 1
_POWERS = np.multiply.accumulate(_POWERS)
_INVERSE = np.full(_CHUNK, pow(int(_BASE), -1, 1 << 64), dtype=np.uint64)
_INVERSE[0] = 1
_INVERSE = np.multiply.accumulate(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A to Z in lower case; words end at ASCII white space."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    found, start = [], 0
    while start < len(data):
        end = min(len(data), start + _CHUNK)
        if end < len(data):  # end the chunk at a space
            spaces = np.flatnonzero(_SPACE[data[start:end]])
            if len(spaces):
                end = start + int(spaces[-1]) + 1
            else:  # a word longer than a chunk
                rest = data[start:].tobytes()
                length = len(rest.split(None, 1)[0])
                h = 0
                for i in range(0, length, _CHUNK):
                    part = data[start + i : start + min(i + _CHUNK, length)]
                    h = (h * 31 + int((_BYTES[part] * _POWERS[: len(part)]).sum())) % (1 << 64)
                found.append(mix(np.array([h], dtype=np.uint64)))
                start += length
                continue
        part = data[start:end]
        space = np.concatenate([[True], _SPACE[part], [True]])
        change = np.flatnonzero(space[1:] != space[:-1])
        begins, ends = change[::2], change[1::2]
        if len(begins):
            # Sums of byte codes times powers of a base; the word's place is divided out.
            sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[part] * _POWERS[: len(part)], dtype=np.uint64)])
            found.append(mix((sums[ends] - sums[begins]) * _INVERSE[begins]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct hashes of all runs of five words, sorted.

    A text of one to four words has its whole sequence as the only one; a text
    without words, or null, has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    h = np.zeros(n, dtype=np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        h = mix(h * np.uint64(3) + words[i : i + n])
    return np.unique(h)
