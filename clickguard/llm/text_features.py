"""Numeric features of whole texts, computed with numpy inside Spark tasks."""

from __future__ import annotations

from operator import eq

import numpy as np

CHUNK = 1 << 20
"""Characters that are hashed at a time; a longer text is summed over its chunks."""


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def ngram_counts(codes: np.ndarray, longest: int, bits: int) -> np.ndarray:
    """How often each hash bucket occurs among the n-grams of 1 to ``longest`` codes."""
    total = np.zeros(1 << bits, dtype=np.int64)
    shift = np.uint32(32 - bits)
    for start in range(0, len(codes), CHUNK):
        part = codes[start : start + CHUNK + longest - 1]
        own = min(CHUNK, len(part))
        h, found = np.zeros(len(part) + 1, dtype=np.uint32), []
        for n in range(1, longest + 1):
            if len(part) < n:
                break
            h = (h[: len(part) - n + 1] ^ part[n - 1 :]) * np.uint32(0x9E3779B1) + np.uint32(n)
            found.append(((h[:own] * np.uint32(0x85EBCA6B)) >> shift).astype(np.intp))
        total += np.bincount(np.concatenate(found), minlength=1 << bits)
    return total


SHAPE_BITS = 9
STEPS = np.linspace(0.0, 1.0, 9)[1:-1]
"""Inner bounds of the bins into which every share is sorted."""

_CLASSES = np.full(0x250, 3, dtype=np.uint32)
for _c in range(len(_CLASSES)):
    _ch = chr(_c)
    _CLASSES[_c] = 1 if _ch.islower() else 2 if _ch.isupper() else 4 if _ch.isdigit() else 5 if _ch == " " else 3 if _ch.isalpha() else 8 + _c


def _share(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


def quality_features(text: str | None) -> np.ndarray:
    """Shape n-grams and binned statistics of a text as one dense vector.

    Letters count by case only and punctuation by itself, so that the vector
    describes how a text is written rather than its language or topic.  Null
    counts as the empty text.
    """
    text = text or ""
    codes = code_points(text)
    classes = _CLASSES[np.minimum(codes, len(_CLASSES) - 1)]
    shapes = np.log1p(ngram_counts(classes, 3, SHAPE_BITS))
    shapes /= max(1e-9, float(np.sqrt(shapes @ shapes)))
    words, lines = text.split(), text.split("\n")
    letters = int((classes <= 3).sum())
    distinct = len(set(words))
    shares = (
        _share(int((classes == 2).sum()), letters),
        _share(letters, len(codes)),
        _share(int((classes == 4).sum()), len(codes)),
        _share(int((classes >= 8).sum()), len(codes)),
        _share(sum(map(eq, words, words[1:])), len(words)),
        _share(distinct, len(words)),
        # Distinct words grow roughly as a power of all words.
        _share(float(np.log1p(distinct)), float(np.log1p(len(words)))),
        _share(len(set(lines)), len(lines)),
        min(1.0, _share(len(codes), 20.0 * max(1, len(words)))),
        min(1.0, float(np.log1p(len(words))) / 12.0),
    )
    binned = np.zeros((len(shares), len(STEPS) + 1))
    binned[np.arange(len(shares)), np.searchsorted(STEPS, shares, side="right")] = 0.5
    return np.concatenate([shapes, binned.ravel(), shares, [1.0]]).astype(np.float32)
