"""Fast, exact tokenisation of many texts inside Spark tasks."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np

SEGMENT = 1 << 20
"""Characters of a long text that are encoded at a time."""

CACHED_UNITS = 2_000_000
"""Most words whose ids a worker remembers, at about 180 bytes each; beyond that it forgets those it met last."""

_SPACE_RUN = re.compile(r"\s ")


def _segments(text: str) -> Iterator[str]:
    """The text in parts that each begin at a space after a non-space."""
    start = 0
    while len(text) - start > SEGMENT:
        cut = text.find(" ", start + SEGMENT)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def _units(text: str) -> list[str]:
    """The text cut before every space that follows a non-space."""
    units, current = [], ""
    for i, piece in enumerate(text.split(" ")):
        if i and current and not current[-1].isspace():
            units.append(current)
            current = " " + piece
        else:
            current += " " + piece if i else piece
    return units + [current] if current else units


class TextEncoder:
    """Encodes texts with a tokenizer, remembering the ids of each word.

    Tokenizers that split text at white space never join two words, so a text
    may be encoded word by word, each with the space before it.  Most words
    repeat, which makes this several times faster than encoding whole texts.
    A special token's string in a text gives that token, as it does in the
    library.  ``words`` is how many are remembered; it changes time and memory,
    never the ids.
    """

    def __init__(self, definition: str, words: int = CACHED_UNITS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._words = words
        self._tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("u2" if self.vocabulary <= 1 << 16 else "u4")
        ids = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        # Marks that this tokenizer always separates from a letter before them.
        self._marks = {m: ids(m) for m in ",." if all(ids(c + m) == ids(c) + ids(m) for c in string.ascii_letters)}
        self._after_space: dict[str, bytes] = {}
        self._whole: dict[str, bytes] = {}

    def _learn(self, known: dict[str, bytes], units: set[str], before: str) -> None:
        pack = lambda ids: array(self.dtype.char, ids).tobytes()
        marked = [u for u in units if u[-1:] in self._marks and u[-2:-1].isascii() and u[-2:-1].isalpha()]
        new = [u for u in units.difference(marked) | {u[:-1] for u in marked} if u not in known]
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            found = self._tokenizer.encode_batch_fast([before + u for u in part], add_special_tokens=False)
            known.update(zip(part, (pack(e.ids) for e in found)))
        for u in marked:
            known[u] = known[u[:-1]] + pack(self._marks[u[-1]])

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        for text in texts:
            yield np.frombuffer(b"".join(map(self._segment, _segments(text or ""))), dtype=self.dtype)

    def _segment(self, text: str) -> bytes:
        if len(self._after_space) + len(self._whole) > self._words:
            # Frequent words were met early.
            self._after_space = dict(islice(self._after_space.items(), self._words // 2))
            self._whole = {}
        if _SPACE_RUN.search(text):
            first, rest = _units(text), []
        else:
            head, *rest = text.split(" ")
            first = [head] if head else []
        return self._ids(self._whole, first, "") + self._ids(self._after_space, rest, " ")

    def _ids(self, known: dict[str, bytes], units: list[str], before: str) -> bytes:
        found = list(map(known.get, units))
        if None in found:
            at = [i for i, ids in enumerate(found) if ids is None]
            self._learn(known, {units[i] for i in at}, before)
            for i in at:
                found[i] = known[units[i]]
        return b"".join(found)


_ENCODERS: dict[tuple[int, int], TextEncoder] = {}


def encoder(definition: str, words: int = CACHED_UNITS) -> TextEncoder:
    """The worker's encoder for a tokenizer definition; kept between tasks."""
    key = hash(definition), words
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(definition, words)
    return _ENCODERS[key]


def read_definition(path: str) -> str:
    """A tokenizer file's content, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
