"""Encode texts as chunks that a tokenizer treats alone, each distinct chunk once per worker.

Natural text repeats its words, so a task that remembers the ids of the chunks it
has met puts most texts together by gathering from one array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, repeat

import numpy as np


class ChunkIds:
    """Ids of the chunks met so far.  ``encode`` gives the ids of new chunks, in their order.

    ``limit`` and ``chars`` bound the memory: chunks beyond that number or total length are all
    forgotten before the next call.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], limit: int = 800_000, chars: int = 24_000_000):
        self.encode, self.limit, self.chars = encode, limit, chars
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.held = 0
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def texts(self, chunked: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and where each text begins and ends in them."""
        flat = list(chain.from_iterable(chunked))
        slots = np.fromiter(map(self.slots.get, flat, repeat(-1)), np.int64, len(flat))
        if len(missing := np.flatnonzero(slots < 0)):
            new = list({flat[i] for i in missing.tolist()})
            found = self.encode(new)
            self.held += sum(map(len, new))
            first = len(self.slots)
            self.slots.update(zip(new, range(first, first + len(new))))
            ends = self.starts[-1] + np.cumsum([len(x) for x in found])
            self.starts = np.concatenate([self.starts, ends])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, ends[-1] - self.starts[first])])
            slots[missing] = [self.slots[flat[i]] for i in missing.tolist()]
        begins = self.starts[slots]
        sizes = self.starts[slots + 1] - begins
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        if len(self.slots) > self.limit or self.held > self.chars:
            self._clear()
        return ids, ends[np.concatenate([[0], np.cumsum([len(c) for c in chunked])]).astype(np.int64)]


def plain_chunks(text: str) -> list[str] | None:
    """The words of a text, each with the space or line end before it; None if anything else parts them."""
    if " ".join(text.split()) != text.replace("\n", " ") or "\0" in text:
        return None
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def by_size(texts: list[str], chars: int = 2_000_000) -> Iterator[slice]:
    """Slices of a batch with about ``chars`` characters each, at least one text."""
    first = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= chars:
            yield slice(first, i + 1)
            first, total = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))
