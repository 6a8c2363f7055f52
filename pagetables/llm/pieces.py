"""Token ids of texts through a cache of their distinct chunks.

A chunk is white space and the word after it.  No token of the vocabularies used here spans
two chunks, so a text's ids are those of its chunks in turn, and a distinct chunk is
encoded once for a worker instead of each time it occurs.  When the cache is full, chunks that
did not come back make room for new ones.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np

KNOWN_CHUNKS = 500_000


def take(values: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists values[starts[i]:starts[i + 1]] for each i in ``which``, end to end, and their lengths."""
    lengths = starts[which + 1] - starts[which]
    past = np.cumsum(lengths)
    return values[np.arange(past[-1] if len(past) else 0) + np.repeat(starts[which] - past + lengths, lengths)], lengths


class ChunkIds:
    """Ids of chunks; ``encode`` gives the list of ids for each of some new chunks."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = KNOWN_CHUNKS):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        #: Whether each chunk came back since room was last made.
        self.again = np.zeros(0, bool)

    def _make_room(self, new: int) -> None:
        """Keep the chunks that came back, or none if they and the ``new`` ones are too many."""
        kept = np.flatnonzero(self.again)
        if len(kept) + new > self.most:
            return self.forget()
        chunks = list(self.numbers)
        self.numbers = {chunks[at]: number for number, at in enumerate(kept.tolist())}
        self.ids, lengths = take(self.ids, self.starts, kept)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.again = np.zeros(len(kept), bool)

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks, end to end, and how many each one has."""
        which = np.fromiter(map(self.numbers.get, chunks, repeat(-1)), np.int64, len(chunks))
        missing = np.flatnonzero(which < 0).tolist()
        self.again[which[which >= 0]] = True
        if missing:
            new = {chunks[i] for i in missing}
            if self.numbers and len(self.numbers) + len(new) > self.most:
                self._make_room(len(new))
                return self(chunks)
            lists = self.encode(list(new))
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in lists])])
            self.ids = np.concatenate([self.ids, np.array([i for x in lists for i in x], np.int32)])
            self.again = np.concatenate([self.again, np.zeros(len(new), bool)])
            which[missing] = [self.numbers[chunks[i]] for i in missing]
        return take(self.ids, self.starts, which)


def text_ids(texts: list[str | None], cut: Callable[[str], list[str]], ids: ChunkIds) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, end to end, and how many each one has."""
    chunks: list[str] = []
    ends = np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        if text:
            chunks += cut(text)
        ends[i + 1] = len(chunks)
    flat, lengths = ids(chunks)
    return flat, np.diff(np.concatenate([[0], np.cumsum(lengths)])[ends])
