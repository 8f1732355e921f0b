"""Token ids of texts from token ids of their distinct parts.

Tokenizers treat the words of a text one by one, and most words return again and again.
A ``PartCodes`` therefore encodes each distinct part once, keeps its ids in flat arrays and
lays out whole texts by gathering. The store is emptied when it holds ``most`` parts, which
bounds its memory and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from velolake.llm.text import Texts, span_hashes


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... for each start and size, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class PartCodes:
    """``encode`` takes distinct parts of texts and returns all their ids in a row, and how many each has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], end_id: int | None = None, most: int = 1_000_000):
        self.encode, self.end_id, self.most = encode, end_id, most
        self._clear()

    def _clear(self) -> None:
        # Slot 0 stands for the end of a text.
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.used, self.parts = (0, 1) if self.end_id is None else (1, 1)
        self.ids = np.full(1 << 16, self.end_id or 0, np.int32)
        self.starts, self.sizes = np.zeros(1 << 14, np.int32), np.zeros(1 << 14, np.int32)
        self.sizes[0] = self.used

    def _learn(self, keys: np.ndarray, parts: list[str]) -> None:
        ids, sizes = self.encode(parts)
        while len(self.ids) < self.used + len(ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.sizes) < self.parts + len(parts):
            self.starts, self.sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes))
        self.ids[self.used : self.used + len(ids)] = ids
        at = slice(self.parts, self.parts + len(parts))
        self.sizes[at] = sizes
        self.starts[at] = self.used + np.cumsum(sizes) - sizes
        places = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, places, keys)
        self.slots = np.insert(self.slots, places, np.arange(at.start, at.stop))
        self.used += len(ids)
        self.parts += len(parts)

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where keys stand in the store, and which of them are missing."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        return at, self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)

    def lay_out(self, part: Texts, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins (with the total at the end)."""
        if self.parts >= self.most:
            self._clear()
        keys, at, back = np.unique(span_hashes(part.data, starts, ends), return_index=True, return_inverse=True)
        new = self._place(keys)[1]
        if new.any():
            raw = part.data.tobytes()
            chosen = at[new]
            self._learn(keys[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())])
        slots = self.slots[self._place(keys)[0]][back] if len(keys) else np.zeros(0, np.int32)
        slots = np.insert(slots, first[1:], 0)
        sizes = self.sizes[slots].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        bounds = total[np.concatenate([[0], first[1:] + np.arange(1, len(first))])]
        return self.ids[ragged(self.starts[slots].astype(np.int64), sizes)], bounds
