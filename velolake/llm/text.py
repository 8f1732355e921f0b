"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are handled in slices of a few megabytes, so
memory stays bounded however many rows an Arrow batch holds. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
IS_SPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def fold(doc_id: Column) -> Column:
    """0 to 4 by the id's crc32, to hold documents out of training; a null id counts as an empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(5))


def free_name(table: DataFrame, name: str) -> str:
    """A column name that the table doesn't have yet, for a column that is dropped again."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 3))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans hash alike wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * down[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * up[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Some consecutive texts: ``data`` holds their bytes, ``bounds`` where each begins and the last ends."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and at which word each text begins (with the total at the end)."""
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(IS_SPACE[self.data], out=inside[:-1])
        starts = inside[:-1].copy()
        starts[1:] &= ~inside[:-2]
        first = self.bounds[:-1][self.bounds[:-1] < self.bounds[1:]]
        starts[first] = inside[first]
        starts = np.flatnonzero(starts)
        ends = inside[:-1] & ~inside[1:]
        last = first[1:] - 1
        ends[last] = inside[last]
        if len(first):
            ends[-1] = inside[len(self.data) - 1]
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.bounds)


def slices(column: pa.Array, lower: bool = True) -> Iterator[Texts]:
    """The texts of a string column in slices of about ``SLICE_BYTES``, a longer text alone; A-Z lower-cased if asked."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        to = min(to, len(column))
        part = data[offsets[at] : offsets[to]]
        yield Texts(LOWER[part] if lower else part, offsets[at : to + 1] - offsets[at])
        at = to


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; ``first`` has where each text's values begin, and their number at the end."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
