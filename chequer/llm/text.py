"""Words and word windows of whole texts as arrays, for functions that run on Arrow batches.

Texts are read as UTF-8 bytes. Separators and upper-case letters are ASCII, so a byte
table decides both, and words need no Python strings. Work goes in slices of a few
megabytes, which bounds the memory of a task whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(fold_case: bool) -> np.ndarray:
    """A 64-bit code for each byte value; A-Z get the codes of a-z where case is folded."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def powers(n: int, base: np.uint64 = MULTIPLIER) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Slice:
    """Some consecutive rows of a batch: their bytes, and where each row's text starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Split a string column into runs of rows of at most ``most`` bytes, or one longer row. Null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield Slice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a slice in order; ``first[i]:first[i + 1]`` are those of row i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    code: np.ndarray


def words(part: Slice, fold_case: bool = True, separators: bytes = WHITE_SPACE) -> Words:
    """Find the words between separator bytes, with a 64-bit code of each word's bytes."""
    n = len(part.data)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[part.data]
    edge = np.zeros(n + 1, bool)
    edge[part.offsets] = True
    start = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1]))[:n] | inside & edge[:n])
    end = np.flatnonzero(inside & np.concatenate((~inside[1:], [True]))[:n] | inside & edge[1:]) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(byte_codes(fold_case)[part.data] * powers(n), out=total[1:])
    code = mix((total[end] - total[start]) * powers(n, INVERSE)[start]) if len(start) else np.zeros(0, np.uint64)
    return Words(start, end, np.searchsorted(start, part.offsets), code)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all windows of ``size`` consecutive words, and where each row's windows start.

    A row of fewer words has its whole word sequence as one window, a row without words none.
    """
    count = np.diff(found.first)
    n = len(found.code)
    code = np.zeros(n, np.uint64)
    factor = powers(size + 1)
    for k in range(size):
        code[: n - k or n] += found.code[k:] * factor[k] if k < n else np.uint64(0)
    keep = np.ones(n, bool)
    tail = found.first[1:, None] - np.arange(1, size)[None, :]
    keep[tail[tail >= found.first[:-1, None]]] = False
    short = np.flatnonzero((count > 0) & (count < size))
    for row in short:
        at, m = found.first[row], count[row]
        keep[at] = True
        code[at : at + 1] = (found.code[at : at + m] * factor[:m]).sum(dtype=np.uint64, keepdims=True) + factor[m : m + 1] * INVERSE
    sizes = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    return mix(code[keep]), np.concatenate(([0], np.cumsum(sizes)))


def over_slices(work: Callable[[Slice], list], names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` on (text, other columns): the other columns and what ``work`` returns for each slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                kept = [c.slice(part.first, len(part)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, work(part))], names)
    return run


def whole_row(rows: DataFrame) -> Column:
    """All columns as one struct, so that an operator's own columns never meet them."""
    return F.struct(*[F.col(f"`{c}`") for c in rows.columns])


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each i, as 64-bit integers or floats."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return np.diff(total[first])
