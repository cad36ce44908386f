"""Whole columns of text as numpy arrays: words, lines, n-grams and their hashes.

Arrow hands a task its texts as one UTF-8 buffer with offsets. These helpers
work on that buffer directly, so hashing every word of a batch costs a few
array operations rather than a Python loop over words. Hashes are 64 bits wide
and depend only on the bytes, so they agree between tasks and runs.

A NULL text counts as an empty one. Batches are cut into slices of whole texts
to bound memory; one very long text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 500_000
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def use_small_batches(spark: SparkSession) -> None:
    """Send texts to Python a thousand rows at a time, unless the session names another number than Spark's default.

    Ten thousand whole documents are tens of MB, held several times over by the
    executor and its Python workers.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, "1000")


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(n: int, sign: int) -> np.ndarray:
    """The first ``n`` powers of the hash step (or of its inverse), modulo 2**64."""
    if len(_powers[sign]) < n:
        base = np.full(max(n, SLICE_BYTES + 1), _STEP if sign > 0 else _STEP_INVERSE, np.uint64)
        base[0] = 1
        _powers[sign] = np.multiply.accumulate(base)
    return _powers[sign][:n]


@dataclass
class Texts:
    """Texts laid end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def from_arrow(column: pa.Array) -> Texts:
    """The UTF-8 bytes of an Arrow text column without copying them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def from_strings(texts: list[str | None]) -> Texts:
    return from_arrow(pa.array(texts, pa.large_string()))


def slices(texts: Texts, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut into runs of whole texts of about ``most`` bytes: (first row, row after the last, texts)."""
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(texts.offsets, texts.offsets[i] + most, "right")) - 1)
        lo, hi = texts.offsets[i], texts.offsets[j]
        yield i, j, Texts(texts.data[lo:hi], texts.offsets[i:j + 1] - lo)
        i = j


def spans(texts: Texts, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not breaks; no run crosses from one text into the next."""
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.offsets] = True
    inside = ~breaks
    before = np.concatenate(([True], breaks[:-1])) if len(breaks) else breaks
    after = np.concatenate((breaks[1:], [True])) if len(breaks) else breaks
    return np.flatnonzero(inside & (before | edge[:-1])), np.flatnonzero(inside & (after | edge[1:])) + 1


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word: a run without space, tab or line break characters."""
    return spans(texts, _SPACE[texts.data])


def per_text(texts: Texts, starts: np.ndarray) -> np.ndarray:
    """Where each text's items begin in a list ordered by start byte (one more entry than texts)."""
    return np.searchsorted(starts, texts.offsets)


def hash_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each span's bytes; ``table`` maps bytes first (``LOWER_ASCII`` ignores the case of A-Z)."""
    codes = _BYTE_CODES if table is None else _BYTE_CODES[table]
    total = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(codes[texts.data] * _power(len(texts.data), 1), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(len(texts.data) + 1, -1)[starts] + (ends - starts).astype(np.uint64))


def ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive items within one text, and the index of each one's first item."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first = np.flatnonzero(owner[:count] == owner[n - 1:])
    out = np.full(len(first), n, np.uint64)
    for k in range(n):
        out = out * np.uint64(_STEP) + hashes[first + k]
    return mix(out), first


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per text, zero for texts without items (works for 2-d values too)."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0)
    return out


_letters: list[np.ndarray] = []


def letter_codes() -> np.ndarray:
    """Per code point: its lower-case letter, or 32 for anything that is not a letter."""
    if not _letters:
        table = np.full(0x110000, 32, np.uint32)
        for c in range(0x110000):
            if chr(c).isalpha():
                low = chr(c).lower()
                table[c] = ord(low) if len(low) == 1 else c
        _letters.append(table)
    return _letters[0]


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts and where each text's characters begin."""
    chars = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.flatnonzero((texts.data & 0xC0) != 0x80)
    return chars, np.searchsorted(starts, texts.offsets)
