"""Whole texts as byte arrays, and hashes of their words, computed for many texts at once.

Every function works on a :class:`TextBatch`: the UTF-8 bytes of several texts
one after another with the bounds of each.  A batch stays near
``BATCH_BYTES``, so a task's memory doesn't depend on how many rows an Arrow
batch has; a longer text is a batch of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 1 << 18
ARROW_BYTES, ARROW_BYTES_SETTING = 1 << 20, "spark.sql.execution.arrow.maxBytesPerBatch"

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
SYMBOLS = np.random.default_rng(20240229).integers(1, 1 << 64, 256, dtype=np.uint64)

# Bytes that end a word: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SPACED_WORD = np.ones(256, dtype=bool)
SPACED_WORD[list(WHITE_SPACE)] = False
# Letters and digits, and every byte of a character beyond ASCII.
ALNUM_WORD = np.zeros(256, dtype=bool)
ALNUM_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class TextBatch:
    ids: pa.Array
    data: np.ndarray  # uint8
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]

    def __len__(self) -> int:
        return len(self.bounds) - 1


def gives_memory_back(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, which maps Arrow batches, without the freed memory that Arrow would keep afterwards.

    Python workers outlive their tasks.  Idle ones would hold this memory
    beside the tasks of later stages.
    """

    @wraps(run)
    def mapped(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(frames)
        pa.default_memory_pool().release_unused()

    return mapped


def map_texts(rows: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` with Arrow batches of about ``ARROW_BYTES``.

    Otherwise Spark sends 10,000 rows at once, however long their texts are,
    and an executor holds them several times over for each task.  The limit is
    a setting of the session; one that is already set there stays.
    """
    conf = rows.sparkSession.conf
    if conf.get(ARROW_BYTES_SETTING, None) is None:
        conf.set(ARROW_BYTES_SETTING, str(ARROW_BYTES))
    return rows.mapInArrow(run, schema)


def text_batches(frames: Iterable[pa.RecordBatch], most: int = BATCH_BYTES) -> Iterator[TextBatch]:
    """Batches of the (id, text) rows in ``frames``; a null text is an empty one."""
    for frame in frames:
        ids, texts = frame.column(0), frame.column(1)
        if not len(texts):
            continue
        if not pa.types.is_binary(texts.type):
            texts = texts.fill_null("")
        raw = texts.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset : raw.offset + len(raw) + 1]
        body = raw.buffers()[2]
        data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(raw):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
            start, stop = int(bounds[first]), int(bounds[last])
            # The ids are copied: a slice that goes into a result would keep all texts of the frame in memory.
            yield TextBatch(ids.take(pa.array(np.arange(first, last))), data[start:stop], bounds[first : last + 1] - start)
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full((1 << bits) + 1, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def word_spans(batch: TextBatch, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the number of words before each text (one entry more than texts)."""
    inside = np.zeros(len(batch.data) + 1, dtype=bool)
    inside[:-1] = word_bytes[batch.data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    fresh[batch.bounds] = inside[batch.bounds]
    starts = np.flatnonzero(fresh)
    ending = inside[:-1].copy()
    ending &= ~inside[1:]
    cuts = batch.bounds[1:][batch.bounds[1:] > batch.bounds[:-1]] - 1
    ending[cuts] = inside[cuts]
    ends = np.flatnonzero(ending) + 1
    return starts, ends, np.searchsorted(starts, batch.bounds)


def word_hashes(batch: TextBatch, word_bytes: np.ndarray, any_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, letters A-Z as a-z with ``any_case``, and the number of words before each text."""
    starts, ends, firsts = word_spans(batch, word_bytes)
    symbols = SYMBOLS.copy()
    if any_case:
        symbols[0x41:0x5B] = symbols[0x61:0x7B]
    up, down = _powers(max(20, int(len(batch.data)).bit_length()))
    sums = np.zeros(len(batch.data) + 1, dtype=np.uint64)
    np.cumsum(symbols[batch.data] * up[: len(batch.data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), firsts


def run_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """The hash of each run of ``k`` values, by the run's first position."""
    n = max(0, len(values) - k + 1)
    out = np.full(n, k, dtype=np.uint64)
    for i in range(k):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + values[i : i + n])
    return out


def ragged_ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... counts[0]-1, 0, 1, ... counts[1]-1, ..."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
