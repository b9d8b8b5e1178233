"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Only whole numbers are used, so the same vectors give the same codes on any
number of machines.  The nearest entry is found by equal-average search: a
part and an entry whose components add up to sums ``gap`` apart are at least
``gap² / width`` apart in squared distance.  Entries are sorted by their sum and looked at
outwards from the part's own sum, until that bound exceeds the best distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components beyond this are set to it, so that squared distances of 8,192 components fit 64 bits.
LARGEST = 1 << 24
_FAR = np.iinfo(np.int64).max


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``: the nearest row of ``book``, the first of equally near ones, and its squared distance."""
    sums, width = book.sum(axis=1), parts.shape[1]
    order = np.argsort(sums, kind="stable")
    entries, sums = book[order], sums[order].astype(np.float64)
    own = parts.sum(axis=1).astype(np.float64)
    choice, best = np.full(len(parts), len(book)), np.full(len(parts), _FAR)
    above = np.searchsorted(sums, own)
    below, rows = above - 1, np.arange(len(parts))
    edges = np.concatenate([[-np.inf], sums, [np.inf]])
    while len(rows):
        up, down = edges[above[rows] + 1] - own[rows], own[rows] - edges[below[rows] + 1]
        gap = np.minimum(up, down)
        # The bound is a float: a hair of slack keeps its rounding from ending a search too early.
        going = np.isfinite(gap) & (gap * gap <= width * best[rows].astype(np.float64) * (1 + 1e-9))
        rows, upwards = rows[going], (up <= down)[going]
        at = np.where(upwards, above[rows], below[rows])
        above[rows] += upwards
        below[rows] -= ~upwards
        apart = parts[rows] - entries[at]
        distance, number = np.einsum("ij,ij->i", apart, apart), order[at]
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < choice[rows]))
        best[rows[better]], choice[rows[better]] = distance[better], number[better]
    return choice, best


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number]`` are whole numbers: components times ``scale``."""

    entries: np.ndarray
    scale: int

    def split(self, vectors: pa.Array) -> np.ndarray:
        """Scaled vectors by (part, vector, position); short ones are filled up with zeros."""
        n_parts, _, width = self.entries.shape
        lengths = np.diff(vectors.offsets.to_numpy())
        filled = np.zeros((len(vectors), n_parts * width), np.int64)
        scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * self.scale)
        filled[np.arange(filled.shape[1]) < lengths[:, None]] = np.clip(scaled, -LARGEST, LARGEST)
        return filled.reshape(len(vectors), n_parts, width).transpose(1, 0, 2)

    def assign(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part: the scaled vectors' parts, their nearest entries and squared distances."""
        for parts, book in zip(self.split(vectors), self.entries):
            parts = np.ascontiguousarray(parts)
            yield parts, *nearest_entries(parts, book)

    def restore(self, code: Column) -> Column:
        """The vector that a code stands for."""
        books = F.array(*[F.array(*[F.array(*map(F.lit, e)) for e in book]) for book in self.entries.tolist()])
        return F.transform(F.flatten(F.zip_with(books, code, lambda book, i: F.get(book, i))), lambda x: x / float(self.scale))


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & finite)


def fit_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    n_parts: int = 8, n_entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> Codebooks:
    """Codebooks for the parts of ``vectors``, starting from the vectors of the smallest ids.

    Each round sends every part to its nearest entry and moves each entry to
    the mean of its parts, rounded down; an entry without parts stays.  A
    round reads the vectors once, and only its sums (``n_entries`` times the
    vector's length) reach the driver.  The longest vector sets the width.
    """
    rows = usable_vectors(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    first = [r.vector for r in rows.orderBy("id", "vector").limit(n_entries).collect()]
    width = -(-longest // n_parts)
    books = Codebooks(np.zeros((n_parts, len(first), width), np.int64), scale)
    books = Codebooks(books.split(pa.array(first, pa.list_(pa.float64()))), scale)
    if not first or not width:
        return books
    shape = (n_parts, len(first), width + 1)
    for _ in range(rounds):

        def add_up(frames: Iterable[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, np.int64)  # sums by position, then the number of parts
            for frame in frames:
                for part, (parts, choice, _) in enumerate(books.assign(frame.column(0))):
                    for number in np.unique(choice):
                        mine = parts[choice == number]
                        totals[part, number, :-1] += mine.sum(axis=0)
                        totals[part, number, -1] += len(mine)
            at = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], ["at", "value"])

        sums = rows.select("vector").mapInArrow(add_up, "at bigint, value bigint").groupBy("at").agg(F.sum("value").alias("value"))
        totals = np.zeros(shape, np.int64)
        for row in sums.collect():
            totals.flat[row["at"]] = row["value"]
        counts = totals[:, :, -1:]
        books = Codebooks(np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books.entries), scale)
    return books


def encode_vectors(
    vectors: DataFrame, books: Codebooks, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()
) -> DataFrame:
    """(id, the columns in ``keep``, code, error) of every usable vector.

    ``code`` has the number of the nearest entry for each part, and ``error``
    the squared distance to the entries, in scaled units.  Vectors that are
    null or hold a null, NaN or infinity have no row; an empty vector counts
    as zeros.  Repeated ids are encoded one by one.
    """
    rows = usable_vectors(vectors, vector_col).select(F.col(vector_col), F.col(id_col), *[F.col(c) for c in keep])

    def run(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            found = [(choice, distance) for _, choice, distance in books.assign(frame.column(0))]
            codes = np.stack([choice for choice, _ in found], axis=1).astype(np.int32)
            starts = pa.array(np.arange(len(frame) + 1, dtype=np.int32) * codes.shape[1])
            lists = pa.ListArray.from_arrays(starts, pa.array(codes.ravel()))
            error = pa.array(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays([*frame.columns[1:], lists, error], [*frame.schema.names[1:], "code", "error"])

    kept = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[1:])
    return rows.mapInArrow(run, f"{kept}, code array<int>, error bigint")
