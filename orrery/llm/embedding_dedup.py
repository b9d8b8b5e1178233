"""Near-duplicate embeddings: cells by spherical k-means, blocked cosine products within cells.

A vector is at home in the cell of its nearest centre.  Two near vectors can
fall on both sides of a border, so a vector also visits every cell with a
smaller number that a linked vector could be at home in.  A cell compares the
vectors at home with each other and with the visitors, so each pair meets at
most once.  Exact copies are compared once and counted with their number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.components import connected_components
from orrery.session import materialize

SAMPLE = 20_000  # vectors that the centres are fitted on
CELL = 2_000  # vectors of one label that a cell should hold
MOST_CELLS = 2_000  # with more vectors, cells grow and are compared in more blocks
BLOCK = 2_000  # vectors that a task compares with as many


def _matrix(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _centres(vectors: DataFrame, width: int, n: int, k: int, seed: int) -> np.ndarray:
    if k < 2:
        return np.zeros((1, width))
    # By a hash of the content: the same vectors give the same centres however they are partitioned.
    sample = vectors.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_003)) < F.lit(int(1_000_003 * min(1.0, SAMPLE / n))))
    sample = sample.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("features")).orderBy(F.xxhash64("embedding")).persist()
    try:
        if sample.count() <= k:
            return np.zeros((1, width))
        model = KMeans(k=k, distanceMeasure="cosine", initMode="random", maxIter=4, seed=seed).fit(sample)
        centres = np.array(model.clusterCenters())
        return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)
    finally:
        sample.unpersist()


def _compare(x: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links by vector between the rows ``left`` and ``right``, which are the same or have none in common, and the first row that links reach."""
    near = x[left] @ x[right].T >= least
    near &= left[:, None] != right[None, :]
    counts, label = np.zeros(len(x), np.int64), np.arange(len(x))
    counts[right] = copies[left] @ near
    counts[left] = near @ copies[right]
    rows, columns = near.any(axis=1), near.any(axis=0)
    near, left, right = near[rows][:, columns], left[rows], right[columns]
    while True:
        best = label.copy()
        best[left] = np.minimum(best[left], np.where(near, label[right][None, :], len(x)).min(axis=1, initial=len(x)))
        best[right] = np.minimum(best[right], np.where(near, label[left][:, None], len(x)).min(axis=0, initial=len(x)))
        best = best[best]
        if (best == label).all():
            return counts, label
        label = best


def dedup_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", seed: int = 1
) -> DataFrame:
    """(id, n_links, component_id, kept): groups of vectors with equal label and cosine of ``threshold`` or more.

    ``n_links`` counts the vectors linked directly, ``component_id`` is the
    smallest id that links reach, and the vector with that id is kept.
    Vectors with a null label, and those that are null, empty, zero or hold a null or
    non-finite number link with nothing.  Vectors of different lengths don't
    link.  Ids are numbers without repeats.

    Every pair is found: linked unit vectors are at most
    ``sqrt(2 - 2 * threshold)`` apart, and a vector visits each cell whose
    border is within that distance.  Where vectors don't cluster, that is
    nearly every cell, and all pairs of a label are compared.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    valid = rows.where(F.coalesce(usable, F.lit(False)))
    groups = materialize(valid.groupBy("label", "embedding").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "vectors")
    by_label = groups.groupBy(F.size("embedding").alias("width"), "label").agg(F.count(F.lit(1)).alias("n"))
    labels = materialize(by_label.withColumn("cells", F.least(F.lit(MOST_CELLS), F.ceil(F.col("n") / CELL)).cast("int")), "label-sizes")
    cell_columns = "label string, home int, visits array<int>, first bigint, copies bigint, embedding array<double>"
    reach = max(0.0, 2 - 2 * threshold) ** 0.5
    cells = None
    sizes = sorted(tuple(r) for r in labels.groupBy("width").agg(F.sum("n"), F.max("cells")).collect())
    for width, n, most in sizes:
        own = groups.where(F.size("embedding") == width)
        centres = _centres(own, width, n, most, seed)

        def assign(frames: Iterable[pa.RecordBatch], centres=centres) -> Iterator[pa.RecordBatch]:
            apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
            number = np.arange(len(centres))[None]
            for frame in frames:
                for at in range(0, len(frame), 1_000):
                    part = frame.slice(at, 1_000)
                    x = _matrix(part.column(4))
                    # A label of few vectors goes by the first few centres.
                    score = np.where(number < part.column(1).to_numpy()[:, None], x @ centres.T, -np.inf)
                    home = score.argmax(axis=1)
                    visits = score.max(axis=1)[:, None] - score <= reach * apart[home] + 1e-9  # more than rounding errors
                    visits &= number < home[:, None]
                    ends = np.append(0, visits.sum(axis=1).cumsum())
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column(0), pa.array(home, pa.int32()),
                            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(visits)[1], pa.int32())), part.column(2), part.column(3),
                            pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * width, pa.int32()), pa.array(x.ravel())),
                        ],
                        ["label", "home", "visits", "first", "copies", "embedding"],
                    )

        part = own.join(labels.where(F.col("width") == width), "label")
        label = F.concat_ws(":", F.lit(width), F.col("label").cast("string")).alias("label")
        part = part.select(label, "cells", "first", "copies", "embedding").mapInArrow(assign, cell_columns)
        cells = part if cells is None else cells.union(part)
    found = None
    if cells is not None:
        cells = materialize(cells, "cells")
        at_home = F.col("cell") == F.col("home")
        placed = cells.withColumn("cell", F.explode(F.concat(F.array("home"), "visits")))
        # A cell of many vectors is compared as pairs of blocks, each pair a group of bounded size.
        held = placed.groupBy("label", "cell").agg(
            F.ceil(F.count_if(at_home) / BLOCK).cast("int").alias("homes"), F.ceil(F.count_if(~at_home) / BLOCK).cast("int").alias("guests")
        )
        held = materialize(held.where("homes > 0"), "cell-sizes")
        block = F.pmod(F.xxhash64("first"), F.when(at_home, F.col("homes")).otherwise(F.col("guests"))) + F.when(at_home, 0).otherwise(F.col("homes"))
        # Blocks of visitors come after those at home and don't meet each other.
        other = F.explode(F.sequence(F.lit(0), F.col("homes") - 1 + F.when(at_home, F.col("guests")).otherwise(0)))
        blocks = placed.join(held, ["label", "cell"]).withColumn("block", block.cast("int")).withColumn("other", other).select(
            "label", "cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "first", "copies", "embedding"
        )

        def compare(table: pa.Table) -> pa.Table:
            x = table.column("embedding").combine_chunks()
            x = x.flatten().to_numpy().reshape(len(x), -1)
            ids, copies, block = (table.column(c).to_numpy() for c in ("first", "copies", "block"))
            order = np.argsort(ids)
            x, ids, copies, block = x[order], ids[order], copies[order], block[order]
            left, right = (np.flatnonzero(block == table.column(c)[0].as_py()) for c in ("i", "j"))
            counts, first = _compare(x, copies, left, right, threshold)
            some = counts > 0
            return pa.table({"a": ids[some], "b": ids[first[some]], "n": counts[some]})

        found = materialize(blocks.groupBy("label", "cell", "i", "j").applyInArrow(compare, "a bigint, b bigint, n bigint"), "vector-links")
        linked = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
        components = connected_components(found.select("a", "b"))
        groups = materialize(groups.join(linked, "first", "left").join(components.withColumnRenamed("id", "first"), "first", "left"), "vector-groups")
    else:
        groups = groups.withColumn("n", F.lit(0)).withColumn("component_id", F.lit(None).cast("bigint"))
    member = valid.join(groups, ["label", "embedding"]).select(
        "id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"), F.coalesce("component_id", "first").alias("component_id")
    )
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return member.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
