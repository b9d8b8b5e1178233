"""Exact Jaccard join of documents by their word n-grams.

Two sets that are alike differ in few n-grams.  Cut all n-grams by hash into
more segments than that, and some segments of the two sets are equal.  The
number of segments depends on the size, so sets are joined by size band, each
with its own band and the one below.  Each set is looked up by as few and as
rare segments as still find every partner, and what meets is verified on the
whole sets.

Sets that merely share a passage meet as well.  An n-gram that no other set
has can't be common to any pair, so counting these n-grams rules most such
sets out before any pair is made.

Large groups of copies aren't expanded into pairs.  Equal sets are joined
once.  Then every set is compared with one of those that it shares
segments with, and only pairs that this leaves in different groups are
verified one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.llm.components import connected_components
from orrery.llm.text_batches import SPACED_WORD, TextBatch, gives_memory_back, map_texts, mix, ragged_ranges, run_hashes, text_batches, word_hashes
from orrery.session import materialize, materialize_only

WORDS = 5
# Similarity as a fraction: 100 * common >= 75 * union.
SIMILAR = (3, 4)
BROADCAST_IDS = 500_000
ENTRY_BYTES = 1 << 19  # text whose segments leave a task together; a worker needs a hundred times as much memory
# 64-bit words of a set's parity bits: several times as many bits as the n-grams in which similar sets of a usual size differ.
PARITY = [f"parity{i}" for i in range(32)]


def shingle_sets(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts, in order within each, and how many come before each text.

    A text of fewer words has its whole word sequence as its only n-gram.
    """
    words, firsts = word_hashes(batch, SPACED_WORD)
    runs, n_words = run_hashes(words, WORDS), np.diff(firsts)
    counts = np.maximum(n_words - WORDS + 1, 0)
    values = runs[np.repeat(firsts[:-1], counts) + ragged_ranges(counts)]
    of = np.repeat(np.arange(len(batch)), counts)
    short = np.flatnonzero((n_words > 0) & (n_words < WORDS))
    if len(short):
        whole = [run_hashes(words[firsts[i] : firsts[i + 1]], n_words[i])[0] for i in short]
        values, of = np.append(values, np.array(whole, np.uint64)), np.append(of, short)
    order = np.lexsort((values, of))
    values, of = values[order], of[order]
    fresh = np.ones(len(of), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    return values[fresh], np.searchsorted(of[fresh], np.arange(len(batch) + 1))


def band_segments() -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each band, and its number of segments.

    Sizes within a band differ by a third at most, so a set's partners lie in
    its own band and the next.  Partners of a set of size s differ in s/3
    n-grams at most.  Small bands get so many segments that n-grams seldom
    share one; large ones as few as leave clearly more than s/3 segments with
    an n-gram, which costs the fewest entries.
    """
    starts, segments = [1], []
    while starts[-1] < 1 << 40:
        start = starts[-1]
        stop = max(start + 1, -(-start * SIMILAR[1] // SIMILAR[0]))
        starts.append(stop)
        segments.append(stop * 8 if stop <= 16 else stop if stop <= 128 else stop // 2)
    return np.array(starts[:-1]), np.array(segments)


def segment_entries(values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every segment with n-grams, in both bands of a set: its text, hash, and twice the set's number of them in that band, plus 1 in the band below."""
    starts, segments = band_segments()
    sizes = np.diff(firsts)
    of = np.repeat(np.arange(len(sizes)), sizes)
    band = np.searchsorted(starts, sizes, side="right") - 1
    sums = np.append(np.uint64(0), np.cumsum(mix(values.copy())))
    out = []
    for scheme in (band, band - 1):
        use = scheme[of] >= 0
        at, own = np.flatnonzero(use), of[use]
        # N-grams are in order, so those of a segment stand side by side.
        part = ((values[use] >> np.uint64(24)) * segments[scheme[own]].astype(np.uint64) >> np.uint64(40)).astype(np.int64) if len(at) else np.zeros(0, np.int64)
        begin = np.ones(len(at), dtype=bool)
        begin[1:] = (part[1:] != part[:-1]) | (own[1:] != own[:-1])
        heads = np.flatnonzero(begin)
        stops = np.append(heads[1:], len(at))
        content = sums[at[stops - 1] + 1] - sums[at[heads]] if len(heads) else np.zeros(0, np.uint64)
        label = (part[heads] * 256 + scheme[own[heads]]).astype(np.uint64)
        filled = np.bincount(own[heads], minlength=len(sizes))
        of_set = own[heads]
        out.append((of_set, mix(content ^ mix(label + np.uint64(1))), 2 * filled[of_set] + (scheme is not band)))
    return tuple(np.concatenate(x) for x in zip(*out))


def parity_bits(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Of every set, a row of 64-bit words: whether an odd number of its n-grams fall on each bit.

    Two sets have at least as many n-grams in only one of them as they have different bits.
    """
    width, n = 64 * len(PARITY), len(firsts) - 1
    slots = np.repeat(np.arange(n) * width, np.diff(firsts)) + (mix(values.copy()) % np.uint64(width)).astype(np.int64)
    bits = np.zeros(n * len(PARITY), np.uint64)
    np.bitwise_xor.at(bits, slots >> 6, np.uint64(1) << (slots & 63).astype(np.uint64))
    return bits.view(np.int64).reshape(n, len(PARITY))


@gives_memory_back
def _summaries(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(frames):
        values, firsts = shingle_sets(batch)
        sums = [np.append(np.uint64(0), np.cumsum(mix(values ^ np.uint64(salt)))) for salt in (1, 2)]
        a, b = ((s[firsts[1:]] - s[firsts[:-1]]).view(np.int64) for s in sums)
        yield pa.RecordBatch.from_arrays([batch.ids, pa.array(np.diff(firsts)), pa.array(a), pa.array(b)], ["id", "n", "h1", "h2"])


@gives_memory_back
def _parities(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(frames):
        yield pa.RecordBatch.from_arrays([batch.ids, *map(pa.array, parity_bits(*shingle_sets(batch)).T)], ["id", *PARITY])


def _entries(buckets: int):
    """Segments of each batch of texts by bucket, packed: low hash bits, text ids and filled segments."""

    @gives_memory_back
    def run(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(frames, ENTRY_BYTES):
            values, firsts = shingle_sets(batch)
            of, hashes, filled = segment_entries(values, firsts)
            if not len(of):
                continue
            bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            bucket, low = bucket[order], hashes[order].astype(np.uint32)
            ids, filled = batch.ids.to_numpy()[of[order]], filled[order].astype(np.int32)
            heads = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
            pack = lambda x: pa.array([x[i:j].tobytes() for i, j in zip(heads, heads[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[heads[:-1]].astype(np.int32)), pack(low), pack(ids), pack(filled)], ["bucket", "low", "ids", "filled"]
            )

    return run


def _shared(table: pa.Table) -> pa.Table:
    """The entries of a bucket whose segment more than one set has."""
    low, ids, filled = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("low", np.uint32), ("ids", np.int64), ("filled", np.int32)))
    order = np.argsort(low, kind="stable")
    low = low[order]
    again = np.append(False, low[1:] == low[:-1])
    again[:-1] |= again[1:]
    kept = order[again]
    segment = table.column("bucket")[0].as_py() * (1 << 32) + low[again].astype(np.int64)
    return pa.table({"segment": segment, "id": ids[kept], "filled": filled[kept]})


def _rarest(shared: DataFrame) -> DataFrame:
    """(segment, id, n, reach, below): the segments by which each set has to be found, the rarest it has.

    A partner of a set of size n differs in n/3 n-grams at most, and each
    spoils one segment at most.  So of any n/3 + 1 segments one is common, and
    if all sets choose their rarest, the rarest common one is chosen by both.
    Segments that no other set has come first.  A set that shares only a
    passage with others has enough of these and needs no others.
    ``reach`` sums how many sets have each of the set's segments; ``below`` marks those of the band below the set's own.
    """
    sizes = materialize(shared.groupBy("segment").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "segment-sizes")
    of_set = Window.partitionBy("id", "filled")
    alone = F.floor(F.col("filled") / 2) - F.count(F.lit(1)).over(of_set)
    place = F.row_number().over(of_set.orderBy("sets", "segment"))
    ranked = shared.join(sizes, "segment").withColumn("alone", alone).withColumn("place", place).withColumn("reach", F.sum("sets").over(of_set))
    return ranked.where(F.col("alone") + F.col("place") <= F.floor(F.col("n") / 3) + 1).select("segment", "id", "n", "reach", (F.col("filled") % 2 == 1).alias("below"))


def _of_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with these ids, which are broadcast if they are few."""
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id")


def _with_partners(chosen: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows of ``chosen`` whose set can be similar to another there, with ``common``: how many of its n-grams others there have."""

    @gives_memory_back
    def grams(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(frames):
            values, firsts = shingle_sets(batch)
            of = np.repeat(np.arange(len(batch)), np.diff(firsts))
            yield pa.RecordBatch.from_arrays([batch.ids.take(pa.array(of)), pa.array(values.view(np.int64))], ["id", "gram"])

    ids = materialize(chosen.select("id").distinct(), "chosen-ids")
    by_gram = map_texts(_of_texts(texts, ids), grams, "id bigint, gram bigint").groupBy("gram").agg(F.count(F.lit(1)).alias("sets"), F.min("id").alias("id"))
    own = by_gram.where("sets = 1").groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    common = F.col("n") - F.coalesce("own", F.lit(0))
    return chosen.join(materialize(own, "own-grams"), "id", "left").withColumn("common", common).drop("own").where(F.col("common") * SIMILAR[1] >= F.col("n") * SIMILAR[0])


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar."""
    pairs = materialize(pairs, "pairs")
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")

    @gives_memory_back
    def sets(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(frames):
            values, firsts = shingle_sets(batch)
            packed = [values[i:j].tobytes() for i, j in zip(firsts, firsts[1:])]
            yield pa.RecordBatch.from_arrays([batch.ids, pa.array(packed, pa.binary())], ["id", "grams"])

    @gives_memory_back
    def check(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            similar = []
            for x, y in zip(frame.column(2), frame.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(x) + len(y) - len(np.union1d(x, y))
                similar.append(SIMILAR[1] * common >= SIMILAR[0] * (len(x) + len(y) - common))
            yield frame.filter(pa.array(similar, pa.bool_())).select([0, 1])

    grams = materialize(map_texts(_of_texts(texts, ids), sets, "id bigint, grams binary"), "pair-sets")
    both = pairs.join(grams.toDF("a", "x"), "a").join(grams.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return materialize(map_texts(both, check, "a bigint, b bigint"), "similar")


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id): documents joined by links of Jaccard similarity 0.75 or more.

    A document's set holds its distinct 5-word n-grams, letters A-Z as a-z; one
    with fewer words has its whole sequence; a null, empty or blank text has an
    empty set and links with nothing.  ``component_id`` is the smallest id that
    links reach.  Ids are numbers without repeats; other columns are not looked at.
    """
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return materialize_only(lambda: _grouped(texts), "similar-documents").withColumnRenamed("id", id_col)


def _grouped(texts: DataFrame) -> DataFrame:
    """(id, n_shingles, component_id) of texts (id bigint, text)."""
    sets = materialize(map_texts(texts, _summaries, "id bigint, n bigint, h1 bigint, h2 bigint"), "sets")
    firsts = materialize(sets.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("id").alias("first")), "set-firsts")
    members = materialize(sets.join(firsts, ["n", "h1", "h2"], "left").select("id", "n", F.coalesce("first", "id").alias("first")), "set-members")
    total = sets.agg(F.sum("n")).first()[0] or 0
    buckets = 1 + total // 500_000
    entries = map_texts(texts.where("id is not null"), _entries(buckets), "bucket int, low binary, ids binary, filled binary")
    shared = entries.groupBy("bucket").applyInArrow(_shared, "segment bigint, id bigint, filled int")
    shared = materialize(shared, "shared-segments").join(members.where("id = first").select("id", "n"), "id")
    chosen = materialize(_rarest(materialize(shared, "segments")), "chosen-segments")
    chosen = materialize(_with_partners(chosen, texts), "open-sets")

    # First every set meets the one of widest reach that it shares segments with: of edited copies, the original.
    hubs = materialize(chosen.groupBy("segment").agg(F.max_by("id", F.struct("reach", -F.col("id"))).alias("hub")), "segment-hubs")
    meetings = chosen.join(hubs, "segment").where("hub <> id").groupBy("id", "hub").agg(F.count(F.lit(1)).alias("shared"))
    links = _verified(meetings.groupBy("id").agg(F.max_by("hub", F.struct("shared", -F.col("hub"))).alias("hub")).select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct(), texts)
    groups = materialize(connected_components(links).toDF("id", "group"), "groups")

    # What is left to compare are pairs of different groups that can still be similar by their counts and parity bits.
    grouped = materialize(chosen.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id")), "grouped-segments")
    mixed = materialize(grouped.groupBy("segment").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("segment"), "mixed-segments")
    left = materialize(grouped.join(mixed, "segment").drop("reach"), "mixed-sets")
    parities = map_texts(_of_texts(texts, materialize(left.select("id").distinct(), "mixed-ids")), _parities, "id bigint" + "".join(f", {c} bigint" for c in PARITY))
    left = materialize(left.join(materialize(parities, "parities"), "id"), "open-segments")
    a, b = left.alias("a"), left.alias("b")
    both_sizes = F.col("a.n") + F.col("b.n")
    enough_common = F.least("a.common", "b.common") * sum(SIMILAR) >= both_sizes * SIMILAR[0]
    different = sum(F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in PARITY)
    few_different = different * sum(SIMILAR) <= both_sizes * (SIMILAR[1] - SIMILAR[0])
    # Sets of one band meet in that band; only sets of neighbouring bands need the lower one.
    same_segment = (F.col("a.segment") == F.col("b.segment")) & ~(F.col("a.below") & F.col("b.below"))
    pairs = a.join(b, same_segment & F.expr("a.id < b.id and a.group <> b.group") & enough_common & few_different)
    pairs = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    more = _verified(pairs, texts)
    if more.take(1):
        groups = materialize(connected_components(links.union(more)).toDF("id", "group"), "groups")
    return members.join(groups.toDF("first", "group"), "first", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("group", "first").alias("component_id")
    )
