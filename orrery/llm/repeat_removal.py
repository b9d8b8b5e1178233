"""Remove every passage that occurs more than once in a corpus, by prefix doubling.

A string of 2h bytes is named by the names of its halves, so names double in
length from single bytes to whole passages, and only what repeats at one
length can repeat at the next.  Within a text the names are computed for all
positions at once; across texts Spark groups equal names and drops the unique.

Not every position crosses the network.  The passages of ``length`` bytes that
begin at neighbouring positions mostly have the same smallest half-length name,
their *anchor*.  Equal passages have equal anchors, so it is enough to group
anchors; where the stretches around equal anchors are equal too, all
passages there repeat.  Only where they differ are names doubled once more and
grouped position by position.

Passages are counted in bytes, and on request in words too.  Names then begin
with single words, whatever white space stands between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.llm.text_batches import SPACED_WORD, SYMBOLS, TextBatch, gives_memory_back, map_texts, mix, text_batches, word_hashes, word_spans
from orrery.session import materialize, materialize_only

LENGTH = 400
# Passages of so many words count as repeated too where words are asked for, also those of fewer than LENGTH bytes.
WORDS = 51
# Sets of ids up to this size are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_IDS = 500_000


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def byte_names(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """The name of every byte, and how many come before each text."""
    return SYMBOLS[batch.data], batch.bounds


def word_names(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """The name of every word, and how many come before each text."""
    return word_hashes(batch, SPACED_WORD, any_case=False)


def string_names(names: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name of the string of ``length`` bytes or words at every position where one fits, from their own names."""
    h = 1
    while 2 * h <= length:
        names, h = _pair(names[: len(names) - h], names[h:]), 2 * h
    if h < length:
        names = _pair(names[: len(names) - (length - h)], names[length - h :])
    return names


def _smallest(names: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest of each ``width`` names in a row, the first one if several are equal."""
    at, least, w = np.arange(len(names), dtype=np.int32), names, 1
    while w < width:
        step = min(w, width - w)
        n = len(least) - step
        later = least[step:] < least[:n]
        at, least, w = np.where(later, at[step:], at[:n]), np.where(later, least[step:], least[:n]), w + step
    return at


def _anchors(single: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring passages with one anchor: text, first and last passage, anchor's name, stretch's name."""
    if len(single) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    half = length // 2
    names = string_names(single, half)
    whole = _pair(names[: len(names) - (length - half)], names[length - half :])
    anchor = _smallest(names, length - half + 1)
    of = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))[: len(anchor)]
    fits = np.arange(len(anchor)) + length <= bounds[1:][of]
    at = np.flatnonzero(fits)
    if not len(at):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    first = np.append(True, anchor[at[1:]] != anchor[at[:-1]])
    low, high = at[first], at[np.append(np.flatnonzero(first)[1:] - 1, len(at) - 1)]
    place = (high - low) * length + anchor[low] - low
    stretch = _pair(_pair(whole[low], whole[high]), place.astype(np.uint64))
    start = bounds[of[low]]
    return of[low], low - start, high - start, names[anchor[low]], stretch


def repeated_passages(texts: DataFrame, length: int = LENGTH, unit_names: Callable[[TextBatch], tuple[np.ndarray, np.ndarray]] = byte_names) -> DataFrame:
    """(id, low, high) for texts (id bigint, text): passages of ``length`` bytes that begin at byte low, ..., high occur elsewhere too.

    With ``word_names`` as ``unit_names``, length and positions count words.
    """

    @gives_memory_back
    def anchors(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(frames):
            of, low, high, anchor, stretch = _anchors(*unit_names(batch), length)
            yield pa.RecordBatch.from_arrays(
                [batch.ids.take(pa.array(of)), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64))],
                ["id", "low", "high", "anchor", "stretch"],
            )

    found = materialize(map_texts(texts, anchors, "id bigint, low int, high int, anchor bigint, stretch bigint"), "anchors")
    kinds = materialize(
        found.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "low", "high")).alias("one")), "stretches"
    )
    repeated = materialize(kinds.where("times > 1").select("anchor", "stretch"), "repeated-stretches")
    settled = found.join(repeated, ["anchor", "stretch"]).select("id", "low", "high")

    differing = materialize(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor"), "differing-anchors")
    unsettled = kinds.join(differing, "anchor").groupBy("one.id").agg(
        F.collect_list(F.struct(F.col("one.low").alias("low"), F.col("one.high").alias("high"), (F.col("times") == 1).alias("open"))).alias("stretches")
    )
    unsettled = materialize(unsettled, "unsettled-stretches")

    @gives_memory_back
    def passages(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for row in range(len(frame)):
                (text,) = text_batches([frame.slice(row, 1)])
                names = string_names(unit_names(text)[0], length // 2)
                names = _pair(names[: len(names) - (length - length // 2)], names[length - length // 2 :])
                parts = frame.column(2)[row].values
                low, high, open_ = (parts.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                counts = high - low + 1
                at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[at].view(np.int64)), pa.array(np.full(len(at), frame.column(0)[row].as_py())), pa.array(at.astype(np.int32)), pa.array(np.repeat(open_, counts))],
                    ["name", "id", "at", "open"],
                )

    single = materialize(map_texts(pick(texts, unsettled).join(unsettled, "id"), passages, "name bigint, id bigint, at int, open boolean"), "passages")
    again = materialize(single.groupBy("name").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("name"), "repeated-passages")
    return settled.union(single.where("open").join(again, "name").select("id", "at", "at"))


def pick(texts: DataFrame, ids: DataFrame, others: bool = False) -> DataFrame:
    """The texts whose id is in ``ids`` (or isn't, with ``others``); the texts themselves move only if there are very many ids."""
    ids = ids.select("id").distinct()
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_anti" if others else "left_semi")


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def count_repeated_words(documents: DataFrame, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_repeated_words): how many words of a text lie in passages of ``words`` words that begin anywhere else too.

    White space between the words makes no difference.  Texts without such passages have no row.
    """
    earlier = Window.partitionBy("id").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("high") + words

    def counts() -> DataFrame:
        spans = repeated_passages(_texts(documents, id_col, text_col), words, word_names)
        # Passages overlap: each adds the words after the end of those before it.
        added = F.greatest(F.lit(0), end - F.greatest("low", F.coalesce(F.max(end).over(earlier), F.lit(0))))
        return spans.select("id", added.alias("added")).groupBy("id").agg(F.sum("added").alias("n_repeated_words"))

    return materialize_only(counts, "repeated-word-counts").withColumnRenamed("id", id_col)


def remove_repeats(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", words: int | None = None) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): each text's UTF-8 bytes without those in repeated passages.

    A byte goes if it lies in a string of ``length`` bytes that begins
    anywhere else too, in the same text or another; overlapping strings count
    and every copy goes.  With ``words``, so do passages of that many words that
    occur again, however few bytes they have.  ``n_spans`` counts the runs removed.  A null text is
    empty.  Ids are numbers without repeats; a null id is left out.
    """
    texts = _texts(documents, id_col, text_col)

    def all_spans() -> DataFrame:
        found = materialize_only(lambda: repeated_passages(texts, length), "repeated-bytes").withColumn("in_words", F.lit(False))
        if words:
            found = found.union(materialize_only(lambda: repeated_passages(texts, words, word_names), "repeated-words").withColumn("in_words", F.lit(True)))
        return found.groupBy("id").agg(F.collect_list(F.struct("low", "high", "in_words")).alias("spans"))

    spans = materialize_only(all_spans, "repeated-spans")

    @gives_memory_back
    def cut(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (f for f in frames if len(f)):
            out = []
            for text, spans in zip(frame.column(1), frame.column(2)):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                low, high, in_words = (spans.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                begin, end = low.copy(), high + length
                if in_words.any():
                    starts, ends, _ = word_spans(TextBatch(frame.column(0), data, np.array([0, len(data)])), SPACED_WORD)
                    begin[in_words], end[in_words] = starts[low[in_words]], ends[high[in_words] + words - 1]
                edges = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                gone = np.cumsum(edges[:-1]) > 0
                starts = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                out.append((len(data), int(gone.sum()), starts, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(frame.column(0).to_numpy()), *(pa.array(x, t) for x, t in zip(zip(*out), kinds))], names)

    kinds, names = (pa.int64(), pa.int64(), pa.int64(), pa.binary()), ["id", "n_bytes", "n_removed", "n_spans", "kept"]
    touched = map_texts(pick(texts, spans).join(spans, "id"), cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    none = F.lit(0).cast("bigint")
    whole = pick(texts, spans, others=True).select("id", F.octet_length("text").cast("bigint"), none, none, F.encode("text", "UTF-8"))
    return touched.union(whole).withColumnRenamed("id", id_col)
