"""How the wording of each source differs from that of the other sources of its language.

A single pass builds an index in memory: for each term, in how many documents
of each source it occurs and how often.  When memory is full the index leaves
as a run sorted by term.  Runs are dealt to shards by a hash of the term, where
Spark's sort merges them, and a stream over the merged order adds up the
frequencies.  Sources are then compared over the whole vocabulary: what two
of them would differ by without any term is corrected by the terms that one
of them has, and by the terms that both have.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.sizing import broadcast_if_small
from orrery.session import materialize

# Letters, and every byte of a character beyond ASCII; bytes.lower() changes A-Z alone.
TERM = re.compile(rb"[a-z\x80-\xff]+")
NO_TERM = re.compile(rb"[^a-z\x80-\xff]")
TEXT_BLOCK = 1 << 20  # bytes of a text whose terms are listed at a time
INDEXED = 400_000  # terms by source that a task holds before it writes a run
PAIRS_HELD = 1_000_000  # pairs of sources whose corrections a task holds
SCALE = 1_000_000_000  # a share of 1
MOST_TERMS = 10

_RUN = ["lang", "term", "source", "n", "n_docs"]


def _term_blocks(text: bytes) -> Iterator[list[bytes]]:
    text, at = text.lower(), 0
    while at < len(text):
        gap = NO_TERM.search(text, at + TEXT_BLOCK)
        stop = gap.start() if gap else len(text)
        yield TERM.findall(text, at, stop)
        at = stop


def _index(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of (lang, term, source, n, n_docs), each sorted by term, from rows of (lang, source, text)."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def run() -> Iterator[pa.RecordBatch]:
        parts = []
        for (lang, source), (times, docs) in counts.items():
            terms = pa.array(times.keys(), pa.binary()).cast(pa.string())
            names = [pa.array([name], pa.string()).take(pa.array(np.zeros(len(terms), np.int64))) for name in (lang, source)]
            numbers = [pa.array(times.values(), pa.int64()), pa.array([docs[t] for t in times], pa.int64())]
            parts.append(pa.table([names[0], terms, names[1], *numbers], _RUN))
        counts.clear()
        if parts:
            yield from pa.concat_tables(parts).sort_by([(name, "ascending") for name in _RUN[:3]]).to_batches(max_chunksize=50_000)

    for frame in frames:
        for first in range(0, len(frame), 64):
            rows = frame.slice(first, 64)
            for lang, source, text in zip(*(c.to_pylist() for c in rows.columns)):
                times, docs = counts[lang, source]
                seen: set[bytes] = set()
                for terms in _term_blocks(text):
                    times.update(terms)
                    seen.update(terms)
                docs.update(seen)
            if sum(len(times) for times, _ in counts.values()) > INDEXED:
                yield from run()
    yield from run()


def _firsts(table: pa.Table, names: list[str]) -> np.ndarray:
    """The rows of a sorted table where one of the columns differs from the row before."""
    fresh = np.ones(len(table), dtype=bool)
    if len(table) > 1:
        changed = [pc.not_equal(table[n].slice(1), table[n].slice(0, len(table) - 1)).to_numpy() for n in names]
        fresh[1:] = np.logical_or.reduce(changed)
    return np.flatnonzero(fresh)


def _merge(frames: Iterable[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """One row per term that enough documents have, from the rows of all runs in the order (lang, term, source)."""
    rest = None
    for frame in _and_none(frames):
        last = frame is None
        tables = [t for t in (rest, None if last else pa.Table.from_batches([frame])) if t is not None]
        if not tables:
            continue
        table = pa.concat_tables(tables).combine_chunks()
        if not len(table):
            continue
        starts = _firsts(table, _RUN[:3])
        sums = [pa.array(np.add.reduceat(table[n].to_numpy(), starts)) for n in _RUN[3:]]
        table = pa.table([*[table[n].take(pa.array(starts)) for n in _RUN[:3]], *sums], _RUN)
        terms = _firsts(table, _RUN[:2])
        ready = len(table) if last else int(terms[-1])
        rest = table.slice(ready)  # more of the last term may follow
        terms = terms[terms < ready]
        if not len(terms):
            continue
        n, n_docs = (np.add.reduceat(table[c].to_numpy()[:ready], terms) for c in _RUN[3:])
        kept = pa.array(np.flatnonzero(n_docs >= least_docs))
        postings = pa.StructArray.from_arrays([table["source"].slice(0, ready).combine_chunks(), table["n"].slice(0, ready).combine_chunks()], ["source", "n"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(terms, ready).astype(np.int32)), postings)
        heads = [table[c].combine_chunks().take(pa.array(terms)) for c in _RUN[:2]]
        yield pa.RecordBatch.from_arrays([a.take(kept) for a in (*heads, pa.array(n), lists)], ["lang", "term", "n", "postings"])


def _and_none(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from frames
    yield None


def term_frequencies(documents: DataFrame, least_docs: int = 10, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, term, n, postings): the terms that at least ``least_docs`` documents of a language have.

    ``postings`` holds how often each source has the term; ``n`` is their sum.  Nulls count as empty strings.
    """
    rows = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"))],
                            F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    runs = rows.mapInArrow(_index, "lang string, term string, source string, n bigint, n_docs bigint")
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return shards.mapInArrow(
        lambda frames: _merge(frames, least_docs), "lang string, term string, n bigint, postings array<struct<source:string,n:bigint>>"
    )


def _share(n: Column, base: Column) -> Column:
    """A term's smoothed share of all terms, in billionths."""
    return 1 + F.call_function("div", (n + 2).cast("decimal(20,0)") * SCALE, base.cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_corrections(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, value) by pair of groups: what the terms that both have add to the corrections for one group's terms.

    Rows hold a term's ``shares``: the groups that have it with their share and
    the share of a term that they lack.  All terms of a batch are handled at
    once, neighbours in the lists first, then those two apart, and so on.
    """
    held: Counter = Counter()

    def pairs() -> pa.RecordBatch:
        a, b = zip(*held) if held else ((), ())
        out = pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(held.values(), pa.int64())], ["a", "b", "value"])
        held.clear()
        return out

    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for frame in frames:
        lists = frame.column(0)
        group, share, lacking = (c.to_numpy() for c in lists.flatten().flatten())
        sizes = np.diff(lists.offsets.to_numpy())
        stop = np.repeat(np.cumsum(sizes), sizes)
        names, group = np.unique(group, return_inverse=True)
        for apart in range(1, int(sizes.max(initial=0))):
            a = np.flatnonzero(np.arange(len(stop)) + apart < stop)
            b = a + apart
            value = distance(share[a], share[b]) + distance(lacking[a], lacking[b]) - distance(share[a], lacking[b]) - distance(lacking[a], share[b])
            pair, at = np.unique(group[a] * len(names) + group[b], return_inverse=True)
            sums = np.zeros(len(pair), np.int64)
            np.add.at(sums, at, value)
            held.update(dict(zip(zip(names[pair // len(names)].tolist(), names[pair % len(names)].tolist()), sums.tolist())))
            if len(held) > PAIRS_HELD:
                yield pairs()
    yield pairs()


def source_divergence(
    documents: DataFrame, least_docs: int = 10, most_terms: int = MOST_TERMS, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources of the language by their distance
    from this one over the whole vocabulary; part ``term`` ranks the terms
    that the source uses more than its language does, down to
    ``most_terms``.  Shares are smoothed whole billionths, so the values are exact.
    Null languages, sources and texts count as empty strings.  A language
    without vocabulary has distances of 0.  The result has a row for each
    pair of sources of a language, so it suits sources by the thousand, not a source per page.
    """
    names = [F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"))]
    terms = materialize(term_frequencies(documents, least_docs, lang_col, source_col, text_col), "divergence-terms")
    postings = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("postings").alias("posting")).select("lang", "term", "lang_n", "posting.*")
    sizes = postings.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    vocabulary = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("n").alias("lang_size"))
    groups = documents.select(*names).distinct().join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left").na.fill(0)
    base = lambda size: F.nullif(F.col(size) + 2 * F.col("n_terms"), F.lit(0))
    groups = materialize(groups.select(
        "lang", "source", "n_terms", F.monotonically_increasing_id().alias("id"), base("size").alias("base"), base("lang_size").alias("lang_base"),
        F.coalesce(_share(F.lit(0), base("size")), F.lit(1)).alias("lacking"),
    ), "divergence-groups")

    shares = postings.join(broadcast_if_small(groups), ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("base")))
    usual = _share(F.col("lang_n"), F.col("lang_base"))
    marked = shares.where(F.col("share") > usual).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("share"), usual).alias("value"))

    # Each pair in both directions: nothing but lacking terms, then the terms of one side, then those of both.
    other = groups.select("lang", F.col("id").alias("b"), F.col("lacking").alias("b_lacking"))
    pairs = groups.select("lang", F.col("id").alias("a"), "lacking", "n_terms").join(other, "lang").where("a <> b")
    without = _distance(F.col("lacking"), F.col("b_lacking"))
    alike = shares.groupBy("lang", F.col("id").alias("a"), "share", "lacking").agg(F.count(F.lit(1)).alias("times"))
    one_side = alike.join(other, "lang").where("a <> b").select("a", "b", (F.col("times") * (_distance(F.col("share"), F.col("b_lacking")) - without)).alias("value"))
    together = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("id", "share", "lacking"))).alias("shares"))
    both = together.select("shares").mapInArrow(_pair_corrections, "a bigint, b bigint, value bigint")
    corrections = one_side.unionAll(both).groupBy("a", "b").agg(F.sum("value").alias("value"))
    corrections = corrections.unionAll(corrections.select("b", "a", "value"))
    apart = pairs.select("a", "b", (F.col("n_terms") * without).alias("value")).unionAll(corrections).groupBy("a", "b").agg(F.sum("value").alias("value"))
    named = groups.select("id", "lang", "source")
    apart = apart.join(named.withColumnRenamed("id", "a"), "a").join(named.select(F.col("id").alias("b"), F.col("source").alias("item")), "b")
    apart = apart.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return apart.withColumn("rank", rank).unionAll(marked.withColumn("rank", rank).where(F.col("rank") <= most_terms))
