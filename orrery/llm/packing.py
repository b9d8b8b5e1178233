"""Pack tokenized documents into training sequences of one length with little padding.

Documents longer than a sequence are cut into full sequences and a rest.  What
is to be packed is then known by its lengths alone: how many pieces have which
length.  The plan is made on this histogram, longest pieces first, each into
the packs that hold least so far.  It consists of patterns (these lengths side by
side, so many times over), and its size depends on the sequence length, not
on the corpus.  A piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orrery.session import materialize

SEQUENCE = 4096
END_ID = 2
REMEMBERED_BYTES = 200 << 20  # what a worker remembers of words seen before it starts afresh
BLOCK = 1 << 20  # characters encoded at a time
RANKED = 50_000  # pieces of one length that a task ranks


# A word of Latin letters and the signs after it.  Left out are the apostrophe, which could belong
# to both, and the one letter (dotted capital I) that becomes two characters in lower case.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
BYTE_LETTERS = ByteLevel(add_prefix_space=False, use_regex=False)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of texts by a vocabulary of words in lower case.

    Such a vocabulary drops white space and parts letters from signs, so
    words are encoded separately, and those seen before are looked up.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {"": b""}
        self.held = 0

    def _learn(self, words: list[str]) -> None:
        known, others = self.known, []
        for word in words:
            plain = PLAIN_WORD.fullmatch(word)
            if plain:
                letters, signs = plain[1].lower(), plain[2]
                ids = known.get(letters) or self._keep(letters, self._merge(letters))
                if word != letters:
                    self._keep(word, ids + (known[signs] if signs in known else self._keep(signs, self._merge(signs))))
            else:
                others.append(word)
        if others:
            self._learn_any(others)

    def _merge(self, word: str) -> bytes:
        if not word.isascii():
            word = BYTE_LETTERS.pre_tokenize_str(word)[0][0]
        return pack_ids([token.id for token in self.tokenizer.model.tokenize(word)])

    def _keep(self, word: str, ids: bytes) -> bytes:
        self.known[word] = ids
        self.held += 250 + len(word) + len(ids)
        return ids

    def _learn_any(self, words: list[str]) -> None:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        bounds = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1))
        for word, start, stop in zip(words, bounds[:-1].tolist(), bounds[1:].tolist()):
            self._keep(word, ids[start:stop].tobytes())

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        out, at = [], 0
        while at < len(text):
            stop = text.find(" ", at + BLOCK)
            words = text[at : stop if stop >= 0 else len(text)].replace("\n", " ").split(" ")
            at = stop + 1 if stop >= 0 else len(text)
            if self.held > REMEMBERED_BYTES:
                self.known, self.held = {"": b""}, 0
            fresh = list(set(words).difference(self.known))
            if fresh:
                self._learn(fresh)
            out += map(self.known.__getitem__, words)
        return b"".join(out)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def token_pieces(
    documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE, end_id: int = END_ID
) -> DataFrame:
    """(id, start, length, doc_tokens, ids): the tokens of each document in pieces of at most ``size``.

    ``vocabulary`` is the content of a tokenizer file.  Every document ends with ``end_id``, so a null or
    empty text is one piece of one token.  ``ids`` are little-endian unsigned
    32-bit integers.  Other columns are not looked at.
    """
    end = pack_ids([end_id])

    def run(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary).encode
        for frame in frames:
            for first in range(0, len(frame), 64):
                rows = frame.slice(first, 64)
                which, starts, totals, pieces = [], [], [], []
                for row, text in enumerate(rows.column(1)):
                    ids = encode(text.as_py() or "") + end
                    for start in range(0, len(ids), 4 * size):
                        which.append(row)
                        starts.append(start // 4)
                        totals.append(len(ids) // 4)
                        pieces.append(ids[start : start + 4 * size])
                lengths = pa.array([len(p) // 4 for p in pieces], pa.int64())
                columns = [rows.column(0).take(pa.array(which)), pa.array(starts, pa.int64()), lengths, pa.array(totals, pa.int64()), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "start", "length", "doc_tokens", "ids"])

    rows = documents.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, start bigint, length bigint, doc_tokens bigint, ids binary")


def plan_packs(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns that hold ``counts[length]`` pieces of each length: (how many packs, [(length, times), ...]).

    Shortest pack first: the longest pieces left go into the packs with most
    room, and into new packs when no pack has room for them.
    """
    packs: list[tuple[int, int, int, list]] = []  # (-room, order of making, how many, content)
    made = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if packs and -packs[0][0] >= length:
                room, _, n, content = heapq.heappop(packs)
                room = -room
            else:
                room, n, content = size, -(-left // (size // length)), []
            times = min(room // length, max(1, left // n))
            filled = min(n, left // times)
            left -= filled * times
            for some, less, more in ((filled, times * length, [(length, times)]), (n - filled, 0, [])):
                if some:
                    made += 1
                    heapq.heappush(packs, (less - room, made, some, content + more))
    return [(n, content) for _, _, n, content in sorted(packs, key=lambda p: p[1]) if content]


def pack(pieces: DataFrame, order: tuple[str, ...] = ("doc_id", "start"), size: int = SEQUENCE) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: where each piece lies.

    ``length`` is 1 to ``size``.  Pieces of one length take their places in
    the order of a hash of ``order``, so the same pieces are packed alike on
    any partitioning.  A length that very many pieces share is ranked in many tasks.
    """
    pieces = materialize(pieces, "packing-pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places, used, taken = [], 0, dict.fromkeys(counts, 0)
    for n, content in plan_packs(counts, size):
        offset = 0
        for length, times in content:
            places.append((length, taken[length], n, used, offset))
            taken[length] += n * times
            offset += length * times
        used += n
    length, first, n, sequence, offset = np.array(sorted(places), np.int64).reshape(-1, 5).T
    keys = (length << 44) + first

    spark = pieces.sparkSession
    shares = spark.createDataFrame([(k, -(-v // RANKED)) for k, v in counts.items()], "length bigint, shares bigint")
    shared = pieces.join(F.broadcast(shares), "length").withColumn("share", F.pmod(F.xxhash64(*order), F.col("shares")))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shared.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
    firsts = firsts.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy(*order)) - 1
    ranked = shared.withColumn("rank", within).join(firsts, ["length", "share"]).withColumn("rank", F.col("rank") + F.col("first"))
    ranked = ranked.select("rank", *pieces.columns)
    at = ranked.columns.index("length")

    def place(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            rank, mine = frame.column(0).to_numpy(), frame.column(at).to_numpy()
            i = np.searchsorted(keys, (mine << 44) + rank, side="right") - 1
            turn, which = np.divmod(rank - first[i], n[i])
            found = [pa.array(sequence[i] + which), pa.array(offset[i] + turn * mine)]
            yield pa.RecordBatch.from_arrays([*frame.columns[1:], *found], [*frame.schema.names[1:], "sequence_id", "offset"])

    schema = StructType(list(pieces.schema)).add("sequence_id", LongType()).add("offset", LongType())
    return ranked.mapInArrow(place, schema)


def join_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the tokens of each sequence, without padding, from pieces that carry ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
