"""Byte-level BPE: encode texts to token ids and ids back to bytes.

The encoder fills one table per piece of text: for every prefix, the last
token of that prefix's encoding.  A prefix's last token is the one token that
ends there and *fits* the last token of the prefix before it, which means that
the two side by side encode to themselves.  Exactly one token does.  The table
gives the whole encoding by walking back from its end, grows by appending
bytes, and after an edit is refilled only until it agrees with the old one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orrery.llm.text_batches import gives_memory_back, map_texts
from orrery.llm.vocabulary import SPLIT_PATTERN, parse_ranks

# Entries that a worker remembers before it starts afresh: pieces and token pairs seen.  Both together stay near 80 MB.
REMEMBERED = 200_000


class TokenTable:
    """A vocabulary: tokens by id, ids by token, and which pairs of tokens fit."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks), default=1)
        self.lengths = [len(token) for token in self.tokens]
        # Reports every token that ends at a byte, longest first.
        self.ending = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.ending.add_word(token.decode("latin-1"), rank)
        self.ending.make_automaton()
        self._fits: dict[int, bool] = {}
        self._made_of: dict[int, tuple[int, ...] | None] = {}

    def merge(self, data: bytes, below: int = 1 << 60) -> list[int]:
        """The definition of the encoding: join the neighbours of lowest rank until none of a rank under ``below`` is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            at = min(range(len(joined)), key=joined.__getitem__)
            if joined[at] >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose joining made ``token``; none for a single byte."""
        if token not in self._made_of:
            data = self.tokens[token]
            self._made_of[token] = tuple(self.merge(data, token)) if len(data) > 1 else None
        return self._made_of[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens side by side encode to themselves.

        Looks back through the joins that made them, latest first: at no time
        may the tokens that then met at the border have been the next to join.
        """
        pair = left << 32 | right
        known = self._fits.get(pair)
        if known is not None:
            return known
        ranks, tokens, never = self.ranks, self.tokens, 1 << 60
        a, b, a_joins, b_joins, known = left, right, never, never, True
        while True:
            here = ranks.get(tokens[a] + tokens[b], never)
            if here < a_joins and here <= b_joins and here != never:
                known = False
                break
            a_halves, b_halves = self._halves(a), self._halves(b)
            if a_halves and (not b_halves or a > b):
                a, a_joins = a_halves[1], a
            elif b_halves:
                b, b_joins = b_halves[0], b
            else:
                break
        if len(self._fits) >= REMEMBERED:
            self._fits.clear()
        self._fits[pair] = known
        return known


class PrefixTable:
    """The encoding of one piece of text that can be appended to and edited."""

    def __init__(self, tokens: TokenTable, data: bytes = b""):
        self.tokens, self.data, self.last = tokens, b"", []
        self.append(data)

    def _fill(self) -> Iterator[int]:
        """Find the last token of each prefix that has none yet, and give the prefix's end."""
        fits, lengths, last = self.tokens.fits, self.tokens.lengths, self.last
        begin = max(0, len(last) + 1 - self.tokens.longest)
        done, size = len(last), len(self.data)
        if done == size:
            return
        for at, token in self.tokens.ending.iter(self.data[begin:].decode("latin-1")):
            end = begin + at + 1
            if end <= done:
                continue
            if end > done + 1:
                break
            start = end - lengths[token]
            if not start or fits(last[start - 1], token):
                last.append(token)
                done = end
                yield end
        if done < size:
            raise ValueError(f"no token ends at byte {done + 1}")

    def append(self, data: bytes) -> None:
        self.data += data
        for _ in self._fill():
            pass

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in the place of bytes ``start`` to ``stop``; returns how many prefixes were looked at again."""
        rest, begin = self.last[stop:], start + len(data)
        self.data = self.data[:start] + data + self.data[stop:]
        del self.last[start:]
        same = 0
        for end in self._fill():
            same = same + 1 if end > begin and self.last[-1] == rest[end - begin - 1] else 0
            if same == self.tokens.longest:  # a last token depends on no more than these
                self.last += rest[end - begin :]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        out, end = [], len(self.last)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.tokens.tokens[out[-1]])
        return out[::-1]


@lru_cache(maxsize=1)
def _tokens(content: bytes) -> TokenTable:
    return TokenTable(parse_ranks(content))


@lru_cache(maxsize=1)
def _remembered(content: bytes) -> dict[str, bytes]:
    return {}


def encode(documents: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens): each text's token ids as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file.  Special tokens have no meaning
    in a text.  A null or empty text has no tokens.  One row comes out per
    row that goes in, repeated ids included; other columns are not looked at.
    """

    @gives_memory_back
    def run(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known, split = _tokens(ranks), _remembered(ranks), regex.compile(SPLIT_PATTERN).findall

        def piece(text: str) -> bytes:
            found = known.get(text)
            if found is None:
                data = text.encode()
                whole = table.ranks.get(data)
                found = np.array([whole] if whole is not None else PrefixTable(table, data).ids(), "<u4").tobytes()
                if len(text) < 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[text] = found
            return found

        for frame in frames:
            for first in range(0, len(frame), 64):
                rows = frame.slice(first, 64)
                out = [b"".join(map(piece, split(text))) if text else b"" for text in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(out, pa.binary())], [id_col, "tokens"])

    rows = documents.select(id_col, text_col)
    return map_texts(rows, run, f"`{id_col}` {rows.dtypes[0][1]}, tokens binary")


def decode(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """(id, decoded): the bytes that each row's token ids stand for; null tokens stand for none."""

    @gives_memory_back
    def run(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(ranks).tokens.__getitem__
        for frame in frames:
            for first in range(0, len(frame), 64):
                rows = frame.slice(first, 64)
                out = [b"".join(map(tokens, np.frombuffer(ids or b"", "<u4").tolist())) for ids in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns[:1], pa.array(out, pa.binary()), *rows.columns[1:]], schema)

    rows = encoded.select(id_col, tokens_col)
    schema = [id_col, "decoded", tokens_col]
    return map_texts(rows, run, f"`{id_col}` {rows.dtypes[0][1]}, decoded binary, `{tokens_col}` binary")
