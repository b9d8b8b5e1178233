"""Token counts by greedy longest match, in time linear in the text.

The vocabulary becomes a trie.  Where the next byte leaves the trie, the
greedy match has settled some tokens of what was read; every node knows how
many (``popped``) and at which node the reading goes on (``failure``).  So
each byte is read once, and no piece is ever built to count it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orrery.llm.vocabulary import SPLIT_PATTERN, parse_ranks

REMEMBERED = 400_000


class PieceCounter:
    """Counts the tokens that greedy longest match cuts a byte string into.

    A byte that no token begins with counts as one token by itself.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        self.children: list[dict[int, int]] = [{}]
        token_nodes = set()
        for token in [*vocabulary, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in token:
                node = self.children[node].get(byte) or self._grow(node, byte)
            token_nodes.add(node)
        self.popped, self.failure = [0] * len(self.children), [0] * len(self.children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                queue.append(node)
                if node in token_nodes:
                    self.popped[node] = 1
                    continue
                count, at = self.popped[parent], self.failure[parent]
                while byte not in self.children[at]:
                    count, at = count + self.popped[at], self.failure[at]
                self.popped[node], self.failure[node] = count, self.children[at][byte]

    def _grow(self, node: int, byte: int) -> int:
        self.children.append({})
        self.children[node][byte] = len(self.children) - 1
        return len(self.children) - 1

    def count(self, data: bytes) -> int:
        children, popped, failure = self.children, self.popped, self.failure
        total = node = 0
        for byte in data:
            while byte not in children[node]:
                total, node = total + popped[node], failure[node]
            node = children[node][byte]
        while node:
            total, node = total + popped[node], failure[node]
        return total


@lru_cache(maxsize=1)
def _counter(content: bytes) -> tuple[PieceCounter, dict[str, int]]:
    return PieceCounter(parse_ranks(content)), {}


def count_pieces(documents: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_pieces): how many vocabulary pieces each whole text takes.

    Words are cut by the vocabulary's split pattern and matched separately.
    A null or empty text has 0 pieces; one row comes out per row, repeated ids
    included; other columns are not looked at.
    """

    def run(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (counter, known), split = _counter(ranks), regex.compile(SPLIT_PATTERN).findall

        def count(word: str) -> int:
            found = known.get(word)
            if found is None:
                found = counter.count(word.encode())
                if len(word) < 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = found
            return found

        for frame in frames:
            totals = [sum(map(count, split(text.as_py() or ""))) for text in frame.column(1)]
            yield pa.RecordBatch.from_arrays([frame.column(0), pa.array(totals, pa.int64())], [id_col, "n_pieces"])

    rows = documents.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, n_pieces bigint")
