"""Language identification with byte n-gram filters that answer for all languages at once.

One Bloom filter serves every language: each slot holds a bit per language,
and the bits that an n-gram's slots share are the languages that contain it.
A text's n-grams are counted per language, each count is corrected for the
filter's own false positives, and the highest share decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from orrery.llm.text_batches import TextBatch, gives_memory_back, map_texts, mix, text_batches

GRAM_BYTES = 4
UNDETERMINED = "und"

# ASCII characters other than letters separate words; all other bytes stand for themselves.
_LETTERS = np.arange(256, dtype=np.uint64)
_LETTERS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


@dataclass
class LanguageFilter:
    languages: list[str]
    slots: np.ndarray  # uint64, (words of 64 languages, power of two)
    false_share: np.ndarray  # by language, how many n-grams it doesn't contain pass

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """Bit masks of the languages that contain each n-gram, (words of 64 languages, n-grams)."""
        last = np.uint64(self.slots.shape[1] - 1)
        return self.slots[:, grams & last] & self.slots[:, (grams >> np.uint64(32)) & last]


def _grams(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each text set between blanks, and how many come before each text."""
    n, sizes = len(batch), np.diff(batch.bounds)
    padded = np.full(len(batch.data) + 3 * n, 0x20, dtype=np.uint64)
    padded[np.arange(len(batch.data)) + np.repeat(3 * np.arange(n) + 1, sizes)] = _LETTERS[batch.data]
    packed = padded.copy()
    for i in range(1, GRAM_BYTES):
        packed[: len(padded) - i] = packed[: len(padded) - i] << np.uint64(8) | padded[i:]
        packed[len(padded) - i :] = 0x20202020
    # N-grams of blanks only, and those that reach into the next text, count for nothing.
    real = packed != 0x20202020
    at = np.append(batch.bounds + 3 * np.arange(n + 1), 0)[: n + 1]
    for i in range(1, GRAM_BYTES):
        real[at[1:] - i] = False
    return mix(packed[real]), np.append(0, np.cumsum(real))[at]


def _lowered(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for frame in frames:
        text = pc.utf8_lower(frame.column(1).fill_null(""))
        yield pa.RecordBatch.from_arrays([frame.column(0), text], ["id", "text"])


def fit_languages(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1000, least_share: float = 0.02
) -> LanguageFilter:
    """Learn a filter from labelled texts; rows without text or label are left out.

    About ``per_language`` texts of each language are read, chosen by a hash
    of the text.  A language contains an n-gram that ``least_share`` of its
    texts have, unless another language has it in five times that share: a
    quotation in another language shouldn't teach it.
    """
    rows = documents.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageFilter([], np.zeros((1, 1), np.uint64), np.zeros(0))
    keep = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    sampled = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.element_at(keep, F.col("lang")) * 1_000_003)

    @gives_memory_back
    def grams(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(_lowered(frames)):
            found, firsts = _grams(batch)
            for i in range(len(batch)):
                own = np.unique(found[firsts[i] : firsts[i + 1]]).view(np.int64)
                lang = pa.array([batch.ids[i].as_py()] * len(own), pa.string())
                yield pa.RecordBatch.from_arrays([lang, pa.array(own), pa.array(np.full(len(own), 1))], ["lang", "gram", "n"])
            sizes = np.diff(batch.bounds)
            yield pa.RecordBatch.from_arrays([batch.ids.cast(pa.string()), pa.array(np.zeros(len(sizes), np.int64)), pa.array(np.ones(len(sizes), np.int64))], ["lang", "gram", "n"])

    found = map_texts(sampled, grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # The row with n-gram 0, which no text has, counts the texts.  A gram under the least share of the smallest sample can't count; what is left is bounded by the sample.
    found = found.where((F.col("gram") == 0) | (F.col("n") >= F.element_at(F.create_map(
        *[F.lit(x) for lang, n in counts.items() for x in (lang, 0.8 * least_share * min(n, per_language))]), F.col("lang"))))
    table = found.toPandas()
    texts = table[table["gram"] == 0].set_index("lang")["n"]
    table = table[table["gram"] != 0]
    share = table["n"] / table["lang"].map(texts)
    best = share.groupby(table["gram"]).transform("max")
    table = table[(share >= least_share) & (share >= best / 5)]
    grams_of = {lang: rows["gram"].to_numpy(np.int64).view(np.uint64) for lang, rows in table.groupby("lang")}
    size = 1 << max(10, (16 * table["gram"].nunique()).bit_length())
    slots = np.zeros((len(languages) // 64 + 1, size), np.uint64)
    false_share = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        own = grams_of.get(lang, np.zeros(0, np.uint64))
        for part in (own, own >> np.uint64(32)):
            slots[i // 64][part & np.uint64(size - 1)] |= np.uint64(1 << i % 64)
        false_share[i] = np.mean(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) ** 2
    return LanguageFilter(languages, slots, false_share)


def identify(documents: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score): the language of each whole text.

    ``score`` is the share of the text's n-grams that the language contains.
    A text that is null or has no letter is ``und`` with score 0; so is every
    text if nothing was learned.  Ties go to the language first in order.
    One row comes out per row that goes in; other columns are not looked at.
    """

    @gives_memory_back
    def run(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(_lowered(frames)):
            grams, firsts = _grams(batch)
            masks, n = model.masks(grams), np.diff(firsts)
            shares = np.zeros((len(model.languages), len(batch)))
            for i, wrong in enumerate(model.false_share):
                hits = np.append(0, np.cumsum(masks[i // 64] >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64))
                shares[i] = (np.diff(hits[firsts]) - n * wrong) / np.maximum(n, 1) / max(1 - wrong, 1e-9)
            text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(batch.bounds.tobytes()), pa.py_buffer(batch.data.tobytes())])
            lettered = pc.match_substring_regex(text.cast(pa.large_string()), r"\pL").to_numpy(zero_copy_only=False)
            if model.languages:
                best, score = shares.argmax(axis=0), np.where(lettered, shares.max(axis=0).clip(0, 1), 0.0)
                names = np.where(lettered, np.array(model.languages, dtype=object)[best], UNDETERMINED)
            else:
                names, score = np.full(len(batch), UNDETERMINED, dtype=object), np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.ids, pa.array(names, pa.string()), pa.array(score)], [id_col, "lang_pred", "score"])

    rows = documents.select(id_col, text_col)
    schema = StructType([rows.schema[0], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return map_texts(rows, run, schema)
