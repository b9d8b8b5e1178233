"""Vector codes, packing and source wording against plain versions of their definitions.  All texts and vectors are made up for the tests."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from test_corpus_operators import odd_texts, prose
from tokenizers import Tokenizer

from orrery.llm import packing, queries, source_divergence, vector_codes
from orrery.llm.vocabulary import vocabulary_file


def vectors_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, code string").repartition(3)


def odd_vectors():
    pick = np.random.default_rng(3)
    rows = [(i * 2, [float(x) for x in np.float32(pick.normal(size=16) * (1 + i % 3))], i % 4 or None, "x") for i in range(150)]
    rows += [(500 + i, rows[7][1], 1, "x") for i in range(5)]
    rows += [(1, None, 1, "x"), (3, [1.0, None] * 8, 1, "x"), (5, [math.nan] * 16, 1, "x"), (7, [math.inf] * 16, 2, "x"), (9, [0.0] * 16, 2, "x")]
    return rows


def plain_codes(rows, parts=8, entries=16, rounds=6):
    kept = {i: [math.floor(4096 * x) for x in v] for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = 16 // parts
    cut = {i: [v[p * width : p * width + width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    choose = lambda part, book: min(range(len(book)), key=lambda j: (far(part, book[j]), j))
    for _ in range(rounds):
        for p in range(parts):
            mine = defaultdict(list)
            for v in cut.values():
                mine[choose(v[p], books[p])].append(v[p])
            for j, group in mine.items():
                books[p][j] = [sum(x) // len(group) for x in zip(*group)]
    codes = {i: [choose(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    errors = {i: sum(far(v[p], books[p][codes[i][p]]) for p in range(parts)) for i, v in cut.items()}
    return books, codes, errors


def test_vector_codes_equal_full_search(spark):
    rows = odd_vectors()
    vectors = vectors_of(spark, rows)
    books = vector_codes.fit_codebooks(vectors)
    want_books, want_codes, want_errors = plain_codes(rows)
    assert books.entries.tolist() == want_books
    coded = vector_codes.encode_vectors(vectors, books, keep=("label",))
    got = coded.withColumn("restored", books.restore(F.col("code"))).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == {i: (want_codes[i], want_errors[i]) for i in want_codes}
    plain = {i: v for i, v, *_ in rows}
    for r in got:
        apart = np.array(r.restored) * 4096 - np.floor(np.array(plain[r.vec_id]) * 4096)
        assert int((apart**2).sum()) == r.error


def test_entries_of_equal_sums_and_distances_take_the_first():
    book = np.array([[3, -3], [0, 0], [3, -3], [-1, 1], [1, -1]])
    parts = np.array([[3, -3], [0, 0], [2, -2], [-9, 9], [100, 100]])
    choice, distance = vector_codes.nearest_entries(parts, book)
    apart = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    assert choice.tolist() == apart.argmin(axis=1).tolist()
    assert distance.tolist() == apart.min(axis=1).tolist()


def test_vector_codes_of_few_or_no_vectors(spark):
    for rows in ([], odd_vectors()[:1], [(1, None, None, "x")], [(1, [], None, "x")], [(1, [1.0], 1, "x"), (2, [1.0, 2.0, 3.0], 1, "x")]):
        vectors = vectors_of(spark, rows)
        books = vector_codes.fit_codebooks(vectors)
        assert vector_codes.encode_vectors(vectors, books).agg(F.sum("error"), F.count("*")).first()[1] == sum(v is not None for _, v, *_ in rows)


def test_code_errors_by_label(spark, tmp_path):
    rows = odd_vectors()
    vectors_of(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    _, codes, errors = plain_codes(rows)
    labels = {i: label for i, _, label, _ in rows}
    totals = Counter()
    for i, error in errors.items():
        totals[labels[i]] += error
    got = queries.vector_code_errors(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.label_error) for r in got} == {i: ("".join(f"{c:02x}" for c in codes[i]), totals[labels[i]]) for i in codes}


def packing_documents(spark, texts):
    return spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, length string").repartition(3)


def test_packed_pieces_hold_every_token_once(spark):
    vocabulary = vocabulary_file()
    library = Tokenizer.from_str(vocabulary)
    texts = [*odd_texts(), prose(70, 9000), "Ça va, L'ÉTÉ 12 345 é ≮ İstanbul ΟΔΟΣ\tx", "a" * 3000 + " b", *(["same words here"] * 400)]
    docs = packing_documents(spark, texts)
    packed = packing.pack(packing.token_pieces(docs, vocabulary)).persist()
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, ids))
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert sum((ids for _, ids, _ in sorted(pieces[i * 3])), []) == want
        assert {n for *_, n in pieces[i * 3]} == {len(want)}
    assert sorted(sequences) == list(range(len(sequences)))
    joined = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.join_sequences(packed).collect()}
    for name, parts in sequences.items():
        at = 0
        for offset, ids in sorted(parts):
            assert offset == at
            at += len(ids)
        assert at <= packing.SEQUENCE
        assert joined[name] == sum((ids for _, ids in sorted(parts)), [])
    packed.unpersist()


def test_packs_hold_the_histogram_with_little_room_left():
    pick = np.random.default_rng(1)
    for counts in ({}, {1: 10_000_000_000}, {4096: 3}, {3000: 7, 1096: 7}, dict(Counter(np.minimum(4096, pick.lognormal(6, 1, 50_000).astype(int) + 1).tolist()))):
        plan = packing.plan_packs(counts)
        held: Counter = Counter()
        for n, content in plan:
            assert sum(length * times for length, times in content) <= packing.SEQUENCE
            for length, times in content:
                held[length] += n * times
        assert held == counts
        total = sum(length * n for length, n in counts.items())
        assert sum(n for n, _ in plan) * packing.SEQUENCE <= total * 1.001 + packing.SEQUENCE


def test_lengths_that_many_pieces_share_are_ranked_in_shares(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED", 7)
    pieces = spark.range(500).selectExpr("id doc_id", "0L start", "if(id % 3 = 0, 900L, 1L + id % 5) length")
    packed = packing.pack(pieces).collect()
    places = {(r.sequence_id, r.offset + i) for r in packed for i in range(r.length)}
    assert len(packed) == 500 and len(places) == sum(r.length for r in packed)


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(packing.token_pieces(docs, vocabulary_file())).count() == 0


def plain_divergence(rows, least_docs):
    """Every share of every term in every source, compared one by one."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = ["".join(ch.lower() if ch.isascii() else ch for ch in t) for t in terms]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        own = {s: {t: c[t] for t in kept} for (x, s), c in counts.items() if x == lang}
        own[None] = {t: sum(c[t] for c in own.values()) for t in kept}
        share = {s: {t: 1 + 10**9 * (n + 2) // (sum(c.values()) + 2 * len(kept)) for t, n in c.items()} for s, c in own.items()}
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for s in own:
            if s is None:
                continue
            pairs = [(sum(far(share[s][t], share[o][t]) for t in kept), o) for o in own if o not in (s, None)]
            marks = [(far(share[s][t], share[None][t]), t) for t in kept if own[s][t] and share[s][t] > share[None][t]]
            for part, found, most in (("pair", pairs, None), ("term", marks, 10)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])]
    return sorted(out)


def test_source_divergence_equals_every_share_compared(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "TEXT_BLOCK", 50)
    rows = [(prose(i % 40, 20 + i % 30) + " ÉCOLE école, x-ray\x00y", "de" if i % 3 else None, f"s{i % 5}" if i % 7 else None) for i in range(120)]
    rows += [(None, "fr", "empty"), ("", "fr", "other"), ("12 34", None, "digits"), ("one", "it", "alone"), (None, None, None)]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, source string, n int").repartition(4)
    got = source_divergence.source_divergence(docs, least_docs=4).collect()
    assert sorted(tuple(r) for r in got) == plain_divergence(rows, 4)


def test_runs_and_batches_of_any_size_give_the_same_terms(spark, monkeypatch):
    docs = spark.createDataFrame([(prose(i, 60), "de", f"s{i % 3}") for i in range(60)], "text string, lang string, source string").repartition(3)
    found = lambda: sorted(map(str, source_divergence.term_frequencies(docs, 3).withColumn("postings", F.array_sort("postings")).collect()))
    want = found()
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert found() == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_crc_of_pieces_is_that_of_their_ids(spark, tmp_path):
    packing_documents(spark, ["one two", None]).write.parquet(str(tmp_path / "documents.parquet"))
    ids = Tokenizer.from_str(vocabulary_file()).encode("one two", add_special_tokens=False).ids
    crc = {0: zlib.crc32(np.array([*ids, 2], "<u4").tobytes()), 3: zlib.crc32(np.array([2], "<u4").tobytes())}
    assert {r.doc_id: r.ids_crc32 for r in queries.packed_documents(spark, str(tmp_path)).collect()} == crc
