"""Corpus operators against brute force, exact round trips and odd rows.  All texts, pages and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from conftest import sf_dir
from pyspark.sql import functions as F

from orrery.llm import bpe, embedding_dedup, fingerprints, html_text, jaccard_join, language_id, license_scan, piece_counts
from orrery.llm import queries, repeat_removal, source_mix
from orrery.llm.text_batches import ARROW_BYTES, map_texts
from orrery.llm.vocabulary import SPLIT_PATTERN, parse_ranks, rank_file
from orrery.session import work_path

WORDS = [a + b for a in "ka lo mi ter und sch".split() for b in "ra non tis ble o ü".split()]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


def odd_texts() -> list[str | None]:
    near = prose(1, 120).split()
    changed = near[:60] + ["other"] + near[61:]
    far = near[:40] + prose(2, 80).split()
    return [
        None, "", "  \n\t", "one", "one", "One two three", "one  TWO\nthree", prose(1, 120), prose(1, 120), " ".join(changed), " ".join(far),
        prose(3, 4000), "a" * 1500, "ab" * 600, "🙂é" * 300, "x\x00y", *(prose(i, 30) for i in range(10, 30)),
    ]


def frame(spark, texts, **more):
    """Documents in several partitions with a column whose name the operators use themselves."""
    rows = [(i * 3 + 1, t, "id", *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string" + "".join(f", {k} string" for k in more)).repartition(3)


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_encoding_equals_the_library_and_decodes(spark):
    ranks = rank_file()
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})
    docs = frame(spark, [*odd_texts(), "<|endoftext|> it's 12 345!!\n\n  x"])
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(got) == len(texts)
    for row in got:
        assert np.frombuffer(row.tokens, "<u4").tolist() == own.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()


def test_edits_of_an_encoding_equal_a_fresh_one():
    tokens, pick = bpe.TokenTable(parse_ranks(rank_file())), random.Random(5)
    for _ in range(60):
        data = prose(pick.random(), 40).encode()
        table = bpe.PrefixTable(tokens, data)
        start = pick.randrange(len(data) - 5)
        stop, new = start + pick.randrange(5), pick.choice([b"", b"the", b"q"])
        table.replace(start, stop, new)
        assert table.last == bpe.PrefixTable(tokens, data[:start] + new + data[stop:]).last


def test_piece_counts_equal_greedy_matching(spark):
    ranks = rank_file()
    vocabulary = parse_ranks(ranks)

    def greedy(data: bytes) -> int:
        n = at = 0
        while at < len(data):
            stop = next(j for j in range(min(len(data), at + 130), at, -1) if data[at:j] in vocabulary or j == at + 1)
            at, n = stop, n + 1
        return n

    docs = frame(spark, odd_texts())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in piece_counts.count_pieces(docs, ranks).collect():
        assert row.n_pieces == sum(greedy(w.encode()) for w in regex.findall(SPLIT_PATTERN, texts[row.doc_id]))


def test_similar_documents_equal_brute_force(spark):
    texts = odd_texts()
    base = prose(50, 60).split()
    texts += [" ".join(base[i % 4 : 60 - i % 5]) for i in range(25)]
    docs = frame(spark, texts)
    sets = {}
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    got = jaccard_join.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_removed_passages_equal_brute_force(spark):
    shared = prose(60, 90)
    docs = frame(spark, [*odd_texts(), "start " + shared + " end", shared[7:] + prose(61, 20), shared[:650], "q" * 399, "abcdefg" * 70])
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen: dict[bytes, int] = {}
    for data in texts.values():
        for i in range(len(data) - 399):
            seen[data[i : i + 400]] = seen.get(data[i : i + 400], 0) + 1
    for row in repeat_removal.remove_repeats(docs).collect():
        data = texts[row.doc_id]
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 399):
            if seen[data[i : i + 400]] > 1:
                gone[i : i + 400] = True
        spans = int(np.count_nonzero(gone[:-1] & ~np.append(False, gone[:-2]))) if data else 0
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(data), int(gone.sum()), spans, kept)


def test_removed_passages_counted_in_words_equal_brute_force(spark):
    short = random.Random(8)
    shared = [short.choice(["a", "És", "es", "to", "ü", "in"]) for _ in range(60)]
    other = "\n ".join(shared)  # the same words with other white space between them
    docs = frame(spark, [*odd_texts(), "start " + " ".join(shared) + " end", other + " " + prose(62, 9), " ".join(shared[:50]), " ".join(shared).upper(), "no " * 52, "of " * 51])
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    words = {i: [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)] for i, data in texts.items()}
    run = lambda i, at: tuple(texts[i][a:b] for a, b in words[i][at : at + 51])
    times = Counter(run(i, at) for i in texts for at in range(len(words[i]) - 50))
    long = Counter(data[i : i + 400] for data in texts.values() for i in range(len(data) - 399))
    removed = {}
    for row in repeat_removal.remove_repeats(docs, words=51).collect():
        data, spans = texts[row.doc_id], words[row.doc_id]
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 399):
            gone[at : at + 400] |= long[data[at : at + 400]] > 1
        for at in range(len(spans) - 50):
            gone[spans[at][0] : spans[at + 50][1]] |= times[run(row.doc_id, at)] > 1
        assert (row.n_removed, bytes(row.kept)) == (int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
        removed[data] = row.n_removed
    assert removed[other.encode() + b" " + prose(62, 9).encode()] == len(other.encode()) < 400


def test_repeated_words_are_told_where_no_bytes_are_removed(spark, tmp_path):
    short = random.Random(9)
    shared = [short.choice(["a", "És", "es", "to", "ü", "in"]) for _ in range(70)]
    docs = frame(spark, [*odd_texts(), "start " + " ".join(shared) + " end", "\n ".join(shared[:60]) + " " + prose(63, 9), " ".join(shared[15:]), " ".join(shared[:50]), "no " * 52])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    words = {r.doc_id: (r.text or "").encode().split() for r in docs.collect()}
    run = lambda i, at: tuple(words[i][at : at + 51])
    times = Counter(run(i, at) for i in words for at in range(len(words[i]) - 50))
    got = {r.doc_id: r for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    want = {i: len({at + k for at in range(len(words[i]) - 50) if times[run(i, at)] > 1 for k in range(51)}) for i in words}
    assert {i: r.n_repeated_words for i, r in got.items()} == want
    last = [(got[i].n_removed, got[i].n_repeated_words) for i in sorted(got)[-5:]]
    assert last == [(0, 70), (0, 60), (0, 55), (0, 0), (0, 52)]


def test_tables_on_the_way_are_deleted(spark):
    docs = frame(spark, odd_texts())
    folder = Path(work_path(spark).removeprefix("file:"))
    there = lambda: {p.name for p in folder.iterdir()} if folder.exists() else set()
    before = there()
    jaccard_join.similar_documents(docs).count()
    repeat_removal.remove_repeats(docs, words=51).count()
    assert sorted(name.rpartition("-")[0] for name in there() - before) == ["repeated-spans", "similar-documents"]


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 32))
    x[100:400] = x[0] + rng.normal(size=(300, 32)) * rng.uniform(0.05, 0.5, (300, 1))
    x[400:430] = x[1]
    labels = [int(i % 2) for i in range(1500)]
    rows = [(i, [float(v) for v in x[i]], labels[i]) for i in range(1500)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(2100, rows[0][1], None), (2101, [1.0, 2.0], 0), (2102, [2.0, 4.0], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.dedup_embeddings(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)[None])
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(1500), np.argwhere(near).tolist())
    assert len(got) == len(rows)
    assert sum(got[i].n_links for i in range(1500)) >= 0.999 * near.sum()
    assert all(got[i].n_links <= near[i].sum() for i in range(1500))
    assert np.mean([got[i].component_id == want[i] for i in range(1500)]) > 0.999
    assert all(got[i].n_links == 0 and got[i].kept for i in [*range(2000, 2005), 2100])
    assert got[2102].component_id == 2101 and not got[2102].kept


@pytest.mark.parametrize("width", [8, 384])
def test_embedding_links_across_cells_equal_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(embedding_dedup, "CELL", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    rng = np.random.default_rng(7)
    # Near vectors differ along the few directions that also separate the cells.
    spread = 1 / np.arange(1, width + 1)
    x = rng.normal(size=(1200, width)) * spread
    x[600:] = x[:600] + 0.3 * rng.normal(size=(600, width)) * spread
    labels = np.where(np.arange(1200) % 600 < 500, 0, 1)
    rows = [(i, [float(v) for v in x[i]], int(labels[i])) for i in range(1200)]
    got = {r.vec_id: r for r in embedding_dedup.dedup_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None])
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(1200), np.argwhere(near).tolist())
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {i: (near[i].sum(), want[i]) for i in range(1200)}


def test_fingerprints_follow_edits(spark):
    docs = frame(spark, odd_texts())
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    got = {r.doc_id: r for r in fingerprints.edit_fingerprints(docs).collect()}
    assert len(got) == len(rows)
    by_text = {}
    for i, (doc, text) in enumerate(rows):
        half, after = len(text) // 2, rows[(i + 1) % len(rows)]
        edited = text[: len(text) - half] + after[1][:half]
        assert (got[doc].n_chars, got[doc].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, got[doc].fingerprint) == got[doc].fingerprint
        differ = lambda a, b: 1 - bin(int(a, 16) ^ int(b, 16)).count("1") / 64
        assert got[doc].near_next == differ(got[doc].fingerprint, got[after[0]].fingerprint)
        assert got[doc].near_edited == differ(got[doc].fingerprint, got[doc].edited_fingerprint)
        assert got[doc].n_near == sum(differ(got[doc].fingerprint, r.fingerprint) >= 1 - 3 / 64 for r in got.values()) - 1


def test_near_fingerprints_equal_brute_force(spark):
    pick = random.Random(4)
    values = [pick.getrandbits(63) - (1 << 62) for _ in range(60)]
    values += [v ^ sum(1 << b for b in pick.sample(range(63), pick.randrange(1, 6))) for v in values]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    got = {(r.query, r.fingerprint): r.distance for r in fingerprints.near_fingerprints(table, table).collect()}
    apart = {(a, b): bin((a ^ b) & (1 << 64) - 1).count("1") for a in values for b in values}
    assert got == {k: d for k, d in apart.items() if d <= 3}


def test_mix_meets_targets_and_reruns_agree(spark):
    names = ["b", "a", None, "ä"]
    texts = [prose(i, 1 + i % 40) for i in range(800)] + [None, ""]
    docs = frame(spark, texts, source=[names[i % 11 % 4] for i in range(802)])
    mixed = source_mix.mix_sources(docs)
    rows = mixed.collect()
    assert len(rows) == 802 and all(0 <= r.copies <= 3 for r in rows)
    total = sum(r.size for r in rows)
    targets = {r.source_size: r.target for r in rows}
    assert len(targets) == 4
    assert sum(targets.values()) == pytest.approx(total)
    for size, target in targets.items():
        assert target <= 3 * size + 1e-6
        assert abs(sum(r.size * r.copies for r in rows if r.source_size == size) - target) <= 40
    again = source_mix.mix_sources(docs.repartition(7)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in rows}


def test_source_targets_share_what_is_over(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 20), (None, 400)], "source string, source_size bigint")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # b and c stop at 30 and 60; the other 1,340 words go to a and the null source, which both weigh 1.
    assert got == pytest.approx({"a": 670, "b": 30, "c": 60, None: 670})


def test_licenses_by_phrase_and_notice(spark):
    mit = license_scan.NOTICES["mit"][0].replace("free of charge", "free of any charge")
    texts = [None, "Under the MIT-License. under the mit license", "CC BY NC by nc cc by", "the mit license", prose(1, 50) + " " + mit, "Apache License, Version 2.0"]
    got = {r.doc_id // 3: r for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 0, 4, "mit")
    assert (got[2].n_base, got[2].labels, got[2].n_words) == (1, "cc-by-nc", 7)
    assert (got[3].n_base, got[3].first_word, got[3].labels) == (0, None, "")
    assert (got[4].base_labels, got[4].labels) == ("", "mit") and got[4].score > 0.8
    assert got[5].base_labels == "apache-2" and (got[0].n_words, got[0].score) == (0, 0.0)


def test_licenses_that_share_wording(spark):
    told = {
        "licensed under the GNU Lesser General Public License": "lgpl",
        "licensed under the GNU Affero General Public License, version 3": "agpl",
        "licensed under the GNU General Public License": "gpl",
        "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "lgpl",
        "creative commons attribution or creative commons attribution": "cc-by",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
        "Creative Commons Attribution-ShareAlike, before that under the GNU General Public License": "cc-by-sa,gpl",
        "creative commons " * 50: "",
    }
    got = {r.doc_id // 3: r for r in license_scan.scan_licenses(frame(spark, list(told))).collect()}
    assert [got[i].labels for i in range(len(told))] == list(told.values())
    assert all(r.base_labels == "" and r.score <= 1 for r in got.values())


def test_license_phrases_equal_brute_force(spark):
    words = "under the mit license apache version 2 cc by nc CC MIT".split()
    draw = random.Random(5)
    texts = [draw.choice([" ", "-", ", "]).join(draw.choices(words, k=draw.randrange(80))) for _ in range(60)]
    texts += [" ".join(draw.choices([*license_scan.PHRASES, "the", "under"], k=40)) for _ in range(40)]
    got = {r.doc_id // 3: r for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(at, label) for phrase, label in license_scan.PHRASES.items() for at in range(len(found)) if found[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        expected = (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == expected


def test_main_text_judges_whole_names_and_keeps_what_frames_the_page():
    body, banner = prose(3, 80), "<div class='cookie-banner'><p>We use cookies</p></div>"
    for name in ("layout with-sidebar", "no-sidebar", "sidebar", "widget"):
        assert html_text.main_text(f"<body><div class='{name}'><h1>Title</h1><p>{body}</p></div>{banner}</body>") == f"Title\n{body}"
    sections = "<section class='related-work'><p>Prior work.</p></section><section class='social-history'><p>Lives alone.</p></section>"
    page = f"<article><p>{body}</p>{sections}<div class='related-posts'><p>More posts</p></div></article>"
    assert html_text.main_text(page) == f"{body}\nPrior work.\nLives alone."
    assert html_text.main_text(f"<form><div><h1>Title</h1><p>{body}</p><form><p>Your name</p></form></div></form>") == f"Title\n{body}"
    comments = "".join(f"<article class='comment'><p>{prose(i, 60)}</p></article>" for i in range(9))
    assert html_text.main_text(f"<article><h1>Title</h1><p>{body}</p></article><div class='comments-area'>{comments}</div>") == f"Title\n{body}"


def test_main_text_of_deeply_nested_elements():
    begin = time.process_time()
    assert html_text.main_text("<div>" * 40_000 + "deep text" + "</div>" * 40_000) == "deep text"
    assert html_text.main_text("<b>" * 40_000 + "<p>x</i>" * 40_000).count("x") == 40_000
    assert time.process_time() - begin < 30


def test_main_text_of_pages(spark):
    page = (
        "<html><body><header><h2>Site</h2></header><nav class='x'><a href=/>Home</a></nav><div class='post n{0}'><h1>Title&nbsp;{0}</h1>"
        "<p>First <b>bold &amp; long</b> text of the article,<br>with a second line.<p>Second one.<form><p>Your name</form>"
        "<aside><p>More to read</aside><script>var a='<p>no</p>'</script></div><div id=comments><p>{1}</div><footer>End</footer>"
    )
    rows = [(i, f"https://Example.org/{i}", page.format(i, "a reader's comment " * 30)) for i in range(5)]
    rows += [(5, None, "<p>Alone &lt;here"), (6, "https://example.org/6", None), (7, "no url", ""), (8, "https://example.org/8", "plain  text")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(5):
        assert got[i] == f"Title {i}\nFirst bold & long text of the article, with a second line.\nSecond one."
    assert (got[5], got[6], got[7], got[8]) == ("Alone <here", "", "", "plain text")


def test_main_text_keeps_title_and_lead_without_article_element(spark):
    page = (
        "<body><div class=top>A site about things</div><div class=links><a href=/>Home</a> <a href=/x>Other {0}</a></div><div class=content><h1><a href=/{0}>Title {0}</a></h1>"
        "<p>Lead {0}.</p><section>{1}</section><section>{1}</section><div class=end>Last words {0}.</div></div><div class=bottom>All rights reserved</div></body>"
    )
    sections = [prose(i, 60) for i in range(6)]
    rows = [(i, f"https://example.org/{i}", page.format(i, sections[i])) for i in range(6)]
    rows += [(10 + i, f"https://copies.example.org/{i}", "<div><h1>Title</h1><div class=lead>Lead</div><section>" + sections[0] + "</section></div>") for i in range(3)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert {i: got[i] for i in range(6)} == {i: f"Title {i}\nLead {i}.\n{sections[i]}\n{sections[i]}\nLast words {i}." for i in range(6)}
    assert all(got[10 + i] == f"Title\nLead\n{sections[0]}" for i in range(3))


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{sf_dir('0.01')}/documents.parquet").where("lang is not null")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = language_id.fit_languages(docs.where(~held_out))
    right = language_id.identify(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in language_id.identify(frame(spark, [None, "", "12 34 !", "a"]), model).collect()}
    assert [odd[i].lang_pred for i in (1, 4, 7)] == ["und"] * 3 and odd[10].lang_pred in model.languages


def test_empty_tables(spark):
    docs = frame(spark, ["x"], source=["a"]).where("false")
    ranks = rank_file()
    none = language_id.fit_languages(docs.withColumn("lang", F.lit("en")))
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    for result in (
        bpe.encode(docs, ranks), piece_counts.count_pieces(docs, ranks), language_id.identify(docs, none), license_scan.scan_licenses(docs),
        source_mix.mix_sources(docs), fingerprints.edit_fingerprints(docs), jaccard_join.similar_documents(docs),
        repeat_removal.remove_repeats(docs), embedding_dedup.dedup_embeddings(vectors), html_text.extract_main_text(pages),
    ):
        assert result.count() == 0


def test_a_worker_keeps_no_memory_after_its_task():
    resident = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20
    text = prose(1, 400)

    def frames():
        for _ in range(2):
            stream = io.BytesIO()
            frame = pa.record_batch({"id": np.arange(8_000), "text": pa.array([text] * 8_000)})
            with pa.ipc.new_stream(stream, frame.schema) as writer:
                writer.write_batch(frame)
            yield from pa.ipc.open_stream(stream.getvalue())

    pa.default_memory_pool().release_unused()
    before = resident()
    for last in jaccard_join._summaries(frames()):
        pass
    assert len(last) and resident() - before < 40


def test_long_texts_reach_workers_in_small_batches(spark):
    def sizes(frames):
        for batch in frames:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)], "bytes": [batch.nbytes]})

    texts = spark.range(0, 2000, 1, 1).select("id", F.repeat(F.lit("word "), 2000).alias("text"))
    found = map_texts(texts, sizes, "n bigint, bytes bigint").collect()
    assert sum(r["n"] for r in found) == 2000
    assert max(r["bytes"] for r in found) < 1.2 * ARROW_BYTES
