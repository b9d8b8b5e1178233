"""The corpus pipeline on small made-up documents: each stage's decisions take effect."""

from __future__ import annotations

from conftest import sf_dir
from pyspark.sql import functions as F
from test_corpus_operators import prose

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    passage = "é" * 3 + prose(90, 80) + "ü" * 3
    texts = {i: prose(100 + i, 60) for i in range(40)}
    texts |= {40: texts[0], 41: None, 42: "12 34", 43: "ka " + passage + " mi", 44: "é" + passage[1:] + " " + prose(91, 30), 45: ""}
    rows = [(i, t, "xx", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        columns, docs = docs.columns, spark.read.parquet(path)
        kept[name] = docs.collect()
        assert docs.columns == columns or name == "token encoding"
    ids = lambda name: [r.doc_id for r in kept[name]]
    assert sorted(ids("language identification")) == [*range(41), 43, 44]
    assert sorted(ids("near duplicates")) == [*range(40), 43, 44]
    cut = {r.doc_id: r.text for r in kept["repeated passages"]}
    assert all(cut[i] == texts[i] for i in range(40))
    assert len(cut[43]) < 12 and prose(91, 30) in cut[44] and passage[10:60] not in cut[44]
    words = lambda rows: sum(len(r.text.split()) for r in rows)
    assert abs(words(kept["source mix"]) - words(kept["repeated passages"])) <= 3 * 60
    assert sorted(ids("token encoding")) == sorted(ids("source mix")) and all(r.n_tokens > 0 for r in kept["token encoding"])


def test_repeated_passages_of_short_words_are_cut(spark):
    passage = " ".join(prose(95, 60)[i : i + 3].replace(" ", "e") for i in range(0, 180, 3))
    assert len(passage) < 400
    docs = spark.createDataFrame([(i, f"{prose(i, 20)} {passage} {prose(i + 50, 20)}", 0) for i in range(3)], "doc_id bigint, text string, n_chars bigint")
    for row in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect():
        assert row.text == f"{prose(row.doc_id, 20)}  {prose(row.doc_id + 50, 20)}" and row.n_chars == len(row.text)


def test_extra_columns_come_through_unchanged(spark):
    names = ["id", "copy", "copies", "size", "kept", "doc", "a.b"]
    docs = spark.read.parquet(f"{sf_dir('0.001')}/documents.parquet")
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        rows = docs.select("doc_id", *[f"`{name}`" for name in names]).collect()
        assert rows and all(list(r)[1:] == [f"{name} {r.doc_id}" for name in names] for r in rows)


def test_an_empty_table_stays_empty(spark):
    docs = spark.read.parquet(f"{sf_dir('0.001')}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
