"""Find license texts and phrases in documents by diagonal voting.

Every run of three words of a document is looked up among the runs of the
license templates.  A hit votes for a *diagonal*: the word of the document at
which the template would begin.  A copied passage puts its votes on one
diagonal, and a word added or lost moves the rest to a diagonal nearby, so
near diagonals are merged before the span is judged by how much of the
template it covers.  Licenses share wording: where spans of two notices share
words, these count for the better covered one alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.llm.text_batches import ALNUM_WORD, run_hashes, text_batches, word_hashes

RUN_WORDS = 3
# Words by which diagonals of one copy may differ, and the share of a long template that a copy covers.
NEAR_DIAGONALS = 8
LEAST_COVERAGE = 0.6

# Phrases that must stand word for word, with the license that each names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Texts, notices and names of public licenses, of which a copy may miss parts.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction, including without limitation the"
        " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely, subject to the following restrictions",
    ),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
    "apache-2": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "gpl": (
        "under the GNU General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the"
        " Free Software Foundation",
    ),
    "lgpl": (
        "under the GNU Lesser General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by"
        " the Free Software Foundation",
    ),
    "agpl": (
        "under the GNU Affero General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by"
        " the Free Software Foundation",
    ),
    "mpl-2": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "epl-2": ("made available under the terms of the Eclipse Public License 2.0",),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike",),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial",),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives",),
    "cc-by-nc-sa": ("Creative Commons Attribution-NonCommercial-ShareAlike",),
    "cc-by-nc-nd": ("Creative Commons Attribution-NonCommercial-NoDerivatives",),
}


def _runs(texts: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By batch: ids, words per text, and of every run its text, first word and hash."""
    for batch in text_batches(texts):
        words, firsts = word_hashes(batch, ALNUM_WORD)
        runs = run_hashes(words, RUN_WORDS)
        of = np.searchsorted(firsts, np.arange(len(runs)), side="right") - 1
        whole = np.arange(len(runs)) + RUN_WORDS <= firsts[of + 1]
        of, at = of[whole], np.flatnonzero(whole)
        yield batch.ids, np.diff(firsts), of, at - firsts[of], runs[whole]


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score), a row for each row of ``documents``.

    Words are runs of ASCII letters and digits and of any other characters
    beyond ASCII; A-Z count as a-z.  ``n_base`` counts the places of the
    phrases in :data:`PHRASES`, the next three columns tell their smallest and
    largest first word and their labels.  ``labels`` adds those of the notices
    found.  ``score`` is the largest share of a template that a span covers.
    A null or empty text has no words and no labels (empty strings).
    """
    templates = [(text, label, True) for text, label in PHRASES.items()]
    templates += [(text, label, False) for label, texts in NOTICES.items() for text in texts]
    source = pa.RecordBatch.from_arrays([pa.array(range(len(templates))), pa.array([t[0] for t in templates])], ["i", "text"])
    (_, sizes, of, at, runs), = _runs([source])
    lengths = (sizes - RUN_WORDS + 1).tolist()
    spark = documents.sparkSession
    # A few hundred rows whatever the input; the first takes each document's number of words through the join.
    places = [(0, None, 0, None, 0, False)] + [
        (int(h), int(t), int(p), templates[t][1], lengths[t], templates[t][2])
        for h, t, p in zip(runs.view(np.int64), of, at)
    ]
    positions = spark.createDataFrame(places, "run bigint, template int, position int, label string, length int, exact boolean")

    def rolling(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, n_words, of, at, runs in _runs(frames):
            of, n = np.append(np.arange(len(ids)), of), len(ids)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(of)), pa.array(np.append(n_words, at)), pa.array(np.append(np.zeros(n, np.uint64), runs).view(np.int64))],
                ["row", "at", "run"],
            )

    rows = documents.select(F.struct(F.monotonically_increasing_id().alias("n"), F.col(id_col).alias("id")).alias("row"), F.col(text_col).alias("text"))
    hits = rows.mapInArrow(rolling, f"row {rows.dtypes[0][1]}, at bigint, run bigint").join(F.broadcast(positions), "run")
    hits = hits.withColumn("diagonal", F.col("at") - F.col("position"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(order)
    far = F.coalesce(step > F.when(F.col("exact"), 0).otherwise(NEAR_DIAGONALS), F.lit(True))
    span = Window.partitionBy("row", "template", "span")
    # A template has few positions, so a span's set of them is small however often they occur.
    covered = F.size(F.collect_set("position").over(span)) / F.greatest(F.col("length"), F.lit(1))
    rank = F.struct(~F.col("exact"), "covered", "length", "template")
    spans = (
        hits.withColumn("far", far)
        .withColumn("span", F.sum(F.col("far").cast("int")).over(order))
        .withColumn("covered", covered)
        .withColumn("best", F.max(rank).over(Window.partitionBy("row", "at"))["template"])
        .groupBy("row", "template", "label", "length", "exact", "span")
        .agg(
            F.count_distinct(F.when(F.col("exact") | (F.col("best") == F.col("template")), F.col("position"))).alias("votes"),
            F.min("diagonal").alias("start"),
        )
        .withColumn("coverage", F.col("votes") / F.greatest(F.col("length"), F.lit(1)))
    )
    base = F.col("exact") & (F.col("coverage") == 1)
    found = base | (F.col("template").isNotNull() & ~F.col("exact") & (F.col("coverage") >= LEAST_COVERAGE))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return (
        spans.groupBy("row")
        .agg(
            F.max(F.when(F.col("template").isNull(), F.col("start"))).alias("n_words"),
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, F.col("start"))).alias("first_word"),
            F.max(F.when(base, F.col("start"))).alias("last_word"),
            joined(base).alias("base_labels"),
            joined(found).alias("labels"),
            F.coalesce(F.max(F.when(found, F.col("coverage"))), F.lit(0.0)).alias("score"),
        )
        .select(F.col("row.id").alias(id_col), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    )
