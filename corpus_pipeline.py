"""From raw documents to tokens: language, near duplicates, repeated passages, source mix, encoding.

Each stage takes the documents that the one before it kept, and what it
decides takes effect: what it returns is the corpus from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm import bpe, jaccard_join, language_id, repeat_removal, source_mix
from orrery.llm.vocabulary import rank_file
from orrery.session import materialize_only

# Texts of which a language contains fewer of the n-grams are in none of the languages learned.
LEAST_LANGUAGE_SCORE = 0.1


def _with_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and each whole row as ``doc``, where no column of a stage's own can clash with it."""
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language, null and letterless texts among them."""
    model = language_id.fit_languages(docs)
    if not model.languages:  # without labelled texts there is nothing to judge by
        return docs
    found = language_id.identify(_with_rows(docs, "text"), model, "doc")
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    groups = jaccard_join.similar_documents(docs)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("id"))
    return repeat_removal.pick(_with_rows(docs, "doc_id").withColumnRenamed("doc_id", "id"), copies, others=True).select("doc.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; other columns stay, and so do all documents."""
    kept = repeat_removal.remove_repeats(docs, words=repeat_removal.WORDS).where("n_removed > 0").select("doc_id", "kept")
    # A cut can fall inside a character; the bytes left of it become replacement characters, and these go too.
    valid = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("kept").isNull(), F.col("doc.text")).otherwise(F.regexp_replace(valid, "\ufffd", ""))
    shortened = _with_rows(docs, "doc_id").join(kept, "doc_id", "left").select("doc", text.alias("rest"))
    new = {"text": F.col("rest"), "n_chars": F.length("rest").cast("bigint")}
    return shortened.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    mixed = source_mix.mix_sources(_with_rows(docs, "doc_id", "source", "text"), keep=("doc",)).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, tokens, n_tokens): token ids as little-endian unsigned 32-bit integers."""
    tokens = bpe.encode(docs, rank_file())
    return tokens.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("bigint"))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_to_weights),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a location.

    Each stage's table is written to the shared folder, read by the next stage and then deleted; the last one stays.
    """

    def after(stages: list) -> DataFrame:
        if not stages:
            return spark.read.parquet(f"{sf_dir}/documents.parquet")
        *before, (_, stage) = stages
        return materialize_only(lambda: stage(spark, after(before), sf_dir), "corpus")

    return after(STAGES)
