"""Named jobs over a location's documents, embeddings and pages: (spark, location) -> DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.sizing import broadcast_if_small
from orrery.llm import bpe, embedding_dedup, fingerprints, html_text, jaccard_join, language_id, license_scan, packing, piece_counts
from orrery.llm import repeat_removal, source_divergence, source_mix, vector_codes
from orrery.llm.vocabulary import rank_file, vocabulary_file
from orrery.session import materialize


def _documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def near_duplicate_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Groups of near-equal vectors with one kept per group."""
    return embedding_dedup.dedup_embeddings(spark.read.parquet(f"{location}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without passages that occur more than once, as a digest.

    Only passages of 400 bytes are removed.  ``n_repeated_words`` also tells of
    shorter ones: it counts the words in passages of over 50 words that occur again.
    """
    documents = _documents(spark, location)
    words = repeat_removal.count_repeated_words(documents)
    kept = repeat_removal.remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return kept.join(words, "doc_id", "left").na.fill(0, ["n_repeated_words"])


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of documents and how they follow an edit."""
    return fingerprints.edit_fingerprints(_documents(spark, location))


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """The main text of each web page."""
    text = html_text.extract_main_text(spark.read.parquet(f"{location}/pages.parquet"))
    return text.withColumn("n_chars", F.length("text").cast("bigint"))


def document_piece_counts(spark: SparkSession, location: str) -> DataFrame:
    """How many vocabulary pieces each document takes by greedy longest match."""
    return piece_counts.count_pieces(_documents(spark, location), rank_file())


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share most of their word 5-grams."""
    return jaccard_join.similar_documents(_documents(spark, location))


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = source_mix.mix_sources(_documents(spark, location))
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


def license_mentions(spark: SparkSession, location: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.scan_licenses(_documents(spark, location))


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    ranks = rank_file()
    return bpe.decode(bpe.encode(_documents(spark, location), ranks), ranks).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    documents = _documents(spark, location)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = language_id.fit_languages(documents.where(~held_out))
    return language_id.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_code_errors(spark: SparkSession, location: str) -> DataFrame:
    """The code of each vector, how far it is from the vector, and how far codes are off by label."""
    vectors = spark.read.parquet(f"{location}/embeddings.parquet")
    books = vector_codes.fit_codebooks(vectors)
    coded = materialize(vector_codes.encode_vectors(vectors, books, keep=("label",)), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    digits = F.array_join(F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "")
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def source_wording(spark: SparkSession, location: str) -> DataFrame:
    """How far the sources of each language are apart in their wording, and the terms that mark each source."""
    return source_divergence.source_divergence(_documents(spark, location))


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    pieces = packing.token_pieces(_documents(spark, location), vocabulary_file())
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
