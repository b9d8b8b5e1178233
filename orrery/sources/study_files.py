"""Study files: cohort definitions (JSON) and census codebooks (DDI XML).

Study files live in a table of ``(path, content, modified_at)`` rows, so a
folder of many definitions or codebooks is parsed by executors with
``from_json`` / ``from_xml``; nothing is parsed on the driver except the one
definition a cohort build is asked for.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.sources.cdm import read_table

log = logging.getLogger(__name__)

DEFINITIONS_PREFIX = "definitions/"
CODEBOOKS_PREFIX = "codebooks/"

_CONCEPT = T.StructType(
    [
        T.StructField("CONCEPT_ID", T.LongType()),
        T.StructField("CONCEPT_NAME", T.StringType()),
        T.StructField("CONCEPT_CODE", T.StringType()),
        T.StructField("VOCABULARY_ID", T.StringType()),
        T.StructField("DOMAIN_ID", T.StringType()),
    ]
)
# The part of a cohort definition that lists concepts.
CONCEPT_SETS_SCHEMA = T.StructType(
    [
        T.StructField(
            "ConceptSets",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.IntegerType()),
                        T.StructField("name", T.StringType()),
                        T.StructField(
                            "expression",
                            T.StructType(
                                [
                                    T.StructField(
                                        "items",
                                        T.ArrayType(
                                            T.StructType(
                                                [
                                                    T.StructField("concept", _CONCEPT),
                                                    T.StructField("includeDescendants", T.BooleanType()),
                                                    T.StructField("isExcluded", T.BooleanType()),
                                                ]
                                            )
                                        ),
                                    )
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def read_study_files(spark: SparkSession, location: str, table: str = "study_files") -> DataFrame:
    return read_table(spark, location, table).select("path", "content", "modified_at")


def read_definition_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON files of a folder as study files, with their names as paths."""
    files = spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True)
    return files.select(
        F.element_at(F.split("_metadata.file_path", "/"), -1).alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def definition_files(study_files: DataFrame, prefix: str = DEFINITIONS_PREFIX) -> DataFrame:
    """Definition rows (``definitions/*.json``) with a flag for valid JSON."""
    return study_files.filter(
        F.col("path").startswith(prefix) & F.col("path").endswith(".json")
    ).select("path", "content", F.expr("try_parse_json(content)").isNotNull().alias("valid"))


def invalid_definitions(study_files: DataFrame) -> list[str]:
    """Paths of definition files that are not valid JSON (a small collect)."""
    bad = [r["path"] for r in definition_files(study_files).filter(~F.col("valid")).select("path").collect()]
    for path in bad:
        log.warning("cohort definition %s is not valid JSON; skipped", path)
    return sorted(bad)


def concept_set_items(study_files: DataFrame) -> DataFrame:
    """Every item of every concept set of every parseable definition, for auditing.

    Columns: definition, codeset_id, concept_id, concept_name, concept_code,
    vocabulary_id, domain_id, include_descendants (false when absent).
    Invalid files yield no rows; see ``invalid_definitions``.
    """
    return concept_items(study_files, DEFINITIONS_PREFIX).drop("is_excluded")


def concept_items(study_files: DataFrame, prefix: str = "") -> DataFrame:
    """The rows of :func:`concept_set_items` for definitions below ``prefix``, plus ``is_excluded``."""
    parsed = definition_files(study_files, prefix).filter("valid").select(
        F.col("path").alias("definition"), F.from_json("content", CONCEPT_SETS_SCHEMA).alias("d")
    )
    sets = parsed.select("definition", F.explode("d.ConceptSets").alias("cs"))
    items = sets.select(
        "definition", F.col("cs.id").alias("codeset_id"), F.explode("cs.expression.items").alias("it")
    )
    return items.select(
        "definition",
        F.col("codeset_id").cast("int"),
        F.col("it.concept.CONCEPT_ID").cast("bigint").alias("concept_id"),
        F.col("it.concept.CONCEPT_NAME").alias("concept_name"),
        F.col("it.concept.CONCEPT_CODE").alias("concept_code"),
        F.col("it.concept.VOCABULARY_ID").alias("vocabulary_id"),
        F.col("it.concept.DOMAIN_ID").alias("domain_id"),
        F.coalesce(F.col("it.includeDescendants"), F.lit(False)).alias("include_descendants"),
        F.coalesce(F.col("it.isExcluded"), F.lit(False)).alias("is_excluded"),
    )


def definition_text(study_files: DataFrame, path: str) -> str:
    """The text of one definition file (a single small row)."""
    rows = study_files.filter(F.col("path") == path).select("content").limit(2).collect()
    if not rows:
        raise FileNotFoundError(f"cohort definition {path!r} not found among the study files")
    return rows[0]["content"]


# --- census codebooks (DDI Codebook 2.5) -----------------------------------

_STR = T.StringType()
CODEBOOK_SCHEMA = T.StructType(
    [
        T.StructField("_ID", _STR),
        T.StructField(
            "docDscr",
            T.StructType(
                [
                    T.StructField(
                        "citation",
                        T.StructType(
                            [
                                T.StructField("titlStmt", T.StructType([T.StructField("titl", T.ArrayType(_STR))])),
                                T.StructField(
                                    "prodStmt",
                                    T.StructType(
                                        [
                                            T.StructField("producer", _STR),
                                            T.StructField(
                                                "prodDate",
                                                T.StructType(
                                                    [T.StructField("_date", _STR), T.StructField("_VALUE", _STR)]
                                                ),
                                            ),
                                        ]
                                    ),
                                ),
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField(
            "stdyDscr",
            T.StructType(
                [
                    T.StructField(
                        "citation",
                        T.StructType(
                            [T.StructField("titlStmt", T.StructType([T.StructField("titl", T.ArrayType(_STR))]))]
                        ),
                    ),
                    T.StructField("stdyInfo", T.StructType([T.StructField("abstract", _STR)])),
                ]
            ),
        ),
        T.StructField(
            "fileDscr",
            T.StructType(
                [T.StructField("fileTxt", T.StructType([T.StructField("fileName", _STR)]))]
            ),
        ),
        T.StructField(
            "dataDscr",
            T.StructType(
                [
                    T.StructField(
                        "var",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("_ID", _STR),
                                    T.StructField("_name", _STR),
                                    T.StructField("_dcml", _STR),
                                    T.StructField(
                                        "location",
                                        T.StructType(
                                            [T.StructField("_StartPos", _STR), T.StructField("_width", _STR)]
                                        ),
                                    ),
                                    T.StructField("labl", _STR),
                                    T.StructField("txt", _STR),
                                    T.StructField("varFormat", T.StructType([T.StructField("_type", _STR)])),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
    ]
)

MISSING_DESCRIPTION = "description metadata not available"


def parsed_codebooks(study_files: DataFrame) -> DataFrame:
    """``(path, extract_id, cb)`` with ``cb`` the parsed codebook struct."""
    books = study_files.filter(F.col("path").startswith(CODEBOOKS_PREFIX))
    parsed = books.select("path", F.from_xml("content", CODEBOOK_SCHEMA).alias("cb"))
    return parsed.select("path", F.trim("cb._ID").alias("extract_id"), "cb")


def read_codebook_file(spark: SparkSession, path: str) -> DataFrame:
    """One codebook file as study files."""
    book = spark.read.text(path, wholetext=True)
    return book.select(F.lit(f"{CODEBOOKS_PREFIX}codebook.xml").alias("path"), F.col("value").alias("content"))


def _int(text: Column) -> Column:
    return F.trim(text).cast("int")


def codebook_variables(study_files: DataFrame) -> DataFrame:
    """One row per ``var``: extract_id, name, start_pos, width, decimals, var_type, label, description."""
    books = parsed_codebooks(study_files)
    v = books.select("extract_id", F.explode("cb.dataDscr.var").alias("v"))
    return v.select(
        "extract_id",
        F.trim("v._ID").alias("name"),
        _int(F.col("v.location._StartPos")).alias("start_pos"),
        _int(F.col("v.location._width")).alias("width"),
        F.coalesce(_int(F.col("v._dcml")), F.lit(0)).alias("decimals"),
        F.trim("v.varFormat._type").alias("var_type"),
        F.trim("v.labl").alias("label"),
        F.trim("v.txt").alias("description"),
    )


def extract_metadata(study_files: DataFrame) -> DataFrame:
    """Data dictionary: dataset facts and per-variable descriptions as key/value rows.

    Dataset rows have scope ``dataset`` and keys title, producer,
    production_date, file_name and abstract; variable rows have the variable
    name as scope and key ``description`` (a fallback text when missing).
    """
    books = parsed_codebooks(study_files)
    facts = F.array(
        *[
            F.struct(F.lit(k).alias("key"), F.trim(v).alias("value"))
            for k, v in [
                ("title", F.element_at(F.col("cb.docDscr.citation.titlStmt.titl"), 1)),
                ("producer", F.col("cb.docDscr.citation.prodStmt.producer")),
                ("production_date", F.col("cb.docDscr.citation.prodStmt.prodDate._date")),
                ("file_name", F.col("cb.fileDscr.fileTxt.fileName")),
                ("abstract", F.col("cb.stdyDscr.stdyInfo.abstract")),
            ]
        ]
    )
    dataset = books.select("extract_id", F.inline(facts)).select(
        "extract_id", F.lit("dataset").alias("scope"), "key", "value"
    )
    variables = codebook_variables(study_files).select(
        "extract_id",
        F.col("name").alias("scope"),
        F.lit("description").alias("key"),
        F.coalesce(F.when(F.col("description") != "", F.col("description")), F.lit(MISSING_DESCRIPTION)).alias(
            "value"
        ),
    )
    return dataset.unionByName(variables)


def codebook_layout(study_files: DataFrame, extract_id: str) -> list[dict]:
    """The variable layout of one extract, collected: a codebook holds a few hundred variables at most."""
    rows = codebook_variables(study_files).filter(F.col("extract_id") == extract_id).orderBy("start_pos").collect()
    if not rows:
        raise FileNotFoundError(f"no codebook for extract {extract_id!r} among the study files")
    return [r.asDict() for r in rows]
