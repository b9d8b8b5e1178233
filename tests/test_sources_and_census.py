"""Readers (CDM, codebooks, fixed-width records, CSV, cohort table) and census operators."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from orrery.functions.colors import ramp_fill
from orrery.operators import census as G
from orrery.plans.census_map import CensusSettings, indicator_map
from orrery.sources import cdm
from orrery.sources.cohort_table import COHORT_COLUMNS, COHORT_SCHEMA, cohort_counts, read_cohorts, write_cohort
from orrery.sources.csvio import read_csv, write_csv
from orrery.sources.microdata import cut_records
from orrery.sources.study_files import codebook_variables, extract_metadata, read_study_files

D = dt.date


def test_cdm_read_checks_tables_and_types(spark):
    loc = sf_dir("0.01")
    df = cdm.read_cdm(spark, loc, "drug_exposure")
    assert [f.simpleString() for f in df.schema.fields] == [
        "person_id:bigint", "drug_concept_id:bigint", "drug_exposure_start_date:date",
        "days_supply:int", "quantity:double", "route_concept_id:bigint",
    ]
    with pytest.raises(cdm.MissingTableError):
        cdm.read_cdm(spark, tempfile.mkdtemp(), "person")
    bad = tempfile.mkdtemp()
    spark.createDataFrame([(1, "x")], "person_id bigint, year_of_birth string").write.parquet(f"{bad}/person.parquet")
    with pytest.raises(cdm.SchemaMismatchError):
        cdm.read_cdm(spark, bad, "person", ["person_id", "year_of_birth"])
    with pytest.raises(cdm.SchemaMismatchError):
        cdm.read_cdm(spark, bad, "person", ["person_id", "gender_concept_id"])


def test_inventory_skips_staging_and_non_cdm_tables(spark):
    loc = tempfile.mkdtemp()
    for name in ("person", "stg_person", "lineitem"):
        spark.range(3).withColumnRenamed("id", "person_id").write.parquet(f"{loc}/{name}.parquet")
    spark.range(2).write.parquet(f"{loc}/concept_ancestor")
    rows = {r.table_name: r.n_rows for r in cdm.table_inventory(spark, loc).collect()}
    assert rows == {"person": 3, "concept_ancestor": 2}


def _codebook_truth(location):
    import duckdb

    out = {}
    rows = duckdb.sql(f"SELECT path, content FROM '{location}/study_files.parquet' WHERE path LIKE 'codebooks/%'").fetchall()
    for _, content in rows:
        root = ET.fromstring(content)
        ns = {"d": root.tag.split("}")[0].strip("{")}
        for var in root.iter(f"{{{ns['d']}}}var"):
            loc = var.find("d:location", ns)
            txt = var.find("d:txt", ns)
            out[(root.get("ID"), var.get("ID"))] = (
                int(loc.get("StartPos")), int(loc.get("width")), int(var.get("dcml") or 0),
                var.find("d:varFormat", ns).get("type"), var.find("d:labl", ns).text.strip(),
                txt.text.strip() if txt is not None else None,
            )
    return out


def test_codebook_variables_match_an_xml_parse(spark):
    loc = sf_dir("0.01")
    truth = _codebook_truth(loc)
    got = {
        (r.extract_id, r.name): (r.start_pos, r.width, r.decimals, r.var_type, r.label, r.description)
        for r in codebook_variables(read_study_files(spark, loc)).collect()
    }
    assert got == truth


def test_extract_metadata(spark):
    loc = sf_dir("0.01")
    rows = {(r.extract_id, r.scope, r.key): r.value for r in extract_metadata(read_study_files(spark, loc)).collect()}
    assert rows[("cx2021", "dataset", "title")] == "Population census 2021, person sample"
    assert rows[("cx2021", "dataset", "production_date")] == "2023-06-30"
    assert rows[("cx2021", "dataset", "file_name")] == "cx2021.dat"
    assert rows[("cx2021", "YEAR", "description")] == "description metadata not available"
    truth = _codebook_truth(loc)
    for (extract, name), value in truth.items():
        assert rows[(extract, name, "description")] == (value[5] or "description metadata not available")


def test_fixed_width_fields(spark):
    layout = [
        {"name": "A", "start_pos": 1, "width": 3, "decimals": 0},
        {"name": "B", "start_pos": 4, "width": 3, "decimals": 0},
        {"name": "C", "start_pos": 7, "width": 5, "decimals": 2},
    ]
    # made-up records: a clean one, one with CRLF, blanks, a letter and an inner blank, a truncated line
    lines = ["10101201250", "10101201250\r", "101   01250", "1x10121 250", "1010120"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in cut_records(df, layout).collect()]
    assert got == [(101, 12, 12.5), (101, 12, 12.5), (101, None, 12.5), (None, 12, None), (101, 12, None)]


def test_wide_fixed_width_numbers_stay_whole(spark):
    layout = [{"name": "N", "start_pos": 1, "width": 19, "decimals": 0}]
    cut = lambda x: cut_records(spark.createDataFrame([(x,)], "line string"), layout).first()[0]
    assert (cut("0000000000000000042"), cut("9000000000000000001")) == (42, 9000000000000000001)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT|CAST_OVERFLOW"):
        cut("9999999999999999999")


def test_cdm_read_sees_a_replaced_file(spark, tmp_path):
    person = spark.read.parquet(f"{sf_dir('0.01')}/person.parquet").limit(5)
    target = tmp_path / "person.parquet"
    person.coalesce(1).write.parquet(str(target))
    assert cdm.read_cdm(spark, str(tmp_path), "person").count() == 5
    stamp = os.stat(target)
    person.drop("year_of_birth").coalesce(1).write.mode("overwrite").parquet(str(target))
    os.utime(target, ns=(stamp.st_atime_ns, stamp.st_mtime_ns))
    with pytest.raises(cdm.SchemaMismatchError, match="year_of_birth"):
        cdm.read_cdm(spark, str(tmp_path), "person")


@pytest.mark.parametrize("missing", [{"country": "Nowhere"}, {"extract_id": "cx1900"}])
def test_missing_census_input_keeps_the_old_map(spark, tmp_path, missing):
    kept = tmp_path / "map"
    spark.range(3).write.parquet(str(kept))
    settings = {"location": sf_dir("0.01"), "extract_id": "cx2021", "country": "Aurelia", "output": str(kept)} | missing
    with pytest.raises(Exception, match="Nowhere|cx1900"):
        indicator_map(spark, CensusSettings(**settings))
    assert spark.read.parquet(str(kept)).count() == 3


def test_csv_round_trip_keeps_all_null_numeric_columns(spark):
    df = spark.createDataFrame([(1, None, 2.5), (2, None, None)], "id bigint, empty bigint, x double")
    path = os.path.join(tempfile.mkdtemp(), "out")
    write_csv(df, path)
    write_csv(df, path)  # overwrite
    back = read_csv(spark, path, "id bigint, empty bigint, x double")
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())
    assert dict(read_csv(spark, path).dtypes)["empty"] == "string"  # what inference alone would give


def test_cohort_table_replaces_only_given_ids(spark):
    table = os.path.join(tempfile.mkdtemp(), "cohort")
    rows = [(1, 10, D(2020, 1, 1), D(2020, 2, 1)), (2, 11, D(2020, 1, 1), D(2020, 3, 1))]
    both = spark.createDataFrame(rows, "cohort_definition_id int, subject_id bigint, cohort_start_date date, cohort_end_date date")
    write_cohort(both, table, [1, 2])
    empty = spark.createDataFrame([], COHORT_SCHEMA).select(*COHORT_COLUMNS)
    for _ in range(2):
        write_cohort(empty, table, [1])
    stored = read_cohorts(spark, table)
    assert [tuple(r) for r in stored.collect()] == [rows[1]]
    counts = {r.cohort_definition_id: r.n_rows for r in cohort_counts(spark, stored, [1, 2, 3]).collect()}
    assert counts == {1: 0, 2: 1, 3: 0}


def test_recode_minmax_and_key_cast(spark):
    counts = spark.createDataFrame([(1, 12), (1, 30), (2, 73), (3, None)], "r bigint, EDUCPL bigint")
    levels = [r.level for r in G.recode(counts, "EDUCPL").orderBy("r", "EDUCPL").collect()]
    assert levels == ["PRIMARY", None, "UNIVERSITY", None]
    df = spark.createDataFrame(
        [("a", 10), ("a", 20), ("a", 30), ("a", None), ("b", 7), ("b", 7)], "level string, count bigint"
    )
    got = sorted((r.level, r["count"] if r["count"] is not None else -1, r.norm) for r in G.minmax(df).collect())
    assert got == [("a", -1, None), ("a", 10, 0.0), ("a", 20, 0.5), ("a", 30, 1.0), ("b", 7, None), ("b", 7, None)]
    keys = spark.createDataFrame([(" 201 ",), ("202",)], "ENUTS2 string")
    assert [r.region_code for r in G.cast_region_key(keys).collect()] == [201, 202]
    with pytest.raises(Exception, match="not an integer"):
        G.cast_region_key(spark.createDataFrame([("2x1",)], "ENUTS2 string")).collect()


def test_ramp_colours(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (0.5,), (None,)], "n double")
    assert [r.f for r in df.select(ramp_fill(F.col("n")).alias("f")).collect()] == ["#FFFFFF", "#B22222", "#D99191", None]


def test_choropleth_base_panel_orders_regions(spark):
    shapes = spark.createDataFrame([(3, b"c"), (1, b"a"), (2, b"b")], "region_code bigint, geometry binary")
    ind = spark.createDataFrame([], "level string, region_code bigint, count bigint, norm double, geometry binary")
    base = {r.region_code: (r.norm, r.fill) for r in G.choropleth_layer(ind, shapes).collect()}
    assert base == {1: (0.0, "#FFFFFF"), 2: (0.5, "#D99191"), 3: (1.0, "#B22222")}
