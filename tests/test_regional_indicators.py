"""Weighted regional indicators against row-by-row versions."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import sf_dir

from orrery.jobs import census as jobs
from orrery.operators import census as G
from orrery.plans import census_map as plan

LEVEL = {code: level for level, codes in G.EDUCATION_LEVELS.items() for code in codes}


@pytest.mark.parametrize("scale", ["0.001", "odd"])
def test_level_shares_of_two_rounds(spark, scale):
    location, weights = sf_dir(scale), defaultdict(float)
    for year, extract in jobs.ROUNDS.items():
        for r in plan.records(spark, plan.CensusSettings(location=location, extract_id=extract, country="")).collect():
            if r.EDUCPL in LEVEL and None not in (r.ENUTS2_2013, r.PERWT):
                weights[year, r.ENUTS2_2013, LEVEL[r.EDUCPL]] += r.PERWT
    got = {(r[0], r.level): r for r in jobs.census_indicator_change(spark, location).collect()}
    assert got.keys() == {key[1:] for key in weights} and got
    for (region, level), r in got.items():
        shares = []
        for year in jobs.ROUNDS:
            total = sum(w for (y, g, _), w in weights.items() if (y, g) == (year, region))
            shares.append(weights.get((year, region, level), 0) / total if total else None)
        assert [r.share_2011, r.share_2021] == [None if s is None else pytest.approx(s) for s in shares]
        assert r.change == (None if None in shares else pytest.approx(shares[1] - shares[0], abs=1e-6))


@pytest.mark.parametrize("scale", ["0.001", "odd"])
def test_ranking_of_regions(spark, scale):
    location, records = sf_dir(scale), defaultdict(list)
    for r in jobs.microdata_scan(spark, location).collect():
        if r.PERWT is not None:
            records[r.ENUTS2_2013].append(r)
    regions = [int(r.ENUTS2) for r in spark.read.parquet(f"{location}/region_boundaries.parquet").where("CNTRY_NAME = 'Aurelia'").collect()]

    def share(rows, part, whole):
        total = sum(r.PERWT for r in rows if whole(r))
        return sum(r.PERWT for r in rows if part(r)) / total if total else None

    def median(rows):
        rows = sorted((r for r in rows if r.INCWAGE is not None), key=lambda r: r.INCWAGE)
        total, held = sum(r.PERWT for r in rows), 0
        for r in rows:
            held += r.PERWT
            if total and 2 * held >= total - 1e-6:
                return r.INCWAGE
        return None

    expected = {}
    for code in regions:
        rows = records[code]
        expected["low_education", code] = share(rows, lambda r: LEVEL.get(r.EDUCPL) == "PRIMARY", lambda r: r.EDUCPL in LEVEL)
        expected["unemployment", code] = share(rows, lambda r: r.EMPSTAT == 2, lambda r: r.EMPSTAT in (1, 2))
        expected["median_wage", code] = median(rows)
    got = {(r.indicator, r.region_code): r for r in jobs.regional_risk_ranking(spark, location).collect()}
    assert {k: r.value for k, r in got.items()} == {k: v if v is None else pytest.approx(v, abs=1e-6) for k, v in expected.items()}
    for (indicator, _), r in got.items():
        sign = -1 if indicator == "median_wage" else 1
        others = [o.value for (i, _), o in got.items() if i == indicator and o.value is not None]
        assert r.risk_rank == (None if r.value is None else 1 + sum(sign * o > sign * r.value for o in others))


def test_ranking_of_odd_records(spark):
    # Made-up records: no weight, zero weights, equal values and a region without any.
    rows = [(1, 12, 2, 10, 1.5), (1, 70, 1, 20, 1.5), (1, 12, 2, 5, None), (2, 20, 2, 0, 1.0), (2, 40, 1, 30, 1.0), (3, 12, 1, 7, 0.0)]
    records = spark.createDataFrame(rows, "ENUTS2_2013 bigint, EDUCPL bigint, EMPSTAT bigint, INCWAGE bigint, PERWT double")
    regions = spark.createDataFrame([(i, f"r{i}") for i in range(1, 5)], "region_code bigint, region_name string")
    got = {(r.indicator, r.region_code): (r.value, r.risk_rank) for r in G.rank_regions(records, regions).collect()}
    assert [got["low_education", i] for i in range(1, 5)] == [(0.5, 1), (0.5, 1), (None, None), (None, None)]
    assert [got["median_wage", i] for i in range(1, 5)] == [(10.0, 2), (0.0, 1), (None, None), (None, None)]
