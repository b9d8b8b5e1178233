"""Each job against its DuckDB reference statement over the same tables."""

from __future__ import annotations

import os

import pytest

from conftest import sf_dir
from helpers import duck, rows_of_duck, rows_of_spark, sort_key
from orrery.jobs import reference_sql, sql_names
from orrery.jobs.registry import JOBS

SCALE = os.environ.get("ORRERY_TEST_SCALE", "0.01")

# Jobs whose result order is part of the result.
ORDERED = {"table_preview"}


@pytest.mark.parametrize("name", sql_names())
def test_job_matches_reference_sql(spark, name):
    location = sf_dir(SCALE)
    df = JOBS[name](spark, location)
    cols, expected = rows_of_duck(duck(location), reference_sql(name))
    assert df.columns == cols
    got = rows_of_spark(df)
    if name not in ORDERED:
        got, expected = sorted(got, key=sort_key), sorted(expected, key=sort_key)
    assert len(got) == len(expected)
    assert got == expected
