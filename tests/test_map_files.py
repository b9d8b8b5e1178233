"""Shapefiles and maps made from files.  The shapes, records and codebook are made up for the tests."""

from __future__ import annotations

import random
import struct

import pytest
from conftest import sf_dir

from orrery.jobs import census
from orrery.plans.census_map import CensusFiles, indicator_map_from_files
from orrery.sources import shapefile

CODEBOOK = """<codeBook ID="cx"><dataDscr>
<var ID="ENUTS2_2013" name="ENUTS2_2013" dcml="0"><location StartPos="1" width="3"/></var>
<var ID="EDUCPL" name="EDUCPL" dcml="0"><location StartPos="4" width="2"/></var>
</dataDscr></codeBook>"""


def square(x, y, size, clockwise=True):
    corners = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return corners if clockwise else corners[::-1]


def record(rings):
    points = [p for ring in rings for p in ring]
    starts = [sum(map(len, rings[:i])) for i in range(len(rings))]
    head = struct.pack("<i4dii", 5, 0, 0, 9, 9, len(rings), len(points))
    return head + struct.pack(f"<{len(starts)}i", *starts) + struct.pack(f"<{2 * len(points)}d", *[c for p in points for c in p])


def write_set(base, rows):
    """``rows``: (country, code, name, rings or None)."""
    shapes = [struct.pack("<i", 0) if rings is None else record(rings) for *_, rings in rows]
    shp, shx, at = bytes(100), bytes(100), 100
    for i, shape in enumerate(shapes):
        shp += struct.pack(">ii", i + 1, len(shape) // 2) + shape
        shx += struct.pack(">ii", at // 2, len(shape) // 2)
        at += 8 + len(shape)
    fields = [("CNTRY_NAME", 10), ("ENUTS2", 5), ("region_name", 12)]
    dbf = struct.pack("<4xIHH20x", len(rows), 33 + 32 * 3, 28)
    dbf += b"".join(struct.pack("<11sc4xB15x", name.encode(), b"C", size) for name, size in fields) + b"\r"
    for row in rows:
        dbf += b" " + b"".join(text.encode().ljust(size) for text, (_, size) in zip(row, fields))
    for kind, content in (("shp", shp), ("shx", shx), ("dbf", dbf), ("cpg", b"UTF-8")):
        base.with_suffix(f".{kind}").write_bytes(content)


def test_holes_go_to_the_ring_around_them_in_any_order():
    shells = [square(0, 0, 100), square(200, 0, 100), square(20, 20, 20)]  # the third is an island in the first one's hole
    holes = [square(10, 10, 50, False), square(210, 10, 5, False), square(25, 25, 5, False)]
    want = {frozenset(map(str, group)) for group in ([shells[0], holes[0]], [shells[1], holes[1]], [shells[2], holes[2]])}
    for seed in range(20):
        rings = shells + holes
        random.Random(seed).shuffle(rings)
        found = shapefile.polygons_of(rings)
        assert all(polygon[0] in shells for polygon in found)
        assert {frozenset(map(str, polygon)) for polygon in found} == want
        turned = shapefile.polygons_of([square(0, 0, 9, False)])
        assert turned == [[square(0, 0, 9, False)]]


def test_shapefile_folders_are_read_in_parts(spark, tmp_path):
    rows = [("Aurelia", str(i), f"Région {i}", [square(i, 0, 1)] if i % 5 else None) for i in range(50)]
    write_set(tmp_path / "a", rows[:20])
    write_set(tmp_path / "b", rows[20:])
    shapes = shapefile.read_boundaries(spark, str(tmp_path), records_per_partition=9)
    assert shapes.rdd.getNumPartitions() == 6
    got = {r.ENUTS2: (r.region_name, r.geometry is None) for r in shapes.collect()}
    assert got == {code: (name, rings is None) for _, code, name, rings in rows}
    assert shapefile.read_boundaries(spark, str(tmp_path / "b.shp")).count() == 30


def files_of(tmp_path):
    (tmp_path / "book.xml").write_text(CODEBOOK)
    (tmp_path / "records.txt").write_bytes(b"10112\r\n10112\n10120\n10212\n  112\n10170\n1")
    write_set(tmp_path / "map", [("Aurelia", "101", "Öst", [square(0, 0, 1)]), ("Aurelia", "102", "West", [square(2, 0, 1)]), ("Other", "1", "x", None)])
    return {"codebook": str(tmp_path / "book.xml"), "records": str(tmp_path / "records.txt"), "boundaries": str(tmp_path / "map.shp"),
            "country": "Aurelia", "output": str(tmp_path / "out")}


def test_map_from_files(spark, tmp_path):
    rows = indicator_map_from_files(spark, CensusFiles(**files_of(tmp_path))).collect()
    got = {(r.level, r.region_code): (r.region_name, r["count"], r.norm) for r in rows}
    assert got == {("PRIMARY", 101): ("Öst", 3, 1.0), ("PRIMARY", 102): ("West", 1, 0.0), ("UNIVERSITY", 101): ("Öst", 1, None), ("UNIVERSITY", 102): ("West", None, None)}


@pytest.mark.parametrize("what", ["codebook", "records", "boundaries", "country"])
def test_a_missing_or_empty_file_is_named_and_the_old_map_kept(spark, tmp_path, what):
    paths = files_of(tmp_path)
    indicator_map_from_files(spark, CensusFiles(**paths))
    empty = tmp_path / "empty"
    empty.write_text("")
    for value in ("nowhere", str(empty)):
        with pytest.raises(ValueError, match=value):
            indicator_map_from_files(spark, CensusFiles(**(paths | {what: value})))
    assert spark.read.parquet(paths["output"]).count() == 4


def test_scaled_counts_read_the_records_once(spark):
    plan = census.minmax_normalize(spark, sf_dir("0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "census_lines" not in plan  # only their stored counts are left to read
