"""ESRI shapefiles as tables: attribute columns plus ``geometry`` as little-endian WKB.

A shapefile set is a ``.shp`` file (shapes), its ``.shx`` index, a ``.dbf``
table (attributes) and often a ``.cpg`` file (encoding).  Spark reads the
files, so they can lie in any file system that it reaches.  One task cuts a
set into records, which is only slicing; the records are then dealt out and
decoded in parallel.  A shape with one outer ring becomes a Polygon, others
a MultiPolygon, and a null shape null.
"""

from __future__ import annotations

import datetime
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orrery.session import ship_package

SHAPE_NULL = 0
POLYGON_TYPES = {5, 15, 25}  # Polygon, PolygonZ, PolygonM (only x, y are read)
WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6
RECORDS_PER_PARTITION = 50_000
RECORDS_SLICED = 1_000  # records that leave the slicing task together

Ring = list[tuple[float, float]]


# --- dBase attributes ---------------------------------------------------------


def dbf_fields(header: bytes) -> list[tuple[str, str, int, int]]:
    """``(name, type, length, decimals)`` of each field of a dBase header."""
    fields = []
    pos = 32
    while pos + 32 <= len(header) and header[pos] != 0x0D:
        raw = header[pos : pos + 32]
        name = raw[:11].split(b"\x00", 1)[0].decode("ascii", "replace").strip()
        fields.append((name, chr(raw[11]), raw[16], raw[17]))
        pos += 32
    return fields


def spark_type(field_type: str, decimals: int) -> str:
    if field_type in ("N", "F"):
        return "double" if decimals > 0 or field_type == "F" else "bigint"
    if field_type == "L":
        return "boolean"
    if field_type == "D":
        return "date"
    return "string"


ARROW_TYPES = {"double": pa.float64(), "bigint": pa.int64(), "boolean": pa.bool_(), "date": pa.date32(), "string": pa.string()}


def parse_value(raw: bytes, field_type: str, decimals: int, encoding: str):
    text = raw.decode(encoding, "replace")
    if field_type == "C":
        text = text.rstrip(" \x00")
        return text if text else None
    text = text.strip(" \x00*")
    if not text:
        return None
    if field_type in ("N", "F"):
        return float(text) if decimals > 0 or field_type == "F" else int(text)
    if field_type == "L":
        return text.upper() in ("T", "Y")
    if field_type == "D":
        return datetime.date(int(text[0:4]), int(text[4:6]), int(text[6:8]))
    return text


# --- geometry -----------------------------------------------------------------


def ring_area(points: Ring) -> float:
    """Signed shoelace area: negative for clockwise rings."""
    s = 0.0
    for (x1, y1), (x2, y2) in zip(points, points[1:] + points[:1]):
        s += x1 * y2 - x2 * y1
    return s / 2.0


def holds(shell: Ring, ring: Ring) -> bool:
    """Whether most corners of ``ring`` lie inside ``shell`` (some may touch its edge)."""
    inside = 0
    edges = list(zip(shell, shell[1:] + shell[:1]))
    for x, y in ring:
        crossings = sum((y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) for (x1, y1), (x2, y2) in edges)
        inside += crossings % 2
    return 2 * inside > len(ring)


def polygons_of(rings: list[Ring]) -> list[list[Ring]]:
    """Rings as polygons, the outer ring first: each hole goes to the smallest outer ring around it.

    Outer rings run clockwise and holes the other way; their order says nothing.
    Where no ring runs clockwise, all directions are taken as reversed.  A
    hole that lies in no outer ring is a polygon of its own.
    """
    areas = [ring_area(ring) for ring in rings]
    if all(area > 0 for area in areas):
        areas = [-area for area in areas]
    shells = sorted((abs(area), i) for i, area in enumerate(areas) if area <= 0)
    polygons = {i: [rings[i]] for _, i in shells}
    for i, area in enumerate(areas):
        if area > 0:
            around = next((shell for size, shell in shells if size >= area and holds(rings[shell], rings[i])), None)
            polygons.setdefault(i if around is None else around, []).append(rings[i])
    return [polygons[i] for i in sorted(polygons)]


def polygon_record_to_wkb(content: bytes) -> bytes | None:
    """WKB of a shapefile's polygon record."""
    (shape_type,) = struct.unpack("<i", content[:4])
    if shape_type == SHAPE_NULL:
        return None
    if shape_type not in POLYGON_TYPES:
        raise ValueError(f"unsupported shape type {shape_type}")
    n_parts, n_points = struct.unpack("<ii", content[36:44])
    bounds = [*struct.unpack(f"<{n_parts}i", content[44 : 44 + 4 * n_parts]), n_points]
    base = 44 + 4 * n_parts
    coords = struct.unpack(f"<{2 * n_points}d", content[base : base + 16 * n_points])
    points = list(zip(coords[0::2], coords[1::2]))
    polygons = polygons_of([points[a:b] for a, b in zip(bounds, bounds[1:])])

    def poly_wkb(rings: list[Ring]) -> bytes:
        out = [struct.pack("<BII", 1, WKB_POLYGON, len(rings))]
        for ring in rings:
            out.append(struct.pack("<I", len(ring)))
            out.append(struct.pack(f"<{2 * len(ring)}d", *[c for p in ring for c in p]))
        return b"".join(out)

    if len(polygons) == 1:
        return poly_wkb(polygons[0])
    return struct.pack("<BII", 1, WKB_MULTIPOLYGON, len(polygons)) + b"".join(poly_wkb(p) for p in polygons)


# --- reading ------------------------------------------------------------------


def shape_sets(spark: SparkSession, path: str) -> DataFrame:
    """``(base, shp, shx, dbf, cpg)``: the files of each set that ``path`` names, a ``.shp`` file or a folder."""
    single = path.endswith(".shp")
    reader = spark.read.format("binaryFile")
    try:
        files = reader.load(path[:-4] + ".*") if single else reader.load(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no shapefile at {path}") from exc
    kind = F.lower(F.element_at(F.split("path", r"\."), -1))
    content = [F.first(F.when(kind == k, F.col("content")), ignorenulls=True).alias(k) for k in ("shp", "shx", "dbf", "cpg")]
    sets = files.filter(kind.isin("shp", "shx", "dbf", "cpg")).groupBy(F.regexp_replace("path", r"\.[^.]*$", "").alias("base")).agg(*content)
    return sets.filter(F.col("shp").isNotNull())


def _slice(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(shape, attributes, encoding)`` of every record, undecoded."""
    for frame in frames:
        for base, shp, shx, dbf, cpg in zip(*(column.to_pylist() for column in frame.columns)):
            if shx is None or dbf is None:
                raise ValueError(f"{base}.shp lacks its {'.shx' if shx is None else '.dbf'} file")
            header, size = struct.unpack("<HH", dbf[8:12])
            encoding = (cpg or b"").decode("ascii", "replace").strip() or "utf-8"
            index = struct.unpack(f">{(len(shx) - 100) // 8 * 2}i", shx[100 : 100 + (len(shx) - 100) // 8 * 8])
            for first in range(0, len(index) // 2, RECORDS_SLICED):
                rows = range(first, min(first + RECORDS_SLICED, len(index) // 2))
                shapes = [shp[2 * index[2 * i] + 8 : 2 * index[2 * i] + 8 + 2 * index[2 * i + 1]] for i in rows]
                values = [dbf[header + i * size : header + (i + 1) * size] for i in rows]
                yield pa.RecordBatch.from_pydict({"shape": shapes, "attributes": values, "encoding": [encoding] * len(rows)})


def read_boundaries(spark: SparkSession, path: str, records_per_partition: int = RECORDS_PER_PARTITION) -> DataFrame:
    """The records of a shapefile set, or of a folder of sets with the same attributes."""
    ship_package(spark)
    sets = shape_sets(spark, path)
    heads = sets.select(F.substring("dbf", 1, 33 + 32 * 255).alias("head"), F.octet_length("shx").alias("n")).collect()
    if not heads:
        raise FileNotFoundError(f"no shapefile at {path}")
    fields = next((dbf_fields(bytes(h["head"])) for h in heads if h["head"]), [])
    n_records = sum(((h["n"] or 100) - 100) // 8 for h in heads)

    def decode(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            columns: list[list] = [[] for _ in fields]
            for row, encoding in zip(frame.column(1).to_pylist(), frame.column(2).to_pylist()):
                at = 1
                for column, (_, kind, length, decimals) in zip(columns, fields):
                    column.append(parse_value(row[at : at + length], kind, decimals, encoding))
                    at += length
            geometry = [polygon_record_to_wkb(shape) for shape in frame.column(0).to_pylist()]
            arrays = [pa.array(c, ARROW_TYPES[spark_type(kind, decimals)]) for c, (_, kind, _, decimals) in zip(columns, fields)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(geometry, pa.binary())], [*[f[0] for f in fields], "geometry"])

    records = sets.select("base", "shp", "shx", "dbf", "cpg").mapInArrow(_slice, "shape binary, attributes binary, encoding string")
    dealt = records.repartition(max(1, -(-n_records // records_per_partition)))
    schema = ", ".join([*[f"`{name}` {spark_type(kind, decimals)}" for name, kind, _, decimals in fields], "geometry binary"])
    return dealt.mapInArrow(decode, schema)
