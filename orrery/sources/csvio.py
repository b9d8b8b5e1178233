"""CSV stage outputs: written with a header, read back with declared types.

Nulls are written as empty fields and read back as nulls.  Reads take a
schema so that a column that is null in every row keeps its numeric type
instead of being inferred as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV under ``path``, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).option("nullValue", "").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read headed CSV; with ``schema`` the types are declared, else inferred."""
    reader = spark.read.option("header", True).option("nullValue", "").option("mode", "FAILFAST")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).csv(path)
