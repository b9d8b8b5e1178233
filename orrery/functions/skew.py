"""Splitting hot keys of a join.

A person may hold a large share of an event table.  Joined on the person
id alone, all of that person's events meet in one task, and the aggregation
that follows inherits the partitioning, so nothing splits them later.  The
keys above a row budget are found by one aggregation (partial on the map
side); there can be at most ``total_rows / budget`` of them, so they are
collected.  Each hot key's rows are spread over ``ceil(rows / budget)`` salt
buckets by a hash of the row, and the other side's row for that key is
repeated once per bucket; all other keys keep salt 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of one key that one task should receive at most.
HOT_KEY_ROWS = 2_000_000


def hot_keys(frames: dict[str, DataFrame], key: str, max_rows: int = HOT_KEY_ROWS) -> dict[str, dict[int, int]]:
    """Per frame name, ``{key value: salt buckets}`` for keys with more than ``max_rows`` rows.

    All frames are counted in one job over their key column only.
    """
    parts = [df.select(F.lit(name).alias("_frame"), F.col(key).alias("_key")) for name, df in frames.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rows = (
        union.groupBy("_frame", "_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > max_rows)
        .select("_frame", "_key", F.ceil(F.col("_n") / F.lit(max_rows)).cast("int").alias("_salts"))
        .collect()
    )
    out: dict[str, dict[int, int]] = {name: {} for name in frames}
    for r in rows:
        out[r["_frame"]][r["_key"]] = int(r["_salts"])
    return out


def _salt_table(spark: SparkSession, hot: dict[int, int], key_type: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(list(hot.items()), f"_hot_key {key_type}, _salts int"))


def salt_rows(df: DataFrame, key: str, hot: dict[int, int], key_type: str = "bigint") -> tuple[DataFrame, Column]:
    """``df`` plus ``_salt``: a row hash bucket for hot keys, 0 otherwise."""
    if not hot:
        return df.withColumn("_salt", F.lit(0)), F.col("_salt")
    table = _salt_table(df.sparkSession, hot, key_type)
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.join(table, F.col(key) == F.col("_hot_key"), "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_salts")).cast("int"))
    )
    return salted.drop("_hot_key", "_salts"), F.col("_salt")


def replicate_rows(df: DataFrame, key: str, hot: dict[int, int], key_type: str = "bigint") -> DataFrame:
    """``df`` plus ``_rsalt``: each hot key's row once per salt bucket, other rows once with 0."""
    if not hot:
        return df.withColumn("_rsalt", F.lit(0))
    table = _salt_table(df.sparkSession, hot, key_type)
    buckets = F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
    return (
        df.join(table, F.col(key) == F.col("_hot_key"), "left")
        .withColumn("_rsalt", F.explode(buckets))
        .drop("_hot_key", "_salts")
    )
