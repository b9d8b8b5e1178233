"""Global order without a single-partition window.

Two operations need a global rank or running sum: an exact-size random split
and cumulative class counts for ROC curves.  Both use the bucket-offset
method: rows are assigned to order-preserving buckets, each bucket's total is
computed by a small aggregation (one row per bucket, collected), and the
prefix of earlier buckets is added to a running sum computed inside each
bucket by a window partitioned by bucket.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash-prefix buckets used by the split: 2**16 order-preserving ranges of the
# 64-bit hash, so each holds about n / 65536 rows.
SPLIT_BUCKET_BITS = 16


def rounded_share(n: int, fraction: float) -> int:
    """``round(fraction * n)`` with halves rounded up, computed exactly."""
    return int((Decimal(n) * Decimal(str(fraction))).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def split_hash(key: Column, seed: int) -> Column:
    """A reproducible 64-bit hash of ``key`` under ``seed``."""
    return F.xxhash64(F.lit(int(seed)).cast("long"), key)


def exact_split(
    df: DataFrame,
    key: str,
    fraction: float = 0.8,
    seed: int = 0,
    label_col: str = "split",
    first_label: str = "train",
    second_label: str = "test",
) -> DataFrame:
    """Label exactly ``round(fraction * n)`` rows ``first_label``, the rest ``second_label``.

    Rows are ranked by a seeded hash of ``key`` (ties broken by ``key``), so a
    seed gives the same assignment on any partitioning.  ``key`` must be
    unique.  ``df`` is read twice, so pass a persisted frame.
    """
    bits = SPLIT_BUCKET_BITS
    h = split_hash(F.col(key), seed)
    hashed = df.withColumn("_h", h).withColumn(
        "_bucket", F.shiftright(F.col("_h"), 64 - bits) + F.lit(1 << (bits - 1))
    )
    counts = sorted(
        (r["_bucket"], r["n"]) for r in hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    n = sum(c for _, c in counts)
    k = rounded_share(n, fraction)
    cut_bucket, take = -1, 0
    seen = 0
    for bucket, c in counts:
        if seen + c >= k:
            cut_bucket, take = bucket, k - seen
            break
        seen += c
    if cut_bucket < 0 and counts:
        cut_bucket, take = counts[-1][0] + 1, 0
    first, second = F.lit(first_label), F.lit(second_label)
    cols = df.columns
    bulk = hashed.filter(F.col("_bucket") != cut_bucket).select(
        *cols, F.when(F.col("_bucket") < cut_bucket, first).otherwise(second).alias(label_col)
    )
    # Only the bucket holding the cut needs a rank; it holds about n / 2**bits rows.
    rank = F.row_number().over(Window.orderBy("_h", key))
    edge = (
        hashed.filter(F.col("_bucket") == cut_bucket)
        .withColumn("_rank", rank)
        .select(*cols, F.when(F.col("_rank") <= take, first).otherwise(second).alias(label_col))
    )
    return bulk.unionByName(edge)


def running_totals(
    df: DataFrame, order_col: str, value_cols: list[str], group_col: str | None = None, buckets: int = 64
) -> DataFrame:
    """Add ``<col>_cum``: the sum of ``col`` over rows (of the same group) with ``order_col`` <= this row's.

    ``order_col`` must be unique within a group (aggregate first).  Bucket
    bounds are approximate quantiles per group, computed by one aggregation
    and fixed on the driver, so every pass assigns a row to the same ordered
    bucket; per-bucket totals give each bucket its offset, and a window
    inside each (group, bucket) does the rest.  No window spans a whole group.
    """
    probs = [i / buckets for i in range(1, buckets)]
    x = F.col(order_col)
    gkey = F.col(group_col) if group_col else F.lit("")
    bound_rows = (
        df.groupBy(gkey.alias("_g"))
        .agg(F.percentile_approx(x.cast("double"), probs, 10_000).alias("_q"))
        .collect()
    )
    bounds = {r["_g"]: sorted(set(v for v in (r["_q"] or []) if v is not None)) for r in bound_rows}
    pairs = [item for g, b in bounds.items() if b for item in (F.lit(g), F.array(*[F.lit(float(v)) for v in b]))]
    if pairs:
        per_group = F.element_at(F.create_map(*pairs), gkey)
        bucket = F.coalesce(F.size(F.filter(per_group, lambda b: b < x.cast("double"))), F.lit(0))
        bucket = F.when(per_group.isNull(), F.lit(0)).otherwise(bucket)
    else:
        bucket = F.lit(0)
    ranged = df.withColumn("_g", gkey).withColumn("_bucket", bucket)
    totals = sorted(
        ((r["_g"], r["_bucket"]), [r[c] or 0 for c in value_cols])
        for r in ranged.groupBy("_g", "_bucket").agg(*[F.sum(c).alias(c) for c in value_cols]).collect()
    )
    offsets: dict[tuple, list] = {}
    acc: dict = {}
    for (g, b), sums in totals:
        run = acc.get(g, [0] * len(value_cols))
        offsets[(g, b)] = list(run)
        acc[g] = [a + s for a, s in zip(run, sums)]
    within = (
        Window.partitionBy("_g", "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    key = F.concat_ws("\u0001", F.col("_g").cast("string"), F.col("_bucket").cast("string"))
    out = ranged
    for i, c in enumerate(value_cols):
        entries = [item for (g, b), o in offsets.items() for item in (F.lit(f"{g}\u0001{b}"), F.lit(o[i]))]
        offset = F.coalesce(F.element_at(F.create_map(*entries), key), F.lit(0)) if entries else F.lit(0)
        out = out.withColumn(f"{c}_cum", F.sum(c).over(within) + offset)
    return out.drop("_bucket", "_g")
