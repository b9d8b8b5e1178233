"""Mix the sources of a corpus to target weights by repeating or leaving out whole documents.

A source's target over its size says how many copies of each of its documents
the mix takes, usually a fraction.  Pivotal rounding makes the fractions whole:
two documents meet, words move from one to the other at random until one of
them is taken or left, and the other meets the next.  What moves between the
two stays in the source, so a source misses its target by a part of one
document at most.  The meetings form a tree: groups of bounded size leave one
open document each, and these meet in the groups of the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.sizing import broadcast_if_small
from orrery.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 64
MOST_COPIES = 3
# Up to so many documents that are rounded up, their row numbers are sent to every executor; beyond, whole rows are shuffled.
BROADCAST_ROWS = 500_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size by weight.  No target exceeds ``most`` times its source's
    size; what is over goes to the others by weight.  The level at which the
    shares settle is the largest of those found when the sources are filled
    in the order in which they overflow.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit, everything = F.col("source_size") * float(most), Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = lambda name, total: total - F.coalesce(F.sum(name).over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("limit", limit)
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("heft", F.sum("weight").over(everything))
        .withColumn("level", left("limit", F.col("total")) / left("weight", F.col("heft")))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _meet(state: Column, new: Column, seed: int) -> Column:
    """One meeting: the open document in ``state`` and ``new``; one of them is settled."""
    old = state["open"]
    up, down = old["size"] * (1 - old["share"]), old["size"] * old["share"]
    new_up, new_down = new["size"] * (1 - new["share"]), new["size"] * new["share"]
    rise, fall = F.least(up, new_down), F.least(down, new_up)
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), old["key"], new["key"]), 11)) / F.lit(float(1 << 53))
    rises = chance * (rise + fall) <= fall
    moved = F.when(rises, rise).otherwise(-fall)
    old_settled = F.when(rises, up <= new_down).otherwise(down <= new_up)
    settled = F.when(old_settled, F.struct(old["row"].alias("row"), rises.alias("taken"))).otherwise(
        F.struct(new["row"].alias("row"), (~rises).alias("taken"))
    )

    def still_open(doc: Column, words: Column) -> Column:
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), doc["share"] + words / doc["size"]))
        return F.struct(doc["size"].alias("size"), doc["key"].alias("key"), doc["row"].alias("row"), share.alias("share"))

    return F.struct(
        F.when(old_settled, still_open(new, -moved)).otherwise(still_open(old, moved)).alias("open"),
        F.concat(state["settled"], F.array(settled)).alias("settled"),
    )


def mix_sources(
    documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", keep: tuple[str, ...] = (), seed: int = 7
) -> DataFrame:
    """(id, size, source_size, target, copies, and the columns in ``keep``), a row for each row of ``documents``.

    ``size`` is the text's number of words; ``copies`` (0 to 3) is how often
    the mix takes the document.  The null source is a source of its own.
    Documents without words have no copies.  The same rows and seed give the
    same mix on any partitioning; rows that repeat an id are rounded one by one.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.lit(None).cast("string")
    rows = materialize(
        documents.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"), kept.alias("kept"),
        ),
        "mix-sizes",
    )
    counted = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("n"))
    sources = materialize(source_targets(counted).join(counted.select(F.col("source").alias("same"), "n"), F.col("source").eqNullSafe(F.col("same"))).drop("same"), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(MOST_COPIES)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    planned = rows.join(sources.withColumnRenamed("source", "same").withColumn("rate", rate), F.col("source").eqNullSafe(F.col("same"))).drop("same")

    nodes = planned.where("size > 0").select(
        "source", "n",
        F.struct(F.col("size").cast("double").alias("size"), F.xxhash64("id").alias("key"), "row", (F.col("rate") - F.floor("rate")).alias("share")).alias("doc"),
    )
    most, width, levels = sources.agg(F.max("n")).first()[0] or 0, GROUP, []
    while most:
        group = F.pmod(F.xxhash64(F.lit(width), "doc.key"), F.ceil(F.col("n") / width))
        # Large documents meet first: what stays open at the end is then seldom one of them.
        order = lambda a, b: F.when(a["size"] != b["size"], F.signum(b["size"] - a["size"])).otherwise(
            F.when(a["key"] != b["key"], F.when(a["key"] < b["key"], -1).otherwise(1)).otherwise(F.signum((a["row"] - b["row"]).cast("double")))
        ).cast("int")
        docs = F.array_sort(F.collect_list("doc"), order)
        start = F.struct(F.element_at("docs", 1).alias("open"), F.array().cast("array<struct<row:bigint,taken:boolean>>").alias("settled"))
        level = materialize(
            nodes.groupBy("source", "n", group.alias("group")).agg(docs.alias("docs"))
            .select("source", "n", F.aggregate(F.slice("docs", 2, 1 << 30), start, lambda s, d: _meet(s, d, seed)).alias("end"))
            .select("source", "n", "end.*"),
            "mix-level",
        )
        levels.append(level.select(F.inline("settled")))
        nodes = level.select("source", "n", F.col("open").alias("doc"))
        if width >= most:
            levels.append(nodes.select("doc.row", (F.col("doc.share") >= 0.5).alias("taken")))
            break
        width *= GROUP
    copies = F.floor("rate").cast("long")
    if levels:
        taken = reduce(DataFrame.unionAll, levels).where("taken").select("row", F.lit(1).alias("more"))
        planned = planned.join(broadcast_if_small(taken, BROADCAST_ROWS), "row", "left")
        copies += F.coalesce(F.col("more"), F.lit(0))
    copies = F.when(F.col("size") > 0, copies).otherwise(0)
    return planned.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.cast("long").alias("copies"), *[F.col("kept")[c].alias(c) for c in keep if c != id_col])
