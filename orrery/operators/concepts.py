"""Concept sets and the concept hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.sizing import broadcast_if_small


def expand_concepts(
    items: DataFrame,
    concept_ancestor: DataFrame,
    keys: tuple[str, ...] = ("definition", "codeset_id"),
    items_small: bool | None = None,
) -> DataFrame:
    """Listed concepts plus, where ``include_descendants`` is set, all their descendants.

    ``items`` has ``keys``, ``concept_id`` and ``include_descendants``.  The
    result has one row per distinct ``(*keys, concept_id)``; a listed concept
    counts even when the hierarchy has no row for it.  Items come from
    definition files and are few, so they are broadcast after a size check
    (skipped when the caller already knows, e.g. from a parsed definition,
    via ``items_small``) and the hierarchy is streamed past them.
    """
    listed = items.select(*keys, "concept_id", "include_descendants")
    wanted = listed.filter("include_descendants")
    if items_small is None:
        small = broadcast_if_small(wanted)
    else:
        small = F.broadcast(wanted) if items_small else wanted
    below = small.join(
        concept_ancestor.select("ancestor_concept_id", "descendant_concept_id"),
        F.col("concept_id") == F.col("ancestor_concept_id"),
        "inner",
    ).select(*keys, F.col("descendant_concept_id").alias("concept_id"))
    return listed.select(*keys, "concept_id").unionByName(below).distinct()


def expand_with_exclusions(
    items: DataFrame,
    concept_ancestor: DataFrame,
    keys: tuple[str, ...] = ("definition", "codeset_id"),
    items_small: bool | None = None,
) -> DataFrame:
    """What the items of each set reach, without anything that its items with ``is_excluded`` reach."""
    reached = expand_concepts(items, concept_ancestor, (*keys, "is_excluded"), items_small)
    judged = reached.groupBy(*keys, "concept_id").agg(F.bool_or("is_excluded").alias("is_excluded"))
    return judged.filter(~F.col("is_excluded")).drop("is_excluded")


def ancestor_counts(concept_ancestor: DataFrame) -> DataFrame:
    """``(concept_id, n_ancestors)``: hierarchy rows per descendant concept (self row included)."""
    return concept_ancestor.groupBy(F.col("descendant_concept_id").alias("concept_id")).agg(
        F.count(F.lit(1)).alias("n_ancestors")
    )


def with_ancestors(events: DataFrame, concept_col: str, concept_ancestor: DataFrame) -> DataFrame:
    """One row per (event, hierarchy row whose descendant is the event's concept).

    Adds ``ancestor_concept_id``; events whose concept has no hierarchy row vanish.
    """
    ca = concept_ancestor.select("ancestor_concept_id", "descendant_concept_id")
    return events.join(ca, F.col(concept_col) == F.col("descendant_concept_id"), "inner").drop(
        "descendant_concept_id"
    )
