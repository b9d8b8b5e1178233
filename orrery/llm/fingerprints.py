"""SimHash fingerprints of documents and the search for near ones.

Every word votes on 64 signed bits with the bits of its hash; long words,
which are rarer, weigh more.  Texts that share most of their weighted words
get fingerprints that differ in few bits.  The search cuts fingerprints into
blocks: two that differ in at most ``radius`` bits agree in at least one of
``radius + 1`` blocks, so each block's table finds its share of the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.session import materialize

BITS = 64
# A sum holds four counters of 16 bits; no stretch of this many words overflows one, or the sign.
_FOUR_COUNTERS = 0x0001000100010001
LONGEST = 12
STRETCH = 0x7FFF // LONGEST**2
SPACE = r"[\x20\x09-\x0D]+"


def fingerprint_texts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by ``fingerprint`` (bigint); the other columns identify a text.

    Rows that are equal in all other columns are one text.  A text without
    words has fingerprint 0.  Case doesn't matter.
    """
    keys = [c for c in texts.columns if c != text_col]
    words = texts.select(*keys, F.posexplode(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), SPACE)).alias("at", "word"))
    length = F.least(F.length("word"), F.lit(LONGEST))
    votes = words.select(*keys, F.floor(F.col("at") / STRETCH).alias("stretch"), F.xxhash64("word").alias("h"), (length * length).cast("long").alias("w"))
    stretches = votes.groupBy(*keys, "stretch").agg(
        F.sum("w").alias("total"),
        *[F.sum(F.shiftright("h", i).bitwiseAND(F.lit(_FOUR_COUNTERS)) * F.col("w")).alias(f"v{i}") for i in range(16)],
    )
    counts = stretches.groupBy(*keys).agg(
        F.sum("total").alias("total"),
        *[F.sum(F.shiftrightunsigned(f"v{i % 16}", i // 16 * 16).bitwiseAND(F.lit(0xFFFF))).alias(f"v{i}") for i in range(BITS)],
    )
    fingerprint = F.lit(0).cast("long")
    for i in range(BITS):
        fingerprint = fingerprint.bitwiseOR(F.when(2 * F.col(f"v{i}") > F.col("total"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(0))
    return counts.select(*keys, fingerprint.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """(query, fingerprint, distance): all distinct fingerprints within ``radius`` bits of each distinct query.

    Both frames have a column ``fingerprint``.  Nulls are near nothing.
    """
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    blocks = lambda c: F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.shiftrightunsigned(F.shiftleft(c, BITS - stop), BITS - stop + start).alias("block"))
        for i, (start, stop) in enumerate(zip(edges, edges[1:]))
    ])).alias("key")
    left = queries.select(F.col("fingerprint").alias("query")).distinct()
    right = fingerprints.select("fingerprint").distinct()
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    pairs = left.select("query", blocks(F.col("query"))).join(right.select("fingerprint", blocks(F.col("fingerprint"))), "key")
    return pairs.where(distance <= radius).select("query", "fingerprint", distance.alias("distance")).distinct()


def with_next_id(ids: DataFrame, id_col: str) -> DataFrame:
    """Add ``next_id``: the next smaller id; the smallest is followed by the largest.

    Ids are numbers without repeats.  They are put in order in ranges of like
    size, and only the ends of the ranges meet in one place.
    """
    bounds = sorted(set(ids.approxQuantile(id_col, [i / 200 for i in range(1, 200)], 0.001)))
    part = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<double>"), lambda b: b < F.col(id_col))) if bounds else F.lit(0)
    parted = ids.withColumn("part", part)
    ends = sorted(parted.groupBy("part").agg(F.max(id_col).alias("top")).collect())
    below = {p: ends[i - 1]["top"] for i, (p, _) in enumerate(ends)}
    after = F.element_at(F.create_map(*[F.lit(x) for item in below.items() for x in item]), F.col("part")) if below else F.lit(None)
    follows = F.lead(id_col).over(Window.partitionBy("part").orderBy(F.col(id_col).desc()))
    return parted.withColumn("next_id", F.coalesce(follows, after)).drop("part")


def edit_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints follow an edit: each text against itself with its end replaced by the next document's beginning.

    (id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next, n_near).  The edited text replaces the last half of the characters
    (rounded down) by as many of the next document, in descending order of
    ids; ``near_next`` compares with that document itself, and
    ``n_near`` counts all other documents whose fingerprints differ in at most
    three bits.  A null text is empty.  A lone document is its own next.  Rows that repeat an id are one
    document with one of their texts; a null id is left out.
    """
    texts = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = materialize(with_next_id(materialize(texts.groupBy("id").agg(F.max(F.length("text")).cast("long").alias("n_chars")), "lengths"), "id"), "order")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    heads = texts.join(order.select(F.col("next_id").alias("id"), F.col("id").alias("before"), half.alias("half")), "id").select(
        F.col("before").alias("id"), F.expr("left(text, half)").alias("head"), "half"
    )
    pairs = texts.join(heads, "id").select("id", "text", F.concat(F.expr("left(text, char_length(text) - half)"), "head").alias("edited"))
    version = lambda edited, digest, text: F.struct(F.lit(edited).alias("edited"), digest.alias("digest"), text.alias("text"))
    both = pairs.select("id", F.inline(F.array(
        version(False, F.lit(None).cast("binary"), F.col("text")), version(True, F.unhex(F.sha2("edited", 256)), F.col("edited"))
    )))
    prints = materialize(fingerprint_texts(both), "fingerprints")
    own = prints.where("not edited").select("id", "fingerprint")
    edited = prints.where("edited").select("id", F.lower(F.hex("digest")).alias("edited_sha256"), F.col("fingerprint").alias("edited_fingerprint"))
    following = own.select(F.col("id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    copies = own.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    near = near_fingerprints(own, own).join(copies, "fingerprint").groupBy(F.col("query").alias("fingerprint")).agg((F.sum("copies") - 1).alias("n_near"))
    near = materialize(near, "near-counts")
    as_text = lambda c: F.lpad(F.lower(F.hex(c)), BITS // 4, "0")
    return (
        order.join(own, "id").join(edited, "id").join(following, "next_id").join(near, "fingerprint")
        .select(
            F.col("id").alias(id_col), "n_chars", "edited_sha256",
            as_text("fingerprint").alias("fingerprint"), as_text("edited_fingerprint").alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"), "n_near",
        )
    )
