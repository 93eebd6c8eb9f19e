"""Near-duplicate text detection with MinHash signatures and banding.

Each message becomes a set of terms. ``num_bands * rows_per_band`` MinHash
values are computed with built-in hash and array functions (no Python), rows
of one band are hashed into a bucket key, and messages sharing any bucket
become candidate pairs. Candidates are then checked with the exact Jaccard
similarity of their term sets, so every reported pair is a true pair; the
banding makes a pair at similarity s a candidate with probability
1 - (1 - s^r)^b (above 0.999 for s >= 0.8 with the defaults).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.reports import message_terms
from emporium.session import computed_once


def term_sets(texts: DataFrame, text_col: str, min_terms: int) -> DataFrame:
    """Distinct non-NULL texts with their distinct terms, keeping those with >= ``min_terms`` terms.

    Terms are extracted before the ``distinct``, so later expressions read
    the aggregated column instead of re-running the regular expression.
    """
    extracted = texts.where(F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), message_terms(F.col(text_col)).alias("_all")
    )
    return (
        extracted.select("text", F.array_distinct("_all").alias("terms"), F.size("_all").alias("_n"))
        .distinct()
        .where(F.col("_n") >= min_terms)
        .select("text", "terms")
    )


def minhash_signature(terms: Column, num_hashes: int) -> Column:
    """``num_hashes`` MinHash values of a term set, as one array expression.

    Hash function i is ``xxhash64(i, term)``; one lambda over ``sequence``
    keeps the generated code small whatever ``num_hashes`` is.
    """
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_hashes - 1)),
        lambda i: F.array_min(F.transform(terms, lambda t: F.xxhash64(i, t))),
    )


def parity_sketch(terms: Column, part: int) -> Column:
    """64 bits, of which each term of a set turns one over; ``part`` picks another choice of bits.

    Terms that two sets share turn over the same bits, so the sketches differ in no more bits than
    there are terms in only one of the sets.
    """
    one = F.lit(1).cast("bigint")
    return F.aggregate(terms, F.lit(0).cast("bigint"), lambda bits, t: bits.bitwiseXOR(
        F.call_function("shiftleft", one, F.pmod(F.xxhash64(F.lit(-1 - part), t), F.lit(64)).cast("int"))))


def near_duplicate_pairs(
    sets: DataFrame, threshold: float = 0.8, num_bands: int = 20, rows_per_band: int = 5
) -> DataFrame:
    """Pairs (message_a < message_b) whose exact Jaccard similarity is at least ``threshold``.

    Messages meet by the keys of their bands, as hashes. Short messages of common words meet
    very often, so a pair goes on only if the parity sketches differ in few enough bits for the
    threshold, which drops no true pair; texts and terms are joined to the pairs that are left.
    """
    sets = computed_once(sets.withColumn("id", F.xxhash64("text")))
    signed = sets.select(
        "id", F.size("terms").alias("n"), parity_sketch(F.col("terms"), 0).alias("s0"),
        parity_sketch(F.col("terms"), 1).alias("s1"),
        minhash_signature(F.col("terms"), num_bands * rows_per_band).alias("sig"))
    # explode is a plan barrier: the signature is computed once per text, not once per band.
    keyed = signed.select("id", "n", "s0", "s1", "sig", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))).alias("band")).select(
        "id", "n", "s0", "s1",
        F.xxhash64("band", F.slice("sig", F.col("band") * rows_per_band + 1, rows_per_band)).alias("key"),
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    # Sets of a and b terms with similarity s have (a + b) * (1 - s) / (1 + s) terms that only one of them has.
    apart = (F.col("a.n") + F.col("b.n")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    candidates = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))
               & (F.bit_count(F.col("a.s0").bitwiseXOR(F.col("b.s0"))) <= apart)
               & (F.bit_count(F.col("a.s1").bitwiseXOR(F.col("b.s1"))) <= apart))
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
        .distinct()
    )
    ta = sets.select(F.col("id").alias("id_a"), F.col("text").alias("text_a"), F.col("terms").alias("ta"))
    tb = sets.select(F.col("id").alias("id_b"), F.col("text").alias("text_b"), F.col("terms").alias("tb"))
    scored = candidates.join(ta, "id_a").join(tb, "id_b").select(
        F.least("text_a", "text_b").alias("message_a"), F.greatest("text_a", "text_b").alias("message_b"),
        (F.size(F.array_intersect("ta", "tb")) / F.size(F.array_union("ta", "tb"))).cast("double").alias("similarity"),
    )
    return scored.where(F.col("similarity") >= threshold)
