"""I-Match fingerprints: hashes of the telling terms of a text, taken over random parts of a lexicon."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tripmart.llm.storage import stored

#: Hexadecimal digits of one hash; a fingerprint has one for each random lexicon.
DIGITS = 8
MASK = 0xFFFFFFFF
#: Parts of a lexicon, so that a term is looked up among a few.
PARTS = 1 << 14


def _terms(text: Column) -> Column:
    """Distinct words of a text as 32-bit hashes, without regard to case and punctuation."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda word: F.hash(word)))


def term_lexicon(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.05) -> DataFrame:
    """The terms within a band of inverse document frequency: term.

    A term belongs to it if at least ``rarest`` and at most ``commonest`` of all
    documents hold it. The lower bound limits the lexicon's size whatever the
    corpus: it has at most 1 / ``rarest`` times as many terms as a document on average.
    Terms are hashes, and words that share one count as one term.
    """
    held = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("held"))
    total = docs.agg(F.count("*").alias("total"))
    # One row with the number of documents.
    return stored(held.join(F.broadcast(total), F.col("held").between(F.col("total") * rarest, F.col("total") * commonest)).select("term"), "lexicon")


def add_fingerprints(docs: DataFrame, lexicon: DataFrame, lexicons: int = 16) -> DataFrame:
    """``docs`` with a column ``fingerprint``, in place of one of that name.

    Of each text the distinct terms in ``lexicon`` count. Each of the random
    ``lexicons`` is a series of ever smaller subsets, each half of the one before; a text is
    hashed over its terms, in sorted order, in the smallest subset that holds any of them. So a
    long text and a short one both hash a term or a few, and a changed passage
    leaves some hashes as they are. Equal texts have equal fingerprints. A text
    without any such term, null or empty ones included, is hashed whole. Rows may repeat, and need no key.
    """
    part = F.col("term").bitwiseAND(F.lit(PARTS - 1))
    parts = docs.sparkSession.range(PARTS).select(F.col("id").cast("int").alias("part")).join(
        lexicon.groupBy(part.alias("part")).agg(F.collect_list("term").alias("terms")), "part", "left")
    # One value, as large as the lexicon, goes to every task; each text then looks up its terms without a shuffle.
    whole_lexicon = parts.agg(F.array_sort(F.collect_list(F.struct("part", F.coalesce("terms", F.array().cast("array<int>")).alias("terms"))))["terms"].alias("_lexicon"))
    held = F.filter(_terms(F.col("text")), lambda term: F.array_contains(F.get("_lexicon", term.bitwiseAND(F.lit(PARTS - 1))), term)).cast("array<long>")

    odd = np.random.default_rng(11).integers(1 << 29, 1 << 30, lexicons) * 2 + 1
    # A product with an odd number deals the terms anew; the subsets are those below a half, a quarter, an eighth ...
    dealt = F.transform(F.array(*(F.lit(int(f)) for f in odd)), lambda factor: F.transform(
        "_terms", lambda term: (term * factor).bitwiseAND(F.lit(MASK))))
    dealt = F.transform(dealt, lambda places: F.struct(places.alias("places"), F.array_min(places).alias("least")))
    # Places with the same highest bit as the least one lie in the smallest subset.
    smallest = lambda d: F.array_sort(F.filter(d["places"], lambda place: place.bitwiseXOR(d["least"]) <= d["least"]))
    hashes = F.transform(dealt, lambda d: F.lpad(F.lower(F.hex(F.hash(smallest(d)).cast("long").bitwiseAND(F.lit(MASK)))), DIGITS, "0"))
    whole = F.substring(F.repeat(F.sha2(F.coalesce("text", F.lit("")), 256), lexicons * DIGITS // 64 + 1), 1, lexicons * DIGITS)
    return (docs.withColumn("_lexicon", whole_lexicon.scalar()).withColumn("_terms", held)
            .select(*(F.col(c) for c in docs.columns if c.lower() != "fingerprint"),
                    F.when(F.size("_terms") > 0, F.array_join(hashes, "")).otherwise(whole).alias("fingerprint")))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes in two fingerprints, 0 to 1; null if either is."""
    places = (F.length(a) / DIGITS).cast("int")
    part = lambda text, i: F.substring(text, i * DIGITS + 1, F.lit(DIGITS))
    equal = F.filter(F.sequence(F.lit(0), places - 1), lambda i: part(a, i) == part(b, i))
    return F.size(equal) / places
