"""Find documents that contain items of a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripmart.llm.storage import stored

SHINGLE = 5


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")


def _shingles(words: str, size: int, join) -> Column:
    """``join`` of every ``size`` neighbouring elements of an array column."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: join(*(F.get(words, i + j) for j in range(size))))


def _text_of(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item (item_id, text) of which it holds ``threshold`` or more.

    Containment is the share of an item's distinct five-word shingles that occur in the
    document, however long that is; an item of fewer words is one shingle. Case is ignored.

    Items are partitioned by size, in powers of two. The signature of an item is
    its smallest shingle hashes, just so many that a document lacking all of them would
    lack more than the threshold allows for any item of the partition. So a document
    that shares no signature hash is ruled out for certain, and the rest are verified by
    comparing shingles as text.

    Returns doc_id, item_id, n_shingles, n_shared and containment. Null or
    empty texts contain nothing and are contained in nothing; equal rows count once; items that
    repeat an item_id with another text are looked for separately, and the fuller match is returned.
    """
    sized = (items.select("item_id", F.xxhash64("text").alias("version"), _words("text").alias("words")).distinct()
             .withColumn("size", F.least(F.size("words"), F.lit(SHINGLE))).where("size > 0"))
    # An item of up to SHINGLE words is one shingle of that size.
    shingle = F.coalesce(*(F.when(F.col("size") == n, _shingles("words", n, _text_of)) for n in range(1, SHINGLE + 1)))
    known = stored(sized.withColumn("shingles", F.array_distinct(shingle)).withColumn("n_shingles", F.size("shingles"))
                   .select("item_id", "version", "size", "n_shingles", "shingles"), "benchmark-items")
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())

    largest = F.pow(2, F.ceil(F.log2("n_shingles")))
    least = F.floor((1 - threshold) * largest + 1e-9).cast("int") + 1
    word_hashes = lambda words: F.transform(words, lambda w: F.xxhash64(w))
    hashes = F.transform("shingles", lambda s: F.aggregate(F.split(s, " "), F.lit(0).cast("long"), lambda h, w: F.xxhash64(h, F.xxhash64(w))))
    chained = lambda *parts: _chain(list(parts))
    signatures = stored(known.select("item_id", "version", F.explode(F.slice(F.array_sort(hashes), 1, least)).alias("hash")), "signatures")

    hashed = docs.select("doc_id", word_hashes(_words("text")).alias("words"))
    found = None
    for size in sizes:
        part = hashed.select("doc_id", F.explode(_shingles("words", size, chained)).alias("hash"))
        found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, n_shingles int, n_shared long, containment double")
    # Stored tables let Spark see that signatures are small and need no shuffle of the documents.
    candidates = stored(found.join(signatures, "hash").select("doc_id", "item_id", "version").distinct(), "candidates")

    suspects = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", _words("text").alias("words"))
    held = None
    for size in sizes:
        part = suspects.select("doc_id", F.explode(F.array_distinct(_shingles("words", size, _text_of))).alias("shingle"))
        held = part if held is None else held.union(part)
    wanted = known.select("item_id", "version", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = (held.distinct().join(wanted, "shingle").join(candidates, ["doc_id", "item_id", "version"])
              .groupBy("doc_id", "item_id", "version", "n_shingles").agg(F.count("*").alias("n_shared"))
              .withColumn("containment", F.col("n_shared") / F.col("n_shingles")).where(F.col("containment") >= threshold - 1e-9))
    best = F.max_by(F.struct("n_shingles", "n_shared", "containment"), F.struct("containment", "n_shingles"))
    return shared.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _chain(hashes: list[Column]) -> Column:
    """One hash of several, each mixed into the last."""
    value = F.lit(0).cast("long")
    for h in hashes:
        value = F.xxhash64(value, h)
    return value
