"""Delete runs of lines that an earlier place of the corpus already holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripmart.llm.storage import stored

WORDED = r"[^ \t-\r]"


def _ranked(keyed: DataFrame, keys: list[str]) -> DataFrame:
    """The place in sorted order of every key that occurs more than once.

    Counting comes first and is partial, so a key reaches the sort once however
    common it is. A range partition holds whole keys in order, which makes
    Spark's ascending ids ranks over the whole table.
    """
    repeated = keyed.groupBy(*keys).count().where("count > 1").drop("count")
    return stored(repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("place", F.monotonically_increasing_id()), "line-ranks")


def _word_count(line: Column) -> Column:
    return F.regexp_count(line, F.lit(WORDED + "+"))


def repeated_line_runs(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Lines to delete, as doc_id and line (from 0): those in a run that an earlier place holds too.

    Lines without a word are passed over. A run counts if it has ``min_words``
    words or more. All suffixes of the documents' line sequences are ranked by
    prefix doubling: by their first line, then by pairs of the ranks at a line and 1,
    2, 4, ... lines on; a suffix drops out once its prefix is unique or long
    enough. Suffixes with equal ranks at some length form an interval whose
    longest common prefix has at least that length, so every maximal repeated run is the union of
    the shortest such prefixes that have enough words, taken from both of its ends.
    """
    order = Window.partitionBy("doc_id").orderBy("line")
    # Two hash functions together identify a line.
    lines = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .where(F.col("content").rlike(WORDED))
             .select("doc_id", "line", F.xxhash64("content").alias("h1"), F.hash("content").alias("h2"),
                     F.least(_word_count(F.col("content")), F.lit(min_words)).alias("words")))
    lines = stored(lines.withColumn("at", F.dense_rank().over(order)), "lines")
    first = _ranked(lines, ["h1", "h2"])
    ranks = stored(lines.join(first, ["h1", "h2"]).select("doc_id", "line", "at", "words", F.col("place").alias("rank")).distinct(), "ranked-lines")

    # Lines without a gap between them form stretches; runs lie within one.
    stretch = Window.partitionBy("doc_id", "stretch").orderBy("at")
    placed = ranks.withColumn("stretch", F.col("at") - F.row_number().over(Window.partitionBy("doc_id").orderBy("at")))
    total = F.sum("words").over(stretch)
    placed = placed.withColumn("total", total)
    before = F.col("total") - F.col("words")
    ahead = F.coalesce(*(F.when(F.lead("total", i).over(stretch) - before >= min_words, i + 1) for i in range(min_words)))
    behind = F.coalesce(*(F.when(F.col("total") - F.coalesce(F.lag("total", i + 1).over(stretch), F.when(F.row_number().over(stretch) == i + 1, 0)) >= min_words, i + 1)
                          for i in range(min_words)))
    windows = stored(placed.select("doc_id", "at", ahead.alias("ahead"), behind.alias("behind"))
                     .select("doc_id", F.explode(F.array_distinct(F.array(
                         F.struct(F.col("at").alias("at"), F.col("ahead").alias("size")),
                         F.struct((F.col("at") - F.col("behind") + 1).alias("at"), F.col("behind").alias("size"))))).alias("w"))
                     .where("w.size is not null").select("doc_id", "w.*").distinct(), "line-windows")

    level, gone = ranks.select("doc_id", "at", "rank"), []
    size = 1
    while True:
        # Windows of size to 2 * size - 1 lines: the ranks at their start and at their last ``size`` lines.
        own = windows.where(F.col("size").between(size, 2 * size - 1))
        last = level.select("doc_id", (F.col("at") + size).alias("end"), F.col("rank").alias("rest"))
        keyed = own.withColumn("end", F.col("at") + F.col("size")).join(level, ["doc_id", "at"]).join(last, ["doc_id", "end"])
        earliest = keyed.groupBy("size", "rank", "rest").agg(F.min(F.struct("doc_id", "at")).alias("first"))
        # All but the first place of each window go. Matching places, not ranks, spreads a very common run over all tasks.
        gone.append(keyed.join(earliest.select("size", "first.*"), ["doc_id", "at", "size"], "left_anti")
                    .select("doc_id", F.explode(F.sequence("at", F.col("end") - 1)).alias("at")))
        if 2 * size > min_words:
            break
        pairs = level.join(level.select("doc_id", (F.col("at") - size).alias("at"), F.col("rank").alias("next")), ["doc_id", "at"])
        level = stored(pairs.join(_ranked(pairs, ["rank", "next"]), ["rank", "next"])
                       .select("doc_id", "at", F.col("place").alias("rank")), "ranked-lines")
        size *= 2
    deleted = gone[0]
    for part in gone[1:]:
        deleted = deleted.union(part)
    return deleted.distinct().join(ranks.select("doc_id", "at", "line"), ["doc_id", "at"]).select("doc_id", "line")


def remove_repeated_line_runs(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """The documents with all their columns, without lines that an earlier document or place holds.

    See :func:`repeated_line_runs`. The first place of a run, by doc_id and
    line, stays. n_lines and n_removed are added, in place of columns of these names. A null text stays null, and a text
    of which every line goes is empty. Rows that repeat a doc_id are taken for one
    document, and a row without doc_id stays whole.
    """
    gone = repeated_line_runs(docs, min_words).groupBy(F.col("doc_id").alias("_doc")).agg(F.array_sort(F.collect_set("line")).alias("_gone"))
    lines, gone_list = F.split("text", "\n"), F.col("_gone")
    # What is left lies between neighbouring deleted lines: each part is copied once.
    edges = F.concat(F.array(F.lit(-1)), gone_list, F.array(F.size("_lines")))
    parts = F.transform(F.sequence(F.lit(1), F.size("_edges") - 1), lambda i: F.slice(
        "_lines", F.get("_edges", i - 1) + 2, F.greatest(F.get("_edges", i) - F.get("_edges", i - 1) - 1, F.lit(0))))
    left = F.when(gone_list.isNull(), F.col("text")).otherwise(F.array_join(F.flatten(parts), "\n")).alias("text")
    return (docs.join(gone, F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("_lines", lines).withColumn("_edges", edges)
            .select(*(left if c == "text" else F.col(c) for c in docs.columns if c.lower() not in ("n_lines", "n_removed")),
                    F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_lines"), F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed")))
