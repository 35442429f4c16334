"""Find fixed phrases by the flow through a de Bruijn graph of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from tripmart.llm.arrays import BYTE_VALUE, Rolling, U, mix, pieces_between, text_chunks
from tripmart.llm.storage import stored, task_count

#: Bytes between words, and bytes that end a piece of text; no phrase spans two pieces.
GAP, STOP = np.zeros(256, bool), np.zeros(256, bool)
GAP[list(b" \t")] = True
STOP[list(b".,;:!?\n\v\f\r")] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Counts of up to 15 digits, so that the product of two and a million fits a decimal.
COUNT = "decimal(15,0)"


def _edges(docs: DataFrame, chunk: int = 1 << 23) -> DataFrame:
    """The weighted edges of the graph, in parts to be summed: lang, bucket, node, next, n.

    Each word of a piece begins one edge: ``node`` is it and the word after it,
    ``next`` the third word. At the end of a piece the node has one word, or
    next is empty. Equal edges are summed per stretch of text before they
    move. Those of a bucket, which holds all edges of its nodes, travel as the sorted lines of one
    text: that compresses to half the size of a row for each edge.
    """
    buckets = 4 * task_count(docs)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for _, data, offsets in text_chunks(texts, chunk):
                    bucket, lines = _lines(data, offsets, buckets)
                    yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(lines)), "bucket": bucket, "lines": lines})

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    dealt = texts.mapInArrow(grams, "lang string, bucket long, lines string").repartition("lang", "bucket")
    part = F.split("line", "\t")
    return (dealt.select("lang", "bucket", F.explode(F.split("lines", "\n")).alias("line"))
            .select("lang", "bucket", part[0].alias("node"), part[1].alias("next"), part[2].cast("long").alias("n")))


def _lines(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, pa.Array]:
    """Buckets, and the edges of each as lines of node, next and n with tabs between them."""
    data = LOWER[data]
    stop = STOP[data]
    between = GAP[data] | stop
    start, end, row = pieces_between(between, offsets)
    if not len(start):
        return np.zeros(0, np.int64), pa.array([], pa.string())
    piece = np.cumsum(stop)[start] + row
    spans = np.concatenate([[0], np.cumsum(end - start)])
    data = data[~between]
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(spans), pa.py_buffer(data)).dictionary_encode()
    code = words.indices.to_numpy()
    after = [np.full(len(code), -1, np.int32) for _ in range(2)]
    for i, codes in enumerate(after, 1):
        codes[:-i] = np.where(piece[i:] == piece[:-i], code[i:], -1)
    edges = pa.table({"a": code, "b": after[0], "c": after[1]}).group_by(["a", "b", "c"]).aggregate([([], "count_all")])

    _, ends, text = words.dictionary.buffers()
    ends = np.frombuffer(ends, np.int64)[:len(words.dictionary) + 1]
    name = np.append(Rolling(BYTE_VALUE[np.frombuffer(text, np.uint8)[:ends[-1]]]).of(ends[:-1], ends[1:]), U(0))
    a, b = edges["a"].to_numpy(), edges["b"].to_numpy()
    bucket = (mix(name[a] + mix(name[b])) % U(buckets)).astype(np.int64)
    rank = np.empty(len(name), np.int64)
    rank[pc.sort_indices(words.dictionary).to_numpy()] = np.arange(len(name) - 1)
    rank[-1] = -1
    order = np.lexsort((rank[b], rank[a], bucket))
    edges, bucket = edges.take(order), bucket[order]
    word = lambda c: words.dictionary.take(pc.if_else(pc.less(edges[c], 0), None, edges[c]))
    node = pc.binary_join_element_wise(word("a"), word("b"), pa.scalar(" ", pa.large_string()), null_handling="skip")
    line = pc.binary_join_element_wise(node, pc.fill_null(word("c"), ""), edges["count_all"].cast(pa.large_string()), pa.scalar("\t", pa.large_string()))
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    lists = pa.LargeListArray.from_arrays(np.append(first, len(bucket)), line.combine_chunks())
    return bucket[first], pc.binary_join(lists, pa.scalar("\n", pa.large_string())).cast(pa.string())


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Occurrences of all phrases of one to three words found ``least`` times or more: lang, phrase, size, n.

    Only edges are counted in the texts. What flows out of a node, pieces that end there
    included, is the count of its two words; the flow of all nodes that begin with a word is that
    word's count. The empty phrase counts all words of a language.
    """
    edges = _edges(docs)
    flow = edges.groupBy("lang", "bucket", "node").agg(F.sum("n").alias("n"))
    prefixes = F.array(F.struct(F.lit("").alias("phrase"), F.lit(0).alias("size")),
                       F.struct(F.substring_index("node", " ", 1).alias("phrase"), F.lit(1).alias("size")),
                       F.when(F.col("node").contains(" ") & (F.col("n") >= least), F.struct(F.col("node").alias("phrase"), F.lit(2).alias("size"))))
    shorter = flow.select("lang", "n", F.explode(F.array_compact(prefixes)).alias("p")).groupBy("lang", "p.phrase", "p.size").agg(F.sum("n").alias("n"))
    longest = edges.where("next != ''").groupBy("lang", "bucket", "node", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", F.concat_ws(" ", "node", "next").alias("phrase"), F.lit(3).alias("size"), "n")
    return stored(shorter.where((F.col("n") >= least) | (F.col("size") == 0)).union(longest), "phrase-counts")


def _first(phrase: str, words: int) -> F.Column:
    return F.substring_index(phrase, " ", words)


def compact_paths(counts: DataFrame) -> DataFrame:
    """The unary path of each edge: lang, phrase, path_words, the words along its path.

    Where all that reaches a node comes by one edge and leaves by one edge,
    both belong to one path. Each edge looks ahead twice as far in every round until it sees its path's end.
    No path is a circle, as some piece begins or ends on every circle.
    """
    edges = counts.where("size = 3").select("lang", "phrase", "n", _first("phrase", 2).alias("tail"), _first("phrase", -2).alias("head"))
    nodes = counts.where("size = 2").select("lang", F.col("phrase").alias("node"), "n")
    through = (edges.select("lang", "phrase", "n", F.col("head").alias("node")).join(nodes, ["lang", "node", "n"])
               .join(edges.select("lang", "n", F.col("tail").alias("node"), F.col("phrase").alias("ahead")), ["lang", "node", "n"]))
    ahead = stored(edges.select("lang", "phrase").join(through.select("lang", "phrase", "ahead"), ["lang", "phrase"], "left")
                   .withColumn("steps", F.when(F.col("ahead").isNull(), 0).otherwise(1)).withColumn("ahead", F.coalesce("ahead", "phrase")), "paths")
    seen = 0
    while (total := ahead.agg(F.sum("steps")).first()[0] or 0) != seen:
        seen = total
        further = ahead.where("steps > 0").select("lang", F.col("phrase").alias("ahead"), F.col("ahead").alias("_end"), F.col("steps").alias("_more"))
        ahead = stored(ahead.join(further, ["lang", "ahead"], "left").select(
            "lang", "phrase", F.coalesce("_end", "ahead").alias("ahead"), (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps")), "paths")
    length = ahead.groupBy("lang", "ahead").agg((F.max("steps") + 3).cast("long").alias("path_words"))
    return ahead.join(length, ["lang", "ahead"]).select("lang", "phrase", "path_words")


def mine_phrases(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language whose words attract each other most.

    ``docs`` has lang and text; a null lang is ``und``, and a null text has no
    words. Returns lang, rank from 1, phrase, a, l, r, n, score and path_words. Phrases found
    ``least`` times or more are cut in two where a * a / (l * r) is smallest: a
    counts the phrase, l and r its parts, and ``score`` is that ratio in millionths, rounded
    down. A phrase inside a longer one that makes up ``share`` per cent of its
    occurrences is left out. ``path_words`` tells how far a phrase of three words runs on with no word ever
    changing: all words of that unary path of the graph.
    """
    counts = phrase_counts(docs, least)
    longer = counts.where("size = 3").select("lang", F.explode(F.array(_first("phrase", 2), _first("phrase", -2))).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    whole = counts.where("size > 1").join(longer, ["lang", "phrase"], "left").where(f"within is null or 100 * within < {share} * n")
    cuts = whole.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    part = lambda side, name: counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    score = F.expr(f"(cast(a as {COUNT}) * cast(a as {COUNT}) * 1000000) div (cast(l as {COUNT}) * cast(r as {COUNT}))")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return (best.join(totals, "lang").join(compact_paths(counts), ["lang", "phrase"], "left")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", F.coalesce("path_words", F.lit(2)).alias("path_words")))
