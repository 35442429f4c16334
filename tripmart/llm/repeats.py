"""Find every window of a given length that also occurs elsewhere, over a whole corpus.

Comparing all windows would move several times the corpus through a shuffle.
Instead each window is filed under a content-defined key: the smallest
fingerprint among its grams of a shorter length. Equal windows have equal keys,
and neighbouring windows mostly share one, so a text becomes a few *runs* of
windows, each described by some thirty bytes. Only runs whose key recurs are
looked at further, and each distinct passage among them is read once and handed
to the caller's ``resolve``, which decides on its windows.

A key that very many texts share, such as one inside a standard paragraph, would
gather all their runs in one task. Such keys are found in a sample of the texts and
their windows are filed by the least of their almost window-long grams instead. The sample
only steers where work goes; results don't depend on it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tripmart.llm.arrays import BYTE_VALUE, U, Rolling, mix, ranges, sliding_min, text_chunks, words
from tripmart.llm.storage import stored, task_count

RUN = np.dtype([("key", "i8"), ("body", "i8"), ("doc", "i8"), ("start", "i4"), ("count", "i4"), ("copied", "u1")])
#: Marks in ``copied``: the passage occurs again, or may hold a window twice.
COPIED, INNER = 1, 2
RUN_COLUMNS = "key long, body long, doc long, start int, count int"
#: A key is frequent if the sample holds it so often; at most so many, the most frequent first, are.
FREQUENT, FREQUENT_KEYS = 32, 5000


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` words or bytes, keyed by the least of its ``gram``-long parts."""

    length: int
    gram: int
    by_word: bool

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Value, row number, first and last byte (exclusive) of each word or byte."""
        values = BYTE_VALUE[data]
        if not self.by_word:
            at = np.arange(len(data))
            return values, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), at, at + 1
        start, end, row = words(data, offsets)
        return Rolling(values).of(start, end), row, start, end

    def runs(self, values: np.ndarray, row: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs of windows with one key: key, fingerprint, row, first unit, number of windows and INNER or 0.

        A run that goes on after a window which begins with the least gram holds that
        gram again. Only then can two windows of one run be equal.
        """
        rolling = Rolling(values)
        grams = rolling.grams(self.gram)
        key = sliding_min(grams, self.length - self.gram + 1)
        if not len(key):
            nothing = np.zeros(0, np.int64)
            return key, key, nothing, nothing, nothing, nothing
        begins = np.concatenate([[0], np.cumsum(grams[:len(key)] == key)])
        if len(frequent):
            fine = self.length - max(1, self.length // 20)
            finer = mix(key + sliding_min(rolling.grams(fine), self.length - fine + 1))
            key = np.where(np.isin(key, frequent), finer, key)
        whole = row[:len(key)] == row[self.length - 1:]
        edge = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])]))
        count = np.diff(np.append(edge, len(key)))
        edge, count = edge[whole[edge]], count[whole[edge]]
        inner = INNER * (begins[edge + count - 1] > begins[edge])
        return key[edge], rolling.of(edge, edge + count + self.length - 1), row[edge], edge, count, inner

    def batch_runs(self, batch: pa.RecordBatch, frequent: np.ndarray) -> np.ndarray:
        """All runs of a batch of (doc_id, text) in order of key, fingerprint and place."""
        docs, found = batch["doc_id"].to_numpy(zero_copy_only=False), []
        known = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        for first, data, offsets in text_chunks(batch["text"]):
            values, row, _, _ = self.units(data, offsets)
            key, body, at, start, count, inner = self.runs(values, row, frequent)
            out = np.zeros(len(key), RUN)
            out["key"], out["body"] = key.view(np.int64), body.view(np.int64)
            out["start"], out["count"] = start - np.searchsorted(row, at), count
            out["copied"] = inner
            out = out[known[first + at]]
            out["doc"] = docs[first + at[known[first + at]]]
            found.append(out)
        found = np.concatenate(found) if found else np.zeros(0, RUN)
        return found[np.lexsort((found["start"], found["doc"], found["body"], found["key"]))]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted table's groups begin, as a mask."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0) if len(new) else False
    return new


def _recurring(docs: DataFrame, windows: Windows, frequent: np.ndarray, across: bool) -> DataFrame:
    """The runs whose key recurs: in another document, or anywhere if not ``across``.

    ``lead`` marks the first run of each passage. Copies within one batch of
    documents are set aside before the shuffle, so a passage reaches its bucket
    once per batch, however common it is.
    """
    buckets = task_count(docs)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches, TaskContext.get().partitionId()):
            runs = windows.batch_runs(batch, frequent)
            if not len(runs):
                continue
            new = _starts(runs["key"], runs["body"])
            size = np.diff(np.append(np.flatnonzero(new), len(runs)))
            first = runs[new]
            first["copied"] |= ((size > 1) & ((runs["doc"][np.cumsum(size) - 1] != first["doc"]) | (not across))).astype("u1")
            bucket = (mix(first["key"].view(U)) % U(buckets)).astype(int)
            order = np.argsort(bucket, kind="stable")
            first, bucket = first[order], bucket[order]
            cuts = np.flatnonzero(_starts(bucket))
            rest = runs[~new]
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([*bucket[cuts].tolist(), -1 - number % buckets], pa.int32()),
                "runs": pa.array([*(x.tobytes() for x in np.split(first, cuts[1:])), rest.tobytes()], pa.binary())})

    def unpack(key: tuple, table: pa.Table) -> pa.Table:
        runs = np.concatenate([np.frombuffer(x.as_py(), RUN) for x in table["runs"]])
        lead = copied = np.zeros(len(runs), bool)
        if key[0].as_py() >= 0:
            runs = runs[np.lexsort((runs["start"], runs["doc"], runs["body"], runs["key"]))]
            new = _starts(runs["key"])
            at, group = np.flatnonzero(new), np.cumsum(new) - 1
            if across:
                many = np.maximum.reduceat(runs["doc"], at) != np.minimum.reduceat(runs["doc"], at)
            else:
                many = np.diff(np.append(at, len(runs))) > 1
            many |= np.bitwise_or.reduceat(runs["copied"], at) & (COPIED if across else COPIED | INNER) > 0
            runs = runs[many[group]]
            lead = _starts(runs["key"], runs["body"])
            copied = (runs["copied"] & COPIED > 0) | ~np.append(lead[1:], True)
        return pa.table({**{c: pa.array(np.ascontiguousarray(runs[c])) for c in ("key", "body", "doc", "start", "count")}, "lead": lead, "copied": copied})

    # A copy that was set aside may have a smaller document in another batch as
    # the passage's first place; it is a candidate in any case, its passage recurs.
    return (docs.select("doc_id", "text").mapInArrow(pack, "bucket int, runs binary")
            .groupBy("bucket").applyInArrow(unpack, RUN_COLUMNS + ", lead boolean, copied boolean"))


def _frequent_keys(docs: DataFrame, windows: Windows, share: float) -> np.ndarray:
    """Keys that hold a noticeable part of all runs, by a sample of the texts; a bounded list."""
    nothing = np.zeros(0, U)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"key": windows.batch_runs(batch, nothing)["key"]})

    counts = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(10_000)) < int(share * 10_000))
              .select("doc_id", "text").mapInArrow(keys, "key long").groupBy("key").count())
    top = counts.where(F.col("count") >= FREQUENT).orderBy(F.desc("count")).limit(FREQUENT_KEYS).toArrow()
    return np.sort(top["key"].to_numpy().view(U))


def repeated_windows(docs: DataFrame, windows: Windows, across: bool,
                     resolve: Callable[[pa.Table], pa.Table], sample: float = 0.02) -> DataFrame:
    """Every text with its repeated windows: doc_id, text and ``spans`` (start, count), null if none.

    ``resolve`` gets the distinct passages of one bucket: key, body, doc and
    start of the first place, count of windows, whether it has copies, and its
    text. It returns each passage's key, body and first place with two lists of
    spans: ``found``, the windows that recur as seen from the first place, and
    ``copies``, those that recur as seen from any later place.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = stored(_recurring(docs, windows, _frequent_keys(docs, windows, sample), across), "recurring-runs")
    buckets = task_count(docs)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["leads"]
            begin = wanted.offsets.to_numpy()
            fields = {c: wanted.values.field(c).to_numpy(zero_copy_only=False) for c in ("key", "body", "start", "count", "copied")}
            docs_of = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first, data, offsets in text_chunks(batch["text"]):
                _, row, left, right = windows.units(data, offsets)
                rows = np.arange(first, first + len(offsets) - 1)
                many = begin[rows + 1] - begin[rows]
                at = ranges(begin[rows], many)
                if not len(at):
                    continue
                owner = np.repeat(rows, many)
                start = np.searchsorted(row, owner - first) + fields["start"][at]
                fits = start + fields["count"][at] + windows.length - 2 < np.searchsorted(row, owner - first, "right")
                at, owner, start = at[fits], owner[fits], start[fits]
                a, b = left[start], right[start + fields["count"][at] + windows.length - 2]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array((mix(fields["key"][at].view(U)) % U(buckets)).astype(np.int32)),
                    **{c: fields[c][at] for c in ("key", "body")}, "doc": docs_of[owner].astype(np.int64),
                    **{c: fields[c][at] for c in ("start", "count", "copied")},
                    "text": pa.array([data[i:j].tobytes() for i, j in zip(a.tolist(), b.tolist())], pa.binary())})

    leads = (runs.where("lead").groupBy(F.col("doc").alias("doc_id"))
             .agg(F.collect_list(F.struct("key", "body", "start", "count", "copied")).alias("leads")))
    spans = "array<struct<start:int,count:int>>"
    answers = (docs.join(leads, "doc_id", "left").mapInArrow(passages, "bucket int, " + RUN_COLUMNS + ", copied boolean, text binary")
               .groupBy("bucket").applyInArrow(resolve, f"key long, body long, first_doc long, first_start int, found {spans}, copies {spans}"))
    at_first = (F.col("doc") == F.col("first_doc")) & (F.lit(across) | (F.col("start") == F.col("first_start")))
    found = (runs.join(answers, ["key", "body"])
             .select("doc", "start", F.explode(F.when(at_first, F.col("found")).otherwise(F.col("copies"))).alias("s"))
             .groupBy(F.col("doc").alias("doc_id"))
             .agg(F.collect_list(F.struct((F.col("start") + F.col("s.start")).alias("start"), F.col("s.count").alias("count"))).alias("spans")))
    return docs.join(found, "doc_id", "left")


def covered(size: int, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` words or bytes lie in one of the windows."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.minimum(starts, size), 1)
    np.add.at(edges, np.minimum(starts + counts + length - 1, size), -1)
    return np.cumsum(edges[:-1]) > 0


def span_arrays(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and counts of each row's spans; empty for null."""
    begin = column.offsets.to_numpy()
    start, count = (column.values.field(c).to_numpy() for c in ("start", "count"))
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        yield start[a:b], count[a:b]


def span_list(owner: np.ndarray, flags: np.ndarray, rows: int) -> pa.Array:
    """Runs of True among consecutive windows as lists of (start, count), one list for each of ``rows``.

    ``owner`` gives the row of each window, ascending.
    """
    first = np.searchsorted(owner, np.arange(rows))
    new = flags & np.concatenate([[True], ~flags[:-1] | (owner[1:] != owner[:-1])]) if len(flags) else flags
    last = flags & np.concatenate([~flags[1:] | (owner[1:] != owner[:-1]), [True]]) if len(flags) else flags
    a, b = np.flatnonzero(new), np.flatnonzero(last)
    offsets = np.searchsorted(owner[a], np.arange(rows + 1)).astype(np.int32)
    start = (a - first[owner[a]]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [pa.array(start), pa.array((b - a + 1).astype(np.int32))], ["start", "count"]))
