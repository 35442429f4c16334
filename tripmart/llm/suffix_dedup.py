"""Remove long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.arrays import BYTE_VALUE, Rolling, ranges, text_chunks
from tripmart.llm.repeats import Windows, covered, repeated_windows, span_arrays, span_list


def _rank(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of pairs in sorted order, and which pairs occur more than once."""
    pairs = first * (int(second.max(initial=0)) + 1) + second
    _, rank, times = np.unique(pairs, return_inverse=True, return_counts=True)
    return rank, times[rank] > 1


def doubled_ranks(values: np.ndarray, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Which of the ``length``-long strings at ``starts`` occur more than once among them.

    Positions are ranked by their first ``seed`` values, then by pairs of their
    own rank and that of the position one prefix ahead, so prefixes double until
    they reach ``length``. A position drops out once its prefix is unique.
    """
    rolling = Rolling(values)
    size = min(seed, length)
    grams = rolling.grams(size)
    rank = np.unique(grams, return_inverse=True)[1].astype(np.int64)
    alive = starts[np.bincount(rank[starts], minlength=int(rank.max(initial=0)) + 1)[rank[starts]] > 1]
    while size < length and len(alive):
        ahead = min(size, length - size)
        # Every position that a later round may look at gets its new rank.
        both = np.arange(len(rank) - ahead)
        pairs = rank[both] * (int(rank.max(initial=0)) + 1) + rank[both + ahead]
        size += ahead
        if size < length:
            rank = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
            again = np.bincount(rank[alive])[rank[alive]] > 1
        else:
            _, again = _rank(rank[alive], rank[alive + ahead])
        alive = alive[again]
    return np.isin(starts, alive)


def _doubling(length: int, seed: int):
    def resolve(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        key, count, copied = (table[c].to_numpy() for c in ("key", "count", "copied"))
        repeated = []
        # Equal windows have equal keys, so stretches of whole keys are ranked apart.
        size = np.cumsum(count + length - 1)
        at = 0
        while at < len(key):
            end = int(np.searchsorted(size, (size[at - 1] if at else 0) + (1 << 20), "right"))
            end = max(int(np.searchsorted(key, key[min(max(end, at + 1), len(key)) - 1], "right")), at + 1)
            data = np.frombuffer(b"".join(x.as_py() for x in table["text"].slice(at, end - at)), np.uint8)
            long = count[at:end] + length - 1
            starts = ranges(np.cumsum(long) - long, count[at:end])
            repeated.append(doubled_ranks(BYTE_VALUE[data], starts, length, seed))
            at = end
        owner = np.repeat(np.arange(len(key)), count)
        found = np.concatenate(repeated) | copied[owner]
        return pa.table({
            "key": table["key"], "body": table["body"], "first_doc": table["doc"], "first_start": table["start"],
            "found": span_list(owner, found, len(key)), "copies": span_list(owner, np.ones(len(owner), bool), len(key))})

    return resolve


def remove_repeated_strings(docs: DataFrame, length: int = 400, gram: int = 200, seed: int = 100) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that starts anywhere else too.

    Texts are UTF-8 bytes; strings never cross documents, overlapping ones count,
    and all are judged on the input. Spark first ranks positions picked by content by
    their ``gram`` bytes and drops those whose rank is unique. The strings around
    the rest are ranked by prefix doubling: pairs of the ranks at a position and
    at a growing offset are sorted and ranked anew until unique or ``length`` long.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept,
    the remaining bytes. A null text is empty. Rows that repeat a doc_id are taken for
    one document, and a row without doc_id is kept whole. Other columns are not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = list(span_arrays(batch["spans"]))
            for first, data, offsets in text_chunks(batch["text"], 1 << 22):
                rows = len(offsets) - 1
                gone = np.zeros(len(data), bool)
                runs = np.zeros(rows, np.int64)
                for i in range(rows):
                    if len(spans[first + i][0]):
                        own = covered(int(offsets[i + 1] - offsets[i]), *spans[first + i], length)
                        gone[offsets[i]:offsets[i + 1]] = own
                        runs[i] = np.count_nonzero(own[1:] & ~own[:-1]) + own[:1].sum()
                total = np.concatenate([[0], np.cumsum(gone)])[offsets]
                size, left = np.diff(offsets), (offsets - total).tolist()
                rest = data[~gone]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, rows), "n_bytes": size.astype(np.int64),
                    "n_removed": np.diff(total).astype(np.int64), "n_spans": runs,
                    "kept": pa.array([rest[a:b].tobytes() for a, b in zip(left, left[1:])], pa.binary())})

    found = repeated_windows(docs, Windows(length, gram, by_word=False), False, _doubling(length, seed))
    return found.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
