"""Remove passages of words that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.arrays import BYTE_VALUE, Rolling, ranges, text_chunks, words
from tripmart.llm.fm_index import FmIndex
from tripmart.llm.repeats import Windows, covered, repeated_windows, span_arrays, span_list


def _matching(length: int):
    """Matching statistics of one shard's passages against the shard's own index."""

    def resolve(table: pa.Table) -> pa.Table:
        doc, count = table["doc"].to_numpy(), table["count"].to_numpy()
        values, size = [], []
        for _, data, offsets in text_chunks(table["text"]):
            start, end, row = words(data, offsets)
            values.append(Rolling(BYTE_VALUE[data]).of(start, end))
            size.append(np.bincount(row, minlength=len(offsets) - 1))
        size = np.concatenate(size)
        symbols = np.unique(np.concatenate(values), return_inverse=True)[1] + 1
        text = np.zeros(len(symbols) + len(size), np.int64)
        begin = np.cumsum(size + 1) - size - 1
        text[ranges(begin, size)] = symbols
        index = FmIndex(text, length)
        owner = np.repeat(np.arange(len(doc)), count)
        low, high = index.repeats(text, ranges(begin, count), length)
        # Ranges of patterns of one length are equal or apart, so each is read once.
        holder = np.repeat(doc, size + 1)[index.suffixes]
        several = high - low > 1
        lows, back = np.unique(low[several], return_inverse=True)
        highs = np.zeros(len(lows), np.int64)
        highs[back] = high[several]
        first_doc = doc[owner]
        if len(lows):
            inside = ranges(lows, highs - lows)
            least = np.minimum.reduceat(holder[inside], np.cumsum(highs - lows) - (highs - lows))
            first_doc[several] = least[back]
        return pa.table({
            "key": table["key"], "body": table["body"], "first_doc": table["doc"], "first_start": table["start"],
            "found": span_list(owner, first_doc < doc[owner], len(doc)),
            "copies": span_list(owner, first_doc <= doc[owner], len(doc))})

    return resolve


def remove_repeated_passages(docs: DataFrame, length: int = 13, gram: int = 4) -> DataFrame:
    """Cut every word that lies in ``length`` consecutive words which also start in a smaller doc_id.

    Passages that may recur are dealt to shards by content. Each shard builds
    an FM-index with a wavelet matrix over its distinct passages and searches
    backward for every window; the smallest document in the range of matches
    tells whether an earlier one holds it. Words are runs of characters other
    than space and U+0009 to U+000D, compared as they are, and all windows are
    judged on the input, not on what is left.

    Returns doc_id, n_words, n_removed and kept, the remaining words joined by
    one space. A null text has no words. Rows that repeat a doc_id count as one
    document, and a row without doc_id is kept whole. Other columns are not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = list(span_arrays(batch["spans"]))
            for first, data, offsets in text_chunks(batch["text"], 1 << 22):
                start, end, row = words(data, offsets)
                rows = len(offsets) - 1
                size = np.bincount(row, minlength=rows)
                begin = np.cumsum(size) - size
                gone = np.zeros(len(start), bool)
                for i in range(rows):
                    if len(spans[first + i][0]):
                        gone[begin[i]:begin[i] + size[i]] = covered(int(size[i]), *spans[first + i], length)
                keep = ~gone
                long = end[keep] - start[keep] + 1
                out = np.append(data, np.uint8(32))[ranges(start[keep], long)]
                out[np.cumsum(long) - 1] = 32
                left = np.bincount(row[keep], minlength=rows)
                taken = np.bincount(row[keep], weights=long, minlength=rows).astype(np.int64)
                stop = np.cumsum(taken)
                kept = [out[b - t:max(b - 1, b - t)].tobytes() for b, t in zip(stop.tolist(), taken.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, rows), "n_words": size.astype(np.int64),
                    "n_removed": (size - left).astype(np.int64), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    found = repeated_windows(docs, Windows(length, gram, by_word=True), True, _matching(length))
    return found.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
