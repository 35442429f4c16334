"""Tell a text's language by hyperdimensional letter profiles."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripmart.llm.arrays import U, mix, text_chunks

UNKNOWN = "und"
GRAM = 3


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for i in range(sys.maxunicode + 1):
        if (c := chr(i)).isalpha():
            table[i] = ord(c.lower()[0])
    return table


def letter_vectors(codes: np.ndarray, dims: int) -> np.ndarray:
    """A random vector of +1 and -1 for each letter, the same on every machine."""
    lanes = np.arange(dims // 64, dtype=U)
    bits = mix(mix(codes.astype(U)[:, None] * U(0x9E3779B97F4A7C15) + lanes + U(1)))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def profiles(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray, owners: int, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Bundled vectors of texts, added up by ``owner``, and the number of letters of each owner.

    Letters keep their order inside an n-gram by rotation: the vector of "abc"
    is a rotated twice, times b rotated once, times c. Everything between letters counts as one gap.
    """
    text = data.tobytes().decode("utf-8", "replace")
    codes = letters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    # Where a character starts, its bytes aren't continuation bytes.
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    row = np.repeat(owner, np.diff(starts))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
    keep[starts[1:-1][starts[1:-1] < len(codes)]] = True
    codes, row = codes[keep], row[keep]
    total = np.zeros((owners, dims), np.float32)
    if len(codes) < GRAM:
        return total, np.bincount(row[codes > 0], minlength=owners)
    seen = np.flatnonzero(np.bincount(codes))
    number = np.zeros(int(seen[-1]) + 1, np.int64)
    number[seen] = np.arange(len(seen))
    small, n = number[codes], len(seen)
    gram = (small[:-2] * n + small[1:-1]) * n + small[2:]
    inside = (row[:-2] == row[2:]) & ((codes[:-2] > 0) | (codes[1:-1] > 0))
    gram, at = gram[inside], row[:-2][inside]
    if n**3 <= 1 << 22:
        present = np.flatnonzero(np.bincount(gram, minlength=n**3))
        place = np.zeros(n**3, np.int64)
        place[present] = np.arange(len(present))
        gram = place[gram]
    else:
        present, gram = np.unique(gram, return_inverse=True)
    vectors = letter_vectors(seen, dims)
    # The table of texts by n-grams is filled in strips of at most eight million cells.
    strip = min(1 << 14, max(1, (1 << 23) // max(owners, 1)))
    for low in range(0, len(present), strip):
        part = present[low:low + strip]
        bound = np.roll(vectors, 2, axis=1)[part // n // n] * np.roll(vectors, 1, axis=1)[part // n % n] * vectors[part % n]
        mine = (gram >= low) & (gram < low + len(part)) if len(present) > strip else slice(None)
        counts = np.bincount(at[mine] * len(part) + gram[mine] - low, minlength=owners * len(part))
        total += counts.reshape(owners, len(part)).astype(np.float32) @ bound.astype(np.float32)
    return total, np.bincount(row[codes > 0], minlength=owners)


def language_prototypes(docs: DataFrame, dims: int = 1024) -> tuple[list[str], np.ndarray]:
    """One unit vector per language, bundled from all texts with a lang.

    Tasks add up the vectors of each language, Spark adds those up, and the driver gets one
    vector per language. Languages whose texts have no letters get none.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch["lang"].dictionary_encode()
            number, names = names.indices.to_numpy(zero_copy_only=False), names.dictionary.to_pylist()
            for first, data, offsets in text_chunks(batch["text"]):
                total, _ = profiles(data, offsets, number[first:first + len(offsets) - 1], len(names), dims)
                for name, own in zip(names, total):
                    sums[name] = sums.get(name, 0) + own.astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "total": [x.tolist() for x in sums.values()]})

    parts = (docs.where("lang is not null and text is not null").select("lang", "text")
             .mapInArrow(bundle, "lang string, total array<double>"))
    sums = (parts.select("lang", F.posexplode("total").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("v"))
            .select("lang", F.col("v.x").alias("v")).orderBy("lang").collect())
    found = [(r.lang, np.array(r.v)) for r in sums if any(r.v)]
    return [name for name, _ in found], np.array([v / np.linalg.norm(v) for _, v in found]).reshape(len(found), dims)


def identify_languages(docs: DataFrame, labelled: DataFrame, dims: int = 1024) -> DataFrame:
    """The language of every text: doc_id, lang_pred and score, learned from ``labelled`` (text, lang).

    Texts and languages are compared by the cosine of their bundled n-gram
    vectors; the score is that cosine, 0 if negative. A text that is null, has no letter or
    meets no learned language is ``und`` with score 0. Equal cosines go to the
    language that sorts first. Rows keep their doc_id, null or repeated.
    """
    names, prototypes = language_prototypes(labelled, dims)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch["text"], 1 << 19):
                rows = len(offsets) - 1
                total, seen = profiles(data, offsets, np.arange(rows), rows, dims)
                size = np.linalg.norm(total, axis=1)
                cosine = total @ prototypes.T / np.maximum(size, 1e-9)[:, None] if names else np.zeros((rows, 1))
                best = cosine.argmax(axis=1)
                known = (seen > 0) & bool(names)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, rows),
                    "lang_pred": pa.array([names[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())], pa.string()),
                    "score": np.where(known, np.clip(cosine[np.arange(rows), best], 0, 1), 0.0)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        compare, "doc_id long, lang_pred string, score double")
