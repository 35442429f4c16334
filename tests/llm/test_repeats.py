"""Passages and strings that repeat, against brute force over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripmart.llm.arrays import U
from tripmart.llm.repeats import Windows
from tripmart.llm.substring_dedup import remove_repeated_passages
from tripmart.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, key string, bucket int"


def _texts(seed: int) -> list[str | None]:
    """Random words, whole and near copies, shared passages, periodic and odd texts."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["a", "the", "of", "é", "naïve", "x" * 30]) if rnd.random() < 0.4 else f"w{rnd.randrange(4000)}"
    prose = lambda n: "".join(word() + rnd.choice([" ", " ", "  ", "\n", "\t", " "]) for _ in range(n))
    shared = prose(60)
    texts = [prose(rnd.randrange(1, 300)) for _ in range(30)]
    texts += [texts[i] for i in (0, 1, 1, 2)]
    for i in range(3, 15):
        words = texts[i].split(" ")
        words[rnd.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += [prose(rnd.randrange(50)) + shared + prose(rnd.randrange(50)) for _ in range(12)]
    return texts + ["cd " * 40, prose(20) + "stu vw " * 18 + prose(20), "ab " * 400, "ab " * 400, "z" * 900, None, None, "", " \n", "one", prose(5000)]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts(3)
    random.Random(4).shuffle(texts)
    rows = [(3 * i + 1, t, "clash", 1) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_passages_of_one_key_differ_in_64_bits():
    """Two fingerprints that agree in their lower half stay apart."""
    class Colliding(Windows):
        def runs(self, values, row, frequent):
            one = np.ones(2, np.int64)
            return np.array([7, 7], U), np.array([5, 5 + (1 << 32)], U), 0 * one, np.array([0, 1]), one, 0 * one

    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([1], pa.int64()), "text": ["a b c d"]})
    found = Colliding(2, 1, True).batch_runs(batch, np.zeros(0, U))
    assert len(set(found["body"].tolist())) == 2


def test_passages_equal_brute_force(docs):
    rows, df = docs
    first = {}
    for doc, text, *_ in rows:
        words = _words(text)
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), doc)
    got = {r.doc_id: r for r in remove_repeated_passages(df).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        words, gone = _words(text), set()
        for i in range(len(words) - 12):
            if first[tuple(words[i:i + 13])] < doc:
                gone.update(range(i, i + 13))
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), len(gone))
        assert got[doc].kept == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert sum(r.n_removed for r in got.values()) > 500


def test_strings_equal_brute_force(docs):
    rows, df = docs
    length = 100
    times = Counter()
    for _, text, *_ in rows:
        data = (text or "").encode()
        times.update(data[i:i + length] for i in range(len(data) - length + 1))
    got = {r.doc_id: r for r in remove_repeated_strings(df, length, gram=50, seed=20).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if times[data[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (got[doc].n_bytes, got[doc].n_removed, bytes(got[doc].kept)) == (len(data), sum(gone), kept)
        assert got[doc].n_spans == len(re.findall(b"\1+", bytes(gone)))


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).count() == 0 and remove_repeated_strings(empty).count() == 0
    text = "same words again " * 60
    rows = [(None, text, None, None), (1, text, None, None), (1, text, None, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r.n_removed for r in remove_repeated_passages(df).collect()} == {0}
    assert sorted(r.n_removed for r in remove_repeated_strings(df).collect()) == [0, 0, len(text), len(text)]
