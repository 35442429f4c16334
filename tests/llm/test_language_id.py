"""Language prediction on made-up languages and odd texts."""

from __future__ import annotations

import random

import numpy as np

from tripmart.llm.language_id import identify_languages


def _text(rnd: random.Random, parts: list[str]) -> str:
    return " ".join("".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 4))) for _ in range(rnd.randrange(8, 80)))


def test_held_out_accuracy_and_odd_rows(spark):
    rnd = random.Random(2)
    parts = {"aa": ["ta", "ri", "son", "el"], "bb": ["ta", "ku", "mo", "shi"], "cc": ["ж", "та", "ри", "ом"]}
    rows = [(i, _text(rnd, parts[lang]), lang) for i, lang in enumerate(rnd.choices(list(parts), k=300))]
    schema = "doc_id long, text string, lang string"
    train = spark.createDataFrame(rows[:200] + [(900, None, "aa"), (901, "text", None), (902, "123", "dd")], schema)
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 !?", "bb"), (1003, "Z", None), (None, "TARISON elsonri", None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows[200:] + odd, schema), train).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[200:]) >= 98
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert got[1003].lang_pred in parts and got[None].lang_pred == "aa"


def test_nothing_learned(spark):
    schema = "doc_id long, text string, lang string"
    empty = spark.createDataFrame([], schema)
    assert identify_languages(empty, empty).count() == 0
    assert identify_languages(spark.createDataFrame([(1, "words", "en")], schema), empty).first().lang_pred == "und"


def test_many_short_texts_take_little_memory():
    """Ten thousand made-up texts of five words are profiled in well under 500 MB."""

    import tracemalloc

    import pyarrow as pa

    from tripmart.llm.arrays import text_chunks
    from tripmart.llm.language_id import profiles

    rng = random.Random(8)
    texts = pa.array([" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzéüñ", k=6)) for _ in range(5)) for _ in range(10_000)])
    tracemalloc.start()
    for _, data, offsets in text_chunks(texts):
        profiles(data, offsets, np.arange(len(offsets) - 1), len(offsets) - 1, 1024)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400e6
