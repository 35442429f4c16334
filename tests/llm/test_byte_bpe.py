"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st

from tripmart.llm.byte_bpe import PATTERN, decode, encode, encode_texts, vocabulary


@pytest.fixture(scope="module")
def lines() -> bytes:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(lines):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _odd_texts() -> list[str | None]:
    rnd = random.Random(1)
    letters = "etaoin shrdluETA éüñßçœ 中文字 кириллица 0123²½ '’.,!?#\n\t\r\x1c\x85　🙂👩‍👧"
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(200))) for _ in range(80)]
    return texts + [None, "", " ", "   a", "we'll it's I'D 'sS", "a" * 3000, "ab" * 700, " " * 999, "é" * 500, "<|endoftext|>", "\0"]


def test_equals_library_and_decodes(spark, lines, library):
    texts = _odd_texts()
    df = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    got = {r.doc_id or 0: r for r in decode(encode(df, lines), lines).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i].id_list == ",".join(map(str, ids)), text
        assert got[i].n_tokens == len(ids) and bytes(got[i].decoded) == (text or "").encode()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=8))
def test_any_text(lines, library, texts):
    got = [x.tolist() for x in encode_texts(vocabulary(lines), texts)]
    assert got == [library.encode_ordinary(t) for t in texts]


def test_empty_table(spark, lines):
    assert decode(encode(spark.createDataFrame([], "doc_id long, text string"), lines), lines).count() == 0
