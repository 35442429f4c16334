"""The chained stages on small made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from corpus_pipeline import STAGES, run
from tripmart.llm.queries import table

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_removed string, line int, words string"


def _write(spark, folder, docs, labels, items) -> str:
    tables = {"documents": (docs, DOCS), "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": (items, "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rnd = random.Random(12)
    prose = lambda n, mark: " ".join(f"{mark}{rnd.randrange(3000)}" for _ in range(n))
    texts = {i: prose(80, "w") for i in range(60)} | {i: prose(80, "junk") for i in range(60, 90)}
    passage, item = prose(30, "w"), prose(40, "w")
    texts[100] = texts[3]
    texts[101] = texts[4] + "\n" + passage
    texts[102] = prose(80, "w") + "\n" + passage
    texts[103] = prose(200, "w") + " " + item + " " + prose(200, "w")
    rows = [(i, t, "xx", "bad" if 60 <= i < 90 else "fine", len(t), "mine", 7, "extra") for i, t in texts.items()]
    rows += [rows[5], (200, None, None, None, None, None, None, None), (201, "", "xx", "fine", 0, None, None, None), (None, prose(50, "w"), "xx", "fine", 1, None, None, None)]
    labels = [(i, int(i < 60), 0) for i in range(90) if i % 3] + [(None, 1, 0), (5000, None, None)]
    return _write(spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, item), (2, None), (3, "")])


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs, left = table(spark, folder, "documents"), []
    for _, stage in STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        left.append({r.doc_id: r for r in docs.collect()})
    good, lines, near, clean = left
    assert not set(range(60, 90)) & set(good) and set(range(60)) <= set(good)
    assert 100 not in lines and lines[102].text.count("\n") == 0 and lines[102].n_chars == len(lines[102].text)
    assert lines[102].n_removed == "mine" and lines[101].text != good[101].text
    assert set(range(60)) <= set(near) and set(range(60)) <= set(clean)
    assert 103 in near and 103 not in clean
    encoded = STAGES[-1][1](spark, docs, folder).collect()
    assert len(encoded) == docs.count() and all(len(np.frombuffer(r.ids, "<i4")) == r.n_tokens for r in encoded)
    digests = lambda rows: sorted(r[0] for r in rows)
    assert digests([[r.decoded_sha256] for r in encoded]) == digests(docs.selectExpr("sha2(coalesce(text, ''), 256)").collect())


def test_empty_tables(spark, tmp_path):
    assert run(spark, _write(spark, tmp_path, [], [], [])).count() == 0
