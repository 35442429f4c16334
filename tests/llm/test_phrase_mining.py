"""Phrase mining against plain counting in Python. Small texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tripmart.llm import phrase_mining as pm

SCHEMA = "lang string, text string, phrase string, n int"
COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def counted(rows, least=10, share=50, top=2000):
    grams, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                grams[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    for lang, f in grams.items():
        kept = []
        often = {g: n for g, n in f.items() if len(g) > 1 and n >= least}
        longest = defaultdict(int)
        for g, n in often.items():
            if len(g) == 3:
                for inner in (g[:2], g[1:]):
                    longest[inner] = max(longest[inner], n)
        for g, a in often.items():
            if len(g) == 2 and longest[g] and 100 * longest[g] >= share * a:
                continue
            score, k = min((1_000_000 * a * a // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
            kept.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, total[lang], -score


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_equals_plain_counting(spark, request, name):
    docs = spark.read.parquet(f"{request.getfixturevalue(name)}/documents.parquet")
    found = [tuple(r) for r in pm.mine_phrases(docs).select(*COLUMNS).collect()]
    assert sorted(found) == sorted(counted([tuple(r) for r in docs.select("lang", "text").collect()]))


def test_small_chunks_ties_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [("en", " ".join(rng.choices(["a", "B", "b", "É", "é.", "x,", "\t", "c\nd", "\x0b"], k=rng.randint(0, 60))), "x", 1) for _ in range(40)]
    rows += [(None, None, "x", 1), (None, "und  und", "x", 1), ("und", "und und und", "x", 1), ("en", "", None, None), ("de", "a b " * 30_000, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in pm.mine_phrases(docs, least=2, top=30).select(*COLUMNS).collect()]
    assert sorted(found) == sorted(counted([r[:2] for r in rows], least=2, top=30))
    cut = pm._edges(docs, chunk=50).groupBy().sum("n").first()[0]
    assert cut == pm._edges(docs).groupBy().sum("n").first()[0]
    assert pm.mine_phrases(docs.limit(0)).collect() == []


def test_paths_run_until_the_text_varies(spark):
    rows = [("en", f"{i}. the quick brown fox jumps over {i}", None, None) for i in range(12)] + [("en", "over easy eggs", None, None)] * 12
    found = {r["phrase"]: r["path_words"] for r in pm.mine_phrases(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["the quick brown"] == found["fox jumps over"] == 6 and found["over easy eggs"] == 3
