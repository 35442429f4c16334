"""SimHash fingerprints and their groups against plain Python over made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tripmart.llm.simhash_dedup import GrayIndex, near_duplicate_groups, spanning_roots


def _fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values: list[int], limit: int) -> list[int]:
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= limit:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_groups_equal_brute_force(spark):
    rnd = random.Random(5)
    prose = lambda n: [rnd.choice("abcdefgh") * rnd.randrange(1, 9) + rnd.choice(["", "É", "A", "\x1c"]) for _ in range(n)]
    texts = [" ".join(prose(rnd.randrange(300))) for _ in range(60)]
    for t in texts[:40]:
        for _ in range(3):
            words = t.split(" ")
            words[rnd.randrange(len(words))] = "Changed"
            texts.append("\n ".join(words))
    texts += [None, "", " \t", "one", "One", "two words", None]
    rnd.shuffle(texts)
    df = spark.createDataFrame([(7 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string").repartition(3)
    values = [_fingerprint(t) for t in texts]
    expected = {7 * i: (f"{v:016x}", 7 * g) for i, (v, g) in enumerate(zip(values, _groups(values, 4)))}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(df).collect()}
    assert got == expected
    assert len({g for _, g in expected.values()}) < len(texts) - 60


def test_index_on_dense_groups():
    rng = np.random.default_rng(6)
    centre = rng.integers(0, 2**63, 4, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 9), replace=False)) for _ in range(600)], np.uint64)
    values = np.unique(centre[rng.integers(0, 4, 600)] ^ flips)
    index = GrayIndex(np.zeros(len(values), np.int64), values)
    root = spanning_roots(len(values), index.links(4, block=100))
    assert root.tolist() == _groups([int(v) for v in index.values], 4)


def test_empty_and_missing(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicate_groups(spark.createDataFrame([(None, "a b"), (None, None), (4, None), (4, None)], schema)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (-1, 4), (4, 4), (4, 4)]
