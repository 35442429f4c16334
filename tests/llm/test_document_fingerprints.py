"""I-Match fingerprints against subsets worked out one by one. All texts are made up for the test."""

import itertools
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tripmart.llm.document_fingerprints import DIGITS, add_fingerprints, likeness, term_lexicon

SCHEMA = "doc_id long, text string, fingerprint string, term int"


def words_of(text):
    return {w for w in re.split(r"[\W_]+", (text or "").lower()) if w}


def test_lexicon_and_hashes_follow_the_definition(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, weights=[1000 / (i + 1) for i in range(400)], k=rng.randint(1, 120))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)], SCHEMA)
    lexicon = term_lexicon(docs, 0.03, 0.4)
    held = Counter(w for t in texts for w in words_of(t))
    band = {w for w, n in held.items() if 0.03 * 80 <= n <= 0.4 * 80}
    codes = dict(spark.createDataFrame([(w,) for w in held], "word string").select("word", F.hash("word")).collect())
    assert {r["term"] for r in lexicon.collect()} == {codes[w] for w in band}

    found = {r["doc_id"]: r["fingerprint"] for r in add_fingerprints(docs, lexicon, 8).collect()}
    odd = np.random.default_rng(11).integers(1 << 29, 1 << 30, 8) * 2 + 1

    def subset(text, factor):
        places = {(codes[w] % 2**32) * int(factor) % 2**32 for w in words_of(text) & band}
        return frozenset(p for p in places if p.bit_length() == min(places).bit_length())

    for a, b in itertools.combinations(range(80), 2):
        for i, factor in enumerate(odd):
            one, other = subset(texts[a], factor), subset(texts[b], factor)
            same = found[a][i * DIGITS:(i + 1) * DIGITS] == found[b][i * DIGITS:(i + 1) * DIGITS]
            assert same == (one == other if one or other else texts[a] == texts[b])


def test_edited_texts_stay_near(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) > 500")
    lexicon = term_lexicon(docs, 0.005, 0.05)
    edited = docs.withColumn("text", F.expr("concat(substr(text, 1, length(text) - length(text) div 4), ' something else entirely')"))
    other = docs.withColumn("doc_id", F.col("doc_id") + 1)
    own = add_fingerprints(docs, lexicon).select("doc_id", F.col("fingerprint").alias("own"))
    near = lambda df: own.join(add_fingerprints(df, lexicon), "doc_id").agg(F.avg(likeness(F.col("own"), F.col("fingerprint")))).first()[0]
    assert near(edited) > 0.45 and near(other) < 0.1


def test_odd_rows(spark):
    rows = [(1, None, "x", 1), (2, "", "x", 2), (None, "Plain words here", "x", 3), (None, "here, PLAIN words", None, 3), (5, "?!", "x", 4),
            (6, "plain words here " * 20_000, "x", 5), (7, "other things", "x", 6), (7, "other things", "x", 6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    result = add_fingerprints(docs, term_lexicon(docs, 0.0, 1.0))
    assert result.columns == ["doc_id", "text", "term", "fingerprint"]
    found = [(r["doc_id"], r["fingerprint"]) for r in result.collect()]
    assert len(found) == len(rows) and all(len(f) == 16 * DIGITS for _, f in found)
    by_id = {}
    for doc, fingerprint in found:
        by_id.setdefault(doc, set()).add(fingerprint)
    assert by_id[1] == by_id[2] != by_id[5] and len(by_id[None]) == len(by_id[7]) == 1 and by_id[6] == by_id[None] != by_id[7]
    nothing = docs.limit(0)
    assert add_fingerprints(nothing, term_lexicon(nothing)).collect() == []
