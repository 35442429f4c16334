"""Line dedup, decontamination, fixity and the classifier on made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripmart.llm.decontamination import contained_items
from tripmart.llm.line_dedup import remove_repeated_line_runs
from tripmart.llm.quality_classifier import Settings, score_quality
from tripmart.llm.warc_fixity import audit_replicas


def _expected_lines(rows, least):
    """Brute force: lines inside a run of enough words that also starts at an earlier place."""
    sequences = {d: [(i, l) for i, l in enumerate((t or "").split("\n")) if l.split()] for d, t in rows}
    first, gone = {}, {d: set() for d, _ in rows}
    for d in sorted(sequences):
        lines = sequences[d]
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(l for _, l in lines[i:j])
                if sum(len(l.split()) for l in run) >= least and first.setdefault(run, (d, i)) < (d, i):
                    gone[d].update(n for n, _ in lines[i:j])
    return gone


def test_short_repeated_lines_go_from_five_words_on(spark):
    rows = [(1, "one two three four five\nfirst text\nfour words stay here\nnine words in a line that many pages hold"),
            (2, "second text\none two three four five\nno other page has this line\nfour words stay here"),
            (3, "nine words in a line that many pages hold\nthird text")]
    got = {r.doc_id: r.text for r in remove_repeated_line_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "second text\nno other page has this line\nfour words stay here", 3: "third text"}


def test_line_runs_equal_brute_force(spark):
    rnd = random.Random(9)
    pool = [" ".join(rnd.choice("abcdef") for _ in range(rnd.randrange(1, 6))) for _ in range(12)]
    rows = [(i, "\n".join(rnd.choice(pool + ["", " "]) for _ in range(rnd.randrange(12)))) for i in range(50)]
    rows += [(90, rows[7][1]), (91, None), (92, ""), (93, "\n\n"), (94, "x y z " * 5), (95, "x y z " * 5)]
    df = spark.createDataFrame([(d, t, "c", 1) for d, t in rows], "doc_id long, text string, line string, rank int").repartition(3)
    got = {r.doc_id: r for r in remove_repeated_line_runs(df, 6).collect()}
    gone = _expected_lines(rows, 6)
    assert len(got) == len(rows) and sum(map(len, gone.values())) > 50
    for d, t in rows:
        expected = None if t is None else "\n".join(l for i, l in enumerate(t.split("\n")) if i not in gone[d])
        assert (got[d].text, got[d].n_removed) == (expected, len(gone[d])), (d, t)


def test_contained_items_equal_brute_force(spark):
    rnd = random.Random(10)
    prose = lambda n: " ".join(f"w{rnd.randrange(60)}" for _ in range(n))
    items = [(i, prose(rnd.choice([1, 3, 5, 12, 40]))) for i in range(25)] + [(50, None), (51, "")]
    docs = [(i, prose(rnd.randrange(120))) for i in range(30)]
    for i, (_, text) in enumerate(items[:25]):
        words = text.upper().split()
        if len(words) > 20 and i % 2:
            words[3] = "other"
        docs.append((100 + i, prose(200) + "\n" + "  ".join(words) + " " + prose(30)))
    docs += [(900, None), (901, ""), (902, docs[30][1])]
    parts = lambda text, n: {tuple(w[i:i + n]) for w in [(text or "").lower().split()] for i in range(len(w) - n + 1)}
    expected = {}
    for item, text in items:
        n = min(5, len((text or "").split()))
        if n:
            for doc, body in docs:
                share = len(parts(text, n) & parts(body, n)) / len(parts(text, n))
                if share >= 0.8:
                    expected[doc, item] = round(share, 6)
    got = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): round(r.containment, 6) for r in got.collect()} == expected


def test_audit_finds_planted_damage(spark):
    rows = [(f"a{i % 3}", 900_000 * (i // 3), bytes([i]) * 50) for i in range(90)] + [(None, 1, b"x"), ("a0", None, b"y")]
    schema = "archive string, offset long, record binary"
    # Made-up damage to the second copy.
    changed = [(a, o, r + b"!" if (a, o) == ("a1", 900_000) else r) for a, o, r in rows if (a, o) != ("a2", 0)] + [("a2", 7, None)]
    ours, theirs = spark.createDataFrame(rows, schema), spark.createDataFrame(changed, schema)
    found = {(r.archive, r.offset, r.problem) for r in audit_replicas(ours, theirs).collect()}
    assert found == {("a1", 900_000, "corrupt"), ("a2", 0, "missing"), ("a2", 7, "extra")}
    assert audit_replicas(ours, ours).count() == 0
    assert audit_replicas(ours.limit(0), ours.limit(0)).count() == 0


def test_classifier_on_held_out_rows(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        good = rnd.random() < 0.7
        words = [f"w{rnd.randrange(300)}" for _ in range(40)] + (["fine", "clear"] if good else ["spam", "junk"])
        rows.append((i, " ".join(words), "xx", rnd.choice(["a", "b"]) if good else "c", 200, good))
    schema = "doc_id long, text string, lang string, source string, n_chars long, good boolean"
    docs = spark.createDataFrame(rows + [(1000, None, None, None, None, None), (None, "fine clear", "xx", "a", 10, None)], schema).cache()
    labels = docs.where("doc_id < 300").select("doc_id", F.col("good").cast("int").alias("quality"), F.lit(0).alias("toxic"))
    got = score_quality(docs, labels, Settings(word_features=1 << 10, rounds=1)).collect()
    assert len(got) == 602
    truth = {r[0]: r[5] for r in rows}
    right = sum(r.kept == truth[r.doc_id] for r in got if r.doc_id is not None and 300 <= r.doc_id < 600)
    assert right >= 290
    unlearned = score_quality(docs, labels.limit(0)).collect()
    assert len(unlearned) == 602 and all(r.kept and r.score is None for r in unlearned)


def test_audit_counts_the_copies_of_a_repeated_record(spark):
    """Archives made up for the test: records that occur twice at one offset, of which one copy is lost, added or changed."""
    frame = lambda rows: spark.createDataFrame(rows, "archive string, offset long, record binary")
    ours = frame([("a", 0, b"x")] * 2 + [("b", 0, b"x")] + [("c", 5, b"x"), ("c", 5, b"y")] + [("d", 1, b"x")] * 2)
    theirs = frame([("a", 0, b"x")] + [("b", 0, b"x")] * 2 + [("c", 5, b"x"), ("c", 5, b"z")] + [("d", 1, b"x")] * 2)
    found = {(r.archive, r.offset): r.problem for r in audit_replicas(ours, theirs).collect()}
    assert found == {("a", 0): "missing", ("b", 0): "extra", ("c", 5): "corrupt"}
