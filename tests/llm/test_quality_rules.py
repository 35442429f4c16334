"""Text counts against plain Python, and outliers among made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tripmart.llm.quality_rules import apply_quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, v string, pool int"


def _expected(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered.update(range(i, i + 3))
    lines, seen, repeated = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_counts_and_outliers(spark):
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdeéßж") for _ in range(rnd.randrange(2, 9)))
    prose = lambda n: "".join(word() + rnd.choice([" ", " ", " ", "\n"]) for _ in range(n))
    rows = [(i, prose(rnd.randrange(60, 400)), rnd.choice(["xx", None]), rnd.choice(["a", "a", "b", None])) for i in range(900)]
    junk = [(1000 + i, " ".join(word() + "#$%" for _ in range(200)), "xx", "a") for i in range(20)]
    odd = [(2000, None, "xx", "a"), (2001, "", None, None), (2002, " \n \n", "xx", "a"), (2003, "same\nsame\n\nsame \x1c\n" * 3, "yy", "c"),
           (2004, "a b c " * 300, "xx", "a"), (None, prose(100), "zz", "rare"), (5, rows[5][1], "xx", "a")]
    rows = [(*r, "x", 1) for r in rows + junk + odd]
    got = apply_quality_rules(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == _expected(texts[r.doc_id]), r.doc_id
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id for r in got if r.kept}
    assert not kept & set(range(1000, 1020)) and None in kept
    assert len(kept & set(range(900))) >= 895


def _prose(rnd: random.Random, n: int) -> list[str]:
    return ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randrange(2, 9))) for _ in range(n)]


def test_moderate_flaws_are_outliers_among_clean_texts(spark):
    """Made-up texts: a tenth of symbols, or a third of repeated lines, where others have none."""
    rnd = random.Random(5)
    lines = lambda words: "\n".join(" ".join(words[i:i + 10]) for i in range(0, len(words), 10))
    clean = [(i, lines(_prose(rnd, rnd.randrange(60, 600)))) for i in range(600)]
    symbols = [(1000 + i, lines([w + "#" * (k % 2) for k, w in enumerate(_prose(rnd, 300))])) for i in range(10)]
    repeated = [(2000 + i, lines((words := _prose(rnd, 500)) + words[:140])) for i in range(10)]
    one_slip = [(3000, clean[0][1] + " #1"), (3001, lines((words := _prose(rnd, 300)) + words[:10]))]
    rows = [(*r, "xx", "a") for r in clean + symbols + repeated + one_slip]
    got = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in got)
    kept = {r.doc_id for r in got if r.kept}
    assert not kept & set(range(1000, 3000))
    assert {3000, 3001} <= kept and len(kept & set(range(600))) >= 597


def test_small_sources_and_languages_are_judged(spark):
    """Made-up texts: a fifth of symbols in a small source of a large language, and in a small language."""
    rnd = random.Random(6)
    large = [(i, " ".join(_prose(rnd, rnd.randrange(60, 600))), "xx", "a") for i in range(400)]
    small = [(1000 + i, " ".join(_prose(rnd, rnd.randrange(60, 600))), *(("xx", "b") if i % 2 else ("yy", "c"))) for i in range(60)]
    junk = [(2000 + i, " ".join(w + "#" for w in _prose(rnd, 300)), *(("xx", "b") if i % 2 else ("yy", "c"))) for i in range(10)]
    got = apply_quality_rules(spark.createDataFrame(large + small + junk, "doc_id long, text string, lang string, source string")).collect()
    assert len(got) == 470 and all(r.distance is not None for r in got)
    kept = {r.doc_id for r in got if r.kept}
    assert not kept & set(range(2000, 2010))
    assert len(kept & set(range(1060))) >= 457


def test_empty_table(spark):
    assert apply_quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0
