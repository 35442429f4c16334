"""Reject texts whose statistics lie far outside those of their language and source."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tripmart.llm.arrays import BYTE_VALUE, SPACE, U, Rolling, mix, pieces_between, text_chunks, words
from tripmart.llm.storage import stored

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DIMS = 5
#: Spread granted to texts of any length: that of the logarithm of their length, and of every other statistic.
#: The latter keeps a long text with a trace of a flaw, such as one symbol in a hundred letters.
LENGTH_SPREAD, TRACE = 0.5, 0.02


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of each text beside doc_id, lang and source.

    n_words; word_chars, the characters in them; n_symbols; n_lines, those with a word;
    n_dup_lines, those that equal an earlier line; n_repeat_words, the words in
    three-word windows that occur twice or more in the text. A null text has none.
    """

    symbol, letter = np.zeros(256, bool), ~SPACE
    symbol[list(SYMBOLS)] = True
    letter = letter & ((np.arange(256) & 0xC0) != 0x80)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch["text"]):
                rows = len(offsets) - 1
                per_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
                distinct = lambda row, value: np.unique(mix(value) ^ mix(row.astype(U)), return_inverse=True, return_counts=True)
                bytes_ = Rolling(BYTE_VALUE[data])
                start, end, row = words(data, offsets)
                rolling = Rolling(bytes_.of(start, end))
                repeated = np.zeros(len(start), bool)
                if len(start) > 2:
                    inside = np.flatnonzero(row[:-2] == row[2:])
                    _, kind, times = distinct(row[inside], rolling.of(inside, inside + 3))
                    for i in range(3):
                        repeated[inside[times[kind] > 1] + i] = True
                left, right, line_row = pieces_between(data == 10, offsets)
                worded = np.searchsorted(start, right) > np.searchsorted(start, left)
                left, right, line_row = left[worded], right[worded], line_row[worded]
                lines = np.bincount(line_row, minlength=rows)
                _, kind, _ = distinct(line_row, bytes_.of(left, right))
                of_kind = np.zeros(int(kind.max(initial=-1)) + 1, np.int64)
                of_kind[kind] = line_row
                own = {c: batch[c].slice(first, rows) for c in ("doc_id", "lang", "source")}
                yield pa.RecordBatch.from_pydict(own | {
                    "n_words": np.bincount(row, minlength=rows), "word_chars": per_text(letter[data]),
                    "n_symbols": per_text(symbol[data]), "n_lines": lines,
                    "n_dup_lines": lines - np.bincount(of_kind, minlength=rows),
                    "n_repeat_words": np.bincount(row[repeated], minlength=rows)})

    columns = {"doc_id": "long", "text": "string", "lang": "string", "source": "string"}
    return docs.select(*(F.col(c).cast(t).alias(c) for c, t in columns.items())).mapInArrow(
        count, "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")


def _vector() -> list[Column]:
    share = lambda a, b: F.sqrt(F.col(a) / F.greatest(F.col(b), F.lit(1)))
    return [F.log1p("n_words"), F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)), share("n_symbols", "word_chars"),
            share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")]


def _noise() -> list[Column]:
    """Variance of each statistic of ``_vector`` by chance alone, in a text of this length.

    The root of a share of n has the variance c / 4n if hits come c at a time: symbols in
    pairs, lines alone, and repeated words by twenty, as with a phrase of ten that occurs
    twice. Word lengths vary by about 0.6 of their mean.
    """
    chance = lambda c, n: F.lit(c) / F.greatest(F.col(n), F.lit(1)) + TRACE**2
    return [F.lit(LENGTH_SPREAD**2), chance(0.36, "n_words"), chance(2 / 4, "word_chars"), chance(1 / 4, "n_lines"), chance(20 / 4, "n_words")]


def _chi_square(probability: float) -> float:
    """Quantile of the chi-square distribution with DIMS degrees, by Wilson and Hilferty."""
    spread = 2 / (9 * DIMS)
    return DIMS * (1 - spread + NormalDist().inv_cdf(probability) * spread**0.5) ** 3


def _distance() -> Column:
    """Squared Mahalanobis distance of v from ``centre``.

    The variance of each statistic is that among the texts, ``own``, and the text's ``noise``;
    ``whiten`` is the root of the inverse correlation matrix by rows.
    """
    apart = [(F.col("v")[i] - F.col("centre")[i]) / F.sqrt(F.col("own")[i] + F.col("noise")[i]) for i in range(DIMS)]
    total = lambda parts: reduce(lambda a, b: a + b, parts)
    sides = [total([apart[j] * F.col("whiten")[i * DIMS + j] for j in range(i, DIMS)]) for i in range(DIMS)]
    return total([s * s for s in sides])


def _estimates(moments: DataFrame) -> DataFrame:
    """Centre, variances, whitening matrix and size of the covariance from each group's sums."""

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            n = frame["n"].to_numpy()[:, None]
            sums = np.array(frame["sums"].tolist(), float).reshape(len(frame), -1) / n
            centre, noise = sums[:, :DIMS], sums[:, -DIMS:]
            second = np.zeros((len(frame), DIMS, DIMS))
            second[:, *np.triu_indices(DIMS)] = sums[:, DIMS:-DIMS]
            second += np.triu(second, 1).transpose(0, 2, 1)
            cover = second - centre[:, :, None] * centre[:, None, :]
            own = np.diagonal(cover, axis1=1, axis2=2).clip(0)
            cover = cover + noise[:, :, None] * np.eye(DIMS)
            width = np.sqrt(np.diagonal(cover, axis1=1, axis2=2))
            whiten = np.linalg.cholesky(np.linalg.inv(cover / width[:, :, None] / width[:, None, :])).transpose(0, 2, 1)
            yield pd.DataFrame({"pool": frame["pool"], "start": frame["start"], "centre": centre.tolist(), "own": own.tolist(),
                                "whiten": whiten.reshape(len(frame), -1).tolist(), "size": np.linalg.slogdet(cover)[1]})

    return moments.mapInPandas(solve, "pool string, start int, centre array<double>, own array<double>, whiten array<double>, size double")


def _moments(points: DataFrame) -> DataFrame:
    v = [F.col("v")[i] for i in range(DIMS)]
    parts = v + [v[i] * v[j] for i in range(DIMS) for j in range(i, DIMS)] + [F.col("noise")[i] for i in range(DIMS)]
    return points.groupBy("pool", "start").agg(F.count("*").alias("n"), F.array(*(F.sum(p) for p in parts)).alias("sums"))


def robust_estimates(points: DataFrame, core: float = 0.75, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant estimates of each pool of ``points`` (pool, v, noise).

    From two starts, all points and the half nearest to the medians, each step
    keeps the ``core`` of points that are nearest to the last estimate and
    estimates anew from those; the determinant can only shrink. The smaller
    one of each pool stays. Distances are scaled so that their median is that of normal data.
    """
    # What is known of each pool is stored before it meets the points, so that Spark sees its size and needn't deal a large pool's points to one task.
    middle = stored(points.groupBy("pool").agg(*(F.percentile_approx(F.col("v")[i], 0.5).alias(f"m{i}") for i in range(DIMS))), "medians")
    near = reduce(lambda a, b: a + b, (F.pow(F.col("v")[i] - F.col(f"m{i}"), 2) / F.col("noise")[i] for i in range(DIMS)))
    spread = points.join(middle, "pool").select("pool", "v", "noise", near.alias("far"))
    half = stored(spread.groupBy("pool").agg(F.percentile_approx("far", 0.5).alias("limit")), "limits")
    starts = points.select("pool", "v", "noise", F.lit(0).alias("start")).union(
        spread.join(half, "pool").where("far <= limit").select("pool", "v", "noise", F.lit(1)))
    found = stored(_estimates(_moments(starts)), "estimates")
    for _ in range(steps):
        far = points.join(found, "pool").select("pool", "start", "v", "noise", _distance().alias("far"))
        limit = stored(far.groupBy("pool", "start").agg(F.percentile_approx("far", core).alias("limit")), "limits")
        found = stored(_estimates(_moments(far.join(limit, ["pool", "start"]).where("far <= limit"))), "estimates")
    best = stored(found.groupBy("pool").agg(F.min_by(F.struct("centre", "own", "whiten"), F.struct("size", "start")).alias("best")).select("pool", "best.*"), "estimates")
    scale = points.join(best, "pool").groupBy("pool").agg((F.percentile_approx(_distance(), 0.5) / _chi_square(0.5)).alias("scale"))
    return stored(best.join(scale, "pool").withColumn("scale", F.greatest("scale", F.lit(1.0))), "estimates")


def apply_quality_rules(docs: DataFrame, confidence: float = 0.9999, least: int = 200) -> DataFrame:
    """Counts of each text, whether base rules fail it, and whether it is kept.

    Base rules: at least 50 words, and at most half of them in repeated windows.
    What passes is compared with its language and source by the Mahalanobis distance
    of its transformed counts, with allowance for chance in a text of its length, and rejected beyond the ``confidence`` quantile. Sources with
    under ``least`` texts of a language are compared with all texts of that language,
    and languages with under ``least`` texts with all documents. A null lang or
    source is a value of its own. A null text has no words and fails. Rows keep
    their doc_id, null or repeated.
    """
    counts = stored(text_counts(docs).withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
                    .withColumn("v", F.array(*_vector())).withColumn("noise", F.array(*_noise())), "text-counts")
    counts = counts.withColumn("own_pool", F.to_json(F.array("lang", "source"))).withColumn("lang_pool", F.to_json(F.array("lang")))
    everything, passed = F.lit("[]"), counts.where("not base_failed")
    sizes = passed.groupBy("own_pool", "lang_pool").count()
    in_language = sizes.groupBy("lang_pool").agg(F.sum("count").alias("in_language"))
    judge = stored(sizes.join(in_language, "lang_pool").select("own_pool", F.when(F.col("count") >= least, F.col("own_pool")).when(
        F.col("in_language") >= least, F.col("lang_pool")).otherwise(everything).alias("pool")), "pools")
    points = passed.select(F.explode(F.array("own_pool", "lang_pool", everything)).alias("pool"), "v", "noise")
    usual = robust_estimates(stored(points.join(judge.select("pool").distinct(), "pool", "left_semi"), "points"))
    pooled = counts.join(judge, "own_pool", "left")
    judged = pooled.join(usual, "pool", "left").withColumn("distance", _distance() / F.col("scale"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= _chi_square(confidence), F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "distance")
