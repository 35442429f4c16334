"""Score documents by two classifiers that teach each other."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from tripmart.llm.storage import stored

META = ["lang", "source", "length_class"]


@dataclass(frozen=True)
class Settings:
    """``labelled`` bounds the labelled rows that the classifiers are fitted on; everything else covers all documents.

    ``exchanged`` is the number of confident verdicts that a classifier passes on per round for each class,
    language and source.
    """

    labelled: int = 16_000
    exchanged: int = 200
    rounds: int = 2
    confident: float = 0.95
    reject_below: float = 0.5
    word_features: int = 1 << 16


def _views(docs: DataFrame) -> DataFrame:
    """doc_id with what either view's features are made of.

    ``terms`` are a text's distinct words and its shape: its length, repetition,
    capitals and symbols as classes, each a term of its own.
    """
    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    share = lambda name, part, whole: F.concat(F.lit(name), F.round(10 * F.sqrt(part / F.greatest(whole, F.lit(1)))).cast("int"))
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), body.alias("body"),
                        F.coalesce("lang", F.lit("?")).alias("lang"), F.coalesce("source", F.lit("?")).alias("source"),
                        F.floor(F.log2(F.coalesce("n_chars", F.lit(0)) + 1)).cast("string").alias("length_class"),
                        F.split(F.lower(body), r"[ \t-\r]+").alias("words"))
    counted = split.select("doc_id", "lang", "source", "length_class", F.array_distinct("words").alias("kinds"), F.size("words").alias("n"),
                           F.length("body").alias("size"), F.regexp_count("body", F.lit("[A-Z]")).alias("capitals"),
                           F.regexp_count("body", F.lit(r"[#*$%&|<>!{}=]")).alias("symbols"))
    shape = F.array(F.concat(F.lit("\nwords "), F.floor(F.log2("n")).cast("int")), share("\nkinds ", F.size("kinds"), F.col("n")),
                    share("\ncapitals ", F.col("capitals"), F.col("size")), share("\nsymbols ", F.col("symbols"), F.col("size")))
    return counted.select("doc_id", *META, F.concat("kinds", shape).alias("terms"))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


class _View:
    """One classifier, with its own training rows and a calibration of its scores."""

    def __init__(self, name: str, strength: float):
        self.name = name
        self.learner = LogisticRegression(featuresCol=name, labelCol="good", probabilityCol=f"{name}_p", rawPredictionCol=f"{name}_raw",
                                          predictionCol=f"{name}_said", regParam=strength, maxIter=25)
        self.model = self.scale = None

    def fit(self, rows: DataFrame) -> None:
        self.model = self.learner.fit(rows)

    def margin(self, df: DataFrame) -> DataFrame:
        scored = self.model.transform(df).withColumn(f"{self.name}_m", vector_to_array(f"{self.name}_raw")[1])
        return scored.drop(f"{self.name}_raw", f"{self.name}_p", f"{self.name}_said")

    def calibrate(self, held: DataFrame) -> None:
        """Turn margins into log odds as observed on rows that no classifier was fitted on.

        Those are a quarter of the bounded sample, two numbers each, so the
        two parameters are fitted here by Newton's method.
        """
        rows = np.array(self.margin(held).select(f"{self.name}_m", "good").collect(), float).reshape(-1, 2)
        x, good = np.stack([rows[:, 0], np.ones(len(rows))]), rows[:, 1]
        # Targets a little inside 0 and 1, and a weak pull to slope 1, keep separable data finite.
        good, found = good * 0.998 + 0.001, np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(found @ x, -30, 30)))
            slope = x @ (good - p) - 0.1 * (found - [1.0, 0.0])
            found = found + np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.1 * np.eye(2), slope).clip(-2, 2)
        self.scale = float(found[0]), float(found[1])

    def odds(self) -> Column:
        slope, offset = self.scale
        return F.col(f"{self.name}_m") * slope + offset


def score_quality(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Every document's probability of being good, and whether it is kept.

    Good means labelled as of quality and not as toxic. One classifier sees the
    text (which words occur, and its shape), the other the page's metadata
    (language, source, length class). In each round both judge all unlabelled documents, and either adds
    confident verdicts of each class, language and source to the other's training rows. Both are then calibrated on held-back labels
    and combined: log odds add up, less the common prior.

    Returns doc_id, text_score, metadata_score, score and kept. Nulls in lang,
    source, n_chars or text are values of their own. Labels that are null or
    name no document are ignored. Without labels of both kinds nothing can be learned: all scores are null and all rows kept.
    Rows keep their doc_id, null or repeated.
    """
    marks = labels.where("quality is not null").groupBy(F.col("doc_id").alias("marked")).agg(
        F.min(F.expr("int(quality = 1 and coalesce(toxic, 0) = 0)")).cast("double").alias("good"))
    order = F.xxhash64(F.col("doc_id"), F.lit(11))
    # The draw looks at ids alone; features are read for the drawn rows.
    ids = docs.select("doc_id").join(marks, F.col("doc_id") == F.col("marked"))
    drawn = stored(ids.orderBy(order).limit(settings.labelled).select("doc_id", "good"), "drawn-ids")
    kinds = drawn.agg(F.min("good"), F.max("good"), F.avg("good")).first()
    if kinds[0] == kinds[1]:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.lit(None).cast("double").alias(c) for c in ("text_score", "metadata_score", "score")), F.lit(True).alias("kept"))

    hashed = PipelineModel(stages=[HashingTF(inputCol="terms", outputCol="text_view", numFeatures=settings.word_features, binary=True),
                                   FeatureHasher(inputCols=META, outputCol="metadata_view", numFeatures=1 << 12)])
    # Read again in every round; a sparse vector of ones takes about two bytes a word.
    features = stored(hashed.transform(_views(docs.select("doc_id", "text", "lang", "source", "n_chars")))
                      .select("doc_id", "lang", "source", "text_view", "metadata_view"), "features")
    rows = stored(features.select("doc_id", "text_view", "metadata_view").join(drawn, "doc_id"), "training-rows")
    unlabelled = features.join(marks.select(F.col("marked").alias("doc_id")), "doc_id", "left_anti")
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    seeds, held = rows.where(~held_back), rows.where(held_back)
    text, metadata = _View("text_view", 0.002), _View("metadata_view", 0.01)
    taught = {text: seeds, metadata: seeds}
    for _ in range(settings.rounds):
        for view in (text, metadata):
            view.fit(taught[view])
            view.calibrate(held)
        judged = metadata.margin(text.margin(unlabelled))
        sure = judged.select("doc_id", "lang", "source", F.explode(F.array(*(
            F.struct(F.lit(view.name).alias("teacher"), (1 / (1 + F.exp(-view.odds()))).alias("p")) for view in (text, metadata)))).alias("v"))
        sure = sure.select("doc_id", "lang", "source", "v.*").where((F.col("p") >= settings.confident) | (F.col("p") <= 1 - settings.confident))
        kind = Window.partitionBy("teacher", F.round("p"), "lang", "source").orderBy(F.xxhash64("doc_id"), "doc_id")
        picked = stored(sure.withColumn("place", F.row_number().over(kind)).where(F.col("place") <= settings.exchanged)
                        .select("doc_id", "teacher", F.round("p").alias("good")), "confident")
        lessons = stored(features.select("doc_id", "text_view", "metadata_view").join(picked, "doc_id"), "lessons")
        for teacher, pupil in ((text, metadata), (metadata, text)):
            taught[pupil] = seeds.union(lessons.where(F.col("teacher") == teacher.name).select(*seeds.columns))
    for view in (text, metadata):
        view.fit(taught[view])
        view.calibrate(held)

    prior = _log_odds(F.lit(float(kinds[2])))
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    scored = metadata.margin(text.margin(features))
    return scored.select("doc_id", chance(text.odds()).alias("text_score"), chance(metadata.odds()).alias("metadata_score"),
                         chance(text.odds() + metadata.odds() - prior).alias("score")).withColumn("kept", F.col("score") >= settings.reject_below)
