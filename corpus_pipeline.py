"""From raw documents to token ids, in stages that are written and read again.

``run`` applies the stages to the documents of a folder. Each takes
(spark, docs, folder) and returns what is left; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.llm.byte_bpe import decode, encode
from tripmart.llm.decontamination import contained_items
from tripmart.llm.line_dedup import remove_repeated_line_runs
from tripmart.llm.quality_classifier import score_quality
from tripmart.llm.queries import table, tokenizer_ranks
from tripmart.llm.simhash_dedup import near_duplicate_groups
from tripmart.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rejected = score_quality(docs, table(spark, sf_dir, "labels")).where("not kept").select("doc_id")
    return docs.join(rejected.distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document holds, and documents of which nothing is left."""
    others = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others")
    cut = remove_repeated_line_runs(docs.select("doc_id", "text", others)).where("n_removed = 0 or trim(text) != ''")
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"),
           "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("others")["n_chars"])}
    return cut.select(*(new.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each SimHash group."""
    others = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others.distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contained_items(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian 32-bit integers, and a digest of what they decode to."""
    ranks = tokenizer_ranks()
    return decode(encode(docs, ranks), ranks).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded", "id_list")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
