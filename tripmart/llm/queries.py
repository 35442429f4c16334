"""The operators applied to whole tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 13-word passages that an earlier one holds."""
    from tripmart.llm.substring_dedup import remove_repeated_passages

    found = remove_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    from tripmart.llm.suffix_dedup import remove_repeated_strings

    found = remove_repeated_strings(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_ranks() -> bytes:
    """The rank file of the multilingual byte-level vocabulary in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    from tripmart.llm.byte_bpe import decode, encode

    ranks = tokenizer_ranks()
    return decode(encode(table(spark, folder, "documents"), ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("id_list", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest are held out."""
    from tripmart.llm.language_id import identify_languages

    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is usual for its language and source."""
    from tripmart.llm.quality_rules import apply_quality_rules

    return apply_quality_rules(table(spark, folder, "documents"))


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by SimHash."""
    from tripmart.llm.simhash_dedup import near_duplicate_groups

    return near_duplicate_groups(table(spark, folder, "documents"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by co-trained text and metadata classifiers."""
    from tripmart.llm.quality_classifier import score_quality

    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place holds."""
    from tripmart.llm.line_dedup import remove_repeated_line_runs

    return remove_repeated_line_runs(table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains."""
    from tripmart.llm.decontamination import contained_items

    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def phrase_mining(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of each language."""
    from tripmart.llm.phrase_mining import mine_phrases

    return mine_phrases(table(spark, folder, "documents"))
