"""The text corpus pipeline: from raw documents to encoded training text, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize
from myceliq.llm import bpe, decontaminate, fingerprints, jobs, line_dedup


def _kept(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` with (left_semi) or without (left_anti) the ids; a null id matches a null id."""
    ids = ids.select(F.col("doc_id").alias("listed")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["listed"]), how)


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws as good text."""
    return _kept(docs, jobs.quality_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), "left_semi")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all but one occurrence of each line and its near copies. Documents stay, with what is left of them."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select([columns.get(c, F.col(c)).alias(c) for c in docs.columns])


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = fingerprints.near_duplicates(docs, shingle_words=4, radius=4)
    return _kept(docs, groups.where("doc_id != component_id"), "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    found = decontaminate.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _kept(docs, found, "left_anti")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document left."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return bpe.encode(docs, file.read())


STAGES = [
    ("quality classifier", good_text),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_per_group),
    ("benchmark decontamination", without_benchmarks),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
