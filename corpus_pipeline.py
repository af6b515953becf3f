"""A corpus pipeline: from raw documents to subword pieces, in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame that is written
and read again as the next stage's documents.  All but the last keep the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm import decontaminate, exact_copies, jaccard_join, quality, segmentation
from burstwatch.llm.jobs import QUALITY_THRESHOLD, vocabulary_file
from burstwatch.sources.tables import read_table
from burstwatch.workspace import save_table

ROW = "pipeline_row"


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality network rejects; it learns from the whole labelled corpus."""
    network = quality.fit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    scored = quality.score(docs.withColumnRenamed("score", "own_score"), network)
    return scored.where(F.col("score") >= QUALITY_THRESHOLD).drop("score").withColumnRenamed("own_score", "score")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the largest id."""
    docs = _numbered(docs)
    kept = exact_copies.find_copies(docs, keep_cols=(ROW,)).where("kept").select(ROW)
    return docs.join(kept, ROW, "left_semi").drop(ROW)


def one_per_near_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; documents without words stay."""
    docs = _numbered(docs)
    groups = jaccard_join.link_similar(docs, id_col=ROW)
    return docs.join(groups.where(f"component_id = {ROW}").select(ROW), ROW, "left_semi").drop(ROW)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    marked = decontaminate.mark_passages(docs, read_table(spark, folder, "benchmark"))
    return marked.where(~F.col("contaminated")).select(*docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add a sampled segmentation of every document, from which the text can be decoded exactly."""
    return segmentation.encode(docs, vocabulary_file()).drop("text")


STAGES = [
    ("quality classifier", good_texts),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", one_per_near_group),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = save_table(stage(spark, docs, folder), "stage")
    return docs


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, written down so that it stays the same."""
    return save_table(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
