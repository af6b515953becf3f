"""Corpus jobs over a folder of tables, one function per job.

Each takes a SparkSession and the folder with `documents`, `benchmark`,
`labels` and `pages` (one `<name>.parquet` each), applies an operator with its
production settings to a whole table and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm import (
    decontaminate,
    exact_copies,
    jaccard_join,
    line_templates,
    packing,
    quality,
    repeated_spans,
    secrets,
    segmentation,
    warc,
    whitening,
)
from burstwatch.sources.tables import read_table

WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"

#: Texts with a lower score count as bad.
QUALITY_THRESHOLD = 0.3


def vocabulary_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal up to the case of A to Z, and which one of each group stays."""
    return exact_copies.find_copies(read_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 80 % common five-word runs."""
    return jaccard_join.link_similar(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents")
    network = quality.fit(docs, read_table(spark, folder, "labels"))
    scored = quality.score(docs.select("doc_id", "text"), network)
    return scored.select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = decontaminate.mark_passages(docs, read_table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of every document, reproducible by its id, and whether it decodes to the same text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = segmentation.decode(segmentation.encode(docs, vocabulary_file()), vocabulary_file())
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return pieces.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", same.alias("lossless"))


def lines_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents with other field values."""
    docs = line_templates.drop_template_lines(read_table(spark, folder, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", "text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What a web archive of all pages holds for each of them, read back through its index."""
    pages = read_table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    records = warc.read_archive(warc.write_archive(pages))
    return records.select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind), "url"
    )


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    cut = repeated_spans.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, openly or in encoded parts."""
    found = secrets.add_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    def joined(column: str) -> Column:
        return F.array_join(F.transform(column, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("open_secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(joined("open_secrets"), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the directions of largest variance, one row for each direction."""
    rows = read_table(spark, folder, "embeddings")
    model = whitening.fit(rows)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    white = whitening.whiten(rows.select("vec_id", "embedding"), model).where("whitened is not null")
    shares = F.array(*(F.lit(float(share)) for share in model.explained)).cast("array<double>")
    each = white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens, one row for each piece."""
    pieces = packing.pack(read_table(spark, folder, "documents").select("doc_id", "text"), byte_tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
