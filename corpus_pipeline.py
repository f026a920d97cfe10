"""Clean a corpus for training: each stage works on what the stage before it kept.

``STAGES`` names the stages in order. Every stage takes the session, the documents and the folder of
the tables, and returns the documents that it keeps in the same columns; the last one returns the
encoded documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gemfin.llm.line_runs import without_repeated_runs
from gemfin.llm.near_duplicates import near_duplicates
from gemfin.llm.pieces import encode_documents
from gemfin.llm.queries import table, tokenizer_file
from gemfin.llm.toxicity import fit, toxicity
from gemfin.llm.winnowing import benchmark_hits
from gemfin.session import work_path


def drop_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not among ``ids`` (doc_id)."""
    return docs.join(ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, finds toxic."""
    model = fit(docs, table(spark, folder, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of repeated line runs out of the texts; documents with nothing left go."""
    return without_repeated_runs(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_documents(docs, near_duplicates(docs).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a run of words of a benchmark item."""
    hits = benchmark_hits(docs, table(spark, folder, "benchmark"))
    return drop_documents(docs, hits.where(F.size("runs") > 0))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, with digests of the ids and of the text decoded from them."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored before the next stage reads it."""
    docs = table(spark, folder, "documents")
    out = work_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}_{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
