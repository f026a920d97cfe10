"""The operators over the text tables of a folder: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gemfin.llm.alignment import align_tokenizers
from gemfin.llm.fertility import fertility_quality
from gemfin.llm.language import identify_languages
from gemfin.llm.line_runs import repeated_line_runs
from gemfin.llm.near_duplicates import near_duplicates
from gemfin.llm.pages import extract_articles
from gemfin.llm.paragraphs import repeated_paragraphs
from gemfin.llm.personal_data import personal_data, span_digests
from gemfin.llm.pieces import encode_documents
from gemfin.llm.secrets import finding_digests, secrets_by_path
from gemfin.llm.toxicity import score_toxicity
from gemfin.llm.winnowing import benchmark_hits, hit_digests
from gemfin.session import work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Texts are long, so Python tasks get them in smaller batches than usual."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    return fertility_quality(table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    return identify_languages(table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    return extract_articles(table(spark, folder, "pages"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return encode_documents(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), with_ids=False)


def document_repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_paragraphs(table(spark, folder, "documents"))


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_line_runs(table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Four-word shingles: stricter on small edits than the operator's default of five."""
    return near_duplicates(table(spark, folder, "documents"), size=4)


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    return hit_digests(benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """A first scan: its ledger starts empty, in a folder of its own."""
    return finding_digests(secrets_by_path(table(spark, folder, "documents"), work_path(spark, "secret_ledger")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return span_digests(personal_data(table(spark, folder, "documents")))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    return align_tokenizers(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
