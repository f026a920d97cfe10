"""Text operators on documents with columns named like their own, and on patterns that invite repeated scans."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from gemfin.llm.fertility import fertility_quality
from gemfin.llm.language import identify_languages
from gemfin.llm.line_runs import without_repeated_runs
from gemfin.llm.near_duplicates import near_duplicates
from gemfin.llm.paragraphs import repeated_paragraphs
from gemfin.llm.samples import bounded_sample
from gemfin.llm.secrets import web_tokens
from gemfin.llm.toxicity import score_toxicity
from gemfin.llm.winnowing import benchmark_hits

NAMES = ("count", "id", "_runs", "row", "left", "runs", "hash", "label", "items", "n_docs")
LINE = "a line of seven words that comes back"


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(1)
    texts = [" ".join(r.choices("the river runs past old stone houses vile".split(), k=60)) + "\n" + LINE * (k % 3 == 0) for k in range(60)] + [None, ""]
    plain = spark.createDataFrame([(k, t, "aa") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    return plain.withColumns({name: F.lit("x") for name in NAMES}).checkpoint()


def test_extra_columns_change_nothing(spark, docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), F.lit(1).alias("count"))
    plain = docs.select("doc_id", "text", "lang")
    items = spark.createDataFrame([(7, LINE)], "item_id long, text string")
    for run in (
        identify_languages, near_duplicates, repeated_paragraphs, lambda d: score_toxicity(d, labels), lambda d: benchmark_hits(d, items),
    ):
        assert sorted(map(str, run(docs).collect())) == sorted(map(str, run(plain).collect()))


def test_cut_documents_keep_their_columns(docs):
    cut = without_repeated_runs(docs)
    assert cut.schema == docs.schema
    assert [r.doc_id for r in cut.where(F.col("text").contains(LINE)).collect()] == [0]
    assert cut.count() == docs.count()


def test_too_many_labels_are_an_error(docs):
    with pytest.raises(ValueError, match="more than 10 different"):
        bounded_sample(docs.select("doc_id", F.col("doc_id").alias("label")), 5, max_labels=10)


def test_web_tokens_equal_a_plain_pattern_and_take_time_in_proportion():
    """The tokens are made up."""
    r = random.Random(2)
    plain = re.compile(r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")
    for _ in range(3000):
        text = "".join(r.choices(["eyJ", "abcdefghij", ".eyJ", ".", "-", " ", "x", "é", "_"], k=r.randint(3, 16)))
        assert web_tokens(text) == [m.span() for m in plain.finditer(text)], text
    begun = time.perf_counter()
    assert web_tokens("eyJabcdefghijk-" * 200_000) == [] == web_tokens("eyJabcdefghijk-" * 100_000 + ".eyJ")
    assert time.perf_counter() - begun < 2
