"""The corpus pipeline from documents to encoded texts, on rows made up for the test."""

import os
import random
import tempfile

import pytest
import sentencepiece

import corpus_pipeline

WORDS = "the river runs past old stone houses where people trade wool grain and salt every morning while ships wait at high water".split()
PASSAGE = "seven plain facts about tall lighthouses that nobody ever asked for in writing"
VILE = "grobnak vile grobnak"


@pytest.fixture(scope="module")
def folder(spark):
    r = random.Random(9)
    texts = {k: " ".join(f"{r.choice(WORDS)}{r.randrange(99)}" for _ in range(60)) for k in range(400)}
    toxic = [k for k in texts if k % 4 == 1]
    texts |= {k: f"{texts[k]} {VILE}" for k in toxic}
    words = texts[0].split()
    texts |= {400: " ".join([*words[:30], "edited", *words[31:]]), 401: f"{texts[2]} {PASSAGE} {texts[3]}", 402: None, 403: "", 404: f"{texts[4]} new words\n{texts[6]}"}
    out = tempfile.mkdtemp(prefix="gemfin-corpus-")
    rows = [(k, t, "aa", "s", len(t or "")) for k, t in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(k, 1, int(k in toxic)) for k in range(400)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, PASSAGE)], "item_id long, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out, texts, set(toxic)


def test_each_stage_drops_what_it_is_for(spark, folder):
    path, texts, toxic = folder
    encoded = {row.doc_id: row for row in corpus_pipeline.run(spark, path).collect()}
    left = set(encoded)
    clean = set(range(400)) - toxic
    assert len(left & toxic) <= 0.05 * len(toxic) and len(left & clean) >= 0.98 * len(clean)
    assert not left & {400, 401}  # a near copy, and a benchmark passage
    codec = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    some = min(left & clean - {0})
    assert encoded[some].n_tokens == len(codec.encode(texts[some])) + 2
