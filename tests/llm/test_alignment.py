"""Token alignment against a plain search for common offsets, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gemfin.llm.alignment import align_tokenizers, aligned_documents, diagonals, linked_counts, pair_counts

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text, first, second):
    """Groups of ids between offsets at which both sides end; none if a side doesn't spell out the text."""
    if not text:
        return []
    data = f" {text}".encode()
    a = first.encode(f" {text}", add_special_tokens=False)
    # Offsets of the tokenizer count characters; whole prefixes decoded to bytes would be slow, so tokens are spelled out.
    spelled = [bytes(BYTES[c] for c in token) for token in a.tokens]
    ids_b = second.encode(text)
    pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in ids_b)]
    if b"".join(spelled) != data or b"".join(pieces) != data:
        return []
    ends = [np.cumsum([len(t) for t in side]).tolist() for side in (spelled, pieces)]
    groups, i, j = [], 0, 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        k, m = ends[0].index(cut) + 1, ends[1].index(cut) + 1
        groups.append((a.ids[i:k], ids_b[j:m]))
        i, j = k, m
    return groups


VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {chr(b): b for b in VISIBLE} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    mixed = ["".join(r.choices("ab 1\né梦😀 ,the.", k=r.randint(1, 80))) for _ in range(60)]
    return [None, "", " ", "▁ is no space", "<|endoftext|> </s> <unk>", "a" * 3000, " " * 700 + "x", "1234567 " * 40, "one two three", "one two three", "naïve\r\n\tcafé", *mixed]


def test_groups_links_and_counts_equal_a_plain_search(spark, texts):
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    groups = [groups_of(text, first, second) for text in texts]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    n_docs = Counter(pair for counter in links for pair in counter)
    most = defaultdict(int)
    for (a, _), n in n_docs.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, pairs int, n_docs string")
    rows = {r.doc_id: r for r in align_tokenizers(docs, *FILES).collect()}
    assert len(rows) == len(texts) and len(groups[3]) == 0 < len(groups[4])
    for k, (g, counter) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert rows[k].asDict() == {
            "doc_id": k, "n_a": sum(len(a) for a, _ in g), "n_b": sum(len(b) for _, b in g), "n_groups": len(g), "n_links": sum(counter.values()),
            "n_best": sum(n for pair, n in counter.items() if n_docs[pair] == most[pair[0]]), "count_sum": sum(n * n_docs[pair] for pair, n in counter.items()),
            "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if g else "",
        }
    assert align_tokenizers(docs.limit(0), *FILES).collect() == []


def test_large_pair_tables_are_joined_with_equal_results(spark, texts):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    aligned = aligned_documents(docs, *FILES).checkpoint()
    counts = pair_counts(aligned).checkpoint()
    names = ["doc_id", "n_best", "count_sum"]
    small, large = (sorted(map(tuple, linked_counts(aligned, counts, n).select(names).collect())) for n in (10**6, 1))
    assert small == large


def test_diagonals_find_all_common_ends():
    r = random.Random(3)
    for _ in range(300):
        a, b = (sorted({*r.sample(range(200), r.randint(0, 150)), 200}) for _ in range(2))
        runs = list(zip(*(x.tolist() for x in diagonals(np.array(a), np.array(b)))))
        assert [a[i + k] for i, _, n in runs for k in range(n)] == [b[j + k] for _, j, n in runs for k in range(n)] == sorted(set(a) & set(b))
