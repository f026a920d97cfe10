"""Personal data: patterns against plain regular expressions, added spans on held-out examples. All addresses and numbers are made up."""

import hashlib
import random
import re

import pytest

from gemfin.llm.personal_data import KINDS, best_segments, find_personal_data, fit, luhn, pattern_spans, personal_data, span_digests, training_texts

PROSE = "the river runs past old stone houses where people trade wool, grain and salt on 12 market days every year since 1907".split()


def plain_spans(text):
    """The patterns as they are defined, without any shortcut."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, right in rules for m in re.finditer(pattern, text) if right(m)]


@pytest.fixture(scope="module")
def excerpts():
    r = random.Random(2)
    return [" ".join(r.choices(PROSE, k=40)) for _ in range(50)]


@pytest.fixture(scope="module")
def weights(excerpts):
    return fit(excerpts)


def test_patterns_equal_plain_expressions():
    r = random.Random(4)
    parts = ["a", "b.", "@", ".", "-", "+1", "+", " ", "(20)", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "255", "256.1", "_x", "com", "7", "0007", "é", "\n", "%"]
    for _ in range(4000):
        text = "".join(r.choices(parts, k=r.randint(1, 14)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_texts_take_time_in_proportion(weights):
    for text in ("a" * 400_000, "1" * 400_000, "1." * 200_000, "@" * 100_000, "+1 " * 100_000, "a@b." * 50_000):
        pattern_spans(text)
    assert find_personal_data(["12 " * 20_000], weights) == [[]]


def test_added_spans_on_held_out_examples(excerpts, weights):
    held_out = training_texts(excerpts, 2500)[1000:]
    found = find_personal_data([text for text, _ in held_out], weights)
    right = [{(KINDS[kind], start, end) for start, end, kind in spans} for _, spans in held_out]
    got = [{span[:3] for span in spans} for spans in found]
    hits = sum(len(a & b) for a, b in zip(got, right))
    assert hits > 0.97 * sum(map(len, right)) and hits > 0.95 * sum(map(len, got))


def test_patterns_stay_and_added_spans_overlap_none(weights):
    text = "Call (212) 555-0143 or +1 (212) 555-0199 10.20.30.40 or write to jo [at] mail.example.com, jo@example.com. Ref 20190412."
    found = find_personal_data([text, "", "no numbers"], weights)
    assert [s[:3] for s in found[0] if s[3]] == pattern_spans(text)
    assert {text[s:e] for _, s, e, fixed in found[0] if not fixed} == {"(212) 555-0143", "+1 (212) 555-0199", "jo [at] mail.example.com"}
    assert found[1:] == [[], []]


def test_best_segments_equal_all_choices():
    r = random.Random(6)
    for _ in range(200):
        segments = [(s, s + r.randint(1, 5), r.randint(1, 9)) for s in r.choices(range(12), k=7)]
        chosen = best_segments(*map(list, zip(*segments)))
        best = 0
        for mask in range(1 << len(segments)):
            some = sorted(s for k, s in enumerate(segments) if mask >> k & 1)
            if all(a[1] <= b[0] for a, b in zip(some, some[1:])):
                best = max(best, sum(s[2] for s in some))
        picked = sorted(segments[k] for k in chosen)
        assert sum(s[2] for s in picked) == best and all(a[1] <= b[0] for a, b in zip(picked, picked[1:]))


def test_digests_per_document(spark):
    texts = ["to a.b@example.com and 10.1.2.3", None, "", "é +31 20 555 0100", "x " * 50_000 + "10.1.2.3"]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, spans string, id int")
    rows = {r.doc_id: r for r in span_digests(personal_data(docs)).collect()}
    for k, text in enumerate(texts):
        spans = plain_spans(text or "")
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert [rows[k][f"n_{kind}"] for kind in KINDS] == [sum(s[0] == kind for s in spans) for kind in KINDS]
        assert (rows[k].base_sha256, rows[k].spans) == (hashlib.sha256(joined.encode()).hexdigest(), joined)
    assert span_digests(personal_data(docs.limit(0))).collect() == []
