"""Personal data in texts: fixed patterns, and spans that a semi-Markov conditional random field adds.

The patterns find addresses and numbers in their usual notation. The random field also finds other
notations, such as phone numbers without a country code, card numbers in groups or addresses that
write out the at sign. It scores whole segments by features of the entire span: how many digits in
how many groups, which separators, whether the check digit fits, what stands on either side. Dynamic
programming over segments of bounded length then picks boundaries and kinds together.

Features are computed only near digits and at signs, where such a segment can lie.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gemfin.llm.textcodes import slices

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Stretches near which segments are looked for: at signs, also written out, and seven digits or more.
AT = re.compile(r"@|[\[(]\x20?at\x20?[\])]", re.I)
DIGITS = re.compile(r"[0-9](?:[^0-9A-Za-z\n]{0,3}[0-9]){6,}")
#: Characters around such a stretch that segments may reach, and the most tokens in one segment.
REACH = 64
MAX_TOKENS = 24
TOKEN = re.compile(r"[\[(]\x20?at\x20?[\])]|[^\W\d_]+|[0-9]+|.", re.I | re.S)
#: Segments that are scored at once.
SCORED = 100_000


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the fixed patterns match, by kind and start.

    Each pattern takes its leftmost matches without overlaps. Matches with the wrong number of digits,
    a wrong check digit or parts over 255 are dropped and not tried again from another start.
    """
    found, last = [], 0
    for m in HOST.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            last = m.end()
            found.append(("email", start, last))
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(x := part.lstrip("0")) < 4 and int(x or 0) <= 255 for part in m.groups())]
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0]) if len(m[0]) < 40 else ""
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


class Segments(NamedTuple):
    """Candidate segments of some texts: text index, place among the texts' tokens, start and end in the text, features."""

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


#: What a token can be. Letters and digits are runs, all others single characters.
CLASSES = ("letters", "digits", "at", "+", "(", ")", "-", ".", " ", "\n", "other", "edge")
CLASS = {name: k for k, name in enumerate(CLASSES)}


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text in which segments may lie, without overlaps."""
    near = sorted((max(m.start() - REACH, 0), min(m.end() + REACH, len(text))) for p in (AT, DIGITS) for m in p.finditer(text))
    out: list[tuple[int, int]] = []
    for start, end in near:
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


class Tokens:
    """Tokens near digits and at signs of some texts, with an edge token around each stretch."""

    def __init__(self, texts: list[str]):
        rows: list[tuple[int, int, int, int]] = []
        numbers: list[str] = []
        for k, text in enumerate(texts):
            for start, end in stretches(text):
                rows.append((k, start, start, CLASS["edge"]))
                for m in TOKEN.finditer(text, start, end):
                    word = m[0]
                    kind = CLASS.get(word)
                    if kind is None:
                        kind = CLASS["digits"] if "0" <= word[0] <= "9" else CLASS["letters"] if word[0].isalpha() else CLASS["at"] if word == "@" or len(word) > 1 else CLASS["other"]
                    elif len(word) > 1:
                        kind = CLASS["letters"]
                    if kind == CLASS["digits"]:
                        numbers.append(word)
                    rows.append((k, *m.span(), kind))
                rows.append((k, end, end, CLASS["edge"]))
        self.owner, self.start, self.end, self.kind = np.array(rows, np.int64).reshape(-1, 4).T
        self.n = len(rows)
        self.length = self.end - self.start
        is_number = self.kind == CLASS["digits"]
        digits = np.frombuffer("".join(numbers).encode(), np.uint8).astype(np.int64) - 48
        #: Sums before each token or digit, so that a segment's counts are differences.
        self.before = np.concatenate([np.zeros((1, len(CLASSES)), np.int64), np.cumsum(self.kind[:, None] == np.arange(len(CLASSES)), axis=0)])
        self.digits_before = np.concatenate([[0], np.cumsum(np.where(is_number, self.length, 0))])
        value = np.full(self.n, 999)
        value[is_number] = [int(x) if len(x) < 4 else 999 for x in numbers]
        self.small_before = np.concatenate([[0], np.cumsum(is_number & (value <= 255))])
        self.fours_before = np.concatenate([[0], np.cumsum(is_number & (self.length == 4))])
        doubled, even = 2 * digits - 9 * (digits > 4), np.arange(len(digits)) % 2 == 0
        #: Check sums if digits at even places count once, and if those at odd places do.
        self.checks = [np.concatenate([[0], np.cumsum(np.where(even == once, digits, doubled))]) for once in (True, False)]

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """First and last tokens of all segments that could hold an address or number."""
        starts = np.isin(self.kind, [CLASS[c] for c in ("letters", "digits", "+", "(")])
        ends = np.isin(self.kind, [CLASS[c] for c in ("letters", "digits")])
        barred = self.before[:, CLASS["\n"]] + self.before[:, CLASS["edge"]]
        found = []
        for n in range(1, min(MAX_TOKENS, self.n) + 1):
            first = np.flatnonzero(starts[: self.n - n + 1] & ends[n - 1 :])
            stop = first + n
            rich = (self.before[stop, CLASS["at"]] - self.before[first, CLASS["at"]] == 1) | (self.digits_before[stop] - self.digits_before[first] >= 7)
            first = first[rich & (barred[stop] == barred[first])]
            found.append(np.stack([first, first + n - 1]))
        return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 2

    def features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Features of whole segments, each 0 or 1."""
        n = self.before[last + 1] - self.before[first]
        digits = self.digits_before[last + 1] - self.digits_before[first]
        end_digit = self.digits_before[last + 1]
        odd = (end_digit - 1) % 2 == 1
        check = np.where(odd, self.checks[1][end_digit] - self.checks[1][end_digit - digits], self.checks[0][end_digit] - self.checks[0][end_digit - digits])
        groups, at = n[:, CLASS["digits"]], n[:, CLASS["at"]]
        letters, dots, spaces = n[:, CLASS["letters"]], n[:, CLASS["."]], n[:, CLASS[" "]]
        small = self.small_before[last + 1] - self.small_before[first]
        fours = self.fours_before[last + 1] - self.fours_before[first]
        size, left, right = last - first + 1, self.kind[first - 1], self.kind[last + 1]
        plain = at == 0
        octets = plain & (groups == 4) & (small == 4) & (dots == 3) & (size == 7)
        lone = plain & (letters == 0)
        columns = [
            np.ones(len(first), bool), at == 1, plain & (letters > 0), (at == 1) & (spaces > 0), (at == 1) & (spaces > 2),
            (at == 1) & (self.kind[last] == CLASS["letters"]) & (self.kind[last - 1] == CLASS["."]) & (self.length[last] > 1),
            (at == 1) & (n[:, CLASS["("]] + n[:, CLASS[")"]] + n[:, CLASS["other"]] > 0), octets, lone & ~octets & (dots == 3) & (groups == 4),
            *(lone & (digits >= low) & (digits <= high) for low, high in ((0, 8), (9, 9), (10, 10), (11, 11), (12, 13), (14, 15), (16, 16), (17, 19), (20, 10**9))),
            *(lone & (groups == k) for k in (1, 2, 3, 4)), lone & (groups > 4),
            lone & (digits >= 16) & (digits <= 19) & (check % 10 == 0), lone & (groups > 1) & (fours == groups),
            lone & (n[:, CLASS["other"]] > 0), lone & (spaces > 0), lone & (dots > 0), lone & (n[:, CLASS["-"]] > 0), lone & (n[:, CLASS["("]] != n[:, CLASS[")"]]),
            lone & (n[:, CLASS["("]] > 0), lone & (n[:, CLASS["+"]] > 1), lone & (self.kind[first] == CLASS["+"]), lone & (size > 2 * groups + 3),
            *(lone & (self.kind[first] == CLASS["digits"]) & (self.length[first] == k) for k in (1, 2, 3, 4)), *(lone & (self.length[last] == k) for k in (1, 2, 3, 4)),
            *(left == CLASS[c] for c in ("letters", "digits", "+", "(", "-", ".", "other")), *(right == CLASS[c] for c in ("letters", "digits", "-", "other", "at")),
            (right == CLASS["."]) & (self.kind[np.minimum(last + 2, self.n - 1)] == CLASS["digits"]), (right == CLASS["."]) & (self.kind[np.minimum(last + 2, self.n - 1)] == CLASS["letters"]),
            (left == CLASS[" "]) & (self.kind[np.maximum(first - 2, 0)] == CLASS["digits"]), (right == CLASS[" "]) & (self.kind[np.minimum(last + 2, self.n - 1)] == CLASS["digits"]),
        ]
        return np.stack(columns, axis=1).astype(np.float32)


def best_segments(starts: list[int], ends: list[int], scores: list[float]) -> list[int]:
    """The segments without overlaps whose scores add up to the most, in ascending order.

    Tokens outside segments score nothing, so only segments with a positive score are worth giving.
    """
    order = sorted(range(len(ends)), key=lambda k: (ends[k], starts[k]))
    stops, total, taken = [ends[k] for k in order], [0.0], []
    for place, k in enumerate(order):
        before = bisect_right(stops, starts[k], 0, place)
        with_it = total[before] + scores[k]
        taken.append(before if with_it > total[-1] else -1)
        total.append(max(with_it, total[-1]))
    out, place = [], len(order)
    while place:
        if taken[place - 1] >= 0:
            out.append(order[place - 1])
            place = taken[place - 1]
        else:
            place -= 1
    return out[::-1]


def find_personal_data(texts: list[str], weights: np.ndarray) -> list[list[tuple[str, int, int, bool]]]:
    """Spans of each text by kind and start: all of ``pattern_spans``, marked true, and the best segments that overlap none of them."""
    found = [[(*span, True) for span in pattern_spans(text)] for text in texts]
    tokens = Tokens(texts)
    first, last = tokens.candidates()
    likely: dict[int, list[tuple[int, int, float, int]]] = {}
    for k in range(0, len(first), SCORED):
        i, j = first[k : k + SCORED], last[k : k + SCORED]
        scores = tokens.features(i, j) @ weights
        kind = scores.argmax(axis=1)
        score = scores[np.arange(len(kind)), kind]
        for x in np.flatnonzero(score > 0):
            likely.setdefault(int(tokens.owner[i[x]]), []).append((int(tokens.start[i[x]]), int(tokens.end[j[x]]), float(score[x]), int(kind[x])))
    for owner, segments in likely.items():
        known = sorted((start, end) for _, start, end, _ in found[owner])
        reached = [0]
        for _, end in known:
            reached.append(max(reached[-1], end))
        begins = [start for start, _ in known]
        free = [s for s in segments if reached[bisect_right(begins, s[1] - 1)] <= s[0]]
        chosen = best_segments(*(list(x) for x in list(zip(*free))[:3])) if free else []
        added = [(KINDS[free[k][3]], free[k][0], free[k][1], False) for k in chosen]
        found[owner] = sorted([*found[owner], *added], key=lambda s: (KINDS.index(s[0]), s[1]))
    return found


#: Notations of made-up numbers to learn from: # is any digit, N one from 2 to 9, C the country code.
PHONES = ("+C (N##) N##-####", "(N##) N##-####", "(N##)N##-####", "N##-N##-####", "N##.N##.####", "+C N## N## ####", "+C-N##-N##-####", "00C N## N######", "+C N########", "0N#-N######", "0N## N## ## ##")
#: Numbers that are nobody's: dates, times, amounts, versions, references, and hexadecimal strings.
OTHERS = (
    "####-0#-1#", "1#-0#-20##", "20##-0#-1# 1#:##:##", "#,###,###.##", "#.###.###,##", "#.##.###.#", "N#.##", "########", "#########", "############", "################", "#### #### #### ####",
    "####################", "978-#-##-######-#", "N## ### ### ###", "20##-20##", "3##.N##.4##.N##", "N#####/####", "a#f##c#d#######b#e##", "#######fa######b", "N## N## N## N##", "#######", "19## 20## 20##",
)


def made_up(random_: random.Random, words: list[str]) -> tuple[int | None, str]:
    """A kind, or None, and an example of it."""
    def filled(pattern: str) -> str:
        country = random_.choice(("1", "31", "44", "49", "33"))
        return "".join(str(random_.randrange(10)) if c == "#" else str(random_.randrange(2, 10)) if c == "N" else country if c == "C" else c for c in pattern)

    kind = random_.choice((0, 1, 2, 3, 3, None, None, None))
    if kind is None:
        text = filled(random_.choice(OTHERS))
        return (None, text) if not (re.fullmatch("[0-9 ]{16,19}", text) and luhn(text.replace(" ", ""))) else (2, text)
    if kind == 3:
        return kind, filled(random_.choice(PHONES))
    if kind == 2:
        digits = filled("N" + "#" * 14)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        return kind, random_.choice(("", "", " ", "-", ".")).join(digits[k : k + 4] for k in range(0, 16, 4))
    if kind == 1:
        return kind, ".".join(str(random_.randrange(256)) for _ in range(4))
    name = random_.choice((".", "_", "-", "")).join(random_.choices(words, k=random_.choice((1, 2)))) + random_.choice(("", "", "7", "42", ".81"))
    host = random_.choice((".", "-", "")).join(random_.choices(words, k=random_.choice((1, 2)))) + random_.choice(("", "", "3"))
    return kind, name + random_.choice(("@", "@", "@", "[at]", " [at] ", "(at)", " (at) ", " @ ")) + host + random_.choice((".com", ".org", ".nl", ".co.uk", ".example.com"))


def training_texts(excerpts: list[str], n: int) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """``n`` excerpts with made-up addresses and numbers put between their words, and where those lie (start, end, kind)."""
    random_ = random.Random(7)
    out = []
    for k in range(n):
        words = re.findall(r"\S+", excerpts[k % len(excerpts)] if excerpts else "") or ["a", "text", "without", "words"]
        names = [w.lower() for w in words if re.fullmatch("[A-Za-z]{2,12}", w)] or ["info", "mail", "name"]
        place = random_.randrange(len(words) + 1)
        text, spans = " ".join(words[max(place - 6, 0) : place]), []
        for _ in range(random_.choice((1, 1, 2, 3))):
            kind, item = made_up(random_, names)
            text += random_.choice((" ", " ", " ", " ", "\n", ": ", ' "', " (")) if text else ""
            if kind is not None:
                spans.append((len(text), len(text) + len(item), kind))
            text += item + random_.choice(("", "", "", ".", ",", "!!", ")", '"'))
        out.append((f"{text} {' '.join(words[place : place + 6])}", spans))
    return out


def fit(excerpts: list[str], n_texts: int = 1000, rounds: int = 100) -> np.ndarray:
    """Weights of the segment features for each kind, by maximum likelihood of the right segmentation.

    ``excerpts`` are pieces of the texts to be searched; made-up examples are put into them. Forward
    and backward sums run over the tokens of all training texts at once.
    """
    examples = training_texts(excerpts, n_texts)
    tokens = Tokens([text for text, _ in examples])
    first, last = tokens.candidates()
    x = tokens.features(first, last).astype(float)
    owner = tokens.owner[first]
    begin = np.searchsorted(tokens.owner, np.arange(len(examples)))
    from_, to = first - begin[owner], last + 1 - begin[owner]
    right = {(k, start, end): kind for k, (_, spans) in enumerate(examples) for start, end, kind in spans}
    gold = np.array([right.get(key, -1) for key in zip(owner.tolist(), tokens.start[first].tolist(), tokens.end[last].tolist())])
    target = (gold[:, None] == np.arange(len(KINDS))).astype(float)
    n_steps = int(to.max()) + 1
    by_end, by_start = np.argsort(to, kind="stable"), np.argsort(from_, kind="stable")
    end_cuts, start_cuts = np.searchsorted(to[by_end], np.arange(n_steps + 1)), np.searchsorted(from_[by_start], np.arange(n_steps + 1))
    weights, mean, square = (np.zeros((x.shape[1], len(KINDS))) for _ in range(3))
    for step in range(1, rounds + 1):
        each = np.exp(np.minimum(x @ weights, 30))
        total = each.sum(axis=1)
        forward, backward = np.ones((2, n_steps, len(examples)))
        for t in range(1, n_steps):
            s = by_end[end_cuts[t] : end_cuts[t + 1]]
            forward[t] = forward[t - 1] + np.bincount(owner[s], forward[from_[s], owner[s]] * total[s], len(examples))
        for t in range(n_steps - 2, -1, -1):
            s = by_start[start_cuts[t] : start_cuts[t + 1]]
            backward[t] = backward[t + 1] + np.bincount(owner[s], backward[to[s], owner[s]] * total[s], len(examples))
        chance = (forward[from_, owner] * backward[to, owner] / forward[-1, owner])[:, None] * each
        slope = x.T @ (target - chance) / len(examples) - 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


#: About as many documents give the excerpts that the random field is trained in.
EXCERPTS = 500
SPANS_SCHEMA = "array<struct<kind:string, start:long, end:long, by_pattern:boolean>>"


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans`` of personal data (kind, start, end, by_pattern), by kind and start.

    Offsets count characters, ends are exclusive. The random field learns from made-up examples
    within excerpts of ``EXCERPTS`` documents, chosen by a hash of their ids. Null texts have no spans.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # A hash draws them, so that tasks send the Spark driver no more than it needs, however many there are.
    share = EXCERPTS / max(named.count(), 1)
    chosen = named.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < F.lit(int(share * (1 << 40)))).select(F.substring("text", 1, 300).alias("text"))
    weights = fit(sorted(row.text for row in chosen.where("text <> ''").collect()))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch.text]
            for part in slices(texts):
                spans = [[dict(zip(("kind", "start", "end", "by_pattern"), span)) for span in found] for found in find_personal_data(texts[part], weights)]
                yield pd.DataFrame({"id": batch.id.to_numpy()[part], "spans": spans})

    return named.mapInPandas(find, f"id {docs.schema[id_col].dataType.simpleString()}, spans {SPANS_SCHEMA}").withColumnRenamed("id", id_col)


def span_digests(found: DataFrame) -> DataFrame:
    """One row per document: how many spans of each kind the patterns match, a digest of those, and all spans.

    Spans read ``kind:start:end``, joined by commas.
    """

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(kind):
        return F.size(F.filter(fixed, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s.by_pattern)
    return found.select(
        "doc_id",
        *map(of, KINDS),
        F.sha2(joined(fixed), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
