"""A batch of texts as one array of code points, with exact word spans and hashes of any span.

Python tasks read texts in Arrow batches. Treating a batch as one array keeps the work in numpy:
word boundaries come from comparing neighbours, and a polynomial hash over the whole batch gives
the hash of every span from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLICE_CHARS = 500_000
LINE_END = 10

_BASE = 0x9E3779B97F4A7C55  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

SPACES = np.zeros(128, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def slices(texts: Sequence[str | None], max_chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive ranges of ``texts`` with at most ``max_chars`` characters, or one longer text, each."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > max_chars:
            yield slice(start, i)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield slice(start, len(texts))


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * SLICE_CHARS), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextCodes:
    """Code points of several texts, each followed by one line end that belongs to no text."""

    def __init__(self, texts: Sequence[str | None], lower_ascii: bool = False):
        texts = [t or "" for t in texts]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.joined = "\n".join([*texts, ""])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        if lower_ascii:
            upper = (self.codes >= 65) & (self.codes <= 90)
            self.codes = self.codes + upper.astype(np.uint32) * np.uint32(32)
        self.n_texts = len(texts)
        self.starts = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
        self.ends = self.starts + lengths
        self._sums: np.ndarray | None = None

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that each position lies in."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of true values; line ends between texts must be false."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        return edges[::2], edges[1::2]

    def is_space(self) -> np.ndarray:
        """Space, tab, line feed, vertical tab, form feed and carriage return."""
        return SPACES[np.minimum(self.codes, 127)]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~self.is_space())

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all lines, empty ones included."""
        ends = np.flatnonzero(self.codes == LINE_END)
        return np.concatenate([[0], ends[:-1] + 1]), ends

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's characters, equal for equal spans anywhere."""
        n = len(self.codes)
        if self._sums is None:
            values = self.codes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            values ^= values >> np.uint64(32)
            values *= _power_table(_BASE, n)
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        spans = (self._sums[ends] - self._sums[starts]) * _power_table(_INVERSE, n + 1)[starts]
        return mixed(spans + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values; empty when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xFF51AFD7ED558CCD) + hashes[k : k + n]
    return mixed(out)


def counts_per_text(owners: np.ndarray, n_texts: int, weights: np.ndarray | None = None) -> np.ndarray:
    """How many items (or how much weight) each text owns, as whole numbers."""
    return np.bincount(owners, weights, n_texts).astype(np.int64)


def repeated(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether an equal one comes earlier in its text, and whether any other is equal."""
    order = np.lexsort((hashes, owners))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (owners[order][1:] == owners[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    earlier, other = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[order] = same[:-1]  # the sort is stable, so the first of equal items stays first
    other[order] = same[:-1] | same[1:]
    return earlier, other
