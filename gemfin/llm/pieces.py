"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is cut where no piece of the vocabulary can reach across: at line ends, before the spaces
in front of a word, and before most punctuation. Within a segment, an agenda of adjacent symbol
pairs, ordered by the score of the piece they form and then by place, gives the next merge.
Segments repeat a lot, so a task keeps those it has merged, and each merged segment is compared
with what the sentencepiece library makes of it.
"""

from __future__ import annotations

import hashlib
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"  # how pieces write a space
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
KEPT_SEGMENTS = 300_000
CHECKED_AT_ONCE = 20_000
SHORT = 40
NO_PIECE = 1 << 62


def segment_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Segments of a text that no piece reaches across: a line end, or spaces with the word after them.

    A word also ends where punctuation follows a letter, for marks that no piece has in that place.
    """
    after_letter = re.compile(f"[{LETTERS}]([{re.escape(string.punctuation)}])")
    marks = re.escape("".join(sorted(set(string.punctuation) - {m for piece in pieces for m in after_letter.findall(piece)})))
    return re.compile(f"\n| *[^ \n{LETTERS}]*[{LETTERS}]+(?:[^ \n{LETTERS}{marks}][^ \n]*)?| *[^ \n{LETTERS}]+| +")


class PieceCodec(dict):
    """Encodes and decodes like the library's processor for the same model.

    Fits models that merge pairs by score, keep all spaces, add one in front and fall back to bytes.
    As a dictionary it maps segments to their ids, as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        byte_ids = {int(names[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        if library.normalize("a  b ") != f"{SPACE}a{SPACE}{SPACE}b{SPACE}" or len(byte_ids) != 256:
            raise ValueError("the model must keep spaces as they are, add one in front and have a piece for every byte")
        taken = set(byte_ids.values())
        self.ids = {names[i].replace(SPACE, " "): i for i in range(size) if not special[i] and i not in taken}
        if any(re.search("\n|[^ ] ", piece) for piece in self.ids):
            raise ValueError("the model has pieces that reach across words or lines")
        self.rank = {piece: int(-library.get_score(i)) for piece, i in self.ids.items()}
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.outputs = [b""] * size
        for piece, i in self.ids.items():
            self.outputs[i] = piece.encode()
        for byte, i in byte_ids.items():
            self.outputs[i] = bytes([byte])
        self.segments = segment_pattern(self.ids)
        self.begin, self.end = (array("I", [i]).tobytes() for i in (library.bos_id(), library.eos_id()))
        self.unchecked: list[str] = []

    def merge(self, segment: str) -> bytes:
        """The ids of one segment."""
        symbols = list(segment)
        symbols = self._merge_short(symbols) if len(symbols) <= SHORT else self._merge_long(symbols)
        if None in (ids := [self.ids.get(symbol) for symbol in symbols]):
            ids = [i for symbol, known in zip(symbols, ids) for i in ([known] if known is not None else self._bytes_of(symbol))]
        return array("I", ids).tobytes()

    def _bytes_of(self, symbol: str) -> list[int]:
        return [self.byte_ids[b] for b in symbol.encode("utf-8", "replace")]

    def _merge_short(self, symbols: list[str]) -> list[str]:
        """With few symbols, the agenda is a list of every pair's rank, from which the first lowest is taken."""
        rank = self.rank.get
        agenda = [rank(a + b, NO_PIECE) for a, b in zip(symbols, symbols[1:])]
        while agenda and (lowest := min(agenda)) < NO_PIECE:
            i = agenda.index(lowest)
            symbols[i] = pair = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(pair + symbols[i + 1], NO_PIECE)
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + pair, NO_PIECE)
        return symbols

    def _merge_long(self, symbols: list[str | None]) -> list[str]:
        """With many symbols, the agenda is a heap, so that the work grows little faster than the text."""
        rank = self.rank.get
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry holds the rank of the piece and, in its low 32 bits, the place of the left symbol.
        agenda = [r << 32 | i for i in range(n - 1) if (r := rank(symbols[i] + symbols[i + 1])) is not None]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            i = entry & 0xFFFFFFFF
            left, j = symbols[i], after[i]
            if left is None or j == n or rank(pair := left + symbols[j]) != entry >> 32:
                continue  # one of the two has merged with another symbol meanwhile
            symbols[i], symbols[j] = pair, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank(pair + symbols[k])) is not None:
                    heappush(agenda, r << 32 | i)
            if (h := before[i]) >= 0 and (r := rank(symbols[h] + pair)) is not None:
                heappush(agenda, r << 32 | h)
        return [symbol for symbol in symbols if symbol is not None]

    def __missing__(self, segment: str) -> bytes:
        ids = self[segment] = self.merge(segment)
        self.unchecked.append(segment)
        return ids

    def check(self) -> None:
        """Compare all segments merged since the last check with the library's encoding of the same text.

        The segments are joined by line ends, which no piece crosses. The first line end takes the
        space that the library puts in front.
        """
        if self.unchecked:
            line_end = array("I", [self.byte_ids[10]]).tobytes()
            own = line_end.join([b"", *map(self.__getitem__, self.unchecked)])
            expected = self.library.encode("\n" + "\n".join(self.unchecked))
            if array("I", expected[1:]).tobytes() != own:
                raise ValueError("the merged pieces differ from the library's")
            self.unchecked = []

    def encode(self, text: str | None) -> bytes:
        """All ids of a text, with those for its begin and end."""
        if not text:
            return self.begin + self.end
        segments = self.segments.findall(" " + text.replace(SPACE, " "))
        ids = b"".join([self.begin, *map(self.__getitem__, segments), self.end])
        if len(self.unchecked) >= CHECKED_AT_ONCE:
            self.check()
        if len(self) > KEPT_SEGMENTS:
            self.check()
            self.clear()
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of some ids; bytes that form no character become replacement characters."""
        data = b"".join(map(self.outputs.__getitem__, array("I", ids)))
        return data.removeprefix(b" ").decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model_file: str | Path, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, n_tokens, SHA-256 digests of its ids and its decoded text, and the ids.

    Ids are hashed as little-endian unsigned 32-bit numbers. Null texts count as empty: they have
    the begin and end ids alone.
    """
    model = Path(model_file).read_bytes()
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    @F.pandas_udf(schema)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(model)
        for batch in batches:
            rows = []
            for text in batch:
                ids = codec.encode(text)
                decoded = codec.decode(ids).encode()
                digests = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())
                rows.append((*digests, np.frombuffer(ids, np.int32)) if with_ids else digests)
            codec.check()
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in schema.split(", ")])

    return docs.select("doc_id", encoded("text").alias("e")).select("doc_id", "e.*")
