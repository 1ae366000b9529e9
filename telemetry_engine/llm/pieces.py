"""Token ids of text pieces, encoded once per worker and looked up afterwards.

Byte-pair tokenizers never merge across a gap between words, so a text can be
cut in front of each run of white space and every piece encoded alone. Pieces
are known by their 64-bit hash. A piece that a worker has not met is encoded
by the tokenizers library and kept, up to a fixed number of pieces. The words,
numbers and marks in pieces are kept as Python objects, which take ten times the
memory: only so many that a worker stays small.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

from telemetry_engine.llm.words import hash_spans, lower_ascii, text_bytes, word_spans

MOST_PIECES = 500_000
MOST_PARTS = 50_000

# Letters that normalisation leaves alone and whose lower case is one letter.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-&(-/:-@\[-`{-~"
_PLAIN = re.compile(f"[ \n]?[{_LETTERS}0-9{_MARKS}]+").fullmatch


def byte_letters() -> list[str]:
    """The printable letter by which byte-level tokenizers write each of the 256 bytes."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, spare = [], 256
    for byte in range(256):
        letters.append(chr(byte if byte in shown else spare))
        spare += byte not in shown
    return letters


class PieceEncoder:
    """Token ids of pieces of text for one tokenizer file.

    ``spaced`` says whether white space counts (a piece then begins with the
    white space in front of its word) or is dropped. Plain pieces go straight
    to the tokenizer's merge model, by word, number and run of marks; all
    others take the library's whole way.
    """

    def __init__(self, tokenizer_json: str, spaced: bool, most: int = MOST_PIECES):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.spaced, self.most = self.tokenizer.model, spaced, most
        lead, digits = (" ?", "+") if spaced else ("", "")
        self._split = re.compile(f"{lead}[{_LETTERS}]+|{lead}[0-9]{digits}|{lead}[{_MARKS}]+|\n").findall
        self._letters = str.maketrans(dict(enumerate(byte_letters())))
        self._forget()

    def _forget(self) -> None:
        self.keys, self.firsts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.sizes, self.pool = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.uint32)
        self._parts: dict[str, list[int]] = {}

    def spans(self, column) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The column's bytes, where its pieces begin and end, and where each row's pieces begin."""
        data, rows = text_bytes(column)
        if not self.spaced and b"<|" not in data.tobytes():
            data = lower_ascii(data)  # fewer different pieces; special tokens alone tell the cases apart
        starts, ends = word_spans(data, rows)
        places = np.searchsorted(starts, rows)
        if self.spaced:
            starts = np.concatenate((rows[:1], ends[:-1]))[: len(ends)]
            used = places[:-1] < places[1:]
            starts[places[:-1][used]] = rows[:-1][used]
            # White space that ends a row is a piece of its own.
            last = np.where(used, ends[np.maximum(places[1:], 1) - 1] if len(ends) else 0, rows[:-1])
            tail = np.flatnonzero(last < rows[1:])
            starts = np.insert(starts, places[1:][tail], last[tail])
            ends = np.insert(ends, places[1:][tail], rows[1:][tail])
            places = places + np.concatenate(([0], np.cumsum(last < rows[1:])))
        return data, starts, ends, places

    def encode(self, piece: str) -> list[int]:
        known = self._parts.get(piece)
        if known is not None:
            return known
        if piece.isascii() and piece.isalpha():
            return self._part(piece if self.spaced else piece.lower())
        if not _PLAIN(piece) or "<|" in piece:
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        found: list[int] = []
        for part in self._split(piece if self.spaced else piece.lower()):
            found += self._parts.get(part) or self._part(part)
        return found

    def _part(self, part: str) -> list[int]:
        if len(self._parts) >= MOST_PARTS:
            self._parts.clear()
        letters = part if part.isalpha() and part.isascii() else part.encode().decode("latin-1").translate(self._letters)
        ids = self._parts[part] = [token.id for token in self.model.tokenize(letters)]
        return ids

    def look_up(self, data, starts, ends, hashes=None) -> tuple[np.ndarray, np.ndarray]:
        """For each piece: its place in ``pool`` and its number of tokens, or -1 if only its whole text tells."""
        hashes = hash_spans(data, starts, ends) if hashes is None else hashes
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > self.most:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != distinct) if len(self.keys) else np.arange(len(distinct))
        if len(new):
            text, ids, sizes = data.tobytes(), [], np.zeros(len(new), dtype=np.int32)
            for i, (start, end) in enumerate(zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)):
                piece = text[start:end].decode()
                if self.spaced and piece[-1].isspace() and not piece.isspace() and not piece[-1].isascii():
                    sizes[i] = -1  # rare spaces join the white space behind them
                    continue
                found = self.encode(piece)
                sizes[i] = len(found)
                ids += found
            firsts = len(self.pool) + np.cumsum(np.maximum(sizes, 0)) - np.maximum(sizes, 0)
            self.pool = np.concatenate((self.pool, np.array(ids, dtype=np.uint32)))
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.firsts, self.sizes = np.insert(self.firsts, at[new], firsts), np.insert(self.sizes, at[new], sizes)
            at = np.searchsorted(self.keys, distinct)
        return self.firsts[at][back], self.sizes[at][back]


_ENCODERS: dict[tuple[int, bool], PieceEncoder] = {}


def worker_encoder(tokenizer_json: str, spaced: bool) -> PieceEncoder:
    """This worker's encoder for a tokenizer; kept from task to task."""
    key = (hash(tokenizer_json), spaced)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(tokenizer_json, spaced)
    return _ENCODERS[key]
