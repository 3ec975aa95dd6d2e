"""Byte-level BPE encoding by backtracking, and decoding from an offset table.

A merge-by-merge encoder rewrites a word once per merge. This one goes from
left to right instead: it takes the longest vocabulary entry at each position
and asks whether the entry may follow the previous one. Two entries may stand
side by side when no merge would have joined their touching ends before the
entries themselves were complete. If no entry fits, the encoder steps back and
shortens the previous one. The result equals that of merging by rank.

The vocabulary file is read once by the driver and broadcast (its size does
not depend on the data). Each Python worker keeps the words it has met, up to
a fixed number, since most words of a corpus repeat.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CACHE_WORDS = 120_000
_NEVER = sys.maxsize
# Contractions, letters, numbers, other signs, white space, as byte-level BPE splits text.
_PIECES = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space that belongs to a longer run of white space, or ends the text.
_WIDE_GAP = re.compile(r" (?:\s|\Z)")


def _byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _entries(spec: dict) -> tuple[dict[str, int], dict[str, bytes]]:
    """The ids of a vocabulary file's special tokens, and the bytes of its other entries by their name."""
    signs, special = _byte_signs(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    return special, {w: bytes(signs[c] for c in w) for w in spec["model"]["vocab"] if w not in special}


class OffsetTable:
    """Decoder: the bytes of all entries in one string, with the place of each id."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        special, raw = _entries(spec)
        entries = {spec["model"]["vocab"][w]: b for w, b in raw.items()} | {i: t.encode() for t, i in special.items()}
        parts = [entries.get(i, b"") for i in range(max(entries, default=-1) + 1)]
        self.starts = np.cumsum([0, *map(len, parts)])
        self.text = np.frombuffer(b"".join(parts), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are no UTF-8 become replacement characters."""
        starts = self.starts[ids]
        lengths = self.starts[ids + 1] - starts
        ends = np.cumsum(lengths)
        if not len(ids) or not ends[-1]:
            return ""
        take = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        return self.text[take].tobytes().decode("utf-8", "replace")


class BytePairs:
    """Encoder of one vocabulary file in the JSON format of byte-level BPE."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("not a byte-level BPE vocabulary")
        self.special, raw = _entries(spec)
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.ids = {raw[w]: i for w, i in model["vocab"].items() if w in raw}
        self.bytes_of = {i: b for b, i in self.ids.items()}
        self.sizes = {i: len(b) for b, i in self.ids.items()}

        # A merge's rank, by its two halves; how each entry was made: (rank, left half, right half).
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            left, right, whole = self.ids[raw[a]], self.ids[raw[b]], self.ids[raw[a] + raw[b]]
            self.rank[left, right] = rank
            self.made.setdefault(whole, (rank, left, right))

        # Longest entry at each position: entries and text are reversed, so that matches are found by their end.
        self._longest = ahocorasick.Automaton()
        for b, i in self.ids.items():
            self._longest.add_word(b[::-1].decode("latin-1"), i)
        self._longest.make_automaton()
        self._shorter: dict[int, int | None] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _next_shorter(self, token: int) -> int | None:
        """The longest entry that is a proper prefix of this one."""
        if token not in self._shorter:
            b = self.bytes_of[token]
            self._shorter[token] = next((self.ids[b[:n]] for n in range(len(b) - 1, 0, -1) if b[:n] in self.ids), None)
        return self._shorter[token]

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The parts that stand at one end of an entry while it is merged: (part, merged at, taken up at)."""
        parts, until = [], _NEVER
        while token in self.made:
            rank = self.made[token][0]
            parts.append((token, rank, until))
            token, until = self.made[token][side], rank
        return [*parts, (token, -1, until)]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves the two entries side by side."""
        fits = self._fits.get((left, right))
        if fits is None:
            fits = True
            right_edge = self._edge(right, 1)
            for a, a_at, a_until in self._edge(left, 2):
                for b, b_at, b_until in right_edge:
                    # A merge across the border wins if both parts stand there at its turn; equal merges go from left to right.
                    rank = self.rank.get((a, b))
                    if rank is not None and a_at < rank < a_until and b_at < rank <= b_until:
                        fits = False
            if len(self._fits) < _CACHE_WORDS:
                self._fits[left, right] = fits
        return fits

    def _encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ids.get(piece)
        if whole is not None and (whole in self.made or len(piece) == 1):
            return [whole]
        n = len(piece)
        # Matches come by their end in the reversed text, longest first; the first of each end has to stay.
        found = list(self._longest.iter(piece[::-1].decode("latin-1")))
        found.reverse()
        longest, fits, sizes = dict(found), self._fits, self.sizes
        tokens: list[int] = []
        dead = set()  # positions from which the rest can't be encoded
        at, token, last = 0, longest[n - 1], None
        while True:
            end = at + sizes[token]
            if end not in dead:
                good = last is None or fits.get((last, token))
                if good is None:
                    good = self.may_follow(last, token)
                if good:
                    tokens.append(token)
                    if end == n:
                        return tokens
                    at, last, token = end, token, longest[n - 1 - end]
                    continue
            token = self._next_shorter(token)
            while token is None:
                dead.add(at)
                taken = tokens.pop()
                at -= sizes[taken]
                last = tokens[-1] if tokens else None
                token = self._next_shorter(taken)

    def _encode_pieces(self, text: str) -> bytes:
        """Ids of a text without special tokens, as packed 32-bit integers."""
        out, known = [], self._pieces
        for piece in _PIECES.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = array("i", self._encode_piece(piece.encode())).tobytes()
                if len(known) < _CACHE_WORDS:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def _encode_word(self, word: str) -> bytes:
        ids = self._encode_pieces(" " + word)
        if len(self._words) < _CACHE_WORDS:
            self._words[word] = ids
        return ids

    def _encode_plain(self, text: str) -> bytes:
        """As ``_encode_pieces``, by way of the words known to this worker.

        A space between two other signs always starts a piece, so what lies
        between such spaces can be encoded on its own.
        """
        if _WIDE_GAP.search(text):
            return self._encode_pieces(text)
        first, *others = text.split(" ")
        known = self._words.get
        return self._encode_pieces(first) + b"".join([known(w) or self._encode_word(w) for w in others])

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text. The strings of special tokens become those tokens."""
        if not text:
            return np.empty(0, np.int32)
        parts = self._special.split(text) if self.special else [text]
        ids = [
            np.array([self.special[p]], np.int32).tobytes() if i % 2 else self._encode_plain(p)
            for i, p in enumerate(parts)
        ]
        return np.frombuffer(b"".join(ids), np.int32)


@lru_cache(2)
def _loaded(definition: str) -> BytePairs:
    return BytePairs(definition)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids`` (array of int) for each row; a null or empty text has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(shared.value)
        for batch in batches:
            for part in _slices(batch):
                ids = [pairs.encode(t.as_py()) for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)])
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.record_batch([part.column(0), column], ["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """The encoded rows with their text in a column named ``text``, which replaces one of that name."""
    shared = encoded.sparkSession.sparkContext.broadcast(OffsetTable(vocabulary))
    others = [c for c in encoded.columns if c != text]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                column = part.column(0)
                values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
                texts = pa.array((shared.value.decode(values[a:b]) for a, b in pairwise(ends)), pa.string())
                yield pa.record_batch([texts, *part.columns[1:]], names)

    rows = encoded.select(F.coalesce(ids, F.array().cast("array<int>")).alias("_"), *others)
    schema = StructType([StructField(text, StringType()), *rows.schema.fields[1:]])
    names = schema.names
    return rows.mapInArrow(decode, schema).select(*others, text)


def joined_ids(ids: str | Column) -> Column:
    """The ids as decimal numbers with commas between them."""
    return F.array_join(F.col(ids) if isinstance(ids, str) else ids, ",")


def _slices(batch: pa.RecordBatch, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most`` bytes, or of one row, so that long texts don't add up."""
    rows = max(1, int(batch.num_rows * most / max(most, batch.nbytes)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)
