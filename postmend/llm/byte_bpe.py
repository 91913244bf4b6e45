"""Byte-level BPE encoding and decoding with a ready-made vocabulary.

A sequence of tokens is what merging would produce exactly when every two
neighbours are compatible, that is when merging their joined bytes gives back the
same two tokens.  The encoder therefore takes the longest token at each place and
steps back to shorter ones until all neighbours are compatible, in time linear in
the text.  Bytes are handled as Latin-1 characters, so an Aho-Corasick automaton
over strings finds the tokens.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How a text is split before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded pieces remembered by each Python worker; forgotten all at once when full.
REMEMBERED_PIECES = 100_000
REMEMBERED_PAIRS = 100_000


def _ranked_tokens(rank_file: bytes) -> dict[int, bytes]:
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {int(rank): base64.b64decode(token) for token, rank in lines}


class Vocabulary:
    """The tokens of a rank file, the merge that makes each, and their compatibility."""

    def __init__(self, rank_file: bytes):
        self.text = {rank: token.decode("latin-1") for rank, token in _ranked_tokens(rank_file).items()}
        self.ranks = {token: rank for rank, token in self.text.items()}
        self.length = {rank: len(token) for rank, token in self.text.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        self._compatible: dict[tuple[int, int], bool] = {}
        # A token that no sequence of merges makes stands only for a whole piece.
        made = {self.text[rank] for rank in sorted(self.text) if len(self.text[rank]) == 1 or self._find_merge(rank)}
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[int, int | None] = {}
        for token in made:
            self.automaton.add_word(token, self.ranks[token])
            starts = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[self.ranks[token]] = next((self.ranks[start] for start in starts if start in made), None)
        self.automaton.make_automaton()

    def _find_merge(self, rank: int) -> bool:
        """Record the two earlier tokens whose merge is token ``rank``; false if there are none."""
        token = self.text[rank]
        for cut in range(len(token) - 1, 0, -1):
            left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
            if left is not None and right is not None and left < rank and right < rank and self._stay_apart(left, right):
                self.parts[rank] = (left, right)
                self.merges[left, right] = rank
                return True
        return False

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the same two tokens.

        Undoes the merges of both, latest first.  A merge across the border that
        comes before the merge just undone would have been made instead.
        """
        limit = None
        while True:
            across = self.merges.get((left, right))
            if across is not None and (limit is None or across < limit):
                return False
            left_parts, right_parts = self.parts.get(left), self.parts.get(right)
            if left_parts is None and right_parts is None:
                return True
            # Equal merges happen from left to right, so on a tie the right one is the later.
            if right_parts is None or left_parts is not None and left > right:
                limit, left = left, left_parts[1]
            else:
                limit, right = right + 1, right_parts[0]

    def _remember(self, left: int, right: int) -> bool:
        if len(self._compatible) >= REMEMBERED_PAIRS:
            self._compatible.clear()
        fits = self._compatible[left, right] = self._stay_apart(left, right)
        return fits

    def encode(self, piece: str) -> list[int]:
        """The tokens of one piece, given as Latin-1 characters."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        length, shorter, compatible = self.length, self.shorter, self._compatible
        longest: list[int | None] = [None] * len(piece)
        for last, rank in self.automaton.iter(piece):
            longest[last + 1 - length[rank]] = rank  # later matches from one start are longer
        dead = set()               # places from which no compatible sequence goes on
        tokens: list[int] = []
        at, token = 0, longest[0]
        while at < len(piece):
            while token is not None:
                end = at + length[token]
                if end not in dead:
                    if not tokens:
                        break
                    fits = compatible.get((tokens[-1], token))
                    if self._remember(tokens[-1], token) if fits is None else fits:
                        break
                token = shorter[token]
            if token is not None:
                tokens.append(token)
                at = end
                token = longest[at] if at < len(piece) else None
            elif tokens:
                dead.add(at)
                at -= length[tokens[-1]]
                token = shorter[tokens.pop()]
            else:
                raise ValueError("the vocabulary lacks single-byte tokens that the text needs")
        return tokens


class _Pieces(dict):
    """Packed token ids by piece, encoded when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        tokens = self.vocabulary.encode(piece.encode("utf-8").decode("latin-1"))
        packed = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(piece) < 64:
            self[piece] = packed
        return packed


@lru_cache(maxsize=2)
def _pieces(rank_file: bytes) -> _Pieces:
    return _Pieces(Vocabulary(rank_file))


def read_rank_file(path: str) -> bytes:
    """The vocabulary at ``path``: lines of a Base64 token and its rank."""
    with open(path, "rb") as file:
        return file.read()


def encode_column(spark: SparkSession, text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """``text`` as token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts give no ids.  Special tokens are ordinary text.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = _pieces(shared.value)
        split = regex.compile(pattern).findall
        for texts in batches:
            yield texts.map(lambda t: b"".join(map(pieces.__getitem__, split(t))))

    return encode(F.coalesce(text, F.lit("")))


def decode_column(spark: SparkSession, ids: Column, rank_file: bytes) -> Column:
    """The bytes that packed token ids stand for; null ids give no bytes."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = _ranked_tokens(shared.value).__getitem__  # decoding needs no merges
        for packed in batches:
            yield packed.map(lambda p: b"".join(map(token, struct.unpack(f"<{len(p) // 4}I", p))))

    return decode(F.coalesce(ids, F.lit(b"")))
