"""Periodic runs of words, found by matching blocks of a text inside the same text.

A run repeats one stretch of words at least four times.  Texts are cut into blocks of
every length that is a power of two.  A run with a period of more than half and at most
the whole block length holds such a block, and the block occurs again one period later
or earlier in the neighbouring window.  There the occurrences of a block form an
arithmetic progression, so the nearest one gives the period.

The occurrences of a block stand together in the suffix array.  A wavelet tree over the
array gives the nearest occurrence after and before the block's own place.  The suffix
array is sorted by doubling, and the ranks of every doubling are kept: they name the
blocks, and they tell how far two places of the text agree in both directions.

Many documents are searched in one pass.  A word counts as different in every document,
so no match crosses a border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmend.llm.rolling import word_bounds

LEAST_WORDS = 6
LEAST_REPEATS = 4

# Bytes of text searched in one pass; a longer text has a pass of its own.
BYTES_PER_PASS = 1 << 20

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Counts and picks values in any range of an array, in time that grows with their number of digits."""

    def __init__(self, values: np.ndarray):
        self.digits = range(max(1, int(values.max(initial=0)).bit_length()) - 1, -1, -1)
        self.zeros = []                                         # of each binary digit, the zeros before every place
        for digit in self.digits:
            ones = (values >> digit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values at ``low`` to ``high`` are smaller than ``bound``."""
        count = np.zeros(len(low), np.int64)
        for digit, zeros in zip(self.digits, self.zeros, strict=True):
            one = (bound >> digit & 1).astype(bool)
            left, right = zeros[low], zeros[high]
            count += np.where(one, right - left, 0)
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return count

    def pick(self, low: np.ndarray, high: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The value at ``low`` to ``high`` that exactly ``number`` others stand below."""
        value = np.zeros(len(low), np.int64)
        for digit, zeros in zip(self.digits, self.zeros, strict=True):
            left, right = zeros[low], zeros[high]
            one = number >= right - left
            number = np.where(one, number - (right - left), number)
            value |= one.astype(np.int64) << digit
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return value


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes in order, and the ranks of all strings of 1, 2, 4, ... symbols.

    A string's rank is the place in that order of the first suffix beginning with it.
    Ranks end where all strings differ, and have one entry more, for the end of the text.
    """
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.full(count + 1, -1, np.int32)
    tied, keys, length = np.arange(count), symbols[order], 0
    levels = []
    while True:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank = rank.copy()
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        levels.append(rank)
        tied = tied[~(new & np.concatenate([new[1:], [True]]))]
        if not len(tied):
            return order, levels
        length = max(1, length * 2)
        places = order[tied]
        keys = rank[places].astype(np.int64) << 32 | (rank[np.minimum(places + length, count)] + 1)
        by_key = np.argsort(keys, kind="stable")
        order[tied], keys = places[by_key], keys[by_key]


def _agreement(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many symbols agree from ``left`` and ``right`` on, or before them; ``left`` is the smaller."""
    length = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        step = 1 << level
        i, j = (left + length, right + length) if forward else (left - length - step, right - length - step)
        inside = (j < len(levels[level])) if forward else (i >= 0)
        i, j = np.where(inside, i, 0), np.where(inside, j, 0)
        length += np.where(inside & (levels[level][i] == levels[level][j]), step, 0)
    return length


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """The runs of ``symbols`` as rows of start, length and period, in order of start and period."""
    found = [np.empty((0, 3), np.int64)]
    if len(symbols) >= LEAST_WORDS:
        order, levels = suffix_array(symbols)
        tree = WaveletTree(order)
        for level, rank in enumerate(levels):
            size = 1 << level
            blocks = np.arange(0, len(symbols), size)
            low = rank[blocks].astype(np.int64)
            high = low + np.bincount(rank[:-1], minlength=len(symbols))[low]
            blocks, low, high = (part[high - low > 1] for part in (blocks, low, high))
            upto = tree.smaller(low, high, blocks + 1)          # occurrences up to the block itself
            after, before = upto < high - low, upto > 1
            later = tree.pick(low[after], high[after], upto[after])
            earlier = tree.pick(low[before], high[before], upto[before] - 2)
            left = np.concatenate([blocks[after], earlier])
            period = np.concatenate([later - blocks[after], blocks[before] - earlier])
            near = (period <= size) & (2 * period > size)
            left, period = left[near], period[near]
            start = left - _agreement(levels, left, left + period, forward=False)
            length = left + period + _agreement(levels, left, left + period, forward=True) - start
            runs = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
            found.append(np.stack([start[runs], length[runs], period[runs]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[bytes]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """For each text its number of words, its runs and its text without repeats."""
    data = b"\n".join([*texts, b""])
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    borders = np.concatenate([[0], np.cumsum(sizes)])
    starts, ends = word_bounds(data)
    first_words = np.searchsorted(starts, borders)              # of every text, and the number of all words
    owner = np.repeat(np.arange(len(texts)), np.diff(first_words))

    letters = np.frombuffer(data, np.uint8)
    change = np.zeros(len(data) + 1, np.int8)
    change[starts], change[ends] = 1, -1                        # a separator follows every word
    in_word = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters[in_word])])
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    runs = find_runs(owner * (codes.max(initial=0) + 1) + codes)

    # Words that repeat those one period earlier go; a run's first period stays.
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    # A kept word is followed by one space, except for the last one of a text.
    last = np.flatnonzero(kept)
    last = last[np.append(owner[last][1:] != owner[last][:-1], True)] if len(last) else last
    change = np.zeros(len(data) + 1, np.int8)
    change[starts[kept]] += 1
    stops = ends + 1
    stops[last] -= 1
    change[stops[kept]] -= 1
    stays = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    text = np.where(in_word, letters, np.uint8(32))[stays]
    before = np.concatenate([[0], np.cumsum(stays)])[borders].astype(np.int64)
    collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(before), pa.py_buffer(text)])

    bounds = np.searchsorted(runs[:, 0], first_words)
    runs[:, 0] -= first_words[owner[runs[:, 0]]]
    entries = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], fields=list(_RUN))
    return pa.array(np.diff(first_words), pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries), collapsed.cast(pa.string())


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(text.as_py() or "").encode() for text in batch.column("text")]
        at = 0
        while at < len(texts):
            end, size = at + 1, len(texts[at])
            while end < len(texts) and size + len(texts[end]) <= BYTES_PER_PASS:
                size += len(texts[end])
                end += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, end - at), *_searched(texts[at:end])], ["doc_id", "n_words", "runs", "collapsed"])
            at = end


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text.

    ``runs`` lists ``start``, ``length`` and ``period``, counted in words from 0, of all
    stretches of at least six words that repeat their first ``period`` words at least
    four times over and can't be extended, by start and then period.  ``period`` is the
    smallest one.  ``collapsed`` joins the words by one space and keeps only the first
    period of each run.

    Rows are independent: repeated rows give repeated results, and rows with a null id are
    searched like others.  A null or blank text has no words, no runs and an empty
    collapsed text.  Texts of any length are searched whole, in memory that grows with the
    longest one.  An empty table gives no rows, and other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
