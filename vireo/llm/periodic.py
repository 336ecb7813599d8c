"""Stretches of words that repeat with a period, found on a grammar of the text.

Re-Pair replaces the most frequent pairs of neighbouring symbols by new symbols, round after
round, until no pair occurs twice; what is left is joined pair by pair, so that every
document ends as one symbol.  A run, that is a stretch with a period it cannot keep beyond
its ends, crosses the border between the two halves of exactly one smallest symbol that
holds it.  So each symbol is searched once, for runs across its border, whose places are
then carried over to all its occurrences.  Symbols that cut a longer run short give only
parts of it, which the merge drops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vireo.llm.batches import bound_batches, ranges, split_words, text_slices

MIN_WORDS = 12
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
# Rounds of pairing by frequency; each usually removes a third of the symbols of repeated pairs.
MAX_ROUNDS = 60
# Possible runs that are measured at once.
CANDIDATES = 200_000
PRIMES = ((2_147_483_647, 1_000_003), (2_147_483_629, 998_244_353))


class _Words:
    """Word ids of several documents, with comparisons of stretches of any length in constant time."""

    def __init__(self, ids: np.ndarray) -> None:
        self.ids, self.tables = ids, []
        mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        three = self._follow(self._follow(mixed, 1), 1)
        self.grams = {3: three, 6: self._follow(three, 3)}

    @staticmethod
    def _follow(codes: np.ndarray, by: int) -> np.ndarray:
        """Codes of stretches joined with those that start ``by`` words later."""
        later = np.zeros_like(codes)
        later[: max(0, len(codes) - by)] = codes[by:]
        joined = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + later
        return joined ^ (joined >> np.uint64(29))

    def _sums(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each prime: powers of its base, and sums of word ids times powers up to each word."""
        if not self.tables:
            for prime, base in PRIMES:
                powers = np.ones(len(self.ids) + 1, np.int64)
                done, factor = 1, base
                while done < len(powers):
                    powers[done : 2 * done] = powers[: len(powers[done : 2 * done])] * factor % prime
                    done, factor = 2 * done, factor * factor % prime
                sums = np.r_[0, np.cumsum((self.ids + 1) * powers[:-1] % prime)] % prime
                self.tables.append((prime, powers, sums))
        return self.tables

    def agree(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``i`` and ``j`` on (or before them) are equal in turn, up to ``limit``; i < j."""
        length = np.zeros(len(i), np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            fits = np.flatnonzero(length + step <= limit)
            a = i[fits] + length[fits] if forward else i[fits] - length[fits] - step
            shift = (j - i)[fits]
            same = np.ones(len(fits), bool)
            for prime, powers, sums in self._sums():
                left = (sums[a + step] - sums[a]) % prime * powers[shift] % prime
                same &= left == (sums[a + shift + step] - sums[a + shift]) % prime
            length[fits[same]] += step
        return length


def _across(words: _Words, start: np.ndarray, border: np.ndarray, end: np.ndarray, least: int) -> np.ndarray:
    """Runs within each stretch ``start`` to ``end`` that hold words on both sides of ``border``.

    Rows of stretch number, start, end and period.  Words that are a period apart are equal over at
    least six words around the border, or three on one side of it (six, for periods from twelve).
    """
    found = [np.empty((0, 4), np.int64)]
    size = end - start
    places = ranges(start, size)
    for back in (0, 3):
        anchor = border - back
        codes = np.where(anchor >= start, words.grams[3][np.maximum(anchor, 0)], 0)
        hits = np.flatnonzero(words.grams[3][places] == np.repeat(codes, size))
        node = np.searchsorted(np.cumsum(size), hits, "right")
        for part in range(0, len(hits), CANDIDATES):
            at, n = places[hits[part : part + CANDIDATES]], node[part : part + CANDIDATES]
            period = np.abs(at - anchor[n])
            long = words.grams[6][np.maximum(at - back, 0)] == words.grams[6][np.maximum(anchor[n] - back, 0)]
            kept = (anchor[n] >= start[n]) & (period > 0) & (2 * period <= size[n]) & ((period < 12) | long)
            n, period, i = n[kept], period[kept], np.minimum(at, anchor[n])[kept]
            before = words.agree(i, i + period, i - start[n], forward=False)
            after = words.agree(i, i + period, end[n] - i - period, forward=True)
            length = before + period + after
            kept = length >= np.maximum(least, 2 * period)
            runs = np.stack([n, i - before, i - before + length, period], axis=1)[kept]
            found.append(_first_of(runs, 3))
    return _first_of(np.concatenate(found), 3)


def _first_of(rows: np.ndarray, keys: int) -> np.ndarray:
    """Of rows that agree in the first ``keys`` columns, that with the smallest next one."""
    rows = rows[np.lexsort(rows.T[keys::-1])]
    return rows[np.r_[True, (rows[1:, :keys] != rows[:-1, :keys]).any(axis=1)][: len(rows)]]


def _frequent_pairs(symbols: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs to replace, and a number for each kind of pair among them.

    A pair is replaced where it is more frequent than the pairs that overlap it.  In a
    stretch of one repeated symbol, every second pair is.  Pairs found to occur once are
    no longer ``open_``: that changes only with their symbols.
    """
    at = np.flatnonzero(open_)
    codes = symbols[at] << 32 | symbols[at + 1]
    # Most pairs occur once; counts of hashes tell that without sorting them.
    bits = max(8, len(at).bit_length() + 1)
    slot = (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).view(np.int64)
    shared = np.bincount(slot, minlength=1 << bits)[slot] > 1
    open_[at[~shared]] = False
    at = at[shared]
    _, kind, count = np.unique(codes[shared], return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(1, len(count) + 1)
    repeated = count[kind] > 1
    open_[at[~repeated]] = False
    at, value = at[repeated], rank[kind[repeated]]
    # Stretches of places in a row with the same pair, and the values beside each.
    first = np.r_[True, (at[1:] != at[:-1] + 1) | (value[1:] != value[:-1])][: len(at)]
    starts = np.flatnonzero(first)
    sizes = np.diff(np.r_[starts, len(at)])
    own, begin = value[starts], at[starts]
    beside = begin[1:] == begin[:-1] + sizes[:-1]
    peak = (np.r_[True, ~beside | (own[1:] > own[:-1])] & np.r_[~beside | (own[:-1] > own[1:]), True])[: len(own)]
    chosen = ranges(starts[peak], sizes[peak])
    chosen = chosen[(chosen - np.repeat(starts[peak], sizes[peak])) % 2 == 0]
    return at[chosen], value[chosen]


def find_runs(ids: np.ndarray, offsets: np.ndarray, least: int = MIN_WORDS) -> np.ndarray:
    """All runs of at least ``least`` words and two periods; none spans two documents.

    ``offsets`` says where each document's word ids begin, with the total at the end.
    Rows of document number, start, end and period (the smallest), in this order.
    """
    words = _Words(ids)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.arange(len(ids) + 1)
    symbols, next_symbol, found, rounds = ids.astype(np.int64), int(ids.max(initial=0)) + 1, [], 0
    open_ = np.r_[doc[1:] == doc[:-1], False][: len(doc)]
    documents = np.count_nonzero(np.diff(offsets))
    while len(symbols) > documents:
        chosen, kind = _frequent_pairs(symbols, open_) if rounds < MAX_ROUNDS else (np.empty(0, np.int64),) * 2
        rounds = rounds + 1 if len(chosen) else MAX_ROUNDS
        if not len(chosen):
            first = np.searchsorted(doc, doc)
            chosen = np.flatnonzero(np.r_[doc[1:] == doc[:-1], False] & ((np.arange(len(doc)) - first) % 2 == 0))
            kind = np.arange(len(chosen))
        _, example, kind = np.unique(kind, return_index=True, return_inverse=True)
        begin, border, end = start[chosen], start[chosen + 1], start[chosen + 2]
        wide = example[(end - begin)[example] >= least]
        runs = _across(words, begin[wide], border[wide], end[wide], least)
        if len(runs):
            # From the example of each symbol to all its occurrences.
            number = np.full(len(example), -1)
            number[kind[wide]] = np.arange(len(wide))
            first, last = np.searchsorted(runs[:, 0], np.arange(len(wide))), np.searchsorted(runs[:, 0], np.arange(len(wide)), "right")
            places = np.flatnonzero((number[kind] >= 0) & ((last - first)[number[kind]] > 0))
            which = number[kind[places]]
            copies = runs[ranges(first[which], (last - first)[which])]
            shift = np.repeat(begin[places] - begin[wide][which], (last - first)[which])
            found.append(np.stack([np.repeat(doc[chosen[places]], (last - first)[which]), copies[:, 1] + shift, copies[:, 2] + shift, copies[:, 3]], axis=1))
        symbols[chosen] = next_symbol + kind
        next_symbol += len(example)
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        open_[chosen] = open_[np.maximum(chosen - 1, 0)] = True
        symbols, doc, start, open_ = symbols[kept], doc[kept], start[np.r_[kept, True]], open_[kept]
        open_[:-1] &= doc[1:] == doc[:-1]
        open_[-1:] = False
    if not found:
        return np.empty((0, 4), np.int64)
    runs = np.concatenate(found)
    # Of the same period, a stretch inside another is a part that a smaller symbol saw.
    runs = runs[np.lexsort((-runs[:, 2], runs[:, 1], runs[:, 3], runs[:, 0]))]
    group = np.cumsum(np.r_[True, (runs[1:, [0, 3]] != runs[:-1, [0, 3]]).any(axis=1)])
    reach = np.maximum.accumulate(group * (len(ids) + 1) + runs[:, 2])
    runs = runs[np.r_[True, reach[1:] > reach[:-1]]]
    runs = _first_of(runs, 3)
    runs[:, 1:3] -= offsets[runs[:, 0]][:, None]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def word_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to documents with a ``text``; columns of these names are replaced.

    ``runs`` lists start, length and period, in words between ASCII white space, of every stretch of
    at least ``least`` words and two periods, by start and period.  ``collapsed`` has the words joined by one
    space, without those that a run repeats.  Null and empty texts have no runs and an
    empty ``collapsed``.  Every row is judged alone, so repeated rows give equal results.
    """
    docs = docs.drop("runs", "collapsed")
    bound_batches(docs)
    names = [*docs.columns, "runs", "collapsed"]

    def judge(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        words, offsets = split_words(texts)
        ids = words.dictionary_encode().indices.to_numpy()
        runs = find_runs(ids, offsets, least)
        first = offsets[runs[:, 0]] + runs[:, 1] + runs[:, 3]
        depth = np.zeros(len(ids) + 1, np.int64)
        np.add.at(depth, first, 1)
        np.add.at(depth, first + runs[:, 2] - runs[:, 1] - runs[:, 3], -1)
        kept = np.cumsum(depth[:-1]) == 0
        places = np.r_[0, np.cumsum(kept)][offsets].astype(np.int32)
        collapsed = pc.binary_join(pa.ListArray.from_arrays(places, words.filter(pa.array(kept))), " ")
        columns = [pa.array(x) for x in (runs[:, 1], runs[:, 2] - runs[:, 1], runs[:, 3])]
        bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, fields=list(RUN_TYPE.value_type))), collapsed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                rows = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([*rows.columns, *judge(texts)], names=names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
