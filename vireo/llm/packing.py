"""Packing tokenised documents into training windows of equal length.

A document longer than a window fills whole windows of its own; what is left of each
document is packed with parts of others.  Karmarkar-Karp differencing balances a given number of
windows: it keeps merging the two most uneven partial partitions with opposing order, so
that their imbalances cancel.  If a window still exceeds the capacity, the number of
windows rises and the pieces are dealt anew.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vireo.llm.batches import bound_batches, text_slices
from vireo.sources.workspace import materialize

CAPACITY = 4096
END_ID = 2
# Pieces that are packed together.
GROUP_PIECES = 1500
# Text that is tokenised at once, and distinct words whose ids a task remembers.
SLICE_BYTES = 2 << 20
KNOWN_WORDS = 1_000_000
# Words that the tokenizer gets at once.
WORD_BATCH = 5_000
# A word that closes with punctuation, other than an apostrophe.
CLOSED_WORD = r"^(?P<core>.*[\pL\pN])(?P<tail>[.,;:!?|$%&*#()]+)$"


class WordTokenizer:
    """Token ids of texts, for tokenizers that ignore ASCII case (but in special tokens) and white space.

    No token may span white space, or the border between a letter or digit and closing
    punctuation.  Each distinct word is then tokenised once and remembered, as far as
    memory allows; the ids are those that the tokenizer gives for the whole text.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = _load(path)
        self.special = "|".join(re.escape(t.content.lower()) for t in self.tokenizer.get_added_tokens_decoder().values())
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of distinct words are remembered."""
        words = words.to_pylist()
        new = [w for w in words if w not in self.place]
        if new:
            # The tokenizer's own results are large, so only their ids outlive a batch.
            found = []
            for i in range(0, len(new), WORD_BATCH):
                found += [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(new[i : i + WORD_BATCH], add_special_tokens=False)]
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.ids = np.concatenate([self.ids, *found])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        if len(self.place) > KNOWN_WORDS:
            self._forget()
        # In lower case, what only resembles a special token would become one.
        lower = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(lower, self.special), texts, lower))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        parts = pc.extract_regex(words, CLOSED_WORD)
        # The tokenizer writes this letter as two signs, and the second joins what follows.
        closed = pc.and_not(pc.is_valid(parts), pc.match_substring(words, "\u0130"))
        parts = [pc.if_else(closed, pc.struct_field(parts, name), other) for name, other in (("core", words), ("tail", ""))]
        parts = [p.dictionary_encode() for p in parts]
        places = np.stack([self._places(p.dictionary)[p.indices.to_numpy()] for p in parts], axis=1)
        flat, first = _spans(self.ids, self.first[places.ravel()], self.first[places.ravel() + 1])
        code = coded.indices.to_numpy()
        every, ends = _spans(flat, first[0:-1:2][code], first[2::2][code])
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return (every[a:b] for a, b in zip(bounds, bounds[1:]))


def _spans(flat: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given spans of ``flat`` one after another, and where each begins, with the total at the end."""
    size = end - start
    ends = np.r_[0, np.cumsum(size)]
    at = np.repeat(start - ends[:-1], size)
    at += np.arange(ends[-1])
    return flat[at], ends


@lru_cache(maxsize=1)
def _load(path: str) -> Tokenizer:
    """The tokenizer of a file, read once per Python worker.

    Spark already runs a task per core, so further threads would only take memory.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """Tokenise whole texts and cut them into full windows and parts of at most a quarter of one.

    Short parts are what lets windows be filled almost evenly.
    Each piece has ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``doc_tokens`` (all ids of the document, its ``end_id`` included), ``ids_crc32`` and,
    if wanted, ``ids``.  A null text is an empty one: its only id is ``end_id``.
    Repeated rows are documents of their own.
    """

    bound_batches(docs)
    part = max(1, capacity // 4)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Its words go with the task; a worker that waits for the next one holds none.
        words = WordTokenizer(tokenizer)
        for batch in batches:
            names, at = batch.column("doc_id"), 0
            for texts in text_slices(pc.fill_null(batch.column("text"), ""), SLICE_BYTES):
                rows = []
                for i, ids in enumerate(words.encode(texts), at):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    whole = len(ids) // capacity * capacity
                    cuts = [*range(0, whole, capacity), *range(whole, len(ids), part), len(ids)]
                    for start, end in pairwise(cuts):
                        piece = ids[start:end]
                        rows.append((i, start, len(piece), len(ids), zlib.crc32(piece.tobytes()), piece.astype(np.int32) if keep_ids else None))
                at += len(texts)
                row, *columns, ids = zip(*rows)
                columns = [names.take(pa.array(row)), *(pa.array(c, pa.int64()) for c in columns)]
                columns += [pa.array(ids, pa.list_(pa.int32()))] if keep_ids else []
                yield pa.RecordBatch.from_arrays(columns, names=schema_names)

    schema_names = ["doc_id", "start", "length", "doc_tokens", "ids_crc32"] + ["ids"] * keep_ids
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """A window for each size, by Karmarkar-Karp differencing, with sums as equal as it finds."""
    if windows < 2:
        return np.zeros(len(sizes), np.int64)
    n = len(sizes)
    # Items are 0 to n - 1; joint nodes follow, each the union of two earlier ones.
    left, right = [-1] * n, [-1] * n
    heap = []
    for i, size in enumerate(sizes.tolist()):
        loads, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        loads[-1], nodes[-1] = size, i
        heap.append((-size, i, loads, nodes))
    heapq.heapify(heap)
    for turn in range(n, 2 * n - 1):
        _, _, loads, nodes = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        loads, others = loads + other[::-1], others[::-1]
        joint = np.flatnonzero((nodes >= 0) & (others >= 0))
        merged = np.where(nodes >= 0, nodes, others)
        merged[joint] = np.arange(len(left), len(left) + len(joint))
        left += nodes[joint].tolist()
        right += others[joint].tolist()
        order = np.argsort(loads, kind="stable")
        loads, merged = loads[order] - loads[order[0]], merged[order]
        heapq.heappush(heap, (-int(loads[-1]), turn, loads, merged))
    window = np.zeros(len(left), np.int64)
    tops = heap[0][3]
    window[tops[tops >= 0]] = np.flatnonzero(tops >= 0)
    for node in range(len(left) - 1, n - 1, -1):
        window[left[node]] = window[right[node]] = window[node]
    return window[:n]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A window for each size so that none holds more than ``capacity``, in as few windows as balancing allows."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balance(sizes, windows)
        over = int(np.bincount(window, sizes).max()) - capacity
        if over <= 0:
            return window
        windows += max(1, windows * over // (4 * capacity))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place of each piece in its window.

    ``pieces`` has a ``length`` of at most ``capacity``; its other columns are kept, but
    for those two names.  Windows are balanced in groups of about ``GROUP_PIECES``
    pieces, dealt by row and not by document, so no document or source makes a group
    larger.
    """
    pieces = pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id())
    pieces = materialize(pieces, "pieces")
    full, open_pieces = (pieces.where(F.col("length") >= capacity), pieces.where(F.col("length") < capacity))
    groups = max(1, round(open_pieces.count() / GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "_row"], ascending=[False, True], ignore_index=True)
        window = fill_windows(group["length"].to_numpy(), capacity)
        # Even numbers are shared windows, odd ones hold a single full piece.
        group["sequence_id"] = 2 * ((int(group["_group"].iloc[0]) << 24) + window)
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    dealt = open_pieces.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    packed = dealt.groupBy("_group").applyInPandas(pack, schema)
    alone = full.withColumn("sequence_id", 2 * F.col("_row") + 1).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone).drop("_row")
