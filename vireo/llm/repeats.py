"""Removal of text that was already seen: every stretch of ``length`` bytes that starts earlier too.

The starts of all stretches are sorted like the suffixes of a suffix array, as deep as the
length asks, by refining buckets.  A bucket first holds the starts that share a short
q-gram; it is then sorted by the bucket numbers found at later offsets, so each step about
doubles the depth and reuses the numbers of the step before.

Sorting every byte of a large corpus would move many times its size, so the first buckets
are made for runs of neighbouring starts.  Neighbours whose stretches hold the same smallest
q-gram form one span.  Equal stretches lie in spans with equal q-grams.  Therefore
 - a span alone in its bucket repeats nothing,
 - a span whose whole bytes occur earlier is a repeat as a whole,
 - only what is left in shared buckets is refined start by start, on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from vireo.llm.batches import bound_batches, ranges, text_bytes, text_slices
from vireo.operators.relational import dense_index
from vireo.sources.workspace import materialize

LENGTH = 100
GRAM = 40
SLICE_BYTES = 1 << 18
# Text whose spans are sorted by one task at a time.
PART_BYTES = 16 << 20
MAX_TASKS = 50_000
# Documents in which very frequent q-grams are looked for.  Those are spread over all parts, which
# changes no result, only where it is found.
SAMPLE_DOCS = 4_000
FREQUENT = 8
MAX_FREQUENT = 10_000

# Compressed text that is unpacked at once.
PACKED_BYTES = 1 << 18

PLACE = np.uint64((1 << 31) - 1)
# Neighbouring starts in a document, and the bucket in which they must be refined.
PLACES = "doc long, start int, count int, bucket long"


def _join(codes: np.ndarray, by: int) -> np.ndarray:
    """Numbers of stretches made of those that start at each place and ``by`` places later."""
    out = codes * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out[: max(0, len(out) - by)] += codes[by:]
    return out


def _depth(data: np.ndarray, *depths: int) -> list[np.ndarray]:
    """For each place of ``data``, numbers of the stretches of the given depths that start there."""
    table = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes, reached, found = table[data], 1, []
    for depth in depths:
        while 2 * reached <= depth:
            codes, reached = _join(codes, reached), 2 * reached
        found.append(_join(codes, depth - reached) if depth > reached else codes)
    return found


def _spans(data: np.ndarray, begin: np.ndarray, size: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Spans of the texts at ``begin``: first start, number of starts, bucket of the smallest q-gram, number of all bytes."""
    grams, whole = _depth(data, gram, length)
    lowest = (grams & ~PLACE) | np.arange(len(data), dtype=np.uint64)
    wide, reached = length - gram + 1, 1
    while reached < wide:
        step = min(reached, wide - reached)
        np.minimum(lowest[:-step], lowest[step:], out=lowest[:-step])
        reached += step
    starts = ranges(begin, np.maximum(size - length + 1, 0))
    place = (lowest[starts] & PLACE).astype(np.int64)
    new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
    count = np.diff(np.r_[new, len(place)])
    first = starts[new]
    both = _join(whole[first], 0) ^ whole[first + count - 1]
    return first, count, grams[place[new]], both * np.uint64(2 * length + 1) + count.astype(np.uint64)


def _buckets(codes: np.ndarray) -> np.ndarray:
    """Bucket numbers from 1 for equal codes; 0 is for those alone in their bucket."""
    out = np.zeros(len(codes), np.int64)
    # Counts of hashes find most places that are alone without sorting them.
    bits = len(codes).bit_length() + 2
    slot = (_join(codes, 0) >> np.uint64(64 - bits)).astype(np.int64)
    shared = np.bincount(slot, minlength=1 << bits)[slot] > 1
    _, bucket, count = np.unique(codes[shared], return_inverse=True, return_counts=True)
    out[shared] = np.where(count[bucket] > 1, bucket + 1, 0)
    return out


def _repeated(data: np.ndarray, first: np.ndarray, count: np.ndarray, doc: np.ndarray, start: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For all starts of the stretches laid out in ``data``: whether the same bytes start earlier, by document and place."""
    (grams,) = _depth(data, gram)
    later = _buckets(grams)
    at, which = ranges(first, count), np.arange(count.sum())
    buckets, depth = later[at], gram
    while depth < length and len(which):
        # Starts that still share a bucket are sorted by the q-gram's bucket further on.
        depth = min(depth + gram, length)
        further = later[at[which] + depth - gram]
        which, buckets, further = (x[(buckets > 0) & (further > 0)] for x in (which, buckets, further))
        buckets = _buckets((buckets << 32 | further).view(np.uint64))
    which, buckets = which[buckets > 0], buckets[buckets > 0]
    order = np.lexsort((ranges(start.astype(np.int64), count)[which], np.repeat(doc, count)[which], buckets))
    out = np.zeros(len(at), bool)
    out[which[order]] = _same_as_before(buckets[order])
    return out


def _part(codes: np.ndarray, parts: int) -> np.ndarray:
    """Deals numbers evenly to parts; those of smallest q-grams are mostly low, so they are mixed first."""
    return ((_join(codes, 0) >> np.uint64(33)) * np.uint64(parts) >> np.uint64(31)).astype(np.int32)


def _by_part(part: np.ndarray, columns: dict[str, np.ndarray], data: tuple[np.ndarray, np.ndarray] | None = None) -> pa.RecordBatch:
    """One row per part, each column the joined values of its rows; so is ``data``, of which each row has a number of bytes."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
    joined = {name: (c[order], np.r_[cuts, len(part)]) for name, c in columns.items()}
    if data is not None:
        content, size = data
        begin = np.cumsum(size) - size
        joined["data"] = content[ranges(begin[order], size[order])], np.r_[0, np.cumsum(size[order])][np.r_[cuts, len(part)]]
    out = {name: [c[a:b].tobytes() for a, b in zip(ends, ends[1:])] for name, (c, ends) in joined.items()}
    return pa.record_batch([pa.array(part[cuts], pa.int32()), *(pa.array(c, pa.binary()) for c in out.values())], names=["part", *out])


def _read(table: pa.Table, **kinds: str) -> tuple[np.ndarray, ...]:
    """The columns of a part again as arrays."""
    return tuple(np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items())


def _places(doc: np.ndarray, start: np.ndarray, count: np.ndarray, bucket: np.ndarray | None = None, known: np.ndarray | None = None) -> pa.Table:
    """Rows of ``PLACES``; the bucket is null for starts that are ``known`` to repeat."""
    columns = [pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(count, pa.int32())]
    columns.append(pa.nulls(len(doc), pa.int64()) if bucket is None else pa.array(bucket.view(np.int64), mask=known))
    return pa.table(columns, names=["doc", "start", "count", "bucket"])


def _number_documents(docs: DataFrame) -> DataFrame:
    """``_doc`` puts documents in the order of ``doc_id``, null last; rows that repeat an id follow one another."""
    whole = docs.schema["doc_id"].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    if whole and not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").limit(1).count():
        return docs.withColumn("_doc", F.col("doc_id").cast("long"))
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("_row").alias("row"))
    return rows.join(dense_index(rows.select("_row", order.alias("_order")), "_order", "_doc").select("_row", "_doc"), "_row").drop("_row")


def _spans_of(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Document, start, count, bucket and number of the bytes of all spans, slice by slice, sorted by the last two."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text"), SLICE_BYTES):
            doc = batch.column("_doc").slice(at, len(texts)).to_numpy()
            at += len(texts)
            data, begin, size = text_bytes(texts)
            first, count, bucket, content = _spans(data, begin, size, length, gram)
            own = np.searchsorted(begin, first, "right") - 1
            columns = doc[own], (first - begin[own]).astype(np.int32), count.astype(np.int32), bucket, content
            order = np.lexsort((columns[1], columns[0], content, bucket))
            yield tuple(c[order] for c in columns)


def _same_as_before(*columns: np.ndarray) -> np.ndarray:
    """For each row, whether it has the values of the row before it."""
    same = np.ones(max(0, len(columns[0]) - 1), bool)
    for c in columns:
        same &= c[1:] == c[:-1]
    return np.r_[False, same][: len(columns[0])]


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Texts without the bytes of any ``length``-byte stretch that starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id`` (null last; rows that repeat an id are
    documents of their own, one after another), or further left in the same one.  Returns
    ``doc_id``, ``kept`` (the other bytes in order, which may cut a letter), ``n_bytes`` (of the
    whole text), ``n_removed`` and ``n_spans``.  Null texts are empty; texts shorter than
    ``length`` lose nothing.  ``length`` is at least 16.
    """
    gram = max(8, length * GRAM // LENGTH)
    bound_batches(docs)
    docs = _number_documents(docs.select("doc_id", "text"))
    n, total = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = 1 + int(total) // PART_BYTES
    # Starts that are refined take more memory than spans.
    fine = 4 * parts
    texts = docs.where(F.octet_length("text") >= length).select("_doc", "text")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, bucket, content in _spans_of(batches, length, gram):
            yield pa.record_batch([bucket.view(np.int64), content.view(np.int64)], names=["bucket", "content"])

    some = texts.where(F.pmod(F.xxhash64("_doc"), F.lit(max(1, n // SAMPLE_DOCS))) == 0)
    counts = some.mapInArrow(sample, "bucket long, content long").distinct().groupBy("bucket").count().where(F.col("count") >= FREQUENT)
    frequent = np.array([r[0] for r in counts.orderBy(F.desc("count"), "bucket").limit(MAX_FREQUENT).collect()], np.int64).view(np.uint64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What repeats within a slice is settled: it goes on with a negative count, anywhere.
        for doc, start, count, bucket, content in _spans_of(batches, length, gram):
            again = _same_as_before(bucket, content)
            part = _part(np.where(again, start.astype(np.uint64), np.where(np.isin(bucket, frequent), content, bucket)), parts)
            yield _by_part(part, {"doc": doc, "start": start, "count": np.where(again, -count, count), "bucket": np.where(again, 0, bucket), "content": np.where(again, 0, content)})

    def settle(table: pa.Table) -> pa.Table:
        doc, start, count, bucket, content = _read(table, doc="i8", start="i4", count="i4", bucket="u8", content="u8")
        order = np.lexsort((start, doc, content, bucket, count > 0))
        doc, start, count, bucket, content = (x[order] for x in (doc, start, count, bucket, content))
        again = _same_as_before(bucket, content) | (count < 0)
        group = np.cumsum(~_same_as_before(bucket, count > 0)) - 1
        kinds = np.bincount(group, weights=~again)
        kept = again | (kinds[group] > 1) | np.isin(bucket, frequent)
        return _places(doc[kept], start[kept], np.abs(count[kept]), bucket[kept], again[kept])

    spread_schema = "part int, doc binary, start binary, count binary, bucket binary, content binary"
    spans = materialize(texts.mapInArrow(spread, spread_schema).repartition(min(parts, MAX_TASKS), "part").groupBy("part").applyInArrow(settle, PLACES), "spans")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ZstdCompressor(level=1)
        for batch in batches:
            packed = [codec.compress(t.as_buffer()) for t in pc.fill_null(batch.column("text"), "").cast(pa.binary())]
            yield pa.record_batch([*batch.columns[:-1], pa.array(packed, pa.binary())], names=[*batch.schema.names[:-1], "packed"])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...], np.ndarray, pa.Array]]:
        """Slices of documents with their bytes, and for all their places the row and the values."""
        codec = ZstdDecompressor()
        for batch in batches:
            at = 0
            for part in text_slices(batch.column("packed"), PACKED_BYTES):
                rows = batch.slice(at, len(part))
                at += len(part)
                text = text_bytes(pa.array([codec.decompress(t.as_buffer()) for t in rows.column("packed")], pa.binary()))
                places = rows.column("places")
                row = np.repeat(np.arange(len(rows)), pc.fill_null(pc.list_value_length(places), 0).to_numpy())
                yield rows, text, row, places.flatten()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of spans that must be refined.  Starts in frequent buckets go on one by one, dealt by their own bytes."""
        for rows, (data, begin, _), row, places in unpacked(batches):
            doc = rows.column("doc").to_numpy()[row]
            start, count, bucket = (places.field(i).to_numpy() for i in range(3))
            bucket, size = bucket.view(np.uint64), count.astype(np.int64) + length - 1
            often = np.isin(bucket, frequent)
            rest = ~often
            content = data[ranges((begin[row] + start)[rest], size[rest])]
            yield _by_part(_part(bucket[rest], fine), {"doc": doc[rest], "start": start[rest], "count": count[rest]}, (content, size[rest]))
            content = data[ranges((begin[row] + start)[often], size[often])]
            at = ranges(np.cumsum(size[often]) - size[often], count[often])
            doc, start = np.repeat(doc[often], count[often]), ranges(start[often].astype(np.int64), count[often]).astype(np.int32)
            # Two stretches that overlap cover the whole one, so their numbers together stand for its bytes.
            half = 1 << length.bit_length() - 1
            (numbers,) = _depth(content, half)
            numbers = np.stack([numbers[at], numbers[at + length - half]], axis=1)
            order = np.lexsort((start, doc, *numbers.T))
            doc, start, numbers = doc[order], start[order], numbers[order]
            again = _same_as_before(*numbers.T)
            size = np.where(again, 0, 16)
            yield _by_part(_part(numbers[:, 0] ^ numbers[:, 1], fine), {"doc": doc, "start": start, "count": -again.astype(np.int32)}, (numbers[~again].ravel().view(np.uint8), size))

    def refine(table: pa.Table) -> pa.Table:
        # A negative count stands for a known repeat, 0 for a single start of which there are numbers.
        doc, start, count, data = _read(table, doc="i8", start="i4", count="i4", data="u1")
        size = np.where(count > 0, count.astype(np.int64) + length - 1, np.where(count == 0, 16, 0))
        first = np.cumsum(size) - size
        known, single, spans = count < 0, np.flatnonzero(count == 0), np.flatnonzero(count > 0)
        numbers = data[ranges(first[single], size[single])].view(np.uint64).reshape(-1, 2)
        order = np.lexsort((start[single], doc[single], *numbers.T))
        known[single[order]] = _same_as_before(*numbers[order].T)
        data, first = data[ranges(first[spans], size[spans])], np.cumsum(size[spans]) - size[spans]
        doc_of, start_of, count = doc[spans], start[spans], count[spans]
        again = _repeated(data, first, count, doc_of, start_of, length, gram)
        doc = np.r_[doc[known], np.repeat(doc_of, count)[again]]
        start = np.r_[start[known], ranges(start_of.astype(np.int64), count)[again]]
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        new = np.flatnonzero(~_same_as_before(doc, start - np.arange(len(start))))
        return _places(doc[new], start[new], np.diff(np.r_[new, len(doc)]))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, (data, begin, size), row, places in unpacked(batches):
            first = begin[row] + places.field(0).to_numpy()
            depth = np.bincount(first, minlength=len(data) + 1)[: len(data) + 1] - np.bincount(first + places.field(1).to_numpy() + length - 1, minlength=len(data) + 1)
            gone = np.cumsum(depth[:-1]) > 0
            before = np.r_[0, np.cumsum(gone)]
            removed = before[begin + size] - before[begin]
            # A removed byte begins a span if it is its text's first or the byte before it stays.
            opens = gone & ~np.r_[False, gone[:-1]][: len(gone)]
            opens[begin[size > 0]] = gone[begin[size > 0]]
            spans = np.r_[0, np.cumsum(opens)]
            ends = np.r_[0, np.cumsum(size - removed)].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
            columns = [rows.column("doc_id"), kept, *(pa.array(c, pa.int64()) for c in (size, removed, spans[begin + size] - spans[begin]))]
            yield pa.record_batch(columns, names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    listed = F.collect_list(F.struct("start", "count", "bucket")).alias("places")
    unsure = spans.where("bucket IS NOT NULL").groupBy("doc").agg(listed)
    held = texts.mapInArrow(pack, "_doc long, packed binary").join(unsure, F.col("_doc") == F.col("doc")).select("doc", "packed", "places")
    cuts = held.mapInArrow(cut, "part int, doc binary, start binary, count binary, data binary")
    refined = cuts.repartition(min(fine, MAX_TASKS), "part").groupBy("part").applyInArrow(refine, PLACES)
    repeats = spans.where("bucket IS NULL").union(refined).groupBy("doc").agg(listed)
    every = docs.select("doc_id", "_doc", "text").mapInArrow(pack, f"doc_id {kind}, _doc long, packed binary")
    whole = every.join(repeats, F.col("_doc") == F.col("doc"), "left").select("doc_id", "packed", "places")
    return whole.mapInArrow(strip, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
