"""Ranked lexical search: the highest-scoring documents of each text of a query set.

Every document becomes a sparse vector of term weights, limited to the terms that are asked for.
The documents of a task are indexed in chunks.  Each term's posting list is ordered by
document similarity (signs of random projections) and cut into blocks, and a block
keeps the largest weight of every term among its documents.  The product of such a
summary with a query bounds the scores of the block's documents from above, so a block is read
only if its bound reaches the score of the k-th best document found so far.  Lists of terms that
together cannot reach that score are not opened at all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.batches import bound_batches
from vireo.operators.relational import top_k_per_group
from vireo.sources.workspace import materialize

# Everything but digits, letters and what lies beyond ASCII parts terms; A-Z become small.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BLOCK_DOCS = 32
# Documents times terms of a chunk's table.
CHUNK_CELLS = 6_000_000
# Text of queries that is searched in one pass over the documents; it bounds their terms.
QUERY_BYTES = 1 << 18
# Documents that give a first lower bound of each query's k-th score.
SEED_DOCS = 4_000


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class Queries:
    """Distinct query texts, as counts of numbered terms."""

    def __init__(self, texts: list[tuple]) -> None:
        self.items = [item for item, _ in texts]
        counts = [Counter(terms(text)) for _, text in texts]
        self.vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
        self.terms = [np.array([self.vocabulary[t] for t in sorted(c)], np.int64) for c in counts]
        self.counts = [np.array([c[t] for t in sorted(c)], np.float64) for c in counts]
        # For each term, those that occur in the same queries.
        together = [[] for _ in self.vocabulary]
        for held in self.terms:
            for t in held.tolist():
                together[t].append(held)
        self.related = [np.unique(np.concatenate(x)) for x in together]


class _Chunk:
    """Documents as rows of term weights, with each term's posting list in blocks of similar documents."""

    def __init__(self, doc_ids: np.ndarray, size: np.ndarray, term: np.ndarray, weight: np.ndarray, related: list[np.ndarray]) -> None:
        self.related, self.summaries = related, {}
        doc = np.repeat(np.arange(len(size)), size)
        weights = np.zeros((len(size), len(related)))
        weights[doc, term] = weight
        # Documents on the same sides of most of these planes are alike.
        sides = weights @ np.random.default_rng(3).choice([-1.0, 1.0], (len(related), 12)) > 0
        order = np.argsort(sides @ (1 << np.arange(12)), kind="stable")
        self.doc_ids, self.weights = doc_ids[order], weights[order]
        self.highest = self.weights.max(axis=0, initial=0)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        by_term = np.lexsort((place[doc], term))
        self.postings = np.split(place[doc][by_term], np.searchsorted(term[by_term], np.arange(1, len(related))))

    def summary(self, term: int) -> np.ndarray:
        """For each block of the term's list the largest weight of every term that is asked for together with it."""
        if term not in self.summaries:
            docs = self.postings[term]
            rows = self.weights[docs[:, None], self.related[term]]
            self.summaries[term] = np.maximum.reduceat(rows, np.arange(0, len(docs), BLOCK_DOCS), axis=0)
        return self.summaries[term]

    def search(self, asked: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may score ``least`` or more, and their exact scores (sums stay far below 2**53)."""
        most = self.highest[asked] * counts
        order = np.argsort(most, kind="stable")
        needed = order[(np.cumsum(most[order]) >= least) & (most[order] > 0)]
        read = np.zeros(len(self.doc_ids), bool)
        for t in asked[needed].tolist():
            bound = self.summary(t)[:, np.searchsorted(self.related[t], asked)] @ counts
            read[self.postings[t][np.repeat(bound >= least, BLOCK_DOCS)[: len(self.postings[t])]]] = True
        docs = np.flatnonzero(read)
        return self.doc_ids[docs], (self.weights[docs[:, None], asked] @ counts).astype(np.int64)


def _best(doc_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties by smaller id; of rows with the same id the best counts."""
    order = np.lexsort((doc_ids, -scores))
    order = order[np.sort(np.unique(doc_ids[order], return_index=True)[1])][:k]
    return doc_ids[order], scores[order]


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``n`` terms of each document, and which of the vocabulary it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, size, term, times = [], [0], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                n.append(len(words))
                size.append(size[-1] + len(held))
                term += held.keys()
                times += held.values()
            lists = [pa.ListArray.from_arrays(pa.array(size, pa.int32()), pa.array(x, pa.int32())) for x in (term, times)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), *lists], names=["doc_id", "n", "term", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n long, term array<int>, times array<int>")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query, as ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has a whole-number ``doc_id`` and a ``text``, ``queries`` an ``item_id`` and a ``text``.  Scores are those of BM25
    (k1 0.8, b 0.75) in whole numbers; equal ones are ranked by smaller ``doc_id``.  A document or query row counts as often as it is
    there, but an id is returned once, with its best score.  Documents without an id count and are not returned; null and empty texts
    find nothing and are not found.  The queries are read in blocks of about ``QUERY_BYTES``, each with a pass over the documents.
    """
    bound_batches(docs)
    queries = queries.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = [_search_block(docs, queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b), k) for b in range(blocks)]
    every = found[0]
    for other in found[1:]:
        every = every.union(other)
    best = every.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    return top_k_per_group(best, ["item_id"], [F.desc("score"), F.col("doc_id")], k).select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    asked = Queries([tuple(r) for r in queries.orderBy("item_id", "text").collect()])
    index = materialize(_term_counts(docs, asked.vocabulary), "terms")
    texts, total = index.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(asked.vocabulary), np.int64)
    for term, held in index.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * texts + 2) / (2 * held + 1)))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
        step = max(1, CHUNK_CELLS // max(1, len(weights)))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                size = np.diff(part.column("term").offsets.to_numpy()).astype(np.int64)
                term, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("term", "times"))
                length = 25 + 75 * part.column("n").to_numpy() * texts // total
                weight = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, size)))
                yield _Chunk(part.column("doc_id").to_numpy(), size, term, weight, asked.related)

    def ranked(least: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [(np.empty(0, np.int64),) * 2 for _ in asked.items]
            floor = least.copy()
            for part in chunks(batches):
                for i, (held, counts) in enumerate(zip(asked.terms, asked.counts)):
                    ids, scores = part.search(held, counts, floor[i])
                    ids, scores = ids[scores >= floor[i]], scores[scores >= floor[i]]
                    if len(ids):
                        best[i] = _best(np.r_[best[i][0], ids], np.r_[best[i][1], scores], k)
                        if len(best[i][1]) == k:
                            floor[i] = max(floor[i], best[i][1][-1])
            number = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
            columns = [number, *(np.concatenate([b[j] for b in best] or [number]) for j in (0, 1))]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["number", "doc_id", "score"])

        return run

    rows = index.where("doc_id IS NOT NULL AND size(term) > 0").select("doc_id", "n", "term", "times")
    least = np.ones(len(asked.items), np.int64)
    seeds = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, texts // SEED_DOCS))) == 0)
    first = seeds.mapInArrow(ranked(least), "number long, doc_id long, score long").groupBy("number", "doc_id").agg(F.max("score").alias("score"))
    for r in top_k_per_group(first, ["number"], [F.desc("score"), F.col("doc_id")], k).where(F.col("rank") == k).collect():
        least[r.number] = r.score
    schema = f"number long, item_id {queries.schema['item_id'].dataType.simpleString()}"
    names = queries.sparkSession.createDataFrame(pa.table({"number": pa.array(range(len(asked.items)), pa.int64()), "item_id": asked.items}), schema)
    return rows.mapInArrow(ranked(least), "number long, doc_id long, score long").join(F.broadcast(names), "number").select("item_id", "doc_id", "score")
