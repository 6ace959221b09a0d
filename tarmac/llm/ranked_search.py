"""Ranked lexical search: the best documents for each item by the terms they share.

Documents are searched where they lie. Each task inverts the documents of a batch into
lists per term and works through an item's terms, rarest first. Every document that has
the term gets an accumulator with its partial score, until even a document with all
remaining terms could no longer reach the k-th best partial score. From then on no
accumulators are created, but those that exist are updated to the end, so the best
scores are exact. A task hands on its k best documents per item, and these are ranked.

A term is a run of ASCII letters and digits and of all non-ASCII characters, A-Z taken as
a-z. Its weight falls with the number of documents that have it; its part in a document's
score rises with its occurrences and falls with the document's length.

Edge cases: a null or empty text has no terms, is never found and doesn't count as a
document; an item without known terms has no results; equal scores go by ascending
``doc_id``, a null id last; repeated documents and items are each ranked on their own; texts
are read whole. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.storage import saved
from tarmac.llm.words import ALNUM, WordBatch, slices

#: Characters of items searched for at once; longer lists of items take several searches.
BLOCK_CHARACTERS = 2_000_000
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Query:
    """An item's terms as places in the vocabulary, and how often it has each."""

    item_id: object
    terms: np.ndarray
    repeats: np.ndarray


def _queries(items: list[tuple[object, str | None]]) -> tuple[np.ndarray, list[Query]]:
    """The sorted hashes of all terms, and each item in these terms."""
    batch = WordBatch([text for _, text in items], ALNUM)
    vocabulary, terms = np.unique(batch.hashes(), return_inverse=True)
    parts = np.split(terms, batch.first[1:-1])
    return vocabulary, [Query(item_id, *np.unique(part, return_counts=True)) for (item_id, _), part in zip(items, parts)]


def _blocks(items: DataFrame, most_characters: int):
    rows, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        rows.append((row[0], row[1]))
        size += len(row[1])
        if size >= most_characters:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, counts): which terms of the vocabulary each document has, and how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        known = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in slices(texts):
                words = WordBatch(texts[lo:hi], ALNUM)
                hashes = words.hashes()
                text_of = np.repeat(np.arange(hi - lo), words.counts())
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = known[at] == hashes
                pairs, counts = np.unique(text_of[found] * len(known) + at[found], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs // len(known), np.arange(hi - lo + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(lo, hi - lo), pa.array(words.counts(), pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(pairs % len(known), pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))],
                    names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Postings:
    """Documents of a batch by term: where they stand in the batch, and what the term adds to their score."""

    def __init__(self, batch: pa.RecordBatch, n_docs: int, n_terms: int, vocabulary_size: int):
        ids = batch.column("doc_id")
        self.ids = ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        discount = 25 + 75 * batch.column("n_terms").to_numpy() * n_docs // n_terms
        lists = batch.column("terms")
        docs = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
        terms = lists.flatten().to_numpy()
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        order = np.argsort(terms, kind="stable")
        self.docs = docs[order]
        self.parts = (10**9 * counts // (1000 * counts + 8 * discount[docs]))[order]
        self.bounds = np.searchsorted(terms[order], np.arange(vocabulary_size + 1))
        self.most = np.zeros(vocabulary_size, np.int64)
        used = np.flatnonzero(np.diff(self.bounds))
        if len(used):
            self.most[used] = np.maximum.reduceat(self.parts, self.bounds[used])

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and places of all documents that may be among the best k and reach ``floor``; ``terms`` rarest first."""
        scores = np.zeros(len(self.ids), np.int64)
        within_reach = np.cumsum((weights * self.most[terms])[::-1])[::-1]
        survivors = None
        for term, weight, reach in zip(terms.tolist(), weights.tolist(), within_reach.tolist()):
            if survivors is None:
                if len(scores) > k:
                    floor = max(floor, int(np.partition(scores, -k)[-k]))
                if reach < floor:
                    survivors = scores > 0
            lo, hi = self.bounds[term], self.bounds[term + 1]
            docs, parts = self.docs[lo:hi], self.parts[lo:hi]
            if survivors is not None:
                stays = survivors[docs]
                docs, parts = docs[stays], parts[stays]
            scores[docs] += weight * parts
        places = np.flatnonzero(scores >= max(floor, 1))
        return scores[places], places


def _best(counted: DataFrame, queries: list[Query], n_docs: int, n_terms: int, holders: np.ndarray,
          k: int, item_type: T.DataType) -> DataFrame:
    """The best ``k`` documents that each task finds for each query."""
    weight_of = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    plans = []
    for query in queries:
        order = np.argsort(holders[query.terms], kind="stable")
        terms = query.terms[order]
        plans.append((terms, weight_of[terms] * query.repeats[order]))
    shared = counted.sparkSession.sparkContext.broadcast(plans)
    schema = "item int, doc_id long, score long"

    def search(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in shared.value]
        for batch in batches:
            postings = Postings(batch, n_docs, n_terms, len(holders))
            for i, (terms, weights) in enumerate(shared.value):
                scores, ids = best[i]
                floor = int(scores[-1]) if len(scores) == k else 0
                more, places = postings.search(terms, weights, k, floor)
                scores, ids = np.concatenate([scores, more]), np.concatenate([ids, postings.ids[places]])
                first = np.lexsort((ids, -scores))[:k]
                best[i] = scores[first], ids[first]
        ids = np.concatenate([np.zeros(0, np.int64), *(ids for _, ids in best)])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), [len(s) for s, _ in best]), pa.int32()),
            pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([np.zeros(0, np.int64), *(s for s, _ in best)]))],
            names=["item", "doc_id", "score"])

    found = counted.where("n_terms > 0").mapInArrow(search, schema)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = counted.sparkSession.createDataFrame(
        [(i, q.item_id) for i, q in enumerate(queries)],
        T.StructType([T.StructField("item", T.IntegerType()), T.StructField("item_id", item_type)]))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: (item_id, rank, doc_id, score)."""
    item_type = items.schema["item_id"].dataType
    spark = docs.sparkSession
    out = spark.createDataFrame([], T.StructType([
        T.StructField("item_id", item_type), T.StructField("rank", T.IntegerType()),
        T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]))
    for rows in _blocks(items, block_characters):
        vocabulary, queries = _queries(rows)
        if not len(vocabulary):
            continue
        counted = saved(term_counts(docs, vocabulary), "term-counts")
        total = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        if not total[0]:
            return out
        holders = np.zeros(len(vocabulary), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' terms at most
            holders[row["term"]] = row["count"]
        out = out.unionByName(_best(counted, queries, total[0], total[1], holders, k, item_type))
    return out
