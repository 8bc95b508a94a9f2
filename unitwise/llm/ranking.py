"""Ranks documents for short texts by the terms that they share (integer BM25 scores).

Documents are first reduced to the search terms that they hold. Tasks then rank thousands of them at
a time with inverted lists. For each item, the short lists are summed into accumulators term by term.
These accumulators are treated as one more list, with its largest sum as its bound, and all long
lists are walked with it document by document: a document that only lists with low bounds hold
can't reach the best scores so far, so those lists are only looked up for the documents that
others have brought up, and left as soon as a document can't make it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitwise.llm import words
from unitwise.operators.ordering import top_per_group
from unitwise.session import work_dir
from unitwise.sources.tables import read_table

BEST = 10
# Bytes of item texts whose terms are searched for together.
ITEM_BYTES = 32 << 20
# Lists that together have at most one place for so many documents are summed up first.
SHORT = 4

HELD = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_terms", T.LongType()),
        T.StructField("terms", T.BinaryType()),
        T.StructField("times", T.BinaryType()),
    ]
)
FOUND = T.StructType([T.StructField(n, T.LongType()) for n in ("item", "doc_id", "score")])


@dataclass(frozen=True)
class Items:
    """Distinct terms of the items (sorted hashes), and each item's terms and how often it has them."""

    terms: np.ndarray
    queries: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: list[str]) -> Items:
        hashes = []
        for part in words.split(pa.array(texts, pa.large_string()), words.NON_ALPHANUMERIC):
            hashes += [part.hash[a:b] for a, b in zip(part.first[:-1], part.first[1:], strict=True)]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        return cls(terms, [np.unique(np.searchsorted(terms, h), return_counts=True) for h in hashes])


def _holder(items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of each document, how many terms it has, which search terms, and how often."""

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = items.value.terms
        for batch in batches:
            for part in words.split(batch.column("text"), words.NON_ALPHANUMERIC):
                at = np.searchsorted(terms, part.hash)
                known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == part.hash) if len(terms) else at[:0]
                doc = np.searchsorted(part.first, known, "right") - 1
                pair, times = np.unique(doc << 32 | at[known], return_counts=True)
                cuts = np.searchsorted(pair, np.arange(len(part) + 1) << 32) * 4
                term, times = (pair & 0xFFFFFFFF).astype("<u4").tobytes(), times.astype("<u4").tobytes()
                spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.row, len(part)),
                        pa.array(np.diff(part.first).astype(np.int64)),
                        pa.array([term[a:b] for a, b in spans], pa.binary()),
                        pa.array([times[a:b] for a, b in spans], pa.binary()),
                    ],
                    HELD.names,
                )

    return hold


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of one task that hold each term."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<u4"), minlength=len(counts))
        found[: len(counts)] += counts
        counts = found
    term = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(counts[term])], ["term", "docs"])


class Lists:
    """Inverted lists of some documents, with what each place adds to a score."""

    def __init__(self, n_docs: int, doc: np.ndarray, term: np.ndarray, gain: np.ndarray):
        order = np.argsort(term, kind="stable")
        self.n_docs, self.doc, self.gain = n_docs, doc[order], gain[order]
        self.terms, self.begin = np.unique(term[order], return_index=True)
        self.end = np.append(self.begin[1:], len(order))
        self.bound = np.maximum.reduceat(self.gain, self.begin) if len(order) else gain

    def best(self, terms: np.ndarray, times: np.ndarray, least: int, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for these terms and their scores, of those with at least ``least``.

        Equal scores are ordered by ``ids``.
        """
        at = np.searchsorted(self.terms, terms)
        here = self.terms[np.minimum(at, len(self.terms) - 1)] == terms if len(self.terms) else at < 0
        lists = sorted(zip(at[here].tolist(), times[here].tolist(), strict=True), key=lambda x: self.end[x[0]] - self.begin[x[0]])
        sums, places, short = np.zeros(self.n_docs, np.int64), 0, 0
        for i, n in lists:
            places += self.end[i] - self.begin[i]
            if places * SHORT > self.n_docs:
                break
            sums[self.doc[self.begin[i] : self.end[i]]] += n * self.gain[self.begin[i] : self.end[i]]
            short += 1
        held = np.flatnonzero(sums)
        if len(held) >= k:  # what documents have so far can only grow
            least = max(least, int(np.partition(sums[held], -k)[-k]))
        # Every list is its documents, what they gain, and the most that it adds.
        open_lists = [(int(sums[held].max(initial=0)), held, sums[held])]
        open_lists += [(n * int(self.bound[i]), self.doc[self.begin[i] : self.end[i]], n * self.gain[self.begin[i] : self.end[i]]) for i, n in lists[short:]]
        open_lists.sort(key=lambda x: x[0])
        reach = np.cumsum([x[0] for x in open_lists])
        optional = int(np.searchsorted(reach, least))  # these lists alone stay below the least score
        score = np.zeros(self.n_docs, np.int64)
        for _, docs, gain in open_lists[optional:]:
            score[docs] += gain
        docs = np.flatnonzero(score)
        score = score[docs]
        for j in range(optional - 1, -1, -1):
            able = score + reach[j] >= least
            docs, score = docs[able], score[able]
            _, others, gain = open_lists[j]
            if not len(docs) or not len(others):
                continue
            where = np.minimum(np.searchsorted(others, docs), len(others) - 1)
            score = score + np.where(others[where] == docs, gain[where], 0)
        enough = score >= max(least, 1)
        docs, score = docs[enough], score[enough]
        if len(docs) > k:
            top = score >= np.partition(score, -k)[-k]
            docs, score = docs[top], score[top]
        order = np.lexsort((ids[docs], -score))[:k]
        return docs[order], score[order]


def _ranker(items, weights, n_docs: int, n_terms: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = items.value.queries
        known = [np.zeros(0, np.int64)] * len(queries)  # the best scores that this task has seen
        for batch in batches:
            term, times = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").astype(np.int64) for c in ("terms", "times"))
            held = np.array([len(x) // 4 for x in batch.column("terms").to_pylist()], np.int64)
            doc = np.repeat(np.arange(len(held)), held)
            length = batch.column("n_terms").to_numpy(zero_copy_only=False)
            size = 25 + 75 * length * n_docs // max(n_terms, 1)
            gain = weights.value[term] * (1_000_000_000 * times // (1000 * times + 8 * size[doc]))
            lists = Lists(len(held), doc, term, gain)
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
            found = [np.zeros((3, 0), np.int64)]
            for item, (terms, repeats) in enumerate(queries):
                docs, score = lists.best(terms, repeats, int(known[item][-1]) if len(known[item]) == k else 1, ids, k)
                known[item] = np.sort(np.append(known[item], score))[::-1][:k]
                found.append(np.stack([np.full(len(docs), item), docs, score]))
            item, docs, score = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(item), batch.column("doc_id").take(pa.array(docs)), pa.array(score)], FOUND.names)

    return rank


def _rank_block(docs: DataFrame, id_field: T.StructField, ids: list, texts: list[str], k: int) -> DataFrame:
    spark = docs.sparkSession
    items = Items.of(texts)
    shared = spark.sparkContext.broadcast(items)
    held = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_holder(shared), HELD).checkpoint()
    n_docs, n_terms = held.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    per_task = held.select("terms").mapInArrow(_count_terms, "term long, docs long")
    docs_with = np.zeros(len(items.terms), np.int64)
    for r in per_task.groupBy("term").agg(F.sum("docs").alias("docs")).collect():  # one row for each search term
        docs_with[r.term] = r.docs
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * docs_with + 1))).astype(np.int64)
    found = held.mapInArrow(_ranker(shared, spark.sparkContext.broadcast(weights), n_docs, n_terms, k), FOUND)
    best = top_per_group(found, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], k)
    names = spark.createDataFrame(list(enumerate(ids)), T.StructType([T.StructField("item", T.LongType()), id_field]))
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Returns ``item_id, rank, doc_id, score``, rank 1 being the best, equal scores by ``doc_id`` (null
    last). Only scores above 0 count, so an item without terms, or whose terms no document holds, has
    no row. A null or empty text has no terms. Repeated documents are ranked each. Rows with the same
    ``item_id`` are one item with the terms of all their different texts.

    Items pass through the driver in blocks of bounded size, and each block is ranked in one pass
    over all documents.
    """
    spark = docs.sparkSession
    work_dir(spark)
    items = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")).where("text <> ''")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1)
    out = None
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()
        found = _rank_block(docs, items.schema["item_id"], [r.item_id for r in rows], [r.text for r in rows], k)
        out = found if out is None else out.unionByName(found)
    return out


def run_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best ``documents`` for every item of ``benchmark``."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
