"""Passages of benchmark items inside documents, found with a Wu-Manber multi-pattern search on words.

Patterns are all windows of 13 consecutive words of an item; an item with fewer words is one
pattern of its own. The search looks at the last words of a possible occurrence first. A shift
table tells, from the two words there, how far the next possible occurrence is, so most words
are never looked at. Where the shift is zero, a hash of the whole window selects a bucket of
patterns, and each of them is compared with the text word by word. Patterns of one length share
tables, and are kept as positions in the items' text.

All positions of a slice of texts move on together (numpy), in lanes of a few hundred words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitwise.llm import words
from unitwise.session import work_dir
from unitwise.sources.tables import read_table

WINDOW = 13
# A document is contaminated if benchmark passages cover at least one word in so many.
ONE_WORD_IN = 20
BLOCK, LANE = 2, 256
# Slots of the shift table for each distinct block of words, at least; at most twice as many.
SLOTS = 8
# Memory of the search tables for each word of the benchmark, at most, besides its text.
WORD_BYTES = 20 + 2 * SLOTS
# Search tables that a Python worker holds at a time; a larger benchmark is searched for in turns.
TABLE_BYTES = 384 << 20
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
    ]
)
_FOUND_ARROW = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.list_(pa.int32())))]
)


def _hash_before(hashes: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words that end at each of the positions ``end``."""
    out = np.zeros(len(end), np.uint64)
    for k in range(width):
        out = words.mix(out + hashes[end - k] + np.uint64(k))
    return out


class WuManber:
    """Patterns of one length in words: a shift table, and buckets by the hash of the whole pattern.

    ``known`` has the words of all items, ``hashes`` theirs, and ``rows`` says which items the patterns are from.
    """

    def __init__(self, length: int, known: words.Words, hashes: np.ndarray, rows: np.ndarray, ids: Sequence[object]):
        self.length, self.block, self.known, self.ids = length, min(BLOCK, length), known, ids
        n_words = known.first[rows + 1] - known.first[rows]
        nth = np.arange(n_words.sum()) - np.repeat(np.cumsum(n_words) - n_words, n_words)
        at = np.repeat(known.first[rows], n_words) + nth
        ends = at[nth >= length - 1]
        at, nth = at[nth >= self.block - 1], nth[nth >= self.block - 1]
        blocks = _hash_before(hashes, at, self.block)
        self.mask = np.uint64((1 << int(np.ceil(np.log2(SLOTS * len(np.unique(blocks)))))) - 1)
        self.shift = np.full(int(self.mask) + 1, length - self.block + 1, np.uint8)
        # Words from each block to the next end of a pattern.
        np.minimum.at(self.shift, (blocks & self.mask).astype(np.int64), np.maximum(length - 1 - nth, 0).astype(np.uint8))
        whole = _hash_before(hashes, ends, length)
        order = np.argsort(whole)
        self.hashes, self.begin = whole[order], (ends[order] - length + 1).astype(np.uint32)

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Positions where the last word of a pattern may stand."""
        begin, stop = first[:-1] + self.length - 1, first[1:]
        lanes = np.maximum(0, -(-(stop - begin) // LANE))
        text = np.repeat(np.arange(len(begin)), lanes)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = begin[text] + nth * LANE
        until = np.minimum(at + LANE, stop[text])
        found = []
        while len(at):
            shift = self.shift[(_hash_before(hashes, at, self.block) & self.mask).astype(np.int64)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < until
            at, until = at[going], until[going]
        return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def occurrences(self, part: words.Words) -> Iterator[tuple[int, int, set]]:
        """First and last word (numbered within the slice) of every pattern found, and its items."""
        end = self.candidates(part.hash, part.first)
        hashes = _hash_before(part.hash, end, self.length)
        low = np.searchsorted(self.hashes, hashes)
        same = self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes
        end, low, high = end[same], low[same], np.searchsorted(self.hashes, hashes[same], "right")
        found: dict[bytes, set] = {}
        for k in range(len(end)):
            begin = int(end[k]) - self.length + 1
            text = _joined(part, begin, begin + self.length)
            if text not in found:
                equal = [int(p) for p in self.begin[low[k] : high[k]] if _joined(self.known, int(p), int(p) + self.length) == text]
                found[text] = {self.ids[row] for row in np.searchsorted(self.known.first, equal, "right") - 1}
            if found[text]:
                yield begin, int(end[k]), found[text]


def _joined(part: words.Words, begin: int, end: int) -> bytes:
    return b" ".join(part.data[a:b].tobytes() for a, b in zip(part.start[begin:end], part.end[begin:end], strict=True)).lower()


def build_patterns(items: Sequence[tuple[object, str | None]]) -> list[WuManber]:
    """Search tables, one for each length, over all windows of ``(item_id, text)``."""
    parts, n_bytes, n_words = [], 0, 0
    for part in words.split(pa.array([text for _, text in items], pa.large_string()), words.NON_ALPHANUMERIC):
        start, end = ((x + n_bytes).astype(np.uint32) for x in (part.start, part.end))
        parts.append((part.data, start, end, part.hash, part.first[1:] + n_words))
        n_bytes, n_words = n_bytes + len(part.data), n_words + len(part.hash)
    if not n_words:
        return []
    data, start, end, hashes, first = (np.concatenate(x) for x in zip(*parts, strict=True))
    known = words.Words(0, data, start, end, hashes[:0].copy(), np.concatenate([[0], first]))
    lengths = np.minimum(np.diff(known.first), WINDOW)
    ids = [item_id for item_id, _ in items]
    return [WuManber(int(n), known, hashes, np.flatnonzero(lengths == n), ids) for n in np.unique(lengths[lengths > 0])]


class Benchmark:
    """Items to search for. Each Python worker builds the tables once, so only the text is sent."""

    def __init__(self, items: Sequence[tuple[object, str | None]]):
        self.items = items

    @cached_property
    def tables(self) -> list[WuManber]:
        return build_patterns(self.items)


def _searcher(benchmark) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earlier, out = batch.column("contamination"), []
            for part in words.split(batch.column("text"), words.NON_ALPHANUMERIC):
                hit, items, spans = np.zeros(len(part.hash) + 1, bool), defaultdict(set), defaultdict(list)
                for table in benchmark.value.tables:
                    for begin, end, ids in table.occurrences(part):
                        row = int(np.searchsorted(part.first, begin, "right")) - 1
                        items[row] |= ids
                        hit[begin : end + 1] = True
                for i in range(len(part)):
                    a, b = int(part.first[i]), int(part.first[i + 1])
                    before = earlier[part.row + i].as_py() if earlier[part.row + i].is_valid else None
                    if before:
                        items[i] |= set(before["items"])
                        for x, y in before["spans"]:
                            hit[a + x : a + y] = True
                    if i not in items and not hit[a:b].any():
                        out.append({"n_words": b - a, "n_hit": 0, "items": [], "spans": []})
                        continue
                    edges = np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                    known = sorted(x for x in items[i] if x is not None)
                    out.append({"n_words": b - a, "n_hit": int(hit[a:b].sum()), "items": known, "spans": edges.tolist()})
            at = batch.schema.get_field_index("contamination")
            yield batch.set_column(at, "contamination", pa.array(out, _FOUND_ARROW))

    return search


def mark_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add a column ``contamination`` to ``docs(text, ...)`` from ``benchmark(item_id, text)``.

    Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z. The column has
    ``n_words``, ``n_hit`` (words inside any benchmark window), ``items`` (distinct ids of the items
    found, sorted as text) and ``spans`` (hit words as ``[first, behind the last]``).

    A null text has no words. An item without words matches nothing; one without an ``item_id``
    marks words but is not listed. A column of the same name is replaced. The benchmark passes
    through the driver in blocks whose search tables have a bounded size. Each block is searched for
    in all rows, and the rows are checkpointed before the next, so a worker holds one block's tables.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    memory = F.octet_length("text") + F.regexp_count("text", F.lit(WORD)).cast("long") * WORD_BYTES
    blocks = (items.agg(F.sum(memory)).first()[0] or 0) // TABLE_BYTES + 1
    out = docs.drop("contamination").withColumn("contamination", F.lit(None).cast(FOUND))
    for k in range(blocks):
        if k:
            work_dir(spark)
            out = out.checkpoint()
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        block = spark.sparkContext.broadcast(Benchmark([(r.item_id, r.text) for r in rows]))
        out = out.mapInArrow(_searcher(block), out.schema)
    return out


def is_contaminated(found: Column) -> Column:
    """Whether benchmark passages cover a twentieth of the words or more."""
    return (found["n_hit"] > 0) & (ONE_WORD_IN * found["n_hit"] >= found["n_words"])


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every row of ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("contamination")
    return mark_contamination(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
        found["spans"].alias("hit_spans"),
    )
