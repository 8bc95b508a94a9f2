"""Groups of documents whose word shingles overlap, found with compressed minimum hashes.

1. Every text becomes its set of five-word shingles. The set's hashes are dealt into 128
   buckets and the smallest of each is kept as a 16-bit register: how many leading zeros it
   has, and the ten bits behind them. Texts with equal sets become one class.
2. Four registers form a band. Classes that agree in any of the 32 bands may be similar: a
   pair at the threshold of 0.75 shares no band once in 200,000 cases.
3. Within such a group, similarities estimated from the registers, corrected for registers
   that agree by chance, leave out what is far from the threshold. The rest is confirmed on
   the full sets. A group leaves only enough links to tell which of its members hang together,
   so its output grows with its members and not with its pairs.
4. Groups too large for one task are cut into blocks, and every two blocks are compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.llm import words
from unitwise.llm.components import connected_components
from unitwise.session import work_dir
from unitwise.sources.tables import read_table

WIDTH = 5  # words of a shingle
THRESHOLD = 0.75
REGISTERS, BAND = 128, 4
MANTISSA_BITS = 10
_VALUE_BITS = 64 - int(math.log2(REGISTERS))
# Two unrelated minima share a register when they fall into one cell of relative width 2^-10.
CHANCE_MATCH = math.log(2) / 4 / 2**MANTISSA_BITS
# Five standard deviations of an estimate from 128 registers.
MARGIN = 5 * math.sqrt(THRESHOLD * (1 - THRESHOLD) / REGISTERS)
# Shingles that a task compares at once, twice: 8 MB of hashes a block.
BLOCK_SHINGLES = 1 << 20
# Members of one block that are compared with the other at a time, which bounds a task's memory.
ROWS = 256
# An empty register takes the value of the first filled one in an order of its own.
_ORDER = np.stack([np.random.Generator(np.random.PCG64(k)).permutation(REGISTERS) for k in range(REGISTERS)], axis=1)


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles; of a shorter text, of all its words."""
    return np.unique(words.windows(hashes, min(WIDTH, len(hashes)))) if len(hashes) else hashes


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 128 compressed minima of a sorted set that is not empty."""
    at = np.searchsorted(shingles, np.arange(REGISTERS, dtype=np.uint64) << np.uint64(_VALUE_BITS))
    filled = np.diff(at, append=len(shingles)) > 0
    low = shingles[np.minimum(at, len(shingles) - 1)] & np.uint64((1 << _VALUE_BITS) - 1)
    fraction, exponent = np.frexp(low.astype(np.float64))
    mantissa = np.clip((fraction - 0.5) * 2 ** (MANTISSA_BITS + 1), 0, 2**MANTISSA_BITS - 1)
    codes = ((_VALUE_BITS - exponent).astype(np.uint16) << MANTISSA_BITS) | mantissa.astype(np.uint16)
    if not filled.all():
        source = _ORDER[filled[_ORDER].argmax(axis=0), np.arange(REGISTERS)]
        codes = np.where(filled, codes, codes[source])
    return codes


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, codes = [], [], []
        for part in words.split(batch.column("text"), words.WHITE_SPACE):
            for i in range(len(part)):
                found = shingle_set(part.hash[part.first[i] : part.first[i + 1]])
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                codes.append(registers(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(codes, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "registers"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            shingle_set(part.hash[part.first[i] : part.first[i + 1]])
            for part in words.split(batch.column("text"), words.WHITE_SPACE)
            for i in range(len(part))
        ]
        table = pa.RecordBatch.from_arrays(
            [
                batch.column("member"),
                pa.array([x.tobytes() for x in found], pa.binary()),
                pa.array([registers(x).tobytes() if len(x) else None for x in found], pa.binary()),
            ],
            ["member", "shingles", "registers"],
        )
        yield table.filter(table.column("registers").is_valid())


def _estimates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    same = np.zeros((len(left), len(right)), np.int16)
    for k in range(REGISTERS):
        same += left[:, k, None] == right[None, :, k]
    return (same / REGISTERS - CHANCE_MATCH) / (1 - CHANCE_MATCH)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray], columns: int = 1024) -> np.ndarray:
    """Sizes of the intersections of every set on the left with every set on the right."""
    sets = left + right
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count[column] > 1
    rank = (np.cumsum(count > 1) - 1)[column[shared]]
    owner = owner[shared]
    order = np.argsort(rank, kind="stable")
    rank, owner = rank[order], owner[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(rank[-1]) + 1 if len(rank) else 0, columns):
        a, b = np.searchsorted(rank, [low, low + columns])
        holds = np.zeros((len(sets), columns), np.float32)
        holds[owner[a:b], rank[a:b] - low] = 1
        out += holds[: len(left)] @ holds[len(left) :].T
    return out


def _rows(n: int) -> list[slice]:
    return [slice(k, k + ROWS) for k in range(0, n, ROWS)]


def _links(key: tuple, group: pa.Table) -> pa.Table:
    """Links that hold the similar members of one or two blocks together."""
    member = group.column("member").to_numpy()
    block = group.column("block").to_numpy()
    codes = np.stack([np.frombuffer(x, np.uint16) for x in group.column("registers").to_pylist()])
    first, second = key[1].as_py(), key[2].as_py()
    a, b = np.flatnonzero(block == first), np.flatnonzero(block == second)
    empty = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    if not len(a) or not len(b):
        return empty
    near = np.concatenate([_estimates(codes[a[r]], codes[b]) >= THRESHOLD - MARGIN for r in _rows(len(a))])
    near &= member[a][:, None] != member[b][None, :]
    a, b = a[near.any(axis=1)], b[near.any(axis=0)]
    if not len(a):
        return empty
    shingles = group.column("shingles")
    sets = {i: np.frombuffer(shingles[i].as_py(), np.uint64) for i in {*a.tolist(), *b.tolist()}}
    left, right = [sets[i] for i in a], [sets[i] for i in b]
    common = _overlaps(left, right)
    size_a, size_b = np.array([len(s) for s in left]), np.array([len(s) for s in right])
    rows = _rows(len(left))
    linked = np.concatenate([100 * common[r] >= 100 * THRESHOLD * (size_a[r, None] + size_b - common[r]) for r in rows])
    del common
    label_a, label_b = member[a].copy(), member[b].copy()
    while True:
        to_b = np.min([np.where(linked[r], label_a[r, None], label_b).min(axis=0) for r in rows] + [label_b], axis=0)
        to_a = np.concatenate([np.minimum(label_a[r], np.where(linked[r], to_b, label_a[r, None]).min(axis=1)) for r in rows])
        if (to_a == label_a).all() and (to_b == label_b).all():
            break
        label_a, label_b = to_a, to_b
    ends = np.concatenate([member[a], member[b]]), np.concatenate([label_a, label_b])
    moved = ends[0] != ends[1]
    return pa.table({"a": ends[0][moved], "b": ends[1][moved]})


def _similar_classes(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between classes; ``texts`` has a text of every ``member``."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda k: F.xxhash64(k, F.substring("registers", k * 2 * BAND + 1, F.lit(2 * BAND))))
    dealt = classes.select("member", "n_shingles", F.explode(bands).alias("band"))
    groups = dealt.groupBy("band").agg(
        F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("member")).alias("who"),
        F.sum(F.col("n_shingles") + REGISTERS).alias("weight"),
    )
    # The same members often meet in many bands; once is enough.
    groups = groups.where("members > 1").groupBy("members", "who").agg(F.min("band").alias("band"), F.min("weight").alias("weight"))
    blocks = F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int")
    met = (
        dealt.join(groups.select("band", blocks.alias("blocks")), "band")
        .select("member", "band", "blocks", F.pmod(F.xxhash64("member", F.lit(1)), "blocks").cast("int").alias("block"))
        .checkpoint()
    )
    wanted = met.select("member").distinct()
    sets = texts.join(wanted, "member", "left_semi").select("member", "text").mapInArrow(
        _sets, "member long, shingles binary, registers binary"
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = met.select("member", "band", "block", other).select(
        "member", "band", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )
    return pairs.join(sets, "member").groupBy("band", "first", "second").applyInArrow(_links, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents of which each resembles another of its group: Jaccard similarity 0.75 or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are separated by white
    space and A-Z count as a-z. Returns, for each row, ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest ``doc_id`` of its group) and ``kept`` (whether that is its own).

    A text without words, or null, has an empty set and resembles nothing. Rows with one ``doc_id``
    count as one document if their texts agree, and otherwise as documents of the same group. A row
    without a ``doc_id`` resembles nothing, has no ``component_id`` and is kept.
    """
    work_dir(docs.sparkSession)
    profiles = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _profiles, "doc_id long, n_shingles long, set_key binary, registers binary"
    ).checkpoint()
    filled = profiles.where("doc_id is not null and set_key is not null")
    classes = filled.groupBy("set_key").agg(
        F.min("doc_id").alias("member"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    ).checkpoint()
    owners = filled.select("doc_id", "set_key").distinct().join(classes.select("set_key", "member"), "set_key")
    texts = docs.select(F.col("doc_id").cast("long").alias("member"), "text")
    links = _similar_classes(classes, texts)
    copies = owners.where("doc_id != member").select(F.col("doc_id").alias("a"), F.col("member").alias("b"))
    groups = connected_components(links.union(copies))
    found = profiles.drop("set_key", "registers").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` with one document of each group, the one with the smallest ``doc_id``.

    Of rows that share a ``doc_id`` and belong to a group, whatever else they hold, one stays.
    """
    found = near_duplicates(docs).where("doc_id is not null and n_shingles > 0")
    by_id = found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows")).checkpoint()
    gone = by_id.where("not kept").select("doc_id")
    repeated = by_id.where("kept and rows > 1").select("doc_id")
    once = docs.join(gone.union(repeated), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():  # as a rule; saves shuffling all texts once more
        return once
    return once.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
