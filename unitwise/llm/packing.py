"""Packs tokenized documents into sequences of a fixed length, by minimum bin slack.

Every sequence is filled on its own: it takes the longest piece that is left, and a subset-sum
table (one bit for each reachable sum) over the lengths that are left finds the pieces that fill the
rest best. They are removed, and the next sequence starts.

Only how many pieces there are of each length decides this, so the plan is made from one count for
each length, and a combination that is best once is used as often as its pieces last. Spark then
numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitwise.llm.byte_pairs import SPLIT_PATTERN, default_vocabulary, read_ranks
from unitwise.session import work_dir
from unitwise.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
END_OF_TEXT = "<|endoftext|>"
# Pieces of one length are numbered within so many bits.
NTH_BITS = 48
PLACE = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def fullest(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """The pieces ``{length: how many}`` whose lengths add up to as much of ``room`` as possible.

    ``counts`` has the pieces there are. Of equally full combinations, one of longer pieces is taken.
    """
    within, reachable, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reachable >> room:
            copies = min(copies, left)
            steps.append((length, copies, reachable))
            reachable |= reachable << length * copies & within
            left, copies = left - copies, copies * 2
    total, taken = reachable.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + copies
            total -= length * copies
    return taken


def plan_sequences(counts: Mapping[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for all pieces of each length, as rows ``(length, nth, copies, sequence, offset)``.

    From the ``nth`` piece of its length on, ``copies`` pieces after one another go into each sequence,
    from ``sequence`` on, the first of them at ``offset``. Rows are sorted by length and ``nth``.
    """
    left = {length: n for length, n in counts.items() if n}
    used, rows, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        taken = fullest({length: n for length, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times, offset = min(left[length] // copies for length, copies in taken.items()), 0
        for length, copies in taken.items():
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += copies * times
            left[length] -= copies * times
            offset += length * copies
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placer(plan) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_length, first, copies, sequence, offset = plan.value.T
        keys = first_length << NTH_BITS | first
        for batch in batches:
            length, nth = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_nth"))
            at = np.searchsorted(keys, length << NTH_BITS | nth, "right") - 1
            nth = nth - first[at]
            places = [pa.array(sequence[at] + nth // copies[at]), pa.array(offset[at] + nth % copies[at] * length)]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "_nth"]
            columns = [batch.column(i) for i in kept] + places
            yield pa.RecordBatch.from_arrays(columns, [batch.schema.names[i] for i in kept] + PLACE.names)

    return place


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(length, ...)``: gapless places in shared sequences.

    Lengths are from 1 to ``capacity``; a row with another length, or none, is left out, as it has no place.
    Repeated rows are separate pieces. Columns of the two names are replaced. The pieces are
    checkpointed, so whatever made them runs once.
    """
    work_dir(pieces.sparkSession)
    held = pieces.where(F.col("length").between(1, capacity)).drop(*PLACE.names)
    # The number has the partition in its upper bits, so pieces are counted in each partition first.
    held = held.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_row", 33).alias("_part")
    per_part = held.groupBy("length", part).count()
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    counts = {r.length: r["count"] for r in held.groupBy("length").count().collect()}  # one row for each length
    plan = held.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))
    local = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row"))
    numbered = held.select("*", part).withColumn("_nth", local - 1).join(before, ["length", "_part"])
    numbered = numbered.select(*[c for c in held.columns if c != "_row"], (F.col("_nth") + F.col("_before")).alias("_nth"))
    schema = T.StructType([*numbered.drop("_nth").schema.fields, *PLACE.fields])
    return numbered.mapInArrow(_placer(plan), schema)


class Vocabulary:
    """Tokens by id; each Python worker builds the encoder once."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens

    @cached_property
    def encoder(self) -> tiktoken.Encoding:
        ranks = {token: k for k, token in enumerate(self.tokens)}
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def _encoder(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, special = vocabulary.value.encoder.encode_to_numpy, {END_OF_TEXT}
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column("text"))
            ids = [np.append(to_ids(text, allowed_special=special), SEPARATOR).astype("<u4").tobytes() for text in texts]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "token_ids", pa.array(ids, pa.binary()))

    return encode


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokens of ``docs(text, ...)`` in pieces of at most ``capacity``, ready for :func:`pack_pieces`.

    Each text is followed by one separator token, so a null or empty text is one token. Longer ones
    are cut into full pieces, and only the first piece may be shorter. ``text`` gives way to
    ``piece`` (from 0), ``start``, ``length`` and ``token_ids`` (packed unsigned 32-bit integers),
    which replace columns of these names. ``vocabulary`` is the path of a rank file.
    """
    spark = docs.sparkSession
    tokens = spark.sparkContext.broadcast(Vocabulary(read_ranks(spark, vocabulary)))
    docs = docs.drop("piece", "start", "length", "token_ids")
    fields = [T.StructField("token_ids", T.BinaryType()) if f.name == "text" else f for f in docs.schema.fields]
    encoded = docs.mapInArrow(_encoder(tokens), T.StructType(fields))
    n = F.expr("octet_length(token_ids) div 4")
    first = F.pmod(n - 1, F.lit(capacity)) + 1
    others = [c for c in encoded.columns if c != "token_ids"]
    cut = encoded.select(*others, "token_ids", first.alias("_first"), F.explode(F.sequence(F.lit(0), ((n - first) / capacity).cast("int"))).alias("piece"))
    start = F.when(F.col("piece") > 0, F.col("_first") + (F.col("piece") - 1) * capacity).otherwise(0)
    length = F.when(F.col("piece") > 0, capacity).otherwise(F.col("_first"))
    cut = cut.select(*others, "piece", start.cast("long").alias("start"), length.cast("long").alias("length"), "token_ids")
    return cut.withColumn("token_ids", F.expr("substring(token_ids, cast(4 * start + 1 as int), cast(4 * length as int))"))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences; tokens are returned as a checksum of each piece."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, default_vocabulary())
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
