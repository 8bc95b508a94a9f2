"""Byte-level BPE encoding and decoding with a public vocabulary of ranks.

A text is cut before every space that leads a word, which is always a border between tokens,
and each distinct piece among a task's texts is encoded once. All new pieces are encoded
together: an index leads from every merge of the vocabulary to the places where its two tokens
meet, the merges are replayed in the order of their ranks over all pieces, and each touches only
the neighbours of the places it changes. Pieces do not influence each other, so this gives the
tokens that merging word by word gives.

Token ids are kept packed, as little-endian unsigned 32-bit integers (``numpy.frombuffer(ids,
"<u4")`` unpacks them).
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitwise.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's authors split text before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode defines it, which leaves out four control characters that Python's \s has.
_WORDS = regex.compile(SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
_PIECES = re.compile(r" (?=\S)")
# A space between white space, or behind it at a text's end.
_WIDE_SPACE = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}] (?:[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|$)"
# Bytes of text or ids that a worker handles and hands on at once, and pieces that it remembers after that.
TOGETHER, REMEMBERED = 2 << 20, 200_000
NONE = np.int64(1) << 62


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Tokens by id from a file of base64 tokens and ranks, at any path that Spark can read."""
    rows = spark.read.text(path).collect()  # one row for each token of a vocabulary
    ranks = {int(rank): base64.b64decode(token) for token, rank in (r.value.split() for r in rows if r.value)}
    return [ranks[k] for k in range(len(ranks))]


def _distinct(places: np.ndarray) -> np.ndarray:
    places.sort()
    return places[np.append(True, places[1:] != places[:-1])] if len(places) else places


class Merger:
    """Encodes many words at once by replaying the vocabulary's merges, and remembers pieces of text."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: k for k, token in enumerate(tokens)}
        self.byte_id = np.array([ids[bytes([b])] for b in range(256)])
        pairs = sorted(
            (ids[token[:cut]] << 32 | ids[token[cut:]], k)
            for k, token in enumerate(tokens)
            for cut in range(1, len(token))
            if token[:cut] in ids and token[cut:] in ids
        )
        self.pair, self.rank = np.array([*pairs, (NONE, NONE)], np.int64).T.copy()
        # Merges after which a lower rank can follow at once; they go one at a time in each word.
        parts = np.concatenate([self.pair[:-1] >> 32, self.pair[:-1] & 0xFFFFFFFF])
        self.unsettled = set(parts[parts > np.tile(self.rank[:-1], 2)].tolist())
        self.starts: dict[str, bytes] = {}  # ids by first piece of a text
        self.pieces: dict[str, bytes] = {}  # ids by piece behind a space, with that space

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two tokens, or NONE; a wall (-1) merges with nothing."""
        pair = np.where((left < 0) | (right < 0), NONE - 1, left << 32 | right)
        at = np.searchsorted(self.pair, pair)
        return np.where(self.pair[at] == pair, self.rank[at], NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word."""
        size = np.array([len(w) + 1 for w in words], np.int64)
        start = np.cumsum(size) - size
        data = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        token = self.byte_id[data]
        token[start + size - 1] = -1  # walls between words
        word = np.repeat(np.arange(len(words)), size)
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        rank_at = np.append(self._ranks(token[:-1], token[1:]), NONE)
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def index(at: np.ndarray) -> None:
            at = at[rank_at[at] < NONE]
            if not len(at):
                return
            at = at[np.argsort(rank_at[at], kind="stable")]
            ranks = rank_at[at]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)], strict=True):
                rank = int(ranks[a])
                if rank not in places:
                    heapq.heappush(waiting, rank)
                places[rank].append(at[a:b])

        index(np.arange(len(token)))
        while waiting:
            rank = heapq.heappop(waiting)
            found = places.pop(rank)
            at = _distinct(np.concatenate(found))
            at = at[rank_at[at] == rank]  # others have lost a token to another merge
            if len(at) > 1 and rank in self.unsettled:
                first = np.append(True, word[at[1:]] != word[at[:-1]])
                index(at[~first])
                at = at[first]
            elif len(at) > 1:
                touching = np.append(False, at[1:] == after[at[:-1]])
                if touching.any():  # of places that share a token, every second one, from the left
                    nth = np.arange(len(at))
                    at = at[(nth - np.maximum.accumulate(np.where(touching, 0, nth))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            token[at], token[gone], rank_at[gone] = rank, -2, NONE
            after[at], before[following] = following, at
            changed = _distinct(np.concatenate([at, before[at]]))
            changed = changed[changed >= 0]
            rank_at[changed] = self._ranks(token[changed], token[after[changed]])
            index(changed)
        left = token >= 0
        ends = np.cumsum(np.bincount(word[left], minlength=len(words))) * 4
        ids = token[left].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)] if words else []

    def _remember(self, known: dict[str, bytes], pieces: set[str], lead: str) -> None:
        new = list(pieces - known.keys())
        words, until = [], [0]
        for piece in new:
            words += _WORDS.findall(lead + piece)
            until.append(len(words))
        distinct = list(set(words))
        ids = dict(zip(distinct, self.encode([word.encode() for word in distinct]), strict=True))
        for piece, a, b in zip(new, until, until[1:], strict=False):
            known[piece] = ids[words[a]] if b == a + 1 else b"".join([ids[word] for word in words[a:b]])

    def encode_texts(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of each text; a null text has none."""
        wide = pc.match_substring_regex(texts, _WIDE_SPACE).fill_null(False).to_pylist()
        new_starts, new_pieces = set(), set()
        for text, spaced in zip(texts, wide, strict=True):
            start, *pieces = _cut(text.as_py() or "", spaced)
            new_starts.add(start)
            new_pieces.update(pieces)
        self._remember(self.starts, new_starts, "")
        self._remember(self.pieces, new_pieces, " ")
        out = []
        for text, spaced in zip(texts, wide, strict=True):
            start, *pieces = _cut(text.as_py() or "", spaced)
            out.append(self.starts[start] + b"".join(map(self.pieces.__getitem__, pieces)))
        if len(self.starts) + len(self.pieces) > REMEMBERED:
            self.starts, self.pieces = {}, {}
        return out


def _cut(text: str, wide: bool) -> list[str]:
    """The text, cut at single spaces; within wider white space only at the space that leads a word."""
    return _PIECES.split(text) if wide else text.split(" ")


def _parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``TOGETHER`` bytes in ``column``, or of one row: rows can be of any size."""
    until = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(batch):
        before = until[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(until, before + TOGETHER, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def _encoder(merger) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, "text"):
                yield part.append_column("token_ids", pa.array(merger.value.encode_texts(part.column("text")), pa.binary()))

    return encode


def _decoder(tokens) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokens.value
        for batch in batches:
            for part in _parts(batch, "token_ids"):
                out = [
                    None if ids is None else b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                    for ids in (x.as_py() for x in part.column("token_ids"))
                ]
                yield part.append_column("decoded", pa.array(out, pa.binary()))

    return decode


def _with(df: DataFrame, name: str) -> T.StructType:
    return T.StructType([*df.schema.fields, T.StructField(name, T.BinaryType())])


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``token_ids``, the packed token ids of ``text``; a null or empty text has none.

    ``vocabulary`` is the path of a rank file. Special tokens' names in a text are ordinary text.
    A column of the name ``token_ids`` is replaced.
    """
    merger = docs.sparkSession.sparkContext.broadcast(Merger(read_ranks(docs.sparkSession, vocabulary)))
    docs = docs.drop("token_ids")
    return docs.mapInArrow(_encoder(merger), _with(docs, "token_ids"))


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for (null for null), replacing such a column."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(encoded.sparkSession, vocabulary))
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decoder(tokens), _with(encoded, "decoded"))


def default_vocabulary() -> str:
    """The rank file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), VOCABULARY_FILE)


def run_byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text of ``documents``, decode the ids, and return digests of both."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, default_vocabulary()).drop("text")
    return decode_tokens(encoded, default_vocabulary()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
