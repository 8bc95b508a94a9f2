"""Toxicity of documents, also where insults are disguised.

A disguised word is taken for a plain word that went through a noisy channel: letters became
digits or signs, were repeated, or were set apart by spaces or dots. Every character of it may
stand for several letters or for nothing, which gives a lattice; the Viterbi algorithm finds its
most likely path under a language model of three letters, counted over the whole corpus. The
restored words are then scored by weights learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.session import work_dir
from unitwise.sources.tables import read_table

# Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
FILLERS = ".-_*~'`^·!"
# Log-probabilities of the channel: a letter as it is, as a lookalike, repeated, or a filler between letters.
AS_IS, LOOKALIKE, REPEATED, FILLER = 0.0, -1.0, -1.5, -1.0
LONGEST = 24  # letters of a plain word, where spaced letters are parted into words
# Characters that are restored together; of a longer word, the best reading so far is kept from there on.
TOGETHER = 96
# The letter model covers words in these alphabets (Latin, Greek, Cyrillic), which bounds its size.
ALPHABETS = re.compile("[a-z\u00df-\u024f\u0370-\u052f]+")
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_][ .\-*_]{1,2}){3,}[^\W_](?![^\W_])")
DOUBLE = re.compile(r"(.)\1+")
EDGES = " .,;:?\"()[]{}<>#%&/\\=…«»“”'*$!|~-_^`+"
PREFIX = 5
# Labelled documents that the weights are learned from, at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
# A word or beginning counts if its odds of being in a toxic document are so many times those of being
# in a clean one, and the two shares differ by so many standard errors.
LEAST_ODDS, LEAST_Z = 12, 5.0
REMEMBERED = 400_000


def _letter_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of three characters in a row, two of them before the last, in lower case."""
    for batch in batches:
        words: Counter = Counter()
        for text in batch.column("text"):
            words.update((text.as_py() or "").lower().split())
        counts: Counter = Counter()
        for word, n in words.items():
            if ALPHABETS.fullmatch(word):
                padded = f"  {word} "
                for k in range(len(padded) - 2):
                    counts[padded[k : k + 3]] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["triple", "n"])


class LetterModel:
    """Probability of a letter behind two others, smoothed by how common the letter is."""

    def __init__(self, triples: dict[str, int]):
        self.triples = triples
        self.pairs: Counter = Counter()
        self.letters: Counter = Counter()
        for triple, n in triples.items():
            self.pairs[triple[:2]] += n
            self.letters[triple[2]] += n
        self.total = sum(self.letters.values()) + 1

    def score(self, before: str, letter: str) -> float:
        single = (self.letters.get(letter, 0) + 0.5) / self.total
        return math.log((self.triples.get(before + letter, 0) + 5 * single) / (self.pairs.get(before, 0) + 5))

    def restore(self, word: str) -> str:
        """The likeliest plain word behind a disguised one (Viterbi over the last two letters)."""
        paths, done = {("  ", ""): (0.0, "")}, []  # by the last two letters and the character just read
        for nth, char in enumerate(word):
            if nth and nth % TOGETHER == 0:
                state, (_, text) = max(paths.items(), key=lambda path: path[1][0])
                done.append(text)
                paths = {state: (0.0, "")}
            following: dict[tuple[str, str], tuple[float, str]] = {}
            options = [(letter, LOOKALIKE) for letter in LOOKALIKES.get(char, "")]
            if char.isalpha():
                options.append((char, AS_IS))
            for (last, read), (score, text) in paths.items():
                steps = [(last[1] + c, score + cost + self.score(last, c), text + c) for c, cost in options]
                if char == read:
                    steps.append((last, score + REPEATED, text))
                if char in FILLERS or not options:
                    steps.append((last, score + FILLER, text))
                for state, value, path in steps:
                    if value > following.get((state, char), (-math.inf, ""))[0]:
                        following[state, char] = (value, path)
            paths = following
        return "".join(done) + max((score + self.score(last, " "), text) for (last, _), (score, text) in paths.items())[1]

    def divide(self, letters: str) -> list[str]:
        """The likeliest words that letters without spaces are made of."""
        paths: list[tuple[float, list[str]]] = [(0.0, [])]
        for end in range(1, len(letters) + 1):
            options = []
            for begin in range(max(0, end - LONGEST), end):
                padded = f"  {letters[begin:end]} "
                score = sum(self.score(padded[k : k + 2], padded[k + 2]) for k in range(len(padded) - 2))
                options.append((paths[begin][0] + score, [*paths[begin][1], letters[begin:end]]))
            paths.append(max(options))
        return paths[-1][1]


def plain_words(text: str | None, model: LetterModel, known: dict[str, str]) -> set[str]:
    """Distinct words of a text in lower case, disguised ones restored."""
    text = (text or "").lower()
    found = set(text.split())
    spaced = {re.sub(r"[\W_]", "", m[0]) if m[0].replace(" ", "").isalpha() else m[0].replace(" ", "") for m in SPACED.finditer(text)}
    found |= spaced
    for letters in spaced:  # may be several words
        for k in range(0, len(letters), TOGETHER):
            found.update(model.divide(model.restore(letters[k : k + TOGETHER])))
    out = set()
    for word in found:
        plain = known.get(word)
        if plain is None:
            core = word.strip(EDGES)
            disguised = not core.isalpha() and any(c.isalpha() for c in core) or DOUBLE.search(core)
            plain = model.restore(DOUBLE.sub(r"\1\1", word.strip(".,;:?\"()"))) if disguised else core
            known[word] = plain
        out.add(plain)
    if len(known) > REMEMBERED:
        known.clear()
    return out


def _features(words: set[str]) -> set[str]:
    """The words, and the beginnings of longer ones, marked by a dash."""
    return words | {word[:PREFIX] + "-" for word in words if len(word) > PREFIX}


def _evidence(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            by_label = (Counter(), Counter())
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                by_label[toxic].update(_features(plain_words(text.as_py(), model.value, known)))
            names = list(by_label[0].keys() | by_label[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *[pa.array([c[x] for x in names], pa.int64()) for c in by_label]], ["feature", "clean", "toxic"]
            )

    return count


def _scorer(model, weights) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            table = weights.value
            # The first findings say more than further ones.
            sums = [
                math.log1p(sum(table.get(x, 0.0) for x in _features(plain_words(text.as_py(), model.value, known))))
                for text in batch.column("text")
            ]
            yield batch.drop_columns(["text"]).append_column("evidence", pa.array(sums, pa.float64()))

    return score


def letter_model(docs: DataFrame) -> LetterModel:
    """Language model from the words of all texts in Latin, Greek or Cyrillic letters."""
    counts = docs.select("text").mapInArrow(_letter_triples, "triple string, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    return LetterModel({r.triple: r.n for r in counts.where("n > 1").toLocalIterator()})


def _fit_line(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the probability of label 1 given the evidence (logistic regression)."""
    scale = max(1.0, float(np.abs(evidence).max(initial=0)))
    x = np.stack([evidence / scale, np.ones(len(evidence))], axis=1)
    w = np.zeros(2)
    for _ in range(50):  # Newton's method, with a weak pull towards zero
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2, x.T @ (toxic - p) - 1e-2 * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0] / scale), float(w[1])


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` without ``text`` but with ``score``, the probability of being toxic.

    ``labelled(doc_id, text, toxic)`` holds the documents to learn from, with labels 0 and 1; rows
    without one are left out, and of more than 20,000 about that many are used. Without any, or with
    one label only, every score is the share of label 1 (0 without any). Null texts count as empty.
    """
    spark = docs.sparkSession
    context = spark.sparkContext
    work_dir(spark)
    docs = docs.select("doc_id", "text")
    model = context.broadcast(letter_model(docs))
    labelled = labelled.where("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labelled.count()))
    training = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000).checkpoint()
    sizes = {r.toxic: r["count"] for r in training.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return docs.select("doc_id", F.lit(float(next(iter(sizes), 0))).alias("score"))
    clean, toxic = F.col("clean") + 0.5, F.col("toxic") + 0.5
    odds = F.log(toxic / (sizes[1] + 1)) - F.log(clean / (sizes[0] + 1))
    both = (F.col("clean") + F.col("toxic") + 1) / (sizes[0] + sizes[1] + 2)
    spread = F.sqrt(both * (1 - both) * (1 / sizes[0] + 1 / sizes[1]))
    evidence = training.select("text", "toxic").mapInArrow(_evidence(model), "feature string, clean long, toxic long")
    evidence = evidence.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).select(
        "feature", odds.alias("weight"), ((F.col("toxic") / sizes[1] - F.col("clean") / sizes[0]) / spread).alias("z")
    )
    # The training set bounds the number of features.
    chosen = evidence.where((F.col("z") >= LEAST_Z) & (F.col("weight") >= math.log(LEAST_ODDS))).select("feature", "weight")
    weights = context.broadcast({r.feature: r.weight for r in chosen.toLocalIterator()})
    score = _scorer(model, weights)
    sample = training.select("toxic", "text").mapInArrow(score, "toxic int, evidence double").toPandas()
    slope, intercept = _fit_line(sample["evidence"].to_numpy(), sample["toxic"].to_numpy())
    scored = docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, evidence double")
    return scored.select("doc_id", (1 / (1 + F.exp(-(F.col("evidence") * slope + intercept)))).alias("score"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row of ``documents``; one in five, by a checksum of its id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    scored = score_toxicity(docs, docs.where(~held_out).join(labels, "doc_id"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
