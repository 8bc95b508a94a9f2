import math
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from unitwise.llm import ranking
from unitwise.llm.ranking import Lists, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter("".join(c.lower() if c.isascii() else c for c in w) for w in TERM.findall(text or ""))


def brute_force(docs, items, k):
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, held in counted:
            size = 25 + 75 * sum(held.values()) * n_docs // max(n_terms, 1)
            score = 0
            for term, repeats in terms(text).items():
                docs_with = sum(1 for _, c in counted if c[term])
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs_with + 1)))
                if held[term]:
                    score += repeats * weight * (10**9 * held[term] // (1000 * held[term] + 8 * size))
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_equals_scoring_every_document(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "Éa", "ÉA", "zeta", "x1", "漢字", *(f"w{k}" for k in range(40))]
    weights = [60, 40, 5, 5, 2, 2, 2, *([1] * 40)]

    def text(n):
        return " ".join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(vocabulary, weights, k=n))

    docs = [(k, text(rng.choice([1, 3, 20, 60]))) for k in range(400)]
    docs += [(400 + k, docs[k][1]) for k in range(50)] + [(500, None), (501, ""), (502, " .,; "), (503, text(20_000))]
    items = [(k, text(12)) for k in range(20)] + [(30, "absent word"), (31, None), (32, "of"), (33, "w3 w3 w3 the")]
    got = rank_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
        k=7,
    )
    assert {tuple(r) for r in got.collect()} == brute_force(docs, items, 7)


def test_items_are_ranked_in_blocks(spark, monkeypatch):
    docs, items = [(1, "a b"), (2, "b c"), (3, "c d e")], [(k, t) for k, t in enumerate("abcde")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(ranking, "ITEM_BYTES", 2)
    assert {tuple(r) for r in rank_documents(*frames).collect()} == brute_force(docs, items, 10)


def test_rows_of_one_item_count_together_and_repeated_rows_once(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "a"), ("x", "b"), (None, "c")], "item_id string, text string")
    found = rank_documents(docs, items).collect()
    assert {(r.item_id, r.doc_id) for r in found} == {("x", 1), ("x", 2), (None, 3)}
    assert len({r.score for r in found}) == 1


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert rank_documents(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], items)).collect() == []
    assert rank_documents(spark.createDataFrame([(1, "a")], docs), spark.createDataFrame([], items)).collect() == []


@given(st.data())
@settings(max_examples=150, deadline=None)
def test_skipping_loses_no_document(data):
    """Lists of any lengths and any least score give the best documents that a full sum gives."""
    n = data.draw(st.integers(1, 40))
    gains = {t: data.draw(st.dictionaries(st.integers(0, n - 1), st.integers(1, 9), max_size=n)) for t in range(6)}
    places = [(d, t, g) for t, held in gains.items() for d, g in held.items()]
    doc, term, gain = np.array(sorted(places), np.int64).reshape(-1, 3).T
    repeats, least, k = np.array([1, 2, 1, 3, 1, 1]), data.draw(st.integers(1, 20)), data.draw(st.integers(1, 5))
    docs, score = Lists(n, doc, term, gain).best(np.arange(6), repeats, least, np.arange(n), k)
    full = [(-sum(int(repeats[t]) * gains[t].get(d, 0) for t in range(6)), d) for d in range(n)]
    assert list(zip((-score).tolist(), docs.tolist(), strict=True)) == [x for x in sorted(full) if -x[0] >= least][:k]
