import itertools
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from unitwise.llm.byte_pairs import default_vocabulary
from unitwise.llm.packing import fullest, pack_pieces, plan_sequences, token_pieces


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
@settings(max_examples=200, deadline=None)
def test_fullest_combination_is_the_best_subset(lengths, room):
    counts = {n: lengths.count(n) for n in lengths}
    taken = fullest(counts, room)
    assert all(0 < n <= counts[length] for length, n in taken.items())
    sums = [sum(c) for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k)]
    assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= room)


@given(st.dictionaries(st.integers(1, 64), st.integers(0, 500), max_size=20))
@settings(max_examples=100, deadline=None)
def test_plan_has_one_gapless_place_for_every_piece(counts):
    plan = plan_sequences(counts, 64)
    spans = []
    for (length, nth, copies, sequence, offset), later in zip(plan.tolist(), [*plan.tolist()[1:], None], strict=False):
        until = later[1] if later and later[0] == length else counts[length]
        for k in range(until - nth):
            spans.append((sequence + k // copies, offset + k % copies * length, length))
    assert sorted(n for _, _, n in spans) == sorted(length for length, n in counts.items() for _ in range(n))
    for _, group in itertools.groupby(sorted(spans), key=lambda x: x[0]):
        end = 0
        for _, offset, length in group:
            assert offset == end
            end += length
        assert end <= 64


def test_three_exact_pairs_are_found():
    assert len({row[3] for row in plan_sequences({60: 1, 40: 1, 70: 1, 30: 1, 55: 1, 45: 1}, 100)}) == 3


@pytest.fixture(scope="module")
def packed(spark):
    # Made up for the test: very long, empty, missing and repeated texts, and the name of a special token.
    texts = ["word " * 50, "", None, "a b", "a b", "x<|endoftext|>y", "é 漢字\x1c \x85 z  \n\n q", "ab cd " * 40]
    docs = spark.createDataFrame([(k, t, 7, "own") for k, t in enumerate(texts)], "doc_id long, text string, length int, offset string")
    pieces = token_pieces(docs, default_vocabulary(), capacity=32)
    return texts, pack_pieces(pieces, 32).toPandas()


def test_pieces_hold_all_tokens_in_order(packed):
    texts, rows = packed
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        own = rows[rows.doc_id == doc_id].sort_values("piece")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.token_ids]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own.piece.tolist() == list(range(len(own)))
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
        assert (own.length.iloc[1:] == 32).all()


def test_sequences_are_gapless_and_within_capacity(packed):
    _, rows = packed
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *np.cumsum(group.length)[:-1]]
        assert group.length.sum() <= 32


def test_pieces_without_a_fitting_length_have_no_place(spark):
    pieces = spark.createDataFrame([(1, 5), (2, None), (3, 0), (4, 33), (5, 32)], "id long, length long")
    assert sorted(r.id for r in pack_pieces(pieces, 32).collect()) == [1, 5]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(token_pieces(docs, default_vocabulary())).collect() == []
