"""The pipeline on a small corpus: what each stage should drop goes, clean documents stay. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from unitwise.llm import byte_pairs

WORDS = "river mill boat weather trade winter harvest stone bridge market candle garden letter music window".split()
BANNER = "all rights to these pages belong to the people who wrote them and nobody may sell a copy of them without asking first please"


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    rng = random.Random(11)

    def prose(n=120):
        return "\n".join(" ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) + str(rng.randrange(40)) for _ in range(12)) for _ in range(n // 12))

    item = " ".join(f"quiz{k}" for k in range(20))
    texts = {k: prose() for k in range(60)}
    texts |= {100: texts[3], 101: texts[4] + " and more", 102: "too short", 103: None, 104: "", 105: prose(60) + "\n" + item}
    texts |= {110 + k: BANNER + "\n" + prose() for k in range(12)}
    rows = [(k, t, "en", f"site{k % 12}", len(t or "")) for k, t in texts.items()] + [(200, prose(), None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts, {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}


def test_clean_documents_stay_and_others_go(result):
    _, left = result
    assert set(left) == {*range(60), *range(110, 122), 200}


def test_shared_line_stays_in_one_document_only(result):
    texts, left = result
    assert left[110].n_chars == len(texts[110])
    assert all(left[k].n_chars == len(texts[k]) - len(BANNER) - 1 for k in range(111, 122))


def test_tokens_give_the_texts_back(result):
    _, left = result
    assert all(r.round_trip and r.n_tokens == len(np.frombuffer(r.token_ids, "<u4")) > 0 for r in left.values())


def test_a_task_needs_one_python_worker_at_a_time(spark):
    docs = spark.createDataFrame([(1, "boat weather", "en", "site", 12)], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.tokens(spark, docs, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert found.first().round_trip


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_long_texts_are_encoded_and_decoded_in_small_parts(spark):
    texts = [("boat weather " * 40_000)[: 400_000 + k] for k in range(12)] + [None, ""]
    tokens = byte_pairs.read_ranks(spark, byte_pairs.default_vocabulary())
    merger = spark.sparkContext.broadcast(byte_pairs.Merger(tokens))
    encoded = list(byte_pairs._encoder(merger)(iter([pa.record_batch({"text": pa.array(texts)})])))
    assert max(part.column("text").nbytes for part in encoded) < 2_200_000
    whole = pa.Table.from_batches(encoded).combine_chunks().to_batches()
    decoded = list(byte_pairs._decoder(spark.sparkContext.broadcast(tokens))(iter(whole)))
    assert max(part.column("token_ids").nbytes for part in decoded) < 2_200_000
    assert [x for part in decoded for x in part.column("decoded").to_pylist()] == [(t or "").encode() for t in texts]
