"""Disguised words and held-out accuracy; the insults and all texts are made up for the test."""

import random

from pyspark.sql import functions as F

from unitwise.llm.toxicity import LetterModel, letter_model, plain_words, score_toxicity

PROSE = "the river carried small boats past the mill while people talked about weather and trade".split()


def _model(spark, *words):
    docs = spark.createDataFrame([(" ".join(words * 50),)], "text string").repartition(1)
    return letter_model(docs.unionByName(docs))


def test_long_disguised_words_are_restored_whole(spark):
    word = "wrongheadednincompoopishnessmongeringfools"
    model = _model(spark, word, *PROSE)
    disguised = word.replace("o", "0").replace("i", "1")
    assert len(word) > 40
    assert word in plain_words(f"you {disguised}!", model, {})
    assert model.restore(disguised * 5).startswith(word * 2)


def test_letter_model_leaves_out_large_scripts(spark):
    model = _model(spark, "слово", "λόγος", "漢字", "word")
    letters = set(model.letters)
    assert set("словоλόγοςword") <= letters and not letters & set("漢字")
    assert LetterModel({}).restore("漢字") == "漢字"


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(9)
    insults = ["nincompoop", "blockhead", "dunderhead"]
    disguise = [lambda w: w, lambda w: w.replace("o", "0"), lambda w: w.replace("e", "3"), lambda w: " ".join(w), lambda w: w.replace("o", "oooo", 1)]
    rows = []
    for k in range(600):
        words, toxic = rng.choices(PROSE, k=60), int(k % 4 == 0)
        if toxic:
            for _ in range(5):
                words.insert(rng.randrange(60), rng.choice(disguise)(rng.choice(insults)))
        rows.append((k, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    scored = score_toxicity(docs, docs.where(F.col("doc_id") % 5 != 0)).where(F.col("doc_id") % 5 == 0).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored) >= 0.95 * len(scored)
