"""Every operation on odd rows: nulls everywhere, empty and long texts, repeated rows, clashing columns, no rows."""

import pytest
from pyspark.sql import functions as F

from unitwise.llm import byte_pairs, decontamination, licenses, near_duplicates, quality, secrets, shared_lines, surrogates, toxicity
from unitwise.llm.byte_pairs import default_vocabulary

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, quality string, kept string, base_failed string, contamination string, "
    "token_ids string, decoded string, n_removed string, n_entities string, secrets string, n_words string, line string, _hash string"
)


def _row(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, None, *["x"] * 12)


ROWS = [
    _row(1, None), _row(2, ""), _row(3, "  \n\n"), _row(None, "no id but some words in a text of more than ten words here"), _row(4, None, None, None),
    _row(5, "word " * 30_000), _row(5, "word " * 30_000), _row(6, "x" * 100_000), _row(7, "é\x00  ümlaut 😀 \x1f"), _row(7, "another text"), _row(None, None, None, None),
    _row(8, "mail a.b@example.com twice a.b@example.com\nor +1 (702) 555-0742", "en", None),
]


def _mark(docs):
    benchmark = docs.sparkSession.createDataFrame([("1", "one two three"), (None, "no id"), ("2", None)], "item_id string, text string")
    return decontamination.mark_contamination(docs, benchmark)


def _labelled(docs):
    return docs.withColumn("toxic", F.when(F.col("doc_id") > 1, F.col("doc_id") % 2))


OPERATIONS = {
    "quality": lambda docs: quality.judge_quality(quality.with_measures(docs)),
    "decontamination": _mark,
    "near_duplicates": near_duplicates.near_duplicates,
    "licenses": licenses.scan_licenses,
    "shared_lines": shared_lines.remove_shared_lines,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, _labelled(docs)),
    "tokens": lambda docs: byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, default_vocabulary()), default_vocabulary()),
    "surrogates": lambda docs: surrogates.replace_personal_data(docs, "k"),
    "secrets": lambda docs: secrets.judge_secrets(docs.withColumns({"repository": F.col("source"), "owner": F.col("source")})),
}


@pytest.mark.parametrize("name", OPERATIONS)
@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_returns_a_row_for_each_row(spark, name, rows):
    result = OPERATIONS[name](spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(result) == len(rows)


def test_filters_keep_the_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert left.where("doc_id = 5").count() == 1  # a repeated row stays once
    assert left.where("doc_id is null").count() == 2
    assert quality.filter_quality(docs).columns == docs.columns
