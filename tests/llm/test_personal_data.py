"""Personal data in texts; all names, numbers and addresses are made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from unitwise.llm import surrogates
from unitwise.llm.surrogates import assign_surrogates, replace_personal_data


def replaced(spark, *texts):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    return [r.text for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]


def test_name_is_replaced_wherever_it_stands(spark):
    text, = replaced(spark, "Mrs. Jane Doe came. Then Jane Doe left, and Doe wrote to Mrs. Doe. Doeringen stays; so does jane.")
    first, last = re.match(r"Mrs\. (\w+) (\w+) came", text).groups()
    assert text == f"Mrs. {first} {last} came. Then {first} {last} left, and {last} wrote to Mrs. {last}. Doeringen stays; so does jane."
    assert {first, last}.isdisjoint({"Jane", "Doe"})


def test_people_of_one_surname_stay_apart_by_title(spark):
    text, = replaced(spark, "Mr. Tom Doe met Mrs. Ann Doe. Mr. Doe left; Mrs. Doe stayed.")
    tom, ann = re.match(r"Mr\. \w+ (\w+) met Mrs\. \w+ (\w+)\.", text).groups()
    assert tom != ann
    assert text.endswith(f"Mr. {tom} left; Mrs. {ann} stayed.")


@pytest.mark.parametrize("number", [
    "(702) 555-0742", "702-555-0742", "702.555.0742", "030/123 4567", "0171 234 5678", "+1 (702) 555-0742",
    "3782 822463 10005", "378282246310005", "4111-1111-1111-1111", "4111111111111111", "3056 930902 5904", "6304 0000 0000 0000 123",
])
def test_numbers_are_found_whole_and_keep_their_form(spark, number):
    text, = replaced(spark, f"Call or pay: {number}, thanks.")
    new = re.fullmatch(r"Call or pay: (.*), thanks\.", text)[1]
    assert new != number
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number)


def test_other_numbers_stay(spark):
    texts = ["On 2021-04-05 at 12:30, item 1234567 cost 1,000,000.50; ISBN 978-3-16-148410-0, build 10.2.3", "1612345678901 ms, 3.14159265358979"]
    assert replaced(spark, *texts) == texts


def test_more_names_than_short_surrogates(spark, monkeypatch):
    """With two syllables only, thousands of names still all get their own."""
    monkeypatch.setattr(surrogates, "SYLLABLES", ["ba", "be"] * 8)
    names = spark.range(3000).select(F.lit("male").alias("kind"), F.concat(F.lit("n"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("value"))
    assert assign_surrogates(names, "key").select("surrogate").distinct().count() == 3000
