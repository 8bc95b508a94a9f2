"""Personal data in documents, replaced by invented data of the same kind and form.

A surrogate follows from a secret key and the value it stands for, so one person or address gets
the same surrogate wherever it occurs, and nobody without the key can tell which. Surrogates of
different values are kept different, and none is a value that the corpus itself has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.session import work_dir
from unitwise.sources.tables import read_table

FEMALE, MALE = r"Mrs|Ms|Frau|Madame|Mme|Señora|Sra|г-жа", r"Mr|Herr|Monsieur|Señor|Sr|г-н"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3}[ -]?\d{3,4}(?!\d)"
# Without a country code: (702) 555-0742 and 702.555.0742, or with a leading zero as in 030/123 4567.
NATIONAL = r"(?<![\d+./-])(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,4})(?!\d)"
# 14 to 19 digits, in groups of four or as 4-6-4 and 4-6-5.
CARD = r"(?<!\d)(?<!\d[.,])\d{4}[ -]?(?:\d{6}[ -]?\d{4,5}|\d{4}[ -]?\d{4}[ -]?\d{2,4}(?:[ -]?\d{1,3})?)(?!\d)"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
PERSON = rf"(?<!\p{{L}})(?:{FEMALE}|{MALE})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?"
ENTITY = "|".join([EMAIL, PHONE, CARD, ADDRESS, NATIONAL, PERSON])
TITLE = rf"^(?:{FEMALE}|{MALE})\.? "
SYLLABLES = "ba be da do ka ke la li ma mi na ni ra ro sa ta".split()
LATIN, CYRILLIC = "abdeiklmnorst", "абдеиклмнорст"


def _kind(value: Column) -> Column:
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), "address")
        .when(value.rlike(r"^[+(\d]"), F.when(value.startswith("+") | ~value.rlike(r"(?:\d\D*){14}"), "phone").otherwise("card"))
        .when(value.rlike(rf"^(?:{FEMALE})\.? "), "female")
        .when(value.rlike(rf"^(?:{MALE})\.? "), "male")
        .otherwise("untitled")
    )


def _name(value: Column) -> Column:
    """A name without its title."""
    return F.regexp_replace(value, TITLE, "")


def _entities(text: Column) -> Column:
    """Pattern of the entities of one text: names behind a title are then found without it, too.

    A name of two words is also found by its second alone.
    """
    names = F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), _name)
    names = F.array_distinct(F.flatten(F.transform(names, lambda n: F.array(n, F.substring_index(n, " ", -1)))))
    longest_first = F.transform(F.sort_array(F.transform(names, lambda n: F.struct((-F.length(n)).alias("k"), n.alias("n")))), lambda x: x["n"])
    own = F.concat(F.lit(ENTITY + r"|(?<!\p{L})(?:"), F.array_join(longest_first, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(names) > 0, own).otherwise(ENTITY)


def _canonical(kind: Column, value: Column) -> Column:
    """One spelling of a value: what differs only in case, title or spacing is the same."""
    return (
        F.when(kind.isin("phone", "card"), F.regexp_replace(value, r"\D", ""))
        .when(kind.isin("female", "male"), F.lower(_name(value)))
        .otherwise(F.lower(value))
    )


def _surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The invented value, in canonical spelling."""

    def code(part: Column) -> Column:
        return F.sha2(F.concat_ws("\x1f", F.lit(key), kind, part, attempt.cast("string")), 256)

    def name(part: Column) -> Column:
        # Names drawn again get longer, so there are always enough of them.
        digits = F.split(F.substring(code(part), F.lit(1), attempt + 5), "")
        latin = F.array_join(F.transform(digits, lambda d: F.get(F.array(*map(F.lit, SYLLABLES)), F.conv(d, 16, 10).cast("int"))), "")
        latin = F.concat(latin, F.when(kind == "female", "na").otherwise("n"))
        return F.when(part.rlike(r"\p{IsCyrillic}"), F.translate(latin, LATIN, CYRILLIC)).otherwise(latin)

    hexes = code(value)
    digits = F.concat(F.substring(value, 1, 1), F.translate(hexes, "abcdef", "246813"))
    octets = [(F.conv(F.substring(hexes, 4 * k + 1, 4), 16, 10).cast("int") % 254 + 1).cast("string") for k in range(4)]
    return (
        F.when(kind == "email", F.concat(F.translate(F.substring(hexes, 1, 12), "0123456789", "ghkmnprstw"), F.lit("@mail.example.org")))
        .when(kind.isin("phone", "card"), F.left(digits, F.length(value)))
        .when(kind == "address", F.concat_ws(".", *octets))
        .otherwise(F.array_join(F.transform(F.split(value, " "), name), " "))
    )


def _in_form_of(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate, spaced and punctuated as ``value``, and with its title."""
    filled = F.aggregate(
        F.split(value, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda done, c: F.when(
            c.rlike(r"\d"), F.struct(F.concat(done["text"], F.substring(surrogate, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))),
        lambda done: done["text"],
    )
    return (
        F.when(kind.isin("phone", "card"), filled)
        .when(kind.isin("female", "male"), F.concat(
            F.regexp_extract(value, TITLE, 0),
            F.initcap(F.when(_name(value).contains(" "), surrogate).otherwise(F.substring_index(surrogate, " ", -1))),
        ))
        .otherwise(surrogate)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` of all distinct ``entities(kind, value)``.

    A surrogate that two values share, or that is a value of the corpus, is drawn again for all but one.
    """
    work_dir(entities.sparkSession)
    drawn = entities.distinct().withColumn("attempt", F.lit(0)).checkpoint()
    while True:
        named = drawn.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key))
        owners = named.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"))
        real = drawn.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        judged = named.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        again = (F.col("owner") != F.col("value")) | F.col("real").isNotNull()
        judged = judged.select("kind", "value", "surrogate", (F.col("attempt") + again.cast("int")).alias("attempt"), again.alias("again")).checkpoint()
        if judged.where("again").isEmpty():
            return judged.select("kind", "value", "surrogate")
        drawn = judged.select("kind", "value", "attempt")


def _same_person(found: DataFrame) -> DataFrame:
    """``found(id, hash, at, found, kind, value)``, with one ``kind`` and ``value`` for all mentions of a person in a text.

    A mention by surname is the first person with that surname, of its title's gender if it has a title.
    """
    person = F.col("kind").isin("female", "male", "untitled")
    parts = F.split("value", " ")
    titled = found.where("kind in ('female', 'male')").select(
        "id", "hash", "kind", F.explode(F.array_distinct(F.array("value", F.element_at(parts, -1)))).alias("alias"),
        F.struct((-F.size(parts)).alias("words"), "at", "value", "kind").alias("owner"),
    )
    owners = titled.withColumn("kind", F.explode(F.array("kind", F.lit("untitled")))).groupBy("id", "hash", "kind", "alias").agg(F.min("owner").alias("owner"))
    owners = owners.withColumnsRenamed({"id": "_id", "hash": "_hash", "kind": "_kind"})
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")) & (F.col("kind") == F.col("_kind")) & (F.col("value") == F.col("alias"))
    people = found.where(person).join(owners, same).select("id", "hash", "at", "found", "owner.kind", "owner.value")
    return found.where(~person).select(people.columns).union(people)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs(doc_id, text, ...)`` with surrogates in ``text``, and the column ``n_entities``.

    Found are e-mail addresses, phone and card numbers, IP addresses, and names behind a title; these are
    then replaced wherever they stand in the text, by the full name or the surname. Null texts stay null;
    rows without a find, and all other columns, stay as they are.
    """
    work_dir(docs.sparkSession)
    docs = docs.drop("n_entities")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = docs.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), F.posexplode(F.regexp_extract_all("text", _entities(F.col("text")), F.lit(0))).alias("at", "found")
    ).withColumn("kind", _kind(F.col("found")))
    found = found.withColumn("value", _canonical(F.col("kind"), F.col("found"))).distinct().checkpoint()
    found = _same_person(found).checkpoint()
    surrogates = assign_surrogates(found.select("kind", "value"), key)
    shaped = found.join(surrogates, ["kind", "value"]).select(
        "id", "hash", "at", _in_form_of(F.col("kind"), F.col("found"), F.col("surrogate")).alias("new")
    )
    by_text = shaped.groupBy("id", "hash").agg(F.sort_array(F.collect_list(F.struct("at", "new")))["new"].alias("new"))
    joined = rows.join(by_text, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    parts = F.zip_with(F.split("text", _entities(F.col("text")), -1), "new", lambda text, new: F.concat(text, F.coalesce(new, F.lit(""))))
    row = F.when(F.col("new").isNull(), F.col("row")).otherwise(F.col("row").withField("text", F.array_join(parts, ""))).alias("row")
    return joined.select(row, F.coalesce(F.size("new"), F.lit(0)).alias("n_entities")).select("row.*", "n_entities")


def run_surrogates(spark: SparkSession, tables_dir: str, key: str = "a key for trial runs") -> DataFrame:
    """Every row of ``documents`` with surrogates for personal data. Keep a real key secret."""
    return replace_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
