"""Lines that many sites share, removed from all documents but one.

A long line doesn't repeat by chance, so two sites are enough for it. The sites of a line are
counted with HyperLogLog sketches. Lines whose estimate is near the threshold are counted exactly,
so an estimate's error never decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.llm.near_duplicates import THRESHOLD, WIDTH
from unitwise.session import work_dir
from unitwise.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]"
LEAST_SITES = 10
# Characters of a line that counts as shared from two sites on: about twenty words.
LONG_LINE = 120
# Sketches of 256 registers err by 6.5% as a rule; four times that, either way, is counted exactly.
SKETCH_LOG2, NEAR = 8, 0.26
# A very common line is sketched in so many parts, and the parts' sketches are merged.
PARTS = 32
# A document with more than this share of common lines may be a copy of another; that is looked up.
MAYBE_COPY = 0.5
# Another document has so many of a copy's lines.
NEARLY_ALL = 0.9


def _trim(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\v\f"))


def _hash(line: Column) -> Column:
    return F.xxhash64(_trim(line))


def _shingles(text: Column) -> Column:
    """Distinct hashes of the five-word shingles; of a shorter text, of all its words."""
    # A variable of an outer function is computed once, not for every shingle.
    return F.transform(
        F.array(F.split(F.btrim(F.lower(text), F.lit(" \t\n\r\v\f")), r"\s+")),
        lambda w: F.array_distinct(
            F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - WIDTH + 1, F.lit(1))), lambda k: F.xxhash64(F.slice(w, k, WIDTH)))
        ),
    )[0]


def contents(text: Column) -> Column:
    """Hashes of a text's distinct lines and shingles."""
    return F.struct(_line_set(text).alias("lines"), _shingles(text).alias("shingles"))


def _line_set(text: Column) -> Column:
    return F.array_distinct(F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), _hash))


def is_copy(text: Column, other: Column) -> Column:
    """Whether a document with the contents ``other`` has nearly all lines of ``text``, or is its near-duplicate."""

    def has_lines(pair: Column) -> Column:
        return F.size(F.array_intersect(pair["a"], pair["b"])) >= NEARLY_ALL * F.size(pair["a"])

    def similar(pair: Column) -> Column:
        common = F.size(F.array_intersect(pair["a"], pair["b"]))
        return common >= THRESHOLD * (F.size(pair["a"]) + F.size(pair["b"]) - common)

    def pair(a: Column, b: Column) -> Column:
        return F.array(F.struct(a.alias("a"), b.alias("b")))

    # Shingles cost the most, and most copies are told by their lines.
    return F.exists(pair(_line_set(text), other["lines"]), has_lines) | F.exists(pair(_shingles(text), other["shingles"]), similar)


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Each place of a line that two sites or more have, so that texts are searched for lines only twice.

    Returns the document's ``id``, ``hash`` (of its text), ``chars`` and ``site``, and the line's ``line``,
    ``keeper``, ``times`` and ``size`` as in ``shared_lines``. ``part`` splits a very common line.
    """
    work_dir(docs.sparkSession)
    site = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    texts = docs.select(F.col("doc_id").alias("id"), site.alias("site"), "text")

    def lines(*columns: str) -> DataFrame:
        split = texts.withColumns({"hash": F.xxhash64("text"), "chars": F.length("text")}).select("id", "site", *columns, F.explode(F.split("text", "\n")).alias("text"))
        return split.where(F.col("text").rlike(WORD)).withColumn("line", _hash(F.col("text")))

    # A line of one site can't be shared; that leaves out nearly all.
    spread = lines().groupBy("line").agg(
        F.min("id").alias("keeper"), F.count("*").alias("times"), F.max(F.length(_trim(F.col("text")))).alias("size"),
        F.min("site").alias("low"), F.max("site").alias("high"),
    ).where("low != high").drop("low", "high")
    spread = spread.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)).cast("array<bigint>")))
    places = lines("hash", "chars").drop("text").withColumn("part", F.pmod(F.xxhash64("id", "hash"), F.lit(PARTS)))
    return places.join(spread, ["line", "part"]).checkpoint()


def _shared(repeated: DataFrame, least_sites: int) -> DataFrame:
    sketches = (
        repeated.groupBy("line", "part")
        .agg(F.hll_sketch_agg("site", SKETCH_LOG2).alias("sketch"), F.first(F.struct("keeper", "times", "size")).alias("about"))
        .groupBy("line").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites"), F.first("about").alias("about"))
        .select("line", "about.*", "sites").checkpoint()
    )
    low, high = int(least_sites * (1 - NEAR)), int(least_sites * (1 + NEAR)) + 1
    near = sketches.where(F.col("sites").between(low, high)).select("line")
    exact = (
        repeated.select("line", "site").distinct().join(near, "line", "left_semi")
        .groupBy("line").count().where(F.col("count") >= least_sites).select("line", F.lit(True).alias("enough"))
    )
    common = (F.col("sites") > high) | F.coalesce("enough", F.lit(False))
    shared = sketches.join(exact, "line", "left").select("line", "keeper", "times", "size", common.alias("common"))
    return shared.where(F.col("common") | (F.col("size") >= LONG_LINE))


def shared_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Hashes of the lines of ``docs(doc_id, text, source)`` that ``least_sites`` sources have; two, for long lines.

    Returns ``line``, ``keeper`` (the smallest ``doc_id`` that has it), ``times`` (how often it occurs),
    ``size`` (its characters) and ``common`` (whether ``least_sites`` have it). White space at a line's ends doesn't count, nor do lines without a
    word. Null is a source of its own.
    """
    return _shared(_repeated_lines(docs), least_sites)


def remove_shared_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` without boilerplate, with the column ``n_removed`` (lines).

    The document with the smallest ``doc_id`` keeps a shared line, so no content is lost. Copies are for
    a search for near-duplicates to decide: where the document that keeps the rarest shared line has
    nearly all lines of another, or is its near-duplicate, the other loses only lines that
    ``least_sites`` have, and none if those are more than half of it. Null texts stay null. Other
    columns, and repeated rows, stay.
    """
    docs = docs.drop("n_removed")
    repeated = _repeated_lines(docs)
    # A very common line meets its documents in so many tasks.
    shared = _shared(repeated, least_sites).select("line", "common", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)).cast("array<bigint>")).alias("part"))
    found = repeated.join(shared, ["line", "part"]).where("id is null or id != keeper")
    mostly_common = F.coalesce(F.sum(F.when(F.col("common"), F.col("size"))), F.lit(0)) > MAYBE_COPY * F.max("chars")
    rarest = F.min(F.struct("times", -F.col("size"), "keeper"))["keeper"]
    found = found.groupBy("id", "hash").agg(
        F.collect_set("line").alias("shared"), F.collect_set(F.when(F.col("common"), F.col("line"))).alias("common"),
        mostly_common.alias("mostly_common"), F.when(mostly_common | ~F.min("common"), rarest).alias("other"),
    ).checkpoint()
    others = docs.join(found.select(F.col("other").alias("doc_id")).distinct(), "doc_id").groupBy(F.col("doc_id").alias("other"))
    # Documents without another to look at stay out of the join, where they would all meet in one task.
    looked_up = found.where("other is not null").join(others.agg(F.max("text").alias("text")).select("other", contents(F.col("text")).alias("contents")), "other", "left")
    found = looked_up.unionByName(found.where("other is null"), allowMissingColumns=True)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"), F.xxhash64("text").alias("text_hash"))
    joined = rows.join(found, F.col("key").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    text = F.col("row")["text"]
    lines = F.split(text, "\n")
    trims = F.col("shared").isNotNull() & (F.col("contents").isNull() | ~is_copy(text, F.col("contents")))

    def without(gone: str) -> Column:
        return F.filter(lines, lambda line: ~F.array_contains(gone, _hash(line)))

    left = F.when(trims, without("shared")).when(~F.col("mostly_common"), without("common"))
    joined = joined.select("row", left.alias("left"))
    row = F.when(F.col("left").isNotNull(), F.col("row").withField("text", F.array_join("left", "\n"))).otherwise(F.col("row")).alias("row")
    n_removed = F.when(F.col("left").isNotNull(), F.size(lines) - F.size("left")).otherwise(0)
    return joined.select(row, n_removed.alias("n_removed")).select("row.*", "n_removed")


def run_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` without the lines that ten sources share, or two if they are long."""
    return remove_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
