"""Quality rules whose limits follow from the corpus instead of being fixed.

Every text is measured. For each measure, quantile sketches (KLL) are built per language and
source, and merged into sketches per language. A text is rejected when a measure lies far
outside what is usual for its own language and source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.session import work_dir
from unitwise.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5
# What every text must meet, whatever is usual: ten words, and at most a fifth of them repeated.
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20


@dataclass(frozen=True)
class AdaptiveRule:
    """A measure is rejected above ``upper quartile + spread * max(interquartile range, least)``.

    With ``below`` it is also rejected that far below the lower quartile. ``least`` keeps a group
    whose texts are all alike from rejecting small differences.
    """

    measure: str
    spread: float
    least: float
    below: bool = False


ADAPTIVE_RULES = (
    AdaptiveRule("symbols_per_word", 4.0, 0.05),
    AdaptiveRule("capitals_share", 4.0, 0.1),
    AdaptiveRule("chars_per_word", 4.0, 1.0, below=True),
    AdaptiveRule("dup_lines_share", 4.0, 0.1),
)
# With so many texts, a source's own quartiles weigh as much as those of its language.
EQUAL_TEXTS = 20


def _repeated_words(tokens: Column) -> Column:
    """Words inside five-word windows that occur at least twice; ``tokens`` has five words or more."""
    last = F.size(tokens) - WINDOW
    # Window hashes with their positions; only texts that repeat a window sort them.
    hashes = F.transform(
        F.slice(tokens, 1, last + 1), lambda w, i: F.xxhash64(w, *[F.get(tokens, i + k) for k in range(1, WINDOW)])
    )

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def same(a: Column, i: Column, step: int) -> Column:
            return F.coalesce(F.get(a, i + step)["h"] == F.get(a, i)["h"], F.lit(False))

        places = _let(ordered, lambda a: F.sort_array(F.transform(
            F.filter(a, lambda _, i: same(a, i, 1) | (F.when(i > 0, same(a, i, -1)).otherwise(False))), lambda x: x["i"]
        )))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, b: a + b
        ))

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once for a row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``quality`` of counts; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def measures(tokens: Column) -> Column:
        joined = F.array_join(tokens, "")
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(joined, SYMBOLS, "")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.when(F.size(tokens) < WINDOW, 0).otherwise(_repeated_words(tokens)).cast("long").alias("n_repeat_words"),
            _let(lines, F.size).alias("n_lines"),
            F.length(F.regexp_replace(joined, "[^A-Z]+", "")).alias("n_capitals"),
        )

    tokens = F.filter(F.split(text, SPACE), lambda w: w != "")
    return docs.withColumn("quality", _let(tokens, measures))


def base_failed(quality: Column) -> Column:
    return (quality["n_words"] < LEAST_WORDS) | (100 * quality["n_repeat_words"] > MOST_REPEATED_PERCENT * quality["n_words"])


def _ratios(quality: Column) -> dict[str, Column]:
    words, chars = F.greatest(quality["n_words"], F.lit(1)), F.greatest(quality["word_chars"], F.lit(1))
    return {
        "symbols_per_word": quality["n_symbols"] / words,
        "capitals_share": quality["n_capitals"] / chars,
        "chars_per_word": quality["word_chars"] / words,
        "dup_lines_share": quality["n_dup_lines"] / F.greatest(quality["n_lines"], F.lit(1)),
    }


def _blended(own: Column, whole: Column, q: float) -> Column:
    """Quantile of a source's sketch, drawn towards that of its language the fewer texts the source has."""

    def quantile(sketch: Column) -> Column:
        return F.kll_sketch_get_quantile_double(F.when(F.kll_sketch_get_n_double(sketch) > 0, sketch), F.lit(q))

    weight = F.col("texts") / (F.col("texts") + EQUAL_TEXTS)
    return F.coalesce(weight * quantile(own) + (1 - weight) * quantile(whole), quantile(whole))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """``lang``, ``source`` and a struct ``limits``: for each rule ``<measure>_low`` and ``<measure>_high``.

    Texts that fail the base rules don't count. Limits follow from the quartiles of a source and of its
    language, whose sketches are merged from those of its sources. The source's own weigh the more
    the more texts it has, so one text more or less never changes its limits much. Null is a language and a
    source like any other.
    """
    # Not a filter, which Spark would move below the measures and so compute them once more.
    ratios = {name: F.when(~base_failed(F.col("quality")), value) for name, value in _ratios(F.col("quality")).items()}
    sketches = measured.groupBy("lang", "source").agg(
        F.count(ratios["chars_per_word"]).alias("texts"),
        *[F.kll_sketch_agg_double(ratios[r.measure]).alias(r.measure) for r in ADAPTIVE_RULES],
    )
    merged = sketches.groupBy(F.col("lang").alias("of")).agg(
        *[F.kll_merge_agg_double(r.measure).alias(f"all_{r.measure}") for r in ADAPTIVE_RULES]
    )
    joined = sketches.join(merged, F.col("lang").eqNullSafe(F.col("of")))
    limits = []
    for r in ADAPTIVE_RULES:
        low, high = (_blended(F.col(r.measure), F.col(f"all_{r.measure}"), q) for q in (0.25, 0.75))
        reach = r.spread * F.greatest(high - low, F.lit(r.least))
        limits += [(high + reach).alias(f"{r.measure}_high"), (low - reach if r.below else F.lit(None).cast("double")).alias(f"{r.measure}_low")]
    return joined.select("lang", "source", F.struct(*limits).alias("limits"))


def judge_quality(measured: DataFrame) -> DataFrame:
    """``measured(lang, source, quality, ...)`` with the columns ``base_failed`` and ``kept``.

    Columns of these names are replaced. A text is kept if it meets the base rules and no measure is
    unusual for its language and source.
    """
    measured = measured.drop("base_failed", "kept")
    limits = adaptive_limits(measured).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    failed, bounds = base_failed(F.col("quality")), F.col("limits")
    checks = [~failed]
    for name, value in _ratios(F.col("quality")).items():
        checks += [F.coalesce(value <= bounds[f"{name}_high"], F.lit(True)), F.coalesce(value >= bounds[f"{name}_low"], F.lit(True))]
    # One expression, of which Spark can't move a part below the join and the measures, computing them again.
    kept = F.forall(F.array(*checks), lambda check: check)
    return judged.withColumns({"base_failed": failed, "kept": kept}).drop("_lang", "_source", "limits")


def filter_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(text, lang, source, ...)`` that are kept, with their own columns only.

    Texts are measured twice, once for the limits, which needs no copy of them.
    """
    own = docs.withColumn("_row", F.struct("*")).select("_row", "text", "lang", "source")
    return judge_quality(with_measures(own)).where("kept").select("_row.*")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``."""
    work_dir(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    judged = judge_quality(with_measures(docs).drop("text").checkpoint())
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col("quality")[c].alias(c) for c in counts], "base_failed", "kept")
