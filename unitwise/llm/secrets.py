"""Credentials left in documents, and which of them look live.

Candidates are found by pattern. A value that many owners have is an example from a manual or a
template; one that a single owner has, and that looks random, is treated as live. For this, hashes
of all candidates are counted over the whole corpus by distinct repositories and owners.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.session import work_dir
from unitwise.sources.tables import read_table


@dataclass(frozen=True)
class SecretKind:
    """A pattern, the group that holds the secret, and the length that group must have to count."""

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    base: bool = False


KINDS = (
    SecretKind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}", base=True),
    SecretKind("hex", r"[0-9a-f]{24,}", base=True),
    SecretKind("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretKind("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretKind("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    SecretKind("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
# One quick look for anything that may hold a candidate; most texts end here.
ANY = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}|gh[opsur]_|PRIVATE KEY-----|xox[abeprs]-|eyJ"
SPAN = "array<struct<start:int,place:int,kind:string,end:int,value_hash:bigint,varied:boolean>>"
# A value that more owners share than this is an example.
MOST_OWNERS = 2
# Different characters that a random-looking value has at least.
LEAST_VARIETY = 8


def _let(value: Column, use) -> Column:
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, place: int, kind: SecretKind) -> Column:
    """Leftmost matches that do not overlap, with their places in characters; short ones left out.

    Matching gives no positions, so they follow from the lengths of the matches and of what lies between.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    between = F.transform(F.split(text, kind.pattern, -1), F.length)
    ends = F.aggregate(
        F.zip_with(between, matches, lambda gap, m: F.when(m.isNotNull(), gap + F.length(m))),
        F.array(F.lit(0)),
        lambda done, n: F.when(n.isNull(), done).otherwise(F.concat(done, F.array(F.element_at(done, -1) + n))),
    )

    def span(end: Column, m: Column, value: Column) -> Column:
        return F.struct(
            (end - F.length(m)).alias("start"), F.lit(place).alias("place"), F.lit(kind.name).alias("kind"), end.alias("end"),
            F.xxhash64(value).alias("value_hash"), (F.size(F.array_distinct(F.split(value, ""))) >= LEAST_VARIETY).alias("varied"),
        )

    def build(m: Column) -> Column:
        return _let(ends, lambda e: _let(values, lambda v: F.filter(
            F.transform(m, lambda x, i: F.when(F.length(F.get(v, i)) >= kind.least, span(F.get(e, i + 1), x, F.get(v, i)))), lambda s: s.isNotNull()
        )))

    return _let(matches, lambda m: F.when(F.size(m) > 0, build(m)).otherwise(F.array().cast(SPAN)))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with the column ``secrets``: spans of candidates by start and kind.

    A null text has none. A column of the same name is replaced.
    """
    text = F.col("text")
    found = F.when(text.rlike(ANY), F.sort_array(F.concat(*[_spans(text, n, kind).cast(SPAN) for n, kind in enumerate(KINDS)])))
    return docs.withColumn("secrets", F.coalesce(found, F.array().cast(SPAN)))


def count_owners(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners by ``value_hash``, from ``found(secrets, repository, owner)``.

    Rows are first reduced to distinct triples, so a value copied everywhere burdens no single task.
    """
    seen = found.select(F.explode("secrets.value_hash").alias("value_hash"), "repository", "owner").distinct()
    owners = seen.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("value_hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def judge_secrets(docs: DataFrame) -> DataFrame:
    """Candidates in ``docs(doc_id, text, repository, owner)`` with how widely each value is copied.

    Returns ``doc_id``, ``secrets`` (see :func:`find_secrets`), ``n_live`` (values that at most two owners
    have and that look random) and ``n_shared`` (values of more owners).
    """
    work_dir(docs.sparkSession)
    found = find_secrets(docs).select("doc_id", "secrets", "repository", "owner", F.monotonically_increasing_id().alias("row")).checkpoint()
    spans = found.select("row", F.explode("secrets").alias("span")).select("row", "span.value_hash", "span.varied")
    shared = F.col("owners") > MOST_OWNERS
    verdict = spans.join(count_owners(found), "value_hash").groupBy("row").agg(
        F.count_if(~shared & F.col("varied")).alias("n_live"), F.count_if(shared).alias("n_shared")
    )
    return found.join(verdict, "row", "left").select(
        "doc_id", "secrets", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_shared")]
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every row of ``documents``; a source is an owner, and its texts in one language a repository."""
    docs = read_table(spark, tables_dir, "documents")
    judged = judge_secrets(docs.select("doc_id", "text", F.col("source").alias("owner"), F.struct("source", "lang").alias("repository")))
    names = [kind.name for kind in KINDS if kind.base]

    def count(name: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter("secrets", lambda s: s["kind"].isin(names))
    return judged.select(
        "doc_id", *[count(name) for name in names], F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"), "n_live", "n_shared",
    )
