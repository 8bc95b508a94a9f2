"""A registrar extract that can be given to others: pseudonyms for ids, and no rare background."""

from __future__ import annotations

import hashlib
import hmac
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.operators.joins import join_nullsafe
from unitwise.session import child_dir, new_run_dir
from unitwise.sources.tables import checked_broadcast, publish_table, read_table

BACKGROUND = ("sex", "ethnic_intl", "firstgeneration", "lowincome")
LEFT_OUT = ("row_no", "pulled_at")
LEAST_STUDENTS = 10
SECRET_SETTING = "unitwise.pseudonym.secret"
ROUNDS = 8


def with_pseudonym(df: DataFrame, column: str, secret: str) -> DataFrame:
    """``df`` with 64-bit numbers in ``column`` that only the holder of ``secret`` can lead back.

    A Feistel network: each round mixes one half of the bits into the other by a keyed hash, which can
    be undone round by round. So different numbers stay different, and no table of pseudonyms is kept.
    The keys stand in the query's plan: treat its logs like the secret. Null stays null.
    """
    # Each round is a projection of its own: one expression would repeat all rounds before it.
    a, b = "_high_bits", "_low_bits"
    mixed = df.withColumns({a: F.shiftrightunsigned(column, 32), b: F.col(column).bitwiseAND(F.lit(0xFFFFFFFF))})
    for i in range(ROUNDS):
        key = hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest()[:32]
        digest = F.sha2(F.concat(F.lit(key), F.col(b).cast("string")), 256)
        mixed = mixed.withColumns({a: F.col(b), b: F.col(a).bitwiseXOR(F.shiftrightunsigned(F.xxhash64(digest), 32))})
    return mixed.withColumn(column, F.shiftleft(a, 32).bitwiseOR(F.col(b))).drop(a, b)


def shareable_extract(extract: DataFrame, secret: str, least_students: int = LEAST_STUDENTS, out_dir: str | None = None) -> DataFrame:
    """Every row of ``extract``, as read, with pseudonyms for ``id``; written as CSV with a header when asked.

    A background that fewer than ``least_students`` students have on any row is nulled as a whole. Values are
    compared exactly, nulls equal to nulls. Line numbers and pull times are left out.
    """
    students = extract.where("id is not null").select("id", *BACKGROUND).distinct()
    common = students.groupBy(*BACKGROUND).agg(F.count(F.lit(1)).alias("_students")).where(F.col("_students") >= least_students)
    rows = join_nullsafe(extract.drop(*LEFT_OUT), checked_broadcast(common), BACKGROUND, "left")
    shown = {c: F.when(F.col("_students").isNotNull(), F.col(c)) for c in BACKGROUND}
    columns = [c for c in extract.columns if c not in LEFT_OUT]
    out = with_pseudonym(rows.withColumns(shown).select(*columns), "id", secret)
    return publish_table(out, child_dir(out_dir, "extract"), fmt="csv", header="true")


def run_shareable_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secret is the session's ``unitwise.pseudonym.secret``; without it, a new one that nobody keeps."""
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return shareable_extract(read_table(spark, tables_dir, "transcript"), secret, out_dir=new_run_dir(spark, "shareable_extract"))
