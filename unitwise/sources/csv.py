"""CSV sources and sinks: typed scans of registrar and course-site exports, and report files.

Reads never infer types (codes such as ``032`` must stay text): callers pass a schema, or take
every column as text. Writes put a header on every file and ``NA`` in missing cells.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from csv import reader
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a missing value in exports and reports.
MISSING_TEXT = "NA"
# Reports keep quotes, padding and line breaks as they are.
REPORT_OPTIONS = {
    "header": "true", "nullValue": MISSING_TEXT, "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """CSV with a declared schema: fields trimmed, blank and ``NA`` read as null, bad values null."""
    raw = (
        spark.read.option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("mode", "PERMISSIVE")
        .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        text = F.nullif(F.nullif(F.btrim(F.col(f.name)), F.lit("")), F.lit(MISSING_TEXT))
        cols.append((text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


def snake_case(name: str) -> str:
    """``Student ID`` -> ``student_id``; ``Q2.2_1`` -> ``q2_2_1``."""
    s = re.sub(r"[^0-9A-Za-z]+", "_", name.strip()).strip("_").lower()
    return s or "column"


# Text as it stands: quotes are doubled inside quoted values, which may hold line breaks.
EXACT_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n"}


def _exact(column: str) -> Column:
    """The text of a cell read with ``EXACT_OPTIONS``: Spark reads an empty cell as null; only ``NA`` is."""
    return F.nullif(F.coalesce(F.col(column), F.lit("")), F.lit(MISSING_TEXT))


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """Header names of the files under ``path``, and the files that have them in this order.

    The header is a file's first line. Finding it takes a pass over the lines; what comes back is one
    row for each distinct header.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    first = lines.where("file_block_start = 0").withColumn("_nth", F.monotonically_increasing_id())
    headers = first.groupBy("file_path").agg(F.min_by("value", "_nth").alias("header"))
    found = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header").collect()
    return [(next(reader([r.header.removeprefix("\ufeff").rstrip("\r")]), []), [unquote(f) for f in r.files]) for r in found]


def _read_text(spark: SparkSession, files: str | list[str], names: Sequence[str], folders: Sequence[str], **options: str) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType()) for n in (*names, *folders)])
    return spark.read.options(**EXACT_OPTIONS, **options).schema(schema).csv(files)


def read_csv_export(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None, folders: Sequence[str] = ()
) -> DataFrame:
    """Course-site exports, each with a header row of its own; every column as exact text.

    Columns are found by name in each file's own header, so files may order them differently and
    have further ones. ``columns`` maps the names to return to header names (a file without one of
    them gives nulls there); without it all columns come back, their names in snake case.
    ``folders`` names columns kept in folder names, as in ``export=MAE93/part-0.csv``.
    Case, white space, quotes and line breaks stay; ``NA`` is null and an empty cell is empty text.
    """
    out = None
    for header, files in _files_by_header(spark, path):
        cells = [f"_{i}" for i in range(len(header))]
        rows = _read_text(spark, files, cells, folders, header="true", **({"basePath": path} if folders else {}))
        if columns is None:
            picked = [_exact(c).alias(snake_case(h)) for c, h in zip(cells, header, strict=True)]
        else:
            at = {h.strip(): c for c, h in reversed(list(zip(cells, header, strict=True)))}
            picked = [(_exact(at[h]) if h in at else F.lit(None).cast("string")).alias(name) for name, h in columns.items()]
        part = rows.select(*folders, *picked)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        return spark.createDataFrame([], T.StructType([T.StructField(n, T.StringType()) for n in (*folders, *(columns or ()))]))
    return out


def read_csv_headerless(spark: SparkSession, path: str, names: Sequence[str], folders: Sequence[str] = ()) -> DataFrame:
    """Pasted lists with no header: every column as exact text under the given names.

    ``folders`` and the treatment of text are those of :func:`read_csv_export`.
    """
    return _read_text(spark, path, names, folders).select(*folders, *[_exact(n).alias(n) for n in names])


def read_csv_multiheader(
    spark: SparkSession, path: str, is_metadata: Column | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Survey exports whose header row is followed by metadata rows (question texts, import ids).

    Names come from each file's first row, in snake case. Metadata rows are told by their content, so
    it doesn't matter in which files they stand, or where: by ``is_metadata``, or else as rows with
    text in every column that ``schema`` declares as something else, none of which converts.

    With a ``schema``, its columns are returned with its types. Text then loses spaces and tabs at
    both ends, and is null if nothing or ``NA`` is left; so is a value that does not convert.
    """
    rows = read_csv_export(spark, path)
    if schema is None:
        return rows.where(~F.coalesce(is_metadata, F.lit(False)))
    typed, no_value = [], []
    for f in schema.fields:
        text = F.btrim(F.col(f.name), F.lit(" \t")) if f.name in rows.columns else F.lit(None).cast("string")
        text = F.nullif(F.nullif(text, F.lit("")), F.lit(MISSING_TEXT))
        if isinstance(f.dataType, T.StringType):
            typed.append(text.alias(f.name))
        else:
            typed.append(text.try_cast(f.dataType).alias(f.name))
            no_value.append(text.isNotNull() & text.try_cast(f.dataType).isNull())
    if is_metadata is None and no_value:
        is_metadata = reduce(lambda a, b: a & b, no_value)
    return (rows if is_metadata is None else rows.where(~F.coalesce(is_metadata, F.lit(False)))).select(*typed)


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None, one_file_per_part: bool = True
) -> None:
    """Write CSV with a header and ``NA`` for missing values.

    With ``partition_by`` each value gets its own folder; ``one_file_per_part`` routes each
    value's rows to one task so the folder holds one file (the values must be report-sized).
    """
    out = df
    if partition_by and one_file_per_part:
        out = out.repartition(*partition_by)
    writer = out.write.mode("errorifexists").options(**REPORT_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a report written by :func:`write_csv` with its schema (``NA`` is null)."""
    return spark.read.options(**REPORT_OPTIONS, multiLine=True).schema(schema).csv(path)
