"""Bulk ingestion of spreadsheet workbooks (.xlsx) into one row per sheet row.

Files are listed and read by Spark's ``binaryFile`` source, so a folder of many thousands of
workbooks is spread over the executors; each task decodes its own files with ``zipfile`` and
``xml.etree`` inside ``mapInPandas``. A workbook is small (one file is never split), and
every file yields its rows independently, so nothing passes through the Spark driver.

Output: ``path`` (the file's URI), ``file`` (path below the scanned root), ``sheet``,
``row_no`` (1-based, as in the workbook), ``cells`` (text of every column up to the sheet's
width, null for an empty cell) and ``error`` (null, or why the file could not be read; such
a file gives one row with null sheet, row and cells).
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from urllib.parse import urlparse
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# XML namespaces of the Office Open XML spreadsheet format.
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

WORKBOOK_ROWS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters: A is 0, Z 25, AA 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _text(node: ElementTree.Element | None) -> str:
    """All text of ``t`` elements below a node (plain or rich text runs)."""
    if node is None:
        return ""
    return "".join(t.text or "" for t in node.iter(_q("t")))


def _number_text(v: str) -> str:
    """A stored number as text: whole numbers without a decimal point, others as stored."""
    try:
        f = float(v)
    except ValueError:
        return v
    return str(int(f)) if f.is_integer() and abs(f) < 1e15 else v


def _cell_value(c: ElementTree.Element, shared: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        return _text(c.find(_q("is")))
    v = c.find(_q("v"))
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    if kind in ("str", "e"):
        return v.text
    return _number_text(v.text)


def _sheet_targets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part name) of every sheet, in workbook order."""
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    by_id = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
    out = []
    for s in book.iter(_q("sheet")):
        target = by_id[s.get(f"{{{DOC_REL_NS}}}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), part))
    return out


def _sheet_rows(xml: bytes, shared: list[str]) -> list[tuple[int, list[str | None]]]:
    root = ElementTree.fromstring(xml)
    width = 0
    dim = root.find(_q("dimension"))
    if dim is not None and ":" in dim.get("ref", ""):
        m = _REF.match(dim.get("ref").split(":")[1])
        if m:
            width = column_index(m.group(1)) + 1
    rows: list[tuple[int, dict[int, str | None]]] = []
    next_row = 1
    for r in root.iter(_q("row")):
        row_no = int(r.get("r", next_row))
        next_row = row_no + 1
        values: dict[int, str | None] = {}
        next_col = 0
        for c in r.iter(_q("c")):
            m = _REF.match(c.get("r", ""))
            col = column_index(m.group(1)) if m else next_col
            next_col = col + 1
            values[col] = _cell_value(c, shared)
            width = max(width, col + 1)
        rows.append((row_no, values))
    return [(row_no, [values.get(i) for i in range(width)]) for row_no, values in rows]


def parse_workbook(content: bytes) -> list[tuple[str, int, list[str | None]]]:
    """Every row of every sheet of one .xlsx file as (sheet, row_no, cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(_q("si"))]
        out = []
        for name, part in _sheet_targets(z):
            out.extend((name, row_no, cells) for row_no, cells in _sheet_rows(z.read(part), shared))
        return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = parse_workbook(bytes(content))
            except (zipfile.BadZipFile, KeyError, ValueError, IndexError, ElementTree.ParseError) as exc:
                yield pd.DataFrame({
                    "path": [path], "sheet": [None], "row_no": [None], "cells": [None],
                    "error": [f"{type(exc).__name__}: {exc}"],
                })
                continue
            yield pd.DataFrame({
                "path": [path] * len(rows),
                "sheet": [r[0] for r in rows],
                "row_no": pd.array([r[1] for r in rows], dtype="Int32"),
                "cells": [r[2] for r in rows],
                "error": [None] * len(rows),
            })


def read_workbooks(spark: SparkSession, root: str, pattern: str = "*.xlsx") -> DataFrame:
    """All rows of all sheets of the workbooks below ``root`` (searched recursively)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content")
    )
    rows = files.mapInPandas(_decode_batches, WORKBOOK_ROWS)
    base = urlparse(root).path.rstrip("/") + "/"
    rel = F.substring(F.col("path"), F.instr(F.col("path"), F.lit(base)) + len(base), 1 << 20)
    return rows.withColumn("file", rel).select("path", "file", "sheet", "row_no", "cells", "error")


def sheet_table(rows: DataFrame, sheet: str, header_row: int, footer_rows: int = 0) -> DataFrame:
    """Body rows of one sheet: below ``header_row`` and above the last ``footer_rows`` rows of each file."""
    one = rows.where(F.col("sheet") == sheet).withColumn(
        "_last", F.max("row_no").over(Window.partitionBy("path", "sheet"))
    )
    body = (F.col("row_no") > header_row) & (F.col("row_no") <= F.col("_last") - footer_rows)
    return one.where(body).drop("_last")
