"""The workbook reader on hand-written .xlsx files: every cell type, gaps, several sheets, a broken file."""

import os
import zipfile

from unitwise.sources.workbooks import column_index, parse_workbook, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(path, sheets, shared):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", (
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
            + "</sheets></workbook>"
        ))
        z.writestr("xl/_rels/workbook.xml.rels", (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/s{i + 1}.xml"/>'
                      for i in range(len(sheets)))
            + "</Relationships>"
        ))
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(shared) + "</sst>")
        for i, (_, body) in enumerate(sheets):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{MAIN}">{body}</worksheet>')


SHEET_A = (
    '<dimension ref="A1:D3"/><sheetData>'
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
    '<row r="3"><c r="A3"><v>4</v></c><c r="B3"><v>2.5</v></c><c r="C3" t="b"><v>1</v></c>'
    '<c r="D3" t="inlineStr"><is><t>inline</t></is></c></row>'
    "</sheetData>"
)
SHEET_B = '<sheetData><row r="2"><c r="B2" t="str"><v>formula text</v></c></row></sheetData>'
SHARED = ["<si><t>Code</t></si>", "<si><r><t>Rich </t></r><r><t>text</t></r></si>"]


def test_parse_cell_types_and_gaps(tmp_path):
    p = tmp_path / "book.xlsx"
    _xlsx(p, [("Majors", SHEET_A), ("Notes", SHEET_B)], SHARED)
    rows = parse_workbook(p.read_bytes())
    assert rows == [
        ("Majors", 1, ["Code", None, "Rich text", None]),
        ("Majors", 3, ["4", "2.5", "TRUE", "inline"]),
        ("Notes", 2, [None, "formula text"]),
    ]


def test_column_letters():
    assert [column_index(x) for x in ("A", "M", "Z", "AA", "AZ", "BA")] == [0, 12, 25, 26, 51, 52]


def test_read_folder_with_broken_file(spark, tmp_path):
    root = tmp_path / "forms"
    os.makedirs(root / "team1")
    _xlsx(root / "team1" / "a.xlsx", [("Majors", SHEET_A)], SHARED)
    (root / "team1" / "broken.xlsx").write_bytes(b"not a zip file")
    (root / "team1" / "skip.txt").write_text("ignored")
    df = read_workbooks(spark, str(root))
    got = sorted((r["file"], r["sheet"], r["row_no"], r["error"] is None) for r in df.collect())
    assert got == [
        ("team1/a.xlsx", "Majors", 1, True),
        ("team1/a.xlsx", "Majors", 3, True),
        ("team1/broken.xlsx", None, None, False),
    ]
