"""Files as course sites and survey tools write them; all texts are made up for the test."""

from unitwise.plans.rosters import gradebook_exports, pasted_lists
from unitwise.plans.survey import survey_exports
from unitwise.sources.csv import read_csv_export


def _write(root, files):
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def test_columns_are_found_by_each_files_header(spark, tmp_path):
    _write(tmp_path, {
        "export=MAE 189/a b.csv": 'Student,SIS Login ID,Section\n"Doe, Ann ",ado1,"A03\n(18046)"\nNA,,"NA"\n',
        "export=MAE 189/b.csv": 'Section,Points,Student,SIS Login ID\nA01,7,Bo,"b""o\r\n2"\n',
        "export=93/c.csv": '﻿"SIS Login ID",Student\nÉva,  Cy\t\n',
        "export=93/empty.csv": "",
        "export=93/header only.csv": "Student,SIS Login ID,Section\n",
    })
    got = {tuple(r) for r in gradebook_exports(spark, str(tmp_path)).collect()}
    assert got == {
        ("MAE 189", "Doe, Ann ", "ado1", "A03\n(18046)"), ("MAE 189", None, "", None),
        ("MAE 189", "Bo", 'b"o\r\n2', "A01"), ("93", "  Cy\t", "Éva", None),
    }


def test_all_columns_of_several_exports(spark, tmp_path):
    _write(tmp_path, {"a.csv": "Q1.1,Name\n1,x\n", "b.csv": "Name,Extra Points\ny,2\n"})
    rows = read_csv_export(spark, str(tmp_path))
    assert {(r.q1_1, r.name, r.extra_points) for r in rows.collect()} == {("1", "x", None), (None, "y", "2")}


def test_lists_without_header_keep_their_first_line_and_exact_text(spark, tmp_path):
    _write(tmp_path, {
        "list=missing_work/a.csv": '1,"Doe, Ann\tRemove"\n2,""\n3,NA\n4,\n',
        "list=codes/b.csv": '1,"two\nlines, ""quoted"""\n2,  padded \n',
    })
    got = {tuple(r) for r in pasted_lists(spark, str(tmp_path)).collect()}
    assert got == {
        ("missing_work", 1, "Doe, Ann\tRemove"), ("missing_work", 2, ""), ("missing_work", 3, None), ("missing_work", 4, ""),
        ("codes", 1, 'two\nlines, "quoted"'), ("codes", 2, "  padded "),
    }


def test_survey_metadata_rows_are_dropped_wherever_they_stand(spark, tmp_path):
    answers = [f"q2_{w}_{a}" for w in range(2, 7) for a in range(1, 4)]
    names = ["response_id", "rank", "hire_quarter", "hire_year", *answers]
    texts = ["Response", "Your rank", "Quarter", "Year", *['"How much,\nin percent?"'] * 15]
    ids = ['"{""ImportId"":""x""}"'] * 19

    def line(*cells):
        return ",".join(cells) + "\n"

    first = line("R1", "Associate ", "Fall", "2009", "40", "", "NA", *["12.5"] * 12)
    second = line("R2", "\t", "NA", "", *["oops"], *[""] * 14)
    _write(tmp_path, {
        "a.csv": line(*names) + line(*texts) + line(*ids) + first,
        "b.csv": line(*reversed(names)) + line(*reversed(first.strip("\n").split(","))),
        "c.csv": line(*names) + second + line(*ids),
    })
    rows = survey_exports(spark, str(tmp_path))
    assert dict(rows.dtypes)["hire_year"] == "int" and dict(rows.dtypes)["q2_6_3"] == "double"
    r1 = ("R1", "Associate", "Fall", 2009, 40.0, None, None, *[12.5] * 12)
    assert sorted(tuple(r) for r in rows.collect()) == [r1, r1, ("R2", None, None, None, *[None] * 15)]
