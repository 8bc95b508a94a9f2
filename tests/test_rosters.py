"""Roster reconciliation on hand-built rosters; names, logins and codes are made up for the test."""

import pytest

from unitwise.plans.rosters import (
    gradebook_roster,
    missing_work_contacts,
    project_code_lines,
    project_directory,
    reconcile_name_lists,
    roster_exceptions,
    roster_reconciliation_rows,
    roster_with_projects,
    section_parts,
)

ROSTER = "sheet string, name string, email string, course_code string, login string, notes string"


@pytest.fixture()
def tables(spark):
    info = spark.createDataFrame(
        [("Rocket", "18006", None, "Orz, Mat"), ("Baja", "18006 ", "18007", "Ren, Yu"),
         ("Drone", None, "18009", None), ("Hydro", "18020", "18021", "Tes, Il")],
        "project string, upper_code string, lower_code string, advisors string",
    )
    roster = spark.createDataFrame([
        ("W21Current189", "Bo, Al", "al@x", "18006", "ABO1", None),
        ("W21Current189", "Bo, Al", "al@x", "18006", "abo1", None),      # listed twice
        ("W21Current189", "Cy Do", None, "18020", "cdo2", None),
        ("W21Current93", "Ed, Fu", None, "18007", "efu3", None),         # incomplete lower-division row
        ("W21Current93", "Gi, Ha", "gi@x", "18009", "gha4", None),       # code with an incomplete project
    ], ROSTER)
    grades = spark.createDataFrame([
        ("MAE189_and_MAE195", " Bo, Al", "abo1 ", "ENGRMAE 189 DIS A03 (18006)"),
        ("MAE189_and_MAE195", "Cy Do", "CDO2", "ENGRMAE 189 DIS A02"),
        ("MAE93_Projects", "Ed, Fu", "efu3", "ENGRMAE 93 LAB (18007)"),
        ("MAE93_Projects", "Zz, Top", "nobody", "ENGRMAE 93 (18015)"),
    ], "export string, student string, login string, section string")
    return info, roster, grades


def test_directory_drops_incomplete_and_trims(tables):
    info, _, _ = tables
    got = sorted(tuple(r) for r in project_directory(info).collect())
    assert got == [("189", "18006", "Baja", "Ren, Yu"), ("189", "18006", "Rocket", "Orz, Mat"),
                   ("189", "18020", "Hydro", "Tes, Il"), ("93", "18007", "Baja", "Ren, Yu"),
                   ("93", "18021", "Hydro", "Tes, Il")]


def test_roster_projects_fan_out_and_drop(tables):
    info, roster, _ = tables
    rows = roster_with_projects(roster, info).collect()
    assert len([r for r in rows if r["login"].upper() == "ABO1"]) == 4      # 2 rows x 2 projects on 18006
    assert not [r for r in rows if r["login"] == "efu3"]
    assert [r["project"] for r in rows if r["login"] == "gha4"] == [None]


def test_gradebook_matching_two_ways(tables):
    info, roster, grades = tables
    gr = gradebook_roster(grades, roster, info).collect()
    assert [r["project"] for r in gr if r["login"] == "ABO1"] == ["Rocket", "Rocket", "Baja", "Baja"]
    assert [r["project"] for r in gr][-2:] == [None, None]
    rec = roster_reconciliation_rows(grades, roster, info).collect()
    # First project in name order per code; every roster row kept.
    assert sorted(r["project"] or "" for r in rec if r["login"] == "ABO1") == ["Baja", "Baja"]
    assert [r["project"] for r in rec if r["login"] == "EFU3"] == ["Baja"]
    cy = [r for r in rec if r["login"] == "CDO2"][0]
    assert (cy["disc"], cy["section_code"], cy["class"]) == ("A02", None, "189")


def test_exceptions_and_contacts(spark, tables):
    info, roster, grades = tables
    ex = sorted(tuple(r) for r in roster_exceptions(grades, roster, info).collect())
    assert ex == [("duplicate_name", "MAE189", "Bo, Al", 2), ("no_project", "MAE93", "ED, FU", 1),
                  ("no_project", "MAE93", "ZZ, TOP", 1)]
    pasted = spark.createDataFrame([
        ("missing_work", 1, "Zz, Top\tRemove Zz, Top from missing list"), ("missing_work", 2, "Nobody, Here"),
        ("project_codes", 3, "Baja Studio 13 \t \t Course Code 18025"), ("project_codes", 4, "Drone 5 (code pending)"),
        ("project_codes", 5, "Solar\u00a0Car\u00a0\u00a0\u00a0\u00a0\u00a0Course\u00a0Code\u00a018026"),
    ], "list string, line_no int, line string")
    contacts = sorted(tuple(r) for r in missing_work_contacts(pasted, grades, roster, info).collect())
    assert contacts == [(1, "ZZ, TOP", "NOBODY", None, None, "NOBODY@SCHOOL.EXAMPLE"), (2, "NOBODY, HERE", None, None, None, None)]
    codes = [tuple(r) for r in project_code_lines(pasted).collect()]
    assert codes == [(3, "Baja Studio 13", "18025"), (5, "Solar Car", "18026")]


def test_name_lists_and_sections(spark, tables):
    _, roster, grades = tables
    names = {r["name"]: (r["n_a"], r["n_b"], r["singleton"]) for r in reconcile_name_lists(roster, grades).collect()}
    assert names["BO, AL"] == (2, 1, False) and names["ZZ, TOP"] == (0, 1, True) and names["GI, HA"] == (1, 0, True)
    parts = {r["section"]: (r["disc"], r["code"]) for r in section_parts(grades).collect()}
    assert parts["ENGRMAE 189 DIS A03 (18006)"] == ("A03", "18006")
    assert parts["ENGRMAE 93 LAB (18007)"] == (None, "18007")
