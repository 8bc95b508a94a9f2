"""Project share of electives on a hand-built transcript; student records are made up for the test."""

from pyspark.sql import Row

from unitwise.plans.cohorts import gateway_cohort
from unitwise.plans.credits import (
    elective_to_project_ratio,
    project_share_of_electives,
    student_credit_profile,
    student_elective_units,
    student_project_units,
)
from unitwise.plans.transcripts import clean_transcript, with_course
from unitwise.sources.tables import SCHEMAS


def _transcript(spark, rows):
    cols = SCHEMAS["transcript"].fieldNames()
    out = []
    for i, (sid, dept, num, units, degterm, pascd, section) in enumerate(rows):
        r = dict.fromkeys(cols)
        r.update(row_no=i + 1, id=sid, deptname=dept, coursenumber=num, units=units, degterm=degterm,
                 pascd=pascd, coursecode=section, degmajor="277 ", majcd=" 277", term=201803, grade="A",
                 ethnic_intl="x", firstregtermcd=201592)
        out.append(Row(**r))
    return with_course(clean_transcript(spark.createDataFrame(out, SCHEMAS["transcript"])))


def _student(sid, degterm=201914, pascd="2", te_extra=(), proj=(4.0, 4.0, 1.0)):
    rows = [(sid, "ENGRMAE", "151", 4.0, degterm, pascd, 10000)]
    rows += [(sid, "ENGRMAE", "189", u, degterm, pascd, 18000) for u in proj]
    rows += [(sid, d, n, u, degterm, pascd, 10001) for d, n, u in te_extra]
    return rows


TE_A = [("ENGRCEE", "160", 4.0), ("ENGRMAE", "155", 4.0), ("MATH", "112A", 4.0), ("PHYSICS", "106", 4.0),
        ("STATS", "67", 4.0), ("ENGRMAE", "108", 2.0)]


def test_share_examples(spark):
    rows = []
    rows += _student(1, te_extra=TE_A)                                     # te 31, proj 9 -> 30.0
    rows += _student(2, te_extra=TE_A[:5])                                 # te 29, proj 9 -> 33.33...
    rows += _student(3, te_extra=TE_A[:4])                                 # te 25: adjusted 14, not eligible
    rows += _student(4, pascd=None, te_extra=TE_A)                         # no pascd: no row
    rows += _student(5, degterm=202092, te_extra=TE_A)                     # outside the cohort window
    rows += _student(6, te_extra=TE_A + [("ENGRMAE", "199", None)])        # a null unit: te is null
    rows += _student(7, te_extra=TE_A, proj=(2.0,))                        # proj 2: not eligible
    rows += [(8, "ENGRMAE", "195", 4.0, 201914, "3", 18500)] + _student(8, pascd="3", te_extra=TE_A)
    t = _transcript(spark, rows)
    profile = student_credit_profile(t)
    got = {r["id"]: r for r in project_share_of_electives(profile).collect()}
    assert sorted(got) == [1, 2, 8]
    assert got[1]["share"] == 30.0 and got[1]["grad_ay"] == "AY18-19" and got[1]["te_units"] == 31.0
    assert abs(got[2]["share"] - 100 * 6 / 18) < 1e-12
    # Section 18500 of ENGRMAE195 is project work: proj 13, te 35.
    assert (got[8]["proj_units"], got[8]["te_units"]) == (13.0, 35.0)
    assert abs(got[8]["share"] - 100 * 10 / 24) < 1e-12
    te = {r["id"]: r["units"] for r in student_elective_units(profile).collect()}
    assert te[6] is None and te[3] == 25.0
    proj = {r["id"]: r["project_te_units"] for r in student_project_units(profile).collect()}
    assert proj[7] == -1.0
    ratio = {r["id"]: r["ratio"] for r in elective_to_project_ratio(profile).collect()}
    assert ratio[1] == 20.0 / 6.0


def test_gateway_cohort_keeps_whole_transcripts(spark):
    rows = _student(1, te_extra=TE_A) + [(1, "ENGRMAE", "189", 4.0, None, "2", 18000)] + _student(5, degterm=202092)
    t = _transcript(spark, rows)
    got = gateway_cohort(t)
    assert got.count() == len(_student(1, te_extra=TE_A)) + 1
    assert {r["id"] for r in got.select("id").collect()} == {1}


def test_population_rows_by_title_and_window(spark):
    from pyspark.sql import functions as F

    from unitwise.plans.cohorts import population_rows

    rows = _student(1, te_extra=TE_A) + _student(5, degterm=202092) + [(9, "ENGRMAE", "189", 4.0, 201914, "2", 18000)]
    t = _transcript(spark, rows).withColumn(
        "degmajcd", F.when(F.col("id") == 9, F.lit(None)).otherwise(F.lit("Mechanical Engineering"))
    )
    mech = population_rows(t, courses=("ENGRMAE189",), excluded_majors=None, title_pattern="aero|mech")
    assert sorted({r["id"] for r in mech.collect()}) == [1, 5]
    window = population_rows(t, courses=("ENGRMAE189",), excluded_majors=None, degterm_window=(201414, 202076))
    assert sorted({r["id"] for r in window.collect()}) == [1, 9]
    assert population_rows(t).count() == 0          # every row here is a department major


def test_project_load_and_elective_mix(spark):
    from unitwise.plans.credits import elective_mix_by_department, project_load_by_term

    rows = _student(1, te_extra=TE_A) + _student(5, degterm=202092, te_extra=TE_A)
    t = _transcript(spark, rows)
    load = project_load_by_term(t).collect()
    # Every made-up row is in term 201803; only student 1 is in the cohort.
    assert [(r["term"], r["project_units"], r["elective_units"], r["project_students"], r["elective_students"])
            for r in load] == [(201803, 9.0, 31.0, 1, 1)]
    mix = {r["deptname"]: (r["inside"], r["units"], r["grad_ay"]) for r in elective_mix_by_department(t).collect()}
    assert mix["ENGRMAE"] == (True, 15.0, "AY18-19")          # 189 (9 units), 155 (4) and 108 (2)
    assert mix["ENGRCEE"] == (False, 4.0, "AY18-19") and mix["PHYSICS"][0] is False
    assert sum(v[1] for v in mix.values()) == 31.0
