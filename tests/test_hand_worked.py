"""Transcript and chart reports on a few rows, with expected values written by hand; all rows are made up."""

import pytest

from tests.transcripts import transcript
from unitwise.operators.series import corrections_frame
from unitwise.plans.cohorts import project_enrollments
from unitwise.plans.credits import (
    avg_units_by_grad_year,
    cohort_comparison,
    cohort_degree_terms,
    headcount_by_grad_year,
    share_overall_mean,
    student_credit_profile,
    student_elective_units,
    student_project_units,
    unit_outlier_trim,
)
from unitwise.plans.distributions import student_course_units, unit_crosstab_percent
from unitwise.plans.enrollment import category_order, enrollment_series, signed_counts, stacked_offsets, units_by_period
from unitwise.plans.exams import describe_scores
from unitwise.plans.rosters import project_enrollment_counts


def _rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def rows(spark):
    gate, math = {"course": "ENGRMAE 151"}, {"course": "MATH 112A"}
    return transcript(spark, [
        {"id": 1, **gate}, {"id": 1, "sex": "F", "pascd": "2"}, {"id": 1, "sex": "M", "pascd": None}, {"id": 1, **math, "units": 12.0},
        {"id": 2, **gate, "degterm": 202014}, {"id": 2, "sex": "F", "pascd": "2", "degterm": 202014, "units": 2.0, "term": 201892}, {"id": 2, **math, "units": 10.5, "degterm": 202014},
        {"id": 3, "majcd": "032", "sex": None, "pascd": "3"}, {"id": 3, "majcd": "032", "course": "ENGRMAE 93"}, {"id": 4, "majcd": "06G", "course": "ENGRMAE 93", "units": None},
        {"id": 5, "course": "ENGRMAE 158", "degmajor": "279"}, {"id": 5, "majcd": None, "course": "ENGRMAE 195", "coursecode": 18500, "units": 3.0},
        {"id": 5, "course": "ENGRMAE 195", "coursecode": 1},
    ])


def test_credit_reports(rows):
    profile = student_credit_profile(rows)
    projects, electives = student_project_units(profile), student_elective_units(profile)
    assert {(r.id, r.adjusted) for r in electives.collect()} == {(1, 9.0), (2, 1.5)}
    assert _rows(unit_outlier_trim(electives)) == {(1, 9.0)}
    assert _rows(unit_outlier_trim(electives, low=10)) == set()
    assert _rows(avg_units_by_grad_year(projects, electives)) == {
        ("project", "AY18-19", 1, 8.0), ("project", "AY19-20", 1, 2.0), ("elective", "AY18-19", 1, 9.0), ("elective", "AY19-20", 1, 1.5),
    }
    assert _rows(headcount_by_grad_year(cohort_degree_terms(rows))) == {("AY18-19", 1, "AY18-19 (1 students)"), ("AY19-20", 1, "AY19-20 (1 students)")}
    assert _rows(cohort_comparison(rows)) == {("AY17-18", 8.0, 3.0), ("AY18-19", 2.0, None)}


def test_overall_mean_weighs_students_and_not_years(spark):
    shares = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("b", 60.0)], "grad_ay string, share double")
    assert _rows(share_overall_mean(shares)) == {("a", 2, 15.0, 30.0), ("b", 1, 60.0, 30.0), ("all", 3, 30.0, 30.0)}


def test_enrollment_reports(spark, rows):
    assert _rows(units_by_period(rows, "ay")) == {("AY17-18", 4, 3, 15.0), ("AY18-19", 1, 1, 2.0)}
    narrow = {(r.id, r.course, r.is_narrow) for r in project_enrollments(rows).collect()}
    assert narrow == {(1, "ENGRMAE189", True), (2, "ENGRMAE189", True), (3, "ENGRMAE189", True), (5, "ENGRMAE195", False)}
    by_hand = corrections_frame(spark, [("ud", 201814, 9), ("ld", 202103, 7)])
    assert _rows(enrollment_series(rows, by_hand)) == {
        ("ud", 201803, 4, "data"), ("ud", 201814, 9, "manual"), ("ud", 201892, 1, "data"),
        ("ld", 201803, 2, "data"), ("ld", 201814, 0, "zero"), ("ld", 201892, 0, "zero"), ("ld", 202103, 7, "manual"),
    }


def test_chart_tables(rows):
    assert _rows(category_order(rows)) == {("06G", 0, 1, 1), ("032", 1, 1, 2), ("277", 3, 0, 3)}
    assert _rows(stacked_offsets(rows)) == {
        ("AY17-18", "2", 1, 0, 1, 0.5), ("AY17-18", "3", 1, 1, 2, 1.5), ("AY17-18", "NA", 1, 2, 3, 2.5), ("AY18-19", "2", 1, 0, 1, 0.5),
    }
    assert _rows(signed_counts(rows)) == {("AY17-18", "F", 1, -1), ("AY17-18", "M", 1, 1), ("AY18-19", "F", 1, -1)}
    assert _rows(unit_crosstab_percent(student_course_units(rows))) == {
        ("2", True, 2, 100.0), ("2", False, 0, 0.0), ("3", True, 0, 0.0), ("3", False, 1, 100.0),
    }


def test_exam_statistics(spark):
    scores = spark.createDataFrame([("e", 2.0, 5.0), ("e", 4.0, None), ("e", 9.0, None)], "exam string, midterm double, final_score double")
    got = {r.measure: r for r in describe_scores(scores, t_critical=2.0).collect()}
    midterm = got["midterm"]
    assert (midterm.n, midterm.median, midterm.mean, midterm.variance) == (3, 4.0, 5.0, 13.0)
    assert (midterm.sd, midterm.se, midterm.ci95, midterm.cv) == pytest.approx((3.605551, 2.081666, 4.163332, 0.721110), abs=1e-6)
    assert (got["final_score"].n, got["final_score"].sd, got["final_score"].se) == (1, None, None)


def test_headcount_per_project(spark):
    info = spark.createDataFrame([("Rover", "1", None, "Lee, Ann")], "project string, upper_code string, lower_code string, advisors string")
    roster = [("1", "x1"), ("1", "X1"), ("1", "x2"), (None, "x3")]
    roster = spark.createDataFrame([("W21Current189", "n", "mail", code, login, None) for code, login in roster], "sheet string, name string, email string, course_code string, login string, notes string")
    assert [tuple(r) for r in project_enrollment_counts(roster, info).collect()] == [("MAE189", "Rover", 3, 2), ("MAE189", None, 1, 1)]
