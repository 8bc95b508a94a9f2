"""Planning reports, with expected values written by hand; all people and rows are made up for the test."""

from tests.transcripts import transcript
from unitwise.plans.credits import student_credit_profile
from unitwise.plans.planning import grade_points_by_cohort_year, project_cap_impact, yearly_project_comparison
from unitwise.plans.rosters import advisor_load

GATE = {"course": "ENGRMAE 151", "grade": "F"}


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_grade_points_fall_in_the_year_of_the_earliest_degree_term(spark):
    rows = transcript(spark, [
        {"id": 1, **GATE}, {"id": 1, "grade": "A"}, {"id": 1, "grade": "XX", "degterm": 201814}, {"id": 1, "grade": "W", "course": "MATH 112A"},
        {"id": 2, **GATE, "degterm": 201803}, {"id": 2, "grade": " ", "course": "MATH 112A"}, {"id": 3, "grade": "A"},
    ])
    assert _rows(grade_points_by_cohort_year(rows)) == {
        ("project", "AY17-18", 2, 1, 4.0), ("elective", "AY17-18", 4, 2, 2.0),
    }


def test_years_without_mechanical_students_do_not_appear(spark):
    me, ae = {"course": "ENGRMAE 150", "units": 1.0}, {"course": "ENGRMAE 150", "degmajor": "279", "units": 1.0}
    rows = transcript(spark, [
        {"id": 1, **me}, {"id": 1, "term": 201803}, {"id": 1, "term": 201803, "units": None}, {"id": 2, **ae}, {"id": 2, "term": 201814, "units": 2.0},
        {"id": 3, "term": 201825, "units": 1.0}, {"id": 2, "term": 201903}, {"id": 1, "term": 201992}, {"id": 1, "course": "ENGRMAE 93"},
    ])
    assert _rows(yearly_project_comparison(rows)) == {("ud", "AY17-18", 4.0, 2, 2.0, 1, 7.0, 4), ("ud", "AY19-20", 4.0, 1, None, None, 4.0, 1)}


def test_cap_takes_what_lies_beyond_it(spark):
    rows = transcript(spark, [
        {"id": 1, **GATE}, {"id": 1, "units": 12.0}, {"id": 1, "course": "MATH 112A", "units": 19.0},
        {"id": 2, **GATE}, {"id": 2, "course": "MATH 112A", "units": 27.0}, {"id": 3, **GATE}, {"id": 3, "units": None},
    ])
    got = {r[1]: tuple(r)[2:] for r in project_cap_impact(student_credit_profile(rows), caps=(0, 4, 9)).collect()}
    assert got == {0: (2, 1, 9.0, 2, 1), 4: (2, 1, 5.0, 2, 1), 9: (2, 0, 0.0, 2, 2)}


def test_shared_projects_are_divided_among_advisors(spark):
    info = spark.createDataFrame(
        [("Rover", "1", "2", "Lee, Ann; Cho, Bo ;"), ("Arm", "3", None, "Lee, Ann; Lee, Ann"), ("Idle", "4", None, "Cho, Bo"), ("None", "5", None, " ; ")],
        "project string, upper_code string, lower_code string, advisors string",
    )
    roster = [("W21Current189", "a", "x1", "1"), ("W21Current189", "a", "X1 ", "1"), ("W21Current189", "b", "x2", "1"), ("W21Current189", "a", "x1", "3"), ("W21Current189", "c", "x3", "5")]
    roster = spark.createDataFrame([(s, n, "mail", code, login, None) for s, n, login, code in roster], "sheet string, name string, email string, course_code string, login string, notes string")
    assert _rows(advisor_load(roster, info)) == {
        ("MAE189", "Lee, Ann", 2, 2, 2.0), ("MAE189", "Cho, Bo", 2, 2, 1.0), ("MAE93", "Lee, Ann", 1, 0, 0.0), ("MAE93", "Cho, Bo", 1, 0, 0.0),
    }
