"""Reports on projects, levels and credit, with expected values written by hand; all rows are made up."""

from tests.transcripts import transcript
from unitwise.plans.credits import elective_credit_audit
from unitwise.plans.distributions import unit_distribution_by_level
from unitwise.plans.enrollment import project_continuation, yearly_enrollments


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_units_are_summed_per_student_and_level(spark):
    levels = spark.createDataFrame([("MATH2A", "lower"), ("ENGRMAE189", "upper"), ("ENGRMAE200", None)], "course string, level string")
    rows = transcript(spark, [
        {"id": 1, "course": "MATH 2A", "pascd": " "}, {"id": 1, "course": "MATH 2A", "pascd": "2"},
        {"id": 1, "pascd": "3", "units": None}, {"id": 2, "pascd": "3", "units": None}, {"id": 3, "pascd": "3", "units": 1.5},
        {"id": 3, "course": "ENGRMAE 200", "pascd": "6"}, {"id": 3, "course": "ART 1", "pascd": "2"},
    ])
    assert _rows(unit_distribution_by_level(rows, levels)) == {("lower", None, 8.0, 1), ("upper", "3", 0.0, 2), ("upper", "3", 1.5, 1), (None, "6", 8.0, 1)}


def test_hand_counts_replace_years_and_add_missing_ones(spark):
    rows = transcript(spark, [
        {"id": 1, "term": 201992}, {"id": 1, "term": 202025}, {"id": 2, "term": 202092}, {"id": 2, "term": 202155},
        {"id": 3, "term": 202003, "course": "ENGRMAE 93"}, {"id": 3, "course": "ENGRMAE 195"},
    ])
    by_hand = [("ud", "AY20-21", 0), ("ld", "AY18-19", 7)]
    assert _rows(yearly_enrollments(rows, by_hand)) == {
        ("ud", "AY19-20", 2, 2, "data"), ("ud", "AY20-21", 1, 0, "manual"), ("ud", None, 1, 1, "data"),
        ("ld", "AY19-20", 1, 1, "data"), ("ld", "AY18-19", 0, 7, "manual"),
    }
    assert ("ud", "AY20-21", 1, 1, "data") in _rows(yearly_enrollments(rows, []))


def test_only_terms_after_the_first_project_count_as_continued(spark):
    start = {"course": "ENGRMAE 93", "term": 201892}
    rows = transcript(spark, [
        {"id": 1, **start}, {"id": 1, "term": 201903, "units": 3.0}, {"id": 1, "term": 202003, "units": None}, {"id": 1, "term": 202003, "units": 2.0},
        {"id": 2, **start}, {"id": 2, "term": 201892}, {"id": 2, "term": 201803},
        {"id": 3, **start}, {"id": 3, "course": "ENGRMAE 93", "term": 201914}, {"id": 3, "term": 201903, "units": None},
        {"id": 4, "course": "ENGRMAE 93", "term": 201992}, {"id": 5, "term": 201992}, {"id": 6, "course": "ENGRMAE 93", "term": 201955},
    ])
    got = {r.c_ay: (r.students, r.continued, round(r.share, 6), r.mean_units) for r in project_continuation(rows).collect()}
    assert got == {"AY18-19": (3, 2, 66.666667, 2.5), "AY19-20": (1, 0, 0.0, None), None: (1, 0, 0.0, None)}


def test_credit_by_requirements_and_by_the_flat_allowance(spark):
    def student(number, *courses):
        return [{"id": number, "course": "ENGRMAE 151"}] + [{"id": number, "course": c, "units": u} for c, u in courses]

    rows = transcript(spark, [
        *student(1, ("ENGRMAE 155", 4.0), ("ENGRMAE 156", 4.0)),
        *student(2, ("ENGR 7A", 2.0), ("ENGRMAE 189", 2.0), ("ENGRMAE 115", 4.0), ("ENGRMAE 115", 4.0)),
        *student(3, ("ENGR 7A", 2.0), ("ENGR 7B", 2.0), ("ENGRMAE 188", 4.0)),
        *student(4, ("ENGRMAE 155", 4.0), ("MATH 112A", None)), *student(5),
        {"id": 6, "course": "ENGRMAE 155"},
    ])
    assert _rows(elective_credit_audit(rows)) == {
        (1, 8.0, 4.0, 0.0, 4.0, -3.0), (2, 12.0, 6.0, 2.0, 4.0, 1.0), (3, 8.0, 3.0, 0.0, 5.0, -3.0), (4, None, None, None, None, None),
    }
