"""Institution rules used as defaults by the analyses.

Every rule is a plain value or a frozen dataclass, so another institution can
pass its own without touching the analyses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Term codes are YYYYTT; the session suffix TT names the quarter.
FALL = 92
# Session suffix -> (quarter name, short label suffix), in calendar order.
SESSIONS: dict[int, tuple[str, str]] = {
    3: ("Winter", "W"),
    14: ("Spring", "Sp"),
    25: ("Summer Session 1", "Su1"),
    39: ("10-Week Summer", "Su10"),
    51: ("Summer Session 2", "Su2"),
    76: ("Summer Quarter", "SuQ"),
    92: ("Fall", "F"),
}
SUMMER_SESSIONS: tuple[int, ...] = (25, 39, 51, 76)
REGULAR_SESSIONS: tuple[int, ...] = (3, 14, 92)


@dataclass(frozen=True)
class TermCalendar:
    """Academic-year calendar: fall of Y plus the six later sessions of Y+1 form year Y."""

    first_year: int = 1965
    last_year: int = 2050
    fall_session: int = FALL
    sessions: tuple[int, ...] = (3, 14, 25, 39, 51, 76, 92)


DEFAULT_CALENDAR = TermCalendar()

# Grade letter -> grade points. Unknown grades get no points (null).
GRADE_POINTS: dict[str, float] = {
    "A+": 4.0,
    "A": 4.0,
    "A-": 3.666667,
    "B+": 3.333333,
    "B": 3.0,
    "B-": 2.66667,
    "C+": 2.333333,
    "C": 2.0,
    "C-": 1.666667,
    "D+": 1.333333,
    "D": 1.0,
    "D-": 0.666667,
    "F": 0.0,
    "P": 0.0,
    "W": 0.0,
    "UR": 0.0,
    "I": 0.0,
    "IP": 0.0,
    "NP": 0.0,
    "NR": 0.0,
}

# Technical-elective course strings outside the department (matched as substrings).
ELECTIVES_OUTSIDE: tuple[str, ...] = (
    "ENGR7A", "ENGR7B", "CEE125", "CEE160", "CEE162", "CEE173", "EECS152A", "EECS152B",
    "CBEMS110", "CBEMS190", "BME111", "BME120", "BME121", "STATS67", "COMPSCI131",
    "MATH112A", "MATH112B", "MATH112C", "MATH114A", "PHYSICS111A", "PHYSICS111B",
    "PHYSICS112A", "PHYSICS112B", "PHYSICS106",
)
# Technical-elective course numbers inside the department (ENGRMAE + number).
ELECTIVE_NUMBERS_INSIDE: tuple[str, ...] = (
    "108", "110", "112", "113", "114", "115", "117", "118", "119", "132", "135", "136",
    "146", "152", "153", "155", "156", "157", "158", "159", "164", "165", "171", "172",
    "175", "182", "183", "184", "185", "188", "189", "193", "195", "199",
)
HOME_DEPARTMENT = "ENGRMAE"
ELECTIVE_STRINGS: tuple[str, ...] = ELECTIVES_OUTSIDE + tuple(
    HOME_DEPARTMENT + n for n in ELECTIVE_NUMBERS_INSIDE
)


@dataclass(frozen=True)
class CourseGroup:
    """A set of courses: exact course keys, plus one course counted only in listed sections."""

    name: str
    courses: tuple[str, ...]
    section_course: str | None = None
    sections: tuple[int, ...] = ()


# Upper-division project courses, narrow and wide definitions, and the lower-division one.
UD_PROJECT_NARROW = CourseGroup("ud", ("ENGRMAE188", "ENGRMAE189", "ENGRMAE193"))
UD_PROJECT = CourseGroup(
    "ud",
    ("ENGRMAE188", "ENGRMAE189", "ENGRMAE193"),
    section_course="ENGRMAE195",
    sections=(18500, 18560, 18610, 18660),
)
LD_PROJECT = CourseGroup("ld", ("ENGRMAE93",))


@dataclass(frozen=True)
class CohortRule:
    """Students with one row that has the gateway course, degree major and degree term in window."""

    name: str
    gateway: str
    degmajor: str
    first_degterm: int
    last_degterm: int | None = None


FINISHED_ME = CohortRule("finished_me", "ENGRMAE151", "277", 201414, 202076)
ALL_ME = CohortRule("all_me", "ENGRMAE150", "277", 201414, None)
FINISHED_AE = CohortRule("finished_ae", "ENGRMAE158", "279", 201414, 202076)
ALL_AE = CohortRule("all_ae", "ENGRMAE150", "279", 201414, 202076)
COHORTS: dict[str, CohortRule] = {c.name: c for c in (FINISHED_ME, ALL_ME, FINISHED_AE, ALL_AE)}


@dataclass(frozen=True)
class CreditPolicy:
    """Required-unit allowances and the eligibility thresholds of the project share."""

    elective_allowance: float = 11.0
    project_allowance: float = 3.0
    min_adjusted_electives: float = 16.0
    min_project_units: float = 3.0
    electives: tuple[str, ...] = field(default=ELECTIVE_STRINGS)
    projects: CourseGroup = UD_PROJECT


DEFAULT_POLICY = CreditPolicy()


@dataclass(frozen=True)
class RequiredPool:
    """Courses of which the degree itself takes the first units."""

    courses: tuple[str, ...]
    units: float


# What the degree takes of a student's electives, and two courses that count as electives only together.
REQUIRED_POOLS: tuple[RequiredPool, ...] = (
    RequiredPool(("ENGRMAE155", "ENGRMAE156", "ENGRMAE157"), 4.0),
    RequiredPool(("ENGRMAE112", "ENGRMAE115"), 4.0),
    RequiredPool(("ENGRMAE188", "ENGRMAE189"), 3.0),
)
PAIRED_COURSES: tuple[str, str] = ("ENGR7A", "ENGR7B")

# Project enrollments counted by hand for a year that the extract covers only in part.
HAND_COUNTS: tuple[tuple[str, str, int], ...] = (("ud", "AY20-21", 583), ("ld", "AY20-21", 789))

# Major codes counted as the home department in unit distributions.
HOME_MAJOR_CODES: tuple[str, ...] = ("2", "277")
# Department majors: mechanical and aerospace engineering.
DEPARTMENT_MAJORS: tuple[str, ...] = ("277", "279")

# Faculty survey: who (question block) and activity (column) names.
SURVEY_WHO: dict[int, str] = {2: "Actual", 3: "Department", 4: "School", 5: "Campus", 6: "Preferred"}
SURVEY_ACTIVITY: dict[int, str] = {1: "Research", 2: "Teaching", 3: "Service"}
# Report order of the who blocks: the preferred split is shown right after the actual one.
SURVEY_WHO_ORDER: dict[str, int] = {
    "Actual": 1, "Preferred": 2, "Department": 3, "School": 4, "Campus": 5,
}

# Peer-review forms: the accepted template tag and the cell layout (1-based cells).
PEER_TEMPLATE = "Sp19f"
