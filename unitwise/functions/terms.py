"""Term-code expressions. A term code is YYYYTT: year YYYY and session TT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unitwise.rules import DEFAULT_CALENDAR, SESSIONS, SUMMER_SESSIONS, TermCalendar


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_of(term: str | Column) -> Column:
    """Last two digits of the code."""
    return F.pmod(_col(term), F.lit(100))


def academic_year_start(term: str | Column, calendar: TermCalendar = DEFAULT_CALENDAR) -> Column:
    """Start year Y of the academic year: fall of Y, and the other sessions of Y+1; null outside the calendar."""
    t = _col(term)
    year = F.floor(t / 100).cast("int")
    sess = session_of(t)
    start = (
        F.when(sess == calendar.fall_session, year)
        .when(sess.isin(*[s for s in calendar.sessions if s != calendar.fall_session]), year - 1)
    )
    return F.when(start.between(calendar.first_year, calendar.last_year), start).cast("int")


def academic_year_label(term: str | Column, calendar: TermCalendar = DEFAULT_CALENDAR) -> Column:
    """'AYyy-yy' label of the academic year, e.g. 199992 and 200003 both give 'AY99-00'."""
    y = academic_year_start(term, calendar)
    return F.when(y.isNotNull(), F.concat(F.lit("AY"), _two_digits(y), F.lit("-"), _two_digits(y + 1)))


def _two_digits(v: Column) -> Column:
    return F.lpad(F.pmod(v, F.lit(100)).cast("string"), 2, "0")


def _session_map(index: int) -> Column:
    pairs = []
    for code, names in SESSIONS.items():
        pairs += [F.lit(code), F.lit(names[index])]
    return F.create_map(*pairs)


def quarter_name(term: str | Column) -> Column:
    """'Winter', 'Spring', 'Fall' or one of the summer session names; null for other sessions."""
    return F.element_at(_session_map(0), session_of(term))


def term_label(term: str | Column) -> Column:
    """Short label such as '2021Sp' or '2019SuQ'; null for unknown sessions."""
    t = _col(term)
    suffix = F.element_at(_session_map(1), session_of(t))
    return F.when(suffix.isNotNull(), F.concat(F.floor(t / 100).cast("string"), suffix))


def is_summer(term: str | Column) -> Column:
    """True for summer-session term codes."""
    return session_of(term).isin(*SUMMER_SESSIONS)
