"""Column expressions: cleaning, term codes, grades and arithmetic, all built-in Spark functions."""
from unitwise.functions.numeric import guarded_sum, round_half_even, safe_divide
from unitwise.functions.terms import (
    academic_year_label,
    academic_year_start,
    quarter_name,
    session_of,
    term_label,
)
from unitwise.functions.text import (
    clean_string,
    contains_any,
    course_key,
    first_match,
    flip_name,
    normalize_key,
    trim_ws,
)

__all__ = [
    "academic_year_label",
    "academic_year_start",
    "clean_string",
    "contains_any",
    "course_key",
    "first_match",
    "flip_name",
    "guarded_sum",
    "normalize_key",
    "quarter_name",
    "round_half_even",
    "safe_divide",
    "session_of",
    "term_label",
    "trim_ws",
]
