"""Column expressions shared by every job.

Each function takes and returns a ``Column`` built only from Spark SQL
built-ins, so the whole cleaning layer stays inside whole-stage code
generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "missing" in an uploaded CSV file. They match the
# markers the pandas CSV reader treats as missing by default, compared
# exactly (no trimming, case kept).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# A plain decimal number with optional sign and exponent, padded with any
# Unicode white space. Special values (inf, NaN), hex floats, type
# suffixes (85d) and digit separators (1_000) are rejected on purpose.
NUMERIC_PATTERN = r"(?U)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Leading or trailing Unicode white space, as Python's str.strip removes it.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"

# Labels of the two exam categories after normalisation.
INTERNAL_EXAM_TYPES = ("internal", "midterm", "mid term", "mid", "mst")
EXTERNAL_EXAM_TYPES = ("external", "final", "endterm", "end term", "end", "est")

# Placement labels after normalisation.
PLACED_LABELS = ("yes", "true", "1", "1.0", "placed")
NOT_PLACED_LABELS = ("no", "false", "0", "0.0", "not placed")

# Gender labels after normalisation.
MALE_LABELS = ("male", "m", "man")
FEMALE_LABELS = ("female", "f", "woman")

# Letter grades, best first, with the lowest mark each one needs.
GRADE_THRESHOLDS = (("A+", 90), ("A", 80), ("B", 70), ("C", 60), ("D", 40))
GRADES = ("A+", "A", "B", "C", "D", "F")

# CGPA bands with their half-open ranges [lo, hi).
CGPA_BANDS = (("< 7", 0.0, 7.0), ("7-8", 7.0, 8.0), ("8-9", 8.0, 9.0), ("9+", 9.0, 10.1))

# Date layouts accepted for an exam date, tried in this order, each with the
# shape a text must have before it is parsed (parsing a text of the wrong
# shape fails slowly, so the cheap shape test comes first). An ISO date may have
# a time behind it, with or without seconds and their fraction.
EXAM_DATE_FORMATS = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                   r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]{1,9})?)?)?$"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
)

# Characters that separate skills in the free-text skills column.
SKILL_SEPARATOR_PATTERN = r"(?U)[,;|\s]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_list(c: Column | str, values) -> Column:
    """``c`` is one of ``values``; null stays null. Spark looks longer lists up in a hash set."""
    return _col(c).isin(*values)


def null_tokens(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Turn the missing-value markers of a CSV cell into SQL NULL."""
    c = _col(c)
    return F.when(~in_list(c, tokens), c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines too)."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def is_numeric(c: Column | str) -> Column:
    """True when the text is a plain decimal number; null input gives false."""
    return F.coalesce(_col(c).rlike(NUMERIC_PATTERN), F.lit(False))


def to_number(c: Column | str) -> Column:
    """Lenient numeric coercion: the double a numeric text denotes, else null."""
    c = _col(c)
    return F.when(is_numeric(c), strip(c).try_cast("double"))


def checked_number(c: Column | str) -> Column:
    """The double of a text already known to pass :func:`is_numeric`."""
    return strip(c).try_cast("double")


def normalize_label(c: Column | str) -> Column:
    """Null becomes 'unknown'; then strip white space and lower-case."""
    return F.lower(strip(F.coalesce(_col(c).cast("string"), F.lit("unknown"))))


def letter_grade(marks: Column | str) -> Column:
    """Letter grade of a mark: >=90 A+, >=80 A, >=70 B, >=60 C, >=40 D, else F."""
    marks = _col(marks)
    expr = None
    for grade, lo in GRADE_THRESHOLDS:
        expr = F.when(marks >= lo, grade) if expr is None else expr.when(marks >= lo, grade)
    return expr.otherwise("F")


def grade_ordinal(grade: Column | str) -> Column:
    """Position of a letter grade, 1 for A+ to 6 for F."""
    return F.array_position(F.array(*[F.lit(g) for g in GRADES]), _col(grade)).cast("int")


def exam_category(exam_type: Column | str) -> Column:
    """'Internal', 'External' or 'Other' from a raw exam type label."""
    label = F.lower(strip(_col(exam_type)))
    return (
        F.when(in_list(label, INTERNAL_EXAM_TYPES), "Internal")
        .when(in_list(label, EXTERNAL_EXAM_TYPES), "External")
        .otherwise("Other")
    )


def placed_flag(placement: Column | str) -> Column:
    """1 for a placed label, else 0 (unknown labels and nulls included)."""
    return F.when(in_list(normalize_label(placement), PLACED_LABELS), 1).otherwise(0)


def is_known_placement_label(placement: Column | str) -> Column:
    label = normalize_label(placement)
    return in_list(label, PLACED_LABELS + NOT_PLACED_LABELS)


def gender_label(gender: Column | str) -> Column:
    """'Male', 'Female' or 'Other' from a raw gender label."""
    label = normalize_label(gender)
    return (
        F.when(in_list(label, MALE_LABELS), "Male")
        .when(in_list(label, FEMALE_LABELS), "Female")
        .otherwise("Other")
    )


def cgpa_band(cgpa: Column | str) -> Column:
    """CGPA band label; null outside [0, 10.1)."""
    cgpa = _col(cgpa)
    expr = None
    for label, lo, hi in CGPA_BANDS:
        cond = (cgpa >= lo) & (cgpa < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def cgpa_band_ordinal(band: Column | str) -> Column:
    return F.array_position(F.array(*[F.lit(b[0]) for b in CGPA_BANDS]), _col(band)).cast("int")


def exam_year(date: Column | str, formats=EXAM_DATE_FORMATS) -> Column:
    """Calendar year of a date typed in one of ``formats``; null otherwise."""
    date = _col(date)
    expr = None
    for fmt, shape in formats:
        cond = date.rlike(shape)
        value = F.year(F.try_to_timestamp(F.substring(date, 1, 10), F.lit(fmt)))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.cast("int")


def rating_bucket(rating: Column | str) -> Column:
    """Rating rounded to the nearest integer, ties to even (2.5 -> 2, 3.5 -> 4)."""
    return F.rint(_col(rating)).try_cast("int")


def split_skills(skills: Column | str) -> Column:
    """Lower-cased skill tokens split at , ; | and white space; empties dropped."""
    pieces = F.split(F.lower(_col(skills)), SKILL_SEPARATOR_PATTERN)
    return F.filter(pieces, lambda s: s != "")


def trailing_number(label: Column | str) -> Column:
    """Integer formed by the digits that end a label ('Sem 10' -> 10), else null."""
    label = _col(label)
    digits = F.regexp_extract(label, r"([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("long"))


def study_year_key(student_year: Column | str) -> Column:
    """A numeric study year truncated toward zero and written as an integer."""
    return to_number(student_year).try_cast("long").cast("string")


def round_half_even(c: Column | str, digits: int) -> Column:
    """rint(x * 10^d) / 10^d: round to ``digits`` places, exact ties to even."""
    scale = 10 ** digits
    return F.rint(_col(c) * scale) / scale


def r2(c: Column | str) -> Column:
    return round_half_even(c, 2)


def r3(c: Column | str) -> Column:
    return round_half_even(c, 3)


def round_half_up_1(c: Column | str) -> Column:
    """floor(10x + 0.5) / 10: one digit, exact ties rounded up."""
    return F.floor(_col(c) * 10 + 0.5) / 10


def fixed_text(c: Column | str, digits: int) -> Column:
    """Fixed-point text of a double, rounded half-even on its exact binary value."""
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.call_function("format_number", _col(c), F.lit(pattern))


def percent_text(c: Column | str, digits: int = 1) -> Column:
    """Fixed-point text followed by '%' (66.7%)."""
    return F.concat(fixed_text(c, digits), F.lit("%"))


def non_blank(c: Column | str) -> Column:
    """True when a group key is neither null nor the empty string."""
    c = _col(c)
    return c.isNotNull() & (c != "")
