"""Birth fields of the register.

``birth_date`` is delivered as free text ``D/M/YYYY`` and is never validated by
the register: impossible days such as 31/2, zero-padded months and empty parts
all occur.  The register's questions only ever use two parts of it:

* the month token, the second '/'-separated part exactly as written, and
* the year, the third part, read as an integer when it is 1 to 9 ASCII digits.

Age is counted in whole years against the census year, ignoring day and month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF_YEAR = 2009
"""Year the register's ages refer to."""

MAX_PLAUSIBLE_AGE = 150
"""Largest age kept by the plausibility filter."""

# Age bands of the census questions, in report order, with the upper bound of
# each band (inclusive).  The last labelled band is written '>60' but holds
# every age from 60 up; negative or missing ages fall in 'others'.
AGE_BANDS = [
    ("0-18", 18),
    ("19-28", 28),
    ("29-38", 38),
    ("39-48", 48),
    ("49-59", 59),
    (">60", None),
]
OTHER_BAND = "others"

_YEAR_PATTERN = r"\A[0-9]{1,9}\z"
# The calendar month tokens accepted as valid months, exactly as written.
VALID_MONTHS = [str(m) for m in range(1, 13)]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def birth_month(birth_date: str | Column = "birth_date") -> Column:
    """Second '/'-separated part as written; null when there is no second part."""
    d = _col(birth_date)
    return F.when(F.instr(d, "/") > 0, F.split_part(d, F.lit("/"), F.lit(2)))


def birth_year(birth_date: str | Column = "birth_date") -> Column:
    """Third '/'-separated part as an int when it is 1 to 9 ASCII digits, else null."""
    part = F.split_part(_col(birth_date), F.lit("/"), F.lit(3))
    return F.when(part.rlike(_YEAR_PATTERN), part.cast("int"))


def age(birth_date: str | Column = "birth_date", as_of: int = AS_OF_YEAR) -> Column:
    """Age in the census year; may be negative or above 150, null without a year."""
    return F.lit(as_of) - birth_year(birth_date)


def is_valid_month(month: str | Column = "birth_month") -> Column:
    """True for the tokens '1' to '12' exactly."""
    return _col(month).isin(VALID_MONTHS)


def age_band(age_col: str | Column = "age") -> Column:
    """Band label of an age, 'others' for negative or missing ages."""
    a = _col(age_col)
    expr = F.when(a.isNull() | (a < 0), F.lit(OTHER_BAND))
    for label, upper in AGE_BANDS:
        expr = expr.when(a <= upper, F.lit(label)) if upper is not None else expr.otherwise(F.lit(label))
    return expr


def age_band_order(band: str | Column = "age_group") -> Column:
    """Position 1 to 7 of a band label in report order."""
    b = _col(band)
    expr = None
    for i, (label, _) in enumerate(AGE_BANDS + [(OTHER_BAND, None)], start=1):
        expr = F.when(b == label, F.lit(i)) if expr is None else expr.when(b == label, F.lit(i))
    return expr
