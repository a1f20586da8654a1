"""Column expressions shared by the jobs."""

from popreg.functions.birth import (
    AGE_BANDS,
    AS_OF_YEAR,
    MAX_PLAUSIBLE_AGE,
    age,
    age_band,
    age_band_order,
    birth_month,
    birth_year,
    is_valid_month,
)
from popreg.functions.keys import keyed_uniform, split_label
from popreg.functions.stats import chi_square_upper_tail

__all__ = [
    "AGE_BANDS", "AS_OF_YEAR", "MAX_PLAUSIBLE_AGE", "age", "age_band", "age_band_order",
    "birth_month", "birth_year", "is_valid_month", "keyed_uniform", "split_label",
    "chi_square_upper_tail",
]
