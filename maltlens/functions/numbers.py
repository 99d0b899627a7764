"""Numeric string parsing, review score validation, and sorting tolerant of floating-point error."""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when

MIN_SCORE = 1.0
MAX_SCORE = 5.0
# All rankings treat values that are equal to this many decimal places as ties.
RANKING_PRECISION = 9
# Values this close may tie after rounding, so pruning bounds must allow this margin.
TIE_TOLERANCE = 2 * 10.0**-RANKING_PRECISION


def is_plain_decimal(text: Column) -> Column:
    """Check whether `text` is ASCII digits with an optional fractional part.

    This is stricter than a cast, which would accept `NaN`, `1e3`, signs and padding.
    """
    return text.rlike(r"\A[0-9]++(?:\.[0-9]++)?\z")


def parse_plain_decimal(text: Column) -> Column:
    """Cast `text` to double if it is a plain decimal; otherwise return null."""
    return when(is_plain_decimal(text), text.try_cast("double"))


def valid_score_or_null(score: Column) -> Column:
    """Return the score, or null if it is NaN or outside the site's rating range."""
    return when(score.between(MIN_SCORE, MAX_SCORE), score)


def clamp_score(score: Column) -> Column:
    """Clamp the score to the site's rating range, preserving nulls."""
    return (
        when(score < MIN_SCORE, MIN_SCORE)
        .when(score > MAX_SCORE, MAX_SCORE)
        .otherwise(score)
    )


def desc_rounded(col_name: str, places: int = RANKING_PRECISION) -> Column:
    """Sort descending by the rounded value, so floating-point summation order can't break ties."""
    return rint(col(col_name) * 10.0**places).desc()
