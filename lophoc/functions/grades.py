"""Score ratio and colour band of a grade."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grade_ratio(score, max_score) -> Column:
    """score / max_score in double precision; NULL for a NULL score or a NULL or zero maximum."""
    s, m = _col(score).cast("double"), _col(max_score).cast("double")
    return F.when(s.isNotNull() & m.isNotNull() & (m != 0), s / m)


def grade_band(score, max_score) -> Column:
    """'none', 'high' (ratio >= 0.8), 'mid' (>= 0.5) or 'low'.

    The ratio is taken in floating point, so 2.4 of 3 (0.7999...) is 'mid'.
    With a NULL or zero maximum the ratio is infinite for a positive score
    ('high') and undefined otherwise ('low').
    """
    s, m = _col(score), _col(max_score)
    r = grade_ratio(s, m)
    return (
        F.when(s.isNull(), F.lit("none"))
        .when(m.isNull() | (m == 0), F.when(s > 0, F.lit("high")).otherwise(F.lit("low")))
        .when(r >= 0.8, F.lit("high"))
        .when(r >= 0.5, F.lit("mid"))
        .otherwise(F.lit("low"))
    )
