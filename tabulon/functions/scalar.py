"""Column expressions used across the jobs.

All of them are built from Spark's own functions, so they compile into
whole-stage generated code and never leave the JVM.  Every division is a
``try_divide`` so that ANSI mode yields null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def add(a: Column | str, b: Column | str) -> Column:
    """Sum of two columns."""
    return _c(a) + _c(b)


def ratio(a: Column | str, b: Column | str) -> Column:
    """Floating division; null when the divisor is null or zero."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def abs_diff(a: Column | str, b: Column | str) -> Column:
    """Absolute difference."""
    return F.abs(_c(a) - _c(b))


def norm_product(xx: Column | str, yy: Column | str) -> Column:
    """Product of two square roots, the denominator of a cosine score."""
    return F.sqrt(_c(xx)) * F.sqrt(_c(yy))


def case_when(condition: Column, yes: object, no: object) -> Column:
    """Two-way choice; a null condition takes the ``no`` branch."""
    return F.when(condition, yes).otherwise(no)


def year(ts: Column | str) -> Column:
    return F.year(_c(ts))


def month(ts: Column | str) -> Column:
    return F.month(_c(ts))


def hour(ts: Column | str) -> Column:
    """Hour 0-23 of a timestamp, read as stored (no time-zone shift for timestamp_ntz)."""
    return F.hour(_c(ts))


def length(text: Column | str) -> Column:
    """Characters (code points) of a string, surrounding blanks included."""
    return F.char_length(_c(text))


def to_double(col: Column | str) -> Column:
    return _c(col).cast("double")


def safe_corr_from_moments(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson correlation from co-moments, null for a constant side, clamped to [-1, 1]."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # greatest/least skip nulls, so clamp only a non-null value.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation over rows where both sides are non-null.

    Null with fewer than two such rows or a constant side; never an ANSI error.
    """
    x, y = _c(x), _c(y)
    return safe_corr_from_moments(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x))


def split_tags(text: Column | str) -> Column:
    """Split pipe-delimited tags like Java's ``String.split('|')``.

    All trailing pipes are dropped first, the rest is split on the literal
    character; inner empty tokens stay.  Text made only of pipes gives an empty
    list and a null text gives null.
    """
    text = _c(text)
    stripped = F.regexp_replace(text, r"\|+$", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when((stripped == "") & (text != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"\|", -1))
    )
