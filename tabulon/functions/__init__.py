"""Column-level functions: scalar helpers, keyed hashing and sparse vectors."""

from tabulon.functions.hashing import keyed_fraction
from tabulon.functions.scalar import (
    abs_diff,
    add,
    case_when,
    hour,
    length,
    month,
    norm_product,
    pearson,
    ratio,
    safe_corr_from_moments,
    split_tags,
    to_double,
    year,
)
from tabulon.functions.vectors import densify, sparse_problem

__all__ = [
    "abs_diff",
    "add",
    "case_when",
    "densify",
    "hour",
    "keyed_fraction",
    "length",
    "month",
    "norm_product",
    "pearson",
    "ratio",
    "safe_corr_from_moments",
    "sparse_problem",
    "split_tags",
    "to_double",
    "year",
]
